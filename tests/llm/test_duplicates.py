"""Exact and near duplicates against plain Python on small odd tables."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import exact_duplicates, near_duplicates, toxicity
from stratum.llm.components import components

SCHEMA = "doc_id long, text string, id string, size int, component string"
SPACE = " \t\n\x0b\x0c\r"


def _texts():
    """Invented texts: copies, near copies around the limit, chains, short, empty and long ones."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "a b", "a b c", "a  B\tc", "x" * 70_000, "é ß É", "é ß é"]
    for size in (30, 60, 300):
        base = list(rng.choice(words, size))
        for changes in (0, 0, 1, 1, 2, 3, 6):
            copy = list(base)
            for at in rng.choice(size, changes, replace=False):
                copy[at] = f"new{rng.integers(1000)}"
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.choice(words, 200_000)))
    texts.append(texts[-1] + " and more")
    return [(i * 3 + 1, t, "clash", 1, None) for i, t in enumerate(texts)]


def _expected_groups(rows, shingle):
    sets = {}
    for doc, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        n = min(shingle, len(words))
        sets[doc] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    group = {d: d for d in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


@pytest.mark.parametrize("shingle", [4, 5])
def test_near_duplicates_match_all_pairs(spark, shingle):
    rows = _texts()
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=shingle).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _expected_groups(rows, shingle)


def test_texts_below_the_limit_by_five_words_stay(spark):
    # Ten changed words of 400 leave 82% of the shingles of four words, but 78% of those of five.
    words = [f"w{i}" for i in range(400)]
    changed = [f"new{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_duplicates.drop_near_duplicates(table).count() == 2
    assert near_duplicates.drop_near_duplicates(table, shingle=4).count() == 1


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK", 200)
    rows = _texts()[:-2]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=4).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _expected_groups(rows, 4)


def test_copies_match_plain_python(spark):
    rows = _texts() + [(500, "a b c ", "clash", 1, None), (501, "abc", "clash", 1, None)]
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault((text or "").translate(str.maketrans("", "", SPACE)), []).append((-len(text or ""), doc))
    expected = {d: (min(g)[1], len(g), min(g)[1] == d) for g in groups.values() for _, d in g}
    table = spark.createDataFrame(rows, SCHEMA)
    found = exact_duplicates.copy_groups(table).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in found} == expected
    kept = exact_duplicates.drop_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, (_, _, stays) in expected.items() if stays)


@pytest.mark.parametrize("drop", [exact_duplicates.drop_copies, near_duplicates.drop_near_duplicates])
def test_empty_tables_and_missing_ids(spark, drop):
    assert drop(spark.createDataFrame([], SCHEMA)).count() == 0
    texts = [(None, "a b c d e"), (None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e"), (1, "only here"), (2, None), (None, "x y"), (None, "x y")]
    kept = drop(spark.createDataFrame([(*t, "", 1, None) for t in texts], SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == [("1", "a b c d e"), ("1", "only here"), ("2", "None"), ("None", "x y")]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components(links).collect()} == {1}


def test_toxic_rows_are_dropped_one_by_one(spark, monkeypatch):
    # Invented texts and a model that knows one word.
    model = toxicity.ToxicityModel({"vile": 9.0}, ((0.5, 0.5), (0.5, 0.5)), (-5.0, 0.0, 0.0, 10.0))
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(toxicity, "train", lambda *_: model)
    rows = [(None, "vile words", "", 1, None), (1, "vile words", "", 1, None), (1, "kind words", "", 1, None), (None, None, "", 1, None)]
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(str, kept.collect())) == sorted(str(Row(**dict(zip(kept.columns, r)))) for r in rows[2:])
