"""Quality counts and hard negatives against plain Python on small odd tables."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import hard_negatives, quality_rules
from stratum.llm.storage import stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def _prose(rng, n, words):
    """Invented sentences whose short words are much more frequent than the others."""
    share = np.array([1 / (i + 1) for i in range(len(words))])
    return " ".join(rng.choice(words, n, p=share / share.sum()))


@pytest.fixture(scope="module")
def texts():
    # Invented texts: two languages, symbols between words, repeated passages and lines, odd ones.
    rng = np.random.default_rng(4)
    words = {lang: [f"{lang}{chr(97 + i % 26)}{'lmno'[i % 4] * (i // 8)}" for i in range(120)] for lang in ("k", "v")}
    rows = [(i, _prose(rng, int(rng.integers(60, 400)), words["kv"[i % 2]]), "kv"[i % 2]) for i in range(200)]
    rows += [(300, None, "k"), (301, "", None), (302, " \n\t", "k"), (303, "one two three", "v")]
    rows += [(304, "a b c d e f g h\n" * 3, "k"), (305, "a b c d e a b c d e a b c d e x y z", "k"), (306, "same words " * 30, None)]
    rows += [(307, rows[0][1].replace(" ", "### "), "k"), (308, rows[3][1].upper(), "v"), (309, _prose(rng, 90_000, words["k"]), "k")]
    rows += [(310, rows[0][1], "v"), (311, rows[2][1], None), (311, rows[2][1], None), (312, "w\x0bx\x0cy\r\nz   　 #1|2" * 3, "k")]
    return [(*r, "clash", 1) for r in rows]


SCHEMA = "doc_id long, text string, lang string, words string, classes int"


def test_quality_counts_match_plain_python(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    references = stored(quality_rules.language_references(docs), "test-references")
    found = quality_rules.judge_quality(docs, references).collect()
    expected = sorted((doc, *_counts(text)) for doc, text, *_ in texts)
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == expected
    kept = {r.doc_id for r in found if r.kept}
    assert set(range(200)) - kept == {r.doc_id for r in found if r.base_failed and r.doc_id < 200}
    # Symbols after every word, capitals only, and a text in another language than it says, stand out.
    assert not kept & {307, 308, 310} and {309, 311} <= kept


def test_divergence_is_that_of_the_definition(spark):
    p, q = np.array([0.5, 0.5, 0.0]), np.array([0.25, 0.0, 0.75])
    entropy = lambda x: -sum(v * math.log2(v) for v in x if v)
    row = spark.range(1).select(quality_rules.divergence(F.lit(p.tolist()), F.lit(q.tolist())).alias("d")).first()
    assert math.isclose(row.d, entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)


def test_quality_without_references_and_without_python(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    none = stored(quality_rules.language_references(docs.limit(0)), "no-references")
    judged = quality_rules.judge_quality(docs, none)
    assert all(r.kept != r.base_failed for r in judged.collect())
    assert quality_rules.judge_quality(docs.limit(0), none).count() == 0
    table = stored(docs, "test-documents")
    for df in (quality_rules.judge_quality(table, none), quality_rules.language_references(table)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 64, 33), (40, 65, 129), (100, 3, 50), (0, 5, 4)])
def test_products_equal_direct_ones(shape):
    n, k, m = shape
    rng = np.random.default_rng(n)
    a, b = rng.integers(-(1 << 28), 1 << 28, (n, k)), rng.integers(-(1 << 28), 1 << 28, (k, m))
    assert (hard_negatives.multiply(a, b) == a @ b).all()


def _negatives(rows):
    usable = {}
    for vec, vector, label in rows:
        if vec is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec] = min(usable.get(vec, (label, vector)), (label, vector))
    whole = {v: [math.floor(256 * x) for x in vector] for v, (_, vector) in usable.items()}
    for anchor in usable:
        if anchor % 10:
            continue
        score = {v: sum(x * y for x, y in zip(whole[anchor], whole[v])) for v in usable if v != anchor}
        order = sorted(score, key=lambda v: (-score[v], v))
        for positive in [v for v in order if usable[v][0] == usable[anchor][0]][:5]:
            p = score[positive]
            hard = [v for v in order if usable[v][0] != usable[anchor][0] and 80 * p <= 100 * score[v] <= 100 * p]
            yield from ((anchor, positive, i, v, p, score[v]) for i, v in enumerate(hard[:5], 1))


def test_negatives_match_plain_python(spark, monkeypatch):
    for name, value in (("ANCHORS", 7), ("CANDIDATES", 60), ("TILE", 25)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)], int(rng.integers(4))) for i in range(300)]
    rows += [(i, [1.0, 0.5, -0.25, 0.0, 0.0, 2.0], i % 3) for i in range(300, 400)]  # many ties
    rows += [(400, None, 1), (410, [1.0, None], 1), (420, [float("nan")] * 6, 1), (430, [float("inf")] * 6, 1), (440, [1.0] * 6, None)]
    rows += [(450, [2.0, 1.0], 1), (460, [], 2), (470, [0.0] * 6, 3), (None, [1.0] * 6, 1), rows[0], (10, [0.5] * 6, 3)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(_negatives(rows))
    assert hard_negatives.mine_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
