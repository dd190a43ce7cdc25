"""Web archives, URL rules and vector search."""

import base64
import hashlib

import numpy as np

from stratum.llm import captures, url_rules, vector_search


def test_archives_round_trip(spark, tmp_path):
    # Invented pages; one imitates the start of a record.
    forged = "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n"
    rows = [
        (1, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://a.example/?q=\u00e9\r\n", ""),
        (5, "http://a.example/", forged), (6, "odd", "\u00e9" * 30_000), (7, "http://a.example/", "same"), (None, "http://c.example/", "lone"),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    captures.write_archives(pages, f"{tmp_path}/warc")
    merged = captures.merge_captures(captures.read_runs(spark, f"{tmp_path}/warc")).collect()
    last = {"same": 7, "": 4}
    for page, _, html in rows:
        r = next(r for r in merged if r.page == (None if page is None else str(page)))
        data = (html or "").encode()
        holder = last.get(html or "", page)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if holder == page else ("revisit", str(holder)))
    keys = [(r.url_key, r.captured_at, r.page or "") for r in merged]
    assert len(merged) == len(rows) and keys == sorted(keys)


def test_loser_tree_merges_runs_of_any_length():
    rng = np.random.default_rng(4)
    for k in (0, 1, 2, 3, 7, 8):
        runs = [sorted(rng.integers(0, 20, rng.integers(0, 30)).tolist()) for _ in range(k)]
        tree = captures.LoserTree(k, lambda r, i: (runs[r][i],) if i < len(runs[r]) else None)
        assert [runs[r][i] for r, i in tree] == sorted(x for run in runs for x in run)


def test_empty_archives(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    captures.write_archives(pages, f"{tmp_path}/warc")
    assert captures.merge_captures(captures.read_runs(spark, f"{tmp_path}/warc")).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/a", "block"), ("example.com", "/a", "allow")],
        "host string, path string, verdict string",
    )
    cases = [
        ("http://net/", "net/", "block"), ("http://x.EXAMPLE.net/en/1?q", "example.net/en/", "allow"), ("http://example.net", None, "allow"),
        ("http://example.net/en", "net/", "block"), ("https://a.b.example.com/abc#/", "example.com/a", "block"), ("mailto:net/", None, "allow"),
        (None, None, "allow"), ("x://notexample.com/a", None, "allow"), ("http://" + "a." * 20_000 + "net/" + "x" * 50_000, "net/", "block"),
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, (u, *_) in enumerate(cases)], "page_id int, url string, host string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(cases)}
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 20))
    x[700:760] = x[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(9000, None, ""), (9001, [0.0] * 20, ""), (9002, [float("nan")] * 20, ""), (9003, [1.0], ""), (9004, [None] * 20, ""), (5, x[5].tolist(), "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id string")
    found = vector_search.nearest(table, table.filter("vec_id % 50 = 0")).collect()
    hits = 0
    for query in range(0, 1500, 50):
        score = np.sqrt(((x - x[query]) ** 2).sum(1))
        score[query] = np.inf
        best = np.lexsort((np.arange(1500), score))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, *_ in own] == list(range(1, 11))
        assert np.allclose([s for *_, s in own], score[[v for _, v, _ in own]])
        hits += len({v for _, v, _ in own} & set(best.tolist()))
        if query in (0, 700, 750):
            assert [v for _, v, _ in own] == best.tolist()
    assert hits >= 0.9 * 300
    assert vector_search.nearest(table.limit(0), table).count() == 0


def _nearest_ids(x, query, k=10):
    score = ((x - x[query]) ** 2).sum(1)
    score[query] = np.inf
    return np.argsort(score, kind="stable")[: min(k, len(x) - 1)].tolist()


def _found(spark, x, every):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {q: [] for q in range(0, len(x), every)}
    for r in sorted(vector_search.nearest(table, table.filter(f"vec_id % {every} = 0")).collect()):
        found[r.query_id].append(r.vec_id)
    return found


def test_queries_far_from_all_vectors_find_enough(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(6)
    tiny = rng.normal(size=(8, 64))
    assert _found(spark, tiny, 1) == {q: _nearest_ids(tiny, q) for q in range(8)}
    # One tight cluster, and a few vectors in other directions.
    skewed = rng.normal(size=64) + 0.001 * rng.normal(size=(400, 64))
    skewed[::50] = rng.normal(size=(8, 64))
    assert all(len(ids) == 10 for ids in _found(spark, skewed, 50).values())


def test_vectors_of_mixed_lengths(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 64))
    x *= np.exp(rng.normal(size=(1500, 1)))
    found = _found(spark, x, 50)
    hits = sum(len(set(ids) & set(_nearest_ids(x, q))) for q, ids in found.items())
    assert hits >= 0.95 * 10 * len(found)
