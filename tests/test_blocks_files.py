"""Address blocks, busiest windows, late rows and text files against plain Python."""

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import bag, data_dir
from stratum.operators import ranges, windows
from stratum.operators.prefix import running_max
from stratum.plans import range_jobs, version_jobs, window_jobs
from stratum.sources.delimited import write_csv


def _arrivals(base):
    """``{seq: address}`` of the valid arrivals."""
    out = {}
    for seq, text in duckdb.sql(f"SELECT seq, src_ip FROM '{base}/arrival_log.parquet'").fetchall():
        parts = (text or "").strip(" ").split(".")
        if len(parts) == 4 and all(p.isdecimal() and p.isascii() and int(p) <= 255 for p in parts):
            out[seq] = int.from_bytes(bytes(map(int, parts)))
    return out


def _heavy(addresses, most):
    left, total = Counter(addresses), len(addresses)
    for level in range(33):
        blocks = Counter()
        for a, n in left.items():
            blocks[a >> level] += n
        heavy = {b for b, n in blocks.items() if n * most >= total}
        every = Counter(a >> level for a in addresses)
        yield from ((level, b, every[b], blocks[b]) for b in heavy)
        left = Counter({a: n for a, n in left.items() if a >> level not in heavy})


def test_heavy_blocks(spark):
    base = data_dir("odd")
    assert bag(range_jobs.heavy_address_blocks(spark, base).collect()) == bag(_heavy(list(_arrivals(base).values()), 100))
    keys = [7] * 5 + [6] * 3 + [4] + [1 << 31] * 2 + [(1 << 32) - 1]
    table = spark.createDataFrame([(k,) for k in [*keys, None]], "addr long")
    for most in (1, 2, 3, 12):
        assert bag(ranges.heavy_blocks(table, most).collect()) == bag(_heavy(keys, most))
    assert ranges.heavy_blocks(table.limit(0)).count() == 0


def test_silent_blocks(spark):
    base = data_dir("odd")
    held = set(_arrivals(base).values())
    blocks = [tuple(r) for r in range_jobs.silent_address_blocks(spark, base).collect()]
    assert sum(1 << level for level, _ in blocks) + len(held) == 1 << 32
    prefixes = {(level, a >> level) for level in range(33) for a in held}
    assert all(b not in prefixes and (b[0] + 1, b[1] >> 1) in prefixes for b in blocks)
    one = spark.createDataFrame([(0,)], "addr long")
    assert bag(ranges.silent_blocks(one).collect()) == bag((level, 1) for level in range(32))
    assert bag(ranges.silent_blocks(one.limit(0)).collect()) == [(32, 0)]


def _peaks(arrivals, window):
    by_octet = defaultdict(list)
    for seq, octet in sorted(arrivals):
        by_octet[octet].append(seq)
    for octet, seqs in by_octet.items():
        first, best = 0, (0, 0)
        for i, seq in enumerate(seqs):
            while seqs[first] <= seq - window:
                first += 1
            best = max(best, (i - first + 1, -seq - 1))
        yield octet, best[0], -best[1]


@pytest.mark.parametrize("piece", [10_000, 1 << 16])
def test_busiest_windows(spark, piece):
    arrivals = [(seq, a >> 24) for seq, a in _arrivals(data_dir("odd")).items()]
    table = spark.createDataFrame(arrivals, "seq long, octet int")
    assert bag(windows.busiest_windows(table, piece=piece).collect()) == bag(_peaks(arrivals, 10_000))
    assert bag(window_jobs.octet_window_peaks(spark, data_dir("odd")).collect()) == bag(_peaks(arrivals, 10_000))


def test_late_arrivals(spark):
    base = data_dir("odd")
    newest, least = None, {}
    for (seq,) in duckdb.sql(f"SELECT seq FROM read_parquet('{base}/arrival_log.parquet', file_row_number=true) ORDER BY file_row_number").fetchall():
        lag = max(0, newest - seq) if newest is not None else 0
        least[seq] = min(lag, least.get(seq, lag))
        newest = seq if newest is None else max(newest, seq)
    expected = [(seq, seq + lag, lag) for seq, lag in least.items() if lag]
    assert expected and bag(window_jobs.late_arrival_report(spark, base).collect()) == bag(expected)


def test_running_max_does_not_depend_on_chunks(spark):
    rows = [(g, p, (p * 37 + len(g)) % 101) for g in ("a", "bb") for p in range(0, 300, 3)]
    table = spark.createDataFrame(rows, "file string, pos long, v int")
    expected = [(g, p, v, max((w for h, q, w in rows if h == g and q < p), default=None)) for g, p, v in rows]
    for chunk in (1, 17, 1000):
        assert bag(running_max(table, "file", "pos", "v", "top", chunk).collect()) == bag(expected)


def test_commit_wait_times(spark):
    base = data_dir("odd")
    log = version_jobs._log(spark, base)
    deps = defaultdict(set)
    for r in version_jobs.dependency_edges(spark, base).collect():
        deps[r.xact].add(r.dep)
    committed = {r.xact for r in version_jobs.commit_status(spark, base).collect() if r.status == "committed"}
    commits = {r.xact: r.seq for r in log.filter("op = 'commit'").groupBy("xact").agg(F.min("seq").alias("seq")).collect()}
    expected = []
    for xact in committed:
        seen, todo = {xact}, [xact]
        while todo:
            new = deps[todo.pop()] - seen
            seen |= new
            todo += new
        last = max(seen, key=commits.__getitem__)
        expected.append((xact, commits[xact], commits[last], None if last == xact else last))
    assert bag(version_jobs.commit_wait_times(spark, base).collect()) == bag(expected)
