"""Address parsing and jumping windows: hand cases and DuckDB SQL on dirty tables."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, data_dir, generated_rows
from stratum.functions.addresses import parse_ipv4, with_ipv4
from stratum.operators import prefix, windows
from stratum.plans import window_jobs as wj
from stratum.sources.arrivals import arrival_keys


def test_address_values(spark):
    rows = [("0.0.0.0",), ("10.0.0.1",), ("255.255.255.255",), ("1.2.3",), ("1.2.3.256",), (" 010.001.002.003 ",),
            (None,), ("",), ("1.2.3.4.5",), ("::1",), ("host.example",), ("0001.2.3.4",)]
    got = spark.createDataFrame(rows, "s string").select("s", parse_ipv4(F.col("s")).alias("p")).collect()
    by = {r.s: (r.p.valid, r.p.addr, r.p.octet) for r in got}
    assert by["0.0.0.0"] == (True, 0, 0)
    assert by["10.0.0.1"] == (True, 167772161, 10)
    assert by["255.255.255.255"] == (True, 4294967295, 255)
    assert by[" 010.001.002.003 "] == (True, (10 << 24) + (1 << 16) + (2 << 8) + 3, 10)
    assert by["0001.2.3.4"] == (True, (1 << 24) + (2 << 16) + (3 << 8) + 4, 1)
    for bad in ("1.2.3", "1.2.3.256", None, "", "1.2.3.4.5", "::1", "host.example"):
        assert by[bad] == (False, None, None)


def test_window_hand_case(spark):
    # W = 8, eps = 0.25 so B = 4; thirteen arrivals of one key at seq 0..12.
    arrivals = spark.createDataFrame([(s, 7) for s in range(13)], "seq long, octet int")
    cases = [(0, 0, 0), (3, 0, 3), (4, 0, 4), (8, 0, 6), (11, 0, 9), (12, 0, 7), (11, 4, 6), (11, 3, 2)]
    probes = spark.createDataFrame([(i, t, 7, w1) for i, (t, w1, _) in enumerate(cases)], "qid long, t long, octet int, w1 int")
    got = {r.qid: r.estimate for r in windows.window_estimates(arrivals, probes, window=8, eps=0.25).collect()}
    assert got == {i: e for i, (_, _, e) in enumerate(cases)}


def test_window_rejects_empty_block():
    with pytest.raises(ValueError):
        windows.block_size(10, 0.01)


def test_invalid_window_probes_get_null(spark):
    arrivals = spark.createDataFrame([(s, 1) for s in range(50)], "seq long, octet int")
    probes = spark.createDataFrame([(0, 10, 1, -1), (1, 10, 1, None), (2, 10, None, 0), (3, 10, 1, 20000)],
                                   "qid long, t long, octet int, w1 int")
    assert all(r.estimate is None for r in windows.window_estimates(arrivals, probes).collect())


@pytest.mark.parametrize("count,expected", [(windows.exact_window_counts, 10000), (windows.window_estimates, 9900)])
def test_a_long_window_meets_few_rows(spark, count, expected):
    arrivals = spark.range(30000).selectExpr("id AS seq", "1 AS octet")
    probes = spark.range(100).selectExpr("id AS qid", "20000 + id AS t", "1 AS octet", "0 AS w1")
    found = count(arrivals, probes)
    # Each window has 50 blocks.
    assert 0 < generated_rows(found) <= 100 * 6
    first = min(found.collect())
    assert first[0] == 0 and abs(first[1] - expected) <= 100


def test_the_length_of_a_log_sets_how_many_tasks_group_it(spark, monkeypatch):
    monkeypatch.setattr(prefix, "TASK_ROWS", 1000)
    # 40,000 positions, each delivered twice.
    log = spark.range(80000).selectExpr("id div 2 AS seq", "concat(id div 2 % 3, '.0.0.1') AS src_ip")
    for piece in (None, windows.clock_piece(F.col("seq"))):
        arrivals = arrival_keys(log, piece=piece)
        assert arrivals.rdd.getNumPartitions() == 81
        assert arrivals.count() == 40000
    probes = spark.range(100).selectExpr("id AS qid", "300 * id AS t", "cast(id % 3 AS int) AS octet", "0 AS w1")
    for events in (arrivals, arrivals.drop("piece")):
        exact = {r.qid: r.exact for r in windows.exact_window_counts(events, probes).collect()}
        assert exact == {q: sum(s % 3 == q % 3 for s in range(max(300 * q - 10000, 0), 300 * q)) for q in range(100)}


def test_estimates_are_the_same_however_many_tasks_count(spark, monkeypatch):
    arrivals = spark.range(30000).selectExpr("id AS seq", "cast(id % 2 AS int) AS octet")
    probes = spark.range(60).selectExpr("id AS qid", "500 * id + 7 AS t", "cast(id % 2 AS int) AS octet", "cast(id * 150 AS int) AS w1")
    few = sorted(windows.window_estimates(arrivals, probes).collect())
    monkeypatch.setattr(prefix, "TASK_ROWS", 1000)
    found = windows.window_estimates(arrivals, probes)
    assert sorted(found.collect()) == few
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,sql", [
    (wj.address_keys, wj.ADDRESS_KEYS_SQL),
    (wj.arrival_log_scan, wj.CLEAN_ARRIVALS_SQL),
    (wj.probe_table_scan, wj.PROBE_TABLE_SQL),
    (wj.jumping_window_counts, wj.BLOCK_COUNTS_SQL),
    (wj.exact_window_counts, wj.EXACT_WINDOW_SQL),
    (wj.window_probe_answers, wj.WINDOW_ANSWERS_SQL),
    (wj.window_estimate_error, wj.WINDOW_ERROR_SQL),
    (wj.arrival_quarantine, wj.QUARANTINE_SQL),
])
def test_window_jobs_match_sql(spark, job, sql):
    assert_same_bag(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_window_error_within_bound(spark):
    rows = wj.window_estimate_error(spark, data_dir("sf0.01")).collect()
    assert rows and all(abs(r.error) <= r.bound for r in rows)


def test_an_address_is_parsed_with_one_pattern(spark):
    # Made-up texts; the plan must not repeat the costly pattern for each part of an address.
    rows = [("1.2.3.4", 16909060), (" 010.001.002.003 ", 167838211), ("255.255.255.255", 4294967295), ("0000.0.0.0", 0),
            ("256.1.1.1", None), ("1.2.3", None), ("1.2.3.4.5", None), ("1..2.3", None), ("1.2.3.-4", None), ("", None), (None, None)]
    parsed = with_ipv4(spark.createDataFrame(rows, "ip string, expected long"), "ip")
    assert all(r.addr == r.expected and r.octet == (None if r.addr is None else r.addr >> 24) for r in parsed.collect())
    plan = parsed.select("addr")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "regexp_extract" not in plan
