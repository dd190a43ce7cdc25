"""Streams whose rows come late: corrected window answers and the size of the window state."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import bag, data_dir
from stratum.functions.addresses import with_ipv4
from stratum.operators import prefix
from stratum.plans import window_jobs
from stratum.session import job_dir
from stratum.sources.tables import read_table
from stratum.streaming import jobs, window_state
from stratum.streaming.runner import table_stream


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    import os

    spark.sparkContext.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_late_rows_correct_answers_over_a_restart(spark):
    src, root = data_dir("sf0.001"), job_dir(spark, "test_corrections", fresh=True)
    schema = read_table(spark, src, "arrival_log").schema
    probes = with_ipv4(read_table(spark, src, "window_probes"), "ip", addr="a").select("qid", "t", "w1", "octet")
    spark.createDataFrame([], schema).write.parquet(f"{root}/in")

    def deliver(name, where):
        duckdb.sql(f"COPY (SELECT * FROM '{src}/arrival_log.parquet' WHERE {where}) TO '{root}/in/{name}.parquet' (FORMAT parquet)")

    def run():
        return jobs.corrected_windows(table_stream(spark, f"{root}/in", schema, max_files=1), probes, f"{root}/out", f"{root}/ck").collect()

    deliver("a", "seq % 3 = 0")
    first = run()
    # After the stop come the rows between those, and some once more.
    deliver("b", "seq % 3 > 0 OR seq % 7 = 0")
    rows = run()
    assert len({(r.qid, r.revision) for r in rows}) == len(rows) > len(first)
    last = {r.qid: r.estimate for r in sorted(rows, key=lambda r: r.revision)}
    expected = window_jobs.window_answers(spark, src).filter("estimate IS NOT NULL").collect()
    assert last == {r.qid: r.estimate for r in expected}


def test_state_keeps_one_window_of_counters(spark):
    # Invented arrivals: the second day repeats one, brings a late one and leaves an octet silent.
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    batches = [[(1, "1.0.0.1"), (39, "1.0.0.2"), (41, "2.0.0.1"), (42, "bad")], [(41, "2.0.0.1"), (20, "2.0.0.1"), (99, "2.0.0.9")], [(290, "3.0.0.1")]]
    root = job_dir(spark, "test_state", fresh=True)
    for day, rows in zip(days, batches):
        table = spark.createDataFrame([(s, ip, day) for s, ip in rows], "seq long, src_ip string, day date")
        table.coalesce(1).write.mode("append").parquet(f"{root}/in")
    stream = table_stream(spark, f"{root}/in", table.schema, max_files=1)
    found = window_state.window_state_sizes(stream, f"{root}/out", f"{root}/ck", window=100, eps=0.1)
    arrivals, expected = set(), []
    for day, rows in zip(days, batches):
        arrivals |= {(s, ip.split(".")[0]) for s, ip in rows if ip != "bad"}
        last = max(s for s, _ in arrivals)
        held = {(octet, (s + 1) // 20) for s, octet in arrivals if (s + 1) // 20 >= (last + 1) // 20 - 5}
        per_octet = [sum(o == octet for o, _ in held) for octet in {o for o, _ in held}]
        expected.append((day, last, len(per_octet), len(held), max(per_octet)))
    assert bag(found.select("day", "last_seq", "octets", "counters", "most_blocks").collect()) == bag(expected)
    assert found.agg(F.count("*")).first()[0] == 3


def test_state_has_few_partitions(spark):
    root, name = job_dir(spark, "test_state_partitions", fresh=True), "spark.sql.shuffle.partitions"
    table = spark.createDataFrame([(1, "1.0.0.1", dt.date(2026, 3, 1))], "seq long, src_ip string, day date")
    table.coalesce(1).write.parquet(f"{root}/in")
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    try:
        found = window_state.window_state_sizes(table_stream(spark, f"{root}/in", table.schema), f"{root}/out", f"{root}/ck")
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    assert [r.counters for r in found.collect()] == [1]
    assert 0 < spark.read.format("state-metadata").load(f"{root}/ck").agg(F.max("numPartitions")).first()[0] <= 16


def test_a_batch_counts_only_its_own_arrivals(spark):
    # Invented arrivals: the second batch brings one late row and repeats one of the first.
    root = job_dir(spark, "test_own_arrivals", fresh=True)
    for rows in ([(1, "1.0.0.1"), (5, "1.0.0.2"), (30, "1.0.0.3")], [(5, "1.0.0.2"), (6, "1.0.0.4")]):
        table = spark.createDataFrame(rows, "seq long, src_ip string")
        table.coalesce(1).write.mode("append").parquet(f"{root}/in")
    probes = spark.createDataFrame([(0, 8, 4, 1), (1, 50, 0, 1)], "qid long, t long, w1 int, octet int")
    stream = table_stream(spark, f"{root}/in", table.schema, max_files=1)
    found = jobs.corrected_windows(stream, probes, f"{root}/out", f"{root}/ck", window=100, eps=0.01)
    # Blocks of two positions: the first probe counts 5 and 6 and half of what lies in 3 and 4.
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0, 1), (0, 1, 1, 2), (1, 0, 1, 4)]
    counts = spark.read.parquet(f"{root}/out/counts").select("batch_id", "qid", "full").collect()
    assert sorted(map(tuple, counts)) == [(0, 0, 1), (0, 1, 3), (1, 0, 1), (1, 1, 1)]


def test_the_length_of_a_batch_sets_how_many_tasks_remove_its_copies(spark, tmp_path, monkeypatch):
    for module in (prefix, jobs):
        monkeypatch.setattr(module, "TASK_ROWS", 1000)
    batch = spark.range(80000).selectExpr("id div 2 * 100 AS seq", "1 AS octet")
    new = jobs._new_by_seq(batch, f"{tmp_path}/none", 0)
    assert new.rdd.getNumPartitions() == 81
    assert new.count() == new.select("seq").distinct().count() == 40000
