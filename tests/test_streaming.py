"""Streaming jobs equal their batch twins over several micro-batches and a restart."""

import os
import time

import duckdb
from pyspark.sql import functions as F

from helpers import bag, data_dir
from stratum.functions.hashing import CountMinSpec
from stratum.plans import frequency_jobs as fj
from stratum.plans import range_jobs, stream_jobs
from stratum.plans import version_jobs as vj
from stratum.plans import window_jobs as wj
from stratum.session import job_dir
from stratum.sources.tables import read_table
from stratum.streaming import jobs
from stratum.streaming.runner import table_stream


def _stage(src: str, table: str, dest: str, bounds, extra_where: str | None = None) -> None:
    """Split ``table`` into files by seq range (``bounds``), as a stream would deliver it."""
    os.makedirs(dest, exist_ok=True)
    col = "t" if "probes" in table else "seq"
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = " AND ".join(c for c in [f"{col} >= {lo}" if lo is not None else "", f"{col} < {hi}" if hi is not None else ""] if c)
        where = f"WHERE {cond}" if cond else ""
        duckdb.sql(f"COPY (SELECT * FROM '{src}/{table}.parquet' {where}) TO '{dest}/part-{i:03d}.parquet' (FORMAT parquet)")
    if extra_where:
        duckdb.sql(f"COPY (SELECT * FROM '{src}/{table}.parquet' WHERE {extra_where}) "
                   f"TO '{dest}/part-{len(edges):03d}-again.parquet' (FORMAT parquet)")


def test_ingest_restart_exactly_once(spark):
    src = data_dir("odd")
    root = job_dir(spark, "test_stream_ingest", fresh=True)
    schema = read_table(spark, src, "arrival_log").schema
    _stage(src, "arrival_log", f"{root}/in", [5000, 15000])
    jobs.ingest_arrivals(table_stream(spark, f"{root}/in", schema, max_files=1), f"{root}/out", f"{root}/ck")
    # A later delivery repeats rows already ingested; after the restart none appears twice.
    duckdb.sql(f"COPY (SELECT * FROM '{src}/arrival_log.parquet' WHERE seq % 7 = 0) TO '{root}/in/part-late.parquet' (FORMAT parquet)")
    got = jobs.ingest_arrivals(table_stream(spark, f"{root}/in", schema, max_files=1), f"{root}/out", f"{root}/ck")
    want = wj.arrival_log_scan(spark, src)
    assert bag(got.drop("recv_ts").collect()) == bag(want.collect())


def test_window_stream_equals_batch(spark):
    src = data_dir("odd")
    root = job_dir(spark, "test_stream_window", fresh=True)
    _stage(src, "arrival_log", f"{root}/arr", [8000, 16000, 24000])
    _stage(src, "window_probes", f"{root}/prb", [8000, 16000, 24000])
    arr = table_stream(spark, f"{root}/arr", read_table(spark, src, "arrival_log").schema, max_files=1)
    prb = table_stream(spark, f"{root}/prb", read_table(spark, src, "window_probes").schema, max_files=1)
    got = jobs.window_stream(arr, prb, f"{root}/out", f"{root}/ck", lateness=1000)
    want = wj.window_answers(spark, src).select("qid", "t", "octet", "estimate")
    assert bag(got.select("qid", "t", "octet", "estimate").collect()) == bag(want.collect())
    # The state never holds more than W div B + 1 blocks (plus the lateness allowance) per octet.
    blocks = spark.read.parquet(f"{root}/out/state").selectExpr("batch_id", "octet", "(seq + 1) div 200 AS block")
    widest = blocks.groupBy("batch_id", "octet").agg(F.countDistinct("block").alias("n")).agg(F.max("n")).first()[0]
    assert widest <= 51 + 1000 // 200 + 1


def test_late_rows_count_by_position(spark):
    # Files come in no order of time, some rows twice, and the jobs allow for no lateness.
    src = data_dir("odd")
    root = job_dir(spark, "test_stream_late", fresh=True)
    _stage(src, "arrival_log", f"{root}/arr", [20000], extra_where="seq % 11 = 0")
    os.rename(f"{root}/arr/part-000.parquet", f"{root}/arr/part-009.parquet")
    os.utime(f"{root}/arr/part-009.parquet", (2_000_000_000, 2_000_000_000))
    source = lambda table, path: table_stream(spark, path, read_table(spark, src, table).schema, max_files=1)
    for table in ("window_probes", "freq_probes"):
        _stage(src, table, f"{root}/{table}", [12000])
    got = jobs.window_stream(source("arrival_log", f"{root}/arr"), source("window_probes", f"{root}/window_probes"), f"{root}/w", f"{root}/w-ck")
    want = wj.window_answers(spark, src).select("qid", "t", "octet", "estimate")
    assert bag(got.select("qid", "t", "octet", "estimate").collect()) == bag(want.collect())
    bloom, cm = fj.summary_specs(fj._arrivals(spark, src))
    got = jobs.frequency_stream(source("arrival_log", f"{root}/arr"), source("freq_probes", f"{root}/freq_probes"), bloom, cm, f"{root}/f", f"{root}/f-ck")
    assert bag(got.select("qid", "estimate").collect()) == bag(fj.frequency_answers(spark, src).select("qid", "estimate").collect())


def test_version_merge_out_of_order(spark):
    src = data_dir("odd")
    root = job_dir(spark, "test_stream_versions", fresh=True)
    _stage(src, "txn_log", f"{root}/in", [3000, 6000], extra_where="seq % 5 = 0")
    stream = table_stream(spark, f"{root}/in", read_table(spark, src, "txn_log").schema, max_files=1)
    got = jobs.merge_versions(stream, f"{root}/out", f"{root}/ck")
    assert bag(got.select("key", "wts", "value", "last_seq").collect()) == bag(vj.version_history(spark, src).collect())


def test_frequency_stream_equals_batch(spark):
    src = data_dir("odd")
    root = job_dir(spark, "test_stream_frequency", fresh=True)
    _stage(src, "arrival_log", f"{root}/arr", [8000, 16000, 24000])
    _stage(src, "freq_probes", f"{root}/prb", [8000, 16000, 24000])
    arr = table_stream(spark, f"{root}/arr", read_table(spark, src, "arrival_log").schema, max_files=1)
    prb = table_stream(spark, f"{root}/prb", read_table(spark, src, "freq_probes").schema, max_files=1)
    bloom, cm = fj.summary_specs(fj._arrivals(spark, src))
    assert isinstance(cm, CountMinSpec)
    got = jobs.frequency_stream(arr, prb, bloom, cm, f"{root}/out", f"{root}/ck", chunk=4096)
    want = fj.frequency_answers(spark, src).select("qid", "estimate")
    assert bag(got.select("qid", "estimate").collect()) == bag(want.collect())
    snapshots = spark.read.parquet(f"{root}/out/summary_counts").select("batch_id").distinct().count()
    assert snapshots >= 3


def test_status_stream_with_replays(spark):
    from stratum.plans.stream_jobs import _statuses

    src = data_dir("odd")
    root = job_dir(spark, "test_stream_status", fresh=True)
    os.makedirs(f"{root}/in")
    # Delivered out of order: the later half of the log first, then the earlier half, then
    # a file repeating every third row.
    for name, where in [("a", "seq >= 4000"), ("b", "seq < 4000"), ("c", "seq % 3 = 0")]:
        duckdb.sql(f"COPY (SELECT * FROM '{src}/txn_log.parquet' WHERE {where}) TO '{root}/in/{name}.parquet' (FORMAT parquet)")
        time.sleep(1.1)
    stream = table_stream(spark, f"{root}/in", read_table(spark, src, "txn_log").schema, max_files=1)
    got = jobs.track_status(stream, f"{root}/out", f"{root}/ck", _statuses)
    assert bag(got.collect()) == bag(vj.commit_status(spark, src).collect())
    assert spark.read.parquet(f"{root}/out/status").select("batch_id").distinct().count() == 3


def test_range_filter_state_survives_restart(spark):
    from stratum.operators import ranges
    from stratum.plans import range_jobs as rj
    from stratum.sources.arrivals import range_bounds

    src = data_dir("odd")
    root = job_dir(spark, "test_stream_range", fresh=True)
    schema = read_table(spark, src, "arrival_log").schema
    _stage(src, "arrival_log", f"{root}/in", [10000])
    spec = rj.filter_spec(fj._arrivals(spark, src))
    jobs.range_filter_stream(table_stream(spark, f"{root}/in", schema, max_files=1), spec, f"{root}/out", f"{root}/ck")
    # The rest of the log arrives after a stop; the restarted query keeps the earlier state.
    duckdb.sql(f"COPY (SELECT * FROM '{src}/arrival_log.parquet' WHERE seq >= 20000) TO '{root}/in/late.parquet' (FORMAT parquet)")
    filt = jobs.range_filter_stream(table_stream(spark, f"{root}/in", schema, max_files=1), spec, f"{root}/out", f"{root}/ck")
    probes = range_bounds(read_table(spark, src, "range_probes"))
    got = ranges.range_filter_probe(probes, filt, spec)
    assert bag(got.collect()) == bag(rj.range_answers(spark, src).select("qid", "answer").collect())


def test_stream_reads_a_table_of_several_files(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("arrival_log", "range_probes"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for base in (source, str(tmp_path)):
        answers = {r.qid: r.answer for r in stream_jobs.stream_range_filter(spark, base).collect()}
        assert answers == {r.qid: r.answer for r in range_jobs.range_answers(spark, base).collect()}
