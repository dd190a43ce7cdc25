"""Streaming jobs over the table folder: each source table is read as a file stream.

Each call starts its stream anew in folders of its own, so a result never mixes with that of
other tables, of changed ones or of other code. To resume a stream, call the functions of
:mod:`stratum.streaming.jobs` with the same output and checkpoint folders and the same sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.functions.addresses import with_ipv4
from stratum.operators import ranges
from stratum.plans import frequency_jobs, range_jobs, version_jobs
from stratum.session import job_dir
from stratum.sources.arrivals import arrival_addresses, range_bounds
from stratum.sources.tables import read_table
from stratum.streaming import jobs, window_state
from stratum.streaming.runner import table_stream

#: Files that a micro-batch takes, so that a long log passes in pieces.
FILES_PER_BATCH = 1000


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """New output and checkpoint folders of a streaming job."""
    root = job_dir(spark, name, fresh=True)
    return f"{root}/out", f"{root}/checkpoint"


def _stream(spark: SparkSession, base: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    # A pattern, even one that fits a single name, takes a table that is a file or a folder of them.
    path = f"{base.rstrip('/')}/{{{name}}}.parquet"
    return table_stream(spark, path, read_table(spark, base, name).schema, max_files=max_files)


def stream_arrival_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The arrival log ingested as a stream into a clean table, exactly once."""
    out, ck = _dirs(spark, "stream_arrival_ingest")
    return jobs.ingest_arrivals(_stream(spark, base, "arrival_log"), out, ck)


def version_table_merge(spark: SparkSession, base: str) -> DataFrame:
    """The change log streamed into a version table upserted per micro-batch."""
    out, ck = _dirs(spark, "version_table_merge")
    return jobs.merge_versions(_stream(spark, base, "txn_log"), out, ck)


def _statuses(log: DataFrame) -> DataFrame:
    log = log.dropDuplicates(["seq"]).cache()
    return version_jobs.statuses(log, version_jobs.edges(log, version_jobs.resolved_ops(log)))


def stream_commit_status(spark: SparkSession, base: str) -> DataFrame:
    """Transaction statuses kept current while the change log streams in."""
    out, ck = _dirs(spark, "stream_commit_status")
    return jobs.track_status(_stream(spark, base, "txn_log"), out, ck, _statuses)


def stream_range_filter(spark: SparkSession, base: str) -> DataFrame:
    """Range filter kept as streaming state; range probes answered after the stream."""
    out, ck = _dirs(spark, "stream_range_filter")
    spec = range_jobs.filter_spec(arrival_addresses(read_table(spark, base, "arrival_log")))
    filt = jobs.range_filter_stream(_stream(spark, base, "arrival_log"), spec, out, ck)
    return ranges.range_filter_probe(range_bounds(read_table(spark, base, "range_probes")), filt, spec)


def stream_jumping_window(spark: SparkSession, base: str) -> DataFrame:
    """Window probes answered as the arrival stream passes their time."""
    out, ck = _dirs(spark, "stream_jumping_window")
    return jobs.window_stream(
        _stream(spark, base, "arrival_log"), _stream(spark, base, "window_probes"), out, ck
    ).select("qid", "t", "octet", "estimate")


def stream_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Frequency probes answered as of their time from the filter-gated Count-Min summary."""
    out, ck = _dirs(spark, "stream_frequency")
    bloom, cm = frequency_jobs.summary_specs(arrival_addresses(read_table(spark, base, "arrival_log")))
    return jobs.frequency_stream(
        _stream(spark, base, "arrival_log"), _stream(spark, base, "freq_probes"), bloom, cm, out, ck
    ).select("qid", "estimate")


def window_state_size(spark: SparkSession, arrivals: DataFrame) -> DataFrame:
    """How many counters the window over a stream of ``seq, src_ip, day`` keeps after each batch."""
    return window_state.window_state_sizes(arrivals, *_dirs(spark, "window_state_size"))


def window_corrections(spark: SparkSession, arrivals: DataFrame, probes: DataFrame) -> DataFrame:
    """Window probes answered while arrivals stream in, and answered anew when late rows change them."""
    probes = with_ipv4(probes.select("qid", "t", "w1", "ip"), "ip", addr="_addr").select("qid", "t", "w1", "octet")
    return jobs.corrected_windows(arrivals, probes, *_dirs(spark, "window_corrections"))
