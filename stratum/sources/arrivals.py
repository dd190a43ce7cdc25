"""Arrival logs and probe tables.

The arrival log is a table ``(seq, src_ip, ...)`` whose ``seq`` is the stream clock. Rows that
share a ``seq`` are copies of one arrival, so each arrival counts once. Invalid addresses are
kept out of the clean table and can be written to a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.addresses import parse_ipv4, with_ipv4
from stratum.operators.prefix import dealt
from stratum.session import shared_dir


def keyed_arrivals(log: DataFrame) -> DataFrame:
    """One row per distinct seq: ``seq, src_ip`` (as stored), ``valid, addr, octet``.

    Rows sharing a seq are copies, so a distinct over ``(seq, src_ip)`` is a hash aggregation
    that yields one row per seq.
    """
    one = log.select("seq", "src_ip").distinct()
    return with_ipv4(one, "src_ip", valid="valid").select("seq", "src_ip", "valid", "addr", "octet")


def clean_arrivals(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid arrivals once per seq: ``seq, src_ip`` (trimmed), ``addr, octet`` and ``extra``.

    The address is parsed before the de-duplicating shuffle, so only narrow, typed rows are
    exchanged; the shuffle is keyed on ``seq``, which no hot address can skew. Invalid rows
    are dropped after it (a filter there is not pushed below the parse, which would parse
    twice).
    """
    parsed = with_ipv4(log.select("seq", *extra, "src_ip"), "src_ip").select(
        "seq", F.trim("src_ip").alias("src_ip"), "addr", "octet", *extra
    )
    return parsed.dropDuplicates(["seq"]).filter(F.col("addr").isNotNull())


def arrival_keys(log: DataFrame, extra: tuple[str, ...] = (), piece: Column | None = None) -> DataFrame:
    """Valid arrivals once per seq as numbers only: ``seq, addr, octet`` and ``extra``
    (fixed-width columns such as ``recv_ts``).

    Rows sharing a seq are copies, so ``max`` picks their common value. They are dealt out by
    seq, to as many tasks as the length of the log asks for, or by ``piece``, a value of the seq
    that is kept as a column.
    """
    parsed = with_ipv4(log.select("seq", "src_ip", *extra), "src_ip").select("seq", "addr", "octet", *extra)
    by = ["seq"]
    if piece is not None:
        parsed, by = parsed.withColumn("piece", piece), ["piece", "seq"]
    return (
        dealt(parsed, log.count(), by[0])
        .groupBy(*by)
        .agg(F.max("addr").alias("addr"), F.max("octet").alias("octet"), *[F.max(c).alias(c) for c in extra])
        .filter(F.col("addr").isNotNull())
    )


def arrival_addresses(log: DataFrame, *by: str) -> DataFrame:
    """``by..., addr``: the distinct valid addresses. Each text is parsed once, however often it
    arrived; the texts are stored first, as a later filter on the address would parse them earlier."""
    shared_dir(log.sparkSession)
    texts = log.select(*by, "src_ip").distinct().checkpoint()
    return with_ipv4(texts, "src_ip").select(*by, "addr").filter("addr is not null").distinct()


def quarantined_arrivals(log: DataFrame) -> DataFrame:
    """Arrivals whose address is null, blank or malformed: ``seq, src_ip``, once per seq."""
    return keyed_arrivals(log).filter(~F.col("valid")).select("seq", "src_ip")


def ingest_arrivals(log: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean arrivals and the quarantine as Parquet tables below ``out_dir``.

    Both are overwritten, so a re-run replaces the earlier result. Returns the clean table as
    read back from storage.
    """
    spark = log.sparkSession
    clean_arrivals(log).write.mode("overwrite").parquet(f"{out_dir}/arrivals")
    quarantined_arrivals(log).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/arrivals")


PROBE_COLUMNS = ("kind", "qid", "t", "addr", "octet", "w1", "lo", "hi", "valid")


def probe_table(window_probes: DataFrame, freq_probes: DataFrame, range_probes: DataFrame,
                max_window: int = 10000) -> DataFrame:
    """The three probe layouts as one typed table.

    Window probes need a valid address and ``w1`` in ``[0, max_window]``, frequency probes a
    valid address, range probes valid bounds with ``lo <= hi``.
    """
    wp = window_probes.select("qid", "t", "w1", parse_ipv4(F.col("ip")).alias("p"))
    w = wp.select(
        F.lit("window").alias("kind"), "qid", "t", F.col("p.addr").alias("addr"),
        F.col("p.octet").alias("octet"), "w1", F.lit(None).cast("long").alias("lo"),
        F.lit(None).cast("long").alias("hi"),
        (F.col("p.valid") & F.coalesce(F.col("w1").between(0, max_window), F.lit(False))).alias("valid"),
    )
    fp = freq_probes.select("qid", "t", parse_ipv4(F.col("ip")).alias("p"))
    f = fp.select(
        F.lit("frequency").alias("kind"), "qid", "t", F.col("p.addr").alias("addr"),
        F.col("p.octet").alias("octet"), F.lit(None).cast("int").alias("w1"),
        F.lit(None).cast("long").alias("lo"), F.lit(None).cast("long").alias("hi"),
        F.col("p.valid").alias("valid"),
    )
    r = range_bounds(range_probes).select(
        F.lit("range").alias("kind"), "qid", F.lit(None).cast("long").alias("t"),
        F.lit(None).cast("long").alias("addr"), F.lit(None).cast("int").alias("octet"),
        F.lit(None).cast("int").alias("w1"), "lo", "hi", "valid",
    )
    return w.unionByName(f).unionByName(r)


def range_bounds(range_probes: DataFrame) -> DataFrame:
    """``qid, lo, hi, valid`` for range probes; ``valid`` means both bounds parse and lo <= hi."""
    rp = range_probes.select("qid", "lo_ip", "hi_ip")
    rp = with_ipv4(with_ipv4(rp, "lo_ip", addr="lo", octet=None), "hi_ip", addr="hi", octet=None)
    return rp.select("qid", "lo", "hi").withColumn("valid", F.coalesce(F.col("lo") <= F.col("hi"), F.lit(False)))
