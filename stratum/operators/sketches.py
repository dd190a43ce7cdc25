"""Bloom filters and Count-Min tables kept as ordinary DataFrames.

A Bloom filter is the table ``(word, bits)``: 64 filter bits per row, only words with a set
bit present. A Count-Min table is ``(row, cell, n)``. Building either is an ``explode`` of
hash positions followed by a grouped ``bit_or`` or ``count``; both combine map-side, so the
shuffle carries at most one row per word or cell and partition, whatever the skew of the
keys. Probing is an equi-join on the word or cell, so a filter of any size is probed without
collecting it; the Count-Min table has ``depth * width`` rows, a bound fixed by its
parameters, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.hashing import BloomSpec, CountMinSpec
from stratum.functions.integers import floor_div, shift_left
from stratum.operators.prefix import asof_agg

WORD_BITS = 64
# Largest Count-Min table (in counters) broadcast to the probing tasks.
MAX_BROADCAST_CELLS = 1 << 20


def _word_bit(pos: Column) -> tuple[Column, Column]:
    return floor_div(pos, WORD_BITS).alias("word"), F.pmod(pos, F.lit(WORD_BITS)).cast("int").alias("bit")


def bloom_build(keys: DataFrame, key: str, spec: BloomSpec, by: Sequence[str] = ()) -> DataFrame:
    """Filter ``(by..., word, bits)`` holding every non-null ``key``; one filter per ``by`` group."""
    by = list(by)
    distinct = keys.filter(F.col(key).isNotNull()).select(*by, key).distinct()
    pos = distinct.select(*by, F.explode(spec.positions(F.col(key))).alias("pos"))
    word, bit = _word_bit(F.col("pos"))
    return (
        pos.select(*by, word, bit)
        .groupBy(*by, "word")
        .agg(F.bit_or(shift_left(F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    )


def bloom_merge(filters: DataFrame) -> DataFrame:
    """Union of filters with the same spec given as one table of ``(word, bits)`` rows."""
    return filters.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def bloom_probe(probes: DataFrame, key: str, ids: Sequence[str], filt: DataFrame, spec: BloomSpec) -> DataFrame:
    """``ids, maybe_present`` per probe; null when the key is null."""
    ids = list(ids)
    pos = probes.filter(F.col(key).isNotNull()).select(*ids, F.explode(spec.positions(F.col(key))).alias("pos"))
    word, bit = _word_bit(F.col("pos"))
    hits = (
        pos.select(*ids, word, bit)
        .join(filt, "word", "left")
        .groupBy(*ids)
        .agg(F.bool_and(F.coalesce(F.bit_get("bits", F.col("bit")) == 1, F.lit(False))).alias("maybe_present"))
    )
    return probes.select(*ids).join(hits, ids, "left")


def bloom_first_seen(events: DataFrame, key: str, spec: BloomSpec, pos_col: str = "seq") -> DataFrame:
    """For each filter bit that is ever set, the first position setting it: ``(pos, first)``.

    With it a filter "as of time t" is the set of bits whose ``first < t``, so probes at many
    different times are answered from one table.
    """
    first_per_key = events.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(pos_col).alias("at"))
    return (
        first_per_key.select("at", F.explode(spec.positions(F.col(key))).alias("pos"))
        .groupBy("pos")
        .agg(F.min("at").alias("first"))
    )


def bloom_probe_asof(probes: DataFrame, key: str, ids: Sequence[str], first_seen: DataFrame,
                     spec: BloomSpec, at: str = "t") -> DataFrame:
    """``ids, maybe_present`` using only events before each probe's ``at``."""
    ids = list(ids)
    pos = probes.filter(F.col(key).isNotNull()).select(*ids, at, F.explode(spec.positions(F.col(key))).alias("pos"))
    hits = (
        pos.join(first_seen, "pos", "left")
        .groupBy(*ids)
        .agg(F.bool_and(F.coalesce(F.col("first") < F.col(at), F.lit(False))).alias("maybe_present"))
    )
    return probes.select(*ids).join(hits, ids, "left")


def count_min_build(events: DataFrame, key: str, spec: CountMinSpec, by: Sequence[str] = ()) -> DataFrame:
    """Count-Min table ``(by..., row, cell, n)`` counting every row with a non-null key."""
    by = list(by)
    per_key = events.filter(F.col(key).isNotNull()).groupBy(*by, key).agg(F.count(F.lit(1)).alias("k_n"))
    return (
        per_key.select(*by, "k_n", F.explode(spec.cells(F.col(key))).alias("c"))
        .groupBy(*by, F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
        .agg(F.sum("k_n").alias("n"))
    )


def count_min_merge(tables: DataFrame) -> DataFrame:
    """Sum of Count-Min tables with the same spec given as one table of rows."""
    return tables.groupBy("row", "cell").agg(F.sum("n").alias("n"))


def count_min_estimate(probes: DataFrame, key: str, ids: Sequence[str], table: DataFrame,
                       spec: CountMinSpec) -> DataFrame:
    """``ids, estimate``: the smallest of the key's counters; null when the key is null."""
    ids = list(ids)
    cells = probes.filter(F.col(key).isNotNull()).select(*ids, F.explode(spec.cells(F.col(key))).alias("c"))
    est = (
        cells.select(*ids, F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
        .join(F.broadcast(table) if spec.depth * spec.width <= MAX_BROADCAST_CELLS else table, ["row", "cell"], "left")
        .groupBy(*ids)
        .agg(F.min(F.coalesce("n", F.lit(0))).cast("long").alias("estimate"))
    )
    return probes.select(*ids).join(est, ids, "left")


def count_min_estimate_asof(events: DataFrame, key: str, probes: DataFrame, ids: Sequence[str],
                            spec: CountMinSpec, at: str = "t", pos_col: str = "seq") -> DataFrame:
    """``ids, estimate`` from a Count-Min table of only the events before each probe's ``at``."""
    ids = list(ids)
    ev = events.filter(F.col(key).isNotNull()).select(
        F.col(pos_col).alias("seq"), F.explode(spec.cells(F.col(key))).alias("c")
    ).select("seq", F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
    req = probes.filter(F.col(key).isNotNull()).select(*ids, F.col(at).alias("t"), F.explode(spec.cells(F.col(key))).alias("c"))
    req = req.select(*ids, "t", F.col("c.row").alias("row"), F.col("c.cell").alias("cell"), F.col("c.row").alias("req_row"))
    counts = asof_agg(ev, req, ["row", "cell"], [*ids, "req_row"], F.lit(1).cast("long"), "sum")
    est = counts.groupBy(*ids).agg(F.min("value").cast("long").alias("estimate"))
    return probes.select(*ids).join(est, ids, "left")


def check_budget(bloom: BloomSpec, cm: CountMinSpec, budget_bytes: int) -> None:
    """Refuse a configuration whose filter bytes plus counter bytes exceed the budget."""
    used = bloom.n_bytes + cm.n_bytes
    if used > budget_bytes:
        raise ValueError(f"summary needs {used} bytes, over the budget of {budget_bytes}")


def count_min_chunks(events: DataFrame, key: str, spec: CountMinSpec, chunk: int, pos_col: str = "seq") -> DataFrame:
    """Count-Min counters per chunk of positions: ``(row, cell, ch, n)``.

    Summed over ``ch < c`` they give the table of every event before chunk ``c``; the table
    has at most ``depth * width`` rows per chunk and merges by ``sum``.
    """
    per_key = (
        events.filter(F.col(key).isNotNull())
        .groupBy(key, floor_div(F.col(pos_col), chunk).alias("ch"))
        .agg(F.count(F.lit(1)).alias("k_n"))
    )
    return (
        per_key.select("ch", "k_n", F.explode(spec.cells(F.col(key))).alias("c"))
        .groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell"), "ch")
        .agg(F.sum("k_n").alias("n"))
    )


def count_min_estimate_from_chunks(chunks: DataFrame, recent: DataFrame, key: str, probes: DataFrame,
                                   ids: Sequence[str], spec: CountMinSpec, chunk: int, at: str = "t",
                                   pos_col: str = "seq") -> DataFrame:
    """As-of Count-Min estimate from stored chunk counters plus the raw events of the probes'
    own chunks (``recent``): ``ids, estimate``.

    Both are running sums along the positions, over the chunks of a cell and over the events of one
    chunk. So a probe is never paired with each event or chunk before it.
    """
    ids = list(ids)
    cell = [F.col("c.row").alias("row"), F.col("c.cell").alias("cell")]
    req = probes.filter(F.col(key).isNotNull()).select(
        *ids, F.col(at).alias("_pos"), floor_div(F.col(at), chunk).alias("_ch"), F.explode(spec.cells(F.col(key))).alias("c")
    ).select(*ids, "_pos", "_ch", *cell)
    asked = req.select("row", "cell", "_ch").distinct()
    earlier_chunks = Window.partitionBy("row", "cell").orderBy("_ch").rangeBetween(Window.unboundedPreceding, -1)
    before = (
        chunks.select("row", "cell", F.col("ch").alias("_ch"), "n")
        .unionByName(asked.withColumn("n", F.lit(None).cast("long")))
        .withColumn("before", F.sum("n").over(earlier_chunks))
        .filter(F.col("n").isNull())
        .select("row", "cell", "_ch", "before")
    )
    ev = (
        recent.filter(F.col(key).isNotNull())
        .select(key, F.col(pos_col).alias("_pos"), floor_div(F.col(pos_col), chunk).alias("_ch"))
        .join(asked.select("_ch").distinct(), "_ch", "left_semi")
        .select("_pos", "_ch", F.explode(spec.cells(F.col(key))).alias("c"))
        .select("_pos", "_ch", *cell, F.lit(1).alias("n"))
    )
    earlier_events = Window.partitionBy("row", "cell", "_ch").orderBy("_pos").rangeBetween(Window.unboundedPreceding, -1)
    within = (
        req.withColumn("n", F.lit(None).cast("int"))
        .unionByName(ev, allowMissingColumns=True)
        .withColumn("within", F.sum("n").over(earlier_events))
        .filter(F.col("n").isNull())
    )
    total = F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))
    est = within.join(before, ["row", "cell", "_ch"]).groupBy(*ids).agg(F.min(total).cast("long").alias("estimate"))
    return probes.select(*ids).join(est, ids, "left")
