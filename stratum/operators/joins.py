"""Equi-joins with a bit-filter pre-pass.

The build side's keys are summarised as a bit filter, the filter is shipped to the probe
side and probe rows whose key misses it are dropped before the join's exchange. The filter
is either a fixed number of buckets with one hash (``pmod(key, buckets)``) or a Bloom filter
sized for a false-positive rate. Its table has at most ``buckets / 64`` rows, a bound set by
its parameters, so it is broadcast. The reduction only removes rows that cannot match, so
the reduced join always equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.hashing import BloomSpec
from stratum.functions.integers import floor_div, shift_left
from stratum.operators import sketches

WORD_BITS = 64
# Largest filter (in 64-bit words, 8 MiB) shipped to every task as a broadcast; a larger
# one is joined by shuffle instead.
MAX_BROADCAST_WORDS = 1 << 20


def _shipped(filt: DataFrame, buckets: int) -> DataFrame:
    """The filter marked for broadcast when its parameters bound it under the limit."""
    return F.broadcast(filt) if (buckets + WORD_BITS - 1) // WORD_BITS <= MAX_BROADCAST_WORDS else filt


def equi_join(r: DataFrame, s: DataFrame, key: str = "b") -> DataFrame:
    """Inner bag join of ``r`` and ``s`` on ``key``; null keys match nothing."""
    return r.join(s, key, "inner").select(*r.columns, *[c for c in s.columns if c != key])


def bucket_filter(keys: DataFrame, key: str, buckets: int) -> DataFrame:
    """Filter ``(word, bits)`` with bucket ``pmod(key, buckets)`` set for every non-null key."""
    pos = F.pmod(F.col(key).cast("long"), F.lit(buckets).cast("long"))
    return (
        keys.filter(F.col(key).isNotNull())
        .select(floor_div(pos, WORD_BITS).alias("word"), F.pmod(pos, F.lit(WORD_BITS)).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(shift_left(F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    )


def bucket_reduce(s: DataFrame, key: str, filt: DataFrame, buckets: int) -> DataFrame:
    """Rows of ``s`` with a non-null key whose bucket is set in ``filt``."""
    pos = F.pmod(F.col(key).cast("long"), F.lit(buckets).cast("long"))
    probe = s.filter(F.col(key).isNotNull()).withColumn("_pos", pos)
    return (
        probe.withColumn("word", floor_div(F.col("_pos"), WORD_BITS))
        .join(_shipped(filt, buckets), "word")
        .filter(F.bit_get("bits", F.pmod(F.col("_pos"), F.lit(WORD_BITS)).cast("int")) == 1)
        .select(*s.columns)
    )


def with_bucket_pass(s: DataFrame, key: str, filt: DataFrame, buckets: int) -> DataFrame:
    """Every row of ``s`` plus ``passed``: its key is non-null and its bucket is set."""
    pos = F.pmod(F.col(key).cast("long"), F.lit(buckets).cast("long"))
    probe = s.withColumn("_pos", pos).withColumn("word", floor_div(F.col("_pos"), WORD_BITS))
    passed = F.coalesce(F.bit_get("bits", F.pmod(F.col("_pos"), F.lit(WORD_BITS)).cast("int")) == 1, F.lit(False))
    return probe.join(_shipped(filt, buckets), "word", "left").select(*s.columns, passed.alias("passed"))


def bloom_reduce(s: DataFrame, key: str, filt: DataFrame, spec: BloomSpec) -> DataFrame:
    """Rows of ``s`` with a non-null key that pass the Bloom filter ``filt``.

    The filter is tested once per distinct key (a map-side combined aggregation), and the
    passing keys are semi-joined back, so a hot key is hashed once, not once per row.
    """
    keys = s.filter(F.col(key).isNotNull()).select(key).distinct()
    passing = sketches.bloom_probe(keys, key, [key], filt, spec).filter("maybe_present").select(key)
    return s.join(passing, key, "left_semi")


def with_matched(rows: DataFrame, build: DataFrame, key: str = "b") -> DataFrame:
    """``rows`` plus ``matched``: whether ``build`` holds the row's key (no row is multiplied)."""
    keys = build.filter(F.col(key).isNotNull()).select(key).distinct().withColumn("matched", F.lit(True))
    return rows.join(keys, key, "left").select(*rows.columns, F.coalesce("matched", F.lit(False)).alias("matched"))
