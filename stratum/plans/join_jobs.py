"""Join jobs over ``rel_r(a, b)`` and ``rel_s(b, c)``.

The bucket filter has 10,000 buckets and one hash, ``b`` modulo 10,000 taken non-negative;
the sized filter is a Bloom filter for a 10% false-positive rate on rel_r's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.hashing import BloomSpec
from stratum.operators import joins, sketches
from stratum.session import job_dir
from stratum.sources.tables import read_table

# Bucket filter of the bit-filter join: number of buckets and its size in bytes.
BUCKETS = 10000
FILTER_BYTES = BUCKETS // 8
# The sized filter lets at most a tenth of the absent keys pass. It is sized for less, as a real
# rate scatters around its mean.
SIZED_FP = 0.025


def _rs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "rel_r"), read_table(spark, base, "rel_s")


def equi_join(spark: SparkSession, base: str) -> DataFrame:
    """Inner bag join of rel_r and rel_s on b."""
    r, s = _rs(spark, base)
    return joins.equi_join(r, s, "b")


def bloom_semi_reduce(spark: SparkSession, base: str) -> DataFrame:
    """rel_s rows passing the 10,000-bucket filter of rel_r's keys, with an exact matched flag."""
    r, s = _rs(spark, base)
    reduced = joins.bucket_reduce(s, "b", joins.bucket_filter(r, "b", BUCKETS), BUCKETS)
    return joins.with_matched(reduced, r, "b")


def bloom_join_stats(spark: SparkSession, base: str) -> DataFrame:
    """What the bucket filter costs and saves on rel_s, as one row."""
    r, s = _rs(spark, base)
    filt = joins.bucket_filter(r, "b", BUCKETS).cache()
    flagged = joins.with_matched(joins.with_bucket_pass(s, "b", filt, BUCKETS), r, "b")
    bits_set = filt.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0))).first()[0]
    return flagged.agg(
        F.count(F.lit(1)).alias("probe_rows"),
        F.count_if("passed").alias("passed_rows"),
        F.count_if("matched").alias("matched_rows"),
        F.count_if(F.col("passed") & ~F.col("matched")).alias("false_positive_rows"),
    ).select(
        "probe_rows", "passed_rows", "matched_rows", "false_positive_rows",
        F.lit(bits_set).cast("long").alias("bits_set"), F.lit(FILTER_BYTES).cast("long").alias("filter_bytes"),
    )


def sized_bloom_semi_reduce(spark: SparkSession, base: str) -> DataFrame:
    """rel_s rows passing a Bloom filter of rel_r's keys that lets at most a tenth of the absent keys pass."""
    r, s = _rs(spark, base)
    spec = BloomSpec.sized(r.filter(F.col("b").isNotNull()).select("b").distinct().count(), SIZED_FP)
    filt = sketches.bloom_build(r, "b", spec)
    return joins.with_matched(joins.bloom_reduce(s, "b", filt, spec), r, "b")


def bloom_join(spark: SparkSession, base: str) -> DataFrame:
    """Join of rel_r and rel_s computed over the bucket-filter-reduced rel_s."""
    r, s = _rs(spark, base)
    reduced = joins.bucket_reduce(s, "b", joins.bucket_filter(r, "b", BUCKETS), BUCKETS)
    return joins.equi_join(r, reduced, "b")


def bloom_join_report(spark: SparkSession, base: str) -> DataFrame:
    """Join after the bucket-filter reduction; joined rows and a report are written."""
    out = job_dir(spark, "bloom_join_report")
    r, s = _rs(spark, base)
    filt = joins.bucket_filter(r, "b", BUCKETS)
    reduced = joins.bucket_reduce(s, "b", filt, BUCKETS)
    joins.equi_join(r, reduced, "b").write.mode("overwrite").parquet(f"{out}/joined")
    reduced.agg(F.count(F.lit(1)).alias("passed_rows")).select(
        F.lit(FILTER_BYTES).cast("long").alias("filter_bytes"), "passed_rows"
    ).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/joined")


EQUI_JOIN_SQL = "SELECT r.a, r.b, s.c FROM rel_r r JOIN rel_s s ON r.b = s.b"

BUCKET_REDUCE_SQL = """
WITH f AS (SELECT DISTINCT (b::BIGINT % 10000 + 10000) % 10000 AS k FROM rel_r WHERE b IS NOT NULL)
SELECT s.b, s.c, EXISTS (SELECT 1 FROM rel_r r WHERE r.b = s.b) AS matched
FROM rel_s s WHERE s.b IS NOT NULL AND (s.b::BIGINT % 10000 + 10000) % 10000 IN (SELECT k FROM f)
"""

BUCKET_STATS_SQL = """
WITH f AS (SELECT DISTINCT (b::BIGINT % 10000 + 10000) % 10000 AS k FROM rel_r WHERE b IS NOT NULL),
p AS (SELECT s.b, EXISTS (SELECT 1 FROM rel_r r WHERE r.b = s.b) AS matched FROM rel_s s
      WHERE s.b IS NOT NULL AND (s.b::BIGINT % 10000 + 10000) % 10000 IN (SELECT k FROM f))
SELECT (SELECT count(*) FROM rel_s) AS probe_rows, (SELECT count(*) FROM p) AS passed_rows,
       (SELECT count(*) FROM p WHERE matched) AS matched_rows,
       (SELECT count(*) FROM p WHERE NOT matched) AS false_positive_rows,
       (SELECT count(*) FROM f) AS bits_set, 1250::BIGINT AS filter_bytes
"""
