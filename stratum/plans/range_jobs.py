"""Range jobs over the arrival log: covers, exact answers and the range filter.

The filter's false-positive target is 0.1 per range; it is sized on the real number of
distinct valid addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.integers import shift_left
from stratum.operators import ranges
from stratum.plans.sql_fragments import ARRIVALS_CTE, duck_ip
from stratum.session import job_dir
from stratum.sources.arrivals import arrival_addresses, arrival_keys, range_bounds
from stratum.sources.tables import read_table
from stratum.sources.text import ordered_line, write_line

# Target false-positive rate of a range answer.
RANGE_FP = 0.1


def _arrivals(spark: SparkSession, base: str) -> DataFrame:
    return arrival_keys(read_table(spark, base, "arrival_log"))


def _ranges(spark: SparkSession, base: str) -> DataFrame:
    return range_bounds(read_table(spark, base, "range_probes"))


def filter_spec(arrivals: DataFrame) -> ranges.RangeFilterSpec:
    return ranges.RangeFilterSpec.sized(arrivals.select("addr").distinct().count(), RANGE_FP)


def range_filter_build(spark: SparkSession, base: str) -> DataFrame:
    """Range filter of all arrival addresses: level, word, bits, hashed (whether the level is hashed)."""
    arr = _arrivals(spark, base)
    spec = filter_spec(arr)
    return ranges.range_filter_build(arr, spec).withColumn("hashed", F.col("level") < spec.exact_from)


def range_filter_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per level of the range filter: whether it is hashed, its bits, hashes and bytes, and
    the words the built filter actually holds."""
    arr = _arrivals(spark, base)
    spec = filter_spec(arr)
    used = ranges.range_filter_build(arr, spec).groupBy("level").agg(F.count(F.lit(1)).alias("words_used"))
    levels = spark.range(ranges.LEVELS).select(F.col("id").cast("int").alias("level"))
    hashed = F.col("level") < spec.exact_from
    bits = F.when(hashed, F.lit(spec.bloom.m)).otherwise(shift_left(F.lit(1).cast("long"), 32 - F.col("level")))
    return levels.join(used, "level", "left").select(
        "level", hashed.alias("hashed"), bits.cast("long").alias("bits"),
        F.when(hashed, F.lit(spec.bloom.k)).otherwise(F.lit(1)).alias("hashes"),
        ((bits + 7) / 8).cast("long").alias("bytes"), F.coalesce("words_used", F.lit(0)).cast("long").alias("words_used"),
    )


def range_cover(spark: SparkSession, base: str) -> DataFrame:
    """Minimal aligned power-of-two blocks tiling each valid range probe."""
    return ranges.cover(_ranges(spark, base)).select("qid", F.col("level").cast("int"), "block")


def heavy_address_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Address blocks that send at least 1% of all arrivals beyond what heavier blocks inside them
    explain: level, block, n, rest."""
    return ranges.heavy_blocks(_arrivals(spark, base), most=100)


def silent_address_blocks(spark: SparkSession, base: str) -> DataFrame:
    """The fewest address blocks that hold all addresses from which nothing arrived: level, block."""
    return ranges.silent_blocks(_arrivals(spark, base))


def exact_range_exists(spark: SparkSession, base: str) -> DataFrame:
    """Whether some arrival address lies in each range, exactly."""
    rng = _ranges(spark, base)
    ex = ranges.exact_exists(rng, _arrivals(spark, base))
    return rng.join(ex, "qid").select("qid", "lo", "hi", "exists")


def range_answers(spark: SparkSession, base: str) -> DataFrame:
    """Range filter answer per probe: qid, lo, hi, answer."""
    arr = _arrivals(spark, base)
    spec = filter_spec(arr)
    filt = ranges.range_filter_build(arr, spec)
    rng = _ranges(spark, base)
    return rng.join(ranges.range_filter_probe(rng, filt, spec), "qid").select("qid", "lo", "hi", "answer")


def range_probe_answers(spark: SparkSession, base: str) -> DataFrame:
    """Filter answers, also written as one line of 1 and 0 in qid order."""
    answers = range_answers(spark, base).cache()
    write_line(ordered_line(answers, "qid", F.col("answer").cast("int")), job_dir(spark, "range_probe_answers") + "/line")
    return answers


def range_filter_error_rate(spark: SparkSession, base: str) -> DataFrame:
    """False positives of the range filter against exact answers, over all valid ranges."""
    arr = _arrivals(spark, base)
    spec = filter_spec(arr)
    rng = _ranges(spark, base)
    exact = ranges.exact_exists(rng, arr)
    approx = ranges.range_filter_probe(rng, ranges.range_filter_build(arr, spec), spec)
    j = rng.filter("valid").join(exact, "qid").join(approx, "qid")
    stats = j.agg(
        F.count(F.lit(1)).alias("valid_ranges"),
        F.count_if("exists").alias("true_ranges"),
        F.count_if("answer").alias("filter_true"),
        F.count_if(F.col("exists") & ~F.col("answer")).alias("false_negatives"),
    )
    fp = F.col("filter_true") - (F.col("true_ranges") - F.col("false_negatives"))
    empty = F.col("valid_ranges") - F.col("true_ranges")
    return stats.select(
        "valid_ranges", "true_ranges", "filter_true", "false_negatives", fp.alias("false_positives"),
        F.when(empty > 0, fp / empty).cast("double").alias("fp_rate"),
    )


def range_filter_merge(spark: SparkSession, base: str) -> DataFrame:
    """Daily range filters written, merged into one and probed: qid, answer."""
    out = job_dir(spark, "range_filter_merge")
    arr = arrival_addresses(read_table(spark, base, "arrival_log").withColumn("day", F.to_date("recv_ts")), "day").checkpoint()
    spec = filter_spec(arr)
    ranges.range_filter_build(arr, spec, by=("day",)).write.mode("overwrite").partitionBy("day").parquet(f"{out}/daily")
    merged = ranges.range_filter_merge(spark.read.parquet(f"{out}/daily").select("level", "word", "bits"))
    merged.write.mode("overwrite").parquet(f"{out}/merged")
    return ranges.range_filter_probe(_ranges(spark, base), spark.read.parquet(f"{out}/merged"), spec)


def exact_range_line(spark: SparkSession, base: str) -> DataFrame:
    """Exact answers as one line of 1 and 0 in qid order: line, n_answers."""
    rng = _ranges(spark, base)
    ex = ranges.exact_exists(rng, _arrivals(spark, base))
    line = ordered_line(ex, "qid", F.col("exists").cast("int"))
    return line.select("line", F.lit(rng.count()).cast("long").alias("n_answers"))


def ordered_answers_sink(spark: SparkSession, base: str) -> DataFrame:
    """Exact range answers written as a one-line text file; returns that line and its count."""
    path = job_dir(spark, "ordered_answers_sink") + "/line"
    result = exact_range_line(spark, base).cache()
    write_line(result, path)
    return result


_LV, _LA, _LO = duck_ip("lo_ip")
_HV, _HA, _HO = duck_ip("hi_ip")

_RANGES_CTE = f"ranges AS (SELECT qid, {_LA} AS lo, {_HA} AS hi FROM range_probes)"

RANGE_COVER_SQL = f"""
WITH {_RANGES_CTE},
lv AS (SELECT qid, lo, hi, j FROM ranges, range(0, 33) t(j) WHERE lo <= hi),
ab AS (SELECT qid, j, (lo + (1::BIGINT << j) - 1) >> j AS a, (hi + 1) >> j AS b FROM lv)
SELECT qid, j::INTEGER AS level, a AS block FROM ab WHERE a < b AND a % 2 = 1
UNION ALL
SELECT qid, j::INTEGER, b - 1 FROM ab WHERE a < b AND b % 2 = 1
"""

EXACT_RANGE_SQL = f"""
WITH {ARRIVALS_CTE}, {_RANGES_CTE}
SELECT qid, lo, hi,
       coalesce(lo <= hi AND EXISTS (SELECT 1 FROM arrivals a WHERE a.addr BETWEEN r.lo AND r.hi), false) AS "exists"
FROM ranges r
"""

ORDERED_ANSWERS_SQL = f"""
WITH {ARRIVALS_CTE}, {_RANGES_CTE},
ans AS (
    SELECT qid, CASE WHEN coalesce(lo <= hi AND EXISTS (SELECT 1 FROM arrivals a WHERE a.addr BETWEEN r.lo AND r.hi), false)
                THEN '1' ELSE '0' END AS a
    FROM ranges r
)
SELECT coalesce(string_agg(a, ',' ORDER BY qid), '') AS line, count(*) AS n_answers FROM ans
"""
