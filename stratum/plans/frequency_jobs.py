"""Frequency jobs over the arrival log: Bloom filter, Count-Min table and their probes.

Parameters: a filter that lets at most a tenth of the addresses that never arrived pass, sized
for the real number of distinct valid addresses, a Count-Min table with ``eps = 0.01`` and
confidence 0.9 (3 x 272 counters), and for the two jobs that must fit a device, a space budget
of 10,000,000 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.addresses import with_ipv4
from stratum.functions.hashing import BloomSpec, CountMinSpec
from stratum.operators import sketches
from stratum.operators.prefix import asof_agg
from stratum.plans.sql_fragments import ARRIVALS_CTE, duck_ip
from stratum.session import job_dir
from stratum.sources.arrivals import arrival_keys
from stratum.sources.tables import read_table
from stratum.sources.text import ordered_line, write_line

# Estimator parameters: filter false-positive rate, Count-Min eps and confidence, byte budget.
# The filter is sized for less than the 0.1 allowed, as a real rate scatters around its mean.
PR1 = 0.025
EPS = 0.01
PR2 = 0.9
BUDGET_BYTES = 10_000_000


def _arrivals(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    return arrival_keys(read_table(spark, base, "arrival_log"), tuple(extra))


def _probes(spark: SparkSession, base: str) -> DataFrame:
    fp = read_table(spark, base, "freq_probes").select("qid", "t", "ip")
    return with_ipv4(fp, "ip", octet=None).select("qid", "t", "addr")


def summary_specs(arrivals: DataFrame, budget: int | None = None) -> tuple[BloomSpec, CountMinSpec]:
    """Filter sized on the distinct addresses of ``arrivals``, and the Count-Min table. Raises when
    both together take more than ``budget`` bytes; without one, any size is fine."""
    n = arrivals.select("addr").distinct().count()
    bloom = BloomSpec.sized(n, PR1)
    cm = CountMinSpec.sized(EPS, PR2)
    if budget is not None:
        sketches.check_budget(bloom, cm, budget)
    return bloom, cm


def bloom_build(spark: SparkSession, base: str) -> DataFrame:
    """Bloom filter of the distinct valid arrival addresses: word, bits, m, k."""
    arr = _arrivals(spark, base)
    bloom, _ = summary_specs(arr)
    return sketches.bloom_build(arr, "addr", bloom).select(
        "word", "bits", F.lit(bloom.m).alias("m"), F.lit(bloom.k).alias("k")
    )


def bloom_probe(spark: SparkSession, base: str) -> DataFrame:
    """Absent or possibly present, per frequency probe, against all arrivals."""
    arr = _arrivals(spark, base)
    bloom, _ = summary_specs(arr)
    filt = sketches.bloom_build(arr, "addr", bloom)
    return sketches.bloom_probe(_probes(spark, base), "addr", ["qid"], filt, bloom)


def count_min_build(spark: SparkSession, base: str) -> DataFrame:
    """3 x 272 Count-Min table of valid arrivals: row, cell, n."""
    cm = CountMinSpec.sized(EPS, PR2)
    return sketches.count_min_build(_arrivals(spark, base), "addr", cm)


def count_min_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Count-Min estimate of each probe address over the whole log."""
    cm = CountMinSpec.sized(EPS, PR2)
    table = sketches.count_min_build(_arrivals(spark, base), "addr", cm)
    return sketches.count_min_estimate(_probes(spark, base), "addr", ["qid"], table, cm)


def gated_estimates(arrivals: DataFrame, probes: DataFrame, bloom: BloomSpec, cm: CountMinSpec,
                    filt: DataFrame | None = None, table: DataFrame | None = None) -> DataFrame:
    """``qid, estimate``: 0 when the filter says absent, else the Count-Min estimate."""
    if filt is None:
        filt = sketches.bloom_build(arrivals, "addr", bloom)
    if table is None:
        table = sketches.count_min_build(arrivals, "addr", cm)
    present = sketches.bloom_probe(probes, "addr", ["qid"], filt, bloom)
    est = sketches.count_min_estimate(probes, "addr", ["qid"], table, cm)
    return present.join(est, "qid").select(
        "qid", F.when(F.col("maybe_present"), F.col("estimate")).when(
            F.col("maybe_present").isNotNull(), F.lit(0).cast("long")
        ).alias("estimate")
    )


def gated_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Filter-gated Count-Min estimate per probe over all arrivals, within the space budget."""
    arr = _arrivals(spark, base)
    bloom, cm = summary_specs(arr, BUDGET_BYTES)
    return gated_estimates(arr, _probes(spark, base), bloom, cm)


def exact_frequency_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Exact arrivals of each probe's address before its time: qid, addr, exact."""
    arr = _arrivals(spark, base)
    probes = _probes(spark, base)
    req = probes.filter(F.col("addr").isNotNull())
    exact = asof_agg(arr, req, ["addr"], ["qid"], F.lit(1).cast("long"), "sum")
    return probes.join(exact, "qid", "left").select("qid", "addr", F.col("value").cast("long").alias("exact"))


def gated_estimates_asof(arrivals: DataFrame, probes: DataFrame, bloom: BloomSpec, cm: CountMinSpec) -> DataFrame:
    """``qid, estimate`` per probe from only the arrivals before its time ``t``."""
    first = sketches.bloom_first_seen(arrivals, "addr", bloom)
    present = sketches.bloom_probe_asof(probes, "addr", ["qid"], first, bloom)
    est = sketches.count_min_estimate_asof(arrivals, "addr", probes, ["qid"], cm)
    return present.join(est, "qid").select(
        "qid", F.when(F.col("maybe_present"), F.col("estimate")).when(
            F.col("maybe_present").isNotNull(), F.lit(0).cast("long")
        ).alias("estimate")
    )


def frequency_answers(spark: SparkSession, base: str, budget: int | None = None) -> DataFrame:
    """As-of gated estimates per probe: qid, t, estimate."""
    arr = _arrivals(spark, base)
    bloom, cm = summary_specs(arr, budget)
    probes = _probes(spark, base)
    return probes.join(gated_estimates_asof(arr, probes, bloom, cm), "qid").select("qid", "t", "estimate")


def frequency_probe_answers(spark: SparkSession, base: str) -> DataFrame:
    """As-of gated estimates, also written as one comma-joined line in qid order. The
    summaries must fit the space budget."""
    answers = frequency_answers(spark, base, BUDGET_BYTES).cache()
    write_line(ordered_line(answers, "qid", F.col("estimate")), job_dir(spark, "frequency_probe_answers") + "/line")
    return answers


def frequency_estimate_error(spark: SparkSession, base: str) -> DataFrame:
    """As-of estimate beside the exact as-of count for every valid probe."""
    arr = _arrivals(spark, base)
    bloom, cm = summary_specs(arr)
    probes = _probes(spark, base).filter(F.col("addr").isNotNull())
    est = gated_estimates_asof(arr, probes, bloom, cm)
    exact = asof_agg(arr, probes, ["addr"], ["qid"], F.lit(1).cast("long"), "sum").withColumnRenamed("value", "exact")
    return est.join(exact, "qid").select(
        "qid", F.col("exact").cast("long").alias("exact"), "estimate",
        (F.col("estimate") - F.col("exact")).cast("long").alias("over"),
    )


def frequency_summary_merge(spark: SparkSession, base: str) -> DataFrame:
    """Daily summaries written with their parameters, merged, and probed over all arrivals."""
    out = job_dir(spark, "frequency_summary_merge")
    arr = _arrivals(spark, base, "recv_ts").withColumn("day", F.to_date("recv_ts"))
    bloom, cm = summary_specs(arr)
    filt_days = sketches.bloom_build(arr, "addr", bloom, by=["day"])
    cm_days = sketches.count_min_build(arr, "addr", cm, by=["day"])
    filt_days.write.mode("overwrite").partitionBy("day").parquet(f"{out}/daily_bloom")
    cm_days.write.mode("overwrite").partitionBy("day").parquet(f"{out}/daily_count_min")
    params = spark.createDataFrame(
        [(bloom.m, bloom.k, bloom.seed, cm.depth, cm.width, cm.seed)],
        "bloom_bits long, bloom_hashes int, bloom_seed int, cm_depth int, cm_width int, cm_seed int",
    )
    params.write.mode("overwrite").parquet(f"{out}/params")
    merged_filter = sketches.bloom_merge(spark.read.parquet(f"{out}/daily_bloom").select("word", "bits"))
    merged_table = sketches.count_min_merge(spark.read.parquet(f"{out}/daily_count_min").select("row", "cell", "n"))
    merged_filter.write.mode("overwrite").parquet(f"{out}/merged_bloom")
    merged_table.write.mode("overwrite").parquet(f"{out}/merged_count_min")
    return gated_estimates(
        arr, _probes(spark, base), bloom, cm,
        filt=spark.read.parquet(f"{out}/merged_bloom"), table=spark.read.parquet(f"{out}/merged_count_min"),
    )


_FV, _FA, _FO = duck_ip("ip")

EXACT_FREQUENCY_SQL = f"""
WITH {ARRIVALS_CTE},
probes AS (SELECT qid, t, {_FA} AS addr FROM freq_probes)
SELECT p.qid, p.addr,
       CASE WHEN p.addr IS NOT NULL THEN
           (SELECT count(*) FROM arrivals a WHERE a.addr = p.addr AND a.seq < p.t) END AS exact
FROM probes p
"""
