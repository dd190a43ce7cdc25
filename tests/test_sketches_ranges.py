"""Bloom filters, Count-Min tables, range covers and range filters."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, data_dir, duck
from stratum.functions.hashing import BloomSpec, CountMinSpec
from stratum.operators import ranges, sketches
from stratum.plans import frequency_jobs as fj
from stratum.plans import range_jobs as rj


def test_sizes():
    b = BloomSpec.sized(400_000, 0.1)
    assert (b.m, b.k) == (1916991, 4)
    c = CountMinSpec.sized(0.01, 0.9)
    assert (c.depth, c.width) == (3, 272)


def test_budget_refused():
    with pytest.raises(ValueError):
        sketches.check_budget(BloomSpec.sized(100_000_000, 0.1), CountMinSpec.sized(0.01, 0.9), 10_000_000)


def test_bloom_no_false_negatives(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7919 - 3).alias("k"))
    spec = BloomSpec.sized(5000, 0.1)
    filt = sketches.bloom_build(keys, "k", spec)
    probes = keys.withColumn("qid", F.col("k"))
    assert all(r.maybe_present for r in sketches.bloom_probe(probes, "k", ["qid"], filt, spec).collect())
    absent = spark.range(0, 5000).select((F.col("id") * 7919 + 1).alias("k")).withColumn("qid", F.col("k"))
    fp = sum(r.maybe_present for r in sketches.bloom_probe(absent, "k", ["qid"], filt, spec).collect())
    assert fp / 5000 < 0.13


def _frequency_truth(spark, base):
    arr = fj._arrivals(spark, base)
    n = arr.count()
    counts = arr.groupBy("addr").count()
    return n, fj._probes(spark, base).join(counts, "addr", "left").select("qid", F.coalesce("count", F.lit(0)).alias("c"))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_gated_frequency_error_laws(spark, scale):
    base = data_dir(scale)
    n, truth = _frequency_truth(spark, base)
    rows = fj.gated_frequency(spark, base).join(truth, "qid").filter("estimate is not null").collect()
    assert all(r.estimate >= r.c for r in rows)
    assert sum(r.estimate - r.c <= math.ceil(0.01 * n) for r in rows) >= 0.9 * len(rows)
    absent = [r for r in rows if r.c == 0]
    assert_filter_rate(spark, base, sum(r.estimate != 0 for r in absent), len(absent))


def assert_filter_rate(spark, base, passed: int, total: int) -> None:
    """At most a tenth of the addresses that never arrived pass the filter."""
    assert 10 * passed <= total


def test_only_device_jobs_refuse_large_summaries(spark, monkeypatch):
    monkeypatch.setattr(fj, "BUDGET_BYTES", 1000)
    base = data_dir("sf0.001")
    for job in (fj.gated_frequency, fj.frequency_probe_answers):
        with pytest.raises(ValueError):
            job(spark, base)
    for job in (fj.bloom_build, fj.bloom_probe, fj.frequency_answers, fj.frequency_summary_merge):
        assert not job(spark, base).isEmpty()


def test_merged_daily_summaries_equal_one_summary(spark):
    base = data_dir("sf0.01")
    merged = {r.qid: r.estimate for r in fj.frequency_summary_merge(spark, base).collect()}
    whole = {r.qid: r.estimate for r in fj.gated_frequency(spark, base).collect()}
    assert merged == whole


def test_as_of_frequency_never_undercounts(spark):
    rows = fj.frequency_estimate_error(spark, data_dir("odd")).collect()
    assert rows and all(r.over >= 0 for r in rows)


def test_exact_frequency_matches_sql(spark):
    assert_same_bag(fj.exact_frequency_as_of(spark, data_dir("odd")), fj.EXACT_FREQUENCY_SQL, data_dir("odd"))


def test_cover_hand_cases(spark):
    df = spark.createDataFrame([(1, 5, 12), (2, 0, 4294967295), (3, 1, 4294967294), (4, 9, 3), (5, None, 3)],
                               "qid long, lo long, hi long")
    got = {}
    for r in ranges.cover(df).collect():
        got.setdefault(r.qid, set()).add((r.level, r.block))
    assert got[1] == {(0, 5), (1, 3), (2, 2), (0, 12)}
    assert got[2] == {(32, 0)}
    assert len(got[3]) == 62
    assert 4 not in got and 5 not in got
    for lo, hi in [(5, 12), (1, 4294967294)]:
        blocks = sorted(got[1 if lo == 5 else 3], key=lambda b: b[1] << b[0])
        pos = lo
        for level, block in blocks:
            assert block << level == pos
            pos = (block + 1) << level
        assert pos == hi + 1


@pytest.mark.parametrize("job,sql", [
    (rj.range_cover, rj.RANGE_COVER_SQL),
    (rj.exact_range_exists, rj.EXACT_RANGE_SQL),
    (rj.ordered_answers_sink, rj.ORDERED_ANSWERS_SQL),
])
def test_range_jobs_match_sql(spark, job, sql):
    assert_same_bag(job(spark, data_dir("odd")), sql, data_dir("odd"))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_range_filter_error(spark, scale):
    row = rj.range_filter_error_rate(spark, data_dir(scale)).first()
    assert row.false_negatives == 0
    assert row.fp_rate is None or row.fp_rate <= 0.1
    merged = {r.qid: r.answer for r in rj.range_filter_merge(spark, data_dir(scale)).collect()}
    whole = {r.qid: r.answer for r in rj.range_answers(spark, data_dir(scale)).collect()}
    assert merged == whole


def test_range_answers_both_ends(spark):
    keys = spark.createDataFrame([(0,), (4294967295,)], "addr long")
    spec = ranges.RangeFilterSpec.sized(2, 0.1)
    filt = ranges.range_filter_build(keys, spec)
    probes = spark.createDataFrame([(1, 0, 0), (2, 4294967295, 4294967295), (3, 0, 4294967295), (4, 5, 3)],
                                   "qid long, lo long, hi long")
    got = {r.qid: r.answer for r in ranges.range_filter_probe(probes, filt, spec).collect()}
    assert got[1] and got[2] and got[3] and not got[4]
    cols, _ = duck("SELECT 1", data_dir("odd"))
    assert cols


def test_range_filter_sizes_report(spark):
    rows = {r.level: r for r in rj.range_filter_sizes(spark, data_dir("odd")).collect()}
    assert sorted(rows) == list(range(33))
    assert rows[32].bits == 1 and not rows[32].hashed and rows[32].words_used == 1
    assert all(r.words_used <= (r.bits + 63) // 64 for r in rows.values())


def test_as_of_frequency_error_laws(spark):
    base = data_dir("sf0.01")
    rows = fj.frequency_estimate_error(spark, base).collect()
    arr = fj._arrivals(spark, base).select("seq")
    seqs = sorted(r.seq for r in arr.collect())
    import bisect
    probes = {r.qid: r.t for r in fj._probes(spark, base).collect()}
    within = sum(r.over <= math.ceil(0.01 * bisect.bisect_left(seqs, probes[r.qid])) for r in rows)
    assert within >= 0.9 * len(rows)
    zero = [r for r in rows if r.exact == 0]
    assert_filter_rate(spark, base, sum(r.estimate != 0 for r in zero), len(zero))


def test_probes_are_not_paired_with_events_before_them(spark):
    spec = CountMinSpec(2, 1)
    events = spark.range(100).select(F.col("id").alias("seq"), (F.col("id") % 5).alias("addr"))
    probes = spark.createDataFrame([(0, 0, 1), (1, 57, 2), (2, 100, 3), (3, 9, None)], "qid long, t long, addr long")
    chunks = sketches.count_min_chunks(events, "addr", spec, 10)
    found = sketches.count_min_estimate_from_chunks(chunks, events, "addr", probes, ["qid"], spec, 10)
    # All keys share the one cell of a row, so the estimate is the number of events before.
    assert {r.qid: r.estimate for r in found.collect()} == {0: 0, 1: 57, 2: 100, 3: None}
    joins = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in x]
    assert joins and not any(" < " in x or " > " in x for x in joins)


def test_a_large_range_filter_is_hashed_by_many_tasks(spark):
    keys = spark.range(1000).select((F.col("id") * 4_000_037).alias("addr"))
    small, large = ranges.RangeFilterSpec.sized(1000, 0.1), ranges.RangeFilterSpec.sized(1_000_000, 0.1)
    plans = [ranges.range_filter_build(keys, spec)._jdf.queryExecution().optimizedPlan().toString() for spec in (small, large)]
    assert ["RepartitionByExpression" in plan for plan in plans] == [False, True]
