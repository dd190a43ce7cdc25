"""Range membership over 32-bit keys: dyadic covers, exact prefix sets and range filters.

A block ``(level j, index b)`` holds the keys ``b * 2^j .. (b + 1) * 2^j - 1``; level 32 is the
whole space. Every inclusive range ``[lo, hi]`` is the disjoint union of at most 62 such
blocks (its cover), so "does any key lie in the range" becomes an equi-join of the cover with
the set of prefixes ``key >> j`` present in the data. The range filter stores that prefix set
per level: exactly, as a bitmap, where the level is coarse enough, and as a Bloom filter of
``(level, prefix)`` at the fine levels. Both build and probe use this one prefix rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.hashing import BloomSpec
from stratum.functions.integers import floor_div, shift_left, shift_right
from stratum.session import shared_dir

LEVELS = 33  # levels 0..32
MAX_COVER_BLOCKS = 62  # largest cover of a range of 32-bit keys
WORD_BITS = 64
# Filter bits for each task that hashes keys: a task holds a row for nearly every word it sets.
TASK_BITS = 1 << 20


def cover(ranges: DataFrame, lo: str = "lo", hi: str = "hi", ids: tuple[str, ...] = ("qid",)) -> DataFrame:
    """``ids, level, block`` of the minimal dyadic cover of each valid range.

    At level ``j`` the blocks inside the range are ``[a, b)`` with ``a = ceil(lo / 2^j)`` and
    ``b = floor((hi + 1) / 2^j)``; a block is in the cover when its parent is not inside the
    range, which leaves block ``a`` when ``a`` is odd and block ``b - 1`` when ``b`` is odd
    (the two coincide only if ``a`` is even, so no block is emitted twice). Null and
    inverted ranges have no blocks.
    """
    j = F.col("level")
    one = F.lit(1).cast("long")
    a = shift_right(F.col(lo) + shift_left(one, j) - 1, j)
    b = shift_right(F.col(hi) + 1, j)
    blocks = F.array_compact(
        F.array(
            F.when((a < b) & (F.pmod(a, F.lit(2)) == 1), a),
            F.when((a < b) & (F.pmod(b, F.lit(2)) == 1), b - 1),
        )
    )
    return (
        ranges.filter(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
        .select(*ids, lo, hi, F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
        .select(*ids, "level", F.explode(blocks).alias("block"))
    )


def prefix_set(keys: DataFrame, key: str = "addr") -> DataFrame:
    """Distinct ``(level, block)`` holding at least one key: the exact prefix set."""
    return (
        keys.select(key)
        .distinct()
        .select(F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"), key)
        .select("level", shift_right(F.col(key), F.col("level")).alias("block"))
        .distinct()
    )


def exact_exists(ranges: DataFrame, keys: DataFrame, key: str = "addr", ids: tuple[str, ...] = ("qid",)) -> DataFrame:
    """``ids, exists``: whether some key lies in the range; false for null or inverted ranges."""
    ids = list(ids)
    hit = cover(ranges, ids=tuple(ids)).join(prefix_set(keys, key), ["level", "block"], "left_semi")
    hit_ids = hit.select(*ids).distinct().withColumn("exists", F.lit(True))
    return ranges.select(*ids).join(hit_ids, ids, "left").select(*ids, F.coalesce("exists", F.lit(False)).alias("exists"))


@dataclass(frozen=True)
class RangeFilterSpec:
    """Per-level filter: bitmap levels from ``exact_from`` up, Bloom filters below."""

    bloom: BloomSpec
    exact_from: int

    @staticmethod
    def sized(n_keys: int, fp: float, seed: int = 41) -> "RangeFilterSpec":
        """Hashed levels sized so that a whole cover (at most 62 blocks) errs with rate ``fp``.

        A level is stored exactly when its ``2^(32 - j)`` possible prefixes fit in the bits a
        hashed level would take.
        """
        bloom = BloomSpec.sized(n_keys, fp / MAX_COVER_BLOCKS, seed)
        exact_from = next(j for j in range(LEVELS) if (1 << (32 - j)) <= bloom.m)
        return RangeFilterSpec(bloom, exact_from)

    def positions(self, level: Column, prefix: Column) -> Column:
        """Array of filter bit positions of one block."""
        hashed = F.transform(
            F.sequence(F.lit(0), F.lit(self.bloom.k - 1)),
            lambda i: F.pmod(
                F.xxhash64(F.lit(self.bloom.seed), level, i, prefix.cast("bigint")), F.lit(self.bloom.m).cast("long")
            ),
        )
        return F.when(level >= self.exact_from, F.array(prefix.cast("long"))).otherwise(hashed)

    @property
    def n_bytes(self) -> int:
        hashed = self.exact_from * self.bloom.n_bytes
        exact = sum(((1 << (32 - j)) + 7) // 8 for j in range(self.exact_from, LEVELS))
        return hashed + exact


def range_filter_build(keys: DataFrame, spec: RangeFilterSpec, key: str = "addr", by: tuple[str, ...] = ()) -> DataFrame:
    """Range filter ``(by..., level, word, bits)`` of every non-null key.

    Each prefix of a level is hashed once, by as many tasks as the size of the filter asks for.
    """
    by = list(by)
    tasks = max(spec.bloom.m * spec.exact_from // TASK_BITS, 1)
    # Distinct keys are few bytes but many prefixes, so they are dealt out before they become those.
    once = keys.filter(F.col(key).isNotNull()).select(*by, key).distinct()
    if tasks > 1:
        once = once.repartition(tasks, *by, key)
    prefixes = (
        once.select(*by, key, F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
        .select(*by, "level", shift_right(F.col(key), F.col("level")).alias("prefix"))
        .distinct()
    )
    if tasks > 1:
        prefixes = prefixes.repartition(tasks, *by, "level", "prefix")
    pos = prefixes.select(*by, "level", F.explode(spec.positions(F.col("level"), F.col("prefix"))).alias("pos"))
    return (
        pos.select(*by, "level", floor_div(F.col("pos"), WORD_BITS).alias("word"),
                   F.pmod(F.col("pos"), F.lit(WORD_BITS)).cast("int").alias("bit"))
        .groupBy(*by, "level", "word")
        .agg(F.bit_or(shift_left(F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    )


def range_filter_merge(filters: DataFrame) -> DataFrame:
    """Union of range filters with one spec given as rows ``(level, word, bits)``."""
    return filters.groupBy("level", "word").agg(F.bit_or("bits").alias("bits"))


def range_filter_probe(ranges: DataFrame, filt: DataFrame, spec: RangeFilterSpec,
                       ids: tuple[str, ...] = ("qid",)) -> DataFrame:
    """``ids, answer``: true when some block of the range's cover may hold a key.

    No false negatives; null and inverted ranges answer false.
    """
    ids = list(ids)
    blocks = cover(ranges, ids=tuple(ids))
    pos = blocks.select(*ids, "level", "block", F.explode(spec.positions(F.col("level"), F.col("block"))).alias("pos"))
    tested = (
        pos.select(*ids, "level", "block", floor_div(F.col("pos"), WORD_BITS).alias("word"),
                   F.pmod(F.col("pos"), F.lit(WORD_BITS)).cast("int").alias("bit"))
        .join(filt.select("level", "word", "bits"), ["level", "word"], "left")
        .groupBy(*ids, "level", "block")
        .agg(F.bool_and(F.coalesce(F.bit_get("bits", F.col("bit")) == 1, F.lit(False))).alias("present"))
    )
    hit = tested.filter("present").select(*ids).distinct().withColumn("answer", F.lit(True))
    return ranges.select(*ids).join(hit, ids, "left").select(*ids, F.coalesce("answer", F.lit(False)).alias("answer"))


def silent_blocks(keys: DataFrame, key: str = "addr") -> DataFrame:
    """``level, block`` of the fewest blocks that together hold no key: those without a key whose
    parent has one, or the whole space if there are no keys."""
    shared_dir(keys.sparkSession)
    held = prefix_set(keys, key).checkpoint()
    halves = held.filter("level > 0").select(
        (F.col("level") - 1).alias("level"), F.explode(F.array(F.col("block") * 2, F.col("block") * 2 + 1)).alias("block")
    )
    everything = keys.sparkSession.range(1).select(F.lit(LEVELS - 1).alias("level"), F.col("id").alias("block"))
    return halves.unionByName(everything).join(held, ["level", "block"], "left_anti")


def heavy_blocks(keys: DataFrame, most: int = 100, key: str = "addr") -> DataFrame:
    """``level, block, n, rest`` of the blocks that hold one in ``most`` keys or more beyond those
    in heavy blocks inside them. ``n`` counts all keys of the block, ``rest`` those beyond.

    A heavy block and all blocks around it hold at least that share, and at most ``most`` blocks of
    a level do. So the search goes down from the whole space, eight levels at a time, and only keys
    in such blocks are counted further. What is left, up to ``33 * most`` rows, is then judged from
    single keys upward in one small group.
    """
    shared_dir(keys.sparkSession)
    counts = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found, kept = [], counts
    for top in range(LEVELS - 1, 0, -8):
        lowest = top - 8
        levels = F.sequence(F.lit(lowest), F.lit(top if top == LEVELS - 1 else top - 1))
        blocks = kept.select("n", key, F.explode(levels).alias("level"))
        blocks = blocks.groupBy("level", shift_right(F.col(key), F.col("level")).alias("block")).agg(F.sum("n").alias("n"))
        blocks = blocks.filter(F.col("n") * most >= total).checkpoint()
        found.append(blocks)
        inside = blocks.filter(F.col("level") == lowest).select(F.col("block").alias("_block"))
        kept = kept.join(F.broadcast(inside), shift_right(F.col(key), lowest) == F.col("_block"), "left_semi")
    large = found[0].union(found[1]).union(found[2]).union(found[3])

    def judge(blocks: pd.DataFrame) -> pd.DataFrame:
        heavy, explained = [], {}
        for level, block, n in blocks.sort_values("level")[["level", "block", "n"]].itertuples(index=False):
            inside = explained.pop((level, block), 0)
            if (n - inside) * most >= total:
                heavy.append((level, block, n, n - inside))
                inside = n
            above = level + 1, block >> 1
            explained[above] = explained.get(above, 0) + inside
        return pd.DataFrame(heavy, columns=["level", "block", "n", "rest"])

    return large.groupBy().applyInPandas(judge, "level int, block long, n long, rest long")
