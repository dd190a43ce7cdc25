"""Skylines and dominance counts over integral dimensions, without pairing rows.

Point ``a`` dominates ``b`` when it is no worse in every dimension and better in one; equal
points dominate neither way, so all copies of a skyline point survive. Rows with a null
dimension take no part.

* Two dimensions (both minimised): keep the smallest ``y`` of each ``x``; it survives when it
  is below the smallest ``y`` of every smaller ``x``. That prefix minimum is two-level: per
  chunk of ``x`` values, then a running minimum inside the chunk.
* Dominance counts and the third dimension use a Fenwick-style split of the ``y`` axis: a
  point lies in one dyadic block ``(j, y >> j)`` per level ``j``, and ``[0, y]`` is the union
  of at most one block per level. "Points with ``x' <= x`` and ``y' <= y``" becomes an as-of
  aggregate along ``x``, keyed by block, for each of those blocks (see
  :mod:`stratum.operators.prefix`). Work grows as ``rows * log(range of y)``; no group, hot or
  not, is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.integers import floor_div, shift_right
from stratum.operators.prefix import asof_agg

X_CHUNK = 1 << 12


def _group_cols(group: str | None) -> list[str]:
    return [group] if group else []


def participating(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for d in dims:
        cond = cond & F.col(d).isNotNull()
    return df.filter(cond)


def skyline_2d(df: DataFrame, x: str, y: str, group: str | None = None, chunk: int = X_CHUNK) -> DataFrame:
    """Rows of ``df`` that no row (of the same ``group``) dominates, minimising ``x`` and ``y``."""
    g = _group_cols(group)
    rows = participating(df, [x, y])
    best = rows.groupBy(*g, x).agg(F.min(y).alias("_my")).withColumn("_ch", floor_div(F.col(x), chunk))
    per_chunk = best.groupBy(*g, "_ch").agg(F.min("_my").alias("_cm"))
    chunk_prefix = per_chunk.select(
        *g, "_ch",
        F.min("_cm").over(Window.partitionBy(*g).orderBy("_ch").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = F.min("_my").over(Window.partitionBy(*g, "_ch").orderBy(x).rowsBetween(Window.unboundedPreceding, -1))
    survivors = (
        best.withColumn("_within", within)
        .join(chunk_prefix, [*g, "_ch"])
        .withColumn("_pm", F.least("_before", "_within"))
        .filter(F.col("_pm").isNull() | (F.col("_my") < F.col("_pm")))
        .select(*g, x, F.col("_my").alias(y))
    )
    return rows.join(survivors, [*g, x, y], "left_semi").select(*df.columns)


def _y_range(points: DataFrame, y: str) -> tuple[int, int]:
    row = points.agg(F.min(y), F.max(y)).first()
    lo, hi = (int(row[0]), int(row[1])) if row[0] is not None else (0, 0)
    return lo, max((hi - lo + 1).bit_length(), 1)


def _quadrant(points: DataFrame, ids: Sequence[str], g: list[str], x: str, y: str, value: str,
              how: str, strict_x: bool, y_lo: int, levels: int) -> DataFrame:
    """For each point: aggregate ``value`` over points with ``x' <= x`` (``< x`` when
    ``strict_x``) and ``y' <= y`` in its group: ``ids, agg``."""
    yo = F.col(y) - F.lit(y_lo)
    lv = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("_j")
    events = points.select(*g, F.col(x).alias("_pos"), yo.alias("_yo"), F.col(value).alias("_v"), lv).select(
        *g, "_pos", "_v", "_j", shift_right(F.col("_yo"), F.col("_j")).alias("_b")
    )
    upper = yo + 1
    req = (
        points.select(*ids, *[c for c in g if c not in ids], F.col(x).alias("_x"), upper.alias("_u"), lv)
        .filter(shift_right(F.col("_u"), F.col("_j")).bitwiseAND(1) == 1)
        .select(*ids, *[c for c in g if c not in ids], "_j", (shift_right(F.col("_u"), F.col("_j")) - 1).alias("_b"),
                (F.col("_x") if strict_x else F.col("_x") + 1).alias("_t"))
    )
    got = asof_agg(events, req, [*g, "_j", "_b"], [*ids, "_j"], F.col("_v"), how, pos="_pos", at="_t")
    agg = F.sum if how == "sum" else F.max
    return got.groupBy(*ids).agg(agg("value").alias("agg"))


def dominance_counts_2d(df: DataFrame, key: str, x: str, y: str, group: str | None = None) -> DataFrame:
    """Per participating row: ``key, group, dominates, dominated_by, peers`` (rows of its
    group, itself included), minimising ``x`` and ``y``."""
    g = _group_cols(group)
    rows = participating(df, [x, y])
    pts = rows.groupBy(*g, x, y).agg(F.count(F.lit(1)).alias("_w")).cache()
    lo, levels = _y_range(pts, y)
    ids = [*g, x, y]
    below = _quadrant(pts, ids, g, x, y, "_w", "sum", False, lo, levels).withColumnRenamed("agg", "_le")
    flipped = pts.select(*g, (-F.col(x)).alias(x), (-F.col(y)).alias(y), "_w")
    lo2, levels2 = _y_range(flipped, y)
    above = _quadrant(flipped, ids, g, x, y, "_w", "sum", False, lo2, levels2).select(
        *g, (-F.col(x)).alias(x), (-F.col(y)).alias(y), F.col("agg").alias("_ge")
    )
    sizes = rows.groupBy(*g).agg(F.count(F.lit(1)).alias("peers")) if g else None
    counts = pts.join(below, ids).join(above, ids).select(
        *ids, (F.col("_ge") - F.col("_w")).alias("dominates"), (F.col("_le") - F.col("_w")).alias("dominated_by")
    )
    out = rows.join(counts, ids)
    if sizes is not None:
        out = out.join(sizes, g)
    else:
        out = out.withColumn("peers", F.lit(rows.count()))
    return out.select(key, *g, "dominates", "dominated_by", "peers")


def skyline_3d(df: DataFrame, x: str, y: str, z: str, group: str | None = None) -> DataFrame:
    """Rows undominated when ``x`` and ``y`` are minimised and ``z`` maximised.

    A row is dominated when some point with ``(x', y') != (x, y)``, ``x' <= x`` and
    ``y' <= y`` has ``z' >= z``, or a point at the same ``(x, y)`` has ``z' > z``. The largest
    such ``z'`` comes from two as-of maxima: over ``x' < x, y' <= y`` (dyadic blocks of ``y``)
    and over ``x' = x, y' < y`` (keyed by ``x``).
    """
    g = _group_cols(group)
    rows = participating(df, [x, y, z])
    pts = rows.groupBy(*g, x, y).agg(F.max(z).alias("_zmax")).cache()
    lo, levels = _y_range(pts, y)
    ids = [*g, x, y]
    left = _quadrant(pts, ids, g, x, y, "_zmax", "max", True, lo, levels).withColumnRenamed("agg", "_m1")
    same_x = asof_agg(
        pts.select(*g, x, F.col(y).alias("_pos"), "_zmax"), pts.select(*ids, F.col(y).alias("_t")),
        [*g, x], ids, F.col("_zmax"), "max", pos="_pos", at="_t",
    ).withColumnRenamed("value", "_m2")
    best = pts.join(left, ids, "left").join(same_x, ids, "left").select(*ids, F.greatest("_m1", "_m2").alias("_other"))
    cand = rows.join(best, ids)
    ties = rows.groupBy(*g, x, y).agg(F.max(z).alias("_top"))
    return (
        cand.join(ties, ids)
        .filter((F.col("_other").isNull() | (F.col("_other") < F.col(z))) & (F.col(z) >= F.col("_top")))
        .select(*df.columns)
    )
