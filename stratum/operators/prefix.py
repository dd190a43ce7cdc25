"""Counting and as-of lookups along a position clock, without unbounded windows.

Two primitives carry all the "before time t" questions of the library:

* :func:`range_count` counts events of a key whose position lies in ``[lo, hi]``, using
  per-block totals, many blocks to a row, for the blocks the range covers completely and the
  positions themselves only for the (at most two) blocks it cuts.
* :func:`asof_agg` aggregates (sum or max) the events of a key with position ``< t``. It is a
  two-level prefix: totals per fixed-size chunk of positions, prefixed by a window over the
  chunks of one key, plus a running aggregate inside the request's own chunk.

Neither ever puts all events of one key in one window partition: a window partition holds at
most one chunk of positions, or one row per chunk, so a key holding a third of all events is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.integers import floor_div

DEFAULT_CHUNK = 1 << 16

# Blocks whose totals are kept in one row to count long ranges.
PIECE = 64

# Rows that one task groups at a time.
TASK_ROWS = 1 << 18


def dealt(rows: DataFrame, n: int, *by: str) -> DataFrame:
    """``rows`` dealt out by the columns ``by``, to as many tasks as ``n`` rows ask for.

    Left to itself, Spark merges partitions up to a number of bytes, which for narrow rows are
    millions to hash in one task. It keeps a number of partitions that is given.
    """
    return rows.repartition(n // TASK_ROWS + 1, *by)


def block_of(pos: Column, size: int, offset: int = 0) -> Column:
    """Block index ``floor((pos + offset) / size)``."""
    return floor_div(pos + F.lit(offset), size)


def piece_of(pos: Column, size: int, offset: int = 0) -> Column:
    """Index of the piece of ``PIECE`` blocks that a position lies in."""
    return block_of(pos, size * PIECE, offset)


def block_counts(events: DataFrame, keys: Sequence[str], size: int, offset: int = 0,
                 pos: str = "seq") -> DataFrame:
    """Events per ``(keys, block)``. Events dealt out by their ``piece`` are counted where they are."""
    by = [*keys, *(["piece"] if "piece" in events.columns else []), "block"]
    counts = events.withColumn("block", block_of(F.col(pos), size, offset)).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*keys, "block", "n")


def range_count(events: DataFrame, requests: DataFrame, keys: Sequence[str], ids: Sequence[str],
                size: int, offset: int = 0, pos: str = "seq") -> DataFrame:
    """For each request ``(ids, keys, lo, hi)``: events of its key with ``lo <= pos <= hi``.

    Returns ``ids, n`` for every request; an empty or inverted range counts 0. Events with a column
    ``piece``, their :func:`piece_of`, are taken to be dealt out by it; others are counted and dealt
    out here, so they should be stored.
    """
    keys, ids = list(keys), list(ids)
    lo, hi = F.col("lo"), F.col("hi")
    if "piece" not in events.columns:
        rows = events.select(*keys, pos, piece_of(F.col(pos), size, offset).alias("piece"))
        events = dealt(rows, events.count(), "piece")

    # A long range meets one row per piece of blocks, not one per block.
    blocks = events.groupBy(*keys, "piece", block_of(F.col(pos), size, offset).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_list(pos).alias("at")
    )
    pieces = blocks.groupBy(*keys, "piece").agg(F.collect_list(F.struct("block", "n", "at")).alias("held"))

    def inside(b: Column) -> Column:
        start = b["block"] * size - offset
        end = start + (size - 1)
        cut = F.size(F.filter(b["at"], lambda p: p.between(lo, hi))).cast("long")
        return F.when((end < lo) | (start > hi), F.lit(0).cast("long")).when((start >= lo) & (end <= hi), b["n"]).otherwise(cut)

    touched = F.sequence(piece_of(lo, size, offset), piece_of(hi, size, offset))
    counts = (
        requests.filter(hi >= lo)
        .select(*ids, *keys, "lo", "hi", F.explode(touched).alias("piece"))
        .join(pieces, [*keys, "piece"])
        .select(*ids, F.aggregate("held", F.lit(0).cast("long"), lambda n, b: n + inside(b)).alias("n"))
        .groupBy(*ids)
        .agg(F.sum("n").alias("n"))
    )
    return requests.select(*ids).join(counts, ids, "left").select(*ids, F.coalesce("n", F.lit(0)).alias("n"))


def asof_agg(events: DataFrame, requests: DataFrame, keys: Sequence[str], ids: Sequence[str],
             value: Column, how: str = "sum", chunk: int = DEFAULT_CHUNK, pos: str = "seq",
             at: str = "t") -> DataFrame:
    """For each request ``(ids, keys, t)``: aggregate ``value`` over events of its key with
    ``pos < t``.

    ``how`` is ``"sum"`` (null when nothing precedes is returned as 0) or ``"max"`` (null
    when nothing precedes). ``value`` may be any orderable column for ``max``, for instance
    ``struct(seq, payload)`` to fetch the latest event before ``t``.
    """
    keys, ids = list(keys), list(ids)
    id_only = [i for i in ids if i not in keys]
    if how not in ("sum", "max"):
        raise ValueError(f"unknown aggregation {how!r}")
    agg = F.sum if how == "sum" else F.max
    ev = events.select(*keys, F.col(pos).alias("pos"), value.alias("v")).withColumn(
        "ch", floor_div(F.col("pos"), chunk)
    )
    req = requests.select(*id_only, *keys, F.col(at).alias("pos")).withColumn("ch", floor_div(F.col("pos"), chunk))
    vtype = ev.schema["v"].dataType
    null_v = F.lit(None).cast(vtype)
    null_ids = [F.lit(None).cast(requests.schema[i].dataType).alias(i) for i in id_only]

    # Level 1: one row per (key, chunk); a request sees every chunk before its own. Requests
    # enter the window once per distinct (key, chunk), so a key asked about many times adds
    # no more rows to its window partition than it has chunks; the prefix is joined back.
    # Events are totalled before they meet the keys asked about, so no raw rows of a hot key move.
    per_chunk = (
        ev.groupBy(*keys, "ch")
        .agg(agg("v").alias("v"))
        .join(req.select(*keys).distinct(), keys, "left_semi")
        .select(*keys, "ch", "v", F.lit(False).alias("is_req"))
    )
    asked = req.select(*keys, "ch").distinct().select(*keys, "ch", null_v.alias("v"), F.lit(True).alias("is_req"))
    w_chunks = Window.partitionBy(*keys).orderBy("ch").rangeBetween(Window.unboundedPreceding, -1)
    prefix = (
        per_chunk.unionByName(asked)
        .withColumn("before", agg("v").over(w_chunks))
        .filter("is_req")
        .select(*keys, "ch", "before")
    )
    before = req.select(*id_only, *keys, "ch").join(prefix, [*keys, "ch"]).select(*ids, "before")

    # Level 2: inside the request's own chunk, a running aggregate over positions < t.
    # Events that share a position enter as one row, as requests see all of them or none.
    local_ev = (
        ev.join(req.select(*keys, "ch").distinct(), [*keys, "ch"], "left_semi")
        .groupBy(*keys, "ch", "pos")
        .agg(agg("v").alias("v"))
    )
    rows = local_ev.select(*null_ids, *keys, "ch", "pos", "v", F.lit(False).alias("is_req")).unionByName(
        req.select(*id_only, *keys, "ch", "pos", null_v.alias("v"), F.lit(True).alias("is_req"))
    )
    w_local = Window.partitionBy(*keys, "ch").orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("within", agg("v").over(w_local)).filter("is_req").select(*ids, "within")

    out = requests.select(*ids).join(before, ids, "left").join(within, ids, "left")
    # Request ids are unique per request, so these joins never multiply rows.
    if how == "sum":
        result = F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))
    else:
        result = F.greatest("before", "within")
    return out.select(*ids, result.alias("value"))


def running_max(rows: DataFrame, group: str, pos: str, value: str, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``rows`` with ``out``: the greatest ``value`` at an earlier position of the group, else null.

    Two levels, like :func:`asof_agg`: the greatest of every earlier chunk of positions, and a
    running maximum inside the row's own chunk. Positions are unique within a group.
    """
    keyed = rows.withColumn("_ch", floor_div(F.col(pos), chunk))
    earlier = Window.partitionBy(group).orderBy("_ch").rowsBetween(Window.unboundedPreceding, -1)
    chunks = keyed.groupBy(group, "_ch").agg(F.max(value).alias("_max"))
    chunks = chunks.select(group, "_ch", F.max("_max").over(earlier).alias("_before"))
    inside = Window.partitionBy(group, "_ch").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_within", F.max(value).over(inside))
        .join(chunks, [group, "_ch"])
        .withColumn(out, F.greatest("_before", "_within"))
        .drop("_ch", "_before", "_within")
    )
