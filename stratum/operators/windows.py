"""Count-based jumping windows over an arrival clock.

The clock is ``seq``, the arrival position shared by all keys. With window length ``W`` and
accuracy ``eps`` the block size is ``B = trunc(2 * eps * W)``; an arrival falls in block
``(seq + 1) div B`` (so block 0 holds one arrival fewer than the others). A probe at time ``t``
sees arrivals with ``seq < t``; its open block is ``c = t div B``. For a window of length ``w``
with ``q = w div B`` the estimate is ``n(c) + ... + n(c-q+1) + n(c-q) div 2``, ``n(b)`` being the
key's arrivals in block ``b`` seen so far. The error is at most ``ceil(B/2) + (w mod B)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.integers import floor_div
from stratum.operators.prefix import block_counts, piece_of, range_count

# Window parameters of the arrival jobs: window length and accuracy.
WINDOW = 10000
EPSILON = 0.01

BLOCK_OFFSET = 1


def block_size(window: int = WINDOW, eps: float = EPSILON) -> int:
    """``trunc(2 * eps * window)``; a block of fewer than one arrival is refused."""
    b = int(2 * eps * window)
    if b < 1:
        raise ValueError(f"block size {b} < 1 for window {window} and eps {eps}")
    return b


def kept_blocks(window: int = WINDOW, eps: float = EPSILON) -> int:
    """Blocks a key needs to answer any window: ``window div B + 1``."""
    return window // block_size(window, eps) + 1


def clock_piece(seq: Column, window: int = WINDOW, eps: float = EPSILON) -> Column:
    """The piece of the clock by which arrivals are dealt out to count windows."""
    return piece_of(seq, block_size(window, eps), BLOCK_OFFSET)


def jumping_window_counts(arrivals: DataFrame, key: str = "octet", window: int = WINDOW,
                          eps: float = EPSILON) -> DataFrame:
    """Arrivals per ``(key, block)``: ``key, block, n``, for blocks holding any arrival."""
    return block_counts(arrivals, [key], block_size(window, eps), BLOCK_OFFSET)


def _probe_frame(probes: DataFrame, key: str, window: int, b: int) -> DataFrame:
    w1 = F.col("w1")
    valid = F.col(key).isNotNull() & F.coalesce(w1.between(0, window), F.lit(False))
    w = F.when(w1 == 0, F.lit(window)).otherwise(w1)
    return probes.withColumn("valid", valid).withColumn("w", w.cast("long")).withColumn(
        "c", floor_div(F.col("t"), b)
    ).withColumn("q", floor_div(F.col("w"), b))


def window_estimates(arrivals: DataFrame, probes: DataFrame, key: str = "octet",
                     window: int = WINDOW, eps: float = EPSILON) -> DataFrame:
    """Jumping-window estimate per probe ``(qid, t, key, w1)``: ``qid, estimate``.

    ``w1 = 0`` asks for the full window; a probe with a null key or ``w1`` outside
    ``[0, window]`` gets a null estimate. The estimate is computed from block totals plus the
    seen part of the open block, never by pairing probes with raw arrivals of whole windows.
    """
    b = block_size(window, eps)
    p = _probe_frame(probes, key, window, b).filter("valid")
    c, q, t = F.col("c"), F.col("q"), F.col("t")
    # Part 0: the open block's seen arrivals plus the q-1 full blocks before it.
    lo0 = F.when(q >= 1, (c - q + 1) * b - BLOCK_OFFSET).otherwise(c * b - BLOCK_OFFSET)
    part0 = p.select("qid", F.lit(0).alias("part"), key, lo0.alias("lo"), (t - 1).alias("hi"))
    # Part 1: block c - q, of which half is counted (only when q >= 1).
    part1 = p.filter(q >= 1).select(
        "qid", F.lit(1).alias("part"), key, ((c - q) * b - BLOCK_OFFSET).alias("lo"),
        ((c - q + 1) * b - BLOCK_OFFSET - 1).alias("hi"),
    )
    counts = range_count(arrivals, part0.unionByName(part1), [key], ["qid", "part"], b, BLOCK_OFFSET)
    per_probe = counts.groupBy("qid").agg(
        F.sum(F.when(F.col("part") == 0, F.col("n"))).alias("a"),
        F.sum(F.when(F.col("part") == 1, F.col("n"))).alias("h"),
    )
    est = F.when(F.col("q") >= 1, F.col("a") + floor_div(F.coalesce("h", F.lit(0)), 2)).otherwise(
        floor_div(F.col("a"), 2)
    )
    return (
        _probe_frame(probes, key, window, b)
        .select("qid", "q", "valid")
        .join(per_probe, "qid", "left")
        .select("qid", F.when(F.col("valid"), est).cast("long").alias("estimate"))
    )


def exact_window_counts(arrivals: DataFrame, probes: DataFrame, key: str = "octet",
                        window: int = WINDOW, eps: float = EPSILON) -> DataFrame:
    """Exact arrivals of the probe's key with ``t - w <= seq < t``: ``qid, exact``."""
    b = block_size(window, eps)
    p = _probe_frame(probes, key, window, b)
    req = p.filter("valid").select("qid", key, (F.col("t") - F.col("w")).alias("lo"), (F.col("t") - 1).alias("hi"))
    counts = range_count(arrivals, req, [key], ["qid"], b, BLOCK_OFFSET)
    return p.select("qid", "valid").join(counts, "qid", "left").select(
        "qid", F.when(F.col("valid"), F.col("n")).cast("long").alias("exact")
    )


def error_bound(w: F.Column, b: int) -> F.Column:
    """``ceil(B/2) + (w mod B)``."""
    return F.lit((b + 1) // 2) + F.pmod(w, F.lit(b))


def busiest_windows(arrivals: DataFrame, key: str = "octet", window: int = WINDOW, piece: int = 1 << 16) -> DataFrame:
    """``key, peak, t``: the most arrivals of a key with ``t - window <= seq < t``, over all ``t``,
    and the smallest such ``t``.

    A count can only peak right after an arrival. The clock is cut into pieces, and an arrival also
    enters the next piece if a window there can reach back to it. So a window partition holds one
    piece of one key, however many arrivals the key has.
    """
    if piece < window:
        raise ValueError(f"a piece of {piece} positions is shorter than the window of {window}")
    seq, own = F.col("seq"), floor_div(F.col("seq"), piece)
    reaches_on = F.pmod(seq, F.lit(piece)) > piece - window
    rows = arrivals.select(
        key, "seq", own.alias("own"), F.explode(F.when(reaches_on, F.array(own, own + 1)).otherwise(F.array(own))).alias("piece")
    )
    before = Window.partitionBy(key, "piece").orderBy("seq").rangeBetween(1 - window, 0)
    counted = rows.withColumn("n", F.count(F.lit(1)).over(before)).filter(F.col("own") == F.col("piece"))
    top = counted.groupBy(key).agg(F.max(F.struct("n", (-seq).alias("at"))).alias("top"))
    return top.select(key, F.col("top.n").alias("peak"), (1 - F.col("top.at")).alias("t"))
