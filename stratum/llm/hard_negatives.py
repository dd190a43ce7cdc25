"""Hard negatives for training embeddings: other labels' vectors that score almost like a positive.

Vectors are rounded to whole numbers, so that scores and ties are exact. Blocks of anchors meet
blocks of candidates in tasks, which multiply them by Strassen's method and keep the few best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import stored

#: A component counts in steps of one over this.
STEPS = 256
#: Rows of a block of anchors and of one of candidates, and candidates multiplied at once.
ANCHORS, CANDIDATES, TILE = 4096, 8192, 2048
#: Matrices that are this small on any side are multiplied directly.
LEAF = 16


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices of 64-bit integers, by seven products of quarters instead of
    eight. Odd sides are padded with zeros. Sums may wrap around on the way, which cancels out as
    long as the result fits."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    if n % 2 or k % 2 or m % 2:
        a = np.pad(a, ((0, n % 2), (0, k % 2)))
        b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = (n + 1) // 2, (k + 1) // 2, (m + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l], out[:i, l:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :l], out[i:, l:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:n, :m]


def whole_numbers(lists: pa.ListArray) -> np.ndarray:
    """The vectors as rows of whole numbers, shorter ones filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return np.floor(STEPS * out)


def fitting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as 64-bit integers with as many columns, if no score of theirs can exceed 64 bits."""
    k = max(a.shape[1], b.shape[1], 1)
    a, b = (np.pad(x, ((0, 0), (0, k - x.shape[1]))) for x in (a, b))
    if k * np.abs(a).max(initial=1) * np.abs(b).max(initial=1) >= 2.0**62:
        raise OverflowError("scores of such large components don't fit in 64 bits")
    return a.astype(np.int64), b.astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, highest first and ties in order."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        own = scores[places]
        limit = np.partition(own, len(own) - k)[len(own) - k]
        above, ties = places[own > limit], places[own == limit]
        places = np.concatenate([above, ties[: k - len(above)]])
    return places[np.lexsort((places, -scores[places]))]


class Heap:
    """The ``k`` best ``(score, id)`` seen so far, best first. Two heaps merge into one."""

    def __init__(self, k: int) -> None:
        self.k, self.rows = k, []

    def merge(self, rows: list[tuple[int, object]]) -> None:
        if rows:
            self.rows = sorted(self.rows + rows, key=lambda r: (-r[0], r[1]))[: self.k]


def _met(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int, find: Callable[[pa.Table, pa.Table], Iterator[tuple]],
         ddl: str) -> DataFrame:
    """What ``find`` yields for every block of anchors with every block of rows, each pair in a task."""
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", deal(parts).alias("part"), every(blocks).alias("block"))
    right = rows.select("id", "label", "vector", every(parts).alias("part"), deal(blocks).alias("block"))
    # An empty table of the result's columns gives their Arrow types.
    schema = rows.sparkSession.createDataFrame([], ddl).toArrow().schema

    def pair(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        columns = list(zip(*find(anchors, rows))) if len(anchors) and len(rows) else [[] for _ in schema]
        return pa.table([pa.array(list(c), f.type) for c, f in zip(columns or [[] for _ in schema], schema)], schema=schema)

    return left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(pair, ddl)


def _numpy(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().to_numpy(zero_copy_only=False)


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, labels, scores)`` of the candidates, by id and ``TILE`` at a time."""
    rows = rows.sort_by("id")
    a, b = fitting(whole_numbers(anchors["vector"].combine_chunks()), whole_numbers(rows["vector"].combine_chunks()))
    ids, labels = _numpy(rows["id"]), _numpy(rows["label"])
    for at in range(0, len(ids), TILE):
        yield ids[at : at + TILE], labels[at : at + TILE], multiply(a, b[at : at + TILE].T)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components are rounded down to steps of 1/256
    and counted in such steps. The positives of an anchor are the best scoring rows of its label.
    For each of them come the best rows of other labels whose score is at most that of the positive
    and at least ``least_percent`` of it; ``rank`` numbers them from 1. Ties go to the smaller id.

    ``is_anchor`` is a condition on the columns of ``vectors``. Rows without an id, a label or a
    vector, or with a component that is null, infinite or no number, take no part. Of rows with one
    id the least by label and vector counts. Shorter vectors count as filled up with zeros. Scores
    beyond 64 bits are an error.

    Anchors are met twice: first to find their positives, whose scores then bound the negatives.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows, "labelled-vectors")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, parts = max(1, -(-n_rows // CANDIDATES)), max(1, -(-n_anchors // ANCHORS))
    anchors = rows.filter("anchor").select("id", "label", "vector")
    id_type = rows.schema["id"].dataType.simpleString()

    def same_label(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
        for label in anchors["label"].unique():
            own, others = (t.filter(pc.equal(t["label"], label)) for t in (anchors, rows))
            heaps = {anchor: Heap(positives) for anchor in own["id"].to_pylist()}
            for ids, _, scores in _tiles(own, others):
                for (anchor, heap), row in zip(heaps.items(), scores):
                    found = best(row, ids != anchor, positives)
                    heap.merge(list(zip(row[found].tolist(), ids[found].tolist())))
            yield from ((anchor, *row) for anchor, heap in heaps.items() for row in heap.rows)

    def below_positives(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
        wanted = [
            (anchor, label, [(p["score"], -(-least_percent * p["score"] // 100), p["id"], Heap(negatives)) for p in own])
            for anchor, label, own in zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")))
        ]
        for ids, labels, scores in _tiles(anchors, rows):
            for (_, label, windows), row in zip(wanted, scores):
                lowest, highest = min(w[1] for w in windows), max(w[0] for w in windows)
                near = np.flatnonzero((row >= lowest) & (row <= highest) & (labels != label))
                row, own_ids = row[near], ids[near]
                for high, low, _, heap in windows if len(near) else ():
                    found = best(row, (row >= low) & (row <= high), negatives)
                    heap.merge(list(zip(row[found].tolist(), own_ids[found].tolist())))
        for anchor, _, windows in wanted:
            yield from ((anchor, positive, high, *row) for high, _, positive, heap in windows for row in heap.rows)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = _met(anchors, rows, blocks, parts, same_label, f"anchor_id {id_type}, score long, id {id_type}")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    wanted = stored(anchors.join(near.withColumnRenamed("anchor_id", "id"), "id"), "anchors-with-positives")
    found = _met(
        wanted, rows, blocks, parts, below_positives,
        f"anchor_id {id_type}, positive_id {id_type}, positive_score long, negative_score long, negative_id {id_type}",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
