"""Approximate nearest neighbours by cross-polytope hashing, with exact distances at the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import stored

#: Hash tables, buckets that a query looks into in each, and most rows of a bucket in one task.
TABLES = 8
PROBES = 12
BLOCK_ROWS = 20_000
#: Queries that meet such a block in one task where all vectors are compared.
BLOCK_QUERIES = 1000
#: Bands of length for each doubling. Within one, direction decides what is near.
BANDS = 4
_BATCH = 4096


def _signs(dims: int) -> np.ndarray:
    """Three rows of random signs for each table; the same on every machine."""
    return np.random.default_rng(20).choice([-1.0, 1.0], (TABLES, 3, dims))


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """A pseudo-random rotation: three times, flip signs and apply the fast Hadamard transform.
    The number of columns is a power of two."""
    n, dims = x.shape
    for row in signs:
        x = x * row
        half = 1
        while half < dims:
            x = x.reshape(n, dims // (2 * half), 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
            half *= 2
        x = x.reshape(n, dims) / np.sqrt(dims)
    return x


def buckets(vectors: np.ndarray, signs: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated vector, nearest first: axis ``i`` has
    the number ``2 i``, or ``2 i + 1`` on its negative side."""
    turned = rotate(vectors, signs)
    both = np.stack([-turned, turned], 2).reshape(len(turned), -1)
    return np.argsort(both, axis=1, kind="stable")[:, :probes]


def _hashes(rows: DataFrame, probes: int, dims: int) -> DataFrame:
    """``id, vector, tab, bucket`` for each table and probe."""
    width = 1 << max(1, (dims - 1).bit_length())

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = _signs(width)
        for whole in batches:
            for at in range(0, len(whole), _BATCH):
                batch = whole.slice(at, _BATCH)
                n = len(batch)
                x = np.zeros((n, width))
                x[:, :dims] = batch.column(1).flatten().to_numpy().reshape(n, dims)
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for t in range(TABLES):
                    found = buckets(x, signs[t], min(probes, 2 * width))
                    take = pa.array(np.repeat(np.arange(n), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(take), batch.column(1).take(take), pa.array(np.full(len(take), t, np.int32)),
                         pa.array(found.ravel().astype(np.int32))], names=["id", "vector", "tab", "bucket"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {id_type}, vector array<double>, tab int, bucket int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", probes: int = PROBES) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows of ``vectors`` found nearest to each query.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id, and a
    query's own id is left out. Vectors that are null, zero, of a length other than most, or that hold null or
    non-finite components take no part, nor do null ids. Repeated ids count once.

    Unit vectors hash to the nearest signed axis after a pseudo-random rotation, in ``TABLES``
    tables. Queries also look into the next nearest ones, ``probes`` in all. Every pair that meets
    in a bucket is measured on the original vectors. Equal vectors enter the tables once, with the
    ``k + 1`` smallest ids, and buckets beyond ``BLOCK_ROWS`` are dealt out in blocks that all their
    queries visit, so that no task grows with a hot vector or bucket. Queries that meet fewer than
    ``k`` vectors this way are compared with all of them, also in blocks.

    Hashes know directions only, so they decide among vectors about as long as the query. Those in
    other bands of length are all compared unless their length alone puts them too far away. Where
    lengths differ much, the work grows with the number of queries times that of vectors.
    """
    spark = vectors.sparkSession
    usable = lambda df: df.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = usable(vectors)
    common = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    id_type = rows.schema["id"].dataType.simpleString()
    ddl = f"query_id {id_type}, id {id_type}, score double"
    if common is None:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, id {id_type}, score double").withColumnRenamed("id", id_col)
    dims = common["dims"]
    of_size = F.size("vector") == dims

    # Equal vectors share their distances: only the smallest ids of each can be among the nearest.
    key = F.xxhash64("vector")
    order = Window.partitionBy("key", "vector").orderBy("id")
    distinct = rows.filter(of_size).distinct().withColumn("key", key)
    few = distinct.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    band = F.coalesce(F.floor(F.log2("length") * BANDS + 0.5), F.lit(-(1 << 40)))
    measured = lambda df: df.select("id", "vector", length.alias("length")).withColumn("band", band)
    few = stored(measured(few), "distinct-vectors")
    wanted = stored(measured(usable(queries).filter(of_size).distinct()), "vector-queries")
    points = stored(_hashes(few.select("id", "vector"), 1, dims), "vector-buckets")
    asked = _hashes(wanted.select("id", "vector"), probes, dims)

    blocks = points.groupBy("tab", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = stored(blocks, "vector-blocks")
    own, every = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["id", "vector", "tab", "bucket"]
    points = points.join(F.broadcast(blocks), ["tab", "bucket"]).select(*columns, own.alias("block"))
    asked = asked.join(F.broadcast(blocks), ["tab", "bucket"]).select(*columns, every.alias("block"))

    def measure(asked: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("id", kind="stable")
        ids, out = points["id"].to_numpy(), []
        x = np.stack(points["vector"].to_numpy()) if len(points) else np.empty((0, dims))
        for query, vector in zip(asked["id"], asked["vector"]):
            score = np.sqrt(((x - vector) ** 2).sum(1))
            score[ids == query] = np.inf
            limit = np.partition(score, k - 1)[k - 1] if len(score) > k else np.inf
            near = np.flatnonzero(score <= limit)
            near = near[np.argsort(score[near], kind="stable")][:k]
            near = near[np.isfinite(score[near])]
            out.append(pd.DataFrame({"query_id": query, "id": ids[near], "score": score[near]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    def met(asked: DataFrame, points: DataFrame, *keys: str) -> DataFrame:
        return asked.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInPandas(measure, ddl)

    def closest(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy("score", "id")
        once = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    found = stored(closest(met(asked, points, "tab", "bucket", "block")), "hashed-neighbours")
    bands = few.groupBy("band").agg(
        F.min("length").alias("lo"), F.max("length").alias("hi"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")
    )
    bands = stored(bands, "vector-bands")
    # The distance is at least the difference of the lengths; a little less allows for rounding.
    gap = F.greatest(F.col("lo") - F.col("length"), F.col("length") - F.col("hi")) - (F.col("length") + F.col("lo")) * 1e-9
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("far"))
    visits = wanted.withColumnRenamed("band", "own").join(full, "id", "left").crossJoin(F.broadcast(bands))
    visits = visits.filter(F.col("far").isNull() | ((F.col("own") != F.col("band")) & (gap <= F.col("far"))))
    visits = stored(visits.select("id", "vector", "band", "blocks"), "band-visits")
    if not visits.isEmpty():
        plan = visits.groupBy("band", "blocks").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("parts"))
        plan = F.broadcast(stored(plan, "band-parts"))
        deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        visits = visits.drop("blocks").join(plan, "band").select("id", "vector", "band", deal("parts").alias("part"), each("blocks").alias("block"))
        others = few.join(plan, "band").select("id", "vector", "band", deal("blocks").alias("block"), each("parts").alias("part"))
        found = closest(found.select("query_id", "id", "score").union(met(visits, others, "band", "block", "part")))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
