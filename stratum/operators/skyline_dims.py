"""Skylines over any number of dimensions of any ordered type, each minimised or maximised.

Point ``a`` dominates ``b`` when it is at least as good everywhere and better somewhere; so equal
points don't dominate each other. The points of every partition are pruned among themselves first.
The few that survive are dealt into blocks, and every block is checked against every other, each
pair in a task of its own; so neither a task nor the driver ever holds all survivors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import job_dir

#: Points of one block of survivors, and most that a task holds while it prunes.
BLOCK = 4096
HELD = 20_000
#: Points compared at once.
_STRIP = 256


def ranks(column: pa.ChunkedArray, best: str) -> np.ndarray:
    """Whole numbers in the order of the values, equal for equal ones, small for good ones. NaN is
    above all numbers, and -0.0 equals 0.0."""
    if pa.types.is_floating(column.type):
        values = column.to_numpy().astype(np.float64) + 0.0
        order = np.unique(values, return_inverse=True)[1]
    elif pa.types.is_boolean(column.type):
        order = column.to_numpy().astype(np.int64)
    else:
        order = pc.rank(column.combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int64)
    return order if best == "min" else -order


def dominated(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether some row of ``others`` dominates each row of ``points``, small numbers being good."""
    out = np.zeros(len(points), bool)
    for at in range(0, len(others), _STRIP):
        strip = others[None, at : at + _STRIP]
        left = np.flatnonzero(~out)
        for start in range(0, len(left), BLOCK):
            some = left[start : start + BLOCK]
            own = points[some][:, None]
            out[some] = ((strip <= own).all(2) & (strip < own).any(2)).any(1)
    return out


def undominated(points: np.ndarray) -> np.ndarray:
    """Places of one copy of each row that no other row dominates."""
    _, first = np.unique(points, axis=0, return_index=True)
    # The rows are now in lexicographic order, in which a row follows all that dominate it.
    rows, kept = points[first], np.empty(0, int)
    for at in range(0, len(rows), _STRIP):
        strip = np.arange(at, min(at + _STRIP, len(rows)))
        strip = strip[~dominated(rows[strip], rows[kept])]
        kept = np.concatenate([kept, strip[~dominated(rows[strip], rows[strip])]])
    return first[kept]


def skyline(df: DataFrame, dimensions: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` that no other row dominates on ``dimensions``, pairs of a column and ``min`` or
    ``max``. All copies of such a row stay; rows with a null dimension take no part."""
    names, best = [c for c, _ in dimensions], [b for _, b in dimensions]
    if not names or set(best) - {"min", "max"}:
        raise ValueError("a skyline needs dimensions, each with min or max")
    spark = df.sparkSession
    rows = df.filter(" AND ".join(f"`{c}` IS NOT NULL" for c in names))
    points = rows.select(*[F.col(c).alias(f"d{i}") for i, c in enumerate(names)])
    coded = lambda table: np.stack([ranks(c, b) for c, b in zip(table.columns, best)], 1)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            held = held.take(undominated(coded(held))) if len(held) else held
            if len(held) > HELD:
                yield from held.combine_chunks().to_batches()
                held = None
        if held is not None:
            yield from held.combine_chunks().to_batches()

    def stored(part: DataFrame) -> DataFrame:
        path = job_dir(spark, "skyline-points", fresh=True)
        part.write.parquet(path)
        return spark.read.schema(part.schema).parquet(path)

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    columns = points.columns
    first = stored(points.mapInArrow(prune, ddl))
    blocks = -(-first.count() // BLOCK) or 1
    left = stored(first.repartition(blocks, *columns).mapInArrow(prune, ddl).distinct())
    blocks = -(-left.count() // BLOCK) or 1

    def beaten(own: pa.Table, others: pa.Table) -> pa.Table:
        both = pa.concat_tables([own.select(columns), others.select(columns)])
        codes = coded(both)
        return own.select(columns).filter(pa.array(dominated(codes[: len(own)], codes[len(own) :])))

    deal, every = F.pmod(F.xxhash64(*columns), F.lit(blocks)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    own = left.select("*", deal.alias("a"), every.alias("b")).groupBy("a", "b")
    others = left.select("*", every.alias("a"), deal.alias("b")).groupBy("a", "b")
    lost = own.cogroup(others).applyInArrow(beaten, ddl).distinct()
    final = stored(left.join(lost, columns, "left_anti"))
    same = [F.col(f"`{c}`") == F.col(f"d{i}") for i, c in enumerate(names)]
    return rows.join(final, same, "left_semi")
