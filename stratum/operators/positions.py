"""Dense 0-based positions and dictionary codes that do not depend on partitioning.

Both are two-level: rows are split into ordered pieces, the pieces are counted, a running sum
over the (small) table of piece sizes gives each piece its offset, and rows are numbered
inside their piece. No window ever holds more than one piece of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.integers import floor_div
from stratum.session import shared_dir

DEFAULT_CHUNK = 1 << 16


def ordered_positions(rows: DataFrame, group: str, pos: str, out: str = "row_id",
                      chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``group, pos, out``: distinct ``(group, pos)`` numbered 0, 1, 2, ... in that order.

    Pieces are ``(group, pos div chunk)``; the offsets come from a running sum over one row
    per piece.
    """
    keyed = rows.select(group, pos).distinct().withColumn("_piece", floor_div(F.col(pos), chunk))
    sizes = keyed.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        group, "_piece",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(group, "_piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    rn = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(pos))
    return (
        keyed.withColumn("_rn", rn)
        .join(offsets, [group, "_piece"])
        .select(group, pos, (F.col("_off") + F.col("_rn") - 1).cast("long").alias(out))
    )


def dense_codes(values: DataFrame, col: str, pieces: int | None = None) -> DataFrame:
    """``value, code``: the distinct non-null values of ``col`` coded 0, 1, 2, ... in binary
    (byte-wise) order.

    The distinct values are range-partitioned into ordered pieces and checkpointed to the
    shared folder, so that the piece sizes and the numbering see the same pieces.
    """
    spark = values.sparkSession
    shared_dir(spark)
    n = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.filter(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    ranged = distinct.repartitionByRange(n, "value").withColumn("_piece", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_piece",
        F.coalesce(F.sum("_n").over(Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    rn = F.row_number().over(Window.partitionBy("_piece").orderBy("value"))
    return (
        ranged.withColumn("_rn", rn)
        .join(F.broadcast(offsets), "_piece")
        .select("value", (F.col("_off") + F.col("_rn") - 1).cast("int").alias("code"))
    )


def encode(df: DataFrame, col: str, dictionary: DataFrame, out: str) -> DataFrame:
    """Replace ``col`` by its code from ``dictionary (value, code)``, keeping column order."""
    coded = df.join(dictionary.withColumnRenamed("value", col).withColumnRenamed("code", out), col, "left")
    return coded.select(*[out if c == col else c for c in df.columns])


def decode(df: DataFrame, code_col: str, dictionary: DataFrame, out: str) -> DataFrame:
    """Replace ``code_col`` by its value from ``dictionary (value, code)``."""
    coded = df.join(dictionary.withColumnRenamed("code", code_col).withColumnRenamed("value", out), code_col, "left")
    return coded.select(*[out if c == code_col else c for c in df.columns])
