"""Text outputs: one-line answer files and helpers for headerless CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.integers import floor_div


def ordered_line(df: DataFrame, order: str, value: Column, group: int = 4096) -> DataFrame:
    """One row ``line``: ``value`` of every row joined by commas in ``order`` order.

    Nulls become empty fields. Rows are first joined per group of ``group`` consecutive order
    values in parallel; only the per-group strings meet in the final row.
    """
    v = F.coalesce(value.cast("string"), F.lit(""))
    per_group = (
        df.select(floor_div(F.col(order), group).alias("g"), F.struct(F.col(order).alias("o"), v.alias("v")).alias("e"))
        .groupBy("g")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda x: x["v"]), ",").alias("s"))
    )
    return per_group.agg(
        F.coalesce(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("g", "s"))), lambda x: x["s"]), ","),
            F.lit(""),
        ).alias("line")
    )


def write_line(line: DataFrame, path: str) -> None:
    """Write the single ``line`` column as one text file folder, replacing earlier output."""
    line.select("line").coalesce(1).write.mode("overwrite").text(path)
