"""Typed comparisons, conjunctive filters, projections and bag unions."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five comparisons a predicate may use.
COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def compare(df: DataFrame, column: str, op: str, value) -> Column:
    """``column op value`` with the literal cast to the column's type.

    A ``float`` column is compared with a 32-bit literal, so ``rating = 4.1`` matches a
    stored 4.1f. Null fails every predicate.
    """
    if op not in COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}; expected one of {sorted(COMPARISONS)}")
    dtype = df.schema[column].dataType
    return COMPARISONS[op](F.col(column), F.lit(value).cast(dtype))


def conjunctive_filter(df: DataFrame, predicates: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Rows passing every ``(column, op, value)``; a column may be tested more than once and an
    empty list keeps all rows. The condition reaches the scan as pushed filters."""
    cond = F.lit(True)
    for column, op, value in predicates:
        cond = cond & compare(df, column, op, value)
    return df.filter(cond)


def select_project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns in list order; repeats allowed, rows never de-duplicated."""
    return df.select(*[F.col(c) for c in columns])


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping every row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
