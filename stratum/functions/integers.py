"""Integer column arithmetic that stays exact for any long."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_or_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def floor_div(a: Column, b) -> Column:
    """Floor of ``a / b`` for a positive divisor, exact for any long."""
    b = lit_or_col(b)
    return F.call_function("div", a - F.pmod(a, b), b)


def shift_left(a: Column, n) -> Column:
    """``a << n`` where ``n`` may be a column."""
    return F.call_function("shiftleft", a, lit_or_col(n).cast("int"))


def shift_right(a: Column, n) -> Column:
    """``a >> n`` (arithmetic) where ``n`` may be a column."""
    return F.call_function("shiftright", a, lit_or_col(n).cast("int"))
