"""IPv4 address parsing as column expressions.

An address is valid when, trimmed of spaces, it is four dot-separated decimals each in
0..255; leading zeros are allowed (``010.001.002.003`` is 10.1.2.3). Its value is the unsigned
32-bit number and its octet the first decimal.

One pattern decides whether a text is an address, and each of its four parts is then cast once,
so no row raises and nothing is parsed twice. Derive validity and the octet from the value in a
later projection (see :func:`with_ipv4`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One part of a dotted address: leading zeros, then a number up to 255.
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ADDRESS = rf"^{PART}(?:\.{PART}){{3}}$"


def ipv4_value(text: Column) -> Column:
    """Unsigned value of a dotted address, null when null, blank or malformed."""
    s = F.trim(text)
    parts = [F.substring_index(F.substring_index(s, ".", i + 1), ".", -1).cast("long") for i in range(4)]
    return F.when(s.rlike(ADDRESS), parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3])


def octet_of(addr: Column) -> Column:
    """First octet of an address value."""
    return F.shiftright(addr, 24).cast("int")


def with_ipv4(df: DataFrame, text: str, addr: str = "addr", octet: str | None = "octet",
              valid: str | None = None) -> DataFrame:
    """``df`` plus the address value (and optionally octet and validity) of column ``text``."""
    out = df.withColumn(addr, ipv4_value(F.col(text)))
    extra = []
    if octet:
        extra.append(octet_of(F.col(addr)).alias(octet))
    if valid:
        extra.append(F.col(addr).isNotNull().alias(valid))
    return out.select("*", *extra) if extra else out


def parse_ipv4(text: Column) -> Column:
    """Struct ``(valid boolean, addr bigint, octet int)``; ``valid`` is never null.

    Convenient for small tables; over large ones prefer :func:`with_ipv4`, which parses once.
    """
    value = ipv4_value(text)
    return F.struct(value.isNotNull().alias("valid"), value.alias("addr"), octet_of(value).alias("octet"))


def dotted(addr: Column) -> Column:
    """Dotted text of an unsigned 32-bit address value."""
    return F.concat_ws(
        ".",
        F.shiftright(addr, 24),
        F.shiftright(addr, 16).bitwiseAND(255),
        F.shiftright(addr, 8).bitwiseAND(255),
        addr.bitwiseAND(255),
    )
