"""Delimited text held as lines: typed CSV parsing, pipe-delimited fields, CSV output.

Lines arrive as a table ``(file, line_no, line)``; a repeated ``(file, line_no)`` is a copy of
the same line and is read once. Parsing is a column expression (``from_csv`` and string
functions), so it runs in generated code inside the scan's stage with no shuffle beyond the
de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schema of a listing line.
LISTING_FIELDS = (
    ("listing_id", "bigint"),
    ("title", "string"),
    ("city", "string"),
    ("price", "int"),
    ("age", "int"),
    ("rating", "float"),
)

# Reader options: double-quote quoting with doubled quotes inside, surrounding spaces ignored,
# and an impossible null marker so that an empty cell reads as an empty string.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
}


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file, line_no)``; rows sharing both are copies, so a whole-row
    ``distinct`` (a map-side combined hash aggregation) suffices."""
    return lines.select("file", "line_no", "line").distinct()


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted text not counted."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_csv(lines: DataFrame, fields: Sequence[tuple[str, str]] = LISTING_FIELDS) -> DataFrame:
    """Parse each line: ``file, line_no, line, blank, well_formed`` and the typed fields.

    A non-blank line is well formed when it has exactly ``len(fields)`` fields and every
    cell, trimmed of spaces, parses as its type (an empty number does not).
    """
    raw_schema = ", ".join(f"`_c{i}` string" for i in range(len(fields)))
    parsed = F.from_csv(F.col("line"), raw_schema, CSV_READ_OPTIONS)
    typed = []
    ok = csv_field_count(F.col("line")) == len(fields)
    for i, (name, kind) in enumerate(fields):
        cell = F.trim(parsed.getField(f"_c{i}"))
        value = F.coalesce(cell, F.lit("")) if kind == "string" else cell.try_cast(kind)
        typed.append(value.alias(name))
        ok = ok & value.isNotNull()
    blank = F.trim(F.coalesce(F.col("line"), F.lit(""))) == ""
    return distinct_lines(lines).select(
        "file", "line_no", "line", blank.alias("blank"),
        (~blank & F.coalesce(ok, F.lit(False))).alias("well_formed"), *typed,
    )


def typed_rows(parsed: DataFrame, fields: Sequence[tuple[str, str]] = LISTING_FIELDS) -> DataFrame:
    """Well-formed lines as ``file, line_no`` and the typed fields."""
    return parsed.filter("well_formed").select("file", "line_no", *[n for n, _ in fields])


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that are not well formed: ``file, line_no, line``."""
    return parsed.filter(~F.col("blank") & ~F.col("well_formed")).select("file", "line_no", "line")


def pipe_fields(line: Column) -> Column:
    """Fields of a pipe-delimited line without quoting; a trailing ``|`` adds no field."""
    parts = F.split(line, r"\|", -1)
    return F.when(line.endswith("|"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null."""
    return F.try_element_at(parts, F.lit(i + 1))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headerless CSV with standard double-quote quoting, replacing earlier output.

    Leading and trailing spaces and line ends in texts are kept, nulls are written as empty
    cells and empty texts as quoted ones, so :func:`read_csv` gives the table back. Only a single-file request gathers
    the rows into one task, which then runs all of ``df`` up to its last shuffle: pass a stored table.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` under ``schema``, failing on malformed rows."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
