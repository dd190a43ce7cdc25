"""Column-store style jobs over the listing lines, the listings table and the order files.

The listing lines are headerless CSV under the declared schema ``listing_id BIGINT, title
STRING, city STRING, price INT, age INT, rating FLOAT``; malformed lines are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import positions, relational
from stratum.session import job_dir
from stratum.sources import delimited
from stratum.sources.tables import read_if_there, read_table

# Predicates of the two column-store selections.
SELECT_PREDICATES = [("price", "<=", 250000), ("age", ">", 10), ("age", "<=", 40), ("rating", ">=", 2.5),
                     ("city", "=", "Korvessa")]
SELECT_COLUMNS = ["listing_id", "title", "price"]
CODED_PREDICATES = [("city", "=", "Korvessa"), ("price", "<", 200000), ("age", ">=", 5)]
CODED_COLUMNS = ["listing_id", "city", "price"]


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return delimited.parse_csv(read_table(spark, base, "listing_lines"))


def _typed(spark: SparkSession, base: str) -> DataFrame:
    return delimited.typed_rows(_parsed(spark, base))


def scan_listing_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed table and quarantine of malformed lines written below ``out_dir`` (replacing
    earlier output); returns the typed table as stored."""
    parsed = delimited.parse_csv(lines).cache()
    delimited.typed_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/typed")
    delimited.malformed_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    parsed.unpersist()
    return lines.sparkSession.read.parquet(f"{out_dir}/typed")


def csv_typed_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed listing lines with provenance; malformed lines quarantined."""
    return scan_listing_lines(read_table(spark, base, "listing_lines"), job_dir(spark, "csv_typed_scan"))


def listing_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Malformed listing lines (not blank, wrong field count or an unparsable cell): file,
    line_no, line."""
    return delimited.malformed_rows(_parsed(spark, base))


def order_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Malformed order lines (fewer than nine fields or a non-integer key): file, line_no, line."""
    return parse_orders(read_table(spark, base, "order_lines"))[1]


def typed_filter(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose rating equals 4.1 as a 32-bit float."""
    typed = _typed(spark, base)
    return typed.filter(relational.compare(typed, "rating", "=", 4.1)).select("file", "line_no", "listing_id", "rating")


def select_project(spark: SparkSession, base: str) -> DataFrame:
    """rating, city, listing_id of every well-formed line, duplicates kept."""
    return relational.select_project(_typed(spark, base), ["rating", "city", "listing_id"])


def row_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense 0-based position of every distinct (file, line_no) in file order."""
    return positions.ordered_positions(read_table(spark, base, "listing_lines"), "file", "line_no")


def positional_join(spark: SparkSession, base: str) -> DataFrame:
    """Separately filtered single-column tables stitched back together by row position."""
    lines = read_table(spark, base, "listing_lines")
    ids = positions.ordered_positions(lines, "file", "line_no")
    typed = delimited.typed_rows(delimited.parse_csv(lines)).join(ids, ["file", "line_no"])
    price = typed.select("row_id", "price").filter(F.col("price") <= 150000)
    city = typed.select("row_id", "city").filter(F.col("city") == "Quillmarsh")
    title = typed.select("row_id", "title")
    return price.join(city, "row_id", "left_semi").join(title, "row_id").select("row_id", "title", "price")


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """The listings table and the well-formed listing lines as one offer table."""
    cols = ["listing_id", "city", "price", "age", "rating"]
    table = read_table(spark, base, "listings").select(F.lit("table").alias("source"), *cols)
    lines = _typed(spark, base).select(F.lit("lines").alias("source"), *cols)
    return relational.union_all(table, lines)


def select_lines(lines: DataFrame, predicates, columns, out_dir: str) -> DataFrame:
    """Filter and project typed CSV lines; quarantine and headerless CSV result written."""
    parsed = delimited.parse_csv(lines).cache()
    delimited.malformed_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    result = relational.select_project(relational.conjunctive_filter(delimited.typed_rows(parsed), predicates), columns)
    delimited.write_csv(result, f"{out_dir}/result")
    parsed.unpersist()
    schema = result.schema
    return delimited.read_csv(lines.sparkSession, f"{out_dir}/result", schema)


def conjunctive_select(spark: SparkSession, base: str) -> DataFrame:
    """The column-store selection without writing: listing_id, title, price of passing lines."""
    typed = _typed(spark, base)
    return relational.select_project(relational.conjunctive_filter(typed, SELECT_PREDICATES), SELECT_COLUMNS)


def column_store_select(spark: SparkSession, base: str) -> DataFrame:
    """Conjunctive filter and projection over the listing lines, written as headerless CSV."""
    lines = read_table(spark, base, "listing_lines")
    return select_lines(lines, SELECT_PREDICATES, SELECT_COLUMNS, job_dir(spark, "column_store_select"))


def coded_select(lines: DataFrame, out_dir: str) -> DataFrame:
    """The selection with the city column dictionary-coded.

    Equality on city is tested on codes: the dictionary is filtered to the literal and
    semi-joined on the code; the other predicates run on values; codes are decoded on output.
    """
    spark = lines.sparkSession
    parsed = delimited.parse_csv(lines).cache()
    delimited.malformed_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    typed = delimited.typed_rows(parsed)
    positions.dense_codes(typed, "city").write.mode("overwrite").parquet(f"{out_dir}/dictionary")
    dictionary = spark.read.parquet(f"{out_dir}/dictionary")
    coded = positions.encode(typed, "city", dictionary, "city_code")
    eq = [p for p in CODED_PREDICATES if p[0] == "city" and p[1] == "="]
    rest = [p for p in CODED_PREDICATES if not (p[0] == "city" and p[1] == "=")]
    for _, _, value in eq:
        wanted = dictionary.filter(F.col("value") == value).select(F.col("code").alias("city_code"))
        coded = coded.join(wanted, "city_code", "left_semi")
    kept = relational.conjunctive_filter(coded, rest)
    result = positions.decode(kept, "city_code", dictionary, "city").select(*CODED_COLUMNS)
    delimited.write_csv(result, f"{out_dir}/result")
    parsed.unpersist()
    return delimited.read_csv(spark, f"{out_dir}/result", result.schema)


def compressed_column_store_select(spark: SparkSession, base: str) -> DataFrame:
    """Selection over the lines with city dictionary-coded; equals the uncoded selection."""
    return coded_select(read_table(spark, base, "listing_lines"), job_dir(spark, "compressed_column_store_select"))


def uncoded_select(spark: SparkSession, base: str) -> DataFrame:
    """The same selection as :func:`compressed_column_store_select`, without coding."""
    typed = _typed(spark, base)
    return relational.select_project(relational.conjunctive_filter(typed, CODED_PREDICATES), CODED_COLUMNS)


def dictionary_build(spark: SparkSession, base: str) -> DataFrame:
    """City dictionary of listings: value, code, codes dense in binary text order."""
    return positions.dense_codes(read_table(spark, base, "listings"), "city")


def dictionary_encode(spark: SparkSession, base: str) -> DataFrame:
    """Listings with city replaced by its code; the dictionary is written beside the coded table."""
    out = job_dir(spark, "dictionary_encode")
    listings = read_table(spark, base, "listings")
    positions.dense_codes(listings, "city").write.mode("overwrite").parquet(f"{out}/dictionary")
    dictionary = spark.read.parquet(f"{out}/dictionary")
    coded = positions.encode(listings.select("listing_id", "city", "price", "age"), "city", dictionary, "city_code")
    coded.write.mode("overwrite").parquet(f"{out}/coded")
    return spark.read.parquet(f"{out}/coded")


def extend_dictionary(base_values: DataFrame, new_values: DataFrame, path: str) -> DataFrame:
    """Upsert the values of ``new_values`` into the dictionary table at ``path``.

    The table is created from ``base_values`` when absent. Values not yet in it get the next
    codes, in binary text order, and are appended; existing codes never change, so a re-run
    appends nothing. Returns ``value, code, is_new`` (absent from ``base_values``).
    """
    spark = base_values.sparkSession
    current = read_if_there(spark, path)
    if current is None:
        positions.dense_codes(base_values, "value").write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    top = current.agg(F.coalesce(F.max("code"), F.lit(-1))).first()[0]
    fresh = new_values.select("value").distinct().join(current, "value", "left_anti")
    added = positions.dense_codes(fresh, "value").select(
        "value", (F.col("code") + F.lit(top) + 1).cast("int").alias("code")
    )
    added.write.mode("append").parquet(path)
    base_set = base_values.select("value").distinct().withColumn("old", F.lit(True))
    return spark.read.parquet(path).join(base_set, "value", "left").select(
        "value", "code", F.col("old").isNull().alias("is_new")
    )


def dictionary_extend(spark: SparkSession, base: str) -> DataFrame:
    """City dictionary of listings extended with new cities of the well-formed lines. Each call
    builds the dictionary of its own tables first."""
    path = job_dir(spark, "dictionary_extend", fresh=True) + "/dictionary"
    listings = read_table(spark, base, "listings").select(F.col("city").alias("value"))
    lines = _typed(spark, base).select(F.col("city").alias("value"))
    return extend_dictionary(listings, lines, path)


def csv_sink(spark: SparkSession, base: str) -> DataFrame:
    """Listings written as headerless CSV (replacing earlier output) and read back."""
    listings = read_table(spark, base, "listings")
    path = job_dir(spark, "csv_sink") + "/listings"
    delimited.write_csv(listings, path)
    return delimited.read_csv(spark, path, listings.schema)


def _orders(lines: DataFrame) -> DataFrame:
    parts = delimited.pipe_fields(F.col("line"))
    okey = F.trim(delimited.field(parts, 0)).try_cast("bigint")
    ckey = F.trim(delimited.field(parts, 1)).try_cast("bigint")
    return delimited.distinct_lines(lines).select(
        "file", "line_no", "line", parts.alias("parts"), okey.alias("o_orderkey"), ckey.alias("o_custkey"),
        (F.trim(F.coalesce(F.col("line"), F.lit(""))) == "").alias("blank"),
    )


def parse_orders(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, malformed)`` order lines: typed positional fields, and non-blank lines with
    fewer than nine fields or non-integer keys."""
    o = _orders(lines)
    ok = (F.size("parts") >= 9) & F.col("o_orderkey").isNotNull() & F.col("o_custkey").isNotNull()
    typed = o.filter(~F.col("blank") & ok).select(
        "file", "line_no", "o_orderkey", "o_custkey",
        delimited.field(F.col("parts"), 2).alias("o_orderstatus"),
        F.trim(delimited.field(F.col("parts"), 3)).try_cast("double").alias("o_totalprice"),
        F.trim(delimited.field(F.col("parts"), 4)).try_cast("date").alias("o_orderdate"),
        delimited.field(F.col("parts"), 5).alias("o_orderpriority"),
        delimited.field(F.col("parts"), 8).alias("o_comment"),
    )
    bad = o.filter(~F.col("blank") & ~ok).select("file", "line_no", "line")
    return typed, bad


def pipe_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed positional fields of the pipe-delimited order lines; malformed lines quarantined."""
    out = job_dir(spark, "pipe_table_scan")
    typed, bad = parse_orders(read_table(spark, base, "order_lines"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return typed


def orders_of_known_customers(cust_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """``o_custkey, o_comment`` of order lines whose customer key is some customer's key.

    Keys compare as integers; the customer side is reduced to distinct keys, so a customer
    listed twice does not multiply orders.
    """
    cparts = delimited.pipe_fields(F.col("line"))
    customers = (
        delimited.distinct_lines(cust_lines)
        .select(F.trim(delimited.field(cparts, 0)).try_cast("bigint").alias("o_custkey"))
        .filter(F.col("o_custkey").isNotNull())
        .distinct()
    )
    o = _orders(order_lines).filter(~F.col("blank") & (F.size("parts") >= 9) & F.col("o_custkey").isNotNull())
    orders = o.select("o_custkey", F.trim(delimited.field(F.col("parts"), 8)).alias("o_comment"))
    return orders.join(customers, "o_custkey", "left_semi")


def customer_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose customer exists (no output file): o_custkey, o_comment."""
    return orders_of_known_customers(read_table(spark, base, "cust_lines"), read_table(spark, base, "order_lines"))


def customer_order_semijoin(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose customer exists, written as one headerless CSV file.

    The rows come back from a copy that all tasks write and read, as one task reads a CSV file. The
    copy is packed tightly, as the one task that writes the file reads all of it.
    """
    result = orders_of_known_customers(read_table(spark, base, "cust_lines"), read_table(spark, base, "order_lines"))
    copy = job_dir(spark, "customer_order_semijoin/rows", fresh=True)
    result.write.option("compression", "zstd").parquet(copy)
    rows = spark.read.schema(result.schema).parquet(copy)
    delimited.write_csv(rows, job_dir(spark, "customer_order_semijoin") + "/result", single_file=True)
    return rows


ROW_IDS_SQL = """
SELECT file, line_no, (row_number() OVER (ORDER BY file, line_no) - 1)::BIGINT AS row_id
FROM (SELECT DISTINCT file, line_no FROM listing_lines)
"""

DICTIONARY_SQL = """
SELECT city AS value, (dense_rank() OVER (ORDER BY city) - 1)::INTEGER AS code
FROM (SELECT DISTINCT city FROM listings)
"""

DICTIONARY_ENCODE_SQL = f"""
WITH d AS ({DICTIONARY_SQL})
SELECT l.listing_id, d.code AS city_code, l.price, l.age FROM listings l JOIN d ON l.city = d.value
"""

CSV_SINK_SQL = "SELECT listing_id, city, kind, price, age, area_m2, rating, title FROM listings"

_ORDER_PARTS = """
o AS (
    SELECT file, line_no, line,
           CASE WHEN line LIKE '%|' THEN string_split(line, '|')[1:-2] ELSE string_split(line, '|') END AS p
    FROM (SELECT DISTINCT file, line_no, line FROM order_lines)
    WHERE trim(line, ' ') <> ''
)"""

PIPE_TABLE_SQL = f"""
WITH {_ORDER_PARTS}
SELECT file, line_no, TRY_CAST(trim(p[1], ' ') AS BIGINT) AS o_orderkey, TRY_CAST(trim(p[2], ' ') AS BIGINT) AS o_custkey,
       p[3] AS o_orderstatus, TRY_CAST(trim(p[4], ' ') AS DOUBLE) AS o_totalprice,
       TRY_CAST(trim(p[5], ' ') AS DATE) AS o_orderdate, p[6] AS o_orderpriority, p[9] AS o_comment
FROM o
WHERE len(p) >= 9 AND TRY_CAST(trim(p[1], ' ') AS BIGINT) IS NOT NULL AND TRY_CAST(trim(p[2], ' ') AS BIGINT) IS NOT NULL
"""

CUSTOMER_ORDER_SQL = f"""
WITH {_ORDER_PARTS},
c AS (
    SELECT DISTINCT TRY_CAST(trim(string_split(line, '|')[1], ' ') AS BIGINT) AS k
    FROM (SELECT DISTINCT file, line_no, line FROM cust_lines) WHERE trim(line, ' ') <> ''
)
SELECT TRY_CAST(trim(p[2], ' ') AS BIGINT) AS o_custkey, trim(p[9], ' ') AS o_comment
FROM o
WHERE len(p) >= 9 AND TRY_CAST(trim(p[2], ' ') AS BIGINT) IN (SELECT k FROM c WHERE k IS NOT NULL)
"""

ORDER_QUARANTINE_SQL = """
WITH o AS (
    SELECT file, line_no, line,
           CASE WHEN line LIKE '%|' THEN string_split(line, '|')[1:-2] ELSE string_split(line, '|') END AS p
    FROM (SELECT DISTINCT file, line_no, line FROM order_lines)
    WHERE trim(coalesce(line, ''), ' ') <> ''
)
SELECT file, line_no, line FROM o
WHERE NOT (len(p) >= 9 AND TRY_CAST(trim(p[1], ' ') AS BIGINT) IS NOT NULL AND TRY_CAST(trim(p[2], ' ') AS BIGINT) IS NOT NULL)
"""
