"""Skyline jobs over the listings table: lower price and lower age are better (and, in three
dimensions, higher rating)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import skyline as S
from stratum.operators import skyline_dims
from stratum.sources.tables import read_table

# Cheap lines with low tax, and many pieces, a high discount and a late shipment.
LINE_DIMENSIONS = [
    ("l_extendedprice", "min"), ("l_tax", "min"), ("l_quantity", "max"), ("l_discount", "max"), ("l_shipdate", "max"),
]
LINE_COLUMNS = ["l_orderkey", "l_linenumber", *[c for c, _ in LINE_DIMENSIONS]]


def _listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings")


def skyline(spark: SparkSession, base: str) -> DataFrame:
    """Listings no other listing dominates on price and age."""
    return S.skyline_2d(_listings(spark, base), "price", "age")


def skyline_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Per city, the listings no other listing of the city dominates on price and age."""
    return S.skyline_2d(_listings(spark, base), "price", "age", group="city")


def skyline_three_dims(spark: SparkSession, base: str) -> DataFrame:
    """Listings undominated on low price, low age and high rating."""
    return S.skyline_3d(_listings(spark, base), "price", "age", "rating")


def skyline_any_dims(spark: SparkSession, base: str) -> DataFrame:
    """Order lines that no other line beats on ``LINE_DIMENSIONS``."""
    lines = read_table(spark, base, "lineitem").select(*LINE_COLUMNS)
    return skyline_dims.skyline(lines, LINE_DIMENSIONS)


def dominance_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per listing: listings of its city it dominates and that dominate it."""
    c = S.dominance_counts_2d(_listings(spark, base), "listing_id", "price", "age", group="city")
    return c.select("listing_id", "city", F.col("dominates").cast("long"), F.col("dominated_by").cast("long"))


def incomparable_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per listing: other listings of its city with which neither dominates (ties included)."""
    c = S.dominance_counts_2d(_listings(spark, base), "listing_id", "price", "age", group="city")
    return c.select(
        "listing_id", "city",
        (F.col("peers") - 1 - F.col("dominates") - F.col("dominated_by")).cast("long").alias("incomparable"),
    )


_P = "p AS (SELECT * FROM listings WHERE price IS NOT NULL AND age IS NOT NULL)"
_DOM = "(q.price <= p.price AND q.age <= p.age AND (q.price < p.price OR q.age < p.age))"

SKYLINE_SQL = f"""
WITH {_P}
SELECT listing_id, city, kind, price, age, area_m2, rating, title FROM p
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE {_DOM})
"""

SKYLINE_BY_GROUP_SQL = f"""
WITH {_P}
SELECT listing_id, city, kind, price, age, area_m2, rating, title FROM p
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.city = p.city AND {_DOM})
"""

SKYLINE_3D_SQL = """
WITH p AS (SELECT * FROM listings WHERE price IS NOT NULL AND age IS NOT NULL AND rating IS NOT NULL)
SELECT listing_id, city, kind, price, age, area_m2, rating, title FROM p
WHERE NOT EXISTS (
    SELECT 1 FROM p q WHERE q.price <= p.price AND q.age <= p.age AND q.rating >= p.rating
      AND (q.price < p.price OR q.age < p.age OR q.rating > p.rating))
"""

DOMINANCE_SQL = f"""
WITH {_P}
SELECT p.listing_id, p.city,
       (SELECT count(*) FROM p q WHERE q.city = p.city AND q.price >= p.price AND q.age >= p.age
            AND (q.price > p.price OR q.age > p.age)) AS dominates,
       (SELECT count(*) FROM p q WHERE q.city = p.city AND {_DOM}) AS dominated_by
FROM p
"""

INCOMPARABLE_SQL = f"""
WITH {_P}
SELECT p.listing_id, p.city,
       (SELECT count(*) FROM p q WHERE q.city = p.city AND q.listing_id <> p.listing_id
            AND NOT {_DOM}
            AND NOT (p.price <= q.price AND p.age <= q.age AND (p.price < q.price OR p.age < q.age))) AS incomparable
FROM p
"""
