"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a
hash of the whole text, which is computed only where the first two left a possible partner."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import numbered, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 256


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """``id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    Texts are equal when they are identical without ASCII white space; null texts equal empty
    ones. Of a group the row with the most characters stays, then the one with the smallest id
    (null ids last). Rows repeated under one id count one by one and share their decision. A text without
    a copy is its own group of one; its ``digest`` (SHA-256 of the text without white space) is
    null unless ``hash_all`` is set.

    Suspects are the pairs of length and first characters that two or more rows share. Rows are
    counted per pair before anything is dealt out, so a common length costs one task no more than
    its different beginnings. Spark broadcasts the suspects while they are few; beyond that it
    joins by shuffling, and splits what many rows share.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bare = without_spaces(F.col("text"))
    size, head = F.octet_length(bare).alias("size"), F.xxhash64(F.substring(bare, 1, PREFIX_CHARS)).alias("head")
    # A length of one row only has no pair of two, so both steps are done by one grouping.
    suspects = rows.select(size, head).groupBy("size", "head").count().filter("count > 1").select("size", "head", F.lit(True).alias("suspect"))
    suspects = stored(suspects, "copy-suspects")

    digest = F.sha2(F.encode(bare, "UTF-8"), 256)
    chars = F.length(F.coalesce("text", F.lit(""))).alias("chars")
    # Where every text is hashed anyway, the texts themselves stay out of the join.
    profiled = rows.select("id", chars, size, head, digest.alias("digest") if hash_all else "text")
    hashed = stored(
        profiled.join(suspects, ["size", "head"], "left").select(
            "id",
            "chars",
            F.coalesce("suspect", F.lit(False)).alias("suspect"),
            F.col("digest") if hash_all else F.when(F.col("suspect"), digest).alias("digest"),
        ),
        "copy-digests",
    )
    order = F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("n"), F.col("id").alias("id"))
    groups = stored(
        hashed.filter("suspect")
        .groupBy("digest")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select("digest", F.col("best.id").alias("keep_id"), "group_size"),
        "copy-groups",
    )
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return hashed.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "digest",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns are kept as they are.

    The row that :func:`copy_groups` prefers stays. Rows are told apart by a number of their own,
    so missing and repeated ids neither save a copy nor drop another text.
    """
    rows, key = numbered(docs, "numbered-documents")
    own = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(key).alias("key"))
    groups = copy_groups(rows.select(own.alias("own"), F.col(text_col).alias("text")), "own", "text")
    dropped = groups.filter("not kept").select(F.col("own.key").alias(key))
    return rows.join(stored(dropped, "dropped-copies"), key, "left_anti").select(*docs.columns)
