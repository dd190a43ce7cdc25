"""Quality rules for documents: counts over the whole text, and how far its characters and common
words stray from what is usual in its language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated, and the limits of the plain rules.
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Character classes by pattern, the largest first; what fits none of them is the last class.
CLASSES = (r"\p{Ll}+", r"\s+", r"\p{Lu}+", r"[.,;:!?'\"()-]+", r"\p{Nd}+")
#: Common words of a language whose shares are compared, and most characters of one: those that
#: hold sentences together are short.
COMMON_WORDS, COMMON_LENGTH = 25, 5
#: A language has a reference of its own if it holds this share of all words; so there are a
#: hundred references at most.
LANGUAGE_SHARE = 0.01
#: Divergences (0 to 1) beyond which a text fails, and the words it needs before they say anything.
MAX_CHARACTER_DIVERGENCE, MAX_WORD_DIVERGENCE = 0.03, 0.05
MIN_CHARACTER_WORDS, MIN_COMPARED_WORDS = 50, 100
#: A clean sample of n words may diverge by up to about this over n, in characters and in words.
CHARACTER_SAMPLING, WORD_SAMPLING = 3.0, 10.0


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    bare = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def with_classes(rows: DataFrame) -> DataFrame:
    """``rows`` with ``chars``, the length of ``text``, and ``classes``, its characters of each class
    and of none. Every class is taken out before the next is counted, so most scans are short."""
    rows = rows.withColumn("chars", F.length("text")).withColumn("left", F.col("text"))
    for i, pattern in enumerate(CLASSES):
        rows = rows.withColumn(f"left{i}", F.regexp_replace("left", pattern, ""))
        rows = rows.withColumn(f"n{i}", F.length("left") - F.length(f"left{i}")).drop("left").withColumnRenamed(f"left{i}", "left")
    counts = [f"n{i}" for i in range(len(CLASSES))]
    return rows.withColumn("classes", F.array(*counts, F.length("left"))).drop("left", *counts)


def shares(counts: str, total: str) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance squared, in bits: 0 for equal shares, 1 for disjoint ones."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.aggregate(both, F.lit(0.0), lambda a, x: a + x)


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, characters, common, hashes, words``: shares of the character classes, the most common
    words and their hashes, and the shares of these and of all other words. All texts count."""
    rows = docs.select(F.col(lang_col).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text")).filter("lang is not null")
    rows = rows.withColumn("words", words_of(F.col("text")))
    short = rows.select("lang", F.explode(F.filter("words", lambda w: F.length(w) <= COMMON_LENGTH)).alias("word"))
    counted = short.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counted.filter(F.col("word").rlike(r"\p{L}")).withColumn("rank", F.row_number().over(order))
    top = top.filter(F.col("rank") <= COMMON_WORDS).groupBy("lang")
    top = top.agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    sums = [F.sum(F.col("classes")[i]) for i in range(len(CLASSES) + 1)]
    totals = with_classes(rows.withColumn("total", F.size("words")).drop("words")).groupBy("lang")
    totals = stored(totals.agg(F.sum("total").alias("total"), F.sum("chars").alias("chars"), F.array(*sums).alias("n")), "language-totals")
    frequent = totals.filter(F.col("total") >= LANGUAGE_SHARE * totals.agg(F.sum("total")).scalar()).join(top, "lang")
    rest = F.aggregate("top", F.col("total"), lambda left, t: left - t["n"])
    frequent = frequent.withColumn("usual", F.concat(F.transform("top", lambda t: t["n"]), F.array(rest)))
    return frequent.select(
        "lang", shares("n", "chars").alias("characters"), F.transform("top", lambda t: t["word"]).alias("common"),
        F.transform("top", lambda t: F.xxhash64(t["word"])).alias("hashes"), shares("usual", "total").alias("words"),
    )


def judge_quality(docs: DataFrame, references: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, character_divergence,
    word_divergence, base_failed, kept`` for every row of ``docs``.

    Words are runs without ASCII white space, and null texts have none. ``word_chars`` counts their
    characters, ``n_symbols`` those in ``SYMBOLS``, ``n_dup_lines`` the lines with a word that equal
    an earlier one, and ``n_repeat_words`` the words in windows of ``WINDOW`` that occur twice or
    more in the text. A text fails the plain rules with fewer than ``MIN_WORDS`` words or with too
    many repeated ones.

    The others are kept unless their characters or their common words diverge too far from the
    reference of their language, or, where that has none, from the one with the nearest characters. A divergence
    doesn't count for texts too short to tell, or where there are no references at all.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text"), words_of(text).alias("words")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    rows = with_classes(rows).select(
        "id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"), "chars", "classes",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Windows are compared by hash. Only texts that repeat one are sorted to find where.
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")))
    rows = rows.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    rows = rows.withColumn("windows", F.transform(starts, window)).drop("lines")
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.when(again, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("places", places).drop("windows")
    same = lambda x, i: (x["h"] == F.get("places", i - 1)["h"]) | (x["h"] == F.get("places", i + 1)["h"])
    hits = F.sort_array(F.transform(F.filter("places", same), lambda x: x["i"]))
    covered = F.aggregate(
        hits, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
    )["n"]
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")

    # Each step is a column of its own, so that no lambda computes it anew for every element.
    known = references.agg(F.collect_list(F.struct("lang", "characters", "hashes", "words"))).scalar()
    rows = rows.withColumn("characters", shares("classes", "chars")).withColumn("all", known)
    own = F.get(F.filter("all", lambda r: r["lang"] == F.col("lang")), F.lit(0))
    near = F.array_min(F.transform("all", lambda r: F.struct(divergence(F.col("characters"), r["characters"]), r.alias("r"))))["r"]
    rows = rows.withColumn("own", F.coalesce(own, near)).drop("all")
    rows = rows.withColumn("common", F.col("own.hashes"))
    # At most ``COMMON_WORDS`` for each of a hundred languages: a set that leaves few words to place.
    common = [h for r in references.select("hashes").collect() for h in r.hashes]
    usual = F.filter("hashes", lambda h: h.isin(common))
    places = F.array_remove(F.transform(usual, lambda h: F.array_position("common", h)), F.lit(0).cast("long"))
    rows = rows.withColumn("places", places).drop("hashes")
    hits = F.transform("common", lambda _, i: F.size("places") - F.size(F.array_remove("places", (i + 1).cast("long"))))
    rows = rows.withColumn("usual", F.concat(hits.cast("array<long>"), F.array(F.col("n_words") - F.size("places"))))
    rows = rows.withColumn("usual", shares("usual", "n_words"))
    rows = rows.withColumn("character_divergence", divergence(F.col("characters"), F.col("own.characters")))
    rows = rows.withColumn("word_divergence", divergence(F.col("usual"), F.col("own.words")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    strays = ((F.col("n_words") >= MIN_CHARACTER_WORDS) & (F.col("character_divergence") > MAX_CHARACTER_DIVERGENCE + CHARACTER_SAMPLING / F.col("n_words"))) | (
        (F.col("n_words") >= MIN_COMPARED_WORDS) & (F.col("word_divergence") > MAX_WORD_DIVERGENCE + WORD_SAMPLING / F.col("n_words"))
    )
    return rows.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_divergence",
        "word_divergence", failed.alias("base_failed"), (~failed & ~F.coalesce(strays, F.lit(False))).alias("kept"),
    )
