"""Blocking and allowing URLs by host and path rules, matched through short hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of the digest that the join uses; the whole digest is compared afterwards.
SHORT = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` holds ``host, path, verdict``. A rule fits its host and all subdomains where the
    path starts with the rule's. The longest rule wins, then the one with the longer host, then
    ``block`` over ``allow``. Without a rule the verdict is ``default`` and ``rule`` is null. A
    null URL, or one without ``://``, has an empty host and path and fits no rule with a host.

    Every distinct host and path is expanded to its host suffixes and path prefixes, as many as
    the rules have labels and path lengths. Those expressions meet the rules by the first
    ``SHORT`` digits of their SHA-256, and the whole digest confirms a match.
    """
    expression = F.concat("host", "path")
    listed = rules.select(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).filter("host is not null")
    labels, lengths = listed.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)), F.collect_set(F.length("path"))
    ).first()
    digests = listed.withColumn("digest", F.sha2(expression, 256)).select(
        F.substring("digest", 1, SHORT).alias("short"),
        F.col("digest").alias("rule_digest"),
        F.struct(
            F.length(expression).alias("length"), F.length("host").alias("host_length"),
            F.col("verdict").eqNullSafe("block").alias("blocks"), expression.alias("rule"), "verdict",
        ).alias("found"),
    )

    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    n_labels = F.least(F.size(F.split("host", r"\.")), F.lit(labels))
    suffixes = F.transform(F.sequence(F.lit(1), n_labels), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    asked = (
        parts.filter("host <> ''").select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes) if labels else F.lit(None).cast("string"))
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("digest", F.sha2(F.concat("suffix", "prefix"), 256))
        .withColumn("short", F.substring("digest", 1, SHORT))
    )
    found = (
        asked.join(digests, "short").filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path").agg(F.max("found").alias("found"))
    )
    return parts.join(stored(found, "url-verdicts"), ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
