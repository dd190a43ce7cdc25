"""The operators applied to a folder of tables: ``documents``, ``labels``, ``pages`` and
``embeddings``. Each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    byte_bpe,
    captures,
    chat_format,
    exact_duplicates,
    hard_negatives,
    mixing,
    near_duplicates,
    quality_rules,
    secret_scan,
    toxicity,
    turn_repair,
    url_rules,
    vector_search,
)
from stratum.llm.storage import stored
from stratum.session import job_dir
from stratum.sources.tables import read_table

#: Hosts and paths that the URL job blocks or allows.
URL_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]
TOXIC_SCORE = 0.7
#: The digest of an empty text.
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def page_captures(spark: SparkSession, base: str) -> DataFrame:
    """Web pages written to WARC archives and read back as merged capture histories."""
    pages = read_table(spark, base, "pages")
    path = job_dir(spark, "llm/archives", fresh=True)
    captures.write_archives(pages, path)
    merged = captures.merge_captures(captures.read_runs(spark, path))
    id_type = pages.schema["page_id"].dataType
    return merged.select(
        F.col("page").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "url_key", "captured_at",
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How often the mix takes each document, in words: doc_id, size, source_size, target, taken."""
    _, documents = mixing.plan_mix(read_table(spark, base, "documents"))
    return documents.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out third."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, labels.filter(~held_out))
    scores = toxicity.score_texts(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("spans").alias("toxic_words"),
    )


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of the tokens of every document, and of the text that they decode to."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(read_table(spark, base, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"), shingle=4)


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, base, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def anchor_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and its five positives."""
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, by references from all documents."""
    docs = read_table(spark, base, "documents")
    references = stored(quality_rules.language_references(docs), "language-references")
    return quality_rules.judge_quality(docs, references)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted, read back and reduced to digests of their turns and trained text."""
    chats = chat_format.format_chats(conversations)
    back = chat_format.read_chats(chats.withColumn("conv_id", F.struct("conv_id", F.length("formatted").alias("n"))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id.conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.col("conv_id.n").cast("long").alias("formatted_chars"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with the turns of each of ``conversations``, and the cheapest repair. One
    without any turns has no faults and an empty repair."""
    reports = turn_repair.repair_reports(turn_repair.repair_turns(turns))
    every = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "id")
    joined = every.join(reports, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    none = {c: 0 for c in reports.columns[1:7]} | {"audit": "", "repaired_sha256": EMPTY_SHA256}
    return joined.fillna(none)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those found by pattern, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, base, "documents"))
    plain = secret_scan.KINDS[:3]
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*plain))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in plain], F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts of every document, with a digest of the text without white space."""
    return exact_duplicates.copy_groups(read_table(spark, base, "documents"), hash_all=True).withColumnRenamed("digest", "text_sha256")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked by ``URL_RULES``, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base, "pages"), rules)
