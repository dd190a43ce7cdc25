"""Cleaning and tokenising a corpus: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.llm import byte_bpe, exact_duplicates, mixing, near_duplicates, toxicity
from stratum.llm.storage import numbered, stored
from stratum.sources.tables import read_table

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the ``labels`` table doesn't take for toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    # Rows are told apart by a number of their own, so missing and repeated ids don't matter.
    rows, key = numbered(docs, "scored-documents")
    scores = toxicity.score_texts(rows.select(key, "text"), model, id_col=key)
    toxic = stored(scores.filter(f"score >= {TOXIC_SCORE}").select(key), "toxic-documents")
    return rows.join(toxic, key, "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that their sources reach their target weights."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document: ``doc_id, ids``."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
