"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import stored
from stratum.operators.positions import dense_codes

WORD = r"[^\x20\x09-\x0D]+"
#: Hash seeds tried per source; the one whose draw comes nearest to the target is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _copies(rate: Column, seed: Column | int, id_col: str) -> Column:
    """``floor(rate)`` copies plus one with the probability that the fraction gives."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.pmod(F.xxhash64(F.lit("mix"), seed.cast("int"), F.col(id_col), F.col("size")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all sizes split by weight, no source above ``most`` times
    its size, the excess shared again among the others until none is above.

    Each turn is one aggregate over the table of sources; more sources reach their limit from
    turn to turn, and it ends when no new one does.
    """
    limit = F.col("source_size") * F.lit(most)
    total = float(sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]) * share
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * F.lit(level)
        used, weight, n = sources.agg(
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0)),
            F.count_if(at_limit),
        ).first()
        if n == full or not weight:
            break
        level, full = (total - used) / weight, n
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)).cast("double"))


def plan_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), share: float = 1.0, most: float = 3.0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """``(sources, documents)``: the rate of each source and the copies of each document.

    ``sources`` holds ``source, source_size, weight, target, rate, seed``. Sources in binary
    order (null last) take the ``weights`` in turn. ``documents`` holds ``id, source, size,
    copies``, one row per row of ``docs``. A size is the number of words; a source without words
    gets the target 0. The draws depend on the id, the size and the seed only, so reruns agree.
    """
    if share > most:
        raise ValueError("the sources can't fill a share above the most repeats of each")
    sizes = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mix-sizes",
    )
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-totals")
    codes = dense_codes(totals, "source").withColumnRenamed("value", "source")
    place = F.coalesce(F.col("code"), F.lit(totals.filter("source is not null").count()))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % F.lit(len(weights)) + 1).cast("int"))
    sources = stored(totals.join(codes, "source", "left").select("source", "source_size", weight.alias("weight")), "mix-weights")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = _targets(sources, share, most).withColumn("rate", rate)

    drawn = sizes.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    taken = drawn.groupBy("source").agg(
        *[F.sum(_copies(F.col("rate"), k, "id") * F.col("size")).alias(f"t{k}") for k in range(SEEDS)]
    )
    best = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"t{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)])
    )
    sources = stored(
        sources.join(taken.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select("source", "source_size", "weight", "target", "rate", best["seed"].alias("seed")),
        "mix-sources",
    )
    documents = sizes.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "source", "size", "source_size", "target", _copies(F.col("rate"), F.col("seed"), "id").alias("copies")
    )
    return sources, documents


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with each row repeated as :func:`plan_mix` says; all columns are kept as they are.

    The few columns of the plan are joined by source, so texts meet no shuffle while the table
    of sources is small, and a hot source is split by adaptive execution beyond that.
    """
    sources, _ = plan_mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    plan = sources.select(F.struct("source", "rate", "seed").alias("plan"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (
        row.join(plan, F.col(f"row.`{source_col}`").eqNullSafe(F.col("plan.source")))
        .withColumn("size", word_count(F.col(f"row.`{text_col}`")))
        .withColumn("id", F.col(f"row.`{id_col}`"))
        .withColumn("copies", _copies(F.col("plan.rate"), F.col("plan.seed"), "id"))
        .filter("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
