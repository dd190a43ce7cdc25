"""Streaming jobs: clean arrival ingest, live summaries and probe answers, change-log upserts.

Each job takes a streaming source, an output folder and a checkpoint folder, processes what
is available and returns the result table as stored. Rows are deduplicated on ``seq`` against
the output of earlier micro-batches, so a row delivered twice, in one batch or two, counts
once, and a replayed batch rewrites only its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.addresses import parse_ipv4, with_ipv4
from stratum.functions.hashing import BloomSpec, CountMinSpec
from stratum.functions.integers import floor_div
from stratum.operators import ranges, sketches, windows
from stratum.operators.prefix import TASK_ROWS, asof_agg, dealt, range_count
from stratum.sources.arrivals import arrival_addresses
from stratum.streaming.runner import batch_path, earlier, exists, run_batches

# Positions to a folder of stored rows, and to a chunk of Count-Min counters.
SEQ_BUCKET = 1 << 26
CHUNK = 1 << 20


def _new_by_seq(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose seq no earlier batch stored under ``root`` (once per seq).

    Stored rows are partitioned by ``seq_bucket``, so the anti-join reads only the buckets
    the batch touches (dynamic partition pruning).
    """
    n, low, high = batch.agg(F.count(F.lit(1)), F.min("seq"), F.max("seq")).first()
    # A folder's rows go to a few tasks only, as each of them writes a file of its own there.
    parts = 4 * n // (TASK_ROWS * ((high - low) // SEQ_BUCKET + 1)) + 1 if n else 1
    by = ["seq_bucket", "part"]
    rows = batch.withColumns({"seq_bucket": floor_div(F.col("seq"), SEQ_BUCKET), "part": F.pmod(F.xxhash64("seq"), F.lit(parts))})
    rows = dealt(rows, n, *by).dropDuplicates([*by, "seq"]).drop("part")
    seen = earlier(batch.sparkSession, root, batch_id)
    if seen is None:
        return rows
    return rows.join(seen.select("seq_bucket", "seq"), ["seq_bucket", "seq"], "left_anti")


def _write_batch(df: DataFrame, root: str, batch_id: int, partition: str | None = "seq_bucket") -> None:
    w = df.write.mode("overwrite")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(batch_path(root, batch_id))


def ingest_arrivals(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Clean arrivals appended per micro-batch; bad addresses go to a quarantine table."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("seq", "src_ip", "recv_ts", parse_ipv4(F.col("src_ip")).alias("p")).cache()
        good = parsed.filter("p.valid").select(
            "seq", F.trim("src_ip").alias("src_ip"), F.col("p.addr").alias("addr"), F.col("p.octet").alias("octet"), "recv_ts"
        )
        _write_batch(_new_by_seq(good, f"{out}/clean", batch_id), f"{out}/clean", batch_id)
        bad = parsed.filter(~F.col("p.valid")).select("seq", "src_ip")
        _write_batch(_new_by_seq(bad, f"{out}/quarantine", batch_id), f"{out}/quarantine", batch_id)
        parsed.unpersist()

    run_batches(stream.select("seq", "src_ip", "recv_ts"), process, checkpoint)
    spark = stream.sparkSession
    return spark.read.parquet(f"{out}/clean").select("seq", "src_ip", "addr", "octet", "recv_ts")


def merge_versions(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Version table ``(key, wts, value, last_seq)`` upserted per micro-batch.

    Each batch writes its own upserts (the last row per key and transaction); the table is
    merged on read and compacted at the end of the run, keeping for each ``(key, wts)`` the
    value of the greatest seq, so rows arriving out of order still leave the latest value.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        ups = (
            batch.filter(F.col("op").isin("insert", "write") & F.col("key").isNotNull())
            .groupBy("key", "xact")
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("last_seq"))
            .select("key", F.col("xact").alias("wts"), "value", "last_seq")
        )
        _write_batch(ups, f"{out}/upserts", batch_id, partition=None)

    run_batches(stream, process, checkpoint)
    spark = stream.sparkSession
    merged = (
        spark.read.parquet(f"{out}/upserts")
        .groupBy("key", "wts")
        .agg(F.max_by("value", "last_seq").alias("value"), F.max("last_seq").alias("last_seq"))
    )
    merged.write.mode("overwrite").parquet(f"{out}/versions")
    return spark.read.parquet(f"{out}/versions")


def track_status(stream: DataFrame, out: str, checkpoint: str, statuses) -> DataFrame:
    """Append the log per micro-batch and rewrite the status table from the whole log.

    ``statuses(log)`` computes ``xact, status``; a batch's arrival can change earlier
    transactions' status (an abort cascades), hence the full recomputation per batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(_new_by_seq(batch, f"{out}/log", batch_id), f"{out}/log", batch_id)
        log = spark.read.parquet(f"{out}/log").filter(F.col("batch_id") <= batch_id).drop("batch_id", "seq_bucket")
        statuses(log).write.mode("overwrite").parquet(batch_path(f"{out}/status", batch_id))

    run_batches(stream, process, checkpoint)
    spark = stream.sparkSession
    latest = spark.read.parquet(f"{out}/status").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(batch_path(f"{out}/status", latest))


def range_filter_stream(stream: DataFrame, spec: ranges.RangeFilterSpec, out: str, checkpoint: str) -> DataFrame:
    """The range filter of all arrivals so far, as a snapshot for each micro-batch.

    A batch adds its distinct addresses to the snapshot before it, which is all the state there is,
    bounded by the filter's size. A replayed batch rewrites its own. Arrival order does not matter.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        filt = ranges.range_filter_build(arrival_addresses(batch), spec)
        before = _latest(spark, f"{out}/filter", batch_id)
        if before is not None:
            filt = ranges.range_filter_merge(filt.unionByName(before))
        filt.write.mode("overwrite").parquet(batch_path(f"{out}/filter", batch_id))

    run_batches(stream.select("src_ip"), process, checkpoint)
    found = _latest(spark, f"{out}/filter", 1 << 62)
    return spark.createDataFrame([], "level int, word long, bits long") if found is None else found


def _latest(spark, root: str, before: int):
    """The output of the latest batch before ``before`` under ``root``, or None."""
    if not exists(spark, root):
        return None
    last = spark.read.parquet(root).filter(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    return None if last is None else spark.read.parquet(batch_path(root, last))


def _still_open(probes: DataFrame, answers: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """The ``probes (qid, t, ...)`` without an answer that holds: those not answered yet, and those
    answered before a later batch brought an arrival from before their time."""
    if answers is None:
        return probes
    every, batch = F.lit(0).alias("every"), -F.col("batch_id").cast("long")
    earliest = arrivals.groupBy("batch_id").agg((-F.min("seq")).alias("low")).select(batch.alias("seq"), "low", every)
    asked = answers.select("batch_id").distinct().select("batch_id", batch.alias("t"), every)
    later = asof_agg(earliest, asked, ["every"], ["batch_id"], F.col("low"), "max")
    given = answers.select("qid", "batch_id").join(later, "batch_id").join(probes.select("qid", "t"), "qid")
    holds = given.filter(F.col("value").isNull() | (-F.col("value") >= F.col("t")))
    return probes.join(holds.select("qid"), "qid", "left_anti")


def window_stream(arrivals: DataFrame, probes: DataFrame, out: str, checkpoint: str, window: int = windows.WINDOW,
                  eps: float = windows.EPSILON, lateness: int = 0) -> DataFrame:
    """Jumping-window answers ``qid, t, octet, estimate`` while arrivals and probes stream in.

    The state is a snapshot per micro-batch of the arrivals ``(seq, octet)`` in the last
    ``window div B + 1`` blocks behind the clock (the largest seq seen, less ``lateness``):
    exactly the blocks a probe that is not yet answered can still need. Each batch adds the
    arrivals that no earlier one brought, evicts blocks that fell behind, and answers the probes
    that the clock has just passed by ``lateness`` positions. Probes with an invalid address or
    window get null.

    New arrivals are also stored, by ranges of positions. When the stream ends, the stored ones
    answer the probes still open, those that came after the clock had passed them, and those whose
    answer an even later arrival may have changed. So late rows count by their position, however
    late they are.
    """
    spark = arrivals.sparkSession
    b = windows.block_size(window, eps)
    keep = windows.kept_blocks(window, eps)
    a = arrivals.select(F.lit("arrival").alias("kind"), "seq", F.col("src_ip").alias("ip"),
                        F.lit(None).cast("long").alias("qid"), F.lit(None).cast("int").alias("w1"))
    p = probes.select(F.lit("probe").alias("kind"), F.col("t").alias("seq"), "ip", "qid", "w1")

    def answer(state: DataFrame, due: DataFrame) -> DataFrame:
        pr = due.select("qid", "t", "w1", parse_ipv4(F.col("ip")).getField("octet").alias("octet"))
        est = windows.window_estimates(state, pr, window=window, eps=eps)
        return pr.join(est, "qid").select("qid", "t", "octet", "estimate")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = with_ipv4(batch.filter(F.col("kind") == "arrival").select("seq", "ip"), "ip").select("seq", "octet")
        new = _new_by_seq(new, f"{out}/arrivals", batch_id).filter(F.col("octet").isNotNull())
        _write_batch(new, f"{out}/arrivals", batch_id)
        new = spark.read.schema(new.schema).parquet(batch_path(f"{out}/arrivals", batch_id)).select("seq", "octet")
        prev = _latest(spark, f"{out}/state", batch_id)
        passed = None if prev is None else prev.agg(F.max("seq")).first()[0]
        merged = new if prev is None else prev.select("seq", "octet").unionByName(new)
        merged = merged.cache()
        clock = merged.agg(F.max("seq")).first()[0]
        kept = merged
        if clock is not None:
            low_block = (clock - lateness + 1) // b - (keep - 1)
            kept = merged.filter(F.col("seq") >= F.lit(low_block * b - 1))
        kept.write.mode("overwrite").parquet(batch_path(f"{out}/state", batch_id))
        batch.filter(F.col("kind") == "probe").select("qid", F.col("seq").alias("t"), "ip", "w1").dropDuplicates(
            ["qid"]).write.mode("overwrite").parquet(batch_path(f"{out}/probes", batch_id))
        if clock is None:
            merged.unpersist()
            return
        waiting = spark.read.parquet(f"{out}/probes").filter(F.col("batch_id") <= batch_id).drop("batch_id")
        if exists(spark, f"{out}/answers"):
            done = spark.read.parquet(f"{out}/answers").filter(F.col("batch_id") < batch_id)
            waiting = waiting.join(done.select("qid"), "qid", "left_anti")
        due = waiting.filter(F.col("t") + F.lit(lateness) <= F.lit(clock))
        if passed is not None:
            due = due.filter(F.col("t") + F.lit(lateness) > F.lit(passed))
        # Due probes are answered before eviction: the previous snapshot still holds every
        # block they can need.
        state = merged
        answer(state, due).write.mode("overwrite").parquet(batch_path(f"{out}/answers", batch_id))
        merged.unpersist()

    run_batches(a.unionByName(p), process, checkpoint)
    all_probes = spark.read.parquet(f"{out}/probes").drop("batch_id").dropDuplicates(["qid"])
    answered = earlier(spark, f"{out}/answers", 1 << 62)
    log = earlier(spark, f"{out}/arrivals", 1 << 62)
    if log is None:
        log = spark.createDataFrame([], "seq long, octet int, seq_bucket long, batch_id int")
    rest = _still_open(all_probes, answered, log)
    buckets = F.sequence(floor_div(F.col("t") - (window + b), SEQ_BUCKET), floor_div(F.col("t"), SEQ_BUCKET))
    needed = rest.select(F.explode(buckets).alias("seq_bucket")).distinct()
    answer(log.join(needed, "seq_bucket", "left_semi").select("seq", "octet"), rest).write.mode("overwrite").parquet(f"{out}/final_answers")
    result = spark.read.parquet(f"{out}/final_answers")
    return result if answered is None else result.unionByName(answered.drop("batch_id").join(result, "qid", "left_anti"))


def corrected_windows(arrivals: DataFrame, probes: DataFrame, out: str, checkpoint: str, window: int = windows.WINDOW,
                      eps: float = windows.EPSILON) -> DataFrame:
    """``qid, revision, batch, estimate``: every answer to the window probes, corrections included.

    A probe ``(qid, t, w1, octet)`` is answered after the first batch by which a position of ``t`` or
    more has arrived, or at the end of the stream. A later batch that changes the estimate, however
    late its rows are, adds an answer with the next revision. Invalid probes have no answers.

    Each batch counts only its own new arrivals, for the probes whose window they fall in, and adds
    these counts to those of earlier batches. So no batch reads the windows of earlier arrivals again.
    """
    spark = arrivals.sparkSession
    b = windows.block_size(window, eps)
    w = F.when(F.col("w1") == 0, F.lit(window)).otherwise(F.col("w1")).cast("long")
    valid = probes.filter(F.col("octet").isNotNull() & F.col("w1").between(0, window))
    # The oldest block counts half. It begins at "start", the blocks that count in full at "full".
    start = (floor_div(F.col("t"), b) - floor_div(w, b)) * b - windows.BLOCK_OFFSET
    valid.select("qid", "t", "octet", start.alias("start"), (start + b).alias("full")).write.mode("overwrite").parquet(f"{out}/probes")
    valid = spark.read.parquet(f"{out}/probes")

    def counted(new: DataFrame, low: int, high: int) -> DataFrame:
        reached = valid.filter((F.col("start") <= high) & (F.col("t") > low))
        half = reached.select("qid", F.lit(True).alias("half"), "octet", F.col("start").alias("lo"), (F.least("full", "t") - 1).alias("hi"))
        full = reached.select("qid", F.lit(False).alias("half"), "octet", F.col("full").alias("lo"), (F.col("t") - 1).alias("hi"))
        n = range_count(new, half.union(full).filter("lo <= hi"), ["octet"], ["qid", "half"], b, windows.BLOCK_OFFSET)
        return n.filter("n > 0").groupBy("qid").agg(F.sum(F.when(F.col("half"), F.col("n"))).alias("half"), F.sum(F.when(~F.col("half"), F.col("n"))).alias("full"))

    def estimates(asked: DataFrame, until: int) -> DataFrame:
        counts = earlier(spark, f"{out}/counts", until + 1)
        if counts is None:
            return asked.select("qid", F.lit(0).cast("long").alias("estimate"))
        sums = counts.groupBy("qid").agg(F.coalesce(F.sum("full"), F.lit(0)).alias("n_full"), F.coalesce(F.sum("half"), F.lit(0)).alias("n_half"))
        total = F.coalesce(F.col("n_full") + floor_div(F.col("n_half"), 2), F.lit(0)).cast("long")
        return asked.select("qid").join(sums, "qid", "left").select("qid", total.alias("estimate"))

    def latest(before: int) -> DataFrame:
        answers = earlier(spark, f"{out}/answers", before)
        if answers is None:
            return spark.createDataFrame([], "qid long, revision int, old long")
        return answers.groupBy("qid").agg(F.max(F.struct("revision", "estimate")).alias("a")).select("qid", "a.revision", F.col("a.estimate").alias("old"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Copies go first: that also deals the rows of one file out to several tasks before they are parsed.
        rows = with_ipv4(batch.select("seq", "src_ip").distinct(), "src_ip").groupBy("seq").agg(F.max("octet").alias("octet"))
        stored = earlier(spark, f"{out}/arrivals", batch_id)
        if stored is not None:
            low, high = batch.agg(F.min("seq"), F.max("seq")).first()
            rows = rows.join(stored.filter(F.col("seq").between(low, high)).select("seq"), "seq", "left_anti")
        _write_batch(rows, f"{out}/arrivals", batch_id, partition=None)
        new = spark.read.schema(rows.schema).parquet(batch_path(f"{out}/arrivals", batch_id)).filter("octet is not null")
        low, high = new.agg(F.min("seq"), F.max("seq")).first()
        spark.range(1).select(F.lit(high).cast("long").alias("seq")).write.mode("overwrite").parquet(batch_path(f"{out}/clock", batch_id))
        if high is None:
            return
        counted(new, low, high).write.mode("overwrite").parquet(batch_path(f"{out}/counts", batch_id))
        passed = spark.read.parquet(f"{out}/clock").filter(F.col("batch_id") < batch_id).agg(F.max("seq")).first()[0]
        now = high if passed is None else max(high, passed)
        touched = spark.read.schema("qid long").parquet(batch_path(f"{out}/counts", batch_id)).withColumn("touched", F.lit(True))
        due = F.lit(True) if passed is None else F.col("t") > passed
        asked = valid.filter(F.col("t") <= now).join(touched, "qid", "left").filter(due | F.col("touched"))
        found = estimates(asked, batch_id).join(latest(batch_id), "qid", "left")
        changed = found.filter(F.col("old").isNull() | (F.col("old") != F.col("estimate")))
        changed.select("qid", (F.coalesce("revision", F.lit(-1)) + 1).alias("revision"), "estimate").write.mode("overwrite").parquet(
            batch_path(f"{out}/answers", batch_id))

    run_batches(arrivals.select("seq", "src_ip"), process, checkpoint)
    clock = earlier(spark, f"{out}/clock", 1 << 62)
    if clock is None:
        return spark.createDataFrame([], "qid long, revision int, batch int, estimate long")
    last = clock.agg(F.max("batch_id")).first()[0]
    answers = earlier(spark, f"{out}/answers", 1 << 62)
    if answers is None:
        answers = spark.createDataFrame([], "qid long, revision int, estimate long, batch_id int")
    # Probes beyond the end are answered from what there is, but stay open for a later run.
    rest = estimates(valid.join(answers, "qid", "left_anti"), last)
    answers = answers.select("qid", "revision", F.col("batch_id").cast("int").alias("batch"), "estimate")
    return answers.unionByName(rest.select("qid", F.lit(0).alias("revision"), F.lit(last).cast("int").alias("batch"), "estimate"))


def frequency_stream(arrivals: DataFrame, probes: DataFrame, bloom: BloomSpec, cm: CountMinSpec, out: str,
                     checkpoint: str, chunk: int = CHUNK) -> DataFrame:
    """Filter-gated Count-Min answers as of each probe's time, from per-batch summaries.

    Each micro-batch merges its new arrivals into a summary snapshot written under its own
    batch id: the first position setting each filter bit and the Count-Min counters per
    chunk of positions. Probes whose time the stream has passed are answered from the latest
    snapshot plus the raw arrivals of their own chunk only (read by partition pruning on
    ``seq_bucket``; ``chunk`` must divide the bucket size), so a
    batch never rescans the whole arrival history. A replayed batch rewrites only its own
    snapshot and answers. At the end the last snapshot answers the probes still open and those
    whose answer a later arrival may have changed, so late rows count by their position.
    """
    if SEQ_BUCKET % chunk:
        raise ValueError(f"chunk {chunk} must divide {SEQ_BUCKET}")
    spark = arrivals.sparkSession
    a = arrivals.select(F.lit("arrival").alias("kind"), "seq", F.col("src_ip").alias("ip"), F.lit(None).cast("long").alias("qid"))
    p = probes.select(F.lit("probe").alias("kind"), F.col("t").alias("seq"), "ip", "qid")

    def snapshot_before(batch_id: int):
        if not exists(spark, f"{out}/summary_first"):
            return None, None
        ids = spark.read.parquet(f"{out}/summary_first").filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if ids is None:
            return None, None
        return (spark.read.parquet(batch_path(f"{out}/summary_first", ids)),
                spark.read.parquet(batch_path(f"{out}/summary_counts", ids)))

    def answer(first: DataFrame, counts: DataFrame, due: DataFrame) -> DataFrame:
        p_ = due.select("qid", "t", with_addr(due)).select("qid", "t", "addr")
        needed = p_.select(floor_div(F.col("t"), SEQ_BUCKET).alias("seq_bucket")).distinct()
        recent = spark.read.parquet(f"{out}/arrivals").join(needed, "seq_bucket", "left_semi")
        present = sketches.bloom_probe_asof(p_, "addr", ["qid"], first, bloom)
        est = sketches.count_min_estimate_from_chunks(counts, recent, "addr", p_, ["qid"], cm, chunk)
        return present.join(est, "qid").select(
            "qid",
            F.when(F.col("maybe_present"), F.col("estimate")).when(F.col("maybe_present").isNotNull(), F.lit(0).cast("long")).alias("estimate"),
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        arr = batch.filter(F.col("kind") == "arrival").select("seq", "ip")
        new = _new_by_seq(arr.select("seq", with_addr(arr)), f"{out}/arrivals", batch_id).filter(F.col("addr").isNotNull())
        _write_batch(new, f"{out}/arrivals", batch_id)
        new = spark.read.schema(new.schema).parquet(batch_path(f"{out}/arrivals", batch_id))
        first_prev, counts_prev = snapshot_before(batch_id)
        first = sketches.bloom_first_seen(new, "addr", bloom)
        counts = sketches.count_min_chunks(new, "addr", cm, chunk)
        if first_prev is not None:
            first = first.unionByName(first_prev.drop("batch_id")).groupBy("pos").agg(F.min("first").alias("first"))
            counts = counts.unionByName(counts_prev.drop("batch_id")).groupBy("row", "cell", "ch").agg(F.sum("n").alias("n"))
        first.write.mode("overwrite").parquet(batch_path(f"{out}/summary_first", batch_id))
        counts.write.mode("overwrite").parquet(batch_path(f"{out}/summary_counts", batch_id))
        prb = batch.filter(F.col("kind") == "probe").select("qid", F.col("seq").alias("t"), "ip").dropDuplicates(["qid"])
        prb.write.mode("overwrite").parquet(batch_path(f"{out}/probes", batch_id))
        clock = spark.read.parquet(f"{out}/arrivals").filter(F.col("batch_id") <= batch_id).agg(F.max("seq")).first()[0]
        waiting = spark.read.parquet(f"{out}/probes").filter(F.col("batch_id") <= batch_id).drop("batch_id")
        if exists(spark, f"{out}/answers"):
            done = spark.read.parquet(f"{out}/answers").filter(F.col("batch_id") < batch_id)
            waiting = waiting.join(done.select("qid"), "qid", "left_anti")
        if clock is None:
            return
        due = waiting.filter(F.col("t") <= F.lit(clock))
        f_now = spark.read.parquet(batch_path(f"{out}/summary_first", batch_id))
        c_now = spark.read.parquet(batch_path(f"{out}/summary_counts", batch_id))
        answer(f_now, c_now, due).write.mode("overwrite").parquet(batch_path(f"{out}/answers", batch_id))

    run_batches(a.unionByName(p), process, checkpoint)
    last = spark.read.parquet(f"{out}/summary_first").agg(F.max("batch_id")).first()[0]
    all_probes = spark.read.parquet(f"{out}/probes").drop("batch_id").dropDuplicates(["qid"])
    answered = earlier(spark, f"{out}/answers", 1 << 62)
    rest = _still_open(all_probes, answered, spark.read.parquet(f"{out}/arrivals"))
    answer(spark.read.parquet(batch_path(f"{out}/summary_first", last)),
           spark.read.parquet(batch_path(f"{out}/summary_counts", last)), rest
           ).write.mode("overwrite").parquet(f"{out}/final_answers")
    result = spark.read.parquet(f"{out}/final_answers")
    return result if answered is None else result.unionByName(answered.drop("batch_id").join(result, "qid", "left_anti"))


def with_addr(df: DataFrame) -> Column:
    """The ``addr`` column parsed from ``df``'s ``ip`` column."""
    return parse_ipv4(df["ip"]).getField("addr").alias("addr")
