"""Versioned key-value store audited from its change log.

The log has one row per operation ``(seq, xact, op, key, value)`` with ``op`` one of insert,
read, write, commit and abort; ``xact`` is also the transaction's timestamp and rows sharing a
``seq`` are copies. A version is a ``(key, xact)`` pair with insert or write rows; its value is
that of its greatest-``seq`` row.

Visibility: a version row ``v`` is visible to operation ``o`` when the keys match,
``v.seq < o.seq``, ``v.xact <= o.xact`` and ``v.xact`` has no abort row before ``o.seq``; ``o``
resolves to the visible row with the greatest ``(xact, seq)``.

Resolution is an as-of join along two axes. It is computed in rounds over windows of
transaction ids below each operation (``[xact - width + 1, xact]``, then the next wider window
below it, ...), each round an equi-join on ``(key, xact bucket)``; an operation leaves the
rounds once a window holds a visible row or no older version of its key exists. A key's first
window is as wide as some of its rows lie apart on average, so a key with few rows is settled in
one round, however far apart they are. So every operation meets only the versions of its key in
its own window, never all versions of a hot key, and the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.integers import floor_div
from stratum.operators.prefix import asof_agg
from stratum.session import shared_dir

VERSION_OPS = ("insert", "write")


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per seq.

    Rows sharing a seq are identical, so a whole-row ``distinct`` (a hash aggregation on all
    columns, combined map-side) gives the same rows as de-duplicating on ``seq`` alone.
    """
    return log.select("seq", "xact", "op", "key", "value").distinct()


def version_rows(log: DataFrame) -> DataFrame:
    """Insert and write rows: ``seq, xact, key, value``."""
    return log.filter(F.col("op").isin(*VERSION_OPS) & F.col("key").isNotNull()).select("seq", "xact", "key", "value")


def version_history(log: DataFrame) -> DataFrame:
    """One row per version: ``key, wts, value, last_seq``."""
    return (
        version_rows(log)
        .groupBy("key", "xact")
        .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("last_seq"))
        .select("key", F.col("xact").alias("wts"), "value", "last_seq")
    )


def abort_marks(log: DataFrame) -> DataFrame:
    """First abort row of each aborted transaction: ``xact, abort_seq``."""
    return log.filter(F.col("op") == "abort").groupBy("xact").agg(F.min("seq").alias("abort_seq"))


def end_marks(log: DataFrame) -> DataFrame:
    """First commit or abort row of each transaction: ``xact, end_seq``."""
    return log.filter(F.col("op").isin("commit", "abort")).groupBy("xact").agg(F.min("seq").alias("end_seq"))


def snapshot(versions: DataFrame, at: int) -> DataFrame:
    """Each key's greatest version with ``wts <= at``: ``key, wts, value``."""
    return (
        versions.filter(F.col("wts") <= F.lit(at))
        .groupBy("key")
        .agg(F.max_by(F.struct("wts", "value"), "wts").alias("v"))
        .select("key", "v.wts", "v.value")
    )


def resolve(ops: DataFrame, log: DataFrame, first_rows: int = 16, growth: int = 8,
            max_rounds: int = 64) -> DataFrame:
    """For each operation ``(seq, xact, key)``: ``seq, wts, row_seq, value`` of the row it sees.

    The last three are null when no row is visible. Raises when ``max_rounds`` windows
    do not settle every operation (never a partial answer).
    """
    rows = version_rows(log)
    spans = rows.groupBy("key").agg(F.min("xact").alias("low"), F.max("xact").alias("high"), F.count(F.lit(1)).alias("n"))
    width = floor_div((F.col("high") - F.col("low") + 1) * first_rows, F.col("n")) + 1
    shared_dir(log.sparkSession)
    spans = spans.select("key", "low", "high", width.alias("width")).checkpoint()
    # Candidates are re-read every round.
    cands = rows.join(abort_marks(log), "xact", "left").join(spans.select("key", "width"), "key").select(
        "key", F.col("xact").alias("vx"), F.col("seq").alias("vseq"), "value", "abort_seq", "width"
    ).checkpoint()
    pending = (
        ops.select(F.col("seq").alias("oseq"), F.col("xact").alias("oxact"), "key")
        .join(spans, "key")
        .select("oseq", "key", "low", "width", F.least("oxact", "high").alias("hi"))
    )
    found = []
    for i in range(max_rounds):
        wide = F.col("width") * growth**i
        active = pending.filter(F.col("hi") >= F.col("low")).withColumn("lo", F.greatest("low", F.col("hi") - wide + 1))
        req = active.select(
            "oseq", "key", "lo", "hi", F.explode(F.sequence(floor_div(F.col("lo"), wide), floor_div(F.col("hi"), wide))).alias("bucket")
        )
        c = cands.select("key", "vx", "vseq", "value", "abort_seq", floor_div(F.col("vx"), wide).alias("bucket"))
        visible = (
            req.join(c, ["key", "bucket"])
            .filter(
                F.col("vx").between(F.col("lo"), F.col("hi"))
                & (F.col("vseq") < F.col("oseq"))
                & (F.col("abort_seq").isNull() | (F.col("abort_seq") > F.col("oseq")))
            )
        )
        best = (
            visible.groupBy("oseq")
            .agg(F.max(F.struct("vx", "vseq", "value")).alias("b"))
            .select("oseq", F.col("b.vx").alias("wts"), F.col("b.vseq").alias("row_seq"), F.col("b.value").alias("value"))
            .checkpoint()
        )
        found.append(best)
        pending = (
            active.join(best.select("oseq"), "oseq", "left_anti")
            .select("oseq", "key", "low", "width", (F.col("lo") - 1).alias("hi"))
            .filter("hi >= low")
            .checkpoint()
        )
        if pending.isEmpty():
            break
    else:
        raise RuntimeError(f"visibility not settled after {max_rounds} rounds")
    hits = found[0]
    for f in found[1:]:
        hits = hits.unionByName(f)
    return ops.select("seq").join(hits.withColumnRenamed("oseq", "seq"), "seq", "left")


def live_insert_counts(log: DataFrame, ops: DataFrame) -> DataFrame:
    """For each operation ``(seq, key)``: ``seq, live`` = inserts of its key live before it.

    An insert is live from its row until its transaction's first abort row; the count is an
    as-of sum of +1 at each insert and -1 where it stops being live.
    """
    inserts = log.filter((F.col("op") == "insert") & F.col("key").isNotNull()).select("seq", "xact", "key")
    marks = inserts.join(abort_marks(log), "xact", "left")
    plus = marks.select("key", F.col("seq").alias("pos"), F.lit(1).cast("long").alias("w"))
    minus = marks.filter(F.col("abort_seq").isNotNull()).select(
        "key", F.greatest("abort_seq", "seq").alias("pos"), F.lit(-1).cast("long").alias("w")
    )
    req = ops.filter(F.col("key").isNotNull()).select(F.col("seq").alias("rid"), "key", F.col("seq").alias("t"))
    counts = asof_agg(plus.unionByName(minus), req, ["key"], ["rid"], F.col("w"), "sum", pos="pos")
    return counts.select(F.col("rid").alias("seq"), F.col("value").alias("live"))


def latest_insert_before(log: DataFrame, ops: DataFrame) -> DataFrame:
    """For each operation ``(seq, key)``: ``seq, creator`` = xact of the key's latest insert
    row before it, live or not (null when none)."""
    inserts = log.filter((F.col("op") == "insert") & F.col("key").isNotNull()).select("seq", "xact", "key")
    req = ops.filter(F.col("key").isNotNull()).select(F.col("seq").alias("rid"), "key", F.col("seq").alias("t"))
    last = asof_agg(inserts, req, ["key"], ["rid"], F.struct("seq", "xact"), "max")
    return last.select(F.col("rid").alias("seq"), F.col("value.xact").alias("creator"))


def closure(edges: DataFrame, seeds: DataFrame, max_rounds: int = 1000, tag: str | None = None) -> DataFrame:
    """Transactions reaching a seed along ``edges (xact, dep)``: ``xact, [tag,] depth``.

    Breadth-first from the seeds backwards over edges, so ``depth`` is the fewest edges to a
    seed (0 for seeds). With ``tag`` the seeds carry a label and several closures run in the
    same rounds, one per label. Cycles are fine. Each round's new frontier is checkpointed to
    the shared folder; running out of rounds raises instead of returning a partial closure.
    """
    labels = [tag] if tag else []
    e = edges.select("xact", "dep").distinct().checkpoint()
    frontier = seeds.select("xact", *labels).distinct().withColumn("depth", F.lit(0)).checkpoint()
    parts = [frontier]
    reached = frontier
    for depth in range(1, max_rounds + 1):
        nxt = (
            e.join(frontier.select(F.col("xact").alias("dep"), *labels), "dep")
            .select("xact", *labels)
            .distinct()
            .join(reached.select("xact", *labels), ["xact", *labels], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if nxt.isEmpty():
            return reached
        parts.append(nxt)
        reached = parts[0]
        for p in parts[1:]:
            reached = reached.unionByName(p)
        if depth % 16 == 0:
            reached = reached.checkpoint()
            parts = [reached]
        frontier = nxt
    raise RuntimeError(f"closure not settled after {max_rounds} rounds")


def greatest_reachable(edges: DataFrame, marks: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``xact, mark, owner``: for every row of ``marks (xact, mark)`` the greatest mark among itself
    and all it reaches along ``edges (xact, dep)``, and whose mark that is. Marks are unique.

    Each round a transaction takes the best that its dependencies know, and the best that the owner
    of its own best knows, which it reaches as well; so chains shorten faster than by one edge a
    round. Cycles are fine. The labels are checkpointed each round, and running out of rounds is an
    error, never a partial answer.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("xact", "dep").distinct().join(marks.select("xact"), "xact", "left_semi").checkpoint()
    labels = marks.select("xact", F.struct("mark", F.col("xact").alias("owner")).alias("best")).checkpoint()
    for _ in range(max_rounds):
        known = labels.select(F.col("xact").alias("dep"), F.col("best").alias("seen"))
        near = edges.join(known, "dep").groupBy("xact").agg(F.max("seen").alias("near"))
        owner = labels.select(F.col("xact").alias("owner"), F.col("best").alias("further"))
        new = (
            labels.withColumn("owner", F.col("best.owner"))
            .join(owner, "owner")
            .join(near, "xact", "left")
            .select("xact", F.greatest("best", "near", "further").alias("best"), (F.greatest("near", "further") > F.col("best")).alias("moved"))
            .checkpoint()
        )
        labels = new.select("xact", "best")
        if new.filter("moved").isEmpty():
            return labels.select("xact", "best.mark", "best.owner")
    raise RuntimeError(f"greatest marks not settled after {max_rounds} rounds")


def serial_rows(ops: DataFrame, log: DataFrame, committed: DataFrame) -> DataFrame:
    """For each operation ``(seq, xact, key)``: ``seq, row``, the version row it would see had the
    ``committed (xact)`` transactions run one after another in timestamp order.

    That is the operation's own transaction's latest earlier row of the key, else the last row of
    the greatest smaller transaction. ``row`` is ``(xact, seq, value)``, or null where none exists.
    """
    rows = version_rows(log).join(committed, "xact", "left_semi")
    asked = ops.select(F.col("seq").alias("oseq"), "xact", "key")
    row = F.struct("xact", "seq", "value")
    last = rows.groupBy("key", "xact").agg(F.max(row).alias("row"))
    older = asof_agg(last, asked.withColumnRenamed("xact", "t"), ["key"], ["oseq"], F.col("row"), "max", pos="xact")
    own = asof_agg(rows, asked.withColumn("t", F.col("oseq")), ["key", "xact"], ["oseq"], row, "max")
    both = older.withColumnRenamed("value", "older").join(own, "oseq")
    return both.select(F.col("oseq").alias("seq"), F.coalesce("value", "older").alias("row"))


def needed_versions(versions: DataFrame, readers: DataFrame) -> DataFrame:
    """The ``versions (key, wts)`` that are their key's newest at or before one of ``readers
    (xact)``, or the newest of all.

    A version is needed by the first reader from its timestamp on, or by none: later readers see it
    only if that one does. So each version asks for one reader, and no key's versions are sorted
    in one task.
    """
    newest = versions.groupBy("key").agg(F.max("wts").alias("wts"))
    asked = versions.select("wts").distinct().select("wts", (1 - F.col("wts")).alias("t"), F.lit(0).alias("all"))
    behind = readers.select((-F.col("xact")).alias("seq"), F.lit(0).alias("all"))
    first = asof_agg(behind, asked, ["all"], ["wts"], F.col("seq"), "max").filter("value is not null")
    reads = versions.join(first.select("wts", (1 - F.col("value")).alias("t")), "wts")
    seen = asof_agg(versions, reads, ["key"], ["key", "wts"], F.col("wts"), "max", pos="wts")
    return seen.filter(F.col("value") == F.col("wts")).select("key", "wts").union(newest.select("key", "wts")).distinct()
