"""Audits of the versioned key-value store's change log (``txn_log``).

The live store is not re-run; its rules are evaluated as queries over the recorded log.
Findings do not feed back into the log: pass them as extra seeds to the cascade to see their
effect (as the strict cascade does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import versions as V
from stratum.operators.prefix import asof_agg
from stratum.session import job_dir
from stratum.sources.tables import read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    """The log once per seq, stored: a cached table would keep one partition for each shuffle
    partition, and every job on it as many small tasks."""
    stored = job_dir(spark, "distinct_log", fresh=True)
    V.distinct_log(read_table(spark, base, "txn_log")).write.parquet(stored)
    return spark.read.parquet(stored)


def _xact_bounds(log: DataFrame) -> tuple[int, int]:
    row = log.agg(F.min("xact"), F.max("xact")).first()
    return int(row[0]), int(row[1])


def version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version: key, wts, value of its last row, last_seq."""
    return V.version_history(_log(spark, base))


def snapshot_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each key's newest version at or before the middle transaction id of the log."""
    log = _log(spark, base)
    lo, hi = _xact_bounds(log)
    return V.snapshot(V.version_history(log), (lo + hi) // 2)


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose snapshot version differs between the first and second third of the log."""
    log = _log(spark, base)
    lo, hi = _xact_bounds(log)
    t1, t2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    hist = V.version_history(log)
    before = V.snapshot(hist, t1).select("key", F.col("wts").alias("wts_before"), F.col("value").alias("value_before"))
    after = V.snapshot(hist, t2).select("key", F.col("wts").alias("wts_after"), F.col("value").alias("value_after"))
    return (
        after.join(before, "key", "left")
        .filter(F.col("wts_before").isNull() | (F.col("wts_before") != F.col("wts_after")))
        .select(
            "key", "wts_before", "value_before", "wts_after", "value_after",
            F.when(F.col("wts_before").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        )
    )


def resolved_ops(log: DataFrame) -> DataFrame:
    """Reads and writes with the version each sees: seq, xact, op, key, wts, value."""
    ops = log.filter(F.col("op").isin("read", "write") & F.col("key").isNotNull()).select("seq", "xact", "op", "key")
    res = V.resolve(ops, log)
    return ops.join(res, "seq", "left").select("seq", "xact", "op", "key", "wts", "value").checkpoint()


def as_of_reads(spark: SparkSession, base: str) -> DataFrame:
    """Every read resolved to the version it saw: seq, xact, key, wts, value. A read without a
    key sees none."""
    log = _log(spark, base)
    reads = log.filter(F.col("op") == "read").select("seq", "xact", "key")
    return reads.join(V.resolve(reads.filter("key is not null"), log), "seq", "left").select("seq", "xact", "key", "wts", "value")


def read_marks(log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per version: key, wts, rts = greatest of wts and every reader resolving to it."""
    readers = (
        resolved.filter((F.col("op") == "read") & F.col("wts").isNotNull())
        .groupBy("key", "wts")
        .agg(F.max("xact").alias("reader"))
    )
    return V.version_history(log).join(readers, ["key", "wts"], "left").select(
        "key", "wts", F.greatest("wts", "reader").alias("rts")
    )


def version_read_marks(spark: SparkSession, base: str) -> DataFrame:
    """Each version's read timestamp."""
    log = _log(spark, base)
    return read_marks(log, resolved_ops(log))


def late_writes(resolved: DataFrame) -> DataFrame:
    """Writes made after a younger transaction read the version they supersede.

    For each write, the greatest reader xact among earlier reads resolving to the same
    version is an as-of maximum keyed by the version.
    """
    reads = resolved.filter((F.col("op") == "read") & F.col("wts").isNotNull()).select("key", "wts", "seq", "xact")
    writes = resolved.filter((F.col("op") == "write") & F.col("wts").isNotNull()).select(
        F.col("seq").alias("wseq"), "key", "wts", F.col("seq").alias("t")
    )
    top = asof_agg(reads, writes, ["key", "wts"], ["wseq"], F.col("xact"), "max")
    return (
        resolved.filter(F.col("op") == "write")
        .select("seq", "xact", "key", "wts")
        .join(top.select(F.col("wseq").alias("seq"), F.col("value").alias("reader")), "seq")
        .filter(F.col("reader").isNotNull() & (F.col("reader") > F.col("xact")))
        .select("seq", "xact", "key", "wts", "reader")
    )


def late_write_audit(spark: SparkSession, base: str) -> DataFrame:
    """Late writes with the version they resolve to and the youngest earlier reader."""
    return late_writes(resolved_ops(_log(spark, base)))


def invalid_ops(log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rows the live store would refuse: seq, xact, op, key, label (first matching label).

    not_running: any row after the transaction's first commit or abort row (a second commit
    included); duplicate_key: an insert
    while the key has a live insert; missing_key: a read or write with no live insert;
    not_yet_visible: a read or write that sees no version.
    """
    rows = log.select("seq", "xact", "op", "key")
    live = V.live_insert_counts(log, rows.filter(F.col("op").isin("insert", "read", "write")))
    seen = resolved.select("seq", "wts")
    labelled = (
        rows.join(V.end_marks(log), "xact", "left")
        .join(live, "seq", "left")
        .join(seen, "seq", "left")
        .withColumn("live", F.coalesce("live", F.lit(0)))
    )
    is_rw = F.col("op").isin("read", "write")
    label = (
        F.when(F.col("end_seq").isNotNull() & (F.col("seq") > F.col("end_seq")), F.lit("not_running"))
        .when((F.col("op") == "insert") & (F.col("live") > 0), F.lit("duplicate_key"))
        .when(is_rw & (F.col("live") <= 0), F.lit("missing_key"))
        .when(is_rw & F.col("wts").isNull(), F.lit("not_yet_visible"))
    )
    return labelled.select("seq", "xact", "op", "key", label.alias("label")).filter(F.col("label").isNotNull())


def invalid_op_audit(spark: SparkSession, base: str) -> DataFrame:
    """Flagged operations with their label."""
    log = _log(spark, base)
    return invalid_ops(log, resolved_ops(log))


def edges(log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Distinct lineage edges ``xact, dep, kind``: readers to the writer they saw ('read'),
    writers making a new version to the key's creator ('creator'); no self-edges."""
    reads = resolved.filter(
        (F.col("op") == "read") & F.col("wts").isNotNull() & (F.col("wts") != F.col("xact"))
    ).select("xact", F.col("wts").alias("dep"), F.lit("read").alias("kind"))
    new_versions = resolved.filter((F.col("op") == "write") & (F.col("wts").isNull() | (F.col("wts") != F.col("xact"))))
    creators = V.latest_insert_before(log, new_versions.select("seq", "key"))
    writes = (
        new_versions.join(creators, "seq")
        .filter(F.col("creator").isNotNull() & (F.col("creator") != F.col("xact")))
        .select("xact", F.col("creator").alias("dep"), F.lit("creator").alias("kind"))
    )
    return reads.unionByName(writes).distinct()


def dependency_edges(spark: SparkSession, base: str) -> DataFrame:
    """Reader-to-writer and writer-to-creator edges."""
    log = _log(spark, base)
    return edges(log, resolved_ops(log))


def _abort_seeds(log: DataFrame) -> DataFrame:
    return log.filter(F.col("op") == "abort").select("xact").distinct()


def abort_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction aborted or depending, transitively, on an aborted one, with its depth."""
    log = _log(spark, base)
    return V.closure(edges(log, resolved_ops(log)), _abort_seeds(log)).select("xact", F.col("depth").cast("int"))


def strict_abort_cascade(spark: SparkSession, base: str) -> DataFrame:
    """The cascade seeded also with late writers and with duplicate-key or missing-key rows."""
    log = _log(spark, base)
    resolved = resolved_ops(log).cache()
    bad = invalid_ops(log, resolved).filter(F.col("label").isin("duplicate_key", "missing_key")).select("xact")
    late = late_writes(resolved).select("xact")
    seeds = _abort_seeds(log).unionByName(bad).unionByName(late).distinct()
    return V.closure(edges(log, resolved), seeds).select("xact", F.col("depth").cast("int"))


def rollback_versions(spark: SparkSession, base: str) -> DataFrame:
    """Versions left after removing those of aborted and cascading transactions."""
    log = _log(spark, base)
    aborted = V.closure(edges(log, resolved_ops(log)), _abort_seeds(log)).select(F.col("xact").alias("wts"))
    return V.version_history(log).join(aborted, "wts", "left_anti").select("key", "wts", "value")


def statuses(log: DataFrame, deps: DataFrame) -> DataFrame:
    """``xact, status`` for every transaction: aborted, open, waiting or committed."""
    xacts = log.select("xact").distinct()
    committed_row = log.filter(F.col("op") == "commit").select("xact").distinct().withColumn("has_commit", F.lit(True))
    no_commit = xacts.join(committed_row, "xact", "left_anti")
    seeds = _abort_seeds(log).withColumn("seed", F.lit("abort")).unionByName(no_commit.withColumn("seed", F.lit("open")))
    reach = (
        V.closure(deps, seeds, tag="seed")
        .groupBy("xact")
        .agg(F.count_if(F.col("seed") == "abort").alias("to_abort"), F.count_if(F.col("seed") == "open").alias("to_open"))
    )
    status = (
        F.when(F.col("to_abort") > 0, F.lit("aborted"))
        .when(F.col("has_commit").isNull(), F.lit("open"))
        .when(F.col("to_open") > 0, F.lit("waiting"))
        .otherwise(F.lit("committed"))
    )
    return (
        xacts.join(committed_row, "xact", "left")
        .join(reach, "xact", "left")
        .select("xact", status.alias("status"))
    )


def committed_xacts(log: DataFrame, deps: DataFrame) -> DataFrame:
    """``xact`` of the transactions whose status is committed.

    They reach neither an aborted nor an open transaction. Which of the two the others reach does
    not matter here, so one search from both finds them, as soon as it meets the nearer one.
    """
    commits = log.filter(F.col("op") == "commit").select("xact").distinct()
    no_commit = log.select("xact").distinct().join(commits, "xact", "left_anti")
    return commits.join(V.closure(deps, _abort_seeds(log).unionByName(no_commit)), "xact", "left_anti")


def commit_status(spark: SparkSession, base: str) -> DataFrame:
    """Status of every transaction in the log."""
    log = _log(spark, base)
    return statuses(log, edges(log, resolved_ops(log)))


def commit_wait_times(spark: SparkSession, base: str) -> DataFrame:
    """When each committed transaction's commit took effect, as it waits for all it depends on, and
    which transaction it waited for last: xact, commit_seq, effective_seq, waited_for."""
    log = _log(spark, base)
    deps = edges(log, resolved_ops(log)).checkpoint()
    committed = committed_xacts(log, deps)
    commits = log.filter(F.col("op") == "commit").groupBy("xact").agg(F.min("seq").alias("mark")).join(committed, "xact", "left_semi").checkpoint()
    last = V.greatest_reachable(deps, commits).withColumnRenamed("mark", "effective_seq")
    return commits.join(last, "xact").select(
        "xact", F.col("mark").alias("commit_seq"), "effective_seq", F.when(F.col("owner") != F.col("xact"), F.col("owner")).alias("waited_for")
    )


def serial_read_audit(spark: SparkSession, base: str) -> DataFrame:
    """What each committed transaction read, beside what it would have read had the committed ones
    run alone in timestamp order: seq, xact, key, wts, value, serial_wts, serial_value, same."""
    log = _log(spark, base)
    committed = committed_xacts(log, edges(log, resolved_ops(log))).checkpoint()
    reads = log.filter("op = 'read'").join(committed, "xact", "left_semi").select("seq", "xact", "key")
    keyed = reads.filter("key is not null")
    found = V.resolve(keyed, log).join(V.serial_rows(keyed, log, committed), "seq")
    return reads.join(found, "seq", "left").select(
        "seq", "xact", "key", "wts", "value", F.col("row.xact").alias("serial_wts"), F.col("row.value").alias("serial_value"),
        F.col("row_seq").eqNullSafe(F.col("row.seq")).alias("same"),
    )


def version_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Which versions open and future transactions may still need: key, wts, status, keep.

    Versions of open and waiting transactions stay, and of the committed ones those that are the
    newest for an open transaction or for all future ones. The kept versions are also written as
    a table with their values.
    """
    log = _log(spark, base)
    status = statuses(log, edges(log, resolved_ops(log))).checkpoint()
    versions = V.version_history(log).join(status.withColumnRenamed("xact", "wts"), "wts").checkpoint()
    committed = versions.filter("status = 'committed'").select("key", "wts")
    needed = V.needed_versions(committed, status.filter("status = 'open'").select("xact")).withColumn("needed", F.lit(True))
    keep = F.col("status").isin("open", "waiting") | F.col("needed").isNotNull()
    marked = versions.join(needed, ["key", "wts"], "left").withColumn("keep", keep).checkpoint()
    marked.filter("keep").select("key", "wts", "value").write.mode("overwrite").parquet(job_dir(spark, "version_cleanup"))
    return marked.select("key", "wts", "status", "keep")


def _committed_versions(log: DataFrame) -> DataFrame:
    committed = committed_xacts(log, edges(log, resolved_ops(log)))
    return V.version_history(log).join(committed.select(F.col("xact").alias("wts")), "wts", "left_semi")


def committed_snapshot_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each key's newest committed version at or before the middle transaction id."""
    log = _log(spark, base)
    lo, hi = _xact_bounds(log)
    return V.snapshot(_committed_versions(log), (lo + hi) // 2)


def final_store_state(spark: SparkSession, base: str) -> DataFrame:
    """Each key's value after all committed transactions, aborts and cascades rolled back."""
    log = _log(spark, base)
    committed = _committed_versions(log)
    return (
        committed.groupBy("key")
        .agg(F.max_by(F.struct("wts", "value"), F.struct("wts", "last_seq")).alias("v"))
        .select("key", "v.wts", "v.value")
    )


_LOG = "log AS (SELECT DISTINCT seq, xact, op, key, value FROM txn_log)"
_VERSIONS = f"""{_LOG},
ab AS (SELECT xact, min(seq) AS a FROM log WHERE op = 'abort' GROUP BY xact),
v AS (SELECT l.seq, l.xact, l.key, l.value, ab.a FROM log l LEFT JOIN ab USING (xact)
      WHERE l.op IN ('insert', 'write') AND l.key IS NOT NULL),
hist AS (SELECT key, xact AS wts, arg_max([value], seq)[1] AS value, max(seq) AS last_seq FROM v GROUP BY key, xact)"""

_RESOLVED = f"""{_VERSIONS},
ops AS (SELECT seq, xact, op, key FROM log WHERE op IN ('read', 'write') AND key IS NOT NULL),
res AS (
    SELECT o.seq, o.xact, o.op, o.key, x.xact AS wts, x.value
    FROM ops o LEFT JOIN LATERAL (
        SELECT v.xact, v.value FROM v
        WHERE v.key = o.key AND v.seq < o.seq AND v.xact <= o.xact AND (v.a IS NULL OR v.a > o.seq)
        ORDER BY v.xact DESC, v.seq DESC LIMIT 1
    ) x ON true
)"""

VERSION_HISTORY_SQL = f"WITH {_VERSIONS} SELECT key, wts, value, last_seq FROM hist"

SNAPSHOT_SQL = f"""
WITH {_VERSIONS}, t AS (SELECT (min(xact) + max(xact)) // 2 AS t FROM log)
SELECT key, max(wts) AS wts, arg_max([value], wts)[1] AS value FROM hist, t WHERE wts <= t.t GROUP BY key
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_VERSIONS},
b AS (SELECT min(xact) AS lo, max(xact) AS hi FROM log),
t AS (SELECT lo + (hi - lo) // 3 AS t1, lo + 2 * (hi - lo) // 3 AS t2 FROM b),
s1 AS (SELECT key, max(wts) AS wts, arg_max([value], wts)[1] AS value FROM hist, t WHERE wts <= t1 GROUP BY key),
s2 AS (SELECT key, max(wts) AS wts, arg_max([value], wts)[1] AS value FROM hist, t WHERE wts <= t2 GROUP BY key)
SELECT s2.key, s1.wts AS wts_before, s1.value AS value_before, s2.wts AS wts_after, s2.value AS value_after,
       CASE WHEN s1.wts IS NULL THEN 'added' ELSE 'changed' END AS change
FROM s2 LEFT JOIN s1 USING (key) WHERE s1.wts IS NULL OR s1.wts <> s2.wts
"""

AS_OF_READS_SQL = f"""
WITH {_RESOLVED}
SELECT l.seq, l.xact, l.key, res.wts, res.value FROM (SELECT DISTINCT * FROM txn_log WHERE op = 'read') l LEFT JOIN res USING (seq)
"""

READ_MARKS_SQL = f"""
WITH {_RESOLVED},
r AS (SELECT key, wts, max(xact) AS reader FROM res WHERE op = 'read' AND wts IS NOT NULL GROUP BY key, wts)
SELECT h.key, h.wts, greatest(h.wts, coalesce(r.reader, h.wts)) AS rts FROM hist h LEFT JOIN r USING (key, wts)
"""

LATE_WRITES_SQL = f"""
WITH {_RESOLVED}
SELECT w.seq, w.xact, w.key, w.wts,
       (SELECT max(r.xact) FROM res r WHERE r.op = 'read' AND r.key = w.key AND r.wts = w.wts AND r.seq < w.seq) AS reader
FROM res w
WHERE w.op = 'write' AND w.wts IS NOT NULL
  AND (SELECT max(r.xact) FROM res r WHERE r.op = 'read' AND r.key = w.key AND r.wts = w.wts AND r.seq < w.seq) > w.xact
"""

INVALID_OPS_SQL = f"""
WITH {_RESOLVED},
ends AS (SELECT xact, min(seq) AS e FROM log WHERE op IN ('commit', 'abort') GROUP BY xact),
ins AS (SELECT l.seq, l.key, ab.a FROM log l LEFT JOIN ab USING (xact) WHERE l.op = 'insert' AND l.key IS NOT NULL),
rows AS (SELECT seq, xact, op, key FROM log),
lab AS (
    SELECT r.seq, r.xact, r.op, r.key,
        CASE
            WHEN r.seq > e.e THEN 'not_running'
            WHEN r.op = 'insert' AND EXISTS (SELECT 1 FROM ins i WHERE i.key = r.key AND i.seq < r.seq
                                             AND (i.a IS NULL OR i.a > r.seq)) THEN 'duplicate_key'
            WHEN r.op IN ('read', 'write') AND NOT EXISTS (SELECT 1 FROM ins i WHERE i.key = r.key AND i.seq < r.seq
                                             AND (i.a IS NULL OR i.a > r.seq)) THEN 'missing_key'
            WHEN r.op IN ('read', 'write') AND x.wts IS NULL THEN 'not_yet_visible'
        END AS label
    FROM rows r LEFT JOIN ends e USING (xact) LEFT JOIN res x USING (seq)
)
SELECT seq, xact, op, key, label FROM lab WHERE label IS NOT NULL
"""

EDGES_SQL = f"""
WITH {_RESOLVED},
ins AS (SELECT seq, xact, key FROM log WHERE op = 'insert' AND key IS NOT NULL),
rd AS (SELECT xact, wts AS dep, 'read' AS kind FROM res WHERE op = 'read' AND wts IS NOT NULL AND wts <> xact),
wr AS (
    SELECT w.xact, (SELECT arg_max(i.xact, i.seq) FROM ins i WHERE i.key = w.key AND i.seq < w.seq) AS dep, 'creator' AS kind
    FROM res w WHERE w.op = 'write' AND (w.wts IS NULL OR w.wts <> w.xact)
)
SELECT DISTINCT xact, dep, kind FROM (SELECT * FROM rd UNION ALL SELECT * FROM wr) WHERE dep IS NOT NULL AND dep <> xact
"""
