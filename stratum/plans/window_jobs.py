"""Jobs over the arrival log: address keys, clean ingest, probe tables and jumping windows.

Each job takes the Spark session and the folder holding the tables and returns a DataFrame.
Jobs that must leave tables behind write them below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.addresses import with_ipv4
from stratum.operators import windows
from stratum.operators.prefix import running_max
from stratum.plans.sql_fragments import ARRIVALS_CTE, duck_ip
from stratum.session import job_dir
from stratum.sources.arrivals import arrival_keys, ingest_arrivals, keyed_arrivals, probe_table, quarantined_arrivals
from stratum.sources.tables import read_table
from stratum.sources.text import ordered_line, write_line


def address_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every arrival once per seq, keyed by numeric address and first octet, invalid ones flagged."""
    return keyed_arrivals(read_table(spark, base, "arrival_log"))


def arrival_log_scan(spark: SparkSession, base: str) -> DataFrame:
    """Clean numbered arrivals; bad addresses go to a quarantine table. Re-runs replace both."""
    return ingest_arrivals(read_table(spark, base, "arrival_log"), job_dir(spark, "arrival_log_scan"))


def arrival_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals kept out of the clean table: seq and the address text as stored."""
    return quarantined_arrivals(read_table(spark, base, "arrival_log"))


def probe_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The window, frequency and range probes as one typed table with validity flags."""
    return probe_table(
        read_table(spark, base, "window_probes"),
        read_table(spark, base, "freq_probes"),
        read_table(spark, base, "range_probes"),
        windows.WINDOW,
    )


def _arrivals(spark: SparkSession, base: str) -> DataFrame:
    return arrival_keys(read_table(spark, base, "arrival_log"), piece=windows.clock_piece(F.col("seq")))


def _window_probes(spark: SparkSession, base: str) -> DataFrame:
    wp = read_table(spark, base, "window_probes").select("qid", "t", "w1", "ip")
    return with_ipv4(wp, "ip", addr="_addr").select("qid", "t", "w1", "octet")


def jumping_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals per first octet and tumbling block of 200 positions."""
    return windows.jumping_window_counts(_arrivals(spark, base))


def octet_window_peaks(spark: SparkSession, base: str) -> DataFrame:
    """The busiest window of 10,000 positions of each first octet, and when it was first reached."""
    return windows.busiest_windows(_arrivals(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals stored after a later seq of their file, and how far behind they came. Of arrivals
    delivered again, the copy that was least late counts."""
    stored = read_table(spark, base, "arrival_log").select(
        "seq", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    )
    lag = F.greatest(F.coalesce(F.col("newest"), F.col("seq")) - F.col("seq"), F.lit(0))
    rows = running_max(stored, "file", "place", "seq", "newest").groupBy("seq").agg(F.min(lag).alias("behind"))
    return rows.filter("behind > 0").select("seq", (F.col("seq") + F.col("behind")).alias("newest"), "behind")


def exact_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact arrivals of the probe's octet in the window before each probe."""
    arr = _arrivals(spark, base)
    probes = _window_probes(spark, base)
    exact = windows.exact_window_counts(arr, probes)
    return probes.select("qid", "octet").join(exact, "qid").select("qid", "octet", "exact")


def window_answers(spark: SparkSession, base: str) -> DataFrame:
    """Jumping-window estimate for every window probe: qid, t, w1, octet, estimate."""
    arr = _arrivals(spark, base)
    probes = _window_probes(spark, base)
    est = windows.window_estimates(arr, probes)
    return probes.join(est, "qid").select("qid", "t", "w1", "octet", "estimate")


def window_probe_answers(spark: SparkSession, base: str) -> DataFrame:
    """Window estimates, also written as one comma-joined line in qid order."""
    answers = window_answers(spark, base).cache()
    write_line(ordered_line(answers, "qid", F.col("estimate")), job_dir(spark, "window_probe_answers") + "/line")
    return answers


def window_estimate_error(spark: SparkSession, base: str) -> DataFrame:
    """Estimate beside exact count per valid probe, with the documented error bound."""
    arr = _arrivals(spark, base)
    b = windows.block_size()
    probes = _window_probes(spark, base)
    est = windows.window_estimates(arr, probes)
    exact = windows.exact_window_counts(arr, probes)
    w = F.when(F.col("w1") == 0, F.lit(windows.WINDOW)).otherwise(F.col("w1")).cast("long")
    return (
        probes.join(est, "qid")
        .join(exact, "qid")
        .filter(F.col("estimate").isNotNull())
        .select(
            "qid", "estimate", "exact", (F.col("estimate") - F.col("exact")).alias("error"),
            windows.error_bound(w, b).cast("long").alias("bound"),
        )
    )


_WV, _WA, _WO = duck_ip("ip")

ADDRESS_KEYS_SQL = f"""
SELECT DISTINCT seq, src_ip, {duck_ip('src_ip')[0]} AS valid, {duck_ip('src_ip')[1]} AS addr,
       {duck_ip('src_ip')[2]} AS octet
FROM arrival_log
"""

CLEAN_ARRIVALS_SQL = f"WITH {ARRIVALS_CTE} SELECT seq, src_ip, addr, octet FROM arrivals"

BLOCK_COUNTS_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT octet, (seq + 1) // 200 AS block, count(*) AS n FROM arrivals GROUP BY ALL
"""

_PROBES_CTE = f"""
probes AS (
    SELECT qid, t, w1, {_WO} AS octet,
           coalesce({_WV} AND w1 BETWEEN 0 AND 10000, false) AS valid,
           CASE WHEN w1 = 0 THEN 10000 ELSE w1 END AS w
    FROM window_probes
)"""

EXACT_WINDOW_SQL = f"""
WITH {ARRIVALS_CTE}, {_PROBES_CTE}
SELECT p.qid, p.octet,
       CASE WHEN p.valid THEN (SELECT count(*) FROM arrivals a
                               WHERE a.octet = p.octet AND a.seq >= p.t - p.w AND a.seq < p.t) END AS exact
FROM probes p
"""

_ESTIMATE_CTE = f"""
blocks AS (SELECT octet, (seq + 1) // 200 AS block, seq FROM arrivals),
est AS (
    SELECT p.qid, p.t, p.w1, p.octet, p.valid, p.w,
           p.t // 200 AS c, p.w // 200 AS q
    FROM probes p
),
parts AS (
    SELECT e.*,
        (SELECT count(*) FROM blocks b WHERE b.octet = e.octet AND b.seq < e.t
             AND b.block BETWEEN e.c - e.q + 1 AND e.c) AS a,
        (SELECT count(*) FROM blocks b WHERE b.octet = e.octet AND b.seq < e.t
             AND b.block = e.c - e.q) AS h
    FROM est e
),
answers AS (
    SELECT qid, t, w1, octet, valid, w,
           CASE WHEN NOT valid THEN NULL WHEN q >= 1 THEN a + h // 2 ELSE h // 2 END AS estimate
    FROM parts
)"""

WINDOW_ANSWERS_SQL = f"""
WITH {ARRIVALS_CTE}, {_PROBES_CTE}, {_ESTIMATE_CTE}
SELECT qid, t, w1, octet, estimate::BIGINT AS estimate FROM answers
"""

WINDOW_ERROR_SQL = f"""
WITH {ARRIVALS_CTE}, {_PROBES_CTE}, {_ESTIMATE_CTE},
exact AS (
    SELECT p.qid, (SELECT count(*) FROM arrivals a
                   WHERE a.octet = p.octet AND a.seq >= p.t - p.w AND a.seq < p.t) AS exact
    FROM probes p WHERE p.valid
)
SELECT a.qid, a.estimate::BIGINT AS estimate, x.exact, (a.estimate - x.exact)::BIGINT AS error,
       (100 + a.w % 200)::BIGINT AS bound
FROM answers a JOIN exact x USING (qid) WHERE a.valid
"""

_FV, _FA, _FO = duck_ip("ip")
_LV, _LA, _LO = duck_ip("lo_ip")
_HV, _HA, _HO = duck_ip("hi_ip")

PROBE_TABLE_SQL = f"""
SELECT 'window' AS kind, qid, t, {_WA} AS addr, {_WO} AS octet, w1, NULL::BIGINT AS lo, NULL::BIGINT AS hi,
       ({_WV} AND coalesce(w1 BETWEEN 0 AND 10000, false)) AS valid
FROM window_probes
UNION ALL
SELECT 'frequency', qid, t, {_FA}, {_FO}, NULL::INTEGER, NULL::BIGINT, NULL::BIGINT, {_FV} FROM freq_probes
UNION ALL
SELECT 'range', qid, NULL::BIGINT, NULL::BIGINT, NULL::INTEGER, NULL::INTEGER, {_LA}, {_HA},
       coalesce({_LA} <= {_HA}, false)
FROM range_probes
"""

QUARANTINE_SQL = f"""
SELECT DISTINCT seq, src_ip FROM arrival_log WHERE NOT {duck_ip('src_ip')[0]}
"""
