"""Session helpers: a local session for development and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "stratum",
                  memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so that every executor sees them and a
    lost executor does not lose them. The setting is read from the session; it is an error to
    run a writing job without it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by all its tasks.
        base = tempfile.mkdtemp(prefix="stratum-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; writing jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/rdd")
    return base.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Output folder of one job below the shared folder.

    With ``fresh`` a new folder is taken for this run (used for scratch tables that must not
    mix with an earlier run); otherwise the path is stable so that re-runs replace output.
    """
    path = f"{shared_dir(spark)}/stratum/{name}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
