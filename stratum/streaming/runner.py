"""Running Structured Streaming jobs to completion over file sources.

Every sink here is keyed by micro-batch id: a batch writes only below ``.../batch_id=<id>``
(replacing whatever a failed attempt of the same batch left there), and reads only the
output of earlier batches. With the query's checkpoint this makes each job exactly-once
across failures and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import read_if_there


def table_stream(spark: SparkSession, path: str, schema, glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (optionally filtered by file-name ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def earlier(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Output of batches before ``batch_id`` under ``root``, or None when there is none."""
    df = read_if_there(spark, root)
    return None if df is None else df.filter(F.col("batch_id") < batch_id)


def exists(spark: SparkSession, root: str) -> bool:
    return read_if_there(spark, root) is not None
