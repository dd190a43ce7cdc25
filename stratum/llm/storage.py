"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage, so a lost executor costs only the tasks that ran on it, and the
    joins that follow see plain tables whose skewed partitions adaptive execution can split.
    """
    path = job_dir(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """A stored copy of ``df`` with a column that numbers its rows, and the name of that column.

    The numbers are read back from the copy, so a row has the same one wherever it is used.
    """
    key = "row_key"
    while key in {c.lower() for c in df.columns}:
        key += "_"
    return stored(df.withColumn(key, F.monotonically_increasing_id()), name), key
