"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage of what follows: when an executor is lost, only
the tasks that read the table run again, not the stages that made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import configure, fresh_work_dir


#: Whole texts go to Python in small batches, so that very long ones fit next to the executor's heap.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def small_batches(spark: SparkSession) -> SparkSession:
    for key, value in BATCHES.items():
        spark.conf.set(key, value)
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new folder below ``spark.checkpoint.dir`` and read it back."""
    small_batches(df.sparkSession)
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the library's session settings applied."""
    return small_batches(configure(spark)).read.parquet(f"{root}/{name}.parquet")
