"""Published tables laid out so that one instrument's rows lie in about one file a month.

Rows are dealt over tasks by range of month and instrument and written in that
order, so a file holds a run of neighbouring instruments.  A small table beside
the data keeps each file's first and last instrument; a lookup reads only the
files whose range covers the instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.manifest import period_of_path
from tidemark.schemas import PUBLISHED_SCHEMAS
from tidemark.session import saved
from tidemark.sources.sinks import table_dir

#: Each task writes about so many files; fewer would leave more of them partly filled.
FILES_PER_TASK = 8


def _ranges_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/file_ranges/{table}"


def scan_clustered(spark: SparkSession, root: str, table: str, paths: list[str] | None = None) -> DataFrame:
    """All rows, or those of some files, with their period and file."""
    reader = spark.read.schema(PUBLISHED_SCHEMAS[table])
    rows = reader.parquet(*paths) if paths else reader.option("recursiveFileLookup", "true").parquet(table_dir(root, table))
    return rows.withColumn("path", F.col("_metadata.file_path")).withColumn("period", period_of_path(F.col("path")))


def write_clustered(rows: DataFrame, root: str, table: str, rows_per_file: int) -> None:
    """Write published rows with their ``period`` as monthly Parquet, clustered by instrument, and note each file's range."""
    rows = saved(rows, f"{table}-rows")
    order = ["year", "month", "instrument_id", "observed_at", "released_at"]
    placed = rows.withColumn("year", F.substring("period", 1, 4)).withColumn("month", F.substring("period", 6, 2)).drop("period")
    tasks = rows.count() // (rows_per_file * FILES_PER_TASK) + 1
    placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).write.partitionBy("year", "month").option(
        "compression", "snappy").option("maxRecordsPerFile", rows_per_file).parquet(table_dir(root, table))
    ranges = scan_clustered(rows.sparkSession, root, table).groupBy("period", "path").agg(
        F.min("instrument_id").alias("first_id"), F.max("instrument_id").alias("last_id"), F.count(F.lit(1)).alias("row_count"))
    ranges.coalesce(1).write.parquet(_ranges_dir(root, table))


def file_ranges(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Per file: period, path, first and last instrument, and rows."""
    return spark.read.parquet(_ranges_dir(root, table))


def instrument_rows(spark: SparkSession, root: str, table: str, instrument_id: str) -> DataFrame:
    """One instrument's rows, read from the files whose range covers it: about one per month."""
    covering = file_ranges(spark, root, table).where(F.lit(instrument_id).between(F.col("first_id"), F.col("last_id")))
    paths = [row.path for row in covering.select("path").collect()]
    if not paths:
        return scan_clustered(spark, root, table).where(F.lit(False))
    return scan_clustered(spark, root, table, paths).where(F.col("instrument_id") == instrument_id)
