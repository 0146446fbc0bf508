"""Monthly Parquet sinks with per-partition completion records.

A published table is written as Snappy Parquet under
``{root}/{table}/year=YYYY/month=MM/`` in one pass over its input.  Rows are
shuffled with a rebalance on (year, month): adaptive execution splits a large
month into several tasks and files by the runtime size of the shuffle, and
packs small months together, without a sampling or counting pass.  Each file
is sorted in export order.  The write observes its own row count and month
set; afterwards the written months are counted back from the files and must
add up to what the write saw.

A month counts as completed only when its completion record exists; the record
is written after the month's data has committed and its read-back count has
been checked.  A resumed run skips completed months and never tops them up; a
failed partition raises.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.schemas import EXPORT_ORDER, PUBLISHED_SCHEMAS
from tidemark.session import path_exists

COMPLETED_DIR = "completed"
MAX_RECORDS_PER_FILE = 2_000_000
SECRET_MESSAGE = "secret fragment found; write refused"


class SecretFound(RuntimeError):
    """Raised when a row holds the configured secret fragment; the value is never shown."""


class PartitionCountMismatch(RuntimeError):
    """Raised when a written month reads back with a different row count."""


def table_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def month_dir(root: str, table: str, period: str) -> str:
    return f"{table_dir(root, table)}/year={period[:4]}/month={period[5:]}"


def completed_dir(root: str) -> str:
    return f"{root.rstrip('/')}/{COMPLETED_DIR}"


def record_dir(root: str, table: str, period: str) -> str:
    """Folder of a month's completion record."""
    return f"{completed_dir(root)}/{table}/period={period}"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def secret_hit(df: DataFrame, fragment: str):
    """True for rows in which any text column contains the fragment (case-sensitive)."""
    cols = string_columns(df)
    if not cols:
        return F.lit(False)
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(F.col(c).contains(fragment), F.lit(False))
    return hit


def guard_secrets(df: DataFrame, fragment: str | None) -> DataFrame:
    """Fail the job, inside the same pass as the write, if any row holds the fragment.

    The error message never contains the matching value.
    """
    if not fragment:
        return df
    check = F.when(secret_hit(df, fragment), F.raise_error(F.lit(SECRET_MESSAGE)))
    return df.where(F.coalesce(check.cast("boolean"), F.lit(True)))


def completed_periods(spark: SparkSession, root: str, table: str) -> DataFrame:
    """(period, row_count) of every completed month of a table, empty if none."""
    schema = "table_name string, row_count bigint, committed_at string, period string"
    folder = f"{completed_dir(root)}/{table}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema).select("period", "row_count")
    return spark.read.schema(schema).parquet(folder).select("period", "row_count")


def _record_completion(spark: SparkSession, root: str, table: str, counts: DataFrame) -> None:
    """Write one record per month, in place of an earlier one; tables can commit concurrently."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    counts.select(
        F.lit(table).alias("table_name"), "period", "row_count", F.lit(now).alias("committed_at")
    ).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(
        f"{completed_dir(root)}/{table}")


def read_written(spark: SparkSession, root: str, table: str, first_period: str | None = None,
                 last_period: str | None = None) -> DataFrame:
    """Read a table written by `write_monthly`, with its period column.

    A period range ('YYYY-MM', inclusive) becomes a filter on the year and
    month folders, so only those months' files are listed and read; Spark does
    not derive such folder filters from predicates on the epoch columns.
    """
    schema = StructType(
        PUBLISHED_SCHEMAS[table].fields
        + [StructField("year", StringType()), StructField("month", StringType())]
    )
    df = spark.read.schema(schema).option("basePath", table_dir(root, table)).parquet(table_dir(root, table))
    period = F.concat_ws("-", "year", "month")
    if first_period is not None:
        df = df.where(period >= first_period)
    if last_period is not None:
        df = df.where(period <= last_period)
    return df.withColumn("period", period).drop("year", "month")


def _skip_completed(rows: DataFrame, root: str, table: str, done: list[str] | None) -> DataFrame:
    spark = rows.sparkSession
    skip = completed_periods(spark, root, table).select("period")
    if done:
        skip = skip.unionByName(spark.createDataFrame([(p,) for p in done], "period string"))
    # One row per finished month: small by construction.
    return rows.join(F.broadcast(skip.distinct()), "period", "left_anti")


def _observed(seen: Observation) -> dict:
    """Metrics of a finished write; empty when the optimizer removed an empty input."""
    try:
        return dict(seen.get)
    except Exception:
        return {"rows": 0, "periods": []}


def _monthly(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with year and month columns, rebalanced per month and sorted in export order."""
    return (
        rows.withColumn("year", F.substring("period", 1, 4))
        .withColumn("month", F.substring("period", 6, 2))
        .drop("period")
        .hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month", *[F.col(k).asc_nulls_last() if k == "sort_order" else k for k in keys])
    )


def _counted(months: DataFrame, seen: Observation) -> DataFrame:
    """Observe rows and months in the write stage itself, where a repeated map task cannot count twice."""
    period = F.concat_ws("-", "year", "month")
    return months.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set(period).alias("periods"))


def write_monthly(df: DataFrame, root: str, table: str, done: list[str] | None = None,
                  overwrite: bool = False, secret_fragment: str | None = None,
                  max_records_per_file: int = MAX_RECORDS_PER_FILE) -> DataFrame:
    """Write the months of `df` that are not completed; return their (period, row_count).

    `df` carries the table's published columns plus ``period`` ('YYYY-MM').
    Months already completed under `root`, or listed in `done`, are skipped
    unless `overwrite` is set, in which case the months present in `df` are
    replaced (dynamic partition overwrite) and nothing else is touched.
    """
    spark = df.sparkSession
    cols = [f.name for f in PUBLISHED_SCHEMAS[table].fields]
    rows = df.select(*cols, "period")
    if not overwrite:
        rows = _skip_completed(rows, root, table, done)
    rows = guard_secrets(rows, secret_fragment)

    seen = Observation(f"write_{table}")
    try:
        (
            _counted(_monthly(rows, EXPORT_ORDER[table]), seen).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy("year", "month")
            .parquet(table_dir(root, table))
        )
    except Exception as err:
        if secret_fragment and SECRET_MESSAGE in str(err):
            raise SecretFound(f"{table}: a row holds the secret fragment; nothing was written") from None
        raise
    metrics = _observed(seen)
    periods = sorted(metrics.get("periods") or [])
    if not periods:
        return spark.createDataFrame([], "period string, row_count bigint")
    # Counting written files reads their footers, not their rows.
    counts = (
        read_written(spark, root, table).where(F.col("period").isin(periods))
        .groupBy("period").agg(F.count(F.lit(1)).alias("row_count")).collect()
    )
    written = {r["period"]: r["row_count"] for r in counts}
    if set(written) != set(periods) or sum(written.values()) != metrics["rows"]:
        raise PartitionCountMismatch(
            f"{table}: wrote {metrics['rows']} rows in {len(periods)} month(s), "
            f"read back {sum(written.values())} rows in {len(written)}"
        )
    result = spark.createDataFrame(sorted(written.items()), "period string, row_count bigint")
    _record_completion(spark, root, table, result)
    return result


def write_jsonl_monthly(df: DataFrame, root: str, table: str, done: list[str] | None = None) -> DataFrame:
    """Stage rows as newline-delimited JSON, one folder per UTC month, nested values kept.

    NULL fields are written explicitly.  Every line repeats all field names, so
    the files are gzip-compressed.  Months listed in `done` or already
    completed under `root` are skipped; each written month gets a completion
    record with its row count.  Returns (period, row_count) of the months written.
    """
    spark = df.sparkSession
    jsonl_root = f"{root.rstrip('/')}/jsonl"
    rows = _skip_completed(df, jsonl_root, table, done)
    seen = Observation(f"jsonl_{table}")
    (
        _counted(_monthly(rows, EXPORT_ORDER[table]), seen).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")
        .partitionBy("year", "month")
        .json(table_dir(jsonl_root, table))
    )
    metrics = _observed(seen)
    periods = sorted(metrics.get("periods") or [])
    if not periods:
        return spark.createDataFrame([], "period string, row_count bigint")
    written = (
        spark.read.schema("year string, month string").option("basePath", table_dir(jsonl_root, table))
        .json(table_dir(jsonl_root, table))
        .select(F.concat_ws("-", "year", "month").alias("period"))
        .where(F.col("period").isin(periods))
        .groupBy("period").agg(F.count(F.lit(1)).alias("row_count"))
    )
    result = spark.createDataFrame(written.collect(), "period string, row_count bigint")
    if result.agg(F.sum("row_count")).collect()[0][0] != metrics["rows"]:
        raise PartitionCountMismatch(f"{table}: staged JSON lines read back with a different row count")
    _record_completion(spark, jsonl_root, table, result)
    return result
