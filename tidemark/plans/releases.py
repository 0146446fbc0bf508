"""Changes between releases: what differs from one to the next, and refreshing a single month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import to_json_text
from tidemark.operators import manifest as M
from tidemark.plans.publish import build_table, publish_release, publish_table, reseal_month
from tidemark.schemas import PUBLISHED_SCHEMAS, PUBLISHED_TABLES
from tidemark.session import configure, fresh_work_dir
from tidemark.sources import sinks
from tidemark.sources.tables import Sources


def row_digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each row's period and a digest of its columns, with their names, so that NULLs in different columns differ."""
    return rows.select("period", F.unhex(F.sha2(to_json_text(F.struct(*columns)), 256)).alias("digest"))


def release_rows(s: Sources, table: str) -> DataFrame:
    """Per published row: its table, period and a digest of all its columns."""
    digests = row_digests(build_table(s, table), PUBLISHED_SCHEMAS[table].fieldNames())
    return digests.select(F.lit(table).alias("table_name"), "period", "digest")


def release_diff(spark: SparkSession, root: str, t1: int = 1767225600, t2: int = 1769904000) -> DataFrame:
    """Rows added and removed per table and month between the releases of t1 and t2.

    A release of time t is built from the bars, resolutions and trades received
    by t.  A changed row counts as one removed and one added.
    """
    configure(spark)
    s, rows = Sources(spark, root), None
    for t, in_first in ((t1, True), (t2, False)):
        for table in PUBLISHED_TABLES:
            part = release_rows(s.received_by(t), table).withColumn("in_first", F.lit(in_first))
            rows = part if rows is None else rows.unionByName(part)
    held = rows.groupBy("table_name", "period", "digest").agg(
        F.count_if("in_first").alias("before"), F.count_if(~F.col("in_first")).alias("after"))
    change = F.col("after") - F.col("before")
    return held.groupBy("table_name", "period").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
        F.sum(F.greatest(change, F.lit(0))).alias("added_rows"), F.sum(F.greatest(-change, F.lit(0))).alias("removed_rows"))


def sealed_partitions(spark: SparkSession, release_root: str) -> DataFrame:
    """Per table and month on storage: rows held, and whether the manifest states exactly its files."""
    facts = ["table_name", "period", "path", "sha256", "size_bytes", "row_count"]
    files = M.file_inventory(spark, release_root, list(PUBLISHED_TABLES)).select(*facts, F.lit(1).alias("on_storage"))
    listed = M.listed_files(spark, release_root).select(*facts, F.lit(1).alias("in_manifest"))
    both = files.join(listed, facts, "full_outer")
    return both.groupBy("table_name", "period").agg(
        F.coalesce(F.sum(F.when(F.col("on_storage") == 1, F.col("row_count"))), F.lit(0)).alias("rows_after"),
        F.every(F.col("on_storage").isNotNull() & F.col("in_manifest").isNotNull()).alias("sealed"))


def refresh_release_month(spark: SparkSession, root: str, table_name: str = "trades", period: str = "2025-12",
                          t: int = 1765843200) -> DataFrame:
    """Publish the release of time t, refresh one month from all rows, reseal it and check every month.

    The refreshed month gets new files, a new manifest and one completion
    record, and the release a new id.  A month left without rows is removed.
    """
    configure(spark)
    s, out, kept = Sources(spark, root), fresh_work_dir(spark, "refreshed-release"), fresh_work_dir(spark, "months-before")
    publish_release(spark, s.received_by(t), out_root=out).write.parquet(kept)
    if publish_table(spark, s, out, table_name, period=period, overwrite=True).isEmpty():
        # Both folders belong to the release that this function has just written.
        for folder in (sinks.month_dir(out, table_name, period), sinks.record_dir(out, table_name, period)):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    reseal_month(spark, out, table_name, period)
    before = spark.read.parquet(kept).select("table_name", "period", F.col("total_row_count").alias("rows_before"))
    return before.join(sealed_partitions(spark, out), ["table_name", "period"], "full_outer").select(
        "table_name", "period", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        ((F.col("table_name") == table_name) & (F.col("period") == period)).alias("refreshed"),
        F.coalesce("sealed", F.lit(True)).alias("sealed"))
