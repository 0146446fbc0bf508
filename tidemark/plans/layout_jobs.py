"""Jobs that store data in a form that later questions read little of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import build as B
from tidemark.operators.summaries import active_markets, store_summaries
from tidemark.plans.publish import build_table
from tidemark.session import configure, fresh_work_dir
from tidemark.sources.clustered import file_ranges, scan_clustered, write_clustered
from tidemark.sources.tables import Sources


def active_markets_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Distinct markets with daily candles over any span of months, from stored monthly summaries."""
    s, path = Sources(configure(spark), root), fresh_work_dir(spark, "month-summaries")
    store_summaries(B.candles(s.price_bars, s.prediction_outcomes), path)
    return active_markets(spark, path)


def cluster_release_by_instrument(spark: SparkSession, root: str, rows_per_file: int = 1000) -> DataFrame:
    """Write candles and trades clustered by instrument: per month, files in all and files that a lookup reads."""
    s, out, result = Sources(configure(spark), root), fresh_work_dir(spark, "clustered-release"), None
    for table in ("candles_1d", "trades"):
        write_clustered(build_table(s, table), out, table, rows_per_file)
        held = scan_clustered(spark, out, table).groupBy("period", "instrument_id").agg(F.count_distinct("path").alias("files"))
        lookups = held.groupBy("period").agg(F.count(F.lit(1)).alias("instruments"), F.avg("files").alias("lookup_files"))
        files = file_ranges(spark, out, table).groupBy("period").agg(
            F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("file_count"))
        part = files.join(lookups, "period").select(
            F.lit(table).alias("table_name"), "period", "row_count", "instruments", "file_count", "lookup_files")
        result = part if result is None else result.unionByName(part)
    return result
