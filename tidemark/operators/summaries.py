"""Stored monthly summaries of the daily candles, from which any span of months is answered.

A summary holds the number of candles and a mergeable sketch of the markets.
Sketches of several months merge into one of their union, so a market that is
active in all of them counts once, and no span needs the candles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import columns as C

#: Size of the sketches: 2^14 registers (16 KB), for a standard error below one per cent.
SKETCH_SIZE = 14
SUMMARY = "bar_count bigint, markets binary, month string"


def month_summaries(candle_rows: DataFrame) -> DataFrame:
    """Per UTC month of ``observed_at``: candles and a sketch of their markets."""
    dated = candle_rows.where(F.col("observed_at").isNotNull()).withColumn("month", C.month_of_epoch("observed_at"))
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("bar_count"), F.hll_sketch_agg("market_id", F.lit(SKETCH_SIZE)).alias("markets"))


def store_summaries(candle_rows: DataFrame, path: str) -> None:
    """Write the summaries of the months that the rows belong to; those of other months stay as they are."""
    month_summaries(candle_rows).select("bar_count", "markets", "month").repartition(1, "month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def active_markets(spark: SparkSession, path: str) -> DataFrame:
    """For every span of months with candles: candles and the estimated number of distinct markets."""
    months = spark.read.schema(SUMMARY).parquet(path)
    spans = months.select(F.col("month").alias("first_month")).join(months, F.col("first_month") <= F.col("month"))
    # From each first month on, the sums and unions grow by one month at a time.
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "first_month", F.col("month").alias("last_month"), F.sum("bar_count").over(so_far).alias("bar_count"),
        F.hll_sketch_estimate(F.hll_union_agg("markets").over(so_far)).alias("approx_markets"))
