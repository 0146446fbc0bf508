"""Exact quantiles per group without sorting the data or gathering a group in one task.

Values are counted in equal-width buckets between a group's smallest and largest
value.  Only the buckets that hold a wanted rank are looked at again, with finer
buckets, until each holds one distinct value.  Counts combine before the shuffle,
so every pass moves at most ``BUCKETS`` rows per group, rank and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import saved

BUCKETS = 4096


def order_statistics(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """The values at the wanted ranks: ``grp``, ``rank`` and ``value``.

    ``values`` has ``grp`` and ``value`` (finite numbers); ``ranks`` has ``grp``
    and ``rank``, counted from 1 in ascending order.  Ranks beyond a group's size
    give no row.
    """
    bounds = values.groupBy("grp").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("n"))
    wanted = saved(ranks.distinct().join(bounds, "grp").where(F.col("rank").between(1, F.col("n"))).select(
        "grp", "rank", "low", "high", F.lit(0).cast("bigint").alias("below")), "ranks")
    while not wanted.where("low < high").isEmpty():
        spans = wanted.where("low < high").select("grp", "low", "high", "below").distinct()
        inside = values.join(spans, "grp").where(F.col("value").between(F.col("low"), F.col("high")))
        place = F.least(F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * BUCKETS), F.lit(BUCKETS - 1))
        counts = inside.groupBy("grp", "low", "below", place.alias("place")).agg(
            F.min("value").alias("first"), F.max("value").alias("last"), F.count(F.lit(1)).alias("n"))
        before = Window.partitionBy("grp", "low").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("below", F.col("below") + F.coalesce(F.sum("n").over(before), F.lit(0)))
        finer = wanted.where("low < high").select("grp", "rank", "low").join(counts, ["grp", "low"]).where(
            (F.col("rank") > F.col("below")) & (F.col("rank") <= F.col("below") + F.col("n")))
        wanted = saved(wanted.where("low = high").unionByName(finer.select(
            "grp", "rank", F.col("first").alias("low"), F.col("last").alias("high"), "below")), "ranks")
    return wanted.select("grp", "rank", F.col("low").alias("value"))


def quantiles(values: DataFrame, probabilities: list[float]) -> DataFrame:
    """Per ``grp``: ``n`` and ``q``, a map from each probability to its quantile, interpolated between neighbours."""
    sizes = values.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    wanted = sizes.withColumn("p", F.explode(F.array(*map(F.lit, probabilities)))).withColumn("position", 1 + F.col("p") * (F.col("n") - 1))
    wanted = wanted.withColumn("rank", F.floor("position")).withColumn("part", F.col("position") - F.col("rank"))
    ranks = wanted.select("grp", F.explode(F.array("rank", F.least(F.col("rank") + 1, F.col("n")))).alias("rank"))
    found = order_statistics(values, ranks)
    lower = found.withColumnRenamed("value", "lower")
    upper = found.select("grp", F.col("rank").alias("next"), F.col("value").alias("upper"))
    placed = wanted.withColumn("next", F.least(F.col("rank") + 1, F.col("n"))).join(lower, ["grp", "rank"]).join(upper, ["grp", "next"])
    value = F.col("lower") + F.col("part") * (F.col("upper") - F.col("lower"))
    return placed.groupBy("grp", "n").agg(F.map_from_entries(F.collect_list(F.struct("p", value))).alias("q"))


def tail_means(values: DataFrame, parts: int) -> DataFrame:
    """Per ``grp``: ``tail_mean``, the mean of the smallest n / ``parts`` values, that number rounded up."""
    sizes = values.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / parts).alias("rank"))
    limits = order_statistics(values, sizes).withColumnRenamed("value", "limit")
    below = values.join(limits, "grp").groupBy("grp", "rank", "limit").agg(
        F.count_if(F.col("value") < F.col("limit")).alias("n"), F.sum(F.when(F.col("value") < F.col("limit"), F.col("value"))).alias("total"))
    # Values equal to the limit fill up the tail.
    total = F.coalesce("total", F.lit(0.0)) + (F.col("rank") - F.col("n")) * F.col("limit")
    return below.select("grp", (total / F.col("rank")).alias("tail_mean"))
