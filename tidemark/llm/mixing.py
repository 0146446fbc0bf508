"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight.  A source whose share would
repeat its documents more than ``max_epochs`` times is clamped there, and what it
cannot take is shared out again by weight, until no source is above its cap.

A source's documents are then repeated a whole number of times, and for the
fractional rest a seeded selection of them once more.  The selection is a prefix
of the documents in hash order, cut where the running word count meets the
target, so that reruns agree and no source's rows need to meet in one task.

Null texts have no words; a null source is a source of its own, ordered last.
Sources without words keep their documents once.  An empty table gives an empty
mix.  Rows may repeat, and equal ``doc_id`` values are decided together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.worktables import stored

WORD = r"[^\x20\x09-\x0D]+"
STRATA = 65536


def word_count(text: Column) -> Column:
    """Number of words between blanks and control white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stratum(seed: int) -> Column:
    """A document's place in the seeded order within its source."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(STRATA)).cast("int")


def fill_level(sources: DataFrame, budget: float) -> float:
    """Words per unit of weight at which the unclamped sources use up the budget."""
    level, clamped = 0.0, -1
    while True:
        over = F.col("cap") < F.lit(level) * F.col("weight")
        row = sources.agg(
            F.count_if(over).alias("clamped"),
            F.coalesce(F.sum(F.when(over, F.col("cap"))), F.lit(0.0)).alias("used"),
            F.sum(F.when(~over, F.col("weight"))).alias("weight"),
        ).first()
        if row.clamped == clamped or not row.weight:
            return level
        level, clamped = (budget - row.used) / row.weight, row.clamped


def word_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``stratum`` and ``size``; the only pass that reads the texts."""
    return stored(docs.select("doc_id", "source", stratum(seed).alias("stratum"), word_count(F.col("text")).alias("size")),
                  "mix-sizes")


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3.0,
                share: float = 1.0) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``whole`` repetitions and the ``cut`` of the partial one.

    Sources in code-point order take the weights in turn; ``share`` is the size
    of the mix relative to all words.
    """
    strata = stored(sizes.groupBy("source", "stratum").agg(F.sum("size").alias("size")), "mix-strata")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(
        strata.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources, float(total * share))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    planned = sources.withColumn("target", F.least("cap", F.lit(level) * F.col("weight"))).select(
        "source", "source_size", "target", F.floor(rate).alias("whole"))
    end = F.sum("size").over(Window.partitionBy("source").orderBy("stratum"))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    rests = planned.withColumnRenamed("source", "of")
    cuts = (
        strata.withColumn("middle", end - F.col("size") / 2)
        .join(rests, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source").agg(F.max(F.when(F.col("middle") <= rest, F.col("stratum"))).alias("cut"))
        .withColumnRenamed("source", "of")
    )
    return stored(planned.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")), "mix-plan")


def with_epochs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``epochs``, how often the mix takes a row, to rows with a ``stratum``."""
    epochs = F.col("whole") + (F.col("stratum") <= F.col("cut")).cast("long")
    # The plan is a stored table of one row per source: Spark broadcasts it while it is small.
    return rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("epochs", epochs)


def mixed_rows(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The mix itself: each input row as many times as the mix takes it."""
    plan = mixing_plan(word_sizes(docs, seed), **settings)
    rows = docs.select(F.struct("*").alias("row"), "source", stratum(seed).alias("stratum"))
    return with_epochs(rows, plan).select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("epochs").cast("int")))).select("row.*")


def mix_report(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """Per row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words, with repeats) and ``epochs``."""
    sizes = word_sizes(docs, seed)
    return with_epochs(sizes, mixing_plan(sizes, **settings)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"), "epochs")
