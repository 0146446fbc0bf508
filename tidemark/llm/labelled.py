"""Labels for training classifiers, with a held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORES = "doc_id long, score double"


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the rows to learn from; a repeated ``doc_id`` counts once, null labels never."""
    known = labels.select("doc_id", F.col(name).cast("int").alias("label"))
    return known.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy(
        "doc_id").agg(F.max("label").alias("label"))


def predictions(scores: DataFrame, threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted``: 1 from the threshold on."""
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
