"""Exact duplicates by content sort.

Texts are equal when they are identical after lower-casing A-Z.  Sampled
splitters deal the texts out into ranges, each range is sorted (spilling to disk
when it must), and equal texts end up next to each other, where whole texts are
compared.  The sort key starts with a short head and a hash of the text, so that
splitters stay small and most comparisons end early.

A text that holds a large share of all rows would fill one range.  Such texts
are recognised by hash counts first and dealt out over several runs; the runs'
results are then merged.

Null texts count as empty, and all empty texts are copies of each other.  Rows
may repeat, also under one ``doc_id``.  A null ``doc_id`` is kept only when all
ids of its group are null.  Further columns never matter.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.worktables import stored

HEAD_CHARS = 24
HOT_ROWS = 1000
HOT_SHARE = 0.001
RUNS_OF_A_HOT_TEXT = 64
SORT_KEY = ("head", "digest", "folded", "run")


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    # lower() changes other capitals too, but is much faster on text that has only ASCII characters.
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def hot_digests(digests: DataFrame) -> list[int]:
    """Hashes that hold over ``HOT_SHARE`` of all rows, so at most ``1 / HOT_SHARE`` of them."""
    counts = digests.groupBy("digest").count()
    total = digests.count()
    hot = counts.filter(F.col("count") > max(HOT_ROWS, total * HOT_SHARE))
    return [row.digest for row in hot.select("digest").collect()]


def content_sorted(docs: DataFrame) -> DataFrame:
    """``row`` (the whole input row), its sort key and ``hot``, range-partitioned by content."""
    # Texts that are equal after lower-casing A-Z are also equal after lower().
    lowered = F.lower(F.coalesce("text", F.lit("")))
    hot = hot_digests(docs.select(F.xxhash64(lowered).alias("digest")))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.substring(lowered, 1, HEAD_CHARS).alias("head"),
        F.xxhash64(lowered).alias("digest"),
    )
    is_hot = F.col("digest").isin(hot) if hot else F.lit(False)
    run = F.when(is_hot, F.pmod(F.xxhash64("row.doc_id"), F.lit(RUNS_OF_A_HOT_TEXT))).otherwise(0)
    dealt = rows.select("*", run.cast("int").alias("run"), is_hot.alias("hot"))
    # A range over a constant would not count as grouping by the sort key, and texts would be shuffled again.
    dealt = dealt.repartitionByRange("head", "digest", *(["run"] if hot else []))
    return dealt.withColumn("folded", folded(F.col("row.text")))


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest or largest ``doc_id`` among equal texts, and
    ``text_sha256`` the digest of the lower-cased text.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    run = Window.partitionBy(*SORT_KEY)
    runs = stored(
        content_sorted(docs.select("doc_id", "text"))
        .select(
            F.col("row.doc_id").alias("doc_id"),
            F.sha2("folded", 256).alias("text_sha256"),
            best("row.doc_id").over(run).alias("run_keep"),
            F.count(F.lit(1)).over(run).alias("run_size"),
            "run", "hot",
        ),
        "content-runs",
    )
    per_run = runs.filter("hot").groupBy("text_sha256", "run").agg(
        best("run_keep").alias("run_keep"), F.first("run_size").alias("run_size"))
    merged = per_run.groupBy("text_sha256").agg(best("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size"))
    # Hot texts number at most 1 / HOT_SHARE.
    return runs.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("all_keep", "run_keep").alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("all_keep", "run_keep")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The input rows without copies: exactly one whole row of each text stays."""
    order = {"smallest": F.col("row.doc_id").asc_nulls_last(), "largest": F.col("row.doc_id").desc_nulls_last()}[keep]
    ranked = F.row_number().over(Window.partitionBy(*SORT_KEY).orderBy(order, "row.text"))
    survivors = stored(
        content_sorted(docs).withColumn("rank", ranked).filter("rank = 1").select("row", "folded", "hot"), "content-runs")
    # Each run of a hot text has left one row.
    final = F.row_number().over(Window.partitionBy("folded").orderBy(order, "row.text"))
    merged = survivors.filter("hot").withColumn("rank", final).filter("rank = 1")
    return survivors.filter(~F.col("hot")).select("row.*").unionByName(merged.select("row.*"))
