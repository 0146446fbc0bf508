"""From raw documents to packed training sequences, in stages.

Each stage gets the documents that the one before it has kept and applies one
operator of ``tidemark.llm`` to all of them.  All stages but the last return
whole documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_copies import drop_copies
from tidemark.llm.mixing import mixed_rows
from tidemark.llm.near_copies import near_copies
from tidemark.llm.packing import packed_pieces
from tidemark.llm.tokens import read_tokenizer
from tidemark.llm.toxicity import toxicity_scores
from tidemark.llm.worktables import stored, table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    rejected = toxicity_scores(docs, table(spark, root, "labels")).filter("score >= 0.5").select("doc_id")
    return docs.join(stored(rejected, "toxic-documents"), "doc_id", "left_anti").select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the latest of all documents with the same text."""
    return drop_copies(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    dropped = near_copies(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(stored(dropped, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents so that sources weigh 1, 2, 3 in turn."""
    return mixed_rows(docs, weights=(1, 2, 3), max_epochs=3.0)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 4,096 token ids."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed_pieces(docs, tokenizer, end_id=2, capacity=4096)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again before the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
