"""Corpus jobs over the standard tables: functions of ``(spark, root)``.

Each job applies one operator of this package, with production settings, to its
whole table ``{root}/{table}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_copies import mark_copies
from tidemark.llm.labelled import predictions
from tidemark.llm.mixing import mix_report
from tidemark.llm.near_copies import near_copies as group_near_copies
from tidemark.llm.neighbours import nearest
from tidemark.llm.packing import packed_pieces
from tidemark.llm.personal_data import KINDS
from tidemark.llm.personal_data import personal_data as find_personal_data
from tidemark.llm.phrases import collocations as mine_collocations
from tidemark.llm.quality import quality_scores
from tidemark.llm.repeated_spans import without_repeated_spans
from tidemark.llm.resampling import resampled
from tidemark.llm.similar_lines import repeated_lines
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokens import read_tokenizer
from tidemark.llm.toxicity import toxicity_scores
from tidemark.llm.worktables import table
from tidemark.session import fresh_work_dir


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the one that stays of all equal texts: the latest, by ``doc_id``."""
    return mark_copies(table(spark, root, "documents"), keep="largest")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix as large as the corpus, sources weighted 1, 2, 3 in turn, none repeated over three times."""
    return mix_report(table(spark, root, "documents"), weights=(1, 2, 3), max_epochs=3.0)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies: at least 75 per cent of their five-word shingles in common."""
    return group_near_copies(table(spark, root, "documents"), words=5, percent=75)


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """The corpus written as token files and read back: each document's place, size and checksum."""
    path = fresh_work_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4,096 ids: where each piece of a document lies, and its checksum."""
    pieces = packed_pieces(table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2, capacity=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, learnt from four fifths of the labels."""
    return predictions(toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels")), threshold=0.5)


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labels."""
    return predictions(quality_scores(table(spark, root, "documents"), table(spark, root, "labels")), threshold=0.3)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth embedding."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when all 400-byte strings that occur elsewhere are removed."""
    return without_repeated_spans(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document that repeats earlier lines: how many lines go, which ones, and the documents they repeat."""
    dropped = repeated_lines(table(spark, root, "documents"))
    return dropped.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_dropped"), F.sort_array(F.collect_list("line_no")).alias("dropped_lines"),
        F.sort_array(F.collect_set("first_doc_id")).alias("repeated_doc_ids"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble those of the table ``benchmark``."""
    return resampled(table(spark, root, "documents"), table(spark, root, "benchmark"), percent=25, least_words=20, seed=7)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, of two to five words that occur together 100 times."""
    return mine_collocations(table(spark, root, "documents"), longest=5, least=100, share=100, top=2000)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's e-mail addresses, IP addresses, card and phone numbers: counts, a digest of strict matches, and all spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans, kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return find_personal_data(table(spark, root, "documents")).select(
        "doc_id", *[count(base, kind) for kind in KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
