"""Importance resampling: draw the documents that look most like a target collection.

Every text is a bag of features, its words and pairs of neighbouring words, and
every feature falls into one of a fixed number of buckets by its CRC-32.  The
share of a bucket in the target against its share in the corpus is the bucket's
gain; a document weighs the mean gain of its features.  Adding Gumbel noise to
the weights and taking the highest sums draws without replacement, in
proportion to the exponentials of the weights.

CRCs are computed for a batch of texts together: distinct features of equal
length form one matrix of bytes, and each step updates the CRCs of the whole
matrix by one column.

Null and empty texts have no features and weigh 0; an empty target lowers
frequent buckets only.  Repeated rows each take part.  A null ``doc_id`` gets
the noise of an empty one.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import slices, text_buffers
from tidemark.llm.words import lower_case, runs, spaced
from tidemark.llm.worktables import stored

BUCKETS = 10_000
SLICE_BYTES = 2 << 20
#: Longer features are rare; the standard library takes them one at a time, with the same result.
LONGEST_COLUMNS = 256
#: Words consist of letters, digits and all characters outside ASCII.
FOLDED = lower_case(np.array([b >= 128 or chr(b).isalnum() for b in range(256)]))


def _crc_table() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = (values >> 1) ^ np.where(values & 1, np.uint32(0xEDB88320), np.uint32(0))
    return values


CRC_TABLE = _crc_table()


def crc32_of_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of each range of bytes."""
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1))
    for group in np.split(order, edges[1:]) if len(order) else []:
        size = int(sizes[group[0]])
        if size > LONGEST_COLUMNS:
            out[group] = [zlib.crc32(data[a:a + size]) for a in starts[group]]
            continue
        matrix = data[starts[group] + np.arange(size)[:, None]]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[group] = ~crc
    return out


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word and of every pair it begins, and where each text's words start, with the end last.

    The last word of a text begins no pair; its place holds ``BUCKETS``.
    """
    data, offsets = text_buffers(texts)
    data = FOLDED[data]
    member = data != 0x20
    starts, ends = runs(member, offsets)
    at = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), at
    line, begins = spaced(data, starts, ends, member)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(begins), pa.py_buffer(line)])
    word = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    n_words = int(word.max()) + 1
    pairs, distinct = pd.factorize(word[:-1] * n_words + word[1:])
    some_word, some_pair = np.zeros(n_words, np.int64), np.zeros(len(distinct), np.int64)
    some_word[word], some_pair[pairs] = np.arange(len(word)), np.arange(len(pairs))  # any place with that feature
    places = np.concatenate([begins[some_word], begins[some_pair]])
    stops = np.concatenate([begins[some_word + 1], begins[some_pair + 2]]) - 1
    bucket = crc32_of_ranges(line, places, stops - places).astype(np.int64) % BUCKETS
    pair_buckets = np.append(bucket[n_words:][pairs], BUCKETS)
    pair_buckets[at[1:][at[1:] > 0] - 1] = BUCKETS
    return bucket[word], pair_buckets, at


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for a, b in slices(batch.column("text"), SLICE_BYTES):
            for buckets in feature_buckets(batch.column("text").slice(a, b - a))[:2]:
                counts += np.bincount(buckets, minlength=BUCKETS + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[:BUCKETS])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = docs.select("text").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    gains = np.append(gains, 0)
    for batch in batches:
        for a, b in slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(a, b - a)
            words, pairs, at = feature_buckets(part.column("text"))
            sums = np.concatenate([[0], np.cumsum(gains[words] + gains[pairs])])[at]
            n_words = np.diff(at)
            n_features = np.maximum(2 * n_words - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words), pa.array(n_features), pa.array(np.diff(sums) // np.maximum(n_features, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the document only, rounded down."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, the place of each row in the order, from 1.

    Rows are dealt over tasks by range and numbered within each task; only the
    sizes of the ranges meet in one place.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(sorted_rows.withColumn("_number", F.monotonically_increasing_id()), "ranges")
    numbered = numbered.withColumn("_range", F.shiftright("_number", 33))
    sizes = numbered.groupBy("_range").count()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_number").bitwiseAND((1 << 33) - 1) + 1
    return numbered.join(F.broadcast(starts), "_range").withColumn("rank", place).select(*rows.columns, "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` per cent
    are drawn, those with the highest scores; equal scores go by smaller
    ``doc_id``.  The others have a null ``rank``.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _weighed(batches, gains), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.filter(long_enough).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked(scored.filter(long_enough).select(columns), F.desc("score"), F.asc("doc_id")).select(*columns, rank.alias("rank")).unionByName(
        scored.filter(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
