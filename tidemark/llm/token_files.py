"""Compressed token files: canonical Huffman codes in independent blocks.

A token file is a folder with two Parquet tables, so that any storage Spark can
reach will do and writes commit task by task.  ``code`` has the code length of
each id, from which the canonical codes follow.  ``blocks`` has runs of whole
documents in ``doc_id`` order: their ids and sizes, the position of the block's
first id in the whole corpus, one bit string with the codes, and the bit offset
of every 256th id.  A reader can start at any block, and decoding looks up the
next 16 bits in a table, for all checkpoints of a block side by side.

A null text has only its end id.  Rows with equal ``doc_id`` follow each other;
a null ``doc_id`` comes first.  An empty table gives empty files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import slices
from tidemark.llm.tokens import binary_rows, with_end_id, word_encoder
from tidemark.llm.worktables import stored

LONGEST_CODE = 16
CHECKPOINT_IDS = 256
BLOCK_BYTES = 1 << 19
#: So much text is encoded at once, and then cut into blocks.
ENCODED_BYTES = 4 << 20
RAW_BLOCKS = "part int, start long, doc_ids array<long>, sizes array<long>, ids binary"
BLOCKS = "start long, doc_ids array<long>, sizes array<long>, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal prefix-code lengths up to ``longest`` for positive counts, by package-merge."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    levels, weights, packages = [], leaves, np.zeros(0)
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        place = np.argsort(both, kind="stable")
        levels.append(place < len(leaves))
        weights = both[place]
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id), for the lengths of a complete prefix code."""
    order = np.argsort(lengths, kind="stable")
    steps = 1 << (LONGEST_CODE - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST_CODE - lengths[order])
    return codes


def encode_bits(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes as one bit string, and the offset at which each begins."""
    offsets = np.cumsum(lengths) - lengths
    words = np.zeros(int(offsets[-1] + lengths[-1]) // 64 + 2, np.uint64)
    word, shift = offsets >> 6, (offsets & 63).astype(np.uint64)
    aligned = codes << (64 - lengths).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[first]] = np.bitwise_or.reduceat(aligned >> shift, first)
    over = np.flatnonzero((offsets & 63) + lengths > 64)
    words[word[over] + 1] |= aligned[over] << (np.uint64(64) - shift[over])
    return words.astype(">u8").view(np.uint8), offsets


def decode_bits(bits: np.ndarray, checkpoints: np.ndarray, n: int, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a bit string; ``symbols`` and ``lengths`` are indexed by the next 16 bits."""
    wide = np.concatenate([bits, np.zeros(4, np.uint8)]).astype(np.uint32)
    next_24 = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    position, out = checkpoints.astype(np.int64), np.zeros((CHECKPOINT_IDS, len(checkpoints)), np.uint32)
    last = len(next_24) - 1
    for step in range(CHECKPOINT_IDS):
        window = (next_24[np.minimum(position >> 3, last)] >> (8 - (position & 7)).astype(np.uint32)) & 0xFFFF
        out[step] = symbols[window]
        position += lengths[window]
    return out.T.ravel()[:n]


def _raw_blocks(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part, start = word_encoder(definition), TaskContext.get().partitionId(), 0
    schema = pa.schema({"part": pa.int32(), "start": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "ids": pa.binary()})
    for batch in batches:
        for a, b in slices(batch.column("text"), ENCODED_BYTES):
            rows = batch.slice(a, b - a)
            ids, begins = with_end_id(*encoder.encode(rows.column("text")), end_id)
            for c, d in slices(rows.column("text"), BLOCK_BYTES):
                block = ids[begins[c]:begins[d]]
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start": start, "doc_ids": rows.column("doc_id").slice(c, d - c).to_pylist(),
                    "sizes": np.diff(begins[c:d + 1]).tolist(), "ids": block.astype("<u2").tobytes()}], schema=schema)
                start += len(block)


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            counts += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=1 << 16)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "count"])


def _coded(batches: Iterator[pa.RecordBatch], codes: np.ndarray, lengths: np.ndarray, parts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, checkpoints, coded = [], [], []
        for part, start, ids in zip(batch.column("part").to_pylist(), batch.column("start").to_pylist(), batch.column("ids")):
            ids = np.frombuffer(ids.as_buffer(), "<u2")
            bits, offsets = encode_bits(codes[ids], lengths[ids])
            starts.append(parts[part] + start)
            checkpoints.append(offsets[::CHECKPOINT_IDS].astype("<u4").tobytes())
            coded.append(bits.tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.int64()), batch.column("doc_ids"), batch.column("sizes"),
             pa.array(checkpoints, pa.binary()), pa.array(coded, pa.binary())],
            names=["start", "doc_ids", "sizes", "checkpoints", "bits"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts, append ``end_id`` to each, and write a token file to the new folder ``path``.

    ``tokenizer`` is the definition of a tokenizer with at most 65,536 ids.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    raw = stored(ordered.mapInArrow(lambda batches: _raw_blocks(batches, tokenizer, end_id), RAW_BLOCKS), "token-blocks")
    counts = raw.select("ids").mapInArrow(_id_counts, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    found = sorted((row.id, row["count"]) for row in counts.collect())  # one row per id of the vocabulary
    ids, lengths, codes = np.array([x[0] for x in found], np.int64), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.uint64)
    lengths[ids] = code_lengths(np.array([x[1] for x in found], np.int64))
    codes[ids] = canonical_codes(lengths[ids])
    parts, total = {}, 0
    sizes = raw.groupBy("part").agg(F.sum(F.octet_length("ids") / 2).cast("long").alias("n"))
    for row in sorted(sizes.collect()):  # one row per write task
        parts[row.part], total = total, total + row.n
    spark = docs.sparkSession
    spark.createDataFrame([(int(i), int(lengths[i])) for i in ids], "id long, length long").coalesce(1).write.parquet(f"{path}/code")
    raw.mapInArrow(lambda batches: _coded(batches, codes, lengths, parts), BLOCKS).write.parquet(f"{path}/blocks")


def _decoded(batches: Iterator[pa.RecordBatch], symbols: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c) for c in ("start", "doc_ids", "sizes", "checkpoints", "bits")]
        for start, doc_ids, sizes, checkpoints, bits in zip(*columns):
            begins = np.concatenate([[0], np.cumsum(np.array(sizes.as_py(), np.int64))])
            ids = decode_bits(np.frombuffer(bits.as_buffer(), np.uint8), np.frombuffer(checkpoints.as_buffer(), "<u4"),
                              int(begins[-1]), symbols, lengths)
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(begins[:-1] + start.as_py()), binary_rows(ids, begins)], names=["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, little-endian unsigned 32-bit."""
    code = sorted(tuple(row) for row in spark.read.parquet(f"{path}/code").collect())  # one row per id of the vocabulary
    ids, sizes = np.array([x[0] for x in code], np.int64), np.array([x[1] for x in code], np.int64)
    symbols, lengths = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.int64)
    order = np.argsort(sizes, kind="stable")
    spans = 1 << (LONGEST_CODE - sizes[order])
    symbols[:spans.sum()], lengths[:spans.sum()] = np.repeat(ids[order], spans), np.repeat(sizes[order], spans)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(lambda batches: _decoded(batches, symbols, lengths), "doc_id long, start long, ids binary")
