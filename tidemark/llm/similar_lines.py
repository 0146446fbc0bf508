"""Removal of lines that repeat an earlier line, or nearly so.

Lines are compared as sequences of words; A-Z are lower-cased.  A line goes if an
earlier line of the corpus, in order of ``doc_id`` and line number, is equal or
one word away: replaced, inserted or left out.  Lines under ``LEAST_WORDS`` words
must be equal.

The join is over deletion neighbourhoods.  Every line emits itself and all its
variants with one word left out, as hashed keys.  A replaced word shows as equal
variants with the same word number, an inserted word as a variant that equals a
whole line; two variants that are equal but lack words at different places say
nothing, as with a moved word.  The earliest line of each key is a grouped minimum,
so a line meets one other line a key at most, and these pairs are confirmed on
their words.  Most lines have no near line at all: one edit leaves the first or the
second half of a line as it was, so only lines that share a half emit their variants.

Null texts and lines without words have nothing to compare; such lines stay.
Rows are told apart by ``doc_id``, which must not be null or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import Powers, mixed, slices, word_hashes
from tidemark.llm.worktables import stored

LEAST_WORDS = 8
HALVES = ("first_half", "second_half", "first_shorter", "second_shorter")
LINES = "doc_id long, line_no int, words int, whole long, " + ", ".join(f"{h} long" for h in HALVES)
VARIANTS = "doc_id long, line_no int, key long, kind byte"
#: Kinds of keys: without a word, at its number; without a word, to meet whole lines; a whole line.
NUMBERED, SHORTENED, WHOLE = range(3)
PLACE = "struct<doc_id: long, line_no: int>"
PAIRS = f"first {PLACE}, similar {PLACE}"
REPLACED, INSERTED = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


class WordSequences:
    """Hashes of any run of words, for a batch of lines."""

    def __init__(self, lines: pa.Array):
        hashes, self.at = word_hashes(lines)
        Powers.reach(len(hashes) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * Powers.up[:len(hashes)])])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * Powers.down[start]


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column("line")):
            part = batch.slice(a, b - a)
            sequences = WordSequences(part.column("line"))
            start, end = sequences.at[:-1], sequences.at[1:]
            halves = []
            for length in (end - start, end - start - 1):  # of the shorter line of a pair
                middle, salt = np.maximum(length, 0) // 2, length.astype(np.uint64)
                halves.append(mixed(sequences.run(start, start + middle) + salt * REPLACED))
                halves.append(mixed(sequences.run(end - np.maximum(length - middle, 0), end) + salt * INSERTED))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("line_no"), pa.array((end - start).astype(np.int32)),
                 pa.array(mixed(sequences.run(start, end)).view(np.int64)), *(pa.array(h.view(np.int64)) for h in halves)],
                names=["doc_id", "line_no", "words", "whole", *HALVES])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column("line"), 1 << 18):
            part = batch.slice(a, b - a)
            sequences = WordSequences(part.column("line"))
            start, end = sequences.at[:-1], sequences.at[1:]
            line = np.repeat(np.arange(len(part)), end - start)
            word = np.arange(start[0], end[-1])
            without = sequences.run(start[line], word) + sequences.run(word + 1, end[line]) * Powers.up[word - start[line]]
            replaced = mixed(without + mixed((word - start[line]).astype(np.uint64) + REPLACED))
            keys = np.concatenate([replaced, mixed(without + INSERTED), mixed(sequences.run(start, end) + INSERTED)])
            row = pa.array(np.concatenate([line, line, np.arange(len(part))]))
            kind = np.repeat(np.array([NUMBERED, SHORTENED, WHOLE], np.int8), [len(line), len(line), len(part)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(row), part.column("line_no").take(row), pa.array(keys.view(np.int64)), pa.array(kind)],
                names=["doc_id", "line_no", "key", "kind"])


def one_word_apart(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one word replaced, inserted or left out turns ``a`` into ``b``; also true if they are equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose words are one edit apart."""
    for batch in batches:
        lines = ([line.encode().lower().split() for line in batch.column(c).to_pylist()] for c in ("line", "similar_line"))
        near = pa.array([one_word_apart(a, b) for a, b in zip(*lines)], pa.bool_())
        yield batch.select(["first", "similar"]).filter(near)


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``line`` of every line."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` and ``line`` of the lines at ``places``."""
    wanted = places.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    return docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").select(
        "doc_id", "wanted", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).filter(
        F.array_contains("wanted", F.col("line_no"))).select("doc_id", "line_no", "line")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to leave out: ``doc_id``, ``line_no``, and the earliest similar line, ``first_doc_id`` and ``first_line_no``."""
    place = F.struct("doc_id", "line_no")
    lines = stored(numbered_lines(docs).mapInArrow(_line_hashes, LINES).filter("words > 0"), "line-hashes")
    firsts = stored(lines.groupBy("whole").agg(
        F.min(place).alias("first"), F.first("words").alias("words"), *(F.first(h).alias(h) for h in HALVES)), "distinct-lines")

    halves = firsts.filter(F.col("words") >= LEAST_WORDS).select("first", F.explode(F.array(*HALVES)).alias("half"))
    # The hints keep one plan at every size: neither side of these joins has a bound.
    common = halves.groupBy("half").count().filter("count > 1").select("half").hint("merge")
    near = _lines_at(docs, halves.join(common, "half").select("first.*").distinct())
    variants = stored(near.mapInArrow(_variants, VARIANTS), "line-variants")

    earliest = variants.groupBy("key").agg(
        F.min(place).alias("any"), F.min(F.when(F.col("kind") == WHOLE, place)).alias("whole_line"), F.count(F.lit(1)).alias("lines")).filter("lines > 1")
    pairs = stored(variants.join(earliest.hint("merge"), "key").select(
        place.alias("first"), F.when(F.col("kind") == SHORTENED, F.col("whole_line")).otherwise(F.col("any")).alias("similar")).filter(
        "similar < first").distinct(), "line-pairs")
    compared = stored(_lines_at(docs, pairs.select(F.explode(F.array("first", "similar")).alias("place")).select("place.*")), "compared-lines")
    found = pairs.join(compared.select(place.alias("first"), "line").hint("merge"), "first").join(
        compared.select(place.alias("similar"), F.col("line").alias("similar_line")).hint("merge"), "similar").mapInArrow(
        _confirmed, PAIRS).groupBy("first").agg(F.min("similar").alias("similar"))
    origins = firsts.select("whole", "first").join(found, "first", "left").select("whole", F.coalesce("similar", "first").alias("origin"))
    return lines.select("doc_id", "line_no", "whole").join(origins.hint("merge"), "whole").filter(place > F.col("origin")).select(
        "doc_id", "line_no", F.col("origin.doc_id").alias("first_doc_id"), F.col("origin.line_no").alias("first_line_no"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with repeated lines left out."""
    dropped = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    return docs.select("doc_id", "text").join(dropped, "doc_id", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))
