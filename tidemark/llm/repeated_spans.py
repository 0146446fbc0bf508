"""Removal of long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is repeated if it also starts anywhere else, in the
same document or another; matches never cross documents.  All bytes covered by
repeated strings go.

Only places that can hold a repetition are sorted.  Every string has an anchor,
the smallest hash among its inner runs of ``ANCHOR`` bytes, which equal strings
have at the same place.  All strings of a document that share an anchor form one
stretch.  Stretches that occur twice as a whole are repeated as a whole.  The
others, where a repetition begins or ends, are aligned on their anchors and
sorted column by column: from the last column to the first, each round puts one
symbol before every suffix, which keeps the collection in suffix order with one
stable distribution by symbol, and updates the common prefixes of neighbours.  A
string is repeated if it shares ``LENGTH`` bytes with a neighbour.

This sorting takes place in memory.  An anchor in a passage that very many texts
hold, each with other text around it, has too many stretches for that: their strings
are counted by hash instead, which spreads over tasks.

Null texts count as empty.  Texts shorter than ``LENGTH`` lose nothing.  Rows are
told apart by ``doc_id``, which must not be null or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import BYTE_VALUES, Powers, mixed, slices, text_buffers
from tidemark.llm.worktables import stored

LENGTH, ANCHOR = 400, 200
CHOICES = LENGTH - ANCHOR + 1
PLACE_BITS = np.uint64((1 << 31) - 1)
COLLECTION_ROWS = 20_000
#: Anchors with more distinct stretches have their strings counted.
MOST_ALIGNED = 2_000
STRETCHES = "anchor long, stretch long, doc_id long, low int, high int, at int"
#: Case matters here, unlike in word hashes.
EXACT_VALUES = BYTE_VALUES.copy()
EXACT_VALUES[ord("A"):ord("Z") + 1] = mixed(np.arange(1000, 1026, dtype=np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def find_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, text number, and first start, last start and anchor place within the text."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(EXACT_VALUES[data] * Powers.up[:len(data)], out=sums[1:])
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = mixed((sums[places + ANCHOR] - sums[places]) * Powers.down[places])
    # Equal hashes within reach of a string are decided by place, the first one winning.
    chosen = (sliding_minimum((hashes & ~PLACE_BITS) | places.astype(np.uint64), CHOICES) & PLACE_BITS).astype(np.int64)
    starts = np.arange(len(chosen))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + LENGTH <= offsets[text + 1]
    starts, text, chosen = starts[inside], text[inside], chosen[inside]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    begins = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    low, high, at, text = starts[begins], starts[np.append(begins[1:], len(starts)) - 1], chosen[begins], text[begins]
    content = (sums[high + LENGTH] - sums[low]) * Powers.down[low]
    stretch = mixed(content + mixed(((at - low) << 32 | (high - low)).astype(np.uint64)))
    return hashes[at].view(np.int64), stretch.view(np.int64), text, low - offsets[text], high - offsets[text], at - offsets[text]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            anchor, stretch, text, low, high, at = find_stretches(*text_buffers(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(stretch), part.column("doc_id").take(pa.array(text)),
                 *(pa.array(x.astype(np.int32)) for x in (low, high, at))],
                names=["anchor", "stretch", "doc_id", "low", "high", "at"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes of each wanted stretch out of its text."""
    for batch in batches:
        for doc_id, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "wanted"))):
            data, wanted = text.as_py().encode(), wanted.values
            bounds = zip(wanted.field("low").to_pylist(), wanted.field("high").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [wanted.field("anchor"), pa.array([doc_id.as_py()] * len(wanted), pa.int64()), wanted.field("low"), wanted.field("high"),
                 wanted.field("at"), wanted.field("crowded"), pa.array([data[a:b + LENGTH] for a, b in bounds], pa.binary())],
                names=["anchor", "doc_id", "low", "high", "at", "crowded", "content"])


def repeated_starts(columns: np.ndarray) -> np.ndarray:
    """Which strings of ``LENGTH`` symbols occur again in the same columns of another row.

    ``columns`` has one row per text, with -1 where a text has no symbol.
    """
    rows, width = columns.shape
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)
    found = np.zeros((rows, width), bool)
    for column in reversed(range(width)):
        symbols = columns[order, column]
        moved = np.argsort(symbols, kind="stable")
        sorted_symbols, updated = symbols[moved], np.zeros(rows + 1, np.int32)
        edges = np.flatnonzero(np.diff(sorted_symbols, prepend=-2, append=-2))
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1 and sorted_symbols[a] >= 0:
                old = moved[a:b]
                updated[a + 1:b] = np.minimum.reduceat(common[:old[-1] + 1], old[:-1] + 1) + 1
        order, common = order[moved], updated
        found[order, column] = np.maximum(common[:-1], common[1:]) >= LENGTH
    return found


def _repeated_parts(group: pa.Table) -> pa.Table:
    """Runs of repeated strings among stretches that are aligned on their anchors."""
    low, high, at = (group.column(c).to_numpy() for c in ("low", "high", "at"))
    before, columns = int((at - low).max()), np.full((len(group), 2 * LENGTH), -1, np.int16)
    for i, content in enumerate(group.column("content")):
        data = np.frombuffer(content.as_buffer(), np.uint8)
        first = before - (at[i] - low[i])
        columns[i, first:first + len(data)] = data
    found = repeated_starts(columns)
    steps = np.diff(found.astype(np.int8), prepend=0, append=0, axis=1)
    row, first = np.nonzero(steps == 1)
    last = np.nonzero(steps == -1)[1] - 1
    shift = at[row] - before
    return pa.table({"doc_id": group.column("doc_id").take(pa.array(row)), "start": pa.array(first + shift, pa.int64()),
                     "end": pa.array(last + shift + LENGTH, pa.int64())})


def _counted_parts(contents: DataFrame) -> DataFrame:
    """Runs of repeated strings among distinct stretches, by the number of stretches that hold each string."""
    strings = contents.select("doc_id", "at", "low", "content", F.explode(F.sequence("low", "high")).alias("start")).select(
        "doc_id", "at", "start", F.unhex(F.sha2(F.substring("content", F.col("start") - F.col("low") + 1, F.lit(LENGTH)), 256)).alias("string"))
    repeated = strings.groupBy("string").count().filter("count > 1").select("string")
    # Starts that follow each other are equally far from their rank.
    rank = F.row_number().over(Window.partitionBy("doc_id", "at").orderBy("start"))
    return strings.join(repeated.hint("merge"), "string").withColumn("run", F.col("start") - rank).groupBy("doc_id", "at", "run").agg(
        F.min("start").cast("long").alias("start"), (F.max("start") + LENGTH).cast("long").alias("end")).select("doc_id", "start", "end")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end``: byte ranges that repeated strings cover; ranges can overlap."""
    every = stored(docs.select("doc_id", "text").mapInArrow(_stretches, STRETCHES), "text-stretches")
    # The hints keep one plan at every size: neither side of these joins has a bound.
    shared = every.groupBy("anchor").count().filter("count > 1").select("anchor").hint("merge")
    candidates = stored(every.join(shared, "anchor"), "shared-anchors")
    kinds = stored(candidates.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "low", "high", "at")).alias("one")), "stretch-kinds")
    whole = candidates.join(kinds.filter("copies > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select(
        "doc_id", F.col("low").cast("long").alias("start"), (F.col("high") + LENGTH).cast("long").alias("end"))

    mixed_anchors = kinds.groupBy("anchor").count().filter("count > 1").select("anchor", (F.col("count") > MOST_ALIGNED).alias("crowded"))
    compared = kinds.join(mixed_anchors, "anchor").select("anchor", "crowded", "one.*")
    wanted = compared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "low", "high", "at", "crowded")).alias("wanted"))
    contents = stored(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").mapInArrow(
        _contents, "anchor long, doc_id long, low int, high int, at int, crowded boolean, content binary"), "stretch-contents")
    aligned = contents.filter("not crowded")
    collections = aligned.count() // COLLECTION_ROWS + 1
    parts = aligned.withColumn("collection", F.pmod(F.xxhash64("anchor"), F.lit(collections))).groupBy("collection").applyInArrow(
        lambda group: _repeated_parts(group), "doc_id long, start long, end long")
    return whole.unionByName(parts).unionByName(_counted_parts(contents.filter("crowded")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
            data, kept, done, removed, count = (text.as_py() or "").encode(), [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if start > done or not count:
                    kept.append(data[done:start])
                    count += 1
                    done = start
                removed += max(0, end - done)
                done = max(done, end)
            kept.append(data[done:])
            rows.append((doc_id.as_py(), len(data), removed, count, b"".join(kept)))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        types = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and the remaining bytes, ``kept``."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.select("doc_id", "text").join(stored(spans, "repeated-spans").hint("merge"), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
