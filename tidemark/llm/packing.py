"""Packing token ids into training sequences with first-fit decreasing.

Documents are dealt into randomised groups, and each group is packed on its own.
Whole sequences are cut off long documents first.  The tails go, longest first,
into the first sequence with room, which a tournament tree over the free
capacities finds.  Cutting is free, so the emptiest sequences are then poured
into the gaps of the others.  One sequence of a group can stay partly filled; it
is cut into sequences whose lengths are powers of two, which need no padding.

A null text has only its end id.  Rows that repeat a document are packed as
often as they occur.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import slices
from tidemark.llm.tokens import binary_rows, with_end_id, word_encoder

GROUP_DOCUMENTS = 2000
#: So much text is encoded at once; more would save little time and take more memory next to the executor's heap.
ENCODED_BYTES = 1 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class FreeSpace:
    """A tournament tree: the first of many bins with enough room, in logarithmic time."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def put(self, size: int) -> int:
        """Take ``size`` from the first bin that has it, and return the bin."""
        room, i = self.room, 1
        while i < self.leaves:
            i *= 2
            if room[i] < size:
                i += 1
        found = i - self.leaves
        room[i] -= size
        while i > 1:
            i //= 2
            room[i] = max(room[2 * i], room[2 * i + 1])
        return found


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers; no item may exceed ``capacity``."""
    space, bins = FreeSpace(len(sizes), capacity), [[] for _ in sizes]
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins[space.put(sizes[i])].append(i)
    return [b for b in bins if b]


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (item, start, length); all are full or as long as a power of two."""
    full = [[(i, start, capacity)] for i, n in enumerate(sizes) for start in range(0, n - capacity + 1, capacity)]
    tails = [(i, n - n % capacity, n % capacity) for i, n in enumerate(sizes) if n % capacity]
    bins = [[tails[t] for t in b] for b in first_fit_decreasing([t[2] for t in tails], capacity)]
    filled = [sum(p[2] for p in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda b: -filled[b])
    bins, filled = [bins[b] for b in order], [filled[b] for b in order]
    taker, giver = 0, len(bins) - 1
    while taker < giver:
        gap = capacity - filled[taker]
        if not gap:
            taker += 1
            continue
        item, start, length = bins[giver].pop()
        moved = min(gap, length)
        if moved < length:
            bins[giver].append((item, start, length - moved))
        bins[taker].append((item, start + length - moved, moved))
        filled[taker] += moved
        filled[giver] -= moved
        giver -= not filled[giver]
    whole = [b for b, n in zip(bins, filled) if n == capacity]
    rest = [p for b, n in zip(bins, filled) if 0 < n < capacity for p in b]
    left = sum(p[2] for p in rest)
    for bit in reversed(range(left.bit_length())):
        room, sequence = (1 << bit) & left, []
        while room:
            item, start, length = rest.pop()
            taken = min(room, length)
            sequence.append((item, start, taken))
            if taken < length:
                rest.append((item, start + taken, length - taken))
            room -= taken
        if sequence:
            whole.append(sequence)
    return full + whole


def _tokenized(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(definition)
    for batch in batches:
        for start, end in slices(batch.column("text"), ENCODED_BYTES):
            part = batch.slice(start, end - start)
            ids, begins = with_end_id(*encoder.encode(part.column("text")), end_id)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("pack"), binary_rows(ids.astype(np.uint16), begins)], names=["doc_id", "pack", "ids"])


def _packed(group: pa.Table, capacity: int) -> pa.Table:
    number, documents = group.column("pack")[0].as_py(), group.column("doc_id").to_pylist()
    ids = [np.frombuffer(x, np.uint16) for x in group.column("ids").to_pylist()]
    rows = [
        (item, start, length, sequence, offset)
        for sequence, pieces in enumerate(pack([len(x) for x in ids], capacity))
        for (item, start, length), offset in zip(pieces, np.cumsum([0] + [p[2] for p in pieces]).tolist())
    ]
    return pa.table({
        "doc_id": pa.array([documents[r[0]] for r in rows], pa.int64()),
        "start": pa.array([r[1] for r in rows], pa.int64()),
        "length": pa.array([r[2] for r in rows], pa.int64()),
        "doc_tokens": pa.array([len(ids[r[0]]) for r in rows], pa.int64()),
        "sequence_id": pa.array([(number << 32) + r[3] for r in rows], pa.int64()),
        "offset": pa.array([r[4] for r in rows], pa.int64()),
        "ids": pa.array([ids[r[0]][r[1]:r[1] + r[2]].astype("<u4").tobytes() for r in rows], pa.binary()),
    })


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, seed: int = 0) -> DataFrame:
    """Per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.

    ``tokenizer`` is the definition of a tokenizer with at most 65,536 ids, and
    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    groups = docs.count() // GROUP_DOCUMENTS + 1
    pack_number = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))
    ids = docs.select("doc_id", pack_number.alias("pack"), "text").mapInArrow(
        lambda batches: _tokenized(batches, tokenizer, end_id), "doc_id long, pack long, ids binary")
    return ids.groupBy("pack").applyInArrow(lambda group: _packed(group, capacity), PIECES)
