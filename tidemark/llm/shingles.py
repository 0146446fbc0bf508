"""Word and shingle hashes of whole texts, computed for a batch at a time.

A word is a run of bytes other than blanks and the control characters 9 to 13;
A-Z are lower-cased.  Word hashes are differences of one running sum over the
batch, so that no step loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
BASE = 0x9E3779B97F4A7C15
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole 64-bit word (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2^64, extended as longer slices come."""

    up = _powers(BASE, SLICE_BYTES)
    down = _powers(pow(BASE, -1, 1 << 64), SLICE_BYTES)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            cls.up, cls.down = _powers(BASE, 2 * n), _powers(pow(BASE, -1, 1 << 64), 2 * n)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts, with the end last."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most_bytes`` of text each; a longer text has a range of its own."""
    _, offsets = text_buffers(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start, with the end last."""
    data, offsets = text_buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    Powers.reach(len(data) + 1)
    solid = ~SPACES[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * Powers.up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * Powers.down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and where each text's shingles start, with the end last.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    hashes, at = word_hashes(texts)
    counts = np.diff(at)
    made = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(made)])
    origin = np.repeat(at[:-1] - begins[:-1], made) + np.arange(begins[-1])
    length = np.repeat(np.minimum(counts, words), made)
    total = np.zeros(len(origin), np.uint64)
    for k in range(words):
        inside = length > k
        position = np.minimum(origin + k, max(len(hashes) - 1, 0))
        total = np.where(inside, total * WORD_BASE + hashes[position], total) if len(hashes) else total
    return mixed(total), begins


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    hashes, begins = shingle_hashes(texts, words)
    return [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
