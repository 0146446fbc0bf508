"""Tokenizer ids of whole texts, with each distinct word encoded once.

Public tokenizers split a text into words before they look anything up, and no
token crosses from a word into the white space after it.  Texts are therefore
cut before each run of white space, and between a letter and a stop where the
tokenizer does so too.  The library encodes every distinct piece once, and the
ids are put together again.  The ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.shingles import SPACES, Powers, mixed, text_buffers

#: White space outside ASCII, and the separator characters, can join a following run of blanks.
OTHER_SPACE = r"[\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: The first bytes of those characters, and of some others; most texts have none.
MAYBE_OTHER_SPACE = np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])
LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
STOPS = np.isin(np.arange(256), list(b".,;:!?"))
#: A remembered word takes about 40 bytes.
REMEMBERED_WORDS = 1_000_000
#: New words are encoded in groups, so that the library's results for them take little memory.
GROUP_WORDS, TEXT_WORDS = 1000, 50
#: A blank and one word without white space: what can be encoded in one text with others, line by line.
PLAIN_WORD = r"^ [^\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$"
CASED_BYTES = mixed(np.arange(256, 768, dtype=np.uint64)).reshape(2, 256)


def read_tokenizer(path: str) -> str:
    """A tokenizer's definition; jobs send it to the executors, which need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def splits_at_stops(tokenizer) -> bool:
    """Whether a tokenizer surely begins anew at a full stop, comma or the like after a letter.

    The byte-level pattern does, unless something changes the text before it or
    an added token holds such a place.
    """
    splitter = tokenizer.pre_tokenizer
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    return (type(splitter).__name__ == "ByteLevel" and splitter.use_regex and not splitter.add_prefix_space
            and tokenizer.normalizer is None and not any(re.search("[A-Za-z][.,;:!?]", content) for content in added))


def piece_hashes(pieces: pa.Array) -> np.ndarray:
    """Two 64-bit hashes of every piece of text, case and blanks included."""
    data, offsets = text_buffers(pieces)
    Powers.reach(len(data) + 1)
    sums = np.zeros((2, len(data) + 1), np.uint64)
    np.cumsum(CASED_BYTES[:, data] * Powers.up[:len(data)], axis=1, out=sums[:, 1:])
    return mixed((sums[:, offsets[1:]] - sums[:, offsets[:-1]]) * Powers.down[offsets[:-1]])


class WordEncoder:
    """Encodes batches of texts and remembers the ids of the words it has seen, by two hashes of each."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.line_end, self.splits_at_stops = self._line_end(), splits_at_stops(self.tokenizer)
        self.hashes = np.zeros((2, 0), np.uint64)  # in order of the first hash
        self.begins, self.sizes, self.used = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _line_end(self) -> int | None:
        """The id that a line end between two words always has, if this tokenizer gives it one."""
        one, end, two, both = self._ids([" one", "\n", " two", " one\n two"])
        return end[0] if len(end) == 1 and both == one + end + two else None

    def _encode_words(self, words: pa.Array, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each has."""
        if plain and self.line_end is not None:
            lines = [f"{word}\n" for word in words.to_pylist()]
            texts = ["".join(lines[i:i + TEXT_WORDS]) for i in range(0, len(lines), TEXT_WORDS)]
            ids = np.concatenate([np.array(x, np.uint32) for x in self._ids(texts)])
            ends = np.flatnonzero(ids == self.line_end)
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        found = self._ids(words.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word in memory, and whether it is there."""
        if not len(self.begins):
            return np.zeros(hashes.shape[1], np.int64), np.zeros(hashes.shape[1], bool)
        order = np.argsort(hashes[0])  # neighbouring look-ups read neighbouring memory
        place = np.empty(len(order), np.int64)
        place[order] = np.minimum(np.searchsorted(self.hashes[0], hashes[0, order]), len(self.begins) - 1)
        return place, (self.hashes[:, place] == hashes).all(axis=0)

    def learn(self, words: pa.Array, hashes: np.ndarray) -> None:
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
        turn = np.argsort(~plain, kind="stable")
        words, hashes, first_other = words.take(pa.array(turn)), hashes[:, turn], int(plain.sum())
        cuts = sorted({*range(0, first_other, GROUP_WORDS), *range(first_other, len(words), GROUP_WORDS), len(words)})
        found = [self._encode_words(words.slice(a, b - a), b <= first_other) for a, b in zip(cuts, cuts[1:])]
        sizes = np.concatenate([x[1] for x in found]).astype(np.int32)
        begins = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids = np.concatenate([self.ids, *[x[0] for x in found]])
        order = np.argsort(np.concatenate([self.hashes[0], hashes[0]]), kind="stable")
        self.hashes = np.concatenate([self.hashes, hashes], axis=1)[:, order]
        self.begins, self.sizes = np.concatenate([self.begins, begins])[order], np.concatenate([self.sizes, sizes])[order]
        self.used = np.concatenate([self.used, np.zeros(len(words), bool)])[order]

    def forget(self) -> None:
        """Keep only words that have come up again since the last time, if they are not too many."""
        kept = self.used if self.used.sum() < REMEMBERED_WORDS // 2 else np.zeros(len(self.used), bool)
        self.hashes, sizes, begins = self.hashes[:, kept], self.sizes[kept], self.begins[kept]
        ends = np.cumsum(sizes, dtype=np.int64)
        self.ids = self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(sizes.sum())]
        self.begins, self.sizes, self.used = ends - sizes, sizes, np.zeros(len(sizes), bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start, with the end last."""
        data, offsets = text_buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.begins) > REMEMBERED_WORDS:
            self.forget()
        cut = SPACES[data]
        cut[1:] &= ~SPACES[data[:-1]]
        if self.splits_at_stops:  # " word" and "," recur more often than " word,"
            cut[1:] |= LETTERS[data[:-1]] & STOPS[data[1:]]
        if MAYBE_OTHER_SPACE[data].any():
            for i in np.flatnonzero(pc.match_substring_regex(texts, OTHER_SPACE).fill_null(False).to_numpy(zero_copy_only=False)):
                cut[offsets[i]:offsets[i + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(
            pa.large_utf8(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        hashes = piece_hashes(pieces.dictionary)
        place, known = self.find(hashes)
        self.used[place[known]] = True
        if not known.all():
            new = np.flatnonzero(~known)
            self.learn(pieces.dictionary.take(pa.array(new)), hashes[:, new])
            place, _ = self.find(hashes)
        place = place[pieces.indices.to_numpy()]
        begins, sizes = self.begins[place], self.sizes[place]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process."""
    return WordEncoder(definition)


def with_end_id(ids: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append an end id to each text's ids."""
    n = len(begins) - 1
    return np.insert(ids, begins[1:], end_id), begins + np.arange(n + 1)


def binary_rows(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """One binary value per text: its part of ``values`` as little-endian bytes."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(begins) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(begins * width, np.int64)), pa.py_buffer(np.ascontiguousarray(values))],
    ).cast(pa.binary())
