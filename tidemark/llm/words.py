"""Runs of word characters in whole texts, found for a batch at a time."""

from __future__ import annotations

import numpy as np


def lower_case(kept: np.ndarray) -> np.ndarray:
    """A table of byte values: A-Z become a-z, bytes that are not ``kept`` afterwards become blanks."""
    values = np.arange(256, dtype=np.uint8)
    values[ord("A"):ord("Z") + 1] += 32
    return np.where(kept[values], values, 0x20).astype(np.uint8)


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of members start and end; no run crosses one of the ``offsets``, at which texts begin."""
    inner = offsets[(offsets > 0) & (offsets < len(member))]
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    first[inner] = member[inner]
    last[inner - 1] = member[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one blank after each, and where each word starts, with the end last."""
    sizes = ends - starts
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    out = np.full(begins[-1], 0x20, np.uint8)
    out[np.arange(begins[-1] - len(sizes)) + np.repeat(np.arange(len(sizes)), sizes)] = data[member]
    return out, begins
