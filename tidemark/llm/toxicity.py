"""Toxicity by compression distance.

Two zstandard dictionaries share a large common part, the words most used in
ordinary text.  One also has words typical of toxic text, the other words typical
of ordinary text.  Each window of a text is compressed with both; where the toxic
dictionary saves bytes, the window resembles toxic text.  A logistic threshold,
calibrated on labelled texts, turns a text's window differences into a score.

Dictionaries and threshold are learnt from a bounded sample of labelled texts
(``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE``, whole texts in hash order).  Null texts
count as empty and get a score like any other.  Without labels of both kinds
every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import SCORES, training_labels
from tidemark.llm.worktables import stored

TOXIC_SAMPLE, ORDINARY_SAMPLE = 1500, 6000
TYPICAL_BYTES, COMMON_BYTES = 500, 28_000
WINDOW_WORDS = 16
#: Words of the sample that can enter a dictionary: the most frequent ones.
COUNTED_WORDS = 100_000


def _joined(words: list[str], most: int) -> bytes:
    """Words up to ``most`` bytes, the first ones last: a dictionary's end is cheapest to refer to."""
    kept, size = [], 1
    for word in (w.encode() for w in words):
        size += len(word) + 1
        if size > most:
            break
        kept.append(word)
    return b" " + b"".join(w + b" " for w in reversed(kept))


def typical_words(counts: dict[str, tuple[int, int]], own: int, sizes: tuple[int, int]) -> list[str]:
    """Words that surely occur in more texts of class ``own`` than of the other, the most telling first."""
    found = {}
    for word, seen in counts.items():
        a, b, texts, others = seen[own], seen[1 - own], sizes[own], sizes[1 - own]
        if a < max(5, texts // 50) or len(word) > 24:
            continue
        ratio = math.log((a + 0.5) / (texts + 1)) - math.log((b + 0.5) / (others + 1))
        surely = ratio - 1.64 * math.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
        if surely > 0.7:
            found[word] = surely * a
    return sorted(found, key=lambda w: (-found[w], w))


def dictionaries(counts: dict[str, tuple[int, int]], sizes: tuple[int, int]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary; equal offsets reach their common part."""
    typical = [typical_words(counts, own, sizes) for own in (0, 1)]
    special = set(typical[0]) | set(typical[1])
    common = _joined(sorted((w for w in counts if w not in special), key=lambda w: (-counts[w][0], w)), COMMON_BYTES)
    return tuple(_joined(words, TYPICAL_BYTES).rjust(TYPICAL_BYTES) + common for words in typical)


@dataclass
class ToxicityModel:
    """Dictionaries for window differences, and weights that turn them into a score."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def compressors(self) -> list:
        import zstandard

        settings = zstandard.ZstdCompressionParameters(
            compression_level=3, window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=3,
            strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_checksum=False, write_dict_id=False)
        return [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for data in (self.ordinary, self.toxic)]

    def features(self, text: str | None, compressors: list) -> tuple[float, ...]:
        """Summary of how many bytes the toxic dictionary saves in each window of the whole text."""
        words = (text or "").lower().encode(errors="replace").split()
        windows = [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)] or [b" "]
        ordinary, toxic = compressors
        saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows], float)
        return saved.max(), np.sort(saved)[-3:].mean(), saved.mean(), (saved >= 3).mean(), math.log1p(len(words))

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Fit logistic weights with a small ridge penalty by Newton's method."""
        self.centre, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        x, weights = self._inputs(features), np.zeros(features.shape[1] + 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(len(weights))
            weights = weights + np.linalg.solve(curvature, x.T @ (labels - p) - 0.1 * weights)
        self.weights = weights

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(features)), (features - self.centre) / self.scale]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._inputs(features) @ self.weights, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    compressors = model.compressors()
    for batch in batches:
        rows = [model.features(text.as_py(), compressors) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([list(r) for r in rows], pa.list_(pa.float64()))],
                                         names=["label", "features"])


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    compressors = model.compressors()
    for batch in batches:
        if len(batch):
            rows = np.array([model.features(text.as_py(), compressors) for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], names=["doc_id", "score"])


def train(docs: DataFrame, labels: DataFrame, name: str = "toxic") -> ToxicityModel | float:
    """Learn from labelled texts; the share of toxic labels if one class is missing."""
    known = training_labels(labels, name)
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = known.filter("label = 1").orderBy(order).limit(TOXIC_SAMPLE).unionByName(
        known.filter("label = 0").orderBy(order).limit(ORDINARY_SAMPLE))
    # At most TOXIC_SAMPLE + ORDINARY_SAMPLE ids.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return float(bool(sizes.get(1)))
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")).filter("word <> ''")
    counts = words.groupBy("word").agg(F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic"))
    most = counts.filter("ordinary + toxic >= 3").orderBy(F.desc(F.col("ordinary") + F.col("toxic")), "word").limit(COUNTED_WORDS)
    model = ToxicityModel(*dictionaries({r.word: (r.ordinary, r.toxic) for r in most.collect()}, (sizes[0], sizes[1])))
    rows = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism).select("text", "label").mapInArrow(
        lambda batches: _features(batches, model), "label int, features array<double>").collect()
    model.calibrate(np.array([r.features for r in rows]), np.array([r.label for r in rows], float))
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, name: str = "toxic") -> DataFrame:
    """Per row: ``doc_id`` and ``score``, from 0 (ordinary) to 1 (toxic)."""
    model = train(docs, labels, name)
    if isinstance(model, float):
        return docs.select("doc_id", F.lit(model).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scores(batches, model), SCORES)
