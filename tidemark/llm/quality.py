"""Text quality by regularised quadratic discriminant analysis.

Each text is described by transformed statistics of its characters, words and
lines.  Both classes get a mean and a covariance matrix, shrunk towards the
pooled variances, and a text's score is the probability that follows from the
difference of its Mahalanobis log-densities.  The Cholesky factors are computed
once, when the model is built.

The moments cover all labelled texts.  Null texts count as empty.  Without at
least two labels of each kind every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import SCORES, training_labels
from tidemark.llm.worktables import stored

SHRINKAGE = 0.1
#: Groups of bytes whose shares describe a text.
BYTE_GROUPS = (
    bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("0"), ord("9") + 1)), b"!?", b".,;:", b"|<>{}[]=_/\\", b"*#$%&@~^+", b"\n",
    bytes(range(128, 256)),
)
GROUP_MATRIX = np.array([[b in group for group in BYTE_GROUPS] for b in range(256)], float)


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of one whole text."""
    data = (text or "").encode(errors="replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, words, lines = max(len(data), 1), data.split(), [x for x in data.split(b"\n") if x]
    n, seen = max(len(words), 1), counts[counts > 0] / size
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    ratios = [repeated / n, len(set(words)) / n, 1 - len(set(lines)) / max(len(lines), 1)]
    return np.concatenate([
        np.log(counts @ GROUP_MATRIX / size + 1e-3), np.log(np.array(ratios) + 1e-2),
        [np.log1p(len(words)), np.log(size / n), -(seen * np.log(seen)).sum()],
    ])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "statistics"])


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the extended outer products (1, x)(1, x)' per class, cell by cell."""
    sums = {}
    for batch in batches:
        if len(batch):
            x, label = np.c_[np.ones(len(batch)), _rows(batch.column("statistics"))], batch.column("label").to_numpy()
            for k in (0, 1):
                sums[k] = sums.get(k, 0) + x[label == k].T @ x[label == k]
    for k, cells in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(cells.size, k)), pa.array(np.arange(cells.size)), pa.array(cells.ravel())], names=["label", "cell", "value"])


class QuadraticDiscriminant:
    """Two shrunk Gaussians, with their inverse Cholesky factors at hand."""

    def __init__(self, moments: list[np.ndarray]):
        n = np.array([m[0, 0] for m in moments])
        self.means = [m[0, 1:] / m[0, 0] for m in moments]
        spreads = [m[1:, 1:] / m[0, 0] - np.outer(mean, mean) for m, mean in zip(moments, self.means)]
        pooled = np.diag(np.diag(sum(k * s for k, s in zip(n, spreads)) / n.sum()) + 1e-6)
        factors = [np.linalg.cholesky((1 - SHRINKAGE) * s + SHRINKAGE * pooled) for s in spreads]
        self.inverses = [np.linalg.inv(f) for f in factors]
        self.constants = [np.log(k / n.sum()) - np.log(np.diag(f)).sum() for k, f in zip(n, factors)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        bad, good = (c - 0.5 * (((x - m) @ i.T) ** 2).sum(axis=1) for c, m, i in zip(self.constants, self.means, self.inverses))
        return 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))


def _scores(batches: Iterator[pa.RecordBatch], model: QuadraticDiscriminant) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_rows(batch.column("statistics"))))],
                                             names=["doc_id", "score"])


def quality_scores(docs: DataFrame, labels: DataFrame, name: str = "quality") -> DataFrame:
    """Per row: ``doc_id`` and ``score``, from 0 (poor) to 1 (good)."""
    described = stored(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, statistics array<double>"), "text-statistics")
    known = described.join(training_labels(labels, name), "doc_id").select("statistics", "label")
    cells = known.mapInArrow(_moments, "label long, cell long, value double").groupBy("label", "cell").agg(F.sum("value").alias("value"))
    found = {(row.label, row.cell): row.value for row in cells.collect()}  # two matrices
    counts = [found.get((k, 0), 0) for k in (0, 1)]
    if min(counts) < 2:
        return described.select("doc_id", F.lit(counts[1] / sum(counts) if sum(counts) else 0.5).alias("score"))
    width = round((len(found) / 2) ** 0.5)
    model = QuadraticDiscriminant([np.array([found[k, i] for i in range(width * width)]).reshape(width, width) for k in (0, 1)])
    return described.mapInArrow(lambda batches: _scores(batches, model), SCORES)
