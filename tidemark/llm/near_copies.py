"""Near duplicates by MinHash: banding, signature checks and connected components.

A document is the set of its five-word shingles.  Documents with equal sets form
a class, and only one of each class goes on.  Many universal hash functions give
each set a signature of minima; bands of equal minima put similar sets into
common buckets.  Candidate pairs are screened by a sketch of the signature and by
set sizes, and then confirmed on the full sets.

A bucket never emits all its pairs.  First each member is compared with one
centre of the bucket only.  Members that are then connected need no further
comparison.  The others get a much finer sketch, and meet those members of other
components that the finer sketch cannot tell apart from near copies.

Null texts, and texts without words, have an empty set, are linked with nothing
and form components of their own.  Rows that repeat a document join its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shingles import mixed, shingle_hashes, shingle_sets, slices
from tidemark.llm.worktables import stored

BANDS, ROWS = 40, 5
SKETCH_LONGS, FIRST_LONGS, FINE_SKETCH_LONGS = 2, 16, 128
#: Pairs pass whose sketches agree in no fewer bits than so many standard deviations below what is expected.
DEVIATIONS = 6
SIGNATURES = ("doc_id long, n_shingles long, set_high long, set_low long, sketch array<long>, bands array<long>")


def _minima(hashes: np.ndarray, begins: np.ndarray, functions: int, seed: int) -> np.ndarray:
    """A row for each universal hash function: the minimum of every set."""
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 1 << 31, functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, functions, dtype=np.uint32)
    minima = np.full((functions, len(begins) - 1), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(begins))
    if len(filled):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(functions):
            minima[k, filled] = np.minimum.reduceat(short * factors[k] + shifts[k], begins[filled])
    return minima


def _lists(rows: np.ndarray) -> pa.Array:
    """A list of longs for each row of a matrix."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _sketches(minima: np.ndarray) -> pa.Array:
    """One bit of every minimum; the 64-bit values in between exist for eight functions at a time."""
    bits = np.empty((minima.shape[1], len(minima) // 8), np.uint8)
    for k in range(0, len(minima), 8):
        bits[:, k // 8] = np.packbits((mixed(minima[k:k + 8].astype(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=0)[0]
    return _lists(bits.view(np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch], words: int, seed: int) -> Iterator[pa.RecordBatch]:
    salts = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            hashes, begins = shingle_hashes(part.column("text"), words)
            n = len(part)
            sizes, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            for i in range(n):
                own = np.unique(hashes[begins[i]:begins[i + 1]])
                sizes[i] = len(own)
                digests[i] = own.sum(dtype=np.uint64), mixed(own).sum(dtype=np.uint64)
            minima = _minima(hashes, begins, BANDS * ROWS, seed)
            keys = np.repeat(salts[:, None], n, axis=1)
            for r in range(ROWS):
                keys = mixed(keys ^ minima[r::ROWS])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").cast(pa.int64()), pa.array(sizes),
                pa.array(digests[:, 0].view(np.int64)), pa.array(digests[:, 1].view(np.int64)),
                _sketches(minima[:64 * SKETCH_LONGS]), _lists(keys.T),
            ], names=["doc_id", "n_shingles", "set_high", "set_low", "sketch", "bands"])


def _fine_sketches(batches: Iterator[pa.RecordBatch], words: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            minima = _minima(*shingle_hashes(part.column("text"), words), 64 * FINE_SKETCH_LONGS, seed)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), _sketches(minima)], names=["doc_id", "sketch"])


def signatures(docs: DataFrame, words: int = 5, seed: int = 1) -> DataFrame:
    """Per row: set size, a digest of the set, a sketch of the signature, and the band keys."""
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _signatures(batches, words, seed), SIGNATURES)


def _similar(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.zeros(len(batch), bool)
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            pairs = zip(shingle_sets(part.column("text"), words), shingle_sets(part.column("other_text"), words))
            for i, (a, b) in enumerate(pairs, start):
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = common and 100 * common >= percent * (len(a) + len(b) - common)
        yield batch.select(["node", "other"]).filter(pa.array(linked))


def _comparable(a: str, b: str, percent: int, longs: int) -> Column:
    """Whether set sizes and sketches of two rows allow the wanted similarity."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    if longs > FIRST_LONGS:  # written out, so many terms would make a method that the JVM never compiles
        differing = F.aggregate(F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    else:
        differing = sum((F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(longs)), F.lit(0))
    # Equal minima agree, and so does every other bit of the rest.
    bits, differs = 64 * longs, (1 - percent / 100) / 2
    most = int(bits * differs + DEVIATIONS * (bits * differs * (1 - differs)) ** 0.5)
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (differing <= most)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``node``, ``other``) whose full sets are at least ``percent`` per cent similar."""
    both = pairs.join(texts.select(F.col("doc_id").alias("node"), "text"), "node").join(
        texts.select(F.col("doc_id").alias("other"), F.col("text").alias("other_text")), "other")
    return both.select("node", "other", "text", "other_text").mapInArrow(
        lambda batches: _similar(batches, words, percent), "node long, other long")


def unconnected_pairs(shared: DataFrame, roots: DataFrame, facts: DataFrame, texts: DataFrame, words: int, percent: int, seed: int) -> DataFrame:
    """Pairs of bucket members in different components that may still be similar."""
    members = stored(
        shared.filter("members > 2 and doc_id <> centre").join(roots, "doc_id", "left")
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed-members")
    sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("band").agg(
        F.max(F.struct("n", "component")).getField("component").alias("largest"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    apart = stored(members.join(split.select("band", "largest").hint("merge"), "band"), "separate-members")
    sketches = stored(
        texts.join(apart.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
        .mapInArrow(lambda batches: _fine_sketches(batches, words, seed + 1), "doc_id long, sketch array<long>"), "fine-sketches")
    known = apart.join(sketches.join(facts.select("doc_id", "n_shingles", "bands"), "doc_id"), "doc_id")
    # Members of a bucket's largest component are never paired with each other.
    one, two = known.filter("component <> largest").alias("one"), known.alias("two")
    once = (F.col("two.component") == F.col("two.largest")) | (F.col("one.component") < F.col("two.component"))
    # A pair counts in its first common bucket only.  If one of the two is a centre there, they have been compared.
    first_common = F.array_intersect("one.bands", "two.bands")[0] == F.col("one.band")
    across = one.join(two, (F.col("one.band") == F.col("two.band")) & (F.col("one.component") != F.col("two.component")) & once
                      & _comparable("one", "two", percent, FIRST_LONGS) & _comparable("one", "two", percent, FINE_SKETCH_LONGS) & first_common)
    return across.select(F.greatest("one.doc_id", "two.doc_id").alias("node"), F.least("one.doc_id", "two.doc_id").alias("other"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 75, seed: int = 1) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at least
    ``percent`` per cent similarity; that document is kept.
    """
    sets = stored(signatures(docs, words, seed), "signatures")
    same_set = ["n_shingles", "set_high", "set_low"]
    classes = stored(sets.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "set-classes")
    firsts = stored(
        sets.join(classes.select(F.col("first_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"]), "class-signatures")
    facts = firsts.select("doc_id", "n_shingles", "sketch", "bands")

    # The hints keep one plan at every size: neither side of these joins has a bound.
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    # A centre is the smallest id after flipping the bits of a hash of the bucket, so each bucket has its own.
    flip = F.xxhash64("band")
    centre = F.min(F.col("doc_id").bitwiseXOR(flip)).bitwiseXOR(flip)
    buckets = banded.groupBy("band").agg(centre.alias("centre"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = stored(banded.join(buckets.hint("merge"), "band"), "shared-buckets")
    texts = stored(
        docs.select("doc_id", "text").join(shared.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"]), "candidate-texts")

    a, b = facts.alias("a"), facts.alias("b")
    with_centre = shared.filter("doc_id <> centre").select(
        F.greatest("doc_id", "centre").alias("node"), F.least("doc_id", "centre").alias("other")).distinct()
    likely = stored(with_centre.join(a, F.col("node") == F.col("a.doc_id")).join(b, F.col("other") == F.col("b.doc_id")).filter(
        _comparable("a", "b", percent, SKETCH_LONGS)).select("node", "other"), "likely-pairs")
    links = stored(confirmed(likely, texts, words, percent), "links")

    roots = stored(components(links), "first-components")
    pairs = unconnected_pairs(shared, roots.withColumnRenamed("node", "doc_id"), facts, texts, words, percent, seed)
    # One of the two can be a centre in another bucket; then they have been compared already.
    pairs = stored(pairs.join(likely.hint("merge"), ["node", "other"], "left_anti"), "cross-pairs")
    # Links to the roots connect the same documents as all links so far, and are fewer.
    joined = roots.withColumnRenamed("component", "other").unionByName(confirmed(pairs, texts, words, percent))
    final = components(joined).withColumnRenamed("node", "first_id")

    component = F.coalesce("component", "first_id", "doc_id")
    return sets.select("doc_id", *same_set).join(classes, same_set, "left").join(final, "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").eqNullSafe(component)).alias("kept"))
