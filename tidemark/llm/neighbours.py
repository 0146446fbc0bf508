"""Approximate nearest neighbours with NN-descent.

A neighbour graph over all distinct vectors starts from random blocks whose
members are compared with each other.  NN-descent then improves it: a vector's
neighbours are likely to be neighbours of each other, so each round joins every
node's neighbours with their vectors, compares them pairwise and keeps each
node's best.  Queries walk the graph greedily: they compare themselves with the
neighbours of the best nodes found so far, until none of those is new.  A wider
search finds more of the true neighbours.

Nearness is the cosine.  Vectors that are null, of zero length or hold null or
non-finite components take no part.  Equal vectors are one node of the graph, and
its smallest ids stand for it in results.  ``vec_id`` identifies a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.worktables import stored

DEGREE = 24
BLOCK_ROWS = 1000
BLOCKINGS = 6
#: NN-descent ends when a round changes less than this share of all links.
SETTLED = 0.1
#: How many nodes a search keeps, and how many it walks from at once.  A wider search finds more and takes longer.
WIDTH, STEP = 200, 24
LINKS = "node long, other long, score float"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, the components as doubles, and their length, for vectors that have a direction."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    # A null component makes the sum null; NaN and infinity fail the comparison.
    return doubles.withColumn("norm", F.sqrt(square)).filter((F.col("norm") > 0) & (F.col("norm") < float("inf")))


def _units(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in column])


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [(np.array(v.as_py()) / n.as_py()).astype(np.float32).tobytes() for v, n in zip(batch.column("v"), batch.column("norm"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(units, pa.binary())], names=["node", "unit"])


def _best(links: DataFrame, most: int) -> DataFrame:
    """Each node's ``most`` nearest others."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "other"))
    return links.groupBy("node", "other").agg(F.max("score").alias("score")).withColumn("rank", rank).filter(F.col("rank") <= most).drop("rank")


def _block_links(block: pa.Table) -> pa.Table:
    nodes, units = block.column("node").to_numpy(), _units(block.column("unit").combine_chunks())
    scores = units @ units.T
    np.fill_diagonal(scores, -2)
    k = min(DEGREE, len(nodes) - 1)
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.zeros((len(nodes), 0), int)
    return pa.table({"node": np.repeat(nodes, k), "other": nodes[near.ravel()],
                     "score": np.take_along_axis(scores, near, axis=1).ravel()})


def _side(seed: int) -> Column:
    """Which block of similar vectors a unit vector falls into: signs of random projections."""
    def signs(column):
        units = np.stack([np.frombuffer(x, np.float32) for x in column])
        planes = np.random.default_rng(seed).standard_normal((units.shape[1], 16))
        return column.__class__(((units @ planes > 0) << np.arange(16)).sum(axis=1))

    return F.pandas_udf(signs, "long")("unit")


def first_links(units: DataFrame, rows: int, seed: int) -> DataFrame:
    """Compare vectors within blocks of about ``BLOCK_ROWS`` that share signs of random projections."""
    bits = max(0, (rows // BLOCK_ROWS).bit_length() - 1)
    sided = units.withColumn("side", _side(seed).bitwiseAND((1 << bits) - 1))
    sizes = sided.groupBy("side").count()
    # Crowded sides are dealt out over several blocks.  There are at most rows / BLOCK_ROWS sides.
    part = F.pmod(F.xxhash64("node", F.lit(seed)), F.ceil(F.col("count") / BLOCK_ROWS))
    blocks = sided.join(sizes, "side").select("node", "unit", "side", part.alias("part"))
    return blocks.groupBy("side", "part").applyInArrow(
        lambda block: _block_links(block.select(["node", "unit"])), LINKS)


def _introduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the members of each neighbourhood that would improve either's list."""
    for batch in batches:
        found = []
        for members in batch.column("members"):
            values = members.values
            nodes, floors = values.field("other").to_numpy(), values.field("floor").to_numpy()
            units = _units(values.field("unit"))
            scores = units @ units.T
            np.fill_diagonal(scores, -2)
            a, b = np.nonzero(scores > floors[:, None])
            found.append((nodes[a], nodes[b], scores[a, b]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["node", "other", "score"])


def descend(graph: DataFrame, units: DataFrame) -> DataFrame:
    """One round of NN-descent: neighbours of a common node meet each other."""
    floors = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= DEGREE, F.min("score")).otherwise(-2.0).cast("float").alias("floor"))
    known = units.join(floors, "node").withColumnRenamed("node", "other")
    both = graph.unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score"))
    meetings = _best(both, DEGREE + DEGREE // 2).select("node", "other").join(known, "other")
    members = meetings.groupBy("node").agg(F.collect_list(F.struct("other", "floor", "unit")).alias("members"))
    return stored(_best(graph.unionByName(members.select("members").mapInArrow(_introduced, LINKS)), DEGREE), "neighbour-graph")


def neighbour_graph(units: DataFrame, seed: int = 1) -> DataFrame:
    """``node``, ``other``, ``score``: about the ``DEGREE`` nearest others of every node."""
    rows = units.count()
    links = first_links(units, rows, seed)
    for n in range(1, BLOCKINGS):
        links = links.unionByName(first_links(units, rows, seed + n))
    graph = stored(_best(links, DEGREE), "neighbour-graph")
    links, changed = graph.count(), 1.0
    while changed > SETTLED:
        before, graph = graph, descend(graph, units)
        changed = graph.join(before, ["node", "other"], "left_anti").count() / max(links, 1)
    return graph


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            scores = np.einsum("ij,ij->i", _units(batch.column("query_unit")), _units(batch.column("unit")))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("other"), pa.array(scores)], names=["node", "other", "score"])


def greedy_search(starts: DataFrame, graph: DataFrame, units: DataFrame, width: int = WIDTH) -> DataFrame:
    """The best ``width`` nodes that each start ``node`` reaches, by greedy steps over the graph.

    Each step follows the roads of the ``STEP`` best nodes not yet walked and
    scores only nodes that the search has not seen.  A search ends when all of
    its best ``width`` nodes are walked.
    """
    both = graph.unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score"))
    # Nodes that are near to very many others keep their best roads only, as in the graph itself.
    roads = stored(_best(both, 2 * DEGREE).select(F.col("node").alias("via"), F.col("other").alias("next")), "graph-roads")
    queries = stored(units.join(starts, "node", "left_semi").withColumnRenamed("unit", "query_unit"), "query-vectors")
    pool = stored(graph.join(starts, "node", "left_semi").withColumn("walked", F.lit(False)), "search-pool")
    seen = pool.select("node", "other")
    best_first = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    while not pool.filter(~F.col("walked")).isEmpty():
        turn = F.row_number().over(Window.partitionBy("node").orderBy("walked", F.desc("score"), "other"))
        placed = pool.withColumn("now", ~F.col("walked") & (turn <= STEP))
        steps = placed.filter("now").join(roads, F.col("other") == F.col("via")).select("node", F.col("next").alias("other"))
        fresh = steps.filter("node <> other").distinct().join(seen, ["node", "other"], "left_anti")
        pairs = fresh.join(queries, "node").join(units.withColumnRenamed("node", "other"), "other")
        scored = stored(pairs.select("node", "other", "query_unit", "unit").mapInArrow(_scored, LINKS), "scored-nodes")
        seen = seen.unionByName(scored.select("node", "other"))
        every = placed.withColumn("walked", F.col("walked") | F.col("now")).drop("now").unionByName(scored.withColumn("walked", F.lit(False)))
        pool = stored(every.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= width).drop("rank"), "search-pool")
    return pool


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """The ``k`` nearest other rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the ``vec_id`` of the rows to search for.  Ties go to the
    smaller ``vec_id``; scores are cosines of the original vectors in double
    precision.
    """
    digests = [F.xxhash64("v").alias("high"), F.xxhash64("v", F.lit(1)).alias("low")]
    rows = stored(usable(vectors).select("*", *digests), "usable-vectors")
    same = ["high", "low"]
    firsts = rows.groupBy(*same).agg(F.min("vec_id").alias("node"))
    nodes = stored(rows.join(firsts, same).select("vec_id", "node"), "vector-nodes")
    distinct = rows.join(nodes.filter("vec_id = node").select("vec_id", "node"), "vec_id")
    units = stored(distinct.select("node", "v", "norm").mapInArrow(_unit_rows, "node long, unit binary"), "unit-vectors")

    asked = stored(nodes.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").withColumnRenamed("vec_id", "query_id"), "queries")
    pool = greedy_search(asked.select("node").distinct(), neighbour_graph(units, seed), units)
    itself = asked.select("node", F.col("node").alias("other"), F.lit(2.0).cast("float").alias("score")).distinct()
    found = _best(pool.select("node", "other", "score").unionByName(itself), 4 * k)
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest.
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    copies = nodes.withColumn("place", place).filter(F.col("place") <= k + 1).select(F.col("node").alias("other"), "vec_id")
    pairs = asked.join(found, "node").join(copies, "other").filter("query_id <> vec_id").select("query_id", "vec_id")

    a = rows.select(F.col("vec_id").alias("query_id"), F.col("v").alias("a"), F.col("norm").alias("a_norm"))
    b = rows.select("vec_id", F.col("v").alias("b"), F.col("norm").alias("b_norm"))
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = pairs.join(a, "query_id").join(b, "vec_id").select("query_id", "vec_id", (product / (F.col("a_norm") * F.col("b_norm"))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
