"""Joins and row frames over long histories, cut into blocks of time.

A window over all rows of one key runs in one task, however long the key's
history is.  Here each key is cut into blocks of time, and every block is given
what it needs to know of the others: the best fact so far, or a few neighbouring
rows.  What crosses blocks is a few values per key and block, so a key that
holds a third of all rows is spread over as many tasks as it has blocks, and the
results equal those of one long window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def _block(at: str | Column, seconds: int) -> Column:
    return F.floor((F.col(at) if isinstance(at, str) else at) / seconds)


def latest_known(events: DataFrame, facts: DataFrame, key: str, at: str, known_from: str,
                 prefer: list[Column], take: dict[str, str], block: int = DAY) -> DataFrame:
    """As-of join: each event with the best of its key's facts that were known by then.

    An event at time ``at`` sees the facts whose ``known_from`` is not later.
    Of those the one with the smallest ``prefer`` columns is taken, and its
    columns ``take`` are added under new names; they are NULL if there is none.
    There is one row per event, whatever the facts.

    Events and facts are put in one timeline, along which the best fact so far is
    carried forward.  No event is joined with more than that one fact, and each
    block starts with the best fact of all blocks before it.
    """
    names = [f"_p{i}" for i in range(len(prefer))]
    best = F.struct(*[p.alias(n) for p, n in zip(prefer, names)], *[F.col(c).alias(f"_t_{n}") for c, n in take.items()])
    known = facts.where(F.col(known_from).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(known_from).alias("_at"), best.alias("_fact"))
    seen = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"))

    # Per key and block with any row: the best fact of the block, then that of all earlier ones.
    blocks = known.select("_key", _block("_at", block).alias("_block"), "_fact").unionByName(
        events.select(F.col(key).alias("_key"), _block(at, block).alias("_block")), allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.groupBy("_key", "_block").agg(F.min("_fact").alias("_fact")).select(
        "_key", (F.col("_block") * block).cast("bigint").alias("_at"), F.min("_fact").over(earlier).alias("_fact")).where("_fact is not null")

    line = known.unionByName(carried).unionByName(seen, allowMissingColumns=True).withColumn("_block", _block("_at", block))
    so_far = Window.partitionBy("_key", "_block").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return line.withColumn("_fact", F.min("_fact").over(so_far)).where("_event is not null").select(
        "_event.*", *[F.col(f"_fact._t_{n}").alias(n) for n in take.values()])


def _neighbours(own: DataFrame, key: str, at: str, count: int, following: bool) -> DataFrame:
    """For each block, the ``count`` rows of its key's series next to it."""
    order = Window.partitionBy(key, "block").orderBy(F.asc(at) if following else F.desc(at))
    columns = [c for c in own.columns if c != "block"]
    near = own.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= count)
    near = near.groupBy(key, "block").agg(F.array_sort(F.collect_list(F.struct(F.col(at).alias("_at"), F.struct(*columns).alias("row")))).alias("near"))
    # Every block has a row, so the next `count` blocks hold all rows needed.
    blocks = Window.partitionBy(key).orderBy("block").rowsBetween(*((1, count) if following else (-count, -1)))
    rows = near.select("block", F.flatten(F.collect_list("near").over(blocks)).alias("near"))
    first = F.lit(1) if following else F.greatest(F.size("near") - count, F.lit(0)) + 1
    return rows.select("block", F.explode(F.slice("near", first, count)).alias("n")).select("n.row.*", "block")


def in_blocks(rows: DataFrame, key: str, at: str, before: int, after: int = 0, block: int = 30 * DAY) -> DataFrame:
    """Deal each key's series into blocks that overlap, for row frames that reach only so far.

    Adds ``block`` and ``own``.  Every row is in one block as its own; besides,
    each block has copies (``own`` is false) of the ``before`` rows that precede
    it and the ``after`` rows that follow it.  A window partitioned by key and
    block and ordered by ``at``, whose frame spans at most those rows, gives a
    block's own rows what a window over the whole series would.  No two rows of
    a key may have equal ``at``.
    """
    own = rows.withColumn("block", _block(at, block))
    out = own.withColumn("own", F.lit(True))
    for count, following in ((before, False), (after, True)):
        if count:
            out = out.unionByName(_neighbours(own, key, at, count, following).withColumn("own", F.lit(False)))
    return out
