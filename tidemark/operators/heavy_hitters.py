"""Approximate heavy hitters of the trade tape.

A frequent-items pass (Karp, Schenker and Papadimitriou's counter algorithm, as
in ``DataFrame.stat.freqItems``) keeps at most ``1 / support`` candidate ids per
partition, so every instrument above the support threshold survives while the
state stays bounded whatever the number of instruments.  Only those candidates
are then counted, in one pass that filters the tape against the short candidate
list instead of grouping every instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_instruments(trades: DataFrame, k: int = 20, key: str = "instrument_id") -> DataFrame:
    """Up to k ids ranked by trade rows; every id with more than n / k rows is included."""
    support = 1.0 / (2 * k)
    ids = trades.select(F.coalesce(F.col(key), F.lit("")).alias("_k"), F.col(key))
    cand_row = ids.stat.freqItems(["_k"], support).first()
    candidates = list(cand_row[0]) if cand_row and cand_row[0] is not None else []
    if not candidates:
        return trades.sparkSession.createDataFrame(
            [], "rank int, instrument_id string, approx_trades bigint"
        )
    counted = (
        ids.where(F.col("_k").isin(candidates))
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("approx_trades"), F.first(key).alias("instrument_id"))
        .orderBy(F.col("approx_trades").desc(), F.col("instrument_id").asc_nulls_first())
        .limit(k)
    )
    w = Window.orderBy(F.col("approx_trades").desc(), F.col("instrument_id").asc_nulls_first())
    return counted.select(
        F.row_number().over(w).cast("int").alias("rank"), "instrument_id", "approx_trades"
    )
