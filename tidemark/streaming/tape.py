"""The de-duplicated trade tape as a stream that can run for years, and bursts of trading found on it.

Each micro-batch logs the trades it has added or replaced, filed by month.  With
a bound on lateness, a month closes once the stream is so far past its end: its
state is dropped, its log is merged into the tape once, and later runs read
neither again.  Without a bound, a trade may arrive at any time, and all months
stay open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.analytics import price_bursts
from tidemark.operators.build import dedupe_key, with_trade_month
from tidemark.session import configure, fresh_work_dir, path_exists
from tidemark.streaming.jobs import stream_source, use_disk_state

ROW = "received_at bigint, trade_id string, instrument_id string, observed_at bigint, price double"
LOGGED = f"dedupe_key string, best struct<{ROW.replace(' ', ':').replace(',:', ', ')}>, copies bigint, batch bigint, period string"
TAPE = f"dedupe_key string, {ROW}, copies bigint, period string"


def month_end(period: Column) -> Column:
    """The first instant after a month."""
    return F.add_months(F.to_date(F.concat(period, F.lit("-01"))), 1).cast("timestamp")


def _merged(spark: SparkSession, log: str, periods: Column) -> DataFrame:
    """The latest logged trade of every key, for the months that the condition selects."""
    logged = spark.read.schema(LOGGED).option("basePath", log).parquet(log).where(periods)
    return logged.groupBy("period", "dedupe_key").agg(F.max_by(F.struct("best", "copies"), "batch").alias("last")).select(
        "dedupe_key", "last.best.*", "last.copies", "period")


def deduped_tape(spark: SparkSession, folder: str, out: str, lateness: str | None = None,
                 files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Take in the trades that are new in a folder, and return the whole de-duplicated tape.

    Of trades with one key and UTC month the first received is kept, as in
    publishing.  ``lateness`` is how long after the end of a month its trades may
    still come, by the times of other trades, such as ``'35 days'``; later ones
    are left out.  Progress is kept in ``out``, so a new run goes on where the
    last one ended.
    """
    use_disk_state(configure(spark))
    log, tape = f"{out}/log", f"{out}/tape"
    trades = with_trade_month(stream_source(spark, folder, "trades", files_per_batch, pattern))
    keyed = trades.select(
        month_end(F.col("period")).alias("month_end"), dedupe_key(trades).alias("dedupe_key"),
        F.struct("received_at", "trade_id", "instrument_id", "observed_at", "price").alias("row"))
    if lateness:
        keyed = keyed.withWatermark("month_end", lateness)
    best = keyed.groupBy("month_end", "dedupe_key").agg(F.min("row").alias("best"), F.count(F.lit(1)).alias("copies"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        filed = batch.withColumn("period", F.date_format(F.add_months("month_end", -1), "yyyy-MM")).drop("month_end")
        filed.write.mode("overwrite").partitionBy("period").parquet(f"{log}/batch={batch_id}")

    query = best.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if not path_exists(spark, log):
        return spark.createDataFrame([], TAPE)

    def closed_months() -> list[str]:
        if not path_exists(spark, tape):
            return []
        return [r.period for r in spark.read.schema(TAPE).parquet(tape).select("period").distinct().collect()]

    closed = closed_months()
    passed = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark") if lateness else None
    if passed:
        # Trades of these months are no longer taken in, so their part of the log is complete.
        done = (month_end(F.col("period")) <= F.lit(passed).cast("timestamp")) & ~F.col("period").isin(closed)
        _merged(spark, log, done).hint("rebalance", "period").write.mode("append").partitionBy("period").parquet(tape)
        closed = closed_months()
    current = _merged(spark, log, ~F.col("period").isin(closed))
    return current.unionByName(spark.read.schema(TAPE).parquet(tape)) if closed else current


def stream_price_jumps(spark: SparkSession, root: str, gap: int = 1800, min_move: float = 0.05, out: str | None = None,
                       files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Bursts of trading in which an instrument's price moves by at least ``min_move``, as trades stream in.

    A late trade can extend, join or split bursts, so they are found on the tape as it stands after each run.
    """
    tape = deduped_tape(spark, root, out or fresh_work_dir(spark, "stream-jumps"), None, files_per_batch, pattern)
    return price_bursts(tape, gap, min_move)
