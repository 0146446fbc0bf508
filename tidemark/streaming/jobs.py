"""Structured Streaming jobs over the trade tape and the price bars.

Stateful aggregations run in update mode; each micro-batch's changed groups
are written by ``foreachBatch`` to a folder named after the batch id, with
overwrite, so a batch replayed after a restart replaces its own output and is
never counted twice.  Aggregate state is monotone (a running minimum, maximum
or count), so the latest change of each group is its final value; a
compaction step keeps that change and writes the result as a table.  Progress
lives in the checkpoint, which is what makes restarts resume without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions import columns as C
from tidemark.operators.build import DAILY_PERIOD, DERIVED_PREFIX, dedupe_key
from tidemark.schemas import SOURCE_SCHEMAS
from tidemark.session import configure, fresh_work_dir
from tidemark.sources.tables import read_source


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is configured.

    De-duplication state holds one entry per (month, key), which grows with the
    tape; the default in-memory provider would hold it all on executor heaps.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def stream_source(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
                  pattern: str | None = None) -> DataFrame:
    """A streaming read of a table's Parquet files in `folder`, with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
        "pathGlobFilter", pattern or f"{table}.parquet"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_changes(stream: DataFrame, out: str, name: str) -> str:
    """Run an update-mode aggregation to completion, logging each batch's changed groups."""
    changes = f"{out}/{name}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{changes}/batch={batch_id:012d}"))

    use_disk_state(stream.sparkSession)
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/{name}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return changes


def latest_changes(spark: SparkSession, changes: str, keys: list[str], schema: str) -> DataFrame:
    """The last logged change of every group: its final state."""
    logged = spark.read.schema(schema + ", batch_id bigint").option("recursiveFileLookup", "true").parquet(changes)
    value_cols = [c for c in logged.columns if c not in keys and c != "batch_id"]
    latest = logged.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("v")
    )
    return latest.select(*keys, "v.*")


def _empty_guard(spark: SparkSession, changes: str) -> bool:
    try:
        spark.read.option("recursiveFileLookup", "true").parquet(changes).limit(1).count()
        return True
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


# ------------------------------------------------------------------ trade de-duplication
DEDUPE_STATE = ("period string, dedupe_key string, best struct<_rn:boolean, received_at:bigint, "
                "trade_id:string, instrument_id:string, observed_at:bigint>, copies bigint")


def trade_dedupe_changes(trades: DataFrame) -> DataFrame:
    """Running best row and copy count per (month, external key)."""
    keyed = trades.select(
        C.period_or_epoch(C.month_of_epoch("observed_at")).alias("period"),
        dedupe_key(trades).alias("dedupe_key"),
        F.struct(F.col("received_at").isNull().alias("_rn"), "received_at", "trade_id",
                 "instrument_id", "observed_at").alias("row"),
    )
    return keyed.groupBy("period", "dedupe_key").agg(
        F.min("row").alias("best"), F.count(F.lit(1)).alias("copies")
    )


def stream_trade_dedupe(spark: SparkSession, root: str, out: str | None = None,
                        files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Stream the tape, keep the best row per (month, key), write the monthly de-duplicated tape."""
    configure(spark)
    out = out or fresh_work_dir(spark, "stream-dedupe")
    changes = run_changes(
        trade_dedupe_changes(stream_source(spark, root, "trades", files_per_batch, pattern)), out, "dedupe"
    )
    schema = DEDUPE_STATE
    if not _empty_guard(spark, changes):
        return spark.createDataFrame([], "period string, dedupe_key string, trade_id string, instrument_id string, observed_at bigint, received_at bigint, copies bigint")
    final = latest_changes(spark, changes, ["period", "dedupe_key"], schema).select(
        "period", "dedupe_key", "best.trade_id", "best.instrument_id", "best.observed_at",
        "best.received_at", "copies",
    )
    tape = f"{out}/tape"
    # Large months are split over several tasks.
    final.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(tape)
    return spark.read.schema(
        "dedupe_key string, trade_id string, instrument_id string, observed_at bigint, "
        "received_at bigint, copies bigint, period string"
    ).parquet(tape).select("period", "dedupe_key", "trade_id", "instrument_id", "observed_at",
                           "received_at", "copies")


# ------------------------------------------------------------------ monthly coverage
def stream_monthly_coverage(spark: SparkSession, root: str, out: str | None = None,
                            files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Daily-bar coverage per month kept up to date as bars arrive.

    State is one running count per (month, market); distinct markets per
    month are counted from that state, which streaming aggregation cannot do
    directly.  Legs are a static lookup joined to the stream.
    """
    configure(spark)
    out = out or fresh_work_dir(spark, "stream-coverage")
    legs = read_source(spark, root, "prediction_outcomes").select("instrument_id", "market_id")
    bars = stream_source(spark, root, "price_bars", files_per_batch, pattern)
    candles = bars.where(F.col("bar_period") == DAILY_PERIOD).join(legs, "instrument_id", "inner")
    counts = candles.groupBy(C.month_of_epoch("observed_at").alias("month"), "market_id").agg(
        F.count(F.lit(1)).alias("bars")
    )
    changes = run_changes(counts, out, "coverage")
    if not _empty_guard(spark, changes):
        return spark.createDataFrame([], "month string, bar_count bigint, unique_markets bigint")
    state = latest_changes(spark, changes, ["month", "market_id"], "month string, market_id string, bars bigint")
    return state.groupBy("month").agg(
        F.sum("bars").cast("bigint").alias("bar_count"),
        F.count(F.lit(1)).alias("unique_markets"),
    )


# ------------------------------------------------------------------ latest trade price
def stream_latest_trade_price(spark: SparkSession, root: str, out: str | None = None,
                              files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Latest trade per instrument (observed_at, then received_at, then trade_id) and its row count."""
    configure(spark)
    out = out or fresh_work_dir(spark, "stream-latest")
    trades = stream_source(spark, root, "trades", files_per_batch, pattern)
    latest = trades.groupBy("instrument_id").agg(
        F.max(F.struct("observed_at", "received_at", "trade_id", "price")).alias("last"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    changes = run_changes(latest, out, "latest")
    schema = ("instrument_id string, last struct<observed_at:bigint, received_at:bigint, "
              "trade_id:string, price:double>, trade_count bigint")
    if not _empty_guard(spark, changes):
        return spark.createDataFrame([], "instrument_id string, trade_id string, observed_at bigint, price double, trade_count bigint")
    state = latest_changes(spark, changes, ["instrument_id"], schema)
    return state.select("instrument_id", "last.trade_id", "last.observed_at", "last.price", "trade_count")


# ------------------------------------------------------------------ watermarked daily marks
def daily_mark_summaries(trades: DataFrame, watermark: str = "1 day",
                         prefix: str = DERIVED_PREFIX) -> DataFrame:
    """Per instrument and UTC day: synthetic price marks summarised as a daily bar.

    Marks whose event time is older than the watermark when they arrive are
    dropped; a day is emitted once the watermark passes its end, so emitted
    rows are final.  As in any Spark stateful operator, lateness is judged
    against the watermark of the previous micro-batch, so a mark arriving in
    the batch right after the watermark passed it can still be counted.
    """
    marks = trades.where(F.col("external_trade_id").startswith(prefix)).withColumn(
        "event_time", F.timestamp_seconds("observed_at")
    )
    return (
        marks.withWatermark("event_time", watermark)
        .groupBy("instrument_id", F.window("event_time", "1 day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_marks"),
            F.min_by("price", F.struct("observed_at", "trade_id")).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", F.struct("observed_at", "trade_id")).alias("close"),
        )
        .select(
            "instrument_id",
            F.date_format("day.start", "yyyy-MM-dd").alias("day"),
            "n_marks", "open", "high", "low", "close",
        )
    )


def stream_watermarked_marks(spark: SparkSession, root: str, out: str | None = None,
                             watermark: str = "1 day", files_per_batch: int | None = None,
                             pattern: str | None = None) -> DataFrame:
    """Append finalized daily mark summaries to a Parquet table as the watermark advances."""
    configure(spark)
    out = out or fresh_work_dir(spark, "stream-marks")
    trades = stream_source(spark, root, "trades", files_per_batch, pattern)
    use_disk_state(spark)
    query = (
        daily_mark_summaries(trades, watermark).writeStream.outputMode("append")
        .format("parquet").option("path", f"{out}/marks")
        .option("checkpointLocation", f"{out}/marks-checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(
        "instrument_id string, day string, n_marks bigint, open double, high double, low double, close double"
    ).parquet(f"{out}/marks")
