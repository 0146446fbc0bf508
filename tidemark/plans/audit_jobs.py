"""Audit jobs over the upstream tables and over releases written from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit as Q
from tidemark.operators import build as B
from tidemark.plans import publish as P
from tidemark.schemas import JSON_COLUMNS, PUBLISHED_SCHEMAS, PUBLISHED_TABLES
from tidemark.session import configure, fresh_work_dir
from tidemark.sources import sinks
from tidemark.sources.tables import Sources

FACT_TABLES = ["prediction_markets", "prediction_outcomes", "price_bars", "resolutions", "trades"]


def _src(spark: SparkSession, root: str) -> Sources:
    configure(spark)
    return Sources(spark, root)


def _tables(s: Sources, names: list[str]) -> dict[str, DataFrame]:
    return {n: s.table(n) for n in names}


def trades_cutoff_split(spark: SparkSession, root: str, cutoff: int = Q.DEFAULT_CUTOFF) -> DataFrame:
    """Trades after and at or before the snapshot cutoff, to explain count differences."""
    return Q.trades_cutoff_split(_src(spark, root).trades, cutoff)


def ohlc_violations(spark: SparkSession, root: str) -> DataFrame:
    """Counts of impossible daily bars and the overall price range."""
    return Q.ohlc_violations(_src(spark, root).price_bars)


def timestamp_violations(spark: SparkSession, root: str) -> DataFrame:
    """Facts released before their event time, and facts missing a time, per table."""
    return Q.timestamp_violations(_tables(_src(spark, root), ["price_bars", "trades", "resolutions"]))


def duplicate_key_stats(spark: SparkSession, root: str) -> DataFrame:
    """Duplication under each table's natural key: surplus rows, duplicated keys, largest cluster."""
    return Q.duplicate_key_stats(_tables(_src(spark, root), FACT_TABLES))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key points to nothing, for the five links between the tables."""
    return Q.orphan_keys(_tables(_src(spark, root), FACT_TABLES))


def month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months with no rows between each fact table's first and last month."""
    return Q.month_gaps(_tables(_src(spark, root), ["price_bars", "resolutions", "trades"]))


def partition_placement(spark: SparkSession, root: str) -> DataFrame:
    """Staged trade and candle lines filed under a month folder other than their own UTC month."""
    return Q.partition_placement(_src(spark, root).staged_lines)


def derived_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic versus genuine rows of the published trade tape, and mislabelled ones."""
    s = _src(spark, root)
    return Q.derived_label_audit(P.build_table(s, "trades"))


def secret_scan(spark: SparkSession, root: str, patterns: list[str] | None = None) -> DataFrame:
    """Rows per table, text column and credential pattern containing that pattern; counts only."""
    s = _src(spark, root)
    names = ["prediction_markets", "prediction_outcomes", "resolutions", "trades", "staged_lines"]
    return Q.secret_scan(_tables(s, names), patterns)


def secret_guard(spark: SparkSession, root: str, fragment: str = "sk_live_") -> DataFrame:
    """Hit counts per table for the write guard's fragment; a table with hits is never written."""
    return Q.secret_guard_counts(_tables(_src(spark, root), FACT_TABLES), fragment)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source rows against the rows each publish job writes, per table."""
    s = _src(spark, root)
    sources = {
        "markets": s.prediction_markets,
        "outcomes": s.prediction_outcomes,
        "candles_1d": B.daily_bars(s.price_bars),
        "resolutions": s.resolutions,
        "trades": s.trades,
    }
    parts = []
    for table in PUBLISHED_TABLES:
        # Tag each source row and each published row, then count both in one aggregate.
        src = sources[table].select(F.lit(1).alias("s"), F.lit(0).alias("p"))
        pub = P.build_table(s, table).select(F.lit(0).alias("s"), F.lit(1).alias("p"))
        parts.append(src.unionByName(pub).agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_count"),
            F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("published_count"),
        ))
    out = Q.union_all(parts)
    delta = F.col("source_count") - F.col("published_count")
    return out.select(
        "table_name", "source_count", "published_count", delta.alias("delta"),
        F.when(delta == 0, F.lit("ok")).otherwise(F.lit("diff")).alias("status"),
    )


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Publish a release, then check each written table's file schema and JSON text."""
    configure(spark)
    out = fresh_work_dir(spark, "conformance")
    P.publish_tables(spark, root, out)
    rows = []
    for table in PUBLISHED_TABLES:
        # The files' own schema, without partition discovery.
        written = spark.read.option("recursiveFileLookup", "true").parquet(sinks.table_dir(out, table))
        actual = [(f.name, f.dataType.simpleString()) for f in written.schema.fields]
        declared = [(f.name, f.dataType.simpleString()) for f in PUBLISHED_SCHEMAS[table].fields]
        mismatches = Q.schema_mismatches(actual, declared)
        present = [c for c in JSON_COLUMNS[table] if c in dict(actual)]
        rows.append(Q.json_validity(written, table, present).select(
            F.lit(table).alias("table_name"),
            F.lit(mismatches).cast("bigint").alias("column_mismatches"),
            "invalid_json", "null_json",
        ))
    return Q.union_all(rows)


def series_spot_check(spark: SparkSession, root: str, offset: int = 100, k: int = 5,
                      release_root: str | None = None) -> DataFrame:
    """Compare published candle series with the source for markets ranked offset+1..offset+k.

    With `release_root`, the published candles are read from that release.
    Without it, the candles of the sampled markets alone are published to a
    fresh folder through the regular writer and read back, so the check costs
    in proportion to the sample.
    """
    s = _src(spark, root)
    source = B.candles(s.price_bars, s.prediction_outcomes)
    picked = (
        source.groupBy("market_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("market_id").asc())
        .offset(offset).limit(k).select("market_id")
    )
    if release_root is None:
        # At most k market ids: small by construction.
        sample = F.broadcast(picked)
        release_root = fresh_work_dir(spark, "spot-check")
        rows = P.build_table(s, "candles_1d").join(sample, "market_id", "left_semi")
        if not sinks.write_monthly(rows, release_root, "candles_1d").take(1):
            release_root = None
    if release_root is None:
        published = spark.createDataFrame([], PUBLISHED_SCHEMAS["candles_1d"])
    else:
        published = sinks.read_written(spark, release_root, "candles_1d")

    def figures(df: DataFrame, prefix: str) -> DataFrame:
        return df.join(picked, "market_id", "left_semi").groupBy("market_id", "instrument_id").agg(
            F.count(F.lit(1)).alias(f"{prefix}_bars"),
            F.date_format(F.timestamp_seconds(F.min("observed_at")), "yyyy-MM-dd").alias(f"{prefix}_first"),
            F.date_format(F.timestamp_seconds(F.max("observed_at")), "yyyy-MM-dd").alias(f"{prefix}_last"),
            F.min("close").alias(f"{prefix}_min"),
            F.max("close").alias(f"{prefix}_max"),
        )

    src, pub = figures(source, "source"), figures(published, "published")
    joined = src.join(pub, ["market_id", "instrument_id"], "left")
    same = (
        F.col("source_bars").eqNullSafe(F.col("published_bars"))
        & F.col("source_first").eqNullSafe(F.col("published_first"))
        & F.col("source_last").eqNullSafe(F.col("published_last"))
        & F.col("source_min").eqNullSafe(F.col("published_min"))
        & F.col("source_max").eqNullSafe(F.col("published_max"))
    )
    return joined.select(
        "market_id", "instrument_id", "source_bars",
        F.coalesce("published_bars", F.lit(0)).cast("bigint").alias("published_bars"),
        F.col("source_first").alias("first_date"), F.col("source_last").alias("last_date"),
        F.col("source_min").alias("min_close"), F.col("source_max").alias("max_close"),
        same.alias("matches"),
    )


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Every audit check as (check, subject, measure, value), written as a table.

    The price bars and the trade tape are each profiled in one pass that
    yields all of their count checks; key duplication needs its own grouped
    passes, and the small tables are checked directly.
    """
    s = _src(spark, root)
    t = _tables(s, FACT_TABLES)
    bars = Q.price_bar_profile(s.price_bars, s.prediction_outcomes)
    tape = Q.trade_profile(s.trades, s.prediction_outcomes)
    res = s.resolutions
    res_time = res.agg(*Q.time_checks("resolutions"),
                       F.collect_set(F.trunc(F.to_date(F.timestamp_seconds("resolved_at")), "month")).alias("months"))

    def row(check, subject, measure, value):
        return F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"),
                        F.lit(measure).alias("measure"), F.col(value).cast("double").alias("value"))

    def stacked(df, cells):
        return df.select(F.explode(F.array(*cells)).alias("r")).select("r.*")

    ohlc = ["high_lt_low", "high_lt_open", "high_lt_close", "low_gt_open", "low_gt_close", "negative_volume",
            "open_out", "high_out", "low_out", "close_out", "min_price", "max_price"]
    bar_rows = stacked(
        bars.withColumn("without_outcome", F.col("all_daily_bars") - F.col("with_outcome"))
        .withColumn("gaps", Q.missing_month_count(F.col("months"))),
        [row("bar_census", n, "cnt", n) for n in ("all_daily_bars", "with_outcome", "without_outcome")]
        + [row("ohlc_violations", "", m, m) for m in ohlc]
        + [row("timestamp_violations", "price_bars", m, m) for m in ("rows", "released_before_event", "null_timestamps")]
        + [row("orphan_keys", "bar_to_outcome", "orphan_rows", "without_outcome"),
           row("orphan_keys", "bar_to_outcome", "total_rows", "all_daily_bars"),
           row("month_gaps", "price_bars", "missing_months", "gaps")],
    )
    trade_rows = stacked(
        tape.withColumn("gaps", Q.missing_month_count(F.col("months"))),
        [row("trades_cutoff_split", "", m, c) for m, c in
         (("after_cutoff", "after_cutoff"), ("at_or_before", "at_or_before"), ("total", "rows"))]
        + [row("timestamp_violations", "trades", m, m) for m in ("rows", "released_before_event", "null_timestamps")]
        + [row("orphan_keys", "trade_to_outcome", "orphan_rows", "orphan_rows"),
           row("orphan_keys", "trade_to_outcome", "total_rows", "rows"),
           row("month_gaps", "trades", "missing_months", "gaps")],
    )
    res_rows = stacked(
        res_time.withColumn("gaps", Q.missing_month_count(F.col("months"))),
        [row("timestamp_violations", "resolutions", m, m) for m in ("rows", "released_before_event", "null_timestamps")]
        + [row("month_gaps", "resolutions", "missing_months", "gaps")],
    )
    small_orphans = Q.union_all([
        Q.orphan_count(s.prediction_outcomes, "market_id", s.prediction_markets, "market_id", "outcome_to_market"),
        Q.orphan_count(res, "market_id", s.prediction_markets, "market_id", "resolution_to_market"),
        Q.orphan_count(res, "winning_outcome_instrument_id", s.prediction_outcomes, "instrument_id", "winner_to_outcome"),
    ])
    parts = [
        bar_rows, trade_rows, res_rows,
        Q.stack_numeric(small_orphans, "orphan_keys", ["fk_name"]),
        Q.stack_numeric(Q.duplicate_key_stats(t), "duplicate_key_stats", ["table_name", "key_name"]),
        Q.stack_numeric(Q.derived_label_audit(P.build_table(s, "trades")), "derived_label_audit", []),
    ]
    report = Q.union_all(parts)
    out = fresh_work_dir(spark, "audit-report")
    report.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.schema("check string, subject string, measure string, value double").parquet(out)
