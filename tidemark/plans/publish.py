"""Publishing jobs: build the five published tables, write them as monthly
Parquet, seal each month with a manifest and compute the release id.

The plan per table is one lazy DataFrame (build → secret guard → month
shuffle → write); dimension joins stay joins, the trade de-duplication runs
before the write, and all calendar work is UTC.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators import build as B
from tidemark.operators import manifest as M
from tidemark.schemas import PUBLISHED_SCHEMAS, PUBLISHED_TABLES
from tidemark.session import configure, fresh_work_dir, path_exists
from tidemark.sources import sinks
from tidemark.sources.tables import Sources, sources_at

SECRET_FRAGMENT_CONF = "spark.tidemark.secretFragment"


def configured_fragment(spark: SparkSession) -> str | None:
    """The write guard's secret fragment, from the session settings if present."""
    try:
        value = spark.conf.get(SECRET_FRAGMENT_CONF)
    except Exception:
        return None
    return value or None


def build_table(s: Sources, table: str, venue: str = B.DEFAULT_VENUE, license: dict | None = None,
                prefix: str = B.DERIVED_PREFIX, method: str = B.DERIVATION_METHOD) -> DataFrame:
    """The published rows of one table, with their period, before any write."""
    if table == "markets":
        return B.build_markets(s.prediction_markets, s.prediction_outcomes, s.resolutions,
                               s.provider_market_ids, venue, license)
    if table == "outcomes":
        return B.build_outcomes(s.prediction_outcomes, s.prediction_markets, venue, license)
    if table == "candles_1d":
        return B.build_candles(s.price_bars, s.prediction_outcomes, s.provider_instrument_ids,
                               venue, license)
    if table == "resolutions":
        return B.build_resolutions(s.resolutions, s.prediction_outcomes, s.provider_market_ids,
                                   venue, license)
    if table == "trades":
        return B.build_trades(s.trades, s.prediction_outcomes, s.provider_instrument_ids,
                              venue, license, prefix, method)
    raise ValueError(f"unknown published table {table!r}")


def month_bounds(period: str) -> tuple[int, int]:
    """Epoch seconds [start, end) of a 'YYYY-MM' UTC month."""
    import datetime as dt

    y, m = int(period[:4]), int(period[5:7])
    start = dt.datetime(y, m, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return int(start.timestamp()), int(end.timestamp())


def _in_month(col: str, period: str):
    lo, hi = month_bounds(period)
    rng = (F.col(col) >= lo) & (F.col(col) < hi)
    return (rng | F.col(col).isNull()) if period == C.EPOCH_MONTH else rng


def in_months(col: str, periods: list[str]) -> Column:
    """Whether epoch seconds lie in one of the months, as ranges that a Parquet scan can skip row groups by."""
    return reduce(or_, (_in_month(col, period) for period in periods))


def sliced_sources(s: Sources, table: str, period: str) -> Sources:
    """Sources whose fact table is pre-filtered to one month, so the scan prunes row groups."""
    if table == "candles_1d":
        return s.replaced(price_bars=s.price_bars.where(_in_month("observed_at", period)))
    if table == "trades":
        return s.replaced(trades=s.trades.where(_in_month("observed_at", period)))
    if table == "resolutions":
        return s.replaced(resolutions=s.resolutions.where(_in_month("resolved_at", period)))
    if period == C.EPOCH_MONTH:
        return s
    # An offset moves an instant by less than a day, so a market filed under
    # this month has creation text in this month or an adjacent one.
    y, m = int(period[:4]), int(period[5:7])
    near = F.lit(False)
    for yy, mm in [(y - (m == 1), 12 if m == 1 else m - 1), (y, m), (y + (m == 12), 1 if m == 12 else m + 1)]:
        near = near | F.col("created_at").startswith(f"{yy:04d}-{mm:02d}")
    return s.replaced(prediction_markets=s.prediction_markets.where(near))


def publish_table(spark: SparkSession, source_root: str | Sources, out_root: str, table: str,
                  done: list[str] | None = None, overwrite: bool = False,
                  venue: str = B.DEFAULT_VENUE, license: dict | None = None,
                  secret_fragment: str | None = None, period: str | None = None,
                  derived_prefix: str = B.DERIVED_PREFIX, derivation_method: str = B.DERIVATION_METHOD) -> DataFrame:
    """Build and write one table; returns (period, row_count) of the months written."""
    configure(spark)
    s = sources_at(spark, source_root)
    if period is not None:
        s = sliced_sources(s, table, period)
    rows = build_table(s, table, venue, license, derived_prefix, derivation_method)
    if period is not None:
        rows = rows.where(F.col("period") == period)
    fragment = secret_fragment if secret_fragment is not None else configured_fragment(spark)
    return sinks.write_monthly(rows, out_root, table, done=done, overwrite=overwrite,
                               secret_fragment=fragment)


def release_record(out_root: str) -> str:
    """Where a sealed release states its id."""
    return f"{out_root.rstrip('/')}/release"


def _refusals(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/_refused"


def guard_release(spark: SparkSession, root: str | Sources, out_root: str, tables: list[str], fragment: str | None) -> None:
    """Refuse a release before any table is written if any row of any table holds the secret fragment.

    The refusal is recorded under the release, so that a later run cannot
    publish the rows by leaving the guard out.
    """
    if not fragment:
        if path_exists(spark, _refusals(out_root)):
            raise sinks.SecretFound("an earlier run was refused; publish with the secret guard set")
        return
    s = sources_at(spark, root)
    hits = [t for t in tables if not (rows := build_table(s, t)).where(sinks.secret_hit(rows, fragment)).isEmpty()]
    if hits:
        spark.createDataFrame([(t,) for t in hits], "table_name string").coalesce(1).write.mode("overwrite").json(_refusals(out_root))
        raise sinks.SecretFound(f"{', '.join(hits)}: a row holds the secret fragment; nothing was written")


def publish_tables(spark: SparkSession, root: str | Sources, out_root: str, done: list[tuple[str, str]] | None = None,
                   venue: str = B.DEFAULT_VENUE, license: dict | None = None,
                   secret_fragment: str | None = None,
                   tables: list[str] | None = None, derived_prefix: str = B.DERIVED_PREFIX,
                   derivation_method: str = B.DERIVATION_METHOD) -> dict[str, DataFrame]:
    """Publish several tables at once; returns each table's (period, row_count) written.

    The tables are independent, so their jobs are submitted concurrently from
    driver threads and share the cluster; any table's failure is raised.
    """
    tables = list(PUBLISHED_TABLES) if tables is None else tables
    configure(spark)
    fragment = secret_fragment if secret_fragment is not None else configured_fragment(spark)
    guard_release(spark, root, out_root, tables, fragment)

    def one(table: str) -> DataFrame:
        skip = [p for t, p in (done or []) if t == table]
        return publish_table(spark, root, out_root, table, done=skip, venue=venue, license=license,
                             secret_fragment=secret_fragment, derived_prefix=derived_prefix,
                             derivation_method=derivation_method)

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {t: pool.submit(one, t) for t in tables}
        return {t: f.result() for t, f in futures.items()}


def _publish_and_read(spark: SparkSession, root: str, table: str) -> DataFrame:
    out = fresh_work_dir(spark, f"publish-{table}")
    publish_table(spark, root, out, table)
    return sinks.read_written(spark, out, table)


def publish_markets(spark: SparkSession, root: str) -> DataFrame:
    """Write the published markets table (embedded ids, legs, earliest resolution) by creation month and read it back."""
    return _publish_and_read(spark, root, "markets")


def publish_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Write the published legs, each under its market's creation month, and read them back."""
    return _publish_and_read(spark, root, "outcomes")


def publish_candles_1d(spark: SparkSession, root: str) -> DataFrame:
    """Write the published daily candles by bar month and read them back."""
    return _publish_and_read(spark, root, "candles_1d")


def publish_resolutions(spark: SparkSession, root: str) -> DataFrame:
    """Write the published settlement events by resolution month and read them back."""
    return _publish_and_read(spark, root, "resolutions")


def publish_trades(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated, labelled trade tape by trade month and read it back."""
    return _publish_and_read(spark, root, "trades")


def seal_release(spark: SparkSession, out_root: str, tables: list[str] | None = None,
                 venue: str = B.DEFAULT_VENUE, license: dict | None = None) -> DataFrame:
    """Inventory the written files, write one manifest per month and return the manifests."""
    tables = list(PUBLISHED_TABLES) if tables is None else tables
    # A written inventory hashes each file once, and stays as it is when a month is refreshed later.
    hashed = fresh_work_dir(spark, "file-inventory")
    M.file_inventory(spark, out_root, tables).write.parquet(hashed)
    inventory = spark.read.parquet(hashed)
    manifests = M.partition_manifests(inventory, venue, license)
    written = M.write_manifests(manifests, out_root).count()
    if written != manifests.count():
        raise RuntimeError("not every partition manifest was written")
    M.release_snapshot(inventory).coalesce(1).write.mode("overwrite").json(release_record(out_root))
    return manifests


def reseal_month(spark: SparkSession, out_root: str, table: str, period: str,
                 venue: str = B.DEFAULT_VENUE, license: dict | None = None) -> None:
    """After a month has changed, write its manifest anew and record the new release id.

    Only that month's files are hashed; the manifests have the hashes of all others.
    """
    if path_exists(spark, sinks.month_dir(out_root, table, period)):
        files = M.file_inventory(spark, out_root, [table], period=period)
        M.write_manifests(M.partition_manifests(files, venue, license), out_root).count()
    M.release_snapshot(M.listed_files(spark, out_root)).coalesce(1).write.mode("overwrite").json(release_record(out_root))


def publish_release(spark: SparkSession, root: str | Sources, out_root: str | None = None,
                    done: list[tuple[str, str]] | None = None, venue: str = B.DEFAULT_VENUE,
                    license: dict | None = None, secret_fragment: str | None = None,
                    derived_prefix: str = B.DERIVED_PREFIX, derivation_method: str = B.DERIVATION_METHOD) -> DataFrame:
    """Publish all five tables under one root, seal every month, record the release id.

    Returns one row per written (table_name, period) with its row total, file
    count and snapshot id.
    """
    configure(spark)
    out_root = out_root or fresh_work_dir(spark, "release")
    publish_tables(spark, root, out_root, done, venue, license, secret_fragment,
                   derived_prefix=derived_prefix, derivation_method=derivation_method)
    manifests = seal_release(spark, out_root, venue=venue, license=license)
    return manifests.select("table_name", "period", "total_row_count",
                            F.col("file_count").cast("bigint").alias("file_count"), "snapshot_id")


def resume_publish(spark: SparkSession, root: str, done: list[tuple[str, str]] | None = None,
                   out_root: str | None = None) -> DataFrame:
    """Write only the partitions not yet completed; returns what this run wrote.

    Partitions listed in `done`, or holding a completion record under
    `out_root`, are left untouched.  A second run with everything done writes
    nothing and returns no rows.
    """
    configure(spark)
    out_root = out_root or fresh_work_dir(spark, "resume")
    written = publish_tables(spark, root, out_root, done)
    parts = [w.select(F.lit(t).alias("table_name"), "period", "row_count") for t, w in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def month_slice(spark: SparkSession, root: str, table_name: str = "candles_1d",
                period: str = "2025-12", out_root: str | None = None,
                overwrite: bool = False) -> DataFrame:
    """Publish or refresh one month of one table; the fact scan is pruned to that month.

    An overwritten month that has no rows any more is left with an empty file,
    and a release that was sealed is sealed again.
    """
    configure(spark)
    out_root = out_root or fresh_work_dir(spark, "slice")
    written = publish_table(spark, root, out_root, table_name, period=period, overwrite=overwrite)
    if overwrite:
        month = sinks.month_dir(out_root, table_name, period)
        if written.isEmpty() and path_exists(spark, month):
            spark.createDataFrame([], PUBLISHED_SCHEMAS[table_name]).coalesce(1).write.mode("overwrite").parquet(month)
        if path_exists(spark, release_record(out_root)):
            reseal_month(spark, out_root, table_name, period)
    return written.select(F.lit(table_name).alias("table_name"), "period", "row_count")


def scan_published_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily candles, read them back through the layout-agnostic scan, count per month."""
    from tidemark.sources.tables import scan_table

    configure(spark)
    out = fresh_work_dir(spark, "scan")
    publish_table(spark, root, out, "candles_1d")
    scanned = scan_table(spark, out, "candles_1d")
    return scanned.groupBy(
        C.period_or_epoch(C.month_of_epoch("observed_at")).alias("period")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Publish a release and inventory its Parquet files."""
    configure(spark)
    out = fresh_work_dir(spark, "inventory")
    publish_tables(spark, root, out)
    return M.file_inventory(spark, out, list(PUBLISHED_TABLES))


def release_snapshot_id(spark: SparkSession, root: str, table_name: str | None = None,
                        period: str | None = None) -> DataFrame:
    """Release id, partition, file and row totals over the recorded file inventory."""
    configure(spark)
    inventory = Sources(spark, root).release_files
    return M.release_snapshot(inventory, table_name, period)


def verify_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Seal manifests for the recorded file inventory, then verify them against it."""
    configure(spark)
    inventory = Sources(spark, root).release_files
    out = fresh_work_dir(spark, "manifests")
    manifests = M.partition_manifests(inventory)
    written = M.write_manifests(manifests, out).count()
    if written == 0 and inventory.limit(1).count() > 0:
        raise RuntimeError("no manifest was written")
    return M.verify_manifests(inventory, out)


def verify_release(spark: SparkSession, release_root: str,
                   tables: list[str] | None = None) -> DataFrame:
    """Re-inventory a written release and check every partition's manifest against its files.

    Hashes are recomputed from the bytes on storage, so a changed, missing or
    added file shows up as a mismatch in its partition.
    """
    configure(spark)
    tables = list(PUBLISHED_TABLES) if tables is None else tables
    inventory = M.file_inventory(spark, release_root, tables, count_rows=False)
    return M.verify_manifests(inventory, release_root, tables)


def verify_written_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish a release from the source tables, then re-hash every written file and
    check each month's manifest against it: the end-to-end integrity check of a release."""
    configure(spark)
    out = fresh_work_dir(spark, "verified-release")
    publish_release(spark, root, out_root=out).collect()
    return verify_release(spark, out)
