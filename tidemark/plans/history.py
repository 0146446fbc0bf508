"""Successive releases side by side, each readable as a whole.

A store holds months and records.  A release writes every month that it changes
to a new folder, which is never touched again, and takes all other months over
from the release before it.  Its record, written last, lists the files that
belong to it with their hashes.  Readers choose a record first and then read
exactly its months, so they see one whole release, old or new, whatever is being
written.  A release that was interrupted has no record and is invisible.

Layout: ``months/{batch}/{table}/year=YYYY/month=MM`` with a manifest in each
month folder, and ``releases/{number}_{received until}_{release id}``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators import build as B
from tidemark.operators import manifest as M
from tidemark.plans.publish import build_table, configured_fragment, guard_release, in_months
from tidemark.plans.releases import row_digests
from tidemark.schemas import PUBLISHED_SCHEMAS, PUBLISHED_TABLES
from tidemark.session import configure, fresh_work_dir, saved
from tidemark.sources import sinks
from tidemark.sources.tables import Sources

#: Source table and time column behind each published table whose rows arrive over time.
FACTS = {"candles_1d": ("price_bars", "observed_at"), "resolutions": ("resolutions", "resolved_at"), "trades": ("trades", "observed_at")}
RECORD = "table_name string, period string, batch string, path string, sha256 string, size_bytes bigint, row_count bigint"


@dataclass(frozen=True)
class Release:
    """A finished release: its place in the sequence, the arrival time it reaches, its id and its record."""

    number: int
    received_until: int
    release_id: str
    record: str


def releases(spark: SparkSession, store: str) -> list[Release]:
    """All finished releases of a store, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/releases/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    records = [status.getPath().getParent() for status in found]
    parts = [(*r.getName().split("_"), r.toString()) for r in records]
    return sorted((Release(int(n), int(until), release_id, path) for n, until, release_id, path in parts), key=lambda r: r.number)


def find_release(spark: SparkSession, store: str, release_id: str | None = None) -> Release:
    """The release with this id, or the latest finished one."""
    found = [r for r in releases(spark, store) if release_id in (None, r.release_id)]
    if not found:
        raise LookupError(f"no finished release {release_id or ''} in {store}")
    return found[-1]


def release_files(spark: SparkSession, release: Release) -> DataFrame:
    """The files of a release, with the batch that wrote them."""
    return spark.read.schema(RECORD).parquet(release.record)


def read_release(spark: SparkSession, store: str, table: str, release_id: str | None = None, periods: list[str] | None = None) -> DataFrame:
    """The rows of a published table in one release, with their period; the latest release if no id is given."""
    months = release_files(spark, find_release(spark, store, release_id)).where(F.col("table_name") == table)
    if periods is not None:
        months = months.where(F.col("period").isin(periods))
    folders = [  # one per month
        sinks.month_dir(f"{store.rstrip('/')}/months/{m.batch}", table, m.period) for m in months.select("batch", "period").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], PUBLISHED_SCHEMAS[table]).withColumn("period", F.lit(""))
    rows = spark.read.schema(PUBLISHED_SCHEMAS[table]).parquet(*folders)
    return rows.withColumn("period", M.period_of_path(F.col("_metadata.file_path")))


def arrived_rows(s: Sources, after: int, until: int) -> DataFrame:
    """Source rows received in a span of time, counted per published table and month."""
    counts = None
    for table, (source, at) in FACTS.items():
        rows = s.table(source).where((F.col("received_at") > after) & (F.col("received_at") <= until))
        if table == "candles_1d":
            rows = B.candles(rows, s.prediction_outcomes)
        period = C.period_or_epoch(C.month_of_epoch(at)).alias("period")
        part = rows.groupBy(F.lit(table).alias("table_name"), period).agg(F.count(F.lit(1)).alias("arrived_rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _changed_months(spark: SparkSession, store: str, table: str, rows: DataFrame, release: Release, periods: list[str] | None) -> list[str]:
    """Months in which the new rows differ from those of a release; NULL periods mean all."""
    columns = PUBLISHED_SCHEMAS[table].fieldNames()
    old = read_release(spark, store, table, release.release_id, periods)
    both = row_digests(rows, columns).withColumn("change", F.lit(1)).unionByName(row_digests(old, columns).withColumn("change", F.lit(-1)))
    differing = both.groupBy("period", "digest").agg(F.sum("change").alias("change")).where("change != 0")
    return [r.period for r in differing.select("period").distinct().collect()]


def add_release(spark: SparkSession, store: str, source: str | Sources, received_until: int) -> Release:
    """Publish what had arrived by a time as the next release of a store, and return it.

    Bars, resolutions and trades count from the arrival time that the release
    before has reached; only months with new ones are built and compared again.
    Markets and outcomes carry no arrival time and are compared whole.  If
    nothing has changed, the months are those of the release before.
    """
    configure(spark)
    s = source if isinstance(source, Sources) else Sources(spark, source)
    last = (releases(spark, store) or [None])[-1]
    if last and received_until < last.received_until:
        raise ValueError("a release cannot reach less far than the one before it")
    known, batch = s.received_by(received_until), uuid.uuid4().hex[:12]
    target, fragment = f"{store.rstrip('/')}/months/{batch}", configured_fragment(spark)
    guard_release(spark, known, store, list(PUBLISHED_TABLES), fragment)
    arrived = {}
    for row in arrived_rows(s, last.received_until, received_until).collect() if last else ():  # one row per table and month
        arrived.setdefault(row.table_name, []).append(row.period)

    def renew(table: str) -> tuple[list[str] | None, bool]:
        """Write the months of a table that change; returns them (None for all), and whether any has rows."""
        periods, current = None, known
        if last and table in FACTS:
            periods, (name, at) = arrived.get(table, []), FACTS[table]
            if not periods:
                return periods, False
            current = known.replaced(**{name: known.table(name).where(in_months(at, periods))})
        rows = build_table(current, table)
        if last:
            periods = _changed_months(spark, store, table, rows, last, periods)
            rows = rows.where(F.col("period").isin(periods))
        return periods, periods != [] and not sinks.write_monthly(rows, target, table, secret_fragment=fragment).isEmpty()

    # The tables are independent, so their jobs share the cluster.
    with ThreadPoolExecutor(len(PUBLISHED_TABLES)) as pool:
        renewed = dict(zip(PUBLISHED_TABLES, pool.map(renew, PUBLISHED_TABLES)))
    kept = release_files(spark, last) if last else spark.createDataFrame([], RECORD)
    for table, (periods, _) in renewed.items():
        if last and periods:
            kept = kept.where(~((F.col("table_name") == table) & F.col("period").isin(periods)))
    if written := [table for table, (_, any_rows) in renewed.items() if any_rows]:
        new = M.file_inventory(spark, target, written).withColumn("batch", F.lit(batch))
        new = saved(new.select(*kept.columns), "new-files")
        M.write_manifests(M.partition_manifests(new), target).count()
        kept = kept.unionByName(new)
    release_id = M.release_snapshot(kept).first().release_id
    number = last.number + 1 if last else 1
    kept.coalesce(1).write.parquet(f"{store.rstrip('/')}/releases/{number:06d}_{received_until}_{release_id}")
    return releases(spark, store)[-1]


def _month_counts(spark: SparkSession, store: str, release: Release) -> DataFrame:
    """Rows per table and month, read from the files of a release."""
    counts = None
    for table in PUBLISHED_TABLES:
        part = read_release(spark, store, table, release.release_id).groupBy(F.lit(table).alias("table_name"), "period").agg(
            F.count(F.lit(1)).alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def release_history(spark: SparkSession, root: str, cutoffs: tuple[int, ...] = (1764547200, 1767225600, 1769904000)) -> DataFrame:
    """Publish a release per cutoff in one store, then read each back by its id: rows per table and month."""
    store, out = fresh_work_dir(configure(spark), "release-store"), None
    for cutoff, release in [(cutoff, add_release(spark, store, root, cutoff)) for cutoff in sorted(cutoffs)]:
        part = _month_counts(spark, store, release).select(
            F.lit(cutoff).cast("bigint").alias("cutoff"), F.lit(release.release_id).alias("release_id"), "table_name", "period", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def update_release(spark: SparkSession, root: str, t1: int = 1767225600, t2: int = 1769904000) -> DataFrame:
    """Bring the release of t1 up to t2 with what has arrived since: rows before and after, arrivals and changes per month."""
    store = fresh_work_dir(configure(spark), "release-store")
    before, after = add_release(spark, store, root, t1), add_release(spark, store, root, t2)
    months = ["table_name", "period"]

    def rows(release: Release, name: str) -> DataFrame:
        return release_files(spark, release).groupBy(*months).agg(F.sum("row_count").alias(name), F.min("batch").alias(f"{name}_batch"))

    both = rows(after, "rows_after").join(rows(before, "rows_before"), months, "left").join(
        arrived_rows(Sources(spark, root), before.received_until, after.received_until), months, "left")
    return both.select(
        *months, F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after", F.coalesce("arrived_rows", F.lit(0)).alias("arrived_rows"),
        (~F.col("rows_after_batch").eqNullSafe(F.col("rows_before_batch"))).alias("changed"))
