"""Publishing in two stages: monthly newline-delimited JSON, then typed Parquet.

The first stage exports every published row as one JSON object per line, with
nested values kept as JSON.  Trades are exported with their repeats.  The second
stage reads nothing but those lines, with declared schemas, and writes the typed
tables; a line that does not parse fails the job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.operators import build as B
from tidemark.plans.publish import build_table, configured_fragment
from tidemark.schemas import JSON_COLUMN_TYPES, PUBLISHED_SCHEMAS, PUBLISHED_TABLES
from tidemark.session import configure, fresh_work_dir
from tidemark.sources import sinks
from tidemark.sources.tables import Sources


def rows_to_stage(s: Sources, table: str, venue: str = B.DEFAULT_VENUE, license: dict | None = None,
                  prefix: str = B.DERIVED_PREFIX, method: str = B.DERIVATION_METHOD) -> DataFrame:
    """The published rows of one table with their period; trades before de-duplication."""
    if table == "trades":
        return B.published_trades(B.with_trade_month(s.trades), s.prediction_outcomes, s.provider_instrument_ids,
                                  venue, license, prefix, method)
    return build_table(s, table, venue, license, prefix, method)


def nested(rows: DataFrame) -> DataFrame:
    """JSON text columns as nested values; numbers that JSON cannot state become NULL."""
    def value(field: StructField):
        if field.name in JSON_COLUMN_TYPES:
            return F.from_json(field.name, JSON_COLUMN_TYPES[field.name])
        if isinstance(field.dataType, DoubleType):
            return F.when(F.abs(field.name) < float("inf"), F.col(field.name))
        return F.col(field.name)

    return rows.select(*[value(f).alias(f.name) for f in rows.schema.fields])


def read_staged(spark: SparkSession, staged_root: str, table: str) -> DataFrame:
    """Typed published rows, with their period, from the staged lines of one table."""
    fields = [StructField(f.name, JSON_COLUMN_TYPES.get(f.name, f.dataType)) for f in PUBLISHED_SCHEMAS[table].fields]
    folders = [StructField("year", StringType()), StructField("month", StringType())]
    lines = spark.read.schema(StructType(fields + folders)).option("mode", "FAILFAST").json(
        sinks.table_dir(f"{staged_root.rstrip('/')}/jsonl", table))
    period = F.concat_ws("-", "year", "month").alias("period")
    typed = B.encode_json_columns(lines).select(*[f.name for f in PUBLISHED_SCHEMAS[table].fields], period)
    return B.dedupe_trades(typed.drop("period")).drop("dedupe_key", "copies") if table == "trades" else typed


def publish_via_staging(spark: SparkSession, root: str, out_root: str | None = None, venue: str = B.DEFAULT_VENUE,
                        license: dict | None = None, secret_fragment: str | None = None,
                        derived_prefix: str = B.DERIVED_PREFIX, derivation_method: str = B.DERIVATION_METHOD) -> DataFrame:
    """Publish all five tables through staged JSON lines; lines and typed rows per table and month.

    No line of any table is written if one of them holds the secret fragment.
    The lines are under ``jsonl`` of the release's folder, with a completion
    record and line count for every month.
    """
    configure(spark)
    out = out_root or fresh_work_dir(spark, "staged-release")
    s = Sources(spark, root)
    staged = {t: rows_to_stage(s, t, venue, license, derived_prefix, derivation_method) for t in PUBLISHED_TABLES}
    fragment = secret_fragment if secret_fragment is not None else configured_fragment(spark)
    if fragment and (hits := [t for t, rows in staged.items() if not rows.where(sinks.secret_hit(rows, fragment)).isEmpty()]):
        raise sinks.SecretFound(f"{', '.join(hits)}: a row holds the secret fragment; nothing was written")

    def one(table: str) -> DataFrame:
        lines = sinks.write_jsonl_monthly(nested(staged[table]), out, table).withColumnRenamed("row_count", "staged_lines")
        typed = sinks.write_monthly(read_staged(spark, out, table), out, table).withColumnRenamed("row_count", "converted_rows")
        return lines.join(typed, "period", "left").select(
            F.lit(table).alias("table_name"), "period", "staged_lines", F.coalesce("converted_rows", F.lit(0)).alias("converted_rows"))

    with ThreadPoolExecutor(max_workers=len(staged)) as pool:
        first, *others = pool.map(one, staged)
    for part in others:
        first = first.unionByName(part)
    return first
