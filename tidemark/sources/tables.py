"""Reading source tables and published releases with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.schemas import PUBLISHED_SCHEMAS, SOURCE_SCHEMAS, SOURCE_TABLES


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one upstream table under `root` with its declared schema.

    Only the declared columns are projected, so an upstream table that gained
    columns still reads the same.
    """
    schema = SOURCE_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(source_path(root, table))
    return df.select(*[f.name for f in schema.fields])


def scan_source(df: DataFrame, table: str) -> DataFrame:
    """Project any DataFrame holding an upstream table to its declared columns and types."""
    schema = SOURCE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """Lazy accessor for the upstream tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SOURCE_SCHEMAS:
            raise AttributeError(table)
        if table not in self._cache:
            self._cache[table] = read_source(self.spark, self.root, table)
        return self._cache[table]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replaced(self, **tables: DataFrame) -> Sources:
        """The same tables, with some of them replaced."""
        other = Sources(self.spark, self.root)
        other._cache = self._cache | tables
        return other

    def received_by(self, t: int) -> Sources:
        """The tables as they had arrived at time t; those without arrival times are whole."""
        facts = ("price_bars", "resolutions", "trades")
        return self.replaced(**{name: self.table(name).where(F.col("received_at") <= t) for name in facts})


def sources_at(spark: SparkSession, root: str | Sources) -> Sources:
    """The upstream tables under a folder, or those given."""
    return root if isinstance(root, Sources) else Sources(spark, root)


def table_row_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Register each table as a SQL view and count its rows.

    A table that cannot be read is reported with ``present = false`` and a
    NULL count instead of failing the job.  Counting uses Parquet metadata,
    so it does not scan the data.
    """
    tables = list(tables) if tables is not None else list(SOURCE_TABLES)
    parts = []
    for name in tables:
        try:
            if name in SOURCE_SCHEMAS:
                df = read_source(spark, root, name)
            else:
                df = spark.read.parquet(source_path(root, name))
            df.createOrReplaceTempView(name)
            counted = df.groupBy().count().select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"),
                F.col("count").alias("row_count"),
            )
            counted.first()  # surfaces unreadable files here, not later
            parts.append(counted)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(False).alias("present"),
                    F.lit(None).cast("bigint").alias("row_count"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read every Parquet file under a published table's month tree.

    Works for both folder layouts, ``YYYY/MM`` and ``year=YYYY/month=MM``:
    recursive file lookup turns partition discovery off, so no path-derived
    columns are added and the declared types are kept.
    """
    schema = PUBLISHED_SCHEMAS[table]
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(f"{root.rstrip('/')}/{table}")
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Add 1-based ``line_no`` within each file to a ``spark.read.text`` result.

    Rows of one file split are read in order and sit together in one task, so
    a row's line number is the number of lines in the file's earlier splits
    (ordered by byte offset) plus its position within its own split.  Only the
    per-split counts, one row per split, are combined; no task sees a whole file.
    """
    rows = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = rows.groupBy("file_path", "block_start").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    from pyspark.sql import Window

    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = rows.join(splits, ["file_path", "block_start"], "inner")
    return numbered.select(
        "file_path",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_jsonl(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read newline-delimited JSON files of a published table as typed rows.

    Lines are read as text, so a bad line never aborts the read: each line is
    classified (blank, rejected or accepted) by the strict converter and typed
    with the table's declared schema.  Returns the classified lines with
    ``source_file`` and 1-based ``line_no`` within each file.
    """
    from tidemark.plans.convert import classify_lines

    numbered = number_lines(spark.read.text(path)).select(
        F.concat_ws("/", F.lit(table), F.regexp_extract("file_path", r"[^/]+$", 0)).alias("source_file"),
        "line_no", "line",
    )
    return classify_lines(numbered, table)
