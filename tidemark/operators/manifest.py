"""Release manifests: file inventory, per-month manifests, release id, verification.

The inventory is a DataFrame with one row per Parquet file, so hashing and
counting are distributed over files.  Two hash orders are used on purpose: a
partition's snapshot id hashes its file hashes in *path* order, the release id
hashes all file hashes in *hash-value* order.

Manifest sidecars are named ``_manifest.json``; Spark's file readers skip names
starting with '_', so sidecars are written and read by executor tasks through
``pyarrow.fs``, which reaches any shared file system.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, LongType, StringType, StructField, StructType, IntegerType,
)

from tidemark.functions.columns import to_json_text
from tidemark.operators.build import DEFAULT_VENUE, license_column
from tidemark.schemas import LICENSE_TYPE

MANIFEST_NAME = "_manifest.json"
NO_FILES = "(no files)"
MANIFEST_SCHEMA_VERSION = 1
#: How much of a file is in memory while it is hashed.
HASHED_BYTES = 8 << 20

FILE_ENTRY = StructType([
    StructField("path", StringType()), StructField("sha256", StringType()),
    StructField("row_count", LongType()), StructField("size_bytes", LongType()),
])
MANIFEST_TYPE = StructType([
    StructField("snapshot_id", StringType()), StructField("schema_version", IntegerType()),
    StructField("created_at", StringType()), StructField("venue", StringType()),
    StructField("table", StringType()), StructField("period", StringType()),
    StructField("files", ArrayType(FILE_ENTRY)), StructField("total_row_count", LongType()),
    StructField("license", LICENSE_TYPE),
])

# Month folder of a file path in either layout: YYYY/MM or year=YYYY/month=MM.
_PERIOD_RE = r"(?:^|/)(?:year=)?(\d{4})/(?:month=)?(\d{2})/[^/]*$"


def period_of_path(path_col):
    y = F.regexp_extract(path_col, _PERIOD_RE, 1)
    m = F.regexp_extract(path_col, _PERIOD_RE, 2)
    return F.when(y != "", F.concat_ws("-", y, m))


def _file_facts(count_rows: bool):
    def facts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        from pyarrow import parquet

        for files in batches:
            hashes, counts = [], []
            for path in files["path"]:
                filesystem, name = pafs.FileSystem.from_uri(_uri(path))
                digest = hashlib.sha256()
                with filesystem.open_input_stream(name) as stream:
                    while piece := stream.read(HASHED_BYTES):
                        digest.update(piece)
                hashes.append(digest.hexdigest())
                counts.append(parquet.read_metadata(name, filesystem=filesystem).num_rows if count_rows else None)
            yield pd.DataFrame({"path": files["path"], "size_bytes": files["length"], "sha256": hashes,
                                "row_count": pd.array(counts, "Int64")})
    return facts


def file_inventory(spark: SparkSession, root: str, tables: list[str], count_rows: bool = True,
                   period: str | None = None) -> DataFrame:
    """Per Parquet file of a release: table, period, name, SHA-256, size and row count.

    Paths are relative to `root`.  Files are dealt over tasks and hashed piece by
    piece, in memory that does not depend on their size; row counts come from
    their footers.  An unreadable file fails the job.  Without `count_rows` the
    count is NULL, which is all that checking hashes needs.  With `period` only
    that month's folder is listed and read.
    """
    from tidemark.sources.sinks import month_dir

    base = root.rstrip("/")
    parts = []
    for table in tables:
        tdir = month_dir(base, table, period) if period else f"{base}/{table}"
        # Files may have changed since this session last listed them.
        spark.catalog.refreshByPath(tdir)
        # Only the listing comes from this reader: it would hold each file's content as one value.
        listed = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(tdir)
            .select("path", "length")
        )
        files = listed.mapInPandas(_file_facts(count_rows), "path string, size_bytes bigint, sha256 string, row_count bigint")
        inv = files.select(
            F.lit(table).alias("table_name"),
            F.regexp_extract("path", rf"^.*/({table}/(?:year=)?\d{{4}}/(?:month=)?\d{{2}}/[^/]+)$", 1).alias("path"),
            "sha256", "size_bytes", "row_count",
        )
        parts.append(inv)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "path", "table_name", period_of_path("path").alias("period"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "sha256", "size_bytes", "row_count",
    )


def partition_manifests(inventory: DataFrame, venue: str = DEFAULT_VENUE,
                        license: dict | None = None, created_at: str | None = None) -> DataFrame:
    """One manifest per (table_name, period): files in path order, totals and snapshot id."""
    created = F.lit(created_at) if created_at else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    )
    grouped = inventory.groupBy("table_name", "period").agg(
        F.array_sort(
            F.collect_list(F.struct("path", "sha256", "row_count", "size_bytes"))
        ).alias("files"),
        F.sum("row_count").alias("total_row_count"),
        F.count(F.lit(1)).alias("file_count"),
    )
    snapshot = F.sha2(F.array_join(F.transform("files", lambda f: f["sha256"]), ""), 256)
    folder = F.regexp_replace(F.col("files")[0]["path"], r"/[^/]*$", "")
    return grouped.select(
        "table_name", "period", folder.alias("folder"), "files", "file_count",
        F.col("total_row_count").cast("bigint").alias("total_row_count"),
        snapshot.alias("snapshot_id"),
        F.lit(MANIFEST_SCHEMA_VERSION).cast("int").alias("schema_version"),
        created.alias("created_at"),
        F.lit(venue).alias("venue"),
        license_column(license).alias("license"),
    )


def manifest_json(manifests: DataFrame) -> DataFrame:
    """The JSON document of each manifest, keeping NULL fields."""
    doc = F.struct(
        "snapshot_id", "schema_version", "created_at", "venue",
        F.col("table_name").alias("table"), "period", "files", "total_row_count", "license",
    )
    return manifests.select("table_name", "period", "folder", to_json_text(doc).alias("json"))


def _write_sidecars(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            out = []
            for folder, text in zip(pdf["folder"], pdf["json"]):
                target = f"{base.rstrip('/')}/{folder}/{MANIFEST_NAME}"
                filesystem.create_dir(f"{base.rstrip('/')}/{folder}", recursive=True)
                with filesystem.open_output_stream(target) as fh:
                    fh.write(text.encode("utf-8"))
                out.append(f"{folder}/{MANIFEST_NAME}")
            yield pd.DataFrame({"table_name": pdf["table_name"], "period": pdf["period"],
                                "manifest_path": out})
    return write


def _uri(root: str) -> str:
    from tidemark.session import to_uri

    return to_uri(root)


def write_manifests(manifests: DataFrame, root: str) -> DataFrame:
    """Write each manifest as ``{folder}/_manifest.json`` under root; returns what was written."""
    docs = manifest_json(manifests)
    return docs.mapInPandas(
        _write_sidecars(_uri(root)), "table_name string, period string, manifest_path string"
    )


def _read_sidecars(root: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            texts = []
            for folder in pdf["folder"]:
                target = f"{base.rstrip('/')}/{folder}/{MANIFEST_NAME}"
                info = filesystem.get_file_info(target)
                if info.type == pafs.FileType.NotFound:
                    texts.append(None)
                    continue
                with filesystem.open_input_stream(target) as fh:
                    texts.append(fh.read().decode("utf-8"))
            yield pd.DataFrame({"folder": pdf["folder"], "json": texts})
    return read


def read_manifests(folders: DataFrame, root: str) -> DataFrame:
    """Parse the manifest of each folder in `folders` (column ``folder``); NULL if absent."""
    texts = folders.select("folder").distinct().mapInPandas(
        _read_sidecars(_uri(root)), "folder string, json string"
    )
    return texts.select("folder", F.from_json("json", MANIFEST_TYPE).alias("m"))


def release_snapshot(inventory: DataFrame, table_name: str | None = None,
                     period: str | None = None) -> DataFrame:
    """Partition count, file count, total rows and the release id of the selected files.

    The id hashes the files' sha256 strings sorted by hash value, repeats kept;
    with no files it is '(no files)'.
    """
    sel = inventory
    if table_name is not None:
        sel = sel.where(F.col("table_name") == table_name)
    if period is not None:
        sel = sel.where(F.col("period") == period)
    agg = sel.agg(
        F.count_distinct("table_name", "period").alias("partition_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("row_count").alias("total_row_count"),
        F.array_sort(F.collect_list("sha256")).alias("hashes"),
    )
    return agg.select(
        "partition_count", "file_count",
        F.coalesce("total_row_count", F.lit(0)).cast("bigint").alias("total_row_count"),
        F.when(F.col("file_count") == 0, F.lit(NO_FILES))
        .otherwise(F.sha2(F.array_join("hashes", ""), 256)).alias("release_id"),
    )


def manifest_folders(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Folders under root holding a manifest, in either month layout, relative to root.

    Listing is a file-system glob (metadata only), one entry per partition.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(base).toString().rstrip("/")
    found = []
    for pattern in (f"/*/*/*/{MANIFEST_NAME}", f"/*/year=*/month=*/{MANIFEST_NAME}"):
        statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(qualified + pattern)) or []
        for st in statuses:
            folder = st.getPath().getParent().toString()[len(qualified) + 1:]
            if tables is None or folder.split("/")[0] in tables:
                found.append((folder,))
    return spark.createDataFrame(found, "folder string")


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that the manifests under `root` list, with the columns of an inventory."""
    manifests = read_manifests(manifest_folders(spark, root), root).where(F.col("m").isNotNull())
    return manifests.select(F.col("m.table").alias("table_name"), F.col("m.period").alias("period"), F.explode("m.files").alias("f")).select(
        "f.path", "table_name", "period", "f.sha256", "f.size_bytes", "f.row_count")


def verify_manifests(inventory: DataFrame, root: str, tables: list[str] | None = None) -> DataFrame:
    """Check every partition of the inventory against its manifest under `root`.

    Per (table_name, period): whether a manifest exists, inventory files absent
    from it, manifest files absent from the inventory, recorded hashes that
    differ, and whether the recorded snapshot id equals the one recomputed from
    the inventory in path order.  All files are checked, and manifests found
    on storage (restricted to `tables` when given) are checked even when the
    inventory has no file for their partition.
    """
    inv = inventory.withColumn("folder", F.regexp_replace("path", r"/[^/]*$", ""))
    known = inv.select("table_name", "period", "folder").distinct()
    listed_only = manifest_folders(inventory.sparkSession, root, tables).join(known, "folder", "left_anti")
    folders = known.select("folder").unionByName(listed_only)
    parsed = read_manifests(folders, root)
    manifests = parsed.join(known, "folder", "left").select(
        F.coalesce("table_name", F.col("m.table")).alias("table_name"),
        F.coalesce("period", F.col("m.period")).alias("period"),
        "folder", "m",
    )
    listed = manifests.where(F.col("m").isNotNull()).select(
        "table_name", "period", F.explode("m.files").alias("f")
    ).select("table_name", "period", F.col("f.path").alias("path"), F.col("f.sha256").alias("m_sha"))
    files = inv.select("table_name", "period", "path", "sha256").join(
        listed, ["table_name", "period", "path"], "full_outer"
    )
    per_file = files.groupBy("table_name", "period").agg(
        F.count_if(F.col("m_sha").isNull() & F.col("sha256").isNotNull()).alias("files_missing"),
        F.count_if(F.col("sha256").isNull() & F.col("m_sha").isNotNull()).alias("files_extra"),
        F.count_if(F.col("sha256").isNotNull() & F.col("m_sha").isNotNull()
                   & (F.col("sha256") != F.col("m_sha"))).alias("hash_mismatches"),
    )
    recomputed = inventory.groupBy("table_name", "period").agg(
        F.sha2(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("path", "sha256"))), lambda f: f["sha256"]), ""), 256
        ).alias("expected_id")
    )
    recorded = manifests.select(
        "table_name", "period", F.col("m").isNotNull().alias("has_manifest"),
        F.col("m.snapshot_id").alias("recorded_id"),
    )
    out = per_file.join(recorded, ["table_name", "period"], "full_outer").join(
        recomputed, ["table_name", "period"], "left"
    )
    return out.select(
        "table_name", "period",
        F.coalesce("has_manifest", F.lit(False)).alias("has_manifest"),
        F.coalesce("files_missing", F.lit(0)).cast("bigint").alias("files_missing"),
        F.coalesce("files_extra", F.lit(0)).cast("bigint").alias("files_extra"),
        F.coalesce("hash_mismatches", F.lit(0)).cast("bigint").alias("hash_mismatches"),
        F.coalesce(F.col("recorded_id") == F.col("expected_id"), F.lit(False)).alias("id_matches"),
    )
