"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

LIBRARY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, LIBRARY)
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [LIBRARY, os.environ.get("PYTHONPATH")]))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def roots():
    base = data_root()
    return {name: os.path.join(base, name) for name in ("sf0.001", "sf0.01", "sf0.1", "odd")}


def duck(root: str):
    import duckdb

    from tidemark.schemas import SOURCE_TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x if not isinstance(x, tuple) else str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


def _sorted_raw(rows) -> list[tuple]:
    """Rows as plain tuples, ordered by a coarsely rounded key so float noise cannot reorder them."""
    plain = [tuple(float(v) if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)) else v
                   for v in r) for r in rows]
    return sorted(plain, key=lambda r: _key(tuple(_norm(v, 6) for v in r)))


def assert_same_rows(spark_df, con, sql: str):
    """The Spark result equals the SQL result as a multiset, columns in the same order;
    floating-point values agree to a relative 1e-9."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = _sorted_raw(cur.fetchall())
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    got = _sorted_raw(tuple(r) for r in spark_df.collect())
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    diffs = [(g, e) for g, e in zip(got, expected)
             if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e))]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
