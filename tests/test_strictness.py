"""Strict JSON, exact signals, and defined results for empty groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions.columns import strict_json
from tidemark.operators import audit
from tidemark.operators import backtest as BT
from tidemark.sources import sinks

# Deliberately corrupted lines, made up for the test.
LINES = {
    '{"a":1}': True, ' {"a":[1,2]} ': True, "[1,2]": True, "3": True, '{"a":1} trailing': False, '{"a":1}{"b":2}': False,
    '{"a":1},{"b":2}': False, '{"a":1},': False, "{'a':1}": False, "": False, '1,"v":2': False, '{"a":': False,
}


def test_only_a_single_json_value_is_strict(spark):
    rows = spark.createDataFrame([(x,) for x in LINES], "line string")
    found = {r.line: r.ok for r in rows.select("line", strict_json("line").isNotNull().alias("ok")).collect()}
    assert found == LINES


def universe(spark, closes: list[float], released: int = 0):
    rows = [("m", "t", "c", i * 86400, i * 86400 + released, 0.5, c) for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "market_id string, title string, category string, observed_at long, released_at long, open double, close double")


def test_signals_see_differences_at_the_twelfth_decimal(spark):
    closes = [0.5, 0.5, 0.500000000001, 0.5, 0.5]
    rows = BT.backtest_daily_returns(universe(spark, closes), sma_window=2).orderBy("seq").collect()
    assert [r.signal for r in rows] == [0, 0, 1, 0, 0]


def test_lateness_tolerance_is_a_parameter(spark):
    late = universe(spark, [0.1 * i for i in range(1, 8)], released=100_000)
    assert BT.backtest_daily_returns(late, 2).count() == 0
    assert BT.backtest_daily_returns(late, 2, tolerance=200_000).count() == 7


def test_a_window_without_markets_has_a_row(spark):
    rows = BT.backtest_window_sweep(universe(spark, [0.1 * i for i in range(1, 8)]), [3, 20]).orderBy("sma_window").collect()
    assert [(r.sma_window, r.market_count) for r in rows] == [(3, 1), (20, 0)]


def test_an_empty_table_has_a_row_for_each_key(spark):
    empty = spark.createDataFrame([], "a string, b string")
    rows = audit.duplicate_keys_multi(empty, "t", [("one", [F.col("a")]), ("two", [F.col("a"), F.col("b")])]).collect()
    assert sorted((r.key_name, r.rows, r.distinct_keys, r.surplus_rows, r.largest_cluster) for r in rows) == [("one", 0, 0, 0, 0), ("two", 0, 0, 0, 0)]


def test_a_damaged_completion_record_is_an_error(spark, tmp_path):
    folder = tmp_path / "release"
    path = sinks.completed_dir(str(folder)) + "/trades"
    spark.createDataFrame([("not parquet",)], "x string").write.text(path)
    with pytest.raises(Exception) as failure:
        sinks.completed_periods(spark, str(folder), "trades").collect()
    assert not isinstance(failure.value, AnalysisException) or failure.value.getCondition() != "PATH_NOT_FOUND"
