"""Provenance, schema conforming, JSON encoding, backtest column steps, ranking and JSONL staging."""

from __future__ import annotations

import gzip
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from builders import T0, bar, leg, market, table, universe_rows
from conftest import normalise
from tidemark.operators import analytics as A
from tidemark.operators import backtest as BT
from tidemark.operators import build as B
from tidemark.schemas import JSON_COLUMN_TYPES, PUBLISHED_SCHEMAS
from tidemark.sources import sinks
from tidemark.sources.tables import read_jsonl


def test_stamp_provenance(spark):
    df = spark.createDataFrame([("a",)], "x string")
    r = B.stamp_provenance(df, venue="v1").collect()[0]
    assert r.venue == "v1" and r.derived is False and json.loads(r.license)["attribution_required"] is True


def test_conform_schema_parses_numeric_text_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("i1", "0.5", "12", None, {"k": "v"}), ("i2", "oops", None, "x", None)],
        "instrument_id string, close string, observed_at string, extra string, external_ids map<string,string>",
    )
    out = B.conform_schema(df, "candles_1d")
    assert out.columns == [f.name for f in PUBLISHED_SCHEMAS["candles_1d"].fields]
    rows = {r.instrument_id: r for r in out.collect()}
    assert rows["i1"].close == 0.5 and rows["i1"].observed_at == 12 and rows["i1"].external_ids == '{"k":"v"}'
    assert rows["i2"].close is None and rows["i2"].external_ids is None and rows["i2"].market_id is None


def test_column_steps_match_the_daily_returns(spark):
    rows, schema = universe_rows(spark, "m1", [0.40, 0.50, 0.50, 0.60, 0.30], [0.45, 0.50, 0.55, 0.40, 0.30])
    u = spark.createDataFrame(rows, schema)
    stepped = BT.strategy_return(BT.forward_return(BT.sma_signal(u, 2)))
    got = [(r.signal, r.bar_return, r.strat_return) for r in stepped.orderBy("observed_at").collect()]
    want = [(r.signal, r.bar_return, r.strat_return)
            for r in BT.backtest_daily_returns(u, sma_window=2).orderBy("seq").collect()]
    assert normalise(got) == normalise(want)


def test_top_markets_can_rank_null_volumes_last(spark):
    mk = table(spark, "prediction_markets", [market("a", total_volume_usd=2e6), market("b"),
                                              market("c", total_volume_usd=1005000.0)])
    res = table(spark, "resolutions", [])
    assert [r.market_id for r in A.top_markets(mk, res, k=5).collect()] == ["a", "c"]
    ranked = A.top_markets(mk, res, k=5, keep_null=True, digits=1).collect()
    assert [(r.rank, r.market_id) for r in ranked] == [(1, "a"), (2, "c"), (3, "b")]
    assert ranked[1].volume_m_usd == 1.0 and ranked[2].volume_m_usd is None


def test_staged_lines_are_compressed(spark):
    rows = spark.createDataFrame([(f"t{i}", i, "2026-01") for i in range(2000)], "trade_id string, observed_at long, period string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert [tuple(r) for r in sinks.write_jsonl_monthly(rows, root, "trades").collect()] == [("2026-01", 2000)]
    files = [p for p in Path(root, "jsonl", "trades").rglob("part-*")]
    lines = [line for p in files for line in gzip.decompress(p.read_bytes()).splitlines()]
    assert len(lines) == 2000 and sum(p.stat().st_size for p in files) < sum(map(len, lines)) / 3


def test_jsonl_staging_round_trip(spark):
    legs = table(spark, "prediction_outcomes", [leg("y", "m", "Yes")])
    ids = table(spark, "provider_instrument_ids", [
        {"instrument_id": "y", "external_id_kind": "token_ref", "external_id_value": "0x1"}])
    bars = table(spark, "price_bars", [bar("b1", "y", T0, 0.5), bar("b2", "y", T0 + 40 * 86400, 0.7)])
    published = B.build_candles(bars, legs, ids)
    nested = published
    for c in ("external_ids", "license"):
        nested = nested.withColumn(c, F.from_json(c, JSON_COLUMN_TYPES[c]))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = {r.period: r.row_count for r in sinks.write_jsonl_monthly(nested, root, "candles_1d").collect()}
    assert written == {"2026-01": 1, "2026-02": 1}
    assert sinks.write_jsonl_monthly(nested, root, "candles_1d").count() == 0
    staged = read_jsonl(spark, f"{root}/jsonl/candles_1d", "candles_1d")
    assert {r.line_status for r in staged.collect()} == {"accepted"}
    cols = [f.name for f in PUBLISHED_SCHEMAS["candles_1d"].fields]
    back = staged.select(*cols).collect()
    orig = published.select(*cols).collect()

    def canon(rows):
        return normalise(tuple(json.dumps(json.loads(v), sort_keys=True) if k in ("external_ids", "license") else v
                               for k, v in zip(cols, r)) for r in rows)

    assert canon(back) == canon(orig)


def test_line_numbers_survive_split_files(spark):
    from tidemark.sources.tables import number_lines

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sizes = {"a.jsonl": 3000, "b.jsonl": 7, "c.jsonl": 1}
    for name, n in sizes.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("".join(f'{{"n": {i}}}\n' for i in range(1, n + 1)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        text = spark.read.text(folder)
        assert text.rdd.getNumPartitions() > 3
        rows = number_lines(text).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == sum(sizes.values())
    assert all(r.line == f'{{"n": {r.line_no}}}' for r in rows)
