"""Table builders, labels, de-duplication and column rules on hand-made rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from builders import DAY, T0, bar, leg, market, resolution, table, trade
from tidemark.functions import columns as C
from tidemark.operators import audit as Q
from tidemark.operators import build as B


def test_label_substrings(spark):
    df = spark.createDataFrame([("YES",), ("Reyes",), ("November",), ("Draw",)], "label string")
    got = [(r.label, r.y, r.n) for r in df.select("label", C.contains_yes("label").alias("y"),
                                                  C.contains_no("label").alias("n")).collect()]
    assert got == [("YES", True, False), ("Reyes", True, False), ("November", False, True), ("Draw", False, False)]


def test_bins_and_buckets(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.5,), (0.55,), (1.0,)], "p double")
    got = [(r.p, r.b, r.k) for r in df.select("p", C.price_bin("p").alias("b"), C.price_bucket("p").alias("k")).collect()]
    assert got == [(0.0, "0-10%", 0.0), (0.1, "0-10%", 0.1), (0.5, "40-50%", 0.5), (0.55, "50-60%", 0.5),
                   (1.0, "90-100%", 1.0)]


def test_month_edge_and_iso_text(spark):
    mk = table(spark, "prediction_markets", [
        market("a", created_at="2026-05-31T23:30:00-02:00", resolves_at_planned=0),
        market("b", created_at=None, resolves_at_planned=1781222400),
        market("c", created_at="unknown"),
    ])
    got = {r.market_id: r for r in B.market_month_keys(mk).collect()}
    assert (got["a"].created_utc, got["a"].period, got["a"].planned_utc) == ("2026-06-01T01:30:00.000Z", "2026-06", None)
    assert (got["b"].period, got["b"].planned_utc) == ("1970-01", "2026-06-12T00:00:00.000Z")
    assert got["c"].created_utc is None and got["c"].period == "1970-01"


def test_dedupe_keeps_earliest_then_smallest_id(spark):
    tr = table(spark, "trades", [
        trade("t3", "i", T0, T0 + 9, "K"), trade("t2", "i", T0, T0 + 5, "K"), trade("t1", "i", T0, T0 + 5, "K"),
        trade("n1", "i", T0, T0 + 1, None), trade("n2", "i", T0, T0 + 1, None),
    ])
    kept = sorted(r.trade_id for r in B.dedupe_trades(tr).collect())
    assert kept == ["n1", "n2", "t1"]


def test_dedupe_scope_month_versus_global(spark):
    tr = table(spark, "trades", [trade("a", "i", T0 - 3600, T0, "K"), trade("b", "i", T0 + 3600, T0 + 4000, "K")])
    assert B.dedupe_trades(tr, "month").count() == 2
    assert B.dedupe_trades(tr, "global").count() == 1
    once = B.dedupe_trades(tr, "global").drop("dedupe_key", "copies")
    assert B.dedupe_trades(once, "global").drop("copies").collect() == B.dedupe_trades(tr, "global").drop("copies").collect()


def test_orphans_follow_their_rules(spark):
    mk = table(spark, "prediction_markets", [market("m")])
    legs = table(spark, "prediction_outcomes", [leg("y", "m", "Yes"), leg("lost", "nowhere", "Yes")])
    ids = table(spark, "provider_instrument_ids", [])
    outs = {r.instrument_id: r.period for r in B.build_outcomes(legs, mk).collect()}
    assert outs == {"y": "2025-01", "lost": "1970-01"}
    bars = table(spark, "price_bars", [bar("b1", "y", T0, 0.5), bar("b2", "ghost", T0, 0.5),
                                       bar("b3", "y", T0, 0.5, period="1 hour")])
    assert [r.instrument_id for r in B.build_candles(bars, legs, ids).collect()] == ["y"]
    tr = table(spark, "trades", [trade("t", "ghost", T0, T0, "fill-1")])
    kept = B.build_trades(tr, legs, ids).collect()
    assert len(kept) == 1 and kept[0].market_id is None and kept[0].outcome_label is None
    assert kept[0].derived is False and kept[0].derivation_method is None


def test_bare_market_and_leg_order(spark):
    mk = table(spark, "prediction_markets", [market("bare"), market("m")])
    legs = table(spark, "prediction_outcomes", [leg("c", "m", "C", None), leg("b", "m", "B", 1), leg("a", "m", "A", 0)])
    res = table(spark, "resolutions", [resolution("r2", "m", T0 + DAY, "a"), resolution("r1", "m", T0, "b")])
    ids = table(spark, "provider_market_ids", [
        {"market_id": "m", "external_id_kind": "k", "external_id_value": "0x01"},
        {"market_id": "m", "external_id_kind": "k", "external_id_value": "0x02"},
    ])
    rows = {r.market_id: r for r in B.build_markets(mk, legs, res, ids).collect()}
    bare = rows["bare"]
    assert (bare.external_ids, bare.outcomes, bare.resolution, bare.status) == ("{}", "[]", None, "open")
    m = rows["m"]
    assert [x["instrument_id"] for x in json.loads(m.outcomes)] == ["a", "b", "c"]
    assert json.loads(m.outcomes)[2]["sort_order"] is None
    assert json.loads(m.external_ids) == {"k": "0x02"}
    r = json.loads(m.resolution)
    assert r["resolution_id"] == "r1" and r["resolved_at"] == "2026-01-01T00:00:00.000Z" and "evidence_uri" in r
    assert m.status == "resolved"
    positions = [(r.position, r.instrument_id) for r in B.outcome_legs(legs).orderBy("position").collect()]
    assert positions == [(1, "a"), (2, "b"), (3, "c")]


def test_derived_prefix_is_case_sensitive(spark):
    tr = table(spark, "trades", [trade("a", "i", T0, T0, "mark-1"), trade("b", "i", T0, T0, "MARK-1"),
                                 trade("c", "i", T0, T0, None)])
    got = {r.trade_id: (r.derived, r.derivation_method) for r in B.label_derived(tr).collect()}
    assert got == {"a": (True, "price_change_marks"), "b": (False, None), "c": (False, None)}


def test_strict_json_check(spark):
    # Made-up JSON text, one value with single-quoted keys.
    df = spark.createDataFrame([("{'a': 'x'}",), ('{"a": "x"}',), (None,)], "license string")
    r = Q.json_validity(df, "outcomes", ["license"]).collect()[0]
    assert (r.invalid_json, r.null_json) == (1, 1)


def test_planted_defects_are_counted(spark):
    legs = table(spark, "prediction_outcomes", [leg("y", "m", "Yes")])
    bad_bar = bar("b1", "y", T0, 0.5)
    bad_bar.update(high=0.1, low=0.6, released_at=T0 - 10)
    bars = table(spark, "price_bars", [bad_bar, bar("b2", "y", T0 + 90 * DAY, 1.5), bar("b2", "y", T0 + 90 * DAY, 1.5)])
    o = Q.ohlc_violations(bars).collect()[0]
    assert o.high_lt_low == 1 and o.close_out == 2 and o.max_price == 1.5
    ts = {r.table_name: r for r in Q.timestamp_violations({
        "price_bars": bars, "trades": table(spark, "trades", []),
        "resolutions": table(spark, "resolutions", [])}).collect()}
    assert ts["price_bars"].released_before_event == 1
    d = Q.duplicate_keys(bars, "price_bars", "price_bar_id", [F.col("price_bar_id")]).collect()[0]
    assert (d.rows, d.distinct_keys, d.surplus_rows, d.duplicated_keys, d.largest_cluster) == (3, 2, 1, 1, 2)
    gaps = [r.month for r in Q.month_gaps_of(bars, "observed_at", "price_bars").collect()]
    assert sorted(gaps) == ["2026-02", "2026-03"]
    mk = table(spark, "prediction_markets", [])
    orphans = {r.fk_name: r.orphan_rows for r in Q.orphan_keys({
        "price_bars": bars, "prediction_outcomes": legs, "prediction_markets": mk,
        "resolutions": table(spark, "resolutions", []), "trades": table(spark, "trades", [])}).collect()}
    assert orphans["outcome_to_market"] == 1 and orphans["bar_to_outcome"] == 0


def test_secret_scan_reports_counts_only(spark):
    # Made-up credential-like text for the test.
    mk = table(spark, "prediction_markets", [market("a", resolution_rule="see api_key=abc123"), market("b")])
    rows = Q.secret_scan({"prediction_markets": mk}).collect()
    assert [(r.column_name, r.pattern, r.hit_rows) for r in rows] == [("resolution_rule", "api_key=", 1)]
    assert "abc123" not in str(rows)


def test_partition_placement_finds_misplaced_lines(spark):
    # Made-up staged lines: one filed under the wrong month, one with single quotes, one HTML page.
    lines = spark.createDataFrame([
        ("trades/2026/01/shard-000.jsonl", 1, '{"observed_at": 1767225600}'),
        ("trades/2026/01/shard-000.jsonl", 2, '{"observed_at": 1769904000}'),
        ("trades/2026/01/shard-000.jsonl", 3, "{'observed_at': 1767225600}"),
        ("trades/2026/01/shard-000.jsonl", 4, "<html>gateway timeout</html>"),
        ("trades/2026/01/shard-000.jsonl", 5, '{"observed_at": "1767225600"}'),
        ("markets/2026/01/shard-000.jsonl", 1, '{"observed_at": 1}'),
    ], "source_file string, line_no bigint, line string")
    got = [(r.source_file, r.parsed_lines, r.misplaced) for r in Q.partition_placement(lines).collect()]
    assert got == [("trades/2026/01/shard-000.jsonl", 2, 1)]
