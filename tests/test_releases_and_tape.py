"""Releases over time, staged publishing and jobs on the trade tape, with values worked out by hand."""

from __future__ import annotations

import glob
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import DAY, T0, bar, leg, market, resolution, table, trade
from conftest import normalise
from tidemark.operators import analytics as A
from tidemark.operators import build as B
from tidemark.plans import analytics_jobs as J
from tidemark.plans import publish as P
from tidemark.plans import releases as R
from tidemark.plans import staging as S
from tidemark.schemas import SOURCE_TABLES
from tidemark.sources import sinks


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def root(spark):
    """A small set of source tables; texts and trades are made up for the tests."""
    out = fresh()
    rows = {
        "prediction_markets": [market("m", title='Line\nbreak, "quotes" and ünïcode'), market("n", total_volume_usd=float("nan"))],
        "prediction_outcomes": [leg("y", "m", "Yes"), leg("x", "m", "No", 1), leg("z", "n", "YES", None)],
        "provider_instrument_ids": [{"instrument_id": "y", "external_id_kind": "k", "external_id_value": 'v"1'}],
        "price_bars": [bar("b1", "y", T0, 0.5), bar("b2", "y", T0 + 40 * DAY, 0.6)],
        "resolutions": [resolution("r", "m", T0 + 41 * DAY, "y")],
        "trades": [
            trade("t1", "y", T0 + 10, T0 + 20, "e1", 0.4), trade("t2", "y", T0 + 10, T0 + 30, "e1", 0.9),
            trade("t3", "y", T0 + 3599, T0 + 9000, "mark-1", 0.2), trade("t4", "y", T0 + 3600, T0 + 3700, None, 0.7),
            trade("t5", "unknown", T0 + 5, T0 + 6, None, 0.1), trade("t6", "y", T0 + 32 * DAY, T0 + 40 * DAY, "e1", 0.3),
        ],
    }
    for name in SOURCE_TABLES:
        table(spark, name, rows.get(name, [])).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return out


def test_trade_tape_holds_what_was_known(spark, root):
    def tape(t):
        return {r.trade_id: (r.period, r.month_trades) for r in J.known_at_trade_tape(spark, root, t).collect()}

    assert tape(T0 + 100) == {"t1": ("2026-01", 2), "t5": ("2026-01", 2)}
    assert tape(T0 + 50 * DAY) == {t: ("2026-01", 4) for t in ("t1", "t3", "t4", "t5")} | {"t6": ("2026-02", 1)}
    assert tape(T0) == {}


def test_trade_candles(spark, root):
    found = {(r.instrument_id, r.observed_at - T0): tuple(r)[1:3] + tuple(r)[4:] for r in J.trade_candles(spark, root).collect()}
    assert found == {
        ("y", 3600): ("m", "Yes", T0 + 9005, 0.4, 0.4, 0.2, 0.2, 0.0, 2),
        ("y", 7200): ("m", "Yes", T0 + 7200, 0.7, 0.7, 0.7, 0.7, 0.0, 1),
        ("unknown", 3600): (None, None, T0 + 3600, 0.1, 0.1, 0.1, 0.1, 0.0, 1),
        ("y", 32 * DAY + 3600): ("m", "Yes", T0 + 40 * DAY + 5, 0.3, 0.3, 0.3, 0.3, 0.0, 1),
    }


def test_forecast_accuracy_uses_only_released_prices(spark):
    outcomes = table(spark, "prediction_outcomes", [leg("y", "m", "Yes"), leg("x", "m", "No", 1)])
    bars = table(spark, "price_bars", [
        bar("b1", "y", T0, 0.5), bar("b2", "y", T0 + 20 * DAY, 0.8), bar("b2", "y", T0 + 20 * DAY, 0.8),
        bar("b3", "y", T0 + 25 * DAY, 0.9, lag=10 * DAY), bar("b4", "x", T0 + 20 * DAY, 0.1),
    ])
    resolutions = table(spark, "resolutions", [resolution("r1", "m", T0 + 30 * DAY, "y"), resolution("r2", "m", T0 + 30 * DAY, "x")])
    pairs = A.resolved_binary(table(spark, "prediction_markets", [market("m")]), resolutions, outcomes, require_label=True)
    rows = A.forecast_accuracy(pairs, B.yes_leg(B.candles(bars, outcomes)), [1, 15, 30]).orderBy("horizon_days").collect()
    assert [tuple(r) for r in rows] == [
        (1, 2, pytest.approx((0.04 + 0.64) / 2), pytest.approx(0.8), 0.5), (15, 2, 0.25, 0.5, 0.5), (30, 0, None, None, None)]


def test_release_diff_counts_changed_markets_twice(spark, root):
    found = {(r.table_name, r.period): tuple(r)[2:] for r in R.release_diff(spark, root, T0 + 100, T0 + 60 * DAY).collect()}
    assert found == {
        ("markets", "2025-01"): (2, 2, 1, 1), ("outcomes", "2025-01"): (3, 3, 0, 0), ("candles_1d", "2026-01"): (1, 1, 0, 0),
        ("candles_1d", "2026-02"): (0, 1, 1, 0), ("resolutions", "2026-02"): (0, 1, 1, 0),
        ("trades", "2026-01"): (2, 4, 2, 0), ("trades", "2026-02"): (0, 1, 1, 0),
    }


def test_staged_publishing_gives_the_published_tables(spark, root):
    out, direct = fresh(), fresh()
    found = {(r.table_name, r.period): tuple(r)[2:] for r in S.publish_via_staging(spark, root, out).collect()}
    assert found == {
        ("markets", "2025-01"): (2, 2), ("outcomes", "2025-01"): (3, 3), ("candles_1d", "2026-01"): (1, 1), ("candles_1d", "2026-02"): (1, 1),
        ("resolutions", "2026-02"): (1, 1), ("trades", "2026-01"): (5, 4), ("trades", "2026-02"): (1, 1),
    }
    P.publish_tables(spark, root, direct)
    for name in ("markets", "outcomes", "candles_1d", "resolutions", "trades"):
        expected = sinks.read_written(spark, direct, name)
        if name == "markets":  # JSON has no NaN
            expected = expected.withColumn("total_volume_usd", F.lit(None).cast("double"))
        assert normalise(sinks.read_written(spark, out, name).collect()) == normalise(expected.collect())
    with pytest.raises(sinks.SecretFound):
        S.publish_via_staging(spark, root, refused := fresh(), secret_fragment="mark-1")
    assert not glob.glob(f"{refused}/**/*.json", recursive=True)


def test_a_refreshed_month_is_sealed_again(spark, root):
    rows = {(r.table_name, r.period): tuple(r)[2:] for r in R.refresh_release_month(spark, root, "trades", "2026-01", T0 + 100).collect()}
    assert rows == {
        ("markets", "2025-01"): (2, 2, False, True), ("outcomes", "2025-01"): (3, 3, False, True),
        ("candles_1d", "2026-01"): (1, 1, False, True), ("trades", "2026-01"): (2, 4, True, True),
    }


def test_refreshing_a_month_of_a_release_keeps_it_verified(spark, root):
    out = fresh()
    P.publish_release(spark, root, out_root=out).collect()

    def release_id():
        return [json.loads(line)["release_id"] for path in glob.glob(f"{out}/release/*.json") for line in open(path)]

    first = release_id()
    fewer = P.Sources(spark, root).received_by(T0 + 100)
    assert [tuple(r) for r in P.month_slice(spark, fewer, "trades", "2026-01", out, overwrite=True).collect()] == [("trades", "2026-01", 2)]
    assert P.month_slice(spark, fewer, "trades", "2026-02", out, overwrite=True).count() == 0
    held = {r.period: r["count"] for r in sinks.read_written(spark, out, "trades").groupBy("period").count().collect()}
    assert held == {"2026-01": 2}
    assert all(r.has_manifest and r.id_matches and not r.hash_mismatches for r in P.verify_release(spark, out).collect())
    assert len(release_id()) == 1 and release_id() != first
    assert sinks.completed_periods(spark, out, "trades").where("period = '2026-01'").count() == 1
