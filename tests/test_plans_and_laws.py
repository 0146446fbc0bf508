"""Plan properties and laws: no Python in analytics, no Cartesian products, pruned scans,
point-in-time laws, and results independent of row order and partitioning."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import T0, table, trade
from conftest import normalise
from tidemark.operators import analytics as A
from tidemark.operators import build as B
from tidemark.plans import analytics_jobs as J
from tidemark.plans import audit_jobs as Q
from tidemark.sources.tables import read_source

ANALYTICS = [
    J.calibration_curve, J.calibration_curve_released, J.point_in_time_calibration, J.top_markets_by_volume,
    J.monthly_bar_coverage, J.outcomes_by_category, J.last_close_before_resolution,
    J.point_in_time_last_price, J.momentum_backtest, J.backtest_window_sweep, J.return_distribution,
    J.dedupe_trades_global, J.genuine_trade_tape, Q.duplicate_key_stats, Q.orphan_keys, Q.ohlc_violations,
    Q.month_gaps, Q.reconcile_counts,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ANALYTICS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, roots, job):
    plan = plan_text(job(spark, roots["sf0.001"]))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_read_only_needed_columns_with_pushed_filters(spark, roots):
    plan = formatted_plan(J.point_in_time_last_price(spark, roots["sf0.001"]))
    assert "ReadSchema: struct<price_bar_id:string,instrument_id:string,observed_at:bigint,released_at:bigint,bar_period:string,close:double>" in plan
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")][0]
    for f in ("EqualTo(bar_period,1 day)", "LessThanOrEqual(released_at,1767225600)", "IsNotNull(observed_at)"):
        assert f in pushed


def test_backtest_uses_one_market_shuffle_for_windows_and_metrics(spark, roots):
    plan = plan_text(J.momentum_backtest(spark, roots["sf0.001"]))
    window_part = plan.split("Window [")[0]
    assert "Exchange" not in window_part


def test_rows_released_after_t_never_change_the_answer(spark, roots):
    root = roots["odd"]
    bars = read_source(spark, root, "price_bars")
    t = 1767225600
    base = A.point_in_time_last_price(bars, t)
    late = bars.where(F.col("released_at") > t).withColumn("close", F.lit(0.123))
    noisy = A.point_in_time_last_price(bars.unionByName(late), t)
    assert normalise(base.collect()) == normalise(noisy.collect())
    raised = {r.instrument_id for r in A.point_in_time_last_price(bars, t + 86400 * 30).collect()}
    assert {r.instrument_id for r in base.collect()} <= raised


def test_backtest_as_of_ignores_later_releases(spark, roots):
    from tidemark.operators import backtest as BT

    root = roots["sf0.01"]
    t = 1767225600
    bars = read_source(spark, root, "price_bars")
    res = read_source(spark, root, "resolutions")
    legs = read_source(spark, root, "prediction_outcomes")
    mk = read_source(spark, root, "prediction_markets")

    def as_of(b, r):
        u = BT.backtest_universe(A.known_at(b, t), legs, mk, A.known_at(r, t))
        return normalise(BT.backtest_metrics(u).collect())

    base = as_of(bars, res)
    assert base
    late_bars = bars.where(F.col("released_at") <= t).withColumn("released_at", F.lit(t + 1)) \
        .withColumn("close", F.lit(0.999)).withColumn("open", F.lit(0.001))
    late_res = res.withColumn("released_at", F.lit(t + 1)).withColumn("resolution_id", F.concat(F.lit("late-"), "resolution_id"))
    assert as_of(bars.unionByName(late_bars), res.unionByName(late_res)) == base


def test_hot_key_is_combined_map_side(spark):
    # One stuck external key repeated thousands of times across many partitions.
    rows = [trade(f"t{i:05d}", "i", T0 + 60, T0 + 1000 - (i % 997), "mark-stuck") for i in range(6000)]
    rows += [trade(f"u{i}", "i", T0 + 60, T0, f"fill-{i}") for i in range(50)]
    df = table(spark, "trades", rows).repartition(16)
    out = B.dedupe_trades(df)
    got = {r.dedupe_key: (r.trade_id, r.copies) for r in out.collect()}
    assert got["mark-stuck"] == ("t00996", 6000) and len(got) == 51
    plan = plan_text(out)
    assert "partial_min" in plan and "Window" not in plan


def test_results_ignore_row_order_and_partition_count(spark, roots):
    root = roots["odd"]
    trades = read_source(spark, root, "trades")
    one = B.dedupe_trades(trades.coalesce(1)).collect()
    many = B.dedupe_trades(trades.repartition(13).orderBy(F.rand(7))).collect()
    assert normalise(one) == normalise(many)


keys = st.sampled_from(["k1", "k2", "k3", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=12))
def test_dedupe_is_idempotent_and_keeps_the_earliest(spark, rows):
    trs = [trade(f"t{i}", "i", T0 + 86400 * 40 * m, T0 + r, k) for i, (k, r, m) in enumerate(rows)]
    df = table(spark, "trades", trs)
    once = B.dedupe_trades(df).drop("dedupe_key", "copies", "period")
    twice = B.dedupe_trades(once).drop("dedupe_key", "copies", "period")
    assert normalise(once.collect()) == normalise(twice.collect())
    groups = {}
    for t in trs:
        key = (t["observed_at"] // (86400 * 40), t["external_trade_id"] or t["trade_id"])
        groups.setdefault(key, []).append((t["received_at"], t["trade_id"]))
    assert sorted(r.trade_id for r in once.collect()) == sorted(min(v)[1] for v in groups.values())


def test_trade_publish_shuffles_the_tape_twice(spark, roots):
    from tidemark.plans import publish as P
    from tidemark.sources import sinks
    from tidemark.sources.tables import Sources

    s = Sources(spark, roots["sf0.001"])
    staged = sinks._monthly(P.build_table(s, "trades"), ["observed_at", "trade_id"])
    plan = spark._jvm.PythonSQLUtils.explainString(staged._jdf.queryExecution(), "simple")
    tape_exchanges = [line for line in plan.split("\n")
                      if "Exchange hashpartitioning(period" in line or "REBALANCE_PARTITIONS_BY_COL" in line]
    assert len(tape_exchanges) == 2
    assert "Window" not in plan
