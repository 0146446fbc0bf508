"""Backtest rules on hand-made series: worked example, flat and zero prices, lateness, history."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import DAY, T0, bar, leg, market, resolution, table, universe_rows
from tidemark.operators import analytics as A
from tidemark.operators import backtest as BT


def test_worked_example(spark):
    rows, schema = universe_rows(spark, "m1", [0.40, 0.50, 0.50, 0.60, 0.30], [0.45, 0.50, 0.55, 0.40, 0.30])
    u = spark.createDataFrame(rows, schema)
    daily = BT.backtest_daily_returns(u, sma_window=2).orderBy("seq").collect()
    assert [r.signal for r in daily] == [0, 1, 1, 0, 0]
    got = [None if r.bar_return is None else round(r.bar_return, 9) for r in daily]
    assert got == [0.25, 0.0, 0.2, -0.5, None]
    assert [None if r.strat_return is None else round(r.strat_return, 9) for r in daily] == [0, 0, 0.2, -0.5, None]
    m = BT.backtest_metrics(u, sma_window=2).collect()[0]
    assert (m.n_days, m.cumulative_return, m.bnh_return, m.sharpe, m.n_long_days) == (5, -0.4, -0.3333, -3.99, 2)


def test_flat_prices_never_signal(spark):
    rows, schema = [], None
    for level in range(1, 1000):
        r, schema = universe_rows(spark, f"m{level:04d}", [level / 1000] * 30, [level / 1000] * 30)
        rows += r
    u = spark.createDataFrame(rows, schema)
    m = BT.backtest_metrics(u, sma_window=14)
    agg = m.agg(F.count("*").alias("n"), F.sum("n_long_days").alias("long"),
                F.count_if(F.col("sharpe") != 0).alias("nonzero")).collect()[0]
    assert (agg.n, agg.long, agg.nonzero) == (999, 0, 0)


def test_zero_opens(spark):
    rows, schema = universe_rows(spark, "m1", [0.0, 0.0, 0.2], [0.1, 0.1, 0.1])
    d = BT.backtest_daily_returns(spark.createDataFrame(rows, schema), sma_window=1).orderBy("seq").collect()
    assert [r.bar_return for r in d] == [None, 0.5, None]


def test_zero_first_close_gives_null_buy_and_hold(spark):
    rows, schema = universe_rows(spark, "m1", [0.1] * 4, [0.0, 0.1, 0.2, 0.3])
    m = BT.backtest_metrics(spark.createDataFrame(rows, schema), sma_window=2).collect()[0]
    assert m.bnh_return is None
    s = BT.backtest_summary(BT.backtest_metrics(spark.createDataFrame(rows, schema), sma_window=2)).collect()[0]
    assert s.market_count == 1 and s.beat_share == 0.0


def test_lateness_boundary(spark):
    rows, schema = universe_rows(spark, "m1", [0.5, 0.5], [0.5, 0.5], lags=[86400, 86401])
    kept = A.drop_late_bars(spark.createDataFrame(rows, schema)).collect()
    assert len(kept) == 1 and kept[0].released_at - kept[0].observed_at == 86400


def test_history_thresholds(spark):
    legs = table(spark, "prediction_outcomes", [leg("y29", "m29", "Yes"), leg("y30", "m30", "Yes")])
    bars = table(spark, "price_bars",
                 [bar(f"a{i}", "y29", T0 + i * DAY, 0.5) for i in range(29)]
                 + [bar(f"b{i}", "y30", T0 + i * DAY, 0.5) for i in range(30)])
    from tidemark.operators.build import candles, yes_leg

    hist = BT.markets_with_history(yes_leg(candles(bars, legs)), 30).collect()
    assert [(r.market_id, r.n_bars) for r in hist] == [("m30", 30)]


def test_rows_left_after_lateness_decide_membership(spark):
    r15, schema = universe_rows(spark, "m15", [0.5] * 30, [0.5] * 30, lags=[60] * 15 + [10 * DAY] * 15)
    r16, _ = universe_rows(spark, "m16", [0.5] * 30, [0.5] * 30, lags=[60] * 16 + [10 * DAY] * 14)
    m = BT.backtest_metrics(spark.createDataFrame(r15 + r16, schema), sma_window=14).collect()
    assert [(r.market_id, r.n_days) for r in m] == [("m16", 16)]


def test_sweep_rows_equal_separate_runs(spark):
    rows, schema = [], None
    for k in range(6):
        closes = [0.3 + 0.02 * ((i * (k + 3)) % 11) for i in range(40)]
        opens = [0.3 + 0.02 * ((i * (k + 5)) % 7) for i in range(40)]
        r, schema = universe_rows(spark, f"m{k}", opens, closes)
        rows += r
    u = spark.createDataFrame(rows, schema)
    sweep = {r.sma_window: r for r in BT.backtest_window_sweep(u, [3, 7, 20]).collect()}
    for w in (3, 7, 20):
        single = BT.backtest_summary(BT.backtest_metrics(u, w)).collect()[0]
        assert sweep[w].market_count == single.market_count
        assert abs(sweep[w].mean_return - single.mean_return) < 1e-12


def test_calibration_as_of_band_and_bins(spark):
    t = T0 + 10 * DAY
    mk = table(spark, "prediction_markets", [market("a"), market("b"), market("c")])
    legs = table(spark, "prediction_outcomes", [
        leg("ay", "a", "Yes"), leg("an", "a", "No", 1), leg("by", "b", "YES"), leg("bn", "b", "No", 1),
        leg("cy", "c", "yes "), leg("cn", "c", "No", 1),
    ])
    bars = table(spark, "price_bars", [
        bar("a1", "ay", t - DAY, 0.3), bar("a2", "ay", t, 0.5), bar("a3", "ay", t + DAY, 0.9),
        bar("b1", "by", t - DAY, 0.6), bar("b2", "by", t, 0.995),
        bar("c1", "cy", t - DAY, 0.1),
    ])
    res = table(spark, "resolutions", [resolution("ra", "a", t, "ay"), resolution("rb", "b", t, "bn"),
                                       resolution("rc", "c", t, "cn")])
    points = {r.market_id: r for r in A.calibration_points(bars, legs, mk, res).collect()}
    assert set(points) == {"a", "c"}  # b's last close is outside the band; no fallback
    assert points["a"].last_price == 0.5 and points["a"].price_bucket == 0.5 and points["a"].yes_won == 1
    assert points["c"].yes_won == 0
    curve = {r.bin: r.n_markets for r in A.calibration_curve(A.calibration_points(bars, legs, mk, res)).collect()}
    assert curve == {"40-50%": 1, "0-10%": 1}
