"""Approximate queries against exact answers, and the staged-line converter's acceptance rules."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from tidemark.operators import analytics as A
from tidemark.operators import build as B
from tidemark.operators.heavy_hitters import top_instruments
from tidemark.plans import analytics_jobs as J
from tidemark.sources.tables import read_source


def test_approx_distinct_markets_within_bounds(spark, roots):
    root = roots["sf0.1"]
    c = B.candles(read_source(spark, root, "price_bars"), read_source(spark, root, "prediction_outcomes"))
    exact = {r.month: r.unique_markets for r in A.monthly_coverage(c).collect() if r.month}
    for r in A.approx_monthly_distinct_markets(c).collect():
        e = exact[r.month]
        assert abs(r.approx_markets - e) <= (0.05 * e if e >= 100 else 2)


def test_heavy_hitters_cover_every_frequent_instrument(spark, roots):
    trades = read_source(spark, roots["sf0.1"], "trades")
    n = trades.count()
    k = 20
    exact = {r.instrument_id: r["count"] for r in trades.groupBy("instrument_id").count().collect()}
    got = top_instruments(trades, k).collect()
    assert len(got) <= k and [r.rank for r in got] == list(range(1, len(got) + 1))
    ids = {r.instrument_id for r in got}
    assert all(i in ids for i, c in exact.items() if c > n / k)
    assert all(abs(r.approx_trades - exact[r.instrument_id]) <= 0.001 * n for r in got)


def test_approx_return_quantiles_rank_error(spark, roots):
    root = roots["sf0.01"]
    daily = J.backtest_daily_returns(spark, root)
    values = sorted(r.strat_return for r in daily.where(F.col("strat_return").isNotNull()).collect())
    n = len(values)
    for r in J.approx_return_quantiles(spark, root).collect():
        assert r.n == n
        target = math.ceil(r.probability * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1
