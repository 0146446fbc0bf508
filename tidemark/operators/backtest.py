"""Moving-average momentum backtest across all resolved binary markets at once.

Every market's series is one window partition (market_id, ordered by bar
time); signals, returns and the per-market metrics are native window
functions and aggregates, so no bar passes through Python.  Several moving-
average windows are evaluated in the same window operator, which lets a
parameter sweep share one shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators.analytics import BINARY, drop_late_bars
from tidemark.operators.build import candles, yes_leg

# Exact decimal type for comparing a close with the sum of a window of closes.
EXACT = "decimal(26,17)"
TRADING_DAYS = 252


def markets_with_history(yes_candles: DataFrame, min_bars: int = 30) -> DataFrame:
    """Markets with at least `min_bars` Yes candles (counted before any lateness filter)."""
    return (
        yes_candles.groupBy("market_id")
        .agg(F.count(F.lit(1)).alias("n_bars"))
        .where(F.col("n_bars") >= min_bars)
    )


def backtest_universe(price_bars: DataFrame, outcomes: DataFrame, markets: DataFrame,
                      resolutions: DataFrame, min_bars: int = 30) -> DataFrame:
    """Yes candles of resolved binary markets with enough history, one row per
    (candle, resolution), with the market's title and category."""
    yes = yes_leg(candles(price_bars, outcomes))
    binary = markets.where(F.col("market_kind") == BINARY).select("market_id", "title", "category")
    res = resolutions.select("market_id", "resolution_id", "resolved_at").join(binary, "market_id")
    qualified = markets_with_history(yes, min_bars).select("market_id")
    res = res.join(qualified, "market_id", "left_semi")
    rows = yes.join(res, "market_id", "inner")
    return rows.select(
        "market_id", "resolution_id", "title", "category", "resolved_at", "instrument_id",
        "observed_at", "released_at", "open", "high", "low", "close", "volume",
    )


def universe_summary(universe: DataFrame) -> DataFrame:
    return universe.agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.countDistinct("market_id").alias("market_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def _bar_return(open_: Column, next_open: Column, cap: float) -> Column:
    """next_open / open - 1 clipped to ±cap; x/0 gives the cap, 0/0 and no next bar NULL."""
    ratio = next_open / open_ - F.lit(1.0)
    clipped = F.least(F.greatest(ratio, F.lit(-cap)), F.lit(cap))
    return (
        F.when(next_open.isNull() | open_.isNull(), F.lit(None).cast("double"))
        .when((open_ == 0) & (next_open == 0), F.lit(None).cast("double"))
        .when(open_ == 0, F.lit(cap))
        .otherwise(clipped)
    )


def series_window() -> Window:
    """Row order of a market's series: bar time, then open, then close."""
    return Window.partitionBy("market_id").orderBy("observed_at", "open", "close")


def sma_signal(bars: DataFrame, window: int = 14) -> DataFrame:
    """Trailing mean of close (NULL until the frame is full) and the strict long signal."""
    frame = series_window().rowsBetween(-(window - 1), 0)
    exact = F.col("close").cast(EXACT)
    full = F.count("close").over(frame) == window
    return bars.withColumn("sma", F.when(full, F.avg("close").over(frame))).withColumn(
        "signal", F.when(full & (exact * window > F.sum(exact).over(frame)), 1).otherwise(0).cast("int")
    )


def forward_return(bars: DataFrame, cap: float = 0.5) -> DataFrame:
    """Next bar's open over this open, minus one, clipped to ±cap; NULL on the last bar."""
    return bars.withColumn("bar_return", _bar_return(F.col("open"), F.lead("open", 1).over(series_window()), cap))


def strategy_return(bars: DataFrame) -> DataFrame:
    """Previous bar's signal (0 on the first bar) times this bar's forward return."""
    return bars.withColumn("strat_return", F.lag("signal", 1, 0).over(series_window()) * F.col("bar_return"))


def backtest_series(universe: DataFrame, windows: list[int], tolerance: int = 86400,
                    cap: float = 0.5) -> DataFrame:
    """Per market and bar: bar_return and, for each window w, sma_w, signal_w and strat_w.

    Late bars are dropped first; frames count rows, not days.  The long signal
    compares ``close * w`` with the exact decimal sum of the frame, so a run of
    equal closes never signals.  Adds ``n_rows`` (rows kept for the market).
    """
    series = drop_late_bars(universe, tolerance).select("market_id", "title", "category", "observed_at",
                                                        "open", "close")
    order = Window.partitionBy("market_id").orderBy("observed_at", "open", "close")
    whole = Window.partitionBy("market_id")
    cols = [
        F.row_number().over(order).cast("bigint").alias("seq"),
        F.count(F.lit(1)).over(whole).alias("n_rows"),
        _bar_return(F.col("open"), F.lead("open", 1).over(order), cap).alias("bar_return"),
    ]
    # Every window's sum is a difference of one exact running sum, however many windows there are.
    exact = F.col("close").cast(EXACT)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    series = series.select("*", *cols, F.coalesce(F.sum(exact).over(so_far), F.lit(0)).alias("_sum"),
                           F.count("close").over(so_far).alias("_n"))
    signals = []
    for w in windows:
        total = F.col("_sum") - F.coalesce(F.lag("_sum", w).over(order), F.lit(0))
        full = F.col("_n") - F.coalesce(F.lag("_n", w).over(order), F.lit(0)) == w
        sma = F.when(full, total.cast("double") / w)
        signal = F.when(full & (exact * w > total), 1).otherwise(0)
        signals += [sma.alias(f"sma_{w}"), signal.cast("int").alias(f"signal_{w}")]
    out = series.select("*", *signals).drop("_sum", "_n")
    lagged = []
    for w in windows:
        prev = F.lag(f"signal_{w}", 1, 0).over(order)
        lagged += [
            prev.alias(f"held_{w}"),
            (prev * F.col("bar_return")).alias(f"strat_{w}"),
        ]
    return out.select("*", *lagged)


def backtest_daily_returns(universe: DataFrame, sma_window: int = 14, tolerance: int = 86400,
                           cap: float = 0.5) -> DataFrame:
    """Per market and bar: sma, signal, bar_return and strat_return for one window."""
    w = sma_window
    s = backtest_series(universe, [w], tolerance, cap).where(F.col("n_rows") >= w + 2)
    return s.select(
        "market_id", "seq", "observed_at", "open", "close",
        F.col(f"sma_{w}").alias("sma"),
        F.col(f"signal_{w}").alias("signal"),
        "bar_return",
        F.col(f"strat_{w}").alias("strat_return"),
    )


def _metrics_for(w: int) -> list[Column]:
    strat = F.col(f"strat_{w}")
    mean, std = F.avg(strat), F.stddev_samp(strat)
    return [
        F.product(F.lit(1.0) + F.coalesce(strat, F.lit(0.0))).alias(f"cum_{w}"),
        F.sum(F.col(f"held_{w}")).alias(f"long_{w}"),
        F.when(std > 0, mean / std * F.lit(math.sqrt(TRADING_DAYS))).otherwise(F.lit(0.0))
        .alias(f"sharpe_{w}"),
    ]


def backtest_metrics_sweep(universe: DataFrame, windows: list[int], tolerance: int = 86400,
                           cap: float = 0.5) -> DataFrame:
    """Per (sma_window, market): n_days, rounded returns, Sharpe and long days.

    All windows come out of one window pass and one aggregation.
    """
    s = backtest_series(universe, windows, tolerance, cap)
    aggs = [
        F.count(F.lit(1)).alias("n_days"),
        F.max("title").alias("title"),
        F.max("category").alias("category"),
        F.min_by("close", "seq").alias("first_close"),
        F.max_by("close", "seq").alias("last_close"),
    ]
    for w in windows:
        aggs += _metrics_for(w)
    per_market = s.groupBy("market_id").agg(*aggs)
    bnh = F.when(F.col("first_close") != 0, F.col("last_close") / F.col("first_close") - 1)
    rows = F.array(*[
        F.struct(
            F.lit(w).cast("int").alias("sma_window"),
            (F.col(f"cum_{w}") - 1).alias("cumulative_return"),
            F.col(f"sharpe_{w}").alias("sharpe"),
            F.col(f"long_{w}").cast("bigint").alias("n_long_days"),
        )
        for w in windows
    ])
    out = per_market.select(
        "market_id", "title", "category", "n_days", bnh.alias("bnh_raw"),
        F.explode(rows).alias("m"),
    ).where(F.col("n_days") >= F.col("m.sma_window") + 2)
    return out.select(
        F.col("m.sma_window").alias("sma_window"),
        "market_id", "title", "category",
        F.col("n_days").cast("bigint").alias("n_days"),
        C.round_half_even("m.cumulative_return", 4).alias("cumulative_return"),
        C.round_half_even("bnh_raw", 4).alias("bnh_return"),
        C.round_half_even("m.sharpe", 2).alias("sharpe"),
        F.col("m.n_long_days").alias("n_long_days"),
    )


def backtest_metrics(universe: DataFrame, sma_window: int = 14, tolerance: int = 86400,
                     cap: float = 0.5) -> DataFrame:
    """One row of rounded performance metrics per market for one window."""
    return backtest_metrics_sweep(universe, [sma_window], tolerance, cap).drop("sma_window")


def backtest_summary(metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Markets tested, mean return, mean Sharpe and share strictly beating buy-and-hold."""
    beat = F.when(F.col("cumulative_return") > F.col("bnh_return"), 1.0).otherwise(0.0)
    aggs = [
        F.count(F.lit(1)).alias("market_count"),
        F.avg("cumulative_return").alias("mean_return"),
        F.avg("sharpe").alias("mean_sharpe"),
        F.avg(beat).alias("beat_share"),
    ]
    if by:
        return metrics.groupBy(*by).agg(*aggs)
    return metrics.agg(*aggs)


def return_distribution(metrics: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the returns.

    The exact percentile keeps one counter per distinct value; returns are
    rounded to four decimals, which bounds that state.
    """
    r = F.col("cumulative_return")
    q = F.percentile(r, [0.25, 0.5, 0.75])
    agg = metrics.agg(
        F.count(r).alias("n"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"),
        F.min(r).alias("min"), q.alias("q"), F.max(r).alias("max"),
    )
    return agg.select(
        "n",
        C.round_half_even("mean", 4).alias("mean"),
        C.round_half_even("std", 4).alias("std"),
        C.round_half_even("min", 4).alias("min"),
        C.round_half_even(F.col("q")[0], 4).alias("q25"),
        C.round_half_even(F.col("q")[1], 4).alias("q50"),
        C.round_half_even(F.col("q")[2], 4).alias("q75"),
        C.round_half_even("max", 4).alias("max"),
    )


def top_backtests(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k markets with the highest rounded cumulative return (ties by market_id)."""
    top = metrics.orderBy(F.col("cumulative_return").desc(), F.col("market_id").asc()).limit(k)
    w = Window.orderBy(F.col("cumulative_return").desc(), F.col("market_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "market_id", "title", "category", "n_days", "cumulative_return", "bnh_return", "sharpe",
    )


def backtest_window_sweep(universe: DataFrame, windows: list[int] | None = None,
                          tolerance: int = 86400, cap: float = 0.5) -> DataFrame:
    """Headline backtest results for each moving-average window."""
    windows = list(range(5, 31)) if windows is None else list(windows)
    metrics = backtest_metrics_sweep(universe, windows, tolerance, cap)
    every = universe.sparkSession.createDataFrame([(w,) for w in windows], "sma_window int")
    found = backtest_summary(metrics, by=["sma_window"])
    return every.join(found, "sma_window", "left").select(
        "sma_window", F.coalesce("market_count", F.lit(0)).alias("market_count"), "mean_return", "mean_sharpe", "beat_share"
    )


def approx_return_quantiles(daily: DataFrame, probabilities: list[float] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of all non-NULL daily strategy returns, with the exact n."""
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99] if probabilities is None else list(probabilities)
    r = daily.where(F.col("strat_return").isNotNull())
    agg = r.agg(
        F.percentile_approx("strat_return", probs, accuracy).alias("v"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("probability"),
                         F.col("v").alias("value"))
    return agg.select(F.explode(pairs).alias("z"), "n").select(
        F.col("z.probability").alias("probability"), F.col("z.value").alias("value"), "n"
    )
