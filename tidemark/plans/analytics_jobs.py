"""Analytics and backtest jobs over the upstream tables under one root folder.

Each job takes a Spark session and the folder holding the tables, reads them
with declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analytics as A
from tidemark.operators import backtest as BT
from tidemark.operators import build as B
from tidemark.session import configure
from tidemark.sources.tables import Sources

# Default point-in-time cutoff, 2026-01-01 00:00 UTC.
DEFAULT_AS_OF = 1767225600


def _src(spark: SparkSession, root: str) -> Sources:
    configure(spark)
    return Sources(spark, root)


def _released_sources(s: Sources, t: int) -> tuple[DataFrame, DataFrame]:
    """Price bars and resolutions as known at t (bars with NULL released_at dropped)."""
    return A.known_at(s.price_bars, t), A.not_released_after(s.resolutions, t)


# ------------------------------------------------------------------ calibration
def calibration_points(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled binary resolution: the market's last Yes close before resolution, whether Yes won, and its price bucket."""
    s = _src(spark, root)
    return A.calibration_points(s.price_bars, s.prediction_outcomes, s.prediction_markets, s.resolutions)


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """How often Yes won when the last pre-resolution close fell in each ten-point price bin."""
    return A.calibration_curve(calibration_points(spark, root))


def calibration_curve_released(spark: SparkSession, root: str) -> DataFrame:
    """Calibration curve where the last close must already have been released at resolution time."""
    s = _src(spark, root)
    points = A.calibration_points(s.price_bars, s.prediction_outcomes, s.prediction_markets,
                                  s.resolutions, gate="released_at")
    return A.calibration_curve(points)


def point_in_time_calibration(spark: SparkSession, root: str, t: int = DEFAULT_AS_OF) -> DataFrame:
    """Calibration curve as known at t: bars and resolutions released after t are ignored."""
    s = _src(spark, root)
    bars, res = _released_sources(s, t)
    points = A.calibration_points(bars, s.prediction_outcomes, s.prediction_markets, res)
    return A.calibration_curve(points)


def calibration_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Calibration per category: is the market better calibrated in some domains than others?"""
    s = _src(spark, root)
    points = A.calibration_points(s.price_bars, s.prediction_outcomes, s.prediction_markets, s.resolutions)
    return A.calibration_by_category(points, s.prediction_markets)


def resolved_binary_markets(spark: SparkSession, root: str, require_label: bool = False) -> DataFrame:
    """Binary markets paired with each of their resolutions and the winner's label."""
    s = _src(spark, root)
    pairs = A.resolved_binary(s.prediction_markets, s.resolutions, s.prediction_outcomes, require_label)
    return pairs.select("resolution_id", "market_id", "title", "category", "resolved_at",
                        "winning_outcome_label")


def last_close_before_resolution(spark: SparkSession, root: str, gate: str = "observed_at") -> DataFrame:
    """As-of join: each resolved binary market's latest Yes bar at or before its latest resolution."""
    s = _src(spark, root)
    pairs = A.resolved_binary(s.prediction_markets, s.resolutions, s.prediction_outcomes)
    yes = B.yes_leg(B.candles(s.price_bars, s.prediction_outcomes))
    return A.last_close_before_resolution(yes, A.latest_resolution_time(pairs), gate)


def point_in_time_last_price(spark: SparkSession, root: str, t: int = DEFAULT_AS_OF) -> DataFrame:
    """What was known at t: each instrument's latest daily bar among those released by t."""
    s = _src(spark, root)
    return A.point_in_time_last_price(s.price_bars, t)


# ------------------------------------------------------------------ coverage, ranking
def top_markets_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k markets with the largest total volume, with status and volume in millions."""
    s = _src(spark, root)
    return A.top_markets(s.prediction_markets, s.resolutions, k)


def monthly_bar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles and distinct markets per UTC month: how coverage grows over time."""
    s = _src(spark, root)
    return A.monthly_coverage(B.candles(s.price_bars, s.prediction_outcomes))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Months covered, total candles and the peak month of the candle history."""
    return A.coverage_summary(monthly_bar_coverage(spark, root))


def approx_monthly_distinct_markets(spark: SparkSession, root: str) -> DataFrame:
    """Monthly candle counts with HyperLogLog distinct-market estimates, for very large histories."""
    s = _src(spark, root)
    return A.approx_monthly_distinct_markets(B.candles(s.price_bars, s.prediction_outcomes))


def outcomes_by_category(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Yes and No outcomes per category over labelled binary resolutions; the largest categories."""
    s = _src(spark, root)
    return A.outcomes_by_category(s.prediction_markets, s.resolutions, s.prediction_outcomes, k)


def yes_leg_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles of Yes legs, matched by case-insensitive substring."""
    s = _src(spark, root)
    yes = B.yes_leg(B.candles(s.price_bars, s.prediction_outcomes))
    return yes.select("price_bar_id", "instrument_id", "market_id", "label", "observed_at", "close")


def bar_census(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars in all, with a matching leg, and without one."""
    s = _src(spark, root)
    return B.bar_census(s.price_bars, s.prediction_outcomes)


def bar_lateness_by_instrument(spark: SparkSession, root: str, tolerance: int = 86400) -> DataFrame:
    """Per instrument, daily bars on time, late and of unknown lateness under the backtest's rule."""
    s = _src(spark, root)
    bars = B.daily_bars(s.price_bars)
    unknown = F.col("released_at").isNull() | F.col("observed_at").isNull()
    deadline = F.col("observed_at") + F.lit(tolerance)
    return bars.groupBy("instrument_id").agg(
        F.count_if(~unknown & (F.col("released_at") <= deadline)).alias("on_time"),
        F.count_if(~unknown & (F.col("released_at") > deadline)).alias("late"),
        F.count_if(unknown).alias("unknown"),
    )


# ------------------------------------------------------------------ backtest
def _universe(s: Sources, min_bars: int = 30, bars: DataFrame | None = None,
              resolutions: DataFrame | None = None) -> DataFrame:
    return BT.backtest_universe(
        s.price_bars if bars is None else bars, s.prediction_outcomes, s.prediction_markets,
        s.resolutions if resolutions is None else resolutions, min_bars,
    )


def backtest_universe(spark: SparkSession, root: str, min_bars: int = 30) -> DataFrame:
    """Yes candles of resolved binary markets with enough history, one row per candle and resolution."""
    return _universe(_src(spark, root), min_bars)


def markets_with_history(spark: SparkSession, root: str, min_bars: int = 30) -> DataFrame:
    """Markets with at least min_bars Yes daily candles."""
    s = _src(spark, root)
    yes = B.yes_leg(B.candles(s.price_bars, s.prediction_outcomes))
    return BT.markets_with_history(yes, min_bars)


def universe_summary(spark: SparkSession, root: str, min_bars: int = 30) -> DataFrame:
    """Size and time span of the backtest universe."""
    return BT.universe_summary(backtest_universe(spark, root, min_bars))


def backtest_daily_returns(spark: SparkSession, root: str, sma_window: int = 14, min_bars: int = 30,
                           tolerance: int = 86400, cap: float = 0.5) -> DataFrame:
    """Per market and bar: moving average, signal, next-open return and strategy return."""
    return BT.backtest_daily_returns(backtest_universe(spark, root, min_bars), sma_window, tolerance, cap)


def momentum_backtest(spark: SparkSession, root: str, sma_window: int = 14, min_bars: int = 30,
                      tolerance: int = 86400, cap: float = 0.5) -> DataFrame:
    """Moving-average momentum backtest: one row of performance metrics per market."""
    return BT.backtest_metrics(backtest_universe(spark, root, min_bars), sma_window, tolerance, cap)


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Markets tested, mean return, mean Sharpe and share beating buy-and-hold."""
    return BT.backtest_summary(momentum_backtest(spark, root))


def return_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread and quartiles of per-market strategy returns."""
    return BT.return_distribution(momentum_backtest(spark, root))


def top_backtests(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k markets where the momentum strategy earned the most."""
    return BT.top_backtests(momentum_backtest(spark, root), k)


def backtest_window_sweep(spark: SparkSession, root: str, windows: list[int] | None = None) -> DataFrame:
    """Headline backtest results for each moving-average window, computed in one pass."""
    return BT.backtest_window_sweep(backtest_universe(spark, root), windows)


def momentum_backtest_as_of(spark: SparkSession, root: str, t: int = DEFAULT_AS_OF) -> DataFrame:
    """The momentum backtest using only bars and resolutions released by t."""
    s = _src(spark, root)
    bars, res = _released_sources(s, t)
    return BT.backtest_metrics(_universe(s, bars=bars, resolutions=res))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quantiles of all daily strategy returns, with their exact count."""
    return BT.approx_return_quantiles(backtest_daily_returns(spark, root))


# ------------------------------------------------------------------ dimension folds
def market_external_ids(spark: SparkSession, root: str) -> DataFrame:
    """Provider ids folded to one value per market and kind (the greatest), with the number of values seen."""
    s = _src(spark, root)
    return B.external_ids(s.provider_market_ids, "market_id")


def instrument_external_ids(spark: SparkSession, root: str) -> DataFrame:
    """Provider ids folded to one value per instrument and kind (the greatest), with the number of values seen."""
    s = _src(spark, root)
    return B.external_ids(s.provider_instrument_ids, "instrument_id")


def market_outcome_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each market's legs in published order: sort_order (NULL last), then instrument_id."""
    s = _src(spark, root)
    return B.outcome_legs(s.prediction_outcomes)


def first_resolution_per_market(spark: SparkSession, root: str) -> DataFrame:
    """The earliest resolution of each market, which sets its status and embedded record."""
    s = _src(spark, root)
    return B.first_resolution(s.resolutions).select(
        "market_id", "resolution_id", "resolved_at", "winning_outcome_instrument_id", "n_resolutions"
    )


def market_month_keys(spark: SparkSession, root: str) -> DataFrame:
    """Market creation time normalised to UTC, its month folder, and the planned resolution time as text."""
    s = _src(spark, root)
    return B.market_month_keys(s.prediction_markets)


# ------------------------------------------------------------------ trades
def dedupe_trades_global(spark: SparkSession, root: str) -> DataFrame:
    """The trade tape de-duplicated across all months, one row per external key."""
    s = _src(spark, root)
    d = B.dedupe_trades(s.trades, scope="global")
    return d.select("dedupe_key", "trade_id", "instrument_id", "observed_at", "received_at", "copies")


def derived_trade_labels(spark: SparkSession, root: str, prefix: str = B.DERIVED_PREFIX,
                         method: str = B.DERIVATION_METHOD) -> DataFrame:
    """Each trade labelled as a synthetic price mark or a genuine trade by its external id prefix."""
    s = _src(spark, root)
    distinct = s.trades.select("trade_id", "external_trade_id").dropDuplicates(["trade_id"])
    return B.label_derived(distinct, prefix, method)


def genuine_trade_tape(spark: SparkSession, root: str) -> DataFrame:
    """The published trade tape restricted to genuine, non-synthetic trades."""
    s = _src(spark, root)
    tape = B.build_trades(s.trades, s.prediction_outcomes, s.provider_instrument_ids)
    return B.genuine_trades(tape).select(
        "trade_id", "instrument_id", "market_id", "outcome_label", "observed_at", "released_at",
        "price", "size", "side", "external_trade_id",
    )


def approx_top_traded_instruments(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Heavy hitters: the instruments with the most trade rows, from a frequent-items pass."""
    from tidemark.operators.heavy_hitters import top_instruments

    s = _src(spark, root)
    return top_instruments(s.trades, k)


def instrument_daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume-weighted fill price per instrument over the de-duplicated trade tape."""
    s = _src(spark, root)
    tape = B.build_trades(s.trades, s.prediction_outcomes, s.provider_instrument_ids)
    return A.instrument_daily_vwap(tape)


def known_at_trade_tape(spark: SparkSession, root: str, t: int = DEFAULT_AS_OF, venue: str = B.DEFAULT_VENUE, license: dict | None = None,
                        derived_prefix: str = B.DERIVED_PREFIX, derivation_method: str = B.DERIVATION_METHOD) -> DataFrame:
    """The published trade tape as known at t, with the number of trades in each trade's month."""
    s = _src(spark, root)
    known = A.not_released_after(s.trades, t)
    tape = B.build_trades(known, s.prediction_outcomes, s.provider_instrument_ids, venue, license, derived_prefix, derivation_method)
    # The tape has one row per month and key, so counting the keys needs none of its other columns.
    keys = B.with_trade_month(known).select("period", B.dedupe_key(known).alias("key")).distinct()
    return tape.join(keys.groupBy("period").agg(F.count(F.lit(1)).alias("month_trades")), "period").select(*tape.columns, "month_trades")


def trade_candles(spark: SparkSession, root: str, width: int = 3600) -> DataFrame:
    """Hourly candles from the published trade tape, for analyses finer than daily bars."""
    s = _src(spark, root)
    return A.trade_candles(B.dedupe_trades(s.trades), s.prediction_outcomes, width)


def forecast_accuracy_by_horizon(spark: SparkSession, root: str, horizons: tuple[int, ...] = (1, 7, 30, 90)) -> DataFrame:
    """How accurate prices were so many days before resolution, using only prices released by then."""
    s = _src(spark, root)
    pairs = A.resolved_binary(s.prediction_markets, s.resolutions, s.prediction_outcomes, require_label=True)
    return A.forecast_accuracy(pairs, B.yes_leg(B.candles(s.price_bars, s.prediction_outcomes)), list(horizons))
