"""Jobs that follow prices through time: trades against bars, intraday positions, returns at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators import analytics as A
from tidemark.operators import backtest as BT
from tidemark.operators import build as B
from tidemark.operators.quantiles import quantiles, tail_means
from tidemark.operators.timeline import in_blocks, latest_known
from tidemark.session import configure, saved
from tidemark.sources.tables import Sources


def trades_with_last_bar(spark: SparkSession, root: str) -> DataFrame:
    """Each trade of the published tape against the last daily close known when it happened."""
    s = Sources(configure(spark), root)
    tape = B.dedupe_trades(s.trades.select("trade_id", "external_trade_id", "instrument_id", "observed_at", "received_at", "price"))
    bars = B.daily_bars(s.price_bars).where(F.col("observed_at").isNotNull())
    found = latest_known(
        tape.select("trade_id", "instrument_id", "observed_at", "price"), bars, "instrument_id", "observed_at", "released_at",
        prefer=[-F.col("observed_at"), -F.col("released_at"), F.col("price_bar_id")],
        take={"price_bar_id": "price_bar_id", "observed_at": "bar_observed_at", "close": "bar_close"})
    return found.withColumn("move", F.col("price") - F.col("bar_close"))


def yes_candles(s: Sources, width: int) -> DataFrame:
    """Intraday candles of the Yes legs of binary markets that start no later than the market's first resolution."""
    binary = s.prediction_markets.where(F.col("market_kind") == A.BINARY).select("market_id")
    ends = s.resolutions.groupBy("market_id").agg(F.min("resolved_at").alias("resolved_at"))
    rows = A.trade_candles(B.dedupe_trades(s.trades), s.prediction_outcomes, width).where(C.contains_yes("outcome_label"))
    rows = rows.join(binary, "market_id", "left_semi").join(ends, "market_id", "left")
    return rows.select("instrument_id", "market_id", "resolved_at", (F.col("observed_at") - width).alias("start"), "released_at", "open", "close").where(
        F.col("resolved_at").isNull() | (F.col("start") <= F.col("resolved_at")))


def positions(candles: DataFrame, w: int) -> DataFrame:
    """Runs of candles held by the momentum rule, with the way each ends.

    A candle signals if its close is above the mean of the latest ``w`` closes.
    It is held if the latest candle released by its start signals.
    """
    line = Window.partitionBy("instrument_id", "block").orderBy("start")
    exact = F.col("close").cast(BT.EXACT)
    latest = line.rowsBetween(1 - w, 0)
    signal = (F.count("close").over(latest) == w) & (exact * w > F.sum(exact).over(latest))
    signals = in_blocks(candles, "instrument_id", "start", before=w - 1).withColumn("signal", signal).where("own")
    signals = saved(signals.drop("block", "own"), "candle-signals")
    held = latest_known(signals.drop("signal"), signals, "instrument_id", "start", "released_at", [-F.col("start")], {"signal": "held"})
    held = saved(held.withColumn("held", F.coalesce("held", F.lit(False))), "held-candles")

    # A run begins, or has ended, where `held` differs from the candle before.
    changed = F.col("held") != F.lag("held", 1, False).over(line)
    turns = saved(in_blocks(held, "instrument_id", "start", before=1).withColumn("turn", changed).where("own and turn").drop("block", "own", "turn"), "turns")
    after = F.lead(F.struct("start", "open")).over(line)
    runs = in_blocks(turns, "instrument_id", "start", before=0, after=1).withColumn("after", after).where("own and held")
    last = held.groupBy("instrument_id").agg(F.max_by("close", "start").alias("last_close"))
    runs = runs.join(last, "instrument_id")
    ended, resolved = F.col("after").isNotNull(), F.col("resolved_at").isNotNull()
    exit_price = F.when(ended, F.col("after.open")).when(resolved, F.col("last_close"))
    return runs.select(
        "instrument_id", "market_id", F.col("start").alias("entry_at"), F.col("open").alias("entry_price"),
        F.when(ended, F.col("after.start")).otherwise(F.col("resolved_at")).alias("exit_at"), exit_price.alias("exit_price"),
        F.when(ended, "signal").when(resolved, "resolved").otherwise("open").alias("exit_reason"), (exit_price - F.col("open")).alias("profit"))


def momentum_positions(spark: SparkSession, root: str, width: int = 3600, w: int = 14) -> DataFrame:
    """Intraday momentum positions on Yes legs, each with entry, exit and profit, from prices known in time."""
    return positions(saved(yes_candles(Sources(configure(spark), root), width), "yes-candles"), w)


def day_ahead_prices(s: Sources) -> DataFrame:
    """Per resolution of a binary market with a known winner: the last Yes close released a day before, and whether Yes won."""
    pairs = A.resolved_binary(s.prediction_markets, s.resolutions, s.prediction_outcomes, require_label=True).select(
        "resolution_id", "market_id", "released_at", (F.col("resolved_at") - 86400).alias("forecast_at"),
        C.contains_yes("winning_outcome_label").cast("int").alias("yes_won"))
    bars = B.yes_leg(B.candles(s.price_bars, s.prediction_outcomes)).where(F.col("observed_at").isNotNull())
    latest = [-F.col("observed_at"), -F.col("released_at"), F.col("price_bar_id")]
    return latest_known(pairs, bars, "market_id", "forecast_at", "released_at", latest, {"close": "price"}).where(F.col("price").isNotNull())


def walk_forward_forecasts(spark: SparkSession, root: str, bins: int = 20, prior: float = 50.0) -> DataFrame:
    """Day-ahead forecasts that correct the market price by how far off it has been, learnt month by month without lookahead.

    For each month the model is the mean of outcome minus price in each price bin,
    over resolutions released before the month, and shrunk as if ``prior``
    further ones had been priced right.
    """
    place = F.least(F.floor(F.greatest("price", F.lit(0.0)) * bins), F.lit(bins - 1))
    rows = saved(day_ahead_prices(Sources(configure(spark), root)).withColumn("bin", place), "day-ahead-prices")
    # One row per month and bin, so the running sums are small however many markets there are.
    learnt = rows.groupBy(C.month_of_epoch("released_at").alias("month"), "bin").agg(
        F.sum(F.col("yes_won") - F.col("price")).alias("off"), F.count(F.lit(1)).alias("n"))
    asked = rows.select(C.month_of_epoch("forecast_at").alias("month"), "bin").distinct()
    so_far = Window.partitionBy("bin").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    models = asked.join(learnt, ["month", "bin"], "full").select(
        "month", "bin", (F.coalesce(F.sum("off").over(so_far), F.lit(0.0)) / (F.coalesce(F.sum("n").over(so_far), F.lit(0)) + prior)).alias("correction"))
    forecasts = rows.withColumn("month", C.month_of_epoch("forecast_at")).join(models, ["month", "bin"])
    probability = F.least(F.greatest(F.col("price") + F.col("correction"), F.lit(0.0)), F.lit(1.0))
    return forecasts.select("resolution_id", "market_id", "forecast_at", "price", probability.alias("probability"), "yes_won")


def return_risk_by_category(spark: SparkSession, root: str, sma_window: int = 14) -> DataFrame:
    """Exact quantiles of the momentum strategy's daily returns while invested, and the mean of the worst twentieth, per category."""
    s = Sources(configure(spark), root)
    universe = BT.backtest_universe(s.price_bars, s.prediction_outcomes, s.prediction_markets, s.resolutions)
    series = BT.backtest_series(universe, [sma_window]).where(F.col("n_rows") >= sma_window + 2)
    returns = series.where((F.col(f"held_{sma_window}") == 1) & F.col(f"strat_{sma_window}").isNotNull())
    values = saved(returns.select(F.coalesce("category", F.lit("(uncategorized)")).alias("grp"), F.col(f"strat_{sma_window}").alias("value")), "returns")
    shares = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
    found = quantiles(values, list(shares.values())).join(tail_means(values, parts=20), "grp")
    return found.select(F.col("grp").alias("category"), F.col("n").alias("n_returns"),
                        *[F.col("q")[p].alias(name) for name, p in shares.items()], F.col("tail_mean").alias("worst_mean"))
