"""Market analytics: calibration, coverage, volume ranking, category outcomes and
point-in-time views.

One-row-per-key picks (the as-of join's last bar, the latest released bar) are
``min(struct(...))`` aggregations: they combine map-side, so even a market or
instrument holding a third of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators.build import candles, yes_leg
from tidemark.operators.timeline import in_blocks, latest_known
from tidemark.session import saved

BINARY = "binary"


def known_at(facts: DataFrame, t: int) -> DataFrame:
    """Point-in-time view: facts already released at time t (NULL never qualifies)."""
    return facts.where(F.col("released_at") <= F.lit(t))


def not_released_after(facts: DataFrame, t: int) -> DataFrame:
    """Facts without those released after t; where the release time is unknown they stay."""
    return facts.where(F.col("released_at").isNull() | (F.col("released_at") <= F.lit(t)))


def drop_late_bars(bars: DataFrame, tolerance: int = 86400) -> DataFrame:
    """Bars released within `tolerance` seconds of their bar time (NULL dropped)."""
    return bars.where(F.col("released_at") <= F.col("observed_at") + F.lit(tolerance))


def resolved_binary(markets: DataFrame, resolutions: DataFrame, outcomes: DataFrame,
                    require_label: bool = False) -> DataFrame:
    """Binary markets paired with each of their resolutions and the winner's label."""
    binary = markets.where(F.col("market_kind") == BINARY).select("market_id", "title", "category")
    winners = outcomes.select(
        F.col("instrument_id").alias("winning_outcome_instrument_id"),
        F.col("label").alias("winning_outcome_label"),
    )
    pairs = resolutions.select(
        "resolution_id", "market_id", "resolved_at", "released_at",
        "winning_outcome_instrument_id",
    ).join(binary, "market_id", "inner")
    pairs = pairs.join(winners, "winning_outcome_instrument_id", "inner" if require_label else "left")
    return pairs


def last_close_before_resolution(yes_candles: DataFrame, horizon: DataFrame,
                                 gate: str = "observed_at") -> DataFrame:
    """As-of join: per market, the latest Yes candle whose gate time is <= the market's t.

    `horizon` holds ``market_id, resolved_at`` (one t per market).  Ties on
    observed_at go to the smallest instrument_id.
    """
    if gate not in ("observed_at", "released_at"):
        raise ValueError("gate must be 'observed_at' or 'released_at'")
    joined = yes_candles.select(
        "market_id", "instrument_id", "observed_at", "released_at", "close"
    ).join(horizon, "market_id", "inner")
    eligible = joined.where(F.col(gate).isNotNull() & (F.col(gate) <= F.col("resolved_at")))
    picked = eligible.groupBy("market_id").agg(
        F.min(
            F.struct(
                F.col("observed_at").isNull().alias("_null"),
                (-F.col("observed_at")).alias("_neg"),
                "instrument_id", "observed_at", "released_at", "close", "resolved_at",
            )
        ).alias("b")
    )
    return picked.select(
        "market_id", "b.instrument_id", "b.observed_at", "b.released_at", "b.close",
        "b.resolved_at",
    )


def latest_resolution_time(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("market_id").agg(F.max("resolved_at").alias("resolved_at"))


def calibration_points(price_bars: DataFrame, outcomes: DataFrame, markets: DataFrame,
                       resolutions: DataFrame, gate: str = "observed_at",
                       lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Per labelled binary resolution: the market's last Yes close, yes_won and bucket.

    The price band applies after the last bar is picked, so a market whose last
    close is outside it is dropped rather than falling back to an earlier bar.
    """
    pairs = resolved_binary(markets, resolutions, outcomes, require_label=True)
    yes = yes_leg(candles(price_bars, outcomes))
    last = last_close_before_resolution(yes, latest_resolution_time(pairs), gate)
    points = pairs.join(last.select("market_id", F.col("close").alias("last_price")), "market_id")
    points = points.where(F.col("last_price").between(lo, hi))
    return points.select(
        "market_id", "resolution_id", "last_price",
        C.contains_yes("winning_outcome_label").cast("int").alias("yes_won"),
        C.price_bucket("last_price").alias("price_bucket"),
    )


def calibration_curve(points: DataFrame) -> DataFrame:
    """Per non-empty ten-point bin: pairs, share where Yes won, mean last price."""
    return (
        points.withColumn("bin", C.price_bin("last_price"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n_markets"),
            F.avg(F.col("yes_won").cast("double")).alias("yes_rate"),
            F.avg("last_price").alias("avg_price"),
        )
    )


def calibration_by_category(points: DataFrame, markets: DataFrame) -> DataFrame:
    """Calibration curve per market category (NULL as '(uncategorized)')."""
    cats = markets.select(
        "market_id", F.coalesce(F.col("category"), F.lit("(uncategorized)")).alias("category")
    )
    return (
        points.join(cats, "market_id", "inner")
        .withColumn("bin", C.price_bin("last_price"))
        .where(F.col("bin").isNotNull())
        .groupBy("category", "bin")
        .agg(
            F.count(F.lit(1)).alias("n_markets"),
            F.avg(F.col("yes_won").cast("double")).alias("yes_rate"),
            F.avg("last_price").alias("avg_price"),
        )
    )


def top_markets(markets: DataFrame, resolutions: DataFrame, k: int = 10, digits: int = 2,
                keep_null: bool = False) -> DataFrame:
    """The k markets with the largest total volume.

    NULL volumes are excluded, or with `keep_null` ranked after every known volume.
    """
    resolved = resolutions.select("market_id").distinct().withColumn("_res", F.lit(True))
    order = [F.col("total_volume_usd").desc_nulls_last(), F.col("market_id").asc()]
    candidates = markets if keep_null else markets.where(F.col("total_volume_usd").isNotNull())
    ranked = (
        candidates.select("market_id", "title", "category", "total_volume_usd")
        .orderBy(*order)
        .limit(k)
    )
    out = ranked.join(resolved, "market_id", "left")
    w = Window.orderBy(*order)
    return out.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "market_id", "title", "category",
        F.when(F.col("_res"), F.lit("resolved")).otherwise(F.lit("open")).alias("status"),
        C.round_half_away(F.col("total_volume_usd") / 1e6, digits).alias("volume_m_usd"),
    )


def monthly_coverage(candle_rows: DataFrame) -> DataFrame:
    """Per UTC month of observed_at: candles and distinct markets (NULL month kept)."""
    return (
        candle_rows.withColumn("month", C.month_of_epoch("observed_at"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("bar_count"),
            F.countDistinct("market_id").alias("unique_markets"),
        )
    )


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Months covered, total candles and the peak month (earliest on a tie)."""
    c = coverage.where(F.col("month").isNotNull())
    agg = c.agg(
        F.count(F.lit(1)).alias("month_count"),
        F.sum("bar_count").cast("bigint").alias("total_bars"),
        F.min(F.struct((-F.col("bar_count")).alias("neg"), F.col("month"), F.col("bar_count"))).alias("p"),
    )
    return agg.select(
        "month_count",
        F.coalesce("total_bars", F.lit(0).cast("bigint")).alias("total_bars"),
        F.col("p.month").alias("peak_month"),
        F.col("p.bar_count").cast("bigint").alias("peak_bars"),
    )


def outcomes_by_category(markets: DataFrame, resolutions: DataFrame, outcomes: DataFrame,
                         k: int = 15) -> DataFrame:
    """Yes and No counts per category over labelled binary resolutions; top k."""
    pairs = resolved_binary(markets, resolutions, outcomes, require_label=True)
    label = F.col("winning_outcome_label")
    agg = (
        pairs.withColumn("category", F.coalesce(F.col("category"), F.lit("(uncategorized)")))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("resolved_markets"),
            F.count_if(C.contains_yes(label)).alias("yes_count"),
            F.count_if(C.contains_no(label)).alias("no_count"),
        )
    )
    agg = agg.withColumn(
        "yes_pct",
        C.round_half_away(100.0 * F.col("yes_count") / F.col("resolved_markets"), 1),
    )
    return agg.orderBy(F.col("resolved_markets").desc(), F.col("category").asc()).limit(k).select(
        "category",
        F.col("resolved_markets").cast("bigint"),
        F.col("yes_count").cast("bigint"),
        F.col("no_count").cast("bigint"),
        "yes_pct",
    )


def point_in_time_last_price(price_bars: DataFrame, t: int) -> DataFrame:
    """Each instrument's latest daily bar among those released by t.

    Ties on observed_at go to the greatest released_at, then the smallest
    price_bar_id.
    """
    known = known_at(
        price_bars.where((F.col("bar_period") == "1 day") & F.col("observed_at").isNotNull()), t
    )
    picked = known.groupBy("instrument_id").agg(
        F.min(
            F.struct(
                (-F.col("observed_at")).alias("a"), (-F.col("released_at")).alias("b"),
                "price_bar_id", "observed_at", "released_at", "close",
            )
        ).alias("r")
    )
    return picked.select("instrument_id", "r.price_bar_id", "r.observed_at", "r.released_at", "r.close")


def approx_monthly_distinct_markets(candle_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact candle counts and HyperLogLog distinct-market estimates per month."""
    return (
        candle_rows.where(F.col("observed_at").isNotNull())
        .withColumn("month", C.month_of_epoch("observed_at"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("bar_count"),
            F.approx_count_distinct("market_id", rsd).alias("approx_markets"),
        )
    )


def instrument_daily_vwap(published_trades: DataFrame, t: int | None = None) -> DataFrame:
    """Per instrument and UTC day: genuine fills with a positive size, their volume and VWAP.

    Synthetic price marks carry no size and are excluded.  With `t`, only trades
    released by t count, so the figures are what was known at t.
    """
    fills = genuine_fills(published_trades)
    if t is not None:
        fills = known_at(fills, t)
    return fills.groupBy(
        "instrument_id", F.date_format(F.timestamp_seconds("observed_at"), "yyyy-MM-dd").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.sum("size").alias("volume"),
        (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
    )


def genuine_fills(published_trades: DataFrame) -> DataFrame:
    return published_trades.where(
        ~F.col("derived") & (F.col("size") > 0) & F.col("observed_at").isNotNull()
    )


def forecast_accuracy(pairs: DataFrame, yes_candles: DataFrame, horizons: list[int]) -> DataFrame:
    """Brier score of the last price known so many days before resolution, per horizon.

    All horizons come from one pass over the candles of each resolution: one
    conditional pick per horizon, combined before the shuffle.
    """
    def forecast(days: int):
        latest_first = F.struct((-F.col("observed_at")).alias("a"), (-F.col("released_at")).alias("b"), "price_bar_id", "close")
        known = F.col("released_at") <= F.col("resolved_at") - 86400 * days
        return F.min(F.when(known & F.col("observed_at").isNotNull(), latest_first)).getField("close")

    won = C.contains_yes("winning_outcome_label").cast("double").alias("yes_won")
    bars = yes_candles.select("market_id", "price_bar_id", "observed_at", "released_at", "close")
    picked = pairs.select("resolution_id", "market_id", "resolved_at", won).join(bars, "market_id").groupBy("resolution_id", "yes_won").agg(
        F.array(*[F.struct(F.lit(days).alias("horizon_days"), forecast(days).alias("price")) for days in horizons]).alias("forecasts"))
    made = picked.select("yes_won", F.explode("forecasts").alias("f")).select("yes_won", "f.*").where(F.col("price").isNotNull())
    scores = made.groupBy("horizon_days").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.pow(F.col("price") - F.col("yes_won"), 2)).alias("brier"),
        F.avg("price").alias("avg_price"), F.avg("yes_won").alias("yes_rate"))
    every = pairs.sparkSession.createDataFrame([(days,) for days in horizons], "horizon_days int")
    return every.join(scores, "horizon_days", "left").fillna(0, ["n_forecasts"])


def trade_candles(tape: DataFrame, outcomes: DataFrame, width: int) -> DataFrame:
    """Candles of `width` seconds per instrument, and the earliest time each may be used."""
    end = F.col("observed_at") - F.pmod("observed_at", F.lit(width)) + width
    order = F.struct("observed_at", "trade_id")
    bars = tape.groupBy("instrument_id", end.alias("end")).agg(
        F.max("released_at").alias("last_release"), F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"), F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"))
    legs = outcomes.select("instrument_id", "market_id", F.col("label").alias("outcome_label"))
    return bars.join(legs, "instrument_id", "left").select(
        "instrument_id", "market_id", "outcome_label", F.col("end").alias("observed_at"),
        F.greatest("end", "last_release").alias("released_at"), "open", "high", "low", "close", "volume", "trade_count")


def price_bursts(tape: DataFrame, gap: int, min_move: float) -> DataFrame:
    """Runs of an instrument's trades at most `gap` seconds apart whose first and last price differ by `min_move` or more."""
    # Trades of the same second are in the same burst, so each second is one row.
    seconds = saved(tape.groupBy("instrument_id", "observed_at").agg(
        F.min_by("price", "trade_id").alias("first"), F.max_by("price", "trade_id").alias("last"), F.count(F.lit(1)).alias("n")), "traded-seconds")
    before = F.lag("observed_at").over(Window.partitionBy("instrument_id", "block").orderBy("observed_at"))
    begins = in_blocks(seconds, "instrument_id", "observed_at", before=1).withColumn("before", before).where(
        F.col("own") & (F.col("before").isNull() | (F.col("observed_at") - F.col("before") > gap)))
    placed = latest_known(seconds, begins, "instrument_id", "observed_at", "observed_at", [-F.col("observed_at")], {"observed_at": "started_at"})
    bursts = placed.groupBy("instrument_id", "started_at").agg(
        F.max("observed_at").alias("ended_at"), F.min_by("first", "observed_at").alias("first_price"),
        F.max_by("last", "observed_at").alias("last_price"), F.sum("n").alias("trade_count"))
    exact = "decimal(26,17)"  # so that a move of exactly the least size counts
    return bursts.where(F.abs(F.col("last_price").cast(exact) - F.col("first_price").cast(exact)) >= F.lit(str(min_move)).cast(exact))
