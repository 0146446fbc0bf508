"""Builders of the published tables from the upstream tables.

Dimension lookups (legs, provider ids, resolutions) are plain joins: Spark
broadcasts them while they are small and switches to a shuffle join when they
grow, so no side is forced into memory.  Picks of one row per key are
aggregations of ``min(struct(...))`` rather than ranking windows, so a hot key
is pre-aggregated map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.schemas import LICENSE_TYPE

DAILY_PERIOD = "1 day"
PUBLISHED_DAILY_PERIOD = "1d"
DERIVED_PREFIX = "mark-"
DERIVATION_METHOD = "price_change_marks"
DEFAULT_VENUE = "venue_a"
DEFAULT_LICENSE = {
    "usage_rights": "attribution_required",
    "redistribution_allowed": "with_attribution",
    "attribution_required": True,
    "attribution_text": "Prediction-market history, venue_a",
    "commercial_use_allowed": False,
}


def license_column(license: dict | None = None) -> Column:
    """The license block as a struct literal of the declared type."""
    lic = dict(DEFAULT_LICENSE if license is None else license)
    return F.struct(
        *[F.lit(lic.get(f.name)).cast(f.dataType).alias(f.name) for f in LICENSE_TYPE.fields]
    )


def license_json(license: dict | None = None) -> Column:
    return C.to_json_text(license_column(license))


def stamp_provenance(df: DataFrame, venue: str = DEFAULT_VENUE, license: dict | None = None,
                     derived: bool | None = False) -> DataFrame:
    """Add the venue, the license block as JSON text and, unless None, a constant derived flag."""
    out = df.withColumn("venue", F.lit(venue)).withColumn("license", license_json(license))
    return out if derived is None else out.withColumn("derived", F.lit(derived))


def encode_json_columns(df: DataFrame) -> DataFrame:
    """Turn every map, array and struct column into JSON text, keeping NULL fields.

    A NULL value stays NULL.
    """
    from pyspark.sql.types import ArrayType, MapType, StructType

    return df.select(*[
        C.to_json_text(f.name).alias(f.name)
        if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to a published table's declared schema.

    Numeric text is parsed; values that do not parse, and missing columns,
    become NULL rather than failing the job.  Nested columns are encoded as
    JSON text first.
    """
    from tidemark.schemas import PUBLISHED_SCHEMAS

    encoded = encode_json_columns(df)
    present = set(encoded.columns)
    return encoded.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in PUBLISHED_SCHEMAS[table].fields
    ])


# ------------------------------------------------------------------ candles
def daily_bars(price_bars: DataFrame) -> DataFrame:
    """Bars whose period is exactly '1 day'."""
    return price_bars.where(F.col("bar_period") == DAILY_PERIOD)


def candles(price_bars: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Daily bars matched to a leg, with the leg's market_id and label.

    Bars whose instrument is not a known leg are dropped; verbatim repeats stay.
    """
    legs = outcomes.select("instrument_id", "market_id", "label")
    return daily_bars(price_bars).join(legs, "instrument_id", "inner")


def yes_leg(candle_rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Candles of legs whose label contains 'yes' in any case."""
    return candle_rows.where(C.contains_yes(label_col))


def bar_census(price_bars: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Three counts of daily bars: all, with a matching leg, without one."""
    legs = outcomes.select("instrument_id").distinct().withColumn("_leg", F.lit(True))
    flagged = daily_bars(price_bars).select("instrument_id").join(legs, "instrument_id", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("all_daily_bars"),
        F.count("_leg").alias("with_outcome"),
    ).withColumn("without_outcome", F.col("all_daily_bars") - F.col("with_outcome"))
    return counts.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("label"), F.col(n).cast("bigint").alias("cnt"))
                for n in ("all_daily_bars", "with_outcome", "without_outcome")
            ])
        ).alias("r")
    ).select("r.*")


# ------------------------------------------------------------------ provider ids
def external_ids(ids: DataFrame, key: str) -> DataFrame:
    """One row per (key, kind): the greatest value and how many distinct values were seen."""
    return ids.groupBy(key, "external_id_kind").agg(
        F.max("external_id_value").alias("external_id_value"),
        F.countDistinct("external_id_value").alias("n_values"),
    )


def external_ids_map(ids: DataFrame, key: str) -> DataFrame:
    """One map per key from kind to its greatest value."""
    folded = ids.groupBy(key, "external_id_kind").agg(F.max("external_id_value").alias("v"))
    return folded.groupBy(key).agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col("external_id_kind"), F.col("v"))))
        ).alias("external_ids")
    )


def with_external_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Left-join the id map of each key, '{}' when a key has none, as JSON text."""
    m = external_ids_map(ids, key)
    joined = df.join(m, key, "left")
    return joined.withColumn(
        "external_ids",
        F.coalesce(C.to_json_text("external_ids"), F.lit("{}")),
    )


# ------------------------------------------------------------------ legs
def outcome_legs(outcomes: DataFrame) -> DataFrame:
    """Legs of every market, numbered by sort_order (NULL last), then instrument_id."""
    legs = outcomes.groupBy("market_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("sort_order").isNull().alias("o_null"),
                    F.col("sort_order").alias("o"),
                    F.col("instrument_id"),
                    F.col("label"),
                    F.col("payoff_on_resolve"),
                )
            )
        ).alias("legs")
    )
    return legs.select(
        "market_id", F.posexplode("legs").alias("pos", "leg")
    ).select(
        "market_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("leg.instrument_id").alias("instrument_id"),
        F.col("leg.label").alias("label"),
        F.col("leg.payoff_on_resolve").alias("payoff_on_resolve"),
        F.col("leg.o").alias("sort_order"),
    )


def legs_array(outcomes: DataFrame) -> DataFrame:
    """market_id and its ordered array of leg structs, as embedded in a market record."""
    sorted_legs = outcomes.groupBy("market_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("sort_order").isNull().alias("o_null"),
                    F.col("sort_order").alias("o"),
                    F.col("instrument_id"),
                    F.col("label"),
                    F.col("payoff_on_resolve"),
                )
            )
        ).alias("legs")
    )
    return sorted_legs.select(
        "market_id",
        F.transform(
            "legs",
            lambda x: F.struct(
                x["instrument_id"].alias("instrument_id"),
                x["label"].alias("label"),
                x["payoff_on_resolve"].alias("payoff_on_resolve"),
                x["o"].alias("sort_order"),
            ),
        ).alias("outcomes"),
    )


# ------------------------------------------------------------------ resolutions
def first_resolution(resolutions: DataFrame) -> DataFrame:
    """Earliest (resolved_at, resolution_id) resolution per market, with its count."""
    other = [c for c in resolutions.columns if c not in ("resolved_at", "resolution_id", "market_id")]
    picked = resolutions.groupBy("market_id").agg(
        F.min(F.struct("resolved_at", "resolution_id", *other)).alias("r"),
        F.count(F.lit(1)).alias("n_resolutions"),
    )
    return picked.select("market_id", "r.*", "n_resolutions")


# ------------------------------------------------------------------ trades
def dedupe_key(df: DataFrame) -> Column:
    return F.coalesce(F.col("external_trade_id"), F.col("trade_id"))


def dedupe_trades(trades: DataFrame, scope: str = "month") -> DataFrame:
    """One trade per external key, per UTC month (default) or over the whole tape.

    The kept row has the earliest received_at, then the smallest trade_id;
    rows that share a trade_id are verbatim copies, so the pick is exact.
    Adds ``dedupe_key``, ``copies`` and, for monthly scope, ``period``.
    """
    if scope not in ("month", "global"):
        raise ValueError(f"scope must be 'month' or 'global', not {scope!r}")
    keyed = trades.withColumn("dedupe_key", dedupe_key(trades))
    groups = ["dedupe_key"]
    if scope == "month":
        keyed = with_trade_month(keyed)
        groups = ["period", "dedupe_key"]
    rest = [c for c in trades.columns if c not in ("received_at", "trade_id")]
    picked = keyed.groupBy(*groups).agg(
        F.min(
            F.struct(
                F.col("received_at").isNull().alias("_rn"), "received_at", "trade_id", *rest
            )
        ).alias("t"),
        F.count(F.lit(1)).alias("copies"),
    )
    return picked.select(*groups, *[F.col(f"t.{c}").alias(c) for c in trades.columns], "copies")


def with_trade_month(trades: DataFrame) -> DataFrame:
    """Add the UTC month a trade is filed under."""
    return trades.withColumn("period", C.period_or_epoch(C.month_of_epoch("observed_at")))


def label_derived(trades: DataFrame, prefix: str = DERIVED_PREFIX,
                  method: str = DERIVATION_METHOD) -> DataFrame:
    """Flag synthetic price marks by the external id prefix (case-sensitive)."""
    derived = F.coalesce(F.col("external_trade_id").startswith(prefix), F.lit(False))
    return trades.withColumn("derived", derived).withColumn(
        "derivation_method", F.when(derived, F.lit(method)).cast("string")
    )


def genuine_trades(trades: DataFrame) -> DataFrame:
    """Trades that are not synthetic price marks."""
    return trades.where(~F.col("derived"))


# ------------------------------------------------------------------ table builders
def build_markets(markets: DataFrame, outcomes: DataFrame, resolutions: DataFrame,
                  market_ids: DataFrame, venue: str = DEFAULT_VENUE,
                  license: dict | None = None) -> DataFrame:
    """Published market records with embedded ids, legs and earliest resolution."""
    first = first_resolution(resolutions).select(
        "market_id",
        F.struct(
            F.col("resolution_id"),
            C.iso_utc_of_epoch("resolved_at").alias("resolved_at"),
            C.iso_utc_of_epoch("released_at").alias("released_at"),
            C.iso_utc_of_epoch("received_at").alias("received_at"),
            F.col("winning_outcome_instrument_id"),
            F.col("resolution_source"),
            F.col("evidence_uri"),
            F.col("schema_version"),
            F.col("normalizer_version"),
        ).alias("res"),
    )
    legs = legs_array(outcomes)
    out = with_external_ids(markets, market_ids, "market_id")
    out = out.join(legs, "market_id", "left").join(first, "market_id", "left")
    out = stamp_provenance(out, venue, license)
    planned = F.when(F.col("resolves_at_planned") != 0, C.iso_utc_of_epoch("resolves_at_planned"))
    return out.select(
        "market_id", "venue", "title", "category", "market_kind",
        F.when(F.col("res").isNotNull(), F.lit("resolved")).otherwise(F.lit("open")).alias("status"),
        "resolution_rule",
        planned.alias("resolves_at_planned"),
        "created_at",
        "total_volume_usd", "derived", "external_ids",
        F.coalesce(C.to_json_text("outcomes"), F.lit("[]")).alias("outcomes"),
        "license",
        C.to_json_text("res").alias("resolution"),
        C.period_or_epoch(C.month_of_iso("created_at")).alias("period"),
    )


def build_outcomes(outcomes: DataFrame, markets: DataFrame, venue: str = DEFAULT_VENUE,
                   license: dict | None = None) -> DataFrame:
    """Published legs, each filed under its market's creation month (1970-01 for orphans)."""
    created = markets.select("market_id", C.month_of_iso("created_at").alias("_m"))
    out = stamp_provenance(outcomes.join(created, "market_id", "left"), venue, license)
    return out.select(
        "instrument_id", "market_id", "venue", "label", "payoff_on_resolve", "derived", "sort_order",
        "license",
        C.period_or_epoch(F.col("_m")).alias("period"),
    )


def build_candles(price_bars: DataFrame, outcomes: DataFrame, instrument_ids: DataFrame,
                  venue: str = DEFAULT_VENUE, license: dict | None = None) -> DataFrame:
    """Published daily candles: daily bars of known legs with market, label and ids."""
    legs = outcomes.select("instrument_id", "market_id", F.col("label").alias("outcome_label"))
    bars = daily_bars(price_bars).join(legs, "instrument_id", "inner")
    bars = stamp_provenance(with_external_ids(bars, instrument_ids, "instrument_id"), venue, license)
    return bars.select(
        "instrument_id", "market_id", "outcome_label", "venue",
        F.lit(PUBLISHED_DAILY_PERIOD).alias("bar_period"),
        "currency",
        F.lit(None).cast("string").alias("derivation_method"),
        "normalizer_version", "manifest_id",
        "observed_at", "source_timestamp", "received_at", "released_at",
        "open", "high", "low", "close", "volume", "derived", "schema_version", "external_ids", "license",
        C.period_or_epoch(C.month_of_epoch("observed_at")).alias("period"),
    )


def build_resolutions(resolutions: DataFrame, outcomes: DataFrame, market_ids: DataFrame,
                      venue: str = DEFAULT_VENUE, license: dict | None = None) -> DataFrame:
    """Published settlement events with the winner's label and the market's ids."""
    winners = outcomes.select(
        F.col("instrument_id").alias("winning_outcome_instrument_id"),
        F.col("label").alias("winning_outcome_label"),
    )
    out = resolutions.join(winners, "winning_outcome_instrument_id", "left")
    out = stamp_provenance(with_external_ids(out, market_ids, "market_id"), venue, license, derived=None)
    return out.select(
        "resolution_id", "market_id", "venue", "winning_outcome_instrument_id", "winning_outcome_label",
        "resolution_source", "evidence_uri", "normalizer_version", "manifest_id",
        "resolved_at", "released_at", "received_at", "schema_version", "external_ids", "license",
        C.period_or_epoch(C.month_of_epoch("resolved_at")).alias("period"),
    )


def build_trades(trades: DataFrame, outcomes: DataFrame, instrument_ids: DataFrame,
                 venue: str = DEFAULT_VENUE, license: dict | None = None,
                 prefix: str = DERIVED_PREFIX, method: str = DERIVATION_METHOD) -> DataFrame:
    """Published trade tape: de-duplicated per month first, then enriched and labelled.

    Trades of unknown instruments are kept with NULL market and label.
    """
    deduped = dedupe_trades(trades, scope="month").drop("dedupe_key", "copies")
    return published_trades(deduped, outcomes, instrument_ids, venue, license, prefix, method)


def published_trades(trades: DataFrame, outcomes: DataFrame, instrument_ids: DataFrame,
                     venue: str = DEFAULT_VENUE, license: dict | None = None,
                     prefix: str = DERIVED_PREFIX, method: str = DERIVATION_METHOD) -> DataFrame:
    """Trades with a period, enriched with market, label and ids, as published."""
    legs = outcomes.select("instrument_id", "market_id", F.col("label").alias("outcome_label"))
    out = trades.join(legs, "instrument_id", "left")
    out = with_external_ids(out, instrument_ids, "instrument_id")
    out = stamp_provenance(label_derived(out, prefix, method), venue, license, derived=None)
    return out.select(
        "trade_id", "instrument_id", "market_id", "outcome_label", "venue", "side", "external_trade_id", "currency", "derivation_method",
        "normalizer_version", "manifest_id",
        "observed_at", "source_timestamp", "received_at", "released_at",
        "price", "size", "derived", "schema_version", "external_ids", "license", "period",
    )


def market_month_keys(markets: DataFrame) -> DataFrame:
    """UTC creation instant, its month folder and the planned resolution time as text."""
    return markets.select(
        "market_id",
        C.iso_utc_of_iso("created_at").alias("created_utc"),
        C.period_or_epoch(C.month_of_iso("created_at")).alias("period"),
        F.when(F.col("resolves_at_planned") != 0, C.iso_utc_of_epoch("resolves_at_planned"))
        .alias("planned_utc"),
    )
