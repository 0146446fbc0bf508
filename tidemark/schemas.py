"""Declared schemas of the upstream source tables and the published tables.

Every read uses one of these schemas; nothing is inferred.  Published column
order is by type group: strings, epoch seconds, doubles, booleans, integers and
JSON text, each group in the order listed here.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

S, L, D, B, I = StringType(), LongType(), DoubleType(), BooleanType(), IntegerType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- upstream tables
SOURCE_SCHEMAS: dict[str, StructType] = {
    "prediction_markets": _struct(
        ("market_id", S), ("title", S), ("category", S), ("market_kind", S),
        ("resolution_rule", S), ("resolves_at_planned", L), ("total_volume_usd", D),
        ("created_at", S), ("natural_id", S),
    ),
    "prediction_outcomes": _struct(
        ("instrument_id", S), ("market_id", S), ("label", S),
        ("payoff_on_resolve", D), ("sort_order", I),
    ),
    "provider_market_ids": _struct(
        ("market_id", S), ("external_id_kind", S), ("external_id_value", S),
    ),
    "provider_instrument_ids": _struct(
        ("instrument_id", S), ("external_id_kind", S), ("external_id_value", S),
    ),
    "price_bars": _struct(
        ("price_bar_id", S), ("instrument_id", S), ("observed_at", L),
        ("source_timestamp", L), ("received_at", L), ("released_at", L),
        ("bar_period", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("volume", D), ("currency", S), ("manifest_id", S), ("schema_version", I),
        ("normalizer_version", S),
    ),
    "resolutions": _struct(
        ("resolution_id", S), ("market_id", S), ("resolved_at", L), ("released_at", L),
        ("received_at", L), ("winning_outcome_instrument_id", S), ("resolution_source", S),
        ("evidence_uri", S), ("schema_version", I), ("normalizer_version", S),
        ("manifest_id", S),
    ),
    "trades": _struct(
        ("trade_id", S), ("instrument_id", S), ("observed_at", L), ("source_timestamp", L),
        ("received_at", L), ("released_at", L), ("price", D), ("size", D), ("side", S),
        ("external_trade_id", S), ("currency", S), ("manifest_id", S),
        ("schema_version", I), ("normalizer_version", S),
    ),
    "staged_lines": _struct(("source_file", S), ("line_no", L), ("line", S)),
    "release_files": _struct(
        ("path", S), ("table_name", S), ("period", S), ("sha256", S),
        ("size_bytes", L), ("row_count", L),
    ),
}

SOURCE_TABLES = list(SOURCE_SCHEMAS)

# ---------------------------------------------------------------- nested values
LICENSE_TYPE = _struct(
    ("usage_rights", S), ("redistribution_allowed", S), ("attribution_required", B),
    ("attribution_text", S), ("commercial_use_allowed", B),
)
LEG_TYPE = _struct(
    ("instrument_id", S), ("label", S), ("payoff_on_resolve", D), ("sort_order", I),
)
RESOLUTION_TYPE = _struct(
    ("resolution_id", S), ("resolved_at", S), ("released_at", S), ("received_at", S),
    ("winning_outcome_instrument_id", S), ("resolution_source", S), ("evidence_uri", S),
    ("schema_version", I), ("normalizer_version", S),
)
EXTERNAL_IDS_TYPE = MapType(S, S)
LEGS_TYPE = ArrayType(LEG_TYPE)

# Nested type of each JSON text column, used when staged JSON is parsed.
JSON_COLUMN_TYPES = {
    "external_ids": EXTERNAL_IDS_TYPE,
    "outcomes": LEGS_TYPE,
    "license": LICENSE_TYPE,
    "resolution": RESOLUTION_TYPE,
}

# ---------------------------------------------------------------- published tables
PUBLISHED_SCHEMAS: dict[str, StructType] = {
    "markets": _struct(
        ("market_id", S), ("venue", S), ("title", S), ("category", S), ("market_kind", S),
        ("status", S), ("resolution_rule", S), ("resolves_at_planned", S), ("created_at", S),
        ("total_volume_usd", D), ("derived", B),
        ("external_ids", S), ("outcomes", S), ("license", S), ("resolution", S),
    ),
    "outcomes": _struct(
        ("instrument_id", S), ("market_id", S), ("venue", S), ("label", S),
        ("payoff_on_resolve", D), ("derived", B), ("sort_order", I), ("license", S),
    ),
    "candles_1d": _struct(
        ("instrument_id", S), ("market_id", S), ("outcome_label", S), ("venue", S),
        ("bar_period", S), ("currency", S), ("derivation_method", S),
        ("normalizer_version", S), ("manifest_id", S),
        ("observed_at", L), ("source_timestamp", L), ("received_at", L), ("released_at", L),
        ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
        ("derived", B), ("schema_version", I), ("external_ids", S), ("license", S),
    ),
    "resolutions": _struct(
        ("resolution_id", S), ("market_id", S), ("venue", S),
        ("winning_outcome_instrument_id", S), ("winning_outcome_label", S),
        ("resolution_source", S), ("evidence_uri", S), ("normalizer_version", S),
        ("manifest_id", S), ("resolved_at", L), ("released_at", L), ("received_at", L),
        ("schema_version", I), ("external_ids", S), ("license", S),
    ),
    "trades": _struct(
        ("trade_id", S), ("instrument_id", S), ("market_id", S), ("outcome_label", S),
        ("venue", S), ("side", S), ("external_trade_id", S), ("currency", S),
        ("derivation_method", S), ("normalizer_version", S), ("manifest_id", S),
        ("observed_at", L), ("source_timestamp", L), ("received_at", L), ("released_at", L),
        ("price", D), ("size", D), ("derived", B), ("schema_version", I),
        ("external_ids", S), ("license", S),
    ),
}

PUBLISHED_TABLES = list(PUBLISHED_SCHEMAS)

# JSON text columns per published table.
JSON_COLUMNS = {
    table: [f.name for f in schema.fields if f.name in JSON_COLUMN_TYPES]
    for table, schema in PUBLISHED_SCHEMAS.items()
}

# Time column that assigns a published row to its month folder.
MONTH_SOURCE = {
    "markets": "created_at",
    "outcomes": "market_created_at",
    "candles_1d": "observed_at",
    "resolutions": "resolved_at",
    "trades": "observed_at",
}

# Row order within a month when a table is written.
EXPORT_ORDER = {
    "markets": ["created_at", "market_id"],
    "outcomes": ["market_id", "sort_order", "instrument_id"],
    "candles_1d": ["instrument_id", "observed_at"],
    "resolutions": ["resolved_at", "resolution_id"],
    "trades": ["observed_at", "trade_id"],
}

