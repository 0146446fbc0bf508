"""Repeatable data-quality audits.  Every check returns counts and never
asserts, so a found defect is reported and comparable between runs.

Checks are single aggregations with ``count_if`` wherever possible, so one
pass over a table answers all of its questions; key checks are grouped counts,
which combine map-side before the shuffle even for a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidemark.functions import columns as C
from tidemark.operators.build import daily_bars

# Default snapshot cutoff, 2026-06-12 00:00 UTC.
DEFAULT_CUTOFF = 1781222400

# Credential-like literal substrings searched by the secret scan.
DEFAULT_SECRET_PATTERNS = ["api_key=", "sk_live_", "BEGIN PRIVATE KEY", "password="]

TIME_COLUMNS = {
    "price_bars": ["observed_at", "source_timestamp", "received_at", "released_at"],
    "trades": ["observed_at", "source_timestamp", "received_at", "released_at"],
    "resolutions": ["resolved_at", "released_at", "received_at"],
}
EVENT_COLUMN = {"price_bars": "observed_at", "trades": "observed_at", "resolutions": "resolved_at"}


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trades_cutoff_split(trades: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = F.col("observed_at")
    return trades.agg(
        F.count_if(t > cutoff).alias("after_cutoff"),
        F.count_if(t <= cutoff).alias("at_or_before"),
        F.count(F.lit(1)).alias("total"),
    )


def ohlc_violations(price_bars: DataFrame) -> DataFrame:
    """Counts of impossible daily bars and the overall price range."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))

    def out(x: Column) -> Column:
        return F.count_if((x < 0) | (x > 1))

    return daily_bars(price_bars).agg(
        F.count_if(h < lo).alias("high_lt_low"),
        F.count_if(h < o).alias("high_lt_open"),
        F.count_if(h < c).alias("high_lt_close"),
        F.count_if(lo > o).alias("low_gt_open"),
        F.count_if(lo > c).alias("low_gt_close"),
        F.count_if(v < 0).alias("negative_volume"),
        out(o).alias("open_out"), out(h).alias("high_out"),
        out(lo).alias("low_out"), out(c).alias("close_out"),
        F.min(F.least(o, h, lo, c)).alias("min_price"),
        F.max(F.greatest(o, h, lo, c)).alias("max_price"),
    )


def timestamp_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact table: rows, rows released before their event, rows missing a time."""
    parts = []
    for name in ("price_bars", "trades", "resolutions"):
        df = tables[name]
        ev = F.col(EVENT_COLUMN[name])
        any_null = F.lit(False)
        for c in TIME_COLUMNS[name]:
            any_null = any_null | F.col(c).isNull()
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("released_at") < ev).alias("released_before_event"),
            F.count_if(any_null).alias("null_timestamps"),
        ))
    return union_all(parts)


def duplicate_keys(df: DataFrame, table: str, key_name: str, key_cols: list[Column]) -> DataFrame:
    """Rows, NULL-key rows, distinct keys, surplus rows, duplicated keys, largest cluster."""
    parts = [k.alias(f"_k{i}") for i, k in enumerate(key_cols)]
    names = [f"_k{i}" for i in range(len(key_cols))]
    keyed = df.select(*parts)
    null_key = F.lit(False)
    for n in names:
        null_key = null_key | F.col(n).isNull()
    clusters = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", null_key)
    agg = clusters.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("_null"), F.col("n")).otherwise(0)).alias("null_key_rows"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
        F.count_if(~F.col("_null") & (F.col("n") > 1)).alias("duplicated_keys"),
        F.max(F.when(~F.col("_null"), F.col("n"))).alias("largest_cluster"),
    )
    return agg.select(
        F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("null_key_rows", F.lit(0)) - F.col("distinct_keys"))
        .cast("bigint").alias("surplus_rows"),
        F.col("duplicated_keys").cast("bigint").alias("duplicated_keys"),
        F.coalesce("largest_cluster", F.lit(0)).cast("bigint").alias("largest_cluster"),
    )


def duplicate_keys_multi(df: DataFrame, table: str, keys: list[tuple[str, list[Column]]]) -> DataFrame:
    """Duplication statistics for several keys of one table from a single scan.

    The keys are grouping sets of one aggregation; ``grouping_id`` tells which
    key a group belongs to, so a NULL inside a key column stays a real NULL.
    """
    if len(keys) == 1:
        name, cols = keys[0]
        return duplicate_keys(df, table, name, cols)
    names = [[f"_k{i}_{j}" for j in range(len(cols))] for i, (_, cols) in enumerate(keys)]
    projected = df.select(*[c.alias(n) for (_, cols), ns in zip(keys, names) for c, n in zip(cols, ns)])
    every = [n for ns in names for n in ns]
    sets = [[F.col(n) for n in ns] for ns in names]
    groups = projected.groupingSets(sets, *every).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    width = len(every)
    key_name = None
    null_key = None
    for (name, _), ns in zip(keys, names):
        gid = sum(1 << (width - 1 - i) for i, c in enumerate(every) if c not in ns)
        is_null = F.lit(False)
        for n in ns:
            is_null = is_null | F.col(n).isNull()
        hit = F.col("gid") == gid
        key_name = F.when(hit, F.lit(name)) if key_name is None else key_name.when(hit, F.lit(name))
        null_key = F.when(hit, is_null) if null_key is None else null_key.when(hit, is_null)
    # One aggregation over all grouping sets: a filter per key would be pushed
    # below the grouping and re-read the table once per key.
    out = groups.withColumn("_null", null_key).groupBy("gid").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("_null"), F.col("n")).otherwise(0)).alias("null_key_rows"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
        F.count_if(~F.col("_null") & (F.col("n") > 1)).alias("duplicated_keys"),
        F.max(F.when(~F.col("_null"), F.col("n"))).alias("largest_cluster"),
    ).withColumn("key_name", key_name)
    # An empty table has no groups, but still a row per key.
    every = df.sparkSession.createDataFrame([(name,) for name, _ in keys], "key_name string")
    out = every.join(out, "key_name", "left").fillna(0, ["distinct_keys", "duplicated_keys"]).withColumn("table_name", F.lit(table))
    return out.select(
        "table_name", "key_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("null_key_rows", F.lit(0)) - F.col("distinct_keys"))
        .cast("bigint").alias("surplus_rows"),
        F.col("duplicated_keys").cast("bigint").alias("duplicated_keys"),
        F.coalesce("largest_cluster", F.lit(0)).cast("bigint").alias("largest_cluster"),
    )


def duplicate_key_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplication under each table's natural keys; each table is scanned once for all its keys."""
    col = F.col
    specs = {
        "trades": [("external_key", [F.coalesce(col("external_trade_id"), col("trade_id"))])],
        "price_bars": [("bar_key", [col("instrument_id"), col("observed_at"), col("bar_period")]),
                       ("price_bar_id", [col("price_bar_id")])],
        "resolutions": [("resolution_id", [col("resolution_id")]), ("market_id", [col("market_id")])],
        "prediction_markets": [("market_id", [col("market_id")])],
        "prediction_outcomes": [("instrument_id", [col("instrument_id")])],
    }
    return union_all([duplicate_keys_multi(tables[t], t, keys) for t, keys in specs.items()])


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    keys = parent.select(F.col(pk).alias("_pk")).distinct().withColumn("_found", F.lit(True))
    joined = child.select(F.col(fk).alias("_pk")).join(keys, "_pk", "left")
    return joined.agg(
        F.lit(name).alias("fk_name"),
        F.count_if(F.col("_found").isNull()).alias("orphan_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    bars, legs = tables["price_bars"], tables["prediction_outcomes"]
    mk, res, tr = tables["prediction_markets"], tables["resolutions"], tables["trades"]
    return union_all([
        orphan_count(daily_bars(bars), "instrument_id", legs, "instrument_id", "bar_to_outcome"),
        orphan_count(legs, "market_id", mk, "market_id", "outcome_to_market"),
        orphan_count(res, "market_id", mk, "market_id", "resolution_to_market"),
        orphan_count(res, "winning_outcome_instrument_id", legs, "instrument_id", "winner_to_outcome"),
        orphan_count(tr, "instrument_id", legs, "instrument_id", "trade_to_outcome"),
    ])


def month_gaps_of(df: DataFrame, time_col: str, table: str) -> DataFrame:
    """Calendar months strictly between the first and last present month with no row."""
    months = df.where(F.col(time_col).isNotNull()).select(
        F.trunc(F.to_date(F.timestamp_seconds(time_col)), "month").alias("m")
    ).distinct()
    span = months.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    every = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m")
    )
    gaps = every.join(months, "m", "left_anti")
    return gaps.select(F.lit(table).alias("table_name"), F.date_format("m", "yyyy-MM").alias("month"))


def month_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([
        month_gaps_of(daily_bars(tables["price_bars"]), "observed_at", "price_bars"),
        month_gaps_of(tables["resolutions"], "resolved_at", "resolutions"),
        month_gaps_of(tables["trades"], "observed_at", "trades"),
    ])


def derived_label_audit(published_trades: DataFrame) -> DataFrame:
    d, m = F.col("derived"), F.col("derivation_method")
    return published_trades.agg(
        F.count_if(d).alias("derived_rows"),
        F.count_if(~d).alias("genuine_rows"),
        F.count_if(d & m.isNull()).alias("derived_without_method"),
        F.count_if(~d & m.isNotNull()).alias("genuine_with_method"),
    )


def partition_placement(staged_lines: DataFrame) -> DataFrame:
    """Per staged trades or candles file: parsed lines and lines filed under the wrong month."""
    seg = F.split("source_file", "/")
    rows = staged_lines.where(seg[0].isin("trades", "candles_1d"))
    v = C.strict_json("line")
    obs = F.try_variant_get(v, "$.observed_at", "variant")
    parsed = (
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
        & F.coalesce(F.schema_of_variant(obs) == "BIGINT", F.lit(False))
    )
    folder = F.concat_ws("-", seg[1], seg[2])
    month = C.month_of_epoch(F.try_variant_get(v, "$.observed_at", "bigint"))
    return rows.groupBy("source_file").agg(
        F.count_if(parsed).alias("parsed_lines"),
        F.count_if(parsed & (month != folder)).alias("misplaced"),
    )


def schema_mismatches(actual: list[tuple[str, str]], declared: list[tuple[str, str]]) -> int:
    """Declared columns missing, extra, out of order or of another type."""
    names_a = [n for n, _ in actual]
    types_a = dict(actual)
    missing = sum(1 for n, _ in declared if n not in types_a)
    extra = sum(1 for n in names_a if n not in dict(declared))
    wrong_type = sum(1 for n, t in declared if n in types_a and types_a[n] != t)
    common_declared = [n for n, _ in declared if n in types_a]
    common_actual = [n for n in names_a if n in dict(declared)]
    out_of_order = sum(1 for a, b in zip(common_declared, common_actual) if a != b)
    return missing + extra + wrong_type + out_of_order


def json_validity(df: DataFrame, table: str, json_cols: list[str]) -> DataFrame:
    """Non-NULL JSON text that is not strict JSON, and NULL JSON values."""
    invalid = F.lit(0)
    nulls = F.lit(0)
    for c in json_cols:
        invalid = invalid + (F.col(c).isNotNull() & C.strict_json(c).isNull()).cast("int")
        if not (table == "markets" and c == "resolution"):
            nulls = nulls + F.col(c).isNull().cast("int")
    return df.agg(
        F.coalesce(F.sum(invalid), F.lit(0)).cast("bigint").alias("invalid_json"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_json"),
    )


def secret_scan(tables: dict[str, DataFrame], patterns: list[str] | None = None) -> DataFrame:
    """Rows per (table, text column, pattern) containing the pattern; only hits are listed.

    The output carries counts only, never the matching text.
    """
    patterns = DEFAULT_SECRET_PATTERNS if patterns is None else list(patterns)
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            continue
        cells = [
            F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("pattern"),
                     F.count_if(F.col(c).contains(p)).alias("hit_rows"))
            for c in cols for p in patterns
        ]
        agg = df.agg(F.array(*cells).alias("cells"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.explode("cells").alias("x")).select(
            "table_name", "x.column_name", "x.pattern", "x.hit_rows"
        ))
    return union_all(parts).where(F.col("hit_rows") > 0)


def secret_guard_counts(tables: dict[str, DataFrame], fragment: str) -> DataFrame:
    """Rows per table in which any text column contains the fragment."""
    from tidemark.sources.sinks import secret_hit

    return union_all([
        df.agg(F.lit(name).alias("table_name"), F.count_if(secret_hit(df, fragment)).alias("hit_rows"))
        for name, df in tables.items()
    ])


def stack_numeric(df: DataFrame, check: str, subject_cols: list[str]) -> DataFrame:
    """Turn every numeric cell of a check's result into a (check, subject, measure, value) row."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in subject_cols]
    subject = F.concat_ws("/", *[F.col(c).cast("string") for c in subject_cols]) if subject_cols else F.lit("")
    cells = F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numeric
    ])
    return df.select(F.lit(check).alias("check"), subject.alias("subject"), F.explode(cells).alias("c")).select(
        "check", "subject", "c.measure", "c.value"
    )


# ------------------------------------------------------------------ single-pass profiles
def _with_leg_flag(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    legs = outcomes.select("instrument_id").distinct().withColumn("_leg", F.lit(True))
    return df.join(legs, "instrument_id", "left")


def time_checks(table: str) -> list[Column]:
    ev = F.col(EVENT_COLUMN[table])
    any_null = F.lit(False)
    for c in TIME_COLUMNS[table]:
        any_null = any_null | F.col(c).isNull()
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("released_at") < ev).alias("released_before_event"),
        F.count_if(any_null).alias("null_timestamps"),
    ]


def price_bar_profile(price_bars: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One pass over the bars: census, OHLC, time and orphan counts, and the months present.

    The month set has one entry per calendar month, so it stays small.
    """
    daily = F.col("bar_period") == "1 day"
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))

    def out(x: Column) -> Column:
        return F.count_if(daily & ((x < 0) | (x > 1)))

    return _with_leg_flag(price_bars, outcomes).agg(
        F.count_if(daily).alias("all_daily_bars"),
        F.count_if(daily & F.col("_leg").isNotNull()).alias("with_outcome"),
        F.count_if(daily & (h < lo)).alias("high_lt_low"),
        F.count_if(daily & (h < o)).alias("high_lt_open"),
        F.count_if(daily & (h < c)).alias("high_lt_close"),
        F.count_if(daily & (lo > o)).alias("low_gt_open"),
        F.count_if(daily & (lo > c)).alias("low_gt_close"),
        F.count_if(daily & (v < 0)).alias("negative_volume"),
        out(o).alias("open_out"), out(h).alias("high_out"), out(lo).alias("low_out"), out(c).alias("close_out"),
        F.min(F.when(daily, F.least(o, h, lo, c))).alias("min_price"),
        F.max(F.when(daily, F.greatest(o, h, lo, c))).alias("max_price"),
        *time_checks("price_bars"),
        F.collect_set(F.when(daily, F.trunc(F.to_date(F.timestamp_seconds("observed_at")), "month")))
        .alias("months"),
    )


def trade_profile(trades: DataFrame, outcomes: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """One pass over the tape: time, cutoff and orphan counts, and the months present."""
    t = F.col("observed_at")
    return _with_leg_flag(trades, outcomes).agg(
        *time_checks("trades"),
        F.count_if(t > cutoff).alias("after_cutoff"),
        F.count_if(t <= cutoff).alias("at_or_before"),
        F.count_if(F.col("_leg").isNull()).alias("orphan_rows"),
        F.collect_set(F.trunc(F.to_date(F.timestamp_seconds("observed_at")), "month")).alias("months"),
    )


def missing_month_count(months: Column) -> Column:
    """Calendar months strictly inside the span of a month set that the set lacks."""
    lo, hi = F.array_min(months), F.array_max(months)
    span = F.when(lo.isNotNull(), F.sequence(lo, hi, F.expr("interval 1 month")))
    return F.coalesce(F.size(F.array_except(span, months)), F.lit(0))
