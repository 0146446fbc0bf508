"""Reference SQL (DuckDB dialect) stating what each query returns.

The SQL runs over the source tables registered as views under their names and
is used by the tests to check the Spark jobs.  It is written independently
of the Spark plans: ranking windows where the jobs aggregate, plain arithmetic
where the jobs use Spark built-ins.  Months are UTC via ``epoch_ms``.
"""

from __future__ import annotations

AS_OF = 1767225600
CUTOFF = 1781222400


def _month(col: str) -> str:
    return f"strftime(epoch_ms({col} * 1000), '%Y-%m')"


def _candles(bars: str = "price_bars") -> str:
    return (
        "(SELECT b.*, o.market_id, o.label FROM " + bars + " b "
        "JOIN prediction_outcomes o ON o.instrument_id = b.instrument_id "
        "WHERE b.bar_period = '1 day')"
    )


def _known(table: str, t: int = AS_OF) -> str:
    return f"(SELECT * FROM {table} WHERE released_at <= {t})"


def _pairs(res: str = "resolutions", require_label: bool = True) -> str:
    join = "JOIN" if require_label else "LEFT JOIN"
    return f"""(
  SELECT r.resolution_id, r.market_id, r.resolved_at, m.title, m.category,
         w.label AS winning_outcome_label
  FROM {res} r
  JOIN prediction_markets m ON m.market_id = r.market_id AND m.market_kind = 'binary'
  {join} prediction_outcomes w ON w.instrument_id = r.winning_outcome_instrument_id
)"""


def _calibration_points(bars: str = "price_bars", res: str = "resolutions",
                        gate: str = "observed_at") -> str:
    return f"""
WITH yes AS (SELECT * FROM {_candles(bars)} c WHERE c.label ILIKE '%yes%'),
pairs AS {_pairs(res)},
horizon AS (SELECT market_id, max(resolved_at) AS t FROM pairs GROUP BY market_id),
ranked AS (
  SELECT y.market_id, y.close,
         row_number() OVER (PARTITION BY y.market_id
                            ORDER BY y.observed_at DESC NULLS LAST, y.instrument_id ASC) AS rn
  FROM yes y JOIN horizon h ON h.market_id = y.market_id
  WHERE y.{gate} IS NOT NULL AND y.{gate} <= h.t
)
SELECT p.market_id, p.resolution_id, k.close AS last_price,
       CAST(CASE WHEN p.winning_outcome_label ILIKE '%yes%' THEN 1 ELSE 0 END AS INTEGER) AS yes_won,
       floor(k.close * 10) / 10.0 AS price_bucket
FROM pairs p JOIN ranked k ON k.market_id = p.market_id AND k.rn = 1
WHERE k.close BETWEEN 0.01 AND 0.99
"""


_BIN = " ".join(
    ["CASE WHEN last_price >= 0 AND last_price <= 0.1 THEN '0-10%'"]
    + [f"WHEN last_price > {(i - 1) / 10} AND last_price <= {i / 10} THEN '{(i - 1) * 10}-{i * 10}%'"
       for i in range(2, 11)]
    + ["END"]
)


def _curve(points_sql: str) -> str:
    return f"""
SELECT bin, CAST(count(*) AS BIGINT) AS n_markets, avg(yes_won) AS yes_rate, avg(last_price) AS avg_price
FROM (SELECT *, {_BIN} AS bin FROM ({points_sql}) p) q
WHERE bin IS NOT NULL
GROUP BY bin
"""


CALIBRATION_POINTS = _calibration_points()
CALIBRATION_CURVE = _curve(CALIBRATION_POINTS)
CALIBRATION_CURVE_RELEASED = _curve(_calibration_points(gate="released_at"))
POINT_IN_TIME_CALIBRATION = _curve(
    _calibration_points(bars=_known("price_bars"), res=_known("resolutions"))
)

CALIBRATION_BY_CATEGORY = f"""
SELECT coalesce(m.category, '(uncategorized)') AS category, bin, CAST(count(*) AS BIGINT) AS n_markets,
       avg(yes_won) AS yes_rate, avg(last_price) AS avg_price
FROM (SELECT *, {_BIN} AS bin FROM ({CALIBRATION_POINTS}) p) q
JOIN prediction_markets m ON m.market_id = q.market_id
WHERE bin IS NOT NULL
GROUP BY 1, 2
"""

TOP_MARKETS_BY_VOLUME = """
SELECT CAST(row_number() OVER (ORDER BY total_volume_usd DESC, market_id ASC) AS INTEGER) AS rank,
       market_id, title, category,
       CASE WHEN EXISTS (SELECT 1 FROM resolutions r WHERE r.market_id = m.market_id)
            THEN 'resolved' ELSE 'open' END AS status,
       round(total_volume_usd / 1e6 * 100) / 100 AS volume_m_usd
FROM prediction_markets m
WHERE total_volume_usd IS NOT NULL
ORDER BY total_volume_usd DESC, market_id ASC
LIMIT 10
"""

MONTHLY_BAR_COVERAGE = f"""
SELECT {_month('observed_at')} AS month, CAST(count(*) AS BIGINT) AS bar_count,
       CAST(count(DISTINCT market_id) AS BIGINT) AS unique_markets
FROM {_candles()} c
GROUP BY 1
"""

COVERAGE_SUMMARY = f"""
WITH cov AS ({MONTHLY_BAR_COVERAGE}), m AS (SELECT * FROM cov WHERE month IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS month_count,
       CAST(coalesce(sum(bar_count), 0) AS BIGINT) AS total_bars,
       (SELECT month FROM m ORDER BY bar_count DESC, month ASC LIMIT 1) AS peak_month,
       CAST((SELECT bar_count FROM m ORDER BY bar_count DESC, month ASC LIMIT 1) AS BIGINT) AS peak_bars
FROM m
"""

OUTCOMES_BY_CATEGORY = f"""
SELECT coalesce(category, '(uncategorized)') AS category,
       CAST(count(*) AS BIGINT) AS resolved_markets,
       CAST(count(*) FILTER (WHERE winning_outcome_label ILIKE '%yes%') AS BIGINT) AS yes_count,
       CAST(count(*) FILTER (WHERE winning_outcome_label ILIKE '%no%') AS BIGINT) AS no_count,
       round(100.0 * count(*) FILTER (WHERE winning_outcome_label ILIKE '%yes%') / count(*) * 10) / 10 AS yes_pct
FROM {_pairs()} p
GROUP BY 1
ORDER BY resolved_markets DESC, category ASC
LIMIT 15
"""

RESOLVED_BINARY_MARKETS = f"""
SELECT resolution_id, market_id, title, category, resolved_at, winning_outcome_label
FROM {_pairs(require_label=False)} p
"""

LAST_CLOSE_BEFORE_RESOLUTION = f"""
WITH yes AS (SELECT * FROM {_candles()} c WHERE c.label ILIKE '%yes%'),
horizon AS (SELECT market_id, max(resolved_at) AS t FROM {_pairs(require_label=False)} p GROUP BY market_id),
ranked AS (
  SELECT y.market_id, y.instrument_id, y.observed_at, y.released_at, y.close, h.t AS resolved_at,
         row_number() OVER (PARTITION BY y.market_id ORDER BY y.observed_at DESC, y.instrument_id ASC) AS rn
  FROM yes y JOIN horizon h ON h.market_id = y.market_id
  WHERE y.observed_at IS NOT NULL AND y.observed_at <= h.t
)
SELECT market_id, instrument_id, observed_at, released_at, close, resolved_at FROM ranked WHERE rn = 1
"""

POINT_IN_TIME_LAST_PRICE = f"""
SELECT instrument_id, price_bar_id, observed_at, released_at, close FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id
                               ORDER BY observed_at DESC, released_at DESC, price_bar_id ASC) AS rn
  FROM price_bars
  WHERE bar_period = '1 day' AND observed_at IS NOT NULL AND released_at <= {AS_OF}
) r WHERE rn = 1
"""

YES_LEG_CANDLES = f"""
SELECT price_bar_id, instrument_id, market_id, label, observed_at, close
FROM {_candles()} c WHERE label ILIKE '%yes%'
"""

BAR_CENSUS = """
SELECT 'all_daily_bars' AS label, CAST(count(*) AS BIGINT) AS cnt FROM price_bars WHERE bar_period = '1 day'
UNION ALL
SELECT 'with_outcome', CAST(count(*) AS BIGINT) FROM price_bars b
WHERE bar_period = '1 day' AND EXISTS (SELECT 1 FROM prediction_outcomes o WHERE o.instrument_id = b.instrument_id)
UNION ALL
SELECT 'without_outcome', CAST(count(*) AS BIGINT) FROM price_bars b
WHERE bar_period = '1 day' AND NOT EXISTS (SELECT 1 FROM prediction_outcomes o WHERE o.instrument_id = b.instrument_id)
"""

BAR_LATENESS_BY_INSTRUMENT = """
SELECT instrument_id,
  CAST(count(*) FILTER (WHERE released_at IS NOT NULL AND observed_at IS NOT NULL
                        AND released_at <= observed_at + 86400) AS BIGINT) AS on_time,
  CAST(count(*) FILTER (WHERE released_at IS NOT NULL AND observed_at IS NOT NULL
                        AND released_at > observed_at + 86400) AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE released_at IS NULL OR observed_at IS NULL) AS BIGINT) AS unknown
FROM price_bars WHERE bar_period = '1 day' GROUP BY instrument_id
"""

MARKETS_WITH_HISTORY = f"""
SELECT market_id, CAST(count(*) AS BIGINT) AS n_bars
FROM {_candles()} c WHERE label ILIKE '%yes%'
GROUP BY market_id HAVING count(*) >= 30
"""


def _universe(bars: str = "price_bars", res: str = "resolutions", min_bars: int = 30) -> str:
    return f"""(
  WITH yes AS (SELECT * FROM {_candles(bars)} c WHERE c.label ILIKE '%yes%'),
  hist AS (SELECT market_id FROM yes GROUP BY market_id HAVING count(*) >= {min_bars}),
  res AS (
    SELECT r.market_id, r.resolution_id, r.resolved_at, m.title, m.category
    FROM {res} r JOIN prediction_markets m ON m.market_id = r.market_id
    WHERE m.market_kind = 'binary' AND r.market_id IN (SELECT market_id FROM hist)
  )
  SELECT y.market_id, res.resolution_id, res.title, res.category, res.resolved_at, y.instrument_id,
         y.observed_at, y.released_at, y.open, y.high, y.low, y.close, y.volume
  FROM yes y JOIN res ON res.market_id = y.market_id
)"""


BACKTEST_UNIVERSE = f"SELECT * FROM {_universe()} u"

UNIVERSE_SUMMARY = f"""
SELECT CAST(count(*) AS BIGINT) AS bar_count, CAST(count(DISTINCT market_id) AS BIGINT) AS market_count,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM {_universe()} u
"""


def _daily(universe: str, w: int = 14) -> str:
    order = "PARTITION BY market_id ORDER BY observed_at, open, close"
    frame = f"({order} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
    return f"""(
  WITH series AS (SELECT * FROM {universe} u WHERE released_at <= observed_at + 86400),
  framed AS (
    SELECT market_id, title, category, observed_at, open, close,
           row_number() OVER ({order}) AS seq,
           count(*) OVER (PARTITION BY market_id) AS n_rows,
           lead(open) OVER ({order}) AS next_open,
           count(close) OVER {frame} AS n_frame,
           avg(close) OVER {frame} AS avg_frame,
           sum(CAST(close AS DECIMAL(18, 9))) OVER {frame} AS sum_frame
    FROM series
  ),
  signalled AS (
    SELECT *,
      CASE WHEN n_frame = {w} THEN avg_frame END AS sma,
      CAST(CASE WHEN n_frame = {w} AND CAST(close AS DECIMAL(18, 9)) * {w} > sum_frame THEN 1 ELSE 0 END AS INTEGER) AS signal,
      CASE WHEN next_open IS NULL THEN NULL
           WHEN open = 0 AND next_open = 0 THEN NULL
           WHEN open = 0 AND next_open > 0 THEN 0.5
           WHEN open = 0 THEN -0.5
           ELSE least(greatest(next_open / open - 1, -0.5), 0.5) END AS bar_return
    FROM framed WHERE n_rows >= {w + 2}
  )
  SELECT *,
    coalesce(lag(signal) OVER ({order}), 0) AS held,
    coalesce(lag(signal) OVER ({order}), 0) * bar_return AS strat_return
  FROM signalled
)"""


BACKTEST_DAILY_RETURNS = f"""
SELECT market_id, CAST(seq AS BIGINT) AS seq, observed_at, open, close, sma, signal, bar_return, strat_return
FROM {_daily(_universe())} d
"""


def _metrics(daily: str) -> str:
    return f"""(
  SELECT market_id, max(title) AS title, max(category) AS category,
    CAST(count(*) AS BIGINT) AS n_days,
    round_even((product(1 + coalesce(strat_return, 0)) - 1) * 10000, 0) / 10000 AS cumulative_return,
    round_even(CASE WHEN arg_min(close, seq) <> 0 THEN arg_max(close, seq) / arg_min(close, seq) - 1 END * 10000, 0) / 10000 AS bnh_return,
    round_even(CASE WHEN stddev_samp(strat_return) > 0
                    THEN avg(strat_return) / stddev_samp(strat_return) * sqrt(252) ELSE 0 END * 100, 0) / 100 AS sharpe,
    CAST(sum(held) AS BIGINT) AS n_long_days
  FROM {daily} d GROUP BY market_id
)"""


MOMENTUM_BACKTEST = f"SELECT * FROM {_metrics(_daily(_universe()))} m"
MOMENTUM_BACKTEST_AS_OF = (
    f"SELECT * FROM {_metrics(_daily(_universe(_known('price_bars'), _known('resolutions'))))} m"
)


def _summary(metrics: str) -> str:
    return f"""
SELECT CAST(count(*) AS BIGINT) AS market_count, avg(cumulative_return) AS mean_return,
       avg(sharpe) AS mean_sharpe,
       avg(CASE WHEN cumulative_return > bnh_return THEN 1.0 ELSE 0.0 END) AS beat_share
FROM {metrics} m
"""


BACKTEST_SUMMARY = _summary(_metrics(_daily(_universe())))

BACKTEST_WINDOW_SWEEP = "\nUNION ALL\n".join(
    f"SELECT CAST({w} AS INTEGER) AS sma_window, * FROM ({_summary(_metrics(_daily(_universe(), w)))}) s{w}"
    for w in range(5, 31)
)


def _r4(x: str) -> str:
    return f"round_even(({x}) * 10000, 0) / 10000"


RETURN_DISTRIBUTION = f"""
SELECT CAST(count(cumulative_return) AS BIGINT) AS n,
  {_r4('avg(cumulative_return)')} AS mean,
  {_r4('stddev_samp(cumulative_return)')} AS std,
  {_r4('min(cumulative_return)')} AS min,
  {_r4('quantile_cont(cumulative_return, 0.25)')} AS q25,
  {_r4('quantile_cont(cumulative_return, 0.5)')} AS q50,
  {_r4('quantile_cont(cumulative_return, 0.75)')} AS q75,
  {_r4('max(cumulative_return)')} AS max
FROM {_metrics(_daily(_universe()))} m
"""

TOP_BACKTESTS = f"""
SELECT CAST(row_number() OVER (ORDER BY cumulative_return DESC, market_id ASC) AS INTEGER) AS rank,
       market_id, title, category, n_days, cumulative_return, bnh_return, sharpe
FROM {_metrics(_daily(_universe()))} m
ORDER BY cumulative_return DESC, market_id ASC
LIMIT 10
"""

MARKET_EXTERNAL_IDS = """
SELECT market_id, external_id_kind, max(external_id_value) AS external_id_value,
       CAST(count(DISTINCT external_id_value) AS BIGINT) AS n_values
FROM provider_market_ids GROUP BY market_id, external_id_kind
"""

INSTRUMENT_EXTERNAL_IDS = """
SELECT instrument_id, external_id_kind, max(external_id_value) AS external_id_value,
       CAST(count(DISTINCT external_id_value) AS BIGINT) AS n_values
FROM provider_instrument_ids GROUP BY instrument_id, external_id_kind
"""

MARKET_OUTCOME_LEGS = """
SELECT market_id,
       CAST(row_number() OVER (PARTITION BY market_id ORDER BY sort_order ASC NULLS LAST, instrument_id ASC) AS INTEGER) AS position,
       instrument_id, label, payoff_on_resolve, sort_order
FROM prediction_outcomes
"""

FIRST_RESOLUTION_PER_MARKET = """
SELECT market_id, resolution_id, resolved_at, winning_outcome_instrument_id, n_resolutions FROM (
  SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY resolved_at, resolution_id) AS rn,
         CAST(count(*) OVER (PARTITION BY market_id) AS BIGINT) AS n_resolutions
  FROM resolutions
) r WHERE rn = 1
"""

DEDUPE_TRADES_GLOBAL = """
SELECT dedupe_key, trade_id, instrument_id, observed_at, received_at, copies FROM (
  SELECT *, coalesce(external_trade_id, trade_id) AS dedupe_key,
         row_number() OVER (PARTITION BY coalesce(external_trade_id, trade_id)
                            ORDER BY received_at ASC NULLS LAST, trade_id ASC) AS rn,
         CAST(count(*) OVER (PARTITION BY coalesce(external_trade_id, trade_id)) AS BIGINT) AS copies
  FROM trades
) t WHERE rn = 1
"""

DERIVED_TRADE_LABELS = """
SELECT DISTINCT trade_id, external_trade_id,
       coalesce(starts_with(external_trade_id, 'mark-'), false) AS derived,
       CASE WHEN starts_with(external_trade_id, 'mark-') THEN 'price_change_marks' END AS derivation_method
FROM trades
"""

_MONTHLY_DEDUPED_TRADES = f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY coalesce({_month('observed_at')}, '1970-01'), coalesce(external_trade_id, trade_id)
        ORDER BY received_at ASC NULLS LAST, trade_id ASC) AS rn
    FROM trades
  ) t WHERE rn = 1
)"""

GENUINE_TRADE_TAPE = f"""
SELECT t.trade_id, t.instrument_id, o.market_id, o.label AS outcome_label, t.observed_at, t.released_at,
       t.price, t.size, t.side, t.external_trade_id
FROM {_MONTHLY_DEDUPED_TRADES} t LEFT JOIN prediction_outcomes o ON o.instrument_id = t.instrument_id
WHERE NOT coalesce(starts_with(t.external_trade_id, 'mark-'), false)
"""

DERIVED_LABEL_AUDIT = f"""
WITH t AS (SELECT coalesce(starts_with(external_trade_id, 'mark-'), false) AS derived FROM {_MONTHLY_DEDUPED_TRADES} x)
SELECT CAST(count(*) FILTER (WHERE derived) AS BIGINT) AS derived_rows,
       CAST(count(*) FILTER (WHERE NOT derived) AS BIGINT) AS genuine_rows,
       CAST(0 AS BIGINT) AS derived_without_method,
       CAST(0 AS BIGINT) AS genuine_with_method
FROM t
"""

TRADES_CUTOFF_SPLIT = f"""
SELECT CAST(count(*) FILTER (WHERE observed_at > {CUTOFF}) AS BIGINT) AS after_cutoff,
       CAST(count(*) FILTER (WHERE observed_at <= {CUTOFF}) AS BIGINT) AS at_or_before,
       CAST(count(*) AS BIGINT) AS total
FROM trades
"""

OHLC_VIOLATIONS = """
SELECT
  CAST(count(*) FILTER (WHERE high < low) AS BIGINT) AS high_lt_low,
  CAST(count(*) FILTER (WHERE high < open) AS BIGINT) AS high_lt_open,
  CAST(count(*) FILTER (WHERE high < close) AS BIGINT) AS high_lt_close,
  CAST(count(*) FILTER (WHERE low > open) AS BIGINT) AS low_gt_open,
  CAST(count(*) FILTER (WHERE low > close) AS BIGINT) AS low_gt_close,
  CAST(count(*) FILTER (WHERE volume < 0) AS BIGINT) AS negative_volume,
  CAST(count(*) FILTER (WHERE open < 0 OR open > 1) AS BIGINT) AS open_out,
  CAST(count(*) FILTER (WHERE high < 0 OR high > 1) AS BIGINT) AS high_out,
  CAST(count(*) FILTER (WHERE low < 0 OR low > 1) AS BIGINT) AS low_out,
  CAST(count(*) FILTER (WHERE close < 0 OR close > 1) AS BIGINT) AS close_out,
  min(least(open, high, low, close)) AS min_price,
  max(greatest(open, high, low, close)) AS max_price
FROM price_bars WHERE bar_period = '1 day'
"""

TIMESTAMP_VIOLATIONS = """
SELECT 'price_bars' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE released_at < observed_at) AS BIGINT) AS released_before_event,
  CAST(count(*) FILTER (WHERE observed_at IS NULL OR source_timestamp IS NULL OR received_at IS NULL
                        OR released_at IS NULL) AS BIGINT) AS null_timestamps
FROM price_bars
UNION ALL
SELECT 'trades', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE released_at < observed_at) AS BIGINT),
  CAST(count(*) FILTER (WHERE observed_at IS NULL OR source_timestamp IS NULL OR received_at IS NULL
                        OR released_at IS NULL) AS BIGINT)
FROM trades
UNION ALL
SELECT 'resolutions', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE released_at < resolved_at) AS BIGINT),
  CAST(count(*) FILTER (WHERE resolved_at IS NULL OR released_at IS NULL OR received_at IS NULL) AS BIGINT)
FROM resolutions
"""


def _dup(table: str, key_name: str, parts: list[str]) -> str:
    null_cond = " OR ".join(f"{p} IS NULL" for p in parts)
    key = ", ".join(parts)
    return f"""
SELECT '{table}' AS table_name, '{key_name}' AS key_name,
  CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM {table} WHERE {null_cond}) AS BIGINT) AS null_key_rows,
  CAST(count(*) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM {table} WHERE {null_cond}) - count(*) AS BIGINT) AS surplus_rows,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys,
  CAST(coalesce(max(n), 0) AS BIGINT) AS largest_cluster
FROM (SELECT {key}, count(*) AS n FROM {table} WHERE NOT ({null_cond}) GROUP BY {key}) g
"""


DUPLICATE_KEY_STATS = "UNION ALL".join([
    _dup("trades", "external_key", ["coalesce(external_trade_id, trade_id)"]),
    _dup("price_bars", "bar_key", ["instrument_id", "observed_at", "bar_period"]),
    _dup("price_bars", "price_bar_id", ["price_bar_id"]),
    _dup("resolutions", "resolution_id", ["resolution_id"]),
    _dup("resolutions", "market_id", ["market_id"]),
    _dup("prediction_markets", "market_id", ["market_id"]),
    _dup("prediction_outcomes", "instrument_id", ["instrument_id"]),
])


def _orphan(name: str, child: str, fk: str, parent: str, pk: str) -> str:
    return f"""
SELECT '{name}' AS fk_name,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})) AS BIGINT) AS orphan_rows,
  CAST(count(*) AS BIGINT) AS total_rows
FROM {child} c
"""


ORPHAN_KEYS = "UNION ALL".join([
    _orphan("bar_to_outcome", "(SELECT * FROM price_bars WHERE bar_period = '1 day')", "instrument_id",
            "prediction_outcomes", "instrument_id"),
    _orphan("outcome_to_market", "prediction_outcomes", "market_id", "prediction_markets", "market_id"),
    _orphan("resolution_to_market", "resolutions", "market_id", "prediction_markets", "market_id"),
    _orphan("winner_to_outcome", "resolutions", "winning_outcome_instrument_id", "prediction_outcomes",
            "instrument_id"),
    _orphan("trade_to_outcome", "trades", "instrument_id", "prediction_outcomes", "instrument_id"),
])


def _gaps(table: str, source: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, strftime(m, '%Y-%m') AS month FROM (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)) AS m
  FROM (SELECT date_trunc('month', epoch_ms({col} * 1000)) AS d FROM {source} s WHERE {col} IS NOT NULL) x
) g
WHERE strftime(m, '%Y-%m') NOT IN (
  SELECT {_month(col)} FROM {source} s2 WHERE {col} IS NOT NULL
)
"""


MONTH_GAPS = "UNION ALL".join([
    _gaps("price_bars", "(SELECT * FROM price_bars WHERE bar_period = '1 day')", "observed_at"),
    _gaps("resolutions", "resolutions", "resolved_at"),
    _gaps("trades", "trades", "observed_at"),
])

RELEASE_SNAPSHOT_ID = """
SELECT CAST(count(DISTINCT (table_name, period)) AS BIGINT) AS partition_count,
       CAST(count(*) AS BIGINT) AS file_count,
       CAST(coalesce(sum(row_count), 0) AS BIGINT) AS total_row_count,
       CASE WHEN count(*) = 0 THEN '(no files)'
            ELSE sha256(string_agg(sha256, '' ORDER BY sha256)) END AS release_id
FROM release_files
"""

VERIFY_MANIFESTS = """
SELECT DISTINCT table_name, period, true AS has_manifest, CAST(0 AS BIGINT) AS files_missing,
       CAST(0 AS BIGINT) AS files_extra, CAST(0 AS BIGINT) AS hash_mismatches, true AS id_matches
FROM release_files
"""

_PUBLISHED_TRADES_COUNT = f"(SELECT count(*) FROM {_MONTHLY_DEDUPED_TRADES} x)"

RECONCILE_COUNTS = f"""
WITH c AS (
  SELECT 'markets' AS table_name, (SELECT count(*) FROM prediction_markets) AS source_count,
         (SELECT count(*) FROM prediction_markets) AS published_count
  UNION ALL SELECT 'outcomes', (SELECT count(*) FROM prediction_outcomes), (SELECT count(*) FROM prediction_outcomes)
  UNION ALL SELECT 'candles_1d', (SELECT count(*) FROM price_bars WHERE bar_period = '1 day'),
         (SELECT count(*) FROM {_candles()} c)
  UNION ALL SELECT 'resolutions', (SELECT count(*) FROM resolutions), (SELECT count(*) FROM resolutions)
  UNION ALL SELECT 'trades', (SELECT count(*) FROM trades), {_PUBLISHED_TRADES_COUNT}
)
SELECT table_name, CAST(source_count AS BIGINT) AS source_count, CAST(published_count AS BIGINT) AS published_count,
       CAST(source_count - published_count AS BIGINT) AS delta,
       CASE WHEN source_count = published_count THEN 'ok' ELSE 'diff' END AS status
FROM c
"""

SCAN_PUBLISHED_TABLE = f"""
SELECT coalesce({_month('observed_at')}, '1970-01') AS period, CAST(count(*) AS BIGINT) AS row_count
FROM {_candles()} c GROUP BY 1
"""

MONTH_SLICE = f"""
SELECT 'candles_1d' AS table_name, '2025-12' AS period, CAST(count(*) AS BIGINT) AS row_count
FROM {_candles()} c WHERE {_month('observed_at')} = '2025-12'
"""

SECRET_GUARD = """
SELECT 'prediction_markets' AS table_name, CAST(count(*) FILTER (WHERE
  contains(coalesce(market_id, ''), 'sk_live_') OR contains(coalesce(title, ''), 'sk_live_')
  OR contains(coalesce(category, ''), 'sk_live_') OR contains(coalesce(market_kind, ''), 'sk_live_')
  OR contains(coalesce(resolution_rule, ''), 'sk_live_') OR contains(coalesce(created_at, ''), 'sk_live_')
  OR contains(coalesce(natural_id, ''), 'sk_live_')) AS BIGINT) AS hit_rows FROM prediction_markets
UNION ALL
SELECT 'prediction_outcomes', CAST(count(*) FILTER (WHERE
  contains(coalesce(instrument_id, ''), 'sk_live_') OR contains(coalesce(market_id, ''), 'sk_live_')
  OR contains(coalesce(label, ''), 'sk_live_')) AS BIGINT) FROM prediction_outcomes
UNION ALL
SELECT 'price_bars', CAST(count(*) FILTER (WHERE
  contains(coalesce(price_bar_id, ''), 'sk_live_') OR contains(coalesce(instrument_id, ''), 'sk_live_')
  OR contains(coalesce(bar_period, ''), 'sk_live_') OR contains(coalesce(currency, ''), 'sk_live_')
  OR contains(coalesce(manifest_id, ''), 'sk_live_') OR contains(coalesce(normalizer_version, ''), 'sk_live_')
  ) AS BIGINT) FROM price_bars
UNION ALL
SELECT 'resolutions', CAST(count(*) FILTER (WHERE
  contains(coalesce(resolution_id, ''), 'sk_live_') OR contains(coalesce(market_id, ''), 'sk_live_')
  OR contains(coalesce(winning_outcome_instrument_id, ''), 'sk_live_')
  OR contains(coalesce(resolution_source, ''), 'sk_live_') OR contains(coalesce(evidence_uri, ''), 'sk_live_')
  OR contains(coalesce(normalizer_version, ''), 'sk_live_') OR contains(coalesce(manifest_id, ''), 'sk_live_')
  ) AS BIGINT) FROM resolutions
UNION ALL
SELECT 'trades', CAST(count(*) FILTER (WHERE
  contains(coalesce(trade_id, ''), 'sk_live_') OR contains(coalesce(instrument_id, ''), 'sk_live_')
  OR contains(coalesce(side, ''), 'sk_live_') OR contains(coalesce(external_trade_id, ''), 'sk_live_')
  OR contains(coalesce(currency, ''), 'sk_live_') OR contains(coalesce(manifest_id, ''), 'sk_live_')
  OR contains(coalesce(normalizer_version, ''), 'sk_live_')) AS BIGINT) FROM trades
"""

_SECRET_COLUMNS = {
    "prediction_markets": ["market_id", "title", "category", "market_kind", "resolution_rule",
                           "created_at", "natural_id"],
    "prediction_outcomes": ["instrument_id", "market_id", "label"],
    "resolutions": ["resolution_id", "market_id", "winning_outcome_instrument_id", "resolution_source",
                    "evidence_uri", "normalizer_version", "manifest_id"],
    "trades": ["trade_id", "instrument_id", "side", "external_trade_id", "currency", "manifest_id",
               "normalizer_version"],
    "staged_lines": ["source_file", "line"],
}
_SECRET_PATTERNS = ["api_key=", "sk_live_", "BEGIN PRIVATE KEY", "password="]

SECRET_SCAN = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{p}' AS pattern, "
    f"CAST(count(*) FILTER (WHERE contains({c}, '{p}')) AS BIGINT) AS hit_rows FROM {t}"
    for t, cols in _SECRET_COLUMNS.items() for c in cols for p in _SECRET_PATTERNS
) + "\n) s WHERE hit_rows > 0"

STREAM_MONTHLY_COVERAGE = MONTHLY_BAR_COVERAGE

STREAM_LATEST_TRADE_PRICE = """
SELECT instrument_id, trade_id, observed_at, price, trade_count FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id
                               ORDER BY observed_at DESC, received_at DESC, trade_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY instrument_id) AS BIGINT) AS trade_count
  FROM trades
) t WHERE rn = 1
"""

STREAM_TRADE_DEDUPE = f"""
SELECT period, dedupe_key, trade_id, instrument_id, observed_at, received_at, copies FROM (
  SELECT *, coalesce({_month('observed_at')}, '1970-01') AS period,
         coalesce(external_trade_id, trade_id) AS dedupe_key,
         row_number() OVER (PARTITION BY coalesce({_month('observed_at')}, '1970-01'), coalesce(external_trade_id, trade_id)
                            ORDER BY received_at ASC NULLS LAST, trade_id ASC) AS rn,
         CAST(count(*) OVER (PARTITION BY coalesce({_month('observed_at')}, '1970-01'), coalesce(external_trade_id, trade_id)) AS BIGINT) AS copies
  FROM trades
) t WHERE rn = 1
"""

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, true AS present, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["prediction_markets", "prediction_outcomes", "provider_market_ids", "provider_instrument_ids",
              "price_bars", "resolutions", "trades", "staged_lines", "release_files"]
)

SCHEMA_CONFORMANCE = """
SELECT t AS table_name, CAST(0 AS BIGINT) AS column_mismatches, CAST(0 AS BIGINT) AS invalid_json,
       CAST(0 AS BIGINT) AS null_json
FROM (VALUES ('markets'), ('outcomes'), ('candles_1d'), ('resolutions'), ('trades')) v(t)
"""

SERIES_SPOT_CHECK = f"""
WITH c AS {_candles()},
picked AS (
  SELECT market_id FROM (SELECT market_id, count(*) AS n FROM c GROUP BY market_id) m
  ORDER BY n DESC, market_id ASC LIMIT 5 OFFSET 100
)
SELECT market_id, instrument_id, CAST(count(*) AS BIGINT) AS source_bars, CAST(count(*) AS BIGINT) AS published_bars,
       strftime(epoch_ms(min(observed_at) * 1000), '%Y-%m-%d') AS first_date,
       strftime(epoch_ms(max(observed_at) * 1000), '%Y-%m-%d') AS last_date,
       min(close) AS min_close, max(close) AS max_close, true AS matches
FROM c WHERE market_id IN (SELECT market_id FROM picked)
GROUP BY market_id, instrument_id
"""

_ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$'"

MARKET_MONTH_KEYS = f"""
SELECT market_id,
       strftime(created, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS created_utc,
       coalesce(strftime(created, '%Y-%m'), '1970-01') AS period,
       CASE WHEN resolves_at_planned <> 0
            THEN strftime(epoch_ms(resolves_at_planned * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' END AS planned_utc
FROM (
  SELECT *, CASE WHEN regexp_matches(created_at, {_ISO})
                 THEN timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) END AS created
  FROM prediction_markets
) m
"""

PARTITION_PLACEMENT = """
SELECT source_file,
       CAST(count(*) FILTER (WHERE parsed) AS BIGINT) AS parsed_lines,
       CAST(count(*) FILTER (WHERE parsed AND strftime(epoch_ms(obs * 1000), '%Y-%m') <> folder) AS BIGINT) AS misplaced
FROM (
  SELECT source_file, folder, parsed,
         CASE WHEN parsed THEN CAST(json_extract(line, '$.observed_at') AS BIGINT) END AS obs
  FROM (
    SELECT source_file, line,
           split_part(source_file, '/', 2) || '-' || split_part(source_file, '/', 3) AS folder,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT'
                         AND json_type(line, '$.observed_at') IN ('BIGINT', 'UBIGINT') END, false) AS parsed
    FROM staged_lines
    WHERE split_part(source_file, '/', 1) IN ('trades', 'candles_1d')
  ) a
) b
GROUP BY source_file
"""

_MARKET_PERIODS = f"(SELECT market_id, period FROM ({MARKET_MONTH_KEYS}) k)"

RESUME_PUBLISH = f"""
SELECT 'markets' AS table_name, period, CAST(count(*) AS BIGINT) AS row_count FROM {_MARKET_PERIODS} m GROUP BY period
UNION ALL
SELECT 'outcomes', coalesce(m.period, '1970-01'), CAST(count(*) AS BIGINT)
FROM prediction_outcomes o LEFT JOIN {_MARKET_PERIODS} m ON m.market_id = o.market_id GROUP BY 2
UNION ALL
SELECT 'candles_1d', coalesce({_month('observed_at')}, '1970-01'), CAST(count(*) AS BIGINT) FROM {_candles()} c GROUP BY 2
UNION ALL
SELECT 'resolutions', coalesce({_month('resolved_at')}, '1970-01'), CAST(count(*) AS BIGINT) FROM resolutions GROUP BY 2
UNION ALL
SELECT 'trades', coalesce({_month('observed_at')}, '1970-01'), CAST(count(*) AS BIGINT) FROM {_MONTHLY_DEDUPED_TRADES} t GROUP BY 2
"""

VERIFY_WRITTEN_RELEASE = f"""
SELECT table_name, period, true AS has_manifest, CAST(0 AS BIGINT) AS files_missing,
       CAST(0 AS BIGINT) AS files_extra, CAST(0 AS BIGINT) AS hash_mismatches, true AS id_matches
FROM ({RESUME_PUBLISH}) p
"""

INSTRUMENT_DAILY_VWAP = f"""
SELECT instrument_id, strftime(epoch_ms(observed_at * 1000), '%Y-%m-%d') AS day,
       CAST(count(*) AS BIGINT) AS n_fills, sum(size) AS volume, sum(price * size) / sum(size) AS vwap
FROM {_MONTHLY_DEDUPED_TRADES} t
WHERE NOT coalesce(starts_with(external_trade_id, 'mark-'), false) AND size > 0 AND observed_at IS NOT NULL
GROUP BY 1, 2
"""

TRADE_CANDLES = f"""
WITH placed AS (SELECT t.*, observed_at - observed_at % 3600 + 3600 AS bar_end FROM {_MONTHLY_DEDUPED_TRADES} t)
SELECT p.instrument_id, o.market_id, o.label AS outcome_label, bar_end AS observed_at,
       greatest(bar_end, max(p.released_at)) AS released_at,
       first(price ORDER BY p.observed_at, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY p.observed_at, trade_id) AS close, sum(size) AS volume, count(*) AS trade_count
FROM placed p LEFT JOIN prediction_outcomes o ON o.instrument_id = p.instrument_id
GROUP BY p.instrument_id, o.market_id, o.label, bar_end
"""

FORECAST_ACCURACY_BY_HORIZON = f"""
WITH pairs AS (
  SELECT r.resolution_id, r.market_id, r.resolved_at, CAST(contains(lower(w.label), 'yes') AS INT) AS yes_won
  FROM resolutions r JOIN prediction_markets m ON m.market_id = r.market_id AND m.market_kind = 'binary'
  JOIN prediction_outcomes w ON w.instrument_id = r.winning_outcome_instrument_id
), horizons AS (SELECT unnest([1, 7, 30, 90]) AS days), known AS (
  SELECT h.days, p.yes_won, b.close, row_number() OVER (
    PARTITION BY h.days, p.resolution_id ORDER BY b.observed_at DESC, b.released_at DESC, b.price_bar_id) AS n
  FROM pairs p CROSS JOIN horizons h JOIN {_candles()} b
    ON b.market_id = p.market_id AND contains(lower(b.label), 'yes') AND b.observed_at IS NOT NULL
    AND b.released_at <= p.resolved_at - 86400 * h.days
)
SELECT h.days AS horizon_days, count(k.close) AS n_forecasts, avg((k.close - k.yes_won) ** 2) AS brier,
       avg(k.close) AS avg_price, avg(k.yes_won) AS yes_rate
FROM horizons h LEFT JOIN known k ON k.days = h.days AND k.n = 1 GROUP BY h.days
"""

TRADES_WITH_LAST_BAR = f"""
SELECT trade_id, instrument_id, observed_at, price, price_bar_id, bar_observed_at, bar_close, price - bar_close AS move FROM (
  SELECT t.trade_id, t.instrument_id, t.observed_at, t.price, b.price_bar_id, b.observed_at AS bar_observed_at, b.close AS bar_close,
         row_number() OVER (PARTITION BY t.trade_id
           ORDER BY b.observed_at DESC NULLS LAST, b.released_at DESC, b.price_bar_id) AS n
  FROM {_MONTHLY_DEDUPED_TRADES} t LEFT JOIN price_bars b
    ON b.instrument_id = t.instrument_id AND b.bar_period = '1 day' AND b.observed_at IS NOT NULL AND b.released_at <= t.observed_at
) x WHERE n = 1
"""

STREAM_PRICE_JUMPS = f"""
WITH gaps AS (
  SELECT *, CAST(coalesce(observed_at - lag(observed_at) OVER line > 1800, true) AS INT) AS begins FROM {_MONTHLY_DEDUPED_TRADES} t
  WINDOW line AS (PARTITION BY instrument_id ORDER BY observed_at, trade_id)
), placed AS (SELECT *, sum(begins) OVER (PARTITION BY instrument_id ORDER BY observed_at, trade_id) AS burst FROM gaps)
SELECT instrument_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       first(price ORDER BY observed_at, trade_id) AS first_price, last(price ORDER BY observed_at, trade_id) AS last_price, count(*) AS trade_count
FROM placed GROUP BY instrument_id, burst
HAVING abs(CAST(CAST(last_price AS VARCHAR) AS DECIMAL(26, 17)) - CAST(CAST(first_price AS VARCHAR) AS DECIMAL(26, 17))) >= 0.05
"""

MOMENTUM_POSITIONS = f"""
WITH ends AS (SELECT market_id, min(resolved_at) AS resolved_at FROM resolutions GROUP BY market_id),
candles AS (
  SELECT c.instrument_id, c.market_id, c.observed_at - 3600 AS start, c.released_at, c.open, c.close, e.resolved_at,
         row_number() OVER series AS seq, count(*) OVER latest AS n, sum(CAST(c.close AS DECIMAL(26, 17))) OVER latest AS total
  FROM ({TRADE_CANDLES}) c JOIN prediction_markets m ON m.market_id = c.market_id AND m.market_kind = 'binary'
  LEFT JOIN ends e ON e.market_id = c.market_id
  WHERE contains(lower(c.outcome_label), 'yes') AND (e.resolved_at IS NULL OR c.observed_at - 3600 <= e.resolved_at)
  WINDOW series AS (PARTITION BY c.instrument_id ORDER BY c.observed_at),
         latest AS (PARTITION BY c.instrument_id ORDER BY c.observed_at ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), signals AS (SELECT *, n = 14 AND CAST(close AS DECIMAL(26, 17)) * 14 > total AS signal FROM candles),
held AS (
  SELECT c.*, coalesce((SELECT arg_max(k.signal, k.start) FROM signals k
    WHERE k.instrument_id = c.instrument_id AND k.released_at <= c.start), false) AS held FROM signals c
), runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY instrument_id, held ORDER BY seq) AS run FROM held
), positions AS (
  SELECT instrument_id, market_id, resolved_at, min(start) AS entry_at, arg_min(open, seq) AS entry_price, max(seq) AS last_seq,
         arg_max(close, seq) AS last_close
  FROM runs WHERE held GROUP BY instrument_id, market_id, resolved_at, run
)
SELECT p.instrument_id, p.market_id, entry_at, entry_price, coalesce(h.start, p.resolved_at) AS exit_at,
       CASE WHEN h.seq IS NOT NULL THEN h.open WHEN p.resolved_at IS NOT NULL THEN last_close END AS exit_price,
       CASE WHEN h.seq IS NOT NULL THEN 'signal' WHEN p.resolved_at IS NOT NULL THEN 'resolved' ELSE 'open' END AS exit_reason,
       CASE WHEN h.seq IS NOT NULL THEN h.open WHEN p.resolved_at IS NOT NULL THEN last_close END - entry_price AS profit
FROM positions p LEFT JOIN held h ON h.instrument_id = p.instrument_id AND h.seq = p.last_seq + 1
"""

RETURN_RISK_BY_CATEGORY = f"""
WITH daily AS (SELECT *, lag(signal) OVER (PARTITION BY market_id ORDER BY seq) AS before FROM ({BACKTEST_DAILY_RETURNS}) d),
returns AS (
  SELECT coalesce(m.category, '(uncategorized)') AS category, d.strat_return AS r
  FROM daily d JOIN prediction_markets m ON m.market_id = d.market_id WHERE d.before = 1 AND d.strat_return IS NOT NULL
), grouped AS (SELECT category, count(*) AS n, quantile_cont(r, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q, list_sort(list(r)) AS sorted FROM returns GROUP BY category)
SELECT category, n AS n_returns, q[1] AS q05, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS q95,
       list_avg(sorted[1:CAST(ceil(n / 20) AS BIGINT)]) AS worst_mean
FROM grouped
"""


def _json_kinds(name: str, dtype: str) -> str:
    from tidemark.schemas import JSON_COLUMN_TYPES

    if name in JSON_COLUMN_TYPES:
        return "('OBJECT', 'ARRAY')"
    return {"string": "('VARCHAR')", "boolean": "('BOOLEAN')"}.get(dtype, "('BIGINT', 'UBIGINT', 'DOUBLE')")


def _staged(table: str) -> str:
    from tidemark.schemas import PUBLISHED_SCHEMAS

    checks = " AND ".join(
        f"coalesce(json_type(line, '$.{f.name}') = 'NULL' OR json_type(line, '$.{f.name}') IN "
        f"{_json_kinds(f.name, f.dataType.simpleString())}, true)"
        for f in PUBLISHED_SCHEMAS[table].fields
    )
    key = "coalesce(json_extract_string(line, '$.external_trade_id'), json_extract_string(line, '$.trade_id'))"
    if table == "trades":
        kept = f"""count(DISTINCT CASE WHEN status = 'accepted' THEN coalesce({key}, '<null>') END)"""
    else:
        kept = "count(*) FILTER (WHERE status = 'accepted')"
    return f"""
SELECT source_file, '{table}' AS table_name, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE status = 'blank') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected_lines,
       CAST({kept} AS BIGINT) AS accepted_rows
FROM (
  SELECT source_file, line,
         CASE WHEN trim(line) = '' THEN 'blank'
              WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND {checks} THEN 'accepted'
              ELSE 'rejected' END AS status
  FROM staged_lines WHERE split_part(source_file, '/', 1) = '{table}'
) s
GROUP BY source_file
"""


CONVERT_STAGED_LINES = "\nUNION ALL\n".join(_staged(t) for t in ("trades", "candles_1d", "markets"))

def _license_json() -> str:
    import json

    from tidemark.operators.build import DEFAULT_LICENSE

    return "'" + json.dumps(DEFAULT_LICENSE, separators=(",", ":")).replace("'", "''") + "'"


_VENUE = "'venue_a'"


def _ids_json(ids: str, key: str) -> str:
    """Per key, JSON object of kind -> greatest value, kinds in byte order."""
    return f"""(
  SELECT {key}, to_json(map(list(external_id_kind ORDER BY external_id_kind),
                            list(v ORDER BY external_id_kind))) AS external_ids
  FROM (SELECT {key}, external_id_kind, max(external_id_value) AS v FROM {ids} GROUP BY 1, 2) g
  GROUP BY {key}
)"""


def _iso(col: str) -> str:
    return f"(strftime(epoch_ms({col} * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z')"


PUBLISH_OUTCOMES = f"""
SELECT o.instrument_id, o.market_id, {_VENUE} AS venue, o.label, o.payoff_on_resolve, false AS derived,
       o.sort_order, {_license_json()} AS license, coalesce(m.period, '1970-01') AS period
FROM prediction_outcomes o LEFT JOIN {_MARKET_PERIODS} m ON m.market_id = o.market_id
"""

PUBLISH_RESOLUTIONS = f"""
SELECT r.resolution_id, r.market_id, {_VENUE} AS venue, r.winning_outcome_instrument_id,
       w.label AS winning_outcome_label, r.resolution_source, r.evidence_uri, r.normalizer_version,
       r.manifest_id, r.resolved_at, r.released_at, r.received_at, r.schema_version,
       coalesce(i.external_ids, '{{}}') AS external_ids, {_license_json()} AS license,
       coalesce({_month('r.resolved_at')}, '1970-01') AS period
FROM resolutions r
LEFT JOIN prediction_outcomes w ON w.instrument_id = r.winning_outcome_instrument_id
LEFT JOIN {_ids_json('provider_market_ids', 'market_id')} i ON i.market_id = r.market_id
"""

PUBLISH_CANDLES_1D = f"""
SELECT c.instrument_id, c.market_id, c.label AS outcome_label, {_VENUE} AS venue, '1d' AS bar_period,
       c.currency, CAST(NULL AS VARCHAR) AS derivation_method, c.normalizer_version, c.manifest_id,
       c.observed_at, c.source_timestamp, c.received_at, c.released_at,
       c.open, c.high, c.low, c.close, c.volume, false AS derived, c.schema_version,
       coalesce(i.external_ids, '{{}}') AS external_ids, {_license_json()} AS license,
       coalesce({_month('c.observed_at')}, '1970-01') AS period
FROM {_candles()} c
LEFT JOIN {_ids_json('provider_instrument_ids', 'instrument_id')} i ON i.instrument_id = c.instrument_id
"""

PUBLISH_TRADES = f"""
SELECT t.trade_id, t.instrument_id, o.market_id, o.label AS outcome_label, {_VENUE} AS venue, t.side,
       t.external_trade_id, t.currency,
       CASE WHEN starts_with(t.external_trade_id, 'mark-') THEN 'price_change_marks' END AS derivation_method,
       t.normalizer_version, t.manifest_id, t.observed_at, t.source_timestamp, t.received_at, t.released_at,
       t.price, t.size, coalesce(starts_with(t.external_trade_id, 'mark-'), false) AS derived, t.schema_version,
       coalesce(i.external_ids, '{{}}') AS external_ids, {_license_json()} AS license,
       coalesce({_month('t.observed_at')}, '1970-01') AS period
FROM {_MONTHLY_DEDUPED_TRADES} t
LEFT JOIN prediction_outcomes o ON o.instrument_id = t.instrument_id
LEFT JOIN {_ids_json('provider_instrument_ids', 'instrument_id')} i ON i.instrument_id = t.instrument_id
"""

PUBLISH_MARKETS = f"""
WITH legs AS (
  SELECT market_id,
         to_json(list({{'instrument_id': instrument_id, 'label': label, 'payoff_on_resolve': payoff_on_resolve,
                        'sort_order': sort_order}} ORDER BY sort_order ASC NULLS LAST, instrument_id ASC)) AS outcomes
  FROM prediction_outcomes GROUP BY market_id
),
first_res AS (
  SELECT market_id,
         to_json({{'resolution_id': resolution_id, 'resolved_at': {_iso('resolved_at')},
                  'released_at': {_iso('released_at')}, 'received_at': {_iso('received_at')},
                  'winning_outcome_instrument_id': winning_outcome_instrument_id,
                  'resolution_source': resolution_source, 'evidence_uri': evidence_uri,
                  'schema_version': schema_version, 'normalizer_version': normalizer_version}}) AS resolution
  FROM (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY resolved_at, resolution_id) AS rn
        FROM resolutions) r
  WHERE rn = 1
)
SELECT m.market_id, {_VENUE} AS venue, m.title, m.category, m.market_kind,
       CASE WHEN f.market_id IS NULL THEN 'open' ELSE 'resolved' END AS status,
       m.resolution_rule,
       CASE WHEN m.resolves_at_planned <> 0 THEN {_iso('m.resolves_at_planned')} END AS resolves_at_planned,
       m.created_at, m.total_volume_usd, false AS derived,
       coalesce(i.external_ids, '{{}}') AS external_ids, coalesce(l.outcomes, '[]') AS outcomes,
       {_license_json()} AS license, f.resolution, k.period
FROM prediction_markets m
JOIN {_MARKET_PERIODS} k ON k.market_id = m.market_id
LEFT JOIN legs l ON l.market_id = m.market_id
LEFT JOIN first_res f ON f.market_id = m.market_id
LEFT JOIN {_ids_json('provider_market_ids', 'market_id')} i ON i.market_id = m.market_id
"""

def _stack(check: str, sql: str, subject: list[str], measures: list[str]) -> str:
    subj = " || '/' || ".join(f"CAST({c} AS VARCHAR)" for c in subject) if subject else "''"
    return "\nUNION ALL\n".join(
        f"SELECT '{check}' AS \"check\", {subj} AS subject, '{m}' AS measure, CAST({m} AS DOUBLE) AS value "
        f"FROM ({sql}) q"
        for m in measures
    )


_GAP_COUNTS = f"""
SELECT t.table_name, count(g.month) AS missing_months
FROM (VALUES ('price_bars'), ('resolutions'), ('trades')) t(table_name)
LEFT JOIN ({MONTH_GAPS}) g ON g.table_name = t.table_name
GROUP BY t.table_name
"""

AUDIT_REPORT = "\nUNION ALL\n".join([
    _stack("bar_census", BAR_CENSUS, ["label"], ["cnt"]),
    _stack("trades_cutoff_split", TRADES_CUTOFF_SPLIT, [], ["after_cutoff", "at_or_before", "total"]),
    _stack("ohlc_violations", OHLC_VIOLATIONS, [], [
        "high_lt_low", "high_lt_open", "high_lt_close", "low_gt_open", "low_gt_close", "negative_volume",
        "open_out", "high_out", "low_out", "close_out", "min_price", "max_price"]),
    _stack("timestamp_violations", TIMESTAMP_VIOLATIONS, ["table_name"],
           ["rows", "released_before_event", "null_timestamps"]),
    _stack("duplicate_key_stats", DUPLICATE_KEY_STATS, ["table_name", "key_name"], [
        "rows", "null_key_rows", "distinct_keys", "surplus_rows", "duplicated_keys", "largest_cluster"]),
    _stack("orphan_keys", ORPHAN_KEYS, ["fk_name"], ["orphan_rows", "total_rows"]),
    _stack("month_gaps", _GAP_COUNTS, ["table_name"], ["missing_months"]),
    _stack("derived_label_audit", DERIVED_LABEL_AUDIT, [], [
        "derived_rows", "genuine_rows", "derived_without_method", "genuine_with_method"]),
])

# Query name -> reference SQL.
REFERENCE_SQL = {
    "calibration_points": CALIBRATION_POINTS,
    "calibration_curve": CALIBRATION_CURVE,
    "calibration_curve_released": CALIBRATION_CURVE_RELEASED,
    "point_in_time_calibration": POINT_IN_TIME_CALIBRATION,
    "calibration_by_category": CALIBRATION_BY_CATEGORY,
    "top_markets_by_volume": TOP_MARKETS_BY_VOLUME,
    "monthly_bar_coverage": MONTHLY_BAR_COVERAGE,
    "coverage_summary": COVERAGE_SUMMARY,
    "outcomes_by_category": OUTCOMES_BY_CATEGORY,
    "resolved_binary_markets": RESOLVED_BINARY_MARKETS,
    "last_close_before_resolution": LAST_CLOSE_BEFORE_RESOLUTION,
    "point_in_time_last_price": POINT_IN_TIME_LAST_PRICE,
    "yes_leg_candles": YES_LEG_CANDLES,
    "bar_census": BAR_CENSUS,
    "bar_lateness_by_instrument": BAR_LATENESS_BY_INSTRUMENT,
    "markets_with_history": MARKETS_WITH_HISTORY,
    "backtest_universe": BACKTEST_UNIVERSE,
    "universe_summary": UNIVERSE_SUMMARY,
    "backtest_daily_returns": BACKTEST_DAILY_RETURNS,
    "momentum_backtest": MOMENTUM_BACKTEST,
    "momentum_backtest_as_of": MOMENTUM_BACKTEST_AS_OF,
    "backtest_summary": BACKTEST_SUMMARY,
    "backtest_window_sweep": BACKTEST_WINDOW_SWEEP,
    "return_distribution": RETURN_DISTRIBUTION,
    "top_backtests": TOP_BACKTESTS,
    "market_external_ids": MARKET_EXTERNAL_IDS,
    "instrument_external_ids": INSTRUMENT_EXTERNAL_IDS,
    "market_outcome_legs": MARKET_OUTCOME_LEGS,
    "first_resolution_per_market": FIRST_RESOLUTION_PER_MARKET,
    "dedupe_trades_global": DEDUPE_TRADES_GLOBAL,
    "derived_trade_labels": DERIVED_TRADE_LABELS,
    "genuine_trade_tape": GENUINE_TRADE_TAPE,
    "derived_label_audit": DERIVED_LABEL_AUDIT,
    "trades_cutoff_split": TRADES_CUTOFF_SPLIT,
    "ohlc_violations": OHLC_VIOLATIONS,
    "timestamp_violations": TIMESTAMP_VIOLATIONS,
    "duplicate_key_stats": DUPLICATE_KEY_STATS,
    "orphan_keys": ORPHAN_KEYS,
    "month_gaps": MONTH_GAPS,
    "release_snapshot_id": RELEASE_SNAPSHOT_ID,
    "verify_manifests": VERIFY_MANIFESTS,
    "reconcile_counts": RECONCILE_COUNTS,
    "scan_published_table": SCAN_PUBLISHED_TABLE,
    "month_slice": MONTH_SLICE,
    "secret_guard": SECRET_GUARD,
    "secret_scan": SECRET_SCAN,
    "stream_monthly_coverage": STREAM_MONTHLY_COVERAGE,
    "stream_latest_trade_price": STREAM_LATEST_TRADE_PRICE,
    "stream_trade_dedupe": STREAM_TRADE_DEDUPE,
    "table_row_counts": TABLE_ROW_COUNTS,
    "schema_conformance": SCHEMA_CONFORMANCE,
    "series_spot_check": SERIES_SPOT_CHECK,
    "market_month_keys": MARKET_MONTH_KEYS,
    "partition_placement": PARTITION_PLACEMENT,
    "resume_publish": RESUME_PUBLISH,
    "verify_written_release": VERIFY_WRITTEN_RELEASE,
    "instrument_daily_vwap": INSTRUMENT_DAILY_VWAP,
    "trade_candles": TRADE_CANDLES,
    "forecast_accuracy_by_horizon": FORECAST_ACCURACY_BY_HORIZON,
    "trades_with_last_bar": TRADES_WITH_LAST_BAR,
    "stream_price_jumps": STREAM_PRICE_JUMPS,
    "momentum_positions": MOMENTUM_POSITIONS,
    "return_risk_by_category": RETURN_RISK_BY_CATEGORY,
    "publish_outcomes": PUBLISH_OUTCOMES,
    "publish_resolutions": PUBLISH_RESOLUTIONS,
    "publish_candles_1d": PUBLISH_CANDLES_1D,
    "publish_trades": PUBLISH_TRADES,
    "publish_markets": PUBLISH_MARKETS,
    "audit_report": AUDIT_REPORT,
}
