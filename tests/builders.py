"""Small hand-made source tables for edge-case tests."""

from __future__ import annotations

from tidemark.schemas import SOURCE_SCHEMAS

DAY = 86400
T0 = 1767225600  # 2026-01-01 00:00 UTC


def table(spark, name: str, rows: list[dict]):
    """A source table from dicts; missing columns are NULL."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def market(market_id: str, kind: str = "binary", **kw) -> dict:
    return {"market_id": market_id, "title": f"title {market_id}", "category": "Cat",
            "market_kind": kind, "resolution_rule": "rule", "natural_id": market_id,
            "created_at": "2025-01-15T00:00:00.000Z", **kw}


def leg(instrument_id: str, market_id: str, label: str, sort_order: int | None = 0) -> dict:
    return {"instrument_id": instrument_id, "market_id": market_id, "label": label,
            "payoff_on_resolve": 1.0, "sort_order": sort_order}


def bar(bar_id: str, instrument_id: str, observed_at: int, close: float, open_: float | None = None,
        lag: int = 60, period: str = "1 day") -> dict:
    o = close if open_ is None else open_
    return {"price_bar_id": bar_id, "instrument_id": instrument_id, "observed_at": observed_at,
            "source_timestamp": observed_at, "received_at": observed_at + lag,
            "released_at": None if lag is None else observed_at + lag, "bar_period": period,
            "open": o, "high": max(o, close), "low": min(o, close), "close": close, "volume": 1.0,
            "currency": "USDC", "manifest_id": "m", "schema_version": 2, "normalizer_version": "1"}


def resolution(resolution_id: str, market_id: str, resolved_at: int, winner: str,
               released_at: int | None = None) -> dict:
    return {"resolution_id": resolution_id, "market_id": market_id, "resolved_at": resolved_at,
            "released_at": resolved_at + 60 if released_at is None else released_at,
            "received_at": resolved_at + 30, "winning_outcome_instrument_id": winner,
            "resolution_source": "oracle", "schema_version": 1, "normalizer_version": "1",
            "manifest_id": "m"}


def trade(trade_id: str, instrument_id: str, observed_at: int, received_at: int,
          external_trade_id: str | None, price: float = 0.5) -> dict:
    return {"trade_id": trade_id, "instrument_id": instrument_id, "observed_at": observed_at,
            "source_timestamp": observed_at, "received_at": received_at, "released_at": received_at + 5,
            "price": price, "size": 0.0, "external_trade_id": external_trade_id, "currency": "USDC",
            "manifest_id": "m", "schema_version": 2, "normalizer_version": "1"}


def universe_rows(spark, market_id: str, opens: list[float], closes: list[float], lags=None):
    """Backtest universe rows for one market, one bar per day."""
    rows = []
    for i, (o, c) in enumerate(zip(opens, closes)):
        t = T0 + i * DAY
        lag = 60 if lags is None else lags[i]
        rows.append((market_id, "r1", "t", "c", T0 + 400 * DAY, "i1", t, t + lag, o, max(o, c),
                     min(o, c), c, 1.0))
    schema = ("market_id string, resolution_id string, title string, category string, resolved_at bigint, "
              "instrument_id string, observed_at bigint, released_at bigint, open double, high double, "
              "low double, close double, volume double")
    return rows, schema
