"""Column expressions shared by the jobs: month keys, ISO times, JSON text,
price bins, rounding and leg-label tests.  All of them are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month folder used for rows whose time is missing or unparsable.
EPOCH_MONTH = "1970-01"

# ISO 8601 instant with optional fraction and a 'Z' or +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# Text form of a UTC instant, e.g. 2026-06-11T16:30:16.000Z.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of_epoch(c: str | Column) -> Column:
    """'YYYY-MM' UTC month of epoch seconds; NULL stays NULL."""
    return F.date_format(F.timestamp_seconds(_col(c)), "yyyy-MM")


def parse_iso_instant(c: str | Column) -> Column:
    """Timestamp of an ISO 8601 instant with its offset; NULL if not one."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def month_of_iso(c: str | Column) -> Column:
    """'YYYY-MM' UTC month of ISO text; NULL when NULL or unparsable."""
    return F.date_format(parse_iso_instant(c), "yyyy-MM")


def iso_utc_of_epoch(c: str | Column) -> Column:
    """Epoch seconds as ISO UTC text with milliseconds; NULL stays NULL."""
    return F.date_format(F.timestamp_seconds(_col(c)), ISO_UTC_FORMAT)


def iso_utc_of_iso(c: str | Column) -> Column:
    """ISO text with any offset, normalised to UTC text; NULL if unparsable."""
    return F.date_format(parse_iso_instant(c), ISO_UTC_FORMAT)


def period_or_epoch(month: Column) -> Column:
    """Folder month, filing missing months under 1970-01."""
    return F.coalesce(month, F.lit(EPOCH_MONTH))


def to_json_text(c: str | Column) -> Column:
    """Valid JSON text of a map, array or struct, keeping NULL fields."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def contains_yes(label: str | Column) -> Column:
    """True when the label contains 'yes' in any case ('Reyes' counts)."""
    return F.coalesce(F.lower(_col(label)).contains("yes"), F.lit(False))


def contains_no(label: str | Column) -> Column:
    """True when the label contains 'no' in any case ('November' counts)."""
    return F.coalesce(F.lower(_col(label)).contains("no"), F.lit(False))


def price_bucket(c: str | Column) -> Column:
    """Left-closed tenth: floor(x * 10) / 10, so 0.5 is bucket 0.5."""
    return F.floor(_col(c) * 10) / 10.0


def price_bin(c: str | Column) -> Column:
    """Right-closed ten-point bin label: [0, 0.1] is '0-10%', (0.1, 0.2] '10-20%'."""
    c = _col(c)
    expr = F.when((c >= 0.0) & (c <= 0.1), F.lit("0-10%"))
    for i in range(2, 11):
        expr = expr.when((c > (i - 1) / 10.0) & (c <= i / 10.0), F.lit(f"{(i - 1) * 10}-{i * 10}%"))
    return expr


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round to `digits` decimals, halves away from zero, after scaling."""
    p = float(10**digits)
    return F.round(_col(c) * p, 0) / p


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to `digits` decimals, halves to even, after scaling."""
    p = float(10**digits)
    return F.bround(_col(c) * p, 0) / p


def strict_json(c: str | Column) -> Column:
    """The text's JSON value as a variant; NULL unless the text is exactly one JSON value.

    A plain parse stops after the first value.  Here the text must also fit
    between two others, and be the only element of an array.
    """
    text = F.col(c) if isinstance(c, str) else c
    framed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":0}')))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when((F.try_variant_get(framed, "$.end", "int") == 0) & single, F.try_parse_json(text))
