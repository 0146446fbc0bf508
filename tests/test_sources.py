"""Source reading: row counts with missing tables, SQL views, and projection to declared columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.schemas import SOURCE_SCHEMAS
from tidemark.sources.tables import scan_source, table_row_counts


def test_missing_table_is_reported_not_raised(spark, roots):
    rows = {r.table_name: r for r in table_row_counts(spark, roots["sf0.001"], ["trades", "no_such_table"]).collect()}
    assert rows["trades"].present is True and rows["trades"].row_count > 0
    assert rows["no_such_table"].present is False and rows["no_such_table"].row_count is None
    assert spark.sql("SELECT count(*) AS n FROM trades").collect()[0].n == rows["trades"].row_count


def test_scan_source_projects_and_casts(spark):
    df = spark.createDataFrame([("i1", "m1", "Yes", "1", "2", "extra")],
                               "instrument_id string, market_id string, label string, payoff_on_resolve string, "
                               "sort_order string, junk string")
    out = scan_source(df, "prediction_outcomes")
    assert out.columns == [f.name for f in SOURCE_SCHEMAS["prediction_outcomes"].fields]
    r = out.collect()[0]
    assert r.payoff_on_resolve == 1.0 and r.sort_order == 2
    assert dict(out.dtypes)["sort_order"] == "int"
    assert out.where(F.col("label") == "Yes").count() == 1
