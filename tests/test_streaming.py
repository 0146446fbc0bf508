"""Streaming jobs give the batch answer whatever the batch split, and restarts do not double count."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from conftest import normalise
from tidemark.operators import analytics as A
from tidemark.operators import build as B
from tidemark.sources.tables import read_source
from tidemark.streaming import jobs as S


def split_copy(spark, root: str, table: str, parts: int = 5) -> str:
    """The table rewritten by Spark as several shuffled files, so a stream sees several batches."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_source(spark, root, table).repartition(parts).write.parquet(f"{out}/{table}")
    return f"{out}/{table}"


def test_a_large_month_of_the_tape_is_written_by_several_tasks(spark, roots):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {key: spark.conf.get(key) for key in sizes}
    for key in sizes:
        spark.conf.set(key, "1k")
    try:
        S.stream_trade_dedupe(spark, roots["sf0.01"], out=out)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(len(list(month.glob("*.parquet"))) for month in Path(out, "tape").glob("period=*")) > 1


def test_trade_dedupe_stream_matches_batch(spark, roots):
    root = roots["odd"]
    folder = split_copy(spark, root, "trades")
    got = S.stream_trade_dedupe(spark, folder, files_per_batch=1, pattern="*.parquet")
    trades = read_source(spark, root, "trades")
    want = B.dedupe_trades(trades).select("period", "dedupe_key", "trade_id", "instrument_id", "observed_at",
                                          "received_at", "copies")
    assert normalise(got.collect()) == normalise(want.collect())


def test_restart_resumes_without_double_counting(spark, roots):
    root = roots["sf0.001"]
    folder = split_copy(spark, root, "trades", parts=3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = S.stream_latest_trade_price(spark, folder, out=out, files_per_batch=1, pattern="*.parquet")
    first_rows = normalise(first.collect())
    again = S.stream_latest_trade_price(spark, folder, out=out, files_per_batch=1, pattern="*.parquet")
    assert normalise(again.collect()) == first_rows
    total = sum(r[-1] for r in first_rows)
    assert total == read_source(spark, root, "trades").count()


def test_coverage_stream_matches_batch(spark, roots):
    root = roots["odd"]
    got = S.stream_monthly_coverage(spark, root, files_per_batch=1)
    want = A.monthly_coverage(B.candles(read_source(spark, root, "price_bars"),
                                        read_source(spark, root, "prediction_outcomes")))
    assert normalise(got.collect()) == normalise(want.collect())


def test_watermarked_marks_are_final_daily_summaries(spark, roots):
    root = roots["sf0.001"]
    got = S.stream_watermarked_marks(spark, root)
    trades = read_source(spark, root, "trades").where(F.col("external_trade_id").startswith("mark-"))
    last_day = trades.agg(F.max("observed_at")).collect()[0][0] // 86400
    per_day = trades.groupBy("instrument_id", F.date_format(F.timestamp_seconds("observed_at"), "yyyy-MM-dd").alias("day")).agg(
        F.count("*").alias("n"))
    emitted = {(r.instrument_id, r.day): r.n_marks for r in got.collect()}
    expected = {(r.instrument_id, r.day): r.n for r in per_day.collect()}
    assert emitted
    for k, n in emitted.items():
        assert expected[k] == n
    # Only days the watermark has not yet passed may be missing.
    import datetime as dt

    for k in set(expected) - set(emitted):
        day = dt.date.fromisoformat(k[1])
        assert (day - dt.date(1970, 1, 1)).days >= last_day - 1


def test_marks_arriving_after_the_watermark_are_dropped(spark):
    import time

    from builders import T0, table, trade

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = 86400
    early = [trade(f"a{i}", "i1", T0 + 10 * day + i, T0 + 10 * day + i, f"mark-a{i}") for i in range(3)]
    later = [trade(f"c{i}", "i1", T0 + 12 * day + i, T0 + 12 * day, f"mark-c{i}") for i in range(2)]
    # Made-up marks for a day long past, arriving in the last file.
    late = [trade(f"b{i}", "i1", T0 + 2 * day + i, T0 + 13 * day, f"mark-b{i}") for i in range(2)]
    for n, rows in enumerate([early, later, late]):
        table(spark, "trades", rows).coalesce(1).write.parquet(f"{folder}/batch{n}")
        time.sleep(1.1)  # files are taken in modification-time order
    got = {r.day: r.n_marks for r in S.stream_watermarked_marks(spark, f"{folder}/*", files_per_batch=1,
                                                                   pattern="*.parquet").collect()}
    assert got.get("2026-01-11") == 3
    assert "2026-01-03" not in got


def test_coverage_restart_does_not_double_count(spark, roots):
    root = roots["sf0.001"]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = normalise(S.stream_monthly_coverage(spark, root, out=out, files_per_batch=1).collect())
    again = normalise(S.stream_monthly_coverage(spark, root, out=out, files_per_batch=1).collect())
    assert first == again
    want = A.monthly_coverage(B.candles(read_source(spark, root, "price_bars"),
                                        read_source(spark, root, "prediction_outcomes")))
    assert first == normalise(want.collect())


def test_closed_months_are_merged_once_and_the_tape_equals_the_batch(spark):
    import os
    import time

    from builders import T0, table, trade
    from tidemark.streaming.tape import deduped_tape

    day, folder, out = 86400, tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    months = [[trade(f"t{m}-{i}", "i1", T0 + 31 * m * day + i * day, T0 + 31 * m * day + i * day + 9, f"e{i % 4}", i / 10) for i in range(8)]
              for m in range(5)]
    # Copies that arrive a month later, and one that comes when its month has long been closed.
    months[1].append(trade("copy", "i1", T0 + 2 * day, T0 + 40 * day, "e2", 0.9))
    taken = [row for rows in months for row in rows]
    months[4] = months[4] + [trade("late", "i1", T0 + 3 * day, T0 + 150 * day, "late", 0.9)]
    tapes = []
    for m, rows in enumerate(months):
        table(spark, "trades", rows).coalesce(1).write.parquet(f"{folder}/batch{m}")
        time.sleep(1.1)  # files are taken in modification-time order
        tapes.append(deduped_tape(spark, f"{folder}/*", out, lateness="20 days", pattern="*.parquet"))
    want = B.dedupe_trades(table(spark, "trades", taken)).select(*tapes[-1].columns)
    assert normalise(tapes[-1].collect()) == normalise(want.collect())
    closed = {str(p): os.stat(p).st_mtime_ns for p in Path(out, "tape").glob("period=*/*.parquet")}
    assert {Path(p).parent.name for p in closed} >= {"period=2026-01", "period=2026-02"}
    again = deduped_tape(spark, f"{folder}/*", out, lateness="20 days", pattern="*.parquet")
    assert normalise(again.collect()) == normalise(want.collect())
    assert {p: os.stat(p).st_mtime_ns for p in closed} == closed


def test_price_jumps_do_not_depend_on_the_batch_split(spark, roots):
    from tidemark.streaming.tape import stream_price_jumps

    folder = split_copy(spark, roots["sf0.001"], "trades")
    split = stream_price_jumps(spark, folder, files_per_batch=1, pattern="*.parquet")
    assert normalise(split.collect()) == normalise(stream_price_jumps(spark, roots["sf0.001"]).collect())
