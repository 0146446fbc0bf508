"""Sinks, resume, secret guard, manifests and release ids, with exact round trips."""

from __future__ import annotations

import glob
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import T0, bar, leg, market, table, trade
from conftest import normalise
from tidemark.operators import build as B
from tidemark.operators import manifest as M
from tidemark.plans import publish as P
from tidemark.sources import sinks
from tidemark.sources.tables import scan_table


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def candles(spark, n_months=3):
    legs = table(spark, "prediction_outcomes", [leg("y", "m", "Yes"), leg("n", "m", "No", 1)])
    bars = table(spark, "price_bars", [
        bar(f"b{m}{d}{i}", i, T0 + (m * 31 + d) * 86400, 0.5)
        for m in range(n_months) for d in range(3) for i in ("y", "n")
    ] + [dict(bar("null", "y", T0, 0.5), observed_at=None)])
    ids = table(spark, "provider_instrument_ids", [])
    return B.build_candles(bars, legs, ids)


def test_round_trip_is_lossless_in_both_layouts(spark):
    out = fresh()
    df = candles(spark)
    written = {r.period: r.row_count for r in sinks.write_monthly(df, out, "candles_1d").collect()}
    assert written == {"2026-01": 6, "2026-02": 6, "2026-03": 6, "1970-01": 1}
    back = sinks.read_written(spark, out, "candles_1d")
    assert normalise(back.collect()) == normalise(df.collect())
    scanned = scan_table(spark, out, "candles_1d")
    assert scanned.columns == [c for c in df.columns if c != "period"]
    assert scanned.count() == 19
    # The bare YYYY/MM layout reads the same.
    bare = fresh()
    for path in glob.glob(f"{out}/candles_1d/year=*/month=*/*.parquet"):
        y = path.split("year=")[1][:4]
        m = path.split("month=")[1][:2]
        os.makedirs(f"{bare}/candles_1d/{y}/{m}", exist_ok=True)
        with open(path, "rb") as src, open(f"{bare}/candles_1d/{y}/{m}/{os.path.basename(path)}", "wb") as dst:
            dst.write(src.read())
    assert normalise(scan_table(spark, bare, "candles_1d").collect()) == normalise(scanned.collect())


def test_resume_skips_completed_months_and_overwrite_replaces_one(spark):
    out = fresh()
    first = sinks.write_monthly(candles(spark, 2), out, "candles_1d", done=["2026-02"])
    assert {r.period for r in first.collect()} == {"2026-01", "1970-01"}
    second = sinks.write_monthly(candles(spark, 3), out, "candles_1d")
    assert {r.period for r in second.collect()} == {"2026-02", "2026-03"}
    assert sinks.write_monthly(candles(spark, 3), out, "candles_1d").count() == 0
    before = sinks.read_written(spark, out, "candles_1d").groupBy("period").count().collect()
    refreshed = candles(spark, 3).where(F.col("period") == "2026-03").limit(2)
    sinks.write_monthly(refreshed, out, "candles_1d", overwrite=True)
    after = {r.period: r["count"] for r in sinks.read_written(spark, out, "candles_1d").groupBy("period").count().collect()}
    assert after["2026-03"] == 2
    assert {p: c for p, c in after.items() if p != "2026-03"} == {r.period: r["count"] for r in before if r.period != "2026-03"}


def test_secret_guard_refuses_the_write(spark):
    out = fresh()
    # Made-up credential fragment planted for the test.
    mk = table(spark, "prediction_markets", [market("a", resolution_rule="token sk_live_TESTONLY")])
    rows = B.build_markets(mk, table(spark, "prediction_outcomes", []), table(spark, "resolutions", []),
                           table(spark, "provider_market_ids", []))
    with pytest.raises(sinks.SecretFound) as err:
        sinks.write_monthly(rows, out, "markets", secret_fragment="sk_live_")
    assert "TESTONLY" not in str(err.value)
    assert not glob.glob(f"{out}/markets/**/*.parquet", recursive=True)


def test_inventory_hashes_match_hashlib_and_manifests_verify(spark):
    out = fresh()
    sinks.write_monthly(candles(spark), out, "candles_1d")
    inv = M.file_inventory(spark, out, ["candles_1d"]).collect()
    assert inv
    for r in inv:
        with open(f"{out}/{r.path}", "rb") as fh:
            data = fh.read()
        assert r.sha256 == hashlib.sha256(data).hexdigest() and r.size_bytes == len(data)
    assert sum(r.row_count for r in inv) == 19
    inventory = spark.createDataFrame(inv)
    manifests = M.partition_manifests(inventory)
    M.write_manifests(manifests, out).collect()
    checked = M.verify_manifests(inventory, out).collect()
    assert all(r.has_manifest and r.id_matches and r.files_missing == r.files_extra == r.hash_mismatches == 0
               for r in checked)
    dropped = inventory.where(F.col("period") != "2026-03")
    extra = {r.period: r for r in M.verify_manifests(dropped, out).collect()}
    assert extra["2026-03"].has_manifest and extra["2026-03"].files_extra >= 1 and not extra["2026-03"].id_matches
    tampered = inventory.withColumn("sha256", F.when(F.col("period") == "2026-02", F.lit("0" * 64)).otherwise(F.col("sha256")))
    bad = {r.period: r for r in M.verify_manifests(tampered, out).collect()}
    assert bad["2026-02"].hash_mismatches >= 1 and not bad["2026-02"].id_matches


def test_two_hash_orders(spark):
    ff, zero = "f" * 64, "0" * 64
    inv = spark.createDataFrame([
        ("t/2026/01/a.parquet", "t", "2026-01", ff, 1, 1),
        ("t/2026/01/b.parquet", "t", "2026-01", zero, 1, 1),
    ], "path string, table_name string, period string, sha256 string, size_bytes bigint, row_count bigint")
    snap = M.partition_manifests(inv).collect()[0].snapshot_id
    assert snap == hashlib.sha256((ff + zero).encode()).hexdigest()
    rel = M.release_snapshot(inv).collect()[0]
    assert rel.release_id == hashlib.sha256((zero + ff).encode()).hexdigest()
    assert (rel.partition_count, rel.file_count, rel.total_row_count) == (1, 2, 2)
    empty = M.release_snapshot(inv, table_name="none").collect()[0]
    assert (empty.file_count, empty.release_id) == (0, "(no files)")


def test_publish_release_seals_every_partition(spark, roots):
    out = fresh()
    written = P.publish_release(spark, roots["sf0.001"], out_root=out).collect()
    assert {r.table_name for r in written} == {"markets", "outcomes", "candles_1d", "resolutions", "trades"}
    for r in written:
        files = sorted(glob.glob(f"{out}/{r.table_name}/year={r.period[:4]}/month={r.period[5:]}/*.parquet"))
        assert len(files) == r.file_count
        digest = hashlib.sha256("".join(hashlib.sha256(open(f, "rb").read()).hexdigest() for f in files).encode())
        assert digest.hexdigest() == r.snapshot_id
        assert os.path.exists(f"{out}/{r.table_name}/year={r.period[:4]}/month={r.period[5:]}/_manifest.json")
    again = P.resume_publish(spark, roots["sf0.001"], out_root=out)
    assert again.count() == 0


def test_trades_are_deduplicated_before_the_write(spark):
    out = fresh()
    tr = table(spark, "trades", [trade("t1", "i", T0, T0 + 1, "mark-x"), trade("t2", "i", T0, T0 + 2, "mark-x")])
    rows = B.build_trades(tr, table(spark, "prediction_outcomes", []), table(spark, "provider_instrument_ids", []))
    sinks.write_monthly(rows, out, "trades")
    back = sinks.read_written(spark, out, "trades").collect()
    assert [r.trade_id for r in back] == ["t1"] and back[0].derived is True


def crc(path: str) -> str:
    return os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")


def test_verify_release_detects_a_changed_file(spark, roots):
    out = fresh()
    P.publish_release(spark, roots["sf0.001"], out_root=out).collect()
    clean = P.verify_release(spark, out).collect()
    assert clean and all(r.has_manifest and r.id_matches and r.hash_mismatches == 0 for r in clean)
    victim, donor = sorted(glob.glob(f"{out}/trades/year=*/month=*/*.parquet"))[:2]
    # Swap in another file's bytes (and its checksum sidecar), as a silent rewrite would.
    for src, dst in ((donor, victim), (crc(donor), crc(victim))):
        with open(src, "rb") as fh:
            data = fh.read()
        with open(dst, "wb") as fh:
            fh.write(data)
    checked = P.verify_release(spark, out, tables=["trades"]).collect()
    bad = [r for r in checked if r.hash_mismatches or not r.id_matches]
    assert len(bad) == 1


def test_period_range_prunes_month_folders(spark):
    out = fresh()
    sinks.write_monthly(candles(spark), out, "candles_1d")
    df = sinks.read_written(spark, out, "candles_1d", "2026-02", "2026-03")
    assert {r.period for r in df.select("period").distinct().collect()} == {"2026-02", "2026-03"}
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_month_slice_matches_the_full_publish(spark, roots):
    root = roots["odd"]
    full = fresh()
    P.publish_tables(spark, root, full, tables=["markets", "outcomes"])
    for table, period in (("markets", "2026-06"), ("outcomes", "2025-03"), ("markets", "1970-01")):
        sliced = P.month_slice(spark, root, table, period, out_root=fresh()).collect()
        want = sinks.read_written(spark, full, table).where(F.col("period") == period).count()
        assert [(r.table_name, r.period, r.row_count) for r in sliced] == ([(table, period, want)] if want else [])


def test_publish_refuses_a_table_holding_the_fragment(spark, roots):
    root = roots["sf0.1"]
    from tidemark.plans.audit_jobs import secret_guard

    counts = {r.table_name: r.hit_rows for r in secret_guard(spark, root, "sk_live_").collect()}
    out = fresh()
    if counts["prediction_markets"]:
        with pytest.raises(sinks.SecretFound):
            P.publish_table(spark, root, out, "markets", secret_fragment="sk_live_")
        assert not glob.glob(f"{out}/markets/**/*.parquet", recursive=True)
    if counts["prediction_outcomes"] == 0:
        assert P.publish_table(spark, root, out, "outcomes", secret_fragment="sk_live_").count() > 0


def test_a_secret_in_any_table_stops_the_whole_release(spark, roots):
    root = roots["sf0.1"]
    out = fresh()
    with pytest.raises(sinks.SecretFound):
        P.publish_tables(spark, root, out, secret_fragment="sk_live_")
    assert not glob.glob(f"{out}/*/year=*")
    with pytest.raises(sinks.SecretFound):
        P.resume_publish(spark, root, out_root=out)
    assert not glob.glob(f"{out}/*/year=*")


def test_resume_writes_only_the_tables_that_are_missing(spark, roots):
    root = roots["sf0.001"]
    out = fresh()
    P.publish_tables(spark, root, out, tables=["outcomes", "trades"])
    before = {t: sorted(glob.glob(f"{out}/{t}/year=*/month=*/*.parquet")) for t in ("outcomes", "trades")}
    assert all(before.values())
    resumed = P.resume_publish(spark, root, out_root=out).collect()
    assert {r.table_name for r in resumed} == {"markets", "candles_1d", "resolutions"}
    assert before == {t: sorted(glob.glob(f"{out}/{t}/year=*/month=*/*.parquet")) for t in ("outcomes", "trades")}
    assert P.resume_publish(spark, root, out_root=out).count() == 0
