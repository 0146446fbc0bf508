"""As-of joins, blocked series, exact quantiles, release history and clustered files on small tables made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import DAY, T0, bar, leg, market, resolution, table, trade
from conftest import normalise
from tidemark.operators.quantiles import order_statistics, quantiles, tail_means
from tidemark.operators.summaries import active_markets, store_summaries
from tidemark.operators.timeline import in_blocks, latest_known
from tidemark.plans import history as H
from tidemark.plans import layout_jobs as L
from tidemark.plans import publish as P
from tidemark.plans.analytics_jobs import forecast_accuracy_by_horizon
from tidemark.plans.tape_jobs import walk_forward_forecasts
from tidemark.schemas import PUBLISHED_SCHEMAS, PUBLISHED_TABLES, SOURCE_TABLES
from tidemark.sources import clustered
from tidemark.sources.sinks import read_written
from tidemark.sources.tables import Sources


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_as_of_join_equals_trying_every_fact(spark):
    r = random.Random(4)
    events = [(i, r.choice("aaaab") if i else None, r.randrange(0, 60)) for i in range(300)] + [(300, "z", 5), (301, "a", None)]
    facts = [(r.choice("aab"), r.choice([None, *range(0, 60)]), r.randrange(0, 20), f"f{i:03}") for i in range(150)]
    events_df = spark.createDataFrame(events, "id int, k string, t bigint")
    facts_df = spark.createDataFrame(facts, "k string, known bigint, day bigint, name string")
    for block in (7, 10_000):
        got = latest_known(events_df, facts_df, "k", "t", "known", [-F.col("day"), F.col("name")], {"name": "fact", "day": "fact_day"}, block)
        expected = []
        for i, k, t in events:
            seen = [(-day, name) for fk, known, day, name in facts if fk == k and None not in (known, t) and known <= t]
            day, name = min(seen) if seen else (None, None)
            expected.append((i, k, t, name, None if day is None else -day))
        assert normalise(got.collect()) == normalise(expected)
    assert latest_known(events_df, facts_df.limit(0), "k", "t", "known", [F.col("name")], {"name": "fact"}).where("fact is null").count() == len(events)


def test_blocks_give_frames_the_rows_they_need(spark):
    r = random.Random(2)
    rows = [(k, t, r.randrange(100)) for k in "ab" for t in sorted(r.sample(range(400), 90))]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint")

    def sums(keys):
        line = Window.partitionBy(*keys).orderBy("t")
        return [F.sum("v").over(line.rowsBetween(-4, 0)).alias("before"), F.lead("v", 2).over(line).alias("after")]

    whole = df.select("k", "t", *sums(["k"]))
    for block in (3, 50, 1000):
        dealt = in_blocks(df, "k", "t", before=4, after=2, block=block)
        assert dealt.where("own").count() == len(rows)
        assert normalise(dealt.select("k", "t", "own", *sums(["k", "block"])).where("own").drop("own").collect()) == normalise(whole.collect())


def test_quantiles_are_exact(spark):
    r = np.random.default_rng(1)
    groups = {"same": np.zeros(50), "one": np.array([0.3]), "mixed": np.concatenate([np.zeros(200), r.normal(size=333), [1e9, -1e-9]]), None: r.random(40)}
    values = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() if g for v in vs], "grp string, value double").repartition(5)
    shares = [0.0, 0.05, 0.5, 0.95, 1.0]
    tails = {x.grp: x.tail_mean for x in tail_means(values, 20).collect()}
    for row in quantiles(values, shares).collect():
        own = np.sort(groups[row.grp])
        assert row.n == len(own) and [row.q[p] for p in shares] == pytest.approx(np.quantile(own, shares).tolist(), abs=1e-15)
        assert tails[row.grp] == pytest.approx(own[:-(-len(own) // 20)].mean())
    assert order_statistics(values, spark.createDataFrame([("one", 2), ("none", 1)], "grp string, rank bigint")).count() == 0


@pytest.fixture(scope="module")
def root(spark):
    out = fresh()
    rows = {
        "prediction_markets": [market("m"), market("n", created_at="2025-03-01T00:00:00.000Z")],
        "prediction_outcomes": [leg("y", "m", "Yes"), leg("x", "m", "No", 1), leg("z", "n", "YES", None)],
        "provider_instrument_ids": [{"instrument_id": "y", "external_id_kind": "k", "external_id_value": "v1"}],
        "price_bars": [bar("b1", "y", T0, 0.5), bar("b2", "y", T0 + 40 * DAY, 0.6), bar("b3", "x", T0 + DAY, 0.5, lag=30 * DAY)],
        "resolutions": [resolution("r", "m", T0 + 41 * DAY, "y")],
        "trades": [trade("t1", "y", T0 + 10, T0 + 20, "e1", 0.4), trade("t2", "y", T0 + 10, T0 + 50 * DAY, "e1", 0.9),
                   trade("t3", "z", T0 + 33 * DAY, T0 + 34 * DAY, None, 0.7)],
    }
    for name in SOURCE_TABLES:
        table(spark, name, rows.get(name, [])).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return out


def held(spark, store: str, release_id: str | None) -> dict:
    return {t: normalise(H.read_release(spark, store, t, release_id).collect()) for t in PUBLISHED_TABLES}


def published(spark, root: str, t: int) -> dict:
    s = Sources(spark, root).received_by(t)
    return {name: normalise(P.build_table(s, name).select(*PUBLISHED_SCHEMAS[name].fieldNames(), "period").collect()) for name in PUBLISHED_TABLES}


def test_every_release_stays_readable_and_whole(spark, root):
    store, times = fresh(), [T0 + 100, T0 + 35 * DAY, T0 + 60 * DAY]
    with pytest.raises(LookupError):
        H.find_release(spark, store)
    made = []
    for t in times:
        made.append(H.add_release(spark, store, root, t))
        assert held(spark, store, None) == published(spark, root, t)
    assert len({r.release_id for r in made}) == 3
    for t, release in zip(times, made):
        assert held(spark, store, release.release_id) == published(spark, root, t)
    # The same arrivals again change nothing, and no file of a release is ever written anew.
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{store}/months/**/*.parquet", recursive=True)}
    assert H.add_release(spark, store, root, times[-1]).release_id == made[-1].release_id
    assert {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{store}/months/**/*.parquet", recursive=True)} == files
    with pytest.raises(ValueError):
        H.add_release(spark, store, root, T0)


def test_an_unfinished_release_is_invisible(spark, root, monkeypatch):
    store = fresh()
    first = H.add_release(spark, store, root, T0 + 100)

    def interrupted(*args):
        raise RuntimeError("interrupted")

    monkeypatch.setattr(H.M, "release_snapshot", interrupted)
    with pytest.raises(RuntimeError):
        H.add_release(spark, store, root, T0 + 60 * DAY)
    monkeypatch.undo()
    assert H.releases(spark, store) == [first] and held(spark, store, None) == published(spark, root, T0 + 100)
    H.add_release(spark, store, root, T0 + 60 * DAY)
    assert held(spark, store, None) == published(spark, root, T0 + 60 * DAY)


def test_an_update_touches_only_months_that_change(spark, root):
    found = {(r.table_name, r.period): tuple(r)[2:] for r in H.update_release(spark, root, T0 + 35 * DAY, T0 + 60 * DAY).collect()}
    assert found == {
        ("markets", "2025-01"): (1, 1, 0, True), ("markets", "2025-03"): (1, 1, 0, False),  # one is resolved by now
        ("outcomes", "2025-01"): (2, 2, 0, False), ("outcomes", "2025-03"): (1, 1, 0, False),
        ("candles_1d", "2026-01"): (2, 2, 0, False), ("candles_1d", "2026-02"): (0, 1, 1, True), ("resolutions", "2026-02"): (0, 1, 1, True),
        ("trades", "2026-01"): (1, 1, 1, False), ("trades", "2026-02"): (1, 1, 0, False),  # a repeated trade arrived
    }


def test_clustered_files_hold_neighbouring_instruments(spark):
    r, out = random.Random(1), fresh()
    trades = [trade(f"t{i}", "hot" if i % 3 == 0 else f"i{r.randrange(40):02}", T0 + r.randrange(50) * DAY, T0 + i, f"e{i}") for i in range(900)]
    tables = {"trades": trades, "prediction_outcomes": [leg("hot", "m", "Yes")], "prediction_markets": [market("m")]}
    for name in SOURCE_TABLES:
        table(spark, name, tables.get(name, [])).write.parquet(f"{out}/{name}.parquet")
    rows = P.build_table(Sources(spark, out), "trades")
    clustered.write_clustered(rows, f"{out}/release", "trades", rows_per_file=20)
    months = defaultdict(list)
    for f in clustered.file_ranges(spark, f"{out}/release", "trades").collect():
        months[f.period].append(f)
    assert sum(f.row_count for files in months.values() for f in files) == 900
    for files in months.values():
        files.sort(key=lambda f: (f.first_id, f.last_id))
        assert all(a.last_id <= b.first_id for a, b in zip(files, files[1:])) and max(f.row_count for f in files) <= 20
        assert len(files) <= 2 + 2 * sum(f.row_count for f in files) / 20
    for wanted in ("hot", "i07", "none"):
        got = clustered.instrument_rows(spark, f"{out}/release", "trades", wanted)
        assert got.count() == sum(t["instrument_id"] == wanted for t in trades)
    assert clustered.instrument_rows(spark, f"{out}/release", "trades", "i07").select("path").distinct().count() <= 4
    report = L.cluster_release_by_instrument(spark, out, rows_per_file=20).collect()
    assert sum(r.row_count for r in report) == 900
    assert all(1 <= r.lookup_files <= 1 + (r.file_count - 1) / r.instruments + 1e-9 for r in report)


def test_spans_of_months_count_each_market_once(spark):
    r, path = random.Random(7), fresh() + "/summaries"
    rows = [(f"m{r.randrange(700)}", T0 + r.randrange(100) * DAY) for _ in range(3000)] + [("m1", None)]
    store_summaries(spark.createDataFrame(rows, "market_id string, observed_at bigint"), path)

    def check(rows):
        months = defaultdict(list)
        for m, t in rows:
            if t is not None:
                months[str(np.datetime64(t, "s").astype("datetime64[M]"))].append(m)
        found = {(x.first_month, x.last_month): x for x in active_markets(spark, path).collect()}
        assert set(found) == {(a, b) for a in months for b in months if a <= b}
        for (a, b), x in found.items():
            inside = [m for month, ms in months.items() if a <= month <= b for m in ms]
            assert x.bar_count == len(inside) and abs(x.approx_markets - len(set(inside))) <= max(2, 0.05 * len(set(inside)))

    check(rows)
    # A month that has changed gets a new summary; the files of the others stay.
    files = set(glob.glob(f"{path}/month=2026-0[134]/*.parquet"))
    february = [("new", t) for _, t in rows if t and T0 + 31 * DAY <= t < T0 + 59 * DAY]
    store_summaries(spark.createDataFrame(february, "market_id string, observed_at bigint"), path)
    check([x for x in rows if not x[1] or not T0 + 31 * DAY <= x[1] < T0 + 59 * DAY] + february)
    assert set(glob.glob(f"{path}/month=2026-0[134]/*.parquet")) == files and Counter(m for m, _ in february)["new"]


def test_forecasts_learn_only_from_the_past(spark, roots):
    rows = [r.asDict() for r in walk_forward_forecasts(spark, roots["sf0.01"], bins=5, prior=10.0).collect()]
    released = {r.resolution_id: r.released_at for r in Sources(spark, roots["sf0.01"]).resolutions.collect()}

    def month(t: int) -> str:
        return str(np.datetime64(t, "s").astype("datetime64[M]"))

    learnt = 0
    for r in rows:
        past = [p for p in rows if month(released[p["resolution_id"]]) < month(r["forecast_at"]) and min(int(p["price"] * 5), 4) == min(int(r["price"] * 5), 4)]
        expected = r["price"] + sum(p["yes_won"] - p["price"] for p in past) / (len(past) + 10)
        assert r["probability"] == pytest.approx(min(max(expected, 0), 1))
        learnt += bool(past)
    assert learnt
    # The prices are those that the accuracy report scores.
    brier = forecast_accuracy_by_horizon(spark, roots["sf0.01"], (1,)).first()
    assert (brier.n_forecasts, brier.brier) == (len(rows), pytest.approx(np.mean([(r["price"] - r["yes_won"]) ** 2 for r in rows])))
