"""Approximate reports against exact answers, sampling and normalized matching."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same, data_dir, duck_rows
from playmart.jobs import reports, sketches, star
from playmart.jobs.star import FACT_ROWS_SQL, PLAYS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_users_within_tolerance(spark, folder):
    d = data_dir(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(d, reports.DAILY_ACTIVE_USERS_SQL)}
    got = sketches.approx_daily_active_users(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        users, plays = exact[r["day"]]
        assert r["n_plays"] == plays
        if users < 100:
            assert r["est_users"] == users
        assert abs(r["est_users"] - users) <= 0.05 * users


def test_approx_listeners_within_tolerance(spark):
    d = data_dir("sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(d, sketches.APPROX_LISTENERS_PER_ARTIST_SQL)}
    got = sketches.approx_listeners_per_artist(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        plays, users = exact[r["artist_id"]]
        assert r["n_plays"] == plays and abs(r["est_listeners"] - users) <= 0.05 * users


def test_quantiles_within_rank_tolerance(spark):
    d = data_dir("sf0.01")
    rows = duck_rows(d, f"SELECT level, length FROM ({PLAYS_SQL}) WHERE length IS NOT NULL")
    groups: dict = {}
    for level, length in rows:
        groups.setdefault(level, []).append(length)
    for r in sketches.approx_play_length_quantiles(spark, d).collect():
        values = sorted(groups[r["level"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(spark):
    d = data_dir("sf0.01")
    counts = dict(duck_rows(d, f"SELECT song_id, count(*) FROM ({FACT_ROWS_SQL}) GROUP BY 1"))
    n = sum(counts.values())
    got = {r["song_id"]: r["est_plays"] for r in sketches.heavy_hitter_songs(spark, d).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.9 * 0.01 * n and abs(est - counts[k]) <= 0.001 * n


def test_heavy_hitters_hot_key_in_small_summaries(spark):
    # Made-up keys: one key holds a third of the rows, the rest are all distinct.
    rows = [("hot",)] * 5000 + [(f"k{i}",) for i in range(10000)]
    df = spark.createDataFrame(rows, "song_id string").repartition(6)
    from playmart.operators.sketches import heavy_hitters
    got = {r["song_id"]: r["est_plays"] for r in heavy_hitters(df, "song_id", 0.01, counters=50).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 5000) <= 15000 / 51


def test_sample_is_stratified_and_split_independent(spark):
    d = data_dir("sf0.01")
    a = sketches.sample_plays_by_level(spark, d)
    ids_a = sorted(r[0] for r in a.select("songplay_id").collect())
    fact = star.fact_songplays(spark, d)
    levels = {r[0]: r[1] for r in fact.groupBy("level").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("level").count().collect()}
    for level, n in levels.items():
        assert abs(kept.get(level, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01) + 1
    from playmart.operators.sketches import sample_rows
    ids_b = sorted(r[0] for r in sample_rows(fact.repartition(7), "songplay_id", 0.01, sketches.SAMPLE_SEED)
                   .select("songplay_id").collect())
    assert ids_a == ids_b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_plays_normalized(spark, folder):
    d = data_dir(folder)
    got = sketches.match_plays_normalized(spark, d)
    assert_same(got, d, sketches.MATCH_PLAYS_NORMALIZED_SQL)
