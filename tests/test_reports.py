"""Reports and quality checks against DuckDB answers over the same feeds."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir
from playmart.jobs import quality, reports
from playmart.operators import quality as quality_ops

NAMES = [
    (reports, "plays_by_hour_weekday"), (reports, "daily_active_users"),
    (reports, "plays_by_level_daily"), (reports, "session_summary"),
    (reports, "sessionize_by_inactivity"), (reports, "page_transitions"),
    (reports, "paid_conversions"), (reports, "plays_by_user_state"), (reports, "top_songs"),
    (reports, "top_songs_per_user"), (reports, "artist_cooccurrence"),
    (reports, "listening_time_per_user_day"), (reports, "weekly_retention"),
    (reports, "new_users_by_registration_week"), (reports, "error_rate_by_day"),
    (reports, "songs_by_release_decade"), (reports, "artist_catalog_summary"),
    (reports, "peak_listeners"),
    (quality, "unmatched_plays"), (quality, "play_match_fanout"),
    (quality, "catalog_song_conflicts"), (quality, "artist_name_variants"),
    (quality, "late_arrivals"), (quality, "duplicate_event_records"),
    (quality, "user_level_conflicts"), (quality, "dedupe_events"),
    (quality, "check_primary_key"), (quality, "artist_dimension_collapsed"),
    (quality, "song_dimension_collapsed"), (quality, "upsert_users_latest"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", NAMES, ids=[n for _, n in NAMES])
def test_matches_sql(spark, folder, module, name):
    d = data_dir(folder)
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(job(spark, d), d, sql)


def test_shared_members_in_several_blocks_moves_no_pairs(spark):
    from itertools import combinations

    from playmart.operators.overlaps import shared_members
    # Made-up sets: member 0 is in all of them, the others in every second, third, ...
    sets = {f"S{s:02d}": {0} | {m for m in range(1, 30) if s % (m + 1) == 0} for s in range(50)}
    links = spark.createDataFrame([(s, m) for s, members in sets.items() for m in members], "name string, member int")
    found = shared_members(links, "name", "member", 3, pairs_at_once=70, rows_per_block=20)
    want = {(a, b): (len(sets[a] & sets[b]), len(sets[a]), len(sets[b])) for a, b in combinations(sorted(sets), 2)}
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == {k: v for k, v in want.items() if v[0] >= 3}
    plan = found._jdf.queryExecution().toString()
    assert "Join" not in plan


def test_cooccurrence_with_a_heavy_user_matches_brute_force(spark):
    from itertools import combinations

    from playmart.operators.reports import artist_cooccurrence
    # Made-up plays: one user plays 60 artists, six users share a few.
    rows = [(1, f"A{i:02d}") for i in range(60)]
    rows += [(u, a) for u in range(2, 8) for a in ("A01", "A02", "A03")]
    rows += [(9, "A01")] * 4 + [(None, "A02")]
    fact = spark.createDataFrame(rows, "user_id int, artist_id string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           artist_cooccurrence(fact, min_users=5, pairs_per_task=100).collect()}
    users: dict = {}
    for u, a in rows:
        if u is not None:
            users.setdefault(a, set()).add(u)
    want = {}
    for a, b in combinations(sorted(users), 2):
        n = len(users[a] & users[b])
        if n >= 5:
            want[(a, b)] = (n, n / len(users[a] | users[b]))
    assert got == want


def test_next_values_across_buckets_matches_lead(spark):
    from pyspark.sql import Window, functions as F

    from playmart.operators.sequence import next_values
    # Made-up sessions: one long session cut into many buckets, a null key, null values.
    rows = [(1, None if i % 7 == 0 else f"p{i % 3}", i) for i in range(200)]
    rows += [(None, "x", 5), (None, None, 1), (2, "solo", 0), (3, "a", 10), (3, "b", 30)]
    df = spark.createDataFrame(rows, "s int, page string, item int")
    got = next_values(df, ["s"], F.floor(F.col("item") / 13), [F.col("item")], ["page"])
    got = sorted((r["s"] or -1, r["item"], r["next_page"], r["has_next"]) for r in got.collect())
    w = Window.partitionBy("s").orderBy("item")
    ref = df.select("s", "item", F.lead("page").over(w).alias("n"), F.lead(F.lit(True)).over(w).alias("h"))
    want = sorted((r["s"] or -1, r["item"], r["n"], bool(r["h"])) for r in ref.collect())
    assert got == want


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from conftest import spark_rows
    d = data_dir("sf0.001")
    jobs = [reports.session_summary, reports.sessionize_by_inactivity, reports.paid_conversions,
            reports.daily_active_users, reports.weekly_retention]
    utc = [spark_rows(j(spark, d)) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [spark_rows(j(spark, d)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = reports.top_songs_per_user(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(user_id" in line]
    assert partial and exchanges and min(exchanges) < partial[0]


def test_users_merge_batch_by_batch(spark):
    from pyspark.sql import functions as F

    from conftest import spark_rows
    from playmart.jobs.common import staged_plays
    from playmart.plans.users import merge_latest_users, users_current
    from playmart.session import fresh_database
    from playmart.sources.tables import log_events
    from playmart.operators.staging import stage_events
    d = data_dir("odd")
    events = log_events(spark, d)
    files = sorted(r[0] for r in events.select("batch_file").distinct().collect())
    db = fresh_database(spark, "merge")
    # Batches in descending file order, so later batches bring older plays too.
    for chunk in (files[len(files) // 2:], files[: len(files) // 2]):
        batch = stage_events(events.where(F.col("batch_file").isin(chunk)))
        merge_latest_users(spark, db, batch)
    assert merge_latest_users(spark, db, stage_events(events)) == 0
    assert spark_rows(users_current(spark, db)) == spark_rows(quality_ops.latest_user_rows(staged_plays(spark, d)))


def test_listeners_at_one_moment(spark):
    from datetime import date, datetime, timedelta

    from playmart.operators.reports import peak_listeners
    # Made-up plays: user, start in seconds from 23:59:00, length in seconds.
    evening = datetime(2026, 3, 1, 23, 59)
    plays = [(1, 0, 30.0), (1, 10, 30.0), (1, 10, 30.0), (2, 40, 10.0), (2, 50, 100.0), (3, 55, 5.0), (3, 60, 1.0),
             (4, 0, float("nan")), (4, 0, float("inf")), (4, 0, -1.0), (None, 0, 90.0), (5, 100, 86_400.0)]
    rows = [("NextSong", user, evening + timedelta(seconds=at), length) for user, at, length in plays]
    events = spark.createDataFrame(rows, "page string, userID int, ts timestamp_ntz, length double")
    got = {r.day: (r.peak_users, r.peak_ts) for r in peak_listeners(events).collect()}
    assert got == {date(2026, 3, 1): (2, datetime(2026, 3, 1, 23, 59, 55)), date(2026, 3, 2): (2, datetime(2026, 3, 2)),
                   date(2026, 3, 3): (1, datetime(2026, 3, 3))}
    endless = spark.createDataFrame([("NextSong", 1, datetime(9999, 12, 30), 1e300)], events.schema)
    assert [r.day.day for r in peak_listeners(endless).orderBy("day").collect()] == [30, 31]
    assert peak_listeners(events.limit(0)).isEmpty()
