"""Streaming queries over files the test lands in two waves, with a restart
in between: the final tables equal the batch results over the same rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from playmart import schemas
from playmart.jobs import quality, reports, star
from playmart.operators.staging import stage_songs
from playmart.plans.tables import create_tables, insert_select, table
from playmart.session import fresh_database
from playmart.sources.tables import log_events, song_records
from playmart.streaming import queries
from playmart.streaming.sinks import latest_snapshot, latest_version

FOLDER = "sf0.001"


def _run_in_two_waves(spark, feed, schema, start):
    """Land the feed's files in two waves; start the query after each."""
    root = tempfile.mkdtemp(prefix="playmart-stream-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    files = sorted(r[0] for r in feed.select("batch_file").distinct().collect())
    cut = files[len(files) // 2]
    for wave in (feed.where(F.col("batch_file") <= cut), feed.where(F.col("batch_file") > cut)):
        wave.repartition(3, "batch_file").write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        started = start(stream, checkpoint)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()


@pytest.mark.parametrize("name", ["dedup", "users", "sessions", "dau"])
def test_stateful_streams_equal_batch(spark, name):
    d = data_dir(FOLDER)
    db = fresh_database(spark, f"t_{name}")
    events = log_events(spark, d)
    start = {"dedup": queries.dedup_events, "users": queries.users_latest,
             "sessions": queries.listening_sessions, "dau": queries.daily_active_users}[name]
    _run_in_two_waves(spark, events, schemas.LOG_EVENTS, lambda s, c: start(spark, db, s, c))
    if name == "dedup":
        got, want = table(spark, db, "staging_events_distinct"), quality.dedupe_events(spark, d)
    elif name == "users":
        got = latest_version(table(spark, db, "users_latest_changes"), ["user_id"])
        want = quality.upsert_users_latest(spark, d)
    elif name == "sessions":
        got = latest_version(table(spark, db, "listening_sessions_changes"), ["user_id"])
        want = reports.sessionize_by_inactivity(spark, d)
    else:
        plays = latest_snapshot(table(spark, db, "dau_plays_changes"))
        users = latest_snapshot(table(spark, db, "dau_users_changes"))
        got = plays.join(users, "day", "left").select(
            "day", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"), "n_plays")
        want = reports.daily_active_users(spark, d)
    assert spark_rows(got) == spark_rows(want)


def test_songplays_stream_matches_fact(spark):
    d = data_dir(FOLDER)
    db = fresh_database(spark, "t_fact")
    create_tables(spark, db)
    insert_select(stage_songs(song_records(spark, d)), db, schemas.TABLES["staging_songs"])
    _run_in_two_waves(spark, log_events(spark, d), schemas.LOG_EVENTS,
                      lambda s, c: queries.songplays(spark, db, s, c))
    got = table(spark, db, "songplays")
    ids = [r[0] for r in got.select("songplay_id").collect()]
    assert len(ids) == len(set(ids))
    cols = [c for c in got.columns if c != "songplay_id"]
    assert spark_rows(got.select(*cols)) == spark_rows(star.fact_songplays(spark, d).select(*cols))


def test_replayed_batch_is_not_applied_twice(spark):
    from playmart.streaming.sinks import append_once
    db = fresh_database(spark, "t_once")
    # Made-up rows for the test.
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    for _ in range(3):
        append_once(spark, db, "q", 7, "out", rows)
    append_once(spark, db, "q", 8, "out", rows)
    assert table(spark, db, "out").count() == 4


def test_plays_per_minute_drops_rows_later_than_the_allowance(spark):
    from playmart.streaming.queries import plays_per_minute
    db = fresh_database(spark, "t_minutes")
    root = tempfile.mkdtemp(prefix="playmart-minutes-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    base = 1_772_000_000_000 - 1_772_000_000_000 % 60_000

    def events(ms_list, file):
        # Made-up play records for the test.
        rows = [dict(page="NextSong", ts=ms, userId="1", sessionId=1, itemInSession=i, auth="Logged In",
                     level="free", method="PUT", status=200, batch_file=file) for i, ms in enumerate(ms_list)]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.LOG_EVENTS.fields) for r in rows],
                                     schemas.LOG_EVENTS)

    waves = [
        events([base + 1_000, base + 2_000, base + 61_000], "f1"),
        events([base + 3_600_000], "f2"),            # moves the watermark an hour on
        events([base + 5_000, base + 7_200_000], "f3"),  # first row is now far too late
    ]
    for wave in waves:
        wave.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schemas.LOG_EVENTS).parquet(landing)
        plays_per_minute(spark, db, stream, checkpoint, lateness="10 minutes").awaitTermination()
    got = {(r["window_start"], r["n_plays"]) for r in table(spark, db, "plays_per_minute").collect()}
    first = {r for r in got if r[1] == 2}
    assert len(first) == 1 and (len(got) >= 2)
    assert all(n <= 2 for _, n in got)
