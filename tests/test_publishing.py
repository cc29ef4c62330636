"""Histories, charts, erasure and file reports against DuckDB answers and their laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, spark_rows
from playmart.jobs import publishing
from playmart.plans import etl, revisions
from playmart.plans.history import load_users_history
from playmart.plans.tables import table
from playmart.schemas import LOAD_ORDER
from playmart.session import fresh_database
from playmart.sources.tables import log_events, song_records

NAMES = ["build_users_history", "publish_wide_plays", "weekly_song_chart", "upgrade_funnel", "artist_plays_by_decade_and_level",
         "song_skip_rate", "erase_user", "reconcile_load_by_file"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, folder):
    d = data_dir(folder)
    got = getattr(publishing, name)(spark, d)
    if name == "publish_wide_plays":
        assert got.select("songplay_id").distinct().count() == got.count()
        got = got.drop("songplay_id")
    assert_same(got, d, getattr(publishing, name.upper() + "_SQL"))


def test_history_is_the_same_in_any_order_of_files(spark, monkeypatch):
    from playmart.plans import history
    events = log_events(spark, data_dir("odd"))
    once = spark_rows(load_users_history(spark, fresh_database(spark, "once"), events))
    files = sorted(r[0] for r in events.select("batch_file").distinct().collect())
    db = fresh_database(spark, "parts")
    waves = [files[2::3], files[::3], files[1::3]]
    load_users_history(spark, db, events.where(F.col("batch_file").isin(waves[0])))
    # The second load stops once its plays are stored.
    with monkeypatch.context() as patch:
        patch.setattr(history, "_revise", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_users_history(spark, db, events.where(F.col("batch_file").isin(waves[1])))
    for wave in (waves[2], waves[1], files):
        got = load_users_history(spark, db, events.where(F.col("batch_file").isin(wave)))
    assert spark_rows(got) == once


def stopped(monkeypatch, change):
    """Run a change of stored rows that stops while the tables are being replaced."""
    insert, done = revisions.insert_select, []

    def stopping(*args):
        if len(done) == 2:
            raise RuntimeError("stopped")
        done.append(insert(*args))
    with monkeypatch.context() as patch:
        patch.setattr(revisions, "insert_select", stopping)
        with pytest.raises(RuntimeError):
            change()


def test_erasing_leaves_what_a_load_without_the_user_gives(spark, monkeypatch):
    d = data_dir("odd")
    events, songs = log_events(spark, d), song_records(spark, d)
    user = events.where("page = 'NextSong' AND userId <> ''").groupBy("userId").count().orderBy(F.desc("count")).first()[0]
    db, without = fresh_database(spark, "all"), fresh_database(spark, "without")
    etl.run_etl(spark, db, events, songs)
    ids = {r[0]: r[1:] for r in table(spark, db, "songplays").collect()}
    etl.run_etl(spark, without, events.where(F.col("userId") != user), songs)
    stopped(monkeypatch, lambda: revisions.erase_user(spark, db, int(user)))
    for _ in range(2):
        assert revisions.erase_user(spark, db, int(user)).agg(F.sum("n_removed")).first()[0] == 0
    for name in LOAD_ORDER:
        assert spark_rows(table(spark, db, name).drop("songplay_id")) == spark_rows(table(spark, without, name).drop("songplay_id"))
    assert all(ids[r[0]] == r[1:] for r in table(spark, db, "songplays").collect())


def test_corrected_file_gives_what_a_load_with_it_gives(spark, monkeypatch):
    d = data_dir("odd")
    events, songs = log_events(spark, d), song_records(spark, d)
    file = events.groupBy("batch_file").count().orderBy(F.desc("count"), "batch_file").first()[0]
    old, others = events.where(F.col("batch_file") == file), events.where(F.col("batch_file") != file)
    # Made-up corrections: other levels and no repeats; then half of the plays, each twice; then no row.
    half = old.where("itemInSession % 2 = 0")
    corrections = [old.withColumn("level", F.lit("paid")).distinct(), half.unionAll(half), old.limit(0)]
    db = fresh_database(spark, "corrected")
    etl.run_etl(spark, db, events, songs)
    for k, new in enumerate(corrections):
        want = fresh_database(spark, "wanted")
        etl.run_etl(spark, want, others.unionByName(new), songs)
        rows = lambda where: {name: Counter(map(repr, spark_rows(table(spark, where, name).drop("songplay_id")))) for name in LOAD_ORDER}
        before, after = rows(db), rows(want)
        facts = {r[0]: r[1:] for r in table(spark, db, "songplays").collect()}
        if k == 1:
            stopped(monkeypatch, lambda: revisions.replace_log_file(spark, db, file, old, new))
        got = {r[0]: tuple(r[1:]) for r in revisions.replace_log_file(spark, db, file, old, new).collect()}
        assert rows(db) == after
        if k != 1:
            assert got == {name: ((before[name] - after[name]).total(), (after[name] - before[name]).total(), after[name].total()) for name in LOAD_ORDER}
        again = revisions.replace_log_file(spark, db, file, old, new)
        assert again.agg(F.sum(F.col("n_removed") + F.col("n_added"))).first()[0] == 0
        now = table(spark, db, "songplays").collect()
        assert len({r[0] for r in now}) == len(now)
        kept = (Counter(facts.values()) & Counter(r[1:] for r in now)).total()
        assert sum(facts.get(r[0]) == r[1:] for r in now) == kept


def test_rows_from_outside_the_time_of_removed_ones_are_not_moved(spark):
    rows = spark.createDataFrame([(1, "a"), (5, "b"), (5, "b"), (6, "b"), (9, "c"), (None, "d")], "at int, name string")
    gone = spark.createDataFrame([(5, "b", 1), (6, "x", 1), (None, "d", 1)], "_at int, _name string, _gone long")
    inside, rest = revisions._split(rows, "at", gone, "_at")
    assert sorted(map(tuple, rest.collect())) == [(1, "a"), (9, "c")] and inside.count() == 4
    assert sorted(map(tuple, revisions.without(rows, gone, "at").collect())) == [(1, "a"), (5, "b"), (6, "b"), (9, "c")]
    inside, rest = revisions._split(rows, "at", gone.limit(0), "_at")
    assert inside.count() == 1 and rest.count() == 5
