"""Stored tables and whole-job runs against DuckDB answers over the feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, spark_rows
from playmart.jobs import star, warehouse
from playmart.plans.tables import table
from playmart.schemas import LOAD_ORDER, TABLES
from playmart.session import fresh_database
from playmart.sources.tables import log_events, song_records

NAMES = ["run_etl", "load_staging", "build_star_schema", "rerun_etl_without_reset",
         "refresh_star_schema", "resume_etl_after_failure", "create_table", "insert_select",
         "distribute_by_key", "sort_by_key", "replicate_dimension", "validate_load",
         "check_fact_references", "top_artists_by_segment", "drop_table", "reset_tables"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name):
    d = data_dir("sf0.001")
    assert_same(getattr(warehouse, name)(spark, d), d, getattr(warehouse, name.upper() + "_SQL"))


def test_incremental_loads_only_new_files(spark):
    from playmart.operators.staging import stage_songs
    from playmart.plans import etl
    from playmart.plans.tables import create_tables, insert_select, table
    from playmart.schemas import TABLES
    from playmart.session import fresh_database
    from playmart.sources.tables import log_events, song_records
    d = data_dir("sf0.001")
    events = log_events(spark, d)
    db = fresh_database(spark, "incr")
    create_tables(spark, db)
    insert_select(stage_songs(song_records(spark, d)), db, TABLES["staging_songs"])
    files = sorted(r[0] for r in events.select("batch_file").distinct().collect())
    cut = files[len(files) // 2]
    first = etl.load_new_event_files(spark, db, events.where(events.batch_file <= cut))
    ids_first = [r[0] for r in table(spark, db, "songplays").select("songplay_id").collect()]
    second = etl.load_new_event_files(spark, db, events)
    assert etl.load_new_event_files(spark, db, events) == 0
    got = table(spark, db, "songplays")
    ids = [r[0] for r in got.select("songplay_id").collect()]
    assert first + second == got.count() and len(ids) == len(set(ids))
    assert min(set(ids) - set(ids_first)) > max(ids_first)
    cols = [c for c in got.columns if c != "songplay_id"]
    assert spark_rows(got.select(*cols)) == spark_rows(star.fact_songplays(spark, d).select(*cols))


def test_bucketed_join_has_no_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = warehouse.distribute_by_key(spark, data_dir("sf0.001"))._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_lookup_pushes_filter_to_scan(spark):
    plan = warehouse.sort_by_key(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(artist_id), EqualTo(artist_id," in plan


def test_fact_key_check_finds_nothing(spark):
    from playmart.operators.quality import check_primary_key
    fact = star.fact_songplays(spark, data_dir("odd"))
    assert check_primary_key(fact, "songplay_id").count() == 0


@pytest.fixture(scope="module")
def clean_run(spark):
    """The rows of every table after one run without interruption."""
    from playmart.plans import etl
    db = fresh_database(spark, "clean")
    etl.run_etl(spark, db, log_events(spark, data_dir("sf0.001")), song_records(spark, data_dir("sf0.001")))
    return {name: stored_rows(spark, db, name) for name in LOAD_ORDER}


def stored_rows(spark, db, name):
    rows = table(spark, db, name)
    if name == "songplays":
        assert rows.select("songplay_id").distinct().count() == rows.count()
    return spark_rows(rows.drop("songplay_id"))


@pytest.mark.parametrize("step", range(7))
def test_a_retry_gives_one_clean_run(spark, clean_run, step, monkeypatch):
    """A run stops before, in the middle of and right after its write to one table."""
    from playmart.plans import etl
    events, songs = log_events(spark, data_dir("sf0.001")), song_records(spark, data_dir("sf0.001"))
    db, write = fresh_database(spark, "crash"), etl.insert_select

    def stopping(when):
        def insert(df, db, spec, write_id=None):
            if spec.name != LOAD_ORDER[step]:
                return write(df, db, spec, write_id)
            if when == "middle":
                # Some tasks have written their rows when another one fails.
                failing = F.when(F.spark_partition_id() == 3, F.raise_error(F.lit("lost"))).otherwise(F.col(spec.columns[0]))
                write(df.repartition(4).withColumn(spec.columns[0], failing), db, spec, write_id)
            if when == "after":
                write(df, db, spec, write_id)
            raise RuntimeError(when)
        return insert

    for when in ("before", "middle", "after"):
        monkeypatch.setattr(etl, "insert_select", stopping(when))
        with pytest.raises(Exception):
            etl.run_etl(spark, db, events, songs, run_id="it's {nightly}")
        assert table(spark, db, LOAD_ORDER[step]).isEmpty() == (when != "after")
    monkeypatch.setattr(etl, "insert_select", write)
    for _ in range(2):
        etl.run_etl(spark, db, events, songs, run_id="it's {nightly}")
    assert {name: stored_rows(spark, db, name) for name in LOAD_ORDER} == clean_run


def test_play_filter_reaches_the_scan(spark):
    from playmart.jobs import reports
    plan = reports.daily_active_users(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "[page#" in scan and "artist" not in scan.split("Batched")[0]


@pytest.mark.parametrize("name", ["run_etl", "validate_load", "check_fact_references", "top_artists_by_segment"])
def test_matches_sql_on_odd_rows(spark, name):
    d = data_dir("odd")
    assert_same(getattr(warehouse, name)(spark, d), d, getattr(warehouse, name.upper() + "_SQL"))


def test_retry_after_another_run_loses_nothing(spark, clean_run):
    from playmart.plans import etl
    events, songs = log_events(spark, data_dir("sf0.001")), song_records(spark, data_dir("sf0.001"))
    db = fresh_database(spark, "retry")
    etl.run_etl(spark, db, events, songs, run_id="first", stop_after=1)
    etl.run_etl(spark, db, events, songs, run_id="second", stop_after=2)
    etl.run_etl(spark, db, events, songs, run_id="first", stop_after=2)
    etl.run_etl(spark, db, events, songs, run_id="first", stop_after=2)
    for name in ("staging_events", "staging_songs"):
        assert table(spark, db, name).count() == 2 * len(clean_run[name])


def test_an_incremental_load_that_stopped_is_repeated(spark, monkeypatch):
    from playmart.plans import etl
    from playmart.operators.staging import stage_songs
    d = data_dir("sf0.001")
    db, write = fresh_database(spark, "increment"), etl.insert_select
    etl.create_tables(spark, db)
    write(stage_songs(song_records(spark, d)), db, TABLES["staging_songs"])

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(etl, "insert_select", stop)
    with pytest.raises(RuntimeError):
        etl.load_new_event_files(spark, db, log_events(spark, d))
    monkeypatch.setattr(etl, "insert_select", write)
    assert etl.load_new_event_files(spark, db, log_events(spark, d)) == star.fact_songplays(spark, d).count()
    assert etl.load_new_event_files(spark, db, log_events(spark, d)) == 0


def test_late_catalog_records_complete_the_facts(spark, clean_run, monkeypatch):
    from playmart.plans import etl
    songs, events = song_records(spark, data_dir("sf0.001")), log_events(spark, data_dir("sf0.001"))
    first, later = songs.where("batch_file < 'song_data/I'"), songs.where("batch_file >= 'song_data/I'")
    db, insert = fresh_database(spark, "late"), etl.insert_select
    etl.run_etl(spark, db, events, first)
    before = {r[0]: r[1:] for r in table(spark, db, "songplays").collect()}

    def stopping(df, db, spec, write_id=None):
        if spec.name == "artists":
            raise RuntimeError("stopped")
        return insert(df, db, spec, write_id)
    with monkeypatch.context() as patch:
        patch.setattr(etl, "insert_select", stopping)
        with pytest.raises(RuntimeError):
            etl.load_catalog_files(spark, db, later)
    assert [set(load) for load in etl.load_catalog_files(spark, db, later)] == [{"artists", "songplays"}]
    assert etl.load_catalog_files(spark, db, later) == []
    assert {name: stored_rows(spark, db, name) for name in LOAD_ORDER} == clean_run
    after = {r[0]: r[1:] for r in table(spark, db, "songplays").collect()}
    assert len(after) > len(before) and all(after[k] == row for k, row in before.items())


def test_a_large_dimension_is_hashed_not_sorted(spark):
    from playmart.plans.tables import create_table, insert_select, replicated_table

    db = fresh_database(spark, "large")
    create_table(spark, db, TABLES["songs"])
    songs = spark.createDataFrame([("s1", "A", "a1", 1999, 1.5), ("s1", "B", "a1", 2000, 2.5), (None, "C", "a2", 0, 3.5)],
                                  TABLES["songs"].schema)
    insert_select(songs, db, TABLES["songs"])
    plays = spark.createDataFrame([("s1", 1), ("s1", 2), ("s2", 3), (None, 4)], "song_id string, play int")
    joined = plays.join(replicated_table(spark, db, "songs", max_bytes=0), "song_id").select("play", "title")
    assert spark_rows(joined) == [(1, "A"), (1, "B"), (2, "A"), (2, "B")]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
