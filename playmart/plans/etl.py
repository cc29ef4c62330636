"""The load jobs: staging loads, the star-schema build and the whole job.

``run_etl`` appends: run it twice without a reset and
every table grows (staging and users twice, songs/artists/time three times,
the fact five times).  ``refresh_star_schema`` resets first, so reruns leave
identical tables.  A ``run_id`` makes a run restartable: it is the id of the
run's write to each table, so a restarted run skips the writes that committed
and repeats the one that did not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.operators import star
from playmart.operators.staging import stage_events, stage_songs
from playmart.plans.tables import (DEFAULT_BUCKETS, LOADED_CATALOG_TABLE, LOADED_FILES_TABLE, WRITE_ID, create_stored, create_tables, has_write,
                                   insert_select, reset_tables, rows_of, table, write, writes)
from playmart.schemas import LOAD_ORDER, TABLES
from playmart.sources.tables import spread_small_input


def max_songplay_id(spark: SparkSession, db: str) -> int:
    """Next free songplay id: one above the stored maximum (single writer)."""
    top = table(spark, db, "songplays").agg(F.max("songplay_id")).collect()[0][0]
    return 0 if top is None else int(top) + 1


def _steps(spark: SparkSession, db: str, raw_events: DataFrame | None,
           raw_songs: DataFrame | None) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The seven writes in order, each building its rows only when run."""
    def events() -> DataFrame:
        return table(spark, db, "staging_events")

    def songs() -> DataFrame:
        return table(spark, db, "staging_songs")

    steps = []
    if raw_events is not None:
        steps.append(("staging_events", lambda: stage_events(spread_small_input(raw_events))))
    if raw_songs is not None:
        steps.append(("staging_songs", lambda: stage_songs(raw_songs)))
    steps += [
        ("songs", lambda: star.dim_songs(songs())),
        ("artists", lambda: star.dim_artists(songs())),
        ("time", lambda: star.dim_time(events())),
        ("users", lambda: star.dim_users(events())),
        ("songplays", lambda: star.fact_songplays(events(), songs(),
                                                  start=max_songplay_id(spark, db))),
    ]
    return steps


def run_steps(spark: SparkSession, db: str, raw_events: DataFrame | None,
              raw_songs: DataFrame | None, run_id: str | None = None,
              stop_after: int | None = None) -> dict[str, str]:
    """Run the writes in order and return the id of each table's write.

    With ``run_id`` the run is restartable (committed writes are skipped);
    ``stop_after`` runs only that many of the writes, so a job can be run in
    parts under one run id."""
    done: dict[str, str] = {}
    for name, build in _steps(spark, db, raw_events, raw_songs)[:stop_after]:
        if not (run_id and has_write(spark, db, name, run_id)):
            done[name] = insert_select(build(), db, TABLES[name], run_id)
    return done


def rows_added(spark: SparkSession, db: str, done: dict[str, str]) -> dict[str, int]:
    """Rows that each table got by the writes that ``run_steps`` returned."""
    return {name: rows_of(spark, db, name, write_id).count() for name, write_id in done.items()}


def load_staging(spark: SparkSession, db: str, raw_events: DataFrame, raw_songs: DataFrame,
                 buckets: int | None = DEFAULT_BUCKETS) -> dict[str, int]:
    """Append staged events, then staged songs; rows appended per table."""
    create_tables(spark, db, buckets)
    return rows_added(spark, db, run_steps(spark, db, raw_events, raw_songs, stop_after=2))


def build_star_schema(spark: SparkSession, db: str, buckets: int | None = DEFAULT_BUCKETS,
                      run_id: str | None = None) -> dict[str, int]:
    """Append songs, artists, time, users and songplays from staging only; rows appended per table."""
    create_tables(spark, db, buckets)
    return rows_added(spark, db, run_steps(spark, db, None, None, run_id=run_id))


def run_etl(spark: SparkSession, db: str, raw_events: DataFrame, raw_songs: DataFrame,
            buckets: int | None = DEFAULT_BUCKETS, run_id: str | None = None,
            stop_after: int | None = None) -> dict[str, str]:
    """The whole job: staging loads, then the four dimensions and the fact."""
    create_tables(spark, db, buckets)
    return run_steps(spark, db, raw_events, raw_songs, run_id=run_id, stop_after=stop_after)


def refresh_star_schema(spark: SparkSession, db: str, raw_events: DataFrame,
                        raw_songs: DataFrame, buckets: int | None = DEFAULT_BUCKETS) -> dict[str, str]:
    """Reset all seven tables, then run the whole job."""
    reset_tables(spark, db, buckets)
    return run_etl(spark, db, raw_events, raw_songs, buckets)


def load_new_event_files(spark: SparkSession, db: str, raw_events: DataFrame,
                         buckets: int | None = DEFAULT_BUCKETS) -> int:
    """Append the plays of event-log files never loaded before to songplays,
    with ids above every stored id.  Returns the number of fact rows appended;
    files seen before are skipped even if their rows changed.

    The files are listed first, under the id of the fact write that is to load
    them.  A file counts as loaded if that write committed, so a run that
    stopped in between loses and doubles nothing."""
    create_tables(spark, db, buckets)
    create_stored(spark, db, LOADED_FILES_TABLE, "batch_file string")
    committed = writes(spark, db, "songplays").select(WRITE_ID).distinct()
    loaded = writes(spark, db, LOADED_FILES_TABLE).join(committed, WRITE_ID, "left_semi").select("batch_file")
    files = raw_events.select("batch_file").distinct().join(loaded, "batch_file", "left_anti")
    write_id = write(files, db, LOADED_FILES_TABLE)
    new_files = rows_of(spark, db, LOADED_FILES_TABLE, write_id)
    if new_files.isEmpty():
        return 0
    fact = star.fact_songplays(stage_events(raw_events.join(new_files, "batch_file", "left_semi")),
                               table(spark, db, "staging_songs"), start=max_songplay_id(spark, db))
    insert_select(fact, db, TABLES["songplays"], write_id)
    return rows_added(spark, db, {"songplays": write_id})["songplays"]


def load_catalog_files(spark: SparkSession, db: str, raw_songs: DataFrame) -> list[dict[str, str]]:
    """Add catalog records that arrive after the plays, with the facts that stored plays gain by them.

    Only files never given to this job before are loaded; ``raw_songs`` names each
    record's batch_file.  Stored facts keep their ids.  The files are listed first,
    under the id of the writes that load them, so a load that stopped is finished
    by the next one, which needs its records again.  Returns each load's write
    per table, without the writes that had committed before."""
    create_stored(spark, db, LOADED_CATALOG_TABLE, "batch_file string")
    listed = writes(spark, db, LOADED_CATALOG_TABLE)
    files = raw_songs.select("batch_file").distinct().join(listed.select("batch_file"), "batch_file", "left_anti")
    if not files.isEmpty():
        write(files, db, LOADED_CATALOG_TABLE)
    committed = writes(spark, db, "songplays").select(WRITE_ID).distinct()
    open_loads = writes(spark, db, LOADED_CATALOG_TABLE).select(WRITE_ID).distinct().join(committed, WRITE_ID, "left_anti").collect()
    loads = []
    for load in sorted(row[WRITE_ID] for row in open_loads):
        songs = stage_songs(raw_songs.join(rows_of(spark, db, LOADED_CATALOG_TABLE, load), "batch_file", "left_semi"))
        steps = {"staging_songs": lambda: songs, "songs": lambda: star.dim_songs(songs), "artists": lambda: star.dim_artists(songs),
                 "songplays": lambda: star.fact_songplays(table(spark, db, "staging_events"), songs, start=max_songplay_id(spark, db))}
        loads.append({name: insert_select(build(), db, TABLES[name], load) for name, build in steps.items()
                      if not has_write(spark, db, name, load)})
    return loads


__all__ = ["LOAD_ORDER", "load_staging", "build_star_schema", "run_etl", "refresh_star_schema",
           "run_steps", "load_new_event_files", "load_catalog_files", "reset_tables"]
