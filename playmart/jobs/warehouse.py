"""Jobs that write the warehouse tables into a fresh database and report on
them: table layout, the staging loads, the whole job and its reruns, and
reports that read the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.jobs.staging import STAGE_EVENTS_SQL, STAGE_SONGS_SQL
from playmart.jobs.star import (DIM_ARTISTS_SQL, DIM_SONGS_SQL, DIM_TIME_SQL, DIM_USERS_SQL,
                                FACT_SONGPLAYS_SQL)
from playmart.operators import quality
from playmart.operators.segments import top_artists_by_segment as top_artists
from playmart.operators.staging import stage_events, stage_songs
from playmart.operators.star import dim_users
from playmart.plans import etl
from playmart.plans import tables as tables_plan
from playmart.plans.tables import counts_frame, create_tables, replicated_table, table
from playmart.schemas import LOAD_ORDER, TABLES
from playmart.session import fresh_database
from playmart.sources.tables import log_events, song_records

SORT_LOOKUP_ARTIST = "ARZZ0HOT7Q1M4D0002"


def loaded(spark: SparkSession, data_dir: str, label: str) -> str:
    db = fresh_database(spark, label)
    etl.run_etl(spark, db, log_events(spark, data_dir), song_records(spark, data_dir))
    return db


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job into an empty database: rows per table after the run."""
    db = loaded(spark, data_dir, "etl")
    return counts_frame(spark, db, LOAD_ORDER)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging loads into tables that already hold one load: rows appended
    by this run and rows after it."""
    db = fresh_database(spark, "staging")
    events, songs = log_events(spark, data_dir), song_records(spark, data_dir)
    etl.load_staging(spark, db, events, songs)
    added = etl.load_staging(spark, db, events, songs)
    counts = counts_frame(spark, db, ["staging_events", "staging_songs"])
    n_added = spark.createDataFrame(list(added.items()), "table_name string, n_added bigint")
    return n_added.join(counts, "table_name").select("table_name", "n_added", "n_rows")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-schema build from loaded staging tables: rows appended per table."""
    db = fresh_database(spark, "star")
    etl.load_staging(spark, db, log_events(spark, data_dir), song_records(spark, data_dir))
    added = etl.build_star_schema(spark, db)
    return spark.createDataFrame([(n, added[n]) for n in LOAD_ORDER if n in added],
                                 "table_name string, n_added bigint")


def rerun_etl_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job run twice without a reset: sizes and growth factors."""
    db = fresh_database(spark, "rerun")
    events, songs = log_events(spark, data_dir), song_records(spark, data_dir)
    etl.run_etl(spark, db, events, songs)
    once = {r["table_name"]: r["n_rows"] for r in counts_frame(spark, db, LOAD_ORDER).collect()}
    etl.run_etl(spark, db, events, songs)
    first = spark.createDataFrame(list(once.items()), "table_name string, n_once bigint")
    twice = counts_frame(spark, db, LOAD_ORDER).join(first, "table_name")
    factor = F.when(F.col("n_once") > 0, F.col("n_rows") / F.col("n_once"))
    return twice.select("table_name", "n_rows", factor.cast("double").alias("factor"))


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset-and-run twice on one database: the second refresh leaves the
    same tables as one clean run."""
    db = fresh_database(spark, "refresh")
    events, songs = log_events(spark, data_dir), song_records(spark, data_dir)
    etl.refresh_star_schema(spark, db, events, songs)
    etl.refresh_star_schema(spark, db, events, songs)
    return counts_frame(spark, db, LOAD_ORDER)


def resume_etl_after_failure(spark: SparkSession, data_dir: str, stopped_after: int = 4) -> DataFrame:
    """A run stopped after ``stopped_after`` table writes, then restarted
    under the same run id: each table holds exactly one run's rows."""
    db = fresh_database(spark, "resume")
    events, songs = log_events(spark, data_dir), song_records(spark, data_dir)
    etl.run_etl(spark, db, events, songs, run_id="nightly", stop_after=stopped_after)
    etl.run_etl(spark, db, events, songs, run_id="nightly")
    return counts_frame(spark, db, LOAD_ORDER)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables, load staging_events, create them again: rows
    and declared columns per table."""
    db = fresh_database(spark, "create")
    create_tables(spark, db)
    tables_plan.insert_select(stage_events(log_events(spark, data_dir)), db, TABLES["staging_events"])
    create_tables(spark, db)
    specs = spark.createDataFrame([(n, TABLES[n].ddl_columns()) for n in LOAD_ORDER],
                                  "table_name string, columns string")
    return counts_frame(spark, db, LOAD_ORDER).join(specs, "table_name") \
        .select("table_name", "n_rows", "columns")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """dim_users rows with shuffled columns appended twice to an empty users
    table: the stored rows, each value under its own column."""
    db = fresh_database(spark, "insert")
    tables_plan.create_table(spark, db, TABLES["users"])
    rows = dim_users(stage_events(log_events(spark, data_dir))) \
        .select("level", "gender", "last_name", "first_name", "user_id")
    tables_plan.insert_select(rows, db, TABLES["users"])
    tables_plan.insert_select(rows, db, TABLES["users"])
    return table(spark, db, "users")


def distribute_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored songplays joined to stored users on user_id; both are bucketed
    by user_id into the same number of buckets, so the join reads co-located
    buckets and shuffles neither table."""
    db = loaded(spark, data_dir, "distribute")
    f = table(spark, db, "songplays").alias("f")
    u = table(spark, db, "users").alias("u")
    j = f.join(u, F.col("f.user_id") == F.col("u.user_id"))
    return j.select(F.col("f.user_id").alias("user_id"), "f.start_time", "f.song_id", "f.artist_id",
                    F.col("f.level").alias("level"), F.col("u.level").alias("user_level"), "u.gender")


def sort_by_key(spark: SparkSession, data_dir: str, artist: str = SORT_LOOKUP_ARTIST) -> DataFrame:
    """Stored songplays rows of one artist; the filter is pushed into the
    scan and skips row groups of the artist-sorted files."""
    db = loaded(spark, data_dir, "sorted")
    return table(spark, db, "songplays").where(F.col("artist_id") == artist)


def replicate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored songplays joined to the replicated songs table on song_id; songs
    is broadcast when its stored size is small enough, so the fact stays put."""
    db = loaded(spark, data_dir, "replicated")
    f = table(spark, db, "songplays")
    s = replicated_table(spark, db, "songs")
    return f.join(s, "song_id").select("songplay_id", "song_id", "title", "year", "user_id", "start_time")


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls per column of every table the whole job writes."""
    db = loaded(spark, data_dir, "validate")
    return quality.validate_tables({n: table(spark, db, n) for n in LOAD_ORDER})


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys checked against the users, songs and artists tables."""
    db = loaded(spark, data_dir, "references")
    t = {n: table(spark, db, n) for n in ("songplays", "users", "songs", "artists")}
    return quality.check_references(t["songplays"], {
        "user": ("user_id", t["users"], "user_id"),
        "song": ("song_id", t["songs"], "song_id"),
        "artist": ("artist_id", t["artists"], "artist_id")})


def top_artists_by_segment(spark: SparkSession, data_dir: str, segment: str = "gender",
                           k: int = 3) -> DataFrame:
    """Most played artists per audience segment from the stored star schema."""
    db = loaded(spark, data_dir, "segments")
    return top_artists(table(spark, db, "songplays"), table(spark, db, "users"),
               table(spark, db, "artists"), segment=segment, k=k)


# --- answers in DuckDB SQL ---------------------------------------------------

_TABLE_SQL = {
    "staging_events": STAGE_EVENTS_SQL, "staging_songs": STAGE_SONGS_SQL,
    "songs": DIM_SONGS_SQL, "artists": DIM_ARTISTS_SQL, "time": DIM_TIME_SQL,
    "users": DIM_USERS_SQL, "songplays": FACT_SONGPLAYS_SQL,
}


def _counts_sql(names: list[str], factor: dict[str, int] | None = None, col: str = "n_rows") -> str:
    parts = []
    for n in names:
        mult = f" * {factor[n]}" if factor else ""
        parts.append(f"SELECT '{n}' AS table_name, CAST(count(*){mult} AS BIGINT) AS {col} "
                     f"FROM ({_TABLE_SQL[n]})")
    return " UNION ALL ".join(parts)


RUN_ETL_SQL = _counts_sql(LOAD_ORDER)
REFRESH_STAR_SCHEMA_SQL = RUN_ETL_SQL
RESUME_ETL_AFTER_FAILURE_SQL = RUN_ETL_SQL

LOAD_STAGING_SQL = (
    "SELECT a.table_name, a.n_added, b.n_rows FROM (" +
    _counts_sql(["staging_events", "staging_songs"], col="n_added") + ") a JOIN (" +
    _counts_sql(["staging_events", "staging_songs"], {"staging_events": 2, "staging_songs": 2}) +
    ") b USING (table_name)")

BUILD_STAR_SCHEMA_SQL = _counts_sql(["songs", "artists", "time", "users", "songplays"], col="n_added")

_RERUN = {"staging_events": 2, "staging_songs": 2, "users": 2, "songs": 3, "artists": 3, "time": 3,
          "songplays": 5}
RERUN_ETL_WITHOUT_RESET_SQL = (
    "SELECT table_name, n_rows, CASE WHEN n_rows > 0 THEN CAST(n_rows AS DOUBLE) / n_once END AS factor "
    "FROM (" + _counts_sql(LOAD_ORDER, _RERUN) + ") JOIN (" + _counts_sql(LOAD_ORDER, col="n_once") +
    ") USING (table_name)")

CREATE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST({'(SELECT count(*) FROM log_events)' if n == 'staging_events' else 0} "
    f"AS BIGINT) AS n_rows, '{TABLES[n].ddl_columns()}' AS columns" for n in LOAD_ORDER)

INSERT_SELECT_SQL = f"SELECT * FROM ({DIM_USERS_SQL}) UNION ALL SELECT * FROM ({DIM_USERS_SQL})"

DISTRIBUTE_BY_KEY_SQL = (
    "SELECT f.user_id, f.start_time, f.song_id, f.artist_id, f.level, u.level AS user_level, u.gender "
    f"FROM ({FACT_SONGPLAYS_SQL}) f JOIN ({DIM_USERS_SQL}) u ON f.user_id = u.user_id")

SORT_BY_KEY_SQL = f"SELECT * FROM ({FACT_SONGPLAYS_SQL}) WHERE artist_id = '{SORT_LOOKUP_ARTIST}'"

REPLICATE_DIMENSION_SQL = (
    "SELECT f.songplay_id, f.song_id, s.title, s.year, f.user_id, f.start_time "
    f"FROM ({FACT_SONGPLAYS_SQL}) f JOIN ({DIM_SONGS_SQL}) s ON f.song_id = s.song_id")

VALIDATE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({c}) AS n_null FROM ({_TABLE_SQL[n]})"
    for n in LOAD_ORDER for c in TABLES[n].columns)


def _key_check_sql(name: str, col: str, dim: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, count(*) AS n_rows, count(*) FILTER (WHERE f.k IS NULL) AS n_null, "
        "count(*) FILTER (WHERE f.k IS NOT NULL AND d.n IS NULL) AS n_missing, "
        "count(*) FILTER (WHERE d.n > 1) AS n_multi "
        f"FROM (SELECT {col} AS k FROM ({FACT_SONGPLAYS_SQL})) f LEFT JOIN "
        f"(SELECT {col} AS k, count(*) AS n FROM ({dim}) WHERE {col} IS NOT NULL GROUP BY 1) d ON f.k = d.k")


CHECK_FACT_REFERENCES_SQL = " UNION ALL ".join([
    _key_check_sql("user", "user_id", DIM_USERS_SQL), _key_check_sql("song", "song_id", DIM_SONGS_SQL),
    _key_check_sql("artist", "artist_id", DIM_ARTISTS_SQL)])

TOP_ARTISTS_BY_SEGMENT_SQL = (
    "WITH u AS (SELECT DISTINCT user_id, gender FROM (" + DIM_USERS_SQL + ") WHERE user_id IS NOT NULL), "
    "p AS (SELECT u.gender AS segment, f.artist_id, count(*) AS plays FROM (" + FACT_SONGPLAYS_SQL + ") f "
    "JOIN u ON f.user_id = u.user_id GROUP BY 1, 2), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY plays DESC, artist_id) AS INTEGER) AS rank FROM p), "
    "n AS (SELECT artist_id, min(name) AS name FROM (" + DIM_ARTISTS_SQL + ") GROUP BY 1) "
    "SELECT segment, r.artist_id, n.name, plays, rank FROM r LEFT JOIN n USING (artist_id) WHERE rank <= 3")


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables, load staging_events, then drop every table
    twice (the second drop of an absent table is no error): whether each
    existed before and after, and its rows before the drop."""
    db = fresh_database(spark, "drop")
    create_tables(spark, db)
    tables_plan.insert_select(stage_events(log_events(spark, data_dir)), db, TABLES["staging_events"])
    before = {n: tables_plan.row_count(spark, db, n) for n in LOAD_ORDER}
    existed = {n: spark.catalog.tableExists(f"{db}.{n}") for n in LOAD_ORDER}
    for _ in range(2):
        for n in LOAD_ORDER:
            tables_plan.drop_table(spark, db, n)
    rows = [(n, existed[n], spark.catalog.tableExists(f"{db}.{n}"), before[n]) for n in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, existed_before boolean, exists_after boolean, "
                                       "n_rows_before bigint")


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """A loaded database reset: every table dropped and created again empty,
    with its declared columns."""
    db = loaded(spark, data_dir, "reset")
    etl.reset_tables(spark, db)
    specs = spark.createDataFrame([(n, TABLES[n].ddl_columns()) for n in LOAD_ORDER],
                                  "table_name string, columns string")
    return counts_frame(spark, db, LOAD_ORDER).join(specs, "table_name").select("table_name", "n_rows", "columns")


DROP_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, true AS existed_before, false AS exists_after, "
    f"CAST({'(SELECT count(*) FROM log_events)' if n == 'staging_events' else 0} AS BIGINT) AS n_rows_before"
    for n in LOAD_ORDER)

RESET_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(0 AS BIGINT) AS n_rows, '{TABLES[n].ddl_columns()}' AS columns"
    for n in LOAD_ORDER)
