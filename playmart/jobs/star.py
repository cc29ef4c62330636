"""Star-schema jobs over the staged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.common import staged_plays, staged_songs
from playmart.jobs.staging import STAGE_EVENTS_SQL, STAGE_SONGS_SQL
from playmart.operators import star
from playmart.plans.tables import create_table, insert_select, table
from playmart.schemas import SONGPLAYS_WITH_TIMESTAMP_SPEC, TABLES, TableSpec
from playmart.session import fresh_database


def stored(spark: SparkSession, rows: DataFrame, spec: TableSpec, label: str) -> DataFrame:
    """Write ``rows`` to a new table laid out by ``spec`` in a fresh database
    and return the stored table."""
    db = fresh_database(spark, label)
    create_table(spark, db, spec)
    insert_select(rows, db, spec)
    return table(spark, db, spec.name)


def filter_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events whose page is exactly 'NextSong'."""
    return star.song_plays(staged_plays(spark, data_dir))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension: one row per catalog record, stored unbucketed so
    joins can broadcast it."""
    return stored(spark, star.dim_songs(staged_songs(spark, data_dir)), TABLES["songs"], "songs")


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension: one row per catalog record, stored unbucketed."""
    return stored(spark, star.dim_artists(staged_songs(spark, data_dir)), TABLES["artists"], "artists")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: one calendar row per play, stored by start_time."""
    return stored(spark, star.dim_time(staged_plays(spark, data_dir)), TABLES["time"], "time")


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension: distinct user rows among plays, stored bucketed and
    sorted by user_id."""
    return stored(spark, star.dim_users(staged_plays(spark, data_dir)), TABLES["users"], "users")


def group_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user attributes per play instant."""
    return star.group_user_events(staged_plays(spark, data_dir))


def order_users_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users rows ranked inside each id by their latest play."""
    return star.order_users_by_recency(staged_plays(spark, data_dir))


def match_plays_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (play, catalog record) pair with equal name, title and length."""
    return star.match_plays_to_songs(staged_plays(spark, data_dir), staged_songs(spark, data_dir))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays fact with ids 0..n-1 in time order, stored bucketed by
    user_id and sorted by artist_id."""
    fact = star.fact_songplays(staged_plays(spark, data_dir), staged_songs(spark, data_dir))
    return stored(spark, fact, TABLES["songplays"], "songplays")


def fact_songplays_with_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays fact with the play's full timestamp kept as ``start_ts``,
    stored like songplays."""
    fact = star.fact_songplays(staged_plays(spark, data_dir), staged_songs(spark, data_dir),
                               keep_timestamp=True)
    return stored(spark, fact, SONGPLAYS_WITH_TIMESTAMP_SPEC, "songplays_ts")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows numbered 0..n-1 by time, then every other column, nulls first."""
    return star.fact_songplays(staged_plays(spark, data_dir), staged_songs(spark, data_dir))


# --- the same results in DuckDB SQL over the feed tables -------------------


# Play events among the staged events.
PLAYS_SQL = f"SELECT * FROM ({STAGE_EVENTS_SQL}) WHERE page = 'NextSong'"
FILTER_SONG_PLAYS_SQL = PLAYS_SQL

DIM_SONGS_SQL = f"SELECT song_id, title, artist_id, year, duration FROM ({STAGE_SONGS_SQL})"
DIM_ARTISTS_SQL = f"SELECT artist_id, name, location, latitude, longitude FROM ({STAGE_SONGS_SQL})"

DIM_TIME_SQL = (
    "SELECT ts AS start_time, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day, "
    "CAST(week(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month, "
    "CAST(year(ts) AS INTEGER) AS year, CAST(dayofweek(ts) AS INTEGER) AS weekday "
    f"FROM ({PLAYS_SQL})")

DIM_USERS_SQL = (
    "SELECT DISTINCT userID AS user_id, firstName AS first_name, lastName AS last_name, "
    f"gender, level FROM ({PLAYS_SQL})")

GROUP_USER_EVENTS_SQL = (
    f"SELECT DISTINCT userID, firstName, lastName, gender, level, ts FROM ({PLAYS_SQL})")

ORDER_USERS_BY_RECENCY_SQL = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC NULLS LAST, "
    "first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, gender ASC NULLS FIRST, "
    "level ASC NULLS FIRST) AS INTEGER) AS rank FROM ("
    "SELECT userID AS user_id, firstName AS first_name, lastName AS last_name, gender, level, "
    f"max(ts) AS last_ts FROM ({PLAYS_SQL}) GROUP BY ALL)")

MATCH_PLAYS_TO_SONGS_SQL = (
    "SELECT p.ts, p.userID, p.sessionId, p.itemInSession, p.artist, p.song, p.length, "
    f"r.song_id, r.artist_id, r.year FROM ({PLAYS_SQL}) p JOIN ({STAGE_SONGS_SQL}) r "
    "ON p.artist = r.name AND p.song = r.title AND p.length = r.duration")

# Fact rows without ids, with the play's full time as start_ts.
FACT_ROWS_SQL = (
    "SELECT strftime(p.ts, '%H:%M:%S.%g') AS start_time, p.ts AS start_ts, p.userID AS user_id, "
    "p.level, r.song_id, r.artist_id, p.sessionId AS session_id, p.location, "
    f"p.userAgent AS user_agent FROM ({PLAYS_SQL}) p JOIN ({STAGE_SONGS_SQL}) r "
    "ON p.artist = r.name AND p.song = r.title AND p.length = r.duration")

_ID_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in star.FACT_ID_ORDER)

# Fact rows numbered 0..n-1 in time order, then every other column.
FACT_SONGPLAYS_WITH_TIMESTAMP_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {_ID_ORDER_SQL}) - 1 AS BIGINT) AS songplay_id, "
    "start_time, start_ts, user_id, level, song_id, artist_id, session_id, location, user_agent "
    f"FROM ({FACT_ROWS_SQL})")
FACT_SONGPLAYS_SQL = (
    "SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, "
    f"user_agent FROM ({FACT_SONGPLAYS_WITH_TIMESTAMP_SQL})")
SURROGATE_KEY_SQL = FACT_SONGPLAYS_SQL
