"""Data-quality jobs over the feeds and the star schema, with DuckDB answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.common import staged_events, staged_plays, staged_songs
from playmart.jobs.staging import STAGE_EVENTS_SQL, STAGE_SONGS_SQL
from playmart.jobs.star import DIM_ARTISTS_SQL, DIM_SONGS_SQL, DIM_USERS_SQL, PLAYS_SQL
from playmart.operators import artists, quality
from playmart.operators.star import dim_artists, dim_songs, dim_users
from playmart.plans.users import merge_latest_users, users_current
from playmart.session import fresh_database
from playmart.sources.tables import log_events, song_records


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that found no catalog song, by artist, title and length."""
    return quality.unmatched_plays(staged_plays(spark, data_dir), staged_songs(spark, data_dir))


def play_match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per number of matching catalog records."""
    return quality.play_match_fanout(staged_plays(spark, data_dir), staged_songs(spark, data_dir))


def catalog_song_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids delivered more than once: records and distinct versions."""
    return quality.catalog_song_conflicts(song_records(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids with several spellings of their name, or a null one."""
    return quality.artist_name_variants(song_records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: events delivered after their own day, and how late."""
    return quality.late_arrivals(log_events(spark, data_dir))


def duplicate_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: re-delivered event records."""
    return quality.duplicate_event_records(log_events(spark, data_dir))


def user_level_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than one users row."""
    events = staged_plays(spark, data_dir)
    return quality.user_level_conflicts(dim_users(events), events)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events with repeated deliveries removed."""
    return quality.dedupe_events(staged_events(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null user ids of the users dimension."""
    return quality.check_primary_key(dim_users(staged_plays(spark, data_dir)), "user_id")


def artist_dimension_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One artists row per artist id."""
    return quality.artist_dimension_collapsed(dim_artists(staged_songs(spark, data_dir)))


def unify_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog artist ids that stand for one artist, by shared names."""
    return artists.unify_artists(song_records(spark, data_dir))


def song_dimension_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One songs row per song id."""
    return quality.song_dimension_collapsed(dim_songs(staged_songs(spark, data_dir)))


def upsert_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log merged into a new current-users table; one row per user
    from the user's latest play."""
    db = fresh_database(spark, "users_current")
    merge_latest_users(spark, db, staged_plays(spark, data_dir))
    return users_current(spark, db)


# --- answers in DuckDB SQL ---------------------------------------------------

_KEYS_SQL = (f"SELECT DISTINCT name, title, duration FROM ({STAGE_SONGS_SQL}) "
             "WHERE name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL")

UNMATCHED_PLAYS_SQL = (
    f"SELECT artist, song, length, count(*) AS n_plays, count(DISTINCT userID) AS n_users FROM ({PLAYS_SQL}) p "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({_KEYS_SQL}) k WHERE k.name = p.artist AND k.title = p.song "
    "AND k.duration = p.length) GROUP BY 1, 2, 3")

PLAY_MATCH_FANOUT_SQL = (
    f"WITH m AS (SELECT (SELECT count(*) FROM ({STAGE_SONGS_SQL}) r WHERE r.name = p.artist "
    f"AND r.title = p.song AND r.duration = p.length) AS m FROM ({PLAYS_SQL}) p) "
    "SELECT CAST(m AS BIGINT) AS m, count(*) AS n_plays FROM m GROUP BY 1")

CATALOG_SONG_CONFLICTS_SQL = (
    "SELECT song_id, count(*) AS n_records, count(DISTINCT (artist_id, latitude, longitude, location, name, "
    "title, duration, year, num_songs)) AS n_versions FROM song_records GROUP BY 1 HAVING count(*) > 1")

ARTIST_NAME_VARIANTS_SQL = (
    "SELECT artist_id, list_sort(list_distinct(list(name))) AS names, bool_or(name IS NULL) AS has_null, "
    "count(*) AS n_records FROM song_records GROUP BY 1 "
    "HAVING count(DISTINCT name) >= 2 OR (bool_or(name IS NULL) AND count(DISTINCT name) >= 1)")

LATE_ARRIVALS_SQL = (
    "WITH e AS (SELECT batch_file, CAST(regexp_extract(batch_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date, "
    "CAST(epoch_ms(ts) AS DATE) AS d FROM log_events) "
    "SELECT batch_file, file_date, count(*) AS n_rows, count(*) FILTER (WHERE d < file_date) AS n_late, "
    "CAST(max(file_date - d) FILTER (WHERE d < file_date) AS INTEGER) AS max_delay_days, "
    "count(*) FILTER (WHERE d IS NULL) AS n_no_time FROM e GROUP BY 1, 2")

_EVENT_COLS = ", ".join(quality.EVENT_COLUMNS)

DUPLICATE_EVENT_RECORDS_SQL = (
    f"WITH c AS (SELECT {_EVENT_COLS}, batch_file, count(*) AS c FROM log_events GROUP BY ALL), "
    f"r AS (SELECT *, sum(c) OVER (PARTITION BY {_EVENT_COLS}) AS total, "
    f"min(batch_file) OVER (PARTITION BY {_EVENT_COLS}) AS first FROM c) "
    "SELECT batch_file, CAST(sum(c) AS BIGINT) AS n_rows, "
    "CAST(sum(CASE WHEN batch_file = first THEN c - 1 ELSE c END) AS BIGINT) AS n_extra "
    "FROM r GROUP BY 1 HAVING bool_or(total > 1)")

USER_LEVEL_CONFLICTS_SQL = (
    f"WITH u AS (SELECT user_id, count(*) AS n_rows, list_sort(list_distinct(list(level))) AS levels "
    f"FROM ({DIM_USERS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1), "
    f"p AS (SELECT userID AS user_id, min(ts) AS first_ts_paid FROM ({PLAYS_SQL}) WHERE level = 'paid' GROUP BY 1) "
    "SELECT u.user_id, n_rows, levels, first_ts_paid FROM u LEFT JOIN p USING (user_id)")

DEDUPE_EVENTS_SQL = f"SELECT DISTINCT * FROM ({STAGE_EVENTS_SQL})"

CHECK_PRIMARY_KEY_SQL = (
    f"SELECT user_id, count(*) AS n_rows FROM ({DIM_USERS_SQL}) GROUP BY 1 "
    "HAVING count(*) > 1 OR user_id IS NULL")

ARTIST_DIMENSION_COLLAPSED_SQL = (
    "SELECT artist_id, min(name) AS name, min(location) FILTER (WHERE location <> '') AS location, "
    "(min(struct_pack(lat := latitude, lon := longitude)) FILTER (WHERE latitude IS NOT NULL "
    "AND longitude IS NOT NULL)).lat AS latitude, "
    "(min(struct_pack(lat := latitude, lon := longitude)) FILTER (WHERE latitude IS NOT NULL "
    "AND longitude IS NOT NULL)).lon AS longitude, "
    f"count(*) AS n_records FROM ({DIM_ARTISTS_SQL}) GROUP BY 1")

SONG_DIMENSION_COLLAPSED_SQL = (
    "SELECT song_id, min(title) AS title, min(artist_id) AS artist_id, max(year) AS year, "
    f"min(duration) AS duration, count(*) AS n_records FROM ({DIM_SONGS_SQL}) GROUP BY 1")

UPSERT_USERS_LATEST_SQL = (
    "SELECT user_id, first_name, last_name, gender, level, last_ts FROM ("
    "SELECT userID AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts AS last_ts, "
    "row_number() OVER (PARTITION BY userID ORDER BY ts DESC, level DESC NULLS LAST, "
    "firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS r "
    f"FROM ({PLAYS_SQL}) WHERE userID IS NOT NULL AND ts IS NOT NULL) WHERE r = 1")
