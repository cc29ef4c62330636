"""Listening report jobs, with their answers stated in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.common import staged_events, staged_plays, staged_songs
from playmart.jobs.star import DIM_SONGS_SQL, DIM_TIME_SQL, FACT_ROWS_SQL, PLAYS_SQL
from playmart.jobs.staging import STAGE_EVENTS_SQL
from playmart.operators import reports
from playmart.operators.star import dim_artists, dim_songs, fact_rows


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(staged_plays(spark, data_dir), staged_songs(spark, data_dir))


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per weekday and hour of day."""
    return reports.plays_by_hour_weekday(staged_plays(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listening users and plays per day."""
    return reports.daily_active_users(staged_plays(spark, data_dir))


def plays_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct users per day and subscription level."""
    return reports.plays_by_level_daily(staged_plays(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, plays, start, end and length of each app session."""
    return reports.session_summary(staged_events(spark, data_dir))


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions split at 30 minutes without a play."""
    return reports.sessionize_by_inactivity(staged_plays(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of page -> next page moves within sessions."""
    return reports.page_transitions(staged_events(spark, data_dir))


def paid_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who went from free to paid, and when."""
    return reports.paid_conversions(staged_events(spark, data_dir))


def plays_by_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact plays and listeners per state code of the location."""
    return reports.plays_by_user_state(_fact(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played catalog songs."""
    return reports.top_songs(_fact(spark, data_dir), dim_songs(staged_songs(spark, data_dir)))


def top_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three most played songs."""
    return reports.top_songs_per_user(_fact(spark, data_dir))


def artist_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist pairs shared by at least five users, with Jaccard similarity."""
    return reports.artist_cooccurrence(_fact(spark, data_dir))


def listening_time_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and reported seconds per user and day."""
    return reports.listening_time_per_user_day(staged_plays(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first play and their users in later weeks."""
    return reports.weekly_retention(staged_plays(spark, data_dir))


def new_users_by_registration_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per registration week and gender."""
    return reports.new_users_by_registration_week(staged_events(spark, data_dir))


def error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of requests that ended in 404."""
    return reports.error_rate_by_day(staged_events(spark, data_dir))


def songs_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs and their plays per release decade."""
    return reports.songs_by_release_decade(dim_songs(staged_songs(spark, data_dir)), _fact(spark, data_dir))


def artist_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, songs, plays and listeners per catalog artist."""
    songs = staged_songs(spark, data_dir)
    return reports.artist_catalog_summary(dim_artists(songs), dim_songs(songs), _fact(spark, data_dir))


def peak_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of users listening at one moment of each day, and when."""
    return reports.peak_listeners(staged_plays(spark, data_dir))


# --- answers in DuckDB SQL ---------------------------------------------------

PLAYS_BY_HOUR_WEEKDAY_SQL = (
    f"SELECT weekday, hour, count(*) AS n_plays FROM ({DIM_TIME_SQL}) "
    "WHERE start_time IS NOT NULL GROUP BY ALL")

DAILY_ACTIVE_USERS_SQL = (
    "SELECT CAST(ts AS DATE) AS day, count(DISTINCT userID) AS n_users, count(*) AS n_plays "
    f"FROM ({PLAYS_SQL}) WHERE ts IS NOT NULL GROUP BY 1")

PLAYS_BY_LEVEL_DAILY_SQL = (
    "SELECT CAST(ts AS DATE) AS day, level, count(*) AS n_plays, count(DISTINCT userID) AS n_users "
    f"FROM ({PLAYS_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2")

SESSION_SUMMARY_SQL = (
    "SELECT sessionId, userID, count(*) AS n_events, count(*) FILTER (WHERE page = 'NextSong') AS n_plays, "
    "min(ts) AS start_ts, max(ts) AS end_ts, "
    "CAST(epoch_us(max(ts)) - epoch_us(min(ts)) AS DOUBLE) / 1e6 AS seconds "
    f"FROM ({STAGE_EVENTS_SQL}) GROUP BY 1, 2")

SESSIONIZE_BY_INACTIVITY_SQL = (
    "WITH p AS (SELECT userID AS user_id, ts FROM (" + PLAYS_SQL + ") "
    "WHERE userID IS NOT NULL AND ts IS NOT NULL), "
    "f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL "
    "OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) > 1800000000 "
    "THEN 1 ELSE 0 END AS s FROM p), "
    "n AS (SELECT *, CAST(sum(s) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS INTEGER) "
    "AS session_no FROM f) "
    "SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_plays FROM n GROUP BY 1, 2")

PAGE_TRANSITIONS_SQL = (
    "WITH e AS (SELECT DISTINCT * FROM (" + STAGE_EVENTS_SQL + ")), "
    "t AS (SELECT sessionId, userID, page, lead(page) OVER w AS next_page, "
    "lead(1) OVER w AS has_next FROM e WINDOW w AS (PARTITION BY sessionId, userID "
    "ORDER BY CAST(itemInSession AS BIGINT) NULLS FIRST, ts NULLS FIRST, page NULLS FIRST)) "
    "SELECT page, next_page, count(*) AS n, count(DISTINCT (sessionId, userID)) AS n_sessions "
    "FROM t WHERE has_next IS NOT NULL GROUP BY 1, 2")

PAID_CONVERSIONS_SQL = (
    "WITH e AS (SELECT userID AS user_id, level, ts FROM (" + STAGE_EVENTS_SQL + ") "
    "WHERE userID IS NOT NULL AND ts IS NOT NULL), "
    "f AS (SELECT user_id, min(ts) AS first_free_ts FROM e WHERE level = 'free' GROUP BY 1) "
    "SELECT f.user_id, first_free_ts, min(e.ts) AS converted_ts, "
    "CAST(epoch_us(min(e.ts)) - epoch_us(first_free_ts) AS DOUBLE) / 86400e6 AS days "
    "FROM f JOIN e ON e.user_id = f.user_id AND e.level = 'paid' AND e.ts > f.first_free_ts GROUP BY 1, 2")

PLAYS_BY_USER_STATE_SQL = (
    "SELECT CASE WHEN regexp_matches(location, ', [A-Z]{2}$') THEN right(location, 2) END AS state, "
    f"count(*) AS n_plays, count(DISTINCT user_id) AS n_users FROM ({FACT_ROWS_SQL}) GROUP BY 1")

TOP_SONGS_SQL = (
    "WITH p AS (SELECT song_id, count(*) AS plays FROM (" + FACT_ROWS_SQL + ") GROUP BY 1), "
    "r AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM p), "
    "s AS (SELECT song_id, min(title) AS title, min(artist_id) AS artist_id FROM (" + DIM_SONGS_SQL + ") GROUP BY 1) "
    "SELECT rank, r.song_id, title, artist_id, plays FROM r LEFT JOIN s USING (song_id) WHERE rank <= 10")

TOP_SONGS_PER_USER_SQL = (
    "WITH p AS (SELECT user_id, song_id, count(*) AS plays FROM (" + FACT_ROWS_SQL + ") "
    "WHERE user_id IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM p) "
    "SELECT user_id, rank, song_id, plays FROM r WHERE rank <= 3")

ARTIST_COOCCURRENCE_SQL = (
    "WITH ua AS (SELECT DISTINCT user_id, artist_id FROM (" + FACT_ROWS_SQL + ") "
    "WHERE user_id IS NOT NULL AND artist_id IS NOT NULL), "
    "n AS (SELECT artist_id, count(*) AS n FROM ua GROUP BY 1), "
    "p AS (SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS n_users FROM ua a JOIN ua b "
    "ON a.user_id = b.user_id AND a.artist_id < b.artist_id GROUP BY 1, 2 HAVING count(*) >= 5) "
    "SELECT artist_a, artist_b, n_users, CAST(n_users AS DOUBLE) / (na.n + nb.n - n_users) AS jaccard "
    "FROM p JOIN n na ON na.artist_id = artist_a JOIN n nb ON nb.artist_id = artist_b")

LISTENING_TIME_PER_USER_DAY_SQL = (
    "SELECT userID AS user_id, CAST(ts AS DATE) AS day, count(*) AS n_plays, sum(length) AS seconds "
    f"FROM ({PLAYS_SQL}) WHERE userID IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2")

_WEEK = "CAST(date_trunc('week', ts) AS DATE)"

WEEKLY_RETENTION_SQL = (
    f"WITH w AS (SELECT DISTINCT userID AS user_id, {_WEEK} AS week FROM ({PLAYS_SQL}) "
    "WHERE userID IS NOT NULL AND ts IS NOT NULL), "
    "c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1) "
    "SELECT cohort_week, CAST((w.week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS n_users "
    "FROM w JOIN c USING (user_id) GROUP BY 1, 2")

NEW_USERS_BY_REGISTRATION_WEEK_SQL = (
    "SELECT CAST(date_trunc('week', epoch_ms(CAST(registration AS BIGINT))) AS DATE) AS reg_week, gender, "
    f"count(DISTINCT userID) AS n_users FROM ({STAGE_EVENTS_SQL}) "
    "WHERE userID IS NOT NULL AND registration IS NOT NULL GROUP BY 1, 2")

ERROR_RATE_BY_DAY_SQL = (
    "SELECT CAST(ts AS DATE) AS day, count(*) AS n_events, count(*) FILTER (WHERE status = '404') AS n_errors, "
    "CAST(count(*) FILTER (WHERE status = '404') AS DOUBLE) / count(*) AS error_rate "
    f"FROM ({STAGE_EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY 1")

SONGS_BY_RELEASE_DECADE_SQL = (
    "WITH y AS (SELECT song_id, max(year) AS year FROM (" + DIM_SONGS_SQL + ") GROUP BY 1), "
    "d AS (SELECT song_id, CAST(CASE WHEN year <> 0 THEN year - year % 10 END AS INTEGER) AS decade FROM y), "
    "p AS (SELECT song_id, count(*) AS plays FROM (" + FACT_ROWS_SQL + ") GROUP BY 1) "
    "SELECT decade, count(*) AS n_songs, CAST(coalesce(sum(plays), 0) AS BIGINT) AS n_plays "
    "FROM d LEFT JOIN p USING (song_id) GROUP BY 1")

ARTIST_CATALOG_SUMMARY_SQL = (
    "WITH s AS (" + DIM_SONGS_SQL + "), "
    "a AS (SELECT artist_id, count(*) AS n_records FROM song_records GROUP BY 1), "
    "ns AS (SELECT artist_id, count(DISTINCT song_id) AS n_songs FROM s GROUP BY 1), "
    "f AS (SELECT artist_id, count(*) AS n_plays, count(DISTINCT user_id) AS n_users FROM (" + FACT_ROWS_SQL + ") GROUP BY 1) "
    "SELECT a.artist_id, n_records, coalesce(n_songs, 0) AS n_songs, coalesce(n_plays, 0) AS n_plays, "
    "coalesce(n_users, 0) AS n_users FROM a LEFT JOIN ns USING (artist_id) LEFT JOIN f USING (artist_id)")

PEAK_LISTENERS_SQL = (
    "WITH p AS (SELECT DISTINCT userID AS u, ts AS a, ts + to_microseconds(CAST(round(length * 1000000) AS BIGINT)) AS b "
    f"FROM ({PLAYS_SQL}) WHERE userID IS NOT NULL AND ts IS NOT NULL AND length > 0 AND isfinite(length)), "
    "d AS (SELECT u, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day, a, b FROM p), "
    "q AS (SELECT u, day, greatest(a, day) AS a, b FROM d), "
    "n AS (SELECT t.day, t.a, count(DISTINCT q.u) AS n FROM (SELECT DISTINCT day, a FROM q) t "
    "JOIN q ON q.day = t.day AND q.a <= t.a AND q.b > t.a GROUP BY ALL) "
    "SELECT CAST(day AS DATE) AS day, max(n) AS peak_users, arg_max(a, (n, -epoch_us(a))) AS peak_ts FROM n GROUP BY 1")
