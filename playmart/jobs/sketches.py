"""Approximate reports, sampling and the opt-in normalized play matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.common import staged_plays, staged_songs
from playmart.jobs.star import FACT_ROWS_SQL, PLAYS_SQL
from playmart.jobs.staging import STAGE_SONGS_SQL
from playmart.operators import sketches
from playmart.operators.matching import match_plays_normalized as normalized_pairs
from playmart.operators.star import fact_rows, fact_songplays, number_fact

SAMPLE_SEED = 20260301


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(staged_plays(spark, data_dir), staged_songs(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per day (HLL), exact plays."""
    return sketches.approx_daily_active_users(staged_plays(spark, data_dir))


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners of every artist in the fact."""
    return sketches.approx_listeners_per_artist(_fact(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of play length per level."""
    return sketches.approx_play_length_quantiles(staged_plays(spark, data_dir))


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with at least one per cent of fact plays, in bounded memory."""
    return sketches.heavy_hitters(_fact(spark, data_dir), "song_id", share=0.01)


def sample_plays_by_level(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible one-per-cent Bernoulli sample of the fact; every level
    is sampled at the same rate, so each stratum keeps about its share."""
    fact = fact_songplays(staged_plays(spark, data_dir), staged_songs(spark, data_dir))
    return sketches.sample_rows(fact, "songplay_id", fraction, seed)


def match_plays_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows from the repaired match: case, surrounding blanks and
    sub-millisecond length differences ignored."""
    pairs = normalized_pairs(staged_plays(spark, data_dir), staged_songs(spark, data_dir))
    return number_fact(pairs)


# --- answers in DuckDB SQL ---------------------------------------------------

APPROX_DAILY_ACTIVE_USERS_SQL = (
    "SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT userID) AS DOUBLE) AS est_users, count(*) AS n_plays "
    f"FROM ({PLAYS_SQL}) WHERE ts IS NOT NULL GROUP BY 1")

APPROX_LISTENERS_PER_ARTIST_SQL = (
    "SELECT artist_id, count(*) AS n_plays, CAST(count(DISTINCT user_id) AS DOUBLE) AS est_listeners "
    f"FROM ({FACT_ROWS_SQL}) WHERE artist_id IS NOT NULL GROUP BY 1")

_NORM = "lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"

MATCH_PLAYS_NORMALIZED_SQL = (
    "WITH p AS (SELECT *, " + _NORM.format(x="artist") + " AS na, " + _NORM.format(x="song") + " AS ns FROM (" +
    PLAYS_SQL + ")), r AS (SELECT *, " + _NORM.format(x="name") + " AS na, " + _NORM.format(x="title") +
    " AS ns FROM (" + STAGE_SONGS_SQL + ")), "
    "m AS (SELECT strftime(p.ts, '%H:%M:%S.%g') AS start_time, p.ts AS start_ts, p.userID AS user_id, p.level, "
    "r.song_id, r.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent "
    "FROM p JOIN r ON p.na = r.na AND p.ns = r.ns AND abs(p.length - r.duration) < 0.001 "
    "WHERE p.na <> '' AND p.ns <> '') "
    "SELECT CAST(row_number() OVER (ORDER BY start_ts NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, "
    "song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, "
    "user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, start_time, user_id, level, song_id, artist_id, "
    "session_id, location, user_agent FROM m")

