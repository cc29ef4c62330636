"""Whole jobs over the loaded warehouse: histories, charts, published rows and erasure.
The ``*_SQL`` constants state the same results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.functions.time import date_parts
from playmart.jobs.common import staged_events, staged_plays, staged_songs
from playmart.jobs.ingest import LOAD_EVENT_LINES_SQL, LOAD_SONG_FILES_SQL
from playmart.jobs.quality import ARTIST_DIMENSION_COLLAPSED_SQL, SONG_DIMENSION_COLLAPSED_SQL
from playmart.jobs.staging import BLANK_RE_SQL, STAGE_EVENTS_SQL, STAGE_SONGS_SQL
from playmart.jobs.star import DIM_SONGS_SQL, FACT_ROWS_SQL, MATCH_PLAYS_TO_SONGS_SQL, PLAYS_SQL
from playmart.jobs.warehouse import loaded
from playmart.operators import reports, star
from playmart.operators.history import with_version
from playmart.operators.quality import artist_dimension_collapsed, song_dimension_collapsed
from playmart.plans import revisions
from playmart.plans.history import load_users_history
from playmart.plans.tables import create_stored, table, write
from playmart.session import fresh_database
from playmart.sources.json_loader import event_paths, parse_song_files, reconcile_files
from playmart.sources.tables import json_paths, log_events, log_lines, song_files


def _published(spark: SparkSession, db: str, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` stored as a table of their own."""
    create_stored(spark, db, name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields))
    write(rows, db, name)
    return table(spark, db, name)


def build_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's profile versions with the time each was valid."""
    return load_users_history(spark, fresh_database(spark, "history"), log_events(spark, data_dir))


def publish_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per song play, with the listener's profile at that time, as table plays_wide."""
    db = fresh_database(spark, "wide")
    versions = load_users_history(spark, db, log_events(spark, data_dir))
    songs = staged_songs(spark, data_dir)
    fact = star.fact_songplays(staged_plays(spark, data_dir), songs, keep_timestamp=True).drop("level", "start_time")
    titles = song_dimension_collapsed(star.dim_songs(songs)).select("song_id", "title", "year")
    names = artist_dimension_collapsed(star.dim_artists(songs)).select("artist_id", F.col("name").alias("artist_name"))
    profiles = versions.select("user_id", "version_no", "first_name", "last_name", "gender", "level")
    wide = with_version(fact, versions).join(profiles, ["user_id", "version_no"], "left") \
        .join(titles, "song_id", "left").join(names, "artist_id", "left")
    parts = date_parts(F.col("start_ts"))
    return _published(spark, db, "plays_wide", wide.select(
        "songplay_id", "start_ts", "user_id", "version_no", "first_name", "last_name", "gender", "level", "song_id", "title",
        "year", "artist_id", "artist_name", *[parts[p].alias(p) for p in ("week", "weekday", "hour")]))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most played songs of each week, as table weekly_song_chart."""
    songs = staged_songs(spark, data_dir)
    chart = reports.weekly_chart(star.fact_rows(staged_plays(spark, data_dir), songs), star.dim_songs(songs))
    return _published(spark, fresh_database(spark, "chart"), "weekly_song_chart", chart)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per week who saw the upgrade page, submitted it and became paying users."""
    return reports.upgrade_funnel(staged_events(spark, data_dir))


def artist_plays_by_decade_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per artist, release decade and subscription level."""
    songs = staged_songs(spark, data_dir)
    return reports.artist_plays_by_decade_and_level(star.fact_rows(staged_plays(spark, data_dir), songs),
                                                    song_dimension_collapsed(star.dim_songs(songs)))


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each catalog song is skipped before its end."""
    return reports.song_skip_rate(staged_plays(spark, data_dir), staged_songs(spark, data_dir))


def erase_user(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """The whole load with one user erased again (the smallest id unless given): rows removed and left."""
    db = loaded(spark, data_dir, "erase")
    if user_id is None:
        user_id = table(spark, db, "staging_events").agg(F.min("userID")).first()[0]
    return revisions.erase_user(spark, db, user_id)


def reconcile_load_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the lines of each delivered log file."""
    songs, _ = parse_song_files(song_files(spark, data_dir))
    return reconcile_files(log_lines(spark, data_dir), event_paths(json_paths(spark, data_dir)), songs)


# --- answers in DuckDB SQL ---------------------------------------------------

_PLAY_ORDER = "ts, level NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST"
_PROFILE = ("first_name", "last_name", "gender", "level")
_BEFORE = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER u" for c in _PROFILE)

BUILD_USERS_HISTORY_SQL = (
    "WITH p AS (SELECT userID AS user_id, ts, row_number() OVER o AS r, "
    + ", ".join(f"last_value({old} IGNORE NULLS) OVER (o ROWS UNBOUNDED PRECEDING) AS {new}"
                for old, new in (("firstName", "first_name"), ("lastName", "last_name"), ("gender", "gender"), ("level", "level")))
    + f" FROM ({PLAYS_SQL}) WHERE userID IS NOT NULL AND ts IS NOT NULL WINDOW o AS (PARTITION BY userID ORDER BY {_PLAY_ORDER})), "
    f"c AS (SELECT *, CAST(r = 1 OR {_BEFORE} AS INTEGER) AS starts FROM p WINDOW u AS (PARTITION BY user_id ORDER BY r)), "
    "v AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY user_id ORDER BY r) AS INTEGER) AS version_no FROM c), "
    "g AS (SELECT user_id, version_no, first_name, last_name, gender, level, min(ts) AS valid_from, count(*) AS n_plays FROM v GROUP BY ALL) "
    "SELECT user_id, version_no, first_name, last_name, gender, level, valid_from, "
    "lead(valid_from) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to, n_plays FROM g")

# The fact's ids are open, so they are left out here.
PUBLISH_WIDE_PLAYS_SQL = (
    f"WITH h AS ({BUILD_USERS_HISTORY_SQL}), f AS (SELECT row_number() OVER () AS id, * FROM ({FACT_ROWS_SQL})), "
    "n AS (SELECT f.id, max(h.version_no) AS version_no FROM f JOIN h ON f.user_id = h.user_id AND h.valid_from <= f.start_ts GROUP BY 1) "
    "SELECT start_ts, f.user_id, n.version_no, first_name, last_name, gender, h.level, f.song_id, s.title, s.year, f.artist_id, "
    "a.name AS artist_name, CAST(week(start_ts) AS INTEGER) AS week, CAST(dayofweek(start_ts) AS INTEGER) AS weekday, "
    "CAST(hour(start_ts) AS INTEGER) AS hour FROM f LEFT JOIN n USING (id) "
    "LEFT JOIN h ON f.user_id = h.user_id AND n.version_no = h.version_no "
    f"LEFT JOIN ({SONG_DIMENSION_COLLAPSED_SQL}) s ON f.song_id = s.song_id "
    f"LEFT JOIN ({ARTIST_DIMENSION_COLLAPSED_SQL}) a ON f.artist_id = a.artist_id")

WEEKLY_SONG_CHART_SQL = (
    f"WITH p AS (SELECT CAST(date_trunc('week', start_ts) AS DATE) AS week, song_id, count(*) AS plays FROM ({FACT_ROWS_SQL}) "
    "WHERE start_ts IS NOT NULL GROUP BY ALL), "
    "c AS (SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM p QUALIFY rank <= 100) "
    "SELECT week, rank, song_id, (SELECT min(title) FROM (" + DIM_SONGS_SQL + ") s WHERE s.song_id = c.song_id) AS title, plays, "
    "(SELECT b.rank FROM c b WHERE b.song_id = c.song_id AND b.week = c.week - 7) AS prev_rank, "
    "(SELECT min(b.rank) FROM c b WHERE b.song_id = c.song_id AND b.week <= c.week) AS peak_rank, "
    "(SELECT CAST(count(*) AS INTEGER) FROM c b WHERE b.song_id = c.song_id AND b.week <= c.week) AS weeks_on_chart FROM c")

UPGRADE_FUNNEL_SQL = (
    f"WITH e AS (SELECT userID, ts, page, level FROM ({STAGE_EVENTS_SQL}) WHERE userID IS NOT NULL AND ts IS NOT NULL), "
    "a AS (SELECT userID, min(ts) AS seen FROM e WHERE page = 'Upgrade' AND level = 'free' GROUP BY 1), "
    "b AS (SELECT userID, min(ts) AS submitted FROM e JOIN a USING (userID) WHERE page = 'Submit Upgrade' AND ts > seen GROUP BY 1), "
    "c AS (SELECT userID, min(ts) AS paid FROM e JOIN b USING (userID) WHERE e.level = 'paid' AND ts > submitted GROUP BY 1) "
    "SELECT CAST(date_trunc('week', seen) AS DATE) AS week, count(*) AS n_seen, count(submitted) AS n_submitted, count(paid) AS n_paid "
    "FROM a LEFT JOIN b USING (userID) LEFT JOIN c USING (userID) GROUP BY 1")

ARTIST_PLAYS_BY_DECADE_AND_LEVEL_SQL = (
    "SELECT f.artist_id, CAST(nullif(s.year, 0) - nullif(s.year, 0) % 10 AS INTEGER) AS decade, f.level, count(*) AS n_plays "
    f"FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({SONG_DIMENSION_COLLAPSED_SQL}) s USING (song_id) GROUP BY ALL")

SONG_SKIP_RATE_SQL = (
    f"WITH p AS (SELECT * FROM ({PLAYS_SQL}) WHERE userID IS NOT NULL AND ts IS NOT NULL), "
    f"l AS (SELECT DISTINCT userID, sessionId, ts, song_id, length FROM ({MATCH_PLAYS_TO_SONGS_SQL}) WHERE userID IS NOT NULL AND ts IS NOT NULL), "
    "n AS (SELECT l.*, (SELECT min(p.ts) FROM p WHERE p.userID = l.userID AND p.sessionId = l.sessionId AND p.ts > l.ts) AS next_ts FROM l) "
    "SELECT song_id, count(*) AS n_listens, count(*) FILTER (WHERE epoch_us(next_ts) - epoch_us(ts) < length * 1000000) AS n_skipped, "
    "n_skipped / n_listens AS skip_rate FROM n WHERE next_ts IS NOT NULL GROUP BY 1")

_USER = f"(SELECT min(userID) FROM ({STAGE_EVENTS_SQL}))"
_OF_USER = {
    "staging_events": f"SELECT userID AS u FROM ({STAGE_EVENTS_SQL})", "staging_songs": f"SELECT NULL AS u FROM ({STAGE_SONGS_SQL})",
    "songs": f"SELECT NULL AS u FROM ({STAGE_SONGS_SQL})", "artists": f"SELECT NULL AS u FROM ({STAGE_SONGS_SQL})",
    "time": f"SELECT userID AS u FROM ({PLAYS_SQL})",
    "users": f"SELECT u FROM (SELECT DISTINCT userID AS u, firstName, lastName, gender, level FROM ({PLAYS_SQL}))",
    "songplays": f"SELECT user_id AS u FROM ({FACT_ROWS_SQL})",
}
ERASE_USER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE u = {_USER}) AS n_removed, "
    f"count(*) FILTER (WHERE u IS DISTINCT FROM {_USER}) AS n_rows FROM ({rows})" for name, rows in _OF_USER.items())

_EMPTY_LINE = f"(line = '' OR regexp_matches(line, {BLANK_RE_SQL}))"
_STAGED_LINES_SQL = LOAD_EVENT_LINES_SQL.replace("SELECT ", "SELECT batch_file, ", 1).replace("FROM (SELECT ", "FROM (SELECT batch_file, ", 1)
RECONCILE_LOAD_BY_FILE_SQL = (
    f"WITH l AS (SELECT batch_file, count(*) AS n_lines, count(*) FILTER (WHERE {_EMPTY_LINE}) AS n_empty FROM log_lines GROUP BY 1), "
    f"r AS (SELECT name, title, duration, count(*) AS k FROM ({LOAD_SONG_FILES_SQL}) GROUP BY ALL), "
    "s AS (SELECT batch_file, count(*) AS n_staged, count(*) FILTER (WHERE page = 'NextSong') AS n_plays, "
    "count(k) FILTER (WHERE page = 'NextSong') AS n_matched, coalesce(sum(k) FILTER (WHERE page = 'NextSong'), 0) AS n_facts "
    f"FROM ({_STAGED_LINES_SQL}) e LEFT JOIN r ON e.artist = r.name AND e.song = r.title AND e.length = r.duration GROUP BY 1) "
    "SELECT batch_file, n_lines, n_empty, n_lines - n_empty - coalesce(n_staged, 0) AS n_bad, coalesce(n_staged, 0) AS n_staged, "
    "coalesce(n_plays, 0) AS n_plays, coalesce(n_matched, 0) AS n_matched, CAST(coalesce(n_facts, 0) AS BIGINT) AS n_facts "
    "FROM l LEFT JOIN s USING (batch_file)")
