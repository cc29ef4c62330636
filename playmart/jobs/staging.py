"""Load-rule jobs: staging rows and the single cleaning rules, each over the
event log or catalog records.

The ``*_SQL`` constants state the same results in DuckDB SQL over the feed
tables; they are the expected answers the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.functions.text import blanks_as_null as blank_rule
from playmart.functions.text import empty_as_null as empty_rule
from playmart.functions.text import truncate_utf8
from playmart.functions.time import date_parts, epoch_millis_to_timestamp, time_of_day as tod
from playmart.jobs.common import staged_events, staged_songs
from playmart.operators.staging import coerce_events
from playmart.schemas import EVENT_TEXT_COLUMNS, STAGING_EVENTS
from playmart.sources.tables import log_events

# Whitespace-only text: space, tab, LF, CR, VT, FF.
BLANK_RE_SQL = "'^[ ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || ']+$'"


def sql_cut_text(x: str, max_bytes: int = 256) -> str:
    longest = (f"list_max(list_filter(range(0, length({x}) + 1), "
               f"lambda i: strlen(left({x}, i)) <= {max_bytes}))")
    return f"CASE WHEN strlen({x}) <= {max_bytes} THEN {x} ELSE left({x}, {longest}) END"


def sql_clean_text(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR {x} = '' OR regexp_matches({x}, {BLANK_RE_SQL}) "
            f"THEN NULL ELSE {sql_cut_text(x)} END")


def _stage_events_select() -> str:
    cols = []
    for f in STAGING_EVENTS.fields:
        n = f.name
        if n in EVENT_TEXT_COLUMNS:
            cols.append(f"{sql_clean_text(f'CAST({n} AS VARCHAR)')} AS {n}")
        elif n == "userID":
            cols.append(f"CASE WHEN userId = '' OR regexp_matches(userId, {BLANK_RE_SQL}) THEN NULL "
                        f"ELSE CAST(userId AS INTEGER) END AS userID")
        elif n == "sessionId":
            cols.append("CAST(sessionId AS INTEGER) AS sessionId")
        elif n == "ts":
            cols.append("epoch_ms(ts) AS ts")
        else:
            cols.append(f"CAST({n} AS DOUBLE) AS {n}")
    return "SELECT " + ", ".join(cols) + " FROM log_events"


# staging_events rows over log_events.
STAGE_EVENTS_SQL = _stage_events_select()

# staging_songs rows over song_records.
STAGE_SONGS_SQL = (
    "SELECT CAST(num_songs AS VARCHAR) AS num_songs, artist_id, "
    "CAST(round(latitude) AS DECIMAL(18,0)) AS latitude, "
    "CAST(round(longitude) AS DECIMAL(18,0)) AS longitude, location, name, song_id, title, "
    "duration, CAST(year AS INTEGER) AS year FROM song_records")

# Raw values converted to staging types, text kept exactly.
def _coerce_select() -> str:
    cols = []
    for f in STAGING_EVENTS.fields:
        n = f.name
        if n in EVENT_TEXT_COLUMNS:
            cols.append(f"CAST({n} AS VARCHAR) AS {n}")
        elif n == "userID":
            cols.append("CASE WHEN userId = '' THEN NULL ELSE CAST(userId AS INTEGER) END AS userID")
        elif n == "sessionId":
            cols.append("CAST(sessionId AS INTEGER) AS sessionId")
        elif n == "ts":
            cols.append("epoch_ms(ts) AS ts")
        else:
            cols.append(f"CAST({n} AS DOUBLE) AS {n}")
    return "SELECT " + ", ".join(cols) + " FROM log_events"


COERCE_TO_SCHEMA_SQL = _coerce_select()

PARSE_EPOCH_MILLIS_SQL = "SELECT ts AS ts_ms, epoch_ms(ts) AS ts FROM log_events"

TRUNCATE_TEXT_BYTES_SQL = (
    f"SELECT u AS user_agent, CAST(strlen(u) AS INTEGER) AS n_bytes FROM "
    f"(SELECT {sql_cut_text('userAgent')} AS u FROM log_events)")

BLANKS_AS_NULL_SQL = (
    f"SELECT CASE WHEN regexp_matches(location, {BLANK_RE_SQL}) THEN NULL ELSE location END AS location, "
    f"CASE WHEN regexp_matches(lastName, {BLANK_RE_SQL}) THEN NULL ELSE lastName END AS lastName "
    f"FROM log_events")

EMPTY_AS_NULL_SQL = "SELECT nullif(userAgent, '') AS userAgent, nullif(location, '') AS location FROM log_events"

_PARTS_SQL = ("CAST(hour({t}) AS INTEGER) AS hour, CAST(day({t}) AS INTEGER) AS day, "
              "CAST(week({t}) AS INTEGER) AS week, CAST(month({t}) AS INTEGER) AS month, "
              "CAST(year({t}) AS INTEGER) AS year, CAST(dayofweek({t}) AS INTEGER) AS weekday")

EXTRACT_DATE_PARTS_SQL = (
    "SELECT ts, " + _PARTS_SQL.format(t="ts") + " FROM (SELECT epoch_ms(ts) AS ts FROM log_events)")

TIME_OF_DAY_SQL = ("SELECT ts, strftime(ts, '%H:%M:%S.%g') AS time_of_day "
                   "FROM (SELECT epoch_ms(ts) AS ts FROM log_events)")


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """staging_events rows over the event log."""
    return staged_events(spark, data_dir)


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """staging_songs rows over the catalog records; over-long text fails."""
    return staged_songs(spark, data_dir)


def coerce_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event values in staging types, without the text rules."""
    return coerce_events(log_events(spark, data_dir))


def parse_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times as given and as zone-free timestamps."""
    return log_events(spark, data_dir).select(
        F.col("ts").alias("ts_ms"), epoch_millis_to_timestamp(F.col("ts")).alias("ts"))


def truncate_text_bytes(spark: SparkSession, data_dir: str, max_bytes: int = 256) -> DataFrame:
    """User agents cut to ``max_bytes`` UTF-8 bytes on a character boundary."""
    cut = log_events(spark, data_dir).select(truncate_utf8(F.col("userAgent"), max_bytes).alias("user_agent"))
    return cut.select("user_agent", F.octet_length("user_agent").cast("int").alias("n_bytes"))


def blanks_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and last name with whitespace-only values as null."""
    return log_events(spark, data_dir).select(blank_rule(F.col("location")).alias("location"),
                                              blank_rule(F.col("lastName")).alias("lastName"))


def empty_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """User agent and location with empty strings as null."""
    return log_events(spark, data_dir).select(empty_rule(F.col("userAgent")).alias("userAgent"),
                                              empty_rule(F.col("location")).alias("location"))


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every event time."""
    ts = epoch_millis_to_timestamp(F.col("ts"))
    return log_events(spark, data_dir).select(
        ts.alias("ts"), *[c.alias(k) for k, c in date_parts(ts).items()])


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event time rendered as 'HH:mm:ss.SSS'."""
    ts = epoch_millis_to_timestamp(F.col("ts"))
    return log_events(spark, data_dir).select(ts.alias("ts"), tod(ts).alias("time_of_day"))



def truncate_columns(spark: SparkSession, data_dir: str, max_bytes: int = 256) -> DataFrame:
    """Every text column of the event log cut to ``max_bytes`` UTF-8 bytes on a
    character boundary (numbers written as digits first), nothing else changed."""
    raw = log_events(spark, data_dir)
    return raw.select(*[truncate_utf8(F.col(c).cast("string"), max_bytes).alias(c)
                        for c in EVENT_TEXT_COLUMNS])


TRUNCATE_COLUMNS_SQL = (
    "SELECT " + ", ".join(f"{sql_cut_text(f'CAST({c} AS VARCHAR)')} AS {c}" for c in EVENT_TEXT_COLUMNS) +
    " FROM log_events")
