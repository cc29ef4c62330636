"""The star schema: one song-play fact and four dimensions, all built from the
two staging tables alone.

Dimensions keep what the feeds hold: songs, artists and time have one row
per record or play (nothing is deduplicated), users one row per distinct
(id, names, gender, level).  The fact pairs each play with every catalog
record that has exactly the same artist name, title and length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.functions.time import date_parts, time_of_day
from playmart.operators.keys import assign_sequential_ids

PLAY_PAGE = "NextSong"
USER_COLUMNS = {"userID": "user_id", "firstName": "first_name", "lastName": "last_name",
                "gender": "gender", "level": "level"}
# The order that numbers fact rows: the play's full time, then every column.
FACT_ID_ORDER = ["start_ts", "user_id", "level", "song_id", "artist_id", "session_id",
                 "location", "user_agent"]


def song_plays(staged_events: DataFrame) -> DataFrame:
    """Play events only: page exactly 'NextSong' (a null page is no play)."""
    return staged_events.where(F.col("page") == F.lit(PLAY_PAGE))


def dim_songs(staged_songs: DataFrame) -> DataFrame:
    """One songs row per catalog record, duplicates kept."""
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration")


def dim_artists(staged_songs: DataFrame) -> DataFrame:
    """One artists row per catalog record (not per artist)."""
    return staged_songs.select("artist_id", "name", "location", "latitude", "longitude")


def dim_time(staged_events: DataFrame) -> DataFrame:
    """One calendar row per play, matched to a song or not."""
    ts = F.col("ts")
    return song_plays(staged_events).select(
        ts.alias("start_time"), *[c.alias(k) for k, c in date_parts(ts).items()])


def dim_users(staged_events: DataFrame) -> DataFrame:
    """Distinct (id, first name, last name, gender, level) among plays."""
    return song_plays(staged_events).select(
        *[F.col(src).alias(dst) for src, dst in USER_COLUMNS.items()]).distinct()


def group_user_events(staged_events: DataFrame) -> DataFrame:
    """Distinct user attributes per play instant."""
    return song_plays(staged_events).select(*USER_COLUMNS, "ts").distinct()


def order_users_by_recency(staged_events: DataFrame) -> DataFrame:
    """The users rows with the latest play time of each and a rank inside its
    user id (latest first), ordered by user id then rank."""
    latest = (song_plays(staged_events)
              .groupBy(*[F.col(src).alias(dst) for src, dst in USER_COLUMNS.items()])
              .agg(F.max("ts").alias("last_ts")))
    by_user = Window.partitionBy("user_id").orderBy(
        F.col("last_ts").desc_nulls_last(), F.col("first_name").asc_nulls_first(),
        F.col("last_name").asc_nulls_first(), F.col("gender").asc_nulls_first(),
        F.col("level").asc_nulls_first())
    ranked = latest.withColumn("rank", F.row_number().over(by_user).cast("int"))
    return ranked.orderBy(F.col("user_id").asc_nulls_last(), F.col("rank"))


def _catalog(staged_songs: DataFrame, *columns: str) -> DataFrame:
    """The catalog side of the match.  It is hashed and the plays stream past it: sorting the
    plays instead would hold all those of one very popular song in the memory of one task."""
    return staged_songs.select("name", "title", "duration", *columns).hint("shuffle_hash").alias("r")


def _match_condition(plays: DataFrame, records: DataFrame) -> list[Column]:
    return [plays["artist"] == records["name"], plays["song"] == records["title"],
            plays["length"] == records["duration"]]


def match_plays_to_songs(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every (play, catalog record) pair with equal artist name, title and
    length: exact text, exact doubles, nulls never match."""
    plays = song_plays(staged_events).alias("p")
    records = _catalog(staged_songs, "song_id", "artist_id", "year")
    joined = plays.join(records, _match_condition(plays, records), "inner")
    return joined.select("p.ts", "p.userID", "p.sessionId", "p.itemInSession", "p.artist",
                         "p.song", "p.length", "r.song_id", "r.artist_id", "r.year")


def fact_rows(staged_events: DataFrame, staged_songs: DataFrame,
              keep_timestamp: bool = True) -> DataFrame:
    """Fact rows without ids: per matching pair, the play's time of day, user,
    level, session, location and agent with the record's song and artist ids."""
    plays = song_plays(staged_events).select(
        "ts", "userID", "level", "sessionId", "location", "userAgent", "artist", "song",
        "length").alias("p")
    records = _catalog(staged_songs, "song_id", "artist_id")
    joined = plays.join(records, _match_condition(plays, records), "inner")
    cols = [time_of_day(F.col("p.ts")).alias("start_time")]
    if keep_timestamp:
        cols.append(F.col("p.ts").alias("start_ts"))
    cols += [F.col("p.userID").alias("user_id"), F.col("p.level").alias("level"),
             F.col("r.song_id").alias("song_id"), F.col("r.artist_id").alias("artist_id"),
             F.col("p.sessionId").alias("session_id"), F.col("p.location").alias("location"),
             F.col("p.userAgent").alias("user_agent")]
    return joined.select(*cols)


def number_fact(rows: DataFrame, start: int | Column = 0, keep_timestamp: bool = False) -> DataFrame:
    """Give fact rows (with ``start_ts``) ids start, start+1, ... in time order."""
    numbered = assign_sequential_ids(rows, FACT_ID_ORDER, "songplay_id", start=start)
    cols = ["songplay_id", "start_time"] + (["start_ts"] if keep_timestamp else []) + \
        ["user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    return numbered.select(*cols)


def fact_songplays(staged_events: DataFrame, staged_songs: DataFrame,
                   keep_timestamp: bool = False, start: int | Column = 0) -> DataFrame:
    """The songplays fact with unique bigint ids from ``start`` upwards.
    ``keep_timestamp`` adds ``start_ts``, the play's full time, so the fact can
    join the time dimension."""
    return number_fact(fact_rows(staged_events, staged_songs, keep_timestamp=True),
                       start=start, keep_timestamp=keep_timestamp)
