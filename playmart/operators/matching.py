"""Opt-in repair of the play-to-catalog match.

The fact's match compares artist name, title and length exactly, so plays
that differ from the catalog only in case, surrounding blanks or a tiny
length difference are lost.  This match normalises the text (trim
whitespace, Unicode lower case) and accepts lengths less than a millisecond
apart.  Text is an equi-join key; length is checked per key group, and the
band is covered by joining each play to the two neighbouring millisecond
buckets, so no pair of a key group is missed and none is compared twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from playmart.functions.time import time_of_day
from playmart.operators.star import song_plays

LENGTH_TOLERANCE = 0.001


def normalise_text(c: Column) -> Column:
    """Trim surrounding whitespace and lower-case by Unicode rules."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _bucket(c: Column, tolerance: float) -> Column:
    return F.floor(c / tolerance).cast("long")


def match_plays_normalized(staged_events: DataFrame, staged_songs: DataFrame,
                           tolerance: float = LENGTH_TOLERANCE) -> DataFrame:
    """Fact rows (with ``start_ts``, without ids) of every (play, record) pair
    equal after normalisation with lengths less than ``tolerance`` apart."""
    plays = song_plays(staged_events).select(
        "ts", "userID", "level", "sessionId", "location", "userAgent", "length",
        normalise_text(F.col("artist")).alias("na"), normalise_text(F.col("song")).alias("ns"))
    plays = plays.where((F.col("na") != "") & (F.col("ns") != "") & F.col("length").isNotNull())
    b = _bucket(F.col("length"), tolerance)
    plays = plays.withColumn("_b", F.explode(F.array(b - 1, b, b + 1)))
    records = staged_songs.select(
        "song_id", "artist_id", "duration", normalise_text(F.col("name")).alias("na"),
        normalise_text(F.col("title")).alias("ns")).where(
        (F.col("na") != "") & (F.col("ns") != "") & F.col("duration").isNotNull()) \
        .withColumn("_b", _bucket(F.col("duration"), tolerance))
    p, r = plays.alias("p"), records.alias("r")
    joined = p.join(r, ["na", "ns", "_b"]).where(F.abs(F.col("p.length") - F.col("r.duration")) < tolerance)
    return joined.select(time_of_day(F.col("p.ts")).alias("start_time"), F.col("p.ts").alias("start_ts"),
                         F.col("p.userID").alias("user_id"), F.col("p.level").alias("level"),
                         F.col("r.song_id").alias("song_id"), F.col("r.artist_id").alias("artist_id"),
                         F.col("p.sessionId").alias("session_id"), F.col("p.location").alias("location"),
                         F.col("p.userAgent").alias("user_agent"))
