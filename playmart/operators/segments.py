"""Audience segments: which artists each segment plays most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def top_artists_by_segment(songplays: DataFrame, users: DataFrame, artists: DataFrame,
                           segment: str = "gender", k: int = 3) -> DataFrame:
    """Top ``k`` artists per segment value by plays.

    With a users attribute as segment, each play counts once per distinct
    (user_id, segment) users row of its user; with ``level`` the play's own
    level is used.  Plays are first counted per (user, artist), so the join
    to users and the ranking see one row per pair instead of one per play.
    """
    if segment == "level":
        plays = songplays.groupBy(F.col("level").alias("segment"), "artist_id") \
            .agg(F.count(F.lit(1)).alias("plays"))
    else:
        per_user = songplays.where(F.col("user_id").isNotNull()) \
            .groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("_n"))
        segs = users.where(F.col("user_id").isNotNull()) \
            .select("user_id", F.col(segment).alias("segment")).distinct()
        plays = per_user.join(segs, "user_id").groupBy("segment", "artist_id") \
            .agg(F.sum("_n").cast("long").alias("plays"))
    w = Window.partitionBy("segment").orderBy(F.col("plays").desc(), F.col("artist_id").asc())
    top = plays.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = artists.join(top.select("artist_id").distinct(), "artist_id", "left_semi") \
        .groupBy("artist_id").agg(F.min("name").alias("name"))
    return top.join(names, "artist_id", "left").select(
        F.col("segment").cast("string").alias("segment"), "artist_id", "name", "plays", "rank")
