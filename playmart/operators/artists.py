"""Catalog artists that are one and the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playmart.session import checkpoint_dir

BLANKS = " \t\r\n\x0b\f"


def unify_artists(song_records: DataFrame) -> DataFrame:
    """(artist_id, main_artist_id, n_ids): artist ids that share a name, directly or through others.

    Names are equal without regard to case and outer blanks; null and blank names
    tie nothing.  Each id takes the smallest main id known under any of its names,
    then the main id of that one, until nothing changes.  The second step halves
    the way that is left, so long chains take few rounds.
    """
    checkpoint_dir(song_records.sparkSession)
    name = F.lower(F.btrim("name", F.lit(BLANKS)))
    named = song_records.select("artist_id", name.alias("name")).where("name <> ''").distinct().checkpoint()
    mains = song_records.select("artist_id", F.col("artist_id").alias("main")).distinct().checkpoint()
    changed = True
    while changed:
        by_name = named.join(mains, "artist_id").groupBy("name").agg(F.min("main").alias("main"))
        nearest = named.join(by_name, "name").groupBy("artist_id").agg(F.min("main").alias("near"))
        step = mains.join(nearest, "artist_id", "left").select("artist_id", "main", F.coalesce("near", "main").alias("near")).checkpoint()
        onward = step.select(F.col("artist_id").alias("near"), F.col("near").alias("next"))
        moved = step.join(onward, "near").select("artist_id", "main", "next").checkpoint()
        changed = not moved.where("next <> main").isEmpty()
        mains = moved.select("artist_id", F.col("next").alias("main"))
    sizes = mains.groupBy("main").agg(F.count(F.lit(1)).alias("n_ids"))
    return mains.join(sizes, "main").select("artist_id", F.col("main").alias("main_artist_id"), "n_ids")
