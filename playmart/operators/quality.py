"""Data-quality checks and repairs: lost and multiplied plays, repeated and
conflicting records, key checks and collapsed dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.functions.time import epoch_millis_to_timestamp
from playmart.operators.star import song_plays

EVENT_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
                 "level", "location", "method", "page", "registration", "sessionId", "song",
                 "status", "ts", "userAgent", "userId"]
SONG_VERSION_COLUMNS = ["artist_id", "latitude", "longitude", "location", "name", "title",
                        "duration", "year", "num_songs"]


def _match_keys(records: DataFrame) -> DataFrame:
    return records.select(F.col("name").alias("artist"), F.col("title").alias("song"),
                          F.col("duration").alias("length"))


def unmatched_plays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Plays no catalog record matches exactly, counted by what they named.
    Plays are first counted per (artist, title, length, user), so the
    anti-join shuffles one row per combination instead of one per play."""
    plays = song_plays(staged_events).groupBy("artist", "song", "length", "userID") \
        .agg(F.count(F.lit(1)).alias("_n"))
    keys = _match_keys(staged_songs).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull()).distinct()
    lost = plays.join(keys, ["artist", "song", "length"], "left_anti")
    return lost.groupBy("artist", "song", "length").agg(
        F.sum("_n").cast("long").alias("n_plays"), F.count(F.col("userID")).alias("n_users"))


def play_match_fanout(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """How many plays match 0, 1, 2, ... catalog records."""
    plays = song_plays(staged_events).groupBy("artist", "song", "length") \
        .agg(F.count(F.lit(1)).alias("_plays"))
    per_key = _match_keys(staged_songs).groupBy("artist", "song", "length") \
        .agg(F.count(F.lit(1)).alias("_m"))
    cond = [plays["artist"] == per_key["artist"], plays["song"] == per_key["song"],
            plays["length"] == per_key["length"]]
    j = plays.join(per_key, cond, "left").select(
        F.coalesce(per_key["_m"], F.lit(0)).cast("long").alias("m"), plays["_plays"])
    return j.groupBy("m").agg(F.sum("_plays").cast("long").alias("n_plays"))


def catalog_song_conflicts(song_records: DataFrame) -> DataFrame:
    """Song ids on several records: all records and distinct versions."""
    versions = song_records.groupBy("song_id", *SONG_VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    s = versions.groupBy("song_id").agg(F.sum("_n").cast("long").alias("n_records"),
                                        F.count(F.lit(1)).alias("n_versions"))
    return s.where(F.col("n_records") > 1)


def artist_name_variants(song_records: DataFrame) -> DataFrame:
    """Artist ids whose records spell the name several ways or leave it null."""
    names = song_records.groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("_n"))
    a = names.groupBy("artist_id").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.max(F.col("name").isNull()).alias("has_null"),
        F.sum("_n").cast("long").alias("n_records"))
    n = F.size("names")
    return a.where((n >= 2) | (F.col("has_null") & (n >= 1)))


def late_arrivals(log_events: DataFrame) -> DataFrame:
    """Per delivered log file: rows, rows from before the file's date, the
    largest delay in days and rows without a time."""
    file_date = F.to_date(F.regexp_extract("batch_file", r"(\d{4}-\d{2}-\d{2})", 1))
    e = log_events.select("batch_file", file_date.alias("file_date"),
                          F.to_date(epoch_millis_to_timestamp(F.col("ts"))).alias("_day"))
    late = F.col("_day") < F.col("file_date")
    return e.groupBy("batch_file", "file_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(F.when(late, F.datediff("file_date", "_day"))).cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("_day").isNull(), 1)).alias("n_no_time"))


def duplicate_event_records(log_events: DataFrame) -> DataFrame:
    """Per log file holding a re-delivered record: its rows and the rows beyond
    each record's first occurrence (files in name order)."""
    per_file = log_events.groupBy(*EVENT_COLUMNS, "batch_file").agg(F.count(F.lit(1)).alias("_c"))
    rec = Window.partitionBy(*EVENT_COLUMNS)
    per_file = per_file.withColumn("_total", F.sum("_c").over(rec)) \
        .withColumn("_first", F.min("batch_file").over(rec))
    extra = F.when(F.col("batch_file") == F.col("_first"), F.col("_c") - 1).otherwise(F.col("_c"))
    files = per_file.groupBy("batch_file").agg(
        F.sum("_c").cast("long").alias("n_rows"), F.sum(extra).cast("long").alias("n_extra"),
        F.max(F.col("_total") > 1).alias("_dup"))
    return files.where("_dup").select("batch_file", "n_rows", "n_extra")


def user_level_conflicts(users: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Users with several users rows, their levels and first paid play."""
    u = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.array_distinct(F.collect_list("level"))).alias("levels"))
    u = u.where(F.col("n_rows") > 1)
    paid = song_plays(staged_events).where(F.col("level") == "paid").groupBy(
        F.col("userID").alias("user_id")).agg(F.min("ts").alias("first_ts_paid"))
    return u.join(paid, "user_id", "left")


def dedupe_events(staged_events: DataFrame) -> DataFrame:
    """Each distinct staged row once (all columns, nulls equal)."""
    return staged_events.distinct()


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row, plus the null key if present."""
    c = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return c.where((F.col("n_rows") > 1) | F.col(key).isNull())


def check_references(fact: DataFrame, checks: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Per check: fact rows, null keys, keys missing from the dimension and
    keys the dimension holds more than once.  ``checks`` maps a check name to
    (fact column, dimension, dimension column)."""
    out = None
    for name, (col, dim, dim_col) in checks.items():
        keys = fact.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        d = dim.where(F.col(dim_col).isNotNull()).groupBy(F.col(dim_col).alias("_k")) \
            .agg(F.count(F.lit(1)).alias("_d"))
        j = keys.join(d, "_k", "left")
        row = j.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_null"),
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_d").isNull(), F.col("_n"))),
                       F.lit(0)).cast("long").alias("n_missing"),
            F.coalesce(F.sum(F.when(F.col("_d") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("n_multi"))
        row = row.select(F.lit(name).alias("check_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and nulls per column of each table, one aggregation per table."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("n_rows")] + [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{i}") for i, c in enumerate(df.columns)]
        row = df.agg(*aggs)
        stack = row.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("n_rows").alias("n_rows"),
                     F.col(f"null_{i}").alias("n_null")) for i, c in enumerate(df.columns)])).alias("s"))
        part = stack.select(F.lit(name).alias("table_name"), "s.column_name", "s.n_rows", "s.n_null")
        out = part if out is None else out.unionByName(part)
    return out


def _smallest_pair(a: Column, b: Column) -> Column:
    return F.min(F.when(a.isNotNull() & b.isNotNull(), F.struct(a.alias("a"), b.alias("b"))))


def artist_dimension_collapsed(artists: DataFrame) -> DataFrame:
    """One row per artist id: smallest name and non-empty location, the
    smallest complete coordinate pair, and the record count."""
    a = artists.groupBy("artist_id").agg(
        F.min("name").alias("name"),
        F.min(F.when(F.col("location") != "", F.col("location"))).alias("location"),
        _smallest_pair(F.col("latitude"), F.col("longitude")).alias("_ll"),
        F.count(F.lit(1)).alias("n_records"))
    return a.select("artist_id", "name", "location", F.col("_ll.a").alias("latitude"),
                    F.col("_ll.b").alias("longitude"), "n_records")


def song_dimension_collapsed(songs: DataFrame) -> DataFrame:
    """One row per song id: smallest title and artist id, largest year, smallest
    duration, and the record count."""
    return songs.groupBy("song_id").agg(
        F.min("title").alias("title"), F.min("artist_id").alias("artist_id"),
        F.max("year").alias("year"), F.min("duration").alias("duration"),
        F.count(F.lit(1)).alias("n_records"))


LATEST_ORDER = ["ts", "level", "firstName", "lastName", "gender"]


def latest_user_rows(staged_events: DataFrame) -> DataFrame:
    """One row per user: attributes of the user's latest play by (ts, level,
    first name, last name, gender), nulls smallest."""
    plays = song_plays(staged_events).where(F.col("userID").isNotNull() & F.col("ts").isNotNull())
    rank = F.struct(*[F.col(c) for c in LATEST_ORDER])
    latest = plays.groupBy(F.col("userID").alias("user_id")).agg(F.max(rank).alias("_r"))
    return latest.select("user_id", F.col("_r.firstName").alias("first_name"),
                         F.col("_r.lastName").alias("last_name"), F.col("_r.gender").alias("gender"),
                         F.col("_r.level").alias("level"), F.col("_r.ts").alias("last_ts"))
