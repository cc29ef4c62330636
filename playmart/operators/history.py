"""Dated versions of users' profiles, and plays read with the profile of their time.

A user may have any share of all plays.  Each step therefore works on a user's
days, and carries only a summary of each day to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.operators.star import song_plays

#: The values that make a version, and the order of plays at one instant.
PROFILE = ["first_name", "last_name", "gender", "level"]
PLAY_ORDER = ["ts", "level", "first_name", "last_name", "gender"]


def profile_plays(staged_events: DataFrame, *keep: str) -> DataFrame:
    """(user_id, ts, profile columns, n): the plays that have a user and a time, repeats
    counted, for each value of the columns ``keep``."""
    plays = song_plays(staged_events).where(F.col("userID").isNotNull() & F.col("ts").isNotNull())
    return plays.groupBy(*keep, F.col("userID").alias("user_id"), "ts", F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level").agg(F.count(F.lit(1)).alias("n"))


def _last_known(column: str) -> Column:
    return F.last(column, ignorenulls=True)


def _starts_version(window) -> Column:
    """Whether a row differs from the one before it in any profile value, or is the first."""
    same = [F.col(c).eqNullSafe(F.lag(c).over(window)) for c in PROFILE]
    differs = ~(same[0] & same[1] & same[2] & same[3])
    return (differs | (F.row_number().over(window) == 1)).cast("int")


def user_versions(plays: DataFrame) -> DataFrame:
    """One row per user and version, from plays as ``profile_plays`` gives them (n summed over repeats).

    A null profile value means unchanged: it takes the user's last known value.
    A version is a longest run of plays with the same four values, in
    PLAY_ORDER, nulls first.  It is valid from its first play to that of the next.
    """
    plays = plays.withColumn("day", F.to_date("ts"))
    in_order = [F.col(c).asc_nulls_first() for c in PLAY_ORDER]
    by_day = Window.partitionBy("user_id", "day").orderBy(*in_order)

    # What is known of a user when a day begins.
    sort_key = F.struct(*PLAY_ORDER)
    known = plays.groupBy("user_id", "day").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), sort_key)).alias(c) for c in PROFILE])
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = known.select("user_id", "day", *[_last_known(c).over(earlier).alias(f"known_{c}") for c in PROFILE])

    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    filled = plays.join(known, ["user_id", "day"]).select(
        "user_id", "day", "ts", "n", *[F.col(c).alias(f"own_{c}") for c in PROFILE],
        *[F.coalesce(_last_known(c).over(so_far), f"known_{c}").alias(c) for c in PROFILE])
    own_order = Window.partitionBy("user_id", "day").orderBy(
        *[F.col(c if c == "ts" else f"own_{c}").asc_nulls_first() for c in PLAY_ORDER])
    stretches = (filled.withColumn("starts", _starts_version(own_order))
                 .withColumn("stretch", F.sum("starts").over(own_order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("user_id", "day", "stretch", *PROFILE).agg(F.min("ts").alias("valid_from"), F.sum("n").alias("n_plays")))

    # A version may go on over days: join stretches that follow each other unchanged.
    by_user = Window.partitionBy("user_id").orderBy("day", "stretch")
    numbered = stretches.withColumn("starts", _starts_version(by_user)).withColumn(
        "version_no", F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = numbered.groupBy("user_id", "version_no", *PROFILE).agg(
        F.min("valid_from").alias("valid_from"), F.sum("n_plays").alias("n_plays"))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("version_no"))
    return versions.select("user_id", "version_no", *PROFILE, "valid_from", following.alias("valid_to"), "n_plays")


def with_version(plays: DataFrame, versions: DataFrame, user: str = "user_id", ts: str = "start_ts") -> DataFrame:
    """``plays`` with ``version_no``: the user's last version that was valid from the play's time or before.

    Null where user or time is null, or no version had begun.  Instants are
    looked up once each, however many plays they have.
    """
    instants = plays.select(F.col(user).alias("user_id"), F.col(ts).alias("ts")).where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    marks = instants.select("user_id", "ts", F.lit(None).cast("int").alias("version_no")).unionByName(
        versions.select("user_id", F.col("valid_from").alias("ts"), "version_no")).withColumn("day", F.to_date("ts"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = marks.groupBy("user_id", "day").agg(F.max("version_no").alias("last")).select(
        "user_id", "day", F.max("last").over(earlier).alias("known"))
    # Of versions that begin at the very instant, the last counts, so all of them are in the range.
    until = Window.partitionBy("user_id", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valid = marks.withColumn("valid", F.max("version_no").over(until)).where("version_no IS NULL").join(known, ["user_id", "day"]).select(
        F.col("user_id").alias("_user"), F.col("ts").alias("_ts"), F.coalesce("valid", "known").alias("version_no"))
    return plays.join(valid, (F.col(user) == F.col("_user")) & (F.col(ts) == F.col("_ts")), "left").drop("_user", "_ts")
