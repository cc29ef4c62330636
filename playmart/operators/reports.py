"""Listening reports over staged events, the catalog and the fact.

Distinct counts are computed in two steps (group by key and value, then
count per key), so each step combines map-side and a hot key is reduced
before it is shuffled.  Top-k reports use ``row_number() <= k`` filters,
which Spark turns into a per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.functions.time import epoch_micros, epoch_millis_to_timestamp, micros_to_timestamp, week_start
from playmart.operators.overlaps import shared_members
from playmart.operators.sequence import next_values
from playmart.operators.star import dim_time, match_plays_to_songs, song_plays
from playmart.session import checkpoint_dir

SESSION_GAP_SECONDS = 30 * 60
MINUTE, DAY = 60_000_000, 86_400_000_000
#: Microseconds from 1970 to the end of the last day a date can name.
END_OF_TIME = 2_932_897 * DAY


def count_with_distinct(df: DataFrame, keys: list[str], value: str,
                        n_name: str, distinct_name: str) -> DataFrame:
    """Per key: all rows, and distinct non-null ``value``s, pre-aggregated."""
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    return per_value.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias(n_name),
        F.count(F.col(value)).cast("long").alias(distinct_name))


def plays_by_hour_weekday(staged_events: DataFrame) -> DataFrame:
    t = dim_time(staged_events).where(F.col("start_time").isNotNull())
    return t.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n_plays"))


def daily_active_users(staged_events: DataFrame) -> DataFrame:
    plays = song_plays(staged_events).where(F.col("ts").isNotNull()) \
        .select(F.to_date("ts").alias("day"), "userID")
    return count_with_distinct(plays, ["day"], "userID", "n_plays", "n_users") \
        .select("day", "n_users", "n_plays")


def plays_by_level_daily(staged_events: DataFrame) -> DataFrame:
    plays = song_plays(staged_events).where(F.col("ts").isNotNull()) \
        .select(F.to_date("ts").alias("day"), "level", "userID")
    return count_with_distinct(plays, ["day", "level"], "userID", "n_plays", "n_users")


def session_summary(staged_events: DataFrame) -> DataFrame:
    s = staged_events.groupBy("sessionId", "userID").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("n_plays"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    seconds = (epoch_micros(F.col("end_ts")) - epoch_micros(F.col("start_ts"))) / 1e6
    return s.withColumn("seconds", seconds.cast("double"))


def sessionize(plays: DataFrame, user: str = "user_id", ts: str = "ts",
               gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each user's events into sessions at gaps longer than ``gap_seconds``.

    Work is split by (user, day): gaps are found inside each day, and only a
    small per-(user, day) summary decides whether a day's first play starts a
    session and how many sessions came before it.  One very active user is
    therefore spread over as many tasks as it has days.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    p = plays.select(F.col(user).alias("_u"), F.col(ts).alias("_ts")) \
        .withColumn("_day", F.to_date("_ts")) \
        .withColumn("_us", epoch_micros(F.col("_ts")))
    in_day = Window.partitionBy("_u", "_day").orderBy("_us")
    p = p.withColumn("_prev", F.lag("_us").over(in_day))
    p = p.withColumn("_start", F.when(F.col("_prev").isNull(), 0)
                     .when(F.col("_us") - F.col("_prev") > gap, 1).otherwise(0))
    days = p.groupBy("_u", "_day").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                                       F.sum("_start").alias("_inner"))
    by_user = Window.partitionBy("_u").orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_last").over(by_user))
    days = days.withColumn("_day_start", F.when(
        F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap), 1).otherwise(0))
    days = days.withColumn("_before", F.coalesce(F.sum(F.col("_inner") + F.col("_day_start")).over(
        by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    p = p.join(days.select("_u", "_day", "_day_start", "_before"), ["_u", "_day"])
    starts = F.when(F.col("_prev").isNull(), F.col("_day_start")).otherwise(F.col("_start"))
    # Plays at the same instant are peers of one range, so ties always share
    # a session whichever of them the lag saw first.
    running = Window.partitionBy("_u", "_day").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    p = p.withColumn("session_no", (F.col("_before") + F.sum(starts).over(running)).cast("int"))
    return p.select(F.col("_u").alias(user), "session_no", F.col("_ts").alias(ts))


def sessionize_by_inactivity(staged_events: DataFrame,
                             gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    plays = song_plays(staged_events).where(F.col("userID").isNotNull() & F.col("ts").isNotNull()) \
        .select(F.col("userID").alias("user_id"), "ts")
    s = sessionize(plays, "user_id", "ts", gap_seconds)
    return s.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_plays"))


def _event_order() -> list[Column]:
    order = [F.col("itemInSession").cast("long").asc_nulls_first(), F.col("ts").asc_nulls_first()]
    return order + [F.col("page").asc_nulls_first()]


ITEMS_PER_BUCKET = 10_000


def page_transitions(staged_events: DataFrame, items_per_bucket: int = ITEMS_PER_BUCKET) -> DataFrame:
    """Counts of page -> next page moves within (session, user), over the
    distinct events.  Sessions are cut into buckets of item numbers, so a
    huge session is spread over several tasks."""
    events = staged_events.distinct().select("sessionId", "userID", "itemInSession", "ts", "page")
    bucket = F.floor(F.col("itemInSession").cast("long") / items_per_bucket)
    t = next_values(events, ["sessionId", "userID"], bucket, _event_order(), ["page"])
    t = t.where("has_next")
    per_session = t.groupBy("page", "next_page", "sessionId", "userID").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("page", "next_page").agg(
        F.sum("_n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_sessions"))


def paid_conversions(staged_events: DataFrame) -> DataFrame:
    e = staged_events.where(F.col("userID").isNotNull() & F.col("ts").isNotNull()) \
        .select(F.col("userID").alias("user_id"), "level", "ts")
    first_free = e.where(F.col("level") == "free").groupBy("user_id") \
        .agg(F.min("ts").alias("first_free_ts"))
    paid = e.where(F.col("level") == "paid").join(first_free, "user_id") \
        .where(F.col("ts") > F.col("first_free_ts")) \
        .groupBy("user_id", "first_free_ts").agg(F.min("ts").alias("converted_ts"))
    days = (epoch_micros(F.col("converted_ts")) - epoch_micros(F.col("first_free_ts"))) / 86_400_000_000
    return paid.select("user_id", "first_free_ts", "converted_ts", days.cast("double").alias("days"))


def state_code(location: Column) -> Column:
    """The two upper-case letters after a final ', ' of a location, else null."""
    return F.when(location.rlike(r", [A-Z]{2}\z"), F.substring(location, -2, 2))


def plays_by_user_state(fact: DataFrame) -> DataFrame:
    f = fact.select(state_code(F.col("location")).alias("state"), "user_id")
    return count_with_distinct(f, ["state"], "user_id", "n_plays", "n_users")


def top_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    plays = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = plays.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    names = songs.join(top.select("song_id"), "song_id", "left_semi").groupBy("song_id").agg(
        F.min("title").alias("title"), F.min("artist_id").alias("artist_id"))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("plays").desc(), F.col("song_id").asc())).cast("int"))
    return ranked.join(names, "song_id", "left").select("rank", "song_id", "title", "artist_id", "plays")


def top_songs_per_user(fact: DataFrame, k: int = 3) -> DataFrame:
    plays = fact.where(F.col("user_id").isNotNull()).groupBy("user_id", "song_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("user_id").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    return plays.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("user_id", "rank", "song_id", "plays")


def user_artist_pairs(fact: DataFrame) -> DataFrame:
    """Distinct (user_id, artist_id) pairs linked by some fact row."""
    return fact.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()) \
        .select("user_id", "artist_id").distinct()


def artist_cooccurrence(fact: DataFrame, min_users: int = 5, pairs_per_task: int = 1_000_000) -> DataFrame:
    """Artist pairs played by at least ``min_users`` common users, with their
    Jaccard similarity.

    Artists with fewer than ``min_users`` listeners cannot be in a reported
    pair and are dropped before pairing.  A task counts about ``pairs_per_task``
    pairs at a time, and only reported pairs leave it."""
    checkpoint_dir(fact.sparkSession)
    ua = user_artist_pairs(fact).checkpoint()
    keep = ua.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_listeners")).where(F.col("n_listeners") >= min_users)
    ua = ua.join(keep, "artist_id", "left_semi")
    pairs = shared_members(ua, "artist_id", "user_id", min_users, pairs_per_task)
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs.select(F.col("a").alias("artist_a"), F.col("b").alias("artist_b"), F.col("n_shared").alias("n_users"),
                        jaccard.cast("double").alias("jaccard"))


def listening_time_per_user_day(staged_events: DataFrame) -> DataFrame:
    plays = song_plays(staged_events).where(F.col("userID").isNotNull() & F.col("ts").isNotNull())
    return plays.groupBy(F.col("userID").alias("user_id"), F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.sum("length").alias("seconds"))


def weekly_retention(staged_events: DataFrame) -> DataFrame:
    plays = song_plays(staged_events).where(F.col("userID").isNotNull() & F.col("ts").isNotNull())
    weeks = plays.select(F.col("userID").alias("user_id"), week_start(F.col("ts")).alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    j = weeks.join(cohort, "user_id")
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return j.groupBy("cohort_week", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("n_users"))


def new_users_by_registration_week(staged_events: DataFrame) -> DataFrame:
    e = staged_events.where(F.col("userID").isNotNull() & F.col("registration").isNotNull())
    reg = week_start(epoch_millis_to_timestamp(F.col("registration").cast("long")))
    d = e.select(reg.alias("reg_week"), "gender", "userID").distinct()
    return d.groupBy("reg_week", "gender").agg(F.count(F.lit(1)).alias("n_users"))


def error_rate_by_day(staged_events: DataFrame) -> DataFrame:
    e = staged_events.where(F.col("ts").isNotNull())
    d = e.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("status") == "404", 1)).alias("n_errors"))
    return d.withColumn("error_rate", (F.col("n_errors") / F.col("n_events")).cast("double"))


def songs_by_release_decade(songs: DataFrame, fact: DataFrame) -> DataFrame:
    years = songs.groupBy("song_id").agg(F.max("year").alias("year"))
    decade = F.when(F.col("year") != 0, F.col("year") - F.col("year") % 10).cast("int")
    years = years.select("song_id", decade.alias("decade"))
    plays = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("_plays"))
    j = years.join(plays, "song_id", "left")
    return j.groupBy("decade").agg(F.count(F.lit(1)).alias("n_songs"),
                                   F.coalesce(F.sum("_plays"), F.lit(0)).cast("long").alias("n_plays"))


def artist_catalog_summary(artists: DataFrame, songs: DataFrame, fact: DataFrame) -> DataFrame:
    records = artists.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_records"))
    n_songs = songs.select("artist_id", "song_id").distinct().groupBy("artist_id") \
        .agg(F.count("song_id").alias("n_songs"))
    plays = count_with_distinct(fact.select("artist_id", "user_id"), ["artist_id"], "user_id",
                                "n_plays", "n_users")
    j = records.join(n_songs, "artist_id", "left").join(plays, "artist_id", "left")
    zero = F.lit(0).cast("long")
    return j.select("artist_id", "n_records", F.coalesce("n_songs", zero).alias("n_songs"),
                    F.coalesce("n_plays", zero).alias("n_plays"),
                    F.coalesce("n_users", zero).alias("n_users"))


def weekly_chart(fact: DataFrame, songs: DataFrame, places: int = 100) -> DataFrame:
    """The most played songs of each week (Monday to Sunday), with their history in the chart.

    ``fact`` has start_ts and song_id, ``songs`` song_id and title.  Ties go to
    the smaller song_id.  prev_rank is the place in the chart of the week before."""
    plays = fact.where(F.col("start_ts").isNotNull()).groupBy(week_start(F.col("start_ts")).alias("week"), "song_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    by_plays = Window.partitionBy("week").orderBy(F.col("plays").desc(), "song_id")
    chart = plays.withColumn("rank", F.row_number().over(by_plays).cast("int")).where(F.col("rank") <= places)
    by_song = Window.partitionBy("song_id").orderBy("week")
    so_far = by_song.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week").over(by_song) == F.date_sub("week", 7)
    history = chart.withColumn("prev_rank", F.when(week_before, F.lag("rank").over(by_song))) \
        .withColumn("peak_rank", F.min("rank").over(so_far)) \
        .withColumn("weeks_on_chart", F.count(F.lit(1)).over(so_far).cast("int"))
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return history.join(titles, "song_id", "left").select(
        "week", "rank", "song_id", "title", "plays", "prev_rank", "peak_rank", "weeks_on_chart")


def upgrade_funnel(staged_events: DataFrame) -> DataFrame:
    """Users per week who saw the upgrade page while free, then submitted it, then used the app as payers.

    Each step counts from its first time after the step before it."""
    events = staged_events.where(F.col("userID").isNotNull() & F.col("ts").isNotNull()).select("userID", "ts", "page", "level")
    steps = events.where((F.col("page") == "Upgrade") & (F.col("level") == "free")).groupBy("userID").agg(F.min("ts").alias("seen"))
    for name, before, condition in (("submitted", "seen", F.col("page") == "Submit Upgrade"), ("paid", "submitted", F.col("level") == "paid")):
        reached = events.where(condition).join(steps.select("userID", before), "userID").where(F.col("ts") > F.col(before)) \
            .groupBy("userID").agg(F.min("ts").alias(name))
        steps = steps.join(reached, "userID", "left")
    return steps.groupBy(week_start(F.col("seen")).alias("week")).agg(
        F.count("seen").alias("n_seen"), F.count("submitted").alias("n_submitted"), F.count("paid").alias("n_paid"))


def artist_plays_by_decade_and_level(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows per artist, release decade and subscription level.  ``songs`` has one row per song_id."""
    plays = fact.groupBy("artist_id", "song_id", "level").agg(F.count(F.lit(1)).alias("n"))
    year = F.nullif(F.col("year"), F.lit(0))
    return plays.join(songs.select("song_id", "year"), "song_id", "left") \
        .groupBy("artist_id", (year - year % 10).cast("int").alias("decade"), "level").agg(F.sum("n").alias("n_plays"))


def song_skip_rate(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """How often listeners start another song before a catalog song has ended.

    A listen ends with the next later play of its user's session, whether or not
    the catalog has that one; the last of a session does not count, as its end is unknown."""
    plays = song_plays(staged_events).where(F.col("userID").isNotNull() & F.col("ts").isNotNull())
    listens = match_plays_to_songs(plays, staged_songs).select("userID", "sessionId", "ts", "song_id", "length").distinct()
    in_session = Window.partitionBy("userID", "sessionId").orderBy("ts")
    following = plays.select("userID", "sessionId", "ts").distinct().withColumn("next_ts", F.lead("ts").over(in_session)).where("next_ts IS NOT NULL")
    early = epoch_micros(F.col("next_ts")) - epoch_micros(F.col("ts")) < F.col("length") * 1_000_000
    counts = listens.join(following, ["userID", "sessionId", "ts"]).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_listens"), F.count_if(early).alias("n_skipped"))
    return counts.withColumn("skip_rate", F.col("n_skipped") / F.col("n_listens"))


def peak_listeners(staged_events: DataFrame) -> DataFrame:
    """Each day's largest number of users listening at one instant, and the first instant with it.

    A user listens from the start of a play until its length has passed, into the
    next days if need be; plays without a user, time or positive finite length are left out.
    Users are counted minute by minute, so that no task holds a whole day's plays."""
    start = epoch_micros(F.col("ts"))
    length = F.least(F.round(F.col("length") * 1_000_000), F.lit(float(END_OF_TIME))).cast("long")
    plays = song_plays(staged_events).where("userID IS NOT NULL AND ts IS NOT NULL AND length > 0 AND length < double('Infinity')") \
        .select("userID", start.alias("start"), F.least(start + length, F.lit(END_OF_TIME)).alias("stop")).where("stop > start")
    floor = lambda instant, unit: instant - F.pmod(instant, F.lit(unit))
    days = F.sequence(floor(F.col("start"), DAY), floor(F.col("stop") - 1, DAY), F.lit(DAY))
    parts = plays.withColumn("day", F.explode(days)).select(
        "userID", "day", F.greatest("start", "day").alias("start"), F.least(F.col("stop"), F.col("day") + DAY).alias("stop"))
    # What a user's earlier plays cover already does not count again.
    earlier = Window.partitionBy("userID", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("covered", F.max("stop").over(earlier)) \
        .withColumn("start", F.greatest("start", "covered")).where("stop > start")
    changes = parts.select("day", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                   F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))))
    changes = changes.withColumn("minute", floor(F.col("at"), MINUTE))
    until_now = Window.partitionBy("day", "minute").orderBy("at")
    earliest = lambda n: F.max(F.struct(n.alias("n"), (-F.col("at")).alias("before"))).alias("peak")
    minutes = changes.withColumn("n", F.sum("change").over(until_now)).groupBy("day", "minute").agg(
        F.sum("change").alias("change"), earliest(F.col("n")))
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    level = F.coalesce(F.sum("change").over(before), F.lit(0))
    peaks = minutes.select("day", (level + F.col("peak.n")).alias("n"), (-F.col("peak.before")).alias("at")) \
        .groupBy("day").agg(earliest(F.col("n")))
    return peaks.select(micros_to_timestamp(F.col("day")).cast("date").alias("day"), F.col("peak.n").alias("peak_users"),
                        micros_to_timestamp(-F.col("peak.before")).alias("peak_ts"))
