"""The streaming queries.  Each takes a streaming DataFrame of raw rows (event
records or log lines), a database for its tables and a checkpoint folder,
and returns the started StreamingQuery."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playmart.functions.time import epoch_micros, micros_to_timestamp
from playmart.operators import star
from playmart.operators.quality import LATEST_ORDER
from playmart.operators.staging import stage_events
from playmart.plans.etl import max_songplay_id
from playmart.plans.tables import table
from playmart.schemas import TABLES
from playmart.streaming.sinks import append_changes, append_once

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _start(df: DataFrame, name: str, checkpoint: str, handler, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).queryName(name) \
        .option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def songplays(spark: SparkSession, db: str, events: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Append each micro-batch's plays, matched to the stored staging_songs
    catalog, to songplays with ids above every stored id.  The join has no
    time bound, so late plays are never dropped."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fact = star.fact_songplays(stage_events(batch), table(spark, db, "staging_songs"),
                                   start=max_songplay_id(spark, db))
        append_once(spark, db, "songplays", batch_id, "songplays",
                    fact.select(*TABLES["songplays"].columns))
    return _start(events, "songplays", checkpoint, handle, **kw)


def dedup_events(spark: SparkSession, db: str, events: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Drop re-delivered records: the state store remembers every staged row
    seen (no watermark, so copies any distance apart are caught)."""
    distinct = stage_events(events).dropDuplicates()

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(spark, db, "dedup_events", batch_id, "staging_events_distinct", batch)
    return _start(distinct, "dedup_events", checkpoint, handle, **kw)


def plays_per_minute(spark: SparkSession, db: str, events: DataFrame, checkpoint: str,
                     lateness: str = "10 minutes", **kw) -> StreamingQuery:
    """Plays per one-minute event-time window; a window is written once the
    watermark passes its end plus ``lateness``, and rows arriving after that
    are dropped."""
    plays = star.song_plays(stage_events(events)).where(F.col("ts").isNotNull()) \
        .select(F.timestamp_micros(epoch_micros(F.col("ts"))).alias("event_time"))
    counts = plays.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 minute")) \
        .agg(F.count(F.lit(1)).alias("n_plays"))
    out = counts.select(micros_to_timestamp(F.unix_micros(F.col("window.start"))).alias("window_start"),
                        micros_to_timestamp(F.unix_micros(F.col("window.end"))).alias("window_end"), "n_plays")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(spark, db, "plays_per_minute", batch_id, "plays_per_minute", batch)
    return _start(out, "plays_per_minute", checkpoint, handle, **kw)


def daily_active_users(spark: SparkSession, db: str, events: DataFrame, checkpoint: str,
                       **kw) -> list[StreamingQuery]:
    """Exact plays and distinct users per day, updated by late rows whenever
    they arrive.  Two queries: one counts plays per day; the other remembers
    each (day, user) once in the state store and counts them per day."""
    plays = star.song_plays(stage_events(events)).where(F.col("ts").isNotNull()) \
        .select(F.to_date("ts").alias("day"), "userID")
    per_day = plays.groupBy("day").agg(F.count(F.lit(1)).alias("n_plays"))
    users = plays.where(F.col("userID").isNotNull()).dropDuplicates(["day", "userID"]) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("n_users"))

    def plays_handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(spark, db, "dau_plays", batch_id, "dau_plays_changes", batch)

    def users_handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(spark, db, "dau_users", batch_id, "dau_users_changes", batch)
    return [_start(per_day, "dau_plays", checkpoint, plays_handle, mode="complete", **kw),
            _start(users, "dau_users", checkpoint, users_handle, mode="complete", **kw)]


def users_latest(spark: SparkSession, db: str, events: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Current user rows: per user the attributes of the latest play by
    (ts, level, first name, last name, gender), merged batch by batch."""
    plays = star.song_plays(stage_events(events)).where(F.col("userID").isNotNull() & F.col("ts").isNotNull())
    latest = plays.groupBy(F.col("userID").alias("user_id")).agg(
        F.max(F.struct(*[F.col(c) for c in LATEST_ORDER])).alias("_r"))
    out = latest.select("user_id", F.col("_r.firstName").alias("first_name"),
                        F.col("_r.lastName").alias("last_name"), F.col("_r.gender").alias("gender"),
                        F.col("_r.level").alias("level"), F.col("_r.ts").alias("last_ts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(spark, db, "users_latest", batch_id, "users_latest_changes", batch)
    return _start(out, "users_latest", checkpoint, handle, mode="update", **kw)


SESSION_STATE = "starts array<bigint>, ends array<bigint>, counts array<bigint>"
SESSION_OUT = "user_id int, session_no int, start_us bigint, end_us bigint, n_plays bigint"


def session_merger(gap_micros: int = SESSION_GAP_MICROS):
    """The state function that adds a user's new plays to its sessions.

    Sessions are kept as sorted intervals more than the gap apart; a play
    within the gap of one or two sessions extends or joins them, so late
    plays revise earlier sessions.  State is one entry per session, not per
    play.  Built as a closure so it travels to Python workers by value."""
    def merge(user_id: tuple, batches: Iterator[pd.DataFrame],
              state: GroupState) -> Iterator[pd.DataFrame]:
        items: list[list[int]] = []
        if state.exists:
            starts, ends, counts = state.get
            items = [[int(s), int(e), int(c)] for s, e, c in zip(starts, ends, counts)]
        for pdf in batches:
            items += [[int(t), int(t), 1] for t in pdf["us"].tolist()]
        items.sort()
        merged: list[list[int]] = []
        for s, e, c in items:
            if merged and s - merged[-1][1] <= gap_micros:
                merged[-1][1] = max(merged[-1][1], e)
                merged[-1][2] += c
            else:
                merged.append([s, e, c])
        state.update(([m[0] for m in merged], [m[1] for m in merged], [m[2] for m in merged]))
        yield pd.DataFrame({"user_id": [user_id[0]] * len(merged),
                            "session_no": list(range(1, len(merged) + 1)),
                            "start_us": [m[0] for m in merged], "end_us": [m[1] for m in merged],
                            "n_plays": [m[2] for m in merged]})
    return merge


def listening_sessions(spark: SparkSession, db: str, events: DataFrame, checkpoint: str,
                       **kw) -> StreamingQuery:
    """Each user's listening sessions (30-minute gaps), revised as late plays
    arrive; every batch writes the full session list of the users it touched."""
    plays = star.song_plays(stage_events(events)).where(F.col("userID").isNotNull() & F.col("ts").isNotNull()) \
        .select(F.col("userID").alias("user_id"), epoch_micros(F.col("ts")).alias("us"))
    sessions = plays.groupBy("user_id").applyInPandasWithState(
        session_merger(), SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("user_id", "session_no", micros_to_timestamp(F.col("start_us")).alias("start_ts"),
                           micros_to_timestamp(F.col("end_us")).alias("end_ts"), "n_plays")
        append_changes(spark, db, "sessions", batch_id, "listening_sessions_changes", out)
    return _start(sessions, "sessions", checkpoint, handle, mode="update", **kw)

