"""The current-users table, merged batch by batch.

``users_current`` is kept as a changelog (``users_current_changes``): each
merge appends only the users whose latest play in the batch is newer, by
(last_ts, level, first_name, last_name, gender) with nulls smallest, than
their stored row, plus users not seen before.  The current table is each
user's latest appended row.  Re-merging a batch appends nothing, because
nothing in it is newer than what it already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.operators.quality import latest_user_rows
from playmart.plans.tables import create_stored, rows_of, table, write

CHANGES = "users_current_changes"
COLUMNS = "user_id int, first_name string, last_name string, gender string, level string, " \
          "last_ts timestamp_ntz, merge_id bigint"
ORDER = ["last_ts", "level", "first_name", "last_name", "gender"]


def users_current(spark: SparkSession, db: str) -> DataFrame:
    """The current users: each user's latest merged row."""
    create_stored(spark, db, CHANGES, COLUMNS)
    changes = table(spark, db, CHANGES)
    last = changes.groupBy("user_id").agg(F.max("merge_id").alias("merge_id"))
    return changes.join(last, ["user_id", "merge_id"], "left_semi").drop("merge_id")


def merge_latest_users(spark: SparkSession, db: str, staged_events: DataFrame) -> int:
    """Merge one batch of staged events into the current users; returns the
    number of users inserted or updated."""
    current = users_current(spark, db)
    merge_id = (table(spark, db, CHANGES).agg(F.max("merge_id")).first()[0] or 0) + 1
    candidates = latest_user_rows(staged_events)
    joined = candidates.alias("c").join(current.alias("s"), "user_id", "left")
    newer = joined.where(F.col("s.last_ts").isNull() |
                         (F.struct(*[F.col(f"c.{c}") for c in ORDER]) >
                          F.struct(*[F.col(f"s.{c}") for c in ORDER])))
    rows = newer.select("user_id", *[F.col(f"c.{c}").alias(c) for c in
                                     ["first_name", "last_name", "gender", "level", "last_ts"]],
                        F.lit(merge_id).cast("long").alias("merge_id"))
    return rows_of(spark, db, CHANGES, write(rows, db, CHANGES)).count()
