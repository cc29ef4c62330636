"""The users_history table, kept up to date as log files arrive.

``users_history_plays`` holds the plays of each loaded file in short form.
Plays that arrive late can split, join or date back a user's versions, so a load
computes the versions of every user it brings plays of anew.
``users_history_changes`` gets these users' versions with the number of the
load; the view ``users_history`` shows each user's latest ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.operators.history import profile_plays, user_versions
from playmart.operators.staging import stage_events
from playmart.plans.tables import WRITE_ID, create_stored, qualified, rows_of, table, write, writes

PLAYS, CHANGES, HISTORY = "users_history_plays", "users_history_changes", "users_history"
PLAY_COLUMNS = ("batch_file string, user_id int, ts timestamp_ntz, first_name string, last_name string, gender string, "
                "level string, n bigint")
VERSION_COLUMNS = ("user_id int, version_no int, first_name string, last_name string, gender string, level string, "
                   "valid_from timestamp_ntz, valid_to timestamp_ntz, n_plays bigint")


def create_users_history(spark: SparkSession, db: str) -> None:
    """Create the tables and the view if absent."""
    create_stored(spark, db, PLAYS, PLAY_COLUMNS)
    create_stored(spark, db, CHANGES, f"{VERSION_COLUMNS}, load_no bigint")
    names = ", ".join(column.split()[0] for column in VERSION_COLUMNS.split(", "))
    changes = f"(SELECT * FROM {qualified(db, CHANGES)} WHERE {WRITE_ID} IS NOT NULL)"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(db, HISTORY)} AS SELECT {names} FROM {changes} JOIN "
              f"(SELECT user_id, max(load_no) AS load_no FROM {changes} GROUP BY user_id) USING (user_id, load_no)")


def _revise(spark: SparkSession, db: str, load: str) -> None:
    """Write the versions of all users with plays in ``load``."""
    users = rows_of(spark, db, PLAYS, load).select("user_id").distinct()
    plays = table(spark, db, PLAYS).join(users, "user_id", "left_semi")
    number = (table(spark, db, CHANGES).agg(F.max("load_no")).first()[0] or 0) + 1
    write(user_versions(plays).withColumn("load_no", F.lit(number).cast("long")), db, CHANGES, load)


def load_users_history(spark: SparkSession, db: str, raw_events: DataFrame) -> DataFrame:
    """Add the plays of log files never loaded before, and return the history.

    ``raw_events`` has a batch_file for every record.  Loading a file again
    changes nothing, and files may come in any order.  A load that stopped after
    its plays were stored is finished by the next one."""
    create_users_history(spark, db)
    stored = writes(spark, db, PLAYS)
    unfinished = stored.select(WRITE_ID).distinct().join(writes(spark, db, CHANGES), WRITE_ID, "left_anti").collect()
    for row in unfinished:  # one load at most: each finishes those before it
        _revise(spark, db, row[WRITE_ID])
    new = raw_events.join(stored.select("batch_file").distinct(), "batch_file", "left_anti")
    plays = profile_plays(stage_events(new, keep=["batch_file"]), "batch_file")
    load = write(plays.select(*[column.split()[0] for column in PLAY_COLUMNS.split(", ")]), db, PLAYS)
    if not rows_of(spark, db, PLAYS, load).isEmpty():
        _revise(spark, db, load)
    spark.catalog.refreshTable(qualified(db, CHANGES))
    return spark.table(qualified(db, HISTORY))
