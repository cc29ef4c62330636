"""Changes to rows that are already stored.

Plain parquet tables have no row updates, so the writes that a change touches are
written anew.  They are first copied in their new form beside the tables; then a
list of them is stored, and only then do they replace the old ones.  A change that
stops before the list is stored has altered nothing.  One that stops later is
finished from the copies by whatever changes rows next, or by ``finish_revision``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from playmart.operators.keys import assign_sequential_ids
from playmart.operators.staging import stage_events
from playmart.operators.star import dim_time, dim_users, fact_rows, song_plays
from playmart.plans.compare import differing_rows
from playmart.plans.etl import max_songplay_id
from playmart.plans.tables import (CORRECTED_FILES, PLAN_TABLE, WRITE_ID, create_stored, drop_table, has_write, insert_select, row_count,
                                   rows_of, table, write, writes)
from playmart.schemas import LOAD_ORDER, TABLES
from playmart.session import checkpoint_dir

REVISED = TABLES | {CORRECTED_FILES.name: CORRECTED_FILES}
#: Equal rows written back by one step.
CHUNK_ROWS = 1 << 16


def _copy(name: str) -> str:
    return f"{name}_revised"


def finish_revision(spark: SparkSession, db: str) -> None:
    """Put planned copies, if there are any, in the place of the writes they revise."""
    create_stored(spark, db, PLAN_TABLE, "table_name string, revised string")
    planned = table(spark, db, PLAN_TABLE).collect()
    for row in planned:
        name = row["table_name"]
        insert_select(rows_of(spark, db, _copy(name), row["revised"]), db, REVISED[name], row["revised"])
    drop_table(spark, db, PLAN_TABLE)
    for name in REVISED:
        drop_table(spark, db, _copy(name))


def revise(spark: SparkSession, db: str, revised: dict[tuple[str, str], DataFrame]) -> None:
    """Give writes new rows: ``revised`` has them by table name and write id."""
    finish_revision(spark, db)
    for (name, write_id), rows in revised.items():
        create_stored(spark, db, _copy(name), REVISED[name].ddl_columns())
        write(rows.select(*REVISED[name].columns), db, _copy(name), write_id)
    if revised:
        create_stored(spark, db, PLAN_TABLE, "table_name string, revised string")
        write(spark.createDataFrame(list(revised), "table_name string, revised string"), db, PLAN_TABLE)
        finish_revision(spark, db)


def _touched(spark: SparkSession, db: str, name: str, condition) -> list[str]:
    """Ids of the writes with rows that meet ``condition`` (one per load at most)."""
    return [row[0] for row in writes(spark, db, name).where(condition).select(WRITE_ID).distinct().collect()]


def _same(rows: DataFrame, others: DataFrame) -> Column:
    """Whether a row equals one of ``others``, whose columns are those of ``rows`` with a _ before."""
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns if f"_{c}" in others.columns])


def _copies(rows: DataFrame, n: str) -> DataFrame:
    """Each row as many times as its column ``n`` says, made a bounded number at a time."""
    chunks = rows.where(F.col(n) > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(n) - 1) / CHUNK_ROWS))))
    size = F.least(F.lit(CHUNK_ROWS).cast("long"), F.col(n) - F.col("_chunk") * CHUNK_ROWS)
    return chunks.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(n, "_chunk", "_k")


def _split(rows: DataFrame, column: str, others: DataFrame, theirs: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may equal ``theirs`` of ``others``, as it lies in their span or is null, and the rest."""
    span = others.agg(F.min(theirs).alias("_least"), F.max(theirs).alias("_most"))
    inside = F.coalesce(F.col(column).between(F.col("_least"), F.col("_most")), F.col(column).isNull())
    both = rows.crossJoin(F.broadcast(span))
    return both.where(inside).select(*rows.columns), both.where(~inside).select(*rows.columns)


def without(rows: DataFrame, gone: DataFrame, time: str) -> DataFrame:
    """``rows`` with ``_gone`` copies fewer of each row of ``gone``, which has that column and, with
    a _ before their names, columns of ``rows`` that tell different rows apart.  Column ``time`` is
    one of them: rows from outside the time that ``gone`` spans are not moved."""
    rows, rest = _split(rows, time, gone, f"_{time}")
    same = _same(rows, gone)
    left = rows.join(gone, same, "left_semi").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).join(gone, same)
    left = left.select(*rows.columns, (F.col("_n") - F.col("_gone")).alias("_n"))
    return rest.unionByName(rows.join(gone, same, "left_anti")).unionByName(_copies(left, "_n"))


def erase_user(spark: SparkSession, db: str, user_id: int) -> DataFrame:
    """Remove all that one user left in the seven tables; rows per table removed and left.

    Every table then holds what it would if the user's events had never come.
    Only writes that hold the user are written anew, and other rows keep their
    songplay_id.  Erasing again removes nothing.  The time table does not say
    whose play a row is, so its staged events must be loaded once only: after
    several loads without a reset this fails, and changes nothing."""
    finish_revision(spark, db)
    before = {name: row_count(spark, db, name) for name in LOAD_ORDER}
    revised = {}
    for name, column in (("staging_events", "userID"), ("users", "user_id"), ("songplays", "user_id")):
        for write_id in _touched(spark, db, name, F.col(column) == user_id):
            revised[name, write_id] = rows_of(spark, db, name, write_id).where(~F.col(column).eqNullSafe(F.lit(user_id)))
    plays = song_plays(table(spark, db, "staging_events")).where(F.col("userID") == user_id)
    if not plays.isEmpty():
        loads = _touched(spark, db, "time", F.lit(True))
        if len(loads) > 1:
            raise ValueError("the time table was filled more than once; refresh the tables first")
        gone = plays.groupBy(F.col("ts").alias("_start_time")).agg(F.count(F.lit(1)).alias("_gone"))
        revised |= {("time", load): without(rows_of(spark, db, "time", load), gone, "start_time") for load in loads}
    revise(spark, db, revised)
    rows = [(name, before[name] - (left := row_count(spark, db, name)), left) for name in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, n_removed bigint, n_rows bigint")


def _marked(rows: DataFrame) -> DataFrame:
    """``rows`` with a _ before its columns' names."""
    return rows.select(*[F.col(c).alias(f"_{c}") for c in rows.columns])


def _only_write(spark: SparkSession, db: str, name: str) -> str:
    ids = _touched(spark, db, name, F.lit(True))
    if len(ids) != 1:
        raise ValueError(f"table {name} was not filled by exactly one load; refresh the tables first")
    return ids[0]


def _changed_users(users: DataFrame, old: DataFrame, new: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``users`` that none of ``events`` has any more, and those that ``new`` events bring."""
    before, after, known, found = _marked(dim_users(old)), _marked(dim_users(events)), _marked(users), dim_users(new)
    gone = users.join(before, _same(users, before), "left_semi").join(after, _same(users, after), "left_anti")
    return gone, found.join(known, _same(found, known), "left_anti")


def _dropped_facts(facts: DataFrame, gone: DataFrame) -> DataFrame:
    """songplay_id and write of the facts that go; of equal ones those with the highest ids."""
    equal = Window.partitionBy(*TABLES["songplays"].columns[1:]).orderBy(F.desc("songplay_id"))
    return facts.join(gone, _same(facts, gone)).withColumn("_place", F.row_number().over(equal)) \
        .where("_place <= _gone").select("songplay_id", WRITE_ID)


def replace_log_file(spark: SparkSession, db: str, batch_file: str, delivered: DataFrame, corrected: DataFrame) -> DataFrame:
    """Put a corrected delivery in the place of a log file that is loaded: rows per table removed, added and left.

    ``delivered`` has the file's raw rows as they were first loaded, ``corrected``
    those that replace them.  Every table then holds what a load with the corrected
    file gives, and rows that stay keep their songplay_id.  What the file holds now
    is stored too, so a later correction starts from there and repeating one changes
    nothing.  A correction that stops is finished by repeating it.  The staged events,
    users and time must come from one load each; else this fails and changes nothing."""
    finish_revision(spark, db)
    create_stored(spark, db, CORRECTED_FILES.name, CORRECTED_FILES.ddl_columns())
    known = has_write(spark, db, CORRECTED_FILES.name, batch_file)
    old = rows_of(spark, db, CORRECTED_FILES.name, batch_file) if known else stage_events(delivered)
    new, songs = stage_events(corrected), table(spark, db, "staging_songs")
    changes, counts = {}, {}
    for name, build in (("staging_events", lambda events: events), ("time", dim_time),
                        ("songplays", lambda events: fact_rows(events, songs, keep_timestamp=False))):
        rows = differing_rows(build(old), build(new)).withColumn("more", F.col("n_right") - F.col("n_left")).drop("n_left", "n_right").persist()
        gone = _marked(rows.where("more < 0")).withColumn("_gone", -F.col("_more")).drop("_more")
        changes[name] = rows, gone, _copies(rows, "more")
        total = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0))
        counts[name] = tuple(rows.agg(total(-F.col("more")), total(F.col("more"))).first())
    if any(counts["staging_events"]):
        revised = {(CORRECTED_FILES.name, batch_file): new}
        for name, time in (("time", "start_time"), ("staging_events", "ts")):
            load = _only_write(spark, db, name)
            _, gone, come = changes[name]
            revised[name, load] = events = without(rows_of(spark, db, name, load), gone, time).unionByName(come)

        load = _only_write(spark, db, "users")
        users = rows_of(spark, db, "users", load)
        gone, come = _changed_users(users, old, new, events)
        counts["users"] = gone.count(), come.count()
        revised["users", load] = users.join(_marked(gone), _same(users, _marked(gone)), "left_anti").unionByName(come)

        _, gone, come = changes["songplays"]
        checkpoint_dir(spark)
        dropped = _dropped_facts(writes(spark, db, "songplays"), gone).checkpoint()
        loads = [row[0] for row in dropped.select(WRITE_ID).distinct().collect()] or _touched(spark, db, "songplays", F.lit(True))[:1] or [batch_file]
        for load in loads:
            # Ids follow time, so most facts lie outside the span of those that go.
            facts, rest = _split(rows_of(spark, db, "songplays", load), "songplay_id", dropped, "songplay_id")
            revised["songplays", load] = rest.unionByName(facts.join(dropped, "songplay_id", "left_anti"))
        come = assign_sequential_ids(come, [], "songplay_id", start=max_songplay_id(spark, db))
        revised["songplays", loads[0]] = revised["songplays", loads[0]].unionByName(come)
        revise(spark, db, revised)
    for rows, _, _ in changes.values():
        rows.unpersist()
    found = [(name, *counts.get(name, (0, 0)), row_count(spark, db, name)) for name in LOAD_ORDER]
    return spark.createDataFrame(found, "table_name string, n_removed bigint, n_added bigint, n_rows bigint")
