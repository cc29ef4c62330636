"""Exactly-once table writes from micro-batches, and changelog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.plans.tables import create_stored, has_write, write


def append_once(spark: SparkSession, db: str, query: str, batch_id: int, target: str,
                df: DataFrame) -> None:
    """Append ``df`` to ``target`` unless this (query, batch) write already committed.

    The write's id names the query and the batch, so a replayed batch finds it
    without reading the table."""
    spark = df.sparkSession
    create_stored(spark, db, target, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields))
    write_id = f"{query}-{batch_id}"
    if not has_write(spark, db, target, write_id):
        write(df, db, target, write_id)


def append_changes(spark: SparkSession, db: str, query: str, batch_id: int, target: str,
                   df: DataFrame) -> None:
    """Append changed rows tagged with the batch id to a changelog table."""
    append_once(spark, db, query, batch_id, target,
                df.withColumn("batch_id", F.lit(batch_id).cast("long")))


def latest_version(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key's latest batch, without the batch id.  A key whose
    latest batch emitted several rows (a user's sessions) keeps them all."""
    last = changes.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    cond = [changes[k].eqNullSafe(last[k]) for k in keys] + [changes["batch_id"] == last["batch_id"]]
    rows = changes.join(last, cond, "left_semi")
    return rows.drop("batch_id")


def latest_snapshot(changes: DataFrame) -> DataFrame:
    """Rows of the latest batch of a changelog written in complete mode."""
    last = changes.agg(F.max("batch_id").alias("batch_id"))
    return changes.join(last, "batch_id", "left_semi").drop("batch_id")
