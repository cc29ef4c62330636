"""Surrogate keys: number rows 0, 1, 2, ... in a given order, at any scale.

A global ``row_number()`` would pull every row through one task.  Instead the
rows are range-partitioned and sorted on the id order, each partition's row
count is summed into a start offset (one small row per partition), and each
row's id is its partition's offset plus its position inside the partition.

Identical rows cannot be split by a range partitioner, so those of one input
partition are first collapsed into one row with a count; a count above ``chunk_rows``
is split into chunks that sort next to each other, and each chunk is expanded back
into rows only after the sort.  Rows are dealt out before they are collapsed: an input
partition may be large, and nearly all of its rows differ.  A hot group of repeated rows therefore spreads over as
many tasks as its size needs.  The sorted rows are checkpointed to the shared
checkpoint folder so the offsets and the numbering read the same data, even if
executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.session import checkpoint_dir

CHUNK_ROWS = 1 << 16


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def collapsed(df: DataFrame) -> DataFrame:
    """Each input partition's (_from) different rows with their number _n, counted after one shuffle."""
    keys = [*df.columns, "_from"]
    return df.withColumn("_from", F.spark_partition_id()).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def assign_sequential_ids(df: DataFrame, order_by: Sequence[str], id_col: str,
                          start: int | Column = 0, chunk_rows: int = CHUNK_ROWS,
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_by`` (ascending,
    nulls first).  Rows tied on ``order_by`` must be identical in every column
    for the ids to be reproducible; they always are unique."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = df.columns
    grouped = collapsed(df)
    chunks = grouped.select(
        *cols, "_from", "_n",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("_n") - 1) / chunk_rows).cast("long"))).alias("_chunk"))
    chunks = chunks.withColumn("_m", F.least(F.lit(chunk_rows).cast("long"),
                                             F.col("_n") - F.col("_chunk") * chunk_rows))
    # The range partitioner samples its input and then shuffles it: keep the
    # grouped rows so the input is computed once (recomputed only if lost).
    chunks = chunks.persist(StorageLevel.MEMORY_AND_DISK)
    order = _order(list(order_by) + [c for c in cols if c not in order_by]) + [F.col("_from").asc(), F.col("_chunk").asc()]
    if num_partitions:
        ranged = chunks.repartitionByRange(num_partitions, *order)
    else:
        ranged = chunks.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order).drop("_n", "_from").checkpoint(eager=True)
    chunks.unpersist()

    offsets = (ordered.groupBy(F.spark_partition_id().alias("_part"))
               .agg(F.sum("_m").alias("_rows")))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0))
                             .cast("long").alias("_offset"))

    rows = ordered.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_m"))).alias("_k"))
    rows = rows.select(*cols, F.monotonically_increasing_id().alias("_mid"))
    rows = rows.withColumn("_part", F.shiftright(F.col("_mid"), 33).cast("int"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = rows.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (start_col.cast("long") + F.col("_offset") +
                 (F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))).cast("long"))
    return numbered.select(id_col, *cols)
