"""The next row of each row in a per-group order, without sending a whole
group to one task.

A group (a session, say) is cut into buckets along its order: ``bucket`` must
be a function of the order's leading column, so every row of a bucket comes
before every row of a later bucket.  Neighbours are found inside each bucket;
the last row of a bucket takes the first row of the group's next non-empty
bucket, found in a small table with one row per (group, bucket).  A very
large group is thereby spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def next_values(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                values: Sequence[str]) -> DataFrame:
    """Add ``next_<v>`` for each ``v`` in ``values`` (the value on the next row
    of the same group in ``order``) and ``has_next`` (whether there is one;
    a next value may itself be null).  Null keys form a group of their own."""
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.select("*", F.row_number().over(w).alias("_pos"),
                 *[F.lead(v).over(w).alias(f"next_{v}") for v in values],
                 F.lead(F.lit(True)).over(w).alias("_in_bucket"))
    inner = b.where(F.col("_in_bucket").isNotNull())
    last = b.where(F.col("_in_bucket").isNull())
    firsts = b.where(F.col("_pos") == 1).select(*keys, "_bucket", *[F.col(v).alias(f"_first_{v}") for v in values])
    bw = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first())
    link = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_kb"),
                         *[F.lead(f"_first_{v}").over(bw).alias(f"_link_{v}") for v in values],
                         F.lead(F.lit(True)).over(bw).alias("_has_link"))
    cond = [last[k].eqNullSafe(link[f"_k_{k}"]) for k in keys] + [last["_bucket"].eqNullSafe(link["_kb"])]
    tail = last.join(link, cond, "left").select(
        *[last[c] for c in df.columns],
        *[link[f"_link_{v}"].alias(f"next_{v}") for v in values],
        F.coalesce(link["_has_link"], F.lit(False)).alias("has_next"))
    head = inner.select(*df.columns, *[f"next_{v}" for v in values], F.lit(True).alias("has_next"))
    return head.unionByName(tail)
