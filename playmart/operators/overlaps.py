"""How many members two sets share, for all pairs of sets.

A join on the members makes a row per pair and shared member: with one listener
of nearly all artists, that is nearly all pairs of artists.  Here the sets are dealt into
blocks instead, and each pair of blocks is a group of its own, which counts its
pairs a bounded number at a time.  Only pairs that share enough leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: (set, member) rows of one block, about.
ROWS_PER_BLOCK = 500_000
COUNTED = "a string, b string, n_shared long, n_a long, n_b long"


def _counter(min_shared: int, pairs_at_once: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        names, sets = (rows[c].combine_chunks() for c in ("name", "members"))
        sizes = pc.list_value_length(sets).to_numpy()
        own, low, high = (rows[c].to_numpy() for c in ("own", "low", "high"))
        within = low[0] == high[0]
        left = np.flatnonzero(own == low)
        right = left if within else np.flatnonzero(own != low)
        place = np.zeros(len(names), np.int64)
        place[left] = np.arange(len(left))
        place[right] = np.arange(len(right))
        owner, member = pc.list_parent_indices(sets).to_numpy(), pc.list_flatten(sets).to_numpy()
        on_left = own[owner] == low[0]
        on_right = on_left if within else ~on_left
        a, a_member = place[owner[on_left]], member[on_left]
        order = np.argsort(member[on_right], kind="stable")
        b, b_member = place[owner[on_right]][order], member[on_right][order]
        first = np.searchsorted(b_member, a_member, "left")
        n = np.searchsorted(b_member, a_member, "right") - first
        # Sets of the left block are taken together until their pairs and shared members fill a part.
        cost = len(right) + np.bincount(a, weights=n, minlength=len(left))
        ends = np.flatnonzero(np.diff(np.cumsum(cost) // pairs_at_once, append=-1)) + 1
        start = 0
        for end in ends:
            part = slice(*np.searchsorted(a, [start, end]))
            m = n[part]
            at = np.repeat(first[part] - np.cumsum(m) + m, m) + np.arange(m.sum())
            shared = np.bincount(np.repeat(a[part] - start, m) * len(right) + b[at], minlength=1)
            found = np.flatnonzero(shared >= max(min_shared, 1))
            x, y = found // len(right) + start, found % len(right)
            if within:
                found, x, y = found[x < y], x[x < y], y[x < y]
            x, y = left[x], right[y]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(x)), names.take(pa.array(y)), pa.array(shared[found], pa.int64()),
                 pa.array(sizes[x], pa.int64()), pa.array(sizes[y], pa.int64())], ["a", "b", "n_shared", "n_a", "n_b"])
            start = end
    return count


def shared_members(links: DataFrame, name: str, member: str, min_shared: int, pairs_at_once: int = 1_000_000,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Pairs a < b of sets with at least ``min_shared`` common members, n_shared, and the sets' sizes n_a and n_b.

    ``links`` has each set's ``name`` with each ``member`` (a whole number) once; it is
    read twice.  A group holds two blocks of about ``rows_per_block`` rows."""
    cores = links.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(links.count() / rows_per_block), math.ceil(math.sqrt(2 * cores)))
    sets = links.groupBy(F.col(name).alias("name")).agg(F.collect_list(member).alias("members")) \
        .withColumn("own", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("name", "members", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    counted = sets.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high") \
        .applyInArrow(_counter(min_shared, pairs_at_once), COUNTED)
    swap = F.col("a") > F.col("b")
    pick = lambda x, y: F.when(swap, F.col(y)).otherwise(F.col(x))
    return counted.select(pick("a", "b").alias("a"), pick("b", "a").alias("b"), "n_shared",
                          pick("n_a", "n_b").alias("n_a"), pick("n_b", "n_a").alias("n_b"))
