"""Approximate answers in small, fixed memory per group, and sampling.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, lgK = 14,
about 16 KB per group; small groups are counted exactly).  Quantiles use
``percentile_approx``.  Heavy hitters use a Misra-Gries summary per partition
(at most ``counters`` entries each), merged by summing: every count is an
underestimate by at most N / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from playmart.operators.star import song_plays

HLL_LG_K = 14


def approx_distinct(c: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K)).cast("double")


def approx_daily_active_users(staged_events: DataFrame) -> DataFrame:
    plays = song_plays(staged_events).where(F.col("ts").isNotNull())
    return plays.groupBy(F.to_date("ts").alias("day")).agg(
        approx_distinct("userID").alias("est_users"), F.count(F.lit(1)).alias("n_plays"))


def approx_listeners_per_artist(fact: DataFrame) -> DataFrame:
    f = fact.where(F.col("artist_id").isNotNull())
    return f.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_plays"),
                                      approx_distinct("user_id").alias("est_listeners"))


def approx_play_length_quantiles(staged_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    plays = song_plays(staged_events).where(F.col("length").isNotNull())
    q = plays.groupBy("level").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("level", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def _misra_gries(key: str, counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            for k, c in pdf[key].value_counts(dropna=True).items():
                counts[k] = counts.get(k, 0) + int(c)
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {k: c - cut for k, c in counts.items() if c > cut}
        rows = pd.DataFrame({key: list(counts.keys()), "count": list(counts.values()),
                             "is_total": False})
        tail = pd.DataFrame({key: [None], "count": [total], "is_total": [True]})
        yield pd.concat([rows, tail], ignore_index=True)
    return summarise


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts.

    Every key with at least share*N rows is reported; a key is reported only
    if its estimate reaches share*N - N/(counters+1), so none below
    share*N - 2N/(counters+1) is.  Each partition keeps at most ``counters``
    keys; the summaries are merged by a small aggregation."""
    schema = f"{key} string, count long, is_total boolean"
    summary = df.select(F.col(key).cast("string").alias(key)) \
        .mapInPandas(_misra_gries(key, counters), schema)
    merged = summary.groupBy(key, "is_total").agg(F.sum("count").alias("est"))
    # The total is one row, attached to every candidate by a broadcast join.
    total = merged.where("is_total").agg(F.sum("est").alias("n")).withColumn("_one", F.lit(1))
    keys = merged.where(~F.col("is_total")).withColumn("_one", F.lit(1)) \
        .join(F.broadcast(total), "_one")
    threshold = F.col("n") * share - F.col("n") / (counters + 1)
    return keys.where(F.col("est") >= threshold).select(key, F.col("est").cast("double").alias("est_plays"))


def sample_rows(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    hash of its unique id and the seed: the same rows whatever the split."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 53)) / float(1 << 53)
    return df.where(u < fraction)
