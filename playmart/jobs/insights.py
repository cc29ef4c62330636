"""Graph and model jobs over listening: where listening flows, communities
and similar artists, recommendations, audience clusters and upgrade odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.jobs.common import staged_events, staged_plays, staged_songs
from playmart.operators import graph, models
from playmart.operators.reports import artist_cooccurrence
from playmart.operators.star import fact_rows


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(staged_plays(spark, data_dir), staged_songs(spark, data_dir))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists ranked by a damped random walk over in-session transitions."""
    return graph.transition_rank(staged_plays(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str, min_users: int = 5) -> DataFrame:
    """Communities of artists by label propagation over the co-listening
    graph: artists linked when at least ``min_users`` users played both,
    weighted by those users."""
    fact = _fact(spark, data_dir)
    pairs = artist_cooccurrence(fact, min_users=min_users)
    edges = pairs.select(F.col("artist_a").alias("a"), F.col("artist_b").alias("b"),
                         F.col("n_users").cast("double").alias("w"))
    nodes = fact.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("node")).distinct()
    return graph.label_propagation(edges, nodes)


def approx_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist pairs with strongly overlapping listeners, by MinHash LSH."""
    return graph.similar_artists(_fact(spark, data_dir))


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed artists per user from implicit-feedback ALS."""
    return models.recommend_artists(_fact(spark, data_dir))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience segments: k-means over each user's taste in artists and level share."""
    return models.user_taste_clusters(_fact(spark, data_dir))


def predict_paid_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade probability of every user at free level half-way through the log."""
    return models.predict_paid_upgrade(staged_events(spark, data_dir))
