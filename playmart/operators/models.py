"""Models over listening with Spark ML: artist recommendations (implicit
ALS), audience clusters (k-means) and a paid-upgrade classifier (logistic
regression).  Features are built with DataFrame aggregations; training and
scoring are Spark ML's distributed implementations."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window, functions as F

from playmart.operators.keys import assign_sequential_ids
from playmart.operators.star import song_plays
from playmart.session import checkpoint_dir


def _factorised(fact: DataFrame, rank: int, max_iter: int, reg: float, alpha: float,
                seed: int) -> tuple[DataFrame, DataFrame, ALSModel]:
    """Implicit play counts factorised with ALS: the counts per user and item,
    each item's artist, and the model.  Artist ids get dense int indexes by a
    distributed sequential numbering (no driver-side dictionary)."""
    checkpoint_dir(fact.sparkSession)
    plays = fact.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()) \
        .groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))
    index = assign_sequential_ids(plays.select("artist_id").distinct(), ["artist_id"], "item")
    index = index.withColumn("item", F.col("item").cast("int"))
    ratings = plays.join(index, "artist_id")
    model = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
                maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop",
                checkpointInterval=5).fit(ratings)
    return ratings, index, model


def recommend_artists(fact: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10,
                      reg: float = 0.05, alpha: float = 10.0, seed: int = 7) -> DataFrame:
    """Top ``k`` artists per user that the user has not played, from implicit
    play counts."""
    ratings, index, model = _factorised(fact, rank, max_iter, reg, alpha, seed)
    # Played artists are removed, so a user needs k candidates plus one for each
    # of them.  Users are scored in groups that need up to the same power of two.
    needs = ratings.groupBy("user_id").agg(
        F.ceil(F.log2(F.count(F.lit(1)) + F.lit(k))).cast("int").alias("_power")).checkpoint()
    n_items = index.count()
    parts = [model.recommendForUserSubset(needs.where(F.col("_power") == power), min(n_items, 1 << power))
             for (power,) in needs.select("_power").distinct().orderBy("_power").collect()]
    flat = reduce(DataFrame.unionByName, parts).select("user_id", F.explode("recommendations").alias("r")) \
        .select("user_id", F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score"))
    unplayed = flat.join(ratings.select("user_id", "item"), ["user_id", "item"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item"))
    top = unplayed.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(index, "item").select("user_id", "rank", "artist_id", "score")


def user_taste_clusters(fact: DataFrame, clusters: int = 6, rank: int = 16, seed: int = 11) -> DataFrame:
    """Cluster users by taste and by the share of their plays at paid level.

    Taste is the direction of a user's factors in the factorised play counts,
    to which every artist played contributes.  Users without a play of a known
    artist have no direction."""
    _, _, model = _factorised(fact, rank, 10, 0.05, 10.0, seed)
    size = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    taste = model.userFactors.select(F.col("id").alias("user_id"), F.transform(
        "features", lambda x: F.coalesce(F.try_divide(x.cast("double"), size), F.lit(0.0))).alias("taste"))
    totals = fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_plays"), F.coalesce(F.avg((F.col("level") == "paid").cast("double")), F.lit(0.0)).alias("paid_share"))
    nowhere = F.array_repeat(F.lit(0.0), rank)
    rows = totals.join(taste, "user_id", "left").select("user_id", "n_plays", "paid_share", array_to_vector(
        F.concat(F.coalesce("taste", nowhere), F.array("paid_share"))).alias("features"))
    fitted = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(rows)
    return fitted.transform(rows).select("user_id", F.col("cluster").cast("int").alias("cluster"), "n_plays", "paid_share")


def upgrade_features(staged_events: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Listening features of users from before ``cutoff``, for those whose latest
    event by then was at free level, and label 1 when a paid event follows later.
    The default cut-off is half-way through the log."""
    e = staged_events.where(F.col("userID").isNotNull() & F.col("ts").isNotNull())
    if cutoff is None:
        first, last = e.agg(F.min("ts"), F.max("ts")).first()
        cutoff = first + (last - first) / 2 if first else dt.datetime.max
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    before = e.where(F.col("ts") < cut)
    # Of events at the same time a paid one counts as the later.
    still_free = before.where(F.col("level").isNotNull()).groupBy("userID") \
        .agg(F.max(F.struct("ts", "level")).alias("_last")).where(F.col("_last.level") == "free").select("userID")
    free = before.join(still_free, "userID", "left_semi")
    label = e.where((F.col("level") == "paid") & (F.col("ts") >= cut)).select("userID").distinct() \
        .withColumn("label", F.lit(1.0))
    plays = song_plays(free)
    feats = free.groupBy("userID").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("n_plays"),
        F.countDistinct("sessionId").alias("n_sessions"),
        F.countDistinct(F.to_date("ts")).alias("n_days"),
        F.count(F.when(F.col("page").isin("Thumbs Up", "Add to Playlist", "Add Friend"), 1)).alias("n_likes"),
        F.count(F.when(F.col("page").isin("Thumbs Down", "Error", "Help", "Roll Advert"), 1)).alias("n_friction"),
        F.count(F.when(F.col("page") == "Upgrade", 1)).alias("n_upgrade_views"))
    listen = plays.groupBy("userID").agg(F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"),
                                        F.countDistinct("artist").alias("n_artists"))
    out = feats.join(listen, "userID", "left").join(label, "userID", "left").fillna(0)
    return out.withColumnRenamed("userID", "user_id")


FEATURES = ["n_events", "n_plays", "n_sessions", "n_days", "n_likes", "n_friction", "n_upgrade_views",
            "seconds", "n_artists"]


def predict_paid_upgrade(staged_events: DataFrame, test_share: float = 0.25, seed: int = 5,
                         cutoff: dt.datetime | None = None) -> DataFrame:
    """Train a logistic regression on most users still free at ``cutoff`` and score
    all of them (see ``upgrade_features``); the split is a hash of the user id, so
    it does not depend on partitioning."""
    data = upgrade_features(staged_events, cutoff)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(data)
    split = F.when(F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.lit(1000)) < test_share * 1000,
                   F.lit("test")).otherwise(F.lit("train"))
    assembled = assembled.withColumn("split", split)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembled.where(F.col("split") == "train"))
    scaled = scaler.transform(assembled)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01) \
        .fit(scaled.where(F.col("split") == "train"))
    scored = model.transform(scaled)
    return scored.select("user_id", "split", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_upgrade"),
                         F.col("prediction").cast("int").alias("predicted"))
