"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playmart.llm.scratch import stored


def _stars(links: DataFrame) -> bool:
    """Whether every larger node has one link and none of them is a smaller node elsewhere."""
    ends = links.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs")),
                                          F.struct(F.col("low").alias("node"), F.lit(0).alias("ups"), F.lit(1).alias("downs")))).alias("x")).select("x.*")
    return ends.groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs")).where("ups + downs > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); root is its component's smallest node.

    Alternating stars: each node hands its larger, then its smaller neighbours
    the smallest node it knows, until all links point at roots.  The number of
    passes grows with the logarithm of the component size, the links never grow
    in number, and a node with very many links is split like any skewed join key.
    """
    toward = lambda high, low: F.struct(F.greatest(high, low).alias("high"), F.least(high, low).alias("low"))
    links = stored(links.select(toward(F.col("a"), F.col("b")).alias("x")).select("x.*")
                   .where("low < high").distinct(), "links")
    while not _stars(links):
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = stored(both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
                       .select("node", F.least("node", "least").alias("least")), "links-least")
        large = stored(both.join(least, both["high"] == least["node"]).where("low > high")
                       .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct(), "links-large")
        least = stored(large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "links-least")
        small = large.join(least, large["high"] == least["node"]).select(
            F.explode(F.array(F.struct(F.col("high"), F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("x"))
        links = stored(small.select("x.*").where("low < high").distinct(), "links")
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
