"""Mixing sources to target weights."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.llm.scratch import stored
from playmart.llm.words import word_count

SHUFFLE_SLOT = 20_000
BLOCK_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeat: float) -> DataFrame:
    """Adds ``target`` words to one row per source with its ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn.  A target
    stops at ``max_repeat`` times its source; what is over goes to the others by
    weight.  That settles at one common level: target = min(limit, level x
    weight), and the level is the largest of those found by filling the sources
    that reach their limit first, one after the other.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)
                               .cast("double")).withColumn("limit", max_repeat * F.col("source_size"))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source"
                                ).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0.0))
    level = ((share * total("source_size", everything) - total("limit", before))
             / (total("weight", everything) - total("weight", before)))
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "limit", "level"))


def _leaf(rank: Column, tokens: int, depth: int) -> Column:
    """The output shard a block token reaches from the root of the splitting tree.

    ``rank`` is the token's place in a random permutation of all ``tokens``.
    Each node gives its first half to the left child: a draw without
    replacement from the node's quotas, which is multivariate hypergeometric.
    """
    start = F.struct(F.lit(0).cast("long").alias("node"), rank.cast("long").alias("rank"),
                     F.lit(tokens).cast("long").alias("tokens"))

    def split(at, _):
        half = F.ceil(at.tokens / 2).cast("long")
        right = at["rank"] >= half
        return F.struct((at.node * 2 + right.cast("long")).alias("node"),
                        F.when(right, at["rank"] - half).otherwise(at["rank"]).alias("rank"),
                        F.when(right, at.tokens - half).otherwise(half).alias("tokens"))

    levels = F.array(*map(F.lit, range(depth))).cast("array<int>")
    return F.aggregate(levels, start, split, lambda at: at.node)


def _fill(rows: Column, wanted: Column) -> Column:
    """Places (block, draw) of the rows that fill ``wanted`` words: tried in order,
    each is taken if it fits.  The smallest one left over follows if that comes closer."""
    start = F.struct(wanted.cast("double").alias("room"), F.array().cast("array<struct<block: long, draw: long>>").alias("taken"),
                     F.lit(None).cast("struct<size: long, block: long, draw: long>").alias("over"))
    place = lambda row: F.struct(row["block"].alias("block"), row["draw"].alias("draw"))
    step = lambda at, row: F.when(row["size"] <= at["room"], F.struct(
        (at["room"] - row["size"]).alias("room"), F.array_append(at["taken"], place(row)).alias("taken"), at["over"].alias("over"))
    ).otherwise(F.struct(at["room"].alias("room"), at["taken"].alias("taken"), F.least(at["over"], F.struct(
        row["size"].alias("size"), row["block"].alias("block"), row["draw"].alias("draw"))).alias("over")))
    return F.aggregate(rows, start, step, lambda at: F.when(
        at["over"]["size"] / 2 <= at["room"], F.array_append(at["taken"], place(at["over"]))).otherwise(at["taken"]))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeat: float = 2.0, block_words: int = 100_000,
                shard_words: int = 10_000_000, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, text, source) with what the mix takes of each row.

    The mix holds ``share`` times all words, divided among sources by
    ``source_targets``.  Each source's rows are dealt at random into blocks of
    about ``block_words``.  Whole passes over a source and then blocks in random
    order make up its exact quota.  Of the next blocks, as many as it takes, rows in
    random order are taken if they fit, which brings the source within an ordinary
    row of its target: half of a source's words stand in rows no longer than that.  Splitting trees share the blocks of all
    sources among output shards of about ``shard_words``, so each shard has
    nearly the whole mix's proportions and no block copy goes to two shards.

    Returns the columns of ``docs`` (own columns of the same names are replaced)
    plus size, source_size, target, copies and shards (the shard of each copy).
    Null and empty texts have size 0 and follow their block.  Equal rows are
    taken alike.  An empty table gives an empty result.  The same input and seed
    give the same mix, however it is partitioned.
    """
    named = docs.drop("size", "source_size", "target", "copies", "shards", "_draw", "_block", "_blocks",
                      "_passes", "_rest", "_cut", "_extra", "_all_shards", "_ordinary")
    drawn = named.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    thin = stored(drawn.select("source", "_draw", word_count(F.col("text")).alias("size")), "mix-sizes")
    sizes = thin.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"),
                                         F.percentile("size", 0.5, F.col("size")).alias("_ordinary"))
    passes = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(1.0))
    sources = stored(
        source_targets(sizes, weights, share, max_repeat)
        .withColumn("_blocks", F.ceil(F.greatest(F.col("source_size") / block_words,
                                                 F.col("rows") / BLOCK_ROWS, F.lit(1))).cast("long"))
        .withColumn("_passes", F.floor(passes + 1e-12).cast("int"))
        .withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_passes") * F.col("source_size")))
        .drop("rows"), "mix-sources")

    def with_source(rows: DataFrame) -> DataFrame:
        known = sources.withColumnRenamed("source", "_source")
        return (rows.join(known, rows["source"].eqNullSafe(known["_source"])).drop("_source")
                .withColumn("_block", F.pmod(F.shiftrightunsigned("_draw", 20), F.col("_blocks"))))

    # Which blocks make up the part of a pass, and which have rows to fill the rest: from
    # the first that is too large on, until their ordinary rows alone would do.
    blocks = with_source(thin).groupBy("source", "_block").agg(
        F.sum("size").alias("words"), F.first("_passes").alias("_passes"), F.first("_rest").alias("_rest"),
        F.sum(F.when(F.col("size") <= F.col("_ordinary"), F.col("size")).otherwise(0)).alias("_fillers"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "_block"), "_block")
    source = Window.partitionBy("source")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = stored(blocks.withColumn("_before", F.sum("words").over(running) - F.col("words"))
                    .withColumn("_extra", F.col("_before") + F.col("words") <= F.col("_rest"))
                    .withColumn("_wanted", F.col("_rest") - F.sum(F.when(F.col("_extra"), F.col("words")).otherwise(0)).over(source))
                    .withColumn("_fillers", F.when(F.col("_extra"), 0).otherwise(F.col("_fillers")))
                    .withColumn("_is_cut", ~F.col("_extra") & (F.sum("_fillers").over(running) - F.col("_fillers") < F.col("_wanted")))
                    .withColumn("_scarce", F.sum("_fillers").over(source) < F.col("_wanted")), "mix-blocks")
    cut = blocks.where("_is_cut").select(F.col("source").alias("_source"), F.col("_block").alias("_cut_block"),
                                         "_wanted", "_before", "_scarce")
    members = with_source(thin.where("size > 0"))
    cuts = (members.join(cut, members["source"].eqNullSafe(cut["_source"])
                         & (members["_block"] == cut["_cut_block"]))
            .groupBy("_source", "_cut_block", "_wanted", "_before", "_scarce", "_ordinary", "_draw").agg(F.sum("size").alias("size"))
            # Where ordinary rows cannot fill the rest alone, longer ones come first.
            .withColumn("late", ~F.col("_scarce") | (F.col("size") <= F.col("_ordinary")))
            .groupBy("_source", "_wanted")
            .agg(F.array_sort(F.collect_list(F.struct("late", "_before", F.col("_cut_block").alias("block"),
                                                      F.col("_draw").alias("draw"), "size"))).alias("rows"))
            .select("_source", F.inline(_fill(F.col("rows"), F.col("_wanted"))))
            .groupBy("_source", F.col("block").alias("_cut_block")).agg(F.collect_list("draw").alias("_cut")))

    # One token for each block copy, permuted and sent down the tree.
    copies = F.col("_passes") + (F.col("_extra") | F.col("_is_cut")).cast("int")
    tokens = (blocks.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
              .select("source", "_block", "copy", "words",
                      F.xxhash64(F.lit(seed + 1), "source", "_block", "copy").alias("_key")))
    count, words = tokens.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    slotted = tokens.withColumn("slot", F.pmod(F.shiftrightunsigned("_key", 24),
                                               F.lit(math.ceil(count / SHUFFLE_SLOT) or 1)))
    slots = slotted.groupBy("slot").agg(F.count("*").alias("n"))
    slots = slots.select("slot", (F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("slot")) - F.col("n"))
                         .alias("offset"))
    in_slot = Window.partitionBy("slot").orderBy("_key", "source", "_block", "copy")
    depth = math.ceil(math.log2(max(1.0, words / shard_words)))
    leaves = (slotted.join(slots, "slot")
              .withColumn("shard", _leaf(F.col("offset") + F.row_number().over(in_slot) - 1,
                                         count, depth))
              .groupBy("source", "_block")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))),
                               lambda x: x["shard"]).alias("_all_shards")))

    def beside(left: DataFrame, right: DataFrame, source: str, block: str) -> DataFrame:
        right = right.withColumnsRenamed({source: "_right_source", block: "_right_block"})
        return left.join(right, left["source"].eqNullSafe(right["_right_source"])
                         & (left["_block"] == right["_right_block"]), "left").drop("_right_source", "_right_block")

    plan = beside(blocks.select("source", "_block", "_extra"), cuts, "_source", "_cut_block")
    plan = stored(beside(plan, leaves, "source", "_block"), "mix-plan")
    taken = F.col("_passes") + F.coalesce(F.col("_extra") | F.array_contains("_cut", F.col("_draw")), F.lit(False)).cast("int")
    return (beside(with_source(drawn.withColumn("size", word_count(F.col("text")))), plan, "source", "_block")
            .withColumn("copies", taken)
            .withColumn("shards", F.slice(F.coalesce("_all_shards", F.array().cast("array<long>")), F.lit(1), F.col("copies")))
            .select(*[named[c] for c in named.columns], "size", "source_size", "target", "copies", "shards"))


def mixed_documents(docs: DataFrame, **parameters) -> DataFrame:
    """The mix itself: one row of ``docs`` for each copy taken, shard by shard,
    in random order within a shard."""
    mixed = mix_sources(docs, **parameters)
    each = mixed.withColumn("shards", F.explode("shards"))
    return (each.repartition("shards").sortWithinPartitions("shards", F.xxhash64("shards", "doc_id", "text"))
            .select(*[c for c in docs.columns if c in each.columns]))
