"""Benchmark decontamination with a positional index of the training texts.

The index lists where each word of the test items stands in the training texts.
Two lists are intersected by shifting them: if a phrase starts at word s of a
text, the list of its k-th word holds s + k.  Only the rarest words of a phrase
are looked up, so frequent words cost nothing but their place in the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.llm.scratch import stored

#: What stands between words, once A-Z are lower-case: ASCII that is no letter or digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most rows of the broadcast that tells which texts may hold an item.
KEY_BUCKETS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def term_list(text: Column) -> Column:
    """The words in order, A-Z in lower case; empty for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _text_key(docs: DataFrame) -> Column:
    """Tells rows apart that differ in doc_id or text."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and ``terms`` of every item that has words; items equal in both count once."""
    terms = items.select("item_id", term_list(F.col("text")).alias("terms")).where(F.size("terms") > 0).distinct()
    return stored(terms.withColumn("item", F.xxhash64("item_id", "terms")), "leak-items")


def positional_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Postings (term, key, at) of the words of ``items`` (see ``item_terms``) in ``docs``.

    ``at`` counts a text's words from 0; ``key`` stands for its doc_id and text.
    """
    vocabulary = stored(items.select(F.explode("terms").alias("term")).distinct(), "leak-vocabulary")
    words = docs.select(_text_key(docs).alias("key"), F.posexplode(term_list(F.col("text"))).alias("at", "term"))
    return stored(words.join(vocabulary, "term").select("term", "key", "at"), "leak-postings")


def _counted(items: DataFrame, postings: DataFrame) -> DataFrame:
    """(item, size, offset, term, n): the places of each item with how often their words stand in the texts."""
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    places = items.select("item", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    return places.join(counts, "term", "left").select("item", "size", "offset", "term", F.coalesce("n", F.lit(0)).alias("n"))


def _rarest(places: DataFrame, n: int, *phrase: str) -> DataFrame:
    """(item, offset, term): the ``n`` rarest words of each phrase."""
    order = Window.partitionBy(*phrase).orderBy("n", "offset")
    rare = places.withColumn("rarity", F.row_number().over(order)).where(F.col("rarity") <= n)
    return stored(rare.select("item", "offset", "term").distinct(), "leak-rarest")


def phrase_starts(postings: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """(key, item, start): where ``items`` may start in the texts, counted in words.

    In every phrase of ``length`` words the two rarest are looked up.  A place
    stands if the lists of two such words agree on it; no place that holds a
    whole phrase is missed.  Where an item's start is not in the text, ``start``
    is negative.
    """
    last = F.greatest(F.col("size") - length, F.lit(0))
    phrases = F.sequence(F.greatest(F.col("offset") - length + 1, F.lit(0)), F.least("offset", last))
    rare = _rarest(_counted(items, postings).withColumn("first", F.explode(phrases)), 2, "item", "first")
    needed = items.select("item", F.least(F.size("terms"), F.lit(2), F.lit(length)).alias("needed"))
    agreed = (postings.join(rare, "term").select("key", "item", (F.col("at") - F.col("offset")).alias("start"), "offset").distinct()
              .groupBy("key", "item", "start").agg(F.count("*").alias("lists")))
    return agreed.join(needed, "item").where("lists >= needed").select("key", "item", "start")


def _once(value: Column, then) -> Column:
    """``then(value)`` with the value computed a single time, also where inner functions use it again."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _phrases_at(words: Column, terms: Column, start: Column, length: int) -> Column:
    """The words of a text that whole phrases cover if the item starts at ``start``."""
    size = F.least(F.size(terms), F.lit(length))
    equal = F.filter(F.sequence(F.lit(0), F.size(terms) - 1), lambda k: F.get(words, start + k) == F.get(terms, k))
    # Equal places in order: a phrase is whole where the place size - 1 further on is as far away.
    covered = lambda e: F.flatten(F.transform(
        F.filter(e, lambda k, i: F.get(e, i + size - 1) == k + size - 1),
        lambda k: F.sequence(start + k, start + k + size - 1)))
    return F.array_distinct(_once(equal, covered))


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its words that ``benchmark`` (item_id, text) also has.

    A word is hit if it stands in ``length`` words that follow each other in an
    item too; an item of fewer words has to occur whole.  Returns doc_id,
    n_words, ``hit_words`` (their places, from 0, in order) and ``items`` (ids
    of the items found, as sorted strings).

    Null and empty texts have no words; items without words are found nowhere.
    An item with a null id counts under the empty id.  Repeated rows each get a
    row, repeated items count once.  Empty tables give no rows or no hits.
    Other columns of either table are not read.
    """
    docs = docs.select("doc_id", "text")
    items = item_terms(benchmark)
    starts = phrase_starts(positional_index(docs, items), items, length)
    found = (starts.groupBy("key", "item").agg(F.collect_list("start").alias("starts")).join(items, "item")
             .groupBy("key").agg(F.collect_list(F.struct("item_id", "terms", "starts")).alias("found")))
    found = stored(found, "leak-places")
    docs = docs.withColumn("key", _text_key(docs))
    # An exact look at the text settles the few places that are left.  Only texts
    # whose key falls into the bucket of a place are moved to them.
    bucket = F.pmod("key", F.lit(KEY_BUCKETS))
    suspects = docs.join(F.broadcast(found.select(bucket.alias("bucket")).distinct()), bucket == F.col("bucket"), "left_semi")
    matches = lambda words: F.filter(F.transform("found", lambda x: F.struct(
        F.coalesce(x["item_id"].cast("string"), F.lit("")).alias("item_id"),
        F.flatten(F.transform(x["starts"], lambda start: _phrases_at(words, x["terms"], start, length))).alias("at"))),
        lambda x: F.size(x["at"]) > 0)
    leaks = (suspects.dropDuplicates(["key", "doc_id"]).join(found, "key")
             .select("key", F.col("doc_id").alias("leaked"), _once(term_list(F.col("text")), matches).alias("matches"))
             .select("key", "leaked", F.array_sort(F.array_distinct(F.flatten("matches.at"))).alias("hit_words"),
                     F.array_sort(F.array_distinct("matches.item_id")).alias("items")))
    count = F.coalesce(F.regexp_count(F.translate("text", UPPER, LOWER), F.lit(SEPARATORS.replace("[", "[^", 1))), F.lit(0))
    counted = docs.select("doc_id", F.col("key").alias("own_key"), count.cast("long").alias("n_words"))
    same = (F.col("own_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("leaked"))
    return counted.join(leaks, same, "left").select(
        "doc_id", "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def near_matches(docs: DataFrame, benchmark: DataFrame, n_rarest: int = 8, needed: int = 6, slack: int = 5) -> DataFrame:
    """(doc_id, item_id, start, n_near): items that a text holds nearly, words put in or left out.

    An item's ``n_rarest`` rarest words are looked up.  It is near a place where
    at least ``needed`` of them (all, if the item has fewer words) imply starts
    at most ``slack`` words apart; ``start`` is the least of these, ``n_near``
    how many agree.  One row per text and item: the place with most of them,
    then the first.  Nulls and repeats are treated as by ``contamination``, but
    repeated rows of ``docs`` count once.
    """
    docs = docs.select("doc_id", "text")
    items = item_terms(benchmark)
    postings = positional_index(docs, items)
    rare = _rarest(_counted(items, postings), n_rarest, "item")
    implied = postings.join(rare, "term").select("key", "item", "offset", (F.col("at") - F.col("offset")).alias("start")).distinct()
    nearby = Window.partitionBy("key", "item").orderBy("start").rangeBetween(0, slack)
    agreed = implied.withColumn("n_near", F.size(F.collect_set("offset").over(nearby)))
    best = agreed.groupBy("key", "item").agg(F.max(F.struct("n_near", (-F.col("start")).alias("back"))).alias("best"))
    near = best.join(items, "item").where(F.col("best.n_near") >= F.least(F.size("terms"), F.lit(needed)))
    ids = docs.select(_text_key(docs).alias("key"), "doc_id").distinct()
    return near.join(ids, "key").select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.n_near")
