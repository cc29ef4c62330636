"""Quality rules: text statistics and lines that many pages of a host repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from playmart.llm.scratch import stored
from playmart.llm.words import SPACES, line_hash, page_of, word_list

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def repeated_window_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in ``words``."""
    hashes = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))
    # Repeats stand side by side once the windows are sorted; their places, in
    # text order, then cover at most five new words each.
    with_repeats = lambda h: F.transform(
        F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), lambda x: x)
    starts = lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"])),
        lambda x: x["at"]))
    covered = lambda p: F.aggregate(
        p, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda got, at: F.struct((at + WINDOW).alias("end"),
                                 (got["words"] + at + WINDOW - F.greatest(got["end"], at)).alias("words")),
        lambda got: got["words"])
    # A one-element transform names a value, so that it is computed only once.
    once = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))
    found = once(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), once(with_repeats(h), lambda s: covered(starts(s)))))
    return F.coalesce(found, F.lit(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with _text, _words and _lines and the columns n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words; null texts count as empty."""
    split = (docs.withColumn("_text", F.coalesce("text", F.lit("")))
             .withColumn("_words", word_list(F.col("_text")))
             .withColumn("_lines", F.split("_text", "\n")))
    full = F.filter("_lines", lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return (split.withColumn("_full", full)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.translate("_text", SPACES, "")).cast("long"))
            .withColumn("n_symbols", (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long"))
            .withColumn("n_dup_lines", (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long"))
            .withColumn("n_repeat_words", repeated_window_words(F.col("_words"))))


def quality_rules(docs: DataFrame, host: str = "source", max_documents: int = 20,
                  min_left: float = 0.2) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and ``host``): the statistics and verdicts.

    ``base_failed``: fewer than 10 words, or over 20% of the words in repeated
    five-word windows.  A line is boilerplate when more than ``max_documents``
    documents of one host hold it; ``removed_lines`` has the places (from 0) of
    a text's boilerplate lines.  Copies of one page are one document there (see
    ``page_of``), so a page that was merely crawled often keeps its lines.  A document is ``kept`` unless it
    failed the base rules or removal leaves under ``min_left`` of its characters.

    Null hosts form one host.  Null and empty texts have no words and fail.
    Repeated rows each get a row.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), "text")
    stats = text_statistics(rows)
    lines = F.transform("_lines", lambda x, i: F.struct(
        i.alias("at"), F.when(F.btrim(x, F.lit(SPACES)) != "", line_hash(x)).alias("line"), F.length(x).alias("chars")))
    thin = stored(stats.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", F.length("_text").alias("chars"),
        F.filter(lines, lambda x: x["line"].isNotNull()).alias("lines")), "quality-lines")
    each = thin.select("row", "host", page_of(F.col("lines.line")).alias("page"), F.inline("lines"))
    frequent = stored(each.groupBy("host", "line", "page").agg(F.lit(1).alias("one"))
                      .groupBy("host", "line").agg(F.count("*").alias("documents"))
                      .where(F.col("documents") > max_documents)
                      .select(F.col("host").alias("_host"), F.col("line").alias("_line")), "quality-frequent")
    removed = (each.join(frequent, (each["line"] == frequent["_line"]) & each["host"].eqNullSafe(frequent["_host"]))
               .groupBy("row").agg(F.sum("chars").alias("lost"), F.array_sort(F.collect_list("at")).alias("removed_lines")))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = F.coalesce(F.col("chars") - F.col("lost") < min_left * F.col("chars"), F.lit(False))
    return thin.drop("lines").join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~depleted).alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
