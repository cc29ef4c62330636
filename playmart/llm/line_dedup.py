"""Removal of boilerplate lines that many sites repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playmart.llm.scratch import stored
from playmart.llm.words import SPACES, line_hash, page_of

#: log2 of the registers of a site sketch: a relative error of about 7%.
SKETCH_LOG_SIZE = 8
#: Estimates within this share of the threshold are counted exactly.
MARGIN = 0.35


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (column line) of lines that occur on ``min_sites`` sites or more.

    ``lines`` has line, page and site.  A page that was copied to many sites
    speaks for its first site only, so that copies do not make all their lines
    boilerplate.
    """
    seen = stored(lines.groupBy("line", "page").agg(F.min("site").alias("site")), "line-sites")
    sketched = stored(seen.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE)).alias("sites"))
                      .select("line", F.hll_sketch_estimate("sites").alias("sites"))
                      .where(F.col("sites") >= (1 - MARGIN) * min_sites), "line-spread")
    clear = sketched.where(F.col("sites") > (1 + MARGIN) * min_sites).select("line")
    near = sketched.where(F.col("sites") <= (1 + MARGIN) * min_sites).select("line")
    exact = (seen.join(near, "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites).select("line"))
    return clear.unionByName(exact)


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 6) -> DataFrame:
    """``docs`` with the lines taken out of ``text`` that ``min_sites`` sites or more repeat.

    Lines are compared without regard to case and outer white space; blank lines
    stay.  HyperLogLog sketches count each line's sites; lines near the
    threshold are counted exactly.  Adds ``n_removed_lines`` (replacing a column
    of that name).  Copies of one page count as one page, see
    ``boilerplate_lines``; a page of one line therefore stays whole.

    A null site is a site of its own.  Null texts stay null.  Repeated rows are
    treated alike.  An empty table gives an empty result.
    """
    text_lines = F.split("text", "\n")
    hashes = F.transform(text_lines, lambda x, i: F.struct(
        i.alias("at"), F.when(F.btrim(x, F.lit(SPACES)) != "", line_hash(x)).alias("line")))
    lines = stored(
        docs.select("doc_id", F.xxhash64("text").alias("content"), F.coalesce(site, F.lit("\0")).alias("site"),
                    F.filter(hashes, lambda x: x["line"].isNotNull()).alias("lines"))
        .select("doc_id", "content", "site", page_of(F.col("lines.line")).alias("page"), F.inline("lines")), "line-hashes")
    found = stored(boilerplate_lines(lines, min_sites), "line-boilerplate")
    hits = (lines.select("doc_id", "content", "at", "line").join(found, "line")
            .groupBy(F.col("doc_id").alias("_doc"), F.col("content").alias("_content"))
            .agg(F.collect_set("at").alias("_removed")))
    keyed = docs.drop("n_removed_lines")
    joined = keyed.join(hits, keyed["doc_id"].eqNullSafe(hits["_doc"])
                        & (F.xxhash64(keyed["text"]) == hits["_content"]), "left")
    left = F.array_join(F.filter(text_lines, lambda x, i: ~F.array_contains("_removed", i)), "\n")
    return joined.select(
        *[F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else keyed[c]
          for c in keyed.columns],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed_lines"))
