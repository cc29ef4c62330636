"""Ready-made jobs (spark, data_dir) -> DataFrame over a folder with the tables
documents, labels and pages as parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playmart.llm import (decontamination, line_dedup, mixing, near_duplicates, packing, quality, resampling, substrings, toxicity,
                          warc)
from playmart.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "shards")


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 100 bytes seen before."""
    left = substrings.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept for measuring, not for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def default_ranks() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), default_ranks())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=80)


def remove_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites repeat."""
    return line_dedup.remove_boilerplate(_table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed_lines")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdicts of every document."""
    return quality.quality_rules(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages into WARC archives and lists the records read back."""
    folder = scratch_path(spark, "archive")
    warc.write_warc(_table(spark, data_dir, "pages"), folder, date="1970-01-01T00:00:00Z")
    records = warc.read_warc(spark, folder).where(F.col("record_type").isin("response", "revisit"))
    page = lambda urn: F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(page(F.col("record_id")).alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                          "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))


def resample_toward_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for likeness to the benchmark texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is in the benchmark word for word, and which items."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Counts and digests of the periodic runs of documents (see ``periodic.collapse_runs``)."""
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("_run", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_run.start").alias("start"), (-F.col("_run.less")).alias("length"),
        F.col("_run.period").alias("period"), F.floor(F.lit(-1000) * F.col("_run.less") / F.col("_run.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
