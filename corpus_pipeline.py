"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.llm import line_dedup, mixing, near_duplicates, packing, toxicity
from playmart.llm.jobs import default_ranks, held_out
from playmart.llm.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored under 0.5 by a model of the labelled ones; all where none is labelled."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    if not model.rows:
        return docs
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that many sources repeat; n_chars follows the text."""
    cleaned = line_dedup.remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, length).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    repeated = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources mixed to their weights; a document may come twice or not at all."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces in sequences of 1024."""
    return packing.pack_documents(docs, default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
