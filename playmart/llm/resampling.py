"""Importance resampling: draws the documents that read most like a target collection."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Regex, pre_tokenizers

from playmart.llm.scratch import stored
from playmart.operators.keys import assign_sequential_ids

#: What stands between words: every ASCII character that is no lower-case letter or digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows returned to Spark at a time.
BATCH = 256


def _features(text: str | None, splitter: pre_tokenizers.Split, longest: int) -> tuple[int, list[bytes]]:
    """How many words the text has, and all its runs of up to ``longest`` words."""
    lowered = (text or "").encode().lower().decode()  # bytes.lower leaves all but A-Z alone
    spans = [span for _, span in splitter.pre_tokenize_str(lowered)]
    words = [lowered[start:end] for start, end in spans]
    runs = [" ".join(words[i:i + n]).encode() for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [word.encode() for word in words] + runs


def feature_buckets(docs: DataFrame, buckets: int = 10_000, longest: int = 1) -> DataFrame:
    """doc_id, n_words and ``buckets``: the bucket of every run of 1 to ``longest`` words.

    Texts are split by an untrained pre-tokenizer; a run's bucket is the CRC-32
    of its words, joined by one blank, modulo ``buckets``.  Null texts have no words.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part, counts, found = batch.slice(at, BATCH), [], []
                for text in part.column(1):
                    n_words, features = _features(text.as_py(), splitter, longest)
                    counts.append(n_words)
                    found.append(np.fromiter(map(zlib.crc32, features), np.uint32, len(features)) % np.uint32(buckets))
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), lists],
                                                 names=["doc_id", "n_words", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(split, f"doc_id {kind}, n_words long, buckets array<int>")


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket over all rows: summed within each task, then between tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    sums = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets)
    for row in sums.collect():  # one row per bucket at most
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a feature of each bucket speaks for the target, in thousandths of a nat."""
    ratio = ((target + 1) * (source.sum() + len(source))) / ((source + 1) * (target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)


def summed_gains(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and ``weight``, the sum of the gains of a document's features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.asarray(lists.offsets, np.int64) - lists.offsets[0].as_py()
            sums = np.concatenate([[0], np.cumsum(gains[np.asarray(lists.flatten())])])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(ends)), pa.array(sums[ends[1:]] - sums[ends[:-1]])],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "n_words", "buckets").mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents of ``min_words`` words or more, likelier the more they read like ``target``.

    ``docs`` has doc_id and text, ``target`` has text.  A document's weight is
    how much its features favour the target's histogram over that of all
    ``docs``.  Weights plus Gumbel noise, fixed by ``seed`` and doc_id, give the
    scores; the highest are drawn without replacement, so reruns agree.

    Returns per row doc_id, n_features, weight, score and rank (1 is the highest
    score, null where not drawn).  Ties go to the smaller doc_id, null first.
    Null and empty texts have weight 0 and are drawn only if ``min_words`` is 0.
    Repeated rows compete each.  An empty target makes all features it lacks
    count against a document; an empty table gives an empty result.
    """
    features = stored(feature_buckets(docs, buckets, longest), "resampling-features")
    wanted = feature_buckets(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest)
    weights = summed_gains(features, bucket_gains(histogram(features, buckets), histogram(wanted, buckets)))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / float(1 << 32))))
    scored = stored(weights.withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = scored["n_words"] >= min_words
    n_drawn = scored.where(able).count() * percent // 100
    ranked = assign_sequential_ids(scored.where(able).withColumn("_falling", -F.col("score")), ["_falling", "doc_id"], "rank", start=1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
