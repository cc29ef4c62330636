"""Document fingerprints that add up over paragraphs."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from playmart.llm.texthash import SLICE_BYTES, Texts

#: A paragraph's vector has EXACT lanes modulo 2**64 from a digest of its bytes,
#: and NEAR lanes modulo 2**16 that its word triples each move up or down by one.
EXACT, NEAR = 8, 512
#: Rows compared at a time.
BATCH = 256


def _vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The summed paragraph vectors of each text."""
    exact, near = np.zeros((len(texts), EXACT), np.uint64), np.zeros((len(texts), NEAR), np.uint16)
    for k, text in enumerate(texts):
        text = text.as_buffer().to_pybytes() if text.is_valid else b""
        if text:
            digests = b"".join(hashlib.blake2b(p, digest_size=8 * EXACT).digest() for p in text.split(b"\n"))
            exact[k] = np.frombuffer(digests, "<u8").reshape(-1, EXACT).sum(0, dtype=np.uint64)
    # Triples never span paragraphs: each paragraph is hashed as a text of its own.
    everything = Texts(texts)
    breaks = np.flatnonzero(everything.data == 10) + 1
    at = np.union1d(everything.at, breaks)
    paragraphs = Texts(pa.array([], pa.binary()))
    paragraphs.data, paragraphs.at = everything.data, at
    hashes, first = paragraphs.shingles(3)
    owner = np.repeat(np.searchsorted(everything.at, at[:-1], "right") - 1, np.diff(first))
    lane = owner * NEAR + (hashes % np.uint64(NEAR)).astype(np.int64)
    sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    near += np.bincount(lane, sign, near.size).astype(np.int64).astype(np.uint16).reshape(near.shape)
    return exact, near


def _packed(exact: np.ndarray, near: np.ndarray) -> list[str]:
    rows = np.concatenate([exact.astype("<u8").view(np.uint8), near.astype("<u2").view(np.uint8)], axis=1)
    return [base64.b64encode(row.tobytes()).decode() for row in rows]


def _unpacked(prints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(base64.b64decode(x) for x in prints), np.uint8).reshape(len(prints), -1)
    return (np.ascontiguousarray(rows[:, :8 * EXACT]).view("<u8"),
            np.ascontiguousarray(rows[:, 8 * EXACT:]).view("<u2"))


def _alike(x: np.ndarray, p: np.ndarray, y: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Likeness of the vectors (x, p) to (y, q), row by row."""
    p, q = p.view(np.int16).astype(np.float64), q.view(np.int16).astype(np.float64)
    scale = (p * p).sum(1) + (q * q).sum(1)
    near = np.clip(1 - ((p - q) ** 2).sum(1) / np.maximum(scale, 1), 0, 1)
    return np.where((x == y).all(1), 1.0, np.where(scale > 0, near, 0.0))


def _fingerprints(texts: pd.Series) -> pd.Series:
    out: list[str] = []
    sizes = texts.map(lambda text: len(text or "")).cumsum() // SLICE_BYTES
    for _, part in texts.groupby(sizes.to_numpy()):
        column = pa.array(part, pa.string(), from_pandas=True).cast(pa.large_binary())
        out += _packed(*_vectors(column))
    return pd.Series(out, index=texts.index, dtype=object)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: the sum of its paragraphs' vectors, as base64.

    Texts with the same paragraphs, in any order, have equal fingerprints; null
    and empty texts have the zero fingerprint.
    """
    @F.pandas_udf("string")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield _fingerprints(part)
    return compute(text)


def combined(first: Column, second: Column, remove: bool = False) -> Column:
    """Fingerprint after adding (or removing) the paragraphs of ``second``.

    Keeps fingerprints current as paragraphs come and go, without the text.
    Null if either is null.
    """
    @F.pandas_udf("string")
    def compute(a: pd.Series, b: pd.Series) -> pd.Series:
        out, both = pd.Series([None] * len(a), dtype=object), (a.notna() & b.notna()).to_numpy()
        if both.any():
            (x, p), (y, q) = _unpacked(a[both]), _unpacked(b[both])
            out[both] = _packed(*((x - y, p - q) if remove else (x + y, p + q)))
        return out
    return compute(first, second)


def likeness(first: Column, second: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: 1 for the same paragraphs, about
    the common share of word triples otherwise (error about 0.05), null for null."""
    @F.pandas_udf("double")
    def compute(a: pd.Series, b: pd.Series) -> pd.Series:
        out, both = np.full(len(a), np.nan), (a.notna() & b.notna()).to_numpy()
        if both.any():
            out[both] = _alike(*_unpacked(a[both]), *_unpacked(b[both]))
        return pd.Series(out)
    return F.nanvl(compute(first, second), F.lit(None).cast("double"))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and its ``edited`` version, and how alike ``text`` is to that and to ``next``.

    ``versions`` has doc_id and the three texts, null as empty.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next.  One pass over the texts, a few at a time; nothing is shuffled.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                text, edited, after = (_vectors(part.column(k).cast(pa.large_binary())) for k in (3, 4, 5))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(_packed(*text)), pa.array(_packed(*edited)), pa.array(_alike(*text, *edited)),
                     pa.array(_alike(*text, *after))], names=columns)

    texts = versions.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited", "next")])
    digests = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           "text", "edited", "next")
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return digests.mapInArrow(compare, f"doc_id {versions.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                                       "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
