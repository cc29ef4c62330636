"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from playmart.llm.texthash import SLICE_BYTES, Texts, mixed

#: Terms are lower-cased words and their first 4, 5 and 6 bytes, which catch inflected forms.
PREFIXES = (4, 5, 6)
BUCKETS = 1 << 18
FACTORS = 4
#: Most telling terms with which others are tried in pairs, and how many of those each may add.
PARTNERS, PAIRED = 64, 16
#: A term whose texts are toxic at least this often decides without a partner.
DECISIVE = 0.75
#: Terms counted at a time while fitting, which bounds the driver's memory.
COUNTED = 1 << 20


@dataclass
class Model:
    """score = sigmoid(bias + sum of weights + sum over term pairs of factor products).

    ``rows``: how many texts it was fitted on.
    """
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    rows: int = 0


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text: buckets, and the text of each."""
    found = Texts(texts)
    starts, ends, first = found.words()
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    keys = []
    for k, size in enumerate((None, *PREFIXES)):
        stop = ends if size is None else np.minimum(ends, starts + size)
        hashed = mixed(found.hashes(starts, stop, fold_case=True) + np.uint64(k))
        keys.append(owner * BUCKETS + (hashed % np.uint64(BUCKETS)).astype(np.int64))
    both = np.unique(np.concatenate(keys))
    return both % BUCKETS, both // BUCKETS


def _parts(texts: pd.Series) -> Iterator[pa.Array]:
    sizes = texts.map(lambda text: len(text or "")).cumsum() // SLICE_BYTES
    for _, part in texts.groupby(sizes.to_numpy()):
        yield pa.array(part, pa.string(), from_pandas=True)


def _margins(model: Model, terms: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each text and its factor sums."""
    counts = model.weights[terms] != 0
    terms, by = terms[counts], owner[counts]
    pulled = model.factors[terms]
    sums = np.stack([np.bincount(by, pulled[:, f], n) for f in range(FACTORS)], axis=1)
    squares = np.bincount(by, (pulled ** 2).sum(1), n)
    linear = np.bincount(by, model.weights[terms], n)
    return model.bias + linear + ((sums ** 2).sum(1) - squares) / 2, sums


def _counts(terms: np.ndarray, owner: np.ndarray, labels: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``texts`` (a mask), and how many toxic ones of them, have a term in each bucket."""
    with_term, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for start in range(0, len(terms), COUNTED):
        by = owner[start:start + COUNTED]
        chosen = texts[by]
        part, by = terms[start:start + COUNTED][chosen], by[chosen]
        with_term += np.bincount(part, minlength=BUCKETS)
        toxic += np.bincount(part, labels[by], BUCKETS)
    return with_term, toxic


def _gains(with_term: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How far the toxic ones among texts depart from an expected share (a G-test)."""
    share = np.clip(share, 1e-9, 1 - 1e-9)
    ratio = lambda got, expected: got * np.log(np.maximum(got, 1e-9) / np.maximum(expected, 1e-9))
    return 2 * (ratio(toxic, with_term * share) + ratio(with_term - toxic, with_term * (1 - share)))


def _telling(terms: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Whether each bucket tells toxic texts from others by more than chance yields among so many buckets.

    Some do so alone.  Others do once a text has a telling term that many harmless
    texts have too: more of the texts with both are toxic than of those with that term."""
    with_term, toxic = _counts(terms, owner, labels, np.ones(len(labels), bool))
    gains = _gains(with_term, toxic, labels.mean())
    telling = gains > 2 * np.log(BUCKETS)
    shares = toxic / np.maximum(with_term, 1)
    enough = 2 * np.log(BUCKETS * PARTNERS)
    # The gain of a second term that all toxic texts with the first one have, and no other.
    possible = -2 * toxic * np.log(np.maximum(shares, 1e-9))
    partners = np.flatnonzero(telling & (shares > labels.mean()) & (shares < DECISIVE) & (possible > enough))
    for partner in partners[np.argsort(-gains[partners], kind="stable")][:PARTNERS]:
        texts = np.zeros(len(labels), bool)
        texts[owner[terms == partner]] = True
        both, toxic = _counts(terms, owner, labels, texts)
        gained = np.where(toxic > both * shares[partner], _gains(both, toxic, shares[partner]), 0)
        best = np.argsort(-gained, kind="stable")[:PAIRED]
        telling[best[gained[best] > enough]] = True
    return telling


def fit(terms: np.ndarray, owner: np.ndarray, labels: np.ndarray, epochs: int = 15, batch: int = 32,
        rate: float = 0.3, l2: float = 1e-3, seed: int = 5) -> Model:
    """Learns a model from the terms of texts (buckets, and the text of each).

    Only terms that tell toxic texts from others get weights and factors, so long
    texts full of neutral words do not drift.  Gradients are scaled by their past
    sizes (Adagrad).
    """
    rng = np.random.default_rng(seed)
    model = Model(0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)), len(labels))
    if not len(labels):
        return model
    telling = _telling(terms, owner, labels)
    model.bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model.weights[telling] = 1e-6
    model.factors[telling] = rng.normal(0, 0.01, (telling.sum(), FACTORS))
    kept = telling[terms]
    terms, owner = terms[kept].astype(np.int64), owner[kept]
    at = np.searchsorted(owner, np.arange(len(labels) + 1))
    bias_seen, weight_seen, factor_seen = 1.0, np.ones(BUCKETS), np.ones((BUCKETS, FACTORS))
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            columns = np.concatenate([terms[at[k]:at[k + 1]] for k in rows])
            by = np.repeat(np.arange(len(rows)), at[rows + 1] - at[rows])
            margin, sums = _margins(model, columns, by, len(rows))
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]
            bias_seen += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(bias_seen)
            touched, place = np.unique(columns, return_inverse=True)
            slope = np.bincount(place, error[by], len(touched)) + l2 * model.weights[touched]
            weight_seen[touched] += slope ** 2
            pairs = error[by, None] * (sums[by] - model.factors[columns])
            turn = np.stack([np.bincount(place, pairs[:, f], len(touched)) for f in range(FACTORS)], axis=1)
            turn = turn + l2 * model.factors[touched]
            factor_seen[touched] += turn ** 2
            model.weights[touched] -= rate * slope / np.sqrt(weight_seen[touched])
            model.factors[touched] -= rate / 4 * turn / np.sqrt(factor_seen[touched])
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> Model:
    """Fits a model on at most ``max_rows`` rows of ``labels`` (doc_id, toxic).

    The rows with the smallest hashes of their doc_id are taken, so reruns agree.
    Rows without a label, id or document are left out.  Without any row the
    model scores every text 0.5.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.pandas_udf("array<int>")
    def terms_of(texts: pd.Series) -> pd.Series:
        out = []
        for part in _parts(texts):
            terms, owner = _terms(part)
            out += np.split(terms.astype(np.int32), np.searchsorted(owner, np.arange(1, len(part))))
        return pd.Series(out, index=texts.index, dtype=object)

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", terms_of("text").alias("terms"), "toxic").toArrow()
            .sort_by([("doc_id", "ascending")]))
    terms = rows["terms"].combine_chunks()
    owner = np.repeat(np.arange(len(terms), dtype=np.int32), np.diff(terms.offsets.to_numpy()))
    return fit(terms.values.to_numpy(), owner, rows["toxic"].to_numpy().astype(float))


def toxicity(text: Column, model: Model) -> Column:
    """Probability that a text is toxic, 0 to 1; null counts as empty.

    The model has a fixed size, whatever it was trained on.
    """
    weights, factors = model.weights.astype(np.float32), model.factors.astype(np.float32)
    used = np.flatnonzero(weights)
    compact = (model.bias, used, weights[used], factors[used])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bias, used, weights, factors = compact
        full = Model(bias, np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, FACTORS), np.float32))
        full.weights[used], full.factors[used] = weights, factors
        for texts in batches:
            margins = [_margins(full, *_terms(part), len(part))[0] for part in _parts(texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(margins or [[]]), -30, 30))), index=texts.index)
    return score(text)
