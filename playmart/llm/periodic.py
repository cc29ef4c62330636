"""Periodic runs: stretches of text that repeat a few words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run holds its period at least this often, and at least so many words.
PERIODS, SHORTEST = 4, 6
#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 4 << 20


def repetitive_segments(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """The places of ``words`` that may lie in runs, as stretches of neighbouring places.

    ``words`` are codes and ``text`` the number of the text each stands in.  A
    word found fewer than PERIODS times in its segment is in no run and splits
    it; the parts are examined again until no word goes.
    """
    done, at, segment = [], np.arange(len(words)), text
    while len(at):
        _, which, count = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        keep = count[which] >= PERIODS
        first = np.flatnonzero(np.diff(segment, prepend=segment[0] - 1))
        whole = np.logical_and.reduceat(keep, first)
        lengths = np.diff(first, append=len(at))
        done += [at[i:i + n] for i, n in zip(first[whole], lengths[whole]) if n >= SHORTEST]
        keep &= np.repeat(~whole & (lengths >= SHORTEST), lengths)
        at, before = at[keep], segment[keep]
        segment = np.cumsum((np.diff(at, prepend=-2) > 1) | (np.diff(before, prepend=-1) != 0))
    return done


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many words from the start on are equal in ``a`` and ``b``."""
    at, step = 0, 64
    while at < len(a):
        differs = a[at:at + step] != b[at:at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return len(a)


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run in a segment.

    A run of period q holds three whole periods from some multiple of q on, so
    each lag is tested at its multiples only: n log n tests in all.
    """
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // PERIODS + 1):
        at = np.arange(0, len(words) - 3 * q + 1, q)
        for k in (0, q - 1, q // 2, q, 2 * q - 1):
            at = at[words[at + k] == words[at + k + q]]
        end = 0
        if len(at) and found:
            # Places inside a run whose period divides the lag would only find that run again.
            known = np.array(sorted((s, e, p) for (s, e), p in found.items() if q % p == 0)).reshape(-1, 3)
            if len(known):
                reach = np.concatenate([[0], np.maximum.accumulate(known[:, 1])])
                at = at[reach[np.searchsorted(known[:, 0], at, "right")] < at + 3 * q]
        for start in at.tolist():
            if start + q <= end:
                continue
            back = _alike(words[:start][::-1], words[q:start + q][::-1])
            end = start + q + _alike(words[start:-q], words[start + q:])
            if end - start + back >= max(SHORTEST, PERIODS * q):
                found.setdefault((start - back, end), q)
        if (0, len(words)) in found:
            break  # what else repeats in here has a shorter period
    return [(start, end, q) for (start, end), q in found.items()]


def text_runs(texts: list[bytes]) -> tuple[list[list[bytes]], list[list[tuple[int, int, int]]]]:
    """The words of each text and its runs (start, length, period), by start, then period."""
    words = [text.split() for text in texts]  # bytes split at ASCII white space only
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    first = np.cumsum([0, *map(len, words)])
    if first[-1]:
        codes = pa.array([word for text in words for word in text], pa.large_binary()).dictionary_encode().indices
        codes = np.asarray(codes, np.int64)
        for places in repetitive_segments(codes, np.repeat(np.arange(len(texts)), np.diff(first))):
            text = int(np.searchsorted(first, places[0], "right")) - 1
            base = int(places[0] - first[text])
            runs[text] += [(base + start, end - start, q) for start, end, q in segment_runs(codes[places])]
    return words, [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Finds every periodic run of each text and cuts it back to its first period.

    A run is a longest stretch of words in which words ``period`` apart are
    equal, with no shorter period, of at least PERIODS periods and SHORTEST
    words.  Words are what white space separates.

    Returns per row of ``docs`` (doc_id, text) doc_id, ``runs`` (start, length
    and period in words, by start, then period) and ``collapsed``: the words
    that no run holds after its first period, joined by one blank.  Null, empty
    and blank texts have no runs and collapse to the empty text.  Repeated rows
    each get a row.  An empty table gives an empty result.  Other columns of
    ``docs`` are not read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])
            slices = np.cumsum(sizes) // SLICE_BYTES
            edges = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
            for begin, end in zip(edges, edges[1:]):
                words, runs = text_runs(texts[begin:end].to_pylist())
                collapsed = []
                for own, found in zip(words, runs):
                    if found:
                        keep = np.ones(len(own), bool)
                        for start, length, q in found:
                            keep[start + q:start + length] = False
                        own = [own[k] for k in np.flatnonzero(keep)]
                    collapsed.append(b" ".join(own))
                rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], pa.array(rows, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
