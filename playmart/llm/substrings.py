"""Removal of repeated byte strings with merged Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from playmart.llm.scratch import stored
from playmart.llm.texthash import Texts, slices

#: Bytes of the gram that anchors a string: the one with the smallest hash in it.
GRAM = 24
#: Pieces are merged in batches of about this many bytes, from shards of SHARD bytes.
BATCH, SHARD = 200_000, 20_000
#: Pieces that share an anchor are cut into parts of at most this many strings.
BLOCK = 16
#: The strings of parts that share a core with more different ones than this are compared one by one.
CROWDED = 1_000
#: Rows for pieces: ``strings`` strings, the first beginning ``before`` bytes before the anchor's ``place``.
PIECES = "anchor long, content long, doc_id long, place int, before short, strings short, repeat boolean"
NULL_ID = -(1 << 63)


def _field(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def _listed(*columns: np.ndarray) -> pa.RecordBatch:
    """Pieces as rows of PIECES, from all its columns but the last.  Of equal ones only the
    first can be new; the rest are repeats, which any task may take."""
    order = np.lexsort((columns[3], columns[2], columns[1]))
    anchor, content, doc, place, before, strings = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = content[1:] != content[:-1]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeat = (doc != doc[head]) | (place != place[head])
    anchor = np.where(repeat, doc + place, anchor.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor), pa.array(content.view(np.int64)), pa.array(doc), pa.array(place.astype(np.int32)),
         pa.array(before.astype(np.int16)), pa.array(strings.astype(np.int16)), pa.array(repeat)],
        names=["anchor", "content", "doc_id", "place", "before", "strings", "repeat"])


def _pieces(length: int):
    """Cuts texts into pieces, each the union of neighbouring strings of ``length``
    bytes with one anchor.  Equal strings have equal anchors, so they can only
    lie in pieces with the same anchor gram."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, ids = Texts(batch.column(1)), _field(batch, "doc_id")
            n = len(texts.data)
            if n < length:
                continue
            grams = np.arange(n - GRAM + 1)
            hashes = texts.hashes(grams, grams + GRAM)
            # High half: hash, low half: place; the minimum is the leftmost smallest.
            least = (hashes & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
            width, reach = length - GRAM + 1, 1
            while 2 * reach <= width:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            if width > reach:
                least = np.minimum(least[:reach - width], least[width - reach:])
            anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), np.diff(texts.at))[:len(anchor)]
            whole = np.arange(len(anchor)) + length <= texts.at[owner + 1]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new & whole)
            stops = np.append(np.flatnonzero(new | ~whole), len(anchor))
            strings = stops[np.searchsorted(stops, first, "right")] - first
            content = texts.hashes(first, first + strings + length - 1)
            place = anchor[first]
            yield _listed(hashes[place], content, ids[owner[first]], place - texts.at[owner[first]], place - first, strings)
    return cut


def _parts(length: int, block: int):
    """Cuts pieces, which come with their bytes, into parts of up to ``block`` strings.

    A string belongs to a part by the place of its anchor in it, so equal strings lie in
    parts of the same kind.  All strings of a part share a core of ``length`` - ``block``
    + 1 bytes, which takes the anchor's role: parts with different cores have no string in common."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            texts = Texts(batch.column(4))
            doc, place, most, strings = [_field(batch, name).astype(np.int64) for name in ("doc_id", "place", "before", "strings")]
            least = most - strings + 1
            count = most // block - least // block + 1
            piece = np.repeat(np.arange(len(count)), count)
            low = (least[piece] // block + np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)) * block
            before, after = np.minimum(most[piece], low + block - 1), np.maximum(least[piece], low)
            anchor = texts.at[piece] + most[piece]
            core = texts.hashes(anchor - low, anchor - low + length - block + 1)
            content = texts.hashes(anchor - before, anchor - after + length)
            yield _listed(core, content, doc[piece], place[piece], before, before - after + 1)
    return cut


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces sorted by anchor, content and place: repeats of a whole piece, and
    the first of each content where an anchor has several contents (repeat = false)."""
    names = ["anchor", "content", "doc_id", "place", "before", "strings", "repeat"]
    kept = None   # the last first-of-its-content, whose anchor may go on
    paired = False

    def made(rows, repeat) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows[:6], np.full(len(rows[0]), repeat))], names=names)

    for batch in batches:
        rows = [_field(batch, name) for name in names]
        sure = rows[6].astype(bool)
        yield made([c[sure] for c in rows], True)
        rows = [c[~sure] for c in rows]
        if kept is not None:
            rows = [np.concatenate([a, b]) for a, b in zip(kept, rows)]
        if not len(rows[0]):
            continue
        anchor, content, doc, place = rows[:4]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc != doc[head]) | (place != place[head])
        yield made([c[later] for c in rows], True)
        firsts = [c[new] for c in rows]
        same = firsts[0][1:] == firsts[0][:-1]
        several = np.append(same, False) | np.insert(same, 0, paired)
        yield made([c[:-1][several[:-1]] for c in firsts], False)
        kept, paired = [c[-1:] for c in firsts], bool(several[-1])
    if kept is not None and paired:
        yield made(kept, False)


def _shard_transform(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of strings (each ending in symbol 0), and the
    place of each row's rotation, sorted by its first ``length`` symbols."""
    sizes = np.diff(at)
    begin, size = np.repeat(at[:-1], sizes), np.repeat(sizes, sizes)
    place = np.arange(len(data)) - begin
    # Eight symbols as one number settle most rows; whole rotations only the rest.
    key = np.zeros(len(data), np.uint64)
    for k in range(min(8, length)):
        key = key << np.uint64(8) | data[begin + (place + k) % size]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    tied = np.append(same, False) | np.insert(same, 0, False)
    rows = order[tied]
    rotations = np.empty((len(rows), length), np.uint8)
    for k in range(length):
        rotations[:, k] = data[begin[rows] + (place[rows] + k) % size[rows]]
    order[tied] = rows[np.argsort(rotations.view(f"S{length}")[:, 0])]
    return data[begin + (place - 1) % size][order], order


def repeated_strings(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``data`` the number of its group: places whose next
    ``length`` symbols are equal share one.  ``at``: where the strings, each
    ending in symbol 0, begin, and the end of the last.

    Each shard of strings gets a transform of its own.  The merge starts with one
    shard after the other and refines how they interleave: a stable sort of the
    rows by the two symbols before them orders them by two symbols more.  Two
    neighbours that this leaves with the same symbols and the same former group
    have a common prefix longer by two.  A row alone in its group leaves the merge,
    and with it the rows in front of it, whose longer prefixes are unique too.  After
    ``length`` symbols the groups are the repeated intervals; no suffix is sorted again.
    """
    cuts = [0, *(np.flatnonzero(np.diff(at[1:] // SHARD)) + 1).tolist(), len(at) - 1]
    before, places, steps = [], [], []
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            symbols, order = _shard_transform(data[at[a]:at[b]], at[a:b + 1] - at[a], length)
            before.append(symbols)
            places.append(order + at[a])
            # The row of the rotation that begins one symbol earlier.
            step = np.empty(len(order), np.int32)
            step[np.argsort(symbols, kind="stable")] = np.arange(at[a], at[b])
            steps.append(step)
    before, places, step = map(np.concatenate, (before, places, steps))
    double = before[step].astype(np.uint16) << 8 | before
    row, group = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.int32)
    for done in range(0, length, 2):
        one = length - done == 1
        symbols = before[row] if one else double[row]
        order = np.argsort(symbols, kind="stable")
        row, symbols, group = row[order], symbols[order], group[order]
        row = step[row] if one else step[step[row]]
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1])
        shared = ~(new[:-1] & new[1:])
        row, group = row[shared], np.cumsum(new[:-1], dtype=np.int32)[shared]
    out = -np.arange(1, len(data) + 1, dtype=np.int32)
    out[places[row]] = group
    return out


def _merged(length: int):
    """Repeats among pieces, which come sorted by anchor with their bytes."""
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        # Symbols 1 to 255 and 0 for the end: UTF-8 has no byte 255.
        data = np.frombuffer(b"\xff".join([r[3] for r in rows]) + b"\xff", np.uint8) + np.uint8(1)
        at = np.concatenate([[0], np.cumsum([len(r[3]) + 1 for r in rows])])
        group = repeated_strings(data, at, length)
        count = np.diff(at) - length
        piece = np.repeat(np.arange(len(rows)), count)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        doc = np.array([r[1] for r in rows], np.int64)[piece]
        start = np.array([r[2] for r in rows], np.int64)[piece] + within
        group = group[at[piece] + within]
        order = np.lexsort((start, doc, group))
        doc, start, group = doc[order], start[order], group[order]
        new = np.ones(len(order), bool)
        new[1:] = group[1:] != group[:-1]
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = np.flatnonzero((doc != doc[head]) | (start != start[head]))
        doc, start = doc[later], start[later]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        joint = np.ones(len(doc), bool)
        joint[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
        first = np.flatnonzero(joint)
        last = np.append(first[1:], len(doc))[:len(first)] - 1
        return pa.RecordBatch.from_arrays([pa.array(doc[first]), pa.array(start[first].astype(np.int32)),
                                           pa.array((start[last] - start[first] + 1).astype(np.int32))],
                                          names=["doc_id", "start", "strings"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size > BATCH and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield compare(rows)
    return merge


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Places (doc_id, start, strings) where ``strings`` byte strings of ``length`` in
    a row, from byte ``start`` on, also start earlier: in a document with a
    smaller doc_id, or further left in the same one.  Null ids come first.

    The edges of a passage that many documents share are many different pieces with one
    anchor.  Pieces are therefore cut into parts whose strings share nearly all of their
    bytes, and only different parts that share these are compared."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), "text")

    def sorted_out(pieces: DataFrame) -> DataFrame:
        return (pieces.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "place")
                .mapInArrow(_sorted_out, PIECES))

    def size(strings: str) -> Column:
        return F.col(strings) + F.lit(length - 1)

    found = stored(sorted_out(texts.mapInArrow(_pieces(length), PIECES)), "repeat-pieces")
    wanted = found.where("not repeat").groupBy("doc_id").agg(F.collect_list(F.struct("place", "before", "strings")).alias("pieces"))
    pieces = stored(texts.join(wanted, "doc_id").withColumn("bytes", F.col("text").cast("binary"))
                    .select("doc_id", F.explode("pieces").alias("p"), "bytes")
                    .select("doc_id", "p.*", F.substring("bytes", F.col("p.place") - F.col("p.before") + 1, size("p.strings")).alias("bytes"))
                    .where(F.octet_length("bytes") == size("strings")), "repeat-bytes")

    def with_bytes(parts: DataFrame) -> DataFrame:
        whole = pieces.select("doc_id", "place", F.col("before").alias("_before"), F.col("bytes").alias("_bytes"))
        return parts.join(whole, ["doc_id", "place"]).select(
            "anchor", "doc_id", "place", "before", "strings", F.substring("_bytes", F.col("_before") - F.col("before") + 1, size("strings")).alias("bytes"))

    parts = stored(sorted_out(pieces.mapInArrow(_parts(length, BLOCK), PIECES)), "repeat-parts")
    repeats, different = found.where("repeat").unionByName(parts.where("repeat")), parts.where("not repeat")
    crowded = stored(different.groupBy("anchor").agg(F.count("*").alias("parts"))
                     .where(F.col("parts") > CROWDED).select("anchor"), "repeat-crowded")
    if not crowded.isEmpty():
        single = with_bytes(different.join(crowded, "anchor", "left_semi")).drop("anchor").mapInArrow(_parts(length, 1), PIECES)
        repeats = repeats.unionByName(sorted_out(single).where("repeat"))
        different = different.join(crowded, "anchor", "left_anti")
    start = (F.col("place") - F.col("before")).alias("start")
    compared = (with_bytes(different).select("anchor", "doc_id", start, "bytes").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_merged(length), "doc_id long, start int, strings int"))
    return repeats.select("doc_id", start, F.col("strings").cast("int")).unionByName(compared)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the text's UTF-8 bytes without those
    covered by a repeated string (see ``repeated_spans``).

    Returns doc_id, n_bytes, spans (the maximal removed runs: start and end byte)
    and kept, the remaining bytes, which may begin or end inside a character.
    Null texts are empty.  Rows that repeat a doc_id and text are one document;
    rows of one doc_id must not differ in text.  An empty table gives an empty result.
    """
    spans = repeated_spans(docs, length).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("strings") + length - 1).alias("end")))).alias("_covered"))
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    joined = keyed.join(spans, F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)) == F.col("_doc"), "left")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, left = [], []
            for data, covered in zip(batch.column(1), batch.column(2)):
                data, joint = data.as_buffer(), []
                for span in covered.as_py() or []:
                    if joint and span["start"] <= joint[-1]["end"]:
                        joint[-1]["end"] = max(joint[-1]["end"], span["end"])
                    else:
                        joint.append(span)
                edges = [0, *[x for run in joint for x in (run["start"], run["end"])], len(data)]
                runs.append(joint)
                left.append(b"".join(data[a:b].to_pybytes() for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x.as_buffer()) for x in batch.column(1)], pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(left, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    return joined.select("doc_id", "bytes", "_covered").mapInArrow(
        strip, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
