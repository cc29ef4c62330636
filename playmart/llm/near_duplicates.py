"""Near-duplicate documents by a chosen-path similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from playmart.llm.components import connected_components
from playmart.llm.scratch import stored
from playmart.llm.texthash import Texts, mixed, slices

#: Minwise values per document; their agreement estimates similarity to +-0.035.
LANES = 128
#: Independent trees.  A pair at the threshold meets in a leaf of a shallow tree
#: with a chance of over 0.8, so ten trees miss fewer than one in a million.
TREES = 10
#: Nodes of up to this many documents are compared exhaustively, others branch.
LEAF = 1_000
#: Levels before the members of a still larger node become candidates outright.
DEPTH = 8
#: Members of a large node that share this much of their lanes with its first one, on
#: average, are candidates at once: branching would only copy them without parting them.
DENSE = 0.5
#: Candidates are confirmed in tiles of at most this many documents and shingles.
TILE_DOCUMENTS, TILE_SHINGLES = 2_000, 2_000_000

#: Rows in an Arrow batch that a task returns.
BATCH_ROWS = 5_000

_LANE_SEEDS = mixed(np.arange(1, LANES + 1, dtype=np.uint64)) | np.uint64(1)


def _minwise(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text and lane the smallest of its shingles' hashes; all texts need one."""
    out = np.empty((len(at) - 1, LANES), np.uint32)
    if len(at) > 1:
        for lane, seed in enumerate(_LANE_SEEDS):
            out[:, lane] = np.minimum.reduceat((hashes * seed) >> np.uint64(32), at[:-1])
    return out


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """A binary column of equally long values as a matrix."""
    data = Texts(column).data
    return np.frombuffer(data.tobytes(), kind).reshape(len(column), -1) if len(column) else np.zeros((0, LANES), kind)


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two 64-bit sums that identify the shingle set, minwise values."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, at = Texts(_column(batch, "text")).shingles(words)
            n, one, two = (np.zeros(len(batch), t) for t in (np.int64, np.uint64, np.uint64))
            for k, (start, end) in enumerate(zip(at, at[1:])):
                own = np.unique(hashes[start:end])
                n[k], one[k], two[k] = len(own), own.sum(dtype=np.uint64), mixed(own).sum(dtype=np.uint64)
            full = np.diff(at) > 0
            values = np.zeros((len(batch), LANES), np.uint32)
            values[full] = _minwise(hashes, np.append(at[:-1][full], at[-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(one.view(np.int64)),
                                              pa.array(two.view(np.int64)), _binary(values)],
                                             names=["doc_id", "n_shingles", "one", "two", "minwise"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, one long, two long, minwise binary")


def _branches(members: DataFrame, second: float) -> DataFrame:
    """Children of the nodes that ``members`` (paths, doc_id, minwise) are in.

    A node picks one lane, and with chance ``second`` another, from its path
    alone; members with the same minwise token there share a child.  With
    1 / similarity children a pair at the threshold keeps meeting, level by level.
    """
    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = _column(batch, "paths")
            member, path = paths.value_parent_indices().to_numpy(), paths.flatten().to_numpy().view(np.uint64)
            values, ids = _rows(_column(batch, "minwise"), np.uint32), _column(batch, "doc_id").to_numpy()
            lanes = (values & 255).astype(np.uint8)
            for child in range(2):
                dice = mixed(path + np.uint64(child + 1))
                chosen = np.flatnonzero((child == 0) | (dice >> np.uint64(40) < int(second * (1 << 24))))
                for rows in np.array_split(chosen, len(chosen) // BATCH_ROWS + 1):
                    lane = (dice[rows] % np.uint64(LANES)).astype(np.int64)
                    token = values[member[rows], lane].astype(np.uint64) * np.uint64(LANES) + lane.astype(np.uint64)
                    below = mixed(mixed(path[rows]) + token)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(below.view(np.int64)), pa.array(ids[member[rows]]), _binary(lanes[member[rows]])],
                        names=["path", "doc_id", "lanes"])
    return members.select("paths", "doc_id", "minwise").mapInArrow(branch, "path long, doc_id long, lanes binary")


def _least_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n items reaches over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _alike(lanes: np.ndarray, run: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one run whose lanes agree in a share of at least ``least``."""
    found_a, found_b = [], []
    left = np.arange(len(run))
    for step in range(1, len(run)):
        left = left[left + step < len(run)]
        left = left[run[left] == run[left + step]]
        if not len(left):
            break
        for part in np.array_split(left, len(left) // 50_000 + 1):
            same = (lanes[part] == lanes[part + step]).mean(1) >= least
            found_a.append(part[same])
            found_b.append(part[same] + step)
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return join(found_a), join(found_b)


def _compared(nodes: DataFrame, least: float) -> DataFrame:
    """Exhaustive comparison inside small nodes.

    Returns links (a, b) that connect what looks alike in a node, with null path.
    Members of larger nodes come back with their path, linked to its first member,
    and the share of lanes in which they agree with it.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda path, a, b, share: pa.RecordBatch.from_arrays([path, pa.array(a), pa.array(b), share], names=["path", "a", "b", "share"])
        empty = np.zeros(0, np.int64)
        kept = (empty, empty, np.zeros((0, LANES), np.uint8))
        large = None  # path, first member and its lanes of a large node that goes on

        def passed(path, ids, lanes, last):
            """Works off all nodes but the last, which may go on in the next batch."""
            nonlocal kept, large
            starts = np.flatnonzero(np.diff(path, prepend=path[0] - 1 if len(path) else 0)) if len(path) else empty
            sizes = np.diff(np.append(starts, len(path)))
            big = sizes > LEAF
            if large and len(path) and path[0] == large[0]:
                big[0] = True
            first, pivots = ids[starts], lanes[starts]
            if large and len(path) and path[0] == large[0]:
                first[0], pivots[0] = large[1:]
            held = len(path) if last or not len(starts) or big[-1] else starts[-1]
            large = (path[-1], first[-1], pivots[-1]) if len(path) and big[-1] else None
            kept = (path[held:], ids[held:], lanes[held:])
            in_big = np.repeat(big, sizes)[:held]
            if in_big.any():
                rows = np.flatnonzero(in_big)
                node = np.repeat(np.arange(len(starts)), sizes)[rows]
                share = (lanes[rows] == pivots[node]).mean(1, dtype=np.float32)
                yield out(pa.array(path[rows]), ids[rows], first[node], pa.array(share))
            rows = np.flatnonzero(~in_big)
            if len(rows):
                a, b = _alike(lanes[rows], path[rows], least)
                label = _least_labels(len(rows), a, b)
                moved = np.flatnonzero(label != np.arange(len(rows)))
                yield out(pa.nulls(len(moved), pa.int64()), ids[rows][moved], ids[rows][label[moved]], pa.nulls(len(moved), pa.float32()))

        for batch in batches:
            new = (_column(batch, "path").to_numpy(), _column(batch, "doc_id").to_numpy(), _rows(_column(batch, "lanes"), np.uint8))
            yield from passed(*[np.concatenate(x) for x in zip(kept, new)], last=False)
        yield from passed(*kept, last=True)

    return (nodes.repartition("path").sortWithinPartitions("path", "doc_id")
            .mapInArrow(compare, "path long, a long, b long, share float"))


def _confirmed(tiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of a tile whose full shingle sets are alike.

    Each document is compared with those that no link has reached yet, so a tile
    returns fewer links than documents.
    """
    def links(ids: list[int], texts: list[str]) -> Iterator[tuple[int, int]]:
        if len(ids) < 2:
            return
        sets = []
        for part in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])]):
            hashes, at = Texts(part.column(0)).shingles(words)
            sets += [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
        sizes = np.array([len(s) for s in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(codes, np.cumsum(sizes)[:-1])
        marks = np.zeros(len(distinct), np.uint8)
        left, reached = np.arange(len(ids)), []
        while len(left):
            if not reached:
                reached, codes, left = [left[0]], codes[sizes[left[0]]:], left[1:]
            a = reached.pop()
            if not len(left):
                break
            marks[own[a]] = 1
            common = np.add.reduceat(marks[codes], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            marks[own[a]] = 0
            alike = 100 * common >= percent * (sizes[a] + sizes[left] - common)
            if alike.any():
                found = left[alike]
                yield from ((ids[a], ids[b]) for b in found)
                reached += found.tolist()
                codes = codes[np.repeat(~alike, sizes[left])]
                left = left[~alike]

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, texts, found = None, [], [], []
        for batch in batches:
            for key, doc, text in zip(_column(batch, "tile").to_pylist(), _column(batch, "doc_id").to_pylist(), _column(batch, "text")):
                if key != tile:
                    found += links(ids, texts)
                    tile, ids, texts = key, [], []
                ids.append(doc)
                texts.append(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
            found = []
        found += links(ids, texts)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Documents are linked when their sets of ``words``-word shingles (A-Z
    lower-cased) have at least ``percent`` hundredths of their union in common.
    component_id is the smallest doc_id reachable over links, kept tells whether
    it is the row's own.  A text of fewer words is one shingle; null and empty
    texts have none and are linked with nothing.

    Documents with equal sets are represented by one of them.  Trees branch the
    representatives by minwise tokens down to small nodes, which are compared
    exhaustively; what looks alike there is confirmed on whole texts.  Large nodes
    of documents that are mostly alike are not branched further.  Very large
    groups are confirmed in tiles, so that no task holds a whole group.

    Rows of one doc_id count as one document.  Rows without a doc_id have a null
    component and are kept.  An empty table gives an empty result.
    """
    known = stored(sketches(docs, words), "near-sketches")
    usable = known.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("one", "two").agg(F.min(F.struct("doc_id", "n_shingles", "minwise")).alias("first"))
    members = stored(classes.select("one", "two", "first.*"), "near-classes")
    least = percent / 100 - 0.16
    nodes = _branches(members.withColumn("paths", F.array(*[F.lit(t).cast("long") for t in range(TREES)])), 100 / percent - 1)
    candidates = None
    for depth in range(DEPTH):
        compared = stored(_compared(nodes, least), "near-nodes")
        large = compared.where("path is not null")
        dense = stored(large.groupBy("path").agg(F.avg("share").alias("share"))
                       .where(F.col("share") >= (DENSE if depth < DEPTH - 1 else 0)).select("path"), "near-dense")
        links = compared.where("path is null").unionByName(large.join(dense, "path", "left_semi")).where("a <> b").select("a", "b")
        candidates = links if candidates is None else candidates.unionByName(links)
        large = large.join(dense, "path", "left_anti")
        if large.isEmpty():
            break
        nodes = _branches(large.select(F.array("path").alias("paths"), F.col("a").alias("doc_id")).join(members.select("doc_id", "minwise"), "doc_id"), 100 / percent - 1)

    groups = stored(connected_components(candidates).join(members.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "near-groups")
    parts = groups.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / TILE_DOCUMENTS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    tiled = (groups.join(stored(parts, "near-parts"), "root").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.col("node").alias("doc_id"), F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("tile")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    roots = connected_components(_confirmed(texts.join(tiled, "doc_id"), words, percent))

    own = known.drop("minwise").join(members.select("one", "two", F.col("doc_id").alias("node")), ["one", "two"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).otherwise(F.col("doc_id"))
    return (own.join(roots, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
