"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, IntegerType, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space too long for the splitter, which keeps a state per character.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: A task packs about this many tokens at a time, which bounds its memory.
CHUNK_TOKENS = 8_000_000
#: Rows of results per Arrow batch.
BATCH = 4_000


def best_two_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of at most ``size`` holding every item (0 < length <= size) once.

    A bin takes the largest item that still fits until none does.  Then its
    smallest item makes way for the two unpacked ones that fit the gap so
    widened most tightly, as long as that fills the bin further.
    """
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    for item in np.argsort(lengths, kind="stable")[::-1]:
        waiting[lengths[item]].append(int(item))
    # Lengths still waiting, as bits; in ``mirrored`` bit size - n stands for n.
    present = sum(1 << n for n, items in enumerate(waiting) if items)
    mirrored = sum(1 << (size - n) for n, items in enumerate(waiting) if items)

    def take(n: int) -> int:
        nonlocal present, mirrored
        item = waiting[n].pop()
        if not waiting[n]:
            present ^= 1 << n
            mirrored ^= 1 << (size - n)
        return item

    def tightest_pair(low: int, gap: int) -> tuple[int, int] | None:
        for total in range(gap, low, -1):
            pairs = present & (mirrored >> (size - total))
            while pairs:
                n = pairs.bit_length() - 1
                if 2 * n != total or len(waiting[n]) > 1:
                    return n, total - n
                pairs ^= 1 << n
        return None

    bins = []
    while present:
        chosen, gap = [], size
        while fits := present & ((2 << gap) - 1):
            n = fits.bit_length() - 1
            chosen.append(take(n))
            gap -= n
        while gap and present:
            last = int(lengths[chosen[-1]])
            pair = tightest_pair(last, gap + last)
            if pair is None:
                break
            first, second = take(pair[0]), take(pair[1])
            waiting_again = chosen.pop()
            waiting[last].append(waiting_again)
            present |= 1 << last
            mirrored |= 1 << (size - last)
            chosen += [first, second]
            gap += last - sum(pair)
            chosen.sort(key=lambda item: -lengths[item])
        bins.append(chosen)
    return bins


def token_ids(encoding, text: str) -> list[int]:
    """Ids of ``text``; long runs of white space are cut out by the pattern's own rule.

    A run is one piece, without its last character where a word or sign follows."""
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(encoding.special_tokens_set), end):
            end -= 1
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text) and their places in sequences of ``size``.

    Texts are encoded with the byte-pair ranks in ``ranks_path`` (a .tiktoken
    file) and the added tokens of the tokenizer's .json file beside it, whose
    strings become their single ids.  ``end_id`` follows each text.  Documents
    longer than ``size`` are cut into pieces of that length, the first of which may
    be shorter.  Each task packs its own documents by ``best_two_fit``, so nothing
    is shuffled.

    Returns per piece doc_id, piece, start (its document's tokens before it),
    length, ids (little-endian unsigned 32-bit), sequence_id and offset.  Null
    and empty texts are the end id alone.  Repeated rows are packed each.  An
    empty table gives an empty result.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    schema = StructType([docs.schema["doc_id"]]).add("piece", IntegerType()).add("start", LongType()).add(
        "length", LongType()).add("ids", BinaryType()).add("sequence_id", LongType()).add("offset", LongType())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines())
        encoding = tiktoken.Encoding("pack", pat_str=SPLIT_PATTERN, special_tokens=added,
                                     mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        base, used = TaskContext.get().partitionId() << 40, 0
        pieces: list[tuple] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal pieces, tokens, used
            lengths = np.array([len(piece[3]) // 4 for piece in pieces], np.int64)
            rows = []
            for chosen in best_two_fit(lengths, size):
                offset = 0
                for item in chosen:
                    rows.append((*pieces[item][:3], int(lengths[item]), pieces[item][3], base + used, offset))
                    offset += int(lengths[item])
                used += 1
                if len(rows) >= BATCH:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
            pieces, tokens = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [doc_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

        doc_type = None
        for batch in batches:
            doc_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), end_id], "<u4")
                first = (len(ids) - 1) % size + 1
                starts = [0, *range(first, len(ids), size)]
                for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    pieces.append((doc.as_py(), k, start, ids[start:end].tobytes()))
                tokens += len(ids)
                if tokens >= CHUNK_TOKENS:
                    yield from flush()
        yield from flush()

    return docs.select("doc_id", "text").mapInArrow(packed, schema)
