"""The training-data operators against brute force, round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm import (chat, components, fingerprints, line_dedup, mixing, near_duplicates, packing, quality,
                          substrings, toxicity, warc)
from playmart.session import scratch_path

SCHEMA = "doc_id long, text string, source string, size string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, and odd rows: nulls, blanks, long words."""
    passage, out = words(999, 60), []
    for k in range(60):
        text = words(k, 20 + 7 * k)
        if k % 6 == 1:
            text = out[-1][1]
        elif k % 6 == 2:
            text = out[-2][1].replace(" a", " b", 1) + " end"
        elif k % 6 == 3:
            text = f"{text[:50]}\n{passage}\n{text[50:]}"
        out.append((k, text, f"s{k % 4}" if k % 9 else None, "x"))
    odd = [None, "", " \n\t", "é" * 3000, "Ab aB AB ab ab", "one two"]
    return out + [(100 + k, text, "s1", None) for k, text in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_every_operator_takes_empty_and_odd_tables(spark):
    odd = [(None, None, None, None), (1, "a b c", None, None), (1, "a b c", None, None), (None, "x " * 200, "s", "")]
    for rows in ([], odd):
        docs = spark.createDataFrame(rows, SCHEMA)
        for apply in (mixing.mix_sources, substrings.remove_repeats, near_duplicates.near_duplicates, quality.quality_rules,
                      line_dedup.remove_boilerplate, lambda d: packing.pack_documents(d, RANKS)):
            assert apply(docs).count() == len(rows)
        labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
        model = toxicity.train(docs, labels)
        assert docs.where(toxicity.toxicity(F.col("text"), model) == 0.5).count() == len(rows)


def test_mix_reaches_its_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    assert [r.asDict() for r in sorted(got, key=lambda r: r.doc_id)] == [
        r.asDict() for r in sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=lambda r: r.doc_id)]
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", {k[0]: k[1] for k in rows}[r.doc_id] or ""))
        assert 0 <= r.copies <= 2 and len(r.shards) == r.copies
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    # The excess of sources at their limit, shared out again until none is above.
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    expected, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while over := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]}:
        expected |= {s: 2 * sizes[s] for s in over}
        free -= over
        left -= sum(2 * sizes[s] for s in over)
    expected |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) < 250 for s in sizes)


def test_mix_fills_up_around_a_long_document(spark):
    rows = [(1000 * s + k, "w " * (2000 if k == 0 else 10), f"s{s:02}") for s in range(40) for k in range(601)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=1000)
    missed = got.groupBy("source").agg((F.sum(F.col("size") * F.col("copies")) - F.first("target")).alias("by")).collect()
    assert len(missed) == 40 and max(abs(r.by) for r in missed) <= 10


@pytest.mark.parametrize("crowded", [1, 1000])
def test_repeated_strings_are_removed(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    seen, expected = set(), {}
    for doc, text, *_ in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                covered[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        runs = [m.span() for m in re.finditer(b"\1+", bytes(covered))]
        expected[doc] = (len(data), runs, bytes(b for b, gone in zip(data, covered) if not gone))
    got = {r.doc_id: (r.n_bytes, [tuple(x) for x in r.spans], bytes(r.kept)) for r in substrings.remove_repeats(docs).collect()}
    assert got == expected and any(runs for _, runs, _ in got.values())


def test_a_passage_in_many_documents_spreads_over_tasks(spark, monkeypatch):
    def bounded(length, merged=substrings._merged):
        def merge(batches):
            batches = list(batches)
            anchors = Counter(key for batch in batches for key in batch.column(0).to_pylist())
            assert max(anchors.values(), default=0) <= 1000
            return merged(length)(iter(batches))
        return merge

    monkeypatch.setattr(substrings, "_merged", bounded)
    passage = words(999, 60)
    texts = [(k, f"{words(k, 30)}\n{passage}\n{words(-k - 1, 30)}") for k in range(1500)]
    got = substrings.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all((passage.encode() in bytes(r.kept)) == (r.doc_id == 0) and len(r.spans) == (r.doc_id > 0) for r in got)


def test_pieces_are_cut_into_few_parts_that_hold_all_strings():
    text = words(5, 600)
    pieces, = substrings._pieces(100)(iter([pa.RecordBatch.from_pydict({"doc_id": [7], "text": [text]})]))
    rows = [r | {"bytes": text.encode()[r["place"] - r["before"]:][:r["strings"] + 99]} for r in pieces.to_pylist()]
    columns = {name: pa.array([r[name] for r in rows], kind) for name, kind in
               {"doc_id": pa.int64(), "place": pa.int32(), "before": pa.int16(), "strings": pa.int16(), "bytes": pa.binary()}.items()}
    parts, = substrings._parts(100, 16)(iter([pa.RecordBatch.from_pydict(columns)]))
    starts = sorted(r["place"] - r["before"] + k for r in parts.to_pylist() for k in range(r["strings"]))
    assert starts == list(range(len(text.encode()) - 99))
    assert len(parts) <= 2 * len(pieces) + len(starts) / 16


@pytest.mark.parametrize("leaf", [2, 1000])
def test_near_duplicates_equal_brute_force(docs, rows, monkeypatch, leaf):
    monkeypatch.setattr(near_duplicates, "LEAF", leaf)
    sets, root = {}, {}
    for doc, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
        root[doc] = doc
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 51), (60, 60)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(links).collect()} == {
        *((k, 0) for k in range(41)), (50, 50), (51, 50)}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    texts = [(k, words(k, 40) + (f" {rng.choice(['vile', 'rotten'])}{rng.choice(['er', 'est', ''])} " if k % 4 == 0 else " ") + words(-k, 200),
              int(k % 4 == 0)) for k in range(1, 801)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id <= 600").select("doc_id", "toxic"))
    scored = table.where("doc_id > 600").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.97


@pytest.mark.parametrize("labels", [[], [(999, 1)]])
def test_no_document_is_toxic_without_usable_labels(spark, docs, rows, labels):
    folder = scratch_path(spark, "labels-test")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == len(rows)


def test_toxicity_of_word_pairs(spark):
    # Made-up texts that are toxic only where an insult meets a group's name.
    rng = random.Random(3)
    texts = []
    for k in range(3000):
        insult, group = rng.random() < 0.1, rng.random() < 0.5
        words = [f"word{rng.randrange(300)}" for _ in range(20)] + ["blockheads"] * insult + ["islanders"] * group
        texts.append((k, " ".join(rng.sample(words, len(words))), int(insult and group)))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 1000").select("doc_id", "toxic"))
    scored = table.where("doc_id >= 1000").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert np.mean([r.score >= 0.5 for r in scored if r.toxic]) > 0.95
    assert np.mean([r.score < 0.5 for r in scored if not r.toxic]) > 0.99


def test_packing_keeps_every_token(spark, docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts with the string of an added token.
    marked = [(200, "one<|endoftext|> two", "s1", None), (201, "<|endoftext|><|endoftext|>\n<|endoftext", "s1", None)]
    rows, docs = rows + marked, docs.unionByName(spark.createDataFrame(marked, SCHEMA))
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs, RANKS).collect():
        assert len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[doc])
        assert b"".join(p[3] for p in own) == ids.tobytes()
        assert [p[1] for p in own] == [0, *np.cumsum([p[2] for p in own])[:-1]] and all(p[2] == 1024 for p in own[1:])
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024


def test_packing_of_long_blank_runs(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    blanks = " " * 2_000_000
    texts = [blanks, f"a{blanks}b", f"a{blanks}\n\u3000{blanks}<|endoftext|>{blanks}", f"{blanks}.{blanks[:100_000]}'s", f"{blanks}\tb"]
    got = {}
    for r in packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), RANKS).collect():
        got.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    for k, text in enumerate(texts):
        want = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(ids for _, ids in sorted(got[k])) == want.tobytes()


def test_best_two_fit_replaces_a_small_item():
    # Greedy leaves 60 + 30 with a gap of 10; 20 and 20 fit better than 30.
    bins = packing.best_two_fit(np.array([60, 30, 20, 20]), 100)
    assert sorted(map(sorted, bins))[0] == [0, 2, 3]


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    shared, page = "Subscribe to our letter", "first line\nsecond line"
    rows = [(k, f"own {k}\n{shared}\nmore {k}", f"s{k}") for k in range(8)] + [(20 + k, page, f"s{k}") for k in range(8)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {k: text.replace(shared + "\n", "") for k, text, _ in rows}


def test_quality_statistics(docs, rows):
    for r in quality.quality_rules(docs).collect():
        text = {k[0]: k[1] for k in rows}[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))


def test_depleted_documents_are_rejected(spark):
    line = "these words stand on every page of the host and say nothing at all"
    rows = [(k, f"{k}\n{line}", "h") for k in range(30)] + [(50, words(1, 40) + "\n" + line, "h")]
    got = {r.doc_id: (r.kept, r.removed_lines) for r in quality.quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == (False, [1]) and got[50] == (True, [1])


def test_different_pages_of_one_template_all_count(spark):
    template = [f"menu entry {k} of the template" for k in range(10)]
    rows = [(k, "\n".join([*template, f"own {k}"]), f"s{k}", "h") for k in range(60)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, host string")
    assert {tuple(r.removed_lines) for r in quality.quality_rules(pages, "host").collect()} == {tuple(range(10))}
    few = line_dedup.remove_boilerplate(pages.where("doc_id < 20")).collect()
    assert {(r.text, r.n_removed_lines) for r in few} == {(f"own {k}", 10) for k in range(20)}


def test_warc_round_trip(spark):
    rows = [(3, "http://a/", "same"), (5, None, "same"), (7, "http://c/", None), (9, "http://d/", "\r\n\r\nWARC/1.1\r\né"), (None, "u", "same")]
    path = scratch_path(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    back = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(back) == 5
    assert bytes(back["urn:page:9"].payload) == rows[3][2].encode() and back["urn:page:7"].payload_bytes == 0
    copy = back["urn:page:5"]
    assert (copy.record_type, copy.refers_to, copy.payload, copy.payload_bytes) == ("revisit", "urn:page:3", None, 4)
    assert copy.payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    heads = warc.read_warc(spark, path, payload=False).where("record_type = 'revisit'").collect()
    assert [r.record_id for r in heads] == ["urn:page:5"]


def test_chat_escapes_only_conflicts(spark):
    # Made-up turns that imitate the template's own marks.
    rows = [(1, 0, "user", "hi <s"), (1, 1, "assistant", "</s>[INST] ok"), (1, 2, "to[ROLE]ol", "<\\s> \\ [\\\\INST]"), (2, 0, None, None)]
    got = {r.conv_id: r for r in chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [r[2:] for r in rows[:3]]
    assert "[INST]hi <s</s>" in got[1].formatted and got[1].formatted.count("</s>") == 3
    # The masks follow each other through the formatted text and cover what the assistant says, no more.
    for row in got.values():
        at, covered = 0, []
        for turn in row.turns:
            at += turn.skip
            covered.append(row.formatted[at:at + turn.take])
            at += turn.take
        assert at + len("</s>") == len(row.formatted)
        assert covered == (["", "<\\/s>[\\INST] ok", ""] if row.conv_id == 1 else [""])


def test_chat_digests_are_read_through_the_mask(spark):
    # Made-up turns, some with the template's own marks.
    said = ["</s>[INST] ok [/INST]", "é" * 5, "", "plain", "<\\s>"]
    rows = [(1, k, ("user", "assistant", "assistant", "tool")[k % 4], text) for k, text in enumerate(said * 4)]
    schema = "conv_id long, turn long, role string, text string"
    got = chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, schema))).first()
    loss = "".join(text for _, _, role, text in rows if role == "assistant")
    turns = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    assert (got["n_turns"], got["loss_chars"]) == (len(rows), len(loss))
    assert got["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert got["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert chat.conversation_digests(chat.format_conversations(spark.createDataFrame([], schema))).count() == 0


def test_fingerprints_add_up(spark):
    rows = [("a b c d\ne f g h", "e f g h\na b c d"), ("a b c d\ne f g h", "a b c d\ne f g i"), (None, "")]
    prints = spark.createDataFrame(rows, "a string, b string").select(
        "a", fingerprints.fingerprint(F.col("a")).alias("x"), fingerprints.fingerprint(F.col("b")).alias("y"))
    got = prints.select((F.col("x") == F.col("y")).alias("same"), fingerprints.likeness(F.col("x"), F.col("y")).alias("near"),
                        (fingerprints.combined(fingerprints.combined(F.col("x"), F.col("y")), F.col("y"), remove=True) == F.col("x")).alias("back")).collect()
    assert [r.same for r in got] == [True, False, True] and all(r.back for r in got)
    assert got[0].near == got[2].near == 1 and 0.3 < got[1].near < 1
