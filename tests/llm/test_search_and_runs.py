"""Resampling, benchmark leaks and periodic runs against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from playmart.llm import decontamination, jobs, periodic, resampling

SCHEMA = "doc_id long, text string, source string, n_words string"
ODD = [(None, None, None, "x"), (None, "", None, None), (900, " \n\t .", "s", None), (901, "one two", "s", None), (901, "one two", "s", None),
       (902, "É é Éa " * 9, "s", None), (903, "x" * 70_000 + " " * 70_000 + "y\x00z", "s", None), (904, "go " * 5_000, "s", None)]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["", "A", "é", ","]) for _ in range(n)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


@pytest.fixture(scope="module")
def items():
    """Items long and short, one repeated, one without words."""
    return [(k, " ".join(prose(500 + k, 6 + 4 * k))) for k in range(6)] + [
        (10, "one two"), (10, "one two"), (11, "..."), (12, None), (None, " ".join(prose(505, 26)))]


@pytest.fixture(scope="module")
def rows(items):
    """Prose, some with an item or a part of one inside, and odd rows."""
    out = []
    for k in range(60):
        body = prose(k, 15 + 9 * k % 200)
        if k % 3 == 0:
            part = prose(500 + k % 6, 6 + 4 * (k % 6))
            body[5:5] = part if k % 2 else part[:9] + ["new"] + part[9:]
        out.append((k, " ".join(body), "s", "x"))
    return out + ODD


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_empty_and_odd_tables(spark):
    bench = "item_id long, text string"
    for rows in ([], ODD):
        docs = spark.createDataFrame(rows, SCHEMA)
        for items in ([], [(None, None)], [(1, "one two")]):
            target = spark.createDataFrame(items, bench)
            assert resampling.resample(docs, target).count() == len(rows)
            assert decontamination.contamination(docs, target).count() == len(rows)
        assert jobs.run_digests(periodic.collapse_runs(docs)).count() == len(rows)


def test_resampling_draws_the_highest_scores(spark, rows, items):
    got = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"),
                              percent=30, buckets=50, longest=2)
    runs = lambda text: [" ".join(w[i:i + n]) for w in [words(text)] for n in (1, 2) for i in range(len(w) - n + 1)]
    bucket = lambda text: [zlib.crc32(x.encode()) % 50 for x in runs(text)]
    source, target = Counter(b for r in rows for b in bucket(r[1])), Counter(b for r in items for b in bucket(r[1]))
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (target.total() + 50))))
    expected = []
    for doc_id, text, *_ in rows:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, bucket(text)))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected.append([doc_id, len(runs(text)), weight, score, None, len(words(text))])
    able = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for k, row in enumerate(able[:len(able) * 30 // 100]):
        row[4] = k + 1
    assert sorted_rows(got) == sorted((tuple(r[:5]) for r in expected), key=repr)


def test_leaks_equal_a_scan_of_all_phrases(spark, rows, items):
    got = decontamination.contamination(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    phrases = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[i:i + 10]), set()).add("" if item_id is None else str(item_id))
    expected = []
    for doc_id, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in phrases:
                    hit |= set(range(i, i + n))
                    found |= phrases[tuple(w[i:i + n])]
        expected.append((doc_id, len(w), sorted(hit), sorted(found)))
    assert sum(bool(r[2]) for r in expected) > 15
    assert sorted_rows(got) == sorted(expected, key=repr)


def test_near_matches_allow_words_put_in(spark, rows, items):
    items = [r for r in items if r[0] is not None and words(r[1])][:6]
    docs = [r for r in rows if r[0] is not None]
    got = decontamination.near_matches(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"),
                                       n_rarest=7, needed=5, slack=2)
    texts = {(r[0], r[1]) for r in docs}
    count, expected = Counter(w for _, text in texts for w in words(text)), []
    for doc_id, text in texts:
        places = {}
        for at, w in enumerate(words(text)):
            places.setdefault(w, []).append(at)
        for item_id, item in items:
            w = words(item)
            rare = sorted(range(len(w)), key=lambda k: (count[w[k]], k))[:7]
            starts = [(at - k, k) for k in rare for at in places.get(w[k], [])]
            near = [(len({k for other, k in starts if start <= other <= start + 2}), -start) for start, _ in starts]
            if near and max(near)[0] >= min(len(w), 5):
                expected.append((doc_id, item_id, -max(near)[1], max(near)[0]))
    # An item that starts at word 5 with one word put in its middle is still found.
    assert {(18, 0), (12, 0)} <= {(r[0], r[1]) for r in expected}
    assert sorted_rows(got) == sorted(expected, key=repr)


def brute_runs(w: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def test_periodic_runs_equal_a_scan_of_all_lags(spark):
    rng, rows = random.Random(7), []
    for k in range(400):
        w = []
        while len(w) < rng.choice([0, 5, 30, 120]):
            period = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 8]))]
            w += (period * 12)[:rng.randint(1, 6 * len(period))]
        rows.append((k, " \n".join(w), None, None))
    rows += [r for r in ODD if r[0] != 904 and r[0] is not None]
    got = {r["doc_id"]: r for r in periodic.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = brute_runs(w)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in got[doc_id]["runs"]] == runs
        assert got[doc_id]["collapsed"] == " ".join(x for i, x in enumerate(w) if i not in dropped)


def test_one_long_run(spark):
    row = jobs.run_digests(periodic.collapse_runs(spark.createDataFrame([(1, "a b " * 200_000 + "a", None, None)], SCHEMA))).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 0, 400_001, 2, 200_000_500)
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b").hexdigest()
    assert row["runs_sha256"] == hashlib.sha256(b"0,400001,2\n").hexdigest()
