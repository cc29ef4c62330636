"""Artist ids that stand for one artist, against a plain union of names."""

from __future__ import annotations

import pytest

from conftest import data_dir
from playmart.operators.artists import unify_artists
from playmart.sources.tables import song_records


def united(rows):
    """Groups of ids by merging sets until no two share a name."""
    main = {artist: artist for artist, _ in rows}
    names = {}
    for artist, name in rows:
        key = (name or "").strip(" \t\r\n\x0b\f").lower()
        if key:
            names.setdefault(key, set()).add(artist)
    for group in names.values():
        mains = {main[artist] for artist in group}
        main = {artist: min(mains) if m in mains else m for artist, m in main.items()}
    sizes = list(main.values())
    return {artist: (m, sizes.count(m)) for artist, m in main.items()}


def found(df):
    return {r["artist_id"]: (r["main_artist_id"], r["n_ids"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_artists(spark, folder):
    records = song_records(spark, data_dir(folder))
    assert found(unify_artists(records)) == united([tuple(r) for r in records.select("artist_id", "name").collect()])


def test_a_long_chain_is_one_artist(spark):
    # Made-up artists, each sharing a name with the next, in an order unlike that of their ids.
    ids = [f"AR{k * 37 % 101:03d}" for k in range(60)]
    rows = [(ids[k], f" Name {k}\t") for k in range(60)] + [(ids[k + 1], f"NAME {k}") for k in range(59)]
    rows += [("AX1", None), ("AX2", " \t"), ("AX3", ""), ("AX3", "")]
    got = found(unify_artists(spark.createDataFrame(rows, "artist_id string, name string")))
    assert got == united(rows) and got[ids[0]] == (min(ids), 60) and got["AX3"] == ("AX3", 1)
    assert unify_artists(spark.createDataFrame([], "artist_id string, name string")).count() == 0
