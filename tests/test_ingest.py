"""Raw JSON loaders: DuckDB answers over the feeds and a round trip through
files written in the delivered layout."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir
from playmart.jobs import ingest
from playmart.sources.files import read_numbered_lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["load_event_lines", "bad_event_lines", "load_song_files"])
def test_matches_sql(spark, folder, name):
    d = data_dir(folder)
    assert_same(getattr(ingest, name)(spark, d), d, getattr(ingest, name.upper() + "_SQL"))


def test_strict_loads_fail_and_leave_no_rows(spark):
    d = data_dir("sf0.001")
    with pytest.raises(Exception):
        ingest.load_event_lines_strict(spark, d).collect()


def test_run_etl_from_json_counts(spark):
    d = data_dir("sf0.001")
    counts = {r["table_name"]: r["n_rows"] for r in ingest.run_etl_from_json(spark, d).collect()}
    events = ingest.load_event_lines(spark, d)
    assert counts["staging_events"] == events.count()
    assert counts["time"] == events.where(F.col("page") == "NextSong").count()
    assert counts["staging_songs"] == ingest.load_song_files(spark, d).count()


def _lines(spark, rows):
    return spark.createDataFrame(rows, "batch_file string, line_no bigint, line string")


def test_numbered_lines_of_a_split_file(spark, tmp_path):
    # Made-up lines: empty ones, a carriage return inside one, and no line feed at the end.
    lines = [("x" * (k * 37 % 90)) + ("\r" if k % 7 == 0 else "") for k in range(3000)] + ["end"]
    (tmp_path / "archive.json").write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = read_numbered_lines(spark, str(tmp_path / "archive.json"))
        rows = sorted((r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == list(enumerate(lines, 1))


@pytest.mark.parametrize("text", ['{"jsonpaths": ["$.ts"]}', '["$.ts"]', "no json"])
def test_paths_file_must_name_every_column(spark, tmp_path, text):
    # Made-up files that hold no full path list.
    (tmp_path / "paths.json").write_text(text)
    with pytest.raises(ValueError):
        ingest.read_paths_file(spark, str(tmp_path / "paths.json"))
