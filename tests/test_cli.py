"""The command line runs the whole load into a named database."""

from __future__ import annotations

import json
import uuid

from conftest import data_dir
from playmart import cli
from playmart.jobs.warehouse import RUN_ETL_SQL
from playmart.plans.tables import create_tables
from playmart.schemas import STAGING_EVENTS
from conftest import duck_rows


def test_cli_loads_parquet_feeds(spark, capsys):
    d = data_dir("sf0.001")
    db = f"cli_{uuid.uuid4().hex[:8]}"
    assert cli.main(["--events", f"{d}/log_events.parquet", "--songs", f"{d}/song_records.parquet",
                     "--database", db, "--buckets", "4"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    expected = {name: n for name, n in duck_rows(d, RUN_ETL_SQL)}
    assert {k: int(v) for k, v in printed.items()} == expected


def test_cli_resets_a_loaded_database(spark, capsys):
    db = f"cli_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    create_tables(spark, db, 2)
    spark.sql(f"INSERT INTO {db}.songs PARTITION (write_id = 'by hand') VALUES ('S1', 'S', 'A1', 2000, 9.5)")
    assert cli.main(["--database", db, "--buckets", "2", "--reset-only"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert len(printed) == 7 and set(printed.values()) == {"0"}


def test_cli_loads_json_once_under_one_run_id(spark, tmp_path, capsys):
    # Made-up delivery: one log file, one catalog file and the path list.
    names = [f.name for f in STAGING_EVENTS.fields]
    keys = ["userId" if n == "userID" else n for n in names]
    event = {"artist": "A", "song": "S", "length": 9.5, "page": "NextSong", "userId": "7", "sessionId": 1, "ts": 1772323200000, "level": "free"}
    song = {"song_id": "S1", "title": "S", "artist_id": "A1", "name": "A", "duration": 9.5, "year": 2000}
    for folder in ("log_data", "song_data"):
        (tmp_path / folder).mkdir()
    (tmp_path / "log_data/day.json").write_text(json.dumps(event) + "\n")
    (tmp_path / "song_data/song.json").write_text(json.dumps(song))
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": [f"$['{k}']" for k in keys]}))
    call = ["--format", "json", "--events", f"{tmp_path}/log_data", "--songs", f"{tmp_path}/song_data", "--paths",
            f"{tmp_path}/paths.json", "--database", f"cli_{uuid.uuid4().hex[:8]}", "--buckets", "2", "--run-id", "nightly"]
    printed = []
    for _ in range(2):
        assert cli.main(call) == 0
        printed.append(dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines()))
    assert printed[0] == printed[1] and set(printed[0].values()) == {"1"}
