"""Jobs that load the delivered JSON (event-log lines and catalog files) into
staging, quarantining what cannot be read, and the whole job from raw JSON.
The ``*_SQL`` constants state the same results in DuckDB SQL."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.staging import sql_clean_text, BLANK_RE_SQL
from playmart.operators import star
from playmart.plans import tables as tables_plan
from playmart.plans.etl import max_songplay_id
from playmart.plans.tables import counts_frame, create_tables, table
from playmart.schemas import EVENT_TEXT_COLUMNS, LOAD_ORDER, STAGING_EVENTS, STAGING_SONGS, TABLES
from playmart.session import fresh_database
from playmart.sources.files import describe_json_paths, read_json_paths, read_numbered_lines
from playmart.sources.json_loader import (event_paths, parse_event_lines_strict, parse_lines,
                                          parse_song_files, parse_song_files_strict, split_parsed_lines)
from playmart.sources.tables import json_paths, log_lines, song_files, spread_small_input

BAD_LINES_TABLE = "quarantine_event_lines"
BAD_FILES_TABLE = "quarantine_song_files"


def _quarantine(spark: SparkSession, db: str, name: str, rows: DataFrame, write_id: str | None) -> None:
    tables_plan.create_stored(spark, db, name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields))
    tables_plan.write(rows, db, name, write_id)


def load_event_lines_into(spark: SparkSession, db: str, lines: DataFrame, paths: DataFrame,
                          write_id: str | None = None) -> None:
    """Append good lines to staging_events and bad lines to the quarantine.
    The lines are parsed once and kept for both writes.  Under a ``write_id``
    whose write committed before, nothing is loaded again."""
    if write_id and tables_plan.has_write(spark, db, "staging_events", write_id):
        return
    parsed = parse_lines(spread_small_input(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    good, bad = split_parsed_lines(parsed, event_paths(paths))
    _quarantine(spark, db, BAD_LINES_TABLE, bad, write_id)
    tables_plan.insert_select(good, db, TABLES["staging_events"], write_id)
    parsed.unpersist()


def load_song_files_into(spark: SparkSession, db: str, files: DataFrame, write_id: str | None = None) -> None:
    """Append readable catalog files to staging_songs, the rest to the quarantine;
    ``write_id`` as for event lines."""
    if write_id and tables_plan.has_write(spark, db, "staging_songs", write_id):
        return
    good, bad = parse_song_files(files)
    _quarantine(spark, db, BAD_FILES_TABLE, bad, write_id)
    tables_plan.insert_select(good, db, TABLES["staging_songs"], write_id)


def load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-log lines parsed by the path list into staging_events; the
    stored staging rows."""
    db = fresh_database(spark, "lines")
    create_tables(spark, db)
    load_event_lines_into(spark, db, log_lines(spark, data_dir), json_paths(spark, data_dir))
    return table(spark, db, "staging_events")


def bad_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not exactly one JSON object, as written to the quarantine."""
    db = fresh_database(spark, "quarantine")
    create_tables(spark, db)
    load_event_lines_into(spark, db, log_lines(spark, data_dir), json_paths(spark, data_dir))
    return table(spark, db, BAD_LINES_TABLE)


def load_event_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing event load: any bad line fails the append, which leaves
    staging_events unchanged; otherwise the stored staging rows."""
    db = fresh_database(spark, "strict_lines")
    create_tables(spark, db)
    rows = parse_event_lines_strict(log_lines(spark, data_dir), event_paths(json_paths(spark, data_dir)))
    tables_plan.insert_select(rows, db, TABLES["staging_events"])
    return table(spark, db, "staging_events")


def load_log_archive(spark: SparkSession, path: str, paths: DataFrame) -> DataFrame:
    """One large log file loaded into staging_events by many tasks; its bad lines
    (line_no, line), numbered from 1 over all lines of the file."""
    db = fresh_database(spark, "archive")
    create_tables(spark, db)
    load_event_lines_into(spark, db, read_numbered_lines(spark, path), paths)
    return table(spark, db, BAD_LINES_TABLE).select("line_no", "line")


def read_paths_file(spark: SparkSession, path: str) -> DataFrame:
    """The JSON file of paths that an event load is given: which log key fills which column."""
    return describe_json_paths(read_json_paths(spark, path))


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog files matched by key name into staging_songs; the stored rows."""
    db = fresh_database(spark, "songfiles")
    create_tables(spark, db)
    load_song_files_into(spark, db, song_files(spark, data_dir))
    return table(spark, db, "staging_songs")


def load_song_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing catalog load: one bad file fails the append."""
    db = fresh_database(spark, "strict_songs")
    create_tables(spark, db)
    tables_plan.insert_select(parse_song_files_strict(song_files(spark, data_dir)), db,
                              TABLES["staging_songs"])
    return table(spark, db, "staging_songs")


def run_etl_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from raw JSON: both loads with quarantine, then the star
    schema; rows per table."""
    db = fresh_database(spark, "json_etl")
    create_tables(spark, db)
    load_event_lines_into(spark, db, log_lines(spark, data_dir), json_paths(spark, data_dir))
    load_song_files_into(spark, db, song_files(spark, data_dir))
    events, songs = table(spark, db, "staging_events"), table(spark, db, "staging_songs")
    for name, rows in (("songs", star.dim_songs(songs)), ("artists", star.dim_artists(songs)),
                       ("time", star.dim_time(events)), ("users", star.dim_users(events))):
        tables_plan.insert_select(rows, db, TABLES[name])
    fact = star.fact_songplays(events, songs, start=max_songplay_id(spark, db))
    tables_plan.insert_select(fact, db, TABLES["songplays"])
    return counts_frame(spark, db, LOAD_ORDER)


# --- answers in DuckDB SQL ---------------------------------------------------

def _json_text(j: str) -> str:
    kind = f"json_type({j})"
    s = f"json_extract_string({j}, '$')"
    return (f"CASE WHEN {j} IS NULL OR {kind} = 'NULL' THEN NULL "
            f"WHEN {kind} = 'DOUBLE' THEN CASE WHEN CAST({s} AS DOUBLE) = floor(CAST({s} AS DOUBLE)) "
            f"THEN CAST(CAST(CAST({s} AS DOUBLE) AS HUGEINT) AS VARCHAR) ELSE CAST(CAST({s} AS DOUBLE) AS VARCHAR) END "
            f"ELSE {s} END")


def _event_lines_sql() -> str:
    keys = ["userId" if f.name == "userID" else f.name for f in STAGING_EVENTS.fields]
    items = ", ".join(f"json_extract(line, '$.\"{k}\"') AS j_{k}" for k in keys)
    cols = []
    for f in STAGING_EVENTS.fields:
        n = f.name
        if n in EVENT_TEXT_COLUMNS:
            cols.append(f"{sql_clean_text(_json_text('j_' + n))} AS {n}")
        elif n == "length":
            cols.append(f"CAST(json_extract_string(j_length, '$') AS DOUBLE) AS length")
        elif n == "sessionId":
            cols.append("CAST(CAST(json_extract_string(j_sessionId, '$') AS DOUBLE) AS INTEGER) AS sessionId")
        elif n == "ts":
            cols.append("epoch_ms(CAST(CAST(json_extract_string(j_ts, '$') AS DOUBLE) AS BIGINT)) AS ts")
        else:
            u = _json_text("j_userId")
            cols.append(f"CASE WHEN {u} = '' OR regexp_matches({u}, {BLANK_RE_SQL}) THEN NULL "
                        f"ELSE CAST({u} AS INTEGER) END AS userID")
    good = (f"SELECT {items} FROM log_lines WHERE NOT (line = '' OR regexp_matches(line, {BLANK_RE_SQL})) "
            "AND json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'")
    return f"SELECT {', '.join(cols)} FROM ({good})"


LOAD_EVENT_LINES_SQL = _event_lines_sql()

BAD_EVENT_LINES_SQL = (
    f"SELECT batch_file, line_no, line FROM log_lines WHERE NOT (line = '' OR regexp_matches(line, {BLANK_RE_SQL})) "
    "AND NOT coalesce(json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT', false)")


def _song_files_sql() -> str:
    cols = []
    for f in STAGING_SONGS.fields:
        j = f"json_extract(body, '$.\"{f.name}\"')"
        if f.name in ("latitude", "longitude"):
            cols.append(f"CAST(round(CAST(json_extract_string({j}, '$') AS DOUBLE)) AS DECIMAL(18,0)) AS {f.name}")
        elif f.name == "duration":
            cols.append(f"CAST(json_extract_string({j}, '$') AS DOUBLE) AS duration")
        elif f.name == "year":
            cols.append(f"CAST(CAST(json_extract_string({j}, '$') AS DOUBLE) AS INTEGER) AS year")
        else:
            cols.append(f"{_json_text(j)} AS {f.name}")
    valid = "json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'"
    longest = ("list_max(list_transform(json_keys(body), lambda k: "
               "coalesce(strlen(json_extract_string(body, '$.\"' || k || '\"')), 0)))")
    return (f"SELECT {', '.join(cols)} FROM (SELECT body FROM song_files WHERE {valid}) "
            f"WHERE coalesce({longest}, 0) <= 256")


LOAD_SONG_FILES_SQL = _song_files_sql()

# Bad lines numbered over all files, one after the other.
LOAD_LOG_ARCHIVE_SQL = (
    "SELECT n AS line_no, line FROM (SELECT *, row_number() OVER (ORDER BY batch_file, line_no) AS n FROM log_lines) "
    f"JOIN ({BAD_EVENT_LINES_SQL}) USING (batch_file, line_no, line)")

READ_PATHS_FILE_SQL = (
    "SELECT position, path, [" + ", ".join(f"'{f.name}'" for f in STAGING_EVENTS.fields) + "][position] AS column_name, "
    "regexp_extract(path, '[A-Za-z_]+') AS json_key FROM json_paths")
