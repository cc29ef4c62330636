"""Staging rules and the star schema against DuckDB answers over the same feeds."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir
from playmart.jobs import staging, star

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (staging.stage_events, staging.STAGE_EVENTS_SQL, ()),
    (staging.stage_songs, staging.STAGE_SONGS_SQL, ()),
    (staging.coerce_to_schema, staging.COERCE_TO_SCHEMA_SQL, ()),
    (staging.parse_epoch_millis, staging.PARSE_EPOCH_MILLIS_SQL, ()),
    (staging.truncate_text_bytes, staging.TRUNCATE_TEXT_BYTES_SQL, ()),
    (staging.blanks_as_null, staging.BLANKS_AS_NULL_SQL, ()),
    (staging.empty_as_null, staging.EMPTY_AS_NULL_SQL, ()),
    (staging.extract_date_parts, staging.EXTRACT_DATE_PARTS_SQL, ()),
    (staging.time_of_day, staging.TIME_OF_DAY_SQL, ()),
    (staging.truncate_columns, staging.TRUNCATE_COLUMNS_SQL, ()),
    (star.filter_song_plays, star.FILTER_SONG_PLAYS_SQL, ()),
    (star.dim_songs, star.DIM_SONGS_SQL, ()),
    (star.dim_artists, star.DIM_ARTISTS_SQL, ()),
    (star.dim_time, star.DIM_TIME_SQL, ()),
    (star.dim_users, star.DIM_USERS_SQL, ()),
    (star.group_user_events, star.GROUP_USER_EVENTS_SQL, ()),
    (star.order_users_by_recency, star.ORDER_USERS_BY_RECENCY_SQL, ()),
    (star.match_plays_to_songs, star.MATCH_PLAYS_TO_SONGS_SQL, ()),
    (star.fact_songplays, star.FACT_SONGPLAYS_SQL, ()),
    (star.fact_songplays_with_timestamp, star.FACT_SONGPLAYS_WITH_TIMESTAMP_SQL, ()),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, drop):
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql, drop)


def test_fact_ids_unique_and_dense(spark):
    rows = star.fact_songplays(spark, data_dir("sf0.01")).select("songplay_id").collect()
    ids = sorted(r[0] for r in rows)
    assert ids == list(range(len(ids)))


def test_rows_are_dealt_out_before_equal_ones_are_counted(spark):
    from playmart.operators.keys import assign_sequential_ids, collapsed
    rows = spark.createDataFrame([(i % 7, f"r{i % 7}") for i in range(700)], "k int, text string").repartition(3)
    per_shuffle = collapsed(rows)._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in per_shuffle.split("RepartitionByExpression")[-1].split("Exchange")[-1]
    numbered = assign_sequential_ids(rows, ["k"], "id", chunk_rows=10, num_partitions=5).collect()
    assert sorted((r["id"], r["k"], r["text"]) for r in numbered) == [(i, i // 100, f"r{i // 100}") for i in range(700)]


def test_event_rules_are_small_enough_to_be_compiled(spark, capsys):
    import re

    from playmart.operators.staging import stage_events
    from playmart.sources.tables import log_events

    stage_events(log_events(spark, data_dir("sf0.001"))).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_text_and_time_rules_at_their_limits(spark):
    from pyspark.sql import functions as F

    from playmart.functions.text import blanks_as_null, truncate_utf8
    from playmart.functions.time import epoch_millis_to_timestamp, time_of_day

    texts = ["a" * n + c * 70 for n in range(250, 258) for c in ("", "é", "語", "😀")]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", truncate_utf8(F.col("t")).alias("cut")).collect()
    assert all(r["cut"] == r["t"].encode()[:256].decode(errors="ignore") for r in got)
    blanks = spark.createDataFrame([("",), (" \t\r\n\x0b\f",), (" \u2028",), (" a ",), (None,)], "t string")
    assert [r[0] for r in blanks.select(blanks_as_null(F.col("t"))).collect()] == ["", None, " \u2028", " a ", None]
    times = spark.createDataFrame([(-1,), (0,), (1772409654970,), (1772409654007,), (None,)], "ms long")
    assert [r[0] for r in times.select(time_of_day(epoch_millis_to_timestamp(F.col("ms")))).collect()] == [
        "23:59:59.999", "00:00:00.000", "00:00:54.970", "00:00:54.007", None]


def test_plays_are_not_sorted_to_match_them(spark, capsys):
    from playmart.jobs.common import staged_plays, staged_songs
    from playmart.operators.star import fact_rows

    d = data_dir("sf0.001")
    fact_rows(staged_plays(spark, d), staged_songs(spark, d)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort [" not in plan
