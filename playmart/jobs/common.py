"""Shared inputs of the jobs: staged events and songs from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.operators.staging import stage_events, stage_songs
from playmart.operators.star import PLAY_PAGE
from playmart.sources.tables import log_events, song_records, spread_small_input


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_events(spread_small_input(log_events(spark, data_dir)))


def staged_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged play events.  The page test runs on the raw column first, where
    parquet can use it: the load rules never turn another value into
    'NextSong' nor 'NextSong' into another value, so the rows are the same as
    filtering the staged events."""
    raw = log_events(spark, data_dir)
    return stage_events(spread_small_input(raw.where(F.col("page") == PLAY_PAGE)))


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_songs(song_records(spark, data_dir))
