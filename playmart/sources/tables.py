"""Feed tables stored as parquet under a data folder, read with their declared
schema (no inference pass); Spark prunes columns and pushes filters into the
scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas

FEEDS = {
    "log_events": schemas.LOG_EVENTS,
    "song_records": schemas.SONG_RECORDS,
    "log_lines": schemas.LOG_LINES,
    "song_files": schemas.SONG_FILES,
    "json_paths": schemas.JSON_PATHS,
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``{data_dir}/{name}.parquet``."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = FEEDS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "log_events")


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "song_records")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "song_files")


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "json_paths")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores
    (a small file with few row groups) over all cores before CPU-heavy row
    work.  Inputs that already have enough partitions are returned as they
    are, so a large scan is never reshuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
