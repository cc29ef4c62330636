"""Delivered files under a folder (local or object store), read whole.

Every file under the prefix is read, nested folders included (a plain read
of a dated folder tree would silently find nothing).  Event logs are JSON
Lines: each file is split into numbered lines.  Catalog files hold one JSON
object each, possibly pretty-printed over several lines.  File paths are
reported from the prefix's last folder down, e.g. 'log_data/2026/03/x.json'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from playmart.schemas import STAGING_EVENTS
from playmart.session import checkpoint_dir


def _whole_files(spark: SparkSession, prefix: str) -> DataFrame:
    df = spark.read.option("recursiveFileLookup", "true").text(prefix, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value"))


def _below(prefix: str) -> Column:
    base = prefix.rstrip("/").rsplit("/", 1)[-1]
    return F.concat(F.lit(base + "/"), F.substring_index(F.col("path"), base + "/", -1))


def read_event_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """(batch_file, line_no, line) for every line of every file under
    ``prefix``; line_no counts from 1.  The empty text after a final newline
    is a line of its own, which the loaders skip as empty."""
    files = _whole_files(spark, prefix)
    lines = files.select(_below(prefix).alias("batch_file"),
                         F.posexplode(F.split(F.col("value"), "\n")).alias("_pos", "line"))
    return lines.select("batch_file", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(batch_file, line_no, line) for every line of one large file, read by many tasks.

    Only a line feed ends a line.  Tasks read the file in splits; a line's number,
    from 1, is the number of lines in the splits before its own plus its place
    there.  The lines are checkpointed, so that a lost executor cannot have them
    split in another way between the two steps."""
    checkpoint_dir(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("batch_file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).checkpoint()
    splits = lines.groupBy("batch_file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("batch_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    # One row per split of the file, so always small enough to broadcast.
    starts = F.broadcast(splits.select("batch_file", "split", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift")))
    return lines.join(starts, ["batch_file", "split"]).select(
        "batch_file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_song_files(spark: SparkSession, prefix: str) -> DataFrame:
    """(file_path, body) for every file under ``prefix``."""
    files = _whole_files(spark, prefix)
    return files.select(_below(prefix).alias("file_path"), F.col("value").alias("body"))


def read_json_paths(spark: SparkSession, path: str) -> DataFrame:
    """The path list for event lines, (position, path) with positions from 1: from a
    .json file holding an array ``jsonpaths``, or from a parquet table."""
    if not path.endswith(".json"):
        return spark.read.parquet(path)
    listed = spark.read.schema("jsonpaths array<string>").json(path, multiLine=True)
    return listed.select(F.posexplode("jsonpaths").alias("_at", "path")).select((F.col("_at") + 1).alias("position"), "path")


def describe_json_paths(paths: DataFrame) -> DataFrame:
    """Which top-level log key fills which staging_events column, by ``paths`` (position, path).

    A path is written $['key'] or $.key.  Fails unless there is one path for each column."""
    columns = [field.name for field in STAGING_EVENTS.fields]
    found = paths.agg(F.array_sort(F.collect_list("position"))).first()[0]
    if found != list(range(1, len(columns) + 1)):
        raise ValueError(f"the path list must have {len(columns)} paths, one for each column")
    names = F.array(*[F.lit(c) for c in columns])
    key = F.coalesce(F.nullif(F.regexp_extract("path", r"^\$\['(.*)'\]$", 1), F.lit("")), F.regexp_extract("path", r"^\$\.(.*)$", 1))
    return paths.select(F.col("position").cast("long").alias("position"), "path",
                        F.get(names, F.col("position").cast("int") - 1).alias("column_name"), key.alias("json_key"))
