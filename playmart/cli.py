"""Command line: run the whole load from feed locations into a database.

    python -m playmart.cli --events PATH --songs PATH --database NAME
        [--format parquet|json] [--paths PATH] [--buckets N] [--refresh]
    python -m playmart.cli --database NAME --reset-only

``--format parquet`` reads the parsed feeds (event records, catalog
records); ``--format json`` reads the delivered JSON: event-log lines under
the events prefix mapped by the path list (``--paths``, a JSON file whose
``jsonpaths`` array holds the paths, or a parquet table of position and path),
and one catalog file per song under the songs prefix.  ``--reset-only`` drops
and recreates the seven tables empty and loads nothing.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import SparkSession, functions as F

from playmart.plans import etl
from playmart.plans.tables import counts_frame, create_tables
from playmart.schemas import LOAD_ORDER, LOG_EVENTS, SONG_RECORDS
from playmart.session import build_session


def _load(spark: SparkSession, args: argparse.Namespace, buckets: int) -> None:
    """Append the feeds named in ``args`` and build the star schema."""
    if args.format == "parquet":
        events = spark.read.schema(LOG_EVENTS).parquet(args.events)
        songs = spark.read.schema(SONG_RECORDS).parquet(args.songs)
        etl.run_etl(spark, args.database, events, songs, buckets=buckets, run_id=args.run_id)
    else:
        from playmart.jobs.ingest import load_event_lines_into, load_song_files_into
        from playmart.sources.files import read_event_lines, read_json_paths, read_song_files
        create_tables(spark, args.database, buckets)
        run_id = args.run_id or uuid.uuid4().hex
        load_event_lines_into(spark, args.database, read_event_lines(spark, args.events),
                              read_json_paths(spark, args.paths), run_id)
        load_song_files_into(spark, args.database, read_song_files(spark, args.songs), run_id)
        etl.build_star_schema(spark, args.database, buckets=buckets, run_id=run_id)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--events", help="event records (parquet) or event-log prefix (json)")
    parser.add_argument("--songs", help="catalog records (parquet) or catalog prefix (json)")
    parser.add_argument("--database", required=True, help="target database, created if absent")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--paths", help="path list for event lines: a .json file with a jsonpaths array, or parquet (position, path)")
    parser.add_argument("--buckets", type=int, default=None, help="bucket count of bucketed tables")
    parser.add_argument("--refresh", action="store_true", help="drop and recreate the tables first")
    parser.add_argument("--reset-only", action="store_true", help="drop and recreate the tables, load nothing")
    parser.add_argument("--run-id", default=None, help="restartable run id")
    args = parser.parse_args(argv)
    if not args.reset_only and not (args.events and args.songs):
        parser.error("--events and --songs are required to load")
    if args.format == "json" and not (args.reset_only or args.paths):
        parser.error("--paths is required with --format json")

    spark = build_session()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")
    buckets = args.buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if args.refresh or args.reset_only:
        etl.reset_tables(spark, args.database, buckets)
    if not args.reset_only:
        _load(spark, args, buckets)
    for row in counts_frame(spark, args.database, LOAD_ORDER).orderBy(F.col("table_name")).collect():
        print(f"{row['table_name']}\t{row['n_rows']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
