"""Warehouse tables in the Spark catalog: create, drop, write and read.

Each table is a managed parquet table in a database.  Layout options from
``TableSpec``: ``bucket_by`` stores rows hashed into a fixed number of buckets
so that joins and aggregations on that key read co-located data without a
shuffle; ``sort_by`` sorts each bucket file so parquet row-group statistics
let a lookup skip most of the data; ``replicated`` tables stay unbucketed and
are broadcast to joins when their stored size is under a limit.

Every write has an id and fills a partition of its own, ``write_id``.  Spark adds
a partition to the catalog only after all of its files are in place, so the
catalog's partitions are exactly the committed writes: a write that stopped
half-way is never read, and repeating it under its id replaces what it left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.schemas import LOAD_ORDER, TABLES, TableSpec

# Bucket count when none is given: the session's shuffle partitions, which a
# cluster sizes to its data, so buckets stay near a partition's size.
DEFAULT_BUCKETS: int | None = None
# Largest stored size of a replicated table that joins broadcast.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Event-log and catalog files by the write that loads them; they go when the tables are reset.
LOADED_FILES_TABLE, LOADED_CATALOG_TABLE = "loaded_files", "loaded_catalog_files"
# Staged rows of the log files that a correction replaced, and a change of stored rows under way.
CORRECTED_FILES = TableSpec("corrected_files", TABLES["staging_events"].schema)
PLAN_TABLE = "revision_plan"
WRITE_ID = "write_id"


def qualified(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


def resolve_buckets(spark: SparkSession, buckets: int | None) -> int:
    return buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_stored(spark: SparkSession, db: str, name: str, columns: str, layout: str = "") -> None:
    """Create table ``name`` with ``columns`` (DDL) if absent, ready for writes with ids."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(db, name)} ({columns}, {WRITE_ID} string) "
              f"USING parquet PARTITIONED BY ({WRITE_ID}){layout}")


def create_table(spark: SparkSession, db: str, spec: TableSpec,
                 buckets: int | None = DEFAULT_BUCKETS) -> None:
    """Create ``spec`` empty in ``db``; an existing table and its rows stay."""
    buckets = resolve_buckets(spark, buckets)
    layout = ""
    if spec.bucket_by:
        sort = f" SORTED BY ({spec.sort_by})" if spec.sort_by else ""
        layout = f" CLUSTERED BY ({spec.bucket_by}){sort} INTO {buckets} BUCKETS"
    create_stored(spark, db, spec.name, spec.ddl_columns(), layout)


def drop_table(spark: SparkSession, db: str, name: str) -> None:
    """Drop a table and its rows; nothing happens when it is absent."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(db, name)}")


def create_tables(spark: SparkSession, db: str, buckets: int | None = DEFAULT_BUCKETS) -> None:
    for name in LOAD_ORDER:
        create_table(spark, db, TABLES[name], buckets)


def reset_tables(spark: SparkSession, db: str, buckets: int | None = DEFAULT_BUCKETS) -> None:
    """Drop all seven tables and what is kept about their files and changes, then create them empty."""
    for name in (PLAN_TABLE, *LOAD_ORDER, LOADED_FILES_TABLE, LOADED_CATALOG_TABLE, CORRECTED_FILES.name):
        drop_table(spark, db, name)
    create_tables(spark, db, buckets)


def bucket_count(spark: SparkSession, db: str, name: str) -> int | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(db, name)}") \
        .where(F.col("col_name") == "Num Buckets").collect()
    return int(rows[0]["data_type"]) if rows else None


def _partition(write_id: str) -> str:
    text = write_id.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION ({WRITE_ID} = '{text}')"


def write(df: DataFrame, db: str, name: str, write_id: str | None = None) -> str:
    """Add the rows of ``df`` (the table's columns, in order) as one write and return its id.

    A write under an id that the table has already replaces that write.  ``df``
    may read the same table only if the id is left open."""
    how, write_id = ("OVERWRITE", write_id) if write_id else ("INTO", uuid.uuid4().hex)
    target = f"{qualified(db, name)} {_partition(write_id)}".replace("{", "{{").replace("}", "}}")
    df.sparkSession.sql(f"INSERT {how} TABLE {target} SELECT * FROM {{rows}}", rows=df)
    return write_id


def has_write(spark: SparkSession, db: str, name: str, write_id: str) -> bool:
    """Whether the write committed."""
    return not spark.sql(f"SHOW PARTITIONS {qualified(db, name)} {_partition(write_id)}").isEmpty()


def insert_select(df: DataFrame, db: str, spec: TableSpec, write_id: str | None = None) -> str:
    """Add ``df`` to the table, matching its columns to the table's by name; returns the write's id.

    Rows of a bucketed table are first rebalanced on the bucket key into as
    many partitions as buckets, so each task writes whole buckets; adaptive
    execution splits a bucket that one hot key makes too large.
    """
    out = df.select(*spec.columns)
    if spec.bucket_by:
        n = bucket_count(df.sparkSession, db, spec.name)
        out = out.hint("rebalance", n, spec.bucket_by) if n else out.hint("rebalance", spec.bucket_by)
    return write(out, db, spec.name, write_id)


def writes(spark: SparkSession, db: str, name: str) -> DataFrame:
    """The stored table with the id of the write that each row came with.  The
    cached file listing is refreshed first: a write from another session (a
    streaming micro-batch runs in a cloned one) does not invalidate this
    session's cache.  The filter on the partition column, always true, makes
    Spark size the table by its files, as joins need it."""
    spark.catalog.refreshTable(qualified(db, name))
    return spark.table(qualified(db, name)).where(F.col(WRITE_ID).isNotNull())


def table(spark: SparkSession, db: str, name: str) -> DataFrame:
    """The rows of a stored table."""
    return writes(spark, db, name).drop(WRITE_ID)


def rows_of(spark: SparkSession, db: str, name: str, write_id: str) -> DataFrame:
    """The rows of one write."""
    return writes(spark, db, name).where(F.col(WRITE_ID) == write_id).drop(WRITE_ID)


def stored_bytes(spark: SparkSession, db: str, name: str) -> int:
    """Size of the table's files, from catalog statistics (no data scan)."""
    spark.sql(f"ANALYZE TABLE {qualified(db, name)} COMPUTE STATISTICS NOSCAN")
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(db, name)}") \
        .where(F.col("col_name") == "Statistics").collect()
    if not rows:
        return -1
    return int(rows[0]["data_type"].split()[0])


def replicated_table(spark: SparkSession, db: str, name: str,
                     max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """A replicated table, marked for broadcast when its stored size is known
    to be at most ``max_bytes``; larger ones are joined by shuffle and hashed.  Sorting
    both sides instead would hold all fact rows of one popular key in the memory of one task."""
    df = table(spark, db, name)
    size = stored_bytes(spark, db, name)
    return F.broadcast(df) if 0 <= size <= max_bytes else df.hint("shuffle_hash")


def row_count(spark: SparkSession, db: str, name: str) -> int:
    return table(spark, db, name).count()


def counts_frame(spark: SparkSession, db: str, names: list[str]) -> DataFrame:
    """One row per table: table_name and its current n_rows, read lazily."""
    parts = [table(spark, db, n).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
