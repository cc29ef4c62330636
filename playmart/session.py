"""Session helpers: a tuned SparkSession and shared scratch locations.

Scratch data (checkpoints, streaming state, intermediate tables) always goes
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when a
local session has none (a laptop or a test) is one chosen under the session's
warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "playmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs rely on (UTC, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder.  When unset, one is chosen under the warehouse
    of a local session; a cluster has to name a folder that all its machines share."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    chosen = configured or f"{_warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(chosen)
    return (sc.getCheckpointDir() or chosen).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/playmart-{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create and return a new, empty database with a unique name."""
    name = f"playmart_{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name
