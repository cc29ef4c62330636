"""Shared fixtures: one local SparkSession and DuckDB views over the feeds.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from playmart.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="playmart-tests-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for file in sorted(os.listdir(folder)):
        if file.endswith(".parquet"):
            name = file[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{file}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row):
    # Doubles are ordered by a rounded value: sums of doubles differ in their
    # last bits with the order Spark adds them in.
    return tuple((v is None, str(type(v)), (float(f"{v:.6g}"), v) if isinstance(v, float) else
                  (v if v is not None else 0)) for v in row)


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    """Equal multisets of rows, doubles equal to a relative 1e-9."""
    return len(got) == len(expected) and all(_same_value(g, e) for g, e in zip(got, expected))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return normalise(duck(folder).execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def assert_same(df, folder: str, sql: str, drop: tuple[str, ...] = ()):
    """The DataFrame holds the same multiset of rows as the DuckDB query."""
    con = duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    expected = normalise(tuple(r[i] for i in keep) for r in rel.fetchall())
    cols = [c for c in df.columns if c not in drop]
    assert cols == [names[i] for i in keep]
    got = spark_rows(df.select(*cols))
    assert len(got) == len(expected)
    assert same_rows(got, expected), next((g, e) for g, e in zip(got, expected) if not _same_value(g, e))
