"""Shared fixtures: one local Spark session and DuckDB over the stored tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from mercurio.session import build_session
from mercurio.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="mercurio-ckpt-")
    session = build_session("local[4]", "mercurio-tests", shuffle_partitions=8,
                            checkpoint_dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duckdb_rows(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB with each stored table registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) if not isinstance(x, tuple)
                                           else (False, "t", str(x)) for x in r))


def close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, query: str, ordered: bool = False) -> None:
    """The DataFrame holds the same rows (and column names) as the DuckDB statement."""
    cols, expected = duckdb_rows(data_dir, query)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols
    assert len(got) == len(expected)
    if ordered:
        g, e = [tuple(_norm(v) for v in r) for r in got], [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalize(got), normalize(expected)
    for x, y in zip(g, e):
        assert close(x, y), f"{x} != {y}"
