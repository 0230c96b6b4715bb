"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from brewstat.session import build_session, ensure_checkpoint_dir
from brewstat.sources.raw import RAW_TABLES, table_path


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "brewstat-tests", shuffle_partitions=4, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB views named like the raw tables, over the sf0.01 folder."""
    con = duckdb.connect()
    root = data_root("sf0.01")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_rows, duck_rows, rel=1e-6, abs_tol=0.011):
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                assert u == v, (x, y)
