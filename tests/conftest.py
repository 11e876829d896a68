"""Shared fixtures: one local Spark session, table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ("raw_reviews", "review_lines", "catalog", "catalog_lines",
                  "product_pages", "crawl_items", "lookup_requests")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1",
                    returncode=2)
    return root


@pytest.fixture(scope="session")
def scratch():
    """A fresh scratch folder for this test session."""
    return tempfile.mkdtemp(prefix="ratewise-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[*]")
               .appName("ratewise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return path


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each project table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and isinstance(v, list):
            # map delivered as a list of (key, value) pairs
            return tuple(sorted((str(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df, columns) -> list[tuple]:
    """Normalised, sortable tuples of a Spark or pandas frame."""
    if not isinstance(df, pd.DataFrame):
        data = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    else:
        data = [tuple(r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return [tuple(_norm(v) for v in row) for row in data]


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, float) else round(x, 6))
                 if not isinstance(x, tuple) else (False, "t", repr(x)) for x in row)


def assert_same_rows(actual, expected, columns, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison with a tolerance on floating values."""
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)), f"{ra} != {re_}"
