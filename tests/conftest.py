"""Shared fixtures: a local Spark session, the test-data folders and DuckDB views.

TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1 (and,
when present, the `odd` copy with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("persons", "units", "charges", "damages", "endorsements", "restrictions", "report_requests")

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("crashlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.sparkContext.getCheckpointDir() or s.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-test-"))
    yield s


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else os.path.join(data_root(), "sf0.01")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")  # sums of doubles depend on their order
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str):
    """The Spark result equals the DuckDB reference as a multiset, with the same column names."""
    rel = duck(folder).sql(sql)
    expected_cols = list(rel.columns)
    expected = bag(rel.fetchall())
    got = bag(df.collect())
    assert df.columns == expected_cols
    assert got == expected, f"only spark: {list((got - expected).items())[:3]} only sql: {list((expected - got).items())[:3]}"
