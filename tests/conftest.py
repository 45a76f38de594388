"""Shared fixtures: one local Spark session, the store folders, and a DuckDB comparator."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from cadenza.session import JOB_SETTINGS
from cadenza.sources.schemas import FEEDS, TABLES


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def store_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[8]").appName("cadenza-tests")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8").config("spark.driver.memory", "8g")
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="cadenza-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
    session.sparkContext.setCheckpointDir(
        session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getConf().get("spark.checkpoint.dir")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*TABLES, *FEEDS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (x if not isinstance(x, float) else round(x, 6))) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Rows equal as multisets (or lists when ``ordered``), numbers to 1e-9."""
    a = [tuple(_norm(v) for v in r) for r in actual] if ordered else normalise(actual)
    e = [tuple(_norm(v) for v in r) for r in expected] if ordered else normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(same_value(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
