"""Shared fixtures: one local Spark session, DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

FEEDS = ["workspace_feed", "user_feed", "client_feed", "project_feed", "policy_feed", "approval_feed",
         "time_off_feed", "work_units", "day_sheets", "sheet_lines", "unit_rates", "rate_changes"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[4]").appName("timecost-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timecost-tests-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="timecost-test-")


def duck(scale_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(scale_dir, name)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, limit: int = 5):
    a, e = as_bag(actual), as_bag(expected)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    assert not missing and not extra, f"missing {len(list((e - a).elements()))}: {missing}\nextra {len(list((a - e).elements()))}: {extra}"
