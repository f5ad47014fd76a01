"""Shared fixtures: one local Spark session in UTC and DuckDB views over the inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

# Collected timestamps are converted in the Python process's zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["departure_delays", "airports", "state_messages", "api_responses",
          "company_employees", "group_members", "aircraft_registry"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]")
               .appName("strata-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(folder: str, sql: str) -> list[tuple]:
    con = duck_for(folder)
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, folder: str, sql: str) -> None:
    """Same multiset of rows and the same column names as the reference SQL."""
    con = duck_for(folder)
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    assert df.columns == names
    got, want = Counter(rows_of_spark(df)), Counter(rows_of_sql(folder, sql))
    assert got == want, (f"{sum((got - want).values())} unexpected rows, e.g. {list((got - want))[:3]}; "
                         f"{sum((want - got).values())} missing, e.g. {list((want - got))[:3]}")
