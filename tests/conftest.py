"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

TABLES = ("log_lines", "log_files", "log_records", "synth_settings", "events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loglens-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("loglens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    # Only tests pick their own shared folder, and only when none is configured.
    if not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", "file://" + os.path.join(scratch, "shared"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="loglens-run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def lines_df(spark, values):
    """A log_lines-shaped DataFrame from raw line texts (one made-up file)."""
    rows = [("/srv/logs/h1/svc.2024-03-04.0.log", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source string, line_no bigint, value string")


def normalize(rows):
    """Rows as sorted tuples, floats rounded, for order-free comparison."""
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
