"""Shared fixtures: one local Spark session for the whole run and DuckDB views of the raw
tables. The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

os.environ.setdefault("TZ", "UTC")

RAW_TABLES = ["event_log", "song_files", "event_csv_rows", "arrival_records", "city_demographics", "label_file_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from cadence.session import build_session

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="cadence-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": folder,
            "spark.sql.warehouse.dir": os.path.join(folder, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
