"""Read the raw inputs when they are kept as Parquet tables (one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``tables_dir`` with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
