"""Monthly arrival extracts and the semicolon-separated city statistics file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cadence.schemas import DEMOGRAPHICS_HEADER, RAW_ARRIVALS, RAW_DEMOGRAPHICS


def read_monthly_extracts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one monthly extract, or all of them by glob, with the declared schema.

    The extract format is a parameter (any installed data source); columns missing from an
    older extract read as null.
    """
    return spark.read.format(fmt).schema(RAW_ARRIVALS).load(path)


def read_city_demographics(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``;``-separated statistics file (with header) and name columns in snake_case."""
    by_name = {f.name: f.dataType for f in RAW_DEMOGRAPHICS.fields}
    header_schema = StructType(
        [StructField(src, by_name[dst], True) for src, dst in DEMOGRAPHICS_HEADER.items()]
    )
    df = spark.read.schema(header_schema).option("header", "true").option("sep", ";").csv(path)
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in DEMOGRAPHICS_HEADER.items()])
