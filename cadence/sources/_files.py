"""Helpers shared by the file readers."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def without(schema: StructType, *names: str) -> StructType:
    return StructType([f for f in schema.fields if f.name not in names])


def relative_file_name(root: str) -> Column:
    """The source file's path starting at the root folder's own name ('log_data/2018/...')."""
    base = posixpath.basename(root.rstrip("/"))
    return F.regexp_extract(F.col("_metadata.file_path"), rf"({re.escape(base)}/.*)$", 1)


def with_source_name(df: DataFrame, root: str) -> DataFrame:
    """Keep a record's own ``file_name`` when it has one, else name it by its file's path."""
    return df.withColumn("file_name", F.coalesce(F.col("file_name"), relative_file_name(root)))
