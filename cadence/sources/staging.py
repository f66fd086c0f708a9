"""Generic staging: fit raw rows to a typed target table.

``cast_to_schema`` matches source fields to target columns by name (case-insensitive, as a
bulk JSON load matches keys to column names) and casts each with ``try_cast``, so a value
that does not fit becomes null instead of failing the load. ``read_json_paths`` reads JSON
lines through an ordered list of JSON paths, one per target column, for sources whose field
names do not match the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def cast_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Columns of ``target`` in order, each from the same-named source column (any case),
    cast with ``try_cast``; target columns absent from the source are null."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower()) or by_lower.get(field.name.replace("_", "").lower())
        value = F.col(f"`{src}`").try_cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def load_json_by_name(spark: SparkSession, path: str, fields: Sequence[str], table: str) -> DataFrame:
    """Refill the typed ``table`` from the JSON lines below ``path``, whose objects have the
    keys ``fields``: each column takes the value of the key with its name, or null where the
    value is missing or doesn't fit the column's type."""
    text = StructType([StructField(name, StringType()) for name in fields])
    rows = spark.read.schema(text).option("recursiveFileLookup", "true").json(path)
    cast_to_schema(rows, spark.table(table).schema).write.insertInto(table, overwrite=True)
    return spark.table(table)


def read_json_paths(
    spark: SparkSession, path: str, target: StructType, json_paths: Sequence[str], recursive: bool = True
) -> DataFrame:
    """Read JSON lines below ``path`` as text and take column i of ``target`` from
    ``json_paths[i]`` (e.g. ``$.userId``), cast to its type; malformed lines give nulls."""
    if len(json_paths) != len(target.fields):
        raise ValueError("one JSON path per target column is required")
    text = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
    parsed = text.select(F.try_parse_json("value").alias("_v"))
    return parsed.select(
        *[
            F.try_variant_get("_v", p, field.dataType.simpleString()).alias(field.name)
            for p, field in zip(json_paths, target.fields)
        ]
    )
