"""Data-quality checks: non-empty reports, a failing gate, duplicate keys, column rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


class DataQualityError(RuntimeError):
    """Raised by a gate when a table fails its check."""


def nonempty_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` and ``passed`` (row_count > 0).

    Every table is counted by its own aggregate and the results are unioned; nothing is
    raised for an empty table.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_check(df: DataFrame) -> int:
    """The default check: the table's row count."""
    return df.count()


def run_gate(
    spark: SparkSession,
    tables: Iterable[tuple[str, DataFrame]],
    check: Callable[[DataFrame], int] = count_check,
) -> DataFrame:
    """Run ``check`` on each table in order; raise at the first table whose value is 0.

    Returns ``(table_name, check_value)`` when every table passes.
    """
    results = []
    for name, df in tables:
        value = int(check(df) or 0)
        if value == 0:
            raise DataQualityError(f"data quality check failed: table {name} returned 0")
        results.append((name, value))
    schema = StructType([StructField("table_name", StringType()), StructField("check_value", LongType())])
    return spark.createDataFrame(results, schema)


def sql_check(spark: SparkSession, template: str) -> Callable[[str], int]:
    """A templated scalar SQL check, e.g. ``SELECT COUNT(*) FROM IDENTIFIER(:table)``."""

    def run(table: str) -> int:
        return spark.sql(template, args={"table": table}).first()[0]

    return run


def duplicate_keys(df: DataFrame, key_name: str, key_value: Column) -> DataFrame:
    """Key values occurring more than once: ``key_name``, ``key_value``, ``occurrences``.
    Null key values are not reported."""
    return (
        df.select(key_value.alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(key_name).alias("key_name"), "key_value", "occurrences")
    )


def column_violations(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count rule violations and split the rows.

    Returns ``(report, quarantined, passed)``: one report row per rule (``rule``,
    ``violations``), computed by a single aggregate; the rows breaking any rule; the others,
    unchanged.
    """
    flags = {name: F.coalesce(cond, F.lit(False)) for name, cond in rules.items()}
    counts = df.agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in flags)
    report = counts.selectExpr(f"stack({len(flags)}, {stack}) as (rule, violations)")
    any_broken = None
    for flag in flags.values():
        any_broken = flag if any_broken is None else (any_broken | flag)
    return report, df.where(any_broken), df.where(~any_broken)
