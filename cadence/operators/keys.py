"""Reproducible surrogate keys: a row's position in a total order, without a global sort task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.sinks.files import materialize


def surrogate_key(
    df: DataFrame,
    order: Sequence[str],
    name: str = "id",
    start: int | object = 0,
    partitions: int | None = None,
    per_key: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + the row's position (from 0) in ``order``.

    Equal to ``row_number() OVER (ORDER BY order) - 1 + start`` when ``order`` is unique,
    but computed in parallel: rows are range-partitioned on ``order`` and sorted within each
    range; each range's row count is summed into an offset over the small table of ranges
    (one row per range), which is broadcast back. The tagged rows are written to the shared
    checkpoint folder first, so the counts and the numbered rows come from the same
    materialized ranges even if a task is retried on another executor. ``start`` may be a
    column, e.g. the largest existing id plus one from a one-row table joined in beforehand.

    ``per_key`` groups the rows by the columns of ``order`` before they are numbered. Rows with
    equal keys are in the same range, so the grouping needs no shuffle of its own.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc_nulls_first() for c in order]
    ranges = df.repartitionByRange(n, *ordered)
    tagged = (
        (per_key(ranges) if per_key else ranges)
        .sortWithinPartitions(*ordered)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_range", "_first", "_offset")
    )
    base = start if not isinstance(start, int) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (base + F.col("_offset") + F.col("_mono") - F.col("_first")).cast("long"))
        .drop("_range", "_mono", "_first", "_offset")
    )
