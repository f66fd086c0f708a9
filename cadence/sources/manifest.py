"""Which source files were found and how many rows each contributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_manifest(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per (source_table, file_name) with the rows that file contributed.

    Each input carries a ``file_name`` column; repeated lines are counted each time. The
    counts are partial-aggregated per task before the shuffle, so a file holding a large
    share of the rows costs one row per task.
    """
    parts = [
        df.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("source_table"), "file_name", "row_count")
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
