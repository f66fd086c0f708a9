"""Top-k rows with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break ties), numbered 1..k in ``rank``.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k followed by a merge of at most
    k rows per task, so only k rows ever meet in one place.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
