"""Projections and ordered previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select and rename columns (source names may contain spaces or hyphens)."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in names.items()])


def project_positional(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep the columns at the given 0-based positions, in that order."""
    return df.select(*[F.col(f"`{df.columns[i]}`") for i in positions])


def preview(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order``, so repeated previews agree."""
    return df.orderBy(*order).limit(n)
