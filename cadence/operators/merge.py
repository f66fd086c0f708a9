"""Merges into an existing table: insert-if-absent, column upsert and row upsert.

Parquet tables cannot be updated in place, so each merge returns the complete new table;
the caller writes it to a new location before switching to it (see ``cadence.sinks``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.pick import pick_per_key


def insert_ignore(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str], batch_unique: bool = False
) -> DataFrame:
    """Existing keys keep their row; each new key is added once, from its first batch row.

    ``batch_unique=True`` states that the batch already holds one row per key (a distinct
    or grouped result), which skips the per-key pick and its shuffle.
    """
    cols = target.columns
    batch = batch.select(*cols, *[c for c in order if c not in cols])
    first = batch if batch_unique else pick_per_key(batch, keys, order)
    new = first.join(target.select(*keys), list(keys), "left_anti").select(*cols)
    return target.unionByName(new)


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    kept: Sequence[str],
    updated: Sequence[str],
    order: Sequence[str],
    first_col: str = "first_seen",
    last_col: str = "last_seen",
) -> DataFrame:
    """Insert new keys; for existing keys only ``updated`` columns change.

    The target stores, per key, the order value (a struct of ``order``) of the row its
    ``kept`` columns came from (``first_col``) and of the row its ``updated`` columns came
    from (``last_col``). The batch supplies raw rows with the ``order`` columns. ``kept``
    values come from the earliest row seen, ``updated`` values from the latest, so a late
    batch never overwrites a newer value and applying a batch twice changes nothing.
    """
    seen = F.struct(*[F.col(c) for c in order])
    incoming = batch.select(
        key,
        *kept,
        *updated,
        F.struct(seen.alias("o"), *[F.col(c) for c in kept]).alias(first_col),
        F.struct(seen.alias("o"), *[F.col(c) for c in updated]).alias(last_col),
    )
    current = target.select(
        key,
        *kept,
        *updated,
        F.struct(F.col(first_col).alias("o"), *[F.col(c) for c in kept]).alias(first_col),
        F.struct(F.col(last_col).alias("o"), *[F.col(c) for c in updated]).alias(last_col),
    )
    merged = current.unionByName(incoming).groupBy(key).agg(
        F.min(first_col).alias(first_col), F.max(last_col).alias(last_col)
    )
    return merged.select(
        key,
        *[F.col(f"{first_col}.{c}").alias(c) for c in kept],
        *[F.col(f"{last_col}.{c}").alias(c) for c in updated],
        F.col(f"{first_col}.o").alias(first_col),
        F.col(f"{last_col}.o").alias(last_col),
    )


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """A write to an existing key replaces its row: the batch's last row per key wins."""
    cols = target.columns
    last = pick_per_key(batch.select(*cols, *[c for c in order if c not in cols]), keys, order, last=True)
    last = last.select(*cols)
    kept = target.join(last.select(*keys), list(keys), "left_anti")
    return kept.unionByName(last)
