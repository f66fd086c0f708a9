"""Keep one row per key: the first (or last) in an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] | None = None,
    last: bool = False,
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that comes first (or last) in ``order``.

    The remaining value columns break ties, so the pick is deterministic. This is a hash
    aggregate of ``min_by``/``max_by`` over structs, not a window: each task reduces its
    rows per key before the shuffle, so a key holding a large share of the rows is reduced
    to one row per task instead of being sorted in one task.
    """
    keys = list(keys)
    values = [c for c in (values if values is not None else df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])
    chooser = F.max_by if last else F.min_by
    picked = df.groupBy(*keys).agg(chooser(F.struct(*values), ordering).alias("_picked"))
    return picked.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in values])
