"""Erase users from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sinks import intermediates_removed, materialize
from cadence.sinks.files import refresh_partitions, set_aside


@dataclass(frozen=True)
class UserTable:
    """A stored table with a ``user_id`` column. ``write`` replaces all its rows. If ``path`` is
    given, the table lies there partitioned by ``partition_by``, and only partitions that hold an
    erased user are written again."""

    read: Callable[[], DataFrame]
    write: Callable[[DataFrame], object] | None = None
    path: str | None = None
    partition_by: Sequence[str] = ()


@intermediates_removed()
def erase_users(spark: SparkSession, tables: Mapping[str, UserTable], user_ids: DataFrame) -> DataFrame:
    """Remove all rows of the users in ``user_ids`` (a column ``user_id``) from each table.

    Returns ``table_name``, ``rows_before``, ``rows_erased`` and ``rows_left``. Rows without a
    user stay, and a table without any of the users isn't written. The rows that stay are held
    aside while a table is overwritten and removed afterwards; nothing else is copied, so no
    erased row is left in a file.
    """
    ids = materialize(user_ids.where("user_id IS NOT NULL").select("user_id").distinct(), "erased-users")
    report = []
    for name, table in tables.items():
        rows = table.read()
        before, erased = rows.count(), rows.join(ids, "user_id", "left_semi")
        if table.partition_by:
            counts = erased.groupBy(*table.partition_by).count().collect()
            gone = sum(r["count"] for r in counts)
            if gone:
                touched = spark.createDataFrame([tuple(r[c] for c in table.partition_by) for r in counts], rows.select(*table.partition_by).schema)
                same = [rows[c].eqNullSafe(touched[c]) for c in table.partition_by]
                # Broadcast, since Spark can't tell that it is small and would shuffle the table.
                left = rows.join(F.broadcast(touched), same, "left_semi").join(ids, "user_id", "left_anti").select(*rows.columns)
                with set_aside(left, name) as kept:
                    refresh_partitions(kept, table.path, table.partition_by, counts)
        else:
            gone = erased.count()
            if gone:
                with set_aside(rows.join(ids, "user_id", "left_anti").select(*rows.columns), name) as kept:
                    table.write(kept)
        report.append((name, before, gone, before - gone))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_left long")
