"""A table of which every load publishes a whole new version, with a bounded number kept."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadence.sinks.files import _remove, intermediates_removed, latest_version, read_back, version_path, write_table


class VersionedTable:
    """The versions of one table below ``root``, numbered from 1.

    A version counts once it is wholly written, so a failed load leaves the current one in
    place and removes nothing. After each load, versions beyond the newest ``keep`` go; readers
    of the previous version can thus finish. Only versions that this object has published are
    removed: what an earlier run left is read and counted on from, but never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: Sequence[str] = (), keep: int = 2, rebalance: bool = True):
        self.spark, self.root, self.schema, self.partition_by, self.keep = spark, root, schema, partition_by, keep
        self.rebalance = rebalance  # as of write_table
        newest = latest_version(spark, root)
        self.current = int(newest.rsplit("=", 1)[1]) if newest else 0
        self.published: list[int] = []
        self.removed: list[int] = []

    def publish(self, build: Callable[[], DataFrame]) -> int:
        """Write what ``build`` returns as the next version, make it current and clean up, the
        intermediate rows of the load included. Returns the version's number."""
        with intermediates_removed():
            write_table(build().select(*self.schema.fieldNames()), version_path(self.root, self.current + 1), partition_by=self.partition_by, rebalance=self.rebalance)
        self.current += 1
        self.published.append(self.current)
        self.clean_up()
        return self.current

    def clean_up(self) -> None:
        """Remove the published versions beyond the newest ``keep``."""
        while self.published and self.published[0] <= self.current - self.keep:
            number = self.published.pop(0)
            _remove(self.spark, version_path(self.root, number))
            self.removed.append(number)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version``, by default the current one."""
        return read_back(self.spark, version_path(self.root, version or self.current), self.schema)

    def report(self) -> DataFrame:
        """For each version that this object published: its number, whether it is 'current',
        'previous' or 'removed', and the rows that can be read from it."""
        rows = [(v, "removed", None) for v in self.removed]
        rows += [(v, "current" if v == self.current else "previous", self.read(v).count()) for v in self.published]
        return self.spark.createDataFrame(rows, "version int, status string, row_count long")
