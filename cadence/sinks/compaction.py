"""A partitioned table that many small loads add files to, and that is compacted now and then."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.session import run_folder
from cadence.sinks.files import _quoted, _remove, write_table

TARGET_BYTES = 128 * 1024 * 1024


class LoadedTable:
    """The new catalog table ``table``, stored in a new folder below ``root`` and partitioned by
    whole numbers.

    The catalog holds the folder of each partition. A compaction writes a partition's rows to a
    new folder and then points the catalog to it in one step, so a query reads either the old
    files or the new ones, and a failed run leaves the old ones in use. Loads and compactions
    must not run at the same time.
    """

    def __init__(self, spark: SparkSession, table: str, root: str, schema: StructType, partition_by: Sequence[str]):
        self.spark, self.table, self.partition_by = spark, _quoted(table), list(partition_by)
        self.replaced: list[str] = []
        self.folders: dict[tuple[int, ...], str] = {}
        self.root = f"{root.rstrip('/')}/loaded-{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = ", ".join(f"`{c}`" for c in self.partition_by)
        spark.sql(f"CREATE TABLE {self.table} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION '{self.root}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def load(self, rows: DataFrame) -> None:
        """Add ``rows`` in files of their own."""
        stored = self.read().columns
        rows.select(*stored).write.insertInto(self.table)

    def files(self) -> DataFrame:
        """Per partition: row_count, files and bytes. Rows that lack a partition value are left
        out, and stay in the files that they were loaded in."""
        each = self.read().dropna(subset=self.partition_by).groupBy(*self.partition_by, "_metadata.file_path").agg(F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("size"))
        return each.groupBy(*self.partition_by).agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))

    def compact(self, order_by: Sequence[str], target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Merge the files of each partition that has more than its size needs at ``target_bytes``
        a file. Rows are dealt to files in the order of ``order_by``.

        Returns the partition columns, row_count, files_before and files_after. The replaced
        files stay for queries that are still reading them, until :meth:`remove_replaced`.
        """
        before = self.files().collect()
        for part in before:
            most = -(-part["bytes"] // target_bytes)
            if part["files"] > most:
                self._rewrite(tuple(part[c] for c in self.partition_by), order_by, most, part["row_count"])
        held = self.spark.createDataFrame(
            [(*[part[c] for c in self.partition_by], part["files"]) for part in before], ", ".join([*[f"{c} int" for c in self.partition_by], "files_before long"])
        )
        after = self.files().withColumnRenamed("files", "files_after").drop("bytes")
        return held.join(after, self.partition_by).select(*self.partition_by, "row_count", "files_before", "files_after")

    def _rewrite(self, values: tuple[int, ...], order_by: Sequence[str], files: int, row_count: int) -> None:
        named = list(zip(self.partition_by, values, strict=True))
        rows = self.read()
        for name, value in named:
            rows = rows.where(F.col(name) == value)
        folder = run_folder(self.spark, "compacted")
        write_table(rows.drop(*self.partition_by).repartitionByRange(files, *order_by).sortWithinPartitions(*order_by), folder)
        written = self.spark.read.parquet(folder).count()
        if written != row_count:
            _remove(self.spark, folder)
            raise RuntimeError(f"{self.table} {named}: {written} of {row_count} rows written; was a load running?")
        spec = ", ".join(f"`{name}` = {value}" for name, value in named)
        self.spark.sql(f"ALTER TABLE {self.table} PARTITION ({spec}) SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.table)
        first = "/".join([self.root, *[f"{name}={value}" for name, value in named]])
        self.replaced.append(self.folders.get(values, first))
        self.folders[values] = folder

    def remove_replaced(self) -> None:
        """Remove the files that compactions have replaced. Call it once the queries that began
        before the last compaction are over."""
        while self.replaced:
            _remove(self.spark, self.replaced.pop())
