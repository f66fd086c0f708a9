"""A table filled by deliveries that each repeat all records of the year so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cadence.sinks import materialize
from cadence.sinks.versions import VersionedTable

REPORT = "delivery int, rows_added long, rows_changed long, row_count long"


class YearToDateTable:
    """Records below ``root``, one per ``key``, as the newest delivery that holds them gives them.

    Besides the columns of ``schema``, ``added_in`` and ``changed_in`` tell which delivery brought
    a record and which one last changed a value of it, so that later jobs can take only what is
    new. Deliveries are numbered from 1. Each is published as a whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str):
        self.spark, self.columns, self.key = spark, schema.fieldNames(), key
        marks = [StructField(name, IntegerType()) for name in ("added_in", "changed_in")]
        self.table = VersionedTable(spark, root, StructType([*schema.fields, *marks]))
        self.empty = spark.createDataFrame([], self.table.schema)

    def read(self) -> DataFrame:
        return self.table.read() if self.table.current else self.empty

    def merge(self, delivery: DataFrame) -> DataFrame:
        """Merge a delivery and return its number, the records that it added and changed, and
        those stored now: delivery, rows_added, rows_changed, row_count.

        Repeated rows count once. Where rows with the same key differ, the smallest by its
        columns in order is taken. Rows without a key are left out.
        """
        number = F.lit(self.table.current + 1)
        self.table.publish(lambda: self._merged(delivery.where(F.col(self.key).isNotNull()), number))
        added = F.col("added_in") == number
        counts = self.read().agg(F.count_if(added), F.count_if(~added & (F.col("changed_in") == number)), F.count(F.lit(1))).first()
        return self.spark.createDataFrame([(self.table.current, *counts)], REPORT)

    def _merged(self, delivery: DataFrame, number: Column) -> DataFrame:
        """The stored records after ``delivery``.

        A digest tells whether a record has changed, so stored values are only moved for records
        that the delivery lacks, and a delivery that repeats all of them moves none."""
        values = [c for c in self.columns if c != self.key]
        given = delivery.groupBy(self.key).agg(F.min(F.struct(*values)).alias("_new")).select(self.key, "_new.*")
        stored = self.read()
        held = stored.select(self.key, _digest(values).alias("_old"), "added_in", "changed_in")
        changed = ~_digest(values).eqNullSafe(F.col("_old"))
        merged = given.join(held, self.key, "left").select(
            *self.columns, F.coalesce("added_in", number).alias("added_in"), F.when(changed, number).otherwise(F.col("changed_in")).alias("changed_in")
        )
        lacking = materialize(stored.select(self.key).join(delivery.select(self.key), self.key, "left_anti"), "lacking-records")
        return merged.unionByName(stored.join(lacking, self.key, "left_semi"))


def _digest(columns: list[str]) -> Column:
    """128 bits that stand for the values of ``columns``. Hashes pass over missing values, so
    these are named beside them."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(missing, *columns), F.xxhash64(F.lit(1), missing, *columns))
