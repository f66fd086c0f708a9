"""The JSON event log: one object per line, one file per day below a log root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import decimal_int, epoch_to_timestamp
from cadence.schemas import RAW_EVENT_LOG
from cadence.sources._files import with_source_name


def read_event_log(spark: SparkSession, root: str, infer: bool = False) -> DataFrame:
    """Read every ``*.json`` or ``*.json.gz`` file below ``root`` with the declared raw schema (or, with
    ``infer=True``, a schema inferred by an extra pass over the files).

    ``file_name`` is the file's path from the root folder's name on
    (``log_data/yyyy/MM/yyyy-MM-dd-events.json``), unless a record names its source file
    itself (as re-exported logs do).
    """
    reader = spark.read if infer else spark.read.schema(RAW_EVENT_LOG)
    df = (
        reader.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json{,.gz}")
        .option("mode", "PERMISSIVE")
        .json(root)
    )
    return with_source_name(df, root)


def read_event_log_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Read only one month's folder ``root/yyyy/MM`` of the log; ``file_name`` keeps the
    root folder's name as its first part."""
    df = (
        spark.read.schema(RAW_EVENT_LOG)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json{,.gz}")
        .json(f"{root.rstrip('/')}/{year:04d}/{month:02d}")
    )
    return with_source_name(df, root)


def stage_event_log(raw: DataFrame) -> DataFrame:
    """Typed staging rows, one per raw line, nothing dropped.

    Names become snake_case; text is kept exactly; ``user_id`` is the decimal integer
    ``userId`` spells (null when empty or not a plain integer); ``start_time`` is ``ts``
    as an instant with milliseconds.
    """
    return raw.select(
        F.col("artist"),
        F.col("auth"),
        F.col("firstName").alias("first_name"),
        F.col("gender"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        F.col("length").cast("double").alias("length"),
        F.col("level"),
        F.col("location"),
        F.col("method"),
        F.col("page"),
        F.col("registration").cast("decimal(20,0)").cast("long").alias("registration"),
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("song"),
        F.col("status").cast("int").alias("status"),
        F.col("ts").cast("long").alias("ts"),
        epoch_to_timestamp(F.col("ts")).alias("start_time"),
        F.col("userAgent").alias("user_agent"),
        decimal_int(F.col("userId")).alias("user_id"),
        F.col("file_name"),
    )
