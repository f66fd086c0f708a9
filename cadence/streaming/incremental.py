"""Incremental loads over arriving log files.

Each load is a Structured Streaming file source (declared schema, progress kept in a
checkpoint folder) whose micro-batches are merged into Parquet tables by ``foreachBatch``.
Every batch merge is repeatable: replaying a batch after a restart produces the same
tables, so the at-least-once delivery of ``foreachBatch`` yields exactly-once results.
No watermark is used: a play arriving days late still lands in its own period.

* ``start_songplays_stream``: the songplay fact (default rules), a folder per batch and in it
  per year, month and day; a play key seen again keeps one row, the play with the smallest
  item supplying it, whatever batches the plays came in.
* ``start_users_stream``: the user dimension, names from the earliest play seen and level
  from the latest, by play order rather than arrival order.
* ``start_hourly_plays_stream``: distinct plays and listeners per UTC hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence import schemas
from cadence.functions import epoch_day, epoch_hour, epoch_to_timestamp
from cadence.plans import star
from cadence.plans.loads import empty_users, merge_users
from cadence.session import shared_folder
from cadence.sinks import read_back, write_table
from cadence.sinks.files import latest_version, replace_partitions, version_path
from cadence.sources import stage_event_log

# Stored songplay rows keep all that decides between copies of a play, the day that sub-partitions
# each month, and their batch.
STORED_SONGPLAYS = schemas._struct(
    *[(f.name, f.dataType) for f in schemas.SONGPLAYS.fields], ("item_in_session", schemas.I), ("song", schemas.S),
    ("artist", schemas.S), ("length", schemas.D), ("day", schemas.I), ("batch", schemas.L),
)
PLAY_KEYS = schemas._struct(("ts", schemas.L), ("user_id", schemas.I), ("session_id", schemas.I), ("day", schemas.DT))
HOURLY = schemas._struct(("hour_start", schemas.TS), ("plays", schemas.L), ("listeners", schemas.L), ("day", schemas.DT))
# Room for 2**40 plays in a batch and eight million batches.
BATCH_ID_SHIFT = 40


def read_log_stream(spark: SparkSession, source: str, fmt: str = "json", max_files: int | None = None) -> DataFrame:
    """New event-log files below ``source`` as a stream, read with the declared raw schema."""
    reader = spark.readStream.schema(schemas.RAW_EVENT_LOG).format(fmt).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.load(source)
    return df.withColumn("file_name", F.coalesce(F.col("file_name"), F.col("_metadata.file_path")))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---- songplay fact -----------------------------------------------------------------------


def merge_songplays_batch(batch_raw: DataFrame, batch_id: int, songs: DataFrame, table_path: str) -> None:
    """Add one batch of raw log rows to the stored fact at ``table_path``.

    Each batch has a folder of its own, so a batch never rewrites what earlier ones stored, and
    a replay after a crash replaces only what the same batch had written.
    """
    # Ids depend only on the batch and the key's position in it, so a replay reproduces them.
    keyed = star.numbered_plays(star.plays(stage_event_log(batch_raw)), songs, first_id=batch_id << BATCH_ID_SHIFT)
    day = epoch_day(F.col("ts"))
    rows = keyed.select(
        "*", epoch_to_timestamp("ts").alias("start_time"), F.year(day).alias("year"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    )
    rows = rows.select(*[c for c in STORED_SONGPLAYS.fieldNames() if c != "batch"])
    write_table(rows, f"{table_path.rstrip('/')}/batch={batch_id}", "overwrite", ["year", "month", "day"], rebalance=False)


def start_songplays_stream(
    spark: SparkSession,
    source: str,
    songs: DataFrame,
    table_path: str,
    checkpoint: str,
    fmt: str = "json",
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the incremental fact load; with ``available_now`` it stops when caught up."""
    shared_folder(spark)
    stream = read_log_stream(spark, source, fmt, max_files)
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_songplays_batch(df, batch_id, songs, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_songplays(spark: SparkSession, table_path: str) -> DataFrame:
    """The incrementally loaded fact with its published columns, one row per play key.

    Copies of a play that came in several batches are reduced by the rule that a single batch
    follows. A filter on year and month reaches the stored partitions.
    """
    if not _exists(spark, table_path):
        return spark.createDataFrame([], schemas.SONGPLAYS)
    day = F.col("year").cast("long") * 10000 + F.col("month") * 100 + F.col("day")
    return star.plays_once(read_back(spark, table_path, STORED_SONGPLAYS), "batch", day)


# ---- user dimension ------------------------------------------------------------------------


def merge_users_batch(batch_raw: DataFrame, batch_id: int, root: str) -> None:
    """Merge one batch into the latest user version below ``root`` and write version
    ``batch_id``; a replay rewrites the same version from the same inputs."""
    spark = batch_raw.sparkSession
    previous = latest_version(spark, root, before=batch_id)
    current = read_back(spark, previous, schemas.USERS_TRACKED) if previous else empty_users(spark)
    merged = merge_users(current, star.plays(stage_event_log(batch_raw)))
    write_table(merged.select(*schemas.USERS_TRACKED.fieldNames()), version_path(root, batch_id))


def start_users_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, fmt: str = "json", available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    stream = read_log_stream(spark, source, fmt, max_files)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: merge_users_batch(df, batch_id, root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_users(spark: SparkSession, root: str) -> DataFrame:
    """The current user dimension (latest complete version)."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schemas.USERS)
    return read_back(spark, path, schemas.USERS_TRACKED).select(*schemas.USERS.fieldNames())


# ---- plays per hour ------------------------------------------------------------------------


def merge_hourly_batch(batch_raw: DataFrame, batch_id: int, keys_path: str, hourly_path: str) -> None:
    """Add the batch's new play keys to the key table (partitioned by UTC day), then
    recompute the hourly counts of every day the batch touched."""
    spark = batch_raw.sparkSession
    plays = star.plays(stage_event_log(batch_raw)).where(F.col("user_id").isNotNull())
    keys = plays.select("ts", "user_id", "session_id", epoch_day(F.col("ts")).alias("day")).distinct()
    days = [r["day"] for r in keys.select("day").distinct().collect()]
    if not days:
        return
    if _exists(spark, keys_path):
        known = read_back(spark, keys_path, PLAY_KEYS).where(F.col("day").isin(days))
        keys = keys.join(known, ["ts", "user_id", "session_id", "day"], "left_anti")
    write_table(keys, keys_path, "append", ["day"])
    stored = read_back(spark, keys_path, PLAY_KEYS).where(F.col("day").isin(days))
    hourly = (
        stored.groupBy(epoch_hour(F.col("ts")).alias("hour_start"), "day")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
        .select(*HOURLY.fieldNames())
    )
    replace_partitions(hourly, hourly_path, ["day"])


def start_hourly_plays_stream(
    spark: SparkSession, source: str, keys_path: str, hourly_path: str, checkpoint: str, fmt: str = "json",
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    shared_folder(spark)
    stream = read_log_stream(spark, source, fmt, max_files)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: merge_hourly_batch(df, batch_id, keys_path, hourly_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_plays(spark: SparkSession, hourly_path: str) -> DataFrame:
    return read_back(spark, hourly_path, HOURLY).select("hour_start", "plays", "listeners")
