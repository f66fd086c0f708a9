"""The songplay table by log folder, so that a month of logs can be staged again.

A play often comes in more than one folder: late lines are delivered with a later month, and
some lines twice. The table therefore keeps a row for each play and folder that gave it, in a
partition of its own below the play's month. Staging a folder again replaces its rows alone;
what other folders gave stays, even of the same plays. Readers get each play once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions import epoch_day, epoch_to_timestamp
from cadence.plans import star
from cadence.sinks import intermediates_removed, materialize, read_back, write_table
from cadence.sinks.files import refresh_partitions
from cadence.sources import stage_event_log, stage_song_catalog

KEYS = ["start_time", "user_id", "session_id"]
PARTITIONS = ["year", "month", "folder"]
STORED = schemas._struct(
    *[(f.name, f.dataType) for f in schemas.SONGPLAYS.fields], ("item_in_session", schemas.I), ("song", schemas.S),
    ("artist", schemas.S), ("length", schemas.D), ("folder", schemas.S),
)


def log_folder(file_name: Column) -> Column:
    """The month folder ``yyyy-MM`` of a log file ``.../yyyy/MM/name``; other files share 'other'."""
    month = F.regexp_extract(file_name, r"([0-9]{4}/[0-9]{2})/[^/]*$", 1)
    return F.when(month == "", F.lit("other")).otherwise(F.coalesce(F.translate(month, "/", "-"), F.lit("other")))


def _day() -> Column:
    return F.unix_date(F.to_date("start_time"))


def _plays_by_folder(events_raw: DataFrame, songs_raw: DataFrame, first_id: int) -> DataFrame:
    plays = star.plays(stage_event_log(events_raw)).withColumn("folder", log_folder(F.col("file_name")))
    rows = star.numbered_plays(plays, stage_song_catalog(songs_raw), "folder", first_id=first_id)
    day = epoch_day(F.col("ts"))
    rows = rows.withColumns({"start_time": epoch_to_timestamp("ts"), "year": F.year(day), "month": F.month(day)})
    return rows.select(*STORED.fieldNames())


@intermediates_removed()
def write_songplays(events_raw: DataFrame, songs_raw: DataFrame, table_path: str) -> None:
    """Store the plays of all log folders in ``events_raw``, replacing the table."""
    write_table(_plays_by_folder(events_raw, songs_raw, 0), table_path, partition_by=PARTITIONS, rebalance=False)


def read_songplays(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored fact, each play once. A filter on year and month reaches the partitions."""
    return star.plays_once(read_back(spark, table_path, STORED), "folder", _day())


@intermediates_removed()
def restage_folder(spark: SparkSession, events_raw: DataFrame, songs_raw: DataFrame, table_path: str, folder: str) -> DataFrame:
    """Replace what the log folder ``folder`` (``yyyy-MM``) gave the table by its present
    content ``events_raw``, and return the months that it has or had plays in, as stored now.

    Plays that are stored already keep their id, new ones are numbered after the largest.
    Lines of other folders in ``events_raw`` are left out.
    """
    stored = read_back(spark, table_path, STORED)
    last = stored.agg(F.max("songplay_id")).first()[0]
    own = events_raw.where(log_folder(F.col("file_name")) == folder)
    given = materialize(_plays_by_folder(own, songs_raw, 0 if last is None else last + 1), "folder-plays")
    before = stored.where(F.col("folder") == folder).select(*PARTITIONS)
    touched = given.select(*PARTITIONS).union(before).distinct().collect()
    if not touched:
        return read_songplays(spark, table_path).limit(0)
    months = reduce(or_, [F.col("year").eqNullSafe(r["year"]) & F.col("month").eqNullSafe(r["month"]) for r in touched])
    known = stored.where(months).groupBy(*[F.col(k).alias(f"_{k}") for k in KEYS]).agg(F.min("songplay_id").alias("_id"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS])
    # Plays of days that the table holds nothing of are new without being looked up.
    held = star.on_days(_day(), [r["day"] for r in stored.where(months).select(_day().alias("day")).distinct().collect()])
    found = given.where(held).join(known, same, "left").withColumn("songplay_id", F.coalesce("_id", "songplay_id"))
    numbered = materialize(given.where(~held).unionByName(found.select(*given.columns)), "numbered-plays")
    # A folder has plays in few months, so that each task writes few files as it is.
    refresh_partitions(numbered, table_path, PARTITIONS, touched, rebalance=False)
    return read_songplays(spark, table_path).where(months)
