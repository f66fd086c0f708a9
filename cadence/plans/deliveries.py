"""Star tables that grow by deliveries of log and song files.

Every delivery adds a folder to each table and never touches an earlier one. It counts once its
record is written, the last step of the run: readers take only recorded deliveries, so a run
that fails at any point leaves all five tables as they were, and the next one writes over what
it left. The record holds each table's row count, from which the next delivery numbers its plays.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cadence import schemas
from cadence.operators import surrogate_key
from cadence.operators.quality import DataQualityError
from cadence.plans import star
from cadence.plans.loads import empty_users, merge_users
from cadence.sinks import intermediates_removed, materialize, write_table
from cadence.sinks.files import latest_version, version_path
from cadence.sources import stage_event_log, stage_song_catalog

# Schema, key and partitions of each table. ``catalog`` keeps all song files for later matches.
TABLES = {
    "songplays": (schemas.SONGPLAYS, ["start_time", "user_id", "session_id"], ["year", "month"]),
    "users": (schemas.USERS_TRACKED, ["user_id"], []),
    "songs": (schemas.SONGS, ["song_id"], []),
    "artists": (schemas.ARTISTS, ["artist_id"], []),
    "time": (schemas.TIME, ["start_time"], ["year", "month"]),
}
RECORD = "table_name string, rows_added long, row_count long"


def _recorded(spark: SparkSession, root: str) -> tuple[int, dict[str, int]]:
    """The number of the last recorded delivery and each table's row count after it."""
    newest = latest_version(spark, f"{root}/deliveries")
    if newest is None:
        return 0, {}
    return int(newest.rsplit("=", 1)[1]), {r.table_name: r.row_count for r in spark.read.schema(RECORD).parquet(newest).collect()}


def _deliveries(spark: SparkSession, root: str, name: str, schema: StructType, last: int) -> DataFrame:
    """All rows that deliveries up to ``last`` stored, with their ``delivery``."""
    schema = StructType([*schema.fields, StructField("delivery", IntegerType())])
    if not last:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col("delivery") <= last).select(*schema.fieldNames())


def read_star_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the star tables after the last recorded delivery."""
    root = root.rstrip("/")
    rows = _deliveries(spark, root, name, TABLES[name][0], _recorded(spark, root)[0])
    if name != "users":
        return rows.drop("delivery")
    # A delivery stores all users that it has plays of: the first one names them, and the level
    # is that of the latest play, whichever delivery brought it.
    names = F.struct("first_name", "last_name", "gender")
    users = rows.groupBy("user_id").agg(F.min_by(names, "delivery").alias("_n"), F.max(F.struct("last_seen", "level")).alias("_l"))
    return users.select("user_id", "_n.*", "_l.level")


def _new_rows(rows: DataFrame, stored: DataFrame, keys: list[str], partitions: list[str]) -> DataFrame:
    """The rows whose key isn't stored; in partitioned tables, only days that both have are compared."""
    others = None
    if partitions:
        touched = rows.select(*partitions).distinct().collect()
        inside = [reduce(and_, [F.col(c).eqNullSafe(r[c]) for c in partitions]) for r in touched]
        stored = stored.where(reduce(or_, inside, F.lit(False)))
        rows, others = star.by_shared_day(rows, stored)
    held = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
    new = rows.join(held, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_anti")
    return new if others is None else others.unionByName(new)


@intermediates_removed()
def append_delivery(spark: SparkSession, events_raw: DataFrame, songs_raw: DataFrame, root: str) -> DataFrame:
    """Add a delivery's new rows to the star tables below ``root``.

    A stored key keeps its row, and new plays are matched to the songs of all deliveries.
    Returns ``table_name``, ``rows_added`` and ``row_count``. Raises ``DataQualityError``, naming
    the table, if one would be empty. A delivery given twice adds nothing. Two runs at once on
    the same ``root`` aren't supported.
    """
    root = root.rstrip("/")
    last, counts = _recorded(spark, root)
    own = f"delivery={last + 1}"
    plays = materialize(star.plays(stage_event_log(events_raw)).select(*star.PLAY_COLUMNS), "plays")
    songs = stage_song_catalog(songs_raw)
    write_table(songs, f"{root}/catalog/{own}")
    catalog = _deliveries(spark, root, "catalog", schemas.STAGED_SONGS, last + 1)

    rows = {
        "songplays": star.fact_songplays(plays, catalog, numbered=False),
        "users": merge_users(empty_users(spark), plays),
        "songs": star.dim_songs(songs),
        "artists": star.dim_artists(songs),
        "time": star.dim_time(plays),
    }
    record = []
    for name, (schema, keys, partitions) in TABLES.items():
        batch = materialize(rows[name], name)
        stored = _deliveries(spark, root, name, schema, last)
        new = _new_rows(batch, stored, keys, partitions)
        if name == "songplays":
            new = surrogate_key(new.drop("songplay_id"), keys, "songplay_id", counts.get(name, 0))
        elif name == "users":
            added = new.count()
            new = batch
        write_table(new.select(*schema.fieldNames()), f"{root}/{name}/{own}", partition_by=partitions, rebalance=name != "songplays")
        if name != "users":
            written = _deliveries(spark, root, name, schema, last + 1).where(F.col("delivery") == last + 1)
            added = written.count()
        total = counts.get(name, 0) + added
        if not total:
            raise DataQualityError(f"data quality check failed: table {name} would be empty")
        record.append((name, added, total))
    report = spark.createDataFrame(record, RECORD)
    write_table(report.coalesce(1), version_path(f"{root}/deliveries", last + 1))
    return report
