"""Query-shaped play tables from the daily CSV event files.

The CSV rows are consolidated into an eleven-column play table, then stored three times,
each copy keyed and clustered for one question:

* by (session_id, item_in_session): what was heard at a session and item;
* by (user_id, session_id) ordered by item_in_session: a user's session in order;
* by song title: who listened to a song.

A repeated key keeps the row from the latest daily file, as a keyed store overwrites an
existing key. Each table is written bucketed on its partition key and sorted on its
clustering columns, so a lookup on the partition key reads one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import pick_per_key
from cadence.sinks import create_namespace, write_clustered
from cadence.sources import stage_event_csv

CONSOLIDATED_COLUMNS = [
    "artist", "first_name", "gender", "item_in_session", "last_name", "length", "level",
    "location", "session_id", "song", "user_id",
]


def consolidate_events(raw_csv: DataFrame) -> DataFrame:
    """Play rows of the CSV files (artist not the empty string), typed, ``file_name`` kept.

    Repeated rows stay. Text is kept exactly except that empty strings become null.
    """
    kept = raw_csv.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    return stage_event_csv(kept).select(*CONSOLIDATED_COLUMNS, "file_name")


def _latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    full = rows
    for k in keys:
        full = full.where(F.col(k).isNotNull())
    return pick_per_key(full.select(*keys, *values, "file_name"), keys, ["file_name"], values, last=True).select(
        *keys, *values
    )


def table_by_session_item(consolidated: DataFrame) -> DataFrame:
    """(session_id, item_in_session) -> artist_name, song_title, song_length."""
    rows = consolidated.select(
        "session_id", "item_in_session", F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"), F.col("length").alias("song_length"), "file_name",
    )
    return _latest_per_key(rows, ["session_id", "item_in_session"], ["artist_name", "song_title", "song_length"])


def table_by_user_session(consolidated: DataFrame) -> DataFrame:
    """(user_id, session_id, item_in_session) -> artist_name, song_title, first_name, last_name."""
    rows = consolidated.select(
        "user_id", "session_id", "item_in_session", F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"), "first_name", "last_name", "file_name",
    )
    return _latest_per_key(
        rows, ["user_id", "session_id", "item_in_session"], ["artist_name", "song_title", "first_name", "last_name"]
    )


def table_by_song(consolidated: DataFrame) -> DataFrame:
    """(song_title, session_id, user_id, item_in_session) -> first_name, last_name."""
    rows = consolidated.select(
        F.col("song").alias("song_title"), "session_id", "user_id", "item_in_session",
        "first_name", "last_name", "file_name",
    )
    return _latest_per_key(
        rows, ["song_title", "session_id", "user_id", "item_in_session"], ["first_name", "last_name"]
    )


# Storage layout of each keyed table: (bucket columns, sort columns). Spark skips buckets only
# where a single column sets them.
LAYOUTS = {
    "session_item": (["session_id"], ["session_id", "item_in_session"]),
    "user_session": (["user_id"], ["user_id", "session_id", "item_in_session"]),
    "song_listeners": (["song_title"], ["song_title", "session_id", "user_id", "item_in_session"]),
}


BUILDERS = {
    "session_item": table_by_session_item,
    "user_session": table_by_user_session,
    "song_listeners": table_by_song,
}


def store_keyed_tables(
    spark: SparkSession,
    consolidated: DataFrame,
    namespace: str,
    root: str,
    buckets: int,
    names: tuple[str, ...] = tuple(BUILDERS),
) -> dict[str, str]:
    """Create ``namespace`` if absent and store the keyed tables ``names`` in it, each
    bucketed on its partition key and sorted on its clustering columns.

    Returns the fully qualified table name of each.
    """
    create_namespace(spark, namespace, root)
    return {name: store_rows(BUILDERS[name](consolidated), namespace, root, buckets, name) for name in names}


def store_rows(rows: DataFrame, namespace: str, root: str, buckets: int, name: str) -> str:
    """Store ``rows`` as the keyed table ``name`` in its layout, replacing what it held."""
    bucket_by, sort_by = LAYOUTS[name]
    write_clustered(rows, f"`{namespace}`.`{name}`", f"{root.rstrip('/')}/{name}", bucket_by, sort_by, buckets)
    return f"{namespace}.{name}"


def lookup_session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, title and length heard at one session and item (zero or one row)."""
    return table.where(
        (F.col("session_id") == F.lit(session_id).cast("int")) & (F.col("item_in_session") == F.lit(item_in_session).cast("int"))
    ).select("artist_name", "song_title", "song_length")


def lookup_user_session(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """A user's session: item, artist, title and the user's name, in item order."""
    return (
        table.where((F.col("user_id") == F.lit(user_id).cast("int")) & (F.col("session_id") == F.lit(session_id).cast("int")))
        .select("item_in_session", "artist_name", "song_title", "first_name", "last_name")
        .orderBy("item_in_session")
    )


def lookup_song_listeners(table: DataFrame, title: str) -> DataFrame:
    """Every stored play of the title (matched exactly), one row per play."""
    return table.where(F.col("song_title") == F.lit(title)).select(
        "session_id", "user_id", "item_in_session", "first_name", "last_name"
    )


def song_listeners_distinct(table: DataFrame, title: str) -> DataFrame:
    """Each user who played the title once, named from their earliest (session, item) play,
    with the number of plays."""
    rows = table.where(F.col("song_title") == F.lit(title))
    order = F.struct("session_id", "item_in_session", "first_name", "last_name")
    return (
        rows.groupBy("user_id")
        .agg(F.min_by(F.struct("first_name", "last_name"), order).alias("_n"), F.count(F.lit(1)).alias("plays"))
        .select("user_id", "_n.first_name", "_n.last_name", "plays")
    )
