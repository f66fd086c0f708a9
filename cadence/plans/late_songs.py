"""Give stored plays the songs whose files arrive after them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions import epoch_to_timestamp
from cadence.plans import star
from cadence.sinks import intermediates_removed, materialize, read_back
from cadence.sinks.files import replace_partitions, set_aside

KEYS = ["start_time", "user_id", "session_id"]
PARTITIONS = ["year", "month"]


@intermediates_removed()
def match_late_songs(spark: SparkSession, table_path: str, play_rows: DataFrame, new_songs: DataFrame) -> DataFrame:
    """Match the songplays stored at ``table_path`` with ``new_songs`` and return what changed.

    ``play_rows`` are the plays that the table was built from. A stored play takes a new song if
    it has none or one with a larger id, as if all songs had been there from the start. Only
    months with such plays are rewritten. Returns start_time, user_id, session_id, old_song_id,
    new_song_id and new_artist_id; the same songs given again change nothing.
    """
    stored = read_back(spark, table_path, schemas.SONGPLAYS)
    found = star.plays_with_songs(play_rows, new_songs).where("song_id IS NOT NULL")
    found = found.select(epoch_to_timestamp("ts").alias("_start"), F.col("user_id").alias("_user"), F.col("session_id").alias("_session"), F.col("song_id").alias("new_song_id"), F.col("artist_id").alias("new_artist_id"))
    same = F.col("start_time").eqNullSafe(F.col("_start")) & (F.col("user_id") == F.col("_user")) & F.col("session_id").eqNullSafe(F.col("_session"))
    better = F.col("song_id").isNull() | (F.col("new_song_id") < F.col("song_id"))
    changes = stored.join(found, same).where(better).select("songplay_id", *KEYS, *PARTITIONS, F.col("song_id").alias("old_song_id"), "new_song_id", "new_artist_id")
    changes = materialize(changes, "late-songs", keep=True)
    touched = changes.select(*PARTITIONS).distinct().collect()
    if touched:
        months = reduce(or_, [F.col("year").eqNullSafe(r["year"]) & F.col("month").eqNullSafe(r["month"]) for r in touched])
        rows = stored.where(months).join(changes.select("songplay_id", "new_song_id", "new_artist_id"), "songplay_id", "left")
        is_new = F.col("new_song_id").isNotNull()
        updated = {c: F.when(is_new, F.col(f"new_{c}")).otherwise(F.col(c)) for c in ("song_id", "artist_id")}
        with set_aside(rows.withColumns(updated).select(*schemas.SONGPLAYS.fieldNames()), "songplays") as held:
            # Files are read together until a task has enough to write: there are few of those.
            replace_partitions(held, table_path, PARTITIONS, rebalance=False)
    return changes.select(*KEYS, "old_song_id", "new_song_id", "new_artist_id")
