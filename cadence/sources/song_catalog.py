"""The song catalog: one JSON object per file, three folders below the catalog root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.schemas import RAW_SONG_FILE
from cadence.sources._files import with_source_name


def read_song_files(spark: SparkSession, root: str, multiline: bool = False) -> DataFrame:
    """Read ``root/*/*/*/*.json`` with the declared raw schema; ``file_name`` is the path
    from the root folder's name on (``song_data/A/B/C/TR....json``)."""
    df = (
        spark.read.schema(RAW_SONG_FILE)
        .option("multiLine", str(multiline).lower())
        .json(f"{root.rstrip('/')}/*/*/*/*.json")
    )
    return with_source_name(df, root)


def stage_song_catalog(raw: DataFrame) -> DataFrame:
    """Typed staging rows, one per song file; values unchanged, integer columns as int."""
    return raw.select(
        "song_id",
        "title",
        "artist_id",
        "artist_name",
        "artist_location",
        F.col("artist_latitude").cast("double").alias("artist_latitude"),
        F.col("artist_longitude").cast("double").alias("artist_longitude"),
        F.col("duration").cast("double").alias("duration"),
        F.col("year").cast("int").alias("year"),
        F.col("num_songs").cast("int").alias("num_songs"),
        "file_name",
    )
