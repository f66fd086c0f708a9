"""Data-quality reports over the raw sources and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadence.functions import decimal_int, epoch_day, round_half_away
from cadence.operators import column_violations, duplicate_keys
from cadence.plans.star import PLAY_PAGE

# Longest text the fact table's text columns accept, in characters.
MAX_TEXT = 256
TEXT_COLUMNS = ["artist", "song", "location", "userAgent", "firstName", "lastName"]


def duplicate_key_report(songs_raw: DataFrame, arrivals_raw: DataFrame, events_raw: DataFrame) -> DataFrame:
    """Declared keys that occur more than once in the raw sources."""
    song_ids = duplicate_keys(songs_raw, "song_id", F.col("song_id"))
    record_ids = duplicate_keys(arrivals_raw, "cicid", F.col("cicid").cast("decimal(38,0)").cast("string"))
    play_rows = events_raw.where(F.col("page") == PLAY_PAGE)
    play_key = F.when(
        F.col("ts").isNotNull() & F.col("userId").isNotNull() & F.col("sessionId").isNotNull(),
        F.concat_ws("|", F.col("ts").cast("string"), F.col("userId"), F.col("sessionId").cast("string")),
    )
    plays = duplicate_keys(play_rows, "play", play_key)
    return song_ids.unionByName(record_ids).unionByName(plays)


def play_rules() -> dict[str, F.Column]:
    """The fact table's column constraints as violation conditions over raw play rows."""
    too_long = F.lit(False)
    for c in TEXT_COLUMNS:
        too_long = too_long | F.coalesce(F.char_length(F.col(c)) > MAX_TEXT, F.lit(False))
    return {
        "ts_null": F.col("ts").isNull(),
        "user_id_invalid": F.coalesce(decimal_int(F.col("userId")).isNull(), F.lit(True)),
        "session_null": F.col("sessionId").isNull(),
        "text_too_long": too_long,
        "gender_length": F.col("gender").isNotNull() & (F.char_length(F.col("gender")) != 1),
        "song_missing": F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull(),
    }


def column_violation_report(events_raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report, quarantined rows, passed rows) for raw play rows."""
    return column_violations(events_raw.where(F.col("page") == PLAY_PAGE), play_rules())


def unmatched_plays_report(events_keyed: DataFrame, songs: DataFrame) -> DataFrame:
    """How many distinct plays resolve under the exact, title-and-artist and rounded rules.

    ``events_keyed`` holds one row per fact key with the chosen play's song, artist and
    length. It is joined once, to the distinct durations of each title and artist, which
    answer all three rules without multiplying rows.
    """
    catalog = songs.groupBy("title", "artist_name").agg(F.collect_set("duration").alias("durations"))
    p = events_keyed.select("song", "artist", "length")
    joined = p.join(catalog, (p["song"] == catalog["title"]) & (p["artist"] == catalog["artist_name"]), "left")
    length, rounded = F.col("length"), round_half_away(F.col("length"))
    return joined.agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.exists("durations", lambda d: d == length)).alias("matched_exact"),
        F.count("durations").alias("matched_title_artist"),
        F.count_if(F.exists("durations", lambda d: round_half_away(d) == rounded)).alias("matched_rounded"),
    ).withColumn("unmatched", F.col("plays") - F.col("matched_title_artist"))


def catalog_ambiguity_report(songs: DataFrame) -> DataFrame:
    """(title, artist_name) pairs naming more than one song id."""
    return (
        songs.groupBy("title", "artist_name")
        .agg(
            F.count_distinct("song_id").alias("songs"),
            F.count(F.lit(1)).alias("catalog_rows"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
        )
        .where(F.col("songs") > 1)
    )


def repeated_events_report(events_raw: DataFrame) -> DataFrame:
    """Events (rows equal in every column but the file) delivered more than once."""
    shown = ["sessionId", "itemInSession", "ts", "userId", "page"]
    others = [f for f in events_raw.schema if f.name not in (*shown, "file_name")]
    texts = [f.name for f in others if f.dataType == StringType()]
    # A digest stands for the long texts, so that they aren't shuffled.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*texts)), 256)).alias("_texts")
    return (
        events_raw.groupBy(*shown, *[f.name for f in others if f.name not in texts], digest)
        .agg(F.count(F.lit(1)).alias("copies"), F.size(F.collect_set("file_name")).cast("long").alias("files"))
        .where(F.col("copies") > 1)
        .select(
            F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
            "ts", F.col("userId").alias("user_id"), "page", "copies", "files",
        )
    )


def late_events_report(events_raw: DataFrame) -> DataFrame:
    """Per daily file: lines, lines from an earlier UTC day, and the largest lag in days."""
    file_day = F.try_to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    lag = F.datediff(file_day, epoch_day(F.col("ts")))
    return (
        events_raw.select("file_name", lag.alias("_lag"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_lag") > 0).alias("late_lines"),
            F.coalesce(F.max(F.when(F.col("_lag") > 0, F.col("_lag"))), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )
