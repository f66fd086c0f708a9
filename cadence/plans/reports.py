"""Analysis reports over the songplay fact and the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import calendar_parts, decimal_int, epoch_day, epoch_to_timestamp
from cadence.operators import top_k


def _plays_and_listeners(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def plays_by_song(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays and distinct listeners per resolved song, with title and artist name."""
    counts = _plays_and_listeners(fact.where(F.col("song_id").isNotNull()), "song_id")
    names = catalog.select("song_id", "title", "artist_name")
    return counts.join(names, "song_id", "left").select("song_id", "title", "artist_name", "plays", "listeners")


def plays_by_agent(fact: DataFrame) -> DataFrame:
    """Plays and listeners per user-agent string (null is its own group)."""
    return _plays_and_listeners(fact, "user_agent")


def plays_by_level(fact: DataFrame) -> DataFrame:
    """Plays and listeners per subscription level at the time of play."""
    return _plays_and_listeners(fact, "level")


def plays_by_location(fact: DataFrame) -> DataFrame:
    """Plays and listeners per user location."""
    return _plays_and_listeners(fact, "location")


def plays_by_hour_weekday(fact: DataFrame) -> DataFrame:
    """Plays per (weekday Sunday=1..7, hour 0-23) of the UTC start time."""
    ms = F.unix_millis(F.col("start_time"))
    parts = {p: c for p, c in zip(("hour", "day", "week", "month", "year", "weekday"), calendar_parts(ms))}
    return (
        fact.select(parts["weekday"], parts["hour"])
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def plays_by_day(fact: DataFrame) -> DataFrame:
    """Plays, listeners and the share of paid plays per UTC date."""
    return (
        fact.withColumn("day", epoch_day(F.unix_millis(F.col("start_time"))))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.count_if(F.col("level") == "paid").alias("_paid"),
        )
        .select("day", "plays", "listeners", (F.col("_paid") / F.col("plays")).alias("paid_share"))
    )


def top_artists(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists (ties by artist id), ranked from 1, with names."""
    counts = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = top_k(counts, [F.col("plays").desc(), F.col("artist_id").asc()], k)
    return top.join(artists.select("artist_id", "name"), "artist_id", "left").select(
        "rank", "artist_id", "name", "plays"
    )


def _logged_in_users(raw_events: DataFrame) -> DataFrame:
    return raw_events.where(F.col("auth") == "Logged In").select(
        epoch_day(F.col("ts")).alias("day"), decimal_int(F.col("userId"), "long").alias("uid")
    ).where(F.col("uid").isNotNull() & F.col("day").isNotNull())


def active_users(raw_events: DataFrame) -> DataFrame:
    """Distinct logged-in users per UTC day."""
    return _logged_in_users(raw_events).groupBy("day").agg(F.count_distinct("uid").alias("active_users"))


def active_users_approx(raw_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct logged-in users per UTC day (HyperLogLog++, relative error ``rsd``).

    The sketch is merged across tasks, so no day's users are ever gathered in one place.
    """
    return (
        _logged_in_users(raw_events)
        .groupBy("day")
        .agg(F.approx_count_distinct("uid", rsd).cast("double").alias("active_users"))
    )


def session_summary(raw_events: DataFrame) -> DataFrame:
    """One row per session id: user, first and last time, duration, actions, plays and
    distinct songs. Rows equal except for their file count once."""
    cols = [c for c in raw_events.columns if c != "file_name"]
    distinct = raw_events.select(*cols).distinct()
    is_play = F.col("page") == "NextSong"
    song_pair = F.when(is_play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    return (
        distinct.groupBy(F.col("sessionId").alias("session_id"))
        .agg(
            F.min(decimal_int(F.col("userId"))).alias("user_id"),
            F.min("ts").alias("_min"),
            F.max("ts").alias("_max"),
            F.count(F.lit(1)).alias("actions"),
            F.count_if(is_play).alias("plays"),
            F.count_distinct(song_pair).alias("distinct_songs"),
        )
        .select(
            F.col("session_id").cast("long").alias("session_id"),
            "user_id",
            epoch_to_timestamp("_min").alias("first_time"),
            epoch_to_timestamp("_max").alias("last_time"),
            ((F.col("_max") - F.col("_min")) / 1000.0).alias("duration_seconds"),
            "actions",
            "plays",
            "distinct_songs",
        )
    )


def level_changes_by_month(history: DataFrame) -> DataFrame:
    """Subscription changes per UTC month: each run of the user history after a user's first
    run is a change from the previous run's level to its own."""
    order = Window.partitionBy("user_id").orderBy("valid_from")
    changes = history.select(
        "valid_from", F.lag("level").over(order).alias("from_level"), F.col("level").alias("to_level")
    ).where(F.col("from_level").isNotNull())
    day = epoch_day(F.unix_millis(F.col("valid_from")))
    return changes.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), "from_level", "to_level"
    ).agg(F.count(F.lit(1)).alias("changes"))


def artist_reach(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays and distinct listeners per artist and UTC month, with the artist's name."""
    monthly = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )
    return monthly.join(artists.select("artist_id", "name"), "artist_id", "left").select(
        "artist_id", "name", "year", "month", "plays", "listeners"
    )


# Upper bounds (in minutes, exclusive) of the session-length bands, and their labels.
SESSION_BANDS = [(10, "under 10 min"), (30, "10-30 min"), (60, "30-60 min"), (180, "1-3 h")]
LONGEST_BAND = "3 h and more"


def session_length_distribution(summary: DataFrame) -> DataFrame:
    """Sessions per length band (first to last action): number of sessions, their plays and
    actions, and the band's order for display."""
    minutes = F.col("duration_seconds") / 60.0
    band = F.lit(LONGEST_BAND)
    rank = F.lit(len(SESSION_BANDS) + 1)
    for i, (upper, label) in reversed(list(enumerate(SESSION_BANDS, start=1))):
        band = F.when(minutes < upper, F.lit(label)).otherwise(band)
        rank = F.when(minutes < upper, F.lit(i)).otherwise(rank)
    return (
        summary.select(rank.alias("band_order"), band.alias("length_band"), "plays", "actions")
        .groupBy("band_order", "length_band")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("plays").alias("plays"), F.sum("actions").alias("actions"))
    )
