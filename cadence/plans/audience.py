"""How the audience develops: the weekly song chart and the most simultaneous listeners of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import epoch_day, epoch_to_timestamp
from cadence.functions.time import MS_PER_DAY, MS_PER_HOUR
from cadence.plans.star import resolve_songs
from cadence.sinks import materialize


def weekly_song_chart(play_rows: DataFrame, songs: DataFrame, catalog: DataFrame, places: int = 100) -> DataFrame:
    """The ``places`` most played songs of each week, which starts on Monday, UTC.

    A song's plays are its distinct (ts, user_id, session_id) over rows with a user id and a
    match in ``songs``; ties go to the smaller song id. ``catalog`` (song_id, title,
    artist_name) names the songs. Returns week, rank, song_id, title, artist_name, plays,
    previous_rank (a calendar week before, null if the song wasn't on that chart) and
    weeks_on_chart (charts with the song so far).
    """
    day = epoch_day(F.col("ts"))
    heard = play_rows.where("user_id IS NOT NULL AND ts IS NOT NULL").select("ts", "user_id", "session_id", "song", "artist", "length").distinct()
    matched = resolve_songs(heard, songs).where("song_id IS NOT NULL").select("ts", "user_id", "session_id", "song_id").distinct()
    counts = matched.groupBy(F.date_sub(day, F.weekday(day)).alias("week"), "song_id").agg(F.count(F.lit(1)).alias("plays"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("plays"), "song_id"))
    # From here on there are at most ``places`` rows a week.
    chart = materialize(counts.withColumn("rank", place).where(F.col("rank") <= places), "weekly-charts")
    earlier = Window.partitionBy("song_id").orderBy("week")
    last_week = F.lag("week").over(earlier) == F.date_sub("week", 7)
    names = catalog.select("song_id", "title", "artist_name")
    return (
        chart.withColumn("previous_rank", F.when(last_week, F.lag("rank").over(earlier)))
        .withColumn("weeks_on_chart", F.row_number().over(earlier))
        .join(names, "song_id", "left")
        .select("week", "rank", "song_id", "title", "artist_name", "plays", "previous_rank", "weeks_on_chart")
    )


def peak_listeners_by_day(play_rows: DataFrame) -> DataFrame:
    """The most users who listen at the same instant of each UTC date on which a play starts,
    and the first instant of that date at which so many do: day, peak_listeners, peak_time.

    A play with a user id and a finite length above 0 runs from ts until its length, in whole
    milliseconds, is over; a user with several running plays counts once. Plays are cut at full
    hours and each hour is counted by itself, so neither a busy user nor a long log meets in
    one task, and an hour has at most as many steps as milliseconds.
    """
    length = F.round(F.col("length") * 1000)
    started = play_rows.where("user_id IS NOT NULL AND ts IS NOT NULL").where((length >= 1) & (length < float("inf")))
    started = materialize(started.select("user_id", "ts", length.alias("length")).distinct(), "started-plays")
    days = started.select(F.floor(F.col("ts") / MS_PER_DAY).alias("day")).distinct()
    # Nobody asks for dates after the last start, however long a play is said to be.
    last = started.agg(F.max("ts")).first()[0]
    end_of_log = F.lit(((last or 0) // MS_PER_DAY + 1) * MS_PER_DAY)
    end = F.least(F.col("ts") + F.col("length"), end_of_log).cast("long")
    hours = F.sequence(F.floor(F.col("ts") / MS_PER_HOUR), F.floor((end - 1) / MS_PER_HOUR))
    cut = started.select("user_id", "ts", end.alias("end"), F.explode(hours).alias("hour"))
    pieces = cut.groupBy("user_id", "hour", F.greatest("ts", F.col("hour") * MS_PER_HOUR).alias("start")).agg(
        F.max(F.least("end", (F.col("hour") + 1) * MS_PER_HOUR)).alias("end")
    )
    # What a user's earlier pieces of the hour cover already is taken off each piece.
    before = Window.partitionBy("user_id", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    alone = pieces.withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end")
    steps = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    changes = alone.select("hour", steps).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = changes.withColumn("listeners", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    peak = running.groupBy(F.floor(F.col("hour") * MS_PER_HOUR / MS_PER_DAY).alias("day")).agg(F.max(F.struct("listeners", (-F.col("at")).alias("before"))).alias("peak"))
    return peak.join(days, "day", "left_semi").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.listeners").alias("peak_listeners"), epoch_to_timestamp(-F.col("peak.before")).alias("peak_time")
    )
