"""Analyses of who listens to what: songs heard together, returning listeners, repaired matches."""

from __future__ import annotations

from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import epoch_to_timestamp
from cadence.plans.star import resolve_songs
from cadence.sinks import materialize

# Songs of a session that are paired with each other in one place.
BLOCK = 1000


def related_songs(plays: DataFrame, most: int = 10, block: int = BLOCK) -> DataFrame:
    """For each song of ``plays`` (session_id, song_id), the ``most`` others that share the most
    sessions with it: song_id, rank, related_song_id, shared_sessions.

    Repeats within a session count once. A session's songs are dealt into blocks, and every two
    blocks meet under a key of their own, so a very long session is spread over tasks; each pair
    is formed once and counted for both songs.
    """
    heard = plays.where("song_id IS NOT NULL AND session_id IS NOT NULL").select("session_id", "song_id").distinct()
    heard = materialize(heard, "heard-songs")
    sizes = materialize(heard.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")), "session-blocks")
    dealt = heard.join(sizes, "session_id").withColumn("own", F.pmod(F.xxhash64("song_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("session_id", F.col("song_id").alias("a"), F.col("own").alias("i"), other.alias("j"))
    right = dealt.select("session_id", F.col("song_id").alias("b"), F.col("own").alias("j"), other.alias("i"))
    pairs = left.join(right, ["session_id", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_sessions"))
    ways = [F.struct(F.col(x).alias("song_id"), F.col(y).alias("related_song_id")) for x, y in ("ab", "ba")]
    each = pairs.select(F.explode(F.array(*ways)).alias("p"), "shared_sessions").select("p.*", "shared_sessions")
    place = F.row_number().over(Window.partitionBy("song_id").orderBy(F.desc("shared_sessions"), "related_song_id"))
    return each.withColumn("rank", place).where(F.col("rank") <= most).select("song_id", "rank", "related_song_id", "shared_sessions")


def listener_retention(fact: DataFrame) -> DataFrame:
    """How many of each week's new listeners play again in every week up to the latest one.

    Weeks start on Monday, UTC. A row per week with new listeners and week number from 0:
    cohort_week, week_number, cohort_size, listeners and retained_share.
    """
    day = F.to_date("start_time")
    weeks = fact.where("start_time IS NOT NULL").select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    # At most one row per user and week: a user's rows are as many as the weeks of the log.
    since = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = materialize(since.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("listeners")), "weekly-listeners")
    latest = active.agg(F.max("week")).first()[0]
    sizes = active.where("week = cohort_week").select("cohort_week", F.col("listeners").alias("cohort_size"))
    grid = sizes.withColumn("week", F.explode(F.sequence("cohort_week", F.lit(latest).cast("date"), F.expr("INTERVAL 7 DAYS"))))
    rows = grid.join(active, ["cohort_week", "week"], "left")
    listeners = F.coalesce("listeners", F.lit(0))
    return rows.select(
        "cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"), "cohort_size",
        listeners.alias("listeners"), (listeners / F.col("cohort_size")).alias("retained_share"),
    )


def plain_text(text: Column) -> Column:
    """``text`` in composed Unicode form and lower case, without outer white space."""

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower().str.strip()

    return plain(text)


def repair_matches(keyed_plays: DataFrame, songs: DataFrame, seconds: int = 1) -> DataFrame:
    """The song of each play: an 'exact' match, else one 'repaired' from a title and artist that
    differ in case, outer white space or Unicode form only and a duration within ``seconds``,
    else 'none'. The nearest duration wins, then the smallest song id.

    ``keyed_plays`` holds a row per play with ts, user_id, session_id, song, artist and length.
    Each distinct song that lacks a match is looked up once, among the catalog's songs of the
    same plain names and a neighbouring second.
    """
    heard = ["song", "artist", "length"]
    resolved = materialize(resolve_songs(keyed_plays, songs).select("ts", "user_id", "session_id", *heard, "song_id", "artist_id"), "resolved-plays")
    missed = resolved.where("song_id IS NULL AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL").select(*heard).distinct()
    # Differences are rounded to five decimals, so the whole seconds may lie one further apart.
    reach = F.sequence(F.floor("length") - seconds - 1, F.floor("length") + seconds + 1)
    missed = missed.select("*", plain_text(F.col("song")).alias("t"), plain_text(F.col("artist")).alias("a"), F.explode(reach).alias("second"))
    catalog = songs.where("duration IS NOT NULL").select(
        plain_text(F.col("title")).alias("t"), plain_text(F.col("artist_name")).alias("a"), F.floor("duration").alias("second"), "duration", "song_id", "artist_id"
    )
    apart = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    near = missed.join(catalog, ["t", "a", "second"]).where(apart <= seconds)
    found = near.groupBy(*heard).agg(F.min(F.struct(apart.alias("apart"), "song_id", "artist_id")).alias("best"))
    found = materialize(found.select(*[F.col(c).alias(f"_{c}") for c in heard], "best"), "repaired-songs")
    same = reduce(and_, [F.col(c) == F.col(f"_{c}") for c in heard]) & F.col("song_id").isNull()
    kind = F.when(F.col("song_id").isNotNull(), "exact").when(F.col("best").isNotNull(), "repaired").otherwise("none")
    return resolved.join(found, same, "left").select(
        epoch_to_timestamp("ts").alias("start_time"), "user_id", "session_id",
        F.coalesce("song_id", "best.song_id").alias("song_id"), F.coalesce("artist_id", "best.artist_id").alias("artist_id"), kind.alias("match"),
    )
