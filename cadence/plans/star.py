"""The music-activity star schema: one songplay fact and four dimensions.

Every builder is a function from staged DataFrames to a DataFrame. The fact comes in three
rule sets:

* ``fact_songplays`` (default): each distinct play key once, the song resolved by exact
  title, artist name and duration to the lowest song id, unmatched plays kept, and a
  reproducible surrogate key in (start_time, user_id, session_id) order;
* ``fact_songplays_inner``: plays inner-joined to catalog rows on title and artist name,
  every play line counted and matches multiplying;
* ``fact_songplays_rounded``: every play kept, left-joined on title, artist name and
  duration rounded to whole seconds, start times truncated to seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import calendar_parts, epoch_day, epoch_to_second, epoch_to_timestamp, round_half_away
from cadence.functions.time import truncate_to_second
from cadence.operators import pick_per_key, surrogate_key
from cadence.schemas import SONGPLAYS
from cadence.sinks.files import materialize

PLAY_PAGE = "NextSong"
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
PLAY_ORDER = ["ts", "session_id", "item_in_session"]
PLAY_KEYS = ["ts", "user_id", "session_id"]
# What a play key takes from its play; of several plays, the first in this order supplies it.
PLAY_VALUES = ["item_in_session", "level", "location", "user_agent", "song", "artist", "length"]
# What names the song of a play.
HEARD = ["song", "artist", "length"]
# All that the star tables take from plays.
PLAY_COLUMNS = [*PLAY_KEYS, *PLAY_VALUES, "first_name", "last_name", "gender"]


def plays(events: DataFrame) -> DataFrame:
    """Staged events whose page is exactly 'NextSong' (case-sensitive)."""
    return events.where(F.col("page") == PLAY_PAGE)


# ---- dimensions ------------------------------------------------------------------------


def dim_songs(songs: DataFrame) -> DataFrame:
    """One row per song id; title, artist id, year and duration from the row with the
    smallest file name."""
    return pick_per_key(
        songs.select("song_id", "file_name", "title", "artist_id", "year", "duration"),
        ["song_id"], ["file_name"], ["title", "artist_id", "year", "duration"],
    ).select("song_id", "title", "artist_id", "year", "duration")


def distinct_songs(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows, as bulk loaders build them."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists(songs: DataFrame) -> DataFrame:
    """One row per artist id; name, location and coordinates taken together from the
    artist's row with the smallest file name."""
    picked = pick_per_key(
        songs.select("artist_id", "file_name", "artist_name", "artist_location", "artist_latitude", "artist_longitude"),
        ["artist_id"], ["file_name"],
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return picked.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def distinct_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist rows, so an artist whose rows disagree appears more than once."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def songs_with_artists(songs_dim: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """Songs joined to their artist on artist id (the lookup view for resolving plays)."""
    return songs_dim.join(artists_dim, "artist_id").select(
        "song_id", "title", "artist_id", "duration", "year",
        F.col("name").alias("artist_name"), F.col("location").alias("artist_location"),
    )


def dim_users_distinct(play_rows: DataFrame) -> DataFrame:
    """Every distinct (user, names, gender, level) tuple over plays with a user id."""
    return play_rows.where(F.col("user_id").isNotNull()).select(*USER_COLUMNS).distinct()


def dim_users_current(play_rows: DataFrame) -> DataFrame:
    """One row per user: names and gender from the first play by (ts, session_id,
    item_in_session), level from the last."""
    p = play_rows.where(F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in PLAY_ORDER])
    names = F.struct("first_name", "last_name", "gender")
    return (
        p.groupBy("user_id")
        .agg(
            F.min_by(names, F.struct(order, names)).alias("_first"),
            F.max_by(F.col("level"), F.struct(order, F.col("level"))).alias("level"),
        )
        .select("user_id", "_first.first_name", "_first.last_name", "_first.gender", "level")
    )


def dim_time(play_rows: DataFrame) -> DataFrame:
    """One row per distinct play instant (milliseconds kept) with its UTC calendar parts."""
    return (
        play_rows.where(F.col("ts").isNotNull())
        .select("ts")
        .distinct()
        .select(epoch_to_timestamp("ts").alias("start_time"), *calendar_parts(F.col("ts")))
    )


def dim_time_seconds(fact: DataFrame) -> DataFrame:
    """Time rows for a fact whose start times are whole seconds."""
    ms = (F.unix_seconds(F.col("start_time")) * 1000)
    return (
        fact.where(F.col("start_time").isNotNull())
        .select("start_time")
        .distinct()
        .select("start_time", *calendar_parts(ms))
    )


def dim_users_history(play_rows: DataFrame) -> DataFrame:
    """Each stretch of a user's plays with an unchanged level, with validity interval.

    Computed without ordering a user's whole history in one task: plays are first reduced
    to distinct (user, order, level) rows and split into hourly buckets; changes inside a
    bucket are found by a window over (user, hour); changes at bucket borders compare each
    bucket's first level with the last level of the user's previous bucket, over the much
    smaller table of user-hours. Only the change points, one per run, meet per user.
    """
    p = (
        play_rows.where(F.col("user_id").isNotNull())
        .select("user_id", "ts", "session_id", "item_in_session", "level", "start_time")
        .distinct()
        .withColumn("_hour", F.floor(F.col("ts") / 3_600_000))
    )
    order = [F.col(c).asc_nulls_first() for c in PLAY_ORDER] + [F.col("level").asc_nulls_first()]
    in_bucket = Window.partitionBy("user_id", "_hour").orderBy(*order)
    p = p.withColumn("_prev", F.lag("level").over(in_bucket)).withColumn(
        "_pos", F.row_number().over(in_bucket)
    )
    seq = F.struct(*[F.col(c) for c in PLAY_ORDER], F.col("level"))
    buckets = p.groupBy("user_id", "_hour").agg(F.max_by("level", seq).alias("_last"))
    by_user = Window.partitionBy("user_id").orderBy("_hour")
    buckets = buckets.withColumn("_prev_bucket_last", F.lag("_last").over(by_user)).select(
        "user_id", "_hour", "_prev_bucket_last"
    )
    p = p.join(buckets, ["user_id", "_hour"])
    prev = F.when(F.col("_pos") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev"))
    first_of_user = (F.col("_pos") == 1) & F.col("_prev_bucket_last").isNull()
    starts = p.where(first_of_user | ~prev.eqNullSafe(F.col("level"))).select(
        "user_id", "level", F.col("start_time").alias("valid_from"), *PLAY_ORDER
    )
    run_order = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in PLAY_ORDER])
    return starts.select(
        "user_id",
        "level",
        "valid_from",
        F.lead("valid_from").over(run_order).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


# ---- facts -----------------------------------------------------------------------------


def catalog_lookup(songs: DataFrame) -> DataFrame:
    """(title, artist_name, duration) -> the song and artist ids of the lowest song id."""
    return (
        songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
        .groupBy("title", "artist_name", "duration")
        .agg(F.min_by(F.struct("song_id", "artist_id"), F.col("song_id")).alias("_s"))
        .select("title", "artist_name", "duration", F.col("_s.song_id").alias("song_id"), F.col("_s.artist_id").alias("artist_id"))
    )


def distinct_plays(play_rows: DataFrame, *more_keys: str) -> DataFrame:
    """One row per (ts, user_id, session_id) and ``more_keys`` over plays with a user id; the play
    with the smallest item_in_session supplies level, location, user agent and the song."""
    return _first_per_key(play_rows.where(F.col("user_id").isNotNull()), [*PLAY_KEYS, *more_keys], PLAY_VALUES)


def _first_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min(F.struct(*values)).alias("_p")).select(*keys, *[F.col(f"_p.{c}").alias(c) for c in values])


# What the fact shows of a play beside its keys.
FACT_VALUES = ["level", "location", "user_agent", "song_id", "artist_id"]


def numbered_plays(play_rows: DataFrame, songs: DataFrame, *more_keys: str, first_id=0, kept: list[str] | None = None) -> DataFrame:
    """:func:`distinct_plays` with their songs, numbered from ``first_id`` in key order; of the
    columns that aren't keys, only ``kept`` if given.

    Plays are shuffled once with their long texts, into the ranges of the numbering. Their songs
    are found from short digests and meet them there."""
    keys = [*PLAY_KEYS, *more_keys]
    rows = _plays_and_songs(play_rows.where(F.col("user_id").isNotNull()), songs, keys)
    return surrogate_key(rows, keys, "songplay_id", first_id, per_key=lambda ranges: _first_with_song(ranges, keys).select(*keys, *(kept or [*PLAY_VALUES, "song_id", "artist_id"])))


def plays_with_songs(play_rows: DataFrame, songs: DataFrame) -> DataFrame:
    """:func:`distinct_plays` with the song_id and artist_id of the song that each names, if any."""
    rows = _plays_and_songs(play_rows.where(F.col("user_id").isNotNull()), songs, PLAY_KEYS)
    return _first_with_song(rows.repartition(*PLAY_KEYS), PLAY_KEYS)


def _plays_and_songs(play_rows: DataFrame, songs: DataFrame, keys: list[str]) -> DataFrame:
    """The plays (``_play``) and, in rows of their own, the catalog songs found for them
    (``_found``) with a digest ``_song`` of the song that the play names, both with the ``keys`` of
    the play.

    Plays with the same user agent and location are stored side by side, those of a user too. Each
    range of the shuffle that follows takes few plays of any one user, but many of a user agent, so
    that these long texts take little room there and in the files."""
    plays = materialize(play_rows.select(*keys, *PLAY_VALUES).sortWithinPartitions("user_agent", "location", "user_id", "ts"), "plays")
    listed = ["title", "artist_name", "duration"]
    # Two digests of 64 bits, so that different songs don't meet.
    digests = [[F.xxhash64(*names).alias("_song"), F.xxhash64(F.lit(1), *names).alias("_check")] for names in (HEARD, listed)]
    lookup = catalog_lookup(songs).select(*digests[1], F.struct("song_id", "artist_id").alias("_found"))
    found = plays.dropna(subset=["song", "artist"]).where("length IS NOT NULL").select(*keys, *digests[0]).join(lookup, ["_song", "_check"])
    return plays.select(*keys, F.struct(*PLAY_VALUES).alias("_play")).unionByName(found.drop("_check"), allowMissingColumns=True)


def _first_with_song(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The first play of each key in ``rows`` of :func:`_plays_and_songs`, with its song."""
    song = F.coalesce("_song", F.xxhash64(*[f"_play.{c}" for c in HEARD]))
    each = rows.withColumn("_song", song).groupBy(*keys, "_song").agg(F.min("_play").alias("_play"), F.min("_found").alias("_found"))
    first = each.groupBy(*keys).agg(F.min(F.struct("_play", "_found")).alias("_p"))
    return first.select(*keys, "_p._play.*", "_p._found.song_id", "_p._found.artist_id")


def on_days(day: Column, days: Sequence[int | None]) -> Column:
    """Whether the day number ``day`` is one of ``days``; true or false for a missing day, too."""
    return F.coalesce(day.isin([d for d in days if d is not None]), F.lit(None in days))


def by_shared_day(rows: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that start on a UTC day that ``stored`` has rows of, and all
    others, which are new to it without being looked up."""
    day = F.unix_date(F.to_date("start_time"))
    shared = on_days(day, [r["day"] for r in stored.select(day.alias("day")).distinct().collect()])
    return rows.where(shared), rows.where(~shared)


def plays_once(stored: DataFrame, source: str, day: Column) -> DataFrame:
    """The songplay columns of ``stored``, each play once: with its smallest id, and the values of
    its first row by ``PLAY_VALUES``.

    The column ``source`` tells which batch or folder gave a row, and none gives a play twice. So
    only plays of a ``day`` that several sources gave are compared; late lines make few of those,
    and the plays of all other days, with their long texts, aren't shuffled."""
    sources = stored.groupBy(day.alias("day")).agg(F.count_distinct(source).alias("sources"))
    several = on_days(day, [r["day"] for r in sources.where("sources > 1").collect()])
    keys = ["start_time", "user_id", "session_id", "year", "month"]
    values = [*PLAY_VALUES, "song_id", "artist_id"]
    picked = stored.where(several).groupBy(*keys).agg(F.min("songplay_id").alias("songplay_id"), F.min(F.struct(*values)).alias("_p"))
    columns = SONGPLAYS.fieldNames()
    return stored.where(~several).select(*columns).union(picked.select("songplay_id", *keys, "_p.*").select(*columns))


def resolve_songs(keyed_plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left-join plays to the catalog on exact title, artist name and duration; at most
    one catalog row per play, so rows never multiply."""
    lookup = catalog_lookup(songs)
    cond = (
        (keyed_plays["song"] == lookup["title"])
        & (keyed_plays["artist"] == lookup["artist_name"])
        & (keyed_plays["length"] == lookup["duration"])
    )
    return keyed_plays.join(lookup, cond, "left").select(keyed_plays["*"], lookup["song_id"], lookup["artist_id"])


def fact_songplays(play_rows: DataFrame, songs: DataFrame, id_start=0, numbered: bool = True) -> DataFrame:
    """The default songplay fact (see module docstring).

    With ``numbered=False`` the ``songplay_id`` column is null: reports that only count
    plays then skip the range shuffle and the intermediate write that numbering needs.
    """
    if numbered:
        rows = numbered_plays(play_rows, songs, first_id=id_start, kept=FACT_VALUES)
    else:
        rows = resolve_songs(distinct_plays(play_rows), songs).withColumn("songplay_id", F.lit(None).cast("long"))
    return _fact_columns(rows.withColumn("start_time", epoch_to_timestamp("ts")), "ts")


def _fact_columns(df: DataFrame, ms_col: str) -> DataFrame:
    day = epoch_day(F.col(ms_col))
    return df.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "location", "user_agent", F.year(day).alias("year"), F.month(day).alias("month"),
    )


def fact_songplays_inner(play_rows: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays inner-joined to catalog rows on title and artist name (matches multiply)."""
    p = play_rows.select("ts", "user_id", "level", "session_id", "location", "user_agent", "song", "artist")
    c = songs.select("title", "artist_name", "song_id", "artist_id")
    joined = p.join(c, (p["song"] == c["title"]) & (p["artist"] == c["artist_name"]), "inner")
    out = joined.withColumn("songplay_id", F.monotonically_increasing_id()).withColumn(
        "start_time", epoch_to_timestamp("ts")
    )
    return _fact_columns(out, "ts")


def fact_songplays_rounded(play_rows: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play kept, left-joined on title, artist and rounded duration; whole seconds."""
    p = play_rows.select(
        "ts", "user_id", "level", "session_id", "location", "user_agent", "song", "artist",
        round_half_away(F.col("length")).alias("_len0"),
    )
    c = songs.select("title", "artist_name", "song_id", "artist_id", round_half_away(F.col("duration")).alias("_dur0"))
    cond = (p["song"] == c["title"]) & (p["artist"] == c["artist_name"]) & (p["_len0"] == c["_dur0"])
    joined = p.join(c, cond, "left").select(p["*"], c["song_id"], c["artist_id"])
    out = (
        joined.withColumn("songplay_id", F.monotonically_increasing_id())
        .withColumn("start_time", epoch_to_second("ts"))
        .withColumn("_ms", truncate_to_second(F.col("ts")))
    )
    return _fact_columns(out, "_ms")
