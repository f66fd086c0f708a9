"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the raw inputs as Parquet tables (``event_log``, ``song_files``,
``event_csv_rows``, ``arrival_records``, ``city_demographics``, ``label_file_lines``).
Queries whose job writes tables write below a fresh folder inside the session's shared
checkpoint folder (see ``cadence.session.shared_folder``) and return what was written, read
back with its declared schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import operators, schemas, sources
from cadence.functions import decimal_int
from cadence.plans import audience, erasure, listening, loads, lookups, monthly, quality, reports, star
from cadence.session import run_folder, run_namespace
from cadence.sinks import intermediates_removed, materialize, read_back, write_csv_quoted, write_table
from cadence.sources import read_table

# The consolidated CSV as text, in file order.
CONSOLIDATED_TEXT = schemas._struct(*[(c, schemas.S) for c in lookups.CONSOLIDATED_COLUMNS])


# ---- shared inputs ---------------------------------------------------------------------


def staged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.stage_event_log(read_table(spark, tables_dir, "event_log"))


def staged_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.stage_song_catalog(read_table(spark, tables_dir, "song_files"))


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.plays(staged_events(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_songplays(_plays(spark, tables_dir), staged_songs(spark, tables_dir))


def _plays_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default fact without surrogate ids, for reports that count plays."""
    return star.fact_songplays(_plays(spark, tables_dir), staged_songs(spark, tables_dir), numbered=False)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    songs = staged_songs(spark, tables_dir)
    return star.songs_with_artists(star.dim_songs(songs), star.dim_artists(songs))


# ---- star schema -----------------------------------------------------------------------


def fact_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default songplay fact, written partitioned by year and month and read back."""
    path = run_folder(spark, "fact_songplays") + "/songplays"
    write_table(_fact(spark, tables_dir), path, partition_by=["year", "month"], rebalance=False)
    return read_back(spark, path, schemas.SONGPLAYS)


def fact_songplays_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_songplays_inner(_plays(spark, tables_dir), staged_songs(spark, tables_dir))


def fact_songplays_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_songplays_rounded(_plays(spark, tables_dir), staged_songs(spark, tables_dir))


def dim_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension, written partitioned by year and artist id and read back."""
    path = run_folder(spark, "dim_songs") + "/songs"
    write_table(star.dim_songs(staged_songs(spark, tables_dir)), path, partition_by=["year", "artist_id"], many_folders=True)
    return read_back(spark, path, schemas.SONGS)


def dim_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension, written to the artists location and read back."""
    path = run_folder(spark, "dim_artists") + "/artists"
    write_table(star.dim_artists(staged_songs(spark, tables_dir)), path)
    return read_back(spark, path, schemas.ARTISTS)


def dim_users_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_users_distinct(_plays(spark, tables_dir))


def dim_users_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_users_current(_plays(spark, tables_dir))


def dim_users_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_users_history(_plays(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension, written partitioned by year and month and read back."""
    path = run_folder(spark, "dim_time") + "/time"
    write_table(star.dim_time(_plays(spark, tables_dir)), path, partition_by=["year", "month"])
    return read_back(spark, path, schemas.TIME)


def songs_with_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(spark, tables_dir)


# ---- reports over the fact -------------------------------------------------------------


def plays_by_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_song(_plays_fact(spark, tables_dir), _catalog(spark, tables_dir))


def plays_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_agent(_plays_fact(spark, tables_dir))


def plays_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_level(_plays_fact(spark, tables_dir))


def plays_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_location(_plays_fact(spark, tables_dir))


def plays_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_hour_weekday(_plays_fact(spark, tables_dir))


def plays_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_day(_plays_fact(spark, tables_dir))


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    songs = staged_songs(spark, tables_dir)
    return reports.top_artists(_plays_fact(spark, tables_dir), star.dim_artists(songs))


def level_changes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.level_changes_by_month(star.dim_users_history(_plays(spark, tables_dir)))


def artist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    songs = staged_songs(spark, tables_dir)
    return reports.artist_reach(_plays_fact(spark, tables_dir), star.dim_artists(songs))


def session_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_length_distribution(reports.session_summary(read_table(spark, tables_dir, "event_log")))


def related_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each song, the ten that share the most listening sessions with it."""
    plays = _plays(spark, tables_dir).where(F.col("user_id").isNotNull())
    return listening.related_songs(star.resolve_songs(plays, staged_songs(spark, tables_dir)))


def songplays_match_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play of the fact with its song, found by a tolerant match where the exact one fails."""
    return listening.repair_matches(star.distinct_plays(_plays(spark, tables_dir)), staged_songs(spark, tables_dir))


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each week's new listeners who play songs in every later week."""
    return listening.listener_retention(_plays_fact(spark, tables_dir))


def weekly_song_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most played songs of each week, to follow how songs rise and fall."""
    return audience.weekly_song_chart(_plays(spark, tables_dir), staged_songs(spark, tables_dir), _catalog(spark, tables_dir))


def peak_listeners_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most people who listen at once on each day, to size the service."""
    return audience.peak_listeners_by_day(_plays(spark, tables_dir))


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_users(read_table(spark, tables_dir, "event_log"))


def active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_users_approx(read_table(spark, tables_dir, "event_log"))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_summary(read_table(spark, tables_dir, "event_log"))


# ---- staging and sources ---------------------------------------------------------------


def stage_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of the whole event log, written as a staging table and read back."""
    path = run_folder(spark, "stage_event_log") + "/staging_events"
    write_table(staged_events(spark, tables_dir), path)
    return read_back(spark, path, schemas.STAGED_EVENTS)


def stage_song_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of the whole song catalog, written and read back."""
    path = run_folder(spark, "stage_song_catalog") + "/staging_songs"
    write_table(staged_songs(spark, tables_dir), path)
    return read_back(spark, path, schemas.STAGED_SONGS)


def stage_event_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.stage_event_csv(read_table(spark, tables_dir, "event_csv_rows"))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.file_manifest(
        {
            "event_log": read_table(spark, tables_dir, "event_log"),
            "song_files": read_table(spark, tables_dir, "song_files"),
        }
    )


# ---- keyed play tables -----------------------------------------------------------------


def _consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.consolidate_events(read_table(spark, tables_dir, "event_csv_rows"))


def consolidate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated play table, written as one quoted CSV dataset and read back typed."""
    path = run_folder(spark, "consolidate_events") + "/event_datafile_new"
    write_csv_quoted(_consolidated(spark, tables_dir).select(*lookups.CONSOLIDATED_COLUMNS), path)
    return read_consolidated_csv(spark, path)


def read_consolidated_csv(spark: SparkSession, path: str) -> DataFrame:
    text = (
        spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
        .option("nullValue", "").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .schema(CONSOLIDATED_TEXT).csv(path)
    )
    return text.select(
        "artist", "first_name", "gender", decimal_int(F.col("item_in_session")).alias("item_in_session"),
        "last_name", F.col("length").try_cast("double").alias("length"), "level", "location",
        decimal_int(F.col("session_id")).alias("session_id"), "song", decimal_int(F.col("user_id")).alias("user_id"),
    )


def _keyed_tables(spark: SparkSession, tables_dir: str, job: str, names: tuple[str, ...] = tuple(lookups.BUILDERS)) -> dict[str, str]:
    root = run_folder(spark, job)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lookups.store_keyed_tables(spark, _consolidated(spark, tables_dir), run_namespace(root), root, buckets, names)


def _stored(spark: SparkSession, tables_dir: str, name: str, job: str | None = None) -> DataFrame:
    """Store one keyed table (bucketed on its key, sorted within buckets) and open it."""
    # Key filters on a bucketed table read only the key's bucket when bucketed scans are not
    # switched off automatically for plans without joins or aggregates.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return spark.table(_keyed_tables(spark, tables_dir, job or f"lookup_{name}", (name,))[name])


def table_by_session_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays keyed by (session, item), stored grouped by session and sorted by item."""
    return _stored(spark, tables_dir, "session_item", "table_by_session_item")


def table_by_user_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays keyed by (user, session, item), stored grouped by (user, session), sorted by item."""
    return _stored(spark, tables_dir, "user_session", "table_by_user_session")


def table_by_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays keyed by (title, session, user, item), stored grouped by title."""
    return _stored(spark, tables_dir, "song_listeners", "table_by_song")


def lookup_session_item(spark: SparkSession, tables_dir: str, session_id: int | None = None, item_in_session: int | None = None) -> DataFrame:
    """What was heard at a session and item. Without parameters, the smallest stored key."""
    table = _stored(spark, tables_dir, "session_item")
    if session_id is None or item_in_session is None:
        first = table.agg(F.min(F.struct("session_id", "item_in_session")).alias("k")).first()["k"]
        session_id, item_in_session = first["session_id"], first["item_in_session"]
    return lookups.lookup_session_item(table, session_id, item_in_session)


def lookup_user_session(spark: SparkSession, tables_dir: str, user_id: int | None = None, session_id: int | None = None) -> DataFrame:
    """A user's session in item order. Without parameters, the smallest stored (user, session)."""
    table = _stored(spark, tables_dir, "user_session")
    if user_id is None or session_id is None:
        first = table.agg(F.min(F.struct("user_id", "session_id")).alias("k")).first()["k"]
        user_id, session_id = first["user_id"], first["session_id"]
    return lookups.lookup_user_session(table, user_id, session_id)


def _most_played_title(table: DataFrame) -> str:
    top = table.groupBy("song_title").count().orderBy(F.col("count").desc(), F.col("song_title")).first()
    return top["song_title"]


def lookup_song_listeners(spark: SparkSession, tables_dir: str, title: str | None = None) -> DataFrame:
    """Who listened to a title, one row per play. Without a title, the most played one."""
    table = _stored(spark, tables_dir, "song_listeners")
    return lookups.lookup_song_listeners(table, title if title is not None else _most_played_title(table))


def song_listeners_distinct(spark: SparkSession, tables_dir: str, title: str | None = None) -> DataFrame:
    """Each listener of a title once. Without a title, the most played one."""
    table = _stored(spark, tables_dir, "song_listeners")
    return lookups.song_listeners_distinct(table, title if title is not None else _most_played_title(table))


# ---- arrivals mart ---------------------------------------------------------------------


def _arrivals_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arrival_records")


# ---- data quality ----------------------------------------------------------------------


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_key_report(
        read_table(spark, tables_dir, "song_files"),
        _arrivals_raw(spark, tables_dir),
        read_table(spark, tables_dir, "event_log"),
    )


def column_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts per rule; violating rows go to a quarantine table, all others unchanged
    to a table of passed rows beside it."""
    report, quarantined, passed = quality.column_violation_report(read_table(spark, tables_dir, "event_log"))
    root = run_folder(spark, "column_violation_report")
    write_table(quarantined, f"{root}/quarantine")
    write_table(passed, f"{root}/passed")
    return report


def unmatched_plays_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plays(spark, tables_dir)
    return quality.unmatched_plays_report(star.distinct_plays(p), staged_songs(spark, tables_dir))


def catalog_ambiguity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.catalog_ambiguity_report(staged_songs(spark, tables_dir))


def repeated_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_events_report(read_table(spark, tables_dir, "event_log"))


def late_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_events_report(read_table(spark, tables_dir, "event_log"))


# ---- jobs ------------------------------------------------------------------------------


def _events_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_log")


def _songs_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_files")


def lake_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.lake_star_load(spark, _events_raw(spark, tables_dir), _songs_raw(spark, tables_dir), run_folder(spark, "lake"))


def warehouse_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "warehouse")
    return loads.warehouse_star_load(spark, _events_raw(spark, tables_dir), _songs_raw(spark, tables_dir), root, run_namespace(root))


def hourly_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "hourly")
    return loads.hourly_star_load(spark, _events_raw(spark, tables_dir), _songs_raw(spark, tables_dir), root, namespace=run_namespace(root))


def upsert_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "rowstore")
    return loads.upsert_star_load(spark, _events_raw(spark, tables_dir), _songs_raw(spark, tables_dir), root, run_namespace(root))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the keyed star tables, then count each in order with a templated SQL check and
    stop at the first table whose count is 0."""
    root = run_folder(spark, "gate")
    loads.upsert_star_load(spark, _events_raw(spark, tables_dir), _songs_raw(spark, tables_dir), root, run_namespace(root))
    check = operators.quality.sql_check(spark, "SELECT COUNT(*) FROM IDENTIFIER(:table)")
    names = ["songplays", "users", "songs", "artists", "time"]
    return operators.run_gate(spark, [(n, f"{run_namespace(root)}.{n}") for n in names], check)


def lookup_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "lookup_load")
    return loads.lookup_tables_load(spark, read_table(spark, tables_dir, "event_csv_rows"), root, run_namespace(root))


def arrivals_mart_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.arrivals_mart_load(
        spark, _arrivals_raw(spark, tables_dir), read_table(spark, tables_dir, "city_demographics"), run_folder(spark, "arrivals")
    )


def published_fact_readback(spark: SparkSession, tables_dir: str, year: int = 2018, month: int = 11) -> DataFrame:
    """Publish the fact partitioned by year and month, then read back one month only."""
    path = run_folder(spark, "published_fact") + "/songplays"
    write_table(_fact(spark, tables_dir), path, partition_by=["year", "month"], rebalance=False)
    return read_back(spark, path, schemas.SONGPLAYS).where((F.col("year") == year) & (F.col("month") == month))


def star_month_backfill(spark: SparkSession, tables_dir: str, year: int = 2018, month: int = 12) -> DataFrame:
    """Publish the fact without one month's log folder, then stage that folder and bring its
    plays into the partitions they fall in. Returns these partitions as stored."""
    path = run_folder(spark, "backfill") + "/songplays"
    folder, events, songs = f"{year:04d}-{month:02d}", _events_raw(spark, tables_dir), _songs_raw(spark, tables_dir)
    monthly.write_songplays(events.where(monthly.log_folder(F.col("file_name")) != folder), songs, path)
    return monthly.restage_folder(spark, events, songs, path, folder)


@intermediates_removed()
def user_erasure(spark: SparkSession, tables_dir: str, user_ids: Iterable[int] | None = None) -> DataFrame:
    """Publish the five tables that identify users, then erase ``user_ids`` from all of them;
    without ids, those who cancelled their account."""
    root = run_folder(spark, "user_erasure")
    name, buckets = run_namespace(root), int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_table(_fact(spark, tables_dir), f"{root}/songplays", partition_by=["year", "month"], rebalance=False)
    write_table(star.dim_users_current(_plays(spark, tables_dir)), f"{root}/users")
    write_csv_quoted(_consolidated(spark, tables_dir).select(*lookups.CONSOLIDATED_COLUMNS), f"{root}/consolidated_events")
    keyed = ("user_session", "song_listeners")
    lookups.store_keyed_tables(spark, _consolidated(spark, tables_dir), name, root, buckets, keyed)

    tables = {
        "songplays": erasure.UserTable(lambda: read_back(spark, f"{root}/songplays", schemas.SONGPLAYS), path=f"{root}/songplays", partition_by=["year", "month"]),
        "users": erasure.UserTable(lambda: read_back(spark, f"{root}/users", schemas.USERS), lambda rows: write_table(rows, f"{root}/users")),
        "consolidated_events": erasure.UserTable(
            lambda: read_consolidated_csv(spark, f"{root}/consolidated_events"), lambda rows: write_csv_quoted(rows, f"{root}/consolidated_events")
        ),
    }
    for table in keyed:
        tables[table] = erasure.UserTable(
            lambda table=table: spark.table(f"{name}.{table}"), lambda rows, table=table: lookups.store_rows(rows, name, root, buckets, table)
        )
    if user_ids is None:
        cancelled = staged_events(spark, tables_dir).where(F.col("page") == "Cancellation Confirmation").select("user_id")
    else:
        cancelled = spark.createDataFrame([(i,) for i in user_ids], "user_id int")
    return erasure.erase_users(spark, tables, cancelled)
