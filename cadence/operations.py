"""The building blocks of the jobs, each run on its own over the raw tables.

Every function takes ``(spark, tables_dir)`` like the named queries in ``cadence.queries``
and applies one operator — a filter, a join rule, a merge, a writer, a check — to the whole
input it works on, so each block can be run, timed and inspected in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import functions as fn
from cadence import operators, schemas, sinks, sources
from cadence.plans import arrivals, loads, lookups, star
from cadence.queries import _arrivals_raw, _plays, parse_code_lists, staged_events, staged_songs
from cadence.session import run_folder, run_namespace
from cadence.sinks import create_namespace, read_back, write_table
from cadence.sources import read_table

# ---- projections and filters -----------------------------------------------------------


def filter_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events whose page is exactly 'NextSong'."""
    return _plays(spark, tables_dir)


def filter_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV event rows whose artist is not the empty string."""
    raw = read_table(spark, tables_dir, "event_csv_rows")
    return raw.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City rows with a state code."""
    return read_table(spark, tables_dir, "city_demographics").dropna(subset=["state_code"])


def clean_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival records with a usable state and a visa type."""
    return arrivals.clean_arrivals(_arrivals_raw(spark, tables_dir))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City rows with columns renamed to the demographics dimension's names."""
    raw = read_table(spark, tables_dir, "city_demographics")
    return operators.project_rename(
        raw, {"state_code": "state_code", "city": "city", "race": "race", "number_of_veterans": "veterans", "foreign_born": "foreign_born"}
    )


def project_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV fields 0, 2-8, 12, 13 and 16 (artist, names, item, length, level, location,
    session, song, user), the consolidated file's columns."""
    return operators.project_positional(read_table(spark, tables_dir, "event_csv_rows"), [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16])


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly arrivals and their city coverage, in Spark SQL over the cleaned tables."""
    return arrivals.city_coverage(
        arrivals.dim_arrivals(_arrivals_raw(spark, tables_dir)),
        arrivals.dim_demographics(read_table(spark, tables_dir, "city_demographics")),
    )


# ---- joins -----------------------------------------------------------------------------


def join_catalog_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to every catalog row with the same title and artist name."""
    return star.fact_songplays_inner(_plays(spark, tables_dir), staged_songs(spark, tables_dir))


def join_catalog_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays left-joined on title, artist name and duration rounded to whole seconds."""
    return star.fact_songplays_rounded(_plays(spark, tables_dir), staged_songs(spark, tables_dir))


def join_song_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension joined to the artist dimension on artist id."""
    songs = staged_songs(spark, tables_dir)
    return star.songs_with_artists(star.dim_songs(songs), star.dim_artists(songs))


def join_lookup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct play with the lowest song id of exact title, artist and duration."""
    return star.resolve_songs(star.distinct_plays(_plays(spark, tables_dir)), staged_songs(spark, tables_dir))


def join_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and population aggregated per state, then joined."""
    return arrivals.fact_state_arrivals(
        arrivals.dim_arrivals(_arrivals_raw(spark, tables_dir)),
        arrivals.dim_demographics(read_table(spark, tables_dir, "city_demographics")),
    )


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival records labelled from the code lists."""
    return arrivals.arrivals_decoded(_arrivals_raw(spark, tables_dir), parse_code_lists(spark, tables_dir))


def split_valid_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival records with valid codes (semi join); the rest is the anti join."""
    split = arrivals.arrivals_code_split(_arrivals_raw(spark, tables_dir), parse_code_lists(spark, tables_dir))
    return split.where(F.col("valid"))


# ---- aggregations, windows, sorts ------------------------------------------------------


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, names, gender, level) rows of the plays."""
    return star.dim_users_distinct(_plays(spark, tables_dir))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every raw table."""
    names = ["event_log", "song_files", "event_csv_rows", "arrival_records", "city_demographics", "label_file_lines"]
    return operators.nonempty_report({n: read_table(spark, tables_dir, n) for n in names}).select("table_name", "row_count")


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned arrivals per state."""
    return arrivals.dim_arrivals(_arrivals_raw(spark, tables_dir)).groupBy("state").agg(F.count(F.lit(1)).alias("arrivals"))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed race-group counts per state code, nulls skipped."""
    demo = arrivals.dim_demographics(read_table(spark, tables_dir, "city_demographics"))
    return demo.groupBy("state_code").agg(F.sum("count").alias("total_population"))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plays numbered from 0 in (ts, user_id, session_id) order."""
    keyed = star.distinct_plays(_plays(spark, tables_dir))
    return operators.surrogate_key(keyed, ["ts", "user_id", "session_id"], "songplay_id")


def pick_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song id's row with the smallest file name."""
    return star.dim_songs(staged_songs(spark, tables_dir))


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension sorted by song id."""
    return star.dim_songs(staged_songs(spark, tables_dir)).orderBy("song_id")


def sort_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plays sorted by (user_id, session_id) numerically, then time."""
    return star.distinct_plays(_plays(spark, tables_dir)).orderBy("user_id", "session_id", "ts")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five users in user-id order."""
    return operators.preview(star.dim_users_current(_plays(spark, tables_dir)), 5, ["user_id"])


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most populous states of the state fact."""
    return arrivals.top_states_by_population(join_aggregates(spark, tables_dir))


# ---- scalar functions ------------------------------------------------------------------


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times as instants with milliseconds."""
    return read_table(spark, tables_dir, "event_log").select("ts", fn.epoch_to_timestamp("ts").alias("start_time"))


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times as 'yyyy-MM-dd HH:mm:ss' text."""
    return read_table(spark, tables_dir, "event_log").select("ts", fn.format_timestamp("ts").alias("datetime"))


def epoch_to_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times truncated to whole seconds."""
    return read_table(spark, tables_dir, "event_log").select("ts", fn.epoch_to_second("ts").alias("start_time"))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar parts of every distinct play time."""
    return star.dim_time(_plays(spark, tables_dir))


def weekday_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play day's weekday in the three numberings."""
    day = fn.epoch_day(F.col("ts"))
    return _plays(spark, tables_dir).select(F.col("ts")).distinct().select(
        "ts",
        fn.weekday_number(day, "sunday1").alias("sunday1"),
        fn.weekday_number(day, "monday0").alias("monday0"),
        fn.weekday_number(day, "sunday0").alias("sunday0"),
    )


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV text rows as the staged event types, times read from their exponent form."""
    typed = sources.stage_event_csv(read_table(spark, tables_dir, "event_csv_rows"))
    return sources.cast_to_schema(typed.withColumn("start_time", fn.epoch_to_timestamp("ts")), schemas.STAGED_EVENTS)


def round_to_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog durations and coordinates rounded to whole numbers, halves away from zero."""
    songs = staged_songs(spark, tables_dir)
    return songs.select(
        "song_id",
        fn.round_half_away(F.col("duration")).alias("duration"),
        fn.round_half_away(F.col("artist_latitude")).alias("latitude"),
        fn.round_half_away(F.col("artist_longitude")).alias("longitude"),
    )


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination states and travel modes with placeholders read as missing."""
    return arrivals.arrival_dates_decoded(_arrivals_raw(spark, tables_dir)).select("cicid", "state", "mode")


def decode_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival and departure day numbers and text dates as calendar dates."""
    return arrivals.arrival_dates_decoded(_arrivals_raw(spark, tables_dir))


# ---- writers and merges ----------------------------------------------------------------


def write_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension written twice to one path; the second write replaces the first."""
    path = run_folder(spark, "write_overwrite") + "/artists"
    artists = star.dim_artists(staged_songs(spark, tables_dir))
    write_table(artists, path)
    write_table(artists, path)
    return read_back(spark, path, schemas.ARTISTS)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension written partitioned by year and month, read back."""
    path = run_folder(spark, "write_partitioned") + "/time"
    write_table(star.dim_time(_plays(spark, tables_dir)), path, partition_by=["year", "month"])
    return read_back(spark, path, schemas.TIME)


def write_csv_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated plays written as quoted CSV, read back as text."""
    path = run_folder(spark, "write_csv_quoted") + "/plays"
    rows = lookups.consolidate_events(read_table(spark, tables_dir, "event_csv_rows")).select(*lookups.CONSOLIDATED_COLUMNS)
    sinks.write_csv_quoted(rows, path)
    return spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)


def write_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-item plays stored bucketed by session and sorted by item, read back."""
    root = run_folder(spark, "write_clustered")
    namespace = run_namespace(root)
    create_namespace(spark, namespace, root)
    table = lookups.table_by_session_item(lookups.consolidate_events(read_table(spark, tables_dir, "event_csv_rows")))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sinks.write_clustered(table, f"`{namespace}`.`session_item`", f"{root}/session_item", ["session_id"], ["session_id", "item_in_session"], n)
    return spark.table(f"{namespace}.session_item")


def stage_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging table of the event log: the namespace is created if absent, the typed
    table dropped and recreated, then filled from the whole log."""
    root = run_folder(spark, "stage_reload")
    namespace = run_namespace(root)
    loads.reset_tables(spark, namespace, root, {"staging_events": schemas.STAGED_EVENTS})
    staged_events(spark, tables_dir).select(*schemas.STAGED_EVENTS.fieldNames()).write.insertInto(f"{namespace}.staging_events", overwrite=True)
    return spark.table(f"{namespace}.staging_events")


def load_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User table emptied and refilled by an insert of the query's result."""
    root = run_folder(spark, "load_replace")
    namespace = run_namespace(root)
    loads.reset_tables(spark, namespace, root, {"users": schemas.USERS})
    users = star.dim_users_distinct(_plays(spark, tables_dir))
    users.write.insertInto(f"{namespace}.users", overwrite=True)
    users.write.insertInto(f"{namespace}.users", overwrite=True)
    return spark.table(f"{namespace}.users")


def insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song rows merged into an empty song table: the first row per id wins."""
    songs = staged_songs(spark, tables_dir).select(*schemas.SONGS.fieldNames(), "file_name")
    empty = spark.createDataFrame([], schemas.SONGS)
    return operators.insert_ignore(empty, songs, ["song_id"], ["file_name"])


def upsert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays upserted into an empty user table: first names kept, latest level taken."""
    return loads.merge_users(loads.empty_users(spark), _plays(spark, tables_dir)).select(*schemas.USERS.fieldNames())


def upsert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated CSV plays written into an empty session-item table: a repeated key keeps
    the row from the latest file."""
    rows = lookups.consolidate_events(read_table(spark, tables_dir, "event_csv_rows")).where(
        F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull()
    )
    batch = rows.select(
        "session_id", "item_in_session", F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
        F.col("length").alias("song_length"), "file_name",
    )
    empty = spark.createDataFrame([], "session_id int, item_in_session int, artist_name string, song_title string, song_length double")
    return operators.upsert_rows(empty, batch, ["session_id", "item_in_session"], ["file_name"])


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact read back with its schema and a partition filter."""
    from cadence.queries import published_fact_readback

    return published_fact_readback(spark, tables_dir)


# ---- checks ----------------------------------------------------------------------------


def check_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and pass flag of every published table."""
    from cadence.queries import nonempty_report

    return nonempty_report(spark, tables_dir)


def check_sql_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templated SQL count check over the keyed star tables, failing at the first zero."""
    from cadence.queries import quality_gate

    return quality_gate(spark, tables_dir)


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song ids that occur more than once in the catalog."""
    return operators.duplicate_keys(read_table(spark, tables_dir, "song_files"), "song_id", F.col("song_id"))


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per column rule of the raw play rows."""
    from cadence.queries import column_violation_report

    return column_violation_report(spark, tables_dir)


def star_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage both sources, write the five star tables with default rules, and report a
    non-empty check per table."""
    root = run_folder(spark, "star_pipeline")
    counts = loads.upsert_star_load(
        spark, read_table(spark, tables_dir, "event_log"), read_table(spark, tables_dir, "song_files"), root, run_namespace(root)
    )
    return counts.withColumn("passed", F.col("row_count") > 0)


def scan_code_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (domain, code, label) table of the label file."""
    return parse_code_lists(spark, tables_dir)


def scan_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source file of the event log and the song catalog."""
    from cadence.queries import file_manifest

    return file_manifest(spark, tables_dir)
