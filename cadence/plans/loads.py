"""End-to-end jobs: stage, build, write and check whole table sets.

Each job takes the raw inputs as DataFrames and an output root folder, writes its tables
below that root and returns one row per written table with its row count, counted from
what was written. Re-running a job replaces its tables (append is an explicit option).
Intermediate rows are removed when a job's last table is written.

* ``lake_star_load``: star tables with lake rules, as partitioned Parquet.
* ``warehouse_star_load``: typed staging tables, then insert-select of distinct rows.
* ``hourly_star_load``: staging, fact first, then dimensions, then a failing non-empty gate;
  each target is switched to a fully written new version, never emptied first.
* ``upsert_star_load``: keyed tables where the first row per key wins and a user's level
  follows the latest play.
* ``lookup_tables_load``: the consolidated CSV and the three keyed play tables.
* ``arrivals_mart_load``: the arrivals dimensions, the state fact and a non-empty report.
* ``arrivals_month_refresh``: recompute one month in place.
* ``songs_insert_ignore`` / ``users_level_upsert`` / ``songplays_append``: merge a batch
  into an existing table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators import insert_ignore, nonempty_report, run_gate, surrogate_key, upsert_columns
from cadence.plans import arrivals as arr
from cadence.plans import lookups, star
from cadence.sinks import create_namespace, create_table, publish_version, read_back, write_csv_quoted, write_table
from cadence.sinks.files import intermediates_removed, materialize, refresh_partitions
from cadence.sources import stage_event_log, stage_song_catalog


def _counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return nonempty_report(tables).select("table_name", "row_count")


def _root(root: str) -> str:
    return root.rstrip("/")


def stage_once(df: DataFrame) -> DataFrame:
    """Materialize a staged input in the shared checkpoint folder, so that the several
    tables built from it read the materialized rows instead of parsing the raw files again,
    and a lost executor recomputes from there rather than from the raw files."""
    return materialize(df, "staged")


# ---- star schema jobs ------------------------------------------------------------------


@intermediates_removed()
def lake_star_load(spark: SparkSession, events_raw: DataFrame, songs_raw: DataFrame, root: str) -> DataFrame:
    """Lake rules: songs by (year, artist_id), artists and users flat, time and songplays by
    (year, month); songplays are plays inner-joined on title and artist name."""
    root = _root(root)
    songs = stage_once(stage_song_catalog(songs_raw))
    plays = stage_once(star.plays(stage_event_log(events_raw)).select(*star.PLAY_COLUMNS))
    plan = {
        "songs": (star.dim_songs(songs), ["year", "artist_id"], schemas.SONGS),
        "artists": (star.dim_artists(songs), [], schemas.ARTISTS),
        "users": (star.dim_users_distinct(plays), [], schemas.USERS),
        "time": (star.dim_time(plays), ["year", "month"], schemas.TIME),
        "songplays": (star.fact_songplays_inner(plays, songs), ["year", "month"], schemas.SONGPLAYS),
    }
    written = {}
    for name, (df, parts, schema) in plan.items():
        write_table(df, f"{root}/{name}", "overwrite", parts, many_folders="artist_id" in parts)
        written[name] = read_back(spark, f"{root}/{name}", schema)
    return _counts(written)


# Columns by which catalog tables are partitioned; tables not named here aren't.
PARTITIONS = {"songplays": ["year", "month"]}

WAREHOUSE_DDL = {
    "staging_events": schemas.STAGED_EVENTS,
    "staging_songs": schemas.STAGED_SONGS,
    "songplays": schemas.SONGPLAYS,
    "users": schemas.USERS,
    "songs": schemas.SONGS,
    "artists": schemas.ARTISTS,
    "time": schemas.TIME,
}


def reset_tables(spark: SparkSession, namespace: str, root: str, ddl: Mapping[str, object]) -> None:
    """Create ``namespace`` if absent, then drop and recreate each typed table at ``root/name``."""
    create_namespace(spark, namespace, root)
    for name, schema in ddl.items():
        full = f"`{namespace}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        create_table(spark, f"{namespace}.{name}", f"{_root(root)}/{name}", schema, PARTITIONS.get(name, ()))


@intermediates_removed()
def warehouse_star_load(
    spark: SparkSession, events_raw: DataFrame, songs_raw: DataFrame, root: str, namespace: str = "warehouse"
) -> DataFrame:
    """Stage both sources into typed tables, then insert the star tables from them."""
    reset_tables(spark, namespace, root, WAREHOUSE_DDL)
    t = {name: f"{namespace}.{name}" for name in WAREHOUSE_DDL}
    stage_event_log(events_raw).select(*schemas.STAGED_EVENTS.fieldNames()).write.insertInto(t["staging_events"], overwrite=True)
    stage_song_catalog(songs_raw).select(*schemas.STAGED_SONGS.fieldNames()).write.insertInto(t["staging_songs"], overwrite=True)
    events = spark.table(t["staging_events"])
    songs = spark.table(t["staging_songs"])
    plays = star.plays(events)
    builds = {
        "songplays": star.fact_songplays_inner(plays, songs),
        "users": star.dim_users_distinct(plays),
        "songs": star.distinct_songs(songs),
        "artists": star.distinct_artists(songs),
        "time": star.dim_time(plays),
    }
    for name, df in builds.items():
        publish_version(spark, t[name], df.select(*WAREHOUSE_DDL[name].fieldNames()), f"{_root(root)}/{name}", PARTITIONS.get(name, ()))
    return _counts({name: spark.table(full) for name, full in t.items()})


@intermediates_removed()
def hourly_star_load(
    spark: SparkSession,
    events_raw: DataFrame,
    songs_raw: DataFrame,
    root: str,
    mode: str = "replace",
    namespace: str = "hourly",
) -> DataFrame:
    """Stage, load the fact, then the four dimensions, then gate on non-empty tables.

    ``mode='replace'`` refills every target; ``mode='append'`` adds files with the rows whose
    key the target doesn't hold yet, plays numbered after the largest stored id. All rows are
    staged and counted first: if a table would be empty, the run raises ``DataQualityError``
    naming it and leaves every table as it was.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    root = _root(root)
    create_namespace(spark, namespace, root)
    write_table(stage_event_log(events_raw), f"{root}/staging_events")
    write_table(stage_song_catalog(songs_raw), f"{root}/staging_songs")
    events = read_back(spark, f"{root}/staging_events", schemas.STAGED_EVENTS)
    songs = read_back(spark, f"{root}/staging_songs", schemas.STAGED_SONGS)
    plays = star.plays(events)

    staged: dict[str, DataFrame] = {}
    after: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        table = f"{namespace}.{name}"
        held = spark.table(table).select(*df.columns) if mode == "append" and spark.catalog.tableExists(table) else None
        if held is not None:
            stored = held.select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            df = df.join(stored, same, "left_anti")
            if name == "songplays":
                last = held.agg(F.max("songplay_id")).first()[0]
                df = df.withColumn("songplay_id", F.col("songplay_id") + (0 if last is None else last + 1))
        staged[name] = materialize(df, name)
        after[name] = staged[name] if held is None else held.unionByName(staged[name])
        return staged[name]

    users, distinct_songs, artists = star.dim_users_distinct(plays), star.distinct_songs(songs), star.distinct_artists(songs)
    fact = stage("songplays", star.fact_songplays_rounded(plays, songs), ["start_time", "user_id", "session_id"])
    stage("users", users, users.columns)
    stage("songs", distinct_songs, distinct_songs.columns)
    stage("artists", artists, artists.columns)
    stage("time", star.dim_time_seconds(fact), ["start_time"])
    checked = run_gate(spark, after.items())
    for name, df in staged.items():
        table = f"{namespace}.{name}"
        if mode == "append" and spark.catalog.tableExists(table):
            df.select(*spark.table(table).columns).write.insertInto(table)
        else:
            publish_version(spark, table, df, f"{root}/{name}", PARTITIONS.get(name, ()))
    return checked.select("table_name", F.col("check_value").alias("row_count"))


USER_ORDER = star.PLAY_ORDER
ROWSTORE_DDL = {
    "songs": schemas.SONGS,
    "artists": schemas.ARTISTS,
    "users": schemas.USERS_TRACKED,
    "time": schemas.TIME,
    "songplays": schemas.SONGPLAYS,
}


def merge_users(target: DataFrame, play_rows: DataFrame) -> DataFrame:
    """Upsert plays into a user table that keeps ``first_seen``/``last_seen`` order values:
    new users enter with names from their first play, existing users change only level."""
    batch = play_rows.where(F.col("user_id").isNotNull()).select(
        "user_id", "first_name", "last_name", "gender", "level", *USER_ORDER
    )
    return upsert_columns(target, batch, "user_id", ["first_name", "last_name", "gender"], ["level"], USER_ORDER)


def empty_users(spark: SparkSession) -> DataFrame:
    """An empty user table with its order-value columns."""
    return spark.createDataFrame([], schemas.USERS_TRACKED)


@intermediates_removed()
def upsert_star_load(
    spark: SparkSession, events_raw: DataFrame, songs_raw: DataFrame, root: str, namespace: str = "rowstore"
) -> DataFrame:
    """Recreate the keyed tables in ``namespace``, load the catalog, then the logs, into them."""
    root = _root(root)
    reset_tables(spark, namespace, f"{root}/initial", ROWSTORE_DDL)
    t = {name: f"{namespace}.{name}" for name in ROWSTORE_DDL}
    songs = stage_once(stage_song_catalog(songs_raw))
    plays = stage_once(star.plays(stage_event_log(events_raw)).select(*star.PLAY_COLUMNS))

    def merge(name: str, batch: DataFrame, keys: list[str], order: list[str], unique: bool = False) -> None:
        target = spark.table(t[name])
        merged = insert_ignore(target, batch, keys, order, batch_unique=unique)
        # The batch of plays comes in the order of its partitions, and the table is still empty.
        publish_version(spark, t[name], merged, f"{root}/{name}", PARTITIONS.get(name, ()), rebalance=name != "songplays")

    merge("songs", songs.select(*schemas.SONGS.fieldNames(), "file_name"), ["song_id"], ["file_name"])
    artists = songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"), "file_name",
    )
    merge("artists", artists, ["artist_id"], ["file_name"])
    merge("time", star.dim_time(plays), ["start_time"], ["start_time"], unique=True)
    users = merge_users(spark.table(t["users"]), plays)
    publish_version(spark, t["users"], users, f"{root}/users")
    fact = star.fact_songplays(plays, songs)
    merge("songplays", fact, ["start_time", "user_id", "session_id"], ["songplay_id"], unique=True)
    return _counts({name: spark.table(full) for name, full in t.items()})


# ---- lookup and arrivals jobs ----------------------------------------------------------


@intermediates_removed()
def lookup_tables_load(
    spark: SparkSession, csv_raw: DataFrame, root: str, namespace: str = "lookups", buckets: int | None = None
) -> DataFrame:
    """Consolidate the daily CSV rows into one quoted CSV dataset and store the three keyed
    play tables, each bucketed on its partition key and sorted on its clustering columns."""
    root = _root(root)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    consolidated = stage_once(lookups.consolidate_events(csv_raw))
    write_csv_quoted(consolidated.select(*lookups.CONSOLIDATED_COLUMNS), f"{root}/consolidated_events")
    names = lookups.store_keyed_tables(spark, consolidated, namespace, root, buckets)
    written = {
        "consolidated_events": spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
        .csv(f"{root}/consolidated_events")
    }
    written.update({name: spark.table(full) for name, full in names.items()})
    return _counts(written)


def arrivals_mart_load(
    spark: SparkSession, arrivals_raw: DataFrame, demographics_raw: DataFrame, root: str, mode: str = "overwrite"
) -> DataFrame:
    """Write arrivals (by state), demographics (by state code) and the state fact, then
    report a non-empty check for each; ``mode='append'`` appends arrivals and demographics, and
    computes the state fact anew from all of them."""
    root = _root(root)
    arrivals = arr.dim_arrivals(arrivals_raw)
    demographics = arr.dim_demographics(demographics_raw)
    write_table(arrivals, f"{root}/arrivals", mode, ["state"])
    write_table(demographics, f"{root}/demographics", mode, ["state_code"])
    a = read_back(spark, f"{root}/arrivals", schemas.ARRIVALS)
    d = read_back(spark, f"{root}/demographics", DEMOGRAPHICS_OUT)
    write_table(arr.fact_state_arrivals(a, d), f"{root}/state_fact")
    return nonempty_report(
        {"arrivals": a, "demographics": d, "state_fact": read_back(spark, f"{root}/state_fact", STATE_FACT)}
    )


DEMOGRAPHICS_OUT = schemas._struct(
    ("state_code", schemas.S), ("city", schemas.S), ("race", schemas.S), ("median_age", schemas.D),
    ("male_population", schemas.L), ("female_population", schemas.L), ("veterans", schemas.L),
    ("foreign_born", schemas.L), ("count", schemas.L),
)
STATE_FACT = schemas._struct(("state", schemas.S), ("total_immigrants", schemas.L), ("total_population", schemas.L))


# ---- period refresh and merges ---------------------------------------------------------


@intermediates_removed()
def arrivals_month_refresh(
    spark: SparkSession, month_raw: DataFrame, table_path: str, year: int, month: int
) -> DataFrame:
    """Recompute one month of the cleaned arrivals table (partitioned by state) from that
    month's extract and replace only that month's rows.

    The state partitions that hold rows of the month now, or will after the refresh, are
    rewritten with their other months' rows plus the new month; the merged rows are
    written to the shared folder before the overwrite, since they are read from the table
    being replaced.
    Other state partitions are not touched.
    """
    new_rows = arr.dim_arrivals(
        month_raw.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month)))
    )
    current = read_back(spark, table_path, schemas.ARRIVALS)
    of_month = (F.col("year") == year) & (F.col("month") == month)
    touched = current.where(of_month).select("state").unionByName(new_rows.select("state")).distinct().collect()
    kept = current.where(F.col("state").isin([row["state"] for row in touched]) & ~of_month)
    merged = materialize(kept.unionByName(new_rows), "arrivals_month")
    refresh_partitions(merged, table_path, ["state"], touched)
    return new_rows


def songs_insert_ignore(spark: SparkSession, target: DataFrame, batch_raw: DataFrame, table: str, root: str) -> DataFrame:
    """Merge a batch of song files into a song table: existing ids keep their row, new ids
    are added once (from their batch row with the smallest file name). The merged table is
    written to a new location before the table is switched to it."""
    batch = stage_song_catalog(batch_raw).select(*schemas.SONGS.fieldNames(), "file_name")
    merged = insert_ignore(target, batch, ["song_id"], ["file_name"])
    publish_version(spark, table, merged, root)
    return spark.table(table)


def users_level_upsert(spark: SparkSession, target: DataFrame, batch_plays: DataFrame, table: str, root: str) -> DataFrame:
    """Upsert a batch of plays into a user table holding ``first_seen``/``last_seen``."""
    publish_version(spark, table, merge_users(target, batch_plays), root)
    return spark.table(table)


@intermediates_removed()
def songplays_append(spark: SparkSession, table_path: str, batch_fact: DataFrame) -> DataFrame:
    """Append the batch's plays whose key is not yet in the fact, numbering them after the
    largest existing id in key order. Existing partitions are not rewritten, and keys are
    compared only on days that both have plays of."""
    current = read_back(spark, table_path, schemas.SONGPLAYS)
    keys = ["start_time", "user_id", "session_id"]
    batch = materialize(batch_fact, "batch")
    months = batch.select("year", "month").distinct().collect()
    touched = reduce(or_, [(F.col("year") == m["year"]) & (F.col("month") == m["month"]) for m in months], F.lit(False))
    stored = current.where(touched).select(*keys)
    shared, others = star.by_shared_day(batch, stored)
    new = others.unionByName(shared.join(stored, keys, "left_anti"))
    start = current.agg(F.max("songplay_id")).first()[0]
    first_id = 0 if start is None else int(start) + 1
    numbered = surrogate_key(new.drop("songplay_id"), keys, "songplay_id", first_id)
    out = numbered.select(*schemas.SONGPLAYS.fieldNames())
    write_table(out, table_path, "append", ["year", "month"], rebalance=False)
    return read_back(spark, table_path, schemas.SONGPLAYS)
