"""Regression tests for mistakes a star-schema loader easily makes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence import queries
from cadence.operators.quality import DataQualityError
from cadence.plans import loads, star
from cadence.schemas import ARRIVALS, ARTISTS
from cadence.session import shared_folder
from cadence.sinks import create_namespace, intermediates_removed, materialize, publish_version, write_table
from cadence.sources import read_table, stage_event_log, stage_song_catalog

from .conftest import data_dir
from .fixtures import golden_events, golden_songs


def test_every_fact_time_is_in_the_time_dimension(spark):
    plays = star.plays(stage_event_log(golden_events(spark)))
    fact = star.fact_songplays(plays, stage_song_catalog(golden_songs(spark)))
    missing = fact.select("start_time").join(star.dim_time(plays), "start_time", "left_anti")
    assert missing.count() == 0


def test_artists_table_holds_artists(spark):
    df = queries.dim_artists(spark, data_dir("sf0.001"))
    assert df.schema == ARTISTS
    assert df.select("artist_id").distinct().count() == df.count()


def test_running_a_job_twice_replaces_its_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrivals = read_table(spark, data_dir("sf0.001"), "arrival_records")
    demographics = read_table(spark, data_dir("sf0.001"), "city_demographics")
    first = sorted(map(tuple, loads.arrivals_mart_load(spark, arrivals, demographics, root).collect()))
    second = sorted(map(tuple, loads.arrivals_mart_load(spark, arrivals, demographics, root).collect()))
    assert first == second


def test_failed_load_keeps_the_previous_version(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    create_namespace(spark, "regression", root)
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    publish_version(spark, "regression.kv", good, os.path.join(root, "kv"))
    bad = good.withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("load failed"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        publish_version(spark, "regression.kv", bad, os.path.join(root, "kv"))
    assert sorted(map(tuple, spark.table("regression.kv").collect())) == [(1, "a"), (2, "b")]


def test_csv_rows_from_every_daily_file_are_read(spark):
    raw = read_table(spark, data_dir("sf0.01"), "event_csv_rows")
    files = raw.select("file_name").distinct().count()
    consolidated = queries.consolidate_events(spark, data_dir("sf0.01"))
    assert files > 1
    assert consolidated.count() == raw.where(F.col("artist") != "").count()


def test_weekday_and_week_follow_one_convention(spark):
    plays = star.plays(stage_event_log(golden_events(spark)))
    rows = {r.start_time.date().isoformat(): (r.weekday, r.week) for r in star.dim_time(plays).collect()}
    assert rows["2018-12-30"] == (1, 52)  # Sunday, ISO week 52
    assert rows["2018-12-31"] == (2, 1)  # Monday, ISO week 1 of the next ISO year


def test_hourly_load_replaces_by_default_and_appends_on_request(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = read_table(spark, data_dir("sf0.001"), "event_log")
    songs = read_table(spark, data_dir("sf0.001"), "song_files")
    first = {r.table_name: r.row_count for r in loads.hourly_star_load(spark, events, songs, root, namespace="hourly_t").collect()}
    again = {r.table_name: r.row_count for r in loads.hourly_star_load(spark, events, songs, root, namespace="hourly_t").collect()}
    assert again == first
    appended = {
        r.table_name: r.row_count
        for r in loads.hourly_star_load(spark, events, songs, root, mode="append", namespace="hourly_t").collect()
    }
    assert appended == first  # nothing in the second delivery is new


def test_overwriting_a_partitioned_table_leaves_no_stale_partition(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string"), path, partition_by=["p"])
    write_table(spark.createDataFrame([(3, "b")], "x int, p string"), path, partition_by=["p"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "b")]


def test_an_empty_hourly_load_changes_no_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = read_table(spark, data_dir("sf0.001"), "event_log")
    songs = read_table(spark, data_dir("sf0.001"), "song_files")
    early = F.col("file_name") < "log_data/2018/12/"
    loads.hourly_star_load(spark, events.where(early), songs, root, namespace="hourly_e")
    plays = spark.table("hourly_e.songplays").count()
    with pytest.raises(DataQualityError):
        loads.hourly_star_load(spark, events.limit(0), songs, root, namespace="hourly_e")
    assert spark.table("hourly_e.songplays").count() == plays
    loads.hourly_star_load(spark, events.where(~early), songs, root, mode="append", namespace="hourly_e")
    fact, time = spark.table("hourly_e.songplays"), spark.table("hourly_e.time")
    assert fact.count() > plays and fact.select("songplay_id").distinct().count() == fact.count()
    assert time.select("start_time").distinct().count() == time.count()


def test_switching_a_partitioned_table_leaves_no_stale_partition(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    create_namespace(spark, "switched", root)
    for rows in ([(1, "a"), (2, "b")], [(3, "b"), (4, "c")]):
        publish_version(spark, "switched.t", spark.createDataFrame(rows, "x int, p string"), f"{root}/t", ["p"])
        assert sorted(map(tuple, spark.table("switched.t").collect())) == rows


def test_intermediates_go_at_the_end_of_their_block_and_kept_ones_with_the_next(spark):
    def stored(label):
        folder = f"{shared_folder(spark)}/materialized/{label}".removeprefix("file:")
        return len(os.listdir(folder)) if os.path.isdir(folder) else 0

    with intermediates_removed():
        with intermediates_removed():
            materialize(spark.range(3), "inner-rows")
            kept = materialize(spark.range(5), "kept-rows", keep=True)
            assert (stored("inner-rows"), stored("kept-rows")) == (1, 1)
        assert (stored("inner-rows"), stored("kept-rows")) == (0, 1)
        assert kept.count() == 5
    assert stored("kept-rows") == 0
