"""Incremental loads: results do not depend on batch boundaries, a replayed batch changes
nothing, and a late copy of a play neither adds a row nor is lost."""

from __future__ import annotations

import json
import os
import tempfile

from cadence import streaming
from cadence.plans import star
from cadence.schemas import RAW_EVENT_LOG
from cadence.sources import stage_event_log, stage_song_catalog
from cadence.streaming.incremental import merge_hourly_batch, merge_songplays_batch, merge_users_batch

from .fixtures import GOLDEN_EVENTS, golden_events, golden_songs

NAMES = [f.name for f in RAW_EVENT_LOG.fields]


def _land(folder: str, name: str, rows) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for row in rows:
            f.write(json.dumps(dict(zip(NAMES, row))) + "\n")


def _batch(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENT_LOG)


def test_songplays_stream_equals_batch_fact_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    songs = stage_song_catalog(golden_songs(spark))
    table, checkpoint = os.path.join(root, "songplays"), os.path.join(root, "checkpoint")
    # Three arrivals, each followed by a stopped and restarted stream.
    for i, chunk in enumerate([GOLDEN_EVENTS[:2], GOLDEN_EVENTS[2:5], GOLDEN_EVENTS[5:]]):
        _land(landing, f"part-{i}.json", chunk)
        streaming.start_songplays_stream(spark, landing, songs, table, checkpoint).awaitTermination()
    streamed = sorted(tuple(r)[1:] for r in streaming.read_songplays(spark, table).collect())
    batch = star.fact_songplays(star.plays(stage_event_log(golden_events(spark))), songs)
    assert streamed == sorted(tuple(r)[1:] for r in batch.collect())


def test_replayed_and_late_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    songs = stage_song_catalog(golden_songs(spark))
    table = os.path.join(root, "songplays")
    merge_songplays_batch(_batch(spark, GOLDEN_EVENTS[:4]), 0, songs, table)
    before = sorted(map(tuple, streaming.read_songplays(spark, table).collect()))
    merge_songplays_batch(_batch(spark, GOLDEN_EVENTS[:4]), 0, songs, table)  # replay
    assert sorted(map(tuple, streaming.read_songplays(spark, table).collect())) == before
    merge_songplays_batch(_batch(spark, GOLDEN_EVENTS[4:5]), 1, songs, table)  # a late copy
    assert sorted(map(tuple, streaming.read_songplays(spark, table).collect())) == before


def test_tied_plays_give_the_same_row_in_one_batch_or_two(spark):
    # Made-up plays of one user at one instant and item; song ids and titles sort differently.
    first = dict(zip(NAMES, GOLDEN_EVENTS[0]), song="A", artist="X", length=1.0)
    tied = [tuple(first.values()), tuple({**first, "song": "B"}.values())]
    songs = spark.createDataFrame(
        [("A", "X", 1.0, "S9", "R9"), ("B", "X", 1.0, "S1", "R1")],
        "title string, artist_name string, duration double, song_id string, artist_id string",
    )
    found = []
    for batches in ([tied], [tied[:1], tied[1:]], [tied[1:], tied[:1]]):
        table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "songplays")
        for i, rows in enumerate(batches):
            merge_songplays_batch(_batch(spark, rows), i, songs, table)
        found.append([(r.songplay_id, r.song_id) for r in streaming.read_songplays(spark, table).collect()])
    assert found == [[(0, "S9")]] * 3


def test_plays_of_a_day_that_one_batch_gave_are_not_shuffled(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "songplays")
    songs = stage_song_catalog(golden_songs(spark))
    first = dict(zip(NAMES, GOLDEN_EVENTS[0]))

    def add(batch: int, *days: int) -> str:
        rows = [tuple({**first, "ts": first["ts"] + day * 86_400_000}.values()) for day in days]
        merge_songplays_batch(_batch(spark, rows), batch, songs, table)
        return streaming.read_songplays(spark, table)._jdf.queryExecution().executedPlan().toString()

    add(0, 0, 1)
    assert "Exchange" not in add(1, 2)
    assert "Exchange" in add(2, 2, 3)
    assert streaming.read_songplays(spark, table).count() == 4


def test_a_batch_leaves_the_files_of_earlier_ones_alone(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "songplays")
    songs = stage_song_catalog(golden_songs(spark))
    assert streaming.read_songplays(spark, table).collect() == []
    merge_songplays_batch(_batch(spark, GOLDEN_EVENTS[:4]), 0, songs, table)
    held = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(table) for f in files if f.endswith("parquet")}
    merge_songplays_batch(_batch(spark, GOLDEN_EVENTS), 1, songs, table)
    now = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(table) for f in files if f.endswith("parquet")}
    assert held and held.items() <= now.items()


def test_users_take_latest_level_by_play_order(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    users = os.path.join(root, "users")
    # The later play (level paid) arrives first; the earlier one must not overwrite it.
    merge_users_batch(_batch(spark, GOLDEN_EVENTS[1:2]), 0, users)
    merge_users_batch(_batch(spark, GOLDEN_EVENTS[0:1]), 1, users)
    merge_users_batch(_batch(spark, GOLDEN_EVENTS[0:1]), 1, users)  # replay
    rows = {r.user_id: (r.first_name, r.level) for r in streaming.read_users(spark, users).collect()}
    assert rows == {1: ("Ann", "paid")}


def test_hourly_counts_count_each_play_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keys, hourly = os.path.join(root, "keys"), os.path.join(root, "hourly")
    merge_hourly_batch(_batch(spark, GOLDEN_EVENTS[:4]), 0, keys, hourly)
    merge_hourly_batch(_batch(spark, GOLDEN_EVENTS[3:]), 1, keys, hourly)
    merge_hourly_batch(_batch(spark, GOLDEN_EVENTS[3:]), 1, keys, hourly)  # replay
    rows = streaming.read_hourly_plays(spark, hourly).collect()
    assert sum(r.plays for r in rows) == 4
    assert {r.hour_start.hour: (r.plays, r.listeners) for r in rows} == {23: (1, 1), 0: (3, 2)}
