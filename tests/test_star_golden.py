"""The star schema's rule sets on invented rows where every join variant differs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.plans import star
from cadence.schemas import RAW_EVENT_LOG
from cadence.sources import stage_event_log, stage_song_catalog

from .fixtures import _event, golden_events, golden_songs


def _inputs(spark):
    return star.plays(stage_event_log(golden_events(spark))), stage_song_catalog(golden_songs(spark))


def test_plays_are_next_song_rows(spark):
    plays, _ = _inputs(spark)
    assert plays.count() == 5


def test_inner_join_multiplies_and_drops(spark):
    plays, songs = _inputs(spark)
    rows = star.fact_songplays_inner(plays, songs).collect()
    assert len(rows) == 4  # the first play twice (two recordings), two plays of Ember once
    assert sorted(r.song_id for r in rows) == ["S1", "S2", "S3", "S3"]
    assert len({r.songplay_id for r in rows}) == 4


def test_rounded_join_keeps_every_play(spark):
    plays, songs = _inputs(spark)
    rows = star.fact_songplays_rounded(plays, songs).collect()
    assert len(rows) == 6
    assert sorted(r.song_id for r in rows if r.song_id) == ["S1", "S2", "S3"]
    assert all(r.start_time.microsecond == 0 for r in rows)


def test_default_fact_resolves_exactly_and_never_multiplies(spark):
    plays, songs = _inputs(spark)
    rows = sorted(star.fact_songplays(plays, songs).collect(), key=lambda r: r.songplay_id)
    assert [r.songplay_id for r in rows] == [0, 1, 2, 3]  # the repeated play counts once
    assert [r.song_id for r in rows] == ["S1", None, None, None]
    assert rows[0].start_time == dt.datetime(2018, 12, 30, 23, 59, 59, 500000)
    assert (rows[0].year, rows[0].month) == (2018, 12)


def test_dimensions(spark):
    plays, songs = _inputs(spark)
    assert star.dim_artists(songs).count() == 2
    assert star.dim_users_distinct(plays).count() == 3
    current = {r.user_id: (r.first_name, r.level) for r in star.dim_users_current(plays).collect()}
    assert current == {1: ("Ann", "paid"), 2: ("Bo", "free")}
    assert star.dim_time(plays).count() == 4
    artist = {r.artist_id: r for r in star.dim_artists(songs).collect()}["A1"]
    assert artist.latitude is None  # from the row with the smallest file name


def test_calendar_parts_in_utc(spark):
    plays, _ = _inputs(spark)
    parts = {r.start_time.date(): r for r in star.dim_time(plays).collect()}
    sunday = parts[dt.date(2018, 12, 30)]
    monday = parts[dt.date(2018, 12, 31)]
    assert (sunday.weekday, sunday.week, sunday.hour) == (1, 52, 23)
    assert (monday.weekday, monday.week, monday.year) == (2, 1, 2018)


def test_user_history_runs(spark):
    plays, _ = _inputs(spark)
    runs = sorted(star.dim_users_history(plays).collect(), key=lambda r: (r.user_id, r.valid_from))
    assert [(r.user_id, r.level, r.is_current) for r in runs] == [(1, "free", False), (1, "paid", True), (2, "free", True)]
    assert runs[0].valid_to == runs[1].valid_from


def test_a_play_takes_the_song_of_its_first_copy(spark):
    # Made-up copies of one play that name different songs, and a play without a song.
    copies = [
        _event(1546214400000, "1", 10, 1, "NextSong", "Ann", "free", "North", "Tide", 200.1),
        _event(1546214400000, "1", 10, 0, "NextSong", "Ann", "free", "South", "Ember", 150.0),
        _event(1546214400000, "1", 11, 0, "NextSong", "Ann", "free", None, None, None),
    ]
    plays, songs = star.plays(stage_event_log(spark.createDataFrame(copies, RAW_EVENT_LOG))), stage_song_catalog(golden_songs(spark))
    for numbered in (True, False):
        rows = star.fact_songplays(plays, songs, numbered=numbered).collect()
        assert sorted((r.session_id, r.song_id, r.artist_id) for r in rows) == [(10, "S3", "A2"), (11, None, None)]


def test_songs_are_found_without_moving_the_long_texts_of_plays(spark):
    plays, songs = _inputs(spark)
    plan = star._plays_and_songs(plays, songs, star.PLAY_KEYS)._jdf.queryExecution().executedPlan().toString()
    assert "user_agent" in plan and "Join" in plan
    assert "user_agent" not in plan[plan.index("Join"):]


def test_plays_with_equal_long_texts_are_side_by_side(spark):
    # Made-up plays of eight users, who live in two places by turns.
    lines = [_event(1546214400000 + i, str(i), i, 0, "NextSong", "Ann", "free", "North", "Tide", 200.1) for i in range(8)]
    plays = star.plays(stage_event_log(spark.createDataFrame(lines, RAW_EVENT_LOG).coalesce(1)))
    plays = plays.withColumn("location", F.expr("IF(user_id % 2 = 0, 'North', 'South')"))
    rows = star._plays_and_songs(plays, stage_song_catalog(golden_songs(spark)), star.PLAY_KEYS)
    assert [r.location for r in rows.select("_play.location").dropna().collect()] == ["North"] * 4 + ["South"] * 4


def test_only_plays_of_shared_days_are_looked_up(spark):
    rows = spark.sql("SELECT id, CAST(t AS TIMESTAMP) AS start_time FROM VALUES (1, '2018-12-01 23:59:59'), (2, '2018-12-02 00:00:00'), (3, NULL) AS v(id, t)")
    shared, others = star.by_shared_day(rows, rows.where("id = 2"))
    assert ([r.id for r in shared.collect()], sorted(r.id for r in others.collect())) == ([2], [1, 3])
    assert sorted(r.id for r in star.by_shared_day(rows, rows.where("id > 1"))[0].collect()) == [2, 3]
