"""Stored tables that are kept up to date: the listening dashboard, year-to-date records, plays
whose songs arrive late, and loads that are compacted."""

from __future__ import annotations

import random
import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.plans import star
from cadence.plans.dashboard import ListeningDashboard
from cadence.plans.late_songs import match_late_songs
from cadence.plans.year_to_date import YearToDateTable
from cadence.sinks import create_namespace, read_back, write_table
from cadence.sinks.compaction import LoadedTable
from cadence.sources import stage_event_log, stage_song_catalog

from .fixtures import _event, golden_events, golden_songs

DAY = 86_400_000
START = 17_800  # days since 1970


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _figures(plays: set[tuple[int, int]]) -> list[tuple]:
    """The dashboard of (day number, user) plays, counted date by date."""
    days = [d for d, _ in plays]
    rows = []
    for day in range(min(days), max(days) + 1):
        listeners = [len({u for d, u in plays if day - n < d <= day}) for n in (1, 7, 28)]
        rows.append((date(1970, 1, 1) + timedelta(day), sum(d == day for d in days), *listeners))
    return rows


def test_dashboard_after_each_delivery_equals_one_of_all_plays(spark):
    # Made-up plays: the third delivery leaves a gap, the fourth comes months late, the fifth repeats one.
    draw = random.Random(5)
    spans = [(0, 10), (8, 20), (70, 75), (-90, -80), (8, 20)]
    deliveries = [{(START + draw.randint(*span), draw.randint(1, 6)) for _ in range(12)} for span in spans[:4]]
    deliveries.append(deliveries[1])
    dashboard, seen = ListeningDashboard(spark, _folder()), set()
    assert dashboard.read().collect() == []
    for plays in deliveries:
        rows = [_event(d * DAY + 1, str(u), 1, 0, "NextSong", "Ann", "free", "North", "Tide", 200.1) for d, u in plays]
        dashboard.add(spark.createDataFrame(rows + rows[:3], schemas.RAW_EVENT_LOG))
        seen |= plays
        assert sorted(tuple(r) for r in dashboard.read().collect()) == _figures(seen)
    dashboard.add(spark.createDataFrame([], schemas.RAW_EVENT_LOG))
    assert sorted(tuple(r) for r in dashboard.read().collect()) == _figures(seen)


def test_plays_of_a_failed_delivery_count_once(spark, monkeypatch):
    rows = [_event((START + d) * DAY, "1", 1, 0, "NextSong", "Ann", "free", "North", "Tide", 200.1) for d in range(3)]
    dashboard = ListeningDashboard(spark, _folder())
    for part in (rows[:1], rows):
        given = spark.createDataFrame(part, schemas.RAW_EVENT_LOG)
        with monkeypatch.context() as broken:
            broken.setattr("cadence.plans.dashboard.daily_figures", lambda plays: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                dashboard.add(given)
        dashboard.add(given)
        assert [r.plays for r in dashboard.read().orderBy("day").collect()] == [1] * len(part)


def test_year_to_date_records(spark):
    schema = schemas._struct(("id", schemas.D), ("left", schemas.D), ("state", schemas.S))
    table = YearToDateTable(spark, _folder(), schema, "id")

    def merge(*rows):
        return tuple(table.merge(spark.createDataFrame(rows, schema)).first())

    assert merge() == (1, 0, 0, 0)
    assert merge((1.0, None, "NY"), (1.0, None, "NY"), (2.0, None, None), (None, 1.0, "CA")) == (2, 2, 0, 2)
    newest = [(1.0, 5.0, "NY"), (2.0, None, None), (3.0, None, "TX")]
    assert merge(*newest) == (3, 1, 1, 3)
    assert merge(*newest) == (4, 0, 0, 3)
    assert sorted(map(tuple, table.read().collect())) == [(1.0, 5.0, "NY", 2, 3), (2.0, None, None, 2, 2), (3.0, None, "TX", 3, 3)]


def test_late_songs_reach_stored_plays(spark):
    plays, songs = star.plays(stage_event_log(golden_events(spark))), stage_song_catalog(golden_songs(spark))
    # A smaller and a larger id for the song of the first play, which has one already, and one for a play without.
    late = spark.createDataFrame(
        [("S0", "A0", "Tide", "North", 200.1), ("S8", "A8", "Tide", "North", 200.1), ("S7", "A7", "Gale", "West", 90.0)],
        "song_id string, artist_id string, title string, artist_name string, duration double",
    )
    path = _folder() + "/songplays"
    write_table(star.fact_songplays(plays, songs), path, partition_by=["year", "month"])
    before = {r.songplay_id: r for r in read_back(spark, path, schemas.SONGPLAYS).collect()}
    changes = match_late_songs(spark, path, plays, late).collect()
    assert sorted(tuple(r)[3:] for r in changes if r.old_song_id) == [("S1", "S0", "A0")]
    assert sorted(tuple(r)[3:] for r in changes if not r.old_song_id) == [(None, "S7", "A7")]
    after = {r.songplay_id: r for r in read_back(spark, path, schemas.SONGPLAYS).collect()}
    whole = star.fact_songplays(plays, songs.select(*late.columns).union(late))
    assert after == {r.songplay_id: r for r in whole.select(*schemas.SONGPLAYS.fieldNames()).collect()} and before.keys() == after.keys()
    assert match_late_songs(spark, path, plays, late).collect() == []


def test_compaction_keeps_rows_and_open_queries(spark):
    root = _folder()
    create_namespace(spark, "compaction_test", root)
    schema = schemas._struct(("id", schemas.L), ("year", schemas.I), ("month", schemas.I))
    table = LoadedTable(spark, "compaction_test.loads", root, schema, ["year", "month"])
    rows = [(i, 2018, 11 + i % 2) for i in range(40)] + [(40, 2019, 1), (41, None, 1)]
    for at in range(0, 40, 10):
        table.load(spark.createDataFrame(rows[at : at + 10], schema).coalesce(1))
    table.load(spark.createDataFrame(rows[40:], schema).coalesce(1))
    reading = table.read()
    assert len(reading.inputFiles()) == 10  # its files are settled before the compaction
    report = sorted(tuple(r) for r in table.compact(["id"]).collect())
    assert report == [(2018, 11, 20, 4, 1), (2018, 12, 20, 4, 1), (2019, 1, 1, 1, 1)]
    assert sorted(map(tuple, reading.collect()), key=str) == sorted(rows, key=str)
    table.remove_replaced()
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(rows, key=str)
    # A table within its limits isn't written again, and later loads join the compacted files.
    files = set(table.read().inputFiles())
    table.compact(["id"])
    assert set(table.read().inputFiles()) == files and not table.replaced
    table.load(spark.createDataFrame([(42, 2018, 11)], schema))
    assert [tuple(r) for r in table.compact(["id"]).where("month = 11").collect()] == [(2018, 11, 21, 2, 1)]
    table.remove_replaced()
    assert table.read().count() == len(rows) + 1


def test_a_delivery_moves_stored_values_only_of_records_that_it_lacks(spark):
    # Made-up records: one is left out of the second delivery, one has a value move to another column.
    columns = "id long, a string, b string"
    table = YearToDateTable(spark, _folder(), spark.createDataFrame([], columns).schema, "id")
    table.merge(spark.createDataFrame([(1, "x", None), (2, "y", "z"), (3, None, None)], columns))
    second = spark.createDataFrame([(1, None, "x"), (3, None, None), (4, "n", None)], columns)
    assert tuple(table.merge(second).first()) == (2, 1, 1, 4)
    assert sorted(map(tuple, table.read().collect())) == [(1, None, "x", 1, 2), (2, "y", "z", 1, 1), (3, None, None, 1, 1), (4, "n", None, 2, 2)]
    plan = table._merged(second, F.lit(3))._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan
