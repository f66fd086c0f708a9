"""Readers round-trip raw files laid out as the sources deliver them."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from cadence import operations
from cadence.plans import loads
from cadence.schemas import RAW_EVENT_LOG, RAW_SONG_FILE, SONGS
from cadence.sources import (
    read_city_demographics,
    read_event_csv,
    read_event_log,
    read_song_files,
    stage_event_csv,
)
from cadence.sources.staging import load_json_by_name

from .conftest import data_dir
from .fixtures import GOLDEN_EVENTS, GOLDEN_SONGS


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_event_log_files_below_the_root(spark):
    root = os.path.join(tempfile.mkdtemp(dir="/tmp"), "log_data")
    names = [f.name for f in RAW_EVENT_LOG.fields]
    by_file = {}
    for row in GOLDEN_EVENTS:
        record = dict(zip(names, row))
        by_file.setdefault(record.pop("file_name"), []).append(record)
    for file_name, records in by_file.items():
        _write(os.path.join(os.path.dirname(root), file_name), "\n".join(json.dumps(r) for r in records) + "\n")
    df = read_event_log(spark, root)
    assert df.count() == len(GOLDEN_EVENTS)
    got = sorted((r.file_name, r.ts) for r in df.select("file_name", "ts").collect())
    assert got == sorted((row[-1], row[15]) for row in GOLDEN_EVENTS)


def test_song_files_three_folders_deep(spark):
    root = os.path.join(tempfile.mkdtemp(dir="/tmp"), "song_data")
    names = [f.name for f in RAW_SONG_FILE.fields]
    for row in GOLDEN_SONGS:
        record = dict(zip(names, row))
        file_name = record.pop("file_name")
        _write(os.path.join(os.path.dirname(root), file_name), json.dumps(record))
    df = read_song_files(spark, root)
    assert sorted((r.song_id, r.file_name) for r in df.collect()) == sorted((r[6], r[10]) for r in GOLDEN_SONGS)


def test_event_csv_quotes_and_exponent_times(spark):
    folder = os.path.join(tempfile.mkdtemp(dir="/tmp"), "event_data")
    header = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,status,ts,userId"
    # Invented rows: a doubled quote inside a title, an empty artist, a trailing space.
    lines = [
        header,
        '"Band ""X""",Logged In,Ann,F,0,Lee,200.5,free,"Town, XY",PUT,NextSong,1.54108E+12,7,"Song ""One"" ",200,1.54111E+12,12',
        ",Logged In,Ann,F,1,Lee,,free,\"Town, XY\",GET,Home,1.54108E+12,7,,200,1.54111E+12,12",
    ]
    _write(os.path.join(folder, "2018-11-01-events.csv"), "\n".join(lines) + "\n")
    staged = stage_event_csv(read_event_csv(spark, folder)).orderBy("item_in_session").collect()
    assert staged[0].artist == 'Band "X"'
    assert staged[0].song == 'Song "One" '
    assert staged[0].ts == 1541110000000 and staged[0].registration == 1541080000000
    assert staged[0].location == "Town, XY" and staged[0].user_id == 12
    assert staged[1].artist is None and staged[1].length is None
    assert staged[0].file_name == "event_data/2018-11-01-events.csv"


def test_demographics_semicolon_file(spark):
    path = os.path.join(tempfile.mkdtemp(dir="/tmp"), "us-cities-demographics.csv")
    header = "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count"
    _write(path, header + "\nSpringfield;Somewhere;33.5;100;120;220;5;;2.5;XY;Group A;80\n")
    row = read_city_demographics(spark, path).collect()[0]
    assert (row.city, row.state_code, row["count"], row.foreign_born, row.median_age) == ("Springfield", "XY", 80, None, 33.5)


def test_cast_to_schema_matches_names_and_nulls_bad_values(spark):
    from cadence.schemas import USERS
    from cadence.sources import cast_to_schema

    raw = spark.createDataFrame([("7", "Ann", "x"), ("oops", "Bo", None)], "USERID string, First_Name string, extra string")
    rows = cast_to_schema(raw, USERS).collect()
    assert [tuple(r) for r in rows] == [(7, "Ann", None, None, None), (None, "Bo", None, None, None)]


def test_json_paths_staging(spark):
    from cadence.schemas import _struct, I, S
    from cadence.sources import read_json_paths

    folder = tempfile.mkdtemp(dir="/tmp")
    # Invented log lines, one of them malformed.
    _write(os.path.join(folder, "a.json"), '{"userId": "12", "page": "NextSong"}\n{not json\n{"userId": 5, "page": "Home"}\n')
    target = _struct(("user_id", I), ("page", S))
    rows = read_json_paths(spark, folder, target, ["$.userId", "$.page"]).collect()
    assert sorted((r.user_id, r.page) for r in rows if r.page) == [(5, "Home"), (12, "NextSong")]
    assert len(rows) == 3


def test_json_is_loaded_into_a_typed_table_by_key_name(spark):
    # Made-up objects: keys in another order and case, a missing one, and a value that fits no number.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/in/a")
    with open(f"{root}/in/a/songs.json", "w", encoding="utf-8") as f:
        f.write('{"Year": 1999, "song_id": "S1", "duration": 218.93179}\n{"song_id": "S2", "Year": "soon"}\n')
    loads.reset_tables(spark, "json_by_name", root, {"songs": SONGS})
    for _ in range(2):
        load_json_by_name(spark, f"{root}/in", ["song_id", "Year", "duration"], "json_by_name.songs")
    rows = sorted(tuple(r) for r in spark.table("json_by_name.songs").collect())
    assert rows == [("S1", None, None, 1999, 218.93179), ("S2", None, None, None, None)]


def test_csv_text_becomes_typed_with_its_time(spark):
    rows = operations.coerce_types(spark, data_dir("sf0.001"))
    assert rows.schema["start_time"].dataType.typeName() == "timestamp"
    assert rows.where("ts IS NOT NULL AND (start_time IS NULL OR unix_millis(start_time) <> ts)").isEmpty()
    assert not rows.where("start_time IS NOT NULL").isEmpty()
