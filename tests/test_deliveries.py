"""Tables that are loaded more than once: deliveries, staged months, versions, erasure."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence import queries, schemas
from cadence.operators.quality import DataQualityError
from cadence.plans import deliveries, erasure, monthly
from cadence.sinks import write_table
from cadence.sinks.files import set_aside
from cadence.sinks.versions import VersionedTable
from cadence.sources.raw_lines import load_log_lines

from .conftest import data_dir
from .fixtures import golden_songs

NOVEMBER_1, DECEMBER_1 = 1541030400000, 1543622400000


def new_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def events(spark, *plays):
    """Raw plays, each (ts, user, level, month folder), made up for the test."""
    names = schemas.RAW_EVENT_LOG.fieldNames()
    rows = []
    for ts, user, level, folder in plays:
        row = dict.fromkeys(names) | {
            "ts": ts, "userId": str(user), "level": level, "sessionId": 1, "itemInSession": 0, "page": "NextSong", "artist": "A",
            "song": "S", "length": 1.5, "firstName": f"U{user}", "file_name": f"log_data/{folder}/day.json",
        }
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, schemas.RAW_EVENT_LOG)


def files_below(path: str) -> set[str]:
    return {os.path.join(at, f) for at, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_month_staged_again_replaces_only_its_own_plays(spark):
    songs, path = golden_songs(spark), new_root() + "/songplays"
    both = (DECEMBER_1 + 1, 1, "free", "2018/12"), (DECEMBER_1 + 1, 1, "free", "2019/01")
    only = (DECEMBER_1 + 2, 2, "free", "2018/12")
    late, early = (NOVEMBER_1, 3, "free", "2018/12"), (NOVEMBER_1 + 1, 4, "free", "2018/11")
    monthly.write_songplays(events(spark, *both, only, late, early), songs, path)

    def stored():
        return {(r.user_id, r.songplay_id) for r in monthly.read_songplays(spark, path).collect()}

    before, untouched = stored(), files_below(f"{path}/year=2018/month=11/folder=2018-11") | files_below(f"{path}/year=2018/month=12/folder=2019-01")
    assert {u for u, _ in before} == {1, 2, 3, 4} and len({i for _, i in before}) == 4
    monthly.restage_folder(spark, events(spark, both[0], only, late), songs, path, "2018-12")
    assert stored() == before
    new = (DECEMBER_1 + 3, 5, "paid", "2018/12")
    returned = monthly.restage_folder(spark, events(spark, only, new), songs, path, "2018-12")
    assert {r.user_id for r in returned.collect()} == {1, 2, 4, 5}  # both months; user 3's late play is gone
    assert len({i for _, i in stored()}) == 4
    monthly.restage_folder(spark, events(spark), songs, path, "2018-12")
    assert {u for u, _ in stored()} == {1, 4}
    assert untouched <= files_below(path)


def test_plays_of_a_day_that_one_folder_gave_are_not_shuffled(spark):
    songs, path = golden_songs(spark), new_root() + "/songplays"
    monthly.write_songplays(events(spark, (NOVEMBER_1, 1, "free", "2018/11"), (DECEMBER_1, 2, "free", "2018/12")), songs, path)
    read = monthly.read_songplays(spark, path)
    assert "Exchange" not in read._jdf.queryExecution().executedPlan().toString()
    assert {r.user_id for r in read.collect()} == {1, 2}


def test_deliveries_add_new_rows_and_levels_follow_play_order(spark):
    root, songs = new_root(), golden_songs(spark)
    first = events(spark, (DECEMBER_1, 1, "paid", "2018/12"), (DECEMBER_1 + 1, 2, "free", "2018/12"))
    deliveries.append_delivery(spark, first, songs, root)

    def table(name):
        return sorted(map(tuple, deliveries.read_star_table(spark, root, name).collect()))

    plays, stored = table("songplays"), files_below(f"{root}/songplays")
    again = {r.table_name: r.rows_added for r in deliveries.append_delivery(spark, first, songs, root).collect()}
    assert set(again.values()) == {0} and table("songplays") == plays
    late = events(spark, (NOVEMBER_1, 1, "free", "2018/12"), (DECEMBER_1 + 9, 2, "paid", "2018/12"), (NOVEMBER_1, 3, "free", "2018/12"))
    counts = {r.table_name: (r.rows_added, r.row_count) for r in deliveries.append_delivery(spark, late, songs.limit(0), root).collect()}
    assert counts["songplays"] == (3, 5) and counts["users"] == (1, 3) and counts["songs"][0] == 0
    assert {r[0]: r[-1] for r in table("users")} == {1: "paid", 2: "paid", 3: "free"}
    assert set(plays) <= set(table("songplays")) and [r[0] for r in table("songplays")] == list(range(5))
    assert stored <= files_below(f"{root}/songplays")


def test_a_failed_delivery_changes_no_table(spark):
    root, songs = new_root(), golden_songs(spark)
    with pytest.raises(DataQualityError, match="songs"):
        deliveries.append_delivery(spark, events(spark, (DECEMBER_1, 1, "free", "2018/12")), songs.limit(0), root)
    assert all(deliveries.read_star_table(spark, root, name).count() == 0 for name in deliveries.TABLES)
    deliveries.append_delivery(spark, events(spark, (DECEMBER_1, 2, "free", "2018/12")), songs, root)
    assert [r.user_id for r in deliveries.read_star_table(spark, root, "users").collect()] == [2]


def test_versions_are_kept_for_readers_and_then_removed(spark):
    root = new_root()
    table = VersionedTable(spark, root, schemas._struct(("n", schemas.L)))
    for n in (1, 2):
        table.publish(lambda n=n: spark.range(n).withColumnRenamed("id", "n"))
    with pytest.raises(Exception):
        table.publish(lambda: spark.range(3).select(F.raise_error(F.lit("load failed")).cast("long").alias("n")))
    assert table.read(1).count() == 1 and table.read().count() == 2
    reader = table.read()
    table.publish(lambda: spark.range(3).withColumnRenamed("id", "n"))
    table.clean_up()
    assert reader.count() == 2
    assert [tuple(r) for r in table.report().collect()] == [(1, "removed", None), (2, "previous", 2), (3, "current", 3)]
    later = VersionedTable(spark, root, table.schema)
    later.publish(lambda: spark.range(4).withColumnRenamed("id", "n"))
    assert later.current == 4 and len([d for d in os.listdir(root) if d.startswith("version=")]) == 3


def test_erased_users_are_in_no_file(spark):
    root = new_root()
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 2, "d"), (None, 2, "e")], "user_id int, part int, v string")
    write_table(rows, f"{root}/parts", partition_by=["part"])
    write_table(rows, f"{root}/whole")
    untouched = files_below(f"{root}/parts/part=2")
    tables = {
        "parts": erasure.UserTable(lambda: spark.read.schema(rows.schema).parquet(f"{root}/parts"), path=f"{root}/parts", partition_by=["part"]),
        "whole": erasure.UserTable(lambda: spark.read.parquet(f"{root}/whole"), lambda left: write_table(left, f"{root}/whole")),
    }

    def erase(*ids):
        report = erasure.erase_users(spark, tables, spark.createDataFrame([(i,) for i in ids], "user_id int"))
        return [tuple(r) for r in report.collect()]

    assert erase(2, 2, None, 99) == [("parts", 5, 1, 4), ("whole", 5, 1, 4)]
    assert files_below(f"{root}/parts/part=2") == untouched
    assert erase(2) == [("parts", 4, 0, 4), ("whole", 4, 0, 4)]
    assert erase(1) == [("parts", 4, 2, 2), ("whole", 4, 2, 2)]
    for name in tables:
        spark.catalog.refreshByPath(f"{root}/{name}")
        assert sorted(r.v for r in spark.read.parquet(f"{root}/{name}").collect()) == ["d", "e"]


def test_erasure_finds_the_rows_that_stay_without_shuffling_them(spark, monkeypatch):
    plans = []

    def noted(rows, label):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return set_aside(rows, label)

    monkeypatch.setattr(erasure, "set_aside", noted)
    path = f"{new_root()}/parts"
    write_table(spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "user_id int, part int"), path, partition_by=["part"])
    table = erasure.UserTable(lambda: spark.read.schema("user_id int, part int").parquet(path), path=path, partition_by=["part"])
    assert tuple(erasure.erase_users(spark, {"parts": table}, spark.createDataFrame([(1,)], "user_id int")).first()) == ("parts", 3, 1, 2)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_erasure_leaves_no_copy_of_the_erased(spark):
    from cadence.session import shared_folder

    ids = [7, 8]
    start = files_below(shared_folder(spark))
    report = {r.table_name: tuple(r)[1:] for r in queries.user_erasure(spark, data_dir("sf0.001"), ids).collect()}
    assert len(report) == 5 and all(before == erased + left for before, erased, left in report.values()) and report["songplays"][1]
    for file in files_below(shared_folder(spark)) - start:
        rows = spark.read.parquet(file)
        assert "user_id" not in rows.columns or rows.where(F.col("user_id").isin(ids)).count() == 0


def test_rows_held_aside_survive_a_failed_overwrite(spark):
    with pytest.raises(ValueError) as failure:
        with set_aside(spark.range(3), "numbers"):
            raise ValueError("disk full")
    assert spark.read.parquet(failure.value.__notes__[0].split()[-1]).count() == 3


def test_lines_that_cannot_be_loaded_are_set_aside(spark):
    root = new_root()
    lines = [
        '{"ts": 1541030400123, "userId": "7", "page": "Home", "length": 1.5}', '{"page":"Home","new":[1],"length":1.5,"userId":"7","ts":1541030400123}',
        '{"ts": 1541030400123, "userId": "7"', '{"ts": "n/a", "userId": "7"}', '{"ts": 1.5}', "[1]", "", "7", '{"userId": ""}', '{"ts": 1} {"ts": 2}', None, '{"ts": 1}, {"ts": 2}', '{"ts": 1}}', '{"ts": 1}]',
    ]
    rows = load_log_lines(spark, spark.createDataFrame([(t, f"f{i}") for i, t in enumerate(lines)], "line string, file_name string"), f"{root}/s", f"{root}/q")
    found = {r.file_name: r for r in rows.collect()}
    reasons = [found[f"f{i}"].reject_reason for i in range(len(lines))]
    assert reasons == [None, None, "malformed", "bad_value", "bad_value", "malformed", "malformed", "malformed", None] + ["malformed"] * 5
    assert tuple(found["f0"])[:19] == tuple(found["f1"])[:19] and (found["f0"].user_id, found["f0"].length) == (7, 1.5)
    kept = {r.file_name: r.line for r in spark.read.parquet(f"{root}/q").collect()}
    assert kept == {f"f{i}": t for i, t in enumerate(lines) if reasons[i]}
    assert spark.read.parquet(f"{root}/s").count() == 3
