"""Every building block runs over the smallest tables and keeps its basic law."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from cadence import operations

from .compare import assert_same_rows
from .conftest import data_dir, duck_views

BLOCKS = sorted(
    name for name, fn in inspect.getmembers(operations, inspect.isfunction)
    if fn.__module__ == operations.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_runs(spark, name):
    df = getattr(operations, name)(spark, data_dir("sf0.001"))
    assert df.count() >= 0


def test_count_rows_matches_tables(spark):
    got = {r.table_name: r.row_count for r in operations.count_rows(spark, data_dir("sf0.01")).collect()}
    con = duck_views("sf0.01")
    assert got == {t: con.execute(f"SELECT COUNT(*) FROM {t}").fetchone()[0] for t in got}


def test_sort_composite_orders_numerically(spark):
    rows = operations.sort_composite(spark, data_dir("sf0.001")).collect()
    keys = [(r.user_id, r.session_id, r.ts) for r in rows]
    assert keys == sorted(keys)


def test_surrogate_key_is_dense(spark):
    df = operations.surrogate_key(spark, data_dir("sf0.01"))
    ids = sorted(r.songplay_id for r in df.select("songplay_id").collect())
    assert ids == list(range(len(ids)))


def test_split_valid_codes_keeps_only_valid(spark):
    df = operations.split_valid_codes(spark, data_dir("sf0.01"))
    assert df.where(~F.col("valid")).count() == 0


def test_sorted_and_previewed_rows(spark):
    ids = [r.song_id for r in operations.sort_rows(spark, data_dir("sf0.01")).collect()]
    con = duck_views("sf0.01")
    assert ids == [r[0] for r in con.execute("SELECT DISTINCT song_id FROM song_files ORDER BY song_id").fetchall()]
    users = "SELECT DISTINCT CAST(userId AS INTEGER) AS u FROM event_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') ORDER BY u LIMIT 5"
    assert [r.user_id for r in operations.preview_rows(spark, data_dir("sf0.01")).collect()] == [r[0] for r in con.execute(users).fetchall()]


def test_times_as_text_and_weekdays(spark):
    con = duck_views("sf0.01")
    texts = con.execute("SELECT ts, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') FROM event_log").fetchall()
    assert_same_rows(operations.format_timestamp(spark, data_dir("sf0.01")).collect(), texts)
    days = """SELECT DISTINCT ts, CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER), CAST((dayofweek(epoch_ms(ts)) + 6) % 7 AS INTEGER),
              CAST(dayofweek(epoch_ms(ts)) AS INTEGER) FROM event_log WHERE page = 'NextSong'"""
    assert_same_rows(operations.weekday_number(spark, data_dir("sf0.01")).collect(), con.execute(days).fetchall())


def test_staging_table_holds_every_event(spark):
    from cadence import queries

    reloaded = operations.stage_reload(spark, data_dir("sf0.01"))
    staged = queries.staged_events(spark, data_dir("sf0.01")).select(*reloaded.columns)
    assert_same_rows(reloaded.collect(), staged.collect())
