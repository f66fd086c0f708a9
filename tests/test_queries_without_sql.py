"""Queries whose result SQL cannot state exactly (free ids, approximate counts, row order,
written files), checked against brute-force versions and their laws."""

from __future__ import annotations

import os

from cadence import queries

from .compare import assert_same_rows
from .conftest import data_dir, duck_views

INNER_PAIRS = """
SELECT epoch_ms(p.ts), CASE WHEN regexp_full_match(p.userId, '[+-]?[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END,
       p.level, s.song_id, s.artist_id, CAST(p.sessionId AS INTEGER), p.location, p.userAgent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER), CAST(month(epoch_ms(p.ts)) AS INTEGER)
FROM event_log p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name
WHERE p.page = 'NextSong'
"""

ROUNDED_ROWS = """
SELECT make_timestamp((p.ts // 1000) * 1000000),
       CASE WHEN regexp_full_match(p.userId, '[+-]?[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END,
       p.level, s.song_id, s.artist_id, CAST(p.sessionId AS INTEGER), p.location, p.userAgent,
       CAST(year(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER), CAST(month(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER)
FROM event_log p LEFT JOIN song_files s
  ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
WHERE p.page = 'NextSong'
"""

EXACT_ACTIVE = """
SELECT CAST(epoch_ms(ts) AS DATE), COUNT(DISTINCT TRY_CAST(userId AS BIGINT))
FROM event_log WHERE auth = 'Logged In' AND regexp_full_match(userId, '[+-]?[0-9]+') GROUP BY 1
"""


def _without_ids(df):
    return [tuple(r)[1:] for r in df.collect()]


def test_inner_fact_rows_and_unique_ids(spark):
    for scale in ("sf0.01", "odd"):
        df = queries.fact_songplays_inner(spark, data_dir(scale))
        assert df.select("songplay_id").distinct().count() == df.count()
        assert_same_rows(_without_ids(df), duck_views(scale).execute(INNER_PAIRS).fetchall(), "inner")


def test_rounded_fact_rows_and_unique_ids(spark):
    for scale in ("sf0.01", "odd"):
        df = queries.fact_songplays_rounded(spark, data_dir(scale))
        assert df.select("songplay_id").distinct().count() == df.count()
        assert_same_rows(_without_ids(df), duck_views(scale).execute(ROUNDED_ROWS).fetchall(), "rounded")


def test_approximate_active_users_within_five_percent(spark):
    exact = dict(duck_views("sf0.1").execute(EXACT_ACTIVE).fetchall())
    approx = {r.day: r.active_users for r in queries.active_users_approx(spark, data_dir("sf0.1")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_user_session_lookup_is_in_item_order(spark):
    rows = queries.lookup_user_session(spark, data_dir("sf0.01")).collect()
    items = [r.item_in_session for r in rows]
    assert items and items == sorted(items)


def test_top_artists_ranked_by_plays(spark):
    rows = queries.top_artists(spark, data_dir("sf0.01")).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.plays, r.artist_id) for r in rows]
    assert keys == sorted(keys)


def test_month_backfill_replaces_only_touched_partitions(spark):
    written = queries.star_month_backfill(spark, data_dir("sf0.01"), 2018, 12)
    assert written.select("songplay_id").distinct().count() == written.count()
    months = {(r.year, r.month) for r in written.select("year", "month").distinct().collect()}
    assert (2018, 12) in months
    fact = queries.fact_songplays(spark, data_dir("sf0.01"))
    expected = {(r.start_time, r.user_id, r.session_id) for r in fact.collect() if (r.year, r.month) in months}
    assert {(r.start_time, r.user_id, r.session_id) for r in written.collect()} == expected
