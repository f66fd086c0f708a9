"""Physical plans: filters reach the scan, no Python evaluation, no cartesian products, and a
single-key lookup reads one bucket."""

from __future__ import annotations

from cadence import queries
from cadence.plans import lookups

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_pushes_play_filter_and_stays_in_jvm(spark):
    plan = queries._fact(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    executed = _plan(queries.plays_by_song(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in executed and "ArrowEvalPython" not in executed
    assert "CartesianProduct" not in executed
    assert "EqualTo(page,NextSong)" in executed


def test_reports_prune_columns(spark):
    executed = _plan(queries.plays_by_level(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<" in executed or "ReadSchema" in executed
    assert "registration" not in executed.split("event_log.parquet")[-1].split("\n")[0]


def test_key_lookup_reads_one_bucket(spark):
    names = queries._keyed_tables(spark, data_dir("sf0.01"), "plan_test")
    table = spark.table(names["session_item"])
    first = table.select("session_id", "item_in_session").first()
    df = lookups.lookup_session_item(table, first.session_id, first.item_in_session)
    executed = _plan(df)
    assert "SelectedBucketsCount: 1 out of" in executed
    table = spark.table(names["user_session"])
    first = table.select("user_id", "session_id").first()
    assert "SelectedBucketsCount: 1 out of" in _plan(lookups.lookup_user_session(table, first.user_id, first.session_id))
