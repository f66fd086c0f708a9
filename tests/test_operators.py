"""Generic operators against brute-force versions on small invented rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cadence.operators import (
    DataQualityError,
    column_violations,
    insert_ignore,
    pick_per_key,
    run_gate,
    surrogate_key,
    top_k,
    upsert_columns,
    upsert_rows,
)
from cadence.plans.quality import repeated_events_report
from cadence.schemas import RAW_EVENT_LOG
from cadence.sinks import write_table
from cadence.sources import read_event_log


def test_surrogate_key_equals_position_in_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, tag string, uid long").repartition(5)
    got = {r.uid: r.id for r in surrogate_key(df, ["k", "tag", "uid"], "id", 100, partitions=7).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or ""), r[2]))
    assert got == {r[2]: 100 + i for i, r in enumerate(ordered)}


def test_surrogate_key_on_a_hot_key(spark):
    rows = [(1, i) for i in range(300)] + [(2, i) for i in range(3)]
    df = spark.createDataFrame(rows, "k long, v long")
    ids = sorted(r.id for r in surrogate_key(df, ["k", "v"], "id").collect())
    assert ids == list(range(303))


def test_pick_per_key_first_and_last(spark):
    rows = [("x", 3, "c"), ("x", 1, "a"), ("x", 2, "b"), ("y", 5, None), ("y", 4, "d")]
    df = spark.createDataFrame(rows, "key string, ord int, val string")
    first = {r.key: r.val for r in pick_per_key(df, ["key"], ["ord"], ["val"]).collect()}
    last = {r.key: r.val for r in pick_per_key(df, ["key"], ["ord"], ["val"], last=True).collect()}
    assert first == {"x": "a", "y": "d"}
    assert last == {"x": "c", "y": None}


def test_insert_ignore_keeps_existing_rows_and_is_repeatable(spark):
    target = spark.createDataFrame([("s1", "old")], "id string, v string")
    batch = spark.createDataFrame([("s1", "new", "f2"), ("s2", "b", "f3"), ("s2", "a", "f1")], "id string, v string, f string")
    once = insert_ignore(target, batch, ["id"], ["f"])
    assert sorted(map(tuple, once.collect())) == [("s1", "old"), ("s2", "a")]
    twice = insert_ignore(once, batch, ["id"], ["f"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_columns_orders_by_play_not_arrival(spark):
    schema = "id int, name string, level string, ts long"
    early = spark.createDataFrame([(1, "Ann", "free", 10), (1, "Anna", "paid", 30)], schema)
    late = spark.createDataFrame([(1, "Annie", "free", 20), (2, "Bo", "free", 5)], schema)
    empty = spark.createDataFrame([], "id int, name string, level string, first_seen struct<ts:long>, last_seen struct<ts:long>")
    merged = upsert_columns(empty, early, "id", ["name"], ["level"], ["ts"])
    merged = upsert_columns(merged, late, "id", ["name"], ["level"], ["ts"])
    again = upsert_columns(merged, late, "id", ["name"], ["level"], ["ts"])
    result = {r.id: (r.name, r.level) for r in again.collect()}
    assert result == {1: ("Ann", "paid"), 2: ("Bo", "free")}


def test_upsert_rows_last_write_wins(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "x", 1), (2, "y", 2), (3, "z", 1)], "k int, v string, o int")
    assert sorted(map(tuple, upsert_rows(target, batch, ["k"], ["o"]).collect())) == [(1, "a"), (2, "y"), (3, "z")]


def test_column_violations_counts_and_splits(spark):
    df = spark.createDataFrame([(None, "x"), (1, None), (2, "ok")], "a int, b string")
    report, bad, good = column_violations(df, {"a_null": F.col("a").isNull(), "b_null": F.col("b").isNull()})
    assert {r.rule: r.violations for r in report.collect()} == {"a_null": 1, "b_null": 1}
    assert bad.count() == 2 and good.count() == 1


def test_gate_stops_at_first_empty_table(spark):
    full = spark.range(3)
    empty = spark.range(0)
    with pytest.raises(DataQualityError, match="second"):
        run_gate(spark, [("first", full), ("second", empty), ("third", empty)])
    assert [tuple(r) for r in run_gate(spark, [("first", full)]).collect()] == [("first", 3)]


def test_top_k_ranks_with_ties_broken(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, n int")
    rows = top_k(df, [F.col("n").desc(), F.col("k")], 3).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]


def test_positional_projection_and_rename(spark):
    from cadence.operators import project_positional, project_rename

    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, `b c` int, `d-e` int, f int")
    assert project_positional(df, [3, 0]).columns == ["f", "a"]
    assert project_rename(df, {"b c": "bc", "d-e": "de"}).collect()[0] == (2, 3)


def test_compressed_log_files_are_read(spark, tmp_path):
    spark.range(3).select(F.col("id").alias("ts")).write.option("compression", "gzip").json(str(tmp_path / "log_data"))
    assert read_event_log(spark, str(tmp_path / "log_data")).count() == 3


def test_repeated_events_are_found_without_shuffling_long_texts(spark):
    # Events made up for this test: the second differs from the others in its agent alone.
    rows = [("GET", "agent", "f1"), ("GET", "other", "f1"), ("GET", "agent", "f2")]
    given = spark.createDataFrame(rows, "method string, userAgent string, file_name string")
    filled = {f.name: F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType) for f in RAW_EVENT_LOG}
    report = repeated_events_report(given.select(*[c.alias(n) for n, c in filled.items()]).repartition(2))
    assert [(r.copies, r.files) for r in report.collect()] == [(2, 2)]
    shuffled = [f for f in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in f]
    assert shuffled and not any("userAgent" in line for line in shuffled)


def test_many_small_folders_are_made_by_many_tasks(spark, tmp_path):
    rows = spark.range(64).select("id", F.col("id").alias("part"))
    write_table(rows, str(tmp_path / "t"), partition_by=["part"], many_folders=True)
    assert len({f.name.split("-")[1] for f in tmp_path.glob("t/*/*.parquet")}) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 64


def test_grouping_by_key_before_numbering_needs_no_further_shuffle(spark):
    plans = []

    def smallest(rows):
        grouped = rows.groupBy("k").agg(F.min("v").alias("v"))
        plans.append(grouped._jdf.queryExecution().executedPlan().toString())
        return grouped

    rows = spark.range(100).select((F.col("id") % 10).alias("k"), F.col("id").alias("v"))
    numbered = surrogate_key(rows, ["k"], "n", 5, per_key=smallest)
    assert sorted(map(tuple, numbered.select("k", "v", "n").collect())) == [(k, k, k + 5) for k in range(10)]
    assert plans[0].count("Exchange ") == 1
