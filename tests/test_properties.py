"""Properties: results do not depend on how the input is partitioned, per-key picks and
surrogate keys agree with brute-force versions on generated rows, and no step gathers the
fact's rows into a single partition."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadence import queries
from cadence.operators import pick_per_key, surrogate_key
from cadence.plans import star
from cadence.sources import stage_event_log, stage_song_catalog

from .conftest import data_dir
from .fixtures import golden_events, golden_songs

ROWS = st.lists(
    st.tuples(st.integers(0, 5), st.integers(-3, 3), st.one_of(st.none(), st.text("ab", max_size=2))),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_pick_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v string")
    got = {r.k: (r.o, r.v) for r in pick_per_key(df, ["k"], ["o"], ["o", "v"]).collect()}
    want = {}
    for k, o, v in rows:
        key = (o, (v is not None, v or ""))
        if k not in want or key < want[k][0]:
            want[k] = (key, (o, v))
    assert got == {k: val for k, (_, val) in want.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.sets(st.integers(-1000, 1000), min_size=1, max_size=60), parts=st.integers(1, 6))
def test_surrogate_key_matches_sorted_position(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    got = {r.k: r.id for r in surrogate_key(df, ["k"], "id", 5, partitions=parts).collect()}
    assert got == {k: 5 + i for i, k in enumerate(sorted(keys))}


def test_fact_does_not_depend_on_input_partitioning(spark):
    events = stage_event_log(golden_events(spark))
    songs = stage_song_catalog(golden_songs(spark))
    base = sorted(map(tuple, star.fact_songplays(star.plays(events), songs).collect()))
    for n in (1, 3, 7):
        shuffled = star.plays(events.repartition(n))
        assert sorted(map(tuple, star.fact_songplays(shuffled, songs.repartition(n)).collect())) == base


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_rows_never_meet_in_one_partition(spark):
    plan = _executed(queries._fact(spark, data_dir("sf0.01")))
    # The only single-partition step is the running sum over one row per key range.
    assert plan.count("SinglePartition") <= 1
    for name in ("dim_users_history", "dim_users_current", "session_summary", "plays_by_song"):
        assert "SinglePartition" not in _executed(getattr(queries, name)(spark, data_dir("sf0.01"))), name
