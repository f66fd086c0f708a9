"""Each query with SQL stating its result returns the same rows as DuckDB on the same tables,
on a regular scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cadence import queries
from cadence.sql import result_sql

from .compare import assert_same_rows
from .conftest import data_dir, duck_views

SQL = result_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_result_sql(spark, name, scale):
    df = getattr(queries, name)(spark, data_dir(scale))
    actual = [tuple(r) for r in df.collect()]
    con = duck_views(scale)
    rel = con.execute(SQL[name])
    expected = rel.fetchall()
    cols = [d[0] for d in rel.description]
    assert cols == df.columns, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows(actual, expected, name)
