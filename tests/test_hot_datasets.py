"""A dataset that holds most changes must not end up in one task."""

import pytest

from ferry.operators.changes import changes_after


@pytest.fixture
def large_estimates(spark):
    """Plans as for tables too large to be sent to every task by Spark's own choice."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_changes_after_positions_stay_where_they_are(spark, large_estimates):
    changes = spark.createDataFrame([("a", 1), ("a", 3), ("b", 1)], "database_name string, lsn long")
    got = changes_after(changes, spark.createDataFrame([("a", 2)], "database_name string, as_of_lsn long"))
    assert "SortMergeJoin" not in _plan(got)
    assert {tuple(r) for r in got.collect()} == {("a", 3), ("b", 1)}
