"""Replicas rolled forward from their own last version, refused plans, late changes and stopped catch-ups."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from ferry.plans.replicas import ReplicaStore
from ferry.plans.states import read_standby
from ferry.plans.store import TableStore, new_workspace

ROW = ["database_name", "server_instance", "row_key", "value", "props"]
CHANGE = "database_name string, server_instance string, lsn bigint, commit_time timestamp_ntz, ingested_at timestamp_ntz, row_key bigint, op string, value double, props string"
DAY = datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def _rows(df):
    return sorted(map(repr, df.collect()))


def _change(lsn, key, op="U", value=None, late=0):
    return ("a", "r", lsn, DAY, DAY + timedelta(hours=lsn + late), key, op, value, None)


def test_only_touched_buckets_are_rewritten(spark):
    store = ReplicaStore(TableStore(spark, new_workspace(spark, "buckets")), rows_per_bucket=5)
    base = spark.range(60).selectExpr("'a' as database_name", "id as row_key", "cast(id as double) as value", "cast(null as string) as props", "10L as lsn")
    at = spark.createDataFrame([("a", "r", 10), ("a", "s", 10)], "database_name string, server_instance string, position bigint")
    store.seed(base, at)
    before = {(r.server_instance, r.bucket): r.version for r in store.index().collect()}
    assert len(before) == 24
    changes = [_change(11, 3, value=1.5), _change(14, 4, "D"), _change(12, 4, value=7.0), _change(13, 99, value=2.0)]
    mine = at.where("server_instance = 'r'").withColumn("position", F.lit(14).cast("bigint"))
    for _ in range(2):  # applying the same changes again gives the same rows
        store.apply(spark.createDataFrame(changes, CHANGE), mine)
        held = {r.row_key: r.value for r in store.rows().where("server_instance = 'r'").collect()}
        assert held == {k: float(k) for k in range(60) if k != 4} | {3: 1.5, 99: 2.0}
    after = {(r.server_instance, r.bucket): r.version for r in store.index().collect()}
    assert 0 < sum(after[k] != before[k] for k in before) <= 3 and all(after[k] == before[k] for k in before if k[0] == "s")
    # An older change that arrives late neither revives a deleted row nor replaces a newer value; a correction does.
    store.apply(spark.createDataFrame([_change(12, 4, value=8.0, late=50), _change(10, 3, value=0.0), _change(13, 99, value=3.0, late=50)], CHANGE), mine)
    held = {r.row_key: r.value for r in store.rows().where("server_instance = 'r'").collect()}
    assert 4 not in held and held[3] == 1.5 and held[99] == 3.0
    assert {r.row_key: r.value for r in store.lookup(mine.withColumn("row_key", F.lit(99).cast("bigint"))).collect()} == {99: 3.0}
