"""Jobs that change state, stopped before one write after another, end like an uninterrupted run."""

import pytest
from pyspark.sql import functions as F

from ferry.operators import states
from ferry.operators.changes import valid_changes
from ferry.plans import changes, replication
from ferry.plans.store import TableStore, new_workspace

ROW = ["database_name", "server_instance", "row_key", "value", "props"]


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def _rows(df):
    return sorted(map(repr, df.collect()))


def _run_with_stops(monkeypatch, run):
    """Stops the first attempt at its first write, the second at its second, until one gets through."""
    write = TableStore.write
    for allowed in range(40):
        made = []

        def limited(self, *args, **kwargs):
            if len(made) == allowed:
                raise Stopped
            made.append(args[0])
            return write(self, *args, **kwargs)

        monkeypatch.setattr(TableStore, "write", limited)
        try:
            return run()
        except Stopped:
            continue
        finally:
            monkeypatch.setattr(TableStore, "write", write)
    raise AssertionError("the job never got through")


@pytest.mark.parametrize("job", [replication.ship_log_cycle, replication.prepare_all_replicas, replication.cleanup_history,
                                 replication.initialize_replication])
def test_stopped_job_ends_like_an_uninterrupted_one(spark, small, monkeypatch, job):
    whole, broken = new_workspace(spark, "whole"), new_workspace(spark, "broken")
    want = _rows(job(spark, small, workspace=whole))
    assert _rows(_run_with_stops(monkeypatch, lambda: job(spark, small, workspace=broken))) == want
    a, b = (replication.Workspace(spark, small, w, "test") for w in (whole, broken))
    for name in ("backup_sets", "backup_history", "restore_history", "secondaries"):
        assert _rows(a.table(name)) == _rows(b.table(name)), name
    if job is not replication.cleanup_history:
        assert _rows(a.replica_rows().select(*ROW)) == _rows(b.replica_rows().select(*ROW))


def test_initialized_replicas_hold_the_current_contents(spark, small):
    ws = new_workspace(spark, "initialize")
    report = replication.initialize_replication(spark, small, workspace=ws)
    held = replication.Workspace(spark, small, ws, "test").replica_rows()
    want = changes.apply_change_log(spark, small).join(report.select("database_name", "server_instance"), "database_name")
    assert _rows(held.select(*ROW)) == _rows(want.select(*ROW))
    assert report.agg(F.sum("live_rows")).first()[0] == want.count()


def test_shipped_replicas_hold_their_position_and_mirrors_hold_the_segments(spark, small):
    path = new_workspace(spark, "ship")
    cycle = replication.ship_log_cycle(spark, small, workspace=path)
    ws = replication.Workspace(spark, small, path, "test")
    pos = states.replica_positions(ws.table("secondaries"), ws.table("restore_history"), ws.table("backup_sets")).join(
        cycle.select("database_name", F.col("chosen").alias("server_instance")), states.REPLICA, "left_semi")
    want = states.state_at_positions(ws.catalog.snapshots, valid_changes(ws.change_log, ws.table("datasets")), pos)
    want = want.join(pos.select(*states.REPLICA), "database_name")
    assert _rows(ws.replica_rows().select(*ROW)) == _rows(want.select(*ROW))
    mirrored = spark.read.parquet(ws.folder("mirrors")).groupBy("database_name", "folder_id").count()
    counts = {r.database_name: r.change_count for r in cycle.collect()}
    assert all(r["count"] == counts[r.database_name] for r in mirrored.collect())
    assert {r.database_name for r in mirrored.collect()} == {name for name, n in counts.items() if n}
