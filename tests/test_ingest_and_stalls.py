"""Ingesting files in steps, jobs that leave payloads unread, and replicas that stop restoring."""

from datetime import datetime, timedelta

import pytest

from ferry.operators.models import lag_anomalies
from ferry.plans import changes
from ferry.plans.store import TableStore, new_workspace


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_files_ingested_in_two_runs_give_the_log_of_one(spark, small, tmp_path, monkeypatch):
    log, source, ws = spark.read.parquet(f"{small}/change_log.parquet"), str(tmp_path / "log"), new_workspace(spark, "steps")
    log.where("minute(ingested_at) < 30").write.parquet(source)
    changes.ingest_change_files(spark, small, source=source, workspace=ws)
    log.where("minute(ingested_at) >= 30").write.mode("append").parquet(source)
    write = TableStore.write

    def stopped(self, name, *args, **kwargs):
        if name == "ingested_files":
            raise InterruptedError
        return write(self, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopped)
    with pytest.raises(InterruptedError):
        changes.ingest_change_files(spark, small, source=source, workspace=ws)
    monkeypatch.setattr(TableStore, "write", write)
    whole = new_workspace(spark, "whole")
    for _ in range(2):  # the second run finds no new file
        got = changes.ingest_change_files(spark, small, source=source, workspace=ws)
    assert _rows(got) == _rows(changes.ingest_change_files(spark, small, workspace=whole))
    bad = [TableStore(spark, w).read("quarantine").drop("source_file") for w in (ws, whole)]
    assert _rows(bad[0]) == _rows(bad[1])


def test_counting_jobs_do_not_read_payloads(spark, small):
    plan = changes.change_volume_by_window(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "lsn" in plan and "props" not in plan


def test_a_replica_that_stops_restoring_is_flagged(spark):
    """Made-up history: a log every half hour, restored ten minutes later; replica b stops after 100."""
    start, half = datetime(2026, 3, 2), timedelta(minutes=30)
    backups = [("d", r, i, "x", start + i * half) for r in "ab" for i in range(120)]
    restores = [("d", r, i, t + timedelta(minutes=10)) for _, r, i, _, t in backups if r == "a" or i < 100]
    bh = spark.createDataFrame(backups, "database_name string, server_instance string, backup_set_id long, location string, backup_time timestamp_ntz")
    rh = spark.createDataFrame(restores, "database_name string, server_instance string, backup_set_id long, restore_time timestamp_ntz")
    found = lag_anomalies(bh, rh, start + 120 * half).collect()
    assert len(found) == 240
    flagged = {(r.server_instance, r.backup_set_id) for r in found if r.is_anomaly}
    assert ("b", 100) in flagged and all(r == "b" and i >= 100 for r, i in flagged)
