"""Jobs about what replicas and datasets hold, and the catalog overview."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import fold
from ferry.operators import history, rotation, states
from ferry.operators.attribution import change_attribution as attribute_changes
from ferry.operators.changes import changes_after, current_state, snapshot_positions, valid_changes
from ferry.plans.history import AS_OF
from ferry.plans.replication import Workspace
from ferry.plans.store import TableStore, new_workspace
from ferry.sources import load_tables

# First calendar day of the shipping window and its length in days.
FIRST_DAY = datetime(2026, 3, 2)
WINDOW_DAYS = 10
# Start of the day whose changes form the merged batch.
MERGE_FROM = datetime(2026, 3, 11)


def _ctx(spark: SparkSession, root: str):
    c = load_tables(spark, root)
    return c, valid_changes(c.change_log, c.datasets)


def replica_states(spark: SparkSession, root: str) -> DataFrame:
    """Log position, live rows and value total of every replica."""
    c, ch = _ctx(spark, root)
    pos = states.replica_positions(c.secondaries, c.restore_history, c.backup_sets)
    return states.replica_states(pos, c.snapshots, ch)


def replica_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Per replica: keys missing, extra or changed against the dataset's current contents."""
    c, ch = _ctx(spark, root)
    pos = states.replica_positions(c.secondaries, c.restore_history, c.backup_sets)
    return states.replica_divergence(pos, c.snapshots, ch)


def daily_live_rows(spark: SparkSession, root: str, first_day: datetime = FIRST_DAY,
                    days: int = WINDOW_DAYS) -> DataFrame:
    """Live rows and value total of every dataset at the end of each day."""
    c, ch = _ctx(spark, root)
    return states.daily_live_rows(c.snapshots, ch, c.datasets, first_day, days)


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every key with its validity interval."""
    c, ch = _ctx(spark, root)
    return states.scd2_history(states.change_sequence(c.snapshots, ch, c.datasets))


def net_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates, deletes and no-op deletes per dataset and day."""
    c, ch = _ctx(spark, root)
    return states.net_change_summary(states.change_sequence(c.snapshots, ch, c.datasets))


def change_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Which service and source moved each dataset's value total, and by how much."""
    c, ch = _ctx(spark, root)
    return attribute_changes(states.change_sequence(c.snapshots, ch, c.datasets))


def merge_changes_into_table(spark: SparkSession, root: str, batch_from: datetime = MERGE_FROM,
                             workspace: str | None = None) -> DataFrame:
    """Upserts one day's changes into the previous state and reports each key's action.

    The merged table is written as a new version of table ``merged`` in the
    workspace; the report is returned.
    """
    c, ch = _ctx(spark, root)
    at = F.lit(batch_from).cast("timestamp_ntz")
    before = current_state(c.snapshots, ch, c.datasets, until=F.col("commit_time") < at)
    batch = changes_after(ch.where(F.col("commit_time") >= at), snapshot_positions(c.snapshots))
    merged = states.merge_changes(before, batch)
    store = TableStore(spark, workspace or new_workspace(spark, "merge"))
    store.write("merge_report", merged, partition_by=["database_name"])
    report = store.read("merge_report")
    after = report.where("_live").select("database_name", "row_key", "value", "props", "lsn")
    store.write("merged", after, partition_by=["database_name"])
    return report.select("database_name", "row_key", "action", "value", "props")


def compact_segments(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Last change per key of every shipped log segment, written beside the raw segments."""
    c, ch = _ctx(spark, root)
    store = TableStore(spark, workspace or new_workspace(spark, "compact"))
    store.write("compacted_segments", states.compact_segments(ch, c.backup_sets),
                partition_by=["database_name"])
    return store.read("compacted_segments").select(
        "database_name", "backup_set_id", "row_key", "lsn", "op", "value", "props")


def read_standby(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Rows the current readable standby of each dataset holds at its last restored log.

    Standbys that the workspace holds are read as they are stored; only others are replayed.
    """
    ws = Workspace(spark, root, workspace, "read-standby")
    ns = rotation.next_standby(ws.table("secondaries")).where(F.col("current_count") == 1).select(
        "database_name", F.col("current").alias("server_instance"))
    pos = states.replica_positions(ws.table("secondaries"), ws.table("restore_history"), ws.table("backup_sets")).join(ns, states.REPLICA, "left_semi")
    stored = None
    if ws.replicas.exists():
        held = ws.replicas.positions()
        stored = ws.replica_rows().join(pos.select(*states.REPLICA), states.REPLICA, "left_semi")
        pos = pos.join(held, states.REPLICA, "left_anti")
        if pos.isEmpty():
            return stored.select(*states.REPLICA, "row_key", "value", "props")
    rows = states.state_at_positions(ws.table("snapshots"), ws.changes(), pos).join(pos.select(*states.REPLICA), "database_name")
    rows = rows if stored is None else rows.unionByName(stored, allowMissingColumns=True)
    return rows.select(*states.REPLICA, "row_key", "value", "props")


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per replica: dataset settings, flag and history size."""
    c = load_tables(spark, root)
    reps = history.replicas(c.secondaries).select("database_name", "server_instance", "is_current_standby")
    ds = c.datasets.groupBy(fold("database_name").alias("database_name")).agg(
        F.min("log_backup_frequency_minutes").alias("log_backup_frequency_minutes"))
    key = ["database_name", "server_instance"]
    b = history.folded(c.backup_history).groupBy(*key).agg(F.countDistinct("backup_set_id").alias("backup_rows"))
    r = history.folded(c.restore_history).groupBy(*key).agg(F.countDistinct("backup_set_id").alias("restore_rows"))
    out = reps.join(ds, "database_name", "left").join(b, key, "left").join(r, key, "left")
    return out.select(*key, "log_backup_frequency_minutes", "is_current_standby",
                      F.coalesce("backup_rows", F.lit(0)).alias("backup_rows"),
                      F.coalesce("restore_rows", F.lit(0)).alias("restore_rows"))


def dataset_health(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """One health line per dataset: replicas, standby, last log, backlog, lag, volume and size."""
    c, ch = _ctx(spark, root)
    names = c.datasets.select(fold("database_name").alias("database_name")).distinct()
    ns = rotation.next_standby(c.secondaries).select("database_name", F.col("current").alias("current_standby"))
    reps = history.replicas(c.secondaries).groupBy("database_name").agg(F.count("*").cast("int").alias("replicas"))
    last = c.backup_sets.where(F.col("kind") == "trn").groupBy(fold("database_name").alias("database_name")).agg(
        F.max("backup_start").alias("last_log_backup"))
    lag = history.replica_lag(c.secondaries, c.backup_history, c.restore_history, now).groupBy("database_name").agg(
        F.sum("pending_count").alias("pending_total"), F.max("behind_minutes").alias("max_behind_minutes"))
    vol = ch.groupBy("database_name").agg(F.count("*").alias("valid_changes"))
    live = current_state(c.snapshots, ch, c.datasets).groupBy("database_name").agg(F.count("*").alias("live_rows"))
    out = names
    for t in (reps, ns, last, lag, vol, live):
        out = out.join(t, "database_name", "left")
    return out.select("database_name", _zero("replicas", "int"), "current_standby", "last_log_backup",
                      _zero("pending_total", "bigint"), "max_behind_minutes", _zero("valid_changes", "bigint"),
                      _zero("live_rows", "bigint"))


def _zero(col: str, typ: str):
    """``col`` with null read as 0, cast to ``typ``."""
    return F.coalesce(F.col(col), F.lit(0)).cast(typ).alias(col)
