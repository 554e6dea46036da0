"""Jobs over backup and restore history: pairing, lag, delays and sessions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import delays, history
from ferry.operators.changes import valid_change_heads
from ferry.sources import load_tables

# Moment the analysed history was captured: the end of the shipping window
# covered by the tables.
AS_OF = datetime(2026, 3, 12)


def backup_restore_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded log backup paired with its restore on the same replica."""
    c = load_tables(spark, root)
    return history.backup_restore_pairs(c.backup_history, c.restore_history)


def pending_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log backups recorded for a replica that it has not restored yet."""
    c = load_tables(spark, root)
    return history.pending_logs(c.backup_history, c.restore_history)


def replica_lag(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """How far each replica is behind: pending logs and age of its newest restored log."""
    c = load_tables(spark, root)
    return history.replica_lag(c.secondaries, c.backup_history, c.restore_history, now)


def stale_replicas(spark: SparkSession, root: str, now: datetime = AS_OF, limit_minutes: int = 180) -> DataFrame:
    """Replicas whose newest restored log is older than the freshness limit, or that never restored."""
    c = load_tables(spark, root)
    return history.stale_replicas(c.secondaries, c.backup_history, c.restore_history, now, limit_minutes)


def restore_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per replica: how long logs wait between backup and restore."""
    c = load_tables(spark, root)
    return delays.restore_delay_stats(c.backup_history, c.restore_history)


def restore_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 restore delay per replica, in one pass."""
    c = load_tables(spark, root)
    return delays.restore_delay_quantiles(c.backup_history, c.restore_history)


def restore_sessions(spark: SparkSession, root: str, gap_minutes: int = 10) -> DataFrame:
    """Each replica's restores grouped into sessions of activity."""
    c = load_tables(spark, root)
    return delays.restore_sessions(c.restore_history, gap_minutes)


def commit_to_restore_latency(spark: SparkSession, root: str) -> DataFrame:
    """Latency from each change's commit to its restore on each replica."""
    c = load_tables(spark, root)
    changes = valid_change_heads(c.change_log, c.datasets)
    return delays.commit_to_restore_latency(changes, c.backup_sets, c.restore_history)
