"""Backup and restore history: de-duplication, pairing, pending logs and lag.

Both histories are keyed by (dataset, replica, backup_set_id). Names compare
ignoring case and repeated rows count once, so every operator starts from the
case-folded, de-duplicated form. Restore history has no foreign key to backup
history, so the pairing is an inner join and the pending set an anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions import fold, seconds_between
from ferry.schemas import HISTORY_KEY

K = HISTORY_KEY


def folded(df: DataFrame) -> DataFrame:
    """Case-fold ``database_name`` and ``server_instance``."""
    return df.withColumn("database_name", fold("database_name")).withColumn(
        "server_instance", fold("server_instance")
    )


def distinct_backups(bh: DataFrame) -> DataFrame:
    """One backup-history row per key; equal keys are copies."""
    return folded(bh).groupBy(*K).agg(F.min("backup_time").alias("backup_time"), F.min("location").alias("location"))


def distinct_restores(rh: DataFrame) -> DataFrame:
    """One restore-history row per key; a known restore time wins over null."""
    return folded(rh).groupBy(*K).agg(F.max("restore_time").alias("restore_time"))


def replicas(sec: DataFrame) -> DataFrame:
    """One row per replica: names folded, current if any copy is."""
    return folded(sec).groupBy("database_name", "server_instance").agg(
        F.bool_or("is_current_standby").alias("is_current_standby"),
        F.min("common_folder").alias("common_folder"),
        F.min("data_folder").alias("data_folder"),
        F.min("log_folder").alias("log_folder"),
        F.min("standby_location").alias("standby_location"),
    )


def backup_restore_pairs(bh: DataFrame, rh: DataFrame) -> DataFrame:
    """Recorded log backups joined to their restore on the same replica."""
    p = distinct_backups(bh).join(distinct_restores(rh), K, "inner")
    delay = F.timestamp_diff("SECOND", F.col("backup_time"), F.col("restore_time"))
    return p.select(*K, "backup_time", "restore_time", delay.alias("delay_seconds"))


def pending_logs(bh: DataFrame, rh: DataFrame) -> DataFrame:
    """Backup-history rows with no restore row for the same key."""
    r = folded(rh).select(*K)
    return distinct_backups(bh).join(r, K, "left_anti").select(*K, "backup_time", "location")


def restored_backups(bh: DataFrame, rh: DataFrame) -> DataFrame:
    """Backup-history rows (distinct) that have a restore row for the same key."""
    r = folded(rh).select(*K)
    return distinct_backups(bh).join(r, K, "left_semi")


def restore_delays(bh: DataFrame, rh: DataFrame) -> DataFrame:
    """Pairs with a known restore time and their delay in seconds (fractions kept)."""
    p = backup_restore_pairs(bh, rh).where(F.col("restore_time").isNotNull())
    return p.withColumn("delay_s", seconds_between("backup_time", "restore_time"))


def replica_lag(sec: DataFrame, bh: DataFrame, rh: DataFrame, now) -> DataFrame:
    """Per replica: pending logs, oldest pending backup and age of its newest restored log."""
    now = F.lit(now).cast("timestamp_ntz")
    reps = replicas(sec).select("database_name", "server_instance")
    pend = pending_logs(bh, rh).groupBy("database_name", "server_instance").agg(
        F.count("*").alias("pending_count"), F.min("backup_time").alias("oldest_pending")
    )
    last = restored_backups(bh, rh).groupBy("database_name", "server_instance").agg(
        F.max(F.struct("backup_set_id", "backup_time")).alias("l")
    )
    out = reps.join(pend, ["database_name", "server_instance"], "left").join(
        last, ["database_name", "server_instance"], "left"
    )
    behind = F.floor(F.timestamp_diff("SECOND", F.col("l.backup_time"), now) / 60)
    return out.select(
        "database_name", "server_instance",
        F.coalesce("pending_count", F.lit(0)).alias("pending_count"),
        "oldest_pending",
        F.col("l.backup_set_id").alias("last_restored_id"),
        F.col("l.backup_time").alias("last_restored_backup_time"),
        behind.cast("bigint").alias("behind_minutes"),
    )


def stale_replicas(sec: DataFrame, bh: DataFrame, rh: DataFrame, now, limit_minutes: int = 180) -> DataFrame:
    """Replicas whose newest restored log is older than the limit, or that never restored one."""
    lag = replica_lag(sec, bh, rh, now)
    flags = replicas(sec).select("database_name", "server_instance", "is_current_standby")
    stale = lag.where(F.col("behind_minutes").isNull() | (F.col("behind_minutes") > limit_minutes))
    return stale.join(flags, ["database_name", "server_instance"]).select(
        "database_name", "server_instance", "behind_minutes", "pending_count", "is_current_standby"
    )
