"""Restore delays, sessions and end-to-end latency.

History groups are per replica, and a replica's history grows with the
number of shipping cycles (48 a day), not with the volume of changed data,
so exact per-replica statistics such as the median stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import seconds_between
from ferry.operators.history import backup_restore_pairs, distinct_restores, restore_delays
from ferry.operators.segments import assign_to_segments, log_segments

REPLICA = ["database_name", "server_instance"]


def restore_delay_stats(bh: DataFrame, rh: DataFrame) -> DataFrame:
    pairs = backup_restore_pairs(bh, rh)
    delay = seconds_between("backup_time", "restore_time")
    g = pairs.groupBy(*REPLICA).agg(
        F.count(delay).alias("pairs"),
        F.min(delay).alias("min_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.avg(delay).alias("avg_delay_s"),
        F.median(delay).alias("median_delay_s"),
        F.count_if(F.col("restore_time").isNull()).alias("unknown_restores"),
    )
    return g.where(F.col("pairs") > 0)


def restore_delay_quantiles(bh: DataFrame, rh: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 restore delay per replica (rank error 1/accuracy)."""
    d = restore_delays(bh, rh)
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    g = d.groupBy(*REPLICA).agg(F.count("*").alias("pairs"), q.alias("q"))
    return g.select(*REPLICA, "pairs", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                    F.col("q")[2].alias("p99_s"))


def restore_sessions(rh: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Group each replica's restores into sessions separated by more than ``gap_minutes``."""
    r = distinct_restores(rh).where(F.col("restore_time").isNotNull())
    w = Window.partitionBy(*REPLICA).orderBy("restore_time", "backup_set_id")
    prev = F.lag("restore_time").over(w)
    starts = F.when(prev.isNull() | (F.col("restore_time") > prev + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1).otherwise(0)
    r = r.withColumn("_new", starts).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return r.groupBy(*REPLICA, "_session").agg(
        F.min("restore_time").alias("session_start"),
        F.max("restore_time").alias("session_end"),
        F.count("*").alias("logs"),
        F.min("backup_set_id").alias("first_backup_set_id"),
        F.max("backup_set_id").alias("last_backup_set_id"),
    ).drop("_session")


def commit_to_restore_latency(changes: DataFrame, backup_sets: DataFrame, rh: DataFrame) -> DataFrame:
    """Latency from each change's commit to its restore on each replica."""
    seg = log_segments(backup_sets).select("database_name", "backup_set_id", "first_lsn", "last_lsn")
    owned = assign_to_segments(changes.select("database_name", "lsn", "commit_time"), seg)
    per_seg = owned.select("database_name", "backup_set_id", "commit_time")
    r = distinct_restores(rh).where(F.col("restore_time").isNotNull())
    j = per_seg.join(r, ["database_name", "backup_set_id"])
    lat = seconds_between("commit_time", "restore_time")
    return j.groupBy(*REPLICA).agg(
        F.count("*").alias("changes"),
        F.avg(lat).alias("avg_latency_s"),
        F.max(lat).alias("max_latency_s"),
        F.count_if(lat > 3600).alias("over_hour"),
    )
