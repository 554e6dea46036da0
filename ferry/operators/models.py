"""Forecasts and models over change volume and restore delays, fitted with Spark aggregates.

All fitting is closed-form per group (means, sums of products), so it runs as
ordinary grouped aggregations on the cluster; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import seconds_between
from ferry.operators.history import K, backup_restore_pairs, distinct_backups, distinct_restores, pending_logs

REPLICA = ["database_name", "server_instance"]


def hourly_volume_forecast(changes: DataFrame, day: datetime) -> DataFrame:
    """Changes expected per dataset in each hour of ``day``, from the days before it.

    The forecast for hour h is the mean count at hour h over all whole days
    before ``day`` on which the dataset already existed (hours without changes
    count as zero). Only changes committed before ``day`` are read.
    """
    start = F.lit(day).cast("timestamp_ntz")
    train = changes.where(F.col("commit_time") < start)
    first = train.groupBy("database_name").agg(F.min("commit_time").alias("_first"))
    # Whole days observed: from the day after the first change.
    first = first.withColumn("_lo", F.to_timestamp_ntz(F.date_add(F.to_date("_first"), 1))).withColumn(
        "_days", F.greatest(F.lit(1), F.date_diff(start, F.col("_lo"))))
    t = train.join(first, "database_name").where(F.col("commit_time") >= F.col("_lo"))
    per_hour = t.groupBy("database_name", F.hour("commit_time").alias("_h")).agg(F.count("*").alias("_n"))
    hours = first.select("database_name", "_days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    out = hours.join(per_hour, ["database_name", "_h"], "left")
    return out.select(
        "database_name",
        (start + F.make_dt_interval(hours=F.col("_h"))).cast("timestamp_ntz").alias("hour_start"),
        (F.coalesce("_n", F.lit(0)) / F.col("_days")).cast("double").alias("forecast"),
    )


def delay_examples(bh: DataFrame, rh: DataFrame) -> DataFrame:
    """Restored pairs with their delay and features known at backup time.

    ``since_restore_s``: seconds since the replica's latest restore at or
    before the backup time (null if none); ``backlog``: logs recorded for the
    replica before the backup and not restored by then; ``hour``: hour of day.
    Both come from one time-ordered pass per replica over its history events.
    """
    pairs = backup_restore_pairs(bh, rh).where(F.col("restore_time").isNotNull())
    pairs = pairs.withColumn("delay_s", seconds_between("backup_time", "restore_time"))
    r = distinct_restores(rh).where(F.col("restore_time").isNotNull())
    b = pairs.select(*REPLICA, "backup_set_id", F.col("backup_time").alias("t"), F.lit(0).alias("_kind"))
    # Events: a restore (kind 1) ends one outstanding log; a backup (kind 0) adds one.
    allb = distinct_backups(bh).select(*REPLICA, F.col("backup_time").alias("t"))
    ev = (b.select(*REPLICA, "backup_set_id", "t", "_kind", F.lit(0).alias("_d"))
          .unionByName(allb.select(*REPLICA, F.lit(None).cast("bigint").alias("backup_set_id"), "t",
                                   F.lit(2).alias("_kind"), F.lit(1).alias("_d")))
          .unionByName(r.select(*REPLICA, F.lit(None).cast("bigint").alias("backup_set_id"),
                                F.col("restore_time").alias("t"), F.lit(1).alias("_kind"), F.lit(-1).alias("_d"))))
    w = Window.partitionBy(*REPLICA).orderBy("t", F.col("_kind").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("_last_restore", F.max(F.when(F.col("_kind") == 1, F.col("t"))).over(w))
    ev = ev.withColumn("_backlog", F.sum("_d").over(w))
    feats = ev.where(F.col("_kind") == 0).select(
        *REPLICA, "backup_set_id", seconds_between("_last_restore", "t").alias("since_restore_s"),
        F.greatest(F.lit(0), F.col("_backlog")).alias("backlog"))
    return pairs.join(feats, K).withColumn("hour", F.hour("backup_time"))


def fit_delay_model(train: DataFrame) -> DataFrame:
    """Per replica: least-squares line of delay on time since the last restore, plus medians.

    The replica is served in rotation, so the wait left is roughly its usual
    gap between visits minus the time already passed since the last one.
    """
    x, y = F.col("since_restore_s"), F.col("delay_s")
    has = train.where(x.isNotNull())
    line = has.groupBy(*REPLICA).agg(
        F.count("*").alias("_n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"))
    slope = F.when((F.col("_n") >= 10) & (F.col("_vx") > 0), F.col("_cxy") / F.col("_vx"))
    line = line.select(*REPLICA, slope.alias("slope"), (F.col("_my") - F.coalesce(slope, F.lit(0.0)) * F.col("_mx"))
                       .alias("intercept"))
    med = train.groupBy(*REPLICA).agg(F.median("delay_s").alias("median_s"))
    return med.join(line, REPLICA, "left")


def predict_delay(model: DataFrame, test: DataFrame, overall_median: DataFrame) -> DataFrame:
    """Predicted delay per test pair: the replica's line where it has one, else its median, else overall."""
    j = test.join(model, REPLICA, "left").join(overall_median, how="left")
    line = F.when(F.col("slope").isNotNull() & F.col("since_restore_s").isNotNull(),
                  F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("since_restore_s")))
    pred = F.coalesce(line, F.col("median_s"), F.col("_overall"))
    return j.select(*REPLICA, "backup_set_id", pred.cast("double").alias("predicted_s"))


def lag_anomalies(bh: DataFrame, rh: DataFrame, now: datetime, history_hours: int = 48, z_limit: float = 3.0,
                  limit_minutes: float = 180.0, usual_spread_s: float = 1800.0) -> DataFrame:
    """Logs whose restore takes much longer than their replica's recent ones, restored or still waiting at ``now``.

    A waiting log's delay is its age, so a replica that stops restoring is
    flagged while it stands still. Each delay is compared with those of the
    restores that ended in the ``history_hours`` before the log was backed up.
    Their spread is blended with ``usual_spread_s``, which counts as much as
    eight restores; without any restore there is no score.
    """
    now_c = F.lit(now).cast("timestamp_ntz")
    done = backup_restore_pairs(bh, rh).where(F.col("restore_time").isNotNull()).select(*K, "backup_time", "restore_time")
    waiting = pending_logs(bh, rh).where(F.col("backup_time") <= now_c).select(
        *K, "backup_time", F.lit(None).cast("timestamp_ntz").alias("restore_time"))
    logs = done.unionByName(waiting).withColumn(
        "delay_s", seconds_between(F.col("backup_time"), F.coalesce("restore_time", now_c)))
    # One time-ordered pass per replica: a restore is an event that later backups look back on.
    ended = done.select(*K, F.col("restore_time").alias("_t"), seconds_between("backup_time", "restore_time").alias("_past"))
    events = logs.withColumn("_t", F.col("backup_time")).unionByName(ended, allowMissingColumns=True)
    since = F.timestamp_diff("SECOND", F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("_t"))
    w = Window.partitionBy(*REPLICA).orderBy(since).rangeBetween(-history_hours * 3600, -1)
    n = F.count("_past").over(w)
    spread = F.sqrt((n * F.coalesce(F.var_pop("_past").over(w), F.lit(0.0)) + 8 * usual_spread_s**2) / (n + 8))
    p = events.withColumn("baseline_s", F.avg("_past").over(w)).withColumn("_spread", spread).where(F.col("delay_s").isNotNull())
    z = (F.col("delay_s") - F.col("baseline_s")) / F.col("_spread")
    return p.select(
        *K, "backup_time", "restore_time", "delay_s", "baseline_s", z.alias("z"),
        F.coalesce(z > z_limit, F.lit(False)).alias("is_anomaly"),
        (F.col("delay_s") > limit_minutes * 60).alias("breaches_limit"),
    )
