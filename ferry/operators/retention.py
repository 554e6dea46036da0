"""History retention: which logs may be purged, and what a purge removes.

A log id qualifies for purging when one of its backup-history rows was
restored on that row's replica and was recorded before the cutoff time. Under
the default rule ``all`` only qualifying ids below the dataset's lowest
pending id count, so no replica loses a log it still needs; rule ``any``
counts every qualifying id, which can drop pending history. The purge removes
every history row of the dataset at or below the cutoff. A null cutoff
removes nothing; the removal is an anti join, because a negated comparison
with a null cutoff would keep nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import fold
from ferry.operators.history import K, distinct_backups, folded

RULES = ("all", "any")


def _before(now, days_old) -> Column:
    """``now`` minus ``days_old`` days (an int or a column)."""
    d = days_old if isinstance(days_old, Column) else F.lit(days_old)
    return F.timestamp_add("DAY", -d, F.lit(now).cast("timestamp_ntz"))


def id_facts(bh: DataFrame, rh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (dataset, id): earliest restored backup time; per dataset: lowest pending id."""
    b = distinct_backups(bh)
    r = folded(rh).select(*K).distinct()
    restored = b.join(r, K, "left_semi").groupBy("database_name", "backup_set_id").agg(
        F.min("backup_time").alias("_restored_at"))
    low = b.join(r, K, "left_anti").groupBy("database_name").agg(F.min("backup_set_id").alias("_low_pending"))
    return restored, low


def retention_cutoff(bh: DataFrame, rh: DataFrame, now, days_old: int = 7, require: str = "all") -> DataFrame:
    """One row per dataset of backup history with its ``cutoff`` (null if none)."""
    if require not in RULES:
        raise ValueError(f"unknown retention rule {require!r}")
    restored, low = id_facts(bh, rh)
    q = restored.where(F.col("_restored_at") < _before(now, days_old))
    if require == "all":
        q = q.join(low, "database_name", "left").where(
            F.col("_low_pending").isNull() | (F.col("backup_set_id") < F.col("_low_pending")))
    cut = q.groupBy("database_name").agg(F.max("backup_set_id").alias("cutoff"))
    names = folded(bh).select("database_name").distinct()
    return names.join(cut, "database_name", "left")


def _purged(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Stored rows at or below their dataset's cutoff, with the folded name in ``_db``."""
    c = cutoffs.where(F.col("cutoff").isNotNull()).select(F.col("database_name").alias("_db"), "cutoff")
    d = df.withColumn("_db", fold("database_name"))
    return d.join(c, "_db").where(F.col("backup_set_id") <= F.col("cutoff")).drop("cutoff")


def purge(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``df`` without its rows at or below their dataset's cutoff; other rows as stored."""
    c = cutoffs.where(F.col("cutoff").isNotNull()).select(F.col("database_name").alias("_db"), "cutoff")
    d = df.withColumn("_db", fold("database_name"))
    cond = (d["_db"] == c["_db"]) & (d["backup_set_id"] <= c["cutoff"])
    return d.join(c, cond, "left_anti").drop("_db")


def purge_summary(bh: DataFrame, rh: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per dataset: cutoff and the stored backup, restore and pending rows a purge removes."""
    r = folded(rh).select(*K).distinct().withColumn("_restored", F.lit(True))
    b = _purged(bh, cutoffs).withColumn("database_name", F.col("_db")).withColumn(
        "server_instance", fold("server_instance")).join(r, K, "left")
    bc = b.groupBy("database_name").agg(
        F.count("*").alias("backup_rows_removed"),
        F.count_if(F.col("_restored").isNull()).alias("pending_rows_removed"))
    rc = _purged(rh, cutoffs).groupBy(F.col("_db").alias("database_name")).agg(
        F.count("*").alias("restore_rows_removed"))
    out = cutoffs.join(bc, "database_name", "left").join(rc, "database_name", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
         for c in ("backup_rows_removed", "restore_rows_removed", "pending_rows_removed")]
    return out.select("database_name", "cutoff", *z)


def retention_what_if(bh: DataFrame, rh: DataFrame, now, days: list[int]) -> DataFrame:
    """Cutoffs and removed rows for every retention period in ``days`` under both rules.

    Works on per-id facts (history size, not change volume): per id, its
    earliest restored backup time and stored row counts; each setting's
    cutoff is then a maximum over ids, and its removals a sum over ids at or
    below the cutoff.
    """
    restored, low = id_facts(bh, rh)
    grid = restored.join(low, "database_name", "left").select(
        "*", F.explode(F.array(*[F.lit(d) for d in days])).alias("days_old"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(x) for x in RULES])).alias("rule"))
    counts = (F.col("rule") == "any") | F.col("_low_pending").isNull() | (F.col("backup_set_id") < F.col("_low_pending"))
    q = grid.where((F.col("_restored_at") < _before(now, F.col("days_old"))) & counts)
    cut = q.groupBy("database_name", "days_old", "rule").agg(F.max("backup_set_id").alias("cutoff"))

    r = folded(rh).select(*K).distinct().withColumn("_restored", F.lit(True))
    bper = folded(bh).join(r, K, "left").groupBy("database_name", "backup_set_id").agg(
        F.count("*").alias("_b"), F.count_if(F.col("_restored").isNull()).alias("_p"))
    rper = folded(rh).groupBy("database_name", "backup_set_id").agg(F.count("*").alias("_r"))
    per = bper.join(rper, ["database_name", "backup_set_id"], "full").na.fill(0, ["_b", "_p", "_r"])
    j = cut.join(per, "database_name").where(F.col("backup_set_id") <= F.col("cutoff"))
    removed = j.groupBy("database_name", "days_old", "rule").agg(
        F.sum("_b").alias("backup_rows_removed"), F.sum("_r").alias("restore_rows_removed"),
        F.sum("_p").alias("pending_rows_removed"))
    names = folded(bh).select("database_name").distinct()
    settings = names.select("database_name", F.explode(F.array(*[F.lit(d) for d in days])).alias("days_old"))
    settings = settings.select("*", F.explode(F.array(*[F.lit(x) for x in RULES])).alias("rule"))
    out = settings.join(cut, ["database_name", "days_old", "rule"], "left").join(
        removed, ["database_name", "days_old", "rule"], "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
         for c in ("backup_rows_removed", "restore_rows_removed", "pending_rows_removed")]
    return out.select("database_name", F.col("days_old").cast("int"), "rule", "cutoff", *z)
