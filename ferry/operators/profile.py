"""Profiles of the raw change feed: rejects, repeats, conflicts and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions import fold, fold_trim, op_code
from ferry.operators.changes import accepted_records, classify_changes, registered_names
from ferry.operators.segments import assign_to_segments, log_segments

RAW_COLUMNS = ["database_name", "lsn", "commit_time", "ingested_at", "row_key", "op", "value", "props"]


def quarantine_summary(change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rejected records by their first failing rule."""
    q = classify_changes(change_log, datasets).where(F.col("reason").isNotNull())
    return q.groupBy("reason").agg(F.count("*").alias("records"), F.countDistinct("dataset").alias("datasets"))


def stored_copies(change_log: DataFrame) -> DataFrame:
    """Distinct stored rows with the number of times each is stored.

    Grouping on every column treats nulls as equal, as a byte comparison would.
    """
    return change_log.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies"))


def change_log_profile(change_log: DataFrame) -> DataFrame:
    """Volume, repeats, invalid records, missing values, lateness and payload size per dataset."""
    d = stored_copies(change_log)
    n = F.col("copies")

    def w(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    late = F.col("ingested_at") > F.col("commit_time") + F.expr("INTERVAL 1 HOUR")
    return d.groupBy(fold_trim("database_name").alias("database_name")).agg(
        F.sum(n).alias("records"),
        F.sum(n - 1).alias("repeated"),
        w(op_code("op").isNull()).alias("invalid_op"),
        w(F.col("row_key").isNull()).alias("null_key"),
        w(F.col("value").isNull()).alias("null_value"),
        w(late).alias("late"),
        F.max(F.length("props")).cast("int").alias("max_props_chars"),
        F.min("commit_time").alias("first_commit"),
        F.max("commit_time").alias("last_commit"),
    )


def duplicate_deliveries(change_log: DataFrame) -> DataFrame:
    """Stored rows delivered two or more times, byte for byte."""
    return stored_copies(change_log).where(F.col("copies") > 1).select(
        "database_name", "lsn", "ingested_at", "copies")


def conflicting_records(change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Log positions delivered with different contents; the latest delivery is kept."""
    recs = accepted_records(change_log, datasets).distinct()
    return recs.groupBy("database_name", "lsn").agg(
        F.count("*").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max(F.struct("ingested_at", "commit_time", "row_key", "op", "value", "props")).alias("_w"),
    ).where(F.col("versions") > 1).select(
        "database_name", "lsn", "versions", "first_ingested_at", "last_ingested_at",
        F.col("_w.value").alias("kept_value"))


def late_changes(changes: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """Changes that arrived after the log backup covering their position was cut."""
    seg = log_segments(backup_sets)
    j = assign_to_segments(changes.select("database_name", "lsn", "commit_time", "ingested_at"), seg)
    late = j.where(F.col("ingested_at") > F.col("backup_start"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("backup_start"), F.col("ingested_at")) / 6e7
    return late.select("database_name", "lsn", "backup_set_id", "commit_time", "ingested_at", "backup_start",
                       minutes.cast("double").alias("minutes_late"))


def unregistered_changes(change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Change records naming a dataset the catalog does not have."""
    c = change_log.select(fold_trim("database_name").alias("database_name"), "commit_time")
    c = c.join(registered_names(datasets), "database_name", "left_anti")
    return c.groupBy("database_name").agg(
        F.count("*").alias("records"), F.min("commit_time").alias("first_commit"),
        F.max("commit_time").alias("last_commit"))


def new_dataset_names(change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Names in the change log (trimmed, folded) that the catalog lacks."""
    names = change_log.select(fold_trim("database_name").alias("database_name")).distinct()
    return names.join(registered_names(datasets), "database_name", "left_anti")


def with_folded_name(df: DataFrame) -> DataFrame:
    return df.withColumn("database_name", fold("database_name"))
