"""Jobs over the change log: replay, feed profiles and change volume."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import changes as ch
from ferry.operators import profile, volume
from ferry.plans.store import TableStore, new_workspace
from ferry.schemas import CHANGE_LOG
from ferry.sources import load_tables
from ferry.sources.tables import table_path

# Moment of the past state reconstructed by default: the start of the last
# full week of the shipping window covered by the tables.
PAST_MOMENT = datetime(2026, 3, 7)


def _heads(spark: SparkSession, root: str) -> DataFrame:
    c = load_tables(spark, root)
    return ch.valid_change_heads(c.change_log, c.datasets)


def apply_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Current contents of every replicated table: snapshot plus the whole change log."""
    c = load_tables(spark, root)
    return ch.apply_change_log(c.snapshots, c.change_log, c.datasets)


def point_in_time_state(spark: SparkSession, root: str, at: datetime = PAST_MOMENT) -> DataFrame:
    """Every dataset's contents as they were at ``at``."""
    c = load_tables(spark, root)
    return ch.point_in_time_state(c.snapshots, c.change_log, c.datasets, at)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected change records counted by their first failing rule."""
    c = load_tables(spark, root)
    return profile.quarantine_summary(c.change_log, c.datasets)


def change_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, repeats, invalid records, nulls, lateness and payload size per dataset."""
    return profile.change_log_profile(load_tables(spark, root).change_log)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Change records stored two or more times, byte for byte."""
    return profile.duplicate_deliveries(load_tables(spark, root).change_log)


def conflicting_records(spark: SparkSession, root: str) -> DataFrame:
    """Log positions delivered with different contents."""
    c = load_tables(spark, root)
    return profile.conflicting_records(c.change_log, c.datasets)


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived after the log backup covering them was cut."""
    c = load_tables(spark, root)
    return profile.late_changes(ch.valid_change_heads(c.change_log, c.datasets), c.backup_sets)


def unregistered_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change records naming a dataset the catalog lacks."""
    c = load_tables(spark, root)
    return profile.unregistered_changes(c.change_log, c.datasets)


def change_volume_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Upserts, deletes and distinct keys per dataset and 30-minute commit window."""
    return volume.change_volume_by_window(_heads(spark, root))


def hot_keys_top(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten most changed keys of each dataset."""
    return volume.hot_keys_top(_heads(spark, root), n)


def distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys per dataset in one pass (exact for small datasets)."""
    return volume.distinct_keys_approx(_heads(spark, root))


def heavy_hitter_keys_approx(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Keys taking at least ``min_share`` of their dataset's changes, from mergeable summaries."""
    return volume.heavy_hitter_keys_approx(_heads(spark, root), min_share)


def ingest_change_files(spark: SparkSession, root: str, source: str | None = None,
                        workspace: str | None = None) -> DataFrame:
    """Reads raw change files with the declared schema, quarantines bad records, writes the clean log.

    The clean log is written partitioned by dataset and invalid records go to
    ``quarantine`` with their reason and file. A run with an earlier one's
    workspace reads only files that are new since, and merges them into the
    log. Files count as ingested once all else is written; those of a run
    stopped half way are read again and take the place of what it wrote.
    """
    store = TableStore(spark, workspace or new_workspace(spark, "ingest"))
    raw = spark.read.schema(CHANGE_LOG).parquet(source or table_path(root, "change_log")).withColumn(
        "source_file", F.col("_metadata.file_path"))
    files = raw.select("source_file").distinct()
    if store.exists("ingested_files"):
        known = store.read("ingested_files")
        files = files.join(known, "source_file", "left_anti")
        if files.isEmpty():
            return store.read("change_log_clean").select(*ch.CHANGE_COLUMNS)
        raw = raw.join(known, "source_file", "left_anti")
    c = ch.classify_changes(raw, load_tables(spark, root).datasets)
    bad = c.where(F.col("reason").isNotNull()).select(*CHANGE_LOG.fieldNames(), "reason", "source_file")
    clean = c.where(F.col("reason").isNull()).select(
        F.col("dataset").alias("database_name"), "lsn", "commit_time", "ingested_at", "row_key",
        F.col("op_code").alias("op"), "value", "props")
    if store.exists("quarantine"):
        bad = bad.unionByName(store.read("quarantine").join(files, "source_file", "left_anti"))
    if store.exists("change_log_clean"):
        clean = clean.unionByName(store.read("change_log_clean"))
    store.write("quarantine", bad)
    store.write("change_log_clean", ch.keep_latest_delivery(clean), partition_by=["database_name"])
    store.write("ingested_files", files.unionByName(known) if store.exists("ingested_files") else files)
    return store.read("change_log_clean").select(*ch.CHANGE_COLUMNS)
