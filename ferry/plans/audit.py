"""Audit jobs: rule checks of the control tables and of the backup chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import audit
from ferry.operators.changes import valid_change_heads
from ferry.plans.store import shared_folder
from ferry.sources import load_tables


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys, required columns and maximum lengths the storage does not enforce."""
    c = load_tables(spark, root)
    return audit.key_violations({
        "datasets": c.datasets, "secondaries": c.secondaries,
        "backup_history": c.backup_history, "restore_history": c.restore_history,
    })


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that reference a dataset or replica the catalog does not have."""
    c = load_tables(spark, root)
    return audit.orphan_rows(c.datasets, c.secondaries, c.backup_history, c.restore_history)


def chain_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, overlaps and unknown kinds in each dataset's backup chain."""
    c = load_tables(spark, root)
    return audit.chain_integrity(c.backup_sets, valid_change_heads(c.change_log, c.datasets))


def chain_walk(spark: SparkSession, root: str) -> DataFrame:
    """How far each dataset can be restored from its latest full backup without a break."""
    shared_folder(spark)
    c = load_tables(spark, root)
    return audit.chain_walk(c.backup_sets)


def backup_cadence_gaps(spark: SparkSession, root: str, interval_minutes: int = 30) -> DataFrame:
    """Missed shipping cycles: log backups more than 1.5 intervals apart."""
    return audit.backup_cadence_gaps(load_tables(spark, root).backup_sets, interval_minutes)


def artifact_names(spark: SparkSession, root: str) -> DataFrame:
    """File name and set label of every full and log backup."""
    return audit.artifact_names(load_tables(spark, root).backup_sets)


def target_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: replicas and distinct mirror folders as sorted text."""
    return audit.target_manifest(load_tables(spark, root).secondaries)


def relocate_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each data and log file goes on each replica when seeded, with collisions."""
    c = load_tables(spark, root)
    return audit.relocate_files(c.data_files, c.secondaries)


def storage_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Log files per shared folder and copies saved by sharing it."""
    c = load_tables(spark, root)
    return audit.storage_footprint(c.backup_history, c.secondaries)


def unrecorded_log_backups(spark: SparkSession, root: str) -> DataFrame:
    """Registry log backups never recorded for a replica."""
    c = load_tables(spark, root)
    return audit.unrecorded_log_backups(c.backup_sets, c.backup_history, c.secondaries)


def restores_without_backup(spark: SparkSession, root: str) -> DataFrame:
    """Restores of logs that backup history does not know for that replica."""
    c = load_tables(spark, root)
    return audit.restores_without_backup(c.restore_history, c.backup_history, c.backup_sets)
