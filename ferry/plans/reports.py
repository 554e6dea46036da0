"""Shipment report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import report
from ferry.sources import load_tables


def recent_shipments_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten most recent restored log backups, with times as display text."""
    c = load_tables(spark, root)
    return report.recent_shipments(c.backup_history, c.restore_history, n)


def recent_shipments_by_id(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The id-only report, pairing backups and restores on the backup id alone."""
    c = load_tables(spark, root)
    return report.recent_shipments_by_id(c.backup_history, c.restore_history, n)
