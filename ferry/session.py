"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: zone-less times in UTC, adaptive execution
# (runtime broadcast of small sides, partition coalescing, skew splitting).
# Grouping by dataset and key must not reuse a distribution by dataset alone,
# which would put a whole dataset into one task.
SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForDistribution": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings to an existing session."""
    for k, v in SESSION_CONFIG.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ferry") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    b = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in SESSION_CONFIG.items():
        b = b.config(k, v)
    return b.getOrCreate()
