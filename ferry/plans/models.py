"""Forecast and model jobs: hourly change volume, restore delay, lag anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import models
from ferry.operators.changes import valid_change_heads
from ferry.plans.history import AS_OF
from ferry.sources import load_tables

# The day forecast from the days before it, and the start of the held-out restore pairs.
FORECAST_DAY = datetime(2026, 3, 11)
DELAY_TEST_FROM = datetime(2026, 3, 10)


def change_volume_forecast(spark: SparkSession, root: str, day: datetime = FORECAST_DAY) -> DataFrame:
    """Changes expected per dataset and hour of ``day``, learnt only from earlier changes."""
    c = load_tables(spark, root)
    return models.hourly_volume_forecast(valid_change_heads(c.change_log, c.datasets), day)


def restore_delay_model(spark: SparkSession, root: str, test_from: datetime = DELAY_TEST_FROM) -> DataFrame:
    """Predicted restore delay of every pair backed up from ``test_from`` on, learnt from earlier pairs."""
    c = load_tables(spark, root)
    ex = models.delay_examples(c.backup_history, c.restore_history)
    cut = F.lit(test_from).cast("timestamp_ntz")
    train, test = ex.where(F.col("backup_time") < cut), ex.where(F.col("backup_time") >= cut)
    overall = train.agg(F.median("delay_s").alias("_overall"))
    return models.predict_delay(models.fit_delay_model(train), test, overall)


def lag_anomaly_detection(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Logs restored, or waiting at ``now``, much later than their replica's recent pattern."""
    c = load_tables(spark, root)
    return models.lag_anomalies(c.backup_history, c.restore_history, now)
