"""Jobs over replica rotation, read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import rotation
from ferry.sources import load_tables


def next_standby(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: the replica the next restore cycle serves."""
    return rotation.next_standby(load_tables(spark, root).secondaries)


def standby_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Datasets with no current standby, or more than one."""
    return rotation.standby_flag_conflicts(load_tables(spark, root).secondaries)


def rotation_forecast(spark: SparkSession, root: str, cycles: int = 6) -> DataFrame:
    """The replica each of the next ``cycles`` shipping cycles makes the readable standby."""
    return rotation.rotation_forecast(load_tables(spark, root).secondaries, cycles)
