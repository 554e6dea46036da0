"""Change volume per dataset: windows, hot keys, distinct keys and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.schemas import CYCLE_MINUTES


def cycle_window_start(col: str = "commit_time", minutes: int = CYCLE_MINUTES):
    """Start of the half-open ``minutes``-long window holding ``col``."""
    return F.window(col, f"{minutes} minutes").start


def change_volume_by_window(changes: DataFrame, minutes: int = CYCLE_MINUTES) -> DataFrame:
    """Upserts, deletes and distinct keys per dataset and shipping-cycle window."""
    c = changes.withColumn("window_start", cycle_window_start("commit_time", minutes))
    return c.groupBy("database_name", "window_start").agg(
        F.count_if(F.col("op") == "U").alias("upserts"),
        F.count_if(F.col("op") == "D").alias("deletes"),
        F.countDistinct("row_key").alias("keys"),
    )


def hot_keys_top(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most changed keys of each dataset (ties to the smaller key).

    Per-key counts combine map-side; the per-dataset top-n is a window limit
    that Spark also applies before the shuffle, so a dataset holding most
    keys never lands whole in one task.
    """
    per_key = changes.groupBy("database_name", "row_key").agg(
        F.count("*").alias("changes"), F.count_if(F.col("op") == "D").alias("deletes"))
    totals = changes.groupBy("database_name").agg(F.count("*").alias("_total"))
    w = Window.partitionBy("database_name").orderBy(F.col("changes").desc(), F.col("row_key").asc())
    top = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.join(totals, "database_name").select(
        "database_name", F.col("rank").cast("int"), "row_key", "changes", "deletes",
        (F.col("changes") / F.col("_total")).alias("share"))


def distinct_keys_approx(changes: DataFrame, log_entries: int = 16) -> DataFrame:
    """Estimated distinct keys per dataset, in one pass.

    A theta sketch of ``2 ** log_entries`` entries is exact up to about that
    many keys and off by well under one percent beyond. There are never more keys than changes.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(row_key, {log_entries}))")
    return changes.groupBy("database_name").agg(
        F.count("*").alias("changes"), F.least(sketch.cast("double"), F.count("*").cast("double")).alias("est_keys"))


def heavy_hitter_keys_approx(changes: DataFrame, min_share: float = 0.01, tracked: int = 20000) -> DataFrame:
    """Keys taking at least ``min_share`` of their dataset's changes, with estimated shares.

    One mergeable frequent-items summary per dataset tracks ``tracked`` keys;
    at most ``1 / min_share`` keys can reach the share, so twice as many are listed.
    """
    listed = int(2 / min_share)
    top = changes.groupBy("database_name").agg(
        F.count("*").alias("_total"), F.expr(f"approx_top_k(row_key, {listed}, {tracked})").alias("_top"))
    keys = top.select("database_name", "_total", F.inline("_top").alias("row_key", "_count"))
    return keys.select("database_name", "row_key", F.least(F.lit(1.0), F.col("_count") / F.col("_total")).alias("est_share")).where(
        F.col("est_share") >= min_share)
