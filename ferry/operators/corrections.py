"""Corrections that take back changes, as newer changes of the same keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.changes import changes_after, snapshot_positions, snapshot_rows

KEY = ["database_name", "row_key"]


def written_by(service: str, since: datetime) -> Column:
    """Changes committed at or after ``since`` whose payload names ``service`` as their writer."""
    writer = F.from_json("props", "by string")["by"]
    return F.coalesce((F.col("commit_time") >= F.lit(since).cast("timestamp_ntz")) & (writer == service), F.lit(False))


def corrections(snapshots: DataFrame, changes: DataFrame, datasets: DataFrame, bad: Column) -> DataFrame:
    """Per key that still shows a bad change, the change that gives it the row it would have without any.

    ``changes`` is the clean change log. Only a key whose last change is bad can differ;
    it gets its last good change back, or else its snapshot row.
    """
    image = F.struct("lsn", "op", "value", "props")
    c = changes_after(changes, snapshot_positions(snapshots)).withColumn("_bad", bad)
    keys = c.groupBy(*KEY).agg(F.max(image).alias("now"), F.max(F.when(~F.col("_bad"), image)).alias("good"),
                               F.max(F.when(F.col("_bad"), F.col("lsn"))).alias("undone_lsn")).where("now.lsn = undone_lsn")
    base = snapshot_rows(snapshots, datasets).select(*KEY, F.struct(F.lit("U").alias("op"), "value", "props").alias("base"))
    keys = keys.join(base, KEY, "left").withColumn(
        "want", F.when(F.col("good").isNotNull(), F.struct("good.op", "good.value", "good.props")).otherwise(F.col("base")))
    there, wanted = F.col("now.op") == "U", F.coalesce(F.col("want.op") == "U", F.lit(False))
    same = F.col("now.value").eqNullSafe(F.col("want.value")) & F.col("now.props").eqNullSafe(F.col("want.props"))
    return keys.where((there != wanted) | (there & ~same)).select(
        *KEY, F.when(wanted, "U").otherwise("D").alias("op"), F.when(wanted, F.col("want.value")).alias("value"),
        F.when(wanted, F.col("want.props")).alias("props"), "undone_lsn")


def as_new_changes(rows: DataFrame, last: DataFrame, at: datetime, parts: int = 1024) -> DataFrame:
    """Corrections as change records, numbered without gaps after each dataset's last position.

    ``last`` has ``database_name`` and ``last_lsn``. Numbers are dealt out in ``parts`` of each
    dataset's keys, so that no task has to number a whole dataset.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("row_key"), F.lit(parts)))
    sizes = rows.groupBy("database_name", "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("database_name").orderBy("_part")) - F.col("_n")
    starts = sizes.join(last, "database_name", "left").select(
        "database_name", "_part", (F.coalesce("last_lsn", F.lit(0)) + before).alias("_start"))
    number = F.row_number().over(Window.partitionBy("database_name", "_part").orderBy("row_key"))
    now = F.lit(at).cast("timestamp_ntz")
    return rows.withColumn("_i", number).join(starts, ["database_name", "_part"]).select(
        "database_name", (F.col("_start") + F.col("_i")).alias("lsn"), now.alias("commit_time"), now.alias("ingested_at"),
        "row_key", "op", "value", "props")
