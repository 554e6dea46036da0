"""Shipment reports: the latest restored log backups as display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import fold
from ferry.operators.history import backup_restore_pairs

DISPLAY = "yyyy-MM-dd HH:mm:ss"


def _display(df: DataFrame, order: list) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "backup_set_id", "database_name",
        F.date_format("backup_time", DISPLAY).alias("backup_time"),
        F.date_format("restore_time", DISPLAY).alias("restore_time"),
    )


def recent_shipments(bh: DataFrame, rh: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` restored log backups with the latest backup time.

    Pairs are matched on dataset, replica and id. Ties go to the higher id,
    the later restore (unknown last), then the replica name. The top-n is a
    per-partition top-n merged once, never a global sort.
    """
    order = [F.col("backup_time").desc(), F.col("backup_set_id").desc(),
             F.col("restore_time").desc_nulls_last(), F.col("server_instance").asc()]
    top = backup_restore_pairs(bh, rh).orderBy(*order).limit(n)
    return _display(top, order)


def recent_shipments_by_id(bh: DataFrame, rh: DataFrame, n: int = 10) -> DataFrame:
    """The id-only report: backups joined to restores on the id alone.

    Every stored backup row pairs with every stored restore row of the same
    id, so a log recorded for N replicas and restored on M appears N x M times.
    The product is never built: a top-n pair can only involve one of the n
    first backup rows in report order, and per id one of its n first restore
    rows, so at most n x n candidate pairs are joined.
    """
    b = bh.select("backup_set_id", fold("database_name").alias("database_name"), "backup_time",
                  fold("server_instance").alias("b_srv"))
    r = rh.select("backup_set_id", "restore_time", fold("server_instance").alias("r_srv"))
    b_order = [F.col("backup_time").desc(), F.col("backup_set_id").desc(), F.col("b_srv").asc()]
    cand_b = b.join(r.select("backup_set_id").distinct(), "backup_set_id", "left_semi").orderBy(*b_order).limit(n)
    ids = cand_b.select("backup_set_id").distinct()
    rw = Window.partitionBy("backup_set_id").orderBy(F.col("restore_time").desc_nulls_last(), F.col("r_srv").asc())
    cand_r = r.join(ids, "backup_set_id", "left_semi").withColumn("_k", F.row_number().over(rw)).where(F.col("_k") <= n)
    order = [F.col("backup_time").desc(), F.col("backup_set_id").desc(), F.col("restore_time").desc_nulls_last(),
             F.col("r_srv").asc(), F.col("b_srv").asc()]
    top = cand_b.join(cand_r.drop("_k"), "backup_set_id").orderBy(*order).limit(n)
    return _display(top, order)
