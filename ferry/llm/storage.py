"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Bytes of rows that go to Python at a time, which bounds the memory of its workers however long texts are.
BATCH_BYTES = 2 << 20


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of texts, and have the session hand texts to Python in small batches."""
    small_batches(spark)
    return spark.read.parquet(path)


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only where Spark runs in one process."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named is None and not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="ferry-checkpoints-"))
    return context.getCheckpointDir()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back: its lineage ends there, and its size is known."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_common_first(rows: DataFrame, table: DataFrame, on: str, count: str, common: int = 10_000) -> DataFrame:
    """Inner join of rows to a table with one row per key and the number of rows that have it.

    Keys with a ``common``-th of all those rows or more, at most ``common`` of them, go to
    all tasks, so their rows stay in place. The others are joined by key, and none is hot.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    is_common = F.col(count) * F.lit(common).cast("decimal(20)") >= total
    hot = F.broadcast(table.where(is_common))
    rare = rows.join(hot, on, "left_anti").join(table.where(~is_common), on)
    return rows.join(hot, on).unionByName(rare)
