"""Shipping history followed as a stream: restores per replica, and logs restored later than their turn.

Each micro-batch writes what it says of every log, under its batch id. These notes add up in
any order and copies count once, so the stream itself keeps no state, and a batch costs what
it brings. Once all that has arrived is read, the complete per-replica result, one row per
replica, is written under the newest batch id; readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions import seconds_between
from ferry.operators.history import K, folded, replicas
from ferry.schemas import BACKUP_HISTORY, CYCLE_MINUTES, RESTORE_HISTORY
from ferry.streaming.feed import watch_path


def _restores_per_replica(notes: DataFrame) -> DataFrame:
    """Distinct logs that each replica restored; copies of a row count once, whichever batch they came with."""
    logs = notes.groupBy(*K).agg(F.max("restore_time").alias("restore_time"), F.max(F.col("restore_time").isNull()).alias("_unknown"))
    return logs.groupBy("database_name", "server_instance").agg(
        F.count("*").alias("restores"),
        F.max("backup_set_id").alias("last_backup_set_id"),
        F.max("restore_time").alias("last_restore_time"),
        F.count_if("_unknown").alias("unknown_times"),
    )


def run_monitor(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Notes the restores in all files that earlier runs have not read, then brings the per-replica result up to date."""
    s = spark.readStream.schema(RESTORE_HISTORY).option("maxFilesPerTrigger", files_per_batch).parquet(
        watch_path(source))

    def note(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/restores/batch={batch_id:09d}")

    q = (folded(s).select(*K, "restore_time").writeStream.foreachBatch(note)
         .option("checkpointLocation", f"{checkpoint}/monitor").trigger(availableNow=True).start())
    q.awaitTermination()
    notes = spark.read.parquet(f"{out}/restores")
    last = notes.agg(F.max("batch")).first()[0] or 0
    _restores_per_replica(notes).write.mode("overwrite").parquet(f"{out}/replicas/batch={last:09d}")


def monitored(spark: SparkSession, out: str) -> DataFrame:
    """The newest per-replica result."""
    r = spark.read.parquet(f"{out}/replicas")
    w = Window.partitionBy("database_name", "server_instance").orderBy(F.col("batch").desc())
    return r.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch")


def _log_times(notes: DataFrame) -> DataFrame:
    """What is known of each log on each replica: notes of the same log in one row."""
    return notes.groupBy(*K).agg(F.min("backup_time").alias("backup_time"), F.max("restore_time").alias("restore_time"),
                                 F.max("restored").alias("restored"))


def follow_logs(spark: SparkSession, backups: str, restores: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Notes when logs were recorded and restored, from all files that earlier runs have not read."""

    def rows(path: str, schema) -> DataFrame:
        return folded(spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(watch_path(path)))

    none = F.lit(None).cast("timestamp_ntz")
    recorded = rows(backups, BACKUP_HISTORY).select(*K, "backup_time", none.alias("restore_time"), F.lit(False).alias("restored"))
    restored = rows(restores, RESTORE_HISTORY).select(*K, none.alias("backup_time"), "restore_time", F.lit(True).alias("restored"))

    def note(batch: DataFrame, batch_id: int) -> None:
        _log_times(batch).write.mode("overwrite").parquet(f"{out}/logs/batch={batch_id:09d}")

    q = (recorded.union(restored).writeStream.foreachBatch(note)
         .option("checkpointLocation", f"{checkpoint}/logs").trigger(availableNow=True).start())
    q.awaitTermination()


def overdue_logs(notes: DataFrame, sec: DataFrame, now) -> DataFrame:
    """Logs that a replica restored later than its turn, or at ``now`` still has not.

    Each cycle serves one replica of a dataset, so a turn comes after as many cycles as it has replicas.
    """
    reps = replicas(sec).select("database_name", "server_instance")
    turns = reps.groupBy("database_name").agg((F.count("*") * CYCLE_MINUTES * 60).alias("_limit"))
    until = F.when(F.col("restored"), F.col("restore_time")).otherwise(F.lit(now).cast("timestamp_ntz"))
    logs = _log_times(notes).join(reps.join(turns, "database_name"), ["database_name", "server_instance"])
    over = logs.withColumn("_over", seconds_between(F.col("backup_time"), until) - F.col("_limit")).where("_over > 0")
    return over.select(*K, "backup_time", "restore_time", F.floor(F.col("_over") / 60).cast("bigint").alias("overdue_minutes"))


def raise_alerts(spark: SparkSession, overdue: DataFrame, out: str, last_batch: int) -> None:
    """Writes overdue logs as alerts, each log of a replica once; those of a stopped run are replaced."""
    keys = ", ".join(f"{k} {overdue.schema[k].dataType.simpleString()}" for k in K)
    spark.createDataFrame([], keys).write.mode("ignore").parquet(f"{out}/alerts/batch=-1")
    raised = spark.read.schema(f"{keys}, batch long").parquet(f"{out}/alerts").where(F.col("batch") < last_batch)
    overdue.join(raised.select(*K), K, "left_anti").write.mode("overwrite").parquet(f"{out}/alerts/batch={last_batch:09d}")
