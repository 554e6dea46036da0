"""Validation, de-duplication and replay of the change log.

A change record is valid when its ``op`` is ``U`` or ``D`` (surrounding spaces
removed, case ignored), its ``lsn`` and ``row_key`` are present, and its dataset
is registered in the catalog (case ignored). Of valid records sharing a dataset
and ``lsn``, the one with the latest ``ingested_at`` is kept: earlier ones are
superseded corrections, equal ones are re-deliveries.

Replay rolls a base table (a snapshot, or a replica's contents) forward: per key
the change with the greatest ``lsn`` wins, ``U`` sets the row image and ``D``
removes the key. Taking the maximum over one struct means the winning row
image always comes from a single change, and the aggregation is order-free, so
the result does not depend on how the log is split or in which order records
arrive. The per-key aggregation combines map-side first, so one very hot key
costs one partial row per map task rather than a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import fold, op_code

# Reasons a change record is rejected, in the order they are tested.
REJECT_REASONS = ["null_lsn", "null_key", "bad_op", "unknown_dataset"]

CHANGE_COLUMNS = ["database_name", "lsn", "commit_time", "ingested_at", "row_key", "op", "value", "props"]
PAYLOAD = ["value", "props"]
STATE_COLUMNS = ["database_name", "row_key", "value", "props", "lsn"]


def registered_names(datasets: DataFrame) -> DataFrame:
    """Distinct case-folded dataset names of the catalog."""
    return datasets.select(fold("database_name").alias("database_name")).distinct()


def classify_changes(change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every stored change record with its first rejection reason (null if valid).

    Adds ``dataset`` (the case-folded name) and ``op_code`` (``U``/``D``/null).
    The catalog side of the join is one row per dataset, so adaptive execution
    turns it into a broadcast at run time when it is small.
    """
    names = registered_names(datasets).select(
        F.col("database_name").alias("dataset"), F.lit(True).alias("_registered")
    )
    c = change_log.withColumn("dataset", fold("database_name")).withColumn("op_code", op_code("op"))
    c = c.join(names, "dataset", "left")
    reason = (
        F.when(F.col("lsn").isNull(), "null_lsn")
        .when(F.col("row_key").isNull(), "null_key")
        .when(F.col("op_code").isNull(), "bad_op")
        .when(F.col("_registered").isNull(), "unknown_dataset")
    )
    return c.withColumn("reason", reason).drop("_registered")


def accepted_records(change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid records before de-duplication, in the clean column layout."""
    c = classify_changes(change_log, datasets).where(F.col("reason").isNull())
    return c.select(
        F.col("dataset").alias("database_name"), "lsn", "commit_time", "ingested_at",
        "row_key", F.col("op_code").alias("op"), "value", "props",
    )


def keep_latest_delivery(records: DataFrame) -> DataFrame:
    """One record per (dataset, lsn): the one with the latest ``ingested_at``.

    The struct leads with ``ingested_at``; the remaining fields only break ties
    between byte-equal re-deliveries, which makes the choice deterministic.
    Records without payload columns stay without them, and the choice is the same.
    """
    payload = [c for c in PAYLOAD if c in records.columns]
    w = F.max(F.struct("ingested_at", "commit_time", "row_key", "op", *payload)).alias("w")
    out = records.groupBy("database_name", "lsn").agg(w)
    return out.select("database_name", "lsn", "w.commit_time", "w.ingested_at", "w.row_key", "w.op", *[f"w.{c}" for c in payload])


def valid_changes(change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """The clean change log: validated, case-folded and de-duplicated."""
    return keep_latest_delivery(accepted_records(change_log, datasets))


def valid_change_heads(change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """The clean change log without payloads, for jobs that only count: they are neither read nor shuffled."""
    return keep_latest_delivery(accepted_records(change_log, datasets).drop(*PAYLOAD))


def snapshot_positions(snapshots: DataFrame) -> DataFrame:
    """Per dataset: the snapshot's ``as_of_lsn`` and ``taken_at``."""
    return snapshots.groupBy(fold("database_name").alias("database_name")).agg(
        F.max("as_of_lsn").alias("as_of_lsn"), F.max("taken_at").alias("taken_at")
    )


def snapshot_rows(snapshots: DataFrame, datasets: DataFrame | None = None) -> DataFrame:
    """Snapshot rows in state layout (``lsn`` is the snapshot's ``as_of_lsn``)."""
    s = snapshots.select(
        fold("database_name").alias("database_name"), "row_key", "value", "props",
        F.col("as_of_lsn").alias("lsn"),
    )
    if datasets is not None:
        s = s.join(registered_names(datasets), "database_name", "left_semi")
    return s


def changes_after(changes: DataFrame, positions: DataFrame, position_col: str = "as_of_lsn",
                  on: list[str] | None = None) -> DataFrame:
    """Changes strictly above each dataset's position (all of them where it has none).

    Positions are few, but Spark may expect as many as the table has rows that they are
    aggregated from. It would then sort a whole dataset's changes in one task, so they are
    sent to every task instead.
    """
    on = on or ["database_name"]
    p = positions.select(*on, F.col(position_col).alias("_pos"))
    c = changes.join(F.broadcast(p), on, "left")
    return c.where(F.col("_pos").isNull() | (F.col("lsn") > F.col("_pos"))).drop("_pos")


def last_change_per_key(changes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per key, the change with the greatest ``lsn`` as struct column ``c``."""
    by = by or ["database_name"]
    return changes.groupBy(*by, "row_key").agg(F.max(F.struct("lsn", "op", "value", "props")).alias("c"))


def roll_forward(base: DataFrame, changes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Apply ``changes`` to ``base`` (both keyed by ``by`` + ``row_key``).

    ``base`` has columns ``by + [row_key, value, props, lsn]``; ``changes`` must
    already be limited to those above the base position. Keys whose last change
    is a delete drop out; untouched keys keep their base row.
    """
    by = by or ["database_name"]
    last = last_change_per_key(changes, by)
    j = base.join(last, [*by, "row_key"], "full")
    changed = F.col("c").isNotNull()
    return j.where(~changed | (F.col("c.op") == "U")).select(
        *by, "row_key",
        F.when(changed, F.col("c.value")).otherwise(F.col("value")).alias("value"),
        F.when(changed, F.col("c.props")).otherwise(F.col("props")).alias("props"),
        F.when(changed, F.col("c.lsn")).otherwise(F.col("lsn")).alias("lsn"),
    )


def current_state(snapshots: DataFrame, changes: DataFrame, datasets: DataFrame,
                  until: Column | None = None) -> DataFrame:
    """Every registered dataset rolled forward from its snapshot.

    ``changes`` is the clean change log. ``until`` optionally restricts the
    applied changes (for example ``commit_time <= at``).
    """
    if until is not None:
        changes = changes.where(until)
    pending = changes_after(changes, snapshot_positions(snapshots))
    return roll_forward(snapshot_rows(snapshots, datasets), pending)


def apply_change_log(snapshots: DataFrame, change_log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Current contents of every replicated table, one row per live key."""
    return current_state(snapshots, valid_changes(change_log, datasets), datasets)


def point_in_time_state(snapshots: DataFrame, change_log: DataFrame, datasets: DataFrame, at) -> DataFrame:
    """Contents as of ``at``: only changes committed at or before it are applied.

    Datasets whose snapshot was taken after ``at`` give no rows.
    """
    at = F.lit(at).cast("timestamp_ntz")
    changes = valid_changes(change_log, datasets)
    state = current_state(snapshots, changes, datasets, until=F.col("commit_time") <= at)
    late = snapshot_positions(snapshots).where(F.col("taken_at") > at).select("database_name")
    return state.join(late, "database_name", "left_anti")
