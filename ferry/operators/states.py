"""What replicas and datasets hold: positions, sizes, divergence, versions and merges.

A replica's contents are its dataset's snapshot rolled forward to its position,
the highest log position among the logs it has restored. Many replicas share a
dataset, so sizes and differences are computed once per dataset at all of its
replicas' positions (:mod:`ferry.operators.sequence`), never by materialising
one copy of the dataset per replica.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import fold
from ferry.operators.changes import (
    changes_after,
    current_state,
    last_change_per_key,
    roll_forward,
    snapshot_positions,
    snapshot_rows,
)
from ferry.operators.history import folded, replicas
from ferry.operators.segments import assign_to_segments, log_segments
from ferry.operators.sequence import states_at_cuts, totals_at, with_neighbours

REPLICA = ["database_name", "server_instance"]


def replica_positions(sec: DataFrame, rh: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """Every replica with ``position``: greatest ``last_lsn`` of the logs it restored, or null."""
    reps = replicas(sec).select(*REPLICA)
    r = folded(rh).select(*REPLICA, "backup_set_id").distinct()
    b = backup_sets.where(F.col("last_lsn").isNotNull()).select(
        fold("database_name").alias("database_name"), "backup_set_id", "last_lsn")
    pos = r.join(b, ["database_name", "backup_set_id"]).groupBy(*REPLICA).agg(F.max("last_lsn").alias("position"))
    return reps.join(pos, REPLICA, "left")


def _cut_list(pos: DataFrame) -> DataFrame:
    """Per dataset, the sorted distinct non-null positions (one per replica at most)."""
    return pos.where(F.col("position").isNotNull()).groupBy("database_name").agg(
        F.sort_array(F.collect_set("position")).alias("_cuts"))


def _with_cut_index(changes: DataFrame, cuts: DataFrame) -> DataFrame:
    """``_cut``: index of the first position at or above the change's lsn (len = above all)."""
    c = changes.join(cuts, "database_name", "left").withColumn(
        "_cuts", F.coalesce("_cuts", F.array().cast("array<bigint>")))
    return c.withColumn("_cut", F.size(F.filter("_cuts", lambda p: p < F.col("lsn")))).withColumn(
        "_k", F.size("_cuts"))


def _replica_cut(pos: DataFrame, cuts: DataFrame) -> DataFrame:
    j = pos.join(cuts, "database_name", "left")
    idx = F.when(F.col("position").isNull(), F.lit(-1)).otherwise(F.array_position("_cuts", F.col("position")) - 1)
    return j.select(*REPLICA, "position", idx.cast("int").alias("_cut"))


def replica_states(pos: DataFrame, snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Position, live rows and value total of every replica.

    ``pos`` is :func:`replica_positions`; ``changes`` the clean change log.
    """
    cuts = _cut_list(pos)
    applied = changes_after(changes, snapshot_positions(snapshots))
    ch = _with_cut_index(applied, cuts).where(F.col("_cut") < F.col("_k"))
    deltas = states_at_cuts(snapshot_rows(snapshots), ch)
    rc = _replica_cut(pos, cuts)
    tot = totals_at(deltas, rc.select("database_name", "_cut").distinct())
    return rc.join(tot, ["database_name", "_cut"], "left").select(
        *REPLICA, "position", F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"), "value_sum")


def replica_divergence(pos: DataFrame, snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Keys each replica lacks, holds in excess or holds with other contents, against the current state.

    Per key, the state is constant between consecutive cuts at which it
    changed. Each such stretch is compared once with the key's current state
    and counted for the cut indexes it covers; replicas then add up the
    stretches covering their own cut index.
    """
    cuts = _cut_list(pos)
    applied = changes_after(changes, snapshot_positions(snapshots))
    # Replicas' cuts are 0..k-1; changes above every position get index k.
    ch = _with_cut_index(applied, cuts)
    key = ["database_name", "row_key"]
    last = ch.groupBy(*key, "_cut", "_k").agg(F.max(F.struct("lsn", "op", "value", "props")).alias("s"))
    w = Window.partitionBy(*key).orderBy("_cut")
    run = last.withColumn("s", F.max("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = run.withColumn("final", F.last("s").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    run = run.withColumn("_end", F.coalesce(F.lead("_cut").over(w), F.col("_k")))
    run = run.withColumn("_first", F.min("_cut").over(Window.partitionBy(*key)))
    base = snapshot_rows(snapshots).select(*key, F.struct("lsn", F.lit("U").alias("op"), "value", "props").alias("b"))
    run = run.join(base, key, "left")
    stretches = run.select(*key, "_cut", "_end", "s", "final").unionByName(
        run.where(F.col("_cut") == F.col("_first")).select(
            *key, F.lit(-1).alias("_cut"), F.col("_first").alias("_end"), F.col("b").alias("s"), "final")
    ).where(F.col("_cut") < F.col("_end"))
    s_live = F.coalesce(F.col("s.op") == "U", F.lit(False))
    f_live = F.coalesce(F.col("final.op") == "U", F.lit(False))
    differs = ~F.col("s.value").eqNullSafe(F.col("final.value")) | ~F.col("s.props").eqNullSafe(F.col("final.props"))
    kind = (F.when(f_live & ~s_live, "missing").when(s_live & ~f_live, "extra")
            .when(s_live & f_live & differs, "changed"))
    agg = stretches.withColumn("kind", kind).where(F.col("kind").isNotNull()).groupBy(
        "database_name", "_cut", "_end", "kind").agg(F.count("*").alias("n"))
    rc = _replica_cut(pos, cuts)
    a = agg.withColumnRenamed("_cut", "_from")
    j = rc.join(a, "database_name", "left").where(
        F.col("_from").isNull() | ((F.col("_from") <= F.col("_cut")) & (F.col("_cut") < F.col("_end"))))
    g = j.groupBy(*REPLICA).agg(_kind_count("missing").alias("missing_keys"),
                                _kind_count("extra").alias("extra_keys"), _kind_count("changed").alias("changed_keys"))
    out = rc.select(*REPLICA).join(g, REPLICA, "left")
    out = out.select(*REPLICA, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("missing_keys", "extra_keys", "changed_keys")])
    in_sync = (F.col("missing_keys") == 0) & (F.col("extra_keys") == 0) & (F.col("changed_keys") == 0)
    return out.withColumn("in_sync", in_sync)


def _kind_count(kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")


def daily_live_rows(snapshots: DataFrame, changes: DataFrame, datasets: DataFrame,
                    first_day: datetime, days: int) -> DataFrame:
    """Live rows and value total of every dataset at the end of each day.

    Day ``i`` ends at midnight after ``first_day + i``; a change counts from
    the first day end at or after its commit time.
    """
    first_end = F.lit(first_day + timedelta(days=1)).cast("timestamp_ntz")
    applied = changes_after(changes, snapshot_positions(snapshots))
    t = F.col("commit_time")
    midnight = F.to_timestamp_ntz(F.to_date(t))
    day_end = F.when(t == midnight, t).otherwise(midnight + F.expr("INTERVAL 1 DAY"))
    idx = F.greatest(F.lit(0), F.date_diff(day_end, first_end))
    ch = applied.withColumn("_cut", idx.cast("int")).where(F.col("_cut") < days)
    deltas = states_at_cuts(snapshot_rows(snapshots, datasets), ch)
    names = datasets.select(fold("database_name").alias("database_name")).distinct()
    grid = names.select("database_name", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_cut"))
    taken = snapshot_positions(snapshots).select("database_name", "taken_at")
    grid = grid.join(taken, "database_name", "left").withColumn(
        "day", F.date_add(F.lit(first_day.date()), F.col("_cut")))
    grid = grid.where(F.col("taken_at").isNull() | (F.to_timestamp_ntz(F.date_add("day", 1)) >= F.col("taken_at")))
    tot = totals_at(deltas, grid.select("database_name", "_cut"))
    return tot.join(grid.select("database_name", "_cut", "day"), ["database_name", "_cut"]).select(
        "database_name", "day", "live_rows", "value_sum")


def change_sequence(snapshots: DataFrame, changes: DataFrame, datasets: DataFrame) -> DataFrame:
    """Snapshot rows (op ``S``, at the snapshot position and time) and the applied changes, per key."""
    snap = snapshots.select(
        fold("database_name").alias("database_name"), "row_key", F.col("as_of_lsn").alias("lsn"),
        F.lit("S").alias("op"), "value", "props", F.col("taken_at").alias("commit_time"))
    names = datasets.select(fold("database_name").alias("database_name")).distinct()
    snap = snap.join(names, "database_name", "left_semi")
    applied = changes_after(changes, snapshot_positions(snapshots)).select(
        "database_name", "row_key", "lsn", "op", "value", "props", "commit_time")
    return snap.unionByName(applied)


def scd2_history(seq: DataFrame, rows_per_slice: int | None = None) -> DataFrame:
    """Every version of every key with its validity interval; deletes end a version."""
    kw = {"rows_per_slice": rows_per_slice} if rows_per_slice else {}
    n = with_neighbours(seq, payload=["op", "commit_time"], **kw)
    return n.where(F.col("op").isin("S", "U")).select(
        "database_name", "row_key",
        F.col("lsn").alias("valid_from_lsn"), F.col("next.lsn").alias("valid_to_lsn"),
        F.col("commit_time").alias("valid_from"), F.col("next.commit_time").alias("valid_to"),
        "value", "props", F.col("next").isNull().alias("is_current"),
    )


def net_change_summary(seq: DataFrame, rows_per_slice: int | None = None) -> DataFrame:
    """Inserts, updates, deletes and deletes of absent keys per dataset and commit day."""
    kw = {"rows_per_slice": rows_per_slice} if rows_per_slice else {}
    n = with_neighbours(seq.select("database_name", "row_key", "lsn", "op", "commit_time"), payload=["op"], **kw)
    n = n.where(F.col("op").isin("U", "D"))
    present = F.coalesce(F.col("prev.op").isin("S", "U"), F.lit(False))
    u, d = F.col("op") == "U", F.col("op") == "D"
    return n.groupBy("database_name", F.to_date("commit_time").alias("day")).agg(
        F.count_if(u & ~present).alias("inserts"),
        F.count_if(u & present).alias("updates"),
        F.count_if(d & present).alias("deletes"),
        F.count_if(d & ~present).alias("noop_deletes"),
    )


def merge_changes(before: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges a batch of changes into a keyed table and says what happened to each key.

    ``before`` has ``database_name, row_key, value, props, lsn``. A batch
    change applies only above the key's ``lsn``, so merging a batch twice
    changes nothing the second time. Returns every key present before or
    after with ``action`` and the state after (``_live`` and ``lsn`` too).
    """
    key = ["database_name", "row_key"]
    last = last_change_per_key(batch)
    j = before.withColumn("_was", F.lit(True)).join(last, key, "full")
    applied = F.col("c").isNotNull() & (F.col("lsn").isNull() | (F.col("c.lsn") > F.col("lsn")))
    was = F.coalesce(F.col("_was"), F.lit(False))
    live = F.when(applied, F.col("c.op") == "U").otherwise(was)
    j = j.select(
        *key, was.alias("_was"), live.alias("_live"), applied.alias("_applied"),
        F.when(applied, F.col("c.value")).otherwise(F.col("value")).alias("_value"),
        F.when(applied, F.col("c.props")).otherwise(F.col("props")).alias("_props"),
        F.when(applied, F.col("c.lsn")).otherwise(F.col("lsn")).alias("lsn"),
    ).where(F.col("_was") | F.col("_live"))
    action = (F.when(~F.col("_was"), "inserted").when(~F.col("_live"), "deleted")
              .when(F.col("_applied"), "updated").otherwise("unchanged"))
    return j.select(
        *key, action.alias("action"),
        F.when(F.col("_live"), F.col("_value")).alias("value"),
        F.when(F.col("_live"), F.col("_props")).alias("props"),
        "_live", "lsn",
    )


def compact_segments(changes: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """The last change per key within every shipped log segment."""
    owned = assign_to_segments(changes.select("database_name", "lsn", "row_key", "op", "value", "props"),
                               log_segments(backup_sets).select("database_name", "backup_set_id", "first_lsn",
                                                                "last_lsn"))
    g = owned.groupBy("database_name", "backup_set_id", "row_key").agg(
        F.max(F.struct("lsn", "op", "value", "props")).alias("c"))
    return g.select("database_name", "backup_set_id", "row_key", "c.lsn", "c.op", "c.value", "c.props")


def state_at_positions(snapshots: DataFrame, changes: DataFrame, positions: DataFrame) -> DataFrame:
    """Each dataset's rows at one log position per dataset (``database_name, position``).

    Datasets with a null position hold their snapshot rows alone.
    """
    p = positions.select("database_name", "position")
    applied = changes_after(changes, snapshot_positions(snapshots)).join(p, "database_name").where(
        F.col("lsn") <= F.col("position")).drop("position")
    base = snapshot_rows(snapshots).join(p.select("database_name"), "database_name", "left_semi")
    return roll_forward(base, applied)


def dataset_live_rows(snapshots: DataFrame, changes: DataFrame, datasets: DataFrame) -> DataFrame:
    """Live rows per dataset of the current state."""
    return current_state(snapshots, changes, datasets).groupBy("database_name").agg(F.count("*").alias("live_rows"))


def as_timestamp(v) -> Column:
    return F.lit(v).cast("timestamp_ntz")
