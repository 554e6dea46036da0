"""Replication jobs that change state: cut, ship, restore, promote, reset, seed, purge.

Every job reads the tables under ``root`` as the starting catalog and writes
each table it changes as a new version into a workspace (a folder under the
session's ``spark.checkpoint.dir``; pass ``workspace`` to continue an earlier
run). A table's newest committed version in the workspace replaces the stored
one. What a run decides (new logs, restore plan, next standby) is saved before
it is acted on; writes then go data first, history next, flags last. A job
stopped half way and rerun with the same workspace and time finishes the saved
plan, and a finished one does nothing more.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions import artifact_file_name, fold, like_whole
from ferry.operators import audit, chain, history, restore, retention, rotation, states
from ferry.operators.changes import (
    accepted_records,
    changes_after,
    current_state,
    keep_latest_delivery,
    registered_names,
    snapshot_positions,
    snapshot_rows,
    valid_changes,
)
from ferry.operators.history import K, folded, replicas
from ferry.operators.profile import new_dataset_names
from ferry.plans.history import AS_OF
from ferry.plans.replicas import ReplicaStore
from ferry.plans.store import TableStore, new_workspace
from ferry.schemas import BACKUP_SETS, DEFAULT_FREQUENCY_MINUTES, TABLES
from ferry.sources import load_tables

KINDS = ("bak", "trn")
# Changes of the log segments a workspace holds.
SEGMENT_ROWS = ("lsn bigint, commit_time timestamp_ntz, ingested_at timestamp_ntz, row_key bigint, op string, "
                "value double, props string, database_name string, backup_set_id bigint")
SNAPSHOT_COMPRESSION = "zstd"
# Datasets reset by default, and the defaults of replica registration.
DEFAULT_RESET = ["core_ledger"]
REGISTER_DATASET = "core_ledger"
REGISTER_PATTERN = "%\\stby"
REGISTER_FOLDER = "E:\\logship\\"


def check_kind(kind: str) -> str:
    """Backup kinds are ``bak`` (full) or ``trn`` (log); anything else is refused."""
    if kind not in KINDS:
        raise ValueError(f"unknown backup kind {kind!r}; expected one of {KINDS}")
    return kind


class Workspace:
    """The stored tables under ``root`` overlaid with newer versions in a workspace."""

    def __init__(self, spark: SparkSession, root: str, workspace: str | None, job: str,
                 source: Callable[[], DataFrame] | None = None, store: TableStore | None = None):
        self.spark = spark
        self.catalog = load_tables(spark, root)
        self.source = source or (lambda: self.catalog.change_log)
        self.path = workspace or new_workspace(spark, job)
        self.store = store or TableStore(spark, self.path)
        self.replicas = ReplicaStore(self.store)
        self.clean_log: DataFrame | None = None

    @cached_property
    def change_log(self) -> DataFrame:
        """The source's changes and those that a job made itself; its files are not even listed before it is needed."""
        log = self.source()
        return log.unionByName(self.store.read("added_changes")) if self.store.exists("added_changes") else log

    def table(self, name: str) -> DataFrame:
        return self.store.read(name) if self.store.exists(name) else getattr(self.catalog, name)

    def write(self, name: str, df: DataFrame, **kw) -> int:
        return self.store.write(name, df, **kw)

    def append(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Adds ``rows`` whose key is not present yet; returns the rows actually added."""
        if not self.store.exists(name) and name not in TABLES:
            self.write(name, rows)
            return self.store.read(name)
        old = self.table(name)
        new = rows.join(old.select(*key), key, "left_anti")
        self.write(name, old.unionByName(new, allowMissingColumns=True))
        return new

    def kept(self, name: str, df: DataFrame) -> DataFrame:
        """Writes a small table that the next steps use again and again, so that it is worked out once."""
        self.write(name, df)
        return self.store.read(name)

    def saved(self, step: str, make: Callable[[], DataFrame]) -> DataFrame:
        """What ``make`` gave when the step first ran; later attempts read it back."""
        if not self.store.exists(f"steps/{step}"):
            self.write(f"steps/{step}", make())
        return self.store.read(f"steps/{step}")

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Runs ``action``, which must bear repeating, unless an earlier attempt finished it."""
        if not self.store.exists(f"steps/{step}"):
            action()
            self.write(f"steps/{step}", self.spark.range(1))

    def keep_clean_log(self, step: str) -> None:
        """Cleans the change log once for a job that reads it again and again, and during which it does not grow."""
        self.clean_log = self.saved(step, self.changes)

    def changes(self) -> DataFrame:
        return self.clean_log if self.clean_log is not None else valid_changes(self.change_log, self.table("datasets"))

    def marks(self) -> DataFrame:
        """Each dataset's high-water mark: the greatest ``last_lsn`` in the registry."""
        return self.table("backup_sets").groupBy(fold("database_name").alias("database_name")).agg(F.max("last_lsn").alias("last_lsn"))

    def new_changes(self) -> DataFrame:
        """Valid changes above each dataset's high-water mark.

        Older records go before de-duplication, whose key holds the lsn, so a
        cycle shuffles only what has arrived since the last one. What lies
        below every mark is not even read, where the stored log is in order.
        """
        names, marks = registered_names(self.table("datasets")), self.marks()
        least = names.join(marks, "database_name", "left").agg(F.min(F.coalesce("last_lsn", F.lit(-(2**63))))).first()[0]
        log = self.change_log if least is None else self.change_log.where(F.col("lsn") > least)
        return keep_latest_delivery(changes_after(accepted_records(log, self.table("datasets")), marks, "last_lsn"))

    def cut_folder(self, cut: int) -> str:
        """Where the changes of all logs that were cut together lie; ``cut`` is the first one's id."""
        return f"{self.folder('segments')}/{cut}"

    def segments(self, logs: DataFrame) -> DataFrame:
        """The changes in the files of these logs (``database_name`` and ``backup_set_id``, other columns are added).

        Only the cuts that hold them are listed and read. Ids of later cuts are greater.
        """
        least, most = logs.agg(F.min("backup_set_id"), F.max("backup_set_id")).first()
        cuts = sorted(r.cut for r in self.store.read("segment_cuts").collect()) if least is not None else []
        held = [c for c, after in zip(cuts, [*cuts[1:], None]) if c <= most and (after is None or after > least)]
        if not held:
            return self.spark.createDataFrame([], SEGMENT_ROWS).join(logs, ["database_name", "backup_set_id"])
        files = self.spark.read.schema(SEGMENT_ROWS).parquet(*map(self.cut_folder, held))
        return files.join(F.broadcast(logs), ["database_name", "backup_set_id"])

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def replica_rows(self) -> DataFrame:
        """What every replica written in this workspace holds now."""
        return self.replicas.rows()


def _step(job: str, now: datetime) -> str:
    return f"{job}-{now:%Y%m%dT%H%M%S.%f}"


# -- registry and segments ---------------------------------------------------

def new_log_rows(ch: DataFrame, backup_sets: DataFrame, names: DataFrame, now: datetime) -> DataFrame:
    """One new log-backup registry row per dataset in ``names`` with its segment's lsn range.

    ``ch`` holds the segments' changes. Those marked ``late`` lie below the
    dataset's high-water mark and are left out of the range. New ids follow the registry's
    greatest id, one per dataset in name order, so they exceed every id.
    """
    top = _top_id(backup_sets)
    on_time = F.when(~F.col("late"), F.col("lsn")) if "late" in ch.columns else F.col("lsn")
    late = F.count_if("late") if "late" in ch.columns else F.lit(0)
    stats = ch.groupBy("database_name").agg(F.min(on_time).alias("first_lsn"), F.max(on_time).alias("last_lsn"),
                                            F.count("*").alias("row_count"), late.alias("late_count"))
    # The name list is one row per dataset; numbering it needs no partitioning.
    ids = names.withColumn("backup_set_id", F.lit(top) + F.row_number().over(Window.orderBy("database_name")))
    now_c = F.lit(now).cast("timestamp_ntz")
    out = ids.join(stats, "database_name", "left")
    return out.select(
        "database_name", F.col("backup_set_id").cast("bigint"), F.lit("trn").alias("kind"),
        F.concat("database_name", F.lit("_ShipLog")).alias("name"), now_c.alias("backup_start"),
        now_c.alias("backup_finish"), "first_lsn", "last_lsn",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "late_count")],
    )


def _top_id(backup_sets: DataFrame) -> int:
    """Greatest backup-set id of the registry (0 when empty): one scalar."""
    return int(backup_sets.agg(F.max("backup_set_id")).first()[0] or 0)


def _log_changes(ch: DataFrame, logs: DataFrame) -> DataFrame:
    """Changes with the id of their dataset's log."""
    return ch.join(F.broadcast(logs.select("database_name", "backup_set_id")), "database_name").drop("late")


def _write_segments(ws: Workspace, ch: DataFrame, logs: DataFrame) -> DataFrame:
    """Writes the changes of new logs to the files of their cut, and returns them as stored; a retry replaces these files."""
    cut = logs.agg(F.min("backup_set_id")).first()[0]
    if cut is None:  # there is no dataset to cut a log of
        return _log_changes(ch, logs)
    _log_changes(ch, logs).write.mode("overwrite").parquet(ws.cut_folder(cut))
    ws.append("segment_cuts", ws.spark.range(cut, cut + 1).toDF("cut"), ["cut"])
    return ws.spark.read.schema(SEGMENT_ROWS).parquet(ws.cut_folder(cut))


def _mirror(ws: Workspace, stored: DataFrame, logs: DataFrame, sec: DataFrame) -> None:
    """Writes each segment under its artifact name, once per distinct shared folder of its dataset's replicas.

    ``stored`` has the logs' changes as they were written, so the change log is not cleaned again.
    A folder of the workspace, named by the digest of its path, stands for each shared folder.
    """
    folders = folded(sec).select("database_name", F.sha2("common_folder", 256).alias("folder_id")).distinct()
    dest = logs.select("database_name", "backup_set_id",
                       artifact_file_name("database_name", "backup_start", "kind").alias("file_name"))
    copies = stored.join(F.broadcast(dest.join(folders, "database_name")), ["database_name", "backup_set_id"])
    (copies.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("folder_id", "database_name", "backup_set_id", "file_name").parquet(ws.folder("mirrors")))


def mirror_targets(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Writes each dataset's latest log backup once per distinct shared folder, and lists these destinations.

    A copy of the same name is replaced. Only changes from the oldest of these logs on are read.
    """
    ws = Workspace(spark, root, workspace, "mirror")
    sec, registry = ws.table("secondaries"), ws.table("backup_sets")
    latest = audit.latest_log_backup(registry)
    least = latest.agg(F.min("first_lsn")).first()[0]
    records = accepted_records(ws.change_log.where(F.col("lsn") >= F.lit(least)), ws.table("datasets"))
    inside = records.join(latest.select("database_name", "first_lsn", "last_lsn"), "database_name").where("lsn between first_lsn and last_lsn")
    ws.write("latest_logs", _log_changes(keep_latest_delivery(inside), latest))
    _mirror(ws, ws.store.read("latest_logs"), latest, sec)
    return audit.mirror_targets(registry, sec)


def _registry_rows(logs: DataFrame) -> DataFrame:
    return logs.select(*[F.col(f.name).cast(f.dataType) for f in BACKUP_SETS.fields])


# -- restore, promotion ------------------------------------------------------

def _restore_logs(ws: Workspace, plan: DataFrame, positions: DataFrame | None = None) -> None:
    """Brings the replicas in ``plan`` (``database_name, server_instance, backup_set_id``) to their new positions.

    ``positions`` may name these, and replicas without a log in the plan.

    A replica that the workspace holds is rolled forward from its own last version by the
    plan's logs. Any other is built once: its dataset's snapshot and all changes up to the
    greatest ``last_lsn`` of the logs it has restored, the plan's included.
    """
    restored = ws.table("restore_history").select(*K).unionByName(plan.select(*K))
    pos = positions or states.replica_positions(ws.table("secondaries"), restored, ws.table("backup_sets")).join(
        plan.select(*states.REPLICA).distinct(), states.REPLICA, "left_semi")
    pos = ws.kept("restoring", pos)
    held, snaps = ws.replicas.positions(), ws.table("snapshots")
    new, old = (pos.join(held, states.REPLICA, how) for how in ("left_anti", "left_semi"))
    if not old.isEmpty():
        logs = plan.select(*K).join(held, states.REPLICA)
        stored = logs.join(ws.catalog.backup_sets.select("backup_set_id"), "backup_set_id", "left_semi")
        if stored.isEmpty():  # every log was cut in this workspace and has its file
            changes = ws.segments(logs).drop("backup_set_id", "position")
        else:
            span = held.withColumnRenamed("position", "_from").join(pos, states.REPLICA)
            changes = ws.changes().join(span, "database_name").where(
                (F.col("_from").isNull() | (F.col("lsn") > F.col("_from"))) & (F.col("lsn") <= F.col("position"))).drop("_from", "position")
        ws.replicas.apply(changes_after(changes, snapshot_positions(snaps)), old)
    if not new.isEmpty():
        ws.replicas.seed(snapshot_rows(snaps), new, changes_after(ws.changes(), snapshot_positions(snaps)))


def _accepted(ws: Workspace, plan: DataFrame, refuse_broken: bool) -> DataFrame:
    """The plan without replicas that would skip a log they never got, if these are to be refused.

    The refused ones are noted in table ``refused_plans``; nothing of theirs is applied.
    """
    if not refuse_broken:
        return plan
    verdicts = chain.replica_chain_check(ws.table("secondaries"), ws.table("backup_sets"), ws.table("backup_history"), ws.table("restore_history"))
    ws.write("refused_plans", verdicts.where("plan = 'catch_up' and not accepted"))
    return plan.join(ws.store.read("refused_plans").select(*states.REPLICA), states.REPLICA, "left_anti")


def _apply_plan(ws: Workspace, step: str, plan: DataFrame, now: datetime) -> None:
    """Restores the saved plan's logs: replica data, then restore history, then flags."""
    promoted = ws.saved(f"{step}/promoted", lambda: restore.promotions(ws.table("secondaries"), plan))

    def apply() -> None:
        todo = ws.kept("restoring_logs", plan.join(folded(ws.table("restore_history")).select(*K), K, "left_anti"))
        if not todo.isEmpty():
            _restore_logs(ws, todo)
            ws.append("restore_history", todo.select(*K, F.lit(now).cast("timestamp_ntz").alias("restore_time")), K)
        _write_flags(ws, restore.promoted_flags(ws.table("secondaries"), promoted))

    ws.once(f"{step}/applied", apply)


def _write_flags(ws: Workspace, flags: DataFrame) -> None:
    ws.write("secondaries", flags.select(
        "database_name", "server_instance", "common_folder", "data_folder", "log_folder", "standby_location",
        F.col("is_current").alias("is_current_standby")))


# -- jobs --------------------------------------------------------------------

def cut_log_segments(spark: SparkSession, root: str, now: datetime = AS_OF, kind: str = "trn",
                     workspace: str | None = None) -> DataFrame:
    """Cuts every dataset's changes since its last log backup into a segment and registers it."""
    check_kind(kind)
    ws = Workspace(spark, root, workspace, "cut")
    names = registered_names(ws.table("datasets"))
    new = ws.new_changes()
    ws.write("cut_changes", new)
    new = ws.store.read("cut_changes")
    ws.write("cut_logs", new_log_rows(new, ws.table("backup_sets"), names, now))
    logs = ws.store.read("cut_logs")
    _write_segments(ws, new, logs)
    ws.write("backup_sets", ws.table("backup_sets").unionByName(_registry_rows(logs)))
    return logs.select("database_name", "backup_set_id", "kind", "name", "backup_start", "first_lsn", "last_lsn",
                       "row_count")


def _ship(ws: Workspace, now: datetime, step: str, changes: Callable[[], DataFrame] | None = None,
          refuse_broken: bool = False) -> DataFrame:
    """One shipping cycle over ``ws``, known to reruns as ``step``; returns the per-dataset summary.

    It ships what ``changes`` gives, by default all valid changes above the high-water marks.
    """
    sec = ws.table("secondaries")
    names = registered_names(ws.table("datasets")).join(
        replicas(sec).select("database_name").distinct(), "database_name", "left_semi")
    chosen = ws.saved(f"{step}/chosen", lambda: rotation.next_standby(sec).join(
        names, "database_name", "left_semi").select("database_name", "chosen"))
    new = ws.saved(f"{step}/changes", lambda: (changes or ws.new_changes)().join(names, "database_name", "left_semi"))
    logs = ws.saved(f"{step}/logs", lambda: new_log_rows(new, ws.table("backup_sets"), names, now))

    def cut() -> None:
        _mirror(ws, _write_segments(ws, new, logs), logs, sec)
        file_name = artifact_file_name("database_name", "backup_start", "kind")
        rows = logs.join(replicas(sec).select(*states.REPLICA, "common_folder"), "database_name").select(
            *K, F.concat("common_folder", file_name).alias("location"),
            F.lit(now).cast("timestamp_ntz").alias("backup_time"))
        ws.append("backup_sets", _registry_rows(logs), ["backup_set_id"])
        ws.append("backup_history", rows, K)

    ws.once(f"{step}/cut", cut)

    def pending() -> DataFrame:
        target = chosen.where(F.col("chosen").isNotNull()).select("database_name", F.col("chosen").alias("server_instance"))
        logs_left = history.pending_logs(ws.table("backup_history"), ws.table("restore_history"))
        w = Window.partitionBy(*states.REPLICA).orderBy(F.col("backup_set_id").desc())
        return _accepted(ws, logs_left.join(target, states.REPLICA, "left_semi").withColumn("rn", F.row_number().over(w)), refuse_broken)

    plan = ws.saved(f"{step}/plan", pending)
    _apply_plan(ws, step, plan, now)
    restored = plan.groupBy("database_name").agg(F.count("*").alias("restored_count"))
    return logs.join(chosen, "database_name", "left").join(restored, "database_name", "left").select(
        "database_name", F.col("row_count").alias("change_count"), "first_lsn", "last_lsn", "chosen",
        F.coalesce("restored_count", F.lit(0)).cast("bigint").alias("restored_count"), "late_count")


def ship_log_cycle(spark: SparkSession, root: str, now: datetime = AS_OF, workspace: str | None = None,
                   refuse_broken: bool = False) -> DataFrame:
    """One shipping cycle: cut, mirror and record a log per dataset, restore the next standby."""
    ws = Workspace(spark, root, workspace, "ship")
    return _ship(ws, now, _step("ship", now), refuse_broken=refuse_broken).drop("late_count")


def restore_next_standby(spark: SparkSession, root: str, now: datetime = AS_OF,
                         workspace: str | None = None, refuse_broken: bool = False) -> DataFrame:
    """Applies each dataset's pending logs to its next standby and makes it the readable standby.

    With ``refuse_broken``, a replica whose plan lacks a log is left as it is.
    """
    ws = Workspace(spark, root, workspace, "restore")
    step = _step("restore", now)
    plan = ws.saved(f"{step}/plan", lambda: _accepted(ws, restore.restore_next_standby_plan(
        ws.table("secondaries"), ws.table("backup_history"), ws.table("restore_history")), refuse_broken))
    _apply_plan(ws, step, plan, now)
    return plan.select(*restore.PLAN_COLUMNS)


def prepare_all_replicas(spark: SparkSession, root: str, now: datetime = AS_OF,
                         workspace: str | None = None, refuse_broken: bool = False) -> DataFrame:
    """Applies every replica's pending logs and moves the standby flag to the next replica."""
    ws = Workspace(spark, root, workspace, "prepare")
    return _prepare_all(ws, now, _step("prepare", now), refuse_broken)


def _prepare_all(ws: Workspace, now: datetime, step: str, refuse_broken: bool = False) -> DataFrame:
    plan = ws.saved(f"{step}/plan", lambda: _accepted(ws, restore.prepare_all_plan(
        ws.table("secondaries"), ws.table("backup_history"), ws.table("restore_history")), refuse_broken))
    _apply_plan(ws, step, plan, now)
    return plan.select(*restore.PLAN_COLUMNS)


def promote_standby(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Moves the standby flag to each dataset's next replica where it has a pending log."""
    ws = Workspace(spark, root, workspace, "promote")
    sec = ws.table("secondaries")
    plan = restore.restore_next_standby_plan(sec, ws.table("backup_history"), ws.table("restore_history"))
    flags = restore.promoted_flags(sec, restore.promotions(sec, plan))
    ws.write("secondaries_flags", flags)
    out = ws.store.read("secondaries_flags")
    _write_flags(ws, out)
    return out.select("database_name", "server_instance", "was_current", "is_current")


def reset_dataset(spark: SparkSession, root: str, datasets: list[str] | None = None,
                  workspace: str | None = None) -> DataFrame:
    """Drops the named datasets' history and clears their flags; every other row stays as stored."""
    ws = Workspace(spark, root, workspace, "reset")
    tables = ("backup_history", "restore_history", "secondaries")
    # Listed before the reset, which may remove all there is of a dataset.
    found = reduce(DataFrame.union, [folded(ws.table(t)).select("database_name") for t in tables]).distinct()
    ws.write("datasets_found", found)
    found = ws.store.read("datasets_found")
    _reset(ws, sorted({n.lower() for n in (datasets or DEFAULT_RESET)}))
    bh, rh, sec = (ws.table(t) for t in tables)
    b = folded(bh).groupBy("database_name").agg(F.count("*").alias("backup_rows"))
    r = folded(rh).groupBy("database_name").agg(F.count("*").alias("restore_rows"))
    cur = replicas(sec).groupBy("database_name").agg(F.count_if("is_current_standby").cast("int").alias("current_replicas"))
    out = found.join(b, "database_name", "left").join(r, "database_name", "left").join(cur, "database_name", "left")
    return out.select("database_name", F.coalesce("backup_rows", F.lit(0)).alias("backup_rows"),
                      F.coalesce("restore_rows", F.lit(0)).alias("restore_rows"),
                      F.coalesce("current_replicas", F.lit(0)).cast("int").alias("current_replicas"))


def _reset(ws: Workspace, names: list[str] | DataFrame) -> None:
    if isinstance(names, list):
        names = ws.spark.createDataFrame([(n,) for n in names], "database_name string")
    n = names.select(F.col("database_name").alias("_db"))
    for t in ("backup_history", "restore_history"):
        df = ws.table(t)
        ws.write(t, df.join(n, fold(df["database_name"]) == n["_db"], "left_anti"))
    sec = ws.table("secondaries")
    hit = sec.join(n.withColumn("_hit", F.lit(True)), fold(sec["database_name"]) == n["_db"], "left")
    ws.write("secondaries", hit.withColumn(
        "is_current_standby", F.when(F.col("_hit").isNotNull(), F.lit(False)).otherwise(F.col("is_current_standby"))
    ).drop("_db", "_hit"))


def full_snapshot(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Writes a compressed copy of every dataset at a known log position; the registry is untouched."""
    ws = Workspace(spark, root, workspace, "snapshot")
    return _snapshot(ws).select("database_name", "as_of_lsn", "row_count", "value_sum")


def _snapshot(ws: Workspace, name: str = "full_snapshots") -> DataFrame:
    """Writes every registered dataset's contents as table ``name``, and its log position beside it.

    Positions are a table of their own (``<name>_positions``), so a dataset without rows has one too.
    """
    ds = ws.table("datasets")
    ch = ws.changes()
    snaps = ws.catalog.snapshots
    state = current_state(snaps, ch, ds)
    pos = snapshot_positions(snaps)
    top = ch.join(pos, "database_name", "left").where(F.col("as_of_lsn").isNull() | (F.col("lsn") > F.col("as_of_lsn")))
    top = top.groupBy("database_name").agg(F.max("lsn").alias("_top"))
    names = registered_names(ds)
    asof = names.join(pos, "database_name", "left").join(top, "database_name", "left").select(
        "database_name", F.coalesce("_top", "as_of_lsn").alias("as_of_lsn"))
    rows = state.join(asof, "database_name").select(
        "database_name", "row_key", "value", "props", "as_of_lsn", F.current_timestamp().cast("timestamp_ntz").alias("taken_at"))
    if name == "snapshots":  # it takes the stored table's place, so other datasets keep their rows
        rows = rows.unionByName(snaps.join(names.select(F.col("database_name").alias("_db")),
                                           fold(snaps["database_name"]) == F.col("_db"), "left_anti"))
    ws.write(name, rows, partition_by=["database_name"], compression=SNAPSHOT_COMPRESSION)
    ws.write(f"{name}_positions", asof)
    written = ws.store.read(name)
    agg = written.groupBy("database_name").agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    return asof.join(agg, "database_name", "left").select(
        "database_name", "as_of_lsn", F.coalesce("row_count", F.lit(0)).alias("row_count"), "value_sum")


def seed_replicas(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Replaces every replica's contents with its dataset's snapshot; flags stay as they are."""
    ws = Workspace(spark, root, workspace, "seed")
    return _seed(ws, ws.catalog.snapshots, replicas(ws.table("secondaries")))


def _seed(ws: Workspace, snaps: DataFrame, reps: DataFrame) -> DataFrame:
    s = snapshot_rows(snaps)
    r = reps.select("database_name", "server_instance")
    pos = snapshot_positions(snaps).select("database_name", F.col("as_of_lsn").alias("position"))
    ws.replicas.seed(s, r.join(pos, "database_name", "left"))
    agg = s.groupBy("database_name").agg(F.count("*").alias("rows"), F.sum("value").alias("value_sum"),
                                         F.max("lsn").alias("as_of_lsn"))
    out = r.join(agg, "database_name", "left")
    return out.select("database_name", "server_instance", "as_of_lsn",
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "value_sum")


def initialize_replication(spark: SparkSession, root: str, now: datetime = AS_OF,
                           workspace: str | None = None) -> DataFrame:
    """Starts shipping afresh: snapshot, reset, seed, ship one log, bring every replica to standby."""
    ws = Workspace(spark, root, workspace, "initialize")
    reps = replicas(ws.table("secondaries")).join(registered_names(ws.table("datasets")), "database_name",
                                                   "left_semi")
    names = reps.select("database_name").distinct()
    step = _step("initialize", now)
    ws.once(f"{step}/snapshot", lambda: _snapshot(ws, "snapshots"))
    snaps = ws.store.read("snapshots").join(names, "database_name", "left_semi")
    now_c = F.lit(now).cast("timestamp_ntz")

    def full_backups() -> DataFrame:
        top = _top_id(ws.table("backup_sets"))
        return names.join(ws.store.read("snapshots_positions"), "database_name", "left").select(
            (F.lit(top) + F.row_number().over(Window.orderBy("database_name"))).cast("bigint").alias("backup_set_id"),
            "database_name", F.concat("database_name", F.lit("_ShipFull")).alias("name"), F.lit("bak").alias("kind"),
            now_c.alias("backup_start"), now_c.alias("backup_finish"), F.lit(None).cast("bigint").alias("first_lsn"),
            F.col("as_of_lsn").alias("last_lsn"))

    full = ws.saved(f"{step}/full", full_backups)
    ws.append("backup_sets", _registry_rows(full), ["backup_set_id"])
    ws.once(f"{step}/reset", lambda: _reset(ws, names))
    ws.once(f"{step}/seed", lambda: _seed(ws, snaps, reps))
    _ship(ws, now, f"{step}/ship")
    _prepare_all(ws, now, f"{step}/prepare")
    sec = replicas(ws.table("secondaries")).join(names, "database_name", "left_semi")
    live = ws.replica_rows().groupBy(*states.REPLICA).agg(F.count("*").alias("live_rows"))
    key = ["database_name", "server_instance"]
    b = folded(ws.table("backup_history")).groupBy(*key).agg(F.count("*").alias("backup_rows"))
    r = folded(ws.table("restore_history")).groupBy(*key).agg(F.count("*").alias("restore_rows"))
    out = sec.join(live, key, "left").join(b, key, "left").join(r, key, "left")
    return out.select(*key, F.coalesce("live_rows", F.lit(0)).alias("live_rows"),
                      F.coalesce("backup_rows", F.lit(0)).alias("backup_rows"),
                      F.coalesce("restore_rows", F.lit(0)).alias("restore_rows"), "is_current_standby")


def cleanup_history(spark: SparkSession, root: str, now: datetime = AS_OF, days_old: int = 7,
                    require: str = "all", workspace: str | None = None) -> DataFrame:
    """Purges history rows of logs that are old and no longer needed by any replica."""
    ws = Workspace(spark, root, workspace, "cleanup")
    bh, rh = ws.table("backup_history"), ws.table("restore_history")
    step = _step(f"cleanup-{require}-{days_old}", now)
    cut = ws.saved(f"{step}/cutoffs", lambda: retention.retention_cutoff(bh, rh, now, days_old, require))
    summary = ws.saved(f"{step}/summary", lambda: retention.purge_summary(bh, rh, cut))

    def purge() -> None:
        ws.write("backup_history", retention.purge(bh, cut))
        ws.write("restore_history", retention.purge(rh, cut))

    ws.once(f"{step}/purged", purge)
    return summary


def cleanup_history_any_rule(spark: SparkSession, root: str, now: datetime = AS_OF, days_old: int = 7,
                             workspace: str | None = None) -> DataFrame:
    """Purges history by the looser rule: one restore on any replica suffices."""
    return cleanup_history(spark, root, now, days_old, "any", workspace)


def retention_what_if(spark: SparkSession, root: str, now: datetime = AS_OF) -> DataFrame:
    """Rows each retention setting (1 to 9 days, both rules) would purge and lose."""
    c = load_tables(spark, root)
    return retention.retention_what_if(c.backup_history, c.restore_history, now, list(range(1, 10)))


def register_datasets(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Adds every dataset the change log names but the catalog lacks, with the default frequency."""
    ws = Workspace(spark, root, workspace, "register-datasets")
    ds = ws.table("datasets")
    old = ds.select(fold("database_name").alias("database_name"), "log_backup_frequency_minutes")
    new = new_dataset_names(ws.catalog.change_log, ds).select(
        "database_name", F.lit(DEFAULT_FREQUENCY_MINUTES).cast("smallint").alias("log_backup_frequency_minutes"))
    ws.write("datasets", old.unionByName(new))
    return ws.store.read("datasets")


def register_secondaries(spark: SparkSession, root: str, dataset: str = REGISTER_DATASET,
                         pattern: str = REGISTER_PATTERN, folder: str = REGISTER_FOLDER,
                         workspace: str | None = None) -> DataFrame:
    """Adds a replica of ``dataset`` on every server whose name matches ``pattern`` (SQL LIKE)."""
    ws = Workspace(spark, root, workspace, "register-secondaries")
    sec = ws.table("secondaries")
    ds = dataset.lower()
    have = folded(sec).where(F.col("database_name") == ds).select("server_instance")
    cand = ws.catalog.servers.where(like_whole("name", pattern)).select(
        F.lit(ds).alias("database_name"), fold("name").alias("server_instance")).distinct()
    cand = cand.join(have, "server_instance", "left_anti")
    rows = cand.select("database_name", "server_instance", *[F.lit(folder).alias(c) for c in
                       ("common_folder", "data_folder", "log_folder", "standby_location")],
                       F.lit(False).alias("is_current_standby"))
    added = ws.append("secondaries", rows, ["database_name", "server_instance"])
    return added.select("database_name", "server_instance", "common_folder", "data_folder", "log_folder",
                        "standby_location", "is_current_standby")
