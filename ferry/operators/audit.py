"""Audits of the control tables and the backup chain.

Parquet storage enforces no key, NOT NULL, length or foreign-key rule, so
these operators check the declared rules after the fact, and walk the backup
chain to find where a replica could no longer be rolled forward.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import artifact_file_name, fold
from ferry.operators.history import distinct_backups, folded, replicas
from ferry.operators.segments import assign_to_segments
from ferry.schemas import KEYS, MAX_CHARS, NULLABLE

VIOLATION_COLUMNS = ["table_name", "check", "column_name", "rows"]


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys, nulls in required columns and over-long strings per table.

    One aggregation pass per table counts nulls and over-long values of every
    column; one grouping on the folded key counts rows of repeated keys.
    """
    parts = []
    for name, df in tables.items():
        checks = []
        for col in df.columns:
            if col not in NULLABLE.get(name, set()):
                checks.append(("null", col, F.count_if(F.col(col).isNull())))
            if col in MAX_CHARS:
                checks.append(("too_long", col, F.count_if(F.length(col) > MAX_CHARS[col])))
        agg = df.agg(*[c.alias(f"_{i}") for i, (_, _, c) in enumerate(checks)])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(chk).alias("check"), F.lit(col).alias("column_name"), F.col(f"_{i}").alias("rows"))
            for i, (chk, col, _) in enumerate(checks)
        ])).alias("v")).select("v.*")
        key = [fold(k).alias(k) if k in ("database_name", "server_instance") else F.col(k) for k in KEYS[name]]
        dup = df.groupBy(*key).count().where(F.col("count") > 1).agg(
            F.lit("duplicate_key").alias("check"), F.lit("key").alias("column_name"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        )
        parts.append(stacked.unionByName(dup).select(F.lit(name).alias("table_name"), "check", "column_name", "rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("rows") > 0)


def orphan_rows(datasets: DataFrame, sec: DataFrame, bh: DataFrame, rh: DataFrame) -> DataFrame:
    """Rows that name a dataset missing from the catalog or a replica missing from secondaries."""
    names = datasets.select(fold("database_name").alias("database_name")).distinct()
    pairs = folded(sec).select("database_name", "server_instance").distinct()

    def broken(df, table, rule, ref, on, srv):
        b = df.join(ref, on, "left_anti")
        s = F.col("server_instance") if srv else F.lit(None).cast("string")
        return b.groupBy("database_name", s.alias("server_instance")).agg(F.count("*").alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "database_name", "server_instance", "rows"
        )

    s = folded(sec)
    b, r = folded(bh), folded(rh)
    parts = [
        broken(s, "secondaries", "dataset", names, ["database_name"], False),
        broken(b, "backup_history", "dataset", names, ["database_name"], True),
        broken(r, "restore_history", "dataset", names, ["database_name"], True),
        broken(b, "backup_history", "replica", pairs, ["database_name", "server_instance"], True),
        broken(r, "restore_history", "replica", pairs, ["database_name", "server_instance"], True),
    ]
    return reduce(DataFrame.unionByName, parts)


def chain_integrity(backup_sets: DataFrame, changes: DataFrame) -> DataFrame:
    """Breaks of each dataset's backup chain and the valid changes they cover."""
    c = backup_sets.where(F.col("last_lsn").isNotNull()).withColumn("database_name", fold("database_name"))
    w = Window.partitionBy("database_name").orderBy("backup_set_id")
    c = c.withColumn("_prev_last", F.lag("last_lsn").over(w))
    has_prev = F.col("first_lsn").isNotNull() & F.col("_prev_last").isNotNull()
    problems = F.array_compact(F.array(
        F.when(has_prev & (F.col("first_lsn") > F.col("_prev_last") + 1), F.lit("gap")),
        F.when(has_prev & (F.col("first_lsn") <= F.col("_prev_last")), F.lit("overlap")),
        F.when(F.col("first_lsn").isNotNull() & ~F.coalesce(F.col("kind") == "trn", F.lit(False)), F.lit("kind")),
    ))
    p = c.select("database_name", "backup_set_id", "kind", "first_lsn", "last_lsn",
                 F.explode(problems).alias("problem"))
    seg = p.select("database_name", "backup_set_id", "first_lsn", "last_lsn").distinct()
    lost = assign_to_segments(changes.select("database_name", "lsn"), seg).groupBy(
        "database_name", "backup_set_id").agg(F.count("*").alias("lost_changes"))
    out = p.join(lost, ["database_name", "backup_set_id"], "left")
    return out.select("database_name", "backup_set_id", "kind", "problem",
                      F.coalesce("lost_changes", F.lit(0)).alias("lost_changes"))


def chain_walk(backup_sets: DataFrame, max_rounds: int = 64) -> DataFrame:
    """How far each dataset's chain reaches from its latest full backup.

    The successor of a link is an equi-join (next ``first_lsn`` = this
    ``last_lsn + 1``), and the walk is pointer doubling over that successor
    table: each round follows the pointers twice, so a chain of length L is
    resolved in about log2(L) joins. Lineage is cut with ``checkpoint()``
    after every round.
    """
    b = backup_sets.withColumn("database_name", fold("database_name"))
    starts = b.where((F.col("kind") == "bak") & F.col("last_lsn").isNotNull()).groupBy("database_name").agg(
        F.max("backup_set_id").alias("start_id"))
    logs = b.where((F.col("kind") == "trn") & F.col("first_lsn").isNotNull())
    start_rows = b.join(starts.withColumnRenamed("start_id", "backup_set_id"), ["database_name", "backup_set_id"],
                        "left_semi")
    nodes = start_rows.select("database_name", "backup_set_id", "last_lsn").unionByName(
        logs.select("database_name", "backup_set_id", "last_lsn")).distinct()
    succ = logs.groupBy("database_name", (F.col("first_lsn") - 1).alias("last_lsn")).agg(
        F.min("backup_set_id").alias("_next"))
    ptr = nodes.join(succ, ["database_name", "last_lsn"], "left").select(
        "database_name", "backup_set_id",
        F.coalesce("_next", "backup_set_id").alias("to"),
        F.when(F.col("_next").isNotNull(), 1).otherwise(0).cast("bigint").alias("steps"),
    ).checkpoint()
    for _ in range(max_rounds):
        hop = ptr.select("database_name", F.col("backup_set_id").alias("to"), F.col("to").alias("_to2"),
                         F.col("steps").alias("_s2"))
        nxt = ptr.join(hop, ["database_name", "to"], "left").select(
            "database_name", "backup_set_id", F.coalesce("_to2", "to").alias("to"),
            (F.col("steps") + F.coalesce("_s2", F.lit(0))).alias("steps"),
            (F.col("_s2") > 0).alias("_moved"),
        ).checkpoint()
        moved = nxt.where(F.col("_moved")).limit(1).count()
        ptr = nxt.drop("_moved")
        if moved == 0:
            break
    else:
        raise ValueError(f"the backup chain loops: links still lead on after {max_rounds} doublings")
    last = b.select("database_name", F.col("backup_set_id").alias("to"), F.col("last_lsn").alias("end_lsn")).distinct()
    walk = starts.join(ptr.withColumnRenamed("backup_set_id", "start_id"), ["database_name", "start_id"]).select(
        "database_name", "start_id", "to", F.col("steps").cast("int").alias("links"))
    walk = walk.join(last, ["database_name", "to"], "left").withColumnRenamed("to", "end_id")
    all_trn = b.where(F.col("kind") == "trn").groupBy("database_name").agg(F.max("backup_set_id").alias("_max_any"))
    walk = walk.join(all_trn, "database_name", "left")
    return walk.select("database_name", "start_id", "end_id", "links", "end_lsn",
                       F.coalesce(F.col("_max_any") > F.col("end_id"), F.lit(False)).alias("broken"))


def backup_cadence_gaps(backup_sets: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Consecutive log backups of a dataset started more than 1.5 intervals apart."""
    b = backup_sets.where(F.lower(F.trim("kind")) == "trn").withColumn("database_name", fold("database_name"))
    w = Window.partitionBy("database_name").orderBy("backup_set_id")
    b = b.withColumn("prev_backup_set_id", F.lag("backup_set_id").over(w)).withColumn(
        "prev_start", F.lag("backup_start").over(w))
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_start"), F.col("backup_start")) / 6e7
    b = b.withColumn("gap_minutes", gap.cast("double"))
    out = b.where(F.col("prev_backup_set_id").isNotNull() & (F.col("gap_minutes") > 1.5 * interval_minutes))
    return out.select("database_name", "prev_backup_set_id", "backup_set_id", "prev_start", "backup_start",
                      "gap_minutes", (F.round(F.col("gap_minutes") / interval_minutes) - 1).cast("int").alias("missed_cycles"))


def artifact_names(backup_sets: DataFrame) -> DataFrame:
    """File name and backup-set label of every full and log backup."""
    b = backup_sets.where(F.col("kind").isin("bak", "trn"))
    db = fold("database_name")
    label = F.concat(db, F.when(F.col("kind") == "bak", F.lit("_ShipFull")).otherwise(F.lit("_ShipLog")))
    return b.select("backup_set_id", db.alias("database_name"),
                    artifact_file_name(db, "backup_start", "kind").alias("file_name"), label.alias("set_label"))


def latest_log_backup(backup_sets: DataFrame) -> DataFrame:
    """Per dataset, its log backup of kind exactly ``trn`` with the greatest id."""
    b = backup_sets.where(F.col("kind") == "trn").withColumn("database_name", fold("database_name"))
    return b.groupBy("database_name").agg(
        F.max(F.struct("backup_set_id", "backup_start", "kind", "first_lsn", "last_lsn")).alias("b")
    ).select("database_name", "b.*")


def mirror_targets(backup_sets: DataFrame, sec: DataFrame) -> DataFrame:
    """Distinct destinations of each dataset's latest log backup, one per shared folder."""
    latest = latest_log_backup(backup_sets)
    latest = latest.withColumn("file_name", artifact_file_name("database_name", "backup_start", "kind"))
    reps = folded(sec).select("database_name", "server_instance", "common_folder").distinct()
    j = latest.join(reps, "database_name").withColumn("destination", F.concat("common_folder", "file_name"))
    return j.groupBy("database_name", "backup_set_id", "destination").agg(
        F.countDistinct("server_instance").cast("int").alias("replicas"))


def target_manifest(sec: DataFrame) -> DataFrame:
    """Per dataset: its replicas and distinct shared folders as sorted delimited text."""
    s = folded(sec)
    g = s.groupBy("database_name").agg(
        F.sort_array(F.collect_set("server_instance")).alias("_r"),
        F.sort_array(F.collect_set("common_folder")).alias("_f"),
    )
    return g.select("database_name", F.array_join("_r", ", ").alias("replicas"),
                    F.array_join("_f", "\n").alias("folders"),
                    F.size("_r").cast("int").alias("replica_count"), F.size("_f").cast("int").alias("folder_count"))


def relocate_files(data_files: DataFrame, sec: DataFrame) -> DataFrame:
    """Destination of each data and log file on each replica, with collisions flagged."""
    f = data_files.where(F.col("type").isin(0, 1)).select(
        fold("database_name").alias("database_name"), F.col("name").alias("file_name"), "type").distinct()
    r = replicas(sec).select("database_name", "server_instance", "data_folder", "log_folder")
    j = f.join(r, "database_name")
    dest = F.when(F.col("type") == 0, F.concat("data_folder", "database_name", F.lit(".mdf"))).otherwise(
        F.concat("log_folder", "database_name", F.lit(".ldf")))
    j = j.withColumn("destination", dest)
    w = Window.partitionBy("database_name", "server_instance", "destination")
    return j.select("database_name", "server_instance", "file_name", "type", "destination",
                    (F.count("*").over(w) > 1).alias("collides"))


def storage_footprint(bh: DataFrame, sec: DataFrame) -> DataFrame:
    """Per shared folder: stored log files and copies saved by sharing the folder."""
    b = distinct_backups(bh)
    r = replicas(sec).select("database_name", "server_instance", "common_folder")
    j = b.join(r, ["database_name", "server_instance"])
    g = j.groupBy("common_folder").agg(
        F.countDistinct("database_name").alias("datasets"),
        F.countDistinct("database_name", "server_instance").alias("replicas"),
        F.count("*").alias("history_rows"),
        F.countDistinct("location").alias("files"),
    )
    return g.withColumn("saved", F.col("history_rows") - F.col("files"))


def unrecorded_log_backups(backup_sets: DataFrame, bh: DataFrame, sec: DataFrame) -> DataFrame:
    """Log backups never recorded for a replica, above the dataset's oldest kept history."""
    b = distinct_backups(bh)
    floor_id = b.groupBy("database_name").agg(F.min("backup_set_id").alias("_floor"))
    logs = backup_sets.where(F.col("kind") == "trn").select(
        fold("database_name").alias("database_name"), "backup_set_id", "backup_start")
    logs = logs.join(floor_id, "database_name").where(F.col("backup_set_id") > F.col("_floor")).drop("_floor")
    reps = replicas(sec).select("database_name", "server_instance")
    want = logs.join(reps, "database_name")
    return want.join(b.select("database_name", "server_instance", "backup_set_id"),
                     ["database_name", "server_instance", "backup_set_id"], "left_anti").select(
        "database_name", "server_instance", "backup_set_id", "backup_start")


def restores_without_backup(rh: DataFrame, bh: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """Restores of logs that backup history does not know for that replica."""
    from ferry.operators.history import distinct_restores

    r = distinct_restores(rh)
    b = folded(bh).select("database_name", "server_instance", "backup_set_id")
    orphans = r.join(b, ["database_name", "server_instance", "backup_set_id"], "left_anti")
    reg = backup_sets.groupBy("backup_set_id").agg(F.first("kind").alias("registry_kind"),
                                                   F.first("name").alias("registry_name"))
    return orphans.join(reg, "backup_set_id", "left").select(
        "database_name", "server_instance", "backup_set_id", "restore_time", "registry_kind", "registry_name")
