"""Declared schemas of the control tables and the change log.

Parquet does not enforce keys or NOT NULL, so the readers apply these schemas
explicitly and the audit operators check the declared rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHANGE_LOG = _schema(
    ("database_name", S), ("lsn", L), ("commit_time", TS), ("ingested_at", TS),
    ("row_key", L), ("op", S), ("value", D), ("props", S),
)
SNAPSHOTS = _schema(
    ("database_name", S), ("row_key", L), ("value", D), ("props", S),
    ("as_of_lsn", L), ("taken_at", TS),
)
BACKUP_SETS = _schema(
    ("backup_set_id", L), ("database_name", S), ("name", S), ("kind", S),
    ("backup_start", TS), ("backup_finish", TS), ("first_lsn", L), ("last_lsn", L),
)
BACKUP_HISTORY = _schema(
    ("database_name", S), ("server_instance", S), ("backup_set_id", L),
    ("location", S), ("backup_time", TS),
)
RESTORE_HISTORY = _schema(
    ("database_name", S), ("server_instance", S), ("backup_set_id", L), ("restore_time", TS),
)
SECONDARIES = _schema(
    ("database_name", S), ("server_instance", S), ("common_folder", S), ("data_folder", S),
    ("log_folder", S), ("standby_location", S), ("is_current_standby", B),
)
DATASETS = _schema(("database_name", S), ("log_backup_frequency_minutes", T.ShortType()))
DATA_FILES = _schema(("database_name", S), ("name", S), ("type", T.IntegerType()))
SERVERS = _schema(("name", S))

TABLES: dict[str, T.StructType] = {
    "change_log": CHANGE_LOG,
    "snapshots": SNAPSHOTS,
    "backup_sets": BACKUP_SETS,
    "backup_history": BACKUP_HISTORY,
    "restore_history": RESTORE_HISTORY,
    "secondaries": SECONDARIES,
    "datasets": DATASETS,
    "data_files": DATA_FILES,
    "servers": SERVERS,
}

# Key of both history tables: one row per log backup and replica.
HISTORY_KEY = ["database_name", "server_instance", "backup_set_id"]

# Declared keys, required columns and maximum lengths of the control tables.
KEYS = {
    "datasets": ["database_name"],
    "secondaries": ["database_name", "server_instance"],
    "backup_history": HISTORY_KEY,
    "restore_history": HISTORY_KEY,
}
NULLABLE = {"restore_history": {"restore_time"}}
# Maximum characters: names 128, folders 512, location 2000.
MAX_CHARS = {
    "database_name": 128,
    "server_instance": 128,
    "common_folder": 512,
    "data_folder": 512,
    "log_folder": 512,
    "standby_location": 512,
    "location": 2000,
}

# Default log backup frequency of a newly registered dataset, in minutes.
DEFAULT_FREQUENCY_MINUTES = 15
# Shipping cycle length, in minutes.
CYCLE_MINUTES = 30
