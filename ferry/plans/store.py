"""Versioned tables in a shared workspace.

A table is a folder of numbered versions, ``<root>/<name>/v00001`` and so on,
plus a small manifest table listing the committed versions. A writer first
writes the data of version n (Spark commits it atomically per job), then
appends n to the manifest; readers take the highest committed version. A job
that stops between the two steps leaves an uncommitted folder that the next
attempt overwrites, so every write is safe to retry.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Only when the session
    names none (a local session, as in tests) is a fresh local folder set.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="ferry-checkpoints-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now().strftime("%Y%m%d%H%M%S")
    return f"{shared_folder(spark)}/ferry/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Numbered versions of named tables under one root folder.

    A store has one writer at a time, so it reads each table's manifest once and then keeps
    it up to date itself. To see what another store wrote, make a new one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, dict[int, str]] = {}

    def _manifest(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:05d}"

    def _committed(self, name: str) -> dict[int, str]:
        """Committed versions of a table with their schemas; none if it was never written."""
        if name not in self._known:
            self._known[name] = self._read_manifest(name)
        return self._known[name]

    def _read_manifest(self, name: str) -> dict[int, str]:
        try:
            rows = self.spark.read.schema("version int, schema string").parquet(self._manifest(name)).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.version: r.schema for r in rows}

    def latest_version(self, name: str) -> int:
        return max(self._committed(name), default=0)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A version with the column types it was written with, those of partition columns included."""
        found = self._committed(name)
        v = version or max(found, default=0)
        if v == 0:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.schema(StructType.fromJson(json.loads(found[v]))).parquet(self.path(name, v))

    def exists(self, name: str) -> bool:
        return self.latest_version(name) > 0

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              compression: str | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and commit it."""
        v = self.latest_version(name) + 1
        w = df.write.mode("overwrite")
        if compression:
            w = w.option("compression", compression)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name, v))
        entry = self.spark.range(1).select(F.lit(v).alias("version"), F.lit(df.schema.json()).alias("schema"))
        entry.coalesce(1).write.mode("append").parquet(self._manifest(name))
        self._committed(name)[v] = df.schema.json()
        return v
