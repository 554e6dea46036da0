"""Read the control tables with their declared schemas.

Every table lives at ``<root>/<name>.parquet`` (a file or a directory of part
files). Reading with an explicit schema skips inference and makes a drifted
file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ferry.schemas import TABLES
from ferry.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


@dataclass
class Catalog:
    """Lazily read bundle of the tables under one root."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replace(self, **tables: DataFrame) -> "Catalog":
        """A catalog that serves the given DataFrames instead of stored tables."""
        out = Catalog(self.spark, self.root, dict(self._cache))
        out._cache.update(tables)
        return out


def load_tables(spark: SparkSession, root: str) -> Catalog:
    """The tables under ``root``, in a session with the settings the jobs rely on."""
    return Catalog(configure(spark), root)
