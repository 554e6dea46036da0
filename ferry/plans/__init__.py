"""Runnable jobs: ``job(spark, root, ...)`` reads the tables under ``root``.

Jobs that change state never update in place (Parquet tables reject UPDATE,
DELETE and MERGE). They write each new table version into a workspace in the
shared folder the session names in ``spark.checkpoint.dir`` and return the
result read back from it.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, where such SQL exists.

    The SQL reads the stored tables as views named after them; the test
    suite compares each job with it.
    """
    p = _HERE / f"{name}.sql"
    return p.read_text() if p.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
