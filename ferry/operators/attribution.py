"""Who moved a dataset's value total: changes by the service and source in their payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.sequence import with_neighbours


def change_attribution(seq: DataFrame, rows_per_slice: int | None = None) -> DataFrame:
    """Changes, deletes, keys, and value gained and lost per dataset, service and source.

    ``seq`` has each key's snapshot row and changes in order. A change moves the total by
    its key's value after it minus the value before; no value, or no row, counts as 0.
    """
    kw = {"rows_per_slice": rows_per_slice} if rows_per_slice else {}
    members = F.from_json("props", "by string, src string")
    seq = seq.select("database_name", "row_key", "lsn", "op", "value", members["by"].alias("service"), members["src"].alias("source"))
    moved = F.coalesce("value", F.lit(0.0)) - F.coalesce("prev.value", F.lit(0.0))
    n = with_neighbours(seq.withColumn("value", F.when(F.col("op") != "D", F.col("value"))), payload=["value"], **kw)
    return n.where("op != 'S'").withColumn("_moved", moved).groupBy("database_name", "service", "source").agg(
        F.count("*").alias("changes"), F.count_if(F.col("op") == "D").alias("deletes"), F.countDistinct("row_key").alias("keys"),
        F.sum(F.greatest("_moved", F.lit(0.0))).alias("increase"), F.sum(F.greatest(-F.col("_moved"), F.lit(0.0))).alias("decrease"))
