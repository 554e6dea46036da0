"""Compares two accounts of what every replica of a dataset holds, without building a copy per replica.

An account is a set of changes, each with the log position from which replicas have it.
Per key, what either account says is constant between two positions at which the key
changed. Such a stretch is compared once, and replicas add up the stretches they lie in.
A hot key has at most one stretch per distinct position of its dataset's replicas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.changes import snapshot_rows
from ferry.operators.states import REPLICA

_KEY = ["database_name", "row_key"]


def _count_below(cuts: str, value: Column) -> Column:
    return F.size(F.filter(cuts, lambda p: p < value))


class ReplicaCuts:
    """The sorted distinct log positions of each dataset's replicas."""

    def __init__(self, positions: DataFrame):
        self.positions = positions
        self.cuts = positions.where("position is not null").groupBy("database_name").agg(
            F.sort_array(F.collect_set("position")).alias("_cuts"))

    def number(self, rows: DataFrame, **at: Column) -> DataFrame:
        """Adds the index of the first position at or above each column; ``_k``, their count, where it is null or above all.

        Positions are few and go to every task, so that no task gets all rows of a dataset.
        """
        rows = rows.join(F.broadcast(self.cuts), "database_name")
        for name, value in at.items():
            rows = rows.withColumn(name, F.when(value.isNull(), F.size("_cuts")).otherwise(_count_below("_cuts", value)))
        return rows.withColumn("_k", F.size("_cuts")).drop("_cuts")

    def totals(self, stretches: DataFrame, names: list[str]) -> DataFrame:
        """Every replica with the sums of the columns over the stretches (``_from`` up to ``_to``) that hold its position."""
        sums = stretches.groupBy("database_name", "_from", "_to").agg(*[F.sum(n).alias(n) for n in names])
        own = self.positions.join(self.cuts, "database_name", "left").withColumn("_at", F.array_position("_cuts", F.col("position")) - 1)
        found = own.join(sums, "database_name").where("_from <= _at and _at < _to").groupBy(*REPLICA).agg(*[F.sum(n).alias(n) for n in names])
        return self.positions.join(found, REPLICA, "left").select(
            *REPLICA, "position", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])


def compare_replicas(cuts: ReplicaCuts, snapshots: DataFrame, one: DataFrame, other: DataFrame) -> DataFrame:
    """Per replica: ``differing_keys`` of the two accounts, and the ``rows`` it holds by the other one.

    Both accounts are clean changes above the snapshot, with ``at``, the least position that has them.
    """
    image = F.struct("lsn", "ingested_at", "op", "value", "props")
    sides = [c.select(*_KEY, "at", F.lit(i).alias("side"), image.alias("i")) for i, c in enumerate((one, other))]
    ch = cuts.number(reduce(DataFrame.unionByName, sides), _from=F.col("at")).where("_from < _k")
    last = ch.groupBy(*_KEY, "_from", "_k").agg(*[F.max(F.when(F.col("side") == i, F.col("i"))).alias(n) for i, n in enumerate("ab")])
    order = Window.partitionBy(*_KEY).orderBy("_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    run = last.select(*_KEY, "_from", F.coalesce(F.lead("_from").over(order), F.col("_k")).alias("_to"), *[F.max(n).over(so_far).alias(n) for n in "ab"])
    base = snapshot_rows(snapshots)
    start = base.select(*_KEY, F.struct("lsn", F.lit(None).cast("timestamp_ntz").alias("ingested_at"), F.lit("U").alias("op"), "value", "props").alias("s"))
    run = run.join(start, _KEY, "left")
    a, b = (F.coalesce(n, "s") for n in "ab")
    a_live, b_live, s_live = (F.coalesce(x["op"] == "U", F.lit(False)) for x in (a, b, F.col("s")))
    same = ~a_live | (a["value"].eqNullSafe(b["value"]) & a["props"].eqNullSafe(b["props"]))
    stretches = run.select("database_name", "_from", "_to", ((a_live != b_live) | ~same).cast("int").alias("differing_keys"),
                           (b_live.cast("int") - s_live.cast("int")).alias("grown"))
    sizes = base.groupBy("database_name").agg(F.count("*").alias("_rows"))
    found = cuts.totals(stretches, ["differing_keys", "grown"]).join(sizes, "database_name", "left")
    return found.select(*REPLICA, "position", "differing_keys", (F.coalesce("_rows", F.lit(0)) + F.col("grown")).alias("rows"))
