"""Per-key change sequences without putting a hot key into one task.

Two building blocks, both safe when one key holds a large share of a dataset:

- :func:`with_neighbours` gives every change the previous and the next change of
  the same key. A plain window partitioned by key would sort all of a hot key's
  changes in one task, so each key's lsn axis is cut into slices holding about
  ``rows_per_slice`` changes of the dataset; the window runs per slice, and the
  slice edges are stitched with the last/first change of the neighbouring
  non-empty slice (a small aggregate per slice, combined map-side).

- :func:`states_at_cuts` gives, for a few cut points per dataset (replica
  positions, day ends), how many rows are live and their value total at each
  cut. Changes are assigned to the first cut that includes them; the last
  change per key and cut is a partial aggregation, after which a key has at
  most one row per cut, so the per-key window that follows is tiny however hot
  the key. Live rows and sums follow as per-cut deltas added up per dataset.
  Sums run in decimal so that adding and removing values cancels exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Changes of one dataset per lsn slice; a key's window never spans more.
ROWS_PER_SLICE = 2_000_000
# Exact running sums of doubles.
SUM_TYPE = "decimal(38,12)"

PAYLOAD = ["op", "value", "props"]


def _slice_width(changes: DataFrame, by: list[str], rows_per_slice: int) -> DataFrame:
    span = F.max("lsn") - F.min("lsn") + 1
    width = F.ceil(span.cast("double") * rows_per_slice / F.count("*"))
    return changes.groupBy(*by).agg(F.greatest(F.lit(1), width).cast("bigint").alias("_w"))


def with_neighbours(changes: DataFrame, by: list[str] | None = None, payload: list[str] | None = None,
                    rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Adds structs ``prev`` and ``next``: the neighbouring changes of the same key by lsn.

    ``changes`` has ``by + [row_key, lsn] + payload``; lsn is unique per key.
    Each struct holds ``lsn`` and the payload columns, null at the ends.
    """
    by = by or ["database_name"]
    payload = payload or PAYLOAD
    key = [*by, "row_key"]
    c = changes.join(_slice_width(changes, by, rows_per_slice), by)
    c = c.withColumn("_slice", F.floor(F.col("lsn") / F.col("_w"))).drop("_w")
    rec = F.struct("lsn", *payload)
    w = Window.partitionBy(*key, "_slice").orderBy("lsn")
    c = c.withColumn("prev", F.lag(rec).over(w)).withColumn("next", F.lead(rec).over(w))
    edges = c.groupBy(*key, "_slice").agg(F.min(rec).alias("_first"), F.max(rec).alias("_last"))
    ew = Window.partitionBy(*key).orderBy("_slice")
    edges = edges.select(
        *key, "_slice",
        F.lag("_last").over(ew).alias("_before"),
        F.lead("_first").over(ew).alias("_after"),
    )
    c = c.join(edges, [*key, "_slice"])
    return c.select(
        *[x for x in c.columns if x not in ("prev", "next", "_before", "_after", "_slice")],
        F.coalesce("prev", "_before").alias("prev"),
        F.coalesce("next", "_after").alias("next"),
    )


def _live_value(state: Column) -> tuple[Column, Column, Column]:
    """(live 0/1, non-null value 0/1, value as decimal or 0) of a state struct."""
    live = F.coalesce(state.op == "U", F.lit(False))
    has = live & state.value.isNotNull()
    val = F.when(has, state.value.cast(SUM_TYPE)).otherwise(F.lit(0).cast(SUM_TYPE))
    return live.cast("bigint"), has.cast("bigint"), val


def states_at_cuts(base: DataFrame, changes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Live rows and value totals per dataset at every cut index.

    ``base`` holds the starting rows (``by + [row_key, value]``). ``changes``
    holds ``by + [row_key, lsn, op, value, _cut]`` where ``_cut`` is the index
    of the first cut that includes the change. Returns per ``by`` and ``_cut``
    (every index present in ``changes``, plus -1 for the base) the deltas
    ``d_rows``, ``d_valued``, ``d_sum``; callers add them up to their cuts.
    """
    by = by or ["database_name"]
    key = [*by, "row_key"]
    last = changes.groupBy(*key, "_cut").agg(F.max(F.struct("lsn", "op", "value")).alias("s"))
    w = Window.partitionBy(*key).orderBy("_cut")
    run = last.withColumn("s", F.max("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = run.withColumn("p", F.lag("s").over(w))
    b = base.select(*key, F.struct(F.lit(0).cast("bigint").alias("lsn"), F.lit("U").alias("op"),
                                   F.col("value")).alias("b"))
    run = run.join(b, key, "left")
    prev = F.when(F.col("p").isNotNull(), F.col("p")).otherwise(F.col("b"))
    n_live, n_has, n_val = _live_value(F.col("s"))
    p_live, p_has, p_val = _live_value(prev)
    deltas = run.groupBy(*by, "_cut").agg(
        F.sum(n_live - p_live).alias("d_rows"),
        F.sum(n_has - p_has).alias("d_valued"),
        F.sum(n_val - p_val).alias("d_sum"),
    )
    b_live, b_has, b_val = _live_value(F.col("b"))
    start = b.groupBy(*by).agg(
        F.sum(b_live).alias("d_rows"), F.sum(b_has).alias("d_valued"), F.sum(b_val).alias("d_sum"),
    ).withColumn("_cut", F.lit(-1))
    return deltas.unionByName(start)


def totals_at(deltas: DataFrame, cuts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Adds up ``deltas`` to each cut of ``cuts`` (``by + [_cut]``).

    Returns ``cuts`` with ``live_rows`` and ``value_sum`` (null when no live
    row has a value). Both inputs are per-dataset small: a few cuts each.
    """
    by = by or ["database_name"]
    d = deltas.withColumnRenamed("_cut", "_dcut")
    j = cuts.join(d, by, "left").where(F.col("_dcut").isNull() | (F.col("_dcut") <= F.col("_cut")))
    g = j.groupBy(*by, "_cut").agg(
        F.coalesce(F.sum("d_rows"), F.lit(0)).cast("bigint").alias("live_rows"),
        F.coalesce(F.sum("d_valued"), F.lit(0)).alias("_valued"),
        F.sum("d_sum").alias("_sum"),
    )
    out = cuts.join(g, [*by, "_cut"], "left")
    return out.select(
        *cuts.columns,
        F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"),
        F.when(F.col("_valued") > 0, F.col("_sum").cast("double")).alias("value_sum"),
    )
