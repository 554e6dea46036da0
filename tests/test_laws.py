"""Laws the jobs promise: split-independence, reruns, approximation bounds, held-out accuracy."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ferry.operators import states as st
from ferry.operators import volume
from ferry.operators.changes import valid_changes
from ferry.operators.models import delay_examples
from ferry.plans import changes, models, replication, states
from ferry.plans.store import new_workspace
from ferry.sources import load_tables


@pytest.fixture(scope="module")
def catalog(spark, sf):
    return load_tables(spark, sf)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sliced_neighbours_equal_whole_key_windows(spark, catalog):
    # Tiny slices force every key, the hot one included, across many slices.
    ch = valid_changes(catalog.change_log, catalog.datasets)
    seq = st.change_sequence(catalog.snapshots, ch, catalog.datasets)
    _same(st.scd2_history(seq, rows_per_slice=25), st.scd2_history(seq))
    _same(st.net_change_summary(seq, rows_per_slice=25), st.net_change_summary(seq))


def test_current_versions_equal_current_state(spark, sf):
    cur = states.scd2_history(spark, sf).where("is_current").select("database_name", "row_key", "value", "props")
    _same(cur, changes.apply_change_log(spark, sf).drop("lsn"))


def test_point_in_time_after_last_commit_is_current(spark, sf):
    _same(changes.point_in_time_state(spark, sf, datetime(2026, 3, 20)), changes.apply_change_log(spark, sf))


def test_ship_cycle_rerun_ships_nothing_more(spark, sf):
    ws = new_workspace(spark, "test-ship")
    first = replication.ship_log_cycle(spark, sf, workspace=ws).collect()
    w = replication.Workspace(spark, sf, ws, "test-ship")
    bh1, rh1 = w.table("backup_history").count(), w.table("restore_history").count()
    replication.ship_log_cycle(spark, sf, workspace=ws).collect()
    w = replication.Workspace(spark, sf, ws, "test-ship")
    assert (w.table("backup_history").count(), w.table("restore_history").count()) == (bh1, rh1)
    flags = w.table("secondaries").groupBy("database_name").agg(F.count_if("is_current_standby").alias("n"))
    chosen = {r.database_name for r in first if r.chosen is not None}
    assert all(r.n == 1 for r in flags.collect() if r.database_name in chosen)


def test_cut_twice_gives_empty_segments(spark, sf):
    ws = new_workspace(spark, "test-cut")
    replication.cut_log_segments(spark, sf, workspace=ws).collect()
    again = replication.cut_log_segments(spark, sf, workspace=ws).collect()
    assert all(r.row_count == 0 and r.first_lsn is None for r in again)
    with pytest.raises(ValueError):
        replication.cut_log_segments(spark, sf, kind="tm")


def test_merge_twice_changes_nothing(spark, sf):
    ws = new_workspace(spark, "test-merge")
    states.merge_changes_into_table(spark, sf, workspace=ws)
    c = load_tables(spark, sf)
    ch = valid_changes(c.change_log, c.datasets)
    after = replication.Workspace(spark, sf, ws, "m").store.read("merged")
    batch = ch.where(F.col("commit_time") >= F.lit(datetime(2026, 3, 11)).cast("timestamp_ntz"))
    again = st.merge_changes(after, batch)
    assert again.where(F.col("action").isin("inserted", "deleted")).count() == 0
    _same(again.where("_live").select("database_name", "row_key", "value", "props"),
          after.select("database_name", "row_key", "value", "props"))


def test_default_cleanup_never_drops_pending_and_any_rule_reaches_further(spark, sf):
    a = {r.database_name: r for r in replication.cleanup_history(spark, sf).collect()}
    b = {r.database_name: r for r in replication.cleanup_history_any_rule(spark, sf).collect()}
    assert all(r.pending_rows_removed == 0 for r in a.values())
    for k, r in a.items():
        if r.cutoff is not None:
            assert b[k].cutoff >= r.cutoff


def test_retention_removals_shrink_as_days_grow(spark, sf):
    rows = replication.retention_what_if(spark, sf).collect()
    by = {}
    for r in rows:
        by.setdefault((r.database_name, r.rule), []).append((r.days_old, r.backup_rows_removed))
    for v in by.values():
        removed = [n for _, n in sorted(v)]
        assert removed == sorted(removed, reverse=True)


def test_distinct_keys_estimate_within_bounds(spark, sf, catalog):
    est = {r.database_name: r for r in changes.distinct_keys_approx(spark, sf).collect()}
    ch = valid_changes(catalog.change_log, catalog.datasets)
    for r in ch.groupBy("database_name").agg(F.countDistinct("row_key").alias("n")).collect():
        e = est[r.database_name].est_keys
        assert e == r.n if r.n < 1000 else abs(e - r.n) <= 0.02 * r.n
        assert e <= est[r.database_name].changes


def test_heavy_hitters_cover_every_key_over_one_percent(spark, sf, catalog):
    got = {(r.database_name, r.row_key): r.est_share for r in changes.heavy_hitter_keys_approx(spark, sf).collect()}
    ch = valid_changes(catalog.change_log, catalog.datasets)
    tot = ch.groupBy("database_name").count().withColumnRenamed("count", "t")
    share = ch.groupBy("database_name", "row_key").count().join(tot, "database_name").select(
        "database_name", "row_key", (F.col("count") / F.col("t")).alias("s"))
    for r in share.collect():
        k = (r.database_name, r.row_key)
        if r.s >= 0.01:
            assert k in got and abs(got[k] - r.s) <= 0.001
        if r.s < 0.009:
            assert k not in got


def test_forecast_within_thirty_percent_on_held_out_day(spark, sf, catalog):
    f = models.change_volume_forecast(spark, sf)
    day = valid_changes(catalog.change_log, catalog.datasets).where(
        (F.col("commit_time") >= "2026-03-11") & (F.col("commit_time") < "2026-03-12"))
    act = day.groupBy("database_name", F.date_trunc("hour", "commit_time").cast("timestamp_ntz").alias("hour_start")).count()
    j = f.join(act, ["database_name", "hour_start"], "full").na.fill(0)
    for r in j.groupBy("database_name").agg(F.sum(F.abs(F.col("forecast") - F.col("count"))).alias("err"),
                                            F.sum("count").alias("tot")).collect():
        if r.tot >= 240:
            assert r.err <= 0.3 * r.tot


def test_delay_model_beats_replica_median(spark, sf, catalog):
    p = models.restore_delay_model(spark, sf)
    ex = delay_examples(catalog.backup_history, catalog.restore_history)
    train, test = ex.where(F.col("backup_time") < "2026-03-10"), ex.where(F.col("backup_time") >= "2026-03-10")
    med = train.groupBy("database_name", "server_instance").agg(F.median("delay_s").alias("m"))
    overall = train.agg(F.median("delay_s")).first()[0]
    t = test.join(med, ["database_name", "server_instance"], "left").join(
        p, ["database_name", "server_instance", "backup_set_id"], "left")
    r = t.agg(F.avg(F.abs(F.col("predicted_s") - F.col("delay_s"))).alias("mae"),
              F.avg(F.abs(F.coalesce("m", F.lit(overall)) - F.col("delay_s"))).alias("base"),
              F.count("predicted_s").alias("n"), F.count("*").alias("all")).first()
    assert r.n == r.all and r.mae < r.base


def test_initialize_makes_second_name_standby(spark, sf):
    rows = replication.initialize_replication(spark, sf).collect()
    per = {}
    for r in rows:
        per.setdefault(r.database_name, []).append(r)
    for reps in per.values():
        names = sorted(r.server_instance for r in reps)
        want = names[1] if len(names) > 1 else names[0]
        assert [r.server_instance for r in reps if r.is_current_standby] == [want]
        assert all(r.backup_rows == 1 and r.restore_rows == 1 for r in reps)


def test_estimated_keys_never_exceed_changes(spark):
    rows = spark.range(800_000).select((F.col("id") % 8).cast("string").alias("database_name"), F.col("id").cast("string").alias("row_key"))
    found = volume.distinct_keys_approx(rows).collect()
    assert len(found) == 8 and all(0.98 * r.changes <= r.est_keys <= r.changes for r in found)
