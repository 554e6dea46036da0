import pytest

from ferry.plans import reference_sql, reports
from tests.support import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["recent_shipments_report", "recent_shipments_by_id"])
def test_report_matches_sql(spark, data_dir, scale, name):
    root = str(data_dir / scale)
    df = getattr(reports, name)(spark, root)
    assert df.count() == 10
    assert_same(df, reference_sql(name), root)


def test_by_id_report_counts_every_stored_copy(spark):
    # Made-up history: one log recorded for three replicas, restored on two.
    bh = spark.createDataFrame(
        [("db", f"r{i}", 7, "x", "2024-01-01 00:00:00") for i in range(3)],
        "database_name string, server_instance string, backup_set_id long, location string, backup_time string",
    ).selectExpr("*", "to_timestamp_ntz(backup_time) as bt").drop("backup_time").withColumnRenamed("bt", "backup_time")
    rh = spark.createDataFrame(
        [("db", "r0", 7, None), ("db", "r1", 7, None)],
        "database_name string, server_instance string, backup_set_id long, restore_time timestamp_ntz",
    )
    from ferry.operators.report import recent_shipments, recent_shipments_by_id

    assert recent_shipments(bh, rh).count() == 2
    assert recent_shipments_by_id(bh, rh).count() == 6
