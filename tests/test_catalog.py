"""Catalog tables of an earlier release, upgraded. The scores are made up for the test."""

import tempfile
import uuid

from meterpulse.sources import catalog

COLUMNS = ("score_id long, meter_id long, forecast_date timestamp, evaluation_date timestamp, horizon_hours int, mae double, "
           "mse double, rmse double, mape double, coverage_80 double, n_points int, model_order string")


def test_upgrade_keeps_rows_and_reaches_other_sessions(spark):
    database = f"scores_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(i, 1, None, None, 72, 0.5, 9.0, float("nan"), None, 80.0, 3, "x") for i in range(4)], COLUMNS)
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    catalog.create_tables(spark, database, location)
    catalog.add_scores(spark, database, rows.where("score_id < 2"))
    before = spark.table(f"{database}.scores").toPandas()
    assert catalog.upgrade_tables(spark, database) == ["scores.mse"]
    other = spark.newSession()
    assert "mse" in other.table(f"{database}.scores").columns and "mse" not in before
    catalog.add_scores(other, database, other.createDataFrame(rows.collect(), COLUMNS))
    catalog.create_tables(spark, database, location)
    assert catalog.upgrade_tables(spark, database) == []
    spark.catalog.refreshTable(f"{database}.scores")
    after = {r.score_id: r for r in spark.table(f"{database}.scores").collect()}
    assert {i: r.mse for i, r in after.items()} == {0: None, 1: None, 2: 9.0, 3: 9.0}
    assert all(r.rmse is None and r.mae == 0.5 for r in after.values())
    assert {t.name for t in spark.catalog.listTables(database)} == {"forecasts", "scores", "drift"}
