"""Replays computed for many run times in one job equal the runs computed one by one."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterpulse.plans import forecasts, models
from meterpulse.plans.common import hourly, prepared
from meterpulse.operators import models as MD
from meterpulse.sources.tables import Tables

UTC = timezone.utc
FIRST = datetime(2025, 1, 4, 0, tzinfo=UTC)
LAST = datetime(2025, 1, 4, 18, tzinfo=UTC)


def test_drift_replay_equals_single_runs(spark, small_dir):
    replay = forecasts.drift_replay(spark, small_dir, first_run=FIRST, last_run=LAST).toPandas()
    assert sorted(replay["forecast_date"].unique()) == [
        np.datetime64(FIRST.replace(tzinfo=None) + timedelta(hours=6 * k)) for k in range(4)]
    for k in (0, 3):
        run = FIRST + timedelta(hours=6 * k)
        single = forecasts.drift_test(spark, small_dir, as_of=run).toPandas()
        got = replay[replay.forecast_date == np.datetime64(run.replace(tzinfo=None))]
        merged = got.merge(single, on="meter_id", suffixes=("", "_single"))
        assert len(merged) == len(single) == len(got)
        for col in ("ks_statistic", "ks_pvalue"):
            a, b = merged[col].to_numpy(float), merged[f"{col}_single"].to_numpy(float)
            assert np.allclose(a, b, equal_nan=True, rtol=1e-12, atol=0)
        assert (merged["drift_detected"] == merged["drift_detected_single"]).all()


def test_backtest_origin_equals_single_forecast(spark, small_dir):
    bt = models.backtest_forecasts(spark, small_dir, first_origin=FIRST, last_origin=LAST)
    origin = FIRST + timedelta(hours=6)
    got = bt.where(F.col("origin") == F.lit(origin)).toPandas().set_index("meter_id")
    chosen = MD.latest_model(Tables(spark, small_dir).model_artifacts, origin)
    fc = MD.sarima_forecast(prepared(spark, small_dir, origin), chosen).toPandas()
    actual = hourly(spark, small_dir).toPandas()
    limit = np.datetime64(datetime(2025, 1, 6))
    joined = fc.merge(actual, on=["meter_id", "hour"])
    joined = joined[joined["hour"] <= limit]
    assert set(got.index) == set(joined["meter_id"])
    for meter, rows in joined.groupby("meter_id"):
        e = rows["kwh"] - rows["predicted"]
        assert got.loc[meter, "n_points"] == len(rows)
        assert got.loc[meter, "mae"] == pytest.approx(np.abs(e).mean(), rel=1e-9)
        assert got.loc[meter, "rmse"] == pytest.approx(np.sqrt((e * e).mean()), rel=1e-9)
        assert got.loc[meter, "artifact_id"] == rows["artifact_id"].iloc[0]
