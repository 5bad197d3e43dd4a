"""Which stored model each meter forecasts with."""

from datetime import datetime, timedelta

import numpy as np

from meterpulse.operators import models as MD
from meterpulse.operators.series import clean_full_history
from meterpulse.plans import models
from meterpulse.plans import settings as R
from meterpulse.plans.common import hourly, prepared
from meterpulse.sources.tables import Tables

SCHEMA = ("artifact_id long, meter_id long, registry_version int, train_date timestamp, "
          "model_order string, ar array<double>, ma array<double>, seasonal_ar array<double>, "
          "sigma2 double, version_id string")
AS_OF = datetime(2025, 1, 6)
ORDER = "SARIMA(1, 0, 0)x(1, 1, 0, 24)"


def art(aid, meter, version, days_before, ar=(0.1,), sar=(0.2,), sigma2=1.0, order=ORDER):
    return (aid, meter, version, AS_OF - timedelta(days=days_before), order,
            list(ar) if ar is not None else None, [], list(sar) if sar is not None else None,
            sigma2, "v")


def test_model_choice(spark):
    rows = [
        # meter 1: newest registered version is loadable
        art(1, 1, 1, 14), art(2, 1, 2, 7),
        # meter 2: newest registered version has no coefficients; newest loadable run wins
        art(3, 2, 1, 21), art(4, 2, 2, 14, ar=None), art(5, 2, None, 10), art(6, 2, None, 3,
                                                                           sigma2=float("nan")),
        # meter 3: coefficient lengths disagree with the order label; nothing loadable
        art(7, 3, 1, 7, ar=(0.1, 0.2)),
        # meter 4: the only loadable artifact is older than the 20 most recent
        *[art(100 + k, 4, None, k + 1, sar=None) for k in range(20)], art(200, 4, None, 30),
        # meter 5: trained after the run time, so ignored
        art(300, 5, 1, -1),
    ]
    got = {r.meter_id: r for r in
           MD.latest_model(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()}
    assert (got[1].artifact_id, got[1].source) == (2, "registry")
    assert (got[2].artifact_id, got[2].source) == (5, "runs")
    assert set(got) == {1, 2}


def test_registry_versions_follow_the_stored_maximum(spark):
    new = spark.createDataFrame([(1, "a"), (2, "b")], "meter_id long, model_order string")
    stored = spark.createDataFrame([(1, 3), (1, None), (1, 5), (3, 1)],
                                   "meter_id long, registry_version int")
    got = {r.meter_id: r.registry_version
           for r in MD.register_versions(new, stored).collect()}
    assert got == {1: 6, 2: 1}


def test_newest_model_must_beat_the_one_before(spark):
    arts = spark.createDataFrame([
        *(art(10 * meter + k, meter, None, 7 * k) for meter in (1, 2, 3) for k in (3, 2, 1)),
        art(40, 4, None, 7), art(41, 4, None, 1, ar=None), art(42, 4, None, -1),  # one loadable, one from after the run
        art(50, 5, None, 7), art(51, 5, None, 7)], SCHEMA)  # trained at the same time: the larger id is the newer
    points = spark.createDataFrame(
        [(1, 1.0, 2.0, 1.5), (1, 1.0, 1.0, 1.25), (2, 1.0, 1.5, 1.5), (5, 1.0, 1.0, 3.0)],
        "meter_id long, actual double, champion double, challenger double")
    rows = MD.choose_model(MD.newest_models(arts, AS_OF), points).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 12, 11, 2, 0.5, 0.375, 11), (2, 22, 21, 1, 0.5, 0.5, 22), (3, 32, 31, 0, None, None, 31),
        (4, None, 40, 0, None, None, 40), (5, 50, 51, 1, 0.0, 2.0, 50)]


def test_promotion_scores_equal_single_forecasts(spark, small_dir):
    origin = R.REPLAY_LAST_RUN
    found = models.model_promotion(spark, small_dir, first_origin=origin, last_origin=origin).toPandas()
    assert (found["n_points"] > 0).any()
    artifacts = MD.with_order(Tables(spark, small_dir).model_artifacts)
    series = prepared(spark, small_dir, origin)
    actual = clean_full_history(hourly(spark, small_dir)).where("NOT filled").select("meter_id", "hour", "kwh").toPandas()
    scored = actual
    for role in ("champion", "challenger"):
        ids = [int(x) for x in found[f"{role}_id"].dropna()]
        forecast = MD.sarima_forecast(series, artifacts.where(artifacts.artifact_id.isin(ids)))
        forecast = forecast.select("meter_id", "hour", forecast.predicted.alias(role)).toPandas()
        scored = scored.merge(forecast, on=["meter_id", "hour"])
    for row in found[found["n_points"] > 0].itertuples():
        mine = scored[scored["meter_id"] == row.meter_id]
        assert len(mine) == row.n_points
        assert np.isclose((mine["kwh"] - mine["champion"]).abs().mean(), row.mae_champion)
        assert np.isclose((mine["kwh"] - mine["challenger"]).abs().mean(), row.mae_challenger)
