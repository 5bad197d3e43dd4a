"""Hand-worked cases for boundaries that generated tables rarely hit."""

from datetime import datetime, timedelta, timezone

import math

import pytest
from pyspark.sql import functions as F

from meterpulse.functions.expressions import (
    clip_non_negative, finite_or_null, is_subscribed, payload_value, topic_to_metric)
from meterpulse.operators import evaluation as E
from meterpulse.operators import medallion as M
from meterpulse.operators import models as MD
from meterpulse.operators import series as S

UTC = timezone.utc
T0 = datetime(2025, 1, 1, tzinfo=UTC)


def hours(n):
    return T0 + timedelta(hours=n)


def test_topic_to_metric_keeps_foreign_prefix(spark):
    df = spark.createDataFrame([("linky/sensor/lixee_zlinky_tic_tier1/state",),
                                ("linky/sensor/other/state",)], "topic string")
    got = [r[0] for r in df.select(topic_to_metric("topic")).collect()]
    assert got == ["tier1", "linky/sensor/other"]


def test_subscription_is_exact_and_case_sensitive(spark):
    # Topics are made up for the test, covering each way a topic can miss the pattern.
    topics = ["linky/sensor/x/state", "linky/sensor//state", "Linky/sensor/x/state",
              "linky/sensor/x/state/", "linky/sensor/a/b/state", "linky/sensor/x/attributes",
              "linky/sensor/x/state\n", None]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    got = [r[0] for r in df.select(is_subscribed("topic")).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_payload_numbers(spark):
    # Payload texts are made up for the test: numbers, padded numbers and bridge status words.
    cases = [("123", 123.0), (" 42 ", 42.0), ("7\n", 7.0), ("5.0", 5.0), ("-1", -1.0),
             ("1e3", 1000.0), ("+.5", 0.5), ("", None), ("NaN", None), ("inf", None),
             ("unavailable", None), ("unknown", None), ("1e400", None), ("12abc", None),
             ("0x10", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "payload string")
    got = [r[0] for r in df.select(payload_value("payload")).collect()]
    assert got == [v for _, v in cases]


def test_finite_then_floor(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (-1.0,), (2.0,)],
                               "x double")
    got = [r[0] for r in df.select(clip_non_negative(finite_or_null("x"))).collect()]
    assert got == [None, None, None, 0.0, 2.0]


def test_hourly_consumption_is_max_minus_min(spark):
    rows = [(1, T0.replace(hour=10, minute=5), 100.0), (1, T0.replace(hour=10, minute=55), 100.75),
            (1, T0.replace(hour=11, minute=5), 101.0), (1, T0.replace(hour=11, minute=55), 101.5),
            (1, T0.replace(hour=12, minute=30), 102.0)]
    silver = (spark.createDataFrame(rows, "meter_id long, ts timestamp, energy_kwh double")
              .withColumn("tier_num", F.lit(1)).withColumn("tariff_colour", F.lit("BLUE"))
              .withColumn("period", F.lit("HP")))
    got = M.gold_hourly(silver).orderBy("hour").collect()
    assert [r.consumption_kwh for r in got] == [0.75, 0.5, 0.0]
    assert [r.cumulative_kwh for r in got] == [100.75, 101.5, 102.0]


def test_fill_then_floor(spark):
    df = spark.createDataFrame([(1, hours(0), 1.0), (1, hours(3), 4.0), (1, hours(4), -2.0),
                                (1, hours(6), 2.0)], "meter_id long, hour timestamp, kwh double")
    got = S.interpolate_missing_hours(df).orderBy("hour").collect()
    assert [r.kwh for r in got] == [1.0, 2.0, 3.0, 4.0, 0.0, 0.0, 2.0]
    assert sum(r.filled for r in got) == 3
    gaps = S.gap_count(S.hourly_grid(df)).first()
    assert (gaps.n_hours, gaps.n_missing) == (7, 3)


def test_iqr_fence(spark):
    df = spark.createDataFrame([(1, hours(i), v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, 100.0])],
                               "meter_id long, hour timestamp, kwh double")
    f = S.fence_summary(df).first()
    assert (f.q1, f.q3, f.cap, f.n_capped) == (2.25, 4.75, 12.25, 1)
    capped = S.cap_outliers(df).agg(F.max("kwh")).first()[0]
    assert capped == 12.25


@pytest.mark.parametrize("n,train", [(504, 352), (90, 62)])
def test_split_uses_double_ratio(spark, n, train):
    df = spark.createDataFrame([(1, hours(i), float(i)) for i in range(n)],
                               "meter_id long, hour timestamp, kwh double")
    split = S.chronological_split(df).groupBy("split").count().collect()
    assert dict((r[0], r[1]) for r in split) == {"train": train, "test": n - train}


def test_error_metrics(spark):
    rows = [(1, T0, hours(i + 1), float(a), float(p), float(lo), float(hi), "m")
            for i, (a, p, lo, hi) in enumerate(
                [(1, 1.5, 1, 2), (2, 1, 0.5, 1.5), (0, 0.5, 0.25, 1), (4, 4, 3, 5)])]
    df = spark.createDataFrame(rows, "meter_id long, forecast_date timestamp, hour timestamp, "
                                     "actual double, predicted double, lower double, upper double, "
                                     "model_order string")
    m = E.error_metrics(df, ["meter_id", "forecast_date"]).first()
    assert math.isclose(m.mae, 0.5) and math.isclose(m.mse, 0.375)
    assert math.isclose(m.rmse, 0.612372, rel_tol=1e-6)
    assert math.isclose(m.mape, 33.333333, rel_tol=1e-6)
    assert math.isclose(m.coverage_80, 50.0) and m.n_points == 4


def test_replace_keeps_six_hours_and_scores_five(spark):
    vintages = [(1, hours(f), hours(f + h), 1.0, 0.5, 1.5, "m", hours(f))
                for f in (0, 6) for h in range(72)]
    hist = spark.createDataFrame(vintages, "meter_id long, forecast_date timestamp, "
                                 "hour timestamp, predicted double, lower double, upper double, "
                                 "model_order string, written_at timestamp")
    stored = E.stored_forecast(hist)
    assert stored.count() == 78
    first = stored.where(F.col("forecast_date") == hours(0))
    assert first.count() == 6
    actual = spark.createDataFrame([(1, hours(i), 1.0) for i in range(100)],
                                   "meter_id long, hour timestamp, kwh double")
    scored = E.error_metrics(E.vintage_vs_actual(first, actual), ["meter_id", "forecast_date"])
    assert scored.first().n_points == 5


def test_select_best_model(spark):
    rows = [(1, 1, "a", 10.0, "ok"), (1, 2, "b", float("nan"), "ok"), (1, 3, "c", 8.0, "ok"),
            (1, 4, "d", 8.0, "ok"), (1, 5, "e", None, "failed"),
            (2, 1, "a", float("nan"), "ok"), (2, 2, "b", None, "failed")]
    df = spark.createDataFrame(rows, "meter_id long, candidate_idx int, model_order string, "
                                     "aic double, status string")
    got = {r.meter_id: r for r in MD.select_best_model(df).collect()}
    assert (got[1].best_idx, got[1].status) == (3, "ok")
    assert (got[2].best_idx, got[2].model_order, got[2].status) == (None, None, "no_model")


def test_zero_coefficients_repeat_last_day(spark):
    n = 24 * 10
    series = spark.createDataFrame([(1, hours(i), float(i % 24) + i / 1000.0) for i in range(n)],
                                   "meter_id long, hour timestamp, kwh double")
    model = spark.createDataFrame(
        [(1, 7, "SARIMA(1, 0, 0)x(1, 1, 0, 24)", [0.0], [], [0.0], 1.0)],
        "meter_id long, artifact_id long, model_order string, ar array<double>, "
        "ma array<double>, seasonal_ar array<double>, sigma2 double")
    fc = MD.sarima_forecast(series, model).orderBy("step").collect()
    last_day = [float(i % 24) + i / 1000.0 for i in range(n - 24, n)]
    assert [r.predicted for r in fc[:24]] == pytest.approx(last_day)
    assert [r.predicted for r in fc[48:]] == pytest.approx(last_day)
    half = [(r.upper - r.predicted) for r in fc]
    assert half[0] == pytest.approx(1.281552, rel=1e-6)
    assert half[30] == pytest.approx(1.812388, rel=1e-6)
    assert half[71] == pytest.approx(2.219712, rel=1e-6)
    assert fc[0].hour == hours(n).replace(tzinfo=None)
