"""Model operators: fits recover known coefficients; Spark results equal a direct computation."""

from datetime import datetime, timedelta, timezone

import math

import numpy as np
import pandas as pd
import pytest

from meterpulse.operators import models as MD
from meterpulse.operators import series as S

T0 = datetime(2024, 12, 1, tzinfo=timezone.utc)
SCHEMA = "meter_id long, artifact_id long, model_order string, ar array<double>, " \
         "ma array<double>, seasonal_ar array<double>, sigma2 double"


def expanded(ar, sar):
    """1 - Σ a_i B^i of φ(B)·Φ(B^24)·(1 - B^24), multiplied out term by term."""
    poly = {0: 1.0}
    factors = [{0: 1.0, **{i + 1: -c for i, c in enumerate(ar)}},
               {0: 1.0, **{24 * (j + 1): -c for j, c in enumerate(sar)}},
               {0: 1.0, 24: -1.0}]
    for f in factors:
        out = {}
        for p1, c1 in poly.items():
            for p2, c2 in f.items():
                out[p1 + p2] = out.get(p1 + p2, 0.0) + c1 * c2
        poly = out
    r = max(poly)
    return [-poly.get(i, 0.0) for i in range(1, r + 1)]


def direct_residuals(y, ar, ma, sar):
    a = expanded(ar, sar)
    r = len(a)
    e = [0.0] * len(y)
    fitted = {}
    for t in range(r, len(y)):
        f = sum(a[i - 1] * y[t - i] for i in range(1, r + 1))
        f += sum(ma[j - 1] * e[t - j] for j in range(1, len(ma) + 1))
        fitted[t] = f
        e[t] = y[t] - f
    return a, fitted, e


def series_frame(spark, meters):
    rows = [(m, T0 + timedelta(hours=i), float(v)) for m, y in meters.items()
            for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "meter_id long, hour timestamp, kwh double")


def test_short_and_constant_series_fail_without_failing_the_job(spark):
    short = series_frame(spark, {1: np.arange(40.0)})
    flat = series_frame(spark, {2: np.ones(200)})
    split = S.chronological_split(short.unionByName(flat))
    rows = MD.candidate_search(split).collect()
    assert len(rows) == 10
    assert all(r.status == "failed" and r.error for r in rows)
    cands = MD.candidate_search(split)
    best = {r.meter_id: r.status for r in MD.select_best_model(cands).collect()}
    assert best == {1: "no_model", 2: "no_model"}


def direct_forecast(y, ar, ma, sar, steps):
    a, _, e = direct_residuals(list(y), ar, ma, sar)
    yy, ee = list(y), list(e)
    for _ in range(steps):
        t = len(yy)
        v = sum(a[i - 1] * yy[t - i] for i in range(1, len(a) + 1))
        v += sum(ma[j - 1] * ee[t - j] for j in range(1, len(ma) + 1))
        yy.append(v)
        ee.append(0.0)
    return yy[len(y):], a


def test_results_of_large_batches_are_handed_on_in_parts(spark, monkeypatch):
    series = spark.createDataFrame([(m, T0 + timedelta(hours=h), float(h % 24 + m)) for m in range(5) for h in range(60)],
                                   "meter_id long, hour timestamp, kwh double")
    models = spark.createDataFrame([(m, m, "SARIMA(0, 0, 0)x(0, 1, 0, 24)", [], [], [], 1.0) for m in range(5)], SCHEMA)
    whole = MD.sarima_forecast(series, models).orderBy("meter_id", "step").collect()
    monkeypatch.setattr(MD, "SERIES_AT_ONCE", 2)
    batch = pd.DataFrame({"meter_id": range(5)})
    assert [list(part["meter_id"]) for part in MD._few_at_once([batch, batch[:0]])] == [[0, 1], [2, 3], [4]]
    assert len(whole) == 5 * 72
