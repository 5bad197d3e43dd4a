"""Gap filling and fences against pandas; approximate queries within their error bounds."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from meterpulse.operators import series as S
from meterpulse.plans import ingest, series

T0 = datetime(2024, 12, 1)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fill_floor_and_cap_match_pandas(spark, seed):
    rng = np.random.default_rng(seed)
    frames = []
    for meter in range(3):
        n = 200
        values = rng.normal(0.5, 1.0, n)
        values[rng.integers(0, n, 5)] += 20.0
        keep = rng.random(n) > 0.3
        keep[0] = keep[-1] = True
        hours = [T0 + timedelta(hours=i) for i in range(n)]
        frames.append(pd.DataFrame({"meter_id": meter, "hour": hours, "kwh": values})[keep])
    present = pd.concat(frames)
    got = (S.clean(spark.createDataFrame(present)).toPandas()
           .sort_values(["meter_id", "hour"]).reset_index(drop=True))
    expected = []
    for meter, grp in present.groupby("meter_id"):
        grid = grp.set_index("hour")["kwh"].asfreq("h")
        filled = grid.interpolate(method="linear").clip(lower=0)
        q1, q3 = filled.quantile(0.25), filled.quantile(0.75)
        capped = filled.clip(upper=q3 + 3 * (q3 - q1))
        expected.append(pd.DataFrame({"meter_id": meter, "hour": capped.index,
                                      "kwh": capped.values, "filled": grid.isna().values}))
    expected = pd.concat(expected).reset_index(drop=True)
    assert (got["hour"].values == expected["hour"].values).all()
    assert (got["filled"].values == expected["filled"].values).all()
    np.testing.assert_allclose(got["kwh"].values, expected["kwh"].values, rtol=1e-12, atol=1e-12)


def rank_ok(values, p, got, slack):
    """``got`` is a value whose rank is within ``slack`` of the exact position p·(n - 1)."""
    v = np.sort(np.asarray(values, dtype=float))
    target = p * (len(v) - 1)
    ranks = np.flatnonzero(np.isclose(v, got, rtol=0, atol=1e-12))
    return len(ranks) > 0 and min(abs(r - target) for r in ranks) <= slack


def test_approx_fleet_load_quantiles_within_one_percent(spark, odd_dir):
    exact = ingest.hourly_total(spark, odd_dir).toPandas()
    got = ingest.approx_fleet_load_quantiles(spark, odd_dir).toPandas()
    groups = dict(tuple(exact.groupby("hour")))
    for row in got.itertuples():
        vals = groups[row.hour]["kwh"].values
        assert row.meters == len(vals)
        slack = max(1, 0.01 * len(vals))
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert rank_ok(vals, p, v, slack)


def test_approx_iqr_fence_within_bound(spark, odd_dir):
    filled = S.interpolate_missing_hours(
        ingest.hourly_total(spark, odd_dir).select("meter_id", "hour", "kwh")).toPandas()
    got = series.approx_iqr_fence(spark, odd_dir).toPandas()
    for row in got.itertuples():
        vals = filled.loc[filled.meter_id == row.meter_id, "kwh"].values
        slack = max(1, 0.001 * len(vals))
        assert rank_ok(vals, 0.25, row.q1, slack) and rank_ok(vals, 0.75, row.q3, slack)
        assert row.cap == pytest.approx(row.q3 + 3 * (row.q3 - row.q1))
        assert row.n_capped == int((vals > row.cap).sum())
