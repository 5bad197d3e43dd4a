"""The replayed schedule against single runs, on a short period."""

import re
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

FIRST, LAST = datetime(2024, 12, 28, 18, tzinfo=timezone.utc), datetime(2025, 1, 1, 6, tzinfo=timezone.utc)
WEEKS = [datetime(2024, 12, 22, tzinfo=timezone.utc), datetime(2024, 12, 29, tzinfo=timezone.utc)]


def test_short_series_is_not_forecast(spark):
    from meterpulse.operators import models as MD

    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(meter, start + timedelta(hours=i), float(i % 24)) for meter, n in ((1, 49), (2, 50)) for i in range(n)]
    series = spark.createDataFrame(rows, "meter_id long, hour timestamp, kwh double")
    model = spark.createDataFrame([(m, 1, "SARIMA(1, 0, 0)x(1, 1, 0, 24)", [0.1], [], [0.2], 1.0) for m in (1, 2)],
                                  "meter_id long, artifact_id long, model_order string, ar array<double>, ma array<double>, "
                                  "seasonal_ar array<double>, sigma2 double")
    assert {r.meter_id for r in MD.sarima_forecast(series, model).collect()} == {2}
