"""Maximum likelihood fits against the dense Gaussian density, on simulated series."""

import numpy as np
import pytest

from meterpulse.operators import likelihood
from meterpulse.plans import models


def test_query_covers_every_meter(spark, small_dir):
    from pyspark.sql import functions as F

    hours = F.timestamp_seconds(F.lit(1_735_000_000 // 3600 * 3600) + F.col("id") * 3600)
    made = spark.range(80).select(F.lit(1).alias("meter_id"), hours.alias("hour"), (F.col("id") % 24).cast("double").alias("kwh"))
    short = spark.range(79).select(F.lit(2).alias("meter_id"), hours.alias("hour"), F.rand(1).alias("kwh"))
    found = {r.meter_id: r for r in likelihood.moving_average_fit(made.union(short)).collect()}
    assert (found[1].n_used, found[1].ar, found[2].n_used, found[2].loglik) == (6, None, 5, None)
    rows = models.moving_average_fit(spark, small_dir).collect()
    fitted = [r for r in rows if r.loglik is not None]  # a meter that never consumed has no fit
    assert fitted and all(r.aic == 12 - 2 * r.loglik and r.n_used > 6 for r in fitted)
