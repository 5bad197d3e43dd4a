"""Forecast lookups as the service returns them, and independence from partitioning."""

import json
from datetime import date, datetime

import pytest

from meterpulse.operators import reports as RP
from meterpulse.plans import series
from tests.helpers import assert_same

STORED = "meter_id long, forecast_date timestamp, hour timestamp, predicted double, " \
         "lower double, upper double, model_order string"


def stored(spark, rows):
    return spark.createDataFrame(
        [(1, datetime(2023, 12, 31), h, p, lo, hi, "m") for h, p, lo, hi in rows], STORED)


def test_day_document_nests_ordered_predictions(spark):
    df = stored(spark, [(datetime(2024, 1, 1, 1), 2.0, 1.5, 2.5),
                        (datetime(2024, 1, 1, 0), 1.5, 1.0, 2.0)])
    doc = RP.day_documents(df).first()
    assert doc.day == date(2024, 1, 1) and doc.n_predictions == 2
    assert json.loads(doc.doc) == {"date": "2024-01-01", "predictions": [
        {"hour": "2024-01-01T00:00:00", "predicted": 1.5, "lower": 1.0, "upper": 2.0},
        {"hour": "2024-01-01T01:00:00", "predicted": 2.0, "lower": 1.5, "upper": 2.5}]}


def test_day_without_data_is_not_found(spark):
    df = stored(spark, [(datetime(2024, 1, 1, 12), 1.5, 1.0, 2.0)])
    assert RP.forecast_for_day(df, date(2099, 1, 1)).count() == 0
    assert RP.forecast_for_day(df, date(2024, 1, 1)).count() == 1


def test_prediction_without_bounds_keeps_nulls(spark):
    df = stored(spark, [(datetime(2024, 1, 1, 0), 1.0, None, None),
                        (datetime(2024, 1, 1, 1), float("nan"), 0.5, float("inf"))])
    rows = RP.forecast_for_day(df, date(2024, 1, 1)).orderBy("hour").collect()
    assert [(r.predicted, r.lower, r.upper) for r in rows] == [(1.0, None, None),
                                                               (None, 0.5, None)]
    doc = json.loads(RP.day_documents(df).first().doc)
    assert doc["predictions"][0] == {"hour": "2024-01-01T00:00:00", "predicted": 1.0,
                                     "lower": None, "upper": None}


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = series.prepare_series(spark, odd_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = series.prepare_series(spark, odd_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(one, seven)
