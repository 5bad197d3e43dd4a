"""Forecast lookups as the forecast service and dashboard serve them, for every meter."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterpulse.functions.expressions import finite_or_null

VALUE_COLUMNS = ["predicted", "lower", "upper"]


def _sanitised(stored: DataFrame) -> DataFrame:
    """NaN and infinity become NULL; negative values are kept."""
    return stored.select("meter_id", "hour", *[finite_or_null(c).alias(c) for c in VALUE_COLUMNS])


def _day_start(day: date):
    return F.to_timestamp(F.lit(day.isoformat()))


def forecast_for_days(stored: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Stored rows with hours on the ``n_days`` UTC days from ``first_day``, sanitised.

    One range filter covers all requested days; a day without rows simply
    contributes none. The stored table has one row per meter and hour.
    """
    start = _day_start(first_day)
    end = _day_start(first_day + timedelta(days=n_days)) - F.expr("INTERVAL 1 SECOND")
    return _sanitised(stored.where((F.col("hour") >= start) & (F.col("hour") <= end)))


def forecast_for_day(stored: DataFrame, day: date) -> DataFrame:
    return forecast_for_days(stored, day, 1)


def multi_day_forecast(stored: DataFrame, first_day: date, n_days: int = 3) -> DataFrame:
    return forecast_for_days(stored, first_day, n_days)


def day_documents(stored: DataFrame) -> DataFrame:
    """One JSON document per meter and day: the date and its ordered predictions.

    NULL values are written as ``null``, not omitted.
    """
    rows = _sanitised(stored).withColumn("day", F.to_date("hour"))
    entry = F.struct("hour", *VALUE_COLUMNS)
    per_day = rows.groupBy("meter_id", "day").agg(F.array_sort(F.collect_list(entry)).alias("e"))
    preds = F.transform("e", lambda x: F.struct(
        F.date_format(x["hour"], "yyyy-MM-dd'T'HH:mm:ss").alias("hour"),
        x["predicted"].alias("predicted"), x["lower"].alias("lower"), x["upper"].alias("upper")))
    doc = F.to_json(F.struct(F.date_format("day", "yyyy-MM-dd").alias("date"),
                             preds.alias("predictions")), {"ignoreNullFields": "false"})
    return per_day.select("meter_id", "day", F.size("e").cast("int").alias("n_predictions"),
                          doc.alias("doc"))


def missing_days(stored: DataFrame, first_day: date, n_days: int = 3) -> DataFrame:
    """Requested days without any stored row, per meter that has stored rows.

    Each meter is paired with the requested days by exploding a short literal
    sequence (no join); present days are then removed with an anti-join.
    """
    meters = stored.select("meter_id").distinct()
    wanted = meters.withColumn("day", F.explode(F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=n_days - 1)))))
    present = (stored.where((F.col("hour") >= _day_start(first_day))
                            & (F.col("hour") < _day_start(first_day + timedelta(days=n_days))))
               .select("meter_id", F.to_date("hour").alias("day")).distinct())
    return wanted.join(present, ["meter_id", "day"], "left_anti")


def forecast_kpis(rows: DataFrame) -> DataFrame:
    """Total, peak and trough of predicted consumption per meter, skipping NULLs."""
    return rows.groupBy("meter_id").agg(
        F.coalesce(F.sum("predicted"), F.lit(0.0)).alias("total_kwh"),
        F.max("predicted").alias("peak_kwh"), F.min("predicted").alias("trough_kwh"),
        F.count(F.lit(1)).alias("n_hours"))


def forecast_detail(rows: DataFrame) -> DataFrame:
    """Rows in hour order per meter, with a short label such as ``Mon 06 00:00``."""
    return ordered(rows.select("meter_id", "hour", F.date_format("hour", "EEE dd HH:mm").alias("label"),
                               *VALUE_COLUMNS))


def ordered(rows: DataFrame) -> DataFrame:
    return rows.orderBy("meter_id", "hour")
