"""Series queries: the 21-day training window and its cleaning, and whole-history cleaning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.operators import series as S
from meterpulse.plans import settings as R
from meterpulse.plans.common import hourly, prepared, window_hourly
from meterpulse.plans.common import MEDALLION_CTES_SQL, series_ctes_sql, with_sql


def _window(spark, data_dir, as_of):
    return S.trailing_window(window_hourly(spark, data_dir, as_of), as_of).select(
        "meter_id", "hour", "kwh")


def hourly_grid(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Every hour of each meter's 21-day window, NULL where no data."""
    return S.hourly_grid(_window(spark, data_dir, as_of))


def interpolate_missing_hours(spark: SparkSession, data_dir: str,
                              as_of: datetime = R.AS_OF) -> DataFrame:
    """The window's gaps filled linearly, then floored at zero."""
    return S.interpolate_missing_hours(_window(spark, data_dir, as_of))


def gap_count(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Grid hours and missing hours per meter in the 21-day window."""
    return S.gap_count(S.hourly_grid(_window(spark, data_dir, as_of)))


def iqr_fence(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Quartiles and upper outlier fence of each meter's filled window."""
    return S.fence_summary(S.interpolate_missing_hours(_window(spark, data_dir, as_of)))


def prepare_series(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """The cleaned 21-day hourly series per meter."""
    return prepared(spark, data_dir, as_of)


def clean_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap fill, floor and outlier cap over each meter's whole history."""
    return S.clean_full_history(hourly(spark, data_dir))


def approx_iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fence from approximate quartiles of each meter's whole filled history."""
    filled = S.interpolate_missing_hours(hourly(spark, data_dir).select("meter_id", "hour", "kwh"))
    return S.fence_summary(filled, approx_accuracy=10_000)


def chronological_split(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Each prepared series split into its first 70% (train) and the rest (test)."""
    return S.chronological_split(prepared(spark, data_dir, as_of)).select(
        "meter_id", "hour", F.col("pos").cast("int").alias("pos"), "kwh", "split")


def series_summary(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Count, mean, standard deviations and range of each prepared series."""
    return S.series_summary(prepared(spark, data_dir, as_of))


def top_consumers(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """The 20 meters with the largest consumption over the 21-day window."""
    return S.top_consumers(prepared(spark, data_dir, as_of))



def daily_load_profile(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Each meter's mean cleaned consumption per hour of the day over the 21-day window."""
    return S.daily_load_profile(prepared(spark, data_dir, as_of))

# -- reference SQL (DuckDB), checked against the queries by the tests ------------------

_WINDOW_SQL = with_sql(MEDALLION_CTES_SQL, series_ctes_sql())

HOURLY_GRID_SQL = _WINDOW_SQL + "\nSELECT meter_id, hour, kwh FROM grid"

INTERPOLATE_MISSING_HOURS_SQL = _WINDOW_SQL + "\nSELECT meter_id, hour, kwh, filled FROM floored"

GAP_COUNT_SQL = _WINDOW_SQL + """
SELECT meter_id, count(*) AS n_hours, count(*) FILTER (WHERE kwh IS NULL) AS n_missing,
       100.0 * count(*) FILTER (WHERE kwh IS NULL) / count(*) AS missing_pct
FROM grid GROUP BY meter_id"""

IQR_FENCE_SQL = _WINDOW_SQL + """
SELECT meter_id, any_value(q1) AS q1, any_value(q3) AS q3,
       any_value(q3 + 3.0 * (q3 - q1)) AS cap,
       count(*) FILTER (WHERE kwh > q3 + 3.0 * (q3 - q1)) AS n_capped
FROM fenced GROUP BY meter_id"""

PREPARE_SERIES_SQL = _WINDOW_SQL + "\nSELECT meter_id, hour, kwh FROM capped"

CLEAN_FULL_HISTORY_SQL = (with_sql(MEDALLION_CTES_SQL, series_ctes_sql(windowed=False))
                          + "\nSELECT meter_id, hour, kwh, filled FROM capped")

CHRONOLOGICAL_SPLIT_SQL = _WINDOW_SQL + """
SELECT meter_id, hour, CAST(pos AS INTEGER) AS pos, kwh,
       CASE WHEN pos <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY hour) AS pos,
             count(*) OVER (PARTITION BY meter_id) AS n FROM capped)"""

SERIES_SUMMARY_SQL = _WINDOW_SQL + """
SELECT meter_id, count(*) AS n_points, avg(kwh) AS mean_kwh, stddev_pop(kwh) AS std_pop,
       stddev_samp(kwh) AS std_samp, min(kwh) AS min_kwh, max(kwh) AS max_kwh
FROM capped GROUP BY meter_id"""

TOP_CONSUMERS_SQL = _WINDOW_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_kwh DESC, meter_id) AS INTEGER) AS rank,
       meter_id, total_kwh
FROM (SELECT meter_id, sum(kwh) AS total_kwh FROM capped GROUP BY meter_id)
ORDER BY total_kwh DESC, meter_id LIMIT 20"""

DAILY_LOAD_PROFILE_SQL = _WINDOW_SQL + """
SELECT meter_id, CAST(hour(hour) AS INTEGER) AS hour_of_day, count(*) AS n_days,
       avg(kwh) AS mean_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh
FROM capped GROUP BY ALL"""
