"""Shared inputs of the named queries: hourly totals and prepared series."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterpulse.functions import constants as C
from meterpulse.operators import medallion as M
from meterpulse.operators import series as S
from meterpulse.session import new_workspace
from meterpulse.sources.tables import Tables


def job_root(spark: SparkSession, root: str | None, job: str) -> str:
    """Where a job keeps its tables: ``root`` if given, else a new folder for this run.

    Point a deployed job at a fixed ``root`` so that its tables and stream
    checkpoints persist and accumulate from run to run.
    """
    return root.rstrip("/") if root else new_workspace(spark, job)


def hourly(spark: SparkSession, data_dir: str, first: datetime | None = None,
           last: datetime | None = None) -> DataFrame:
    """Hourly totals per meter from the landed telemetry, optionally for a range of hours."""
    t = Tables(spark, data_dir)
    return M.hourly_from_telemetry(t.telemetry, t.tariff_tiers, first, last)


def window_hourly(spark: SparkSession, data_dir: str, as_of: datetime,
                  days: int = C.HISTORY_DAYS) -> DataFrame:
    """Hourly totals of the trailing window only; the scan skips older data."""
    return hourly(spark, data_dir, as_of - timedelta(days=days), as_of)


def prepared(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """The cleaned 21-day series per meter as of ``as_of``."""
    return S.prepare_series(window_hourly(spark, data_dir, as_of), as_of)


# -- reference SQL --------------------------------------------------------------
# DuckDB SQL over the input tables registered as views under their own names,
# used by the tests to check the Spark queries. Times are converted to naive
# UTC timestamps first. Each constant is a WITH-list that query SQL builds on.

AS_OF_SQL = "TIMESTAMP '2025-01-06 00:00:00'"

MEDALLION_CTES_SQL = r"""
tel AS (
  SELECT msg_id, meter_id, ts AT TIME ZONE 'UTC' AS ts,
         received_at AT TIME ZONE 'UTC' AS received_at, topic, payload
  FROM telemetry),
subscribed AS (
  SELECT *, trim(payload, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS txt
  FROM tel WHERE regexp_full_match(topic, 'linky/sensor/[^/]*/state')),
valued AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(txt AS DOUBLE)) THEN TRY_CAST(txt AS DOUBLE) END AS value
  FROM subscribed),
bronze AS (
  SELECT DISTINCT ON (msg_id) msg_id, meter_id, ts, received_at,
         replace(replace(topic, 'linky/sensor/lixee_zlinky_tic_', ''), '/state', '') AS metric,
         value, CAST(received_at AS DATE) AS day
  FROM valued WHERE value IS NOT NULL),
readings AS (
  SELECT b.*, t.tariff_colour, t.period, t.tier_num, b.value * t.kwh_per_unit AS energy_kwh,
         date_trunc('hour', b.ts) AS hour
  FROM bronze b JOIN tariff_tiers t ON b.metric = t.metric WHERE b.ts IS NOT NULL),
silver AS (
  SELECT meter_id, ts, tariff_colour, period, tier_num, energy_kwh, received_at, msg_id
  FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, tier_num, ts
                             ORDER BY received_at DESC, msg_id DESC) = 1),
gold AS (
  SELECT meter_id, date_trunc('hour', ts) AS hour, tariff_colour, period, tier_num,
         max(energy_kwh) - min(energy_kwh) AS consumption_kwh, max(energy_kwh) AS cumulative_kwh
  FROM silver GROUP BY ALL),
hourly AS (
  SELECT meter_id, hour, sum(consumption_kwh) AS kwh FROM gold GROUP BY ALL)"""


def series_ctes_sql(source: str = "hourly", windowed: bool = True, as_of: str = AS_OF_SQL) -> str:
    """Grid, gap fill, floor and cap of ``source`` rows, as WITH-list entries."""
    where = (f"AND hour >= {as_of} - INTERVAL 21 DAY AND hour <= {as_of}" if windowed else "")
    return f"""
win AS (SELECT meter_id, hour, kwh FROM {source} WHERE kwh IS NOT NULL {where}),
bounds AS (SELECT meter_id, min(hour) AS lo, max(hour) AS hi FROM win GROUP BY 1),
grid AS (
  SELECT g.meter_id, g.hour, w.kwh
  FROM (SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds) g
  LEFT JOIN win w ON w.meter_id = g.meter_id AND w.hour = g.hour),
neighbours AS (
  SELECT *,
    last_value(CASE WHEN kwh IS NOT NULL THEN hour END IGNORE NULLS) OVER (
      PARTITION BY meter_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h0,
    last_value(kwh IGNORE NULLS) OVER (
      PARTITION BY meter_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
    first_value(CASE WHEN kwh IS NOT NULL THEN hour END IGNORE NULLS) OVER (
      PARTITION BY meter_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS h1,
    first_value(kwh IGNORE NULLS) OVER (
      PARTITION BY meter_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
  FROM grid),
filled AS (
  SELECT meter_id, hour, kwh IS NULL AS filled,
    CASE WHEN kwh IS NOT NULL THEN kwh
         ELSE v0 + (v1 - v0) * date_diff('hour', h0, hour) / date_diff('hour', h0, h1) END AS raw
  FROM neighbours),
floored AS (
  SELECT meter_id, hour, filled, CASE WHEN raw < 0 THEN 0.0 ELSE raw END AS kwh FROM filled),
fenced AS (
  SELECT *, quantile_cont(kwh, 0.25) OVER (PARTITION BY meter_id) AS q1,
            quantile_cont(kwh, 0.75) OVER (PARTITION BY meter_id) AS q3
  FROM floored),
capped AS (
  SELECT meter_id, hour, filled, least(kwh, q3 + 3.0 * (q3 - q1)) AS kwh FROM fenced)"""


def with_sql(*ctes: str) -> str:
    """Join WITH-list entries into one WITH clause."""
    return "WITH " + ",".join(ctes)
