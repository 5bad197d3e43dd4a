"""Queries kept up to date by stateful streams: outage alerts and power demand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterpulse.plans import settings as R
from meterpulse.plans.common import MEDALLION_CTES_SQL, job_root, with_sql
from meterpulse.streaming.demand import run_demand_stream, with_late_rows
from meterpulse.streaming.outages import alerts_until, run_alert_stream


def outage_alerts(spark: SparkSession, data_dir: str, until: datetime = R.AS_OF, root: str | None = None) -> DataFrame:
    """Stream the landed messages into the alert table; return all alerts up to ``until``.

    A meter is silent while its newest reading time is three hours or more in the past.
    """
    return alerts_until(*run_alert_stream(spark, data_dir, job_root(spark, root, "alerts")), until)


def live_power_demand(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream apparent power into hourly demand per meter, with readings over three hours late only counted."""
    demand, late = run_demand_stream(spark, data_dir, job_root(spark, root, "demand"))
    return with_late_rows(demand.read(), late.read())


# -- reference SQL (DuckDB), checked against the queries by the tests ------------------

OUTAGE_ALERTS_SQL = with_sql(MEDALLION_CTES_SQL, """
seen AS (
  SELECT meter_id, received_at AS arrived, max(ts) AS ts FROM bronze WHERE ts IS NOT NULL GROUP BY 1, 2),
newest AS (
  SELECT meter_id, arrived, max(ts) OVER (PARTITION BY meter_id ORDER BY arrived) AS n,
         coalesce(lead(arrived) OVER (PARTITION BY meter_id ORDER BY arrived), TIMESTAMP '9999-01-01') AS next_arrived
  FROM seen),
spans AS (  -- each arrival begins a span that may be silent from some moment on
  SELECT meter_id, arrived AS alert_at, n, n + INTERVAL 3 HOUR <= arrived AS silent FROM newest
  UNION ALL
  SELECT meter_id, n + INTERVAL 3 HOUR, n, true FROM newest
  WHERE n + INTERVAL 3 HOUR > arrived AND n + INTERVAL 3 HOUR < next_arrived),
changes AS (
  SELECT *, coalesce(lag(silent) OVER (PARTITION BY meter_id ORDER BY alert_at), false) AS before FROM spans)""") + """
SELECT meter_id, alert_at, CASE WHEN silent THEN 'silent' ELSE 'back' END AS alert, n AS last_ts
FROM changes WHERE silent <> before AND alert_at <= TIMESTAMP '2025-01-06 00:00:00'"""

LIVE_POWER_DEMAND_SQL = with_sql(MEDALLION_CTES_SQL, """
power AS (
  SELECT *, date_trunc('hour', ts) AS hour, received_at > ts + INTERVAL 3 HOUR AS late
  FROM bronze WHERE metric = 'papp' AND ts IS NOT NULL),
timely AS (
  SELECT * FROM power WHERE NOT late
  QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at, msg_id) = 1),
demand AS (
  SELECT meter_id, hour, count(*) AS readings, avg(value) AS mean_va, max(value) AS max_va,
         arg_min(ts, (-value, ts)) AS peak_ts
  FROM timely GROUP BY ALL),
late_counts AS (SELECT meter_id, hour, count(*) AS late_rows FROM power WHERE late GROUP BY ALL)""") + """
SELECT meter_id, hour, coalesce(readings, 0) AS readings, mean_va, max_va, peak_ts, coalesce(late_rows, 0) AS late_rows
FROM demand FULL JOIN late_counts USING (meter_id, hour)"""
