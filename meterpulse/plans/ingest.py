"""Ingest queries: landed messages to bronze, quarantine, silver and gold, and ingest health."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.functions import constants as C
from meterpulse.operators import medallion as M
from meterpulse.operators import series as S
from meterpulse.plans import settings as R
from meterpulse.plans.common import hourly, job_root
from meterpulse.plans.common import MEDALLION_CTES_SQL, with_sql
from meterpulse.session import new_workspace
from meterpulse.sources.store import ParquetTable
from meterpulse.sources.tables import Tables
from meterpulse.streaming.ingest import (
    GOLD_KEY, GOLD_SCHEMA, QUARANTINE_SCHEMA, IngestTables, load_days, refresh_gold, run_ingest_stream)
from meterpulse.streaming.state import run_state_stream


def bronze_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landed telemetry into the bronze table (partitioned by day) and read it back."""
    t = Tables(spark, data_dir)
    tables = run_ingest_stream(spark, data_dir, t.tariff_tiers, job_root(spark, root, "bronze"))
    return tables.bronze.read().select(*M.BRONZE_COLUMNS)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write subscribed messages with non-numeric payloads to the quarantine table."""
    t = Tables(spark, data_dir)
    table = ParquetTable(spark, f"{new_workspace(spark, 'quarantine')}/quarantine",
                         QUARANTINE_SCHEMA, ("day",))
    table.insert_new(M.quarantine(t.telemetry).withColumn("day", F.to_date("received_at")),
                     ["msg_id"])
    return table.read().select(*M.QUARANTINE_COLUMNS)


def silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated cumulative reading per meter, tier and reading time, in kWh."""
    t = Tables(spark, data_dir)
    return M.medallion(t.telemetry, t.tariff_tiers)["silver"].select(*M.SILVER_COLUMNS)


def silver_upsert_stream(spark: SparkSession, data_dir: str, root: str | None = None
                         ) -> DataFrame:
    """Stream telemetry into bronze and an upserted silver table; return silver."""
    t = Tables(spark, data_dir)
    tables = run_ingest_stream(spark, data_dir, t.tariff_tiers, job_root(spark, root, "silver"))
    return tables.silver.read().select(*M.SILVER_COLUMNS)


def gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly consumption and closing counter per meter and tier."""
    t = Tables(spark, data_dir)
    return M.medallion(t.telemetry, t.tariff_tiers)["gold"].select(*M.GOLD_COLUMNS)


def hourly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly consumption per meter over its tiers, for the whole history."""
    return hourly(spark, data_dir)


def _refreshed_gold(spark: SparkSession, bronze_rows: DataFrame, tariffs: DataFrame,
                    gold: ParquetTable, first_run: datetime, last_run: datetime) -> ParquetTable:
    """Gold after every hourly refresh up to ``last_run``.

    An empty gold table is first backfilled: the refreshes before the last
    one are replayed from the bronze log in one pass. The last refresh then
    runs as the hourly job does, rewriting only its lookback hours.
    """
    if not gold.recover().has_data():
        before = last_run - timedelta(hours=1)
        backfill = M.gold_after_refreshes(bronze_rows, tariffs, first_run, before)
        gold.overwrite(backfill.withColumn("day", F.to_date("hour")))
    run_hour = last_run.replace(minute=0, second=0, microsecond=0)
    silver_now = M.silver_as_of(bronze_rows, tariffs, last_run)
    refresh_gold(gold, silver_now, run_hour, C.GOLD_LOOKBACK_HOURS)
    return gold


def gold_refresh(spark: SparkSession, data_dir: str, first_run: datetime = R.FIRST_REFRESH,
                 last_run: datetime = R.LAST_REFRESH) -> DataFrame:
    """Gold table after the hourly refreshes with a three-hour lookback."""
    t = Tables(spark, data_dir)
    gold = ParquetTable(spark, f"{new_workspace(spark, 'gold')}/gold", GOLD_SCHEMA, ("day",))
    bronze_rows = M.bronze(t.telemetry)
    _refreshed_gold(spark, bronze_rows, t.tariff_tiers, gold, first_run, last_run)
    return gold.read().select(*M.GOLD_COLUMNS)


def gold_backfill(spark: SparkSession, data_dir: str, first_run: datetime = R.FIRST_REFRESH,
                  last_run: datetime = R.LAST_REFRESH, root: str | None = None) -> DataFrame:
    """Correct the stored gold table where refreshes missed late readings; return the corrections.

    With a fixed ``root`` the table stored there is corrected, so a second run returns no rows.
    """
    t = Tables(spark, data_dir)
    gold = ParquetTable(spark, f"{job_root(spark, root, 'backfill')}/gold", GOLD_SCHEMA, ("day",))
    if not gold.recover().has_data():
        _refreshed_gold(spark, M.bronze(t.telemetry), t.tariff_tiers, gold, first_run, last_run)
    found = M.gold_corrections(gold.read(), M.medallion(t.telemetry, t.tariff_tiers)["gold"])
    corrections = ParquetTable(spark, f"{new_workspace(spark, 'corrections')}/corrections", found.schema)
    corrections.append(found)
    gold.upsert(corrections.read().withColumn("day", F.to_date("hour")), GOLD_KEY)
    return corrections.read()


def live_meter_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream telemetry into the table of each meter's latest state per metric; return the table."""
    return run_state_stream(spark, data_dir, job_root(spark, root, "state")).read()


def late_readings(spark: SparkSession, data_dir: str, first_run: datetime = R.FIRST_REFRESH,
                  last_run: datetime = R.LAST_REFRESH) -> DataFrame:
    """Readings whose first arrival missed the last gold refresh of their hour."""
    t = Tables(spark, data_dir)
    bronze_rows = M.bronze(t.telemetry, tasks=M.tasks_for(t.telemetry))
    return M.late_readings(bronze_rows, t.tariff_tiers, first_run, last_run)


def stream_hourly_gold(spark: SparkSession, data_dir: str, root: str | None = None
                       ) -> DataFrame:
    """Stream telemetry into silver and a gold table revised per micro-batch."""
    t = Tables(spark, data_dir)
    tables = run_ingest_stream(spark, data_dir, t.tariff_tiers,
                               job_root(spark, root, "stream-gold"), with_gold=True)
    return tables.gold.read().select(*M.GOLD_COLUMNS)


def meter_ingest_job(spark: SparkSession, data_dir: str, first_run: datetime = R.FIRST_REFRESH,
                     last_run: datetime = R.LAST_REFRESH, root: str | None = None) -> DataFrame:
    """The whole ingest: stream to bronze, quarantine and silver, then the hourly gold refresh.

    With a fixed ``root`` each call continues the stream from its checkpoint
    and runs the refresh of ``last_run`` on the stored gold table.
    """
    t = Tables(spark, data_dir)
    tables: IngestTables = run_ingest_stream(spark, data_dir, t.tariff_tiers,
                                             job_root(spark, root, "ingest"))
    bronze_rows = tables.bronze.read()
    _refreshed_gold(spark, bronze_rows, t.tariff_tiers, tables.gold, first_run, last_run)
    return tables.gold.read().select(*M.GOLD_COLUMNS)


def daily_ingest_log(spark: SparkSession, data_dir: str, first_day: date | None = None, last_day: date | None = None,
                     root: str | None = None) -> DataFrame:
    """Load the messages that arrived from ``first_day`` to ``last_day`` (all by default) and return the log.

    With a fixed ``root`` the tables and the log there grow from run to run; a repeated day changes nothing.
    """
    t = Tables(spark, data_dir)
    landed = t.telemetry.where(F.col("received_at").isNotNull())
    if first_day is not None:
        landed = landed.where(F.col("received_at") >= F.lit(first_day).cast("timestamp"))
    if last_day is not None:
        landed = landed.where(F.col("received_at") < F.lit(last_day + timedelta(days=1)).cast("timestamp"))
    return load_days(spark, landed, t.tariff_tiers, job_root(spark, root, "daily")).read()


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ingest health per meter: rows, messages, subscriptions, quarantine, lateness."""
    return M.ingest_quality(Tables(spark, data_dir).telemetry)


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings where a tier counter went down from the reading before it."""
    t = Tables(spark, data_dir)
    return M.counter_regressions(M.medallion(t.telemetry, t.tariff_tiers)["silver"])


def daily_tier_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consumption per meter and tariff tier."""
    t = Tables(spark, data_dir)
    return S.daily_tier_consumption(M.medallion(t.telemetry, t.tariff_tiers)["gold"])


def fleet_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting meters, total and mean consumption per hour."""
    return S.fleet_hourly_load(hourly(spark, data_dir))


def approx_fleet_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of meter consumption per hour."""
    return S.approx_fleet_load_quantiles(hourly(spark, data_dir))


def meter_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with data per meter and day, from its first to its last day."""
    return S.meter_completeness_daily(hourly(spark, data_dir))


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive missing hours inside each meter's history."""
    return S.outage_periods(hourly(spark, data_dir))



def tariff_colour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly consumption per meter, day colour and period, and its share of the month."""
    t = Tables(spark, data_dir)
    return S.tariff_colour_share(M.medallion(t.telemetry, t.tariff_tiers)["gold"])

# -- reference SQL (DuckDB), checked against the queries by the tests ------------------

DAILY_INGEST_LOG_SQL = with_sql(MEDALLION_CTES_SQL, """
landed AS (
  SELECT CAST(t.received_at AS DATE) AS run_day, t.msg_id, count(*) AS copies,
         bool_or(v.msg_id IS NOT NULL) AS subscribed, bool_or(v.value IS NOT NULL) AS numeric
  FROM tel t LEFT JOIN (SELECT msg_id, any_value(value) AS value FROM valued GROUP BY 1) v ON t.msg_id = v.msg_id
  WHERE t.received_at IS NOT NULL GROUP BY 1, 2),
counts AS (
  SELECT run_day, CAST(sum(copies) AS BIGINT) AS rows_read, count(*) AS messages,
         count(*) FILTER (WHERE numeric) AS stored, count(*) FILTER (WHERE subscribed AND NOT numeric) AS quarantined,
         count(*) FILTER (WHERE NOT subscribed) AS ignored
  FROM landed GROUP BY 1),
arrivals AS (SELECT DISTINCT meter_id, tier_num, ts, day AS run_day FROM readings),
ranked AS (
  SELECT run_day, row_number() OVER (PARTITION BY meter_id, tier_num, ts ORDER BY run_day) AS nth FROM arrivals),
revised AS (
  SELECT run_day, count(*) FILTER (WHERE nth = 1) AS silver_new, count(*) FILTER (WHERE nth > 1) AS silver_revised
  FROM ranked GROUP BY 1)""") + """
SELECT run_day, rows_read, messages, stored, quarantined, ignored,
       coalesce(silver_new, 0) AS silver_new, coalesce(silver_revised, 0) AS silver_revised
FROM counts LEFT JOIN revised USING (run_day)"""

BRONZE_SQL = with_sql(MEDALLION_CTES_SQL) + """
SELECT msg_id, meter_id, ts, received_at, metric, value, day FROM bronze"""

QUARANTINE_SQL = with_sql(MEDALLION_CTES_SQL) + """
SELECT DISTINCT ON (msg_id) msg_id, meter_id, ts, received_at, topic, payload
FROM valued WHERE value IS NULL"""

SILVER_SQL = with_sql(MEDALLION_CTES_SQL) + """
SELECT * FROM silver"""

GOLD_SQL = with_sql(MEDALLION_CTES_SQL) + """
SELECT * FROM gold"""

HOURLY_TOTAL_SQL = with_sql(MEDALLION_CTES_SQL) + """
SELECT * FROM hourly"""

REFRESHED_CTES_SQL = """
on_time AS (
  SELECT * FROM readings
  WHERE hour >= TIMESTAMP '2024-11-04 01:00:00' - INTERVAL 3 HOUR
    AND received_at <= least(hour + INTERVAL 3 HOUR, TIMESTAMP '2025-01-06 00:00:00')
                       + INTERVAL 5 MINUTE),
silver_seen AS (
  SELECT * FROM on_time
  QUALIFY row_number() OVER (PARTITION BY meter_id, tier_num, ts
                             ORDER BY received_at DESC, msg_id DESC) = 1),
refreshed AS (
  SELECT meter_id, hour, tariff_colour, period, tier_num,
         max(energy_kwh) - min(energy_kwh) AS consumption_kwh, max(energy_kwh) AS cumulative_kwh
  FROM silver_seen GROUP BY ALL)"""

GOLD_AFTER_REFRESHES_SQL = with_sql(MEDALLION_CTES_SQL, REFRESHED_CTES_SQL) + """
SELECT * FROM refreshed"""

GOLD_BACKFILL_SQL = with_sql(MEDALLION_CTES_SQL, REFRESHED_CTES_SQL) + """
SELECT g.meter_id, g.hour, g.tariff_colour, g.period, g.tier_num,
       r.consumption_kwh AS old_consumption_kwh, g.consumption_kwh,
       r.cumulative_kwh AS old_cumulative_kwh, g.cumulative_kwh
FROM gold g LEFT JOIN refreshed r USING (meter_id, hour, tier_num)
WHERE r.meter_id IS NULL OR abs(g.consumption_kwh - r.consumption_kwh) > 0.000001
   OR abs(g.cumulative_kwh - r.cumulative_kwh) > 0.000001"""

LIVE_METER_STATE_SQL = with_sql(MEDALLION_CTES_SQL) + """
SELECT meter_id, replace(replace(topic, 'linky/sensor/lixee_zlinky_tic_', ''), '/state', '') AS metric,
       ts, received_at, msg_id, txt AS state, value
FROM valued WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, metric
                           ORDER BY ts DESC, received_at DESC, msg_id DESC) = 1"""

LATE_READINGS_SQL = with_sql(MEDALLION_CTES_SQL, """
arrivals AS (SELECT meter_id, tier_num, ts, min(received_at) AS first_arrival
             FROM readings GROUP BY ALL)""") + """
SELECT s.meter_id, s.tier_num, s.ts, a.first_arrival AS received_at,
       date_diff('microsecond', s.ts, a.first_arrival) / 60000000.0 AS delay_minutes, s.energy_kwh
FROM silver s JOIN arrivals a USING (meter_id, tier_num, ts)
WHERE date_trunc('hour', s.ts) < TIMESTAMP '2025-01-05 21:00:00'
  AND a.first_arrival > date_trunc('hour', s.ts) + INTERVAL 3 HOUR + INTERVAL 5 MINUTE"""

INGEST_QUALITY_SQL = with_sql(MEDALLION_CTES_SQL, """
copies AS (
  SELECT *, count(*) OVER (PARTITION BY msg_id) AS n_copies,
         row_number() OVER (PARTITION BY msg_id) AS rn
  FROM tel),
flags AS (
  SELECT meter_id, CAST(received_at AS DATE) AS day, n_copies, ts, received_at,
         regexp_full_match(topic, 'linky/sensor/[^/]*/state') AS sub,
         trim(payload, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS txt
  FROM copies WHERE rn = 1)""") + """
SELECT meter_id, day, sum(n_copies) AS n_rows, count(*) AS n_messages,
       count(*) FILTER (WHERE sub) AS subscribed,
       count(*) FILTER (WHERE sub AND NOT coalesce(
           regexp_full_match(txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(txt AS DOUBLE)), false)) AS quarantined,
       count(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts
FROM flags GROUP BY ALL"""

COUNTER_REGRESSIONS_SQL = with_sql(MEDALLION_CTES_SQL, """
prev AS (
  SELECT meter_id, tier_num, ts, energy_kwh,
         lag(ts) OVER (PARTITION BY meter_id, tier_num ORDER BY ts) AS prev_ts,
         lag(energy_kwh) OVER (PARTITION BY meter_id, tier_num ORDER BY ts) AS prev_kwh
  FROM silver)""") + """
SELECT *, prev_kwh - energy_kwh AS drop_kwh FROM prev WHERE energy_kwh < prev_kwh"""

DAILY_TIER_CONSUMPTION_SQL = with_sql(MEDALLION_CTES_SQL) + """
SELECT meter_id, CAST(hour AS DATE) AS day, tariff_colour, period, tier_num,
       sum(consumption_kwh) AS kwh, count(*) AS hours
FROM gold GROUP BY ALL"""

FLEET_HOURLY_LOAD_SQL = with_sql(MEDALLION_CTES_SQL) + """
SELECT hour, count(*) AS meters, sum(kwh) AS total_kwh, sum(kwh) / count(*) AS mean_kwh
FROM hourly GROUP BY hour"""

METER_COMPLETENESS_DAILY_SQL = with_sql(MEDALLION_CTES_SQL, """
per_day AS (SELECT meter_id, CAST(hour AS DATE) AS day, count(*) AS n FROM hourly GROUP BY ALL),
span AS (SELECT meter_id, min(day) AS lo, max(day) AS hi FROM per_day GROUP BY 1),
days AS (SELECT meter_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
         FROM span)""") + """
SELECT d.meter_id, d.day, CAST(coalesce(p.n, 0) AS INTEGER) AS hours_present
FROM days d LEFT JOIN per_day p USING (meter_id, day)"""

OUTAGE_PERIODS_SQL = with_sql(MEDALLION_CTES_SQL, """
nxt AS (SELECT meter_id, hour, lead(hour) OVER (PARTITION BY meter_id ORDER BY hour) AS next_hour
        FROM hourly)""") + """
SELECT meter_id, hour + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', hour, next_hour) - 1 AS INTEGER) AS hours
FROM nxt WHERE date_diff('hour', hour, next_hour) > 1"""

TARIFF_COLOUR_SHARE_SQL = with_sql(MEDALLION_CTES_SQL, """
monthly AS (
  SELECT meter_id, CAST(date_trunc('month', hour) AS DATE) AS month, tariff_colour, period,
         sum(consumption_kwh) AS kwh, count(*) AS hours
  FROM gold GROUP BY ALL)""") + """
SELECT *, CASE WHEN sum(kwh) OVER (PARTITION BY meter_id, month) <> 0
               THEN 100.0 * kwh / sum(kwh) OVER (PARTITION BY meter_id, month) END AS share_pct
FROM monthly"""
