"""Energy queries: monthly bills and the reconciliation of counters with hourly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.operators import energy as EN
from meterpulse.operators import medallion as M
from meterpulse.operators import series as S
from meterpulse.plans.common import MEDALLION_CTES_SQL, with_sql
from meterpulse.sources.tables import Tables


def _valid_readings(t: Tables) -> DataFrame:
    """Silver readings without negative values: one stray -1 would bill the whole counter."""
    return M.medallion(t.telemetry, t.tariff_tiers)["silver"].where(F.col("energy_kwh") >= 0)


def monthly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy cost per meter, without standing charges and taxes."""
    t = Tables(spark, data_dir)
    daily = S.daily_tier_consumption(M.gold_hourly(_valid_readings(t)))
    return EN.monthly_bill(daily, t.tariff_prices)


def energy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy each counter advanced per month against what the hourly totals counted."""
    return EN.energy_reconciliation(_valid_readings(Tables(spark, data_dir)))


# -- reference SQL (DuckDB), checked against the queries by the tests ------------------

VALID_CTES_SQL = """
valid AS (SELECT *, date_trunc('hour', ts) AS hour FROM silver WHERE energy_kwh >= 0),
valid_hours AS (
  SELECT meter_id, tier_num, hour, max(energy_kwh) - min(energy_kwh) AS kwh FROM valid GROUP BY ALL)"""

MONTHLY_BILL_SQL = with_sql(MEDALLION_CTES_SQL, VALID_CTES_SQL, """
days AS (
  SELECT meter_id, tier_num, CAST(hour AS DATE) AS day, sum(kwh) AS kwh FROM valid_hours GROUP BY ALL),
priced AS (
  SELECT d.*, p.price_per_kwh AS price
  FROM days d LEFT JOIN tariff_prices p
    ON p.tier_num = d.tier_num AND d.day BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-01-01')
  QUALIFY row_number() OVER (PARTITION BY d.meter_id, d.tier_num, d.day
                             ORDER BY p.valid_from DESC, p.price_id DESC) = 1)""") + """
SELECT meter_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(kwh) AS kwh,
       sum(kwh * price) AS cost_eur, coalesce(sum(kwh) FILTER (WHERE price IS NULL), 0) AS unpriced_kwh
FROM priced GROUP BY ALL"""

ENERGY_RECONCILIATION_SQL = with_sql(MEDALLION_CTES_SQL, VALID_CTES_SQL, """
tiers AS (
  SELECT meter_id, tier_num, arg_min(energy_kwh, ts) AS first_kwh, min(ts) AS lo, max(ts) AS hi
  FROM valid GROUP BY ALL),
spans AS (
  SELECT *, unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS month
  FROM tiers),
indexes AS (
  SELECT s.meter_id, s.tier_num, s.month,
         arg_max(v.energy_kwh, v.ts) FILTER (WHERE v.ts < s.month + INTERVAL 1 MONTH)
         - coalesce(arg_max(v.energy_kwh, v.ts) FILTER (WHERE v.ts < s.month), any_value(s.first_kwh))
           AS index_kwh
  FROM spans s JOIN valid v USING (meter_id, tier_num) GROUP BY ALL),
counted AS (
  SELECT meter_id, tier_num, date_trunc('month', hour) AS month, sum(kwh) AS kwh
  FROM valid_hours GROUP BY ALL)""") + """
SELECT i.meter_id, i.tier_num, CAST(i.month AS DATE) AS month, i.index_kwh,
       coalesce(c.kwh, 0) AS hourly_kwh,
       CASE WHEN i.index_kwh > 0 THEN 100.0 * coalesce(c.kwh, 0) / i.index_kwh END AS captured_pct
FROM indexes i LEFT JOIN counted c USING (meter_id, tier_num, month)"""
