"""Forecast-store and drift queries: reruns, replacement, scoring and drift tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.functions import constants as C
from meterpulse.operators import drift as D
from meterpulse.operators import evaluation as E
from meterpulse.operators import models as MD
from meterpulse.operators import series as S
from meterpulse.plans import settings as R
from meterpulse.plans.common import MEDALLION_CTES_SQL, hourly, series_ctes_sql, with_sql
from meterpulse.session import new_workspace
from meterpulse.sources.store import ParquetTable
from meterpulse.sources.tables import Tables

FORECAST_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()), T.StructField("forecast_date", T.TimestampType()),
    T.StructField("hour", T.TimestampType()), T.StructField("predicted", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("model_order", T.StringType()), T.StructField("day", T.DateType())])

HISTORY_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()), T.StructField("forecast_date", T.TimestampType()),
    T.StructField("hour", T.TimestampType()), T.StructField("predicted", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("model_order", T.StringType()), T.StructField("written_at", T.TimestampType()),
    T.StructField("issue_day", T.DateType())])

SCORE_SCHEMA_BEFORE_MSE = T.StructType([
    T.StructField("meter_id", T.LongType()), T.StructField("forecast_date", T.TimestampType()),
    T.StructField("horizon_hours", T.IntegerType()),
    T.StructField("evaluation_date", T.TimestampType()), T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("mape", T.DoubleType()),
    T.StructField("coverage_80", T.DoubleType()), T.StructField("n_points", T.IntegerType()),
    T.StructField("model_order", T.StringType()), T.StructField("vintage_day", T.DateType())])
MSE_FIELD = T.StructField("mse", T.DoubleType())

DRIFT_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()), T.StructField("forecast_date", T.TimestampType()),
    T.StructField("ks_statistic", T.DoubleType()), T.StructField("ks_pvalue", T.DoubleType()),
    T.StructField("drift_detected", T.BooleanType()),
    T.StructField("reference_period", T.StringType()), T.StructField("run_hour", T.StringType())])
DRIFT_COLUMNS = [f.name for f in DRIFT_SCHEMA.fields if f.name != "run_hour"]


# -- stores ----------------------------------------------------------------------

def forecast_store(spark: SparkSession, root: str) -> ParquetTable:
    """Stored forecasts, one row per meter and target hour, partitioned by target day."""
    return ParquetTable(spark, f"{root}/forecasts", FORECAST_SCHEMA, ("day",))


def score_store(spark: SparkSession, root: str) -> ParquetTable:
    """Scores of past vintages; created without ``mse`` if absent, which is then added."""
    table = ParquetTable(spark, f"{root}/scores", SCORE_SCHEMA_BEFORE_MSE, ("vintage_day",))
    table.create_if_absent()
    return table.add_columns([MSE_FIELD])


def drift_store(spark: SparkSession, root: str) -> ParquetTable:
    """Drift rows, one partition per run hour (``yyyyMMddHH``)."""
    return ParquetTable(spark, f"{root}/drift", DRIFT_SCHEMA, ("run_hour",)).create_if_absent()


def history_store(spark: SparkSession, root: str) -> ParquetTable:
    """Every stored vintage, append-only, with the time each row was written."""
    return ParquetTable(spark, f"{root}/forecast_history", HISTORY_SCHEMA, ("issue_day",))


def append_history(store: ParquetTable, vintage: DataFrame) -> None:
    """Append a vintage; a rerun appends again with a later ``written_at``, as reruns do."""
    store.append(vintage.withColumn("written_at", F.current_timestamp())
                 .withColumn("issue_day", F.to_date("forecast_date")))


def write_vintage(store: ParquetTable, vintage: DataFrame) -> None:
    """Store a new vintage: its hours replace those of every older vintage of the meter."""
    store.upsert(vintage.withColumn("day", F.to_date("hour")), ["meter_id", "hour"])


def write_scores(store: ParquetTable, scores: DataFrame) -> None:
    """Upsert scores on (meter, vintage, horizon), storing non-finite metrics as NULL."""
    store.upsert(E.finite_metrics(scores).withColumn("vintage_day", F.to_date("forecast_date")),
                 ["meter_id", "forecast_date", "horizon_hours"])


def write_drift(store: ParquetTable, rows: DataFrame) -> None:
    """Upsert on (meter, run hour). Each run owns a partition, so rows of several runs
    written together replace each run's partition on its own, as separate runs would."""
    store.upsert(rows.withColumn("run_hour", F.date_format("forecast_date", "yyyyMMddHH")),
                 ["meter_id", "forecast_date"])


# -- queries -------------------------------------------------------------------

def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast history with each vintage's last written row per hour."""
    return E.dedup_keep_last(Tables(spark, data_dir).forecast_history)


def forecast_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored forecast table as the sequence of vintage writes leaves it.

    The newest vintage holding each (meter, hour) is computed in one pass and
    written with the same keyed replace that a single vintage write uses.
    """
    store = forecast_store(spark, new_workspace(spark, "forecasts"))
    write_vintage(store, E.stored_forecast(Tables(spark, data_dir).forecast_history))
    return store.read().select(*E.FORECAST_COLUMNS)


def latest_mature_forecast(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF
                           ) -> DataFrame:
    """Per meter, the newest vintage issued at least 72 hours before the run hour."""
    return E.latest_mature_forecast(Tables(spark, data_dir).forecast_history, as_of)


def scored_hours(spark: SparkSession, data_dir: str, history: DataFrame, as_of: datetime,
                 known: DataFrame | None = None, known_from: datetime | None = None
                 ) -> DataFrame:
    """Hourly totals that the latest mature vintages can be scored against.

    The oldest such vintage is one scalar, read from the small per-meter
    aggregate; it bounds the telemetry scan so Parquet skips older data. If
    ``known`` already holds the hourly totals from ``known_from`` on and that
    covers the vintages, it is used instead of a new scan.
    """
    oldest = (E.latest_mature_forecast(history, as_of)
              .agg(F.min("forecast_date").alias("f")).first()["f"])
    if oldest is None:
        return hourly(spark, data_dir, as_of, as_of).limit(0)
    # Collected timestamps are naive in the Python process's local zone.
    oldest_utc = oldest.astimezone(timezone.utc) if oldest.tzinfo is None else oldest
    if known is not None and known_from is not None and oldest_utc >= known_from:
        return known
    return hourly(spark, data_dir, oldest, as_of)


def evaluate_previous_forecast(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF
                               ) -> DataFrame:
    """Errors and interval coverage of each meter's latest mature vintage."""
    history = Tables(spark, data_dir).forecast_history
    return E.evaluate_previous_forecast(history, scored_hours(spark, data_dir, history, as_of),
                                        as_of)


def vintage_hours(spark: SparkSession, data_dir: str, history: DataFrame,
                  horizon: int = C.HORIZON_HOURS) -> DataFrame:
    """Hourly totals over the span the stored vintages can be scored on.

    The first issue time and the last issue time plus the horizon are two
    scalars of the history's aggregate; they bound the telemetry scan.
    """
    span = history.agg(F.min("forecast_date").alias("a"), F.max("forecast_date").alias("b")).first()
    if span["a"] is None:
        return hourly(spark, data_dir).limit(0)
    return hourly(spark, data_dir, span["a"], span["b"] + timedelta(hours=horizon))


def score_all_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and interval coverage of every stored vintage against measured hours."""
    history = Tables(spark, data_dir).forecast_history
    return E.score_all_vintages(history, vintage_hours(spark, data_dir, history))


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet errors and interval coverage by lead time, 1 to 72 hours ahead."""
    history = Tables(spark, data_dir).forecast_history
    return E.accuracy_by_lead_time(history, vintage_hours(spark, data_dir, history))


def performance_replace(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF
                        ) -> DataFrame:
    """Score table after this run: stored scores, then the new evaluation by key."""
    t = Tables(spark, data_dir)
    store = score_store(spark, new_workspace(spark, "scores"))
    write_scores(store, E.latest_scores(t.score_history))
    new = E.evaluate_previous_forecast(
        t.forecast_history, scored_hours(spark, data_dir, t.forecast_history, as_of), as_of)
    write_scores(store, new)
    return store.read().select(*E.PERFORMANCE_COLUMNS)


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's stored forecasts compared with repeating its last day before each vintage."""
    last = E.dedup_keep_last(Tables(spark, data_dir).forecast_history)
    measured = hourly(spark, data_dir)
    series = S.prepare_series(E.vintage_history(measured, last), None, ("meter_id", "as_of"))
    actual = S.clean_full_history(measured).where(~F.col("filled"))
    return E.forecast_skill(last, MD.seasonal_naive_forecast(series, ("meter_id", "as_of")), actual)


def calibrated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's newest forecast with its interval rescaled to hold 80% of past measured hours."""
    history = Tables(spark, data_dir).forecast_history
    return E.calibrated_forecast(history, vintage_hours(spark, data_dir, history))


def forecast_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecast rows with invalid or inconsistent values and the first issue found."""
    return E.forecast_anomalies(Tables(spark, data_dir).forecast_history)


# -- drift -----------------------------------------------------------------------

def drift_samples(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Current cleaned window and previous raw window, tagged, from one scan of 42 days."""
    h = hourly(spark, data_dir, as_of - timedelta(days=2 * C.HISTORY_DAYS), as_of)
    return S.drift_samples(S.with_as_of(h, as_of))


def ks_statistic(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """KS distance between each meter's cleaned current window and raw previous window."""
    dist = D.ks_distance(drift_samples(spark, data_dir, as_of), ["meter_id"])
    return dist.where(F.col("n_previous") > 0).select(
        "meter_id", "n_current", "n_previous", "ks_statistic")


def drift_test(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Exact two-sided KS test per meter; drift when the p-value is below 0.05."""
    return D.drift_test(drift_samples(spark, data_dir, as_of), ["meter_id"])


def _drift_rows(tested: DataFrame, run: F.Column) -> DataFrame:
    return tested.select("meter_id", run.alias("forecast_date"), "ks_statistic", "ks_pvalue",
                         "drift_detected", F.lit(C.DRIFT_REFERENCE_PERIOD).alias("reference_period"))


def drift_upsert(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Drift table after this run, upserted on (meter, run hour)."""
    store = drift_store(spark, new_workspace(spark, "drift"))
    rows = _drift_rows(D.drift_test(drift_samples(spark, data_dir, as_of), ["meter_id"]),
                       F.date_trunc("hour", F.lit(as_of)))
    write_drift(store, rows)
    return store.read().select(*DRIFT_COLUMNS)


def drift_history(hourly_rows: DataFrame, first_run: datetime, last_run: datetime,
                  every_hours: int = C.RUN_EVERY_HOURS) -> DataFrame:
    """Drift test at every run time, all runs in one job keyed by (meter, run)."""
    keys = ("meter_id", "as_of")
    rows = S.replicate_for_runs(hourly_rows, first_run, last_run, every_hours,
                                timedelta(days=2 * C.HISTORY_DAYS))
    tested = D.drift_test(S.drift_samples(rows, keys), list(keys))
    return _drift_rows(tested, F.col("as_of"))


def drift_replay(spark: SparkSession, data_dir: str, first_run: datetime = R.REPLAY_FIRST_RUN,
                 last_run: datetime = R.REPLAY_LAST_RUN) -> DataFrame:
    """Drift table after the six-hourly runs of the last week, each with its own windows.

    The runs are computed together and written with one keyed upsert; each
    run's rows replace that run's partition, exactly as per-run upserts do.
    """
    store = drift_store(spark, new_workspace(spark, "drift-replay"))
    h = hourly(spark, data_dir, first_run - timedelta(days=2 * C.HISTORY_DAYS), last_run)
    write_drift(store, drift_history(h, first_run, last_run))
    return store.read().select(*DRIFT_COLUMNS)


def drift_fleet_share(spark: SparkSession, data_dir: str,
                      first_run: datetime = R.REPLAY_FIRST_RUN,
                      last_run: datetime = R.REPLAY_LAST_RUN) -> DataFrame:
    """Share of the fleet flagged for drift at each six-hour run of the replay."""
    h = hourly(spark, data_dir, first_run - timedelta(days=2 * C.HISTORY_DAYS), last_run)
    rows = drift_history(h, first_run, last_run)
    return (rows.groupBy("forecast_date")
            .agg(F.count(F.lit(1)).alias("meters"),
                 F.count("ks_pvalue").alias("tested"),
                 F.count_if("drift_detected").alias("drifted"))
            .withColumn("drift_pct", F.when(F.col("tested") > 0,
                                             F.lit(100.0) * F.col("drifted") / F.col("tested"))))


# -- reference SQL (DuckDB), checked against the queries by the tests ------------------

FORECAST_CTES_SQL = """
fh AS (
  SELECT meter_id, forecast_date AT TIME ZONE 'UTC' AS forecast_date,
         hour AT TIME ZONE 'UTC' AS hour, predicted, lower, upper, model_order,
         written_at AT TIME ZONE 'UTC' AS written_at
  FROM forecast_history),
last_written AS (
  SELECT * FROM fh
  QUALIFY row_number() OVER (PARTITION BY meter_id, forecast_date, hour
                             ORDER BY written_at DESC, predicted DESC NULLS LAST,
                             lower DESC NULLS LAST, upper DESC NULLS LAST,
                             model_order DESC NULLS LAST) = 1),
stored AS (
  SELECT meter_id, forecast_date, hour, predicted, lower, upper, model_order FROM last_written
  QUALIFY row_number() OVER (PARTITION BY meter_id, hour ORDER BY forecast_date DESC) = 1),
mature AS (
  SELECT meter_id, max(forecast_date) AS forecast_date FROM fh
  WHERE forecast_date <= TIMESTAMP '2025-01-06 00:00:00' - INTERVAL 72 HOUR GROUP BY 1)"""


def _scored_sql(vintages: str) -> str:
    return f"""
joined AS (
  SELECT v.meter_id, v.forecast_date, v.hour, v.model_order,
         CASE WHEN isfinite(h.kwh) THEN h.kwh END AS actual,
         CASE WHEN isfinite(v.predicted) THEN v.predicted END AS predicted,
         CASE WHEN isfinite(v.lower) THEN v.lower END AS lower,
         CASE WHEN isfinite(v.upper) THEN v.upper END AS upper
  FROM {vintages} v JOIN hourly h ON h.meter_id = v.meter_id AND h.hour = v.hour
  WHERE v.hour > v.forecast_date AND v.hour <= v.forecast_date + INTERVAL 72 HOUR)"""


_METRICS_SQL = """
       avg(abs(actual - predicted)) FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL)
         AS mae,
       avg((actual - predicted) * (actual - predicted))
         FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL) AS mse,
       sqrt(avg((actual - predicted) * (actual - predicted))
         FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL)) AS rmse,
       100.0 * avg(abs((actual - predicted) / actual))
         FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL AND actual > 0) AS mape,
       100.0 * avg(CASE WHEN lower <= actual AND actual <= upper THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE actual IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL)
         AS coverage_80,
       CAST(count(*) FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL) AS INTEGER)
         AS n_points"""

DEDUP_KEEP_LAST_SQL = with_sql(FORECAST_CTES_SQL) + "\nSELECT * FROM last_written"

FORECAST_REPLACE_SQL = with_sql(FORECAST_CTES_SQL) + "\nSELECT * FROM stored"

LATEST_MATURE_FORECAST_SQL = with_sql(FORECAST_CTES_SQL) + "\nSELECT * FROM mature"

EVALUATE_PREVIOUS_FORECAST_SQL = with_sql(
    MEDALLION_CTES_SQL, FORECAST_CTES_SQL,
    "vintage AS (SELECT l.* FROM last_written l JOIN mature m USING (meter_id, forecast_date))",
    _scored_sql("vintage")) + f"""
SELECT meter_id, forecast_date, TIMESTAMP '2025-01-06 00:00:00' AS evaluation_date,
       72 AS horizon_hours, {_METRICS_SQL.strip()},
       arg_min(model_order, hour) AS model_order
FROM joined GROUP BY meter_id, forecast_date"""

SCORE_ALL_VINTAGES_SQL = with_sql(
    MEDALLION_CTES_SQL, FORECAST_CTES_SQL, _scored_sql("last_written")) + f"""
SELECT meter_id, forecast_date, {_METRICS_SQL.strip()}, arg_min(model_order, hour) AS model_order
FROM joined GROUP BY meter_id, forecast_date"""

ACCURACY_BY_LEAD_TIME_SQL = with_sql(
    MEDALLION_CTES_SQL, FORECAST_CTES_SQL, _scored_sql("last_written")) + f"""
SELECT lead_hours, CAST(n_points AS BIGINT) AS n_points, mae, rmse, coverage_80 FROM (
  SELECT CAST(date_diff('hour', forecast_date, hour) AS INTEGER) AS lead_hours, {_METRICS_SQL.strip()}
  FROM joined GROUP BY 1) WHERE n_points > 0"""

PERFORMANCE_REPLACE_SQL = with_sql(
    MEDALLION_CTES_SQL, FORECAST_CTES_SQL,
    "vintage AS (SELECT l.* FROM last_written l JOIN mature m USING (meter_id, forecast_date))",
    _scored_sql("vintage"), f"""
new_scores AS (
  SELECT meter_id, forecast_date, 72 AS horizon_hours,
         TIMESTAMP '2025-01-06 00:00:00' AS evaluation_date, {_METRICS_SQL.strip()},
         arg_min(model_order, hour) AS model_order
  FROM joined GROUP BY meter_id, forecast_date),
old_scores AS (
  SELECT meter_id, forecast_date AT TIME ZONE 'UTC' AS forecast_date, horizon_hours,
         evaluation_date AT TIME ZONE 'UTC' AS evaluation_date, mae, mse, rmse, mape,
         coverage_80, n_points, model_order
  FROM score_history
  QUALIFY row_number() OVER (PARTITION BY meter_id, forecast_date, horizon_hours
                             ORDER BY evaluation_date DESC, score_id DESC) = 1),
merged AS (
  SELECT meter_id, forecast_date, horizon_hours, evaluation_date, mae, mse, rmse, mape,
         coverage_80, n_points, model_order FROM old_scores o
  WHERE NOT EXISTS (SELECT 1 FROM new_scores n WHERE n.meter_id = o.meter_id
                    AND n.forecast_date = o.forecast_date AND n.horizon_hours = o.horizon_hours)
  UNION ALL
  SELECT meter_id, forecast_date, horizon_hours, evaluation_date, mae, mse, rmse, mape,
         coverage_80, n_points, model_order FROM new_scores)""") + """
SELECT meter_id, forecast_date, horizon_hours, evaluation_date,
       CASE WHEN isfinite(mae) THEN mae END AS mae, CASE WHEN isfinite(mse) THEN mse END AS mse,
       CASE WHEN isfinite(rmse) THEN rmse END AS rmse,
       CASE WHEN isfinite(mape) THEN mape END AS mape,
       CASE WHEN isfinite(coverage_80) THEN coverage_80 END AS coverage_80,
       n_points, model_order
FROM merged"""

FORECAST_ANOMALIES_SQL = with_sql(FORECAST_CTES_SQL) + """
SELECT meter_id, forecast_date, hour, written_at, predicted, issue FROM (
  SELECT *, CASE
    WHEN NOT isfinite(predicted) THEN 'predicted_not_finite'
    WHEN predicted < 0 THEN 'predicted_negative'
    WHEN lower IS NULL OR upper IS NULL THEN 'bounds_missing'
    WHEN NOT isfinite(lower) OR NOT isfinite(upper) THEN 'bound_not_finite'
    WHEN upper < predicted THEN 'upper_below_predicted'
    WHEN lower > predicted THEN 'lower_above_predicted' END AS issue
  FROM (SELECT DISTINCT * FROM fh)) WHERE issue IS NOT NULL"""

KS_STATISTIC_SQL = with_sql(MEDALLION_CTES_SQL, series_ctes_sql(), """
samples AS (
  SELECT meter_id, round(kwh, 6) AS v, 1 AS a, 0 AS b FROM capped
  UNION ALL
  SELECT meter_id, round(kwh, 6) AS v, 0 AS a, 1 AS b FROM hourly
  WHERE kwh IS NOT NULL AND hour >= TIMESTAMP '2025-01-06 00:00:00' - INTERVAL 42 DAY
    AND hour < TIMESTAMP '2025-01-06 00:00:00' - INTERVAL 21 DAY),
per_value AS (SELECT meter_id, v, sum(a) AS a, sum(b) AS b FROM samples GROUP BY ALL),
steps AS (
  SELECT meter_id, sum(a) OVER (PARTITION BY meter_id) AS n1,
         sum(b) OVER (PARTITION BY meter_id) AS n2,
         sum(a) OVER (PARTITION BY meter_id ORDER BY v
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c1,
         sum(b) OVER (PARTITION BY meter_id ORDER BY v
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c2
  FROM per_value)""") + """
SELECT meter_id, CAST(any_value(n1) AS BIGINT) AS n_current, CAST(any_value(n2) AS BIGINT) AS n_previous,
       max(abs(c1 * n2 - c2 * n1)) / (any_value(n1) * any_value(n2)) AS ks_statistic
FROM steps GROUP BY meter_id HAVING any_value(n1) > 0 AND any_value(n2) > 0"""

FORECAST_SKILL_SQL = with_sql(MEDALLION_CTES_SQL, FORECAST_CTES_SQL, f"""
actual AS (WITH {series_ctes_sql(windowed=False)} SELECT * FROM capped WHERE NOT filled),
seen AS (
  SELECT {{'meter': h.meter_id, 'issued': v.forecast_date}} AS meter_id, h.hour, h.kwh
  FROM hourly h JOIN (SELECT DISTINCT meter_id, forecast_date FROM last_written) v
    ON h.meter_id = v.meter_id AND h.hour < v.forecast_date AND h.hour >= v.forecast_date - INTERVAL 21 DAY)""",
    series_ctes_sql("seen", windowed=False), """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY hour DESC) AS back,
         count(*) OVER (PARTITION BY meter_id) AS n, max(hour) OVER (PARTITION BY meter_id) AS last_hour
  FROM capped),
naive AS (
  SELECT meter_id.meter AS meter_id, meter_id.issued AS forecast_date, greatest(kwh, 0.0) AS predicted,
         last_hour + (25 - back + 24 * day) * INTERVAL 1 HOUR AS hour
  FROM numbered, (SELECT unnest([0, 1, 2]) AS day) WHERE n >= 25 AND back <= 24),
points AS (
  SELECT meter_id, forecast_date, abs(a.kwh - f.predicted) AS model, abs(a.kwh - b.predicted) AS naive
  FROM last_written f JOIN naive b USING (meter_id, forecast_date, hour) JOIN actual a USING (meter_id, hour)
  WHERE isfinite(f.predicted) AND hour > forecast_date AND hour <= forecast_date + INTERVAL 72 HOUR)""") + """
SELECT meter_id, count(DISTINCT forecast_date) AS n_vintages, count(*) AS n_points, avg(model) AS mae_model,
       avg(naive) AS mae_naive, CASE WHEN avg(naive) <> 0 THEN 1 - avg(model) / avg(naive) END AS skill
FROM points GROUP BY meter_id"""

CALIBRATED_FORECAST_SQL = with_sql(MEDALLION_CTES_SQL, FORECAST_CTES_SQL, """
placed AS (
  SELECT meter_id, forecast_date, hour, CASE WHEN isfinite(predicted) THEN predicted END AS predicted,
         CASE WHEN isfinite(upper) AND isfinite(predicted) THEN upper - predicted END AS width,
         max(forecast_date) OVER (PARTITION BY meter_id) AS newest
  FROM last_written),
ratios AS (
  SELECT p.meter_id, abs(h.kwh - p.predicted) / p.width AS ratio
  FROM placed p JOIN hourly h ON h.meter_id = p.meter_id AND h.hour = p.hour
  WHERE p.forecast_date < p.newest AND p.width > 0
    AND p.hour > p.forecast_date AND p.hour <= p.forecast_date + INTERVAL 72 HOUR),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ratio) AS nth, count(*) OVER (PARTITION BY meter_id) AS n
  FROM ratios),
scales AS (SELECT meter_id, min(ratio) AS scale, any_value(n) AS n FROM ranked WHERE 10 * nth >= 8 * n GROUP BY 1)""") + """
SELECT p.meter_id, forecast_date, hour, predicted,
       CASE WHEN width >= 0 THEN greatest(predicted - coalesce(scale, 1) * width, 0) END AS lower,
       CASE WHEN width >= 0 THEN predicted + coalesce(scale, 1) * width END AS upper,
       coalesce(scale, 1.0) AS scale, coalesce(n, 0) AS n_points
FROM placed p LEFT JOIN scales s ON s.meter_id = p.meter_id WHERE forecast_date = newest"""
