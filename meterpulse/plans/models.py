"""Model queries and the training, inference and backtest jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.functions import constants as C
from meterpulse.operators import drift as D
from meterpulse.operators import evaluation as E
from meterpulse.operators import likelihood
from meterpulse.operators import models as MD
from meterpulse.operators import series as S
from meterpulse.plans import forecasts as FP
from meterpulse.plans import settings as R
from meterpulse.plans.common import (
    MEDALLION_CTES_SQL, hourly, job_root, prepared, series_ctes_sql, with_sql)
from meterpulse.plans.runlog import run_records, run_store
from meterpulse.session import new_workspace
from meterpulse.sources.store import ParquetTable
from meterpulse.sources.tables import Tables

FORECAST_OUT = ["meter_id", "step", "hour", "predicted", "lower", "upper", "model_order"]

MODEL_SCHEMA = T.StructType([
    T.StructField("artifact_id", T.LongType()), T.StructField("meter_id", T.LongType()),
    T.StructField("run_id", T.StringType()), T.StructField("registry_version", T.IntegerType()),
    T.StructField("train_date", T.TimestampType()), T.StructField("model_order", T.StringType()),
    T.StructField("ar", T.ArrayType(T.DoubleType())), T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("seasonal_ar", T.ArrayType(T.DoubleType())), T.StructField("diff", T.IntegerType()),
    T.StructField("seasonal_diff", T.IntegerType()), T.StructField("season", T.IntegerType()),
    T.StructField("sigma2", T.DoubleType()), T.StructField("history_days", T.IntegerType()),
    T.StructField("n_periods", T.IntegerType()), T.StructField("metadata", T.StringType()),
    T.StructField("version_id", T.StringType())])


def model_store(spark: SparkSession, root: str) -> ParquetTable:
    """Model table partitioned by version id: rewriting a version replaces it."""
    return ParquetTable(spark, f"{root}/models", MODEL_SCHEMA, ("version_id",))


def known_models(landed: DataFrame, store: ParquetTable) -> DataFrame:
    """Landed artifacts and the models that earlier training runs stored."""
    return landed.unionByName(store.read().select(landed.columns)) if store.has_data() else landed


def _chosen(spark, data_dir, as_of):
    return MD.latest_model(Tables(spark, data_dir).model_artifacts, as_of)


# -- model table queries -----------------------------------------------------------

def latest_model(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """The model each meter forecasts with, and where it was found."""
    return _chosen(spark, data_dir, as_of).select(
        "meter_id", "artifact_id", "version_id", "model_order", "train_date", "source")


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one model per meter and version; writing a version again replaces it."""
    store = model_store(spark, new_workspace(spark, "models"))
    store.upsert(MD.export_models(Tables(spark, data_dir).model_artifacts), ["meter_id", "version_id"])
    return store.read().select("meter_id", "version_id", "artifact_id", "train_date",
                               "model_order", "registry_version", "metadata")


def model_freshness(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Per meter: whether a usable model exists, its age and artifact counts."""
    t = Tables(spark, data_dir)
    meters = (t.telemetry.select("meter_id").unionByName(t.model_artifacts.select("meter_id"))
              .distinct())
    return MD.model_freshness(meters, t.model_artifacts, as_of)


# -- applying stored models -----------------------------------------------------

def apply_parameters(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """One-step fits and residuals of each meter's chosen model on its prepared series."""
    return MD.apply_parameters(prepared(spark, data_dir, as_of), _chosen(spark, data_dir, as_of))


def information_criteria(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF
                         ) -> DataFrame:
    """Conditional log-likelihood, AIC and BIC of each meter's chosen model."""
    models = _chosen(spark, data_dir, as_of)
    res = MD.apply_parameters(prepared(spark, data_dir, as_of), models)
    return MD.information_criteria(res, models)


def holdout_evaluate(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Errors of each meter's chosen model on the test span of its split."""
    split = S.chronological_split(prepared(spark, data_dir, as_of))
    return MD.holdout_evaluate(split, _chosen(spark, data_dir, as_of))


def sarima_forecast(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """72-hour forecast with an 80% interval per meter from its chosen model."""
    return MD.sarima_forecast(prepared(spark, data_dir, as_of),
                              _chosen(spark, data_dir, as_of)).select(*FORECAST_OUT)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF
                            ) -> DataFrame:
    """Baseline 72-hour forecast repeating each meter's last day."""
    return MD.seasonal_naive_forecast(prepared(spark, data_dir, as_of))


# -- training ------------------------------------------------------------------------

def sarima_fit(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF,
               order=((2, 0, 0), (2, 1, 0, 24))) -> DataFrame:
    """Fit one order to every meter's prepared series; failures are status rows."""
    (p, d, q), (sp, sd, sq, s) = order
    label = f"SARIMA({p}, {d}, {q})x({sp}, {sd}, {sq}, {s})"
    inputs = (MD.series_arrays(prepared(spark, data_dir, as_of))
              .select("meter_id", "y", F.lit(0).alias("candidate_idx"),
                      F.lit(label).alias("model_order"),
                      *[F.lit(v).alias(n) for v, n in zip((p, d, q, sp, sd, sq, s), MD.ORDER_FIELDS)]))
    return MD.fit_models(inputs, ["meter_id"]).drop("test_forecast", "candidate_idx")


def moving_average_fit(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """The candidate with a moving-average term, fitted to every meter by maximum likelihood."""
    return likelihood.moving_average_fit(prepared(spark, data_dir, as_of))


def _split(spark, data_dir, as_of):
    return S.chronological_split(prepared(spark, data_dir, as_of))


def candidate_search(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Fits of the five candidate orders per meter, with criteria and holdout errors."""
    return MD.candidate_search(_split(spark, data_dir, as_of))


def select_best_model(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Each meter's candidate with the lowest training AIC, with a status."""
    return MD.select_best_model(MD.candidate_search(_split(spark, data_dir, as_of)))


def refit_best(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Each meter's winning order refitted on the whole prepared series."""
    series = prepared(spark, data_dir, as_of).persist()
    cands = MD.candidate_search(S.chronological_split(series)).persist()
    return MD.refit_best(series, cands, MD.select_best_model(cands))


def train(series: DataFrame, registry: DataFrame | None, as_of: datetime | None) -> dict[str, DataFrame]:
    """The weekly training job on prepared series: search, select, refit and version.

    Without ``as_of``, ``series`` holds several trainings with each one's time as ``as_of``, and a
    meter's versions count from 1.

    Returns the candidate rows, the selection with a status per meter, the fitted
    winners (these three cached) and the new model rows with their next registry version.
    """
    keys = ["meter_id"] if as_of else ["meter_id", "as_of"]
    cands = MD.candidate_search(S.chronological_split(series, keys), keys).persist()
    best = MD.select_best_model(cands, keys).persist()
    refit = MD.refit_best(series, cands, best, keys).where(F.col("status") == "ok").persist()
    n = series.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_periods"))
    train_date = F.lit(as_of) if as_of else F.col("as_of")
    version = F.date_format(train_date, "yyyyMMddHH")
    models = (refit.join(n, keys)
              .withColumn("train_date", train_date).withColumn("version_id", version)
              .withColumn("run_id", F.md5(F.concat_ws("/", F.col("meter_id").cast("string"),
                                                      version)))
              .withColumn("artifact_id", F.xxhash64("meter_id", version))
              .withColumn("diff", F.col("d")).withColumn("seasonal_diff", F.col("sd"))
              .withColumn("season", F.col("s"))
              .withColumn("history_days", F.lit(C.HISTORY_DAYS)))
    if registry is None:
        models = models.withColumn("registry_version", F.row_number().over(
            Window.partitionBy("meter_id").orderBy("train_date")))
    else:
        models = MD.register_versions(models, registry)
    meta = F.to_json(F.struct(
        "model_order", F.date_format("train_date", "yyyy-MM-dd'T'HH:mm:ss").alias("train_date"),
        "history_days", "n_periods"))
    return {"candidates": cands, "best": best, "refit": refit, "models": models.withColumn("metadata", meta)}


def train_records(series: DataFrame, out: dict[str, DataFrame], as_of: datetime | None) -> DataFrame:
    """Run records of training: the choice, every candidate's outcome, and the refit."""
    keys = ["meter_id"] if as_of else ["meter_id", "as_of"]
    best = out["best"].select(*keys, F.col("model_order").alias("best_model_name"), "status",
                              F.lit(len(C.CANDIDATE_ORDERS)).alias("sarima_candidates_count"),
                              F.lit(C.HISTORY_DAYS).alias("history_days"))
    refit = out["refit"].select(*keys, "sigma2", "aic", "bic", "test_mae", "test_rmse", "test_mape")
    return run_records("train", as_of, best, [refit, series_metrics(series, keys)], out["candidates"])


def series_metrics(series: DataFrame, keys: list[str]) -> DataFrame:
    return S.series_summary(series, keys).select(
        *keys, "n_points", F.col("mean_kwh").alias("mean_consumption"),
        F.col("std_pop").alias("std_consumption"))


def train_job(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF,
              root: str | None = None) -> DataFrame:
    """Weekly training: prepare, split, search, select by AIC, refit, export, register, log.

    Returns this run's models. Versions count on from the landed and the stored models;
    a rerun in the same hour keeps its version and replaces the models of the meters it
    covers. Run records are appended.
    """
    root = job_root(spark, root, "train")
    store = model_store(spark, root)
    version = as_of.strftime("%Y%m%d%H")
    landed = Tables(spark, data_dir).model_artifacts
    earlier = (landed.select("meter_id", "registry_version")
               .unionByName(store.read().where(F.col("version_id") < version)
                            .select("meter_id", "registry_version")))
    series = prepared(spark, data_dir, as_of).persist()
    out = train(series, earlier, as_of)
    store.upsert(out["models"], ["meter_id", "version_id"])
    run_store(spark, root).append(train_records(series, out, as_of))
    for cached in (out["candidates"], out["best"], out["refit"], series):
        cached.unpersist()
    return (store.read().where(F.col("version_id") == version)
            .select(*[f.name for f in MODEL_SCHEMA.fields]))


# -- inference -----------------------------------------------------------------------

def forecast_run(series: DataFrame, models: DataFrame, as_of: datetime) -> DataFrame:
    """The new vintage: each meter's forecast stamped with the run hour."""
    fc = MD.sarima_forecast(series, models)
    return fc.select("meter_id", F.date_trunc("hour", F.lit(as_of)).alias("forecast_date"),
                     "hour", "predicted", "lower", "upper", "model_order")


def forecast_records(summaries: DataFrame, models: DataFrame, vintage: DataFrame, evaluated: DataFrame,
                     tested: DataFrame, as_of: datetime | None) -> DataFrame:
    """Run records of inference, with a status for every meter that has a series, as ``series_metrics`` sums it up.

    Without ``as_of``, the frames hold several runs with each one's time as ``as_of``.
    """
    keys = ["meter_id"] if as_of else ["meter_id", "as_of"]
    forecast = vintage.groupBy(*keys).agg(F.avg("predicted").alias("mean_forecast")).persist()
    status = (summaries.select(*keys)
              .join(models.select(*keys, "model_order", "version_id", "source"), keys, "left")
              .join(forecast, keys, "left")
              .select(*keys, "model_order", "version_id", "source",
                      F.when(F.col("model_order").isNull(), "no_model")
                      .when(F.col("mean_forecast").isNull(), "no_forecast").otherwise("ok").alias("status")))
    units = {"mae": "mae_kwh", "mse": "mse_kwh2", "rmse": "rmse_kwh", "mape": "mape_pct",
             "coverage_80": "coverage_interval80_pct", "n_points": "n_points"}
    scores = evaluated.select(*keys, *(F.col(c).alias(f"performance_last{C.HORIZON_HOURS}h_{name}")
                                            for c, name in units.items()))
    drift = tested.select(*keys, "ks_statistic", "ks_pvalue",
                          F.col("drift_detected").cast("int").alias("drift_detected"))
    return run_records("forecast", as_of, status, [scores, drift, forecast, summaries])


def forecast_job(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF,
                 root: str | None = None) -> DataFrame:
    """Six-hourly inference: score, drift, forecast and store, each write standing alone.

    1. the latest mature vintage is scored and the score table replaced by key;
    2. the drift test is upserted;
    3. the chosen model forecasts 72 hours; the vintage replaces its hours in
       the stored forecasts and is appended to the forecast history;
    4. a run record with parameters and metrics is logged per meter, with a
       status instead of failing the job for meters without a model or forecast.

    Tables live under ``root``; an empty score or forecast table is first
    seeded from the landed history. Models that the training job stored there and
    vintages of earlier runs count like landed ones.
    """
    t = Tables(spark, data_dir)
    root = job_root(spark, root, "forecast")
    h_from = as_of - timedelta(days=2 * C.HISTORY_DAYS)
    h = hourly(spark, data_dir, h_from, as_of).persist()

    own = FP.history_store(spark, root)
    history = t.forecast_history
    if own.has_data():
        history = history.unionByName(own.read().select(history.columns))
    scores = FP.score_store(spark, root)
    if not scores.has_data():
        FP.write_scores(scores, E.latest_scores(t.score_history))
    actual = FP.scored_hours(spark, data_dir, history, as_of, known=h, known_from=h_from)
    evaluated = E.evaluate_previous_forecast(history, actual, as_of).persist()
    FP.write_scores(scores, evaluated)

    series = S.prepare_series(h, as_of).persist()
    tested = D.drift_test(S.drift_samples(S.with_as_of(h, as_of)), ["meter_id"]).persist()
    FP.write_drift(FP.drift_store(spark, root),
                   FP._drift_rows(tested, F.date_trunc("hour", F.lit(as_of))))

    models = MD.latest_model(known_models(t.model_artifacts, model_store(spark, root)), as_of)
    vintage = forecast_run(series, models, as_of).persist()
    stored = FP.forecast_store(spark, root)
    if not stored.has_data():
        FP.write_vintage(stored, E.stored_forecast(t.forecast_history))
    FP.write_vintage(stored, vintage)
    run_store(spark, root).append(forecast_records(
        series_metrics(series, ["meter_id"]), models, vintage, evaluated, tested, as_of))
    FP.append_history(own, vintage)
    for cached in (h, evaluated, series, tested):
        cached.unpersist()
    return vintage


def backtest_forecasts(spark: SparkSession, data_dir: str,
                       first_origin: datetime = R.REPLAY_FIRST_RUN,
                       last_origin: datetime = R.REPLAY_LAST_RUN,
                       scored_until: datetime = R.AS_OF) -> DataFrame:
    """Forecast every meter from each six-hour origin and score against measured hours.

    All origins run in one job: hourly rows are copied to the origins whose
    window holds them, and artifacts to the origins they were trained by.
    """
    t = Tables(spark, data_dir)
    keys = ("meter_id", "as_of")
    every = C.RUN_EVERY_HOURS
    h = hourly(spark, data_dir, first_origin - timedelta(days=C.HISTORY_DAYS), scored_until)
    rows = S.replicate_for_runs(h, first_origin, last_origin, every,
                                timedelta(days=C.HISTORY_DAYS))
    series = S.prepare_series(rows, None, keys)
    arts = t.model_artifacts.withColumnRenamed("train_date", "hour")
    arts = S.replicate_for_runs(arts, first_origin, last_origin, every,
                                timedelta(days=100_000)).withColumnRenamed("hour", "train_date")
    models = MD.latest_model(arts, None, keys)
    fc = MD.sarima_forecast(series, models, keys)
    actual = h.where(F.col("hour") <= F.lit(scored_until)).select(
        "meter_id", "hour", F.col("kwh").alias("actual"))
    joined = fc.join(actual, ["meter_id", "hour"]).select(
        "meter_id", "as_of", "artifact_id", "hour", "actual", "predicted", "lower", "upper")
    m = E.error_metrics(joined, ["meter_id", "as_of", "artifact_id"], with_model_order=False)
    return m.select("meter_id", F.col("as_of").alias("origin"), "artifact_id", "n_points", "mae",
                    "mse", "rmse", "mape", "coverage_80")


def promotion_store(spark: SparkSession, root: str) -> ParquetTable:
    """The model chosen per meter, for later inference."""
    return ParquetTable(spark, f"{root}/promotions", "meter_id long, champion_id long, challenger_id long, n_points long, "
                                                     "mae_champion double, mae_challenger double, chosen_id long")


def model_promotion(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF,
                    first_origin: datetime = R.REPLAY_FIRST_RUN, last_origin: datetime = R.REPLAY_LAST_RUN,
                    root: str | None = None) -> DataFrame:
    """Test each meter's newest model against the one before, and store which to forecast with.

    Both forecast from every six-hour origin since the newest was trained, so neither has seen the
    measured hours that they are compared on.
    """
    t = Tables(spark, data_dir)
    keys = ["meter_id", "as_of"]
    every = C.RUN_EVERY_HOURS
    measured = hourly(spark, data_dir)
    rivals = MD.newest_models(t.model_artifacts, as_of).persist()
    tested = S.replicate_for_runs(
        rivals.where(F.col("age") == 1).select("meter_id", F.col("train_date").alias("hour")),
        first_origin, last_origin, every, timedelta(days=100_000)).select(*keys)
    windows = S.replicate_for_runs(measured, first_origin, last_origin, every, timedelta(days=C.HISTORY_DAYS))
    series = S.prepare_series(windows.join(tested, keys, "left_semi"), None, tuple(keys)).persist()
    champion, challenger = (
        MD.sarima_forecast(series, rivals.where(F.col("age") == age).join(tested, "meter_id"), keys)
        .select(*keys, "hour", F.col("predicted").alias(name)) for age, name in ((2, "champion"), (1, "challenger")))
    actual = S.clean_full_history(measured).where(~F.col("filled")).select("meter_id", "hour", F.col("kwh").alias("actual"))
    points = champion.join(challenger, [*keys, "hour"]).join(actual, ["meter_id", "hour"])
    store = promotion_store(spark, job_root(spark, root, "promotion"))
    store.upsert(MD.choose_model(rivals, points), ["meter_id"])
    series.unpersist()
    rivals.unpersist()
    return store.read()


def run_log(spark: SparkSession, data_dir: str, as_of: datetime = R.AS_OF) -> DataFrame:
    """Run records of a training run and an inference run, as the two jobs log them."""
    root = new_workspace(spark, "runs")
    train_job(spark, data_dir, as_of, root)
    forecast_job(spark, data_dir, as_of, root)
    return run_store(spark, root).read()


# -- reference SQL (DuckDB), checked against the queries by the tests ------------------

ARTIFACT_CTES_SQL = r"""
arts AS (
  SELECT *, train_date AT TIME ZONE 'UTC' AS trained,
    TRY_CAST(regexp_extract(model_order, 'SARIMA\((\d+), (\d+), (\d+)\)x\((\d+), (\d+), (\d+), (\d+)\)', 1) AS INTEGER) AS op,
    TRY_CAST(regexp_extract(model_order, 'SARIMA\((\d+), (\d+), (\d+)\)x\((\d+), (\d+), (\d+), (\d+)\)', 3) AS INTEGER) AS oq,
    TRY_CAST(regexp_extract(model_order, 'SARIMA\((\d+), (\d+), (\d+)\)x\((\d+), (\d+), (\d+), (\d+)\)', 4) AS INTEGER) AS osp
  FROM model_artifacts),
flagged AS (
  SELECT *, coalesce(ar IS NOT NULL AND ma IS NOT NULL AND seasonal_ar IS NOT NULL
         AND len(ar) = op AND len(ma) = oq AND len(seasonal_ar) = osp
         AND isfinite(sigma2) AND sigma2 > 0, false) AS ok
  FROM arts WHERE trained <= TIMESTAMP '2025-01-06 00:00:00'),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY meter_id ORDER BY registry_version DESC NULLS LAST,
                       artifact_id DESC) AS version_rank,
    row_number() OVER (PARTITION BY meter_id ORDER BY trained DESC, artifact_id DESC) AS recent_rank
  FROM flagged),
chosen AS (
  SELECT meter_id, artifact_id, version_id, model_order, trained AS train_date,
         CASE WHEN version_rank = 1 AND registry_version IS NOT NULL AND ok
              THEN 'registry' ELSE 'runs' END AS source
  FROM ranked
  WHERE (version_rank = 1 AND registry_version IS NOT NULL AND ok) OR (recent_rank <= 20 AND ok)
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY
          CASE WHEN version_rank = 1 AND registry_version IS NOT NULL AND ok THEN 0 ELSE 1 END,
          recent_rank) = 1)"""

LATEST_MODEL_SQL = with_sql(ARTIFACT_CTES_SQL) + "\nSELECT * FROM chosen"

MODEL_FRESHNESS_SQL = with_sql(ARTIFACT_CTES_SQL, """
meters AS (SELECT meter_id FROM telemetry UNION SELECT meter_id FROM model_artifacts),
counts AS (
  SELECT meter_id, count(*) AS n_artifacts,
         count(*) FILTER (WHERE coalesce(ar IS NOT NULL AND ma IS NOT NULL
           AND seasonal_ar IS NOT NULL AND len(ar) = op AND len(ma) = oq
           AND len(seasonal_ar) = osp AND isfinite(sigma2) AND sigma2 > 0, false)) AS n_loadable
  FROM arts GROUP BY 1)""") + """
SELECT m.meter_id, c.artifact_id IS NOT NULL AS has_model, c.artifact_id, c.train_date,
       date_diff('microsecond', c.train_date, TIMESTAMP '2025-01-06 00:00:00') / 86400000000.0
         AS age_days,
       coalesce(n.n_artifacts, 0) AS n_artifacts, coalesce(n.n_loadable, 0) AS n_loadable
FROM meters m LEFT JOIN chosen c USING (meter_id) LEFT JOIN counts n USING (meter_id)"""

SEASONAL_NAIVE_FORECAST_SQL = with_sql(MEDALLION_CTES_SQL, series_ctes_sql(), """
numbered AS (
  SELECT meter_id, hour, kwh, row_number() OVER (PARTITION BY meter_id ORDER BY hour) AS t,
         count(*) OVER (PARTITION BY meter_id) AS n,
         max(hour) OVER (PARTITION BY meter_id) AS last_hour,
         kwh - lag(kwh, 24) OVER (PARTITION BY meter_id ORDER BY hour) AS d24
  FROM capped),
sig AS (SELECT meter_id, avg(d24 * d24) AS sigma2 FROM numbered WHERE n >= 25 GROUP BY 1),
steps AS (SELECT meter_id, unnest(generate_series(1, 72)) AS step, any_value(n) AS n,
                 any_value(last_hour) AS last_hour
          FROM numbered WHERE n >= 25 GROUP BY 1)""") + """
SELECT s.meter_id, CAST(s.step AS INTEGER) AS step, s.last_hour + s.step * INTERVAL 1 HOUR AS hour,
       greatest(y.kwh, 0.0) AS predicted,
       greatest(y.kwh - 1.281551565545 * sqrt(g.sigma2 * (1 + floor((s.step - 1) / 24))), 0.0)
         AS lower,
       y.kwh + 1.281551565545 * sqrt(g.sigma2 * (1 + floor((s.step - 1) / 24))) AS upper,
       'SARIMA(0, 0, 0)x(0, 1, 0, 24)' AS model_order
FROM steps s JOIN sig g USING (meter_id)
JOIN numbered y ON y.meter_id = s.meter_id AND y.t = s.n - 24 + ((s.step - 1) % 24) + 1"""

MODEL_EXPORT_SQL = """
SELECT meter_id, version_id, artifact_id, train_date AT TIME ZONE 'UTC' AS train_date,
       model_order, registry_version,
       '{"model_order":"' || model_order || '","train_date":"'
         || strftime(train_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || '","history_days":' || history_days || ',"n_periods":' || n_periods || '}' AS metadata
FROM model_artifacts
QUALIFY row_number() OVER (PARTITION BY meter_id, version_id
                           ORDER BY train_date DESC, artifact_id DESC) = 1"""
