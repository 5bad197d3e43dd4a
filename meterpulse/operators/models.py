"""Seasonal ARIMA models per meter, as Spark jobs.

Spark does the data work: it chooses each meter's model, collects each
prepared series into one array row (a series is bounded by its window, about
500 hours, whatever the meter's message rate), joins the two on ``meter_id``
and scores the results. Only the per-series recursions run in Python, as
``mapInPandas`` over Arrow batches of those rows. Criteria and error metrics
are computed back in Spark from the exploded results.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.functions import constants as C
from meterpulse.functions.expressions import days_between, is_finite, order_part
from meterpulse.operators import sarima
from meterpulse.session import ship_package, spread_for_python

ORDER_FIELDS = ("p", "d", "q", "sp", "sd", "sq", "s")
#: Series whose results a Python worker holds before it hands them on.
SERIES_AT_ONCE = 256


# -- model table ---------------------------------------------------------------

def with_order(models: DataFrame) -> DataFrame:
    """Add the seven integers of ``model_order`` as columns."""
    for i, name in enumerate(ORDER_FIELDS, start=1):
        models = models.withColumn(name, order_part("model_order", i))
    return models


def loadable(c_ar="ar", c_ma="ma", c_sar="seasonal_ar") -> Column:
    """Coefficients present, of the lengths of the order label, and a finite positive sigma2."""
    ok = (F.col(c_ar).isNotNull() & F.col(c_ma).isNotNull() & F.col(c_sar).isNotNull()
          & F.col("p").isNotNull()
          & (F.size(c_ar) == F.col("p")) & (F.size(c_ma) == F.col("q"))
          & (F.size(c_sar) == F.col("sp"))
          & is_finite("sigma2") & (F.col("sigma2") > 0))
    return F.coalesce(ok, F.lit(False))


def latest_model(artifacts: DataFrame, as_of: datetime | None = None,
                 keys=("meter_id",)) -> DataFrame:
    """The model each series forecasts with.

    Among artifacts trained by ``as_of`` (or by the ``as_of`` column when
    ``keys`` carries it): the highest registered version if it is loadable
    (source ``registry``), else the first loadable of the 20 most recently
    trained (source ``runs``). Series with neither get no row.
    """
    a = with_order(artifacts)
    if as_of is not None:
        a = a.where(F.col("train_date") <= F.lit(as_of))
    else:
        a = a.where(F.col("train_date") <= F.col("as_of"))
    a = a.withColumn("ok", loadable())
    by_version = Window.partitionBy(*keys).orderBy(F.col("registry_version").desc_nulls_last(),
                                                   F.col("artifact_id").desc())
    by_recency = Window.partitionBy(*keys).orderBy(F.col("train_date").desc(),
                                                   F.col("artifact_id").desc())
    a = (a.withColumn("version_rank", F.row_number().over(by_version))
         .withColumn("recent_rank", F.row_number().over(by_recency)))
    registry = (F.col("version_rank") == 1) & F.col("registry_version").isNotNull() & F.col("ok")
    runs = (F.col("recent_rank") <= C.RECENT_RUNS_SEARCHED) & F.col("ok")
    cands = (a.where(registry | runs)
             .withColumn("source", F.when(registry, F.lit("registry")).otherwise(F.lit("runs")))
             .withColumn("priority", F.when(registry, F.lit(0)).otherwise(F.lit(1))))
    pick = Window.partitionBy(*keys).orderBy("priority", "recent_rank")
    return (cands.withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") == 1)
            .drop("_pick", "priority", "version_rank", "recent_rank", "ok"))


def newest_models(artifacts: DataFrame, as_of: datetime, n: int = 2) -> DataFrame:
    """The ``n`` most recently trained loadable models per meter; ``age`` is 1 for the newest."""
    recent = Window.partitionBy("meter_id").orderBy(F.col("train_date").desc(), F.col("artifact_id").desc())
    return (with_order(artifacts).where((F.col("train_date") <= F.lit(as_of)) & loadable())
            .withColumn("age", F.row_number().over(recent)).where(F.col("age") <= n))


def choose_model(rivals: DataFrame, points: DataFrame, margin: float = 1e-6) -> DataFrame:
    """Per meter, the newest model if it beats the one before by more than ``margin`` kWh, else the one before.

    ``rivals`` are the two newest models; ``points`` has an ``actual`` and the forecasts
    ``champion`` and ``challenger`` per measured hour. Without an older model or any point the newest is chosen.
    """
    ids = rivals.groupBy("meter_id").agg(F.max(F.when(F.col("age") == 2, F.col("artifact_id"))).alias("champion_id"),
                                         F.max(F.when(F.col("age") == 1, F.col("artifact_id"))).alias("challenger_id"))
    errors = points.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("points"), *(F.avg(F.abs(F.col("actual") - F.col(model))).alias(f"mae_{model}")
                                             for model in ("champion", "challenger")))
    better = F.col("mae_challenger") < F.col("mae_champion") - F.lit(margin)
    keep = F.col("champion_id").isNotNull() & F.col("points").isNotNull() & ~better
    return ids.join(errors, "meter_id", "left").select(
        "meter_id", "champion_id", "challenger_id", F.coalesce("points", F.lit(0).cast("long")).alias("n_points"),
        "mae_champion", "mae_challenger", F.when(keep, F.col("champion_id")).otherwise(F.col("challenger_id")).alias("chosen_id"))


def model_freshness(meters: DataFrame, artifacts: DataFrame, as_of: datetime) -> DataFrame:
    """Per meter: whether a usable model exists, which, how old, and artifact counts."""
    chosen = latest_model(artifacts, as_of).select(
        "meter_id", "artifact_id", "train_date")
    counts = (with_order(artifacts).groupBy("meter_id")
              .agg(F.count(F.lit(1)).alias("n_artifacts"),
                   F.count_if(loadable()).alias("n_loadable")))
    out = (meters.join(chosen, "meter_id", "left").join(counts, "meter_id", "left"))
    return out.select(
        "meter_id", F.col("artifact_id").isNotNull().alias("has_model"), "artifact_id",
        "train_date", days_between(F.lit(as_of), F.col("train_date")).alias("age_days"),
        F.coalesce("n_artifacts", F.lit(0)).cast("long").alias("n_artifacts"),
        F.coalesce("n_loadable", F.lit(0)).cast("long").alias("n_loadable"))


def export_models(artifacts: DataFrame) -> DataFrame:
    """One model per meter and hourly version: the last trained, then the larger id.

    ``metadata`` is the JSON text stored beside the coefficients.
    """
    row = F.struct(*[c for c in artifacts.columns if c not in ("meter_id", "version_id")])
    latest = (artifacts.groupBy("meter_id", "version_id")
              .agg(F.max_by(row, F.struct("train_date", "artifact_id")).alias("r"))
              .select("meter_id", "version_id", "r.*"))
    meta = F.to_json(F.struct(
        "model_order",
        F.date_format("train_date", "yyyy-MM-dd'T'HH:mm:ss").alias("train_date"),
        "history_days", "n_periods"))
    return latest.withColumn("metadata", meta)


# -- series as arrays ----------------------------------------------------------

def series_arrays(series: DataFrame, keys=("meter_id",)) -> DataFrame:
    """One row per series: its first and last hour and its values in hour order.

    Series here are consecutive hours (as prepared series are), so the hour
    of the t-th point is ``first_hour + (t - 1) hours``; only the two bounds
    cross into Python, not an array of timestamps.
    """
    pts = F.array_sort(F.collect_list(F.struct("hour", "kwh")))
    return (series.groupBy(*keys)
            .agg(pts.alias("_pts"), F.min("hour").alias("first_hour"),
                 F.max("hour").alias("last_hour"))
            .select(*keys, "first_hour", "last_hour", F.col("_pts.kwh").alias("y")))


def _hour_values(start, offsets: np.ndarray) -> np.ndarray:
    """``start`` plus whole hours, as microsecond datetimes."""
    base = np.datetime64(pd.Timestamp(start).to_datetime64(), "us")
    return base + offsets.astype("timedelta64[h]")


def _model_inputs(series: DataFrame, models: DataFrame, keys) -> DataFrame:
    ship_package(series.sparkSession)
    m = with_order(models).select(*keys, "artifact_id", "model_order", "ar", "ma", "seasonal_ar",
                                  "sigma2", "d", "sd", "s")
    return spread_for_python(series_arrays(series, keys).join(m, list(keys), "inner"), *keys)


def _few_at_once(batches):
    """The rows of ``batches`` in small frames.

    A batch may hold thousands of series, whose results would all be in a worker's memory at once.
    """
    for pdf in batches:
        for at in range(0, len(pdf), SERIES_AT_ONCE):
            yield pdf.iloc[at:at + SERIES_AT_ONCE]


def _lag_coefs(row) -> np.ndarray:
    return sarima.lag_coefficients(row["ar"], row["seasonal_ar"], int(row["d"]), int(row["sd"]),
                                   int(row["s"]))


# -- applying stored coefficients ------------------------------------------------

def apply_parameters(series: DataFrame, models: DataFrame, keys=("meter_id",)) -> DataFrame:
    """One-step fits and residuals of each series under its model, without refitting.

    Rows for ``t > r`` only; a series no longer than ``r`` gets none.
    """
    keys = list(keys)
    schema = T.StructType([series.schema[k] for k in keys] + [
        T.StructField("hour", T.TimestampType()), T.StructField("t", T.IntegerType()),
        T.StructField("kwh", T.DoubleType()), T.StructField("fitted", T.DoubleType()),
        T.StructField("residual", T.DoubleType())])

    def run(batches):
        for pdf in _few_at_once(batches):
            out = {f.name: [] for f in schema.fields}
            for row in pdf.to_dict("records"):
                y = np.asarray(row["y"], dtype=float)
                a = _lag_coefs(row)
                r = len(a)
                if len(y) <= r:
                    continue
                fitted, e = sarima.residuals(y, a, row["ma"])
                for k in keys:
                    out[k].append(np.repeat(row[k], len(y) - r))
                out["hour"].append(_hour_values(row["first_hour"], np.arange(r, len(y))))
                out["t"].append(np.arange(r + 1, len(y) + 1, dtype="int32"))
                out["kwh"].append(y[r:])
                out["fitted"].append(fitted[r:])
                out["residual"].append(e[r:])
            if out["t"]:
                yield pd.DataFrame({c: np.concatenate(v) for c, v in out.items()})

    return _model_inputs(series, models, keys).mapInPandas(run, schema)


def information_criteria(residual_rows: DataFrame, models: DataFrame,
                         keys=("meter_id",)) -> DataFrame:
    """Conditional-likelihood statistics of each series' residuals, re-estimating sigma2."""
    keys = list(keys)
    k = (with_order(models).select(*keys, (F.col("p") + F.col("q") + F.col("sp") + F.lit(1))
                                   .alias("k")))
    agg = (residual_rows.groupBy(*keys)
           .agg(F.count(F.lit(1)).cast("int").alias("m"),
                F.sum(F.col("residual") * F.col("residual")).alias("sse")))
    m = F.col("m").cast("double")
    sigma2 = F.col("sse") / m
    loglik = -m / 2.0 * (F.log(F.lit(2.0 * np.pi) * sigma2) + 1.0)
    out = (agg.join(k, keys).withColumn("sigma2", sigma2)
           .withColumn("loglik", F.when(F.col("sse") > 0, loglik)))
    return out.select(
        *keys, "m", "k", "sigma2", "loglik",
        (F.lit(2.0) * F.col("k") - F.lit(2.0) * F.col("loglik")).alias("aic"),
        (F.col("k") * F.log(m) - F.lit(2.0) * F.col("loglik")).alias("bic"))


def _forecast_columns(row, y, steps: int) -> dict:
    """Columns of one series' forecast: steps, hours, floored point and bounds."""
    a = _lag_coefs(row)
    _, e = sarima.residuals(y, a, row["ma"])
    raw = sarima.forecast_path(y, e, a, row["ma"], steps)
    half = sarima.interval_half_widths(a, row["ma"], float(row["sigma2"]), steps)
    step = np.arange(1, steps + 1, dtype="int32")
    return {"step": step, "hour": _hour_values(row["last_hour"], step),
            "predicted": np.maximum(raw, 0.0), "lower": np.maximum(raw - half, 0.0),
            "upper": raw + half, "model_order": np.repeat(row["model_order"], steps),
            "artifact_id": np.repeat(row["artifact_id"], steps)}


def sarima_forecast(series: DataFrame, models: DataFrame, keys=("meter_id",),
                    steps: int = C.HORIZON_HOURS) -> DataFrame:
    """``steps``-hour forecast with an 80% interval per series, from its last hour.

    The point forecast and the lower bound are floored at 0; the upper bound
    is not, so it may lie below the prediction. A series no longer than its model's largest
    lag, or whose model can't be applied, has no rows.
    """
    keys = list(keys)
    schema = T.StructType([series.schema[k] for k in keys] + [
        T.StructField("step", T.IntegerType()), T.StructField("hour", T.TimestampType()),
        T.StructField("predicted", T.DoubleType()), T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()), T.StructField("model_order", T.StringType()),
        T.StructField("artifact_id", T.LongType())])

    def run(batches):
        for pdf in _few_at_once(batches):
            out = {f.name: [] for f in schema.fields}
            for row in pdf.to_dict("records"):
                y = np.asarray(row["y"], dtype=float)
                if len(y) <= len(_lag_coefs(row)):
                    continue
                try:
                    columns = _forecast_columns(row, y, steps)
                except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                    continue
                for c, v in columns.items():
                    out[c].append(v)
                for k in keys:
                    out[k].append(np.repeat(row[k], steps))
            if out["step"]:
                yield pd.DataFrame({c: np.concatenate(v) for c, v in out.items()})

    return _model_inputs(series, models, keys).mapInPandas(run, schema)


def split_arrays(split: DataFrame, keys=("meter_id",)) -> DataFrame:
    """One row per series: its training values ``y`` and test values ``test_y``, in order."""
    keys = list(keys)
    pts = F.array_sort(F.collect_list(F.struct("pos", "kwh", "split")))
    arrays = split.groupBy(*keys).agg(pts.alias("_pts"))
    train_y = F.transform(F.filter("_pts", lambda x: x["split"] == "train"), lambda x: x["kwh"])
    test_y = F.transform(F.filter("_pts", lambda x: x["split"] == "test"), lambda x: x["kwh"])
    return arrays.select(*keys, train_y.alias("y"), test_y.alias("test_y"))


def holdout_evaluate(split: DataFrame, models: DataFrame, keys=("meter_id",)) -> DataFrame:
    """Score each series' model on its test span, forecast from the end of its training span.

    Residuals are taken over the training span only; the forecast is floored
    at 0 after the recursion. Series with ``n_train <= r`` get no row. The
    series are read once as array rows; the errors are computed in Spark.
    """
    keys = list(keys)
    ship_package(split.sparkSession)
    m = with_order(models).select(*keys, "ar", "ma", "seasonal_ar", "d", "sd", "s")
    inputs = spread_for_python(split_arrays(split, keys).join(m, keys, "inner"), *keys)
    schema = T.StructType([split.schema[k] for k in keys] + [
        T.StructField("n_train", T.IntegerType()), T.StructField("n_test", T.IntegerType()),
        T.StructField("test_y", T.ArrayType(T.DoubleType())),
        T.StructField("test_forecast", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in _few_at_once(batches):
            out = {f.name: [] for f in schema.fields}
            for row in pdf.to_dict("records"):
                y = np.asarray(row["y"], dtype=float)
                a = _lag_coefs(row)
                steps = len(row["test_y"])
                if len(y) <= len(a) or steps == 0:
                    continue
                _, e = sarima.residuals(y, a, row["ma"])
                raw = sarima.forecast_path(y, e, a, row["ma"], steps)
                for k in keys:
                    out[k].append(row[k])
                out["n_train"].append(len(y))
                out["n_test"].append(steps)
                out["test_y"].append(np.asarray(row["test_y"], dtype=float))
                out["test_forecast"].append(np.maximum(raw, 0.0))
            if out["n_train"]:
                yield pd.DataFrame(out)

    fc = inputs.mapInPandas(run, schema)
    mae, rmse, mape = _array_metrics("test_y", "test_forecast")
    return fc.select(*keys, "n_train", "n_test", mae.alias("mae"), rmse.alias("rmse"),
                     mape.alias("mape"))


def seasonal_naive_forecast(series: DataFrame, keys=("meter_id",),
                            steps: int = C.HORIZON_HOURS, season: int = C.SEASON) -> DataFrame:
    """Repeat the last day, with an interval from the seasonal differences.

    Pure Spark: the last ``season`` points come from a descending row number,
    the variance from a lag window, and each step joins to its point.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    ranked = (series.withColumn("back", F.row_number().over(w.orderBy(F.col("hour").desc())))
              .withColumn("n", F.count(F.lit(1)).over(w))
              .withColumn("last_hour", F.max("hour").over(w))
              .withColumn("d24", F.col("kwh") - F.lag("kwh", season).over(w.orderBy("hour"))))
    eligible = ranked.where(F.col("n") > season)
    sig = eligible.groupBy(*keys).agg(F.avg(F.col("d24") * F.col("d24")).alias("sigma2"))
    last_day = eligible.where(F.col("back") <= season).select(
        *keys, "last_hour", (F.lit(season) + 1 - F.col("back")).alias("slot"),
        F.col("kwh").alias("raw"))
    steps_df = last_day.withColumn("step", F.explode(F.sequence(
        F.col("slot"), F.lit(steps), F.lit(season))))
    z = F.lit(C.Z_80)
    half = z * F.sqrt(F.col("sigma2") * (F.lit(1) + F.floor((F.col("step") - 1) / season)))
    out = steps_df.join(sig, keys)
    return out.select(
        *keys, F.col("step").cast("int").alias("step"),
        (F.col("last_hour") + F.make_dt_interval(F.lit(0), F.col("step"))).alias("hour"),
        F.greatest(F.col("raw"), F.lit(0.0)).alias("predicted"),
        F.greatest(F.col("raw") - half, F.lit(0.0)).alias("lower"),
        (F.col("raw") + half).alias("upper"),
        F.lit(C.SEASONAL_NAIVE_ORDER).alias("model_order"))


# -- fitting ---------------------------------------------------------------------

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("candidate_idx", T.IntegerType()), T.StructField("model_order", T.StringType()),
    T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()), T.StructField("sp", T.IntegerType()),
    T.StructField("sd", T.IntegerType()), T.StructField("sq", T.IntegerType()),
    T.StructField("s", T.IntegerType())])


def candidate_rows() -> list[tuple]:
    """The candidate orders as rows of ``CANDIDATE_SCHEMA``, numbered from 1."""
    return [(i, f"SARIMA({o[0]}, {o[1]}, {o[2]})x({so[0]}, {so[1]}, {so[2]}, {so[3]})", *o, *so)
            for i, (o, so) in enumerate(C.CANDIDATE_ORDERS, start=1)]


FIT_FIELDS = [
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("ar", T.ArrayType(T.DoubleType())), T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("seasonal_ar", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()), T.StructField("aic", T.DoubleType()),
    T.StructField("bic", T.DoubleType()), T.StructField("n_used", T.IntegerType()),
    T.StructField("test_forecast", T.ArrayType(T.DoubleType()))]


def _fit_rows(pdf: pd.DataFrame, out_cols: list[str]) -> pd.DataFrame:
    recs = []
    for row in pdf.to_dict("records"):
        rec = {c: row[c] for c in out_cols if c in row}
        try:
            y = np.asarray(row["y"], dtype=float)
            res = sarima.fit(y, int(row["p"]), int(row["q"]), int(row["sp"]), int(row["d"]),
                             int(row["sd"]), int(row["s"]))
            steps = int(row["n_test"]) if row.get("n_test") else 0
            fc = None
            if steps > 0:
                a = sarima.lag_coefficients(res["ar"], res["seasonal_ar"], int(row["d"]),
                                            int(row["sd"]), int(row["s"]))
                _, e = sarima.residuals(y, a, res["ma"])
                fc = np.maximum(sarima.forecast_path(y, e, a, res["ma"], steps), 0.0).tolist()
            rec.update(status="ok", error=None, test_forecast=fc, **res)
        except (sarima.FitError, np.linalg.LinAlgError, ValueError, FloatingPointError) as exc:
            rec.update(status="failed", error=str(exc)[:C.ERROR_TEXT_LIMIT], ar=None, ma=None,
                       seasonal_ar=None, sigma2=None, aic=None, bic=None, n_used=None,
                       test_forecast=None)
        recs.append(rec)
    return pd.DataFrame.from_records(recs, columns=out_cols)


def fit_models(inputs: DataFrame, keys: list[str]) -> DataFrame:
    """Fit each input row's order to its ``y`` array; failures become status rows.

    Rows are spread on ``keys`` plus the candidate, so the fits of one meter
    run in parallel.
    """
    ship_package(inputs.sparkSession)
    base = [f for f in inputs.schema.fields
            if f.name in keys + ["candidate_idx", "model_order", "p", "d", "q", "sp", "sd", "sq",
                                 "s", "n_test", "test_y"]]
    schema = T.StructType(base + FIT_FIELDS)
    cols = [f.name for f in schema.fields]

    def run(batches):
        for pdf in _few_at_once(batches):
            yield _fit_rows(pdf, cols)

    spread = spread_for_python(inputs, *keys, *[c for c in ["candidate_idx"] if c in inputs.columns])
    return spread.mapInPandas(run, schema)


def _array_metrics(actual: str, forecast: str) -> list[Column]:
    pairs = F.arrays_zip(F.col(actual).alias("a"), F.col(forecast).alias("f"))
    n = F.size(F.col(forecast)).cast("double")
    abs_sum = F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + F.abs(x["a"] - x["f"]))
    sq_sum = F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + (x["a"] - x["f"]) * (x["a"] - x["f"]))
    pos = F.filter(pairs, lambda x: x["a"] > 0)
    ape = F.aggregate(pos, F.lit(0.0), lambda acc, x: acc + F.abs((x["a"] - x["f"]) / x["a"]))
    has = F.col(forecast).isNotNull() & (F.size(F.col(forecast)) > 0)
    return [F.when(has, abs_sum / n).alias("test_mae"),
            F.when(has, F.sqrt(sq_sum / n)).alias("test_rmse"),
            F.when(has & (F.size(pos) > 0), F.lit(100.0) * ape / F.size(pos)).alias("test_mape")]


def candidate_search(split: DataFrame, keys=("meter_id",)) -> DataFrame:
    """Fit the five candidate orders on each series' training span and score the test span.

    Each series row is paired with the five candidate orders by exploding a
    literal array (no join), then every (series, candidate) fit is its own
    row. Test errors are computed in Spark from the forecast arrays.
    """
    keys = list(keys)
    cand_rows = [F.struct(*[F.lit(v).alias(f.name) for v, f in zip(row, CANDIDATE_SCHEMA.fields)])
                 for row in candidate_rows()]
    inputs = (split_arrays(split, keys)
              .withColumn("n_test", F.size("test_y"))
              .withColumn("c", F.explode(F.array(*cand_rows))).select("*", "c.*").drop("c"))
    fits = fit_models(inputs, keys)
    return fits.select(*[c for c in fits.columns if c not in ("test_forecast", "test_y")],
                       *_array_metrics("test_y", "test_forecast"))


def select_best_model(candidates: DataFrame, keys=("meter_id",)) -> DataFrame:
    """Lowest training AIC among successful fits, the lower index on ties; status per series."""
    keys = list(keys)
    valid = (F.col("status") == "ok") & is_finite("aic")
    w = Window.partitionBy(*keys).orderBy(F.when(valid, F.lit(0)).otherwise(F.lit(1)),
                                          F.col("aic").asc_nulls_last(), "candidate_idx")
    top = (candidates.withColumn("_valid", valid)
           .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1))
    return top.select(
        *keys, F.when(F.col("_valid"), F.col("candidate_idx")).alias("best_idx"),
        F.when(F.col("_valid"), F.col("model_order")).alias("model_order"),
        F.when(F.col("_valid"), F.col("aic")).alias("aic"),
        F.when(F.col("_valid"), F.lit("ok")).otherwise(F.lit("no_model")).alias("status"))


def refit_best(series: DataFrame, candidates: DataFrame, best: DataFrame,
               keys=("meter_id",)) -> DataFrame:
    """Refit each series' winning order on the whole series.

    AIC and BIC are the refit's; the test errors are the split fit's.
    """
    keys = list(keys)
    winners = (best.where(F.col("status") == "ok")
               .join(candidates.select(*keys, "candidate_idx", "p", "d", "q", "sp", "sd", "sq",
                                       "s", "test_mae", "test_rmse", "test_mape")
                     .withColumnRenamed("candidate_idx", "best_idx"), keys + ["best_idx"]))
    inputs = (series_arrays(series, keys).join(winners, keys)
              .withColumnRenamed("best_idx", "candidate_idx").drop("aic", "status"))
    fits = fit_models(inputs, keys)
    return (fits.drop("test_forecast")
            .join(winners.select(*keys, "test_mae", "test_rmse", "test_mape"), keys))


def register_versions(new_models: DataFrame, registry: DataFrame,
                      keys=("meter_id",)) -> DataFrame:
    """Give each new model the next registry version of its meter."""
    keys = list(keys)
    top = registry.groupBy(*keys).agg(F.max("registry_version").alias("_top"))
    return (new_models.join(top, keys, "left")
            .withColumn("registry_version", (F.coalesce("_top", F.lit(0)) + 1).cast("int"))
            .drop("_top"))

