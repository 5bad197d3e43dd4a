"""Stored forecasts: rerun collapse, replacement, scoring and monitoring.

A forecast vintage is the set of rows one run wrote: issue time
``forecast_date`` and target ``hour``. Scoring joins vintages to measured
hourly totals on ``(meter_id, hour)``, so both sides are shuffled on that key
and the high-rate meter weighs no more than any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterpulse.functions import constants as C
from meterpulse.functions.expressions import clip_non_negative, finite_or_null, hours_between, is_finite

FORECAST_COLUMNS = ["meter_id", "forecast_date", "hour", "predicted", "lower", "upper",
                    "model_order"]
PERFORMANCE_COLUMNS = ["meter_id", "forecast_date", "horizon_hours", "evaluation_date", "mae",
                       "mse", "rmse", "mape", "coverage_80", "n_points", "model_order"]


def _hours(n: int | Column) -> Column:
    return F.make_dt_interval(F.lit(0), n if isinstance(n, Column) else F.lit(n))


def dedup_keep_last(history: DataFrame) -> DataFrame:
    """One row per (meter, vintage, hour): the last written. Values are copied unchanged.

    Distinct rows written at the same instant are broken by their values, the
    largest first, so a rerun always keeps the same row.
    """
    row = F.struct("written_at", "predicted", "lower", "upper", "model_order")
    return (history.groupBy("meter_id", "forecast_date", "hour")
            .agg(F.max(row).alias("r"))
            .select("meter_id", "forecast_date", "hour", "r.predicted", "r.lower", "r.upper",
                    "r.model_order", "r.written_at"))


def vintage_history(hourly: DataFrame, vintages: DataFrame, days: int = C.HISTORY_DAYS) -> DataFrame:
    """The hours before each vintage's issue time, copied to it with that time as ``as_of``.

    Vintages are spread over the days they look back on, so the join is on meter and day and
    makes only the rows of the windows.
    """
    issue = F.col("as_of")
    spread = (vintages.select("meter_id", F.col("forecast_date").alias("as_of")).distinct()
              .withColumn("day", F.explode(F.sequence(F.date_sub(F.to_date(issue), days), F.to_date(issue)))))
    return (hourly.withColumn("day", F.to_date("hour")).join(spread, ["meter_id", "day"])
            .where((F.col("hour") < issue) & (F.col("hour") >= issue - F.make_dt_interval(F.lit(days))))
            .select("meter_id", "as_of", "hour", "kwh"))


def calibrated_forecast(history: DataFrame, hourly: DataFrame, percent: int = 80,
                        horizon: int = C.HORIZON_HOURS) -> DataFrame:
    """Each meter's newest vintage with an interval that would have held ``percent`` of past measured hours.

    The older vintages give one ratio per measured hour: the error over the upper half-width of
    the interval. ``scale`` is the smallest ratio that ``percent`` of a meter's ratios don't exceed
    (1 for a meter without any), and the new interval is the stored half-width times ``scale`` on both sides,
    not below zero. Values that aren't finite count as missing; without a width there are no bounds.
    """
    rows = (dedup_keep_last(history)
            .select("meter_id", "forecast_date", "hour", finite_or_null("predicted").alias("predicted"),
                    (finite_or_null("upper") - finite_or_null("predicted")).alias("width"))
            .withColumn("newest", F.max("forecast_date").over(Window.partitionBy("meter_id"))))
    past = rows.where((F.col("forecast_date") < F.col("newest")) & (F.col("width") > 0)
                      & (F.col("hour") > F.col("forecast_date"))
                      & (F.col("hour") <= F.col("forecast_date") + _hours(horizon)))
    ratios = F.sort_array(F.collect_list(F.abs(F.col("kwh") - F.col("predicted")) / F.col("width")))
    scales = (past.join(hourly, ["meter_id", "hour"]).where(F.col("kwh").isNotNull())
              .groupBy("meter_id").agg(ratios.alias("ratios"), F.count(F.lit(1)).alias("points"))
              .select("meter_id", "points",
                      F.element_at("ratios", F.expr(f"int((points * {percent} + 99) div 100)")).alias("ratio")))
    reach = F.when(F.col("width") >= 0, F.col("scale") * F.col("width"))
    return (rows.where(F.col("forecast_date") == F.col("newest")).join(scales, "meter_id", "left")
            .withColumn("scale", F.coalesce("ratio", F.lit(1.0)))
            .select("meter_id", "forecast_date", "hour", "predicted",
                    clip_non_negative(F.col("predicted") - reach).alias("lower"),
                    (F.col("predicted") + reach).alias("upper"), "scale",
                    F.coalesce("points", F.lit(0).cast("long")).alias("n_points")))


def forecast_skill(last: DataFrame, baseline: DataFrame, actual: DataFrame,
                   horizon: int = C.HORIZON_HOURS) -> DataFrame:
    """Mean error of stored forecasts against that of a baseline, over the same hours per meter.

    ``baseline`` holds the baseline's ``predicted`` per vintage (``as_of``) and hour, ``actual``
    the measured ``kwh``. Skill is the share of the baseline's error that the forecasts avoid.
    """
    scored = last.where((F.col("hour") > F.col("forecast_date")) & is_finite("predicted")
                        & (F.col("hour") <= F.col("forecast_date") + _hours(horizon)))
    naive = baseline.select("meter_id", F.col("as_of").alias("forecast_date"), "hour",
                            F.col("predicted").alias("naive"))
    points = (scored.select("meter_id", "forecast_date", "hour", "predicted")
              .join(naive, ["meter_id", "forecast_date", "hour"])
              .join(actual.select("meter_id", "hour", "kwh"), ["meter_id", "hour"]))
    per_vintage = points.groupBy("meter_id", "forecast_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(F.col("kwh") - F.col("predicted"))).alias("model"),
        F.sum(F.abs(F.col("kwh") - F.col("naive"))).alias("naive"))
    n = F.sum("n")
    return (per_vintage.groupBy("meter_id")
            .agg(F.count(F.lit(1)).alias("n_vintages"), n.alias("n_points"),
                 (F.sum("model") / n).alias("mae_model"), (F.sum("naive") / n).alias("mae_naive"))
            .withColumn("skill", F.when(F.col("mae_naive") != 0,
                                        F.lit(1.0) - F.col("mae_model") / F.col("mae_naive"))))


def stored_forecast(history: DataFrame) -> DataFrame:
    """Forecast table after writing each vintage in turn, newest replacing older hours.

    Equal to the sequence of replace-writes: each ``(meter, hour)`` keeps the
    row of the greatest ``forecast_date`` that holds it. The history is
    partitioned once on ``(meter_id, hour)``, which serves both the rerun
    collapse and the replacement.
    """
    clustered = history.repartition("meter_id", "hour")
    last = dedup_keep_last(clustered)
    row = F.struct("forecast_date", "predicted", "lower", "upper", "model_order")
    return (last.groupBy("meter_id", "hour")
            .agg(F.max_by(row, "forecast_date").alias("r"))
            .select("meter_id", "r.forecast_date", "hour", "r.predicted", "r.lower", "r.upper",
                    "r.model_order"))


def latest_mature_forecast(history: DataFrame, as_of: datetime,
                           horizon: int = C.HORIZON_HOURS) -> DataFrame:
    """Per meter, the newest vintage issued at least ``horizon`` hours before the run hour."""
    limit = F.date_trunc("hour", F.lit(as_of)) - _hours(horizon)
    return (history.where(F.col("forecast_date") <= limit)
            .groupBy("meter_id").agg(F.max("forecast_date").alias("forecast_date")))


def vintage_vs_actual(vintages: DataFrame, hourly: DataFrame,
                      horizon: int = C.HORIZON_HOURS) -> DataFrame:
    """Rows of each vintage within ``(F, F + horizon]`` joined to measured hours.

    Non-finite values become NULL. ``actual`` is the raw hourly total.
    """
    rows = vintages.where((F.col("hour") > F.col("forecast_date"))
                          & (F.col("hour") <= F.col("forecast_date") + _hours(horizon)))
    actual = hourly.select("meter_id", "hour", F.col("kwh").alias("actual"))
    return (rows.join(actual, ["meter_id", "hour"], "inner")
            .select("meter_id", "forecast_date", "hour",
                    finite_or_null("actual").alias("actual"),
                    finite_or_null("predicted").alias("predicted"),
                    finite_or_null("lower").alias("lower"),
                    finite_or_null("upper").alias("upper"), "model_order"))


def error_metrics(joined: DataFrame, keys: list[str], with_model_order: bool = True) -> DataFrame:
    """MAE, MSE, RMSE, MAPE, 80% coverage and point count per group.

    Errors use rows with both values; MAPE only rows with a positive actual;
    coverage rows with the actual and both bounds, ends inclusive.
    """
    a, p, lo, hi = F.col("actual"), F.col("predicted"), F.col("lower"), F.col("upper")
    both = a.isNotNull() & p.isNotNull()
    e = a - p
    complete = a.isNotNull() & lo.isNotNull() & hi.isNotNull()
    aggs = [F.count_if(both).cast("int").alias("n_points"),
            F.avg(F.when(both, F.abs(e))).alias("mae"),
            F.avg(F.when(both, e * e)).alias("mse"),
            (F.lit(100.0) * F.avg(F.when(both & (a > 0), F.abs(e / a)))).alias("mape"),
            (F.lit(100.0) * F.avg(F.when(complete, ((lo <= a) & (a <= hi)).cast("double"))))
            .alias("coverage_80")]
    if with_model_order:
        aggs.append(F.min_by("model_order", "hour").alias("model_order"))
    out = joined.groupBy(*keys).agg(*aggs).withColumn("rmse", F.sqrt("mse"))
    return out


def evaluate_previous_forecast(history: DataFrame, hourly: DataFrame, as_of: datetime,
                               horizon: int = C.HORIZON_HOURS) -> DataFrame:
    """Score each meter's latest mature vintage against measured hours.

    A meter whose vintage has no measured hour gets no row.
    """
    mature = latest_mature_forecast(history, as_of, horizon)
    vintage = dedup_keep_last(history.join(mature, ["meter_id", "forecast_date"], "left_semi"))
    m = error_metrics(vintage_vs_actual(vintage, hourly, horizon), ["meter_id", "forecast_date"])
    return m.select("meter_id", "forecast_date", F.lit(as_of).alias("evaluation_date"),
                    F.lit(horizon).alias("horizon_hours"), "mae", "mse", "rmse", "mape",
                    "coverage_80", "n_points", "model_order")


def score_all_vintages(history: DataFrame, hourly: DataFrame,
                       horizon: int = C.HORIZON_HOURS) -> DataFrame:
    m = error_metrics(vintage_vs_actual(dedup_keep_last(history), hourly, horizon),
                      ["meter_id", "forecast_date"])
    return m.select("meter_id", "forecast_date", "mae", "mse", "rmse", "mape", "coverage_80",
                    "n_points", "model_order")


def accuracy_by_lead_time(history: DataFrame, hourly: DataFrame,
                          horizon: int = C.HORIZON_HOURS) -> DataFrame:
    """Fleet accuracy by lead time, 1 to ``horizon`` hours ahead."""
    joined = (vintage_vs_actual(dedup_keep_last(history), hourly, horizon)
              .withColumn("lead_hours", hours_between(F.col("hour"), F.col("forecast_date"))))
    m = error_metrics(joined, ["lead_hours"], with_model_order=False)
    return (m.where(F.col("n_points") > 0)
            .select("lead_hours", F.col("n_points").cast("long").alias("n_points"), "mae",
                    "rmse", "coverage_80"))


def latest_scores(score_history: DataFrame) -> DataFrame:
    """One stored score per (meter, vintage, horizon): latest evaluation, then larger id."""
    row = F.struct(*[c for c in PERFORMANCE_COLUMNS
                     if c not in ("meter_id", "forecast_date", "horizon_hours")])
    order = F.struct("evaluation_date", "score_id")
    return (score_history.groupBy("meter_id", "forecast_date", "horizon_hours")
            .agg(F.max_by(row, order).alias("r"))
            .select("meter_id", "forecast_date", "horizon_hours", "r.*")
            .select(*PERFORMANCE_COLUMNS))


def finite_metrics(scores: DataFrame) -> DataFrame:
    """Store NaN and infinite metrics as NULL."""
    for c in ("mae", "mse", "rmse", "mape", "coverage_80"):
        scores = scores.withColumn(c, finite_or_null(c))
    return scores


def forecast_anomalies(history: DataFrame) -> DataFrame:
    """Stored forecast rows with invalid or inconsistent values, with the first issue found."""
    p, lo, hi = F.col("predicted"), F.col("lower"), F.col("upper")
    issue = (F.when(~is_finite(p), F.lit("predicted_not_finite"))
             .when(p < 0, F.lit("predicted_negative"))
             .when(lo.isNull() | hi.isNull(), F.lit("bounds_missing"))
             .when(~is_finite(lo) | ~is_finite(hi), F.lit("bound_not_finite"))
             .when(hi < p, F.lit("upper_below_predicted"))
             .when(lo > p, F.lit("lower_above_predicted")))
    return (history.distinct().withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("meter_id", "forecast_date", "hour", "written_at", "predicted", "issue"))
