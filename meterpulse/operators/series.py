"""Regular hourly series per meter: window, grid, gap fill, outlier cap, split.

Every operator takes ``keys``, the columns that identify one series. For a
single run this is ``("meter_id",)``; replays over many run times use
``("meter_id", "as_of")`` so that all runs are computed in one job. Windows
are always partitioned by the series key. A series holds one row per hour
whatever the telemetry rate of its meter, so these partitions stay small.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterpulse.functions import constants as C
from meterpulse.functions.expressions import clip_non_negative, hours_between

KEY = ("meter_id",)


def _w(keys) -> Window:
    return Window.partitionBy(*keys)


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


# -- windows -------------------------------------------------------------------

def with_as_of(hourly: DataFrame, as_of: datetime) -> DataFrame:
    return hourly.withColumn("as_of", F.lit(as_of))


def trailing_window(hourly: DataFrame, as_of: datetime | None = None,
                    days: int = C.HISTORY_DAYS) -> DataFrame:
    """Rows with ``as_of - days <= hour <= as_of`` and a value.

    Without an ``as_of`` argument the frame must carry an ``as_of`` column.
    The upper bound keeps a replay from seeing the future.
    """
    if as_of is not None:
        hourly = with_as_of(hourly, as_of)
    a = F.col("as_of")
    return hourly.where(F.col("kwh").isNotNull()
                        & (F.col("hour") >= a - _days(days)) & (F.col("hour") <= a))


def run_times(first: datetime, last: datetime, every_hours: int) -> list[datetime]:
    out, t = [], first
    while t <= last:
        out.append(t)
        t += timedelta(hours=every_hours)
    return out


def replicate_for_runs(hourly: DataFrame, first_run: datetime, last_run: datetime,
                       every_hours: int, span_before: timedelta,
                       span_after: timedelta = timedelta(0)) -> DataFrame:
    """Copy each row to every run time ``T`` with ``T - span_before <= hour <= T + span_after``.

    Runs are evenly spaced, so the run indices that see a row follow from its
    hour by arithmetic; each row is exploded into only the runs that need it,
    without a join. The run time is the ``as_of`` column.
    """
    n_runs = len(run_times(first_run, last_run, every_hours))
    step = every_hours * 3600
    rel = F.unix_seconds(F.col("hour")) - F.lit(int(first_run.timestamp()))
    lo = F.ceil((rel - F.lit(int(span_after.total_seconds()))) / F.lit(step))
    hi = F.floor((rel + F.lit(int(span_before.total_seconds()))) / F.lit(step))
    lo = F.greatest(lo, F.lit(0)).cast("int")
    hi = F.least(hi, F.lit(n_runs - 1)).cast("int")
    k = F.explode(F.sequence(lo, hi))
    out = hourly.where(hi >= lo).withColumn("_k", k)
    return (out.withColumn("as_of", F.lit(first_run)
                           + F.make_dt_interval(F.lit(0), F.col("_k") * F.lit(every_hours)))
            .drop("_k"))


def latest_before(rows: DataFrame, versions: DataFrame, keys, at: Column, since: Column,
                  strict: bool = True) -> DataFrame:
    """``rows`` with ``latest``: the newest of ``versions`` from before ``at``, as a struct, or NULL.

    Both sides are shuffled once on ``keys`` and read in order of time, so no pairs are made.
    Unless ``strict``, a version from exactly ``at`` counts too.
    """
    side = rows.select(*keys, at.alias("_at"), F.lit(not strict).alias("_after"), F.struct("*").alias("_row"))
    known = versions.select(*keys, since.alias("_at"), F.lit(strict).alias("_after"), F.struct("*").alias("latest"))
    past = _w(keys).orderBy("_at", "_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (side.unionByName(known, allowMissingColumns=True)
            .withColumn("latest", F.last("latest", ignorenulls=True).over(past))
            .where(F.col("_row").isNotNull()).select("_row.*", "latest"))


# -- grid and gap filling ------------------------------------------------------

def _segments(rows: DataFrame, keys) -> DataFrame:
    """Each present hour with the next present hour of its series."""
    w = _w(keys).orderBy("hour")
    return (rows.withColumn("next_hour", F.lead("hour").over(w))
            .withColumn("next_kwh", F.lead("kwh").over(w))
            .withColumn("n", F.coalesce(hours_between(F.col("next_hour"), F.col("hour")), F.lit(1)))
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
            .withColumn("hour", F.col("hour") + F.make_dt_interval(F.lit(0), F.col("k"))))


def hourly_grid(rows: DataFrame, keys=KEY) -> DataFrame:
    """Every whole hour from a series' first to last row, NULL where absent.

    The grid is generated between consecutive present hours, so it needs no
    join back to the data.
    """
    seg = _segments(rows, keys)
    return seg.select(*keys, "hour", F.when(F.col("k") == 0, F.col("kwh")).alias("kwh"))


def interpolate_missing_hours(rows: DataFrame, keys=KEY, keep_raw: bool = False) -> DataFrame:
    """Fill each gap linearly between its neighbours, with no limit, then floor at 0.

    A hour k steps after a present value v0 whose next present value v1 is n
    hours later gets ``v0 + (v1 - v0)·k/n``. Flooring comes after filling.
    With ``keep_raw`` the measured value is kept as ``raw`` (NULL where filled).
    """
    seg = _segments(rows, keys)
    k, n = F.col("k"), F.col("n")
    filled = F.when(k == 0, F.col("kwh")).otherwise(
        F.col("kwh") + (F.col("next_kwh") - F.col("kwh")) * k / n)
    extra = [F.when(k == 0, F.col("kwh")).alias("raw")] if keep_raw else []
    return seg.select(*keys, "hour", clip_non_negative(filled).alias("kwh"),
                      (k > 0).alias("filled"), *extra)


def with_fence(rows: DataFrame, keys=KEY, factor: float = C.IQR_FACTOR,
               approx_accuracy: int | None = None) -> DataFrame:
    """Add ``q1``, ``q3`` and ``cap = q3 + factor·(q3 - q1)`` per series.

    Quartiles are exact and linearly interpolated (as pandas computes them),
    unless ``approx_accuracy`` asks for ``percentile_approx``, whose values are
    data points within a rank error of ``n / accuracy``.
    """
    w = _w(keys)
    if approx_accuracy:
        q = F.percentile_approx("kwh", [0.25, 0.75], approx_accuracy).over(w)
    else:
        q = F.percentile(F.col("kwh"), F.array(F.lit(0.25), F.lit(0.75))).over(w)
    return (rows.withColumn("_q", q)
            .withColumn("q1", F.col("_q")[0]).withColumn("q3", F.col("_q")[1]).drop("_q")
            .withColumn("cap", F.col("q3") + F.lit(factor) * (F.col("q3") - F.col("q1"))))


def fence_summary(rows: DataFrame, keys=KEY, factor: float = C.IQR_FACTOR,
                  approx_accuracy: int | None = None) -> DataFrame:
    """One row per series: ``q1``, ``q3``, ``cap`` and the count of values above the cap."""
    fenced = with_fence(rows, keys, factor, approx_accuracy)
    return (fenced.groupBy(*keys)
            .agg(F.first("q1").alias("q1"), F.first("q3").alias("q3"),
                 F.first("cap").alias("cap"),
                 F.count_if(F.col("kwh") > F.col("cap")).alias("n_capped")))


def cap_outliers(rows: DataFrame, keys=KEY, factor: float = C.IQR_FACTOR) -> DataFrame:
    """Cap values at the upper fence of their series; the lower side is left alone."""
    fenced = with_fence(rows, keys, factor)
    return fenced.withColumn("kwh", F.least(F.col("kwh"), F.col("cap"))).drop("q1", "q3", "cap")


def clean(rows: DataFrame, keys=KEY, keep_raw: bool = False) -> DataFrame:
    """Gap fill, floor at zero and cap outliers, keeping the ``filled`` flag."""
    return cap_outliers(interpolate_missing_hours(rows, keys, keep_raw), keys)


def prepare_series(hourly: DataFrame, as_of: datetime | None = None, keys=KEY,
                   days: int = C.HISTORY_DAYS) -> DataFrame:
    """Cleaned hourly series of the trailing window, shared by training, forecasting and drift.

    With ``as_of`` given, one window ending there; otherwise ``hourly`` carries
    an ``as_of`` column and ``keys`` should include it (one series per run).
    Output: ``keys``, ``hour``, ``kwh``.
    """
    window = trailing_window(hourly, as_of, days)
    return clean(window.select(*keys, "hour", "kwh"), keys).select(*keys, "hour", "kwh")


def drift_samples(hourly: DataFrame, keys=KEY, days: int = C.HISTORY_DAYS) -> DataFrame:
    """Both drift samples of each series from one pass over its hourly rows.

    ``hourly`` carries an ``as_of`` column. The current sample is the cleaned
    window ``[as_of - days, as_of]``; the previous one the raw, non-NULL
    values of ``[as_of - 2·days, as_of - days)``. Rows are tagged by window
    and cleaned per (series, window), so one scan feeds both samples.
    Output: ``keys``, ``hour``, ``kwh`` and ``current`` (boolean).
    """
    a, h = F.col("as_of"), F.col("hour")
    cur = (h >= a - _days(days)) & (h <= a)
    prev = (h >= a - _days(2 * days)) & (h < a - _days(days))
    tagged = (hourly.where(F.col("kwh").isNotNull() & (cur | prev))
              .withColumn("current", cur))
    skeys = tuple(keys) + ("current",)
    cleaned = clean(tagged.select(*skeys, "hour", "kwh"), skeys, keep_raw=True)
    return (cleaned.where(F.col("current") | ~F.col("filled"))
            .select(*keys, "hour", F.when(F.col("current"), F.col("kwh")).otherwise(F.col("raw"))
                    .alias("kwh"), "current"))


def clean_full_history(hourly: DataFrame, keys=KEY) -> DataFrame:
    """Gap fill, floor and cap over each meter's whole history."""
    return clean(hourly.select(*keys, "hour", "kwh"), keys)


def chronological_split(series: DataFrame, keys=KEY, ratio: float = C.TRAIN_RATIO) -> DataFrame:
    """First ``floor(n·ratio)`` points of each series train, the rest test.

    The ratio is a double, so 90 points give 62 and 28 as in floating point.
    """
    w = _w(keys)
    return (series.withColumn("pos", F.row_number().over(w.orderBy("hour")))
            .withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("split", F.when(F.col("pos") <= F.floor(F.col("_n") * F.lit(float(ratio))),
                                        F.lit("train")).otherwise(F.lit("test")))
            .drop("_n"))


def series_summary(series: DataFrame, keys=KEY) -> DataFrame:
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("kwh").alias("mean_kwh"),
        F.stddev_pop("kwh").alias("std_pop"), F.stddev_samp("kwh").alias("std_samp"),
        F.min("kwh").alias("min_kwh"), F.max("kwh").alias("max_kwh"))


def gap_count(grid: DataFrame, keys=KEY) -> DataFrame:
    return (grid.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_hours"),
                 F.count_if(F.col("kwh").isNull()).alias("n_missing"))
            .withColumn("missing_pct", F.lit(100.0) * F.col("n_missing") / F.col("n_hours")))


# -- fleet reports from hourly totals -------------------------------------------

def outage_periods(hourly: DataFrame) -> DataFrame:
    """Maximal runs of missing hours strictly inside each meter's history."""
    w = Window.partitionBy("meter_id").orderBy("hour")
    nxt = hourly.select("meter_id", "hour").withColumn("next_hour", F.lead("hour").over(w))
    gap = hours_between(F.col("next_hour"), F.col("hour")) - 1
    one_hour = F.make_dt_interval(F.lit(0), F.lit(1))
    return (nxt.where(gap > 0)
            .select("meter_id", (F.col("hour") + one_hour).alias("gap_start"),
                    (F.col("next_hour") - one_hour).alias("gap_end"), gap.alias("hours")))


def meter_completeness_daily(hourly: DataFrame) -> DataFrame:
    """Hours with data per meter and UTC day, days without data included as 0."""
    per_day = (hourly.groupBy("meter_id", F.to_date("hour").alias("day"))
               .agg(F.count(F.lit(1)).cast("int").alias("hours_present")))
    w = Window.partitionBy("meter_id").orderBy("day")
    nxt = per_day.withColumn("next_day", F.lead("day").over(w))
    span = F.coalesce(F.datediff("next_day", "day"), F.lit(1))
    k = F.explode(F.sequence(F.lit(0), span - 1))
    return (nxt.withColumn("k", k)
            .select("meter_id", F.date_add("day", F.col("k")).alias("day"),
                    F.when(F.col("k") == 0, F.col("hours_present")).otherwise(F.lit(0))
                    .alias("hours_present")))


def fleet_hourly_load(hourly: DataFrame) -> DataFrame:
    return (hourly.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("meters"), F.sum("kwh").alias("total_kwh"))
            .withColumn("mean_kwh", F.col("total_kwh") / F.col("meters")))


def approx_fleet_load_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of meter consumption per hour.

    ``percentile_approx`` keeps a bounded sketch per hour, so the cost does not
    grow with the fleet; its rank error is at most ``meters / accuracy``.
    """
    q = F.percentile_approx("kwh", [0.5, 0.9, 0.99], accuracy)
    return (hourly.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("meters"), q.alias("_q"))
            .select("hour", "meters", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def daily_tier_consumption(gold: DataFrame) -> DataFrame:
    return (gold.groupBy("meter_id", F.to_date("hour").alias("day"), "tariff_colour",
                         "period", "tier_num")
            .agg(F.sum("consumption_kwh").alias("kwh"), F.count(F.lit(1)).alias("hours")))


def top_consumers(series: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` meters with the largest total, ties to the smaller meter id.

    The limit is the feature: Spark keeps only the top ``n`` per partition
    before merging, so no task sees more than ``n`` rows per partition.
    """
    totals = series.groupBy("meter_id").agg(F.sum("kwh").alias("total_kwh"))
    order = [F.col("total_kwh").desc(), F.col("meter_id").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "meter_id", "total_kwh")


def daily_load_profile(series: DataFrame, keys=KEY) -> DataFrame:
    """Mean consumption of each series for each hour of the day (0 to 23)."""
    return (series.groupBy(*keys, F.hour("hour").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("kwh").alias("mean_kwh"),
                 F.min("kwh").alias("min_kwh"), F.max("kwh").alias("max_kwh")))


def tariff_colour_share(gold: DataFrame) -> DataFrame:
    """Monthly consumption per meter by day colour and period, with its share of the month.

    The month total comes from a window over the meter's few colour-period
    rows of that month, after the hourly rows are summed.
    """
    monthly = (gold.groupBy("meter_id", F.trunc(F.to_date("hour"), "month").alias("month"),
                            "tariff_colour", "period")
               .agg(F.sum("consumption_kwh").alias("kwh"), F.count(F.lit(1)).alias("hours")))
    total = F.sum("kwh").over(Window.partitionBy("meter_id", "month"))
    return monthly.withColumn(
        "share_pct", F.when(total != 0, F.lit(100.0) * F.col("kwh") / total))
