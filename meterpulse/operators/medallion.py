"""Bronze, silver and gold tables of meter telemetry.

Partitioning plan. Raw messages are hash-partitioned once on
``(meter_id, hour)``, where ``hour`` is the reading time floored to the hour.
Every later step groups on a superset of those columns: bronze deduplicates on
``(meter_id, hour, msg_id)`` (exact copies share every column), silver on
``(meter_id, hour, tier_num, ts)``, gold on ``(meter_id, hour, tier_num)`` and
the hourly total on ``(meter_id, hour)``. Spark therefore plans a single
exchange of raw rows for the whole chain. Partitioning on the hour as well as
the meter spreads a high-rate meter over many tasks; only the small hourly
result is later shuffled by meter alone.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterpulse.functions import constants as C
from meterpulse.functions.expressions import (
    is_subscribed, payload_value, topic_to_metric, trunc_hour)
from meterpulse.operators.dimensions import small_dimension

BRONZE_COLUMNS = ["msg_id", "meter_id", "ts", "received_at", "metric", "value", "day"]
QUARANTINE_COLUMNS = ["msg_id", "meter_id", "ts", "received_at", "topic", "payload"]
SILVER_COLUMNS = ["meter_id", "ts", "tariff_colour", "period", "tier_num", "energy_kwh",
                  "received_at", "msg_id"]
GOLD_COLUMNS = ["meter_id", "hour", "tariff_colour", "period", "tier_num",
                "consumption_kwh", "cumulative_kwh"]


def cluster_by_meter_hour(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add ``hour`` and hash-partition on ``(meter_id, hour)``: the one raw shuffle.

    Without ``tasks`` the session's settings give the number of partitions.
    """
    count = [] if tasks is None else [tasks]
    return messages.withColumn("hour", trunc_hour("ts")).repartition(*count, "meter_id", "hour")


def tasks_for(messages: DataFrame) -> int:
    """How many tasks should share ``messages``, so that more messages do not make larger tasks.

    Counting reads no texts: of a Parquet table only the columns that ``messages`` is filtered by.
    """
    full = math.ceil(messages.count() / C.MESSAGES_PER_TASK)
    return max(full, messages.sparkSession.sparkContext.defaultParallelism)


def _parsed(messages: DataFrame) -> DataFrame:
    return (messages.where(is_subscribed("topic"))
            .withColumn("value", payload_value("payload")))


def _numeric(messages: DataFrame) -> DataFrame:
    """Subscribed messages with a numeric payload, copies included, as metric and value."""
    return (_parsed(messages).where(F.col("value").isNotNull())
            .select("msg_id", "meter_id", "ts", "received_at", topic_to_metric("topic").alias("metric"), "value"))


def bronze(messages: DataFrame, clustered: bool = False, tasks: int | None = None) -> DataFrame:
    """Subscribed messages with a numeric payload, one row per ``msg_id``.

    ``metric`` is the topic with the prefix and suffix literals removed,
    ``value`` the payload as a double and ``day`` the UTC date of arrival.
    Redeliveries (new ``msg_id``) stay separate rows; a NULL ``ts`` is kept.
    The result keeps the ``hour`` column for the steps that follow.
    """
    rows = _parsed(messages).where(F.col("value").isNotNull())
    if not clustered:
        rows = cluster_by_meter_hour(rows, tasks)
    # Rows sharing a msg_id are exact copies, so a distinct over the whole row
    # removes them; it plans as a hash aggregate within the (meter, hour) partitioning.
    raw = ["msg_id", "meter_id", "ts", "received_at", "topic", "payload", "value", "hour"]
    return (rows.select(*raw).distinct()
            .withColumn("metric", topic_to_metric("topic"))
            .withColumn("day", F.to_date("received_at"))
            .select(*BRONZE_COLUMNS, "hour"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Subscribed messages whose payload is not a finite number, one row per ``msg_id``."""
    return (_parsed(messages).where(F.col("value").isNull())
            .dropDuplicates(["msg_id"])
            .select(*QUARANTINE_COLUMNS))


def _tier_readings(bronze_rows: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Bronze rows of tariff counters with a reading time, in kWh."""
    tiers = small_dimension(tariffs.select("metric", "tariff_colour", "period",
                                           "tier_num", "kwh_per_unit"), max_rows=1000)
    if "hour" not in bronze_rows.columns:
        # Rows read back from a bronze table: restore the (meter, hour) partitioning
        # so that silver and gold again share a single exchange.
        bronze_rows = cluster_by_meter_hour(bronze_rows.where(F.col("ts").isNotNull()))
    return (bronze_rows.where(F.col("ts").isNotNull())
            .join(tiers, "metric")
            .withColumn("energy_kwh", F.col("value") * F.col("kwh_per_unit")))


def _latest_per_reading(readings: DataFrame) -> DataFrame:
    """One row per (meter, tier, ts): latest ``received_at``, then larger ``msg_id``."""
    best = F.max(F.struct("received_at", "msg_id", "energy_kwh"))
    return (readings.groupBy("meter_id", "hour", "tier_num", "ts", "tariff_colour", "period")
            .agg(best.alias("w"))
            .select("meter_id", "ts", "tariff_colour", "period", "tier_num",
                    F.col("w.energy_kwh").alias("energy_kwh"),
                    F.col("w.received_at").alias("received_at"),
                    F.col("w.msg_id").alias("msg_id"), "hour"))


def silver(bronze_rows: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Deduplicated cumulative reading per meter, tier and reading time, in kWh.

    Metrics must equal a tariff metric exactly; other sensors drop out.
    Negative values and counter decreases are kept as sent.
    """
    return _latest_per_reading(_tier_readings(bronze_rows, tariffs))


def gold_hourly(silver_rows: DataFrame) -> DataFrame:
    """Per meter, hour and tier: consumption ``max - min`` and closing counter ``max``.

    A lone reading gives 0; energy between one hour's last reading and the
    next hour's first is not counted, and counter resets are not detected.
    """
    if "hour" not in silver_rows.columns:
        silver_rows = silver_rows.withColumn("hour", trunc_hour("ts"))
    return (silver_rows.groupBy("meter_id", "hour", "tier_num", "tariff_colour", "period")
            .agg(F.min("energy_kwh").alias("lo"), F.max("energy_kwh").alias("hi"))
            .select("meter_id", "hour", "tariff_colour", "period", "tier_num",
                    (F.col("hi") - F.col("lo")).alias("consumption_kwh"),
                    F.col("hi").alias("cumulative_kwh")))


def hourly_total(gold_rows: DataFrame) -> DataFrame:
    """Total consumption per meter and hour over its tiers; absent hours stay absent."""
    return (gold_rows.groupBy("meter_id", "hour")
            .agg(F.sum("consumption_kwh").alias("kwh")))


def medallion(telemetry: DataFrame, tariffs: DataFrame) -> dict[str, DataFrame]:
    """Bronze, silver, gold and hourly totals from raw telemetry, each with one shuffle of raw rows.

    Silver keeps one row per reading, so copies of a message fall away there. It starts from the
    parsed messages instead of bronze rows: tasks then hold each message once, and without its texts.
    The number of tasks follows the number of messages, which bounds what one task holds.
    """
    tasks = tasks_for(telemetry)
    b = bronze(telemetry, tasks=tasks)
    timed = _numeric(telemetry).where(F.col("ts").isNotNull())
    s = silver(cluster_by_meter_hour(timed, tasks), tariffs)
    g = gold_hourly(s)
    return {"bronze": b, "silver": s, "gold": g, "hourly": hourly_total(g)}


def readings_between(telemetry: DataFrame, first_hour: datetime | None,
                     last_hour: datetime | None) -> DataFrame:
    """Messages whose reading time falls in the hours ``[first_hour, last_hour]``.

    The bounds are on ``ts`` itself, not on its hour, so Parquet can skip row
    groups outside the range at the scan.
    """
    if first_hour is not None:
        telemetry = telemetry.where(F.col("ts") >= F.lit(first_hour))
    if last_hour is not None:
        telemetry = telemetry.where(F.col("ts") < F.lit(last_hour) + F.expr("INTERVAL 1 HOUR"))
    return telemetry


def hourly_from_telemetry(telemetry: DataFrame, tariffs: DataFrame,
                          first_hour: datetime | None = None,
                          last_hour: datetime | None = None) -> DataFrame:
    """Hourly totals per meter, optionally only for the hours ``[first_hour, last_hour]``."""
    return medallion(readings_between(telemetry, first_hour, last_hour), tariffs)["hourly"]


def ingest_log(messages: DataFrame, tariffs: DataFrame, stored_silver: DataFrame) -> DataFrame:
    """What the daily loads of ``messages`` read, store, set aside and revise, one row per day of arrival.

    ``stored_silver`` is silver before the first of these loads. The days are counted as if
    loaded one after the other: a reading is new on the first day that brings it and revised on
    every later one, as later arrivals replace earlier ones. Each message and reading counts once
    per day. Messages without an arrival time belong to no load.
    """
    messages = messages.where(F.col("received_at").isNotNull())
    subscribed = F.coalesce(is_subscribed("topic"), F.lit(False))
    per_message = (messages.select(F.to_date("received_at").alias("run_day"), "msg_id", subscribed.alias("subscribed"),
                                   payload_value("payload").isNotNull().alias("numeric"))
                   .groupBy("run_day", "msg_id")
                   .agg(F.count(F.lit(1)).alias("copies"), F.max("subscribed").alias("subscribed"),
                        F.max("numeric").alias("numeric")))
    counts = per_message.groupBy("run_day").agg(
        F.sum("copies").alias("rows_read"), F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("subscribed") & F.col("numeric")).alias("stored"),
        F.count_if(F.col("subscribed") & ~F.col("numeric")).alias("quarantined"),
        F.count_if(~F.col("subscribed")).alias("ignored"))

    key = ["meter_id", "tier_num", "ts"]
    known = stored_silver.select(*key, F.to_date("ts").alias("hour_day"), F.to_date("received_at").alias("known_day"))
    arrivals = (_tier_readings(bronze(messages), tariffs)
                .groupBy("meter_id", "hour", "tier_num", "ts").agg(F.collect_set("day").alias("days"))
                .withColumn("hour_day", F.to_date("ts"))
                .join(known, [*key, "hour_day"], "left")
                .select("known_day", F.array_min("days").alias("first_day"), F.explode("days").alias("run_day")))
    is_new = F.col("known_day").isNull() & (F.col("run_day") == F.col("first_day"))
    replaces = F.col("run_day") > F.coalesce("known_day", "first_day")
    readings = arrivals.groupBy("run_day").agg(F.count_if(is_new).alias("silver_new"),
                                               F.count_if(replaces).alias("silver_revised"))
    return counts.join(readings, "run_day", "left").fillna(0, ["silver_new", "silver_revised"])


# -- gold refresh --------------------------------------------------------------

def refresh_cutoff(hour: Column, first_run: datetime, last_run: datetime,
                   lookback_hours: int = C.GOLD_LOOKBACK_HOURS) -> Column:
    """Arrival deadline of the readings of ``hour`` under hourly refreshes.

    A refresh at minute m of hour t rebuilds every hour from ``t - lookback``
    on, using silver as it stood at that minute. The last refresh to rebuild
    hour H is therefore the one of hour ``H + lookback`` (or the last run),
    and H was never built if it precedes the first run's window (NULL).
    """
    minute = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(last_run.minute))
    last_hour = F.lit(last_run.replace(minute=0, second=0, microsecond=0))
    first_hour = F.lit(first_run.replace(minute=0, second=0, microsecond=0))
    lookback = F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    cutoff = F.least(hour + lookback, last_hour) + minute
    return F.when(hour >= first_hour - lookback, cutoff)


def gold_after_refreshes(bronze_rows: DataFrame, tariffs: DataFrame, first_run: datetime,
                         last_run: datetime,
                         lookback_hours: int = C.GOLD_LOOKBACK_HOURS) -> DataFrame:
    """Final gold table after hourly refreshes from ``first_run`` to ``last_run``.

    Equivalent to running every refresh in turn, computed in one pass: each
    reading counts only if it arrived by the deadline of its hour, and silver
    is deduplicated among those arrivals.
    """
    readings = _tier_readings(bronze_rows, tariffs)
    cutoff = refresh_cutoff(F.col("hour"), first_run, last_run, lookback_hours)
    on_time = readings.where(F.col("received_at") <= cutoff)
    return gold_hourly(_latest_per_reading(on_time))


def silver_as_of(bronze_rows: DataFrame, tariffs: DataFrame, run_time: datetime) -> DataFrame:
    """Silver as it stood at ``run_time``: only messages received by then."""
    return silver(bronze_rows.where(F.col("received_at") <= F.lit(run_time)), tariffs)


def late_readings(bronze_rows: DataFrame, tariffs: DataFrame, first_run: datetime,
                  last_run: datetime,
                  lookback_hours: int = C.GOLD_LOOKBACK_HOURS) -> DataFrame:
    """Silver readings whose first arrival missed the last refresh of their hour.

    Only hours whose last refresh is a regular one (before the final run's
    window) are reported. ``received_at`` is the first arrival and
    ``energy_kwh`` the silver value.
    """
    readings = _tier_readings(bronze_rows, tariffs)
    last_hour = last_run.replace(minute=0, second=0, microsecond=0)
    per_key = (readings.groupBy("meter_id", "hour", "tier_num", "ts")
               .agg(F.min("received_at").alias("first_arrival"),
                    F.max(F.struct("received_at", "msg_id", "energy_kwh")).alias("w")))
    cutoff = refresh_cutoff(F.col("hour"), first_run, last_run, lookback_hours)
    open_from = F.lit(last_hour) - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    late = per_key.where((F.col("hour") < open_from) & (F.col("first_arrival") > cutoff))
    return late.select(
        "meter_id", "tier_num", "ts", F.col("first_arrival").alias("received_at"),
        ((F.unix_micros("first_arrival") - F.unix_micros("ts")) / F.lit(60_000_000.0))
        .alias("delay_minutes"),
        F.col("w.energy_kwh").alias("energy_kwh"))


def gold_corrections(stored: DataFrame, gold_rows: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rows of ``gold_rows`` that the stored gold table lacks or holds with other values.

    Differences up to ``tolerance`` kWh are rounding. Earlier values are NULL for missing rows.
    """
    old = stored.select("meter_id", "hour", "tier_num", F.col("consumption_kwh").alias("old_consumption_kwh"),
                        F.col("cumulative_kwh").alias("old_cumulative_kwh"))
    both = gold_rows.join(old, ["meter_id", "hour", "tier_num"], "left")
    moved = [F.abs(F.col(c) - F.col(f"old_{c}")) > tolerance for c in ("consumption_kwh", "cumulative_kwh")]
    return both.where(F.col("old_cumulative_kwh").isNull() | moved[0] | moved[1]).select(
        "meter_id", "hour", "tariff_colour", "period", "tier_num", "old_consumption_kwh", "consumption_kwh",
        "old_cumulative_kwh", "cumulative_kwh")


# -- data quality --------------------------------------------------------------

def counter_regressions(silver_rows: DataFrame) -> DataFrame:
    """Readings whose tier counter is lower than the reading just before it.

    The previous reading is found without ordering a whole meter in one task:
    inside each hour a window finds it, and for the first reading of an hour
    it is the last reading of the meter's previous non-empty hour, taken from
    a one-row-per-hour summary.
    """
    if "hour" not in silver_rows.columns:
        silver_rows = silver_rows.withColumn("hour", trunc_hour("ts"))
    r = silver_rows.select("meter_id", "tier_num", "hour", "ts", "energy_kwh")
    in_hour = Window.partitionBy("meter_id", "tier_num", "hour").orderBy("ts")
    within = (r.withColumn("prev_ts", F.lag("ts").over(in_hour))
              .withColumn("prev_kwh", F.lag("energy_kwh").over(in_hour))
              .where(F.col("prev_ts").isNotNull()))
    summary = (r.groupBy("meter_id", "tier_num", "hour")
               .agg(F.min("ts").alias("first_ts"),
                    F.min_by("energy_kwh", "ts").alias("first_kwh"),
                    F.max("ts").alias("last_ts"),
                    F.max_by("energy_kwh", "ts").alias("last_kwh")))
    by_hour = Window.partitionBy("meter_id", "tier_num").orderBy("hour")
    across = (summary
              .withColumn("prev_ts", F.lag("last_ts").over(by_hour))
              .withColumn("prev_kwh", F.lag("last_kwh").over(by_hour))
              .where(F.col("prev_ts").isNotNull())
              .select("meter_id", "tier_num", F.col("first_ts").alias("ts"),
                      F.col("first_kwh").alias("energy_kwh"), "prev_ts", "prev_kwh"))
    pairs = within.select("meter_id", "tier_num", "ts", "energy_kwh", "prev_ts",
                          "prev_kwh").unionByName(across)
    return (pairs.where(F.col("energy_kwh") < F.col("prev_kwh"))
            .withColumn("drop_kwh", F.col("prev_kwh") - F.col("energy_kwh")))


def ingest_quality(telemetry: DataFrame) -> DataFrame:
    """Daily ingest health per meter, counted over distinct messages.

    Exact copies share every column, so the first pass collapses them per
    ``msg_id`` while counting them; the second pass sums per meter and day.
    """
    value = payload_value("payload")
    sub = is_subscribed("topic")
    per_msg = (telemetry
               .withColumn("day", F.to_date("received_at"))
               .groupBy("meter_id", "day", "msg_id")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.first(sub.cast("int")).alias("subscribed"),
                    F.first((sub & value.isNull()).cast("int")).alias("quarantined"),
                    F.first((F.col("ts").isNotNull()
                             & (F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")))
                            .cast("int")).alias("late"),
                    F.first(F.col("ts").isNull().cast("int")).alias("null_ts")))
    return (per_msg.groupBy("meter_id", "day")
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_messages"),
                 F.sum("subscribed").cast("long").alias("subscribed"),
                 F.sum("quarantined").cast("long").alias("quarantined"),
                 F.sum("late").cast("long").alias("late"),
                 F.sum("null_ts").cast("long").alias("null_ts")))
