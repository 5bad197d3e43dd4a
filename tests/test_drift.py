"""Kolmogorov-Smirnov distance and exact p-value."""

from datetime import datetime, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from meterpulse.functions import constants as C
from meterpulse.operators import medallion as M
from meterpulse.plans import forecasts
from meterpulse.plans.common import hourly


def enumerate_paths(n1, n2, d):
    hit = total = 0
    for picks in combinations(range(n1 + n2), n1):
        chosen, i, j, touched = set(picks), 0, 0, False
        for k in range(n1 + n2):
            if k in chosen:
                i += 1
            else:
                j += 1
            touched |= abs(i * n2 - j * n1) >= d
        hit += touched
        total += 1
    return hit / total


def samples(spark, rows):
    return spark.createDataFrame(rows, "meter_id long, kwh double, current boolean")


def test_hourly_totals_carry_no_message_texts(spark):
    at = lambda minute: datetime(2025, 1, 1, 5, minute, tzinfo=timezone.utc)
    topic = "linky/sensor/lixee_zlinky_tic_low/state"
    sent = [(1, 7, at(1), at(2), topic, "1000"), (2, 7, at(50), at(51), topic, "2500"), (3, 7, at(50), at(55), topic, "3000")]
    telemetry = spark.createDataFrame(sent + sent, "msg_id long, meter_id long, ts timestamp, received_at timestamp, "
                                                   "topic string, payload string")
    tariffs = spark.createDataFrame([("low", "BLUE", "HC", 1, 0.001)],
                                    "metric string, tariff_colour string, period string, tier_num int, kwh_per_unit double")
    hourly = M.hourly_from_telemetry(telemetry, tariffs)
    assert [(r.meter_id, r.kwh) for r in hourly.collect()] == [(7, 2.0)]
    grouped = [line for line in hourly._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert grouped and not any("payload" in line or "topic" in line for line in grouped)


def landed(spark, folder, meters, hours):
    """Two counter messages per meter and hour up to 2025-01-06, made up for the test, with their tariff table."""
    last = F.lit(datetime(2025, 1, 6, tzinfo=timezone.utc))
    meter, hour, minute = F.col("id") % meters, F.floor(F.col("id") / meters / 2), F.floor(F.col("id") / meters) % 2 * 30
    ts = last - F.make_dt_interval(F.lit(0), hour, 60 - minute)
    (spark.range(meters * hours * 2)
     .select(F.col("id").alias("msg_id"), meter.alias("meter_id"), ts.alias("ts"), ts.alias("received_at"),
             F.lit("linky/sensor/lixee_zlinky_tic_low/state").alias("topic"),
             (minute * (hour % 7 + meter)).cast("string").alias("payload"))
     .write.parquet(f"{folder}/telemetry.parquet"))
    spark.createDataFrame([("low", "BLUE", "HC", 1, 0.001)],
                          "metric string, tariff_colour string, period string, tier_num int, kwh_per_unit double"
                          ).write.parquet(f"{folder}/tariff_tiers.parquet")
    return str(folder)


def test_more_messages_make_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "MESSAGES_PER_TASK", 1_000)
    folder = landed(spark, tmp_path, meters=20, hours=500)
    telemetry, tariffs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("telemetry", "tariff_tiers"))
    silver = M.medallion(telemetry, tariffs)["silver"]
    per_task = [r["count"] for r in silver.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 20_000 and max(per_task) < 1_500


def test_distance_takes_its_six_weeks_from_even_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "MESSAGES_PER_TASK", 1_000)
    folder = landed(spark, tmp_path, meters=10, hours=1_100)
    found = forecasts.ks_statistic(spark, folder).collect()
    assert sorted((r.meter_id, r.n_current, r.n_previous) for r in found) == [(m, 504, 504) for m in range(10)]
    hours = hourly(spark, folder, datetime(2024, 11, 25, tzinfo=timezone.utc), datetime(2025, 1, 6, tzinfo=timezone.utc))
    per_task = [r["count"] for r in hours.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 10 * 1_008 and max(per_task) < 750
