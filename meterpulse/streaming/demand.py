"""Hourly power demand per meter from the message stream, with late readings set aside.

Two streams read the landed messages. One aggregates the readings that arrived in time in hourly
event-time windows and publishes each window again whenever it changes. Its state holds the hours
that can still change and drops the others as the watermark passes. The other one appends the late
readings, each message once, to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.functions.expressions import is_subscribed, payload_value, topic_to_metric
from meterpulse.sources.store import ParquetTable
from meterpulse.sources.tables import TELEMETRY_SCHEMA, stream_table

POWER_METRIC = "papp"
LATE_AFTER_HOURS = 3
#: How far messages may land out of order. Hours and copies within it are remembered.
DISORDER = "1 day"

DEMAND_SCHEMA = ("meter_id long, hour timestamp, readings long, mean_va double, max_va double, "
                 "peak_ts timestamp, day date")
LATE_SCHEMA = "meter_id long, ts timestamp, received_at timestamp, msg_id long, value double, day date"


def power_readings(messages: DataFrame) -> DataFrame:
    """Apparent power with a reading time, and whether it arrived ``late``."""
    late = F.col("received_at") > F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(LATE_AFTER_HOURS))
    return (messages.where(is_subscribed("topic") & (topic_to_metric("topic") == POWER_METRIC) & F.col("ts").isNotNull())
            .select("meter_id", "ts", "received_at", "msg_id", payload_value("payload").alias("value"), late.alias("late"))
            .where(F.col("value").isNotNull()))


def hourly_demand(readings: DataFrame) -> DataFrame:
    """Count, mean and peak of the readings per meter and hour; works on streams and tables.

    Of readings with the same time the first to arrive counts, then the one with the smaller id.
    """
    one = F.struct("ts", "received_at", "msg_id", "value")
    hours = (readings.groupBy("meter_id", F.window("ts", "1 hour").alias("w"))
             .agg(F.array_sort(F.collect_set(one)).alias("all")))
    first = F.filter("all", lambda x, i: (i == 0) | (x["ts"] != F.get("all", F.greatest(i - 1, F.lit(0)))["ts"]))
    kept = hours.select("meter_id", F.col("w.start").alias("hour"), first.alias("kept"))

    def values(found: str) -> Column:
        return F.transform(found, lambda x: x["value"])

    total = F.aggregate(values("kept"), F.lit(0.0), lambda a, x: a + x)
    peak = F.array_max(values("kept"))
    return (kept.withColumn("max_va", peak)
            .select("meter_id", "hour", F.size("kept").cast("long").alias("readings"), (total / F.size("kept")).alias("mean_va"),
                    "max_va", F.filter("kept", lambda x: x["value"] == F.col("max_va"))[0]["ts"].alias("peak_ts"),
                    F.to_date("hour").alias("day")))


def run_demand_stream(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None,
                      disorder: str = DISORDER) -> tuple[ParquetTable, ParquetTable]:
    """Process all messages not yet seen, then stop; returns the demand and the late readings.

    Messages count in any order within ``disorder``. Checkpoints under ``root`` let a later
    call go on where this one stopped.
    """
    demand = ParquetTable(spark, f"{root}/demand", DEMAND_SCHEMA, ("day",)).create_if_absent()
    late = ParquetTable(spark, f"{root}/late", LATE_SCHEMA, ("day",)).create_if_absent()

    def readings() -> DataFrame:
        return power_readings(stream_table(spark, landing_dir, "telemetry", TELEMETRY_SCHEMA, max_files_per_trigger))

    hours = hourly_demand(readings().where(~F.col("late")).withWatermark("ts", disorder))
    aside = (readings().where("late").withWatermark("received_at", disorder).dropDuplicatesWithinWatermark(["msg_id"])
             .withColumn("day", F.to_date("ts")).drop("late"))
    queries = [
        hours.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint-demand")
        .foreachBatch(lambda batch, _epoch: demand.upsert(batch, ["meter_id", "hour"])).trigger(availableNow=True).start(),
        aside.writeStream.outputMode("append").option("checkpointLocation", f"{root}/_checkpoint-late")
        .foreachBatch(lambda batch, _epoch: late.insert_new(batch, ["msg_id"])).trigger(availableNow=True).start()]
    for query in queries:
        query.awaitTermination()
    return demand, late


def with_late_rows(demand: DataFrame, late: DataFrame) -> DataFrame:
    """Demand per hour with the number of its late readings; hours with late ones alone have no figures."""
    counts = late.groupBy("meter_id", F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("late_rows"))
    return (demand.join(counts, ["meter_id", "hour"], "full")
            .select("meter_id", "hour", F.coalesce("readings", F.lit(0)).alias("readings"), "mean_va", "max_va", "peak_ts",
                    F.coalesce("late_rows", F.lit(0)).alias("late_rows")))
