"""The latest state of every metric per meter, kept up to date from the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.functions.expressions import is_subscribed, payload_value, topic_to_metric, trimmed_payload
from meterpulse.sources.store import ParquetTable
from meterpulse.sources.tables import TELEMETRY_SCHEMA, stream_table

STATE_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()), T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_id", T.LongType()), T.StructField("state", T.StringType()),
    T.StructField("value", T.DoubleType())])


def metric_states(messages: DataFrame) -> DataFrame:
    """Subscribed messages with a reading time as states: text as sent, and its number if it is one."""
    return messages.where(is_subscribed("topic") & F.col("ts").isNotNull()).select(
        "meter_id", topic_to_metric("topic").alias("metric"), "ts", "received_at", "msg_id",
        trimmed_payload("payload").alias("state"), payload_value("payload").alias("value"))


def run_state_stream(spark: SparkSession, landing_dir: str, root: str,
                     max_files_per_trigger: int | None = None) -> ParquetTable:
    """Merge all messages not yet seen into the state table, then stop.

    A message replaces the stored state only if it is later by reading time, arrival and id,
    so batch boundaries, late arrivals and restarts don't change the table. It holds one row
    per meter and metric, whatever the number of messages.
    """
    table = ParquetTable(spark, f"{root}/metric_state", STATE_SCHEMA).create_if_absent()
    query = (stream_table(spark, landing_dir, "telemetry", TELEMETRY_SCHEMA, max_files_per_trigger)
             .writeStream
             .foreachBatch(lambda batch, _epoch: table.merge_latest(
                 metric_states(batch), ["meter_id", "metric"], ["ts", "received_at", "msg_id"]))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table
