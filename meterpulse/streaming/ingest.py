"""Streaming ingest of meter messages into bronze, quarantine, silver and gold.

Each micro-batch is handled by ``foreachBatch`` with keyed, idempotent writes:

* bronze appends only messages whose ``msg_id`` it does not hold yet (copies
  of a message share their arrival day, so only that day is checked);
* quarantine does the same for payloads that are not numbers;
* silver keeps, per ``(meter_id, tier_num, ts)``, the reading with the latest
  arrival, then the larger ``msg_id``, whatever batch it came in;
* gold (optional) recomputes the hours the batch touched from silver and
  upserts them, so every reading counts however late it lands.

A batch that is replayed after a failure therefore writes nothing new, and
the tables after the stream equal the batch computation whatever the batch
boundaries, arrival order or number of restarts. Writes touch only the day
partitions present in the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.operators import medallion as M
from meterpulse.sources.store import ParquetTable
from meterpulse.sources.tables import TELEMETRY_SCHEMA, stream_table

BRONZE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("meter_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("day", T.DateType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("meter_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("day", T.DateType())])
SILVER_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("tariff_colour", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("tier_num", T.IntegerType()), T.StructField("energy_kwh", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("msg_id", T.LongType()),
    T.StructField("day", T.DateType())])
GOLD_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()), T.StructField("hour", T.TimestampType()),
    T.StructField("tariff_colour", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("tier_num", T.IntegerType()), T.StructField("consumption_kwh", T.DoubleType()),
    T.StructField("cumulative_kwh", T.DoubleType()), T.StructField("day", T.DateType())])

INGEST_LOG_SCHEMA = ("run_day date, rows_read long, messages long, stored long, quarantined long, ignored long, "
                     "silver_new long, silver_revised long")

SILVER_KEY = ["meter_id", "tier_num", "ts"]
GOLD_KEY = ["meter_id", "hour", "tier_num"]


@dataclass
class IngestTables:
    bronze: ParquetTable
    quarantine: ParquetTable
    silver: ParquetTable
    gold: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "IngestTables":
        return cls(ParquetTable(spark, f"{root}/bronze", BRONZE_SCHEMA, ("day",)),
                   ParquetTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, ("day",)),
                   ParquetTable(spark, f"{root}/silver", SILVER_SCHEMA, ("day",)),
                   ParquetTable(spark, f"{root}/gold", GOLD_SCHEMA, ("day",)))


def write_batch(messages: DataFrame, tariffs: DataFrame, tables: IngestTables,
                with_gold: bool = False) -> None:
    """Idempotent writes of one micro-batch of landed messages."""
    messages = messages.persist()
    try:
        bronze_rows = M.bronze(messages).persist()
        tables.bronze.insert_new(bronze_rows, ["msg_id"])
        tables.quarantine.insert_new(
            M.quarantine(messages).withColumn("day", F.to_date("received_at")), ["msg_id"])
        fresh = M.silver(bronze_rows, tariffs).withColumn("day", F.to_date("ts"))
        tables.silver.merge_latest(fresh, SILVER_KEY, ["received_at", "msg_id"])
        if with_gold:
            touched = fresh.select("meter_id", "hour", "tier_num", "day").distinct()
            silver_rows = (tables.silver.read()
                           .join(touched.select("day").distinct(), "day", "left_semi")
                           .withColumn("hour", F.date_trunc("hour", "ts"))
                           .join(touched, ["meter_id", "hour", "tier_num", "day"], "left_semi"))
            tables.gold.upsert(M.gold_hourly(silver_rows).withColumn("day", F.to_date("hour")),
                               GOLD_KEY)
        bronze_rows.unpersist()
    finally:
        messages.unpersist()


def load_days(spark: SparkSession, messages: DataFrame, tariffs: DataFrame, root: str) -> ParquetTable:
    """Load whole days of arrived messages into the tables under ``root``; returns the log, one row per day.

    One day is a daily run; several days are a backfill with the same tables and log. The log rows
    are stored first and only if their day has none, so a run that failed halfway, or is repeated,
    completes the tables without counting its own rows as stored before.
    """
    tables = IngestTables.at(spark, root)
    log = ParquetTable(spark, f"{root}/ingest_log", INGEST_LOG_SCHEMA)
    log.insert_new(M.ingest_log(messages, tariffs, tables.silver.read()), ["run_day"])
    write_batch(messages, tariffs, tables)
    return log


def run_ingest_stream(spark: SparkSession, landing_dir: str, tariffs: DataFrame, root: str,
                      with_gold: bool = False, max_files_per_trigger: int | None = None,
                      table: str = "telemetry") -> IngestTables:
    """Process every landed telemetry file not yet seen, then stop.

    The checkpoint under ``root`` records which files were processed, so a
    later call continues where the previous one stopped.
    """
    tables = IngestTables.at(spark, root)
    for t in (tables.bronze, tables.quarantine, tables.silver, tables.gold):
        t.create_if_absent()
    tiers = tariffs.persist()
    stream = stream_table(spark, landing_dir, table, TELEMETRY_SCHEMA, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, _epoch: write_batch(df, tiers, tables, with_gold))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def refresh_gold(gold: ParquetTable, silver_now: DataFrame, run_hour_start, lookback_hours: int
                 ) -> None:
    """Rebuild gold for every hour from ``run_hour_start - lookback`` on; older rows stay.

    ``silver_now`` is silver as it stands at the run. Only the day partitions
    from the cutoff on are read and rewritten, so a rerun changes nothing.
    Silver only grows, so every rebuilt day still has rows.
    """
    cutoff = F.lit(run_hour_start) - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    first_day = F.to_date(cutoff)
    recent = silver_now.where(F.col("ts") >= cutoff).withColumn("hour", F.date_trunc("hour", "ts"))
    rebuilt = M.gold_hourly(recent).withColumn("day", F.to_date("hour"))
    kept = gold.read().where((F.col("day") >= first_day) & (F.col("hour") < cutoff))
    gold.replace_partitions(kept.unionByName(rebuilt.select(*kept.columns)))
