"""Energy bills, and how much of the energy the hourly totals count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterpulse.operators.dimensions import small_dimension


def monthly_bill(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly energy cost per meter from daily consumption and the price of each tier that day.

    Where several prices hold on a day, the one valid from the latest date wins, then the
    larger ``price_id``, so no day is billed twice. Consumption without a price is reported
    as ``unpriced_kwh``. Prices are picked per meter, day and tier, never per reading.
    """
    p = small_dimension(prices.select(F.col("tier_num").alias("priced_tier"), "valid_from", "valid_to",
                                      "price_id", "price_per_kwh"), max_rows=100_000)
    holds = ((F.col("tier_num") == F.col("priced_tier")) & (F.col("valid_from") <= F.col("day"))
             & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to"))))
    priced = (daily.join(p, holds, "left")
              .groupBy("meter_id", "day", "tariff_colour", "period", "tier_num")
              .agg(F.first("kwh").alias("kwh"),
                   F.max_by("price_per_kwh", F.struct("valid_from", "price_id")).alias("price")))
    unpriced = F.when(F.col("price").isNull(), F.col("kwh")).otherwise(F.lit(0.0))
    return (priced.groupBy("meter_id", F.trunc("day", "month").alias("month"))
            .agg(F.sum("kwh").alias("kwh"), F.sum(F.col("kwh") * F.col("price")).alias("cost_eur"),
                 F.sum(unpriced).alias("unpriced_kwh")))


def energy_reconciliation(silver_rows: DataFrame) -> DataFrame:
    """Per meter, tier and month: what the counter advanced, and what hourly consumption counted.

    Hourly consumption misses the energy between one hour's last reading and the next hour's
    first. Readings are reduced to one row per hour, then per month, before any window runs.
    """
    hours = (silver_rows.groupBy("meter_id", "hour", "tier_num")
             .agg((F.max("energy_kwh") - F.min("energy_kwh")).alias("kwh"),
                  F.min_by("energy_kwh", "ts").alias("opening"),
                  F.max_by("energy_kwh", "ts").alias("closing")))
    months = (hours.groupBy("meter_id", "tier_num", F.trunc("hour", "month").alias("first_day"))
              .agg(F.sum("kwh").alias("kwh"), F.min_by("opening", "hour").alias("opening"),
                   F.max_by("closing", "hour").alias("closing")))
    w = Window.partitionBy("meter_id", "tier_num").orderBy("first_day")
    advance = F.col("closing") - F.coalesce(F.lag("closing").over(w), F.col("opening"))
    last_day = F.coalesce(F.add_months(F.lead("first_day").over(w), -1), F.col("first_day"))
    read = F.col("month") == F.col("first_day")
    return (months.withColumn("advance", advance).withColumn("until", last_day)
            .withColumn("month", F.explode(F.sequence("first_day", "until", F.expr("INTERVAL 1 MONTH"))))
            .select("meter_id", "tier_num", "month",
                    F.when(read, F.col("advance")).otherwise(F.lit(0.0)).alias("index_kwh"),
                    F.when(read, F.col("kwh")).otherwise(F.lit(0.0)).alias("hourly_kwh"))
            .withColumn("captured_pct", F.when(F.col("index_kwh") > 0,
                                               F.lit(100.0) * F.col("hourly_kwh") / F.col("index_kwh"))))
