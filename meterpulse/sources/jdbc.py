"""Reading a relational table in parallel, for data kept in a database.

Spark splits the read into ``num_partitions`` range queries on a numeric,
date or timestamp column, so no single connection reads the whole table.
Filters and column selections applied to the result are pushed into those
queries by Spark, so a time-window read only fetches the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterpulse.session import use_utc


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound: str, upper_bound: str, num_partitions: int,
                    properties: dict[str, str] | None = None, fetch_size: int = 10_000,
                    session_init: str | None = None) -> DataFrame:
    """A database table as a DataFrame, read in ``num_partitions`` ranges of ``partition_column``.

    The bounds only shape the ranges; rows outside them are still read, by the
    first and last partitions. ``properties`` carries the driver class and
    credentials, which should come from the deployment's secret store.
    ``session_init`` is run on each connection first, e.g. to set the
    database session's time zone to UTC.
    """
    use_utc(spark)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", lower_bound).option("upperBound", upper_bound)
              .option("numPartitions", num_partitions).option("fetchsize", fetch_size))
    if session_init:
        reader = reader.option("sessionInitStatement", session_init)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
