"""Job tables in Spark's catalog, and the migration of tables that an earlier release created.

Sessions find these tables by name and see their stored schema, so a column that is added once is there for
everyone; rows from before it read NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.functions.expressions import finite_or_null

FORECASTS = "meter_id BIGINT, forecast_date TIMESTAMP, hour TIMESTAMP, predicted DOUBLE, lower DOUBLE, upper DOUBLE, model_order STRING"
SCORES = ("score_id BIGINT, meter_id BIGINT, forecast_date TIMESTAMP, evaluation_date TIMESTAMP, horizon_hours INT, "
          "mae DOUBLE, rmse DOUBLE, mape DOUBLE, coverage_80 DOUBLE, n_points INT, model_order STRING")
DRIFT = "meter_id BIGINT, forecast_date TIMESTAMP, ks_statistic DOUBLE, ks_pvalue DOUBLE, drift_detected BOOLEAN, reference_period STRING"
#: Tables as the first release created them, and the columns that later ones added.
TABLES = {"forecasts": FORECASTS, "scores": SCORES, "drift": DRIFT}
ADDED = {"scores": {"mse": "DOUBLE"}}
METRICS = ("mae", "mse", "rmse", "mape", "coverage_80")


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and those of its tables that are absent, as the first release did."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, columns in TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({columns}) USING parquet")


def upgrade_tables(spark: SparkSession, database: str) -> list[str]:
    """Add the columns that stored tables lack; returns what was added. No stored row is written."""
    done = []
    for name, columns in ADDED.items():
        stored = set(spark.table(f"`{database}`.{name}").columns)
        for column, kind in columns.items():
            if column not in stored:
                spark.sql(f"ALTER TABLE `{database}`.{name} ADD COLUMNS ({column} {kind})")
                done.append(f"{name}.{column}")
    return done


def add_scores(spark: SparkSession, database: str, scores: DataFrame) -> None:
    """Append the scores whose ``score_id`` isn't stored yet. Metrics that aren't finite become NULL.

    Only columns that the table has are written, so an earlier release's table can be written to as well.
    """
    table = spark.table(f"`{database}`.scores")
    for metric in METRICS:
        scores = scores.withColumn(metric, finite_or_null(metric))
    rows = scores.join(table.select("score_id"), "score_id", "left_anti")
    rows.select(*(F.col(f.name).cast(f.dataType) for f in table.schema)).write.insertInto(f"`{database}`.scores")
