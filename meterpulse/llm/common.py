"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterpulse.session import new_workspace, ship_package, use_utc

BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> None:
    """Ready a session for operators that run Python inside tasks.

    Long texts make Arrow batches of a fixed row count grow without bound, so
    batches are limited by bytes.
    """
    use_utc(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later stages then restart from the table when an executor is lost, and a
    result that is used twice is computed once.
    """
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split a partition sorted by integer ``keys`` into tables of whole groups.

    Each table holds one or more complete groups; only a group that continues in
    the next batch is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = group_starts(batch, keys)
        last = int(cuts[-1])
        if held and _row(held[-1], -1, keys) != _row(batch, 0, keys):
            yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new group of equal ``keys`` begins."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for key in keys:
        column = rows.column(key).to_numpy() if isinstance(rows, pa.Table) else \
            rows.column(key).to_numpy(zero_copy_only=False)
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _row(batch: pa.RecordBatch, at: int, keys: list[str]) -> list:
    at = at % batch.num_rows
    return [batch.column(key)[at].as_py() for key in keys]
