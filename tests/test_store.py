"""Keyed Parquet writers: idempotent reruns, partition-scoped rewrites and column evolution."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterpulse.sources.store import ParquetTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType()),
                       T.StructField("ts", T.LongType()), T.StructField("day", T.StringType())])


def table(spark, schema=SCHEMA):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return ParquetTable(spark, f"{root}/t", schema, ("day",))


def rows(t):
    return sorted(tuple(r) for r in t.read().collect())


def test_upsert_is_idempotent_and_touches_only_its_partitions(spark):
    t = table(spark)
    t.upsert(spark.createDataFrame([(1, 1.0, 1, "a"), (2, 2.0, 1, "b")], SCHEMA), ["k"])
    new = spark.createDataFrame([(1, 5.0, 2, "a"), (3, 3.0, 2, "a")], SCHEMA)
    t.upsert(new, ["k"])
    first = rows(t)
    t.upsert(new, ["k"])
    assert rows(t) == first == [(1, 5.0, 2, "a"), (2, 2.0, 1, "b"), (3, 3.0, 2, "a")]


def test_insert_new_appends_each_key_once(spark):
    t = table(spark)
    batch = spark.createDataFrame([(1, 1.0, 1, "a"), (2, 2.0, 1, "a")], SCHEMA)
    t.insert_new(batch, ["k"])
    t.insert_new(batch, ["k"])
    t.insert_new(spark.createDataFrame([(2, 9.0, 1, "a"), (4, 4.0, 1, "b")], SCHEMA), ["k"])
    assert rows(t) == [(1, 1.0, 1, "a"), (2, 2.0, 1, "a"), (4, 4.0, 1, "b")]


def test_merge_latest_does_not_depend_on_arrival_order(spark):
    data = [(1, 1.0, 5, "a"), (1, 2.0, 7, "a"), (1, 3.0, 6, "a"), (2, 4.0, 1, "a")]
    results = []
    for order in ([0, 1, 2, 3], [3, 2, 1, 0], [1, 0, 3, 2]):
        t = table(spark)
        for i in order:
            t.merge_latest(spark.createDataFrame([data[i]], SCHEMA), ["k"], ["ts"])
        results.append(rows(t))
    assert results[0] == results[1] == results[2] == [(1, 2.0, 7, "a"), (2, 4.0, 1, "a")]


def test_added_column_reads_null_in_old_files(spark):
    old = T.StructType([f for f in SCHEMA.fields if f.name != "v"])
    t = table(spark, old)
    t.append(spark.createDataFrame([(1, 1, "a")], old))
    t.add_columns([T.StructField("v", T.DoubleType())])
    t.append(spark.createDataFrame([(2, 2, "a", 2.5)], old.add("v", T.DoubleType())))
    got = sorted(tuple(r) for r in t.read().select("k", "v").collect())
    assert got == [(1, None), (2, 2.5)]


def test_replace_partitions_keeps_other_partitions(spark):
    t = table(spark)
    t.append(spark.createDataFrame([(1, 1.0, 1, "a"), (2, 2.0, 1, "b")], SCHEMA))
    t.replace_partitions(spark.createDataFrame([(3, 3.0, 1, "b")], SCHEMA))
    assert rows(t) == [(1, 1.0, 1, "a"), (3, 3.0, 1, "b")]
    t.replace_partitions(t.read().where(F.col("day") == "a").withColumn("v", F.lit(7.0)))
    assert rows(t) == [(1, 7.0, 1, "a"), (3, 3.0, 1, "b")]


def test_next_writer_finishes_an_interrupted_swap(spark, monkeypatch):
    t = table(spark)
    t.append(spark.createDataFrame([(1, 1.0, 1, "a"), (2, 2.0, 1, "a"), (3, 3.0, 1, "b")], SCHEMA))

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(t, "_swap", stop)
    with pytest.raises(InterruptedError):
        t.upsert(spark.createDataFrame([(2, 5.0, 2, "a")], SCHEMA), ["k"])
    # A swap that stopped half way has removed the old files of the partition.
    spark.createDataFrame([], "k long, v double, ts long").write.mode("overwrite").parquet(f"{t.path}/day=a")
    for row in [(4, 4.0, 3, "a"), (2, 6.0, 3, "a")]:
        ParquetTable(spark, t.path, SCHEMA, ("day",)).upsert(spark.createDataFrame([row], SCHEMA), ["k"])
    assert rows(t) == [(1, 1.0, 1, "a"), (2, 6.0, 3, "a"), (3, 3.0, 1, "b"), (4, 4.0, 3, "a")]
