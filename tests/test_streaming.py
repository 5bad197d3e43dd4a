"""Streams equal the batch computation across batch boundaries, arrival order and restarts."""

import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterpulse.operators import medallion as M
from meterpulse.plans import ingest
from meterpulse.sources.tables import Tables
from meterpulse.streaming.ingest import run_ingest_stream
from meterpulse.streaming.state import run_state_stream
from tests.helpers import assert_same


def landed_parts(src_dir: str, table: str, n_parts: int, seed: int) -> list[str]:
    """The table's rows shuffled into ``n_parts`` files, in a fresh staging folder."""
    rows = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(rows.num_rows)
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    for k, idx in enumerate(np.array_split(order, n_parts)):
        path = os.path.join(stage, f"{table}_part{k}.parquet")
        pq.write_table(rows.take(idx), path)
        paths.append(path)
    return paths


def land(paths, landing):
    """Add files to the table's folder below ``landing``."""
    for p in paths:
        table = os.path.join(landing, os.path.basename(p).split("_part")[0] + ".parquet")
        os.makedirs(table, exist_ok=True)
        shutil.copy(p, table)


@pytest.fixture(scope="module")
def ingested(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(odd_dir, "tariff_tiers.parquet"), landing)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = landed_parts(odd_dir, "telemetry", 3, seed=5)
    tariffs = Tables(spark, odd_dir).tariff_tiers
    land(parts[:1], landing)
    run_ingest_stream(spark, landing, tariffs, root, with_gold=True, max_files_per_trigger=1)
    land(parts[1:], landing)
    tables = run_ingest_stream(spark, landing, tariffs, root, with_gold=True,
                               max_files_per_trigger=1)
    return tables, landing, root, tariffs


def test_stream_equals_batch_after_restart(spark, odd_dir, ingested):
    tables = ingested[0]
    t = Tables(spark, odd_dir)
    batch = M.medallion(t.telemetry, t.tariff_tiers)
    pairs = [(tables.bronze.read().select(*M.BRONZE_COLUMNS), batch["bronze"].select(*M.BRONZE_COLUMNS)),
             (tables.silver.read().select(*M.SILVER_COLUMNS), batch["silver"].select(*M.SILVER_COLUMNS)),
             (tables.gold.read().select(*M.GOLD_COLUMNS), batch["gold"].select(*M.GOLD_COLUMNS)),
             (tables.quarantine.read().select(*M.QUARANTINE_COLUMNS), M.quarantine(t.telemetry))]
    for streamed, expected in pairs:
        assert_same(streamed.toPandas(), expected.toPandas())


def test_rerun_without_new_files_changes_nothing(spark, ingested):
    tables, landing, root, tariffs = ingested
    before = {name: getattr(tables, name).read().count() for name in ("bronze", "silver", "gold")}
    again = run_ingest_stream(spark, landing, tariffs, root, with_gold=True)
    after = {name: getattr(again, name).read().count() for name in ("bronze", "silver", "gold")}
    assert before == after


def test_replayed_batch_is_idempotent(spark, odd_dir, ingested):
    from meterpulse.streaming.ingest import write_batch
    tables, _, _, tariffs = ingested
    before = tables.silver.read().toPandas()
    write_batch(Tables(spark, odd_dir).telemetry, tariffs, tables, with_gold=True)
    assert_same(tables.silver.read().toPandas(), before)


@pytest.mark.parametrize("as_folder", [True, False])
def test_stream_reads_exactly_the_named_table(spark, odd_dir, as_folder):
    from meterpulse.sources.tables import API_LOG_DOCS_SCHEMA, stream_table
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(odd_dir, "api_log_docs.parquet")
    shutil.copy(source, os.path.join(landing, "api_log_docs_old.parquet"))
    if as_folder:
        land(landed_parts(odd_dir, "api_log_docs", 3, seed=1), landing)
    else:
        shutil.copy(source, landing)
    query = (stream_table(spark, landing, "api_log_docs", API_LOG_DOCS_SCHEMA).writeStream.format("parquet")
             .option("path", f"{root}/out").option("checkpointLocation", f"{root}/state")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == pq.read_table(source).num_rows


def test_meter_state_is_the_same_after_batches_and_restart(spark, odd_dir):
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    parts = landed_parts(odd_dir, "telemetry", 3, seed=9)
    land(parts[:1], landing)
    run_state_stream(spark, landing, root)
    land(parts[1:], landing)
    stored = run_state_stream(spark, landing, root, max_files_per_trigger=1).read().toPandas()
    assert_same(stored, ingest.live_meter_state(spark, odd_dir).toPandas())


def test_second_backfill_changes_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert ingest.gold_backfill(spark, odd_dir, root=root).count() > 0
    assert ingest.gold_backfill(spark, odd_dir, root=root).count() == 0
    stored = spark.read.parquet(f"{root}/gold").select(*M.GOLD_COLUMNS).toPandas()
    assert_same(stored, ingest.gold_hourly(spark, odd_dir).toPandas(), abs_tol=2e-6)
