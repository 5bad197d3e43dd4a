"""Jobs pointed at a fixed folder: reruns leave keyed tables unchanged and append history."""

import tempfile
from meterpulse.plans import ingest
from meterpulse.streaming.ingest import IngestTables
from tests.helpers import assert_same


def test_ingest_job_rerun(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    gold = ingest.meter_ingest_job(spark, small_dir, root=root).toPandas()
    again = ingest.meter_ingest_job(spark, small_dir, root=root).toPandas()
    assert_same(again, gold)


def test_daily_loads_equal_one_backfill_and_repeats_change_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    backfill = ingest.daily_ingest_log(spark, odd_dir).toPandas()
    days = sorted(backfill["run_day"])
    for first, last in [(days[0], days[-4]), *((day, day) for day in days[-3:])]:
        log = ingest.daily_ingest_log(spark, odd_dir, first, last, root).toPandas()
    assert_same(log, backfill)
    stored = IngestTables.at(spark, root)
    before = [t.read().toPandas() for t in (stored.bronze, stored.quarantine, stored.silver)]
    assert_same(ingest.daily_ingest_log(spark, odd_dir, days[-2], days[-2], root).toPandas(), backfill)
    for table, rows in zip((stored.bronze, stored.quarantine, stored.silver), before):
        assert_same(table.read().toPandas(), rows)
    assert (log["messages"] == log["stored"] + log["quarantined"] + log["ignored"]).all()
    assert len(before[0]) == log["stored"].sum() and len(before[2]) == log["silver_new"].sum()
