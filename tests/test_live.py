"""Stateful streams against reference SQL, over several batches, restarts and orders of arrival."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from meterpulse.plans import live
from meterpulse.streaming import outages
from tests.helpers import assert_same, duck
from tests.test_streaming import land, landed_parts

CASES = [(live.outage_alerts, live.OUTAGE_ALERTS_SQL), (live.live_power_demand, live.LIVE_POWER_DEMAND_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=["alerts", "demand"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_equals_reference_sql(spark, request, query, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir).toPandas(), duck(data_dir, sql))


def test_alerts_over_batches_in_any_order(spark, odd_dir):
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    parts = landed_parts(odd_dir, "telemetry", 3, seed=8)
    for some in (parts[:1], parts[1:]):
        land(some, landing)
        found = live.outage_alerts(spark, landing, root=root)
    assert_same(found.toPandas(), duck(odd_dir, live.OUTAGE_ALERTS_SQL))


def test_demand_over_batches_in_landing_order(spark, small_dir):
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rows = pq.read_table(os.path.join(small_dir, "telemetry.parquet"))
    rows = rows.take(pc.sort_indices(rows, [("received_at", "ascending")]))
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = []
    for i, at in enumerate(np.array_split(np.arange(rows.num_rows), 3)):
        parts.append(os.path.join(stage, f"telemetry_part{i}.parquet"))
        again = rows.slice(int(at[0]) - min(int(at[0]), 200), min(int(at[0]), 200))  # the last rows land once more
        pq.write_table(pa.concat_tables([again, rows.slice(int(at[0]), len(at))]), parts[-1])
    for part in parts:
        land([part], landing)
        found = live.live_power_demand(spark, landing, root=root)
    assert_same(found.toPandas(), duck(small_dir, live.LIVE_POWER_DEMAND_SQL))


def test_short_lists_give_the_same_alerts():
    rng = np.random.default_rng(4)
    hour = outages.SILENT_AFTER // 3
    for _ in range(300):
        at = np.cumsum(rng.integers(0, 4 * hour, 12))
        arrivals = [(int(a), int(a - d)) for a, d in zip(at, rng.choice([0, 0, hour, 5 * hour], 12))]
        top, full = -1, []
        for a, ts in sorted(arrivals, key=lambda x: (x[0], -x[1])):
            if ts > top or not full:
                top = ts
                full.append((a, ts))
        assert outages.alerts(outages.rises(arrivals)) == outages.alerts(full)
        cut = rng.permutation(12)
        some = outages.rises([arrivals[i] for i in cut[:6]])
        assert outages.alerts(outages.rises(some + [arrivals[i] for i in cut[6:]])) == outages.alerts(full)
