"""Outage alerts from the message stream: one when a meter falls silent, one when it is back.

A meter is silent while its newest reading time is ``SILENT_AFTER`` or more in the past. Each meter's
state is a short list of arrivals at which its newest reading time rose. From it follow the alerts so far and the
moment at which the next silence is due. That moment is written ahead, so a silence needs no message
and no timer to be noticed: readers take every alert up to now.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterpulse.functions.expressions import is_subscribed, payload_value
from meterpulse.session import ship_package
from meterpulse.sources.store import ParquetTable
from meterpulse.sources.tables import TELEMETRY_SCHEMA, stream_table

MICROS = 1_000_000
SILENT_AFTER = 3 * 3600 * MICROS
#: Arrivals older than this are settled: a message that lands even later changes no alert.
REMEMBERED = 100 * 86400 * MICROS
BUCKETS = 64

ALERT_SCHEMA = "meter_id long, alert_at timestamp, alert string, last_ts timestamp, day date"
DUE_SCHEMA = "meter_id long, alert_at timestamp, alert string, last_ts timestamp, bucket int"
CHANGE_SCHEMA = "meter_id long, alert_at timestamp, alert string, last_ts timestamp, due boolean"

Arrivals = list[tuple[int, int]]


def rises(arrivals: Arrivals) -> Arrivals:
    """Arrivals that raise the newest reading time, without those that can't matter for any alert.

    An arrival is left out if the one after it comes before a silence could have begun without it.
    """
    out: Arrivals = []
    for at, ts in sorted(arrivals, key=lambda x: (x[0], -x[1])):
        if out and ts <= out[-1][1]:
            continue
        if len(out) > 1 and at <= out[-2][1] + SILENT_AFTER:
            out.pop()
        out.append((at, ts))
    return out


def alerts(arrivals: Arrivals) -> tuple[dict[int, tuple[str, int]], tuple[int, int] | None]:
    """Alerts by time up to the last arrival, and when and since what reading a silence is due, if none is on."""
    found: dict[int, tuple[str, int]] = {}
    silent, last = False, None
    for at, ts in arrivals:
        if last is not None and not silent and last + SILENT_AFTER < at:
            found[last + SILENT_AFTER] = ("silent", last)
            silent = True
        old = ts + SILENT_AFTER <= at
        if old != silent:
            found[at] = ("silent" if old else "back", ts)
            silent = old
        last = ts
    return found, None if silent or last is None else (last + SILENT_AFTER, last)


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts that this batch adds, changes or (with no ``alert``) withdraws, and the silence due next."""
    known = [tuple(x) for x in np.frombuffer(state.get[0], "<i8").reshape(-1, 2).tolist()] if state.exists else []
    now = list(known)
    for frame in frames:
        at, ts = (frame[c].to_numpy("datetime64[us]").astype("int64").tolist() for c in ("received_at", "ts"))
        now = rises(now + [x for x in zip(at, ts) if not known or x[0] >= known[0][0] or len(known) < 2])
    before, after = alerts(known)[0], alerts(now)
    rows = [(at, *after[0].get(at, (None, None)), False) for at in sorted(before.keys() | after[0].keys())
            if before.get(at) != after[0].get(at)]
    rows.append((*((after[1][0], "silent", after[1][1]) if after[1] else (None, None, None)), True))
    settled = now[-1][0] - REMEMBERED if now else 0
    first = max((i for i, x in enumerate(now) if x[0] <= settled), default=0)
    state.update((np.array(now[first:], "<i8").tobytes(),))
    at, kinds, last, due = zip(*rows)
    moments = [pd.to_datetime(pd.Series(x, dtype="Int64"), unit="us") for x in (at, last)]
    yield pd.DataFrame({"meter_id": key[0], "alert_at": moments[0], "alert": pd.Series(kinds, dtype="string"),
                        "last_ts": moments[1], "due": due})


def signs_of_life(messages: DataFrame) -> DataFrame:
    """Arrival and reading time of subscribed messages with a number and a reading time."""
    return (messages.where(is_subscribed("topic") & F.col("ts").isNotNull() & payload_value("payload").isNotNull())
            .select("meter_id", "received_at", "ts"))


def run_alert_stream(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None
                     ) -> tuple[ParquetTable, ParquetTable]:
    """Process all messages not yet seen, then stop; returns the alerts and the silences due next.

    The result doesn't depend on the order of the messages, on copies, on batch boundaries
    or on restarts.
    """
    ship_package(spark)
    table = ParquetTable(spark, f"{root}/alerts", ALERT_SCHEMA, ("day",)).create_if_absent()
    due = ParquetTable(spark, f"{root}/due", DUE_SCHEMA, ("bucket",)).create_if_absent()

    def write(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist()
        table.upsert(batch.where("NOT due").withColumn("day", F.to_date("alert_at")), ["meter_id", "alert_at"])
        due.upsert(batch.where("due").withColumn("bucket", F.pmod("meter_id", F.lit(BUCKETS))), ["meter_id"])
        batch.unpersist()

    changes = (signs_of_life(stream_table(spark, landing_dir, "telemetry", TELEMETRY_SCHEMA, max_files_per_trigger))
               .groupBy("meter_id")
               .applyInPandasWithState(_changes, CHANGE_SCHEMA, "arrivals binary", "update", GroupStateTimeout.NoTimeout))
    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
     .foreachBatch(write).trigger(availableNow=True).start().awaitTermination())
    return table, due


def alerts_until(table: ParquetTable, due: ParquetTable, until: datetime) -> DataFrame:
    """Every alert up to ``until``, silences that have come due included."""
    columns = ["meter_id", "alert_at", "alert", "last_ts"]
    return (table.read().select(columns).union(due.read().select(columns))
            .where(F.col("alert").isNotNull() & (F.col("alert_at") <= F.lit(until))))
