"""Silence alerts: the same whatever the order and the batches in which records arrive."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lightpath.plans import streaming
from lightpath.streaming import tables
from lightpath.streaming.jobs import StreamSettings

LIMIT = dt.timedelta(minutes=30)


def slow_silences(records):
    times = {}
    for r in records:
        times.setdefault(r.device, set()).add(r.timestamp)
    now = max(max(t) for t in times.values())
    times.pop(None, None)
    for device, seen in times.items():
        seen = sorted(seen)
        yield from ((device, a, b) for a, b in zip(seen, seen[1:]) if b - a > LIMIT)
        if now - seen[-1] > LIMIT:
            yield device, seen[-1], None


@pytest.mark.parametrize("data,batches,full", [("odd", 1, 50), ("odd", 5, 2), ("sf0.01", 3, 50)])
def test_silences_do_not_depend_on_arrival(spark, data_root, tmp_path, monkeypatch, data, batches, full):
    monkeypatch.setattr(tables, "FULL_EVERY", full)
    records = spark.read.parquet(os.path.join(data_root, data, "telemetry_records.parquet"))
    topics = records.where(F.col("topic").isin("OFS_telemetry", "WSS_16000A_telemetry"))
    key = F.col("key").cast("string")
    expected = set(slow_silences(topics.select(
        F.when(key.rlike(r"^[+-]?[0-9]+\z"), key.try_cast("bigint")).alias("device"), "timestamp").collect()))
    source, run = str(tmp_path / "records"), str(tmp_path / "run")
    part = F.pmod(F.hash("offset", "partition"), F.lit(batches))
    raised = set()
    for i in range(batches):
        # Records arrive in no order, and every batch but the first repeats some of the first one.
        records.where((part == i) | ((part == 0) & (F.col("offset") % 3 == 0))).coalesce(1).write.mode("append").parquet(source)
        found = {tuple(r) for r in streaming.device_silence_alerts(
            spark, "", run, StreamSettings(source=source, max_files_per_trigger=1)).collect()}
        raised |= found
    assert found == expected and expected
    assert batches == 1 or raised - found  # earlier alerts were withdrawn or closed
