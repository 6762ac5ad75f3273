"""Streaming jobs on small made-up record files: exactly once across replays and restarts."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from lightpath.operators import decode, history
from lightpath.sources.topics import RECORD_SCHEMA
from lightpath.streaming import jobs
from lightpath.plans.streaming import OFS_TABLE_SCHEMA
from lightpath.streaming.ledger import read_committed
from lightpath.streaming.sinks import HistorySink

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def _record(topic, offset, device, profile, ts, key=True):
    value = json.dumps({"profile": profile, "timestamp": ts}).encode()
    return (str(device).encode() if key else None, value, topic, 0, offset, T0 + dt.timedelta(seconds=offset), 0)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def _ofs_batches():
    first = [
        _record("OFS_telemetry", 0, 1, [{"port_in": 1, "port_out": 10}, {"port_in": 2, "port_out": None}], 100.0),
        _record("OFS_telemetry", 1, 2, [{"port_in": 1, "port_out": 11}, None], 101.0),
        _record("WSS_16000A_telemetry", 0, 3, [{"frequency": 191.3, "port_number": 1}], 100.0),
    ]
    second = [
        _record("OFS_telemetry", 1, 2, [{"port_in": 1, "port_out": 11}, None], 101.0),   # redelivered
        _record("OFS_telemetry", 2, 1, [{"port_in": 1, "port_out": 12}], 50.0),           # older snapshot
        _record("OFS_telemetry", 3, 2, [], 200.0),
    ]
    third = [_record("OFS_telemetry", 4, 1, [{"port_in": 3, "port_out": 30}, {"port_in": 3, "port_out": 30}], 300.0)]
    return first, second, third


def test_ofs_ingest_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    source, warehouse, checkpoint = (os.path.join(root, p) for p in ("src", "wh", "ck"))
    first, second, third = _ofs_batches()
    _write(spark, source, "f1", first)
    _write(spark, source, "f2", second)
    settings = jobs.StreamSettings(source=source, max_files_per_trigger=1, options={"recursiveFileLookup": "true"})

    jobs.await_all([jobs.start_ofs_ingest(spark, settings, warehouse, checkpoint)])
    table = os.path.join(warehouse, jobs.OFS_TABLE)
    rows = spark.read.parquet(table).orderBy("id").collect()
    assert [(r.id, r.device_id, r.port1, r.port2) for r in rows] == [(1, 1, 1, 10), (2, 2, 1, 11), (3, 1, 1, 12)]
    refused = spark.read.parquet(os.path.join(warehouse, jobs.OFS_QUARANTINE)).collect()
    assert sorted(r.reason for r in refused) == ["null_port_in", "null_port_out"]

    # A restart over the same checkpoint with nothing new adds nothing.
    jobs.await_all([jobs.start_ofs_ingest(spark, settings, warehouse, checkpoint)])
    assert spark.read.parquet(table).count() == 3

    # New data after a restart continues the ids.
    _write(spark, source, "f3", third)
    jobs.await_all([jobs.start_ofs_ingest(spark, settings, warehouse, checkpoint)])
    ids = sorted(r.id for r in spark.read.parquet(table).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_replayed_batch_adds_nothing_and_keeps_ids(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    first, _, _ = _ofs_batches()
    batch = decode.ofs_snapshots(spark.createDataFrame(first, RECORD_SCHEMA), distinct=False)
    sink = HistorySink(os.path.join(root, "t"), os.path.join(root, "q"), "s1", jobs._ofs_split)
    sink(batch, 0)
    before = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "t")).select("id", "port2").collect())
    sink(batch, 0)
    after = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "t")).select("id", "port2").collect())
    assert before == after == [(1, 10), (2, 11)]


def test_failed_batch_is_skipped_only_on_request(spark):
    root = tempfile.mkdtemp(prefix="skip-")
    first, _, _ = _ofs_batches()
    batch = decode.ofs_snapshots(spark.createDataFrame(first, RECORD_SCHEMA), distinct=False)

    def broken(_):
        raise RuntimeError("made-up write failure")

    skipping = HistorySink(os.path.join(root, "t"), os.path.join(root, "q"), "s1", broken, on_error="skip")
    skipping(batch, 0)
    raising = HistorySink(os.path.join(root, "t"), os.path.join(root, "q"), "s1", broken)
    try:
        raising(batch, 1)
    except RuntimeError:
        pass
    else:
        raise AssertionError("the failure should propagate")


def test_state_upsert_equals_batch_latest(spark):
    root = tempfile.mkdtemp(prefix="state-")
    source, warehouse = os.path.join(root, "src"), os.path.join(root, "wh")
    first, second, third = _ofs_batches()
    for i, rows in enumerate((first, second, third)):
        _write(spark, source, f"f{i}", rows)
    settings = jobs.StreamSettings(source=source, max_files_per_trigger=1, options={"recursiveFileLookup": "true"})
    jobs.await_all([jobs.start_state_upsert(spark, settings, warehouse, os.path.join(root, "ck"))])
    streamed = sorted(tuple(r) for r in jobs.current_state(spark, warehouse).collect())
    records = spark.read.option("recursiveFileLookup", "true").parquet(source)
    batch = sorted(tuple(r) for r in history.state_pairs(history.latest_snapshot(decode.ofs_snapshots(records))).collect())
    assert streamed == batch
    assert [(r[0], r[1], r[2]) for r in streamed] == [(1, 3, 30)]


def test_attenuation_windows_keep_late_rows(spark):
    root = tempfile.mkdtemp(prefix="windows-")
    source, warehouse = os.path.join(root, "src"), os.path.join(root, "wh")
    def s(f, a, p):
        return {"frequency": f, "attenuation": a, "phase": 0.0, "port_number": p}

    _write(spark, source, "f1", [_record("WSS_16000A_telemetry", 0, 7, [s(191.3, 1.0, 1), s(191.4, 3.0, 1)], 10.0)])
    _write(spark, source, "f2", [_record("WSS_16000A_telemetry", 1, 7, [s(191.3, 5.0, 1), s(191.5, None, 2)], 20.0),
                                 _record("WSS_16000A_telemetry", 0, 7, [s(191.3, 1.0, 1), s(191.4, 3.0, 1)], 10.0)])
    settings = jobs.StreamSettings(source=source, max_files_per_trigger=1, options={"recursiveFileLookup": "true"})
    jobs.await_all([jobs.start_attenuation_windows(spark, settings, warehouse, os.path.join(root, "ck"))])
    got = sorted((r.port_number, r.slices, r.min_att, r.max_att, r.avg_att)
                 for r in jobs.attenuation_windows(spark, warehouse).collect())
    assert got == [(1, 3, 1.0, 5.0, 3.0), (2, 1, None, None, None)]


def _snapshots(spark, *rows):
    """Decoded snapshots of (offset, device, egress port), all in topic partition 0."""
    records = [_record("OFS_telemetry", o, d, [{"port_in": 1, "port_out": p}], 1.0) for o, d, p in rows]
    return decode.ofs_snapshots(spark.createDataFrame(records, RECORD_SCHEMA), distinct=False)


def _stored(spark, path):
    return sorted((r.id, r.port2) for r in read_committed(spark, path, OFS_TABLE_SCHEMA).collect())


def test_repeats_count_once_and_late_records_are_stored(spark):
    root = tempfile.mkdtemp(prefix="ranges-")
    table, quarantine = os.path.join(root, "t"), os.path.join(root, "q")
    sink = HistorySink(table, quarantine, "s1", jobs._ofs_split)
    sink(_snapshots(spark, (0, 1, 10), (1, 1, 11), (5000, 1, 12)), 0)
    sink(_snapshots(spark, (1, 1, 11), (5001, 1, 13)), 1)
    restarted = HistorySink(table, quarantine, "s1", jobs._ofs_split)
    restarted(_snapshots(spark, (1, 1, 11), (5001, 1, 13)), 1)  # replayed after a restart
    restarted(_snapshots(spark, (0, 1, 10), (2, 1, 14), (2, 1, 14), (5000, 1, 12)), 2)  # 2 arrives late
    assert _stored(spark, table) == [(1, 10), (2, 11), (3, 12), (4, 13), (5, 14)]
    other = HistorySink(table, quarantine, "s2", jobs._ofs_split)  # a new checkpoint over the same table
    other(_snapshots(spark, (0, 1, 10), (3, 1, 15)), 0)
    assert _stored(spark, table)[-1] == (6, 15)
    handled = other.ledger.handled(spark).orderBy("first").collect()
    assert [tuple(r) for r in handled] == [(0, 0, 3), (0, 5000, 5001)]


def test_skipped_batch_leaves_nothing_visible(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="skipped-")
    table = os.path.join(root, "t")
    sink = HistorySink(table, os.path.join(root, "q"), "s1", jobs._ofs_split, on_error="skip")
    sink(_snapshots(spark, (0, 1, 10)), 0)
    with monkeypatch.context() as patch:
        def fail(*_):
            raise RuntimeError("made-up failure between writing and committing")
        patch.setattr(sink.ledger, "commit", fail)
        sink(_snapshots(spark, (1, 1, 11)), 1)
    sink(_snapshots(spark, (2, 1, 12)), 2)
    assert _stored(spark, table) == [(1, 10), (2, 12)]


def test_state_batches_start_from_the_last_full_state(spark, monkeypatch):
    monkeypatch.setattr(jobs, "FULL_STATE_EVERY", 2)
    path = os.path.join(tempfile.mkdtemp(prefix="full-state-"), jobs.STATE_TABLE)
    sink = jobs.StateUpsertSink(path, "s1")
    for batch, row in enumerate([(0, 1, 10), (1, 2, 20), (2, 3, 30), (3, 1, 11), (4, 3, 31)]):
        sink(_snapshots(spark, row), batch)
    full = spark.read.parquet(f"{path}/load=s1-{4:012d}").collect()
    assert sorted((r.device_id, r.profile[0].port_out) for r in full) == [(1, 11), (2, 20), (3, 31)]
    state = jobs.current_state(spark, os.path.dirname(path)).collect()
    assert sorted((r.device_id, r.port_out) for r in state) == [(1, 11), (2, 20), (3, 31)]
