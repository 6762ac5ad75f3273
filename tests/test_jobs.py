"""Whole jobs on a few made-up devices, polls, records and plans, with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lightpath.plans import polling, provisioning, streaming, telemetry
from lightpath.sources.topics import RECORD_SCHEMA
from lightpath.streaming import jobs, tables

T0 = dt.datetime(2026, 3, 2)
EPOCH = T0.replace(tzinfo=dt.timezone.utc).timestamp()
GOOD = '<c xmlns="urn:example:optical-switch"><pair><ingress>1</ingress><egress>193</egress></pair></c>'


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def record(topic, offset, device, value):
    stamp = at(offset).replace(tzinfo=dt.timezone.utc)
    return str(device).encode(), value.encode(), topic, 0, offset, stamp, 0


def snapshot(time, *entries, fields=("port_in", "port_out")):
    return json.dumps({"profile": [dict(zip(fields, e)) for e in entries], "timestamp": EPOCH + time})


def spectrum(time, *entries):
    return snapshot(time, *entries, fields=("frequency", "attenuation", "phase", "port_number"))


RECORDS = [
    record("OFS_telemetry", 0, 1, snapshot(-1, (1, 10), (2, None), (4, 40))),
    record("OFS_telemetry", 1, 2, snapshot(0, (1, 11))),
    record("OFS_telemetry", 1, 2, snapshot(0, (1, 11))),  # delivered twice
    record("OFS_telemetry", 6, 1, snapshot(2, (1, 12), (1, 10), (1, 10))),
    record("OFS_telemetry", 7, 77, "not json"),
    record("WSS_16000A_telemetry", 0, 3, spectrum(-10, (191.25, 1.0, 0.0, 1), (191.5, 3.0, 0.0, 1), (None, 1.0, 0.0, 2), (192.0, 1.0, 0.0, 0))),
    record("WSS_16000A_telemetry", 6, 3, spectrum(6, (192.0, 5.0, 0.1, 1), (191.0, None, 0.0, 2))),
]
POLLS = [
    (1, 1, "ofs", 0, 200, GOOD), (2, 1, "ofs", 60, None, None), (3, 1, "ofs", 120, 503, "busy"),
    (3, 1, "ofs", 120, 503, "busy"), (4, 1, "ofs", 3600, 200, GOOD), (5, 1, "ofs", 7200, None, None),
    (6, 9, "wss16000a", 0, 404, "nope"),
]
HEADER = "source_port,destination_port\n"


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fleet"))
    utc = dt.timezone.utc
    tables = {
        "devices": ([(1, "ofs", None), (2, "ofs", None), (3, "wss16000a", None)],
                    "device_id long, device_type string, xml_namespace string"),
        "telemetry_records": (RECORDS, RECORD_SCHEMA),
        "polls": ([(i, d, kind, at(s).replace(tzinfo=utc), status, body) for i, d, kind, s, status, body in POLLS],
                  "poll_id long, device_id long, device_type string, polled_at timestamp, http_status int, body string"),
        "plan_files": ([("a", 1, at(1).replace(tzinfo=utc), HEADER + "1,11\n3,30\n1,12\n"),
                        ("b", 55, at(1).replace(tzinfo=utc), HEADER + "1,1\n")],
                       "plan_id string, device_id long, submitted_at timestamp, content string"),
        "xconnect_state": ([(1, 1, 10), (1, 4, 40), (2, 8, 80), (2, 9, 90), (5, 1, 1)],
                           "device_id long, port_in int, port_out int"),
        "control_requests": ([(1, 66, "delete_all", None, at(9).replace(tzinfo=utc)),
                              (2, 2, "delete_pair", " 9", at(-1).replace(tzinfo=utc)),
                              (3, 2, "delete_all", None, at(9).replace(tzinfo=utc))],
                             "request_id long, device_id long, action string, pair_id string, requested_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        if name == "xconnect_state":
            table = table.withColumn("observed_at", F.lit(at(-60).replace(tzinfo=utc)))
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    """Rows as tuples with times as seconds after T0, in order."""
    if columns:
        df = df.select(*columns)
    for name, kind in df.dtypes:
        if kind == "timestamp":
            df = df.withColumn(name, df[name].cast("double") - EPOCH)
    return sorted(map(tuple, df.collect()), key=repr)


def expected(*found):
    return sorted(found, key=repr)


def test_poll_reports(spark, fleet):
    assert rows(polling.poll_outcome_summary(spark, fleet)) == expected(
        (1, 0.0, "ok", 1), (1, 0.0, "unreachable", 1), (1, 0.0, "http_error", 1), (1, 3600.0, "ok", 1),
        (1, 7200.0, "unreachable", 1), (9, 0.0, "http_error", 1))
    assert rows(polling.device_last_seen(spark, fleet)) == expected(
        (1, "ofs", 5, 7200.0, "unreachable", 3600.0, 6.0), (2, "ofs", 0, None, None, None, 1.0),
        (3, "wss16000a", 0, None, None, None, 6.0))
    assert rows(polling.device_outages(spark, fleet)) == expected(
        (2, 1, 60.0, 3600.0, 2), (5, 1, 7200.0, None, 1), (6, 9, 0.0, None, 1))
    assert rows(polling.unknown_device_report(spark, fleet)) == expected(
        (9, "polls", 1, 0.0), (77, "telemetry_records", 1, 7.0), (55, "plan_files", 1, 1.0),
        (66, "control_requests", 1, 9.0))


def test_quantiles_and_distinct_counts(spark, fleet):
    assert rows(telemetry.publish_latency_quantiles(spark, fleet), "topic", "q", "records", "delay_s") == expected(
        ("OFS_telemetry", 0.5, 3, 1.0), ("OFS_telemetry", 0.9, 3, 4.0), ("OFS_telemetry", 0.99, 3, 4.0),
        ("WSS_16000A_telemetry", 0.5, 2, 0.0), ("WSS_16000A_telemetry", 0.9, 2, 10.0),
        ("WSS_16000A_telemetry", 0.99, 2, 10.0))
    assert rows(telemetry.attenuation_quantiles(spark, fleet)) == [(3, 1, 3, 3.0, 5.0)]
    assert rows(telemetry.distinct_cross_connects_approx(spark, fleet)) == [(1, 5, 3), (2, 1, 1)]


def test_plans_against_snapshots(spark, fleet):
    """Plan a asks for 1 to 12 (its last word on port 1) and 3 to 30; device 55 never reported."""
    assert rows(provisioning.plan_verification(spark, fleet)) == expected(
        ("a", 1, 1, 12, 10, "different"), ("a", 3, 1, 30, None, "missing"), ("b", 1, 55, 1, None, "no_snapshot"))
    assert rows(provisioning.plan_payload_changes(spark, fleet)) == expected(
        ("a", 1, 1, 10, 12, "change"), ("a", 3, 1, None, 30, "add"), ("a", 4, 1, 40, None, "untouched"),
        ("b", 1, 55, None, 1, "no_snapshot"))


def test_drift_counts_only_what_came_before_the_snapshot(spark, fleet):
    """Device 2 is cleared after its snapshot, so only the deletion of port 9 counts; device 5 never reported."""
    assert rows(provisioning.cross_connect_drift(spark, fleet)) == expected(
        (1, 1, 12, 10, "different"), (1, 3, 30, None, "missing"), (1, 4, 40, None, "missing"),
        (2, 1, None, 11, "unexpected"), (2, 8, 80, None, "missing"))


def test_reload_replaces_its_rows_and_keeps_precision(spark, fleet, tmp_path):
    since = at(5).replace(tzinfo=dt.timezone.utc)
    for _ in range(2):
        found = telemetry.telemetry_reload(spark, fleet, since, warehouse=str(tmp_path))
        assert rows(found, "offset", "pos", "port1", "port2", "frequency", "attenuation", "phase") == expected(
            (6, 0, 1, 12, None, None, None), (6, 1, 1, 10, None, None, None), (6, 2, 1, 10, None, None, None),
            (6, 0, None, None, 192.0, 5.0, 0.1), (6, 1, None, None, 191.0, None, 0.0))
        assert spark.read.parquet(f"{tmp_path}/ofs_profile").count() == 3


def test_ingest_tables(spark, fleet):
    wss = streaming.wss_stream_ingest(spark, fleet)
    assert rows(wss, "device_id", "frequency", "attenuation", "port_number") == expected(
        (3, 191.25, 1.0, 1), (3, 191.5, 3.0, 1), (3, 192.0, 5.0, 1), (3, 191.0, None, 2))
    assert rows(wss, "id") == [(1,), (2,), (3,), (4,)]
    assert rows(streaming.telemetry_ingest(spark, fleet)) == [("ofs", 6, 1), ("wss", 4, 1)]


def test_one_bad_entry_refuses_its_batch(spark, fleet, tmp_path):
    for _ in range(2):  # a rerun stores nothing twice
        report = telemetry.strict_batch_ingest(spark, fleet, str(tmp_path))
        assert rows(report) == expected(
            ("ofs", 0.0, 4, 1, 0), ("ofs", 5.0, 3, 0, 3), ("wss", 0.0, 3, 1, 0), ("wss", 5.0, 2, 0, 2))
        assert rows(spark.read.parquet(f"{tmp_path}/ofs_profile"), "port1", "port2") == [(1, 10), (1, 10), (1, 12)]


def test_an_interrupted_load_shows_nothing(spark, fleet, tmp_path, monkeypatch):
    schema, warehouse = "port1 INT, port2 INT", str(tmp_path)

    def fail(df, path, load):
        if "wss16000a_profile" in path:  # the other table is complete by then
            raise RuntimeError("made-up failure")
        tables.write_slice(df, path, load)

    with monkeypatch.context() as patch:
        patch.setattr(telemetry, "write_slice", fail)
        with pytest.raises(RuntimeError):
            telemetry.strict_batch_ingest(spark, fleet, warehouse)
    assert spark.read.parquet(f"{tmp_path}/ofs_profile").count() == 3
    assert tables.read_loads(spark, warehouse, "ofs_profile", schema).isEmpty()
    telemetry.strict_batch_ingest(spark, fleet, warehouse)
    assert rows(tables.read_loads(spark, warehouse, "ofs_profile", schema), "port1", "port2") == [(1, 10), (1, 10), (1, 12)]


def test_active_slices(spark, fleet):
    assert rows(telemetry.active_slices(spark, fleet), "device_id", "frequency", "attenuation", "port_number") == expected(
        (3, 191.25, 1.0, 1), (3, 191.5, 3.0, 1), (3, 192.0, 5.0, 1), (3, 191.0, None, 2))


def test_a_failing_flow_stops_the_other(spark, fleet, tmp_path, monkeypatch):
    def fail(_):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(jobs, "_wss_split", fail)
    settings = jobs.StreamSettings(source=f"{fleet}/telemetry_records.parquet", available_now=False)
    running = jobs.start_ofs_ingest(spark, settings, f"{tmp_path}/wh", f"{tmp_path}/ofs")
    failing = jobs.start_wss_ingest(spark, settings, f"{tmp_path}/wh", f"{tmp_path}/wss")
    with pytest.raises(Exception, match="made-up failure"):
        jobs.await_all([running, failing])
    assert not running.isActive
