"""Poll classification, publishing and backfill on made-up polls."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from lightpath.functions.snapshot_json import decode_ofs, decode_wss
from lightpath.operators import polls as ops
from lightpath.streaming import tables

NS = "urn:example:switch"
T0 = dt.datetime(2026, 3, 2, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)
GOOD = f'<c xmlns="{NS}"><pair><ingress>1</ingress><egress>193</egress></pair></c>'

POLLS = [
    (1, 10, "ofs", T0, None, None),
    (2, 10, "ofs", T0, 503, "busy"),
    (3, 10, "ofs", T0, 200, ""),
    (4, 10, "ofs", T0, 200, "<c"),
    (5, 10, "ofs", T0, 200, GOOD),
    (5, 10, "ofs", T0, 200, GOOD),                      # captured twice
    (6, 20, "wss16000a", T0, None, None),
    (7, 20, "wss16000a", T0, 404, "nope"),
    (8, 20, "wss16000a", T0, 200, "191.3\t1.5\t0\t2\n191.4\t60\t0\t0"),
    (9, 20, "wss16000a", T0, 200, "f\ta\tp\tport"),
    (10, 99, "ofs", T0, 200, GOOD.replace(NS, "urn:example:optical-switch")),  # unknown device: default namespace
]


def _outcomes(spark):
    polls = spark.createDataFrame(POLLS, "poll_id bigint, device_id bigint, device_type string, "
                                         "polled_at timestamp, http_status int, body string")
    namespaces = spark.createDataFrame([(10, NS), (20, None)], "device_id bigint, xml_namespace string")
    return ops.outcomes(polls, namespaces)


def test_outcomes(spark):
    got = {r.poll_id: (r.outcome, r.ofs_profile, r.wss_profile) for r in _outcomes(spark).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        1: "unreachable", 2: "http_error", 3: "empty_body", 4: "malformed", 5: "ok",
        6: "unreachable", 7: "http_error", 8: "ok", 9: "malformed", 10: "ok"}
    assert got[1][1] == [] and got[3][1] is None and got[4][1] is None
    assert [tuple(p) for p in got[5][1]] == [(1, 193)] and got[5][2] is None
    assert got[6][2] == [] and got[7][2] is None
    assert [tuple(s) for s in got[8][2]] == [(191.3, 1.5, 0.0, 2)]


def test_published_messages_decode_back(spark):
    messages = ops.snapshot_messages(_outcomes(spark))
    rows = {r.poll_id: r for r in messages.collect()}
    assert 4 not in rows and 9 not in rows
    assert rows[5].topic == "OFS_telemetry" and bytes(rows[5].key) == b"10"
    doc = json.loads(bytes(rows[3].value))
    assert doc["profile"] is None and abs(doc["timestamp"] - T0.timestamp()) < 1e-6
    ofs = messages.where("topic = 'OFS_telemetry'").select("poll_id", decode_ofs(F.col("value")).alias("m"))
    assert {r.poll_id: (r.m.profile, r.m.snapshot_ts) for r in ofs.collect()}[5] == (
        [(1, 193)], T0.timestamp())
    wss = messages.where("topic = 'WSS_16000A_telemetry'").select(
        "poll_id", decode_wss(F.col("value"), precision="double").alias("m"))
    assert [tuple(s) for s in {r.poll_id: r.m.profile for r in wss.collect()}[8]] == [(191.3, 1.5, 0.0, 2)]


def test_backfill_rerun_replaces_its_rows(spark):
    rows = ops.backfill_rows(_outcomes(spark))
    path = tempfile.mkdtemp(prefix="backfill-") + "/t"
    tables.write_slice(rows, path, "poll_backfill")
    tables.write_slice(rows, path, "poll_backfill")
    stored = spark.read.parquet(path)
    assert stored.count() == rows.count() == 3
    wss = stored.where("flow = 'wss'").first()
    assert wss.frequency == 191.3000030517578
