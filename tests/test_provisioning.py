"""Plan parsing and inventory edits on small made-up plans, requests and states."""

import datetime as dt

from lightpath.operators import provisioning as ops

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def _files(spark, rows):
    return spark.createDataFrame(rows, "plan_id string, device_id bigint, submitted_at timestamp, content string")


def test_plan_rows_by_header_name(spark):
    files = _files(spark, [
        ("a", 1, T0, "source_port,destination_port\n9,1\n007,2\n"),
        ("b", 1, T0, 'destination_port,comment,source_port\r\n1,"x, ""y""",9\r\n\r\n2,z,007\r\n'),
        ("c", 1, T0, "﻿source_port,destination_port\n1,2\n"),
        ("d", 1, T0, "source_port,destination_port\n"),
        ("e", 1, T0, "source_port,dest\n1,2\n"),
        ("f", 1, T0, "source_port,destination_port\n5\n6,\n"),
    ])
    parsed = ops.parse_plans(files)
    rows = sorted(tuple(r) for r in ops.plan_rows(parsed).select(
        "plan_id", "seq", "source_port", "destination_port").collect())
    assert rows == [("a", 1, "9", "1"), ("a", 2, "007", "2"), ("b", 1, "9", "1"), ("b", 2, "007", "2"),
                    ("f", 1, "5", None), ("f", 2, "6", "")]
    rejects = sorted((r.plan_id, r.seq, r.reason) for r in ops.row_rejects(parsed).collect())
    assert rejects == [("c", None, "missing_header"), ("e", None, "missing_header"),
                       ("f", 1, "missing_port"), ("f", 2, "missing_port")]
    payloads = {r.plan_id: r.payload for r in ops.payloads(parsed).collect()}
    expected = ("<cross-connects><pair><ingress>9</ingress><egress>1</egress></pair>"
                "<pair><ingress>007</ingress><egress>2</egress></pair></cross-connects>")
    assert payloads == {"a": expected, "b": expected}


def test_payload_escapes_markup(spark):
    parsed = ops.parse_plans(_files(spark, [("a", 1, T0, "source_port,destination_port\n<1>,&2\n")]))
    assert ops.payloads(parsed).first().payload == (
        "<cross-connects><pair><ingress>&lt;1&gt;</ingress><egress>&amp;2</egress></pair></cross-connects>")


def _state(spark, pairs):
    return spark.createDataFrame([(d, i, o) for d, i, o in pairs], "device_id bigint, port_in int, port_out int")


def _usable(spark, rows):
    return spark.createDataFrame(
        rows, "plan_id string, device_id bigint, submitted_at timestamp, seq int, port_in int, port_out int")


def test_apply_merges_and_last_row_wins(spark):
    state = _state(spark, [(1, 1, 10), (1, 2, 20)])
    usable = _usable(spark, [("p", 1, T0, 1, 2, 21), ("p", 1, T0, 2, 3, 30), ("p", 1, T0, 3, 3, 31)])
    got = sorted(tuple(r) for r in ops.apply_plans(state, usable).collect())
    assert got == [(1, 1, 10), (1, 2, 21), (1, 3, 31)]


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, device_id bigint, action string, pair_id string, requested_at timestamp")


def test_replay_orders_events_in_time(spark):
    state = _state(spark, [(1, 1, 10), (1, 2, 20), (2, 5, 50)])
    later = T0 + dt.timedelta(hours=1)
    usable = _usable(spark, [("p1", 1, T0, 1, 2, 22), ("p1", 1, T0, 2, 3, 33), ("p2", 2, later, 1, 6, 60)])
    requests = _requests(spark, [
        (1, 1, "delete_pair", " 02 ", T0),          # same time as p1: runs first, p1 then sets port 2
        (2, 1, "delete_pair", "1", later),          # removes port 1 later
        (3, 2, "delete_all", None, T0),             # clears device 2 before p2
        (3, 2, "delete_all", None, T0),             # repeated request counts once
        (4, 1, "delete_pair", "1e3", later),        # names no port
    ])
    got = sorted(tuple(r) for r in ops.replay_control(state, usable, requests).collect())
    assert got == [(1, 2, 22), (1, 3, 33), (2, 6, 60)]


def test_delete_and_clear(spark):
    state = spark.createDataFrame([(1, 1, 10, T0), (1, 2, 20, T0), (2, 5, 50, T0)],
                                  "device_id bigint, port_in int, port_out int, observed_at timestamp")
    requests = _requests(spark, [(1, 1, "delete_pair", "001", T0), (2, 1, "delete_pair", "x", T0),
                                 (3, 2, "delete_all", None, T0), (4, 9, "delete_all", None, T0)])
    assert sorted((r.device_id, r.port_in) for r in ops.delete_pairs(state, requests).collect()) == [
        (1, 2), (2, 5)]
    assert sorted((r.device_id, r.port_in) for r in ops.clear_devices(state, requests).collect()) == [
        (1, 1), (1, 2)]
