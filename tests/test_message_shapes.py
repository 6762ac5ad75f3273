"""Fields and types found in made-up messages."""

import datetime as dt

from lightpath.functions.json_shape import shape_of
from lightpath.operators.quality import message_shapes

T0 = dt.datetime(2026, 3, 2, 10, 0)


def test_shape_of():
    assert shape_of('{"a": [1, 2.0, {"b": null}], "a": "x", "A b": true, "": {"c": []}}') == sorted([
        "list a", "integer a[]", "decimal a[]", "object a[]", "null a[].b", "string a", "boolean A b", "object ", "list .c"])
    assert shape_of('{"\\u0061": 1e3, "n": -' + "9" * 5000 + "}") == ["decimal a", "integer n"]
    assert shape_of('{"\\ud800": 1}') == ["integer ?"]
    assert shape_of(" {} ") == []
    for text in (None, "", "[1]", "1", '{"a": 1', '{"a": 1}}', '{"a": NaN}', '{"a": 01}', "{'a': 1}"):
        assert shape_of(text) is None
    assert shape_of('{"a": ' + "[" * 10**6 + "]" * 10**6 + "}") == ["unreadable "]


def test_records_count_once(spark):
    rows = [("t", 0, 1, T0, b'{"p": [{"x": 1}, {"x": 2}], "s": 1}'), ("t", 0, 1, T0, b'{"p": [{"x": 1}, {"x": 2}], "s": 1}'),
            ("t", 0, 2, T0 + dt.timedelta(hours=1), b'{"s": "1", "p": [{"x": 3}]}'), ("u", 0, 1, T0, b'{"s": 1}'),
            ("t", 0, 3, T0, b"\xff"), ("t", 0, 4, T0, None)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    found = {(r.topic, r.path, r.type): (r.records, r.last_seen) for r in message_shapes(records).collect()}
    assert found == {
        ("t", "p", "list"): (2, T0 + dt.timedelta(hours=1)), ("t", "p[]", "object"): (2, T0 + dt.timedelta(hours=1)),
        ("t", "p[].x", "integer"): (2, T0 + dt.timedelta(hours=1)), ("t", "s", "integer"): (1, T0),
        ("t", "s", "string"): (1, T0 + dt.timedelta(hours=1)), ("u", "s", "integer"): (1, T0)}
