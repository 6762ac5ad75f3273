"""Edge cases of the message, response and plan codecs on rows built here (all made up)."""

import pytest
from pyspark.sql import functions as F

from lightpath.functions.slices_tsv import parse_slices
from lightpath.functions.snapshot_json import decode_ofs, decode_wss, profile_status
from lightpath.functions.xconnect_xml import read_pairs

NS = "urn:example:switch"


def _one(spark, text, expr):
    df = spark.createDataFrame([(text,)], "t string").select(F.col("t").cast("binary").alias("v"))
    return df.select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("text,profile", [
    ('{"profile":[{"port_in":1,"port_out":2},{"port_in":1,"port_out":2}],"timestamp":1}', [(1, 2), (1, 2)]),
    ('{"profile":[{"port_in":0,"port_out":-1}],"timestamp":1}', [(0, -1)]),
    ('{"profile":[],"timestamp":1}', []),
    ('{"profile":null,"timestamp":1}', None),
    ('{"timestamp":1}', None),
    ('{"Profile":[{"port_in":1,"port_out":2}]}', None),
    ('{"profile":[{"port_in":1,"port_out":2}', None),
    ('not json', None),
    ('', None),
    ('{"profile":[{"port_in":"1","port_out":2},{"port_in":1.5,"port_out":2},'
     '{"port_in":3000000000,"port_out":2},{"port_out":2}],"extra":"x"}', [(None, 2)] * 4),
    ('{"profile":[null],"timestamp":1}', [None]),
])
def test_ofs_json(spark, text, profile):
    got = _one(spark, text, decode_ofs)["profile"]
    assert (None if got is None else [None if e is None else tuple(e) for e in got]) == profile


def test_wss_json_rounds_to_float32_and_reads_string_times(spark):
    got = _one(spark, '{"profile":[{"frequency":191.325,"attenuation":3.5,"phase":"NaN","port_number":2},'
                      '{"frequency":193.1,"port_number":0}],"timestamp":"1772409862.422587"}', decode_wss)
    assert tuple(got["profile"][0]) == (191.3249969482422, 3.5, None, 2)
    assert got["profile"][1]["frequency"] == 193.10000610351562
    assert got["snapshot_ts"] == pytest.approx(1772409862.422587, abs=1e-6)


@pytest.mark.parametrize("value,reason", [
    (None, "null_value"), (b"", "null_value"), (b'{"profile": [], "t": 1\xff}', "bad_utf8"),
    (b"collector restarted", "not_json"), (b'{"profile": [1', "not_json"), (b"[1]", "not_json"),
    (b'{"timestamp": 1}', "no_profile"), (b'{"profile": null}', "null_profile"),
    (b'{"profile": "x"}', "not_list"), (b'{"profile": []}', "empty_profile"),
    (b'{"profile": [{"port_in": 1, "port_out": 2}]}', None), (b' {"profile": [{"port_in": 1}]}\n', None),
    (b'{"profile": [{"port_in": 1}]}]', "not_json"), (b'{"profile": [{"port_in": 1}]}] }', "not_json"),
    (b'{"profile": [{"port_in": 1}]},{}', "not_json"), (b'{"profile": [{"port_in": 1}]} x', "not_json"),
])
def test_corrupt_reasons(spark, value, reason):
    df = spark.createDataFrame([(value,)], "v binary")
    assert df.select(profile_status(F.col("v"))).first()[0] == reason


@pytest.mark.parametrize("rest", ["]", "] }", ",{}", "}", " x"])
def test_text_after_the_object_spoils_a_snapshot(spark, rest):
    got = _one(spark, '{"profile": [{"port_in": 1, "port_out": 2}], "timestamp": 1}' + rest, decode_ofs)
    assert (got["profile"], got["snapshot_ts"]) == (None, None)


GOOD_XML = f"""<cross-connects xmlns="{NS}">
  <pair><ingress>1</ingress><egress>193</egress><label>环路</label></pair>
  <pair><ingress> 2 </ingress><egress>213</egress></pair>
</cross-connects>"""


@pytest.mark.parametrize("body,expected", [
    (GOOD_XML, (True, [1, 2], [193, 213])),
    (f'<?xml version="1.0" encoding="UTF-8"?><q:c xmlns:q="{NS}"><q:pair><q:ingress>1</q:ingress>'
     f'<q:egress>193</q:egress></q:pair></q:c>', (True, [1], [193])),
    (f'<c xmlns="{NS}"></c>', (True, [], [])),
    ('<c xmlns="urn:other"><pair><ingress>1</ingress><egress>2</egress></pair></c>', (True, [], [])),
    ('<c><pair><ingress>1</ingress><egress>2</egress></pair></c>', (True, [], [])),
    (f'<c xmlns="{NS}"><x><pair><ingress>1</ingress><egress>2</egress></pair></x></c>', (True, [], [])),
    ("   ", (False, None, None)),
    (f'<c xmlns="{NS}"><pair>', (False, None, None)),
    (f'<c xmlns="{NS}"><pair><ingress>1</ingress></pair></c>', (False, None, None)),
    (f'<c xmlns="{NS}"><pair><ingress>x</ingress><egress>2</egress></pair></c>', (False, None, None)),
])
def test_xml_pairs(body, expected):
    assert read_pairs(body, NS) == expected


@pytest.mark.parametrize("body,parsed,profile", [
    ("191.325\t3.5\t0.0\t2\n191.35\t60\t0\t0\n", True, [(191.325, 3.5, 0.0, 2)]),
    ("191.325\t3.5\t0.0\t2\r\n191.35\t60\t0\t0\r\n", True, [(191.325, 3.5, 0.0, 2)]),
    ('191.325\t"3.5"\t0.0\t2\n', True, [(191.325, 3.5, 0.0, 2)]),
    ("\n191.325\t3.5\t0.0\n1\t2\t3\t4\t5\n191.325\t3.5\t0.0\t2\n", True, [(191.325, 3.5, 0.0, 2)]),
    ("191.3\t1\t0\t2\t\n191.4\t1\t0\t3\t", True, [(191.4, 1.0, 0.0, 3)]),
    ("", True, []),
    (None, True, []),
    ("freq\tatt\tphase\tport\n191.3\t1\t0\t2", False, None),
    ("191.3\t1\t0\t2.0", False, None),
])
def test_tsv_slices(spark, body, parsed, profile):
    row = parse_slices(spark.createDataFrame([(body,)], "b string"), "b", "x").first()["x"]
    assert row["parsed"] == parsed
    assert (None if row["profile"] is None else [tuple(s) for s in row["profile"]]) == profile


def test_members_that_nobody_reads_cost_nothing(spark):
    # Made-up messages with repeated members, very long numbers, deep lists and entries of other types.
    long, deep = "9" * 2000, "[" * 1200 + "]" * 1200
    expected = {
        '{"profile":[{"port_in":1,"port_out":3,"x":1,"x":2}],"timestamp":1.5}': [(1, 3)],
        '{"n":%s,"profile":[{"port_in":1,"port_out":3}],"timestamp":1.5}' % long: [(1, 3)],
        '{"profile":[{"port_in":1,"port_out":%s}],"timestamp":1.5}' % long: [(1, None)],
        '{"profile":[{"port_in":1,"port_out":3,"d":%s}],"timestamp":1.5}' % deep: [(1, 3)],
        '{"profile":[5,{"port_in":1,"x":1,"x":2,"port_out":3},null,"text",[1]],"timestamp":"1.5"}': [None, (1, 3), None, None, None],
    }
    for text, profile in expected.items():
        row = spark.createDataFrame([(bytearray(text.encode()),)], "v binary").select(
            decode_ofs(F.col("v")).alias("d"), profile_status(F.col("v")).alias("s")).first()
        assert [e and tuple(e) for e in row.d.profile] == profile and row.d.snapshot_ts == 1.5 and (row.s is None or deep in text)


def test_each_message_is_parsed_once(spark, sf001):
    from lightpath.plans import history
    plan = history.latest_ofs_state(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # One typed read, and the two readers for lists that hold other things than objects.
    assert plan.count("from_json") == 3
