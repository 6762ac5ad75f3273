"""Values that once shifted columns, lost neighbours or stopped a whole job."""

import pytest
from pyspark.sql import functions as F

from lightpath.functions import checked, plan_csv, snapshot_json, xconnect_xml
from lightpath.operators import stats
from lightpath.streaming import tables


@pytest.mark.parametrize("line, fields", [
    (",3,4,5", ["", "3", "4", "5"]),
    ("3,,5", ["3", "", "5"]),
    ("3,4,", ["3", "4", ""]),
    ('"a ""b"", c",4', ['a "b", c', "4"]),
    ('"' + "x" * 200_000 + '",7', ["x" * 200_000, "7"]),
])
def test_plan_fields_keep_their_place(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(plan_csv.split_fields(F.col("line"))).first()[0] == fields


def test_line_break_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("5\n",), ("5",)], "t string")
    assert [r[0] for r in df.select(checked.text_to_int32(F.col("t"))).collect()] == [None, 5]


def test_timestamps_out_of_range_are_null(spark):
    df = spark.createDataFrame([(1e20,), (-1e20,), (1.5,)], "s double")
    rows = [r[0] for r in df.select(F.unix_micros(checked.epoch_to_timestamp(F.col("s")))).collect()]
    assert rows == [None, None, 1_500_000]


def test_very_long_port_number_fails_only_its_body():
    body = '<c xmlns="n"><pair><ingress>{}</ingress><egress>2</egress></pair></c>'
    assert xconnect_xml.read_pairs(body.format("9" * 5000), "n") == (False, None, None)
    assert xconnect_xml.read_pairs(body.format("0" * 5000 + "7"), "n") == (True, [7], [2])


@pytest.mark.parametrize("text, profile, status", [
    ('{"profile": [5, {"port_in": 1, "port_out": 2}]}', [None, (1, 2)], None),
    ('{"profile": [{"port_in": "1", "port_out": 2.5}]}', [(None, None)], None),
    ('{"profile": [{"port_in": 1, "port_out": 2}]} trailing', None, "not_json"),
    ('{"profile": "[1]"}', None, "not_list"),
    ('{"profile": "[]"}', None, "not_list"),
    ('{"profile": null}', None, "null_profile"),
    ('{"profile": []}', [], "empty_profile"),
    ("{}", None, "no_profile"),
])
def test_snapshot_profiles(spark, text, profile, status):
    df = spark.createDataFrame([(bytearray(text.encode()),)], "v binary")
    row = df.select(snapshot_json.decode_ofs(F.col("v")).alias("d"), snapshot_json.profile_status(F.col("v")).alias("s")).first()
    found = row.d.profile
    assert (found if found is None else [e and tuple(e) for e in found]) == profile
    assert row.s == status


def test_an_empty_rerun_replaces_old_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    tables.write_slice(rows, str(tmp_path), "a")
    tables.write_slice(rows, str(tmp_path), "b")
    tables.write_slice(rows.where("n > 5"), str(tmp_path), "a")
    assert {(r.n, r.load) for r in spark.read.parquet(str(tmp_path)).collect()} == {(1, "b"), (2, "b")}


def test_ingest_lag_has_exact_medians(spark):
    base = 1_772_409_600  # an hour boundary
    rows = [("OFS_telemetry", 0, i, base + i, bytearray(b'{"timestamp": %d}' % (base + i - lag)))
            for i, lag in enumerate([4, 1, -2, 7])]
    df = spark.createDataFrame(rows + rows[:1], "topic string, partition int, offset long, at long, value binary")
    found = stats.ingest_lag(df.withColumn("timestamp", F.timestamp_seconds("at")).withColumn("key", F.lit(None).cast("binary")))
    row = found.first()
    assert (row.records, row.min_lag_s, row.median_lag_s, row.max_lag_s) == (4, -2.0, 2.5, 7.0)
