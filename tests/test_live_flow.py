"""The live flow and the anomaly search: the same results however the input is cut into batches."""

import os
from collections import defaultdict
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from lightpath.operators import decode
from lightpath.plans import polling, streaming
from lightpath.streaming.jobs import StreamSettings


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_live_flow_stores_each_poll_once(spark, data_root, tmp_path):
    data, source, run = os.path.join(data_root, "sf0.001"), str(tmp_path / "polls"), str(tmp_path / "run")
    polls = spark.read.parquet(f"{data}/polls.parquet").withColumn("part", F.pmod(F.xxhash64("polled_at"), F.lit(3)))
    settings = StreamSettings(source=source, max_files_per_trigger=1)
    for part in range(3):
        # Each delivery repeats half of the polls of the one before it.
        polls.where((F.col("part") == part) | ((F.col("part") == part - 1) & (F.col("poll_id") % 2 == 0))).drop(
            "part").coalesce(2).write.mode("append").parquet(source)
        found = streaming.live_telemetry_flow(spark, data, run, settings)
    outcomes = polling.poll_outcomes(spark, data)
    expected = (polling.poll_backfill_tables(spark, data, str(tmp_path / "backfill"))
                .join(outcomes.select("poll_id", "polled_at"), "poll_id").select(*found.columns))
    assert rows_of(found) == rows_of(expected) and found.count() > 0
    published = spark.read.parquet(f"{run}/topics")
    assert published.count() == published.select("offset").distinct().count() == outcomes.where("outcome <> 'malformed'").count()


def slow_anomalies(entries):
    series, out = defaultdict(list), set()
    for r in sorted(entries, key=lambda r: (r.partition, r.offset, r.pos)):
        if r.port_number and r.port_number > 0 and None not in (r.frequency, r.device_id, r.attenuation):
            before = series[r.partition, r.device_id, r.frequency]
            if len(before) >= 10:
                expected = mean(before[-20:])
                difference = abs(r.attenuation - expected)
                if difference > 3 * stdev(before[-20:]) and round(difference, 6) > 0.1:
                    out.add((r.partition, r.offset, r.pos, r.device_id, round(expected, 9)))
            before.append(r.attenuation)
    return out


@pytest.mark.parametrize("batches", [1, 4])
def test_anomalies_do_not_depend_on_batches(spark, sf001, tmp_path, batches):
    records = spark.read.parquet(f"{sf001}/telemetry_records.parquet").where("topic = 'WSS_16000A_telemetry'")
    expected = slow_anomalies(decode.explode_entries(decode.wss_snapshots(records)).collect())
    source, run = str(tmp_path / "records"), str(tmp_path / "run")
    least, most = records.agg(F.min("offset"), F.max("offset")).first()
    step = (most - least) // batches + 1
    for i in range(batches):
        low = least + i * step
        # Every batch but the first also brings the last records of the one before it again.
        records.where(F.col("offset").between(low - 5 * bool(i), low + step - 1)).coalesce(1).write.mode("append").parquet(source)
        found = streaming.attenuation_anomalies(spark, "", run, StreamSettings(source=source, max_files_per_trigger=1))
    rows = [(r.partition, r.offset, r.pos, r.device_id, round(r.expected, 9)) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and expected
