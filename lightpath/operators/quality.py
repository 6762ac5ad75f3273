"""Record-level checks on the snapshot topics: losses, replays, gaps and late arrivals.

Each check reduces a record to a few small columns in the scanning task and
only then removes repeated deliveries, so no JSON text crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.functions.checked import epoch_to_timestamp, key_to_device
from lightpath.functions.json_shape import json_shape
from lightpath.functions.snapshot_json import profile_status, snapshot_ts_only, value_text
from lightpath.operators.ordering import offset_block, with_neighbours
from lightpath.sources.topics import RECORD_ID, SNAPSHOT_TOPICS, topic_records

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def replay_dedup(records: DataFrame) -> DataFrame:
    """Each record once, unchanged, with ``deliveries``: how many captured rows carry it.

    Repeated deliveries are identical rows, so grouping on all record columns
    is exact and runs as a hash aggregate with map-side combining.
    """
    return records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("deliveries"))


def corrupt_records(records: DataFrame) -> DataFrame:
    """Snapshot records without a usable profile, with the first reason that applies."""
    recs = topic_records(records.select("key", "value", *RECORD_ID), *SNAPSHOT_TOPICS)
    tagged = recs.select(*RECORD_ID, key_to_device(F.col("key")).alias("device_id"),
                         profile_status(F.col("value")).alias("reason"))
    return tagged.where(F.col("reason").isNotNull()).distinct()


def message_shapes(records: DataFrame) -> DataFrame:
    """Paths and types inside the JSON messages of each topic: how many records hold them, first and last time.

    Columns ``topic, path, type, records, first_seen, last_seen``.  Values that are no JSON object are left out.
    """
    shaped = records.select(*RECORD_ID, "timestamp", json_shape(value_text(F.col("value"))).alias("shape")).dropDuplicates(RECORD_ID)
    counted = shaped.select("topic", "timestamp", F.explode("shape").alias("entry")).groupBy("topic", "entry").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    kind = F.substring_index("entry", " ", 1)
    return counted.select("topic", F.substring(F.col("entry"), F.length(kind) + 2, F.length("entry")).alias("path"),
                          kind.alias("type"), "records", "first_seen", "last_seen")


def late_snapshots(records: DataFrame, max_delay_s: float = 300.0) -> DataFrame:
    """Snapshot records whose broker time is more than ``max_delay_s`` after their own timestamp."""
    recs = topic_records(records.select("key", "value", *RECORD_ID, "timestamp"), *SNAPSHOT_TOPICS)
    timed = recs.select(*RECORD_ID, key_to_device(F.col("key")).alias("device_id"),
                        snapshot_ts_only(F.col("value")).alias("snapshot_ts"), "timestamp")
    delay = F.unix_micros("timestamp") / F.lit(1e6) - F.col("snapshot_ts")
    late = timed.where(F.col("snapshot_ts").isNotNull()).withColumn("delay_s", delay).where(
        F.col("delay_s") > F.lit(max_delay_s))
    return late.select(*RECORD_ID, "device_id", epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_time"),
                       "delay_s").distinct()


def offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of offsets missing strictly inside each topic partition's observed range."""
    offsets = records.select(*RECORD_ID).distinct()
    seq = with_neighbours(offsets, ["topic", "partition"], ["offset"], offset_block(F.col("offset")),
                          prev=False)
    gaps = seq.where(F.col("next.offset") > F.col("offset") + 1)
    return gaps.select(
        "topic", "partition",
        (F.col("offset") + 1).alias("first_missing"),
        (F.col("next.offset") - 1).alias("last_missing"),
        (F.col("next.offset") - F.col("offset") - 1).alias("missing"),
    )
