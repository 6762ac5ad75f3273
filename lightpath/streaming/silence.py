"""Alerts for devices that stop publishing snapshots.

What is kept of a device are its stretches of life: times from one record to another with no
silence in between.  Stretches merge in any order, so a record that arrives late shortens,
splits or withdraws an earlier alert, and repeated records change nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lightpath.functions.checked import key_to_device
from lightpath.sources.topics import SNAPSHOT_TOPICS
from lightpath.streaming.jobs import StreamSettings, records, sink_name, start
from lightpath.streaming.tables import LOAD_COLUMN, MergingTable, read_table, write_slice

# Times are microseconds since 1970.  Records without a device only move the clock; their device is null.
STRETCH_SCHEMA = "device_id BIGINT, first BIGINT, last BIGINT"
ALERT_SCHEMA = "device_id BIGINT, silent_since TIMESTAMP, resumed_at TIMESTAMP, withdrawn BOOLEAN"
SILENCE_LIMIT_S = 1800


def signs_of_life(stamped: DataFrame, limit: int) -> DataFrame:
    """``(device_id, timestamp)`` reduced to first and last time per device and ``limit`` microseconds.

    Times in one such span are never a silence apart.  This combines before the shuffle, so a
    device that sends a third of all records weighs no more than others.
    """
    at = F.unix_micros("timestamp")
    return stamped.select("device_id", at.alias("at"), (at - F.pmod(at, F.lit(limit))).alias("span")).groupBy(
        "device_id", "span").agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("span")


def join_stretches(stretches: DataFrame, limit: int) -> DataFrame:
    """Stretches of a device that overlap or lie at most ``limit`` apart become one."""
    order = Window.partitionBy("device_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") - F.col("reached") <= limit, 0).otherwise(1)
    return stretches.withColumn("reached", reached).withColumn(
        "nth", F.sum(begins).over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("device_id", "nth").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("nth")


def silences(stretches: DataFrame, limit: int) -> DataFrame:
    """``device_id, silent_since, resumed_at`` between joined stretches, and after the last one if it is long ago."""
    now = stretches.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    return stretches.where("device_id IS NOT NULL").withColumn("next", following).where(
        F.col("next").isNotNull() | (F.lit(now) - F.col("last") > limit)).select(
        "device_id", F.timestamp_micros("last").alias("silent_since"), F.timestamp_micros("next").alias("resumed_at"))


@dataclass
class SilenceSink:
    """Per batch, write the alerts that it raised, closed or withdrew."""

    alerts: str
    stretches: MergingTable
    writer: str
    limit: int

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        signs = signs_of_life(batch, self.limit).persist()
        before = self.stretches.before(batch.sparkSession, self.writer, batch_id).persist()
        after = join_stretches(before.unionByName(signs), self.limit).persist()
        try:
            old = silences(before, self.limit).withColumnRenamed("resumed_at", "old_resumed_at").withColumn("old", F.lit(True))
            new = silences(after, self.limit).withColumn("new", F.lit(True))
            changed = new.join(old, ["device_id", "silent_since"], "full").where(
                F.col("old").isNull() | F.col("new").isNull() | ~F.col("resumed_at").eqNullSafe(F.col("old_resumed_at")))
            write_slice(changed.select("device_id", "silent_since", "resumed_at", F.col("new").isNull().alias("withdrawn")),
                        self.alerts, f"{self.writer}-{batch_id:012d}")
            self.stretches.add(signs, self.writer, batch_id)
        finally:
            for kept in (signs, before, after):
                kept.unpersist()


def start_silence_alerts(spark: SparkSession, settings: StreamSettings, warehouse: str, checkpoint: str,
                         limit_s: int = SILENCE_LIMIT_S) -> StreamingQuery:
    """Both snapshot topics -> ``<warehouse>/silence_alerts``: a device is silent after ``limit_s`` seconds."""
    stamped = records(spark, settings, *SNAPSHOT_TOPICS).where(F.col("topic").isin(*SNAPSHOT_TOPICS)).select(
        key_to_device(F.col("key")).alias("device_id"), "timestamp")
    limit = limit_s * 1_000_000
    stretches = MergingTable(os.path.join(warehouse, "device_stretches"), STRETCH_SCHEMA, partial(join_stretches, limit=limit))
    sink = SilenceSink(os.path.join(warehouse, "silence_alerts"), stretches, sink_name(checkpoint), limit)
    return start(stamped, sink, checkpoint, settings, "silence_alerts")


def silence_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The alerts that stand: ``device_id, silent_since, resumed_at`` (null while the silence lasts)."""
    log = read_table(spark, os.path.join(warehouse, "silence_alerts"), ALERT_SCHEMA)
    newest = F.max_by(F.struct("resumed_at", "withdrawn"), LOAD_COLUMN)
    return log.groupBy("device_id", "silent_since").agg(newest.alias("a")).where("NOT a.withdrawn").select(
        "device_id", "silent_since", "a.resumed_at")
