"""Jobs over captured device polls: parse responses, classify, publish, backfill, monitor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightpath.functions.checked import key_to_device
from lightpath.operators import history
from lightpath.operators import polls as ops
from lightpath.session import new_run_folder
from lightpath.sources.tables import read_table
from lightpath.sources.topics import SNAPSHOT_TOPICS, read_records, topic_records
from lightpath.streaming import tables

POLL_COLUMNS = ("poll_id", "device_id", "device_type", "polled_at", "http_status", "body")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polls", *POLL_COLUMNS)


def _namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "devices", "device_id", "xml_namespace")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outcomes(_polls(spark, data_dir), _namespaces(spark, data_dir))


def ofs_profiles_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-connect pairs of each fiber switch response, in the device's namespace."""
    return ops.ofs_profiles(_polls(spark, data_dir), _namespaces(spark, data_dir))


def wss_profiles_from_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active spectrum slices of each wave shaper response."""
    return ops.wss_profiles(_polls(spark, data_dir))


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll classified, with the profile its device would publish."""
    return _outcomes(spark, data_dir)


def poll_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly poll counts per device and outcome."""
    return ops.outcome_summary(_outcomes(spark, data_dir))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of failed polls: when it began, when the device answered again, and its length."""
    return ops.outages(_outcomes(spark, data_dir))


def wss_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every optical channel of the wave shapers: its port and band, and the polls from first to last that show it."""
    return history.channel_history(ops.wss_spectra(_polls(spark, data_dir)))


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last poll, last success, last outcome and last published record of every device."""
    records = topic_records(read_records(spark, data_dir, "key", "topic", "timestamp"), *SNAPSHOT_TOPICS)
    record_devices = records.select(key_to_device(F.col("key")).alias("device_id"), "timestamp").where(
        F.col("device_id").isNotNull())
    devices = read_table(spark, data_dir, "devices", "device_id", "device_type")
    return ops.last_seen(devices, _outcomes(spark, data_dir), record_devices)


def poll_and_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot messages for every publishable poll, written to the two topics.

    The records land in ``<out_dir>/topics`` partitioned by topic (the broker
    connector writes the same columns with ``format("kafka")``); malformed
    polls go to ``<out_dir>/malformed_polls`` instead.  Returns the records.
    """
    out_dir = out_dir or new_run_folder(spark, "poll_and_publish")
    outcome_rows = _outcomes(spark, data_dir).persist()
    messages = ops.snapshot_messages(outcome_rows)
    messages.write.mode("overwrite").partitionBy("topic").parquet(os.path.join(out_dir, "topics"))
    ops.malformed_polls(outcome_rows).write.mode("overwrite").parquet(os.path.join(out_dir, "malformed_polls"))
    outcome_rows.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "topics")).select("poll_id", "topic", "key", "value")


def poll_backfill_tables(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         load: str = "poll_backfill") -> DataFrame:
    """Flatten successful polls into the two history tables, replacing this load's earlier rows.

    Returns the rows both tables hold for ``load`` after the run.
    """
    warehouse = warehouse or new_run_folder(spark, "poll_backfill")
    outcome_rows = _outcomes(spark, data_dir).persist()
    rows = ops.backfill_rows(outcome_rows)
    ofs_path, wss_path = os.path.join(warehouse, "ofs_profile"), os.path.join(warehouse, "wss16000a_profile")
    tables.write_slice(rows.where(F.col("flow") == "ofs").select(
        "poll_id", "pos", "device_id", "port1", "port2"), ofs_path, load)
    tables.write_slice(rows.where(F.col("flow") == "wss").select(
        "poll_id", "pos", "device_id", "frequency", "attenuation", "phase", "port_number"), wss_path, load)
    outcome_rows.unpersist()
    ofs = spark.read.parquet(ofs_path).where(F.col("load") == load)
    wss = spark.read.parquet(wss_path).where(F.col("load") == load)
    return ofs.select("poll_id", "pos", F.lit("ofs").alias("flow"), "device_id", "port1", "port2",
                      *[F.lit(None).cast(t).alias(c) for c, t in
                        (("frequency", "double"), ("attenuation", "double"), ("phase", "double"),
                         ("port_number", "int"))]).unionByName(
        wss.select("poll_id", "pos", F.lit("wss").alias("flow"), "device_id",
                   F.lit(None).cast("int").alias("port1"), F.lit(None).cast("int").alias("port2"),
                   "frequency", "attenuation", "phase", "port_number"))


def unknown_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids that polls, records, plans or requests mention but the inventory lacks."""
    known = read_table(spark, data_dir, "devices", "device_id")
    polls = read_table(spark, data_dir, "polls", "device_id", "poll_id", "polled_at").select(
        "device_id", F.col("poll_id").cast("string").alias("item"), F.col("polled_at").alias("seen"))
    records = read_records(spark, data_dir, "key", "topic", "partition", "offset", "timestamp").select(
        key_to_device(F.col("key")).alias("device_id"),
        F.concat_ws("/", "topic", "partition", "offset").alias("item"), F.col("timestamp").alias("seen"))
    plans = read_table(spark, data_dir, "plan_files", "device_id", "plan_id", "submitted_at").select(
        "device_id", F.col("plan_id").alias("item"), F.col("submitted_at").alias("seen"))
    requests = read_table(spark, data_dir, "control_requests", "device_id", "request_id", "requested_at").select(
        "device_id", F.col("request_id").cast("string").alias("item"), F.col("requested_at").alias("seen"))
    parts = []
    for source, df in (("polls", polls), ("telemetry_records", records), ("plan_files", plans),
                       ("control_requests", requests)):
        unknown = df.where(F.col("device_id").isNotNull()).join(known, "device_id", "left_anti")
        parts.append(unknown.groupBy("device_id").agg(
            F.countDistinct("item").alias("items"), F.min("seen").alias("first_seen"),
        ).select("device_id", F.lit(source).alias("source"), "items", "first_seen"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
