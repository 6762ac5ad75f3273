"""Streaming jobs run to completion over the captured records (``availableNow``).

Each job streams ``telemetry_records`` through the same code a live
deployment runs against the broker, writes its tables below a fresh run
folder in the session's checkpoint root, and returns what the tables hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightpath.functions.checked import epoch_to_timestamp
from lightpath.session import new_run_folder
from lightpath.sources.tables import read_table, table_path
from lightpath.streaming import anomalies, jobs, publish, silence
from lightpath.streaming.ledger import read_committed


def _settings(data_dir: str) -> jobs.StreamSettings:
    return jobs.StreamSettings(source=table_path(data_dir, "telemetry_records"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The committed rows of a history table, without the ``load`` partition column."""
    return read_committed(spark, path, schema).drop("load")


OFS_TABLE_SCHEMA = "id BIGINT, device_id BIGINT, port1 INT, port2 INT, created_at TIMESTAMP"
WSS_TABLE_SCHEMA = ("id BIGINT, device_id BIGINT, frequency DOUBLE, attenuation DOUBLE, phase DOUBLE, "
                    "port_number INT, created_at TIMESTAMP")


def ofs_stream_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the fiber switch topic into ``ofs_profile``; returns the table."""
    run_dir = run_dir or new_run_folder(spark, "ofs_stream_ingest")
    warehouse = os.path.join(run_dir, "warehouse")
    query = jobs.start_ofs_ingest(spark, _settings(data_dir), warehouse, os.path.join(run_dir, "checkpoints", "ofs"))
    jobs.await_all([query])
    return _read(spark, os.path.join(warehouse, jobs.OFS_TABLE), OFS_TABLE_SCHEMA)


def wss_stream_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the wave shaper topic into ``wss16000a_profile``; returns the table."""
    run_dir = run_dir or new_run_folder(spark, "wss_stream_ingest")
    warehouse = os.path.join(run_dir, "warehouse")
    query = jobs.start_wss_ingest(spark, _settings(data_dir), warehouse, os.path.join(run_dir, "checkpoints", "wss"))
    jobs.await_all([query])
    return _read(spark, os.path.join(warehouse, jobs.WSS_TABLE), WSS_TABLE_SCHEMA)


def telemetry_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                     settings: jobs.StreamSettings | None = None) -> DataFrame:
    """Run both ingest flows as independent queries; report stored and quarantined rows per flow.

    ``settings`` replaces the captured records as the source, for example by a broker with
    ``startingOffsets`` among its options.
    """
    run_dir = run_dir or new_run_folder(spark, "telemetry_ingest")
    warehouse = os.path.join(run_dir, "warehouse")
    settings = settings or _settings(data_dir)
    queries = [
        jobs.start_ofs_ingest(spark, settings, warehouse, os.path.join(run_dir, "checkpoints", "ofs")),
        jobs.start_wss_ingest(spark, settings, warehouse, os.path.join(run_dir, "checkpoints", "wss")),
    ]
    jobs.await_all(queries)
    return ingest_report(spark, warehouse)


def ingest_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored and quarantined row counts of both history tables (zero before any batch)."""
    def count(rows: DataFrame, flow: str, column: str) -> DataFrame:
        return rows.agg(F.count("*").alias(column)).select(F.lit(flow).alias("flow"), column)

    def refusals(table: str, quarantine: str) -> DataFrame:
        return read_committed(spark, os.path.join(warehouse, quarantine), "device_id BIGINT, reason STRING",
                              ledger_of=os.path.join(warehouse, table))

    stored = count(_read(spark, os.path.join(warehouse, jobs.OFS_TABLE), OFS_TABLE_SCHEMA), "ofs", "stored_rows").unionByName(
        count(_read(spark, os.path.join(warehouse, jobs.WSS_TABLE), WSS_TABLE_SCHEMA), "wss", "stored_rows"))
    refused = count(refusals(jobs.OFS_TABLE, jobs.OFS_QUARANTINE), "ofs", "quarantined_rows").unionByName(
        count(refusals(jobs.WSS_TABLE, jobs.WSS_QUARANTINE), "wss", "quarantined_rows"))
    return stored.join(refused, "flow")


def ofs_state_upsert_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep each fiber switch's newest snapshot from the stream; returns the current state rows."""
    run_dir = run_dir or new_run_folder(spark, "ofs_state_upsert")
    warehouse = os.path.join(run_dir, "warehouse")
    query = jobs.start_state_upsert(spark, _settings(data_dir), warehouse, os.path.join(run_dir, "checkpoints", "state"))
    jobs.await_all([query])
    return jobs.current_state(spark, warehouse)


def wss_port_attenuation_windows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Attenuation statistics per wave shaper port in five-minute windows of snapshot time."""
    run_dir = run_dir or new_run_folder(spark, "wss_attenuation_windows")
    warehouse = os.path.join(run_dir, "warehouse")
    query = jobs.start_attenuation_windows(spark, _settings(data_dir), warehouse,
                                           os.path.join(run_dir, "checkpoints", "windows"))
    jobs.await_all([query])
    return jobs.attenuation_windows(spark, warehouse)


def live_telemetry_flow(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        polls: jobs.StreamSettings | None = None) -> DataFrame:
    """Publish the polls that arrive as a stream, ingest both topics as streams, and return all stored entries.

    Every part goes on where its checkpoint in ``run_dir`` ends, so the job can be stopped and run
    again as polls come in.  ``polls`` replaces the captured polls as the source.
    """
    run_dir = run_dir or new_run_folder(spark, "live_telemetry_flow")
    warehouse, topics = os.path.join(run_dir, "warehouse"), os.path.join(run_dir, "topics")
    settings = polls or jobs.StreamSettings(source=table_path(data_dir, "polls"))
    jobs.await_all([publish.start_publish(
        spark, settings, read_table(spark, data_dir, "devices", "device_id", "xml_namespace"),
        publish.TopicSink(options={"path": topics}), run_dir, os.path.join(run_dir, "checkpoints", "publish"))])
    records = jobs.StreamSettings(source=topics)
    jobs.await_all([jobs.start_ofs_ingest(spark, records, warehouse, os.path.join(run_dir, "checkpoints", "ofs")),
                    jobs.start_wss_ingest(spark, records, warehouse, os.path.join(run_dir, "checkpoints", "wss"))])

    measured = "frequency DOUBLE, attenuation DOUBLE, phase DOUBLE, port_number INT"
    lineage = "device_id BIGINT, snapshot_ts DOUBLE, pos INT"
    ofs = _read(spark, os.path.join(warehouse, jobs.OFS_TABLE), f"{lineage}, port1 INT, port2 INT")
    wss = _read(spark, os.path.join(warehouse, jobs.WSS_TABLE), f"{lineage}, {measured}")
    both = ofs.withColumn("flow", F.lit("ofs")).unionByName(wss.withColumn("flow", F.lit("wss")), allowMissingColumns=True)
    return both.select("flow", "device_id", epoch_to_timestamp(F.col("snapshot_ts")).alias("polled_at"), "pos", "port1", "port2",
                       "frequency", "attenuation", "phase", "port_number")


def attenuation_anomalies(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          settings: jobs.StreamSettings | None = None) -> DataFrame:
    """Slices whose attenuation departs from the latest values of their wave shaper and frequency."""
    run_dir = run_dir or new_run_folder(spark, "attenuation_anomalies")
    warehouse = os.path.join(run_dir, "warehouse")
    jobs.await_all([anomalies.start_anomalies(spark, settings or _settings(data_dir), warehouse,
                                              os.path.join(run_dir, "checkpoints", "anomalies"))])
    return spark.read.schema(anomalies.ANOMALY_SCHEMA).parquet(os.path.join(warehouse, "attenuation_anomalies"))


def device_silence_alerts(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          settings: jobs.StreamSettings | None = None) -> DataFrame:
    """Every silence of a device that publishes snapshots: since when, and when it reported again, if it has."""
    run_dir = run_dir or new_run_folder(spark, "device_silence_alerts")
    warehouse = os.path.join(run_dir, "warehouse")
    jobs.await_all([silence.start_silence_alerts(spark, settings or _settings(data_dir), warehouse,
                                                 os.path.join(run_dir, "checkpoints", "silence"))])
    return silence.silence_alerts(spark, warehouse)
