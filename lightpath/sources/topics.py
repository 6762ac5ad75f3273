"""The two snapshot topics, read in batch from a table of broker records or as a stream.

Records carry the broker's columns: key, value, topic, partition, offset,
timestamp, timestampType.  ``(topic, partition, offset)`` identifies a
record; a redelivered record is an identical row.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightpath.sources.tables import read_table

OFS_TOPIC = "OFS_telemetry"
WSS_TOPIC = "WSS_16000A_telemetry"
SNAPSHOT_TOPICS = (OFS_TOPIC, WSS_TOPIC)

RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
RECORD_ID = ["topic", "partition", "offset"]


def read_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Broker records of every topic, as captured (repeats included)."""
    return read_table(spark, data_dir, "telemetry_records", *columns)


def topic_records(records: DataFrame, *topics: str) -> DataFrame:
    """Records of exactly the given topic names (case-sensitive); pushed into the scan."""
    return records.where(F.col("topic").isin(list(topics)))


def records_since(records: DataFrame, since: datetime) -> DataFrame:
    """Records from each topic partition's first offset created at or after ``since`` on, as a broker seeks.

    Later offsets count even if their own time is earlier.  A partition without such an offset gives nothing.
    """
    starts = records.where(F.col("timestamp") >= F.lit(since)).groupBy("topic", "partition").agg(
        F.min("offset").alias("start"))
    # One row per topic partition, which a broker's own limits keep to some thousands.
    return records.join(F.broadcast(starts), ["topic", "partition"]).where("offset >= start").drop("start")


def stream_records(spark: SparkSession, source: str, topics: tuple[str, ...] | None = None,
                   source_format: str = "parquet", options: dict | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Records as a streaming DataFrame.

    ``source_format="kafka"`` subscribes to ``topics`` on the brokers given in
    ``options`` (``kafka.bootstrap.servers``, ``startingOffsets``,
    ``maxOffsetsPerTrigger`` ...).  Otherwise ``source`` is a folder of files
    with the record columns, or a ``<folder>/<name>.parquet`` file path, read
    by the file stream source with a fixed schema.
    """
    options = dict(options or {})
    if source_format == "kafka":
        reader = spark.readStream.format("kafka").options(**options)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load()
    stream = stream_files(spark, source, RECORD_SCHEMA, source_format, options, max_files_per_trigger)
    return topic_records(stream, *topics) if topics else stream


def stream_files(spark: SparkSession, source: str, schema: str, source_format: str = "parquet",
                 options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a folder, or one ``<folder>/<name>.parquet``, as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = source.rstrip("/"), None
    if "://" not in folder and os.path.isfile(folder):
        folder, name = folder.rsplit("/", 1)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.format(source_format).load(folder)
