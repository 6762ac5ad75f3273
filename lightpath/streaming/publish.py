"""Publishing captured polls to the snapshot topics as a stream.

A batch of polls is parsed and becomes one message per publishable poll.  Polls that were
captured again are recognised by an index of published poll ids, kept by the hour of the
poll: a repeated capture is an identical row, so only the hours of the batch are looked up.

Messages are written before their index entries.  A batch that stops in between is sent
again when it is repeated; in a file topic its records then have the same offset, their
poll id, by which the ingest jobs drop repeated deliveries.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lightpath.operators import polls as ops
from lightpath.sources.topics import RECORD_SCHEMA, stream_files
from lightpath.streaming.jobs import FILES_PER_TRIGGER, StreamSettings, start

POLL_SCHEMA = "poll_id BIGINT, device_id BIGINT, device_type STRING, polled_at TIMESTAMP, http_status INT, body STRING"
INDEX_SCHEMA = "poll_id BIGINT, hour STRING"


@dataclass
class TopicSink:
    """Where messages go: a folder of record files, or brokers named in ``options``.

    ``format="kafka"`` writes the connector's columns ``topic, key, value``; any other format is a file
    format, and ``options["path"]`` its folder.
    """

    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def write(self, messages: DataFrame) -> None:
        """Append ``(poll_id, topic, key, value)``."""
        if self.format == "kafka":
            messages.select("topic", "key", "value").write.format("kafka").options(**self.options).save()
            return
        messages.select(
            "key", "value", "topic", F.lit(0).alias("partition"), F.col("poll_id").alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.format(self.format).options(**self.options).mode("append").save()


@dataclass
class PublishSink:
    """``foreachBatch`` callback that publishes each poll once and sets unreadable ones aside."""

    namespaces: DataFrame
    topics: TopicSink
    folder: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, index = batch.sparkSession, os.path.join(self.folder, "published")
        polls = batch.withColumn("hour", F.date_format("polled_at", "yyyyMMddHH")).persist()
        try:
            hours = [row.hour for row in polls.select("hour").distinct().collect()]  # bounded by the time a batch spans
            known = spark.read.schema(INDEX_SCHEMA).parquet(index).where(F.col("hour").isin(hours))
            fresh = polls.join(known.select("poll_id"), "poll_id", "left_anti")
            outcomes = ops.outcomes(fresh, self.namespaces).persist()
            self.topics.write(ops.snapshot_messages(outcomes))
            ops.malformed_polls(outcomes).write.mode("append").parquet(os.path.join(self.folder, "malformed_polls"))
            outcomes.select("poll_id", F.date_format("polled_at", "yyyyMMddHH").alias("hour")).write.mode("append").partitionBy(
                "hour").parquet(index)
            outcomes.unpersist()
        finally:
            polls.unpersist()


def start_publish(spark: SparkSession, settings: StreamSettings, namespaces: DataFrame, topics: TopicSink, folder: str,
                  checkpoint: str) -> StreamingQuery:
    """Stream of polls -> snapshot topics, with ``malformed_polls`` and the index of published polls in ``folder``.

    ``namespaces`` is ``(device_id, xml_namespace)``.  ``settings.source`` holds files of polls.
    """
    polls = stream_files(spark, settings.source, POLL_SCHEMA, settings.source_format, settings.options,
                         settings.max_files_per_trigger or FILES_PER_TRIGGER)
    # Empty tables, so that the readers of both find their folders before the first poll arrives.
    spark.createDataFrame([], INDEX_SCHEMA).select("poll_id").write.mode("append").parquet(
        os.path.join(folder, "published", "hour=0"))
    if topics.format != "kafka":
        spark.createDataFrame([], RECORD_SCHEMA).write.format(topics.format).options(**topics.options).mode("append").save()
    return start(polls, PublishSink(namespaces, topics, folder), checkpoint, settings, "publish_polls")
