"""Live provisioning: uploaded plan files and delete requests keep the intended cross-connects up to date.

Two streams feed one table that holds the last event of every ingress port, and one with the last
time each device was cleared.  Events count by their own time, so a plan that arrives late takes
its place between the others.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lightpath.functions.checked import text_to_bigint
from lightpath.operators import provisioning as ops
from lightpath.sources.topics import stream_files
from lightpath.streaming.jobs import FILES_PER_TRIGGER, StreamSettings, await_all, sink_name, start
from lightpath.streaming.tables import MergingTable, read_table, write_slice

# A plan file holds about a kilobyte, and every batch has a fixed cost.
PLAN_FILES_PER_TRIGGER = 5_000

REQUEST_SCHEMA = "request_id BIGINT, device_id BIGINT, action STRING, pair_id STRING, requested_at TIMESTAMP"


def port_events(warehouse: str) -> MergingTable:
    return MergingTable(os.path.join(warehouse, "port_events"), f"device_id BIGINT, port_in INT, ev {ops.EVENT_TYPE}",
                        ops.last_events)


def device_clears(warehouse: str) -> MergingTable:
    return MergingTable(os.path.join(warehouse, "device_clears"), f"device_id BIGINT, clear {ops.CLEAR_TYPE}", ops.last_clears)


def stream_plan_files(spark: SparkSession, folder: str, max_files_per_trigger: int) -> DataFrame:
    """Every new file below ``folder``, read whole, as ``path, plan_id, device_id, submitted_at, content``.

    A file's path names its plan: ``.../plan_id=<id>/device_id=<id>/submitted_at=<time>/<any name>``, with
    special characters percent-encoded.  A part that is missing or cannot be read is null.
    """
    files = (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))

    def part(name: str) -> Column:
        # The path is itself percent-encoded, so a name that was encoded before is decoded twice.
        text = F.regexp_extract("path", f"/{name}=([^/]*)/", 1)
        for _ in range(2):
            text = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        return F.when(text != "", text)

    return files.select("path", part("plan_id").alias("plan_id"), text_to_bigint(part("device_id")).alias("device_id"),
                        part("submitted_at").try_cast("timestamp").alias("submitted_at"), "content")


@dataclass
class PlanSink:
    """Per batch of plan files, write payloads, refused files and rows, and what the plans set."""

    warehouse: str
    writer: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        load, files = f"{self.writer}-{batch_id:012d}", batch.persist()
        named = F.col("plan_id").isNotNull() & F.col("submitted_at").isNotNull()
        unnamed = files.where(~named).select(F.col("path").alias("plan_id"), "device_id", F.lit(None).cast("int").alias("seq"),
                                             F.lit("unnamed_file").alias("reason"))
        parsed = ops.parse_plans(files.where(named))
        try:
            write_slice(ops.payloads(parsed), os.path.join(self.warehouse, "payloads"), load)
            write_slice(ops.row_rejects(parsed).unionByName(unnamed), os.path.join(self.warehouse, "plan_rejects"), load)
            port_events(self.warehouse).add(ops.plan_events(ops.usable_rows(parsed)), self.writer, batch_id)
        finally:
            files.unpersist()


@dataclass
class RequestSink:
    """Per batch of requests, write the pairs they delete and the devices they clear."""

    warehouse: str
    writer: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        requests = batch.persist()
        try:
            port_events(self.warehouse).add(ops.delete_events(requests), self.writer, batch_id)
            device_clears(self.warehouse).add(ops.clear_events(requests), self.writer, batch_id)
        finally:
            requests.unpersist()


def start_provisioning(spark: SparkSession, plans: StreamSettings, requests: StreamSettings, state: DataFrame,
                       run_dir: str) -> list[StreamingQuery]:
    """Plan files and delete requests -> tables in ``<run_dir>/warehouse``, which begin as the inventory ``state``."""
    warehouse, checkpoints = os.path.join(run_dir, "warehouse"), os.path.join(run_dir, "checkpoints")
    events = port_events(warehouse)
    if read_table(spark, events.path, events.schema).where("load LIKE 'inventory-%'").isEmpty():
        events.add(ops.inventory_events(state, F.col("observed_at")), "inventory", 0)
    files = stream_plan_files(spark, plans.source, plans.max_files_per_trigger or PLAN_FILES_PER_TRIGGER)
    asked = stream_files(spark, requests.source, REQUEST_SCHEMA, requests.source_format, requests.options,
                         requests.max_files_per_trigger or FILES_PER_TRIGGER)
    plan_checkpoint, request_checkpoint = os.path.join(checkpoints, "plans"), os.path.join(checkpoints, "requests")
    return [start(files, PlanSink(warehouse, sink_name(plan_checkpoint)), plan_checkpoint, plans, "plan_files"),
            start(asked, RequestSink(warehouse, sink_name(request_checkpoint)), request_checkpoint, requests, "delete_requests")]


def intended_cross_connects(spark: SparkSession, warehouse: str) -> DataFrame:
    """The pairs every switch should hold now, the plan that set each (null: inventory) and when."""
    return ops.pairs_left(port_events(warehouse).read(spark), device_clears(warehouse).read(spark))


def live_provisioning(spark: SparkSession, plans: StreamSettings, requests: StreamSettings, state: DataFrame,
                      run_dir: str) -> DataFrame:
    """Take in the plan files and requests that arrived since the last run in ``run_dir``; return the intended pairs."""
    await_all(start_provisioning(spark, plans, requests, state, run_dir))
    return intended_cross_connects(spark, os.path.join(run_dir, "warehouse"))
