"""Streaming jobs over the snapshot topics.

* ``start_ofs_ingest`` / ``start_wss_ingest``: flatten snapshots into the
  ``ofs_profile`` and ``wss16000a_profile`` history tables, quarantining
  entries that lack a required column.
* ``start_state_upsert``: keep the newest snapshot of every fiber switch.
* ``start_attenuation_windows``: attenuation statistics per output port in
  five-minute windows of snapshot time, late rows included.

Every job reads the records as a stream (broker or file source) and writes
through ``foreachBatch`` into replayable ``load`` slices.  Each query keeps its
own checkpoint, so a stopped job resumes where it left off.

Repeated deliveries of a ``(topic, partition, offset)`` are dropped by the ranges
of offsets that the table has handled (:mod:`lightpath.streaming.ledger`), so no
state grows with the records, and a record that arrives days late still counts.
"""

from __future__ import annotations

import hashlib
import os
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lightpath.functions.checked import epoch_to_timestamp
from lightpath.operators import decode, history
from lightpath.sources.topics import OFS_TOPIC, WSS_TOPIC, stream_records
from lightpath.streaming.ledger import Ledger, read_committed, without_handled
from lightpath.streaming.sinks import HistorySink
from lightpath.streaming.tables import LOAD_COLUMN, slice_path, write_slice

OFS_TABLE, WSS_TABLE = "ofs_profile", "wss16000a_profile"
OFS_QUARANTINE, WSS_QUARANTINE = "ofs_profile_quarantine", "wss16000a_profile_quarantine"


# Record files hold thousands of snapshots each.
FILES_PER_TRIGGER = 200


@dataclass
class StreamSettings:
    """Where a streaming job reads from and how it triggers.

    ``source`` is a folder (or ``<folder>/<name>.parquet``) of record files,
    or ignored when ``source_format="kafka"`` and ``options`` carry the broker
    settings (``kafka.bootstrap.servers``, ``startingOffsets`` ...).
    ``available_now=True`` processes what is there and stops (backfills,
    tests); otherwise the query runs with ``processing_time`` triggers.
    ``max_files_per_trigger`` and ``max_offsets_per_trigger`` bound a micro-batch, also
    in a backfill; unset, the first is :data:`FILES_PER_TRIGGER`, or more for small files such as plans.
    ``precision`` is that of wave shaper measurements, float or double.
    """

    source: str
    source_format: str = "parquet"
    options: dict | None = None
    available_now: bool = True
    processing_time: str = "10 seconds"
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int = 5_000_000
    precision: str = "float"


def records(spark: SparkSession, settings: StreamSettings, *topics: str) -> DataFrame:
    options = dict(settings.options or {})
    if settings.source_format == "kafka":
        options.setdefault("maxOffsetsPerTrigger", str(settings.max_offsets_per_trigger))
    return stream_records(spark, settings.source, topics, settings.source_format, options,
                          settings.max_files_per_trigger or FILES_PER_TRIGGER)


def start(df: DataFrame, sink, checkpoint: str, settings: StreamSettings, name: str) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if settings.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.processing_time)
    return writer.start()


def _ofs_split(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    stored, refused = decode.split_gate(decode.explode_entries(snapshots, "snapshot_ts"), decode.ofs_entry_reason())
    return (decode.ofs_history_rows(stored, "snapshot_ts"),
            refused.select("partition", "offset", "pos", "device_id", "port_in", "port_out", "reason"))


def _wss_split(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    entries = decode.active_slices(decode.explode_entries(snapshots, "snapshot_ts"))
    stored, refused = decode.split_gate(entries, decode.wss_entry_reason())
    return (decode.wss_history_rows(stored, "snapshot_ts"),
            refused.select("partition", "offset", "pos", "device_id", "frequency", "attenuation", "phase",
                           "port_number", "reason"))


def start_ofs_ingest(spark: SparkSession, settings: StreamSettings, warehouse: str, checkpoint: str,
                     clock=None, on_error: str = "raise") -> StreamingQuery:
    """Fiber switch topic -> ``<warehouse>/ofs_profile`` (+ quarantine), exactly once."""
    snapshots = decode.ofs_snapshots(records(spark, settings, OFS_TOPIC), distinct=False)
    sink = HistorySink(os.path.join(warehouse, OFS_TABLE), os.path.join(warehouse, OFS_QUARANTINE),
                       sink=sink_name(checkpoint), split=_ofs_split, clock=clock, on_error=on_error)
    return start(snapshots, sink, checkpoint, settings, "ofs_ingest")


def start_wss_ingest(spark: SparkSession, settings: StreamSettings, warehouse: str, checkpoint: str,
                     clock=None, on_error: str = "raise") -> StreamingQuery:
    """Wave shaper topic -> ``<warehouse>/wss16000a_profile`` (+ quarantine), exactly once."""
    snapshots = decode.wss_snapshots(records(spark, settings, WSS_TOPIC), distinct=False, precision=settings.precision)
    sink = HistorySink(os.path.join(warehouse, WSS_TABLE), os.path.join(warehouse, WSS_QUARANTINE),
                       sink=sink_name(checkpoint), split=_wss_split, clock=clock, on_error=on_error)
    return start(snapshots, sink, checkpoint, settings, "wss_ingest")


def sink_name(checkpoint: str) -> str:
    """A stable writer name derived from the checkpoint folder (one writer per checkpoint)."""
    return "q" + hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def await_all(queries: list[StreamingQuery], poll_s: float = 0.5) -> None:
    """Wait until every query ends; when one fails, stop the others and raise its error."""
    while True:
        active = [q for q in queries if q.isActive]
        for q in queries:
            if not q.isActive and q.exception() is not None:
                for other in active:
                    other.stop()
                raise q.exception()
        if not active:
            return
        time.sleep(poll_s)


# --- current state of every fiber switch -----------------------------------

STATE_TABLE = "ofs_state"
STATE_SCHEMA = ("device_id BIGINT, snapshot_ts DOUBLE, partition INT, offset BIGINT, "
                "profile ARRAY<STRUCT<port_in: INT, port_out: INT>>")


# Every so many batches the whole state is written; later batches read no slice before that.
FULL_STATE_EVERY = 50


@dataclass
class StateUpsertSink:
    """Per batch, record each device's newest snapshot when it is newer than the stored one.

    The table is a log in ``load`` slices: winning snapshots, and at every
    ``FULL_STATE_EVERY``-th batch the state of all devices.  The current state is each device's
    greatest ``(snapshot_ts, partition, offset)`` since that slice.  A replayed batch reads
    only earlier slices, so it writes the same rows again.
    """

    path: str
    sink: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["device_id", *history.ORDER, "profile"]
        winners = history.latest_snapshot(batch).select(*columns)
        if batch_id:
            begin = (batch_id - 1) // FULL_STATE_EVERY * FULL_STATE_EVERY
            earlier = [slice_path(self.path, f"{self.sink}-{i:012d}") for i in range(begin, batch_id)]
            stored = batch.sparkSession.read.schema(STATE_SCHEMA).parquet(*earlier).select(*columns)
            if batch_id % FULL_STATE_EVERY == 0:
                winners = history.latest_snapshot(winners.unionByName(stored)).select(*columns)
            else:
                held = stored.groupBy("device_id").agg(F.max(F.struct(*history.ORDER)).alias("held"))
                winners = winners.join(held, "device_id", "left").where(
                    F.col("held").isNull() | (F.struct(*history.ORDER) > F.col("held"))).drop("held")
        write_slice(winners, self.path, f"{self.sink}-{batch_id:012d}")


def start_state_upsert(spark: SparkSession, settings: StreamSettings, warehouse: str,
                       checkpoint: str) -> StreamingQuery:
    """Fiber switch topic -> ``<warehouse>/ofs_state``, newest snapshot per device.

    Repeated deliveries need no deduplication here: a snapshot is never
    newer than itself.
    """
    snapshots = history.usable(decode.ofs_snapshots(records(spark, settings, OFS_TOPIC), distinct=False))
    sink = StateUpsertSink(os.path.join(warehouse, STATE_TABLE), sink_name(checkpoint))
    return start(snapshots, sink, checkpoint, settings, "ofs_state_upsert")


def current_state(spark: SparkSession, warehouse: str) -> DataFrame:
    """The state table as cross-connect rows: ``device_id, port_in, port_out, snapshot_time``."""
    log = spark.read.schema(f"{STATE_SCHEMA}, {LOAD_COLUMN} STRING").parquet(os.path.join(warehouse, STATE_TABLE))
    writer, number = F.substring_index(LOAD_COLUMN, "-", 1), F.substring_index(LOAD_COLUMN, "-", -1).cast("long")
    newest = log.groupBy(writer.alias("writer")).agg(F.max(number).alias("batch")).collect()  # one row per checkpoint
    live = [f"{n.writer}-{i:012d}" for n in newest
            for i in range(n.batch // FULL_STATE_EVERY * FULL_STATE_EVERY, n.batch + 1)]
    return history.state_pairs(history.latest_snapshot(log.where(F.col(LOAD_COLUMN).isin(live))))


# --- attenuation statistics in event-time windows ---------------------------

WINDOW_TABLE = "wss_attenuation_windows"
PARTIALS_SCHEMA = ("device_id BIGINT, port_number INT, window_start TIMESTAMP, slices BIGINT, min_att DOUBLE, "
                   "max_att DOUBLE, sum_att DOUBLE, n_att BIGINT")


@dataclass
class WindowPartialsSink:
    """Per batch, write mergeable per-window partial statistics as one slice."""

    path: str
    sink: str
    window: str

    def __post_init__(self):
        self.ledger = Ledger(self.path, self.sink)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.holds(batch.sparkSession, batch_id):
            return
        fresh = without_handled(batch, self.ledger.handled(batch.sparkSession)).persist()
        try:
            write_slice(self.partials(fresh), self.path, self.ledger.load(batch_id))
            self.ledger.commit(fresh, batch_id)
        finally:
            fresh.unpersist()

    def partials(self, snapshots: DataFrame) -> DataFrame:
        rows = snapshots.where(F.col("device_id").isNotNull()).select(
            "device_id", epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_time"),
            F.explode(F.filter("profile", lambda e: (e["port_number"] > 0) & e["frequency"].isNotNull())).alias("e"),
        ).select("device_id", "snapshot_time", "e.port_number", "e.attenuation")
        return rows.groupBy(
            "device_id", "port_number", F.window("snapshot_time", self.window)["start"].alias("window_start"),
        ).agg(
            F.count(F.lit(1)).alias("slices"),
            F.min("attenuation").alias("min_att"),
            F.max("attenuation").alias("max_att"),
            F.sum("attenuation").alias("sum_att"),
            F.count("attenuation").alias("n_att"),
        )


def start_attenuation_windows(spark: SparkSession, settings: StreamSettings, warehouse: str, checkpoint: str,
                              window: str = "5 minutes") -> StreamingQuery:
    """Wave shaper topic -> partial attenuation statistics per device, port and window.

    Windows are closed by merging partials at read time, so a row arriving
    hours late still lands in its window; no state store holds open windows.
    """
    snapshots = decode.wss_snapshots(records(spark, settings, WSS_TOPIC), distinct=False, precision=settings.precision)
    sink = WindowPartialsSink(os.path.join(warehouse, WINDOW_TABLE), sink_name(checkpoint), window)
    return start(snapshots, sink, checkpoint, settings, "wss_attenuation_windows")


def attenuation_windows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge the partials into one row per device, port and window."""
    partials = read_committed(spark, os.path.join(warehouse, WINDOW_TABLE), PARTIALS_SCHEMA)
    merged = partials.groupBy("device_id", "port_number", "window_start").agg(
        F.sum("slices").alias("slices"), F.min("min_att").alias("min_att"), F.max("max_att").alias("max_att"),
        F.sum("sum_att").alias("sum_att"), F.sum("n_att").alias("n_att"))
    return merged.select(
        "device_id", "port_number", "window_start", F.col("slices").cast("bigint"), "min_att", "max_att",
        F.when(F.col("n_att") > 0, F.col("sum_att") / F.col("n_att")).alias("avg_att"))


def fixed_clock(at: datetime):
    """A clock for ``created_at`` that always returns ``at`` (tests, reproducible backfills)."""
    return lambda: at
