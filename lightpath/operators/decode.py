"""Snapshot records -> decoded snapshots -> flattened entries -> gated rows.

Decoding is narrow: each record's JSON is parsed in the task that scanned
it.  Only then are repeated deliveries removed, keyed by the record's
``(partition, offset)``, so the shuffle carries compact decoded arrays
rather than JSON text, and its output stays hash-partitioned by the record
key for later joins on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.functions.checked import key_to_device
from lightpath.functions.snapshot_json import decode_ofs, decode_wss
from lightpath.sources.topics import OFS_TOPIC, WSS_TOPIC, topic_records

SNAPSHOT_COLUMNS = ["partition", "offset", "device_id", "profile", "snapshot_ts"]


def _decode(records: DataFrame, topic: str, decoder) -> DataFrame:
    recs = topic_records(records.select("key", "value", "topic", "partition", "offset", "timestamp"), topic)
    # The generator keeps the optimizer from repeating the parse wherever a later step mentions its result.
    return recs.select(
        "partition", "offset",
        key_to_device(F.col("key")).alias("device_id"),
        F.inline(F.array(F.struct(decoder(F.col("value")).alias("msg")))), "timestamp",
    ).select("partition", "offset", "device_id", "msg.profile", "msg.snapshot_ts", "timestamp")


def ofs_snapshots(records: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per fiber switch record: ``partition, offset, device_id, profile, snapshot_ts, timestamp``.

    Undecodable values keep their row with a null profile and time.
    """
    decoded = _decode(records, OFS_TOPIC, decode_ofs)
    return decoded.dropDuplicates(["partition", "offset"]) if distinct else decoded


def wss_snapshots(records: DataFrame, distinct: bool = True, precision: str = "float") -> DataFrame:
    """One row per wave shaper record, measurements at ``precision`` (float32 by default)."""
    decoded = _decode(records, WSS_TOPIC, lambda v: decode_wss(v, precision))
    return decoded.dropDuplicates(["partition", "offset"]) if distinct else decoded


def explode_entries(snapshots: DataFrame, *carry: str) -> DataFrame:
    """One row per profile element with its 0-based ``pos``; null or empty profiles give none.

    A null element gives a row whose entry fields are null.
    """
    exploded = snapshots.select(
        "partition", "offset", "device_id", *carry, F.posexplode("profile").alias("pos", "entry"),
    )
    fields = [f.name for f in snapshots.schema["profile"].dataType.elementType.fields]
    return exploded.select("partition", "offset", "pos", "device_id",
                           *[F.col("entry")[f].alias(f) for f in fields], *carry)


def ofs_entry_reason():
    """Why a fiber switch entry is refused by the required-column check, or null."""
    return (F.when(F.col("port_in").isNull(), F.lit("null_port_in"))
            .when(F.col("port_out").isNull(), F.lit("null_port_out")))


def wss_entry_reason():
    """Why an active wave shaper entry is refused, or null (attenuation and phase may be null)."""
    return F.when(F.col("frequency").isNull(), F.lit("null_frequency"))


def active_slices(entries: DataFrame) -> DataFrame:
    """Slices routed to an output port: ``port_number > 0`` (zero, negative and null ports go)."""
    return entries.where(F.col("port_number") > 0)


def split_gate(entries: DataFrame, reason) -> tuple[DataFrame, DataFrame]:
    """Split entries into (stored, refused-with-reason)."""
    tagged = entries.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def ofs_history_rows(entries: DataFrame, *carry: str) -> DataFrame:
    """Fiber switch entries as history rows ``device_id, port1, port2`` (lineage kept)."""
    return entries.select("partition", "offset", "pos", "device_id",
                          F.col("port_in").alias("port1"), F.col("port_out").alias("port2"), *carry)


def wss_history_rows(entries: DataFrame, *carry: str) -> DataFrame:
    """Active wave shaper entries as history rows (lineage kept)."""
    return entries.select("partition", "offset", "pos", "device_id",
                          "frequency", "attenuation", "phase", "port_number", *carry)


def required_columns_rejects(records: DataFrame) -> DataFrame:
    """Every flattened entry the required-column check refuses, for both flows.

    Columns: ``topic, partition, offset, pos, device_id, reason``.
    """
    ofs = explode_entries(ofs_snapshots(records))
    ofs_bad = split_gate(ofs, ofs_entry_reason())[1].select(
        F.lit(OFS_TOPIC).alias("topic"), "partition", "offset", "pos", "device_id", "reason")
    wss = active_slices(explode_entries(wss_snapshots(records)))
    wss_bad = split_gate(wss, wss_entry_reason())[1].select(
        F.lit(WSS_TOPIC).alias("topic"), "partition", "offset", "pos", "device_id", "reason")
    return ofs_bad.unionByName(wss_bad)
