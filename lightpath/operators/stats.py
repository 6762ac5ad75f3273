"""Fleet statistics over the snapshot topics: volumes, delays, quantiles, distinct counts.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, ``approx_count_distinct``), which combine map-side,
so a device or topic holding most rows still costs one small partial
result per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lightpath.functions.snapshot_json import decode_ofs, decode_wss, snapshot_ts_only
from lightpath.sources.topics import OFS_TOPIC, RECORD_ID, SNAPSHOT_TOPICS, WSS_TOPIC, topic_records

LATENCY_QUANTILES = (0.5, 0.9, 0.99)


def _count(arr: Column, pred) -> Column:
    return F.coalesce(F.size(F.filter(arr, pred)), F.lit(0))


def hourly_flow_volume(records: DataFrame) -> DataFrame:
    """Per snapshot topic and broker hour: records, decoded snapshots, stored and quarantined entries."""
    cols = ("value", *RECORD_ID, "timestamp")
    ofs = topic_records(records.select(*cols), OFS_TOPIC).select(
        *RECORD_ID, "timestamp", F.inline(F.array(F.struct(decode_ofs(F.col("value"))["profile"].alias("p")))),
    ).select(
        *RECORD_ID, "timestamp", F.col("p").isNotNull().alias("decoded"),
        _count(F.col("p"), lambda e: e["port_in"].isNotNull() & e["port_out"].isNotNull()).alias("entries"),
        _count(F.col("p"), lambda e: e.isNull() | e["port_in"].isNull() | e["port_out"].isNull()).alias("quarantined"),
    )
    wss = topic_records(records.select(*cols), WSS_TOPIC).select(
        *RECORD_ID, "timestamp", F.inline(F.array(F.struct(decode_wss(F.col("value"))["profile"].alias("p")))),
    ).select(
        *RECORD_ID, "timestamp", F.col("p").isNotNull().alias("decoded"),
        _count(F.col("p"), lambda e: (e["port_number"] > 0) & e["frequency"].isNotNull()).alias("entries"),
        _count(F.col("p"), lambda e: (e["port_number"] > 0) & e["frequency"].isNull()).alias("quarantined"),
    )
    per_record = ofs.unionByName(wss).distinct()
    return per_record.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("decoded"), 1)).alias("decoded"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("quarantined").cast("bigint").alias("quarantined"),
    )


def publish_latency_quantiles(records: DataFrame, quantiles=LATENCY_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of broker time minus snapshot time per topic (rank error 1/accuracy)."""
    recs = topic_records(records.select("value", *RECORD_ID, "timestamp"), *SNAPSHOT_TOPICS)
    delays = recs.select(
        *RECORD_ID,
        (F.unix_micros("timestamp") / F.lit(1e6) - snapshot_ts_only(F.col("value"))).alias("delay"),
    ).where(F.col("delay").isNotNull()).distinct()
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = delays.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("delay", qs, accuracy).alias("values"),
    )
    return agg.select("topic", "records", F.posexplode("values").alias("i", "delay_s")).select(
        "topic", F.get(qs, F.col("i")).alias("q"), "records", "delay_s")


def ingest_lag(records: DataFrame) -> DataFrame:
    """Exact minimum, median and maximum of broker time minus snapshot time per topic, partition and hour.

    Each record counts once, whatever its profile; negative lags (a device clock ahead) stay.
    """
    recs = topic_records(records.select("value", *RECORD_ID, "timestamp"), *SNAPSHOT_TOPICS)
    lags = recs.select(
        *RECORD_ID, F.date_trunc("hour", "timestamp").alias("hour"),
        F.round(F.unix_micros("timestamp") / F.lit(1e6) - snapshot_ts_only(F.col("value")), 6).alias("lag"),
    ).where(F.col("lag").isNotNull()).distinct()
    return lags.groupBy("topic", "partition", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.min("lag").alias("min_lag_s"),
        F.round(F.median("lag"), 7).alias("median_lag_s"), F.max("lag").alias("max_lag_s"))


def attenuation_quantiles(stored_slices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of attenuation per device and port."""
    rows = stored_slices.where(F.col("device_id").isNotNull() & F.col("attenuation").isNotNull())
    agg = rows.groupBy("device_id", "port_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("attenuation", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("q"),
    )
    return agg.select("device_id", "port_number", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def distinct_pairs_approx(ofs_entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per device: entries listed, and an estimate of distinct (port_in, port_out) pairs."""
    rows = ofs_entries.where(F.col("device_id").isNotNull() & F.col("port_in").isNotNull()
                             & F.col("port_out").isNotNull())
    pair = F.shiftleft(F.col("port_in").cast("bigint"), 32) + (F.col("port_out").cast("bigint") + F.lit(2**31))
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs"),
    )


def spectrum_usage(wss_snapshots: DataFrame) -> DataFrame:
    """Per wave shaper snapshot and output port: slices routed there and their frequency range.

    All elements of a snapshot sit in one task, so the grouping combines
    fully map-side.
    """
    slices = wss_snapshots.select(
        "partition", "offset", "device_id",
        F.explode(F.filter("profile", lambda e: (e["port_number"] > 0) & e["frequency"].isNotNull())).alias("e"),
    )
    return slices.groupBy("partition", "offset", F.col("e.port_number").alias("port_number"), "device_id").agg(
        F.count(F.lit(1)).alias("slices"),
        F.min("e.frequency").alias("min_frequency"),
        F.max("e.frequency").alias("max_frequency"),
    )


def stored_slice_rows(wss_snapshots: DataFrame) -> DataFrame:
    """The rows the wave shaper history table stores: active slices with a frequency."""
    return wss_snapshots.select(
        "partition", "offset", "device_id",
        F.posexplode("profile").alias("pos", "e"),
    ).where((F.col("e.port_number") > 0) & F.col("e.frequency").isNotNull()).select(
        "partition", "offset", "pos", "device_id", "e.frequency", "e.attenuation", "e.phase", "e.port_number")
