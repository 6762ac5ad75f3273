"""Jobs over the snapshot topics (``telemetry_records``): decode, flatten, audit, statistics.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the fleet
tables as ``<name>.parquet``, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightpath.operators import decode, quality, stats
from lightpath.session import new_run_folder
from lightpath.sources.topics import OFS_TOPIC, SNAPSHOT_TOPICS, WSS_TOPIC, read_records, records_since, topic_records
from lightpath.streaming.tables import commit_load, committed_loads, read_loads, slice_path, write_slice

RELOAD_SINCE = datetime(2026, 3, 2, 12, 0, 0, tzinfo=timezone.utc)


def ofs_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fiber switch record once, as device, cross-connect list and snapshot time."""
    return decode.ofs_snapshots(read_records(spark, data_dir)).select(*decode.SNAPSHOT_COLUMNS)


def wss_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wave shaper record once, with measurements rounded to 32-bit floats."""
    return decode.wss_snapshots(read_records(spark, data_dir)).select(*decode.SNAPSHOT_COLUMNS)


def ofs_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed cross-connect, with its record and list position."""
    return decode.explode_entries(decode.ofs_snapshots(read_records(spark, data_dir)))


def wss_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed spectrum slice, whatever its port, with its record and list position."""
    return decode.explode_entries(decode.wss_snapshots(read_records(spark, data_dir)))


def required_columns_gate(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                          load: str = "required_columns_gate") -> DataFrame:
    """Split the entries of both ingest flows on their required columns.

    Valid entries go to the two history tables and refused ones, with the reason, to
    ``required_columns_quarantine``, each replacing this load's earlier rows.  Returns the refused entries.
    """
    warehouse = warehouse or new_run_folder(spark, "required_columns_gate")
    records = read_records(spark, data_dir)
    refused = []
    for topic, table, entries, reason, rows in _flows(records):
        tagged = entries.withColumn("reason", reason).persist()
        write_slice(rows(tagged.where("reason IS NULL")), f"{warehouse}/{table}", load)
        bad = tagged.where("reason IS NOT NULL").select(
            F.lit(topic).alias("topic"), "partition", "offset", "pos", "device_id", "reason")
        write_slice(bad, f"{warehouse}/{table}_refused", load)
        refused.append(spark.read.schema(bad.schema).parquet(slice_path(f"{warehouse}/{table}_refused", load)))
        tagged.unpersist()
    quarantine = f"{warehouse}/required_columns_quarantine"
    write_slice(refused[0].unionByName(refused[1]), quarantine, load)
    return spark.read.schema(refused[0].schema).parquet(slice_path(quarantine, load))


def _flows(records: DataFrame, *carry: str, precision: str = "float") -> tuple:
    """Per snapshot topic: its name, its history table, its entries, why one is refused, and the table's rows."""
    return (
        (OFS_TOPIC, "ofs_profile", decode.explode_entries(decode.ofs_snapshots(records), *carry),
         decode.ofs_entry_reason(), decode.ofs_history_rows),
        (WSS_TOPIC, "wss16000a_profile",
         decode.active_slices(decode.explode_entries(decode.wss_snapshots(records, precision=precision), *carry)),
         decode.wss_entry_reason(), decode.wss_history_rows),
    )


BATCH_SCHEMA = "flow STRING, batch_start TIMESTAMP, entries BIGINT, invalid BIGINT, stored BIGINT"


def strict_batch_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                        load: str = "strict_batch_ingest") -> DataFrame:
    """Store entries in batches of five seconds of broker time, each whole or not at all.

    One entry without a required value refuses its batch.  Both history tables and the batch report become
    visible together when the load is committed (:func:`lightpath.streaming.tables.read_loads`).  A load that
    was interrupted is written again; one that was committed is not, so give new records a new ``load``.
    """
    warehouse = warehouse or new_run_folder(spark, "strict_batch_ingest")
    if committed_loads(spark, warehouse).where(F.col("load") == load).isEmpty():
        start, reports = F.window("timestamp", "5 seconds")["start"].alias("batch_start"), []
        for (_, table, entries, reason, rows), flow in zip(_flows(read_records(spark, data_dir), "timestamp"), ("ofs", "wss")):
            entries = entries.select("*", start, reason.isNotNull().cast("long").alias("bad")).persist()
            counts = entries.groupBy("batch_start").agg(F.count("*").alias("entries"), F.sum("bad").alias("invalid"))
            report = counts.select(F.lit(flow).alias("flow"), "*", F.when(F.col("invalid") == 0, F.col("entries")).otherwise(
                0).alias("stored"))
            write_slice(report, f"{warehouse}/ingest_batches_{flow}", load)
            reports.append(spark.read.schema(BATCH_SCHEMA).parquet(slice_path(f"{warehouse}/ingest_batches_{flow}", load)))
            refused = reports[-1].where("invalid > 0").select("batch_start")
            write_slice(rows(entries.join(refused, "batch_start", "left_anti")), f"{warehouse}/{table}", load)
            entries.unpersist()
        write_slice(reports[0].unionByName(reports[1]), f"{warehouse}/ingest_batches", load)
        commit_load(spark, warehouse, load)
    return read_loads(spark, warehouse, "ingest_batches", BATCH_SCHEMA).where(F.col("load") == load).drop("load")


def telemetry_reload(spark: SparkSession, data_dir: str, since: datetime = RELOAD_SINCE, precision: str = "double",
                     warehouse: str | None = None, load: str = "telemetry_reload") -> DataFrame:
    """Load both history tables again from a broker time on, with measurements as they were sent.

    Each run replaces the rows that ``load`` wrote before, also those of entries refused for a missing
    required value, which go to the quarantine tables.  Returns the stored entries of both tables.
    """
    warehouse = warehouse or new_run_folder(spark, "telemetry_reload")
    records = records_since(topic_records(read_records(spark, data_dir), *SNAPSHOT_TOPICS), since)
    stored = []
    for topic, table, entries, reason, rows in _flows(records, precision=precision):
        valid, refused = decode.split_gate(entries, reason)
        write_slice(refused, f"{warehouse}/{table}_quarantine", load)
        write_slice(rows(valid), f"{warehouse}/{table}", load)
        stored.append(spark.read.schema(rows(valid).schema).parquet(slice_path(f"{warehouse}/{table}", load))
                      .withColumn("topic", F.lit(topic)))
    return stored[0].unionByName(stored[1], allowMissingColumns=True).select(
        "topic", "partition", "offset", "pos", "device_id", "port1", "port2", "frequency", "attenuation", "phase",
        "port_number")


def corrupt_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot records that carry no usable profile, with the reason."""
    return quality.corrupt_records(read_records(spark, data_dir))


def message_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and types that producers really send, per topic, with how many records hold them."""
    return quality.message_shapes(read_records(spark, data_dir, "topic", "partition", "offset", "timestamp", "value"))


def record_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record once, with its delivery count."""
    return quality.replay_dedup(read_records(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets never received inside each topic partition."""
    return quality.offset_gaps(read_records(spark, data_dir, "topic", "partition", "offset"))


def late_snapshot_report(spark: SparkSession, data_dir: str, max_delay_s: float = 300.0) -> DataFrame:
    """Snapshot records published more than ``max_delay_s`` after their own timestamp."""
    return quality.late_snapshots(read_records(spark, data_dir), max_delay_s)


def hourly_flow_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records, decoded snapshots, stored and quarantined entries per topic."""
    return stats.hourly_flow_volume(read_records(spark, data_dir))


def publish_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of publish delay per snapshot topic."""
    return stats.publish_latency_quantiles(read_records(spark, data_dir))


def ingest_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread between broker time and snapshot time per topic partition and hour, to find slow collectors."""
    return stats.ingest_lag(read_records(spark, data_dir))


def attenuation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile attenuation per wave shaper port over stored rows."""
    wss = decode.wss_snapshots(read_records(spark, data_dir))
    return stats.attenuation_quantiles(stats.stored_slice_rows(wss))


def distinct_cross_connects_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cross-connects each fiber switch has reported."""
    entries = decode.explode_entries(decode.ofs_snapshots(read_records(spark, data_dir)))
    return stats.distinct_pairs_approx(entries)


def wss_port_spectrum_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices and frequency span per wave shaper snapshot and output port."""
    return stats.spectrum_usage(decode.wss_snapshots(read_records(spark, data_dir)))


def active_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectrum slices routed to a live port, as the wave shaper history table stores them."""
    wss = decode.explode_entries(decode.wss_snapshots(read_records(spark, data_dir)))
    stored, _ = decode.split_gate(decode.active_slices(wss), decode.wss_entry_reason())
    return decode.wss_history_rows(stored).select(
        "device_id", "frequency", "attenuation", "phase", "port_number", F.col("partition"), "offset", "pos")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names).  It restates what each job returns with an independent JSON reader,
# and the tests compare the jobs with it.

def _device_sql(key: str) -> str:
    return (f"CASE WHEN regexp_full_match(try(decode({key})), '[+-]?[0-9]+') "
            f"THEN try_cast(decode({key}) AS BIGINT) END")


_NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_JSON_INT = "('BIGINT', 'UBIGINT')"
_JSON_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _int_member(e: str, name: str) -> str:
    return (f"CASE WHEN json_type({e}, '$.{name}') IN {_JSON_INT} "
            f"THEN try_cast(json_extract_string({e}, '$.{name}') AS INTEGER) END")


def _float_member(e: str, name: str) -> str:
    return (f"CASE WHEN json_type({e}, '$.{name}') IN {_JSON_NUM} "
            f"THEN CAST(try_cast(CAST(json_extract_string({e}, '$.{name}') AS DOUBLE) AS FLOAT) AS DOUBLE) END")


_TS_SQL = (
    "CASE WHEN json_type(j, '$.timestamp') IN " + _JSON_NUM
    + " THEN CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)"
    " WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.timestamp')), '"
    + _NUMBER_RE + "') THEN CAST(trim(json_extract_string(j, '$.timestamp')) AS DOUBLE) END"
)


def _decoded_sql(topic: str, element: str) -> str:
    """Distinct records of ``topic`` with device, decoded profile, snapshot time and broker time."""
    return f"""
SELECT "partition", "offset", device_id,
       CASE WHEN json_type(j, '$.profile') = 'ARRAY' THEN
            list_transform(json_extract(j, '$.profile[*]'),
                           lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {element} END) END AS profile,
       {_TS_SQL} AS snapshot_ts,
       "timestamp"
FROM (
  SELECT "partition", "offset", {_device_sql('"key"')} AS device_id, "timestamp",
         CASE WHEN json_valid(try(decode("value"))) AND json_type(try(decode("value"))) = 'OBJECT'
              THEN try(decode("value")) END AS j
  FROM (SELECT DISTINCT "partition", "offset", "key", "value", "timestamp"
        FROM telemetry_records WHERE topic = '{topic}')
)"""


OFS_SNAPSHOTS_SQL = _decoded_sql(
    "OFS_telemetry",
    "{'port_in': " + _int_member("e", "port_in") + ", 'port_out': " + _int_member("e", "port_out") + "}")
WSS_SNAPSHOTS_SQL = _decoded_sql(
    "WSS_16000A_telemetry",
    "{'frequency': " + _float_member("e", "frequency") + ", 'attenuation': " + _float_member("e", "attenuation")
    + ", 'phase': " + _float_member("e", "phase") + ", 'port_number': " + _int_member("e", "port_number") + "}")

OFS_DECODE_SQL = f'SELECT "partition", "offset", device_id, profile, snapshot_ts FROM ({OFS_SNAPSHOTS_SQL})'
WSS_DECODE_SQL = f'SELECT "partition", "offset", device_id, profile, snapshot_ts FROM ({WSS_SNAPSHOTS_SQL})'


def _explode_sql(snapshots: str, fields: list[str]) -> str:
    cols = ", ".join(f"e.{f} AS {f}" for f in fields)
    return f"""
SELECT "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, device_id, {cols}
FROM (SELECT "partition", "offset", device_id, generate_subscripts(profile, 1) AS i, unnest(profile) AS e
      FROM ({snapshots}))"""


OFS_EXPLODE_SQL = _explode_sql(OFS_SNAPSHOTS_SQL, ["port_in", "port_out"])
WSS_EXPLODE_SQL = _explode_sql(WSS_SNAPSHOTS_SQL, ["frequency", "attenuation", "phase", "port_number"])

REQUIRED_COLUMNS_GATE_SQL = f"""
SELECT 'OFS_telemetry' AS topic, "partition", "offset", pos, device_id,
       CASE WHEN port_in IS NULL THEN 'null_port_in' ELSE 'null_port_out' END AS reason
FROM ({OFS_EXPLODE_SQL}) WHERE port_in IS NULL OR port_out IS NULL
UNION ALL
SELECT 'WSS_16000A_telemetry', "partition", "offset", pos, device_id, 'null_frequency'
FROM ({WSS_EXPLODE_SQL}) WHERE port_number > 0 AND frequency IS NULL"""

CORRUPT_RECORD_REPORT_SQL = f"""
SELECT topic, "partition", "offset", device_id, reason FROM (
  SELECT topic, "partition", "offset", {_device_sql('"key"')} AS device_id,
    CASE WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'null_value'
         WHEN try(decode("value")) IS NULL THEN 'bad_utf8'
         WHEN NOT json_valid(decode("value")) OR json_type(decode("value")) <> 'OBJECT' THEN 'not_json'
         WHEN NOT list_contains(json_keys(decode("value")), 'profile') THEN 'no_profile'
         WHEN json_type(decode("value"), '$.profile') = 'NULL' THEN 'null_profile'
         WHEN json_type(decode("value"), '$.profile') <> 'ARRAY' THEN 'not_list'
         WHEN json_array_length(decode("value"), '$.profile') = 0 THEN 'empty_profile' END AS reason
  FROM (SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM telemetry_records
        WHERE topic IN ('OFS_telemetry', 'WSS_16000A_telemetry')))
WHERE reason IS NOT NULL"""

RECORD_REPLAY_DEDUP_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType, count(*) AS deliveries
FROM telemetry_records GROUP BY ALL"""

OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM telemetry_records))
WHERE nxt > "offset" + 1"""


def epoch_timestamp_sql(seconds: str) -> str:
    """Epoch seconds as an instant rounded to the microsecond."""
    return f"(make_timestamp(CAST(round({seconds} * 1000000) AS BIGINT)) AT TIME ZONE 'UTC')"


def hour_sql(ts: str) -> str:
    return f"(date_trunc('hour', {ts} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def _both_topics_sql() -> str:
    return (f"SELECT 'OFS_telemetry' AS topic, * FROM ({OFS_SNAPSHOTS_SQL}) UNION ALL "
            f"SELECT 'WSS_16000A_telemetry' AS topic, \"partition\", \"offset\", device_id, NULL, snapshot_ts, "
            f"\"timestamp\" FROM ({WSS_SNAPSHOTS_SQL})")


LATE_SNAPSHOT_REPORT_SQL = f"""
SELECT topic, "partition", "offset", device_id, {epoch_timestamp_sql('snapshot_ts')} AS snapshot_time,
       epoch_us("timestamp") / 1e6 - snapshot_ts AS delay_s
FROM ({_both_topics_sql()})
WHERE snapshot_ts IS NOT NULL AND epoch_us("timestamp") / 1e6 - snapshot_ts > 300"""

HOURLY_FLOW_VOLUME_SQL = f"""
SELECT topic, {hour_sql('"timestamp"')} AS hour, count(*) AS records, count(profile_present) AS decoded,
       CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(quarantined) AS BIGINT) AS quarantined
FROM (
  SELECT 'OFS_telemetry' AS topic, "timestamp", CASE WHEN profile IS NOT NULL THEN 1 END AS profile_present,
         coalesce(len(list_filter(profile, lambda e: e.port_in IS NOT NULL AND e.port_out IS NOT NULL)), 0) AS entries,
         coalesce(len(list_filter(profile, lambda e: e IS NULL OR e.port_in IS NULL OR e.port_out IS NULL)), 0) AS quarantined
  FROM ({OFS_SNAPSHOTS_SQL})
  UNION ALL
  SELECT 'WSS_16000A_telemetry', "timestamp", CASE WHEN profile IS NOT NULL THEN 1 END,
         coalesce(len(list_filter(profile, lambda e: e.port_number > 0 AND e.frequency IS NOT NULL)), 0),
         coalesce(len(list_filter(profile, lambda e: e.port_number > 0 AND e.frequency IS NULL)), 0)
  FROM ({WSS_SNAPSHOTS_SQL}))
GROUP BY ALL"""

WSS_PORT_SPECTRUM_USAGE_SQL = f"""
SELECT "partition", "offset", e.port_number AS port_number, device_id, count(*) AS slices,
       min(e.frequency) AS min_frequency, max(e.frequency) AS max_frequency
FROM (SELECT "partition", "offset", device_id, unnest(profile) AS e FROM ({WSS_SNAPSHOTS_SQL}))
WHERE e.port_number > 0 AND e.frequency IS NOT NULL
GROUP BY ALL"""
