"""Jobs over the snapshot history: current and past state, changes, runs, conflicts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightpath.operators import decode, history
from lightpath.plans.telemetry import OFS_SNAPSHOTS_SQL, WSS_SNAPSHOTS_SQL, epoch_timestamp_sql, hour_sql
from lightpath.sources.tables import read_table
from lightpath.sources.topics import read_records

AS_OF_DEFAULT = datetime(2026, 3, 2, 12, 0, 0, tzinfo=timezone.utc)


def _ofs(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    return decode.ofs_snapshots(read_records(spark, data_dir), distinct=distinct)


def _wss(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    return decode.wss_snapshots(read_records(spark, data_dir), distinct=distinct)


# The newest snapshot per device needs no removal of repeated deliveries
# first: a redelivered record is an identical row, so it cannot change which
# snapshot wins, and skipping it saves a shuffle of every decoded snapshot.
# Changes and conflicts remove repeats themselves, after reducing each snapshot.


def latest_ofs_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-connects listed by each fiber switch's newest decodable snapshot."""
    return history.state_pairs(history.latest_snapshot(_ofs(spark, data_dir, distinct=False)))


def latest_wss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active slices listed by each wave shaper's newest decodable snapshot."""
    return history.routed_slices(history.latest_snapshot(_wss(spark, data_dir, distinct=False)))


def ofs_state_as_of(spark: SparkSession, data_dir: str, at: datetime = AS_OF_DEFAULT) -> DataFrame:
    """Cross-connects of each fiber switch's newest snapshot taken at or before ``at``."""
    return history.state_pairs(history.latest_snapshot(_ofs(spark, data_dir, distinct=False),
                                                       at_epoch=at.timestamp()))


def cross_connect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-connects added, removed or re-routed between consecutive snapshots."""
    return history.cross_connect_changes(_ofs(spark, data_dir, distinct=False)).drop("previous_time")


def cross_connect_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cross-connects were up in each hour, per fiber switch, per site and for the fleet."""
    return history.cross_connect_usage(_ofs(spark, data_dir), read_table(spark, data_dir, "devices", "device_id", "site"))


def cross_connect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive snapshots showing each cross-connect."""
    return history.cross_connect_intervals(_ofs(spark, data_dir))


def changed_snapshots_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiber switch snapshots whose pair set differs from the device's previous one."""
    return history.changed_snapshots(_ofs(spark, data_dir))


def cross_connect_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly added / removed / changed cross-connect counts per fiber switch."""
    return history.churn_per_hour(history.cross_connect_changes(_ofs(spark, data_dir, distinct=False)))


def wss_slice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectrum slices switched on, off or moved between consecutive snapshots."""
    return history.wss_slice_changes(_wss(spark, data_dir, distinct=False))


def ofs_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots listing a port with two or more different partners."""
    return history.profile_conflicts(_ofs(spark, data_dir, distinct=False))


def site_cross_connect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: fiber switches with live cross-connects and the pairs they hold now."""
    state = latest_ofs_state(spark, data_dir)
    sites = read_table(spark, data_dir, "devices", "device_id", "site")
    located = state.join(sites, "device_id", "left")
    return located.groupBy("site").agg(
        F.countDistinct("device_id").alias("devices"), F.count(F.lit(1)).alias("pairs"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Plain window functions over whole devices: fine as
# a statement of the result, while the jobs above avoid per-device tasks.

_USABLE = "device_id IS NOT NULL AND snapshot_ts IS NOT NULL AND profile IS NOT NULL"
_ORDER = 'snapshot_ts, "partition", "offset"'


def _latest_sql(snapshots: str, extra_filter: str = "TRUE") -> str:
    return f"""
SELECT * FROM ({snapshots}) WHERE {_USABLE} AND {extra_filter}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY snapshot_ts DESC, "partition" DESC, "offset" DESC) = 1"""


def _state_pairs_sql(latest: str) -> str:
    return f"""
SELECT DISTINCT device_id, e.port_in AS port_in, e.port_out AS port_out,
       {epoch_timestamp_sql('snapshot_ts')} AS snapshot_time
FROM (SELECT device_id, snapshot_ts, unnest(profile) AS e FROM ({latest}))
WHERE e.port_in IS NOT NULL AND e.port_out IS NOT NULL"""


LATEST_OFS_STATE_SQL = _state_pairs_sql(_latest_sql(OFS_SNAPSHOTS_SQL))
OFS_STATE_AS_OF_SQL = _state_pairs_sql(_latest_sql(
    OFS_SNAPSHOTS_SQL, f"snapshot_ts <= epoch(TIMESTAMPTZ '{AS_OF_DEFAULT.isoformat()}')"))

LATEST_WSS_PROFILE_SQL = f"""
SELECT DISTINCT device_id, e.frequency AS frequency, e.attenuation AS attenuation, e.phase AS phase,
       e.port_number AS port_number, {epoch_timestamp_sql('snapshot_ts')} AS snapshot_time
FROM (SELECT device_id, snapshot_ts, unnest(profile) AS e FROM ({_latest_sql(WSS_SNAPSHOTS_SQL)}))
WHERE e.port_number > 0 AND e.frequency IS NOT NULL"""


def _changes_sql(snapshots: str, key: str, value: str, keep: str) -> str:
    """Per later snapshot and key: old and new smallest value, where they differ."""
    return f"""
WITH u AS (SELECT * FROM ({snapshots}) WHERE {_USABLE}),
seq AS (SELECT "partition", "offset", device_id, snapshot_ts,
               lag("partition") OVER w AS pp, lag("offset") OVER w AS po
        FROM u WINDOW w AS (PARTITION BY device_id ORDER BY {_ORDER})),
m AS (SELECT "partition", "offset", e.{key} AS k, min(e.{value}) AS v
      FROM (SELECT "partition", "offset", unnest(profile) AS e FROM u) WHERE {keep} GROUP BY ALL),
cur AS (SELECT s."partition", s."offset", s.device_id, s.snapshot_ts, m.k, m.v
        FROM seq s JOIN m USING ("partition", "offset") WHERE s.pp IS NOT NULL),
prev AS (SELECT s."partition", s."offset", s.device_id, s.snapshot_ts, m.k, m.v
         FROM seq s JOIN m ON m."partition" = s.pp AND m."offset" = s.po)
SELECT coalesce(c."partition", p."partition") AS "partition", coalesce(c."offset", p."offset") AS "offset",
       coalesce(c.device_id, p.device_id) AS device_id, coalesce(c.k, p.k) AS k,
       p.v AS old, c.v AS new, coalesce(c.snapshot_ts, p.snapshot_ts) AS snapshot_ts
FROM cur c FULL OUTER JOIN prev p ON c."partition" = p."partition" AND c."offset" = p."offset" AND c.k = p.k
WHERE c.v IS DISTINCT FROM p.v"""


CROSS_CONNECT_CHANGES_SQL = f"""
SELECT "partition", "offset", k AS port_in, device_id,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old AS old_port_out, new AS new_port_out, {epoch_timestamp_sql('snapshot_ts')} AS snapshot_time
FROM ({_changes_sql(OFS_SNAPSHOTS_SQL, 'port_in', 'port_out', 'e.port_in IS NOT NULL AND e.port_out IS NOT NULL')})"""

WSS_SLICE_CHANGES_SQL = f"""
SELECT "partition", "offset", k AS frequency, device_id, old AS old_port, new AS new_port,
       {epoch_timestamp_sql('snapshot_ts')} AS snapshot_time
FROM ({_changes_sql(WSS_SNAPSHOTS_SQL, 'frequency', 'port_number', 'e.port_number > 0 AND e.frequency IS NOT NULL')})"""

CROSS_CONNECT_CHURN_SQL = f"""
SELECT device_id, {hour_sql('snapshot_time')} AS hour,
       count(*) FILTER (WHERE change = 'added') AS added,
       count(*) FILTER (WHERE change = 'removed') AS removed,
       count(*) FILTER (WHERE change = 'changed') AS changed
FROM ({CROSS_CONNECT_CHANGES_SQL}) GROUP BY ALL"""

CHANGED_SNAPSHOTS_ONLY_SQL = f"""
WITH s AS (SELECT "partition", "offset", device_id, snapshot_ts,
                  list_sort(list_distinct(list_filter(profile,
                      lambda e: e.port_in IS NOT NULL AND e.port_out IS NOT NULL))) AS pairs_set
           FROM ({OFS_SNAPSHOTS_SQL}) WHERE {_USABLE}),
q AS (SELECT *, row_number() OVER w AS rn, lag(pairs_set) OVER w AS prev_set
      FROM s WINDOW w AS (PARTITION BY device_id ORDER BY {_ORDER}))
SELECT "partition", "offset", device_id, {epoch_timestamp_sql('snapshot_ts')} AS snapshot_time,
       CAST(len(pairs_set) AS INTEGER) AS pairs
FROM q WHERE rn = 1 OR pairs_set <> prev_set"""

CROSS_CONNECT_INTERVALS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY {_ORDER}) AS rn
           FROM ({OFS_SNAPSHOTS_SQL}) WHERE {_USABLE}),
o AS (SELECT DISTINCT device_id, rn, snapshot_ts, e.port_in AS port_in, e.port_out AS port_out
      FROM (SELECT device_id, rn, snapshot_ts, unnest(profile) AS e FROM s)
      WHERE e.port_in IS NOT NULL AND e.port_out IS NOT NULL),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY device_id, port_in, port_out ORDER BY rn) AS grp FROM o)
SELECT device_id, port_in, port_out, {epoch_timestamp_sql('min(snapshot_ts)')} AS first_seen,
       {epoch_timestamp_sql('max(snapshot_ts)')} AS last_seen, count(*) AS snapshots
FROM g GROUP BY device_id, port_in, port_out, grp"""

OFS_PROFILE_CONFLICTS_SQL = f"""
WITH p AS (SELECT DISTINCT "partition", "offset", device_id, e.port_in AS port_in, e.port_out AS port_out
           FROM (SELECT "partition", "offset", device_id, unnest(profile) AS e FROM ({OFS_SNAPSHOTS_SQL}))
           WHERE e.port_in IS NOT NULL AND e.port_out IS NOT NULL)
SELECT "partition", "offset", 'ingress' AS kind, port_in AS port, device_id, CAST(count(*) AS INTEGER) AS partners
FROM p GROUP BY "partition", "offset", device_id, port_in HAVING count(*) >= 2
UNION ALL
SELECT "partition", "offset", 'egress', port_out, device_id, CAST(count(*) AS INTEGER)
FROM p GROUP BY "partition", "offset", device_id, port_out HAVING count(*) >= 2"""

SITE_CROSS_CONNECT_COUNTS_SQL = f"""
SELECT d.site AS site, count(DISTINCT s.device_id) AS devices, count(*) AS pairs
FROM ({LATEST_OFS_STATE_SQL}) s LEFT JOIN devices d USING (device_id)
GROUP BY d.site"""
