"""Jobs over connection plans, delete requests and the cross-connect inventory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lightpath.operators import decode, history
from lightpath.operators import provisioning as ops
from lightpath.session import new_run_folder
from lightpath.sources.tables import read_table
from lightpath.sources.topics import read_records

STATE_COLUMNS = ("device_id", "port_in", "port_out", "observed_at")
REQUEST_COLUMNS = ("request_id", "device_id", "action", "pair_id", "requested_at")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "plan_files", "plan_id", "device_id", "submitted_at", "content")
    return ops.parse_plans(files)


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "xconnect_state", *STATE_COLUMNS)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "control_requests", *REQUEST_COLUMNS)


def plan_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan file's cross-connect rows, columns matched by header name, values as text."""
    return ops.plan_rows(_parsed(spark, data_dir)).select(
        "plan_id", "device_id", "seq", "source_port", "destination_port")


def plan_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan files lacking a required header, and plan rows missing a port."""
    return ops.row_rejects(_parsed(spark, data_dir))


def plan_provisioning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render each plan's accepted rows as the XML document sent to its switch.

    Payloads are written to ``<out_dir>/payloads`` and refused files and rows
    to ``<out_dir>/rejects``; the payload rows are returned.
    """
    out_dir = out_dir or new_run_folder(spark, "plan_provisioning")
    parsed = _parsed(spark, data_dir)
    ops.payloads(parsed).write.mode("overwrite").parquet(os.path.join(out_dir, "payloads"))
    ops.row_rejects(parsed).write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    return spark.read.parquet(os.path.join(out_dir, "payloads"))


def plan_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory after merging every plan: named ingress ports take the plan's egress."""
    return ops.apply_plans(_state(spark, data_dir), ops.usable_rows(_parsed(spark, data_dir)))


def pairs_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory without the pairs named by delete-pair requests."""
    return ops.delete_pairs(_state(spark, data_dir), _requests(spark, data_dir))


def device_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory without the devices that received a delete-all request."""
    return ops.clear_devices(_state(spark, data_dir), _requests(spark, data_dir))


def cross_connect_control(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each fiber switch's state after all plans and delete requests, in time order.

    The resulting state table is written to ``<out_dir>/xconnect_state`` and returned.
    """
    out_dir = out_dir or new_run_folder(spark, "cross_connect_control")
    result = ops.replay_control(_state(spark, data_dir), ops.usable_rows(_parsed(spark, data_dir)),
                                _requests(spark, data_dir))
    path = os.path.join(out_dir, "xconnect_state")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def plan_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each plan's pairs appear in the device's first snapshot after submission."""
    snapshots = decode.ofs_snapshots(read_records(spark, data_dir))
    return ops.verify_plans(ops.usable_rows(_parsed(spark, data_dir)), snapshots)


def plan_payload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs each plan would add, change or leave, against the device's last snapshot before submission."""
    snapshots = decode.ofs_snapshots(read_records(spark, data_dir))
    return ops.preview_plans(ops.usable_rows(_parsed(spark, data_dir)), snapshots)


def _newest_snapshots(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Each device's newest snapshot, written to ``out_dir`` so that the topic is decoded once."""
    path = os.path.join(out_dir, "newest_snapshots")
    history.latest_snapshot(decode.ofs_snapshots(read_records(spark, data_dir), distinct=False)).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def cross_connect_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-connects that a fiber switch reports otherwise than inventory, plans and requests say.

    The newest snapshot of each device is kept in ``<out_dir>/newest_snapshots``.
    """
    newest = _newest_snapshots(spark, data_dir, out_dir or new_run_folder(spark, "cross_connect_drift"))
    return ops.state_drift(_state(spark, data_dir), ops.usable_rows(_parsed(spark, data_dir)),
                           _requests(spark, data_dir), newest)


def cross_connect_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The delete and patch requests, in order, that bring drifted fiber switches back to their intended pairs.

    The newest snapshot of each device is kept in ``<out_dir>/newest_snapshots``.
    """
    newest = _newest_snapshots(spark, data_dir, out_dir or new_run_folder(spark, "cross_connect_repair"))
    return ops.repair_requests(_state(spark, data_dir), ops.usable_rows(_parsed(spark, data_dir)),
                               _requests(spark, data_dir), newest)


def cross_connect_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cross-connect change seen on a fiber switch with the plan or delete request behind it, if any."""
    requests = read_table(spark, data_dir, "control_requests", *REQUEST_COLUMNS, "requested_by")
    changes = history.cross_connect_changes(decode.ofs_snapshots(read_records(spark, data_dir), distinct=False))
    return ops.change_causes(changes, ops.usable_rows(_parsed(spark, data_dir)), requests)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the inventory edits that need no plan parsing.

def _pair_port_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN try_cast(trim({text}) AS INTEGER) END"


PAIRS_DELETE_SQL = f"""
SELECT s.device_id, s.port_in, s.port_out, s.observed_at FROM xconnect_state s
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT request_id, device_id, action, pair_id FROM control_requests) r
  WHERE r.action = 'delete_pair' AND r.device_id = s.device_id AND {_pair_port_sql('r.pair_id')} = s.port_in)"""

DEVICE_CLEAR_SQL = """
SELECT s.device_id, s.port_in, s.port_out, s.observed_at FROM xconnect_state s
WHERE s.device_id NOT IN (SELECT device_id FROM control_requests WHERE action = 'delete_all')"""
