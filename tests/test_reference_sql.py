"""Every job with an exactly stated result matches its DuckDB reference SQL."""

import os

import pytest

from lightpath.plans import history, provisioning, telemetry
from tests.oracle import diff, run_reference

CASES = [
    ("ofs_decode", telemetry.ofs_decode, telemetry.OFS_DECODE_SQL),
    ("wss_decode", telemetry.wss_decode, telemetry.WSS_DECODE_SQL),
    ("ofs_explode", telemetry.ofs_explode, telemetry.OFS_EXPLODE_SQL),
    ("wss_explode", telemetry.wss_explode, telemetry.WSS_EXPLODE_SQL),
    ("required_columns_gate", telemetry.required_columns_gate, telemetry.REQUIRED_COLUMNS_GATE_SQL),
    ("corrupt_record_report", telemetry.corrupt_record_report, telemetry.CORRUPT_RECORD_REPORT_SQL),
    ("record_replay_dedup", telemetry.record_replay_dedup, telemetry.RECORD_REPLAY_DEDUP_SQL),
    ("offset_gap_report", telemetry.offset_gap_report, telemetry.OFFSET_GAP_REPORT_SQL),
    ("late_snapshot_report", telemetry.late_snapshot_report, telemetry.LATE_SNAPSHOT_REPORT_SQL),
    ("hourly_flow_volume", telemetry.hourly_flow_volume, telemetry.HOURLY_FLOW_VOLUME_SQL),
    ("wss_port_spectrum_usage", telemetry.wss_port_spectrum_usage, telemetry.WSS_PORT_SPECTRUM_USAGE_SQL),
    ("latest_ofs_state", history.latest_ofs_state, history.LATEST_OFS_STATE_SQL),
    ("latest_wss_profile", history.latest_wss_profile, history.LATEST_WSS_PROFILE_SQL),
    ("ofs_state_as_of", history.ofs_state_as_of, history.OFS_STATE_AS_OF_SQL),
    ("cross_connect_changes", history.cross_connect_changes, history.CROSS_CONNECT_CHANGES_SQL),
    ("cross_connect_intervals", history.cross_connect_intervals, history.CROSS_CONNECT_INTERVALS_SQL),
    ("changed_snapshots_only", history.changed_snapshots_only, history.CHANGED_SNAPSHOTS_ONLY_SQL),
    ("cross_connect_churn", history.cross_connect_churn, history.CROSS_CONNECT_CHURN_SQL),
    ("wss_slice_changes", history.wss_slice_changes, history.WSS_SLICE_CHANGES_SQL),
    ("ofs_profile_conflicts", history.ofs_profile_conflicts, history.OFS_PROFILE_CONFLICTS_SQL),
    ("site_cross_connect_counts", history.site_cross_connect_counts, history.SITE_CROSS_CONNECT_COUNTS_SQL),
    ("pairs_delete", provisioning.pairs_delete, provisioning.PAIRS_DELETE_SQL),
    ("device_clear", provisioning.device_clear, provisioning.DEVICE_CLEAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    problems = diff(job(spark, data_dir).collect(), run_reference(data_dir, sql))
    assert not problems, "\n".join(problems)
