"""Repairs, causes of changes, usage and channels, each against a plain replay in Python."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from lightpath.operators import decode, history
from lightpath.operators import polls as poll_ops
from lightpath.operators import provisioning as ops
from lightpath.plans import history as history_jobs
from lightpath.plans import polling, provisioning
from lightpath.sources.topics import read_records

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def snapshots_by_device(spark, data_dir):
    """Per device its usable snapshots in order: (time, partition, offset, set of pairs)."""
    devices = defaultdict(list)
    for r in history.usable(decode.ofs_snapshots(read_records(spark, data_dir))).collect():
        at = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=round(r.snapshot_ts * 1e6))
        pairs = {(e.port_in, e.port_out) for e in r.profile if e and None not in (e.port_in, e.port_out)}
        devices[r.device_id].append((at, r.partition, r.offset, pairs))
    return {device: sorted(rows, key=lambda r: r[:3]) for device, rows in devices.items()}


def smallest(pairs):
    return {i: min(o for j, o in pairs if j == i) for i, _ in pairs}


def test_repairs_lead_to_the_intended_pairs(spark, data_dir):
    intended = defaultdict(dict)
    for r in provisioning.cross_connect_control(spark, data_dir).collect():
        intended[r.device_id][r.port_in] = r.port_out
    known = {r.device_id for r in spark.read.parquet(f"{data_dir}/xconnect_state.parquet").collect()}
    requests = defaultdict(list)
    for r in provisioning.cross_connect_repair(spark, data_dir).collect():
        requests[r.device_id].append(r)
    observed = {d: smallest(rows[-1][3]) for d, rows in snapshots_by_device(spark, data_dir).items() if d in known}
    assert requests and set(requests) <= set(observed)
    for device, pairs in observed.items():
        todo = sorted(requests[device], key=lambda r: r.seq)
        assert [r.seq for r in todo] == list(range(1, len(todo) + 1))
        if pairs == intended[device]:
            assert not todo
        for r in todo:
            if r.method == "DELETE":
                del pairs[int(r.pair_id)]
            else:
                patch = re.findall("<pair><ingress>(.*?)</ingress><egress>(.*?)</egress></pair>", r.payload)
                assert patch and all(pairs.get(int(i)) != int(o) for i, o in patch)
                pairs.update((int(i), int(o)) for i, o in patch)
        assert pairs == intended[device]


def slow_causes(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/plan_files.parquet")
    plans, requests = defaultdict(dict), {}
    for r in sorted(ops.usable_rows(ops.parse_plans(files)).collect(), key=lambda r: r.seq):
        plans[r.device_id, r.submitted_at, r.plan_id][r.port_in] = r.port_out
    for r in spark.read.parquet(f"{data_dir}/control_requests.parquet").collect():
        requests[r.request_id] = r
    for device, rows in snapshots_by_device(spark, data_dir).items():
        for (before, *_, old), (now, partition, offset, new) in zip(rows, rows[1:]):
            old, new = smallest(old), smallest(new)
            for port in old.keys() | new.keys():
                if old.get(port) == new.get(port):
                    continue
                if port in new:
                    fits = [(t, p, "plan", None) for (d, t, p), pairs in plans.items()
                            if d == device and aware(before) < aware(t) <= aware(now) and pairs.get(port) == new[port]]
                else:
                    fits = [(r.requested_at, r.request_id, r.action, r.requested_by) for r in requests.values()
                            if r.device_id == device and aware(before) < aware(r.requested_at) <= aware(now)
                            and (r.action == "delete_all" or r.action == "delete_pair" and named_port(r.pair_id) == port)]
                at, name, cause, by = max(fits, key=lambda f: f[:2]) if fits else (None, None, "unexplained", None)
                yield partition, offset, port, device, cause, name and str(name), at, by


def aware(t):
    return t if t.tzinfo else t.astimezone(dt.timezone.utc)


def named_port(text):
    return int(text) if text and re.fullmatch(" *[+-]?[0-9]+ *", text) else None


def test_causes_of_changes(spark, data_dir):
    found = [(r.partition, r.offset, r.port_in, r.device_id, r.cause, r.cause_id, r.caused_at, r.requested_by)
             for r in provisioning.cross_connect_change_causes(spark, data_dir).collect()]
    assert sorted(map(str, found)) == sorted(map(str, slow_causes(spark, data_dir)))
    assert len({row[4] for row in found}) > 1


def test_usage_adds_up(spark, data_dir):
    sites = {r.device_id: r.site for r in spark.read.parquet(f"{data_dir}/devices.parquet").collect()}
    expected = defaultdict(lambda: [0, 0])
    for device, rows in snapshots_by_device(spark, data_dir).items():
        for (at, *_, pairs), (until, *_) in zip(rows, rows[1:]):
            while at < until:
                hour = at.replace(minute=0, second=0, microsecond=0)
                end, site = min(until, hour + HOUR), sites.get(device)
                for key in (("device", site, device), ("site", site, None), ("fleet", None, None)):
                    total = expected[*key, hour]
                    total[0] += (end - at).total_seconds()
                    total[1] += (end - at).total_seconds() * len(pairs)
                at = end
    found = {(r.level, r.site, r.device_id, aware(r.hour)): [r.observed_s, r.connected_s]
             for r in history_jobs.cross_connect_usage(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[key] == pytest.approx(expected[key]) for key in found)


def slow_channels(slices):
    ports = {}
    for s in slices:
        ports.setdefault(s.frequency, []).append(s.port_number)
    out, last = [], None
    for frequency in sorted(ports):
        port = min((p for p in ports[frequency] if p > 0), default=None)
        if port and port == last:
            out[-1][2] = frequency
        elif port:
            out.append([port, frequency, frequency])
        last = port
    return {tuple(c) for c in out}


def test_channel_history(spark, data_dir):
    polls = defaultdict(list)
    for r in poll_ops.wss_spectra(spark.read.parquet(f"{data_dir}/polls.parquet")).collect():
        polls[r.device_id].append((r.polled_at, r.poll_id, slow_channels(r.slices)))
    expected = []
    for device, rows in polls.items():
        runs = {}
        for at, poll, channels in sorted(rows):
            expected += [(c, *runs.pop(c)) for c in set(runs) - channels]
            for c in channels:
                first = runs.get(c, (poll, device, at, at, 0))
                runs[c] = (*first[:3], at, first[4] + 1)
        expected += [(c, *run) for c, run in runs.items()]
    found = [((r.port_number, r.low_frequency, r.high_frequency), r.first_poll_id, r.device_id, r.first_seen, r.last_seen,
              r.polls) for r in polling.wss_channel_history(spark, data_dir).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected)) and found


def test_blocked_slices_part_channels(spark):
    slices = [(1.0, 2), (2.0, 0), (2.0, 3), (3.0, 3), (4.0, 0), (5.0, 3), (6.0, -1)]
    row = spark.createDataFrame([(1, 7, dt.datetime(2026, 3, 2), slices)], "poll_id bigint, device_id bigint, "
                                "polled_at timestamp, slices array<struct<frequency: double, port_number: int>>")
    found = {(r.port_number, r.low_frequency, r.high_frequency) for r in history.channel_history(row).collect()}
    assert found == {(2, 1.0, 1.0), (3, 2.0, 3.0), (3, 5.0, 5.0)}
