"""Changes and conflicts of snapshots against plain Python versions, on invented snapshots with repeated deliveries."""

import random
from collections import defaultdict

import pytest

from lightpath.operators import history

OFS = ("partition int, offset long, device_id long, snapshot_ts double, "
       "profile array<struct<port_in: int, port_out: int>>")
WSS = ("partition int, offset long, device_id long, snapshot_ts double, "
       "profile array<struct<frequency: double, port_number: int>>")


def snapshots(key=lambda k: k, n=120):
    """Snapshots of three devices over several hours, a third of them delivered twice."""
    pick = random.Random(3)
    rows, profile = [], []
    for offset in range(n):
        if pick.random() < 0.7:
            profile = [(pick.choice([None, *map(key, range(5))]), pick.choice([None, 0, 1, 2, 3])) for _ in range(pick.randrange(7))]
        rows.append((offset % 2, offset, pick.choice([1, 2, 3, None]), float(pick.randrange(40) * 600),
                     pick.choice([profile, profile, profile, None]) if offset % 9 == 0 else profile))
    return rows + rows[::3]


def slow_changes(rows, keep):
    devices, out = defaultdict(list), set()
    for partition, offset, device, ts, profile in set((*r[:4], None if r[4] is None else tuple(r[4])) for r in rows):
        if device is not None and profile is not None:
            ports = {}
            for k, v in sorted(e for e in profile if keep(e)):
                ports.setdefault(k, v)
            devices[device].append((ts, partition, offset, ports))
    for device, seen in devices.items():
        seen.sort(key=lambda s: s[:3])
        for (*_, old), (_, partition, offset, new) in zip(seen, seen[1:]):
            out |= {(partition, offset, k, device, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    return out


def test_conflicts_equal_brute_force_and_ignore_repeated_deliveries(spark):
    rows, wanted = snapshots(), set()
    for partition, offset, device, _, profile in rows:
        pairs = {e for e in profile or [] if None not in e}
        for kind, side in ("ingress", 0), ("egress", 1):
            for port in {e[side] for e in pairs}:
                if (partners := sum(e[side] == port for e in pairs)) > 1:
                    wanted.add((partition, offset, kind, port, device, partners))
    found = [tuple(r) for r in history.profile_conflicts(spark.createDataFrame(rows, OFS)).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted and len({f[2] for f in found}) == 2


@pytest.mark.parametrize("schema", [OFS, WSS])
def test_changes_equal_brute_force_and_ignore_repeated_deliveries(spark, schema):
    if schema == OFS:
        rows, keep = snapshots(), lambda e: None not in e
        found = history.cross_connect_changes(spark.createDataFrame(rows, schema)).select(
            "partition", "offset", "port_in", "device_id", "old_port_out", "new_port_out")
    else:
        rows, keep = snapshots(lambda k: 191.5 + k / 8), lambda e: None not in e and e[1] > 0
        found = history.wss_slice_changes(spark.createDataFrame(rows, schema)).select(
            "partition", "offset", "frequency", "device_id", "old_port", "new_port")
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) > 50 and set(found) == slow_changes(rows, keep)
