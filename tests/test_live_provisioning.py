"""Live provisioning: plan files and requests in any order and any batches lead to the same pairs."""

import datetime as dt
import os
from urllib.parse import quote

from lightpath.streaming.jobs import StreamSettings
from lightpath.streaming.provisioning import REQUEST_SCHEMA, live_provisioning

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
HEADER = "source_port,destination_port\n"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def upload(folder, plan, device, hours, text):
    time = quote(at(hours).strftime("%Y-%m-%d %H:%M:%S"), safe=" ")
    path = folder / f"plan_id={quote(plan)}" / f"device_id={device}" / f"submitted_at={time}"
    path.mkdir(parents=True)
    (path / "plan.csv").write_text(text)


def test_late_plans_take_their_place(spark, tmp_path):
    uploads, asked, run = tmp_path / "uploads", str(tmp_path / "requests"), str(tmp_path / "run")
    uploads.mkdir()
    state = spark.createDataFrame([(1, 1, 10, T0), (1, 2, 20, T0), (2, 5, 50, T0)],
                                  "device_id bigint, port_in int, port_out int, observed_at timestamp")

    def go_on(requests):
        spark.createDataFrame(requests, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(asked)
        pairs = live_provisioning(spark, StreamSettings(source=str(uploads), max_files_per_trigger=1),
                                  StreamSettings(source=asked, max_files_per_trigger=1), state, run)
        return {(r.device_id, r.port_in): (r.port_out, r.plan_id, r.set_at.astimezone(dt.timezone.utc)) for r in pairs.collect()}

    upload(uploads, "late: 50%+1", 1, 5, HEADER + "2,25\n3,35\n")
    assert go_on([(1, 2, "delete_all", None, at(4))]) == {
        (1, 1): (10, None, T0), (1, 2): (25, "late: 50%+1", at(5)), (1, 3): (35, "late: 50%+1", at(5))}

    # An earlier plan changes only what nothing later has changed, also on the device cleared since.
    upload(uploads, "early", 1, 2, HEADER + "1,12\n2,22\n4,\n")
    upload(uploads, "cleared", 2, 3, HEADER + "5,51\n")
    upload(uploads, "no header", 2, 6, "5,52\n")
    (uploads / "stray.csv").write_text(HEADER + "1,99\n")
    requests = [(2, 1, "delete_pair", "3", at(6)), (3, 1, "delete_pair", "2", at(4)), (1, 2, "delete_all", None, at(4))]
    expected = {(1, 1): (12, "early", at(2)), (1, 2): (25, "late: 50%+1", at(5))}
    assert go_on(requests) == expected
    assert go_on(requests) == expected

    rejects = spark.read.parquet(os.path.join(run, "warehouse", "plan_rejects")).collect()
    assert sorted((r.plan_id.rsplit("/")[-1], r.seq, r.reason) for r in rejects) == [
        ("early", 3, "missing_port"), ("no header", None, "missing_header"), ("stray.csv", None, "unnamed_file")]
    payloads = spark.read.parquet(os.path.join(run, "warehouse", "payloads"))
    assert {r.plan_id: r.pairs for r in payloads.collect()} == {"late: 50%+1": 2, "early": 2, "cleared": 1}


def test_many_small_plan_files_make_one_batch(spark, tmp_path):
    uploads, asked, run = tmp_path / "uploads", str(tmp_path / "requests"), str(tmp_path / "run")
    for i in range(210):
        upload(uploads, f"plan-{i}", i, 1, HEADER + "2,25\n")
    spark.createDataFrame([], REQUEST_SCHEMA).write.parquet(asked)
    state = spark.createDataFrame([], "device_id bigint, port_in int, port_out int, observed_at timestamp")
    assert live_provisioning(spark, StreamSettings(source=str(uploads)), StreamSettings(source=asked), state, run).count() == 210
    assert len([name for name in os.listdir(os.path.join(run, "warehouse", "payloads")) if name.startswith("load=")]) == 1
