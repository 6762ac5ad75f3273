"""Connection plans and delete requests applied to the cross-connect inventory.

A plan file is one row holding a whole CSV text, so it is split into lines
and fields inside that row.  Applying plans and requests is computed, not
replayed: the state of each ``(device_id, port_in)`` after all events is
decided by the last event that touches it, which is a keyed aggregate
(combined map-side) plus an anti-join, with no per-device loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lightpath.functions.checked import text_to_int32, timestamp_to_epoch
from lightpath.functions.plan_csv import column_index, data_lines, split_fields
from lightpath.functions.xconnect_xml import render_payload
from lightpath.operators.history import ofs_pairs, usable
from lightpath.operators.ordering import greatest_so_far

SOURCE, DESTINATION = "source_port", "destination_port"


def parse_plans(plan_files: DataFrame) -> DataFrame:
    """Per plan file: ``plan_id, device_id, submitted_at, has_headers, rows``.

    ``rows`` lists ``struct<seq, source_port, destination_port>`` for every
    non-blank data line; ``seq`` counts data lines from 1.  A field missing
    because its line is short is null.  Columns are found by exact name in
    the first non-blank line; a byte-order mark stays part of the first name.
    """
    lines = plan_files.select(
        "plan_id", "device_id", "submitted_at", data_lines(F.col("content")).alias("lines"))
    fields = lines.select(
        "plan_id", "device_id", "submitted_at",
        split_fields(F.get(F.col("lines"), 0)).alias("header"),
        F.transform(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))), split_fields).alias("cells"),
    ).select(
        "plan_id", "device_id", "submitted_at", "cells",
        column_index(F.col("header"), SOURCE).alias("si"),
        column_index(F.col("header"), DESTINATION).alias("di"),
    )
    # The header positions travel beside each line (array_repeat evaluates them
    # once per file) rather than being referenced from inside the lambda.
    where = F.array_repeat(F.struct(F.col("si").alias("s"), F.col("di").alias("d")), F.size("cells"))
    rows = F.transform(
        F.arrays_zip(F.col("cells").alias("c"), where.alias("w")),
        lambda z, i: F.struct((i + 1).alias("seq"), F.get(z["c"], z["w"]["s"]).alias(SOURCE),
                              F.get(z["c"], z["w"]["d"]).alias(DESTINATION)),
    )
    return fields.select(
        "plan_id", "device_id", "submitted_at",
        (F.col("si").isNotNull() & F.col("di").isNotNull()).alias("has_headers"),
        rows.alias("rows"),
    )


def plan_rows(parsed: DataFrame) -> DataFrame:
    """One row per data line of files with both headers: ``plan_id, device_id, seq, source_port, destination_port``."""
    return parsed.where("has_headers").select(
        "plan_id", "device_id", "submitted_at", F.explode("rows").alias("r"),
    ).select("plan_id", "device_id", "submitted_at", "r.seq", f"r.{SOURCE}", f"r.{DESTINATION}")


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def row_rejects(parsed: DataFrame) -> DataFrame:
    """Files lacking a required header (``seq`` null) and rows missing a port."""
    files = parsed.where(~F.col("has_headers")).select(
        "plan_id", "device_id", F.lit(None).cast("int").alias("seq"), F.lit("missing_header").alias("reason"))
    rows = plan_rows(parsed).where(~(_filled(F.col(SOURCE)) & _filled(F.col(DESTINATION)))).select(
        "plan_id", "device_id", "seq", F.lit("missing_port").alias("reason"))
    return files.unionByName(rows)


def payloads(parsed: DataFrame) -> DataFrame:
    """Per plan with at least one complete row: counts and the ``<cross-connects>`` document."""
    kept = F.filter("rows", lambda r: _filled(r[SOURCE]) & _filled(r[DESTINATION]))
    docs = parsed.where("has_headers").select(
        "plan_id", "device_id", kept.alias("kept"), F.size("rows").alias("n"))
    return docs.where(F.size("kept") > 0).select(
        "plan_id", "device_id", F.size("kept").alias("pairs"),
        (F.col("n") - F.size("kept")).alias("refused"), render_payload(F.col("kept")).alias("payload"))


def usable_rows(parsed: DataFrame) -> DataFrame:
    """Plan rows that can be applied: a device and two 32-bit integer ports (spaces trimmed)."""
    rows = plan_rows(parsed).where(F.col("device_id").isNotNull()).select(
        "plan_id", "device_id", "submitted_at", "seq",
        text_to_int32(F.col(SOURCE)).alias("port_in"), text_to_int32(F.col(DESTINATION)).alias("port_out"))
    return rows.where(F.col("port_in").isNotNull() & F.col("port_out").isNotNull())


def apply_plans(state: DataFrame, usable: DataFrame) -> DataFrame:
    """Merge all plans into ``state``: each named ingress port takes the egress of the
    last row by ``(submitted_at, plan_id, seq)``; other pairs stay."""
    winners = usable.groupBy("device_id", "port_in").agg(
        F.max_by("port_out", F.struct("submitted_at", "plan_id", "seq")).alias("port_out"))
    kept = state.select("device_id", "port_in", "port_out").join(
        winners.select("device_id", "port_in"), ["device_id", "port_in"], "left_anti")
    return kept.unionByName(winners)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each request once, with the ingress port its ``pair_id`` names (null if none)."""
    return requests.select("request_id", "device_id", "action", "requested_at",
                           text_to_int32(F.col("pair_id")).alias("port_in")).distinct()


def delete_pairs(state: DataFrame, requests: DataFrame) -> DataFrame:
    """``state`` without the pairs named by ``delete_pair`` requests."""
    named = distinct_requests(requests).where(
        (F.col("action") == "delete_pair") & F.col("port_in").isNotNull()).select("device_id", "port_in").distinct()
    return state.join(named, ["device_id", "port_in"], "left_anti")


def clear_devices(state: DataFrame, requests: DataFrame) -> DataFrame:
    """``state`` without any pair of devices that received a ``delete_all`` request.

    The cleared-device list is one row per device, a size bounded by the
    fleet, and adaptive execution broadcasts it when it is small.
    """
    cleared = requests.where(F.col("action") == "delete_all").select("device_id").distinct()
    return state.join(cleared, "device_id", "left_anti")


# What last happened to an ingress port.  Events are ordered by their first fields: inventory before everything,
# requests before plans of the same time, then by id, and rows of a plan by ``seq``.
EVENT_TYPE = ("STRUCT<t: TIMESTAMP, kind: INT, req: BIGINT, plan: STRING, seq: INT, is_set: BOOLEAN, port_out: INT, "
              "set_at: TIMESTAMP>")
CLEAR_TYPE = "STRUCT<t: TIMESTAMP, kind: INT, req: BIGINT>"


def _event(time, kind: int, req, plan, seq, is_set: bool, port_out, set_at) -> Column:
    return F.struct(time, F.lit(kind), req, plan, seq, F.lit(is_set), port_out, set_at).cast(EVENT_TYPE).alias("ev")


def inventory_events(state: DataFrame, set_at: Column | None = None) -> DataFrame:
    """``device_id, port_in, ev`` for every pair of the inventory."""
    none = F.lit(None)
    return state.select("device_id", "port_in", _event(none, -1, none, none, none, True, F.col("port_out"),
                                                       none if set_at is None else set_at))


def plan_events(usable: DataFrame) -> DataFrame:
    """``device_id, port_in, ev`` for every row of a plan."""
    return usable.select("device_id", "port_in", _event(
        F.col("submitted_at"), 1, F.lit(None), F.col("plan_id"), F.col("seq"), True, F.col("port_out"), F.col("submitted_at")))


def delete_events(requests: DataFrame) -> DataFrame:
    """``device_id, port_in, ev`` for every request that deletes a pair."""
    none = F.lit(None)
    return distinct_requests(requests).where((F.col("action") == "delete_pair") & F.col("port_in").isNotNull()).select(
        "device_id", "port_in", _event(F.col("requested_at"), 0, F.col("request_id"), none, none, False, none, none))


def last_events(events: DataFrame) -> DataFrame:
    """The last event of every ingress port."""
    return events.groupBy("device_id", "port_in").agg(F.max("ev").alias("ev"))


def clear_events(requests: DataFrame) -> DataFrame:
    """``device_id, clear`` for every request that clears a device."""
    return distinct_requests(requests).where(F.col("action") == "delete_all").select(
        "device_id", F.struct("requested_at", F.lit(0), "request_id").cast(CLEAR_TYPE).alias("clear"))


def last_clears(clears: DataFrame) -> DataFrame:
    """The last time each device was cleared."""
    return clears.groupBy("device_id").agg(F.max("clear").alias("clear"))


def pairs_left(last: DataFrame, clears: DataFrame) -> DataFrame:
    """The pairs that exist after the ``last`` events and ``clears``: ``device_id, port_in, port_out, plan_id, set_at``."""
    key_order = F.struct(F.col("ev.t"), F.col("ev.kind"), F.col("ev.req"))
    survives = F.col("ev.is_set") & (F.col("clear").isNull() | (F.col("clear") < key_order))
    return last.join(clears, "device_id", "left").where(survives).select(
        "device_id", "port_in", "ev.port_out", F.col("ev.plan").alias("plan_id"), "ev.set_at")


def replay_control(state: DataFrame, usable: DataFrame, requests: DataFrame) -> DataFrame:
    """State after all plans and requests, applied per device in time order.

    Events at the same time order requests before plans, then by request or
    plan id; within a plan the last row by ``seq`` wins.  A key's final value
    is its latest event (initial state counts as the earliest), unless a
    later ``delete_all`` of its device removes it.
    """
    events = inventory_events(state).unionByName(plan_events(usable)).unionByName(delete_events(requests))
    return pairs_left(last_events(events), last_clears(clear_events(requests))).select("device_id", "port_in", "port_out")


def planned_pairs(rows: DataFrame) -> DataFrame:
    """Per plan and ingress port, the egress port of its last row."""
    return rows.groupBy("plan_id", "device_id", "submitted_at", "port_in").agg(
        F.max_by("port_out", "seq").alias("planned_port_out"))


def nearest_snapshot(planned: DataFrame, snapshots: DataFrame, later: bool) -> DataFrame:
    """``(plan_id, device_id, snap)``: the first snapshot after submission, or the last one before it.

    ``snap`` holds the snapshot's time, partition and offset, or is null.  Plans and snapshots
    are lined up per device and hour; where the plan's own hour has no answer, it comes from a
    summary with one row per hour.  No task sorts a device's whole history.
    """
    way, edge = (F.desc, F.min) if later else (F.asc, F.max)
    key = F.struct("snapshot_ts", "partition", "offset")
    seen = usable(snapshots).select("device_id", F.lit(None).cast("string").alias("plan_id"),
                                    F.col("snapshot_ts").alias("t"), key.alias("snap"))
    plans = planned.select("device_id", "plan_id", "submitted_at").distinct().select(
        "device_id", "plan_id", timestamp_to_epoch(F.col("submitted_at")).cast("double").alias("t"),
        F.lit(None).cast(seen.schema["snap"].dataType).alias("snap"))
    events = seen.unionByName(plans).withColumn("hour", F.floor(F.col("t") / 3600))
    # At equal times the plan comes first in either direction, so that snapshot does not count.
    within = Window.partitionBy("device_id", "hour").orderBy(way("t"), F.col("snap").isNotNull(), way("snap"))
    across = Window.partitionBy("device_id").orderBy(way("hour"))
    hours = events.groupBy("device_id", "hour").agg(edge("snap").alias("edge")).select(
        "device_id", "hour", F.last("edge", ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1)).alias("other_hour"))
    same_hour = F.last("snap", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    return events.withColumn("same_hour", same_hour).where("plan_id IS NOT NULL").join(
        hours, ["device_id", "hour"]).select("plan_id", "device_id", F.coalesce("same_hour", "other_hour").alias("snap"))


def pairs_at(chosen: DataFrame, snapshots: DataFrame, name: str) -> DataFrame:
    """Per plan and ingress port, the smallest egress port in the plan's chosen snapshot, as ``name``."""
    keys = chosen.where(F.col("snap").isNotNull()).select("plan_id", "snap.partition", "snap.offset")
    return (snapshots.select("partition", "offset", "profile").join(keys, ["partition", "offset"])
            .select("plan_id", F.explode("profile").alias("e"))
            .where(F.col("e.port_in").isNotNull() & F.col("e.port_out").isNotNull())
            .groupBy("plan_id", F.col("e.port_in").alias("port_in")).agg(F.min("e.port_out").alias(name)))


def verify_plans(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each plan with its device's first fiber switch snapshot published after submission."""
    planned = planned_pairs(rows)
    chosen = nearest_snapshot(planned, snapshots, later=True)
    observed = pairs_at(chosen, snapshots, "observed_port_out")
    result = planned.join(chosen.drop("device_id"), "plan_id").join(observed, ["plan_id", "port_in"], "left")
    status = (F.when(F.col("snap").isNull(), "no_snapshot")
              .when(F.col("observed_port_out").isNull(), "missing")
              .when(F.col("observed_port_out") == F.col("planned_port_out"), "applied")
              .otherwise("different"))
    return result.select("plan_id", "port_in", "device_id", "planned_port_out", "observed_port_out",
                         status.alias("status"))


def preview_plans(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What each plan would do to the pairs its device last reported before submission.

    ``effect`` is ``add``, ``change`` or ``untouched`` (also for reported pairs that the plan
    does not name), and ``no_snapshot`` for all pairs of a plan whose device had reported nothing.
    """
    planned = planned_pairs(rows)
    chosen = nearest_snapshot(planned, snapshots, later=False)
    both = planned.select("plan_id", "port_in", "planned_port_out").join(
        pairs_at(chosen, snapshots, "current_port_out"), ["plan_id", "port_in"], "full")
    effect = (F.when(F.col("snap").isNull(), "no_snapshot")
              .when(F.col("current_port_out").isNull(), "add")
              .when(F.col("current_port_out") != F.col("planned_port_out"), "change")
              .otherwise("untouched"))
    return both.join(chosen, "plan_id").select("plan_id", "port_in", "device_id", "current_port_out",
                                               "planned_port_out", effect.alias("effect"))


def state_drift(state: DataFrame, rows: DataFrame, requests: DataFrame, newest: DataFrame) -> DataFrame:
    """Where devices' ``newest`` snapshots differ from what inventory, plans and requests ask for.

    Only plans and requests up to a device's snapshot count.  ``drift`` is ``missing`` (expected,
    not reported), ``unexpected`` (reported, not expected) or ``different`` (another egress port).
    An ingress port reported with several egress ports counts with the smallest.
    """
    seen = newest.select("device_id", "snapshot_ts")

    def until_snapshot(events: DataFrame, time: str) -> DataFrame:
        return events.join(seen, "device_id").where(
            timestamp_to_epoch(F.col(time)).cast("double") <= F.col("snapshot_ts")).drop("snapshot_ts")

    expected = replay_control(state.join(seen, "device_id", "left_semi"), until_snapshot(rows, "submitted_at"),
                              until_snapshot(requests, "requested_at")).withColumnRenamed("port_out", "expected_port_out")
    return differing_pairs(expected, newest)


def differing_pairs(expected: DataFrame, newest: DataFrame) -> DataFrame:
    """Ingress ports whose ``expected_port_out`` differs from what the ``newest`` snapshots list."""
    observed = newest.select("device_id", F.explode(ofs_pairs(F.col("profile"))).alias("e")).groupBy(
        "device_id", F.col("e.port_in").alias("port_in")).agg(F.min("e.port_out").alias("observed_port_out"))
    drift = (F.when(F.col("observed_port_out").isNull(), "missing")
             .when(F.col("expected_port_out").isNull(), "unexpected")
             .when(F.col("expected_port_out") != F.col("observed_port_out"), "different"))
    return expected.join(observed, ["device_id", "port_in"], "full").select(
        "device_id", "port_in", "expected_port_out", "observed_port_out", drift.alias("drift")).where("drift IS NOT NULL")


def repair_requests(state: DataFrame, rows: DataFrame, requests: DataFrame, newest: DataFrame) -> DataFrame:
    """The numbered requests that bring each device from its ``newest`` snapshot to its intended pairs.

    Ports that should be free are deleted first, one request each; one patch then sets every pair that is
    missing or leads elsewhere.  Devices absent from ``state`` are left alone: nothing says what else they
    should hold.  A device's requests are put together in one row, whose size its number of ports bounds.
    """
    known = newest.join(state.select("device_id"), "device_id", "left_semi")
    intended = replay_control(state, rows, requests).join(known.select("device_id"), "device_id", "left_semi")
    wrong = differing_pairs(intended.withColumnRenamed("port_out", "expected_port_out"), known)
    free = F.col("drift") == "unexpected"
    pair = F.struct("port_in", F.col("port_in").cast("string").alias(SOURCE),
                    F.col("expected_port_out").cast("string").alias(DESTINATION))
    devices = wrong.groupBy("device_id").agg(F.sort_array(F.collect_list(F.when(free, F.col("port_in")))).alias("free"),
                                             F.sort_array(F.collect_list(F.when(~free, pair))).alias("pairs"))

    def request(seq, method, pair_id, payload):
        return F.struct(seq.cast("int").alias("seq"), F.lit(method).alias("method"),
                        pair_id.cast("string").alias("pair_id"), payload.cast("string").alias("payload"))

    deletes = F.transform("free", lambda port, i: request(i + 1, "DELETE", port, F.lit(None)))
    patch = F.array(request(F.size("free") + 1, "PATCH", F.lit(None), render_payload(F.col("pairs"))))
    return devices.select("device_id", F.inline(F.concat(deletes, F.when(F.size("pairs") > 0, patch).otherwise(F.array()))))


def change_causes(changes: DataFrame, rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The plan or delete request behind each change between two snapshots of a device, if any.

    ``changes`` are those of :func:`lightpath.operators.history.cross_connect_changes`.  A cause lies after the
    earlier snapshot and not after the later one; the latest counts.  Every change looks up the last event
    that could have had its effect: a plan that set the same pair, a delete of its port, or of the whole device.
    """
    port, device = F.concat(F.lit("port "), F.col("port_in")), F.lit("device")

    def pair(port_out: str):
        return F.concat(port, F.lit(" to "), F.col(port_out))

    def cause(time: str, name: str, plan_id, request_id, requested_by):
        return F.struct(F.col(time).alias("at"), plan_id.cast("string").alias("plan_id"),
                        request_id.cast("bigint").alias("request_id"), F.lit(name).alias("cause"),
                        requested_by.cast("string").alias("requested_by"))

    nothing = F.lit(None)
    plans = planned_pairs(rows).select("device_id", pair("planned_port_out").alias("effect"), cause(
        "submitted_at", "plan", F.col("plan_id"), nothing, nothing).alias("event"))
    asked = requests.select("request_id", "device_id", "action", "requested_at", "requested_by",
                            text_to_int32(F.col("pair_id")).alias("port_in"))

    def deletes(action: str, effect):
        return asked.where(F.col("action") == action).select("device_id", effect.alias("effect"), cause(
            "requested_at", action, nothing, F.col("request_id"), F.col("requested_by")).alias("event"))

    events = plans.unionByName(deletes("delete_pair", port)).unionByName(deletes("delete_all", device)).where(
        "effect IS NOT NULL").withColumn("at", F.col("event.at"))
    change = F.struct("partition", "offset", "port_in", "change", "previous_time")
    effects = F.when(F.col("change") == "removed", F.array(port, device)).otherwise(F.array(pair("new_port_out")))
    lookups = changes.select("device_id", F.explode(effects).alias("effect"), change.alias("seen"),
                             F.col("snapshot_time").alias("at"))
    both = lookups.unionByName(events, allowMissingColumns=True)
    found = greatest_so_far(both, ["device_id", "effect"], "at", F.date_trunc("hour", "at"), "event").where("seen IS NOT NULL")
    return found.groupBy("device_id", "seen.partition", "seen.offset", "seen.port_in", "seen.change").agg(
        F.max(F.when(F.col("greatest.at") > F.col("seen.previous_time"), F.col("greatest"))).alias("c")).select(
        "partition", "offset", "port_in", "device_id", "change", F.coalesce("c.cause", F.lit("unexplained")).alias("cause"),
        F.coalesce("c.plan_id", F.col("c.request_id").cast("string")).alias("cause_id"), F.col("c.at").alias("caused_at"),
        "c.requested_by")
