"""Captured device polls -> parsed profiles -> outcomes -> snapshot messages and history rows.

A poll is ``(poll_id, device_id, device_type, polled_at, http_status, body)``;
a null status means the device was unreachable.  Device type ``'ofs'``
answers in namespaced XML, every other type in tab-separated slices.

Bodies are parsed in the task that scanned them; repeated captures of a
poll are removed afterwards by their id, so profiles are shuffled only where a job uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.functions.checked import float32, timestamp_to_epoch
from lightpath.functions.slices_tsv import finish_slices, parse_slices, slice_candidates
from lightpath.functions.snapshot_json import encode_snapshot
from lightpath.functions.xconnect_xml import parse_cross_connects
from lightpath.operators.ordering import with_neighbours
from lightpath.sources.topics import OFS_TOPIC, WSS_TOPIC

# Namespace a fiber switch answers in when the inventory names none.
DEFAULT_NAMESPACE = "urn:example:optical-switch"

OFS_PROFILE_TYPE = "array<struct<port_in:int,port_out:int>>"
WSS_PROFILE_TYPE = "array<struct<frequency:double,attenuation:double,phase:double,port_number:int>>"

def _is_ofs():
    return F.col("device_type") == F.lit("ofs")


def _with_namespace(polls: DataFrame, namespaces: DataFrame, default_ns: str) -> DataFrame:
    """Attach each device's configured namespace (``namespaces``: device_id, xml_namespace)."""
    return polls.join(namespaces, "device_id", "left").withColumn(
        "namespace", F.coalesce(F.col("xml_namespace"), F.lit(default_ns))).drop("xml_namespace")


def _xml_wanted():
    return _is_ofs() & F.col("http_status").isNotNull() & (F.col("http_status") < 400) \
        & F.col("body").isNotNull() & (F.col("body") != "")


def ofs_profiles(polls: DataFrame, namespaces: DataFrame, default_ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Cross-connect pairs of every answered fiber switch poll with a body.

    Columns ``poll_id, device_id, parsed, profile``; one row per poll.
    """
    wanted = polls.where(_xml_wanted()).select("poll_id", "device_id", "body")
    parsed = _with_namespace(wanted, namespaces, default_ns).select(
        "poll_id", "device_id", parse_cross_connects(F.col("body"), F.col("namespace")).alias("x"))
    return parsed.select("poll_id", "device_id", "x.parsed", "x.profile").dropDuplicates(["poll_id"])


def wss_profiles(polls: DataFrame) -> DataFrame:
    """Active slices of every wave shaper poll answered with status 200; one row per poll."""
    wanted = polls.where(~_is_ofs() & (F.col("http_status") == 200)).select("poll_id", "device_id", "body")
    return parse_slices(wanted, "body", "x").select("poll_id", "device_id", "x.parsed", "x.profile").dropDuplicates(["poll_id"])


def wss_spectra(polls: DataFrame) -> DataFrame:
    """All slices, blocked ones too, of each wave shaper poll that was answered in full.

    Columns ``poll_id, device_id, polled_at, slices``; one row per poll.
    """
    # The generator keeps the optimizer from repeating the parse in the filter below.
    wanted = polls.where(~_is_ofs() & (F.col("http_status") == 200)).select(
        "poll_id", "device_id", "polled_at", F.inline(F.array(F.struct(slice_candidates(F.col("body")).alias("slices")))))
    return wanted.where(finish_slices(F.col("slices"))["parsed"]).dropDuplicates(["poll_id"])


def outcomes(polls: DataFrame, namespaces: DataFrame, default_ns: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Classify each poll and give the profile its device would publish.

    ``outcome`` is one of ok, unreachable, http_error, empty_body, malformed.
    Columns: ``poll_id, device_id, device_type, polled_at, outcome, ofs_profile, wss_profile``.
    Only bodies that need it are parsed: the XML reader gets null for others.
    """
    base = polls.select("poll_id", "device_id", "device_type", "polled_at", "http_status", "body")
    with_ns = _with_namespace(base, namespaces, default_ns)
    status = F.col("http_status")
    tsv = parse_slices(with_ns.withColumn("tsv", F.when(~_is_ofs() & (status == 200), F.col("body"))), "tsv", "t")
    parsed = tsv.select(
        "poll_id", "device_id", "device_type", "polled_at", "http_status", "t",
        (F.col("body").isNull() | (F.col("body") == "")).alias("no_body"),
        parse_cross_connects(F.when(_xml_wanted(), F.col("body")), F.col("namespace")).alias("x"),
    )
    empty_ofs = F.array().cast(OFS_PROFILE_TYPE)
    empty_wss = F.array().cast(WSS_PROFILE_TYPE)
    ofs_outcome = (F.when(status.isNull(), "unreachable")
                   .when(status.between(400, 599), "http_error")
                   .when(F.col("no_body"), "empty_body")
                   .when(F.col("x.parsed"), "ok").otherwise("malformed"))
    wss_outcome = (F.when(status.isNull(), "unreachable")
                   .when(status != 200, "http_error")
                   .when(F.col("t.parsed"), "ok").otherwise("malformed"))
    outcome = F.when(_is_ofs(), ofs_outcome).otherwise(wss_outcome)
    ofs_profile = F.when(_is_ofs(), F.when(status.isNull() | status.between(400, 599), empty_ofs)
                         .when(F.col("x.parsed") & ~F.col("no_body"), F.col("x.profile")))
    wss_profile = F.when(~_is_ofs(), F.when(status.isNull(), empty_wss)
                         .when((status == 200) & F.col("t.parsed"), F.col("t.profile")))
    return parsed.select(
        "poll_id", "device_id", "device_type", "polled_at",
        outcome.alias("outcome"), ofs_profile.alias("ofs_profile"), wss_profile.alias("wss_profile"),
    ).dropDuplicates(["poll_id"])


def outcome_summary(outcome_rows: DataFrame) -> DataFrame:
    """Polls per device, UTC hour and outcome."""
    return outcome_rows.groupBy("device_id", F.date_trunc("hour", "polled_at").alias("hour"), "outcome").agg(
        F.count(F.lit(1)).alias("polls"))


def outages(outcome_rows: DataFrame) -> DataFrame:
    """Runs of consecutive failed polls per device, with the poll that ended each.

    Only the first and last poll of a run are kept after the neighbour search; the event
    after a first poll is always the last one of its run.
    """
    order = ["polled_at", "poll_id"]
    rows = outcome_rows.select("device_id", *order, (F.col("outcome") != "ok").alias("failed"))
    seq = with_neighbours(rows, ["device_id"], order, F.date_trunc("day", "polled_at"), carry=["failed"], rank=True)
    edges = F.array_compact(F.array(F.when(~F.coalesce("prev.failed", F.lit(False)), 0),
                                    F.when(~F.coalesce("next.failed", F.lit(False)), 1)))
    events = seq.where("failed").select("device_id", "rank", "poll_id", "polled_at",
                                        F.col("next.polled_at").alias("following"), F.explode(edges).alias("kind"))
    runs = with_neighbours(events, ["device_id"], ["rank", "kind"], F.shiftright("rank", 10),
                           carry=["following"], prev=False).where("kind = 0")
    return runs.select(F.col("poll_id").alias("first_poll_id"), "device_id", F.col("polled_at").alias("down_since"),
                       F.col("next.following").alias("recovered_at"),
                       (F.col("next.rank") - F.col("rank") + 1).cast("bigint").alias("failed_polls"))


def snapshot_messages(outcome_rows: DataFrame) -> DataFrame:
    """One broker record per publishable poll: ``poll_id, topic, key, value``.

    Malformed polls are not published.  The value is ``{"profile", "timestamp"}``
    with the poll time in epoch seconds, exact to the microsecond; a null
    profile is written as JSON null.
    """
    ok = outcome_rows.where(F.col("outcome") != "malformed")
    epoch = timestamp_to_epoch(F.col("polled_at")).cast("decimal(18,6)")
    value = F.when(_is_ofs(), encode_snapshot(F.col("ofs_profile"), epoch)).otherwise(
        encode_snapshot(F.col("wss_profile"), epoch))
    return ok.select(
        "poll_id",
        F.when(_is_ofs(), F.lit(OFS_TOPIC)).otherwise(F.lit(WSS_TOPIC)).alias("topic"),
        F.col("device_id").cast("string").cast("binary").alias("key"),
        value.alias("value"),
    )


def malformed_polls(outcome_rows: DataFrame) -> DataFrame:
    """Polls held back from publishing because their body could not be read."""
    return outcome_rows.where(F.col("outcome") == "malformed").select(
        "poll_id", "device_id", "device_type", "polled_at")


def backfill_rows(outcome_rows: DataFrame) -> DataFrame:
    """History rows from the profiles of successful polls, one per profile entry.

    Fiber switch entries give ``flow='ofs'`` with ``port1, port2``; wave shaper
    entries give ``flow='wss'`` with measurements rounded to 32-bit floats.
    """
    ok = outcome_rows.where(F.col("outcome") == "ok")
    ofs = ok.where(_is_ofs()).select("poll_id", "device_id", F.posexplode("ofs_profile").alias("pos", "e")).select(
        "poll_id", "pos", F.lit("ofs").alias("flow"), "device_id",
        F.col("e.port_in").alias("port1"), F.col("e.port_out").alias("port2"),
        F.lit(None).cast("double").alias("frequency"), F.lit(None).cast("double").alias("attenuation"),
        F.lit(None).cast("double").alias("phase"), F.lit(None).cast("int").alias("port_number"))
    wss = ok.where(~_is_ofs()).select("poll_id", "device_id", F.posexplode("wss_profile").alias("pos", "e")).select(
        "poll_id", "pos", F.lit("wss").alias("flow"), "device_id",
        F.lit(None).cast("int").alias("port1"), F.lit(None).cast("int").alias("port2"),
        float32(F.col("e.frequency")).alias("frequency"), float32(F.col("e.attenuation")).alias("attenuation"),
        float32(F.col("e.phase")).alias("phase"), F.col("e.port_number").alias("port_number"))
    return ofs.unionByName(wss)


def last_seen(devices: DataFrame, outcome_rows: DataFrame, record_devices: DataFrame) -> DataFrame:
    """Per inventoried device: polls, last poll and its outcome, last success, last published record.

    ``record_devices``: ``device_id, timestamp`` of snapshot records.  All
    per-device figures are aggregates that combine map-side, so a device with
    most of the polls still sends one partial row per task.
    """
    order = F.struct("polled_at", "poll_id")
    per_poll = outcome_rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.max("polled_at").alias("last_poll"),
        F.max_by("outcome", order).alias("last_outcome"),
        F.max(F.when(F.col("outcome") == "ok", F.col("polled_at"))).alias("last_ok"),
    )
    per_record = record_devices.groupBy("device_id").agg(F.max("timestamp").alias("last_record"))
    return devices.select("device_id", "device_type").join(per_poll, "device_id", "left").join(
        per_record, "device_id", "left").select(
        "device_id", "device_type", F.coalesce("polls", F.lit(0)).cast("bigint").alias("polls"),
        "last_poll", "last_outcome", "last_ok", "last_record")
