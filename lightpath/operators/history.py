"""Snapshot history: current and point-in-time state, changes, runs and conflicts.

A snapshot is a device's full state at ``snapshot_ts``; snapshots of a device
are ordered by ``(snapshot_ts, partition, offset)``.  Only snapshots with a
device, a time and a profile take part (an empty profile is a real, empty
state).

Design:
* the newest snapshot per device is a ``max_by`` aggregate, combined map-side,
  so the shuffle carries one candidate per device per task;
* consecutive snapshots are linked on their keys alone, with the bucketed
  neighbour search of :mod:`lightpath.operators.ordering`; profiles then meet
  their neighbour through joins keyed by ``(partition, offset, port)``, which
  spread evenly even when one device dominates;
* per-snapshot work (deduplicating pairs, smallest partner per port) runs as
  array expressions inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lightpath.functions.checked import epoch_to_timestamp
from lightpath.functions.snapshot_json import once
from lightpath.operators.ordering import hour_bucket, with_neighbours

ORDER = ["snapshot_ts", "partition", "offset"]


def usable(snapshots: DataFrame) -> DataFrame:
    """Snapshots with a device, a time and a (possibly empty) profile."""
    return snapshots.where(F.col("device_id").isNotNull() & F.col("snapshot_ts").isNotNull()
                           & F.col("profile").isNotNull())


def ofs_pairs(profile: Column) -> Column:
    """Distinct ``(port_in, port_out)`` elements with both ports present."""
    return F.array_distinct(F.filter(profile, lambda e: e["port_in"].isNotNull() & e["port_out"].isNotNull()))


def wss_routed(profile: Column) -> Column:
    """Distinct slices routed to a port above 0 with a frequency."""
    return F.array_distinct(F.filter(profile, lambda e: (e["port_number"] > 0) & e["frequency"].isNotNull()))


def latest_snapshot(snapshots: DataFrame, at_epoch: float | None = None) -> DataFrame:
    """Per device, its newest usable snapshot (at or before ``at_epoch`` when given).

    Columns: ``device_id, snapshot_ts, partition, offset, profile``.
    """
    s = usable(snapshots)
    if at_epoch is not None:
        s = s.where(F.col("snapshot_ts") <= F.lit(at_epoch))
    newest = F.max_by(F.struct(*ORDER, "profile"), F.struct(*ORDER))
    return s.groupBy("device_id").agg(newest.alias("w")).select("device_id", "w.*")


def state_pairs(latest: DataFrame) -> DataFrame:
    """Cross-connect rows of per-device fiber switch snapshots: ``device_id, port_in, port_out, snapshot_time``."""
    return latest.select(
        "device_id", F.explode(ofs_pairs(F.col("profile"))).alias("e"),
        epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_time"),
    ).select("device_id", "e.port_in", "e.port_out", "snapshot_time")


def routed_slices(latest: DataFrame) -> DataFrame:
    """Active slice rows of per-device wave shaper snapshots."""
    return latest.select(
        "device_id", F.explode(wss_routed(F.col("profile"))).alias("e"),
        epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_time"),
    ).select("device_id", "e.frequency", "e.attenuation", "e.phase", "e.port_number", "snapshot_time")


def snapshot_sequence(snapshots: DataFrame, carry: list[str] | None = None, rank: bool = False) -> DataFrame:
    """Keys of usable snapshots with ``prev`` / ``next`` (and ``rank``) within the device."""
    carry = list(carry or [])
    keys = usable(snapshots).select("device_id", *ORDER, *carry)
    return with_neighbours(keys, ["device_id"], ORDER, hour_bucket(F.col("snapshot_ts")),
                           carry=carry, rank=rank)


def smallest_per_key(profile: Column, key: str, value: str, keep) -> Column:
    """Sorted ``struct<k, v>`` entries of kept elements, ordered by (k, v)."""
    return F.array_sort(F.transform(F.filter(profile, keep), lambda e: F.struct(e[key].alias("k"), e[value].alias("v"))))


def first_of_each_key(sorted_col: str) -> Column:
    """From a (k, v)-sorted array column, the first entry of every key: the smallest value."""
    arr = F.col(sorted_col)
    return F.filter(arr, lambda x, i: (i == 0) | (F.get(arr, i - 1)["k"] != x["k"]))


def differing_keys(old: Column, new: Column) -> Column:
    """``struct<k, old, new>`` for every key whose value differs between two ``struct<k array, v array>`` maps.

    Both are sorted into one list, where the two entries of a key stand side by side.
    """
    def entries(m: Column, later: bool) -> Column:
        return F.zip_with(m["k"], m["v"], lambda k, v: F.struct(k.alias("k"), F.lit(later).alias("later"), v.alias("v")))

    def compare(both: Column) -> Column:
        def entry(e: Column, i: Column) -> Column:
            before, after = F.get(both, i - 1), F.get(both, i + 1)
            new_value = F.when(e["later"], e["v"]).when(after["k"] == e["k"], after["v"])
            differs = F.when(e["later"], ~before["k"].eqNullSafe(e["k"])).otherwise(~new_value.eqNullSafe(e["v"]))
            return F.struct(e["k"].alias("k"), F.when(~e["later"], e["v"]).alias("old"), new_value.alias("new"),
                            differs.alias("differs"))
        return F.filter(F.transform(both, entry), lambda e: e["differs"])

    return once(F.sort_array(F.concat(entries(old, False), entries(new, True))), compare)


def consecutive_changes(snapshots: DataFrame, key: str, value: str, keep) -> DataFrame:
    """Compare each usable snapshot's ``key -> smallest value`` map with the previous one.

    Returns ``partition, offset, device_id, k, old, new, snapshot_ts, previous_ts`` for
    keys whose value differs (``old`` null: added; ``new`` null: removed), keyed by
    the later snapshot.  A device's first snapshot gives no rows.

    Repeated deliveries may still be among the ``snapshots``.  They are removed when each is reduced to its
    map, held as two plain arrays, which take a fraction of the memory of a list of entries.  The map travels
    with the neighbour search, so each snapshot is compared with its predecessor in its own row.
    """
    maps = (snapshots
            .select("partition", "offset", "device_id", "snapshot_ts",
                    smallest_per_key(F.col("profile"), key, value, keep).alias("_sorted"))
            .select("partition", "offset", "device_id", "snapshot_ts", first_of_each_key("_sorted").alias("_first"))
            .select("partition", "offset", "device_id", "snapshot_ts", F.when(F.col("_first").isNotNull(), F.struct(
                F.col("_first.k").alias("k"), F.col("_first.v").alias("v"))).alias("profile"))
            .dropDuplicates(["partition", "offset"]))
    seq = with_neighbours(usable(maps), ["device_id"], ORDER, hour_bucket(F.col("snapshot_ts")), carry=["profile"], next_=False)
    changed = seq.where(F.col("prev").isNotNull() & (F.col("prev.profile") != F.col("profile")))
    return changed.select(
        "partition", "offset", "device_id", "snapshot_ts", F.col("prev.snapshot_ts").alias("previous_ts"),
        F.inline(differing_keys(F.col("prev.profile"), F.col("profile")))).drop("differs")


def cross_connect_changes(snapshots: DataFrame) -> DataFrame:
    """Added, removed and re-routed cross-connects between consecutive fiber switch snapshots."""
    ch = consecutive_changes(
        snapshots, "port_in", "port_out", lambda e: e["port_in"].isNotNull() & e["port_out"].isNotNull())
    kind = (F.when(F.col("old").isNull(), F.lit("added"))
            .when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    return ch.select("partition", "offset", F.col("k").alias("port_in"), "device_id", kind.alias("change"),
                     F.col("old").alias("old_port_out"), F.col("new").alias("new_port_out"),
                     epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_time"),
                     epoch_to_timestamp(F.col("previous_ts")).alias("previous_time"))


def wss_slice_changes(snapshots: DataFrame) -> DataFrame:
    """Slices switched on, off or moved to another port between consecutive wave shaper snapshots."""
    ch = consecutive_changes(
        snapshots, "frequency", "port_number", lambda e: (e["port_number"] > 0) & e["frequency"].isNotNull())
    return ch.select("partition", "offset", F.col("k").alias("frequency"), "device_id",
                     F.col("old").alias("old_port"), F.col("new").alias("new_port"),
                     epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_time"))


def churn_per_hour(changes: DataFrame) -> DataFrame:
    """Hourly added / removed / changed counts per device from change rows."""
    return changes.groupBy("device_id", F.date_trunc("hour", "snapshot_time").alias("hour")).agg(
        F.count(F.when(F.col("change") == "added", 1)).alias("added"),
        F.count(F.when(F.col("change") == "removed", 1)).alias("removed"),
        F.count(F.when(F.col("change") == "changed", 1)).alias("changed"),
    )


def changed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots that are their device's first or whose pair set differs from the previous one.

    Sets are compared by a SHA-256 digest of their sorted contents, so only
    digests travel through the sequence step.
    """
    sets = usable(snapshots).select(
        "device_id", *ORDER, F.array_sort(ofs_pairs(F.col("profile"))).alias("s"))
    digests = sets.select("device_id", *ORDER, F.size("s").alias("pairs"),
                          F.sha2(F.to_json("s"), 256).alias("digest"))
    seq = with_neighbours(digests, ["device_id"], ORDER, hour_bucket(F.col("snapshot_ts")),
                          carry=["digest"], next_=False)
    return seq.where(F.col("prev").isNull() | (F.col("prev.digest") != F.col("digest"))).select(
        "partition", "offset", "device_id",
        epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_time"), F.col("pairs").cast("int").alias("pairs"))


def item_runs(lists: DataFrame, order: list[str], bucket: Column, fields: list[str]) -> DataFrame:
    """Maximal runs of a device's consecutive rows that all list an item.

    ``lists`` is ``device_id``, the ``order`` columns and ``items``, whose entries have the non-null ``fields``.
    Returns ``device_id``, the fields, ``first`` and ``last`` (the order columns at both ends) and ``length``.

    A run starts where the item is missing from the previous row and ends where it is
    missing from the next.  Neighbouring lists are compared inside the row, so only
    starts and ends are exploded; the event after a start is always the end of its run.
    """
    seq = with_neighbours(lists, ["device_id"], order, bucket, carry=["items"], rank=True)

    def missing_from(neighbour: str, kind: int) -> Column:
        items = F.when(F.col(neighbour).isNull(), F.col("items")).otherwise(F.array_except("items", f"{neighbour}.items"))
        return F.transform(items, lambda e: F.struct(F.lit(kind).alias("kind"), *[e[f].alias(f) for f in fields]))

    events = seq.select("device_id", "rank", F.struct(*order).alias("at"),
                        F.explode(F.concat(missing_from("prev", 0), missing_from("next", 1))).alias("e"),
                        ).select("device_id", "rank", "at", "e.*")
    runs = with_neighbours(events, ["device_id", *fields], ["rank", "kind"], F.shiftright("rank", 10),
                           carry=["at"], prev=False).where("kind = 0")
    return runs.select("device_id", *fields, F.col("at").alias("first"), F.col("next.at").alias("last"),
                       (F.col("next.rank") - F.col("rank") + 1).cast("bigint").alias("length"))


def cross_connect_intervals(snapshots: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots of a device that all list a cross-connect."""
    lists = usable(snapshots).select("device_id", *ORDER, ofs_pairs(F.col("profile")).alias("items"))
    runs = item_runs(lists, ORDER, hour_bucket(F.col("snapshot_ts")), ["port_in", "port_out"])
    return runs.select("device_id", "port_in", "port_out",
                       epoch_to_timestamp(F.col("first.snapshot_ts")).alias("first_seen"),
                       epoch_to_timestamp(F.col("last.snapshot_ts")).alias("last_seen"),
                       F.col("length").alias("snapshots"))


def channel_history(slices: DataFrame) -> DataFrame:
    """Runs of consecutive polls of a wave shaper that show the same optical channel.

    ``slices`` is ``poll_id, device_id, polled_at, slices``, one row per answered poll, blocked slices included.
    A channel is a maximal run of slices, in order of frequency, that lead to one port above 0.
    A frequency listed repeatedly counts with its smallest such port.
    """
    blocked = 2**31 - 1  # sorts after every port, so that an open port wins
    ports = F.array_sort(F.transform("slices", lambda s: F.struct(
        s["frequency"].alias("k"), F.when(s["port_number"] > 0, s["port_number"]).otherwise(blocked).alias("v"))))
    order = ["polled_at", "poll_id"]
    spectrum = slices.select("device_id", *order, ports.alias("_sorted")).select(
        "device_id", *order, first_of_each_key("_sorted").alias("_ports"))
    listed = F.col("_ports")

    def edges(step: int) -> Column:
        """Slices whose neighbour, one ``step`` away, leads elsewhere or does not exist."""
        def beside(i: Column) -> Column:
            return F.get(listed, i + step)["v"]
        return F.filter(listed, lambda s, i: (s["v"] != blocked) & ~beside(i).eqNullSafe(s["v"]))

    channels = F.zip_with(edges(-1), edges(1), lambda low, high: F.struct(
        low["v"].alias("port_number"), low["k"].alias("low_frequency"), high["k"].alias("high_frequency")))
    runs = item_runs(spectrum.select("device_id", *order, channels.alias("items")), order, F.date_trunc("hour", "polled_at"),
                     ["port_number", "low_frequency", "high_frequency"])
    return runs.select(F.col("first.poll_id").alias("first_poll_id"), "low_frequency", "high_frequency", "device_id",
                       "port_number", F.col("first.polled_at").alias("first_seen"), F.col("last.polled_at").alias("last_seen"),
                       F.col("length").alias("polls"))


HOUR_MICROS = 3_600_000_000


def cross_connect_usage(snapshots: DataFrame, sites: DataFrame) -> DataFrame:
    """Observed and connected seconds per hour, for every device, every site and the whole fleet.

    A snapshot holds until the next one of its device.  ``connected_s`` counts each held second once per
    cross-connect.  Times are summed as whole microseconds, so the three levels agree exactly.
    ``sites`` is ``(device_id, site)``.
    """
    sized = usable(snapshots).select("device_id", F.unix_micros(epoch_to_timestamp(F.col("snapshot_ts"))).alias("t"),
                                     "partition", "offset", F.size(ofs_pairs(F.col("profile"))).alias("pairs")).where("t IS NOT NULL")
    hour_start = F.col("t") - F.pmod(F.col("t"), F.lit(HOUR_MICROS))
    held = with_neighbours(sized, ["device_id"], ["t", "partition", "offset"], hour_start, prev=False).where(
        F.col("next.t") > F.col("t")).withColumn("until", F.col("next.t"))
    parts = held.select("device_id", "t", "until", "pairs",
                        F.explode(F.sequence(hour_start, F.col("until") - 1, F.lit(HOUR_MICROS))).alias("hour"))
    micros = F.least("until", F.col("hour") + HOUR_MICROS) - F.greatest("t", "hour")
    hourly = parts.groupBy("device_id", "hour").agg(F.sum(micros).alias("observed"), F.sum(micros * F.col("pairs")).alias("connected"))

    def level(name: str, site: Column, device: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), site.cast("string").alias("site"), device.cast("bigint").alias("device"))

    nothing = F.lit(None)
    levels = F.array(level("device", F.col("site"), F.col("device_id")), level("site", F.col("site"), nothing),
                     level("fleet", nothing, nothing))
    return hourly.join(sites, "device_id", "left").select("hour", "observed", "connected", F.inline(levels)).groupBy(
        "level", "site", "device", "hour").agg(F.sum("observed").alias("observed"), F.sum("connected").alias("connected")).select(
        "level", "site", F.col("device").alias("device_id"), F.timestamp_micros("hour").alias("hour"),
        (F.col("observed") / 1e6).alias("observed_s"), (F.col("connected") / 1e6).alias("connected_s"))


def partner_counts(pairs: str, port: str) -> Column:
    """``struct<port, partners>`` for every ``port`` that the distinct ``pairs`` list with two or more partners."""
    def starts(ports: Column) -> Column:
        """Where each port's run begins in the sorted list."""
        places = F.transform(ports, lambda p, i: F.struct(p.alias("port"), i.alias("at")))
        return F.filter(places, lambda s: (s["at"] == 0) | (F.get(ports, s["at"] - 1) != s["port"]))

    def counts(ports: Column, runs: Column) -> Column:
        return F.transform(runs, lambda s, i: F.struct(
            s["port"].alias("port"), (F.coalesce(F.get(runs, i + 1)["at"], F.size(ports)) - s["at"]).alias("partners")))

    ports = F.array_sort(F.transform(pairs, lambda e: e[port]))
    return F.filter(once(ports, lambda p: once(starts(p), lambda runs: counts(p, runs))), lambda c: c["partners"] >= 2)


def profile_conflicts(snapshots: DataFrame) -> DataFrame:
    """Ports listed with two or more different partners inside one fiber switch snapshot.

    Conflicts are found inside the row, so repeated deliveries may still be among the ``snapshots``:
    they are removed afterwards, when a row holds its few conflicts and no profile.
    """
    def conflicts(kind: str, port: str) -> Column:
        return F.transform(partner_counts("_pairs", port), lambda c: F.struct(
            F.lit(kind).alias("kind"), c["port"].alias("port"), c["partners"].alias("partners")))

    pairs = snapshots.select("partition", "offset", "device_id", ofs_pairs(F.col("profile")).alias("_pairs"))
    found = pairs.select("partition", "offset", "device_id", F.concat(
        conflicts("ingress", "port_in"), conflicts("egress", "port_out")).alias("conflicts"))
    return found.dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "device_id", F.inline("conflicts")).select(
        "partition", "offset", "kind", "port", "device_id", "partners")
