"""JSON snapshot messages: ``{"profile": [...], "timestamp": <epoch seconds>}``.

Decoding parses each value once with ``from_json`` against a fixed message schema, which
gives null for a member of another type and keeps its neighbours.  Only a list that holds
something else than objects makes that reader give up the list; it is then read entry by
entry.  Wave shaper measurements are rounded to 32-bit floats, the precision the history
tables have always stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lightpath.functions.checked import finite, float32, text_to_double

OFS_ENTRY_TYPE = "STRUCT<port_in: INT, port_out: INT>"
WSS_ENTRY_TYPE = "STRUCT<frequency: DOUBLE, attenuation: DOUBLE, phase: DOUBLE, port_number: INT>"

# Members that nobody reads may hold numbers and nested lists of any length.
JSON_OPTIONS = {"maxNumLen": str(2**31 - 1), "maxNestingDepth": "100000", "allowSingleQuotes": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def value_text(value: Column) -> Column:
    """A binary record value as text, null unless it is valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _messages(text: Column, members: str) -> Column:
    """``text`` as a list of JSON objects with the given members.

    It is read as a list of itself and a null: text after the object makes the list invalid, or gives
    it other elements (see :func:`_is_single`).  The timestamp is read as text because producers send it both as
    a JSON number and as a quoted decimal.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"ARRAY<{members}>", JSON_OPTIONS)


def _is_single(messages: Column) -> Column:
    """Whether the text was one JSON value and nothing else."""
    return (F.size(messages) == 2) & F.get(messages, F.lit(1)).isNull()


def _snapshot_ts(message: Column) -> Column:
    return finite(text_to_double(F.trim(message["timestamp"])))


def _decode(value: Column, entry_type: str, finish: Callable[[Column], Column] | None = None) -> Column:
    """``struct<profile, snapshot_ts>``, both null unless the value is one JSON object."""
    def entries(text: Column) -> Column:
        """The list entry by entry; entries that are no objects are null."""
        listed = F.get(_messages(text, "STRUCT<profile: ARRAY<STRING>>"), F.lit(0))["profile"]
        return F.transform(listed, lambda e: F.when(e.startswith("{"), F.from_json(e, entry_type, JSON_OPTIONS)))

    def read(text: Column, messages: Column) -> Column:
        message = F.get(messages, F.lit(0))
        profile = F.coalesce(message["profile"], entries(text))
        if finish:
            profile = F.transform(profile, lambda e: F.when(e.isNotNull(), finish(e)))
        single = _is_single(messages)
        return F.struct(F.when(single, profile).alias("profile"), F.when(single, _snapshot_ts(message)).alias("snapshot_ts"))

    return once(value_text(value), lambda text: once(
        _messages(text, f"STRUCT<profile: ARRAY<{entry_type}>, timestamp: STRING>"), lambda messages: read(text, messages)))


def decode_ofs(value: Column) -> Column:
    """Binary value -> ``struct<profile, snapshot_ts>`` for a fiber switch snapshot."""
    return _decode(value, OFS_ENTRY_TYPE)


def decode_wss(value: Column, precision: str = "float") -> Column:
    """Binary value -> ``struct<profile, snapshot_ts>`` for a wave shaper snapshot.

    ``precision="float"`` rounds measurements to 32-bit floats (the stored
    precision); ``"double"`` keeps them as sent.
    """
    narrow = float32 if precision == "float" else finite
    return _decode(value, WSS_ENTRY_TYPE, lambda e: F.struct(
        *[narrow(e[name]).alias(name) for name in ("frequency", "attenuation", "phase")], e["port_number"].alias("port_number")))


def snapshot_ts_only(value: Column) -> Column:
    """Only the ``timestamp`` member in epoch seconds, without touching the profile."""
    return once(_messages(value_text(value), "STRUCT<timestamp: STRING>"),
                lambda messages: F.when(_is_single(messages), _snapshot_ts(F.get(messages, F.lit(0)))))


def profile_status(value: Column) -> Column:
    """Why a record carries no usable profile, or null when it does.

    Reasons in order: null_value, bad_utf8, not_json, no_profile,
    null_profile, not_list, empty_profile.
    """
    def listed(text: Column) -> Column:
        size = F.size(F.get(_messages(text, "STRUCT<profile: ARRAY<STRING>>"), F.lit(0))["profile"])
        return once(size, lambda n: F.when(n.isNull() | (n < 0), F.lit("not_list")).when(n == 0, F.lit("empty_profile")))

    def reason(text: Column, messages: Column) -> Column:
        members = F.get(messages, F.lit(0))
        return (F.when(messages.isNull() | ~_is_single(messages) | members.isNull(), F.lit("not_json"))
                .when(~F.map_contains_key(members, F.lit("profile")), F.lit("no_profile"))
                .when(members["profile"].isNull(), F.lit("null_profile"))
                .otherwise(listed(text)))

    text = value.cast("string")
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("null_value"))
            .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
            .otherwise(once(_messages(text, "MAP<STRING, STRING>"), lambda messages: reason(text, messages))))


def encode_snapshot(profile: Column, epoch_seconds: Column) -> Column:
    """``{"profile": ..., "timestamp": ...}`` as UTF-8 JSON bytes; a null profile stays ``null``."""
    doc = F.struct(profile.alias("profile"), epoch_seconds.alias("timestamp"))
    return F.to_json(doc, {"ignoreNullFields": "false"}).cast("binary")
