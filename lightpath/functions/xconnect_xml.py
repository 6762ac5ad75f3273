"""Fiber switch cross-connect XML: reading device responses, writing plan payloads.

Reading needs namespace-aware XML: a pair counts only when its element is in
the namespace the device is configured for, whatever prefix binds it.
Spark's ``from_xml`` and ``xpath`` drop or ignore namespaces, so the read is
a vectorised pandas UDF around the standard library's expat parser; Spark
still distributes the rows, and the UDF receives Arrow batches.  Writing a
payload is plain string building in Spark.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = re.compile(r"[+-]?[0-9]+")
_INT32 = range(-(2**31), 2**31)


def _port(element) -> int | None:
    if element is None or element.text is None:
        return None
    text = element.text.strip()
    if not _INT.fullmatch(text):
        return None
    digits = text.lstrip("+-0") or "0"
    if len(digits) > 10:  # far beyond 32 bits, and int() refuses very long texts
        return None
    value = -int(digits) if text[0] == "-" else int(digits)
    return value if value in _INT32 else None


def read_pairs(body: str | None, namespace: str) -> tuple[bool, list[int] | None, list[int] | None]:
    """Parse one response body into (parsed, ingress ports, egress ports).

    The pairs are the root's direct children ``{namespace}pair``; each needs
    an ``ingress`` and an ``egress`` child in the same namespace (the first of
    each counts) holding a 32-bit decimal integer.  Malformed XML, or any
    pair breaking that rule, gives ``(False, None, None)``.
    """
    if body is None:
        return False, None, None
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, ValueError):
        return False, None, None
    ingress, egress = [], []
    for pair in root.findall(f"{{{namespace}}}pair"):
        port_in = _port(pair.find(f"{{{namespace}}}ingress"))
        port_out = _port(pair.find(f"{{{namespace}}}egress"))
        if port_in is None or port_out is None:
            return False, None, None
        ingress.append(port_in)
        egress.append(port_out)
    return True, ingress, egress


_PAIRS_TYPE = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("port_in", T.ArrayType(T.IntegerType())),
    T.StructField("port_out", T.ArrayType(T.IntegerType())),
])


@F.pandas_udf(_PAIRS_TYPE)
def _read_pairs_batch(body: pd.Series, namespace: pd.Series) -> pd.DataFrame:
    rows = [read_pairs(b, n) for b, n in zip(body, namespace)]
    return pd.DataFrame(rows, columns=["parsed", "port_in", "port_out"])


def parse_cross_connects(body: Column, namespace: Column) -> Column:
    """Body and namespace -> ``struct<parsed BOOLEAN, profile ARRAY<struct<port_in, port_out>>>``."""
    raw = _read_pairs_batch(body, namespace)
    profile = F.zip_with(
        raw["port_in"], raw["port_out"],
        lambda i, o: F.struct(i.alias("port_in"), o.alias("port_out")),
    )
    return F.struct(raw["parsed"].alias("parsed"), profile.alias("profile"))


def escape_text(value: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for XML character data."""
    return F.replace(F.replace(F.replace(value, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def render_payload(pairs: Column) -> Column:
    """An array of ``struct<source_port, destination_port>`` as one ``<cross-connects>`` document.

    No declaration, namespace or white space is added, and values are not
    trimmed or checked as numbers.
    """
    items = F.transform(
        pairs,
        lambda p: F.concat(
            F.lit("<pair><ingress>"), escape_text(p["source_port"]),
            F.lit("</ingress><egress>"), escape_text(p["destination_port"]),
            F.lit("</egress></pair>"),
        ),
    )
    return F.concat(F.lit("<cross-connects>"), F.array_join(items, ""), F.lit("</cross-connects>"))
