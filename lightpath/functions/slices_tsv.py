"""Wave shaper responses: headerless tab-separated lines ``frequency attenuation phase port``.

The parse is a chain of array expressions evaluated inside one row, so a
body of thousands of lines never leaves its task and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lightpath.functions.checked import int32

# Characters Python's str.strip() removes: ASCII white space, the information
# separators and the Unicode space characters.
_SPACE = r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

SLICE_TYPE = "STRUCT<frequency: DOUBLE, attenuation: DOUBLE, phase: DOUBLE, port_number: INT>"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing white space the way Python's ``strip()`` does."""
    return F.regexp_replace(text, rf"^{_SPACE}+|{_SPACE}+$", "")


_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A field holding a number, optionally padded with white space and wholly in double quotes.
_NUMBER_FIELD = rf'^(?:\s*{_NUM}\s*|"\s*{_NUM}\s*")$'
_INTEGER_FIELD = r'^(?:\s*[+-]?[0-9]+\s*|"\s*[+-]?[0-9]+\s*")$'


def _bare(field: Column) -> Column:
    return F.trim(F.regexp_replace(field, "\"", ""), F.lit(" \t\x0b\x0c"))


def _number(field: Column) -> Column:
    return F.when(field.rlike(_NUMBER_FIELD), _bare(field).try_cast("double"))


def _integer(field: Column) -> Column:
    return int32(F.when(field.rlike(_INTEGER_FIELD), _bare(field).try_cast("bigint")))


def slice_candidates(body: Column) -> Column:
    """Body -> converted four-field lines as ``array<slice>`` (a field that does not
    convert is null), in line order.

    Lines split at ``\\n``, ``\\r\\n`` or ``\\r``; fields at tabs; a field wholly in
    double quotes loses them.  A null body counts as empty.
    """
    text = strip_text(F.coalesce(body, F.lit("")))
    lines = F.split(text, r"\r\n|\r|\n")
    four = F.filter(F.transform(lines, lambda line: F.split(line, "\t")), lambda f: F.size(f) == 4)
    return F.transform(
        four,
        lambda f: F.struct(_number(f[0]).alias("frequency"), _number(f[1]).alias("attenuation"),
                           _number(f[2]).alias("phase"), _integer(f[3]).alias("port_number")),
    )


def finish_slices(candidates: Column) -> Column:
    """Converted lines -> ``struct<parsed BOOLEAN, profile ARRAY<slice>>``.

    When any four-field line failed to convert the body is unparsed and the
    profile null; otherwise the profile lists the slices routed to a port
    above 0.  Give it a column holding :func:`slice_candidates`, so that the
    conversion runs once per body.
    """
    ok = F.forall(
        candidates,
        lambda s: s["frequency"].isNotNull() & s["attenuation"].isNotNull()
        & s["phase"].isNotNull() & s["port_number"].isNotNull(),
    )
    active = F.filter(candidates, lambda s: s["port_number"] > 0)
    return F.struct(ok.alias("parsed"), F.when(ok, active).alias("profile"))


def parse_slices(df, body: str, out: str):
    """Add column ``out`` = ``struct<parsed, profile>`` parsed from column ``body`` of ``df``.

    The conversion is materialised as a column of its own first, so the
    checks that read it twice do not repeat it.
    """
    staged = df.withColumn("_slice_candidates", slice_candidates(F.col(body)))
    return staged.withColumn(out, finish_slices(F.col("_slice_candidates"))).drop("_slice_candidates")
