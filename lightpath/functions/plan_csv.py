"""Connection plan CSV text held in one column: header lookup and row splitting.

Each plan file is one row with its whole text, so splitting it into lines and
fields is done with array expressions inside that row, without a shuffle.
Fields follow the usual CSV rules: comma separated, optionally double-quoted,
with a doubled quote inside a quoted field standing for one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, quoted or bare, after its comma; the line gets a leading comma for its first field.
# The possessive quantifiers keep long quoted fields off the call stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def data_lines(content: Column) -> Column:
    """Non-blank lines of the text (``\\n`` or ``\\r\\n`` endings), header included."""
    return F.filter(F.split(content, r"\r?\n"), lambda line: line != F.lit(""))


def split_fields(line: Column) -> Column:
    """One CSV line -> array of field texts, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def column_index(header: Column, name: str) -> Column:
    """0-based index of ``name`` in the header fields (exact match; the last one
    wins if repeated), or null when absent."""
    pos_from_end = F.array_position(F.reverse(header), F.lit(name))
    return F.when(pos_from_end > 0, F.size(header) - pos_from_end)
