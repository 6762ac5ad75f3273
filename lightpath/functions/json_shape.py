"""The shape of a JSON message: which paths it holds and of which types.

Spark's own JSON readers keep one of several members with the same name and do not tell ``1`` from
``1.0``, so the text is read with the standard library, in Arrow batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAMES = {str: "string", bool: "boolean", type(None): "null", list: "list"}


class _Members(tuple):
    """The members of an object, repeated names included."""


class _Number(str):
    """The type name of a number, in place of the number."""


def _no_number(text: str):
    raise ValueError(f"{text} is not JSON")


_READER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=lambda _: _Number("integer"),
                           parse_float=lambda _: _Number("decimal"), parse_constant=_no_number)


def shape_of(text: str | None) -> list[str] | None:
    """``"<type> <path>"`` of every value inside a JSON object, each once; null for any other text.

    Members are joined by ``.`` and list elements named ``[]``.  Messages nested deeper than the
    reader can follow (thousands of levels) give the single entry ``"unreadable "``.
    """
    if text is None:
        return None
    try:
        message = _READER.decode(text)
    except RecursionError:
        return ["unreadable "]
    except ValueError:
        return None
    if not isinstance(message, _Members):
        return None
    found, todo = set(), [(None, message)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, _Members):
            inside = [(name if path is None else f"{path}.{name}", member) for name, member in value]
        else:
            inside = [(f"{path}[]", element) for element in value]
        for where, member in inside:
            if isinstance(member, _Members):
                kind = "object"
            else:
                kind = str(member) if isinstance(member, _Number) else NAMES[type(member)]
            found.add(f"{kind} {where}")
            if kind in ("object", "list"):
                todo.append((where, member))
    # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
    return sorted({entry.encode("utf-8", "replace").decode() for entry in found})


@F.pandas_udf(T.ArrayType(T.StringType()))
def json_shape(text: pd.Series) -> pd.Series:
    """:func:`shape_of` for a column of texts."""
    return text.map(shape_of, na_action="ignore")
