"""Checked conversions: text and numbers to typed values, null when they don't fit.

All of these are built-in Column expressions, so they stay inside whole-stage
code generation and never throw under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
FLOAT32_MAX = 3.4028234663852886e38

# A decimal integer, optionally signed, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number as JSON or Python would write it (no NaN, no infinity).
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def int32(value: Column) -> Column:
    """A 64-bit integer narrowed to INT, null when outside 32 bits."""
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def float32(value: Column) -> Column:
    """A double rounded to the nearest 32-bit float and widened back.

    NaN, infinities and values beyond the float range give null.
    """
    finite = ~F.isnan(value) & (F.abs(value) <= F.lit(FLOAT32_MAX))
    return F.when(finite, value.cast("float").cast("double"))


def finite(value: Column) -> Column:
    """The double itself, or null for NaN and infinities."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def text_to_int32(text: Column, trim: bool = True) -> Column:
    """Decimal integer text (leading zeros allowed) as INT, else null."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(INTEGER_TEXT), int32(t.try_cast("bigint")))


def text_to_bigint(text: Column) -> Column:
    """Decimal integer text as BIGINT, null when malformed or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def text_to_double(text: Column) -> Column:
    """Decimal number text as DOUBLE, else null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def key_to_device(key: Column) -> Column:
    """A broker record key (UTF-8 decimal text) as a device id, else null."""
    return text_to_bigint(key.cast("string"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) as a TIMESTAMP rounded to the microsecond, null outside years 1 to 9999."""
    micros = F.round(seconds * F.lit(1_000_000))
    return F.when(micros.between(-62_135_596_800_000_000, 253_402_300_799_999_999),
                  F.timestamp_micros(micros.try_cast("bigint")))


def timestamp_to_epoch(ts: Column) -> Column:
    """A TIMESTAMP as epoch seconds, exact to the microsecond."""
    return F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)
