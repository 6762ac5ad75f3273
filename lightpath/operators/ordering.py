"""Previous / next row and rank within a group, without one task per group.

A plain ``Window.partitionBy(group)`` sends every row of a group to one task;
with one device or partition holding a third of all rows that task carries a
third of the job.  Here the window runs per ``(group, bucket)``, where the
bucket is a coarse, order-preserving function of the sort key (an hour of
snapshot time, a block of offsets).  Rows at a bucket's edge take their
neighbour from a small per-bucket summary, which is itself windowed per group
but has at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, group: list[str], order: list[str], bucket: Column,
                    carry: list[str] | None = None, prev: bool = True, next_: bool = True,
                    rank: bool = False) -> DataFrame:
    """Add ``prev`` / ``next`` structs (``order`` + ``carry`` fields of the
    neighbouring row in the group) and an optional 1-based ``rank``.

    ``(group, order)`` must identify rows, group columns must be non-null and
    ``bucket`` must not decrease along ``order``.
    """
    carry = list(carry or [])
    key = F.struct(*[F.col(c) for c in order + carry])
    framed = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order)
    out = framed
    if prev:
        out = out.withColumn("_prev_in", F.lag(key).over(inner))
    if next_:
        out = out.withColumn("_next_in", F.lead(key).over(inner))
    if rank:
        out = out.withColumn("_rank_in", F.row_number().over(inner))

    across = Window.partitionBy(*group).orderBy("_bucket")
    summary = (
        framed.groupBy(*group, "_bucket")
        .agg(F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("_rows"))
        .select(
            *group, "_bucket",
            F.lag("_last").over(across).alias("_prev_edge"),
            F.lead("_first").over(across).alias("_next_edge"),
            (F.sum("_rows").over(across) - F.col("_rows")).alias("_before"),
        )
    )
    out = out.join(summary, [*group, "_bucket"])
    cols = [F.col(c) for c in df.columns]
    if prev:
        cols.append(F.coalesce("_prev_in", "_prev_edge").alias("prev"))
    if next_:
        cols.append(F.coalesce("_next_in", "_next_edge").alias("next"))
    if rank:
        cols.append((F.col("_before") + F.col("_rank_in")).alias("rank"))
    return out.select(*cols)


def greatest_so_far(df: DataFrame, group: list[str], order: str, bucket: Column, value: str) -> DataFrame:
    """Add ``greatest``: the greatest ``value`` among the group's rows up to each row, ties in ``order`` included.

    ``bucket`` must not decrease along ``order``.  Rows without an ``order`` see only each other.
    """
    framed = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = framed.groupBy(*group, "_bucket").agg(F.max(value).alias("_most")).select(
        *group, "_bucket", F.max("_most").over(before).alias("_earlier"))
    # A window with an order and no frame ends with the last row of equal order.
    inner = framed.withColumn("_inner", F.max(value).over(Window.partitionBy(*group, "_bucket").orderBy(order)))
    return inner.join(summary, [*group, "_bucket"], "left").select(
        *df.columns, F.greatest("_inner", "_earlier").alias("greatest"))


def hour_bucket(epoch_seconds: Column) -> Column:
    """Hour number of an epoch-seconds value, the bucket for snapshot sequences."""
    return F.floor(epoch_seconds / F.lit(3600))


def offset_block(offset: Column, bits: int = 16) -> Column:
    """Block of 2**bits consecutive offsets, the bucket for offset sequences."""
    return F.shiftright(offset, bits)
