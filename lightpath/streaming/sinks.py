"""Replay-safe micro-batch sinks for ``foreachBatch``.

Each micro-batch is written as its own ``load`` slice of a Parquet table
(see :mod:`lightpath.streaming.tables`) and then committed to the table's ledger
(see :mod:`lightpath.streaming.ledger`).  A committed batch is skipped when it is
replayed, so it keeps its ids; one that failed between writing and committing is
written again over its own slice, and readers do not see it before.

Row ids are dense and increase with ``(partition, offset, pos)`` inside a
batch, continuing above every id the table already holds.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lightpath.streaming.ledger import Ledger, block_of, without_handled
from lightpath.streaming.tables import slice_path, write_slice

LOG = logging.getLogger(__name__)


def assign_ids(rows: DataFrame, base: int) -> DataFrame:
    """Add ``id`` = base + 1, base + 2, ... in ``(partition, offset, pos)`` order.

    Sums run in levels: over the topic partitions, over the blocks of offsets in each, and
    over the rows of each block.  No task sorts more than one of these.
    """
    counts = rows.groupBy("partition", block_of().alias("_block")).agg(F.count("*").alias("_n"))
    totals = counts.groupBy("partition").agg(F.sum("_n").alias("_total"))
    before = totals.select("partition", (F.sum("_total").over(Window.orderBy("partition")) - F.col("_total")).alias("_before"))
    blocks = Window.partitionBy("partition").orderBy("_block")
    starts = counts.join(before, "partition").select(
        "partition", "_block", (F.col("_before") + F.sum("_n").over(blocks) - F.col("_n")).alias("_start"))
    within = Window.partitionBy("partition", "_block").orderBy("offset", "pos")
    return (rows.withColumn("_block", block_of()).join(starts, ["partition", "_block"])
            .withColumn("id", F.lit(base) + F.col("_start") + F.row_number().over(within)).drop("_block", "_start"))


@dataclass
class HistorySink:
    """``foreachBatch`` callback appending the entries of decoded snapshots to a history table exactly once.

    ``split(snapshots) -> (stored, refused)``: stored rows carry ``partition,
    offset, pos`` and the table columns; refused rows carry a ``reason`` and
    go to the quarantine table.  ``sink`` names this writer (one per
    checkpoint) so that its batch ids never collide with another writer's.
    ``on_error="raise"`` stops the query so the batch is replayed on
    restart; ``"skip"`` logs the failure and moves on, and none of the batch's rows are seen.
    """

    table_path: str
    quarantine_path: str
    sink: str
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    clock: Callable[[], datetime] | None = None
    on_error: str = "raise"

    def __post_init__(self):
        self.ledger = Ledger(self.table_path, self.sink)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self._write(batch, batch_id)
        except Exception:
            if self.on_error != "skip":
                raise
            LOG.exception("batch %s of %s failed and was skipped", batch_id, self.sink)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.ledger.holds(spark, batch_id):
            return
        created_at = F.lit((self.clock or (lambda: datetime.now(timezone.utc)))()).cast("timestamp")
        load = self.ledger.load(batch_id)
        fresh = without_handled(batch, self.ledger.handled(spark)).persist()
        try:
            stored, refused = self.split(fresh)
            write_slice(refused.withColumn("created_at", created_at), self.quarantine_path, load)
            stored = assign_ids(stored, self.ledger.last_id).withColumn("created_at", created_at)
            write_slice(stored, self.table_path, load)
            written = spark.read.schema(stored.schema).parquet(slice_path(self.table_path, load)).count()
            self.ledger.commit(fresh, batch_id, written)
        finally:
            fresh.unpersist()
