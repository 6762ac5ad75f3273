"""What a streamed table has taken in: committed batches and exact ranges of handled offsets.

Every committed micro-batch leaves one ledger entry beside the table.  It holds the
highest row id so far and all offsets handled so far, as ranges per topic partition, so
the next batch reads this one entry however long the table has been running.  A record is
a repeat only if its offset lies in such a range; one that arrives days late, into a gap,
is new.  A table takes records of one topic and has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightpath.streaming.tables import LOAD_COLUMN, slice_path, write_slice

LEDGER_DIR = "_ledger"
# An entry has one row with seq and last_id, and one row for each range.
ENTRY_SCHEMA = "seq BIGINT, last_id BIGINT, partition INT, first BIGINT, last BIGINT"
BLOCK_BITS = 10


def block_of(offset: str = "offset"):
    """Runs of 1024 offsets, the unit in which a busy topic partition is spread over tasks."""
    return F.shiftright(F.col(offset), BLOCK_BITS)


def merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Unite the ranges ``(first, last)`` of equal ``keys`` that touch or overlap."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("_new", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    numbered = marked.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def add_offsets(handled: DataFrame, records: DataFrame) -> DataFrame:
    """``handled`` extended by the offsets of ``records``; blocks are reduced to ranges first."""
    offsets = records.select("partition", block_of().alias("_block"),
                             F.col("offset").alias("first"), F.col("offset").alias("last"))
    runs = merge_ranges(offsets, "partition", "_block").drop("_block")
    return merge_ranges(runs.unionByName(handled), "partition")


def without_handled(records: DataFrame, handled: DataFrame) -> DataFrame:
    """Each record once, without those whose offset lies in a handled range.

    Ranges are looked up per block of offsets, which at most 512 of them can touch.
    """
    blocks = records.select("partition", block_of().alias("_block")).distinct()
    near = blocks.join(handled, "partition").where(
        (F.col("_block") >= block_of("first")) & (F.col("_block") <= block_of("last")))
    near = near.groupBy("partition", "_block").agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))
    inside = F.exists("_ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
    return (records.withColumn("_block", block_of()).join(near, ["partition", "_block"], "left")
            .where(F.col("_ranges").isNull() | ~inside).drop("_block", "_ranges")
            .dropDuplicates(["partition", "offset"]))


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """All ledger entries of a table; a table that was never written has none."""
    schema = f"{ENTRY_SCHEMA}, {LOAD_COLUMN} STRING"
    try:
        return spark.read.schema(schema).parquet(f"{path}/{LEDGER_DIR}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_committed(spark: SparkSession, path: str, schema: str, ledger_of: str | None = None) -> DataFrame:
    """The table's rows from committed batches; what a failed batch left behind is not seen.

    A quarantine table shares the ledger of its history table, ``ledger_of``.
    """
    rows = spark.read.schema(f"{schema}, {LOAD_COLUMN} STRING").parquet(path)
    return rows.join(_entries(spark, ledger_of or path).where("seq IS NOT NULL").select(LOAD_COLUMN), LOAD_COLUMN, "left_semi")


class Ledger:
    """The ledger of the table at ``path`` as its writer ``sink`` sees it.

    All entries are read once, when the writer starts; after that only the newest.
    """

    def __init__(self, path: str, sink: str):
        self.path, self.sink = path.rstrip("/"), sink
        self.newest: str | None = None
        self.seq, self.last_id, self.batch_id = 0, 0, -1
        self.started = False

    def load(self, batch_id: int) -> str:
        return f"{self.sink}-{batch_id:012d}"

    def holds(self, spark: SparkSession, batch_id: int) -> bool:
        """True if the batch was committed before, so that a replay has nothing to do."""
        if not self.started:
            heads = _entries(spark, self.path).where("seq IS NOT NULL")
            head = heads.agg(F.max(F.struct("seq", "last_id", LOAD_COLUMN)).alias("newest"),
                             F.max(F.when(F.col(LOAD_COLUMN).startswith(f"{self.sink}-"), F.col(LOAD_COLUMN)))
                             .alias("own")).first()
            if head.newest:
                self.seq, self.last_id, self.newest = head.newest
            if head.own:
                self.batch_id = int(head.own.rsplit("-", 1)[1])
            self.started = True
        return batch_id <= self.batch_id

    def handled(self, spark: SparkSession) -> DataFrame:
        """Ranges ``(partition, first, last)`` of all offsets handled so far."""
        if self.newest is None:
            return spark.createDataFrame([], "partition INT, first BIGINT, last BIGINT")
        entry = spark.read.schema(ENTRY_SCHEMA).parquet(slice_path(f"{self.path}/{LEDGER_DIR}", self.newest))
        return entry.where("seq IS NULL").select("partition", "first", "last")

    def commit(self, records: DataFrame, batch_id: int, stored: int = 0) -> None:
        """Make the batch visible: record its offsets and the ``stored`` ids that it used."""
        spark = records.sparkSession
        ranges = add_offsets(self.handled(spark), records).selectExpr(
            "CAST(NULL AS BIGINT) AS seq", "CAST(NULL AS BIGINT) AS last_id", "partition", "first", "last")
        head = spark.createDataFrame([(self.seq + 1, self.last_id + stored, None, None, None)], ENTRY_SCHEMA)
        load = self.load(batch_id)
        write_slice(head.unionByName(ranges).coalesce(1), f"{self.path}/{LEDGER_DIR}", load)
        self.seq, self.last_id, self.newest, self.batch_id = self.seq + 1, self.last_id + stored, load, batch_id
