"""Parquet history tables written in replaceable slices.

A table is a folder of Parquet files partitioned by one string column,
``load``, that names the writer and its batch.  Writing a slice overwrites
only its own ``load`` partition, also when there are no new rows, so running the
same batch again, after a crash or on purpose, replaces its rows instead of
adding to them.  Readers of the folder see every slice.

A load that fills several slices can be committed as a whole: one more file then names
it, and :func:`read_loads` shows rows of such loads only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_COLUMN = "load"


def slice_path(path: str, load: str) -> str:
    """The folder of one slice."""
    return f"{path.rstrip('/')}/{LOAD_COLUMN}={load}"


def write_slice(df: DataFrame, path: str, load: str) -> None:
    """Replace the rows of ``load`` in the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(slice_path(path, load))


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All slices of a table; with ``schema`` an absent table reads as empty."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {LOAD_COLUMN} STRING")
    try:
        return reader.parquet(path)
    except Exception as err:
        if schema is not None and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], f"{schema}, {LOAD_COLUMN} STRING")
        raise


COMMITS = "committed_loads"


def commit_load(spark: SparkSession, warehouse: str, load: str) -> None:
    """Make all slices of ``load`` visible at once, by writing a single file."""
    write_slice(spark.range(1).coalesce(1), f"{warehouse}/{COMMITS}", load)


def committed_loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """``load`` of every load that was completed."""
    return read_table(spark, f"{warehouse}/{COMMITS}", "id BIGINT").select(LOAD_COLUMN).distinct()


def read_loads(spark: SparkSession, warehouse: str, table: str, schema: str) -> DataFrame:
    """The rows of committed loads, with their ``load``; what an interrupted one left behind is not seen."""
    return read_table(spark, f"{warehouse}/{table}", schema).join(committed_loads(spark, warehouse), LOAD_COLUMN, "left_semi")


# Every so many batches a merging table takes in all that its writer held; readers need no slice before that.
FULL_EVERY = 50


@dataclass
class MergingTable:
    """A table of facts that ``merge`` combines in any order and any number of times.

    A batch writes only what it brings, so late rows, repeated rows and repeated batches need no care.
    Each writer numbers its batches from 0 without gaps, as streaming queries do.
    """

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def _slices(self, spark: SparkSession, writer: str, numbers: range) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*[slice_path(self.path, f"{writer}-{n:012d}") for n in numbers])

    def before(self, spark: SparkSession, writer: str, batch_id: int) -> DataFrame:
        """What the writer's batches before ``batch_id`` left."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return self.merge(self._slices(spark, writer, range((batch_id - 1) // FULL_EVERY * FULL_EVERY, batch_id)))

    def add(self, rows: DataFrame, writer: str, batch_id: int) -> None:
        """Write the rows of a batch; running it again replaces them."""
        if batch_id and batch_id % FULL_EVERY == 0:
            rows = rows.unionByName(self.before(rows.sparkSession, writer, batch_id))
        write_slice(self.merge(rows), self.path, f"{writer}-{batch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged rows of all writers."""
        load = F.col(LOAD_COLUMN)
        newest = read_table(spark, self.path, self.schema).select(load).distinct().groupBy(
            F.substring_index(load, "-", 1).alias("writer")).agg(
            F.max(F.substring_index(load, "-", -1).cast("long")).alias("batch")).collect()  # one row per writer
        rows = spark.createDataFrame([], self.schema)
        for n in newest:
            rows = rows.unionByName(self._slices(spark, n.writer, range(n.batch // FULL_EVERY * FULL_EVERY, n.batch + 1)))
        return self.merge(rows)
