"""Small helpers shared by the text operators: batch mapping and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from lightpath.session import new_run_folder

Batches = Iterator[pa.RecordBatch]
# Size of the bit maps that tell tasks which keys are wanted: 16 MB, however many keys there are.
FILTER_BITS = 27


def map_batches(df: DataFrame, function: Callable[[Batches], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """Run ``function`` over each partition's Arrow batches.

    It yields dictionaries of columns (lists or arrays), which are cast to ``schema``.
    Only the columns of ``df`` travel to Python, so select them beforehand.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    target = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        for columns in function(batches):
            arrays = [_array(columns[field.name], field.type) for field in target]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.mapInArrow(run, fields)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, whichever
    executors are lost, instead of repeating the work that led to them.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def portions(texts: list, size: int = 1_000_000) -> Iterator[list]:
    """Cut a list of texts into runs of about ``size`` characters, so that arrays over them stay small."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text or "")
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run


def bit_set(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit map of ``2 ** bits`` bits, eight to a byte, that holds all ``key`` values, and some others by chance."""
    at = F.expr(f"key & {(1 << bits) - 1}")
    table = keys.groupBy(F.shiftright(at, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << bits - 6, np.int64)
    out[table["word"].to_numpy()] = table["bits"].to_numpy()
    return out.view(np.uint8)


def in_bits(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each key is in a map made by ``bit_set``."""
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).view(bool)


def bit_map(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The bit map of ``bit_set`` with one truth value for each bit."""
    return np.unpackbits(bit_set(keys, bits), bitorder="little").view(bool)
