"""Best-fit packing of tokenised documents into training sequences of fixed length.

Packing is hierarchical.  Each task packs its own pieces best-fit and closes the
sequences that are nearly full.  The rest, still open, are treated as items and meet
the open sequences of other tasks in further best-fit rounds, on fewer tasks each
time.  No task ever sees more than its share of open sequences.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.rows import map_batches, store
from lightpath.llm.tokens import default_ranks, token_ids

CAPACITY = 2048
# A sequence with at most this many free places is closed.
SLACK = 8
# Items packed at once: bounds the memory of a task, not what is packed.
WINDOW = 200_000
# Open sequences per task in the later rounds.
OPEN_PER_TASK = 50_000
PIECE = "doc_id:{},piece:int,start:long,length:long,ids_crc32:long,offset:long"

PIECE_FIELDS = ("doc_id", "piece", "start", "length", "ids_crc32")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: (bin of each item, fill of each bin).

    ``room`` has bit f set while some bin has f free places, so the tightest fit is its
    lowest set bit at or above the item's size.
    """
    where, fills = np.zeros(len(sizes), np.int64), []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    room = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fits = room >> size
        if fits:
            gap = size + (fits & -fits).bit_length() - 1
            chosen = free[gap].pop()
            if not free[gap]:
                room ^= 1 << gap
        else:
            gap, chosen = capacity, len(fills)
            fills.append(0)
        fills[chosen] += size
        where[item] = chosen
        if gap > size:
            free[gap - size].append(chosen)
            room |= 1 << (gap - size)
    return where, np.array(fills, np.int64)


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of a document's ids; only the first piece may be shorter than a sequence."""
    total = len(ids) // 4
    first = total % capacity or capacity
    bounds = [0, *range(first, total + 1, capacity)] if total > capacity else [0, total]
    return [(i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def pack_members(members: pa.Array, owners: np.ndarray, sizes: np.ndarray, capacity: int) -> dict:
    """Best-fit items that each own a run of ``members``; returns one row per sequence."""
    where, fills = best_fit(sizes, capacity)
    target = where[owners]
    order = np.argsort(target, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(target, minlength=len(fills)))])
    members = members.take(pa.array(order))
    lengths = members.field("length").to_numpy()
    places = np.cumsum(lengths) - lengths
    places -= np.repeat(places[bounds[:-1]], np.diff(bounds))
    fields = [members.field(name) for name in PIECE_FIELDS] + [pa.array(places)]
    members = pa.StructArray.from_arrays(fields, [*PIECE_FIELDS, "offset"])
    return {"fill": fills, "members": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), members)}


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, ranks: str | None = None,
                   separator: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Every document is its token ids and one separator; a null or empty text is the separator
    alone.  Documents longer than a sequence are cut, all others stay whole.  Repeated rows
    are packed separately.  ``offset`` is the place of the piece in its sequence.
    """
    ranks = ranks or default_ranks()
    end = np.array([separator], "<u4").tobytes()
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"fill long, members array<struct<{PIECE.format(kind)}>>"

    def tokenise(batches):
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                rows += [(doc_id, *p) for p in cut(token_ids(text or "", ranks).tobytes() + end, capacity)]
                if len(rows) >= WINDOW:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    def packed(rows):
        fields = [pa.array(values) for values in zip(*rows)]
        members = pa.StructArray.from_arrays(fields, PIECE_FIELDS)
        return pack_members(members, np.arange(len(rows)), fields[3].to_numpy(), capacity)

    def merge(batches):
        """Pack open sequences into each other."""
        runs, sizes, count = [], [], 0
        for batch in batches:
            runs.append(batch.column("members"))
            sizes.append(batch.column("fill").to_numpy())
            count += len(batch)
            if count >= WINDOW:
                yield merged(runs, sizes)
                runs, sizes, count = [], [], 0
        if count:
            yield merged(runs, sizes)

    def merged(runs, sizes):
        members = pa.concat_arrays([run.flatten() for run in runs])
        lengths = np.concatenate([run.value_lengths().to_numpy() for run in runs])
        return pack_members(members, np.repeat(np.arange(len(lengths)), lengths), np.concatenate(sizes), capacity)

    sequences = store(map_batches(documents.select("doc_id", "text"), tokenise, schema), "packed")
    is_open = F.col("fill") < capacity - SLACK
    closed, still_open = [sequences.where(~is_open)], sequences.where(is_open)
    left = still_open.count()
    while left:
        tasks = math.ceil(left / OPEN_PER_TASK)
        first = F.col("members")[0]
        dealt = still_open.repartition(tasks, F.xxhash64(first["doc_id"], first["piece"]))
        sequences = store(map_batches(dealt, merge, schema), "repacked")
        before, left = left, sequences.where(is_open).count()
        if tasks == 1 or left > 0.98 * before:
            closed.append(sequences)
            break
        closed.append(sequences.where(~is_open))
        still_open = sequences.where(is_open)

    out = closed[0]
    for more in closed[1:]:
        out = out.unionByName(more)
    return (out.withColumn("sequence_id", F.monotonically_increasing_id())
               .select("sequence_id", F.explode("members").alias("m"))
               .select(*[f"m.{name}" for name in PIECE_FIELDS], "sequence_id", "m.offset"))
