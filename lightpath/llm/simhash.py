"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are compared exactly, tile by tile.  A tile holds fingerprints with the
same number of set bits; two tiles whose counts differ by more than the radius cannot
hold a pair and never meet.  Inside a task the same test, on the set bits of each
quarter, skips blocks.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.components import connected_components
from lightpath.llm.rows import map_batches, store

SHINGLE = 4
RADIUS = 4
SEED = 42
TILE = 32_768
BLOCK = 1024
# Matches gathered before they are reduced to one link per fingerprint.
GATHERED = 1_000_000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority of the shingles' XXH64 bits; a bit needs more than half.  No words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    spans = list(zip(starts[:count].tolist(), ends[-count:].tolist()))
    for i in range(0, count, 65_536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i:i + 65_536]], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a signed long; null texts count as empty."""
    def scan(batches):
        for batch in batches:
            values = [fingerprint(text or b"", shingle) for text in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "fingerprint": np.array(values, np.uint64).view(np.int64)}

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", F.col("text").cast("binary").alias("text")), scan,
                       f"doc_id {kind}, fingerprint long")


def quarters(values: np.ndarray) -> np.ndarray:
    """Set bits in each 16-bit quarter, one row per fingerprint."""
    return np.bitwise_count(np.ascontiguousarray(values).view(np.uint16).reshape(-1, 4)).astype(np.int8)


class Forest:
    """Links found so far, reduced now and then to one link per node, to the smallest of its group."""

    def __init__(self, nodes: int):
        self.root, self.links, self.held = np.arange(nodes), [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.links.append((a, b))
        self.held += len(a)
        if self.held > GATHERED:
            self.reduce()

    def reduce(self) -> np.ndarray:
        """Smallest node of each node's group: hook the larger root under the smaller until all links agree."""
        if self.links:
            a, b = (np.concatenate(side) for side in zip(*self.links))
            while True:
                x, y = self.root[a], self.root[b]
                apart = x != y
                if not apart.any():
                    break
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
                while (self.root[self.root] != self.root).any():
                    self.root = self.root[self.root]
            self.links, self.held = [], 0
        return self.root


def link_tiles(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``radius`` bits, across two tiles or inside one.

    Every pair is looked at; of the links, one per fingerprint is returned, to its group's root.
    """
    def blocks(values):
        counts = quarters(values)
        order = np.lexsort(counts.T[::-1])
        values, counts = values[order], counts[order]
        cuts = range(0, len(values), BLOCK)
        return values, [(i, values[i:i + BLOCK], counts[i:i + BLOCK].min(0), counts[i:i + BLOCK].max(0)) for i in cuts]

    first, rows = blocks(left)
    second, columns = (first, rows) if right is None else blocks(right)
    shift = 0 if right is None else len(first)
    forest = Forest(len(first) + (0 if right is None else len(second)))
    difference, counts = np.empty((16, BLOCK), np.uint64), np.empty((16, BLOCK), np.uint8)
    lows, highs = np.array([c[2] for c in columns], int), np.array([c[3] for c in columns], int)
    for i, a, low, high in rows:
        gaps = np.maximum(0, np.maximum(lows - high, low - highs)).sum(1)
        for k in np.flatnonzero(gaps <= radius):
            j, b = columns[k][:2]
            if right is None and j < i:
                continue
            for at in range(0, len(a), 16):
                part = a[at:at + 16]
                d, c = difference[:len(part), :len(b)], counts[:len(part), :len(b)]
                np.bitwise_xor(part[:, None], b[None, :], out=d)
                np.bitwise_count(d, out=c)
                if c.min() <= radius:
                    x, y = np.nonzero(c <= radius)
                    forest.add(x + (i + at), y + (j + shift))
    root = forest.reduce()
    nodes = np.concatenate([first, second]) if right is not None else first
    linked = np.flatnonzero(root != np.arange(len(root)))
    return nodes[linked], nodes[root[linked]]


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``fingerprint`` values within ``radius`` bits of each other.

    The number of comparisons grows with the square of the distinct fingerprints, the data
    in one task does not: a tile holds about ``tile`` fingerprints of one bit count.
    """
    counted = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    sizes = counted.groupBy("ones").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))  # 65 rows at most
    tiles = store(counted.join(F.broadcast(sizes), "ones")
                  .withColumn("nth", F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int"))
                  .groupBy("ones", "nth").agg(F.collect_list("fingerprint").alias("values")), "tiles")

    one = tiles.select("ones", "nth")
    met = one.select(F.col("ones").alias("low"), F.col("nth").alias("low_nth"),
                     F.explode(F.sequence(F.col("ones"), F.col("ones") + radius)).alias("ones"))
    pairs = met.join(one, "ones").where("low < ones OR low_nth <= nth")
    left = tiles.select(F.col("ones").alias("low"), F.col("nth").alias("low_nth"), F.col("values").alias("left"))
    work = (pairs.join(left, ["low", "low_nth"]).join(tiles, ["ones", "nth"])
                 .select("left", F.when(F.expr("low = ones AND low_nth = nth"), None).otherwise(F.col("values")).alias("right")))

    def compare(batches):
        def values(scalar):
            return None if scalar.values is None else scalar.values.to_numpy().view(np.uint64)

        for batch in batches:
            for a, b in zip(batch.column("left"), batch.column("right")):
                x, y = link_tiles(values(a), values(b), radius)
                yield {"a": x.view(np.int64), "b": y.view(np.int64)}

    return map_batches(work, compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents belong together if a chain of fingerprints, each within ``radius`` bits of the
    next, connects them; the group is named after its smallest doc_id.  Equal texts share a
    fingerprint and are compared once.  Null, empty and wordless texts have fingerprint zero
    and are linked like any other.  Different texts under one repeated id stay apart, and a
    group has a null name only if all its ids are null.
    """
    marked = store(fingerprints(documents, shingle), "fingerprints")
    distinct = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    # Nodes sort by doc_id, null ids last, so that a component's smallest node carries its name.
    node = F.struct(F.col("least").isNull().alias("unnamed"), "least", "fingerprint")
    ends = [distinct.select(F.col("fingerprint").alias(end), node.alias(f"node_{end}")) for end in "ab"]
    links = link_fingerprints(distinct, radius).join(ends[0], "a").join(ends[1], "b")
    groups = connected_components(links.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))).select(
        F.col("node.fingerprint").alias("fingerprint"), F.struct("component.least").alias("component"))
    named = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("component").isNull(), F.col("least")).otherwise(F.col("component.least")).alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    return near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
