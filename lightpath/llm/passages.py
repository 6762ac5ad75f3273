"""Passages that recur across documents, exactly or with small edits.

Two kinds of pieces are compared: paragraphs, and windows of 16 words that begin at
places chosen by the words around them, so that a passage pasted into another paragraph
yields the same windows there.  Paragraphs whose MinHash signatures agree in a band are
candidates, and exact Jaccard similarity of their five-word shingles decides.  Windows are too
short for an edit to leave them similar, so they must be equal.  Connected pieces form a group,
of which the first stays and the others are marked for removal.

Most pieces share no band with any other.  A first pass over the texts therefore counts
bands only, and a second one keeps just the pieces whose band occurs again.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lightpath.llm.components import connected_components
from lightpath.llm.rows import FILTER_BITS, bit_map, map_batches, portions, store
from lightpath.llm.words import Words, mixed, range_hashes

SHINGLE = 5
SIMILARITY = 0.8
# Words of a window, and least words of a paragraph.
WINDOW = 16
# One of any so many places in a row begins a window: a passage of twice this length always holds one.
REACH = 16
# With 4 bands of 2 values a pair of similarity 0.8 becomes a candidate in 98 of 100 cases.
BANDS, ROWS = 4, 2
# Shingles compared at once; a candidate bucket of any size is worked through in pairs of such blocks.
BLOCK = 50_000

_SEEDS = np.array([xxhash.xxh64_intdigest(b"row", seed) | 1 for seed in range(BANDS * ROWS)], np.uint64)


def window_places(words: Words) -> np.ndarray:
    """Where windows begin: the least of any ``REACH`` hashes in a row."""
    n = len(words.hashes)
    places = np.arange(n, dtype=np.uint64)
    least = mixed(words.hashes + np.append(words.hashes[1:], words.hashes[:1])) >> np.uint64(32) << np.uint64(32) | places
    width = 1
    while width < REACH:
        least = np.minimum(least, np.append(least[width:], least[-1:].repeat(min(width, n)))[:n])
        width *= 2
    return np.unique(least & np.uint64(2**32 - 1)).astype(np.int64)


def fitting(words: Words, begins: np.ndarray) -> np.ndarray:
    """Those windows that end in the text in which they begin."""
    begins = begins[(begins >= 0) & (begins + WINDOW <= len(words.text))]
    return begins[words.text[begins] == words.text[begins + WINDOW - 1]]


def apart(words: Words, begins: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which windows to keep so that none overlaps an equal one, as in text that repeats itself."""
    order = np.lexsort((begins, keys))
    close = (np.diff(keys[order].view(np.int64)) == 0) & (np.diff(begins[order]) < WINDOW)
    keep, last = np.ones(len(begins), bool), -1
    for i in np.flatnonzero(close).tolist():
        last = i if last < 0 or not close[i - 1] or i == 0 else last
        if begins[order[i + 1]] - begins[order[last]] < WINDOW:
            keep[order[i + 1]] = False
        else:
            last = i + 1
    return keep


class Pieces:
    """The pieces of some texts: word ranges with a key for their content, and their band keys (0: none)."""

    def __init__(self, words: Words):
        self.words = words
        lines = words.parts("\n")
        windows = fitting(words, window_places(words)) if len(words.hashes) else lines[:0]
        long = np.diff(lines) >= WINDOW
        self.begins = np.concatenate([lines[:-1][long], windows])
        self.ends = np.concatenate([lines[1:][long], windows + WINDOW])
        self.is_window = np.arange(len(self.begins)) >= long.sum()
        places = np.arange(max(0, len(words.hashes) - SHINGLE + 1))
        self.shingles = range_hashes(words.hashes, places, places + SHINGLE)
        self.keys = self.key_of(self.begins, self.ends, self.is_window)
        self.bands = self.band_keys()

    def key_of(self, begins: np.ndarray, ends: np.ndarray, is_window) -> np.ndarray:
        return range_hashes(self.words.hashes, begins, ends) ^ np.where(is_window, _SEEDS[0], _SEEDS[1])

    def band_keys(self) -> np.ndarray:
        """Only equal windows are wanted, so the key of their content is their one band."""
        out = np.zeros((len(self.begins), BANDS), np.uint64)
        out[self.is_window, 0] = self.keys[self.is_window]
        ranges = np.stack([self.begins, self.ends - SHINGLE + 1], 1)[~self.is_window].ravel()
        for band in range(BANDS if len(ranges) else 0):
            key = np.full(len(ranges) // 2, band, np.uint64)
            for seed in _SEEDS[band * ROWS:(band + 1) * ROWS]:
                key = mixed(key + np.minimum.reduceat(mixed(np.append(self.shingles, seed) ^ seed), ranges)[::2])
            out[~self.is_window, band] = key
        return out | np.where(out, np.uint64(1 << 63), np.uint64(0))


def repeated_bands(texts: DataFrame) -> DataFrame:
    """``key`` of every band that more than one piece has."""
    def scan(batches):
        for batch in batches:
            for some in portions(batch.column("text").to_pylist()):
                bands = Pieces(Words(some)).bands.ravel()
                keys, counts = np.unique(bands[bands > 0], return_counts=True)
                yield {"key": keys.view(np.int64), "n": counts}

    return map_batches(texts.select("text"), scan, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")).where("n > 1").select("key")


def candidate_pieces(texts: DataFrame, bands: np.ndarray) -> DataFrame:
    """``(row, doc_id, start, end, key, bands, shingles)`` of the pieces that have one of the ``bands``.

    Only paragraphs have bands and shingles, at the first of equal ones in a portion of text.  At either end of a
    run of windows all the windows beside it are listed too, to find where the passage ends.
    """
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bands))

    def scan(batches):
        wanted = np.unpackbits(shared.value).view(bool)
        size = np.uint64(len(wanted) - 1)
        for batch in batches:
            at = 0
            for some in portions(batch.column("text").to_pylist()):
                owner = np.arange(at, at := at + len(some))
                found = Pieces(words := Words(some))
                hit = (found.bands > 0) & wanted[found.bands & size] & wanted[found.bands >> np.uint64(FILTER_BITS) & size]
                chosen = hit.any(1)
                inner = np.flatnonzero(found.is_window)
                run, same = chosen[inner], np.diff(words.text[found.begins[inner]]) == 0
                before, after = np.append(False, run[:-1] & same)[:len(run)], np.append(run[1:] & same, False)[:len(run)]
                beside = [found.begins[inner[run & ~before]][:, None] - np.arange(1, REACH),
                          found.begins[inner[run & ~after]][:, None] + np.arange(1, REACH)]
                extra = np.setdiff1d(fitting(words, np.concatenate(beside, None)), found.begins[inner[chosen[inner]]])
                chosen = np.flatnonzero(chosen)
                begins = np.concatenate([found.begins[chosen], extra])
                ends = np.concatenate([found.ends[chosen], extra + WINDOW])
                keys = np.concatenate([found.keys[chosen], found.key_of(extra, extra + WINDOW, True)])
                window = np.concatenate([found.is_window[chosen], np.ones(len(extra), bool)])
                keep = np.ones(len(begins), bool)
                keep[window] = apart(words, begins[window], keys[window])
                first = np.zeros(len(begins), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                first, kept = first & ~window, np.flatnonzero(keep)
                text = owner[words.text[begins[kept]]]
                yield {
                    "row": batch.column("row").take(text), "doc_id": batch.column("doc_id").take(text),
                    "start": words.starts[begins[kept]], "end": words.ends[ends[kept] - 1], "key": keys[kept].view(np.int64),
                    "bands": [found.bands[chosen[i]][hit[chosen[i]]].view(np.int64) if first[i] else None for i in kept],
                    "shingles": [np.unique(found.shingles[begins[i]:ends[i] - SHINGLE + 1]).view(np.int64) if first[i] else None
                                 for i in kept]}

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(texts.select("row", "doc_id", "text"), scan,
                       f"row long, doc_id {kind}, start int, end int, key long, bands array<long>, shingles array<long>")


def bucket_blocks(distinct: DataFrame) -> DataFrame:
    """``(band, block, pieces)``: the pieces of each band that several have, in blocks of about ``BLOCK`` shingles."""
    dealt = distinct.select(F.explode("bands").alias("band"), "key", F.size("shingles").alias("size"))
    several = dealt.groupBy("band").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    blocks = F.ceil(F.col("total") / BLOCK)
    placed = dealt.join(several, "band").select("band", "key", F.pmod(F.xxhash64("key"), blocks).alias("block"))
    return placed.join(distinct.select("key", "shingles"), "key").groupBy("band", "block").agg(
        F.collect_list(F.struct("key", "shingles")).alias("pieces"))


def similar_pieces(distinct: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``(a, b)`` that connect all pieces of a band with Jaccard similarity of at least ``similarity``.

    Pieces that are already connected are not compared again.
    """
    blocks = store(bucket_blocks(distinct), "blocks")
    others = blocks.select("band", F.col("block").alias("other_block"), F.col("pieces").alias("others"))
    pairs = blocks.join(others, "band").where("block <= other_block").select(
        "pieces", F.when(F.col("block") < F.col("other_block"), F.col("others")).alias("others"))

    def compare(batches):
        for batch in batches:
            links = []
            for left, right in zip(batch.column("pieces").to_pylist(), batch.column("others").to_pylist()):
                root: dict[int, int] = {}

                def find(key):
                    while root.setdefault(key, key) != key:
                        root[key] = key = root[root[key]]
                    return key

                left = [(piece["key"], set(piece["shingles"])) for piece in left]
                right = right and [(piece["key"], set(piece["shingles"])) for piece in right]
                for i, (a, x) in enumerate(left):
                    for b, y in right or left[:i]:
                        if find(a) != find(b) and (both := len(x & y)) >= similarity * (len(x) + len(y) - both):
                            root[find(a)] = find(b)
                            links.append((a, b))
            yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    return map_batches(pairs, compare, "a long, b long")


def merged_passages(pieces: DataFrame) -> DataFrame:
    """Pieces of one text that overlap or touch as one passage; kept and removed ones stay apart."""
    order = Window.partitionBy("row", "removed").orderBy("start", F.desc("end"), "group")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = pieces.withColumn("new", F.when(F.col("start") <= reached + 1, 0).otherwise(1))
    return begins.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "row", "removed", "passage").agg(
        F.any_value("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.min(F.struct("start", (-F.col("end")).alias("to"), "group", "copies")).alias("at")).select(
        "doc_id", "start", "end", "at.group", "at.copies", "removed")


def repeated_passages(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, start, end, group, copies, removed)`` for every passage that occurs at least twice.

    Of equal or similar pieces the first in the order of doc_id stays and the others have ``removed``
    set.  Neighbouring pieces with the same fate are one passage.  ``group`` and ``copies`` name and count
    the pieces like the passage's first one.  A paragraph can stay as the first of its kind while the
    same words are removed as a copy of an earlier text.  Positions count code points.

    Exact copies of at least 32 words are always found, and paragraphs with small edits as a whole.  Text
    shorter than 16 words is no passage.  Repeats within one document count, repeated rows are copies of
    each other, null and empty texts have no passages, and very long texts and paragraphs are taken whole.
    """
    texts = documents.select("doc_id", "text").where("text IS NOT NULL").withColumn("row", F.monotonically_increasing_id())
    bands = store(repeated_bands(texts), "bands")
    # Two bits for each band, so that few others pass by chance.
    bits = bit_map(bands.unionByName(bands.select(F.shiftrightunsigned("key", FILTER_BITS).alias("key"))))
    pieces = store(candidate_pieces(texts, bits), "pieces")
    distinct = store(pieces.where("shingles IS NOT NULL").groupBy("key").agg(
        F.any_value("bands").alias("bands"), F.any_value("shingles").alias("shingles")), "distinct-pieces")
    groups = store(connected_components(similar_pieces(distinct, similarity)), "groups")

    place = F.struct("doc_id", "row", "start")
    counted = pieces.groupBy("key").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    named = store(counted.join(groups, F.col("key") == F.col("node"), "left").where("n > 1 OR node IS NOT NULL").select(
        "key", F.coalesce("component", "key").alias("group"), "n", "first"), "repeated-keys")
    totals = named.groupBy("group").agg(F.sum("n").alias("copies"), F.min("first").alias("first"))
    known = store(named.select("key", "group").join(totals, "group"), "repeated-groups")
    found = pieces.select("row", "doc_id", "start", "end", "key").join(known, "key").withColumn(
        "removed", ~place.eqNullSafe(F.col("first")))
    return merged_passages(found)
