"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighing the letters it covers in the text.  Each of
``SAMPLES`` draws picks one word and a level of its weight, from gamma-distributed values
that depend on the word alone.  Two texts make the same pick with a probability equal to
their generalised Jaccard similarity, the weight they share over the weight of either, so
the share of equal picks estimates it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.rows import map_batches, store
from lightpath.llm.words import mixed

SAMPLES = 64
# Weighted words whose draws are remembered per task.
REMEMBERED = 250_000
# Letters of text fingerprinted at once.
PORTION = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def draws(words: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """What each word hash with its weight offers to each sample: the smallest offer wins.

    The upper 16 bits are the offer's value, the lower ones name the word and the level of its weight.
    Names decide between equal values, for all texts alike.
    """
    streams = words[:, None] + _STEP * np.arange(1, 3 * samples + 1, dtype=np.uint64)
    u = (mixed(streams).view(np.uint32).reshape(len(words), 6, samples) + 0.5) * 2.0**-32
    r, c, shift = -np.log(u[:, 0] * u[:, 1]), -np.log(u[:, 2] * u[:, 3]), u[:, 4]  # two of Gamma(2, 1), one uniform
    level = np.floor(np.log(weights)[:, None] / r + shift)
    value = (c * np.exp(-r * (level - shift + 1))).astype(np.float32).view(np.uint32)
    name = mixed(words[:, None] + _STEP * level.astype(np.int64).view(np.uint64)) >> np.uint64(48)
    return value << np.uint32(1) & np.uint32(0xFFFF0000) | name.astype(np.uint32)  # a value has no sign


class Places(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = place = len(self)
        return place


class Fingerprints:
    """Fingerprints texts; remembers the draws of the words it met."""

    def __init__(self, samples: int = SAMPLES):
        self.samples, self.places, self.table = samples, Places(), np.empty((0, samples), np.uint32)

    def of(self, texts: list[bytes]) -> np.ndarray:
        """One row of ``samples`` 16-bit picks per text; a text without words has zeros."""
        if len(self.places) > REMEMBERED:
            self.places.clear()
        known = len(self.places)
        bags = [Counter(text.split()) for text in texts]
        where = [np.fromiter(map(self.places.__getitem__, bag.items()), np.int64, len(bag)) for bag in bags]
        if len(self.places) > len(self.table):
            self.table = np.concatenate([self.table[:known], np.empty((len(self.places) + REMEMBERED // 4 - known, self.samples), np.uint32)])
        new = list(islice(reversed(self.places), len(self.places) - known))[::-1]
        for i in range(0, len(new), 4096):
            some = new[i:i + 4096]
            hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word, _ in some), np.uint64, len(some))
            weights = np.fromiter((len(word) * n for word, n in some), float, len(some))
            self.table[known + i:known + i + len(some)] = draws(hashes, weights, self.samples)
        out = np.zeros((len(texts), self.samples), np.uint32)
        for row, places in enumerate(where):
            if len(places):
                out[row] = np.min([self.table[places[i:i + 16_384]].min(0) for i in range(0, len(places), 16_384)], 0)
        return (out & np.uint32(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal picks, row by row."""
    return (a == b).mean(-1)


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half exchanged for as much of the beginning of ``following``."""
    return text[:len(text) - len(text) // 2] + following[:len(text) // 2]


RESULT = "doc_id {}, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
FIRST, LAST = "first", "last"


def compare(rows: list[tuple], prints: Fingerprints) -> dict:
    """Result columns for rows of (doc_id, text, following text)."""
    edited = [half_replaced(text, following).encode("utf-8", "surrogatepass") for _, text, following in rows]
    # What follows one row is mostly the text of the next.
    places = {text: i for i, text in enumerate(dict.fromkeys(text for row in rows for text in row[1:]))}
    known = prints.of([text.encode("utf-8", "surrogatepass") for text in places])
    own, after = (known[[places[row[side]] for row in rows]] for side in (1, 2))
    changed = prints.of(edited)
    return {"doc_id": [row[0] for row in rows], "n_chars": [len(row[1]) for row in rows],
            "edited_sha256": [hashlib.sha256(text).digest() for text in edited],
            "fingerprint": [row.tobytes() for row in own], "edited_fingerprint": [row.tobytes() for row in changed],
            "near_edited": likeness(own, changed), "near_next": likeness(own, after)}


def in_portions(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Runs of rows with about ``PORTION`` letters of text."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += len(row[1]) + 100
        if held >= PORTION:
            yield some
            some, held = [], 0
    if some:
        yield some


def fingerprint_neighbours(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``.

    Each document is compared with its own text after half of it was exchanged for the beginning of
    the next document, and with the next document, in the order of doc_id; after the last comes the
    first.  Fingerprints are binary, 16 bits per sample, and depend on the text alone.

    Null texts count as empty; texts without words are like each other and like no others.  Null ids
    come first, and rows of one id are ordered by a hash of their text.  Very long texts and words are
    taken whole; other columns are not read.

    Texts are shuffled once, into ranges of doc_id.  Where a range ends, the first text of the next
    one is needed too: these few rows, one per range, are kept aside and compared afterwards.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    result = RESULT.format(kind)
    order = "doc_id", "tie"
    ranged = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
              .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))

    def edge(number: int, role: str, doc_id, text: str) -> dict:
        return {name: [None] for name in ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                                          "near_next")} | {"doc_id": [doc_id], "range": [number], "role": [role], "text": [text]}

    def walk(batches):
        number, prints = TaskContext.get().partitionId(), Fingerprints(samples)
        ends = []

        def pairs():
            held = None
            for batch in batches:
                for row in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    if held is None:
                        ends.append((FIRST, *row))
                    else:
                        yield *held, row[1]
                    held = row
            if held is not None:
                ends.append((LAST, *held))

        for rows in in_portions(pairs()):
            yield compare(rows, prints) | {name: [None] * len(rows) for name in ("range", "role", "text")}
        for role, doc_id, text in ends:
            yield edge(number, role, doc_id, text)

    walked = store(map_batches(ranged, walk, f"{result}, range int, role string, text string"), "neighbours")
    columns = [field.split()[0] for field in result.split(", ")]

    numbers = sorted(row.range for row in walked.where(F.col("role") == FIRST).select("range").collect())  # one per range
    following = documents.sparkSession.createDataFrame(
        list(zip(numbers, numbers[1:] + numbers[:1])), "range int, next int")
    lasts = walked.where(F.col("role") == LAST).select("doc_id", "text", "range").join(F.broadcast(following), "range")
    firsts = walked.where(F.col("role") == FIRST).select(F.col("text").alias("following"), F.col("range").alias("next"))

    def finish(batches):
        prints = Fingerprints(samples)
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "following"))))
        for some in in_portions(rows):
            yield compare(some, prints)

    finished = map_batches(lasts.join(firsts, "next").select("doc_id", "text", "following"), finish, result)
    return walked.where("role IS NULL").select(*columns).unionByName(finished)


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, in hexadecimal."""
    return fingerprint_neighbours(documents).select(
        "doc_id", "n_chars", *[F.lower(F.hex(name)).alias(name) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")],
        "near_edited", "near_next")
