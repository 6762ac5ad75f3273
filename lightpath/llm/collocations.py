"""Frequent phrases whose words belong together, per language.

Every phrase that occurs often enough is found without keeping count of all phrases.
Phrases are dealt to partitions by hash, and each partition keeps a Misra-Gries summary:
counts for a bounded number of phrases, from which the same amount is taken off
whenever they become too many.  As long as less than the wanted frequency is taken off
in all, no frequent phrase can be lost.  Tasks add up their phrases first and summaries
merge by addition, so a phrase that fills the corpus costs one line per task.  The
summaries run from single words upwards, and a longer phrase is looked at only if both
its shorter halves survived.  A summary from which nothing was taken off has counted
exactly; otherwise the survivors are counted once more.

Phrases are counted as 64-bit keys, which two phrases hardly ever share, and a last pass
finds their wording.  Texts fall into lots by their content, and of each phrase one lot in
which it occurs is remembered: only texts of that lot send the wording, so that a phrase
is not sent by every task that holds it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lightpath.llm.rows import FILTER_BITS, bit_set, in_bits, map_batches, portions, store
from lightpath.llm.words import byte_hashes, extended, grouped, mixed

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
# A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
COVERED = 80
# Counters of one summary, as long as their error stays below the least count.
CAPACITY = 1 << 21
# Text taken at once: bounds a task's memory, not what is counted.
PORTION = 4_000_000
# Runs, and bytes of phrases, that a task gathers from several portions before it adds up equal ones and passes them on.
HELD_RUNS = 1 << 22
HELD_BYTES = 64_000_000
# Bits for each frequent run in the maps that tell tasks of them, as long as a map stays within its greatest size.
BITS_A_KEY = 64
# Lots that texts fall into; a byte holds their numbers.
LOTS = 256

# A-Z in lower case, tabs as spaces, and every mark that ends a piece as a line end.  No carriage return is left.
_PLAIN = bytes(10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

# Places where runs of words of one length begin, and the runs' keys.
Runs = tuple[np.ndarray, np.ndarray]


class Words:
    """The words of texts of one language in a row, and keys of their runs within a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.line = b"\r".join([text.translate(_PLAIN) for text in texts])
        while b"  " in self.line:
            self.line = self.line.replace(b"  ", b" ")
        codes = np.frombuffer(self.line, np.uint8)
        text_ends = codes == 13
        piece_ends = text_ends | (codes == 10)
        inside = np.zeros(len(codes) + 2, bool)
        np.logical_and(codes != 32, ~piece_ends, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.begins, self.ends = edges[::2], edges[1::2]
        self.hashes = mixed(byte_hashes(self.line, self.begins, self.ends))
        self.salt = np.uint64(xxhash.xxh64_intdigest(lang))
        line_ends = np.searchsorted(self.begins, np.flatnonzero(piece_ends))
        self.pieces = np.cumsum(np.bincount(line_ends, minlength=len(self.begins)))
        bounds = np.searchsorted(self.begins, np.flatnonzero(text_ends))
        self.lots = np.repeat(np.array([xxhash.xxh64_intdigest(text) % LOTS for text in texts], np.uint8),
                              np.diff(bounds, prepend=0, append=len(self.begins)))

    def single(self) -> Runs:
        """All single words."""
        return np.arange(len(self.hashes)), extended(self.salt, self.hashes)

    def longer(self, runs: Runs, length: int) -> Runs:
        """The runs of one word more than ``length`` whose both shorter ones are among ``runs``."""
        places, keys = runs
        whole = np.flatnonzero((np.diff(places) == 1) & (np.diff(self.pieces[places]) == 0))
        places = places[whole]
        return places, extended(keys[whole], self.hashes[places + length])

    def phrases(self, places: np.ndarray, length: int) -> list[bytes]:
        """The text of the runs of ``length`` words from ``places`` on."""
        begins, ends = self.begins[places], self.ends[places + length - 1]
        return [self.line[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())]


def known(runs: Runs, bits: np.ndarray) -> Runs:
    """Those of ``runs`` that are in a bit map."""
    hit = in_bits(runs[1], bits)
    return runs[0][hit], runs[1][hit]


def words_of(batches) -> Iterator[tuple[str, Words]]:
    """The texts of each language, in portions."""
    for batch in batches:
        by_language: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_language.setdefault(lang, []).append(text)
        for lang, texts in by_language.items():
            for some in portions(texts, PORTION):
                yield lang, Words(lang, some)


class Summary:
    """A Misra-Gries summary: every phrase's count is at most its counter plus ``error``."""

    def __init__(self, capacity: int, least_count: int):
        self.capacity, self.least_count, self.error = capacity, least_count, 0
        self.keys, self.counts, self.lots = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int16)

    def add(self, keys: np.ndarray, counts: np.ndarray, lots: np.ndarray | None = None) -> None:
        """Merge other counters into this summary; each key keeps one of its ``lots``."""
        lots = np.concatenate([self.lots, np.zeros(len(keys), np.int16) if lots is None else lots])
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order, first = grouped(keys)
        self.keys, self.lots = keys[order[first]], lots[order[first]]
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts
        while len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.error + cut >= self.least_count:  # more phrases are frequent than expected
                self.capacity *= 2
                continue
            self.error += cut
            left = self.counts > cut
            self.keys, self.counts, self.lots = self.keys[left], self.counts[left] - cut, self.lots[left]

    def often(self) -> np.ndarray:
        """Whether each key may have reached the least count."""
        return self.counts + self.error >= self.least_count

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the least count."""
        return self.keys[self.often()]


def count_runs(texts: DataFrame, length: int, maps: list[Broadcast]) -> DataFrame:
    """``(key, n, lot)``: each task's counts of the runs of ``length`` words in ``(lang, text)``, and a lot that has them.

    ``maps`` are bit maps of the frequent runs of 1, 2, ... words; runs around others are left out.
    """
    def counted(held):
        keys, lots = map(np.concatenate, zip(*held))
        order, first = grouped(keys)
        return {"key": keys[order[first]].view(np.int64), "n": np.diff(first, append=len(keys)),
                "lot": lots[order[first]].astype(np.int16)}

    def scan(batches):
        held, size = [], 0
        for _, words in words_of(batches):
            runs = words.single()
            for shorter, bits in enumerate(maps, 1):
                runs = known(runs, bits.value)
                if shorter < length:
                    runs = words.longer(runs, shorter)
            held.append((runs[1], words.lots[runs[0]]))
            size += len(runs[1])
            if size >= HELD_RUNS:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    return map_batches(texts, scan, "key long, n long, lot short")


def frequent_keys(texts: DataFrame, size: int, length: int, maps: list[Broadcast], least_count: int,
                  capacity: int = CAPACITY) -> DataFrame:
    """``(key, f, lot)`` of every run of ``length`` words that may occur ``least_count`` times in ``texts`` of ``size`` bytes.

    ``f`` is null where a summary was too small to count exactly.
    """
    # Seldom do more than one in eight bytes begin a new run, so that this many summaries have room for all.
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / 8 / capacity))

    def summarise(batches):
        summary, held, rows = Summary(capacity, least_count), [], 0
        for batch in batches:
            held.append([batch.column(name).to_numpy() for name in ("key", "n", "lot")])
            rows += len(batch)
            if rows >= capacity:
                summary.add(*map(np.concatenate, zip(*held)))
                held, rows = [], 0
        if held:
            summary.add(*map(np.concatenate, zip(*held)))
        often = summary.often()
        counts = pa.nulls(int(often.sum()), pa.int64()) if summary.error else summary.counts[often]
        yield {"key": summary.keys[often], "f": counts, "lot": summary.lots[often]}

    return map_batches(count_runs(texts, length, maps).repartition(tasks, "key"), summarise, "key long, f long, lot short")


def added_up(tables: Iterator[pa.Table], by: list[str], amount: str, most: int = HELD_BYTES) -> Iterator[pa.Table]:
    """The rows of ``tables`` with ``amount`` summed over equal ``by``, as far as ``most`` bytes hold them."""
    def total():
        return pa.concat_tables(held).group_by(by, use_threads=False).aggregate([(amount, "sum")]).rename_columns([*by, amount])

    held, size = [], 0
    for table in tables:
        held.append(table)
        size += table.nbytes
        if size >= most:
            held = [total()]
            size = held[0].nbytes
            if size >= most // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield total()


def count_phrases(texts: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                  capacity: int = CAPACITY) -> DataFrame:
    """``(lang, words, phrase, f)`` of every phrase found ``least_count`` times, and per language a row
    without words or phrase that counts all its words."""
    def broadcast(keys: DataFrame, amount: int) -> Broadcast:
        bits = min(FILTER_BITS, (BITS_A_KEY * amount + 1023).bit_length())
        return texts.sparkSession.sparkContext.broadcast(bit_set(keys, bits))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts, maps, senders = [], [], []
    for length in range(1, longest + 1):
        keys = store(frequent_keys(texts, size, length, maps, least_count, capacity), "frequent-keys")
        amount, exact = keys.agg(F.count("*"), F.count("f")).first()
        maps = [*maps, broadcast(keys, amount)]
        if exact < amount:
            again = count_runs(texts, length, maps).groupBy("key").agg(F.sum("n").alias("f"), F.first("lot").alias("lot"))
            keys = store(again.where(F.col("f") >= least_count), "frequent-keys")
        # Two bits for each key, so that few texts of other lots send it by chance.
        senders.append(broadcast(keys.selectExpr("explode(array(key ^ lot, shiftrightunsigned(key, 32) ^ lot)) AS key"), amount))
        counts.append(keys.select(F.lit(length).alias("words"), "key", F.col("f").alias("found")))

    def tables(batches):
        for lang, words in words_of(batches):
            sizes, phrases, hashes = [np.zeros(1, np.int32)], [b""], [np.zeros(1, np.uint64)]
            runs = words.single()
            for length, (bits, sender) in enumerate(zip(maps, senders), 1):
                places, keys = runs = known(runs, bits.value)
                lots = words.lots[places]
                sent = in_bits(keys ^ lots, sender.value) & in_bits(keys >> np.uint64(32) ^ lots, sender.value)
                keys, first = np.unique(keys[sent], return_index=True)
                phrases += words.phrases(places[sent][first], length)
                hashes.append(keys)
                sizes.append(np.full(len(first), length, np.int32))
                runs = words.longer(runs, length)
            total = np.zeros(len(phrases), np.int64)
            total[0] = len(words.hashes)
            yield pa.table({"lang": pa.repeat(lang, len(phrases)), "words": np.concatenate(sizes),
                            "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                            "key": np.concatenate(hashes).view(np.int64), "f": total})

    by = ["lang", "words", "phrase", "key"]

    def scan(batches):
        for table in added_up(tables(batches), by, "f"):
            for batch in table.to_batches(100_000):
                yield {name: batch.column(name) for name in table.column_names}

    sent = map_batches(texts, scan, "lang string, words int, phrase string, key long, f long")
    worded = sent.groupBy(by).agg(F.sum("f").alias("f")).join(reduce(DataFrame.union, counts), ["words", "key"], "left")
    return worded.where("words = 0 OR found IS NOT NULL").select(
        "lang", "words", "phrase", F.coalesce("found", "f").alias("f"))


def score_phrases(counted: DataFrame, covered: int = COVERED) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` for the phrases of at least two words that no longer phrase covers.

    The score weighs the phrase against the two parts of its weakest cut.
    """
    parts = counted.where("words > 0").select("lang", "phrase", "f")
    candidates = counted.where("words > 1").withColumnRenamed("f", "a")
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS first", "substring_index(phrase, ' ', k - words) AS rest")
    cuts = (cuts.join(parts.selectExpr("lang", "phrase AS first", "f AS l"), ["lang", "first"])
                .join(parts.selectExpr("lang", "phrase AS rest", "f AS r"), ["lang", "rest"]))
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("words > 2").selectExpr(
        "lang", "a", "split(phrase, ' ') AS w", "explode(sequence(2, words - 1)) AS size").selectExpr(
        "lang", "a", "w", "size", "explode(sequence(1, size(w) - size + 1)) AS start").selectExpr(
        "lang", "array_join(slice(w, start, size), ' ') AS phrase", "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return (scored.join(around, ["lang", "phrase"], "left")
                  .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
                  .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(documents: DataFrame, top: int = TOP, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                 capacity: int = CAPACITY) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language.  Ties in score go to the more frequent phrase, then to the one that sorts first.  A null
    language is ``und``.  Null and empty texts have no phrases, repeated rows count each, very long texts
    are taken whole, and other columns are not read.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
                             ).where("text IS NOT NULL")
    counted = store(count_phrases(texts, longest, least_count, capacity), "phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counted).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counted.where("words = 0").select("lang", F.col("f").alias("n"))  # one row per language
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
