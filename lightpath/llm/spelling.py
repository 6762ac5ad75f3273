"""Spelling variants: words of a corpus that one edit turns into a far more frequent word.

Near words come from finite-state composition: the minimised acceptor of the vocabulary,
a transducer that inserts, deletes or replaces one letter, and the acceptor again.  The
composed machine is run in partitions by its initial state.  A word is cut into three
parts of which an edit touches only one, so words that agree in the other two share the
state before the edit and the letters after it, and meet in one partition.  Partitions
therefore stay small however many words share a beginning.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.rows import map_batches, store

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form is at least this many times as frequent as its variant.
TIMES = 10
# One word in so many, chosen by the checksum of document and word, loses a letter before counting.
THINNED = 31
PARTS = 3

# Latin-1 letters, A-Z in lower case; everything else is a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_BOTH = (1 << 32) + 1


def thinned(word: bytes, prefix_crc: int, every: int = THINNED) -> bytes:
    """``word`` (Latin-1), or the word without one letter if ``every`` divides its checksum."""
    value = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), prefix_crc)
    if value % every:
        return word
    at = value % len(word)
    return word[:at] + word[at + 1:]


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, every: int = THINNED) -> DataFrame:
    """``(word, n)`` for all words of at least ``least_letters`` letters, after thinning."""
    def scan(batches):
        for batch in batches:
            total = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = text.encode("latin-1", "replace").translate(_LETTERS).split()
                prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter([w for w in words if len(w) >= least_letters]).items():
                    total[thinned(word, prefix, every)] += n
            found = [(word.decode("latin-1"), n) for word, n in total.items() if len(word) >= least_letters]
            yield {"word": [word for word, _ in found], "n": [n for _, n in found]}

    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    return map_batches(texts, scan, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimal automaton of sorted, different words.

    ``arcs[state]`` holds ``letter -> (target, words of this state that sort before the arc's)``,
    so the way to a word adds up to its number.  Targets have smaller numbers than their sources.
    """

    def __init__(self, words: Iterable[str]):
        self.accepts: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        path, last = [(False, [])], ""  # the states of the last word, which may still get arcs
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(path, last, shared)
            path += [(False, []) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list, word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _state(self, accepts: bool, arcs: list) -> int:
        """The state with these arcs; equal states are one."""
        key = accepts, *arcs
        if key not in self._known:
            self._known[key] = len(self.accepts)
            before, ways = int(accepts), {}
            for letter, target in arcs:
                ways[letter] = target, before
                before += self.sizes[target]
            self.accepts.append(accepts)
            self.arcs.append(ways)
            self.sizes.append(before)
        return self._known[key]

    def common(self, a: int, b: int, at_a: int, at_b: int) -> Iterator[int]:
        """The words that both states accept, as pairs of word numbers counted from ``at_a`` and ``at_b``."""
        ahead = [(a, b, at_a, at_b)]
        while ahead:
            a, b, at_a, at_b = ahead.pop()
            if a == b:
                yield from ((at_a + i) << 32 | (at_b + i) for i in range(self.sizes[a]))
                continue
            if self.accepts[a] and self.accepts[b]:
                yield at_a << 32 | at_b
            other = self.arcs[b]
            for letter, (target, before) in self.arcs[a].items():
                if letter in other:
                    ahead.append((target, other[letter][0], at_a + before, at_b + other[letter][1]))

    def one_edit_pairs(self, at_end: bool = True) -> list[int]:
        """Pairs ``a << 32 | b`` of word numbers one edit apart, each once; a longer word comes first.

        Of a run of equal letters the last one counts as deleted.  With ``at_end`` unset,
        pairs that differ by a letter at the very end are left out.
        """
        found: list[list[int]] = []
        for state, arcs in enumerate(self.arcs):
            pairs = []
            ways = list(arcs.items())
            for i, (letter, (target, before)) in enumerate(ways):
                if found[target]:
                    shift = before * _BOTH
                    pairs += [pair + shift for pair in found[target]]
                for _, (other, other_before) in ways[:i]:
                    pairs += self.common(other, target, other_before, before)
                if at_end and self.accepts[target] and self.accepts[state]:
                    pairs.append(before << 32)
                for following, (after, after_before) in self.arcs[target].items():
                    if following != letter and following in arcs:
                        same, same_before = arcs[following]
                        pairs += self.common(after, same, before + after_before, same_before)
            found.append(pairs)
        return found[self.start]


def near_in_partition(middles: list[str], counts: list[int], size: int, at_end: bool,
                      tail: str = "") -> Iterator[tuple[int, int, int]]:
    """(word, its near words, the most frequent of them), as numbers, for words that differ in one part only.

    ``size`` is the part's length in the shorter words; pairs of two longer words belong to another partition.
    All words end in ``tail``, which decides the order of two words if one's part begins the other's.
    """
    near: dict[int, list[int]] = {}
    for pair in Acceptor(middles).one_edit_pairs(at_end):
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if len(middles[a]) == size or len(middles[b]) == size:
            near.setdefault(a, []).append(b)
            near.setdefault(b, []).append(a)
    for word, others in near.items():
        yield word, len(others), min(others, key=lambda other: (-counts[other], middles[other] + tail))


def near_words(vocabulary: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``(word, n_near, near, near_n)``: how many words of ``(word, n)`` are one edit away, and the most frequent.

    Ties go to the word that sorts first.  Words without a near word are not listed.
    """
    # Each word joins the partitions of its own length and, as the longer word, of the length below.
    framed = vocabulary.withColumn("size", F.expr(
        f"explode(filter(array(length(word), length(word) - 1), s -> s >= {least_letters}))"))
    framed = framed.withColumn("part", F.explode(F.expr(f"sequence(0, {PARTS - 1})"))).selectExpr(
        "word", "n", "size", "part", f"size * part div {PARTS} AS head", f"size - size * (part + 1) div {PARTS} AS tail")
    framed = framed.selectExpr(
        "concat_ws(' ', size - head - tail, part, left(word, head), right(word, tail)) AS frame",
        "substr(word, head + 1, length(word) - head - tail) AS middle", "n")
    framed = framed.repartition("frame").sortWithinPartitions("frame", "middle")

    def compose(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("frame", "middle", "n"))))
        out = []
        for frame, members in groupby(rows, key=lambda row: row[0]):
            _, middles, counts = zip(*members)
            if len(middles) == 1:
                continue
            size, part, head, tail = frame.split(" ")
            out += [(head + middles[word] + tail, near, head + middles[best] + tail, counts[best])
                    for word, near, best in near_in_partition(middles, counts, int(size), int(part) == PARTS - 1, tail)]
            if len(out) >= 50_000:
                yield dict(zip(("word", "n_near", "near", "near_n"), zip(*out)))
                out = []
        if out:
            yield dict(zip(("word", "n_near", "near", "near_n"), zip(*out)))

    found = map_batches(framed, compose, "word string, n_near long, near string, near_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the links ``(word, form)``: the end of each chain of forms.

    Every round doubles the steps taken.  Forms grow tenfold in frequency, so chains are short.
    """
    reached = store(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = store(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      times: int = TIMES, every: int = THINNED) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word found at least ``least_count`` times.

    Words are runs of Latin-1 letters, A-Z in lower case.  ``form`` is the most frequent word one edit
    away, if it occurs at least ``times`` as often, else null; ``root`` is where following the forms ends.
    Null and empty texts have no words.  A null doc_id counts as an empty name.  Repeated rows count
    each, very long texts and words are taken whole, and other columns are not read.
    """
    vocabulary = store(count_words(documents, least_letters, every).where(F.col("n") >= least_count), "vocabulary")
    is_form = F.col("near_n") >= times * F.col("n")
    words = store(vocabulary.join(near_words(vocabulary, least_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "near-words")
    roots = follow(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
