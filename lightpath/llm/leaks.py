"""Benchmark items that leaked into training documents.

Every five-word run of an item is a seed: a document that holds one is aligned with the
item there, word by word (Smith-Waterman), so edited and interrupted copies score nearly
as high as exact ones.  Places that share too few words with the item to reach the least
score are passed over without aligning, which keeps common phrases cheap and loses nothing.

The benchmark is the query set.  It is taken in blocks of bounded size, and each block
is held against all documents in one pass.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from lightpath.llm.rows import map_batches, store
from lightpath.llm.words import WORD, WordHashes, run_hashes

RUN = 5
# Words of benchmark text held against the documents at once.
BLOCK_WORDS = 2_000_000
# Least alignment score, as a share of the score of a complete copy.
LEAST_SHARE = 0.6
MATCH, MISS, GAP = 2, -1, 1
# Seeds in a row are aligned together over at most this many lengths of the item, so that
# text which repeats itself endlessly costs linear time.
REACH = 16
_FILTER_BITS = 22


def margin(size):
    """Words by which the begin of a copy may shift between two of its seeds."""
    return size // 4 + RUN


class Items:
    """A block of benchmark items and their runs, sorted for lookup.

    Places of one run that lie close together in an item are one entry, from ``first`` to ``last``.
    """

    def __init__(self, ids: list, texts: list[str]):
        hashes = WordHashes()
        self.ids, self.words = ids, [hashes.of([word.lower() for word in WORD.findall(text)]) for text in texts]
        runs = [run_hashes(words, RUN) for words in self.words]
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        place = np.concatenate([np.arange(len(r)) for r in runs] or [np.empty(0, int)])
        runs = np.concatenate(runs or [np.empty(0, np.uint64)])
        order = np.lexsort((place, item, runs))
        runs, item, place = runs[order], item[order], place[order]
        shift = margin(np.array([len(words) for words in self.words], int))
        new = np.ones(len(runs) + 1, bool)
        new[1:-1] = (runs[1:] != runs[:-1]) | (item[1:] != item[:-1]) | (np.diff(place) > shift[item[1:]])
        self.runs, self.item, self.first = runs[new[:-1]], item[new[:-1]], place[new[:-1]]
        self.last = place[new[1:]]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.runs >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``runs``, entries of this block) for every match."""
        at = np.flatnonzero(self.filter[runs >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.runs, runs[at], side) for side in ("left", "right"))
        counts = high - low
        entries = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(at, counts), entries


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score, and the end of the aligned part of ``words``."""
    slope = GAP * np.arange(len(words) + 1)
    row, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, MATCH, MISS))
        row = np.maximum.accumulate(new + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def copies_in(wanted: np.ndarray, words: np.ndarray, low: int, high: int, least_share: float) -> Iterator[tuple[float, int, int]]:
    """(share, first word, word after the last) of the copies of an item between two places, best first."""
    parts = [(low, high)]
    while parts:
        low, high = parts.pop()
        # Only words that occur here can match, so their share is the most an alignment can reach.
        if np.isin(wanted, words[low:high]).sum() / len(wanted) < least_share:
            continue
        score, end = align(wanted, words[low:high])
        share = score / (MATCH * len(wanted))
        if score and share >= least_share:
            _, length = align(wanted[::-1], words[low:low + end][::-1])
            yield share, low + end - length, low + end
            parts += [(low, low + end - length), (low + end, high)]


def leaks_in(words: np.ndarray, items: Items, least_share: float) -> Iterator[tuple[int, float, int, int]]:
    """(item, share, first word, word after the last) for every copy of an item among ``words``."""
    at, entries = items.find(run_hashes(words, RUN))
    if not len(at):
        return
    item = items.item[entries]
    seeded = np.unique(item)
    sizes = np.array([len(items.words[i]) for i in seeded])
    present = np.isin(np.concatenate([items.words[i] for i in seeded]), words)
    possible = np.add.reduceat(present, np.cumsum(sizes) - sizes, dtype=int) / sizes >= least_share
    chosen = np.flatnonzero(possible[np.searchsorted(seeded, item)])
    item, at, entries = item[chosen], at[chosen], entries[chosen]
    begin, until = at - items.last[entries], at - items.first[entries]  # where the copy may begin
    order = np.lexsort((begin, item))
    item, begin, until = (column[order].tolist() for column in (item, begin, until))
    i, done = 0, (-1, 0)  # the last item found, and the end of its last copy
    while i < len(item):
        wanted = items.words[item[i]]
        shift, k, top = margin(len(wanted)), i + 1, until[i]
        while (k < len(item) and item[k] == item[i] and begin[k] - top <= shift
               and begin[k] - begin[i] <= REACH * len(wanted)):
            top, k = max(top, until[k]), k + 1
        low = max(0, begin[i] - shift, done[1] if done[0] == item[i] else 0)
        for share, start, end in copies_in(wanted, words, low, top + len(wanted) + shift, least_share):
            yield item[i], share, start, end
            done = item[i], max(end, done[1] if done[0] == item[i] else 0)
        i = k


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Items with at least one run of words, in blocks of about ``BLOCK_WORDS`` words."""
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text) // 5
        if held >= BLOCK_WORDS:
            yield Items(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield Items(ids, texts)


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(doc_id, item_id, share, start, end)``: one row per copy of an item in a document.

    ``share`` is the alignment score relative to a complete copy; ``start`` and ``end`` count
    code points.  Words are compared in lower case without punctuation.  Null texts, and items
    shorter than five words, match nothing.  Repeated documents or items are reported each.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, share double, start int, end int"
    found = None
    for items in item_blocks(benchmark):
        shared = context.broadcast(items)

        def scan(batches, shared=shared):
            hashes = WordHashes()
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    leaks = list(leaks_in(hashes.of([word.lower() for word in WORD.findall(text)]), shared.value, least_share))
                    spans = [match.span() for match in WORD.finditer(text)] if leaks else []
                    rows += [(doc_id, shared.value.ids[item], share, spans[min(a, len(spans) - 1)][0], spans[min(b, len(spans)) - 1][1])
                             for item, share, a, b in leaks]
                if rows:
                    yield dict(zip(("doc_id", "item_id", "share", "start", "end"), map(list, zip(*rows))))

        block = store(map_batches(texts, scan, schema), "leaks")
        found = block if found is None else found.unionByName(block)
    return found if found is not None else documents.sparkSession.createDataFrame([], schema)
