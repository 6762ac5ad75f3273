"""Quality rules for documents, led by how often each line recurs across a host's documents.

Menus, notices and other boilerplate are lines that many documents of one host share.
Such lines are found by counting, removed, and a document that keeps too little of its
own text is rejected.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.rows import map_batches, store

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

# A line is boilerplate when more than this share of its host's documents hold it, and
# more than this many do.
LINE_SHARE = 0.02
LINE_DOCUMENTS = 20
# In a very large host, a line that this many documents hold is boilerplate whatever their share.
MANY_DOCUMENTS = 1000
# A document is depleted when boilerplate makes up more than this share of its words.
MAX_REMOVED_SHARE = 0.7


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    n = np.uint64(len(known))
    if len(known) < 2_000_000:
        windows = (ids[:-2] * n + ids[1:-1]) * n + ids[2:]
    else:
        _, pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)
        windows = pairs[:-1].astype(np.uint64) * n + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def line_key(parts: list[bytes]) -> int:
    """Names a line by its words, whatever white space is between them and with A-Z in lower case."""
    return xxhash.xxh64_intdigest(b" ".join(parts).lower()) - (1 << 63)


def measure(text: bytes) -> dict:
    """Base figures of one text, and its distinct lines as (hash, words) lists."""
    words = text.split()
    joined = b"".join(words)
    lines: dict[bytes, list[int]] = {}
    duplicates = 0
    for line in text.split(b"\n"):
        if parts := line.split():
            if line in lines:
                duplicates += 1
                lines[line][1] += len(parts)
            else:
                lines[line] = [line_key(parts), len(parts)]
    merged: dict[int, int] = {}
    for key, count in lines.values():
        merged[key] = merged.get(key, 0) + count
    return {
        "n_words": len(words), "word_chars": len(joined) if joined.isascii() else len(joined.decode()), "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": duplicates, "n_repeat_words": repeated_words(words),
        "lines": [{"line": key, "words": count} for key, count in merged.items()],
    }


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def common_lines(lines: DataFrame, hosts: DataFrame, line_share: float, line_documents: int) -> DataFrame:
    """``(host, line)`` of the boilerplate among ``lines``, which lists each document's lines once."""
    holders, limit = F.col("holders"), F.least(F.lit(line_share) * F.col("documents"), F.lit(MANY_DOCUMENTS))
    return (lines.groupBy("host", "line").agg(F.count("*").alias("holders")).where(holders > line_documents)
                 .join(hosts, "host").where(holders > limit).select("host", "line"))


def measure_documents(documents: DataFrame) -> DataFrame:
    """Base figures and lines of every document, under a ``row`` number."""
    def scan(batches):
        for batch in batches:
            measured = [measure(text or b"") for text in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "source": batch.column("source")} | {
                name: [m[name] for m in measured] for name in (*FIGURES, "lines")}

    kind = documents.schema["doc_id"].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in FIGURES)
    return store(map_batches(
        documents.select("doc_id", "source", F.col("text").cast("binary").alias("text")), scan,
        f"doc_id {kind}, source string, {figures}, lines array<struct<line:long,words:int>>",
    ).withColumn("row", F.monotonically_increasing_id()), "quality-figures")


def lines_and_hosts(measured: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(row, host, line, words)`` and ``(host, documents)``; a null source is a host of its own."""
    host = F.coalesce("source", F.lit("")).alias("host")
    return measured.select("row", host, F.inline("lines")), measured.groupBy(host).agg(F.count("*").alias("documents"))


def remove_boilerplate(documents: DataFrame, line_share: float = LINE_SHARE,
                       line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``documents``, with all columns, without the lines that many documents of their ``source`` share.

    Other lines keep their order and white space.  Null texts stay null, repeated rows stay, and a text
    of boilerplate alone becomes empty.
    """
    lines, hosts = lines_and_hosts(measure_documents(documents))
    found = store(common_lines(lines, hosts, line_share, line_documents).groupBy("host").agg(
        F.collect_set("line").alias("_common")), "boilerplate")  # a host has few such lines, as each is in many documents
    names = documents.columns
    joined = documents.join(found, F.coalesce("source", F.lit("")) == F.col("host"), "left").drop("host")

    def scan(batches):
        for batch in batches:
            texts = []
            for text, common in zip(batch.column("text").to_pylist(), batch.column("_common").to_pylist()):
                if text and common:
                    common = set(common)
                    text = "\n".join(line for line in text.split("\n") if not (parts := line.encode().split())
                                     or line_key(parts) not in common)
                texts.append(text)
            yield {name: batch.column(name) for name in names} | {"text": texts}

    return map_batches(joined, scan, documents.schema)


def judge_quality(documents: DataFrame, line_share: float = LINE_SHARE, line_documents: int = LINE_DOCUMENTS,
                  max_removed_share: float = MAX_REMOVED_SHARE) -> DataFrame:
    """Base figures, words lost to boilerplate lines, and the verdict for every document.

    Lines are compared after collapsing white space and lower-casing A-Z; a document counts
    once for each of its lines, and ``source`` is the host (null is a host of its own).
    Null and empty texts have zero everywhere and fail the base rules.  Rows that repeat a
    doc_id are judged row by row.

    The line table is hashed and counted before it is shuffled.  Only boilerplate lines,
    at most ``1 / line_share`` per document line of a host, are matched back to documents.
    """
    measured = measure_documents(documents)
    lines, hosts = lines_and_hosts(measured)
    common = common_lines(lines, hosts, line_share, line_documents)
    removed = lines.join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("removed_words"))
    n_words, removed_words = F.col("n_words"), F.coalesce("removed_words", F.lit(0))
    failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED_SHARE * n_words)
    return (measured.drop("lines", "source").join(removed, "row", "left")
            .withColumn("removed_words", removed_words)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= max_removed_share * n_words))
            .select("doc_id", *FIGURES, "base_failed", "kept", "removed_words"))
