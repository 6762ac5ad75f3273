"""URL filtering against a list of allow and block rules kept as a sorted array of 64-bit digests.

A rule is a host and a path prefix, written ``example.org/en/``.  It fits its host,
every subdomain, and every path that starts with its path; the longest fitting rule
decides.  The list is built once into three files (digests, positions, strings), which
Spark ships to each executor.  Tasks map them into memory, so all workers of a machine
share one copy and a list of many million rules needs no heap.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightpath.llm.rows import map_batches

ALLOW, BLOCK = "allow", "block"
DEFAULT_RULES = (
    ("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW), ("com/de/", BLOCK),
)


def build_index(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> dict:
    """Write the digest array of ``rules`` and ship it; returns the handle that ``UrlRules`` opens.

    Hosts are lower-cased.  The path lengths and the numbers of host labels that occur are kept
    beside the array: only these prefixes and suffixes of a URL need a probe.
    """
    texts = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        texts[host.lower() + slash + path] = verdict
    keys = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in texts)
    blobs = [(texts[rule][0] + rule).encode() for _, rule in keys]
    folder, name = tempfile.mkdtemp(prefix="url-rules-"), uuid.uuid4().hex
    arrays = {
        "digests": np.array([key for key, _ in keys], np.uint64),
        "starts": np.cumsum([0, *map(len, blobs)], dtype=np.int64),
        "strings": np.frombuffer(b"".join(blobs), np.uint8),
    }
    for part, array in arrays.items():
        np.save(os.path.join(folder, f"{name}-{part}.npy"), array)
        spark.sparkContext.addFile(os.path.join(folder, f"{name}-{part}.npy"))
    return {"name": name, "path_lengths": sorted({len(rule) - rule.index("/") for rule in texts if "/" in rule}),
            "host_labels": sorted({rule.partition("/")[0].count(".") + 1 for rule in texts})}


class UrlRules:
    """The memory-mapped list inside a task."""

    def __init__(self, handle: dict):
        self.digests, self.starts, self.strings = (
            np.load(SparkFiles.get(f"{handle['name']}-{part}.npy"), mmap_mode="r")
            for part in ("digests", "starts", "strings"))
        self.path_lengths, self.host_labels = handle["path_lengths"], handle["host_labels"]

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule text that would fit, longest first; at equal length the longer host comes first."""
        labels = host.rsplit(".", max(self.host_labels, default=0))
        hosts = [".".join(labels[-n:]) for n in self.host_labels if n <= len(labels)]
        paths = [path[:n] for n in self.path_lengths if n <= len(path)]
        return sorted((h + p for h in hosts if h for p in paths), key=lambda r: (-len(r), r.index("/")))

    def decide(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """(rule, verdict) per (host, path): one binary search over the probes of the whole batch."""
        probes = [self.candidates(host, path) for host, path in urls]
        flat = [text for texts in probes for text in texts]
        keys = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
        at = np.searchsorted(self.digests, keys)
        hit = at < len(self.digests)
        hit[hit] = self.digests[at[hit]] == keys[hit]
        out, i = [], 0
        for texts in probes:
            found = next((r for k, text in enumerate(texts, i) if hit[k] and (r := self.confirm(int(at[k]), text))),
                         (None, None))
            out.append(found)
            i += len(texts)
        return out

    def confirm(self, at: int, text: str) -> tuple[str, str] | None:
        """Compare the stored string, which digests alone cannot vouch for; equal digests lie side by side."""
        wanted, key = text.encode(), self.digests[at]
        while at < len(self.digests) and self.digests[at] == key:
            stored = self.strings[self.starts[at]:self.starts[at + 1]].tobytes()
            if stored[1:] == wanted:
                return text, ALLOW if stored[:1] == b"a" else BLOCK
            at += 1
        return None


def url_parts(url: F.Column | str) -> tuple:
    """Host (A-Z lower-cased) and path of a URL column; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = DEFAULT_RULES,
                otherwise: str = ALLOW) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    A URL that no rule fits, also a null or malformed one, has a null rule and the
    verdict ``otherwise``.  Very long URLs are judged whole.  Repeated pages are judged row by row; other columns are not read.
    """
    handle = build_index(pages.sparkSession, rules)

    def judge(batches):
        index = UrlRules(handle)
        for batch in batches:
            hosts, paths = batch.column("host"), batch.column("path")
            found = index.decide(list(zip(hosts.to_pylist(), paths.to_pylist())))
            yield {"page_id": batch.column("page_id"), "host": hosts, "path": paths,
                   "rule": [rule for rule, _ in found], "verdict": [verdict or otherwise for _, verdict in found]}

    host, path = url_parts("url")
    parts = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(parts, judge, f"page_id {kind}, host string, path string, rule string, verdict string")
