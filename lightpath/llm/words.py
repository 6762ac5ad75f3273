"""Words as 64-bit hashes, and hashes of runs of words, for whole arrays at a time."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
# Ranges of so many bytes are hashed in blocks, and masks that keep the first 0 to 8 bytes of a block.
_SHORT = 64
_FIRST_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)


class WordHashes(dict):
    """Remembers the hash of each word it was asked for, up to a number of words."""

    def __init__(self, remembered: int = 500_000):
        super().__init__()
        self.remembered = remembered

    def __missing__(self, word: str) -> int:
        if len(self) >= self.remembered:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; shorter arrays have none."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        out = extended(out, words[i:i + len(out)])
    return out


def extended(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of runs with one more word each."""
    out = (runs ^ words) * _STEP
    return out ^ (out >> np.uint64(29))


def byte_hashes(text: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per range of ``text``, taken eight bytes at a time; long ranges are hashed one by one."""
    lengths = ends - begins
    blocks = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    out, left = lengths.astype(np.uint64) * _STEP, np.flatnonzero(lengths <= _SHORT)
    for done in range(0, _SHORT, 8):
        out[left] = extended(out[left], blocks[begins[left] + done] & _FIRST_BYTES[np.minimum(lengths[left] - done, 8)])
        left = left[lengths[left] > done + 8]
    for i in np.flatnonzero(lengths > _SHORT).tolist():
        out[i] = xxhash.xxh64_intdigest(text[begins[i]:ends[i]])
    return out


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where in it each group begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base``."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def range_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per range of ``values``; equal contents give equal hashes, wherever they stand."""
    bits = len(values).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * _powers(_BASE, bits)[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * _powers(_INVERSE, bits)[begins])


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it belongs to words, and its lower-case form if that is one character."""
    every = [chr(c) for c in range(0x110000)]
    lower = (low if len(low := c.lower()) == 1 else c for c in every)
    return (np.fromiter((c.isalnum() or c == "_" for c in every), bool, len(every)),
            np.fromiter(map(ord, lower), np.uint32, len(every)))


class Words:
    """The words of several texts as arrays: ``hashes`` in lower case, ``starts`` and ``ends`` in the own text,
    and ``text``, the number of the text.  ``bounds[i]`` is the first word of text ``i``."""

    def __init__(self, texts: list[str]):
        in_word, lower = _characters()
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.zeros(len(self.codes) + 1, np.int8)
        inside[1:] = in_word[self.codes]
        edges = np.flatnonzero(np.diff(inside))
        self.places, ends = edges[::2], edges[1::2]
        self.hashes = range_hashes(lower[self.codes], self.places, ends)
        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.places, begins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.starts, self.ends = self.places - begins[self.text], ends - begins[self.text]

    def parts(self, marks: str) -> np.ndarray:
        """Borders of the runs of words without one of ``marks`` between them; texts are apart if a line end is one."""
        marked = np.zeros(128, bool)
        marked[[ord(mark) for mark in marks]] = True
        passed = np.cumsum(marked[np.minimum(self.codes, 127)] & (self.codes < 128))[self.places]
        return np.concatenate([[0], np.flatnonzero(np.diff(passed)) + 1, [len(passed)]])
