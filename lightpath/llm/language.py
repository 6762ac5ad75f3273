"""Language identification with one character language model per language.

The models are interpolated Kneser-Ney models over four characters, trained on every
labelled document.  Counting runs in Spark; a model is a sorted array of n-gram keys
with one probability and one back-off weight each.  A text gets the language whose model
spends the fewest bits per character.  Texts that cost far more than the training texts
of that language are marked as rejected.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.rows import map_batches, portions, store

UNDETERMINED = "und"
ORDER = 4
BITS = 16
DISCOUNT = 0.75
# Language scores are compared through this many bits per character to give a confidence.
SHARPNESS = 20.0
REJECT_QUANTILE = 0.999

_MASK = np.uint64((1 << BITS) - 1)


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def symbols(text: str) -> np.ndarray:
    """Lower-cased letters with single spaces for everything between them, as 16-bit codes.

    Empty if the text has no letter.  Characters beyond 16 bits keep their lower 16 bits.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.concatenate([[32], np.where(letter, codes & np.uint32(_MASK), 32)[keep], [32]]).astype(np.uint64)


def grams(codes: np.ndarray) -> np.ndarray:
    """Keys of all four-character windows; the last character sits in the lowest bits."""
    padded = np.concatenate([np.full(ORDER - 2, 32, np.uint64), codes])
    key = np.zeros(max(0, len(padded) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        key = (key << np.uint64(BITS)) | padded[i:i + len(key)]
    return key


def count_grams(labelled: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over all rows of ``(lang, text)``; each task adds up its batches first."""
    def scan(batches):
        for batch in batches:
            by_language: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_language.setdefault(lang, []).append(grams(symbols(text)))
            for lang, keys in by_language.items():
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                yield {"lang": [lang] * len(keys), "gram": keys.view(np.int64), "n": counts}

    counts = map_batches(labelled.select("lang", "text"), scan, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """One language's model: per length a sorted key array, its probabilities and back-off weights."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        self.levels = []
        levels = [(keys, counts)]
        for length in range(ORDER - 1, 0, -1):
            # Shorter n-grams count how many different characters stand before them.
            tail = levels[-1][0] & np.uint64((1 << BITS * length) - 1)
            levels.append(tuple(np.unique(tail, return_counts=True)))
        self.floor = 1.0 / (1 + 4 * len(levels[-1][0]))
        for keys, counts in reversed(levels):
            context = keys >> np.uint64(BITS)
            contexts, which = np.unique(context, return_inverse=True)
            total = np.bincount(which, counts, len(contexts))
            kinds = np.bincount(which, minlength=len(contexts))
            weight = DISCOUNT * kinds / total
            lower = self.probability(keys) if self.levels else np.full(len(keys), self.floor)
            p = np.maximum(counts - DISCOUNT, 0) / total[which] + weight[which] * lower
            self.levels.append((keys, p, contexts, weight))

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """Of each key's last character after the ones before it, from the levels built so far."""
        out = np.full(len(keys), self.floor)
        for length, (known, p, contexts, weight) in enumerate(self.levels, 1):
            part = keys & np.uint64((1 << BITS * length) - 1)
            context = part >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            seen = contexts[at] == context
            out = np.where(seen, weight[at] * out, out)
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            out = np.where(known[at] == part, p[at], out)
        return out


class LanguageModels:
    """The models of all languages."""

    def __init__(self, models: dict[str, KneserNey]):
        self.models, self.names = models, sorted(models)

    def costs(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character, one row per text and one column per language; NaN without letters."""
        keys = [grams(symbols(text or "")) for text in texts]
        sizes = np.array([len(k) for k in keys])
        out = np.full((len(texts), len(self.names)), np.nan)
        if not sizes.sum():
            return out
        unique, where = np.unique(np.concatenate(keys), return_inverse=True)
        rows = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[rows]
        for column, name in enumerate(self.names):
            bits = -np.log2(self.models[name].probability(unique))
            out[rows, column] = np.add.reduceat(bits[where], starts) / sizes[rows]
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float | None]]:
        """(language, confidence, bits per character) per text; equal costs go to the name that sorts first."""
        out = []
        for cost in self.costs(texts):
            if not len(cost) or np.isnan(cost).any():
                out.append((UNDETERMINED, 0.0, None))
                continue
            best = int(cost.argmin())
            share = np.exp2(-SHARPNESS * (cost - cost[best]))
            out.append((self.names[best], float(1 / share.sum()), float(cost[best])))
        return out


def train(labelled: DataFrame) -> LanguageModels:
    """Fit one model per ``lang`` on all rows that have a text and a language.

    Every n-gram counts, so the models grow with the variety of the texts: 16 bytes an n-gram on the driver.
    """
    counts = store(count_grams(labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")),
                   "language-grams")
    table = counts.select("lang", "gram", "n").toArrow().to_pandas()
    return LanguageModels({lang: KneserNey(part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy())
                           for lang, part in table.groupby("lang")})


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``(doc_id, lang_pred, score, cost)`` for every document, from its text alone.

    ``cost`` is in bits per character.  A null text, or one without a letter, is ``und``
    with score 0 and a null cost.  Without any trained language every text is ``und``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def scan(batches):
        for batch in batches:
            found = [f for texts in portions(batch.column("text").to_pylist()) for f in shared.value.predict(texts)]
            yield {"doc_id": batch.column("doc_id"), "lang_pred": [f[0] for f in found],
                   "score": [f[1] for f in found], "cost": [f[2] for f in found]}

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), scan,
                       f"doc_id {kind}, lang_pred string, score double, cost double")


def reject_outliers(identified: DataFrame, calibration: F.Column, quantile: float = REJECT_QUANTILE) -> DataFrame:
    """Add ``rejected``: the text costs more than nearly all calibration texts of its language.

    ``calibration`` selects the rows that set each language's limit.  ``und`` is always rejected,
    and a language without calibration rows rejects nothing.
    """
    identified = store(identified, "identified")
    # One row per language: small enough to broadcast, and a shuffle by language would fill a few tasks only.
    limits = identified.where(calibration).groupBy("lang_pred").agg(
        F.percentile_approx("cost", quantile, 10_000).alias("limit"))
    return identified.join(F.broadcast(limits), "lang_pred", "left").withColumn(
        "rejected", F.col("cost").isNull() | F.coalesce(F.col("cost") > F.col("limit"), F.lit(False))).drop("limit")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def language_report(documents: DataFrame) -> DataFrame:
    """Train on four fifths of the documents and identify all of them.

    One in twenty of these documents is kept from the models and sets the limits for rejection instead.
    """
    calibrating = F.pmod(F.xxhash64("doc_id"), F.lit(20)) == 0
    identified = identify(documents, train(documents.where(~held_out() & ~calibrating)))
    return reject_outliers(identified, ~held_out() & calibrating).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
