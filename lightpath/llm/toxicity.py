"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's chance of being toxic is a logistic function of its telling words and word
beginnings.  A document is toxic if at least one sentence is (noisy-or), so document
labels are enough to learn which sentences offend.  When documents are scored, the most
suspicious sentence takes part, and every other one that is likelier toxic than not.  The
small chances of harmless sentences do not add up, so a long text is not toxic for its length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.language import held_out
from lightpath.llm.rows import map_batches, store

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
# Word beginnings of these lengths are features beside the whole word: they carry
# over to inflected forms.
STEMS = (4, 5, 6, 7, 8)
# Only features whose presence in a document depends clearly on its label are learned from:
# a chi-square value that chance reaches less than once in 100,000 features.
LEAST_CHI_SQUARE = 19.5
# Training reads at most this many labelled documents of each class, those whose ids hash lowest.
SAMPLE_PER_CLASS = 4000
# Up to so many labels are sent to all tasks, some 50 MB; more meet their documents in a shuffle.
BROADCAST_LABELS = 2_000_000
SPAN_TYPE = "array<struct<start:int,end:int,score:double>>"


def word_features(word: str) -> list[int]:
    """Feature numbers of one lower-cased word."""
    parts = {word, *(f"{word[:n]}-" for n in STEMS if n <= len(word))}
    return sorted({xxhash.xxh32_intdigest(part) % FEATURES for part in parts})


class Remembered(dict):
    """Answers of a function of one word, kept for up to ``most`` words."""

    def __init__(self, function, most: int = 500_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.function(word)
        return value


def sentences(text: str) -> list[tuple[int, int, set[str]]]:
    """(start, end, different words) of every sentence with a word; positions count code points."""
    found = ((m.start(), m.end(), set(WORD.findall(m.group().lower()))) for m in SENTENCE.finditer(text))
    return [sentence for sentence in found if sentence[2]]


@dataclass
class ToxicityModel:
    """Weights of the sentence classifier; ``shift`` restores the class balance of the whole data."""

    weights: np.ndarray
    bias: float
    shift: float

    def word_weight(self, word: str) -> float:
        return float(self.weights[word_features(word)].sum())

    def score(self, found: list[tuple[int, int, set[str]]], weight_of: Remembered) -> tuple[float, list[float]]:
        """Document score and sentence scores; a document without sentences scores as one empty sentence."""
        logits = np.array([sum(map(weight_of.__getitem__, words)) for _, _, words in found] or [0.0]) + self.bias
        taking_part = logits > -self.shift
        taking_part[logits.argmax()] = True
        clean = np.logaddexp(0, logits[taking_part]).sum()
        odds = np.log(-np.expm1(-clean)) + clean + self.shift
        return float(1 / (1 + np.exp(-odds))), (1 / (1 + np.exp(-logits))).tolist()


@dataclass
class Bags:
    """Labelled documents as flat arrays: the features of all sentences, and the owners."""

    labels: np.ndarray
    features: np.ndarray
    sentence_of: np.ndarray  # of each feature
    bag_of: np.ndarray  # of each sentence


def telling_features(labelled: DataFrame) -> np.ndarray:
    """Features that occur in toxic documents of ``(toxic, text)`` clearly more or less often than in clean ones."""
    def scan(batches):
        known, totals = Remembered(word_features), np.zeros((2, FEATURES + 1), np.int64)
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                present = {f for word in set(WORD.findall(text.lower())) for f in known[word]}
                totals[toxic, [*present, FEATURES]] += 1  # the last column counts documents
        seen = np.flatnonzero(totals.any(0))
        yield {"feature": seen, "clean": totals[0, seen], "toxic": totals[1, seen]}

    table = (map_batches(labelled, scan, "feature int, clean long, toxic long").groupBy("feature")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    feature, b, a = (table[name].to_numpy() for name in ("feature", "clean", "toxic"))
    n0, n1 = b[feature == FEATURES].sum(), a[feature == FEATURES].sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        pooled = (a + b) / (n0 + n1)
        chi = (a / n1 - b / n0) ** 2 / (pooled * (1 - pooled) * (1 / n0 + 1 / n1))
    return np.sort(feature[(chi > LEAST_CHI_SQUARE) & (feature < FEATURES)])


def fit(bags: Bags, used: np.ndarray, toxic_share: float, steps: int = 600, rate: float = 0.2, decay: float = 1e-6) -> ToxicityModel:
    """Noisy-or maximum likelihood with Adam; only the features in ``used`` get a weight.

    Both classes weigh the same in training; ``toxic_share`` is the share in the data at large.
    ``decay`` pulls on a weight far less than a single document does, so that one insult that only toxic
    documents hold is enough to tell one.
    With one class only there is nothing to learn, and every text gets a score that follows its length alone.
    """
    weights, bias, labels = np.zeros(FEATURES), -5.0, bags.labels
    prior = float(np.log(toxic_share / (1 - toxic_share))) if 0 < toxic_share < 1 else 0.0
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(weights, bias, prior)
    column = np.full(FEATURES, -1)
    column[used] = np.arange(len(used))
    flat = column[bags.features]
    # Sentences without a telling feature all score alike, so they are only counted.
    telling, sentence_of = np.unique(bags.sentence_of[flat >= 0], return_inverse=True)
    flat, bag_of = flat[flat >= 0], bags.bag_of[telling]
    plain = np.bincount(bags.bag_of, minlength=len(labels)) - np.bincount(bag_of, minlength=len(labels))
    weight_of = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    w = np.append(np.zeros(len(used)), bias)
    moment, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        logits = np.bincount(sentence_of, w[flat], len(bag_of)) + w[-1]
        clean = np.bincount(bag_of, np.logaddexp(0, logits), len(labels)) + plain * np.logaddexp(0, w[-1])
        clean = np.maximum(clean, 1e-9)
        # The loss falls by 1 / (exp(clean) - 1) per unit of a toxic document, and grows by 1 for a clean one.
        pull = weight_of * np.where(labels > 0, -1 / np.expm1(np.minimum(clean, 50)), 1.0)
        slope = pull[bag_of] / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(flat, slope[sentence_of], len(used)) + decay * w[:-1],
                             slope.sum() + (pull @ plain) / (1 + np.exp(-w[-1])))
        moment, square = 0.9 * moment + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        w -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]), prior)


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on documents with a 0/1 ``toxic`` label.

    All of them decide which features are telling.  The weights are fitted on at most ``per_class``
    documents of each class, of which only the telling features reach the driver, not texts.  Null labels and null texts are left out.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)").distinct()
    shares = {row.toxic: row["count"] for row in marked.groupBy("toxic").count().collect()}
    few = sum(shares.values()) <= BROADCAST_LABELS
    labelled = documents.select("doc_id", "text").where("text IS NOT NULL").join(
        F.broadcast(marked) if few else marked, "doc_id")
    used = telling_features(labelled.select("toxic", "text"))
    chosen = [marked.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for toxic in (0, 1)]
    rows = store(documents.select("doc_id", "text").where("text IS NOT NULL")
                 .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text"), "toxicity-sample")

    def scan(batches):
        telling = set(used.tolist())
        known = Remembered(lambda word: [f for f in word_features(word) if f in telling])
        for batch in batches:
            found = [[[f for word in words for f in known[word]] for _, _, words in sentences(text)] or [[]]
                     for text in batch.column("text").to_pylist()]
            yield {"toxic": batch.column("toxic"), "found": found}

    table = map_batches(rows, scan, "toxic int, found array<array<int>>").toArrow().combine_chunks()
    found = table["found"].combine_chunks()
    each = found.flatten()
    bags = Bags(table["toxic"].to_numpy().astype(float), each.flatten().to_numpy(),
                np.repeat(np.arange(len(each)), each.value_lengths().to_numpy()),
                np.repeat(np.arange(len(found)), found.value_lengths().to_numpy()))
    return fit(bags, used, shares.get(1, 0) / max(1, sum(shares.values())))


def score_toxicity(documents: DataFrame, model: ToxicityModel, sentence_limit: float = 0.5) -> DataFrame:
    """``(doc_id, score, offending)``: the noisy-or of all sentences, and the sentences above the limit.

    Null and wordless texts score as one empty sentence, which is close to 0.  Repeated rows are
    scored one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        weight_of = Remembered(shared.value.word_weight)
        for batch in batches:
            scores, spans = [], []
            for text in batch.column("text").to_pylist():
                found = sentences(text or "")
                score, each = shared.value.score(found, weight_of)
                scores.append(score)
                spans.append([{"start": a, "end": b, "score": s}
                              for (a, b, _), s in zip(found, each) if s >= sentence_limit])
            yield {"doc_id": batch.column("doc_id"), "score": scores, "offending": spans}

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), scan,
                       f"doc_id {kind}, score double, offending {SPAN_TYPE}")


def drop_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``documents``, with all columns, without those that score ``limit`` or more.

    Texts are scored and dropped in the task that reads them, so none is shuffled and rows with null
    or repeated ids are judged one by one.  Null and wordless texts stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        weight_of = Remembered(shared.value.word_weight)
        for batch in batches:
            scores = [shared.value.score(sentences(text or ""), weight_of)[0] for text in batch.column("text").to_pylist()]
            kept = batch.filter(pa.array([score < limit for score in scores], pa.bool_()))
            yield {name: kept.column(name) for name in kept.schema.names}

    return map_batches(documents, scan, documents.schema)


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels of four fifths of the documents and score all of them."""
    model = train(documents, labels.where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending")
