"""Fingerprints, spelling variants and phrases against brute-force versions on small invented texts."""

import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lightpath.llm import collocations, sampling, spelling
from lightpath.llm.rows import map_batches
from lightpath.llm.words import byte_hashes

SCHEMA = "doc_id long, text string, lang string, word string, key long"
ODD = [None, "", " \n\t", "a", "x" * 60_000, "word " * 9000, "é中 \U0001F600", "ab" * 20_000 + "a", "ab" * 20_000]


def table(spark, texts, langs=None):
    """Documents with two extra columns whose names clash with the operators' own."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, text, lang, "w", 1) for i, (text, lang) in enumerate(zip(texts, langs))], SCHEMA)


@pytest.fixture(scope="module")
def rng():
    return np.random.default_rng(11)


def slow_words(texts):
    total = Counter()
    for doc, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            total[run] += 1
    return {word: n for word, n in total.items() if len(word) >= 7 and n >= 2}


def one_edit(a, b):
    """True if one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(texts):
    words = slow_words(texts)
    near = {a: sorted((b for b in words if one_edit(a, b)), key=lambda b: (-words[b], b)) for a in words}
    form = {a: bs[0] if bs and words[bs[0]] >= 10 * words[a] else None for a, bs in near.items()}
    out = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return out


def test_spelling_variants_equal_brute_force(spark, rng):
    # Few letters and long runs of one letter make many near words, also ones that several edits explain.
    base = ["".join(rng.choice(list("aabç"), int(n))) for n in rng.integers(7, 13, 60)] + ["Aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    often = rng.choice([1, 1, 2, 20, 300], len(base))
    texts = [" ".join(w for w, n in zip(base, often) for _ in range(int(n))) + "-×BĀ" for _ in range(4)]
    texts += ["ddddddd " * 2 + "dddddde " * 30 + "ddddddee " * 400, *ODD, *ODD]
    rows = spelling.spelling_variants(table(spark, texts)).collect()
    assert len(rows) == len(found := {tuple(r) for r in rows}) and found == slow_variants(texts)
    assert any(r.root not in (r.word, r.form) for r in rows) and any(r.n_near > 1 for r in rows)


def test_equally_frequent_forms_are_chosen_by_the_order_of_whole_words(spark):
    # Both forms of "bbcdefgh" are as frequent; the longer one sorts first, though "ab" sorts before "abb".
    for rare, forms in ("bbcdefgh", ("abcdefgh", "abbcdefgh")), ("xybbcdefg", ("xyabcdefg", "xyabbcdefg")):
        counted = spark.createDataFrame([(rare, 2), *((form, 40) for form in forms)], "word string, n long")
        found = {r.word: r for r in spelling.near_words(counted).collect()}
        assert (found[rare].n_near, found[rare].near, found[rare].near_n) == (2, min(forms), 40)


def slow_phrases(texts, langs, least=3):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            around = [b for q, b in found.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * b >= 80 * a for b in around):
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p), l, r))
        out |= {(lang, rank, p, -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:40], 1)}
    return out


@pytest.mark.parametrize("capacity", [1 << 21, 300])
def test_phrases_equal_brute_force(spark, rng, capacity):
    marks = ["", "", "", ",", ".", "\n", " "]
    texts = [" ".join(str(rng.choice(["Ab", "b", "c\x00", "É", "d"])) + str(rng.choice(marks)) for _ in range(150)) for _ in range(12)]
    texts += [None, "", "\t a", "b  Ab", "b\tAb", "x" * 60_000, "word " * 9000]
    langs = [["de", "en", None][i % 3] for i in range(len(texts))]
    found = collocations.collocations(table(spark, texts, langs), top=40, least_count=3, capacity=capacity).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == slow_phrases(texts, langs)


def test_phrases_are_counted_exactly_when_summaries_overflow(spark, rng, monkeypatch):
    lengths, count_runs = [], collocations.count_runs
    monkeypatch.setattr(collocations, "count_runs", lambda texts, length, maps: lengths.append(length) or count_runs(texts, length, maps))
    texts = [" ".join(map(chr, rng.integers(97, 123, 1000))) for _ in range(20)]
    rows = spark.createDataFrame([("en", text.encode()) for text in texts], "lang string, text binary")
    triples = Counter(text[i:i + 5] for text in texts for i in range(0, len(text) - 4, 2))
    found = {r.phrase: r.f for r in collocations.count_phrases(rows, 3, 3, capacity=200).where("words = 3").collect()}
    assert found == {triple: n for triple, n in triples.items() if n >= 3}
    assert lengths == [1, 2, 3, 3]  # summaries of three words were too small


def test_the_wording_of_a_phrase_is_not_sent_by_every_task_that_holds_it(spark, rng, monkeypatch):
    made = []
    monkeypatch.setattr(collocations, "map_batches", lambda *args: made.append(map_batches(*args)) or made[-1])
    texts = [" ".join(rng.permutation([f"w{i} v{i}" for i in range(200)])) for _ in range(64)]
    rows = spark.createDataFrame([("en", text.encode()) for text in texts], "lang string, text binary").repartition(16)
    counted = collocations.count_phrases(rows).where("words > 0").collect()
    assert {r.phrase: r.f for r in counted if r.words == 2} == {f"w{i} v{i}": 64 for i in range(200)}
    assert len(counted) == 600 and made[-1].where("words > 0").count() < 2 * len(counted)


def test_a_small_summary_keeps_every_frequent_key(rng):
    keys = rng.zipf(1.3, 40_000) % 5000
    summary = collocations.Summary(40_000 // 50, 50)
    for part in np.array_split(keys, 23):
        summary.add(*np.unique(part, return_counts=True))
    frequent = {k for k, n in Counter(keys.tolist()).items() if n >= 50}
    assert summary.error and len(summary.keys) <= 800 and frequent <= set(summary.frequent().tolist())


def test_words_hash_alike_only_if_all_their_bytes_are_equal():
    words = [b"a", b"a\0", b"\0", b"\0\0", b"abcdefgh", b"abcdefgh\0", b"abcdefghi", *(b"x" * n for n in (8, 16, 63, 64, 65, 5000))]
    words += [word[:-1] + b"y" for word in words if len(word) > 2]
    ends = np.cumsum([len(word) + 1 for word in words * 2]) - 1
    hashes = byte_hashes(b" ".join(words * 2), ends - [len(word) for word in words * 2], ends).tolist()
    assert hashes[:len(words)] == hashes[len(words):] and len(set(hashes)) == len(set(words))


@pytest.mark.parametrize("most", [1 << 30, 400, 0])
def test_a_task_passes_equal_phrases_on_once_as_far_as_they_fit(most):
    parts = [pa.table({"phrase": ["a b", f"only {i}"], "f": [i, 1]}) for i in range(50)]
    out = pa.concat_tables(collocations.added_up(iter(parts), ["phrase"], "f", most)).to_pylist()
    total = Counter()
    for row in out:
        total[row["phrase"]] += row["f"]
    assert total == Counter({"a b": sum(range(50)), **{f"only {i}": 1 for i in range(50)}})
    assert len(out) == 51 if most > 400 else len(out) > 51


def test_very_frequent_scores_are_exact(spark):
    rows = [("en", 2, "a b", 9 * 10**12), ("en", 1, "a", 9 * 10**12 + 1), ("en", 1, "b", 9 * 10**12)]
    row = collocations.score_phrases(spark.createDataFrame(rows, "lang string, words int, phrase string, f long")).first()
    assert row.score == 2000000 * 9 * 10**12 // (18 * 10**12 + 1)


def weight(text):
    return Counter({word: n * len(word) for word, n in Counter(text.encode().split()).items()})


def test_equal_picks_estimate_the_weighted_jaccard_similarity(rng):
    words = ["".join(rng.choice(list("abcdefgh"), int(n))) for n in rng.integers(1, 9, 200)]
    a = " ".join(rng.choice(words[:150], 300))
    prints = sampling.Fingerprints(4096)
    for low in (0, 20, 75, 150):
        b = " ".join([*a.split()[low:], *rng.choice(words[low:], 2 * low)])
        exact = sum((weight(a) & weight(b)).values()) / sum((weight(a) | weight(b)).values())
        x, y = prints.of([a.encode(), b.encode()])
        assert sampling.likeness(x, y) == pytest.approx(exact, abs=0.04)


def test_fingerprints_follow_the_order_of_ids(spark, rng):
    texts = [" ".join("".join(rng.choice(list("abcdé"), 5)) for _ in range(int(n))) for n in rng.integers(0, 90, 40)]
    texts += [*ODD, texts[3]]
    rows = sorted(sampling.fingerprint_report(table(spark, texts).repartition(7)).collect())
    plain = [text or "" for text in texts]
    prints = sampling.Fingerprints()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text, after in itertools.islice(zip(rows, plain, plain[1:] + plain[:1]), None):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        own, changed, other = prints.of([t.encode() for t in (text, edited, after)])
        assert (row.n_chars, row.fingerprint, row.edited_fingerprint) == (len(text), own.tobytes().hex(), changed.tobytes().hex())
        assert (row.near_edited, row.near_next) == ((own == changed).mean(), (own == other).mean())
    assert rows[3].fingerprint == rows[-1].fingerprint


@pytest.mark.parametrize("operator", [
    sampling.fingerprint_report, spelling.spelling_variants, collocations.collocations])
def test_empty_tables_and_null_ids(spark, operator):
    docs = table(spark, ["a b", "a b", None])
    assert operator(docs.where("doc_id < 0")).count() == 0
    nameless = docs.selectExpr("CAST(NULL AS BIGINT) AS doc_id", "text", "lang")
    assert operator(nameless).count() == (3 if operator is sampling.fingerprint_report else 0)
