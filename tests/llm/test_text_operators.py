"""The text operators against brute force, round trips and small invented rows."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lightpath.llm import (components, language, leaks, packing, passages, pii, quality, sharding, simhash, tokens,
                           toxicity, urls)

SCHEMA = "doc_id long, text string, lang string, source string, node string, fill string"
ODD = [None, "", " \n\t", "a", "x" * 50_000, "word " * 9000, "é中 \U0001F600"]


def table(spark, texts, **columns):
    """Documents with nulls beside them, and two extra columns whose names clash with the operators' own."""
    rows = [(i, text, columns.get("lang", [None] * len(texts))[i], None, "n", "f") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))


@pytest.fixture(scope="module")
def rng():
    return np.random.default_rng(5)


OPERATORS = {
    "packing": packing.pack_documents, "passages": passages.repeated_passages, "sharding": sharding.shard_documents,
    "quality": quality.judge_quality, "language": language.language_report, "simhash": simhash.near_duplicates,
    "personal data": pii.span_report,
    "leaks": lambda docs: leaks.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "toxicity": lambda docs: toxicity.toxicity_report(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    docs = table(spark, ODD + ODD)
    odd, empty = OPERATORS[name](docs), OPERATORS[name](docs.where("doc_id < 0"))
    assert empty.count() == 0
    if name not in ("leaks", "passages"):
        assert {r.doc_id for r in odd.select("doc_id").collect()} == set(range(2 * len(ODD)))
    else:
        odd.collect()


def test_token_ids_equal_the_published_tokenizer():
    reference = pytest.importorskip("tokenizers").Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["It's  a test,\n\n  yes \t1234!", "  ñandú 中文　x\r\n", "", "a" * 3000,
                 "a<|endoftext|>b", "x  <|endoftext|> \n<|endoftext|><|endoftext|", "<|endoftext|>"]:
        assert tokens.token_ids(text, tokens.default_ranks()).tolist() == reference.encode(
            text, add_special_tokens=False).ids


def test_packing_is_a_round_trip(spark, rng):
    texts = [sentence(rng, int(n)) for n in rng.integers(1, 900, 60)]
    rows = packing.pack_documents(table(spark, texts)).collect()
    ids = {i: np.append(tokens.token_ids(t, tokens.default_ranks()), np.uint32(0)).astype("<u4") for i, t in enumerate(texts)}
    for doc, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.doc_id, r.piece)), lambda r: r.doc_id):
        at = 0
        for n, piece in enumerate(pieces):
            part = ids[doc][at:at + piece.length]
            assert (piece.piece, piece.start, piece.ids_crc32) == (n, at, zlib.crc32(part.tobytes()))
            at += piece.length
        assert at == len(ids[doc])
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    total = sum(map(len, ids.values()))
    assert max(sequences.values()) <= 2048 and len(sequences) <= 1 + total / 2048 * 1.05


def test_long_gaps_do_not_stop_the_tokenizer(spark):
    reference = pytest.importorskip("tokenizers").Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for gap in (" " * 12_000, "\n" * 12_001, " \t" * 6000, "\u2003" * 11_000):
        for text in (f"a{gap}b", f"{gap}<|endoftext|>{gap}", f"{gap}. {gap}é"):
            assert tokens.token_ids(text, tokens.default_ranks()).tolist() == reference.encode(
                text, add_special_tokens=False).ids
    assert len(tokens.token_ids("a" + " " * 2_000_000 + "b", tokens.default_ranks())) > 1


# Texts of a million characters: one gap, one word, one line, one line of capitals and digits.
LONG = ["a" + " " * 1_000_000 + "b", "w" * 1_000_000, "one line of words " * 55_000, "AB12 " + "A1B2C3D4 " * 110_000]


@pytest.mark.parametrize("name", ["packing", "passages", "sharding", "quality", "language", "simhash", "personal data", "leaks"])
def test_a_million_characters(spark, name):
    docs = table(spark, [*LONG, "one line of words one line"])
    items = docs.where("doc_id = 4").selectExpr("doc_id AS item_id", "text")
    found = leaks.find_leaks(docs, items) if name == "leaks" else OPERATORS[name](docs)
    assert {r.doc_id for r in found.select("doc_id").distinct().collect()} == {
        "leaks": {2, 4}, "passages": {2, 3}}.get(name, {0, 1, 2, 3, 4})


def test_hosts_with_very_many_dots(spark):
    host = "a." * 40_000
    pages = spark.createDataFrame([(0, f"http://{host}example.org/es/1"), (1, f"http://{host}"), (2, "http://org./")],
                                  "page_id long, url string")
    assert [r.rule for r in urls.filter_urls(pages).orderBy("page_id").collect()] == ["example.org/es/", None, None]


def test_places_of_leaks_count_the_original_letters(spark, rng):
    item, before = sentence(rng, 30), "\u0130stanbul " * 20  # this letter becomes two in lower case
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    row = leaks.find_leaks(table(spark, [before + item]), bench).first()
    assert (row.start, row.end) == (len(before), len(before) + len(item))


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(7, 7), (500, 500)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 400)}


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_equal_brute_force(spark, rng):
    base = [sentence(rng, 200) for _ in range(12)]
    texts = base + [t + " end" for t in base[:6]] + base[:3] + ["", "\x0b", "ÀB c", "one two three"]
    prints = [slow_fingerprint(t) for t in texts]
    names = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                names[i] = names[j] = min(names[i], names[j])
    rows = {r.doc_id: r for r in simhash.near_duplicate_report(table(spark, texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == names


@pytest.mark.parametrize("tile", [40, 5000])
def test_tiles_lose_no_link(spark, rng, tile):
    values = rng.integers(0, 2**64, 150, np.uint64)
    values = np.unique(np.concatenate([values, values ^ (np.uint64(5) << rng.integers(0, 60, 150, np.uint64))]))
    links = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long"), 4, tile)
    linked = {v for r in links.collect() for v in r}
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    assert linked == set(values.view(np.int64)[near.sum(1) > 1].tolist())


def test_pasted_and_edited_passages_are_found(spark, rng):
    passage = ". ".join(sentence(rng, 18) for _ in range(3))
    plain = sentence(rng, 60)  # no punctuation at all
    edited = passage.split()
    edited[-1] = "changed"
    texts = [f"{sentence(rng, 30)} {part} {sentence(rng, 30)}" for part in (passage, passage, plain, plain, " ".join(edited))]
    texts += [sentence(rng, 120) for _ in range(5)]
    rows = passages.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3, 4}
    for group, members in itertools.groupby(sorted(rows, key=lambda r: r.group), lambda r: r.group):
        assert sum(not r.removed for r in members) == 1


def test_passages_of_short_sentences_and_lines_are_found_whole(spark, rng):
    for end in (". ", "\n"):
        passage = end.join(sentence(rng, 7) for _ in range(8))
        texts = [f"{sentence(rng, n)}{end}{passage}{end}{sentence(rng, 30)}" for n in (20, 33)]
        rows = passages.repeated_passages(table(spark, texts)).where("removed").collect()
        at = texts[1].index(passage)
        covered = {i for r in rows for i in range(r.start, r.end)}
        assert {r.doc_id for r in rows} == {1} and len(covered & set(range(at, at + len(passage)))) > 0.9 * len(passage)


def test_a_paragraph_with_two_changed_words_is_a_copy(spark, rng):
    paragraph = ". ".join(sentence(rng, 20) for _ in range(5))
    edited = paragraph.split()
    edited[30] = edited[70] = "changed"
    texts = [f"{sentence(rng, 40)}\n{part}\n{sentence(rng, 40)}" for part in (paragraph, " ".join(edited))]
    rows = passages.repeated_passages(table(spark, texts)).where("removed").collect()
    at = texts[1].index("\n") + 1
    assert (1, at, at + len(" ".join(edited))) in {(r.doc_id, r.start, r.end) for r in rows}


def test_a_sentence_is_no_copy_of_its_own_paragraph(spark, rng):
    texts = [f"Oh no. {sentence(rng, 30)}.", "no. " * 40]
    rows = passages.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in rows} == {1}
    kept = [r for r in rows if not r.removed]
    assert len(kept) == 1 and all(r.start >= kept[0].end for r in rows if r.removed)


def test_url_rules(spark):
    pages = spark.createDataFrame(list(enumerate([
        "http://a.Example.org/es/x?q", "https://example.org/en/12#t", "http://x.org/en/1", "http://b.com/de/1",
        "http://b.com/fr/", "http://notexample.net", "no url", None, "http://org/"])), "page_id long, url string")
    rows = {r.page_id: r for r in urls.filter_urls(pages).collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in range(9)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/de/", "block"),
        ("com/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow")]
    assert (rows[0].host, rows[0].path, rows[7].host) == ("a.example.org", "/es/x", "")


def test_shards_are_level_and_places_gapless(spark, rng):
    rows = sharding.shard_documents(table(spark, ["x" * int(n) for n in rng.integers(0, 900, 800)]), 4).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    for shard in range(4):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_the_shard_map_is_read_edited_and_stored(spark, rng, tmp_path):
    docs, folder = table(spark, ["x" * int(n) for n in rng.integers(0, 900, 800)]), str(tmp_path / "map")
    shards = [{r.doc_id: (r.shard, r.size) for r in sharding.shard_documents(docs, n, folder=folder).collect()} for n in (4, 4, 5)]
    total = sum(size for _, size in shards[0].values())
    moved = [sum(a[i][1] for i in a if a[i] != b[i]) / total for a, b in zip(shards, shards[1:])]
    assert moved[0] < 0.01 and moved[1] < 0.25 and {shard for shard, _ in shards[2].values()} == set(range(5))
    assert sharding.newest_map(spark, folder)[0] >= 2


def test_boilerplate_lines_are_removed(spark, rng):
    notice, own = "Home |  About us", [sentence(rng, 9) for _ in range(40)]
    texts = [f"{line}\n\n{notice.upper() if i % 2 else notice}\n{own[0]}" for i, line in enumerate(own[1:])] + [None, "", notice]
    cleaned = {r.doc_id: r.text for r in quality.remove_boilerplate(table(spark, texts)).collect()}
    assert [cleaned[i] for i in range(42)] == [f"{line}\n" for line in own[1:]] + [None, "", ""]


def test_quality_figures_and_boilerplate(spark, rng):
    assert quality.measure("a b c a b c x".encode())["n_repeat_words"] == 6
    assert quality.measure("é# a\n\né# a\nb".encode()) | {"lines": 0} == {
        "n_words": 5, "word_chars": 7, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 0, "lines": 0}
    menu = sentence(rng, 60)
    texts = [menu + "\nshort" for _ in range(30)] + [menu + "\n" + sentence(rng, 200)] + [sentence(rng, 100) for _ in range(9)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(table(spark, texts)).collect()}
    assert [kept[i] for i in range(40)] == [False] * 30 + [True] * 10


def test_leaks_survive_edits(spark, rng):
    items = [sentence(rng, 40) for _ in range(4)]
    words = items[1].split()
    words[7:8], words[30] = ["put", "in"], "changed"
    texts = [f"{sentence(rng, 50)} {items[0].upper()}! {sentence(rng, 50)}", " ".join(words), sentence(rng, 200)]
    bench = spark.createDataFrame(list(enumerate([*items, None, "too short"])), "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(table(spark, texts), bench).collect()}
    assert set(rows) == {(0, 0), (1, 1)} and rows[0, 0].share == 1 and 0.8 < rows[1, 1].share < 1
    assert texts[0][rows[0, 0].start:rows[0, 0].end] == items[0].upper()


def test_leaks_survive_an_edit_in_every_tenth_word(spark, rng):
    item = sentence(rng, 40)
    edited = " ".join("changed" if i % 10 == 5 else word for i, word in enumerate(item.split()))
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    around = [sentence(rng, 50), sentence(rng, 50)]
    for texts in ([edited], [edited, item], [edited, item, item]):
        texts = [f"{around[0]} {text} {around[1]}" for text in texts]
        rows = {r.doc_id: r for r in leaks.find_leaks(table(spark, texts), bench).collect()}
        assert set(rows) == set(range(len(texts))) and rows[0].share == pytest.approx(0.85)


def test_every_copy_of_an_item_with_a_repeated_phrase_is_found(spark, rng):
    phrase = sentence(rng, 6)
    item = " ".join([sentence(rng, 8), phrase, sentence(rng, 7), phrase, sentence(rng, 13)])
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    rows = leaks.find_leaks(table(spark, [f"{item} {item} {item}"]), bench).collect()
    assert sorted((r.start, r.end, r.share) for r in rows) == [
        (i * (len(item) + 1), i * (len(item) + 1) + len(item), 1.0) for i in range(3)]


def test_personal_data_spans(spark):
    # All of these are invented for the test.
    text = "é a@b.c_d@e.fg 1.2.3.4 999.1.1.1 card 4111 1111 1111 1111 +1 (555) 010-9999 IBAN GB82 WEST 1234 5698 7654 32"
    row = pii.span_report(table(spark, [text])).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 1, 1, 1)
    kinds = [s.split(":") for s in row.spans.split(",")]
    assert [text[int(a):int(b)] for _, a, b in kinds][:3] == ["a@b.c", "_d@e.fg", "1.2.3.4"] and kinds[-1][0] == "iban"
    base = ",".join(":".join(k) for k in kinds if k[0] != "iban")
    assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert pii.mask("mail a@b.c now", pii.find_spans("mail a@b.c now")) == "mail <EMAIL> now"


@pytest.mark.parametrize("before, after", [
    ("", ""), ("", " BIC COBADEFF"), ("", " EUR 500"), ("", " 12 A"), ("REF AB12 ", " BIC"), ("", ", then")])
def test_account_numbers_among_capitals_and_numbers(before, after):
    # Published sample numbers, in invented sentences.
    for code in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947"):
        text = f"IBAN {before}{code}{after}"
        assert [text[a:b] for a, b in pii.ibans(text)] == [code]
    assert not list(pii.ibans("IBAN DE88 3704 0044 0532 0130 00" + after))


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels")]


def test_language_on_held_out_documents(corpus):
    docs = corpus[0]
    found = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def test_toxicity_on_held_out_documents(corpus):
    docs, labels = corpus
    found = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").where("held_out")
    share = {r.toxic: r.p for r in found.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert share[1] > 0.7 and share[0] < 0.02


def test_long_harmless_texts_are_not_toxic(corpus):
    docs, labels = corpus
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    rows = docs.join(labels, "doc_id").where("text IS NOT NULL").select("text", "toxic").orderBy("doc_id").collect()
    weight_of = toxicity.Remembered(model.word_weight)
    clean = "\n".join([r.text for r in rows if not r.toxic][:400])
    worst = max((s for r in rows[:400] if r.toxic for s in [toxicity.sentences(r.text)]), key=lambda s: model.score(s, weight_of)[0])
    assert model.score(toxicity.sentences(clean), weight_of)[0] < 0.5
    assert model.score(toxicity.sentences(clean) + worst, weight_of)[0] >= 0.5


def test_one_known_insult_is_enough():
    # Made-up documents of ten sentences; toxic ones hold one to five of ten insults, each in its own sentence.
    draw, toxic = np.random.default_rng(3), np.arange(900) % 9 == 0
    insults = [draw.choice(10, int(draw.integers(1, 6)), replace=False) if bad else [] for bad in toxic]
    bags = toxicity.Bags(toxic.astype(float), np.concatenate(insults).astype(int),
                         np.array([10 * i + j for i, found in enumerate(insults) for j in range(len(found))]), np.arange(9000) // 10)
    model = toxicity.fit(bags, np.arange(10), toxic.mean())
    weight_of = {"harmless": 0.0} | {str(i): model.weights[i] for i in range(10)}
    assert all(model.score([(0, 1, {str(i)}), (1, 2, {"harmless"})], weight_of)[0] >= 0.5 for i in range(10))
    assert model.score([(0, 1, {"harmless"})] * 100, weight_of)[0] < 0.01


def common_runs(a, b, least):
    """(place in a, place in b, length) of the maximal runs of words that two lists share."""
    lengths = np.zeros(len(b) + 1, int)
    for i, word in enumerate([*a, None]):
        row = np.zeros(len(b) + 1, int)
        row[1:] = np.where(np.array(b) == word, lengths[:-1] + 1, 0)
        for j in np.flatnonzero((lengths >= least) & (np.append(row[1:], 0) == 0)):
            yield i - lengths[j], j - lengths[j], int(lengths[j])
        lengths = row


def test_shared_runs_of_words_are_found_as_brute_force_finds_them(spark, rng):
    passages_ = [sentence(rng, int(n)) for n in rng.integers(20, 90, 8)]
    texts = []
    for draw in [rng] * 40 + rng.spawn(1) * 12:
        parts = [sentence(draw, int(draw.integers(5, 60))), str(draw.choice(passages_)), sentence(draw, int(draw.integers(5, 60)))]
        texts.append(str(draw.choice([" ", ".\n", ", "])).join(parts if draw.random() < 0.6 else parts[::2]))
    rows = passages.repeated_passages(table(spark, texts)).collect()
    removed = {(r.doc_id, i) for r in rows if r.removed for i in range(r.start, r.end)}
    words = [text.replace(",", " ").replace(".", " ").split() for text in texts]
    begins = [[m.start() for m in re.finditer(r"\w+", text)] for text in texts]
    wanted, allowed = 0, set()
    for x, y in itertools.combinations(range(len(texts)), 2):
        for _, j, n in common_runs(words[x], words[y], 16):
            places = {(y, begins[y][k]) for k in range(j, j + n)}
            allowed |= places
            if n >= 32:
                wanted += n
                assert len(places & removed) >= n - 1, (x, y, j, n, sorted(places - removed))  # every long copy is found, to its last word
    assert wanted > 1000 and {p for p in removed if p[1] in begins[p[0]]} <= allowed


def test_removed_text_is_never_lost(spark, rng):
    phrase = sentence(rng, 7)
    texts = [" ".join([phrase] * 30), " ".join([phrase] * 12), "x y " * 400, "ab " * 5000]
    rows = passages.repeated_passages(table(spark, texts)).collect()
    left = [set(re.findall(r"\w+", text)) for text in texts]
    for i, text in enumerate(texts):
        gone = {k for r in rows if r.removed and r.doc_id == i for k in range(r.start, r.end)}
        left[i] = set(re.findall(r"\w+", "".join(" " if k in gone else c for k, c in enumerate(text))))
    assert set.union(*left) == set(re.findall(r"\w+", " ".join(texts)))
