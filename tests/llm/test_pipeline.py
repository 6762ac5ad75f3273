"""The document pipeline on invented rows with null and repeated ids."""

import numpy as np
import pytest

import corpus_pipeline
from lightpath.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, None, None, len(text or "")) for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    rng, folder = np.random.default_rng(8), str(tmp_path_factory.mktemp("corpus"))
    one, two, three, item = (sentence(rng, n) for n in (1000, 200, 200, 200))
    clean = [(100 + i, sentence(rng, 60)) for i in range(80)]
    toxic = [(200 + i, f"{sentence(rng, 30)}. You grumblewort snark {sentence(rng, 3)}.") for i in range(80)]  # invented insult
    special = [(1, one), (1, two), (None, three), (None, three), (2, one + " end"), (None, item), (None, toxic[0][1]), (3, None)]
    spark.createDataFrame([(i, int(i >= 200)) for i, _ in clean + toxic], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    documents(spark, clean + toxic + special).write.parquet(f"{folder}/documents.parquet")
    return folder, clean, {"one": one, "two": two, "three": three, "item": item}


def test_each_stage_drops_only_what_it_should(spark, case):
    folder, clean, texts = case
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert sorted(str(r.text) for r in left.collect()) == sorted(
        [t for _, t in clean] + [texts["one"], texts["two"], texts["three"], texts["three"], texts["one"] + " end",
                                 texts["item"], "None"])
    left = corpus_pipeline.drop_near_duplicates(spark, left, folder)
    found = [r.text for r in left.collect()]
    assert len(found) == len(clean) + 5 and {texts["two"], texts["three"], texts["item"], None} <= set(found)
    left = corpus_pipeline.drop_leaked(spark, left, folder)
    assert left.columns == list(corpus_pipeline.COLUMNS)
    assert left.count() == len(clean) + 4 and left.where(left.text == texts["item"]).isEmpty()


def test_pipeline_returns_every_remaining_document(spark, case):
    pieces = corpus_pipeline.run(spark, case[0])
    assert pieces.where("piece = 0").count() == len(case[1]) + 4
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_different_texts_under_one_id_stay_apart(spark, case):
    texts = case[2]
    docs = documents(spark, [(1, texts["one"]), (1, texts["two"]), (2, texts["two"]), (None, texts["three"]),
                             (None, texts["three"]), (5, texts["item"]), (None, texts["item"])])
    names = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert names == sorted([("1", "1"), ("1", "1"), ("2", "1"), ("None", "None"), ("None", "None"), ("5", "5"), ("None", "5")])
