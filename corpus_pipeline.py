"""Cleans raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept, and writes Parquet.  All stages but the
last return the columns of ``documents``; the last returns one row per packed piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightpath.llm import leaks, packing, pii, simhash, toxicity
from lightpath.llm.rows import store
from lightpath.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


# Names a row by its id and text, so that null and repeated ids do not mix up different documents.
ROW = "concat_ws('/', doc_id, hex(xxhash64(text)))"


def rows_of(docs: DataFrame) -> DataFrame:
    """What the filters read: each text under the name of its row."""
    return docs.select(F.expr(ROW).alias("doc_id"), "text")


def keep(docs: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """The documents whose rows are (``left_semi``) or are not (``left_anti``) among the ``doc_id`` of ``names``."""
    names = store(names.select(F.col("doc_id").alias("row")).distinct(), "rows")
    return docs.select(F.expr(ROW).alias("row"), *COLUMNS).join(names, "row", how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below 0.5; the classifier learns from the ``labels`` table."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs.select(*COLUMNS), model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of equal rows."""
    first = simhash.near_duplicates(rows_of(docs)).where("doc_id = component_id")
    return keep(docs, first, "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    found = leaks.find_leaks(rows_of(docs), read_table(spark, sf_dir, "benchmark"))
    return keep(docs, found, "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, as in ``<EMAIL>``, and update the length."""
    return pii.mask_documents(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaked),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
