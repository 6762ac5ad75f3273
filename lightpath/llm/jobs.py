"""The text operators as jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lightpath.llm import (collocations, language, leaks, packing, passages, pii, quality, sampling, sharding, simhash,
                           spelling, toxicity, urls)
from lightpath.sources.tables import read_table


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that occur in several places of the documents, and which copies to remove."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    return urls.filter_urls(read_table(spark, data_dir, "pages"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards of nearly equal bytes."""
    return sharding.shard_report(read_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of benchmark items inside documents."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from models trained on the labelled ones."""
    return language.language_report(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and the sentences that cause it."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.span_report(read_table(spark, data_dir, "documents"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    return sampling.fingerprint_report(read_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, with the frequent word that each may be a variant of."""
    return spelling.spelling_variants(read_table(spark, data_dir, "documents"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
