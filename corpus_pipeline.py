"""Prepares a corpus of documents for model training, stage by stage.

Each stage takes what the one before it kept and returns documents of the same
columns; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinstate.llm import byte_bpe, mixing, quality_rules, secrets, simhash
from twinstate.llm.common import materialize, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a placeholder for each secret in their texts."""
    return secrets.redact(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of rare languages repeated to meet the target weights."""
    return mixing.mix(docs, mixing.labelled_languages(docs, read_table(spark, folder, "labels")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.tokenized(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("language mix", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is written and reread."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
