"""Prepare the ``documents`` table for language-model training.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that its
predecessor kept. Stages are written as tables, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterpulse.llm import packing, simhash, substrings, surrogates, toxicity
from meterpulse.llm.common import materialise, read_corpus


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learnt lexicon doesn't reject."""
    return toxicity.drop_toxic(docs, read_corpus(spark, data_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document or place already has."""
    return _recounted(substrings.drop_repeated_passages(docs), docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with surrogates for personal data."""
    return _recounted(surrogates.replace_personal_data(docs, os.environ.get("SURROGATE_KEY", "corpus")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece of a document."""
    return packing.pack_sequences(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return docs.select(columns)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed sequences."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name)
    return docs
