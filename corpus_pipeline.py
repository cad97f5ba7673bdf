"""Preparing a text corpus for training a language model, stage by stage.

Each stage takes the documents that its predecessor kept and returns those that it keeps;
the last one adds how often the training mix repeats each. Stages pass documents on as
Parquet tables, so a stage that fails can be run again on its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontamination, exact_dedup, language_id, mixing, simhash
from orderlens.llm.text import benchmark, documents
from orderlens.session import store


def identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages of the labelled ones."""
    return language_id.in_known_language(docs, language_id.learned_profiles(docs))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_passages(docs, benchmark(spark, source_dir))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents of the training mix, with ``copies``."""
    return mixing.mixed(docs)


STAGES = [
    ("language identification", identified),
    ("exact de-duplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, source_dir))
    return docs
