"""From raw documents to balanced training shards, in five stages.

Each stage reads what the one before kept and returns the columns of
``documents``; the last adds each row's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import contamination, language, mixture, shards
from shelfwise.llm.near_duplicates import without_near_duplicates
from shelfwise.session import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that can't have a language: null, empty, or without any letter.

    All others stay, also in a corpus without labels to learn languages from.
    """
    model = language.fit(docs.select("text", "lang"))
    return language.with_language(docs, model, readable="__readable").where("__readable").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return without_near_duplicates(docs, words=5, percent=80)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least a twentieth of the words."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return contamination.with_contamination(docs, benchmark).where(~contamination.is_contaminated()).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources approach their target weights."""
    return mixture.mixed(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row a shard and a slot; shards are alike in bytes, words and rows."""
    return shards.with_shards(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("mixture", mixed_sources),
    ("shards", balanced_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
