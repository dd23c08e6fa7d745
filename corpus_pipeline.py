"""Prepare a text corpus for training: documents in, numbered rows of eight shards out.

Each stage takes the rows that the one before it kept, and its result is written as Parquet before
the next stage starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barsmith.llm import decontaminate, languages, mixing, near_duplicates, shards
from barsmith.llm.queries import SHARDS, SOURCE_CYCLE
from barsmith.llm.scale import read_table
from barsmith.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; foreign ones, junk and those without letters go."""
    profiles = languages.learn_profiles(docs)
    return languages.keep_known_languages(docs, profiles, languages.learn_least_scores(docs, profiles))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as the source weights ask for them."""
    return mixing.mixed_documents(docs, cycle=SOURCE_CYCLE)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return shards.pack_shards(docs, SHARDS)


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("source_mix", mixed_by_source),
    ("shards", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    written = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
