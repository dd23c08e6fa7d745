"""Ready-made jobs: each applies one corpus operator to the tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import (
    archives,
    decontaminate,
    divergence,
    fingerprints,
    languages,
    lexical,
    mixing,
    near_duplicates,
    quality,
    shards,
    tokens,
    toxicity,
    urls,
)
from barsmith.llm.quality import SAMPLE_PER_CLASS
from barsmith.llm.scale import in_training_part, labelled_sample, read_table
from barsmith.session import scratch_path

SHARDS = 8
TOKEN_LIMIT = 1024
TOXIC_FROM = 0.7
GOOD_FROM = 0.5
# Source weights 1, 2 and 3 in turn; heavier sources come later in training.
SOURCE_CYCLE = (mixing.Schedule(1.0, -0.5), mixing.Schedule(2.0, 0.0), mixing.Schedule(3.0, 0.5))
SITE_RULES = [
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def held_out() -> Column:
    return (~in_training_part()).alias("held_out")


def labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """About ``per_class`` documents of each label to learn from; the highest of several labels counts.

    They are picked from the labels alone, so only their keys travel to the texts, never the texts.
    """
    known = labels.where(F.col(label).isNotNull() & in_training_part()).groupBy("doc_id").agg(F.max(label).alias(label))
    return docs.select("doc_id", "text").join(F.broadcast(labelled_sample(known, label, per_class)), "doc_id")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.prefix_token_counts(read_table(spark, folder, "documents"), file)
    total = F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")
    return counted.select("doc_id", "n_bytes", total.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into eight shards of near equal bytes, equal texts together."""
    packed = shards.pack_shards(read_table(spark, folder, "documents"), SHARDS)
    return packed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by site rules, and by path templates where no rule fits."""
    return urls.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from every document, and where in training."""
    mixed = mixing.curriculum(read_table(spark, folder, "documents"), cycle=SOURCE_CYCLE)
    taken = F.size("positions") * F.col("size")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "positions")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    profiles = languages.learn_profiles(docs.where(in_training_part()))
    return languages.predict_languages(docs, profiles).select("doc_id", held_out(), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(labelled(docs, read_table(spark, folder, "labels"), "toxic"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(labelled(docs, read_table(spark, folder, "labels"), "quality"))
    scored = quality.score_quality(docs, model)
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted, "passage", "attention")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles and a likeness of 0.8."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraph sketches of every document and its edited version, and how alike they are."""
    return fingerprints.compare_versions(read_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that tell each apart."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with every benchmark item, by weighted words."""
    return lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it stands in newly written archives: length and digest of its body, and the page it repeats."""
    written = scratch_path(spark, f"archives-{uuid.uuid4().hex}")
    pages = read_table(spark, folder, "pages")
    archives.write_archives(pages, written)
    stored = archives.read_archives(spark, written)
    kind = pages.schema["page_id"].dataType
    return stored.select(
        archives.key_of(F.col("record_id")).cast(kind).alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        "record_type",
        archives.key_of(F.col("refers_to")).cast(kind).alias("refers_to"),
    )
