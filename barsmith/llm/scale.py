"""Helpers that keep corpus jobs balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpoint_dir

ROWS_PER_CHUNK = 100_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there on.

    Nothing reads the shuffle files behind it any more, so they go at once; else they would pile up
    on disk until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a plan has the setting of the time it was made
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem


def chunk_count(rows: int) -> int:
    """Chunks for :func:`running_total`: at least 64, and more as the table grows."""
    return max(64, math.ceil(rows / ROWS_PER_CHUNK))


def running_total(df: DataFrame, group: str, value: str, order: list[str], out: str, chunks: int) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows before this one in its group.

    Rows of a group stand in the order of (chunk, ``order``), the chunk being a hash of the order
    columns. Sums within a chunk come from one window per (group, chunk), those of earlier chunks
    from a table with a row for each, so a group never has to fit into one task. ``group`` must not
    be null; ``df`` is read twice and should be cheap or settled.
    """
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sums = dealt.groupBy(group, "_chunk").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value).over(within), F.lit(0))
    return dealt.join(offsets, [group, "_chunk"]).withColumn(out, F.col("_offset") + before).drop("_chunk", "_offset")


def labelled_sample(docs: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of each non-null ``label`` value, the same ones on every run.

    A row is picked by a hash of its key against its class's share, so one pass over the narrow
    columns finds the shares and no class is sorted or gathered.
    """
    known = docs.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_class / size)).otherwise(share)
    return known.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share * (1 << 30))


def in_training_part(key: str = "doc_id") -> Column:
    """True for rows a classifier may learn from; a third of the keys is held out of training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 != 1, F.lit(False))


class KeyFilter:
    """A bit map of 64-bit hashes with a fixed size: no hash that was put in is ever turned away.

    It is built from one row per 64 bits at most, so what reaches the driver and the tasks has the
    same bound whatever the number of hashes; with very many it only filters less.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int = 22):
        self.bits = bits
        slot = F.shiftrightunsigned(F.col(column), 64 - bits)
        word = slot.bitwiseAND(F.lit(63)).cast("int")
        rows = (
            hashes.select(F.shiftright(slot, 6).alias("at"), F.expr("1L").alias("one"), word.alias("bit"))
            .groupBy("at")
            .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("word"))
            .toPandas()
        )
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[rows["at"].to_numpy(np.int64)] = rows["word"].to_numpy(np.int64).view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) >> np.uint64(64 - self.bits)
        return (self.words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
