"""Find benchmark items inside documents by MinHash containment search.

An item is short and a document may be long, so their likeness says little; what counts is how many
of the item's word shingles the document contains. Items are partitioned by size. The sketch of an
item holds its smallest shingle hashes, one more than the most that a match may miss at that size.
So every document with a match contains a sketch value, and the search overlooks none. Shingles that
several items share come last in a sketch's order, so a phrase common to many items does not pair each
document that has it with all of them. Candidates are then confirmed on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.scale import KeyFilter, settled
from barsmith.llm.words import LOWER, SPACE, SpanHasher, blocks, shingles, split_words

SHINGLE_WORDS = 5
FILTER_BITS = 22
SMALL_KEYS = 500_000  # keys that every executor can hold
# Punctuation parts words, so quotes or changed marks around a passage do not hide it.
MARKS = SPACE.copy()
MARKS[[b for b in range(128) if not chr(b).isalnum()]] = True


def text_shingles(texts: DataFrame, key: str, text: str, kept: KeyFilter | None = None, among: KeyFilter | None = None) -> DataFrame:
    """Distinct word shingles (key, shingle) of every text.

    With filters, only texts with a shingle that ``kept`` lets through count, and of those only the
    shingles that ``among`` lets through.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(LOWER)
        for batch in batches:
            row = 0
            for block in blocks(batch.column(1)):
                words = split_words(block.data, block.bounds, MARKS)
                hashes, first = shingles(hasher(block.data, words.starts, words.ends), words.first, SHINGLE_WORDS, True)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                if kept is not None:
                    hit = np.zeros(len(first) - 1, bool)
                    hit[owner[kept(hashes)]] = True
                    chosen = np.flatnonzero(among(hashes))
                    chosen = chosen[hit[owner[chosen]]]
                    hashes, owner = hashes[chosen], owner[chosen]
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                fresh = np.ones(len(hashes), bool)
                fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                keys = batch.column(0).take(pa.array(owner[fresh] + row))
                yield pa.RecordBatch.from_arrays([keys, pa.array(hashes[fresh].view(np.int64))], names=[key, "shingle"])
                row += len(block.bounds) - 1

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).where(F.col(key).isNotNull()).mapInArrow(read, f"`{key}` {kind}, shingle long")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least_containment: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item it contains: both keys, ``shared`` and ``containment``.

    ``containment`` is the share of the item's distinct five-word shingles found in the document,
    ``shared`` their number. ASCII case, white space and punctuation don't matter. An item of fewer
    than five words is found only as a document's whole text, since such phrases occur everywhere. Texts
    without words and rows without a key match nothing; repeated rows count once.
    Only shingles that a fixed-size filter takes for a benchmark's leave the scan.
    """
    items = text_shingles(benchmark.select(F.col(item).alias("_item"), item_text), "_item", item_text).distinct()
    holders = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("_holders"))
    rarest_first = Window.partitionBy("_item").orderBy("_holders", "shingle")
    size = F.count(F.lit(1)).over(Window.partitionBy("_item"))
    ranked = items.join(holders, "shingle").select("_item", "shingle", size.alias("_size"), F.row_number().over(rarest_first).alias("_rank"))
    # Sizes from one power of two to the next share a sketch length.
    largest = F.pow(2.0, F.floor(F.log2("_size")) + 1) - 1
    in_sketch = F.col("_rank") <= F.floor(largest * (1 - least_containment) + 1e-9) + 1
    known = settled(ranked.select("_item", "shingle", "_size", in_sketch.alias("_in_sketch")))
    sketches = known.where("_in_sketch").select("_item", "shingle")

    filters = KeyFilter(sketches, "shingle", FILTER_BITS), KeyFilter(known, "shingle", FILTER_BITS)
    found = settled(text_shingles(docs, key, text, *filters).distinct())
    candidates = found.join(sketches, "shingle").select(key, "_item").distinct()
    return (
        candidates.join(known, "_item")
        .join(found, [key, "shingle"])
        .groupBy(key, F.col("_item").alias(item))
        .agg(F.count(F.lit(1)).alias("shared"), F.max("_size").alias("_size"))
        .where(F.col("shared") >= least_containment * F.col("_size") - 1e-9)
        .select(key, item, "shared", (F.col("shared") / F.col("_size")).alias("containment"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that contain no benchmark item.

    Up to ``SMALL_KEYS`` keys are sent to the documents, so that no text is shuffled; more are joined.
    """
    leaks = settled(find_leaks(docs, benchmark, key=key, **options).select(F.col(key).alias("_leak")).distinct())
    if leaks.count() <= SMALL_KEYS:
        leaks = F.broadcast(leaks)
    return docs.join(leaks, F.col(key) == F.col("_leak"), "left_anti")
