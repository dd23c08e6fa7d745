"""Rank all documents for a set of search items by the words they share.

A document matters only through its bag: how often it holds each term that any item asks for, and its
length. Many documents, copies above all, have equal bags. Equal bags form a class that is scored once;
only classes among an item's best are opened again, by ascending key.

Items are taken in blocks of bounded size, each with its own vocabulary, so that tasks never hold more
than one block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.scale import settled
from barsmith.llm.terms import NOT_LETTERS_OR_DIGITS, coded_terms, counted

TOP = 10
LENGTH_SHARE = 75  # of 100: how much a document's length counts
BLOCK_BYTES = 1 << 22  # of item texts searched for at once
SCORES = 1 << 21  # scores a task holds at once


class Items(NamedTuple):
    """Search items: their keys, all their terms, and for each term (from ``first``) the items that hold it, how often."""

    keys: pa.Array
    vocabulary: pa.Array
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def index_items(rows: pa.Table) -> Items:
    """Items of a table (key, text); rows that repeat count once, other texts of one key are joined."""
    texts: dict[Any, dict[str, None]] = {}
    for key, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
        texts.setdefault(key, {})[text or ""] = None
    column = pa.array([" ".join(t) for t in texts.values()], pa.string())
    held: Counter = Counter()
    for terms in coded_terms(column, NOT_LETTERS_OR_DIGITS):
        names = terms.names.to_pylist()
        held.update((names[c], t) for t, c in zip((terms.text + terms.rows.start).tolist(), terms.code.tolist(), strict=True))
    postings = sorted(held.items())
    vocabulary = list(dict.fromkeys(name for (name, _), _ in postings))
    place = {name: i for i, name in enumerate(vocabulary)}
    codes = np.array([place[name] for (name, _), _ in postings], np.int64)
    first = np.searchsorted(codes, np.arange(len(vocabulary) + 1))
    item, times = (np.array(x, np.int64) for x in ([i for (_, i), _ in postings], [n for _, n in postings]))
    return Items(pa.array(list(texts), rows.schema.field(0).type), pa.array(vocabulary, pa.large_string()), first, item, times)


def word_bags(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Rows ``doc, n, bag``: key, number of terms, and (code, count) of those in ``vocabulary`` as 32-bit integers."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms in coded_terms(batch.column(1), NOT_LETTERS_OR_DIGITS):
                rows = terms.rows.stop - terms.rows.start
                known = pc.index_in(terms.names, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
                code = known[terms.code] if len(known) else terms.code
                wanted = code >= 0
                keys, times = counted(terms.text[wanted] * len(vocabulary) + code[wanted])
                pairs = np.column_stack((keys % max(1, len(vocabulary)), times)).astype(np.int32)
                ends = np.searchsorted(keys, np.arange(rows + 1) * len(vocabulary)) * 8
                bag = pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(pairs.tobytes())])
                n = pa.array(np.bincount(terms.text, minlength=rows))
                yield pa.RecordBatch.from_arrays([batch.column(0)[terms.rows], n, bag.cast(pa.binary())], names=["doc", "n", "bag"])

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(bags, f"doc {kind}, n long, bag binary")


def unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and count of every entry of a column of bags."""
    rows = np.repeat(np.arange(len(bags)), pc.binary_length(bags).to_numpy() // 8)
    pairs = np.frombuffer(b"".join(bags.to_pylist()), np.int32).reshape(-1, 2).astype(np.int64)
    return rows, pairs[:, 0], pairs[:, 1]


def corpus_counts(bags: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and documents that hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms + 2, np.int64)
        for batch in batches:
            n = batch.column(0).to_numpy()
            total[:terms] += np.bincount(unpacked(batch.column(1))[1], minlength=terms)
            total[terms:] += np.count_nonzero(n), n.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms + 2)), pa.array(total)], names=["code", "total"])

    total = np.zeros(terms + 2, np.int64)
    for code, value in bags.select("n", "bag").mapInArrow(count, "code long, total long").groupBy("code").agg(F.sum("total")).collect():
        total[code] = value
    return int(total[terms]), int(total[terms + 1]), total[:terms]


def best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` entries of every item, highest score first, then lowest ``doc``."""
    order = np.lexsort((doc, -score, item))
    starts = np.flatnonzero(np.diff(item[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < top]


def score_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int, key: str) -> DataFrame:
    """The best ``top`` classes of every item in each partition: ``doc`` is a class's lowest key."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        names = ["item", "score", "doc", "bag", "m"]
        for batch in batches:
            step = max(1, SCORES // max(1, len(items.keys)))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                row, code, times = unpacked(part.column(1))
                length = part.column(2).to_numpy()[row]
                worth = weights[code] * ((1_000_000_000 * times) // (1000 * times + 8 * length))
                # One entry for each item that holds the term.
                holders = np.diff(items.first)[code]
                at = np.arange(holders.sum()) + np.repeat(items.first[code] - np.cumsum(holders) + holders, holders)
                scores = np.zeros(len(items.keys) * part.num_rows, np.int64)
                np.add.at(scores, items.item[at] * part.num_rows + np.repeat(row, holders), np.repeat(worth, holders) * items.times[at])
                scores = scores.reshape(len(items.keys), part.num_rows)
                if part.num_rows > top:
                    least = np.partition(scores, part.num_rows - top, axis=1)[:, part.num_rows - top]
                    item, found = np.nonzero((scores > 0) & (scores >= least[:, None]))
                else:
                    item, found = np.nonzero(scores)
                picked = best(item, scores[item, found], rank_of(part.column(0))[found], top)
                columns = [part.column(c).take(pa.array(found[picked])) for c in (0, 1, 2)]
                held.append(pa.RecordBatch.from_arrays([pa.array(item[picked]), pa.array(scores[item, found][picked]), *columns], names=names))
            if len(held) > 16:
                held = thinned(held)
        for part in thinned(held) if held else []:
            yield part

    def thinned(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        doc = rank_of(table["doc"].combine_chunks())
        return table.take(pa.array(best(table["item"].to_numpy(), table["score"].to_numpy(), doc, top))).combine_chunks().to_batches()

    kind = classes.schema["doc"].dataType.simpleString()
    return classes.select("doc", "bag", "m").mapInArrow(score, f"item long, score long, doc {kind}, bag binary, m long")


def rank_of(keys: pa.Array) -> np.ndarray:
    """The place of every key in ascending order."""
    places = np.empty(len(keys), np.int64)
    places[pc.sort_indices(keys).to_numpy()] = np.arange(len(keys))
    return places


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``top`` documents of every item with a score above 0: item key, ``rank``, document key and ``score``.

    Terms are runs of letters and digits, ASCII case aside. With N documents that have terms and a term
    in df of them, its weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``; it adds, for each time an item
    holds it, the weight times its frequency in the document, damped and set against the document's
    length. Equal scores go by ascending document key. Null and empty texts have no terms; documents
    without a key count for N and df but are not listed; repeated rows are documents of their own.
    """
    sized = items.select(item_key, item_text)
    total = sized.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1
    dealt = F.pmod(F.xxhash64(item_key), F.lit(blocks))
    return reduce(DataFrame.union, [_search(docs.select(key, text), sized.where(dealt == b), top, key, item_key) for b in range(blocks)])


def _search(docs: DataFrame, block: DataFrame, top: int, key: str, item_key: str) -> DataFrame:
    items = index_items(block.toArrow())
    bags = settled(word_bags(docs, items.vocabulary))
    n_docs, n_terms, held = corpus_counts(bags, len(items.vocabulary))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    length = F.lit(100 - LENGTH_SHARE) + F.expr(f"({LENGTH_SHARE}L * n * {n_docs}L) div {max(1, n_terms)}L")
    known = bags.where(F.col("doc").isNotNull() & (F.length("bag") > 0)).select("doc", "bag", length.alias("m"))

    classes = known.groupBy("bag", "m").agg(F.min("doc").alias("doc"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    found = score_classes(classes, items, weights, top, key)
    # A class among the best has its lowest key before theirs, so ``top`` classes hold all winners.
    winners = settled(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).drop("rank", "doc"))

    # At most ``top`` hashes for each item of the block pick the rows of winning classes; then all is compared.
    code = F.xxhash64("bag", "m")
    likely = F.broadcast(winners.select(code.alias("code")).distinct())
    lowest = Window.partitionBy("bag", "m").orderBy("doc")
    members = known.withColumn("code", code).join(likely, "code", "left_semi").drop("code")
    members = members.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= top)
    ranked = members.join(winners, ["bag", "m"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    keys = docs.sparkSession.createDataFrame(pa.table({"item": pa.array(np.arange(len(items.keys))), "name": items.keys}))
    return ranked.join(F.broadcast(keys), "item").select(F.col("name").alias(item_key), "rank", F.col("doc").alias(key), "score")


BENCHMARK_SEARCH_SQL = r"""WITH d AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
i AS (SELECT item_id, unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
s AS (SELECT count(*) AS docs, sum(len(words))::BIGINT AS terms FROM d WHERE len(words) > 0),
t AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(words) AS term FROM d) SEMI JOIN i USING (term) GROUP BY ALL),
w AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM t, s GROUP BY term),
m AS (SELECT doc_id, 100 - 75 + (75 * len(words) * docs) // terms AS m FROM d, s WHERE len(words) > 0),
r AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM i JOIN t USING (term) JOIN w USING (term) JOIN m USING (doc_id) GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM r WHERE score > 0 QUALIFY rank <= 10"""
