"""Audit how the sources of a language differ in the words they use.

Every language has the terms found in enough of its documents. A term's smoothed share, in billionths,
is compared between a source and each other source, and between a source and its language. All sums
are integers, so results do not depend on how rows are spread.

The most telling terms of a source are found by dominance: a term that others beat by count in the
source, by rarity in the language and by spelling cannot outrank them. Each partition keeps only terms
beaten by fewer than the wanted number of others; what all partitions kept is thinned once more and
ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.scale import settled
from barsmith.llm.terms import NOT_LETTERS, coded_terms, counted

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
HELD_ROWS = 1 << 20  # terms a task holds before it hands on what it kept so far
CELLS = 1 << 21  # of the table of terms by sources that is compared at once

TERM_SCHEMA = "lang string, source string, term string, n long, lang_n long"


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by language and source; null columns are empty.

    Each group also has a row for the empty term, without occurrences, so that it is known even if
    its texts have no terms. Blocks of texts are summed in their task before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "source", "term", "n", "docs"]
        for batch in batches:
            langs, sources = (batch.column(i).fill_null("").dictionary_encode() for i in (0, 1))
            width = max(1, len(sources.dictionary))
            group = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()

            def rows(groups: np.ndarray, terms: pa.Array, n: np.ndarray, docs: np.ndarray, langs=langs, sources=sources, width=width):
                parts = [langs.dictionary.take(pa.array(groups // width)), sources.dictionary.take(pa.array(groups % width)), terms]
                return pa.RecordBatch.from_arrays([*(p.cast(pa.string()) for p in parts), pa.array(n), pa.array(docs)], names=names)

            seen, times = counted(group)
            yield rows(seen, pa.array([""] * len(seen)), np.zeros(len(seen), np.int64), times)
            for terms in coded_terms(batch.column(2), NOT_LETTERS):
                size = max(1, len(terms.names))
                in_text, times = counted(terms.text * size + terms.code)
                grouped, texts, n = counted(group[terms.rows][in_text // size] * size + in_text % size, times)
                yield rows(grouped // size, terms.names.take(pa.array(grouped % size)), n, texts)

    given = docs.select(*(F.col(c).cast("string").alias(c) for c in (lang, source)), text)
    counts = given.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / total)``, three digits at a time so that nothing overflows."""
    rest, share = count + 1, np.zeros_like(count)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def gain(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / q)``: how much share ``p`` stands out against ``q``."""
    return (p - q) ** 2 // q


def skyband(n: np.ndarray, lang_n: np.ndarray, terms: pa.Array, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    A term is dominated by one with at least its count ``n``, at most its count in the language, and
    an earlier spelling. Who dominates a dominator also dominates what that one does, so comparing
    with the terms kept so far is enough.
    """
    spelling = np.empty(len(n), np.int64)
    spelling[pc.sort_indices(terms.cast(pa.binary())).to_numpy()] = np.arange(len(n))
    order = np.lexsort((spelling, lang_n, -n))  # who dominates comes first
    kept = np.zeros(0, np.int64)
    for start in range(0, len(order), 256):
        part = order[start : start + 256]
        beaten = ((lang_n[kept][:, None] <= lang_n[part]) & (spelling[kept][:, None] < spelling[part])).sum(0)
        part = part[beaten < k]
        among = np.triu((lang_n[part][:, None] <= lang_n[part]) & (spelling[part][:, None] < spelling[part]), 1)
        kept = np.concatenate((kept, part[beaten[beaten < k] + among.sum(0) < k]))
    return kept


def keep_skybands(rows: DataFrame, k: int) -> DataFrame:
    """Rows (``TERM_SCHEMA``) of each partition that fewer than ``k`` rows of their group and partition dominate."""

    def thin(table: pa.Table) -> pa.Table:
        langs, sources = (table.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
        order = np.argsort(group, kind="stable")
        n, lang_n, terms = table["n"].to_numpy(), table["lang_n"].to_numpy(), table["term"].combine_chunks()
        kept = [
            rows[skyband(n[rows], lang_n[rows], terms.take(pa.array(rows)), k)] if len(rows) > k else rows
            for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        ]
        return table.take(pa.array(np.concatenate(kept)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, least = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= max(HELD_ROWS, 2 * least):
                held = thin(pa.Table.from_batches(held)).to_batches()
                least = size = sum(b.num_rows for b in held)
                if size >= HELD_ROWS:  # many groups: later rows start anew, the merge puts all in order
                    yield from held
                    held, size, least = [], 0, 0
        if size:
            yield from thin(pa.Table.from_batches(held)).to_batches()

    return rows.select("lang", "source", "term", "n", "lang_n").mapInArrow(keep, TERM_SCHEMA)


def pair_gains(kept: DataFrame, sizes: dict[str, tuple[int, list[str], np.ndarray]]) -> DataFrame:
    """Sum over all terms of how a source stands out against each other source of its language."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        places = {lang: {s: i for i, s in enumerate(sources)} for lang, (_, sources, _) in sizes.items()}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                vocabulary, sources, totals = sizes[lang]
                total = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                rows = batch.filter(pc.and_(pc.equal(batch.column(0), lang), pc.not_equal(batch.column(1), "")))
                step = max(1, CELLS // len(sources))
                for part in (rows.slice(i, step) for i in range(0, rows.num_rows, step)):
                    groups = part.column(2)
                    names, n = groups.flatten().flatten()
                    names = names.dictionary_encode()
                    at = np.array([places[lang][s] for s in names.dictionary.to_pylist()], np.int64)
                    counts = np.zeros((part.num_rows, len(sources)), np.int64)
                    term = np.repeat(np.arange(part.num_rows), pc.list_value_length(groups).to_numpy())
                    counts[term, at[names.indices.to_numpy()]] = n.to_numpy()
                    p = shares(counts, totals + vocabulary)
                    for other in range(len(sources)):
                        total[:, other] += gain(p, p[:, other : other + 1]).sum(0)
        for lang, total in sums.items():
            names = pa.array(sizes[lang][1], pa.string())
            for i, row in enumerate(total):
                others = pa.array(np.delete(np.arange(len(row)), i))
                same = [pa.array([v] * len(others), pa.string()) for v in (lang, sizes[lang][1][i])]
                yield pa.RecordBatch.from_arrays([*same, names.take(others), pa.array(np.delete(row, i))], names=["lang", "source", "item", "value"])

    summed = kept.select("lang", "term", "groups").mapInArrow(compare, "lang string, source string, item string, value long")
    return summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Rows ``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has each other source of the language with the sum of :func:`gain` over all terms
    that at least ``least_documents`` documents of the language hold; 0 if there is none. Part
    ``term`` has the ``top_terms`` terms of the source whose share stands out most against the
    language's. Ranks go by value, then by the item's UTF-8 bytes. Null languages, sources and texts
    are empty; repeated rows count as often as they occur; an empty table gives no rows.

    One row for each source reaches the driver and the tasks, and a task sums a square of them for
    each language: the ``pair`` part has as many rows.
    """
    counts = term_counts(docs, lang, source, text)
    by_term = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("groups")
    )
    kept = settled(by_term.where((F.col("docs") >= least_documents) | (F.col("term") == "")).drop("docs"))
    single = kept.select("lang", "term", "lang_n", F.inline("groups"))
    sizes: dict[str, tuple[int, list[str], np.ndarray]] = {}
    vocabularies = {r[0]: r[1:] for r in kept.groupBy("lang").agg(F.count("*") - 1, F.sum("lang_n")).collect()}
    for name, found in single.groupBy("lang", "source").agg(F.sum("n")).groupBy("lang").agg(F.collect_list(F.struct("source", "sum(n)"))).collect():
        found = sorted(found)
        sizes[name] = (vocabularies[name][0], [s for s, _ in found], np.array([n for _, n in found], np.int64))

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {(name, s): n for name, (_, sources, sums) in sizes.items() for s, n in zip(sources, sums.tolist(), strict=True)}
        for batch in batches:
            langs, groups = (batch.column(i).dictionary_encode() for i in (0, 1))
            width = len(groups.dictionary)
            pairs, group = np.unique(langs.indices.to_numpy().astype(np.int64) * max(1, width) + groups.indices.to_numpy(), return_inverse=True)
            keys = [(langs.dictionary[int(p) // width].as_py(), groups.dictionary[int(p) % width].as_py()) for p in pairs]
            own = np.array([totals[k] + vocabularies[k[0]][0] for k in keys], np.int64)[group]
            whole = np.array([sum(vocabularies[k[0]]) for k in keys], np.int64)[group]
            p, q = shares(batch.column(3).to_numpy(), own), shares(batch.column(4).to_numpy(), whole)
            values = pa.array(np.where(p > q, gain(p, q), -1))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, "value"])

    held = single.where((F.col("term") != "") & (F.col("n") > 0))
    bands = keep_skybands(keep_skybands(held, top_terms).repartition("lang", "source"), top_terms)
    valued = bands.mapInArrow(telling, f"{TERM_SCHEMA}, value long").where("value >= 0")
    terms = valued.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    pairs = pair_gains(kept, sizes).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


SOURCE_DIVERGENCE_SQL = r"""WITH d AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
w AS (SELECT lang, source, doc, unnest(words) AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
s AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT lang, source, term, coalesce(n, 0) AS n FROM (SELECT s.*, term FROM s JOIN k USING (lang)) LEFT JOIN c USING (lang, source, term)),
p AS (SELECT *, 1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p FROM g),
q AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang)) AS q FROM k),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM p AS a JOIN p AS b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
r AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM s AS a JOIN s AS b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN pairs ON (pairs.lang, pairs.source, pairs.item) = (a.lang, a.source, b.source)
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
  CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS INTEGER) AS rank
FROM r QUALIFY part = 'pair' OR rank <= 200"""
