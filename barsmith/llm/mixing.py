"""Mix sources to target weights along a curriculum.

Every source has a weight whose share of the stream rises or falls over the course of training. Its
demand for words up to a moment is the integral of that schedule; the document that meets a given
demand is seen at the moment where the integral reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.scale import chunk_count, free_name, running_total, settled
from barsmith.llm.words import blocks, split_words


class Schedule(NamedTuple):
    """A source's mean weight, and its ``lean``: the weight runs from 1-lean to 1+lean times the mean."""

    weight: float
    lean: float = 0.0


def capped_targets(sizes: Mapping, weights: Mapping, budget: float, most_repeats: float) -> dict:
    """Words to take from each source: ``budget`` shared by weight, none above ``most_repeats`` sizes.

    What a capped source leaves is shared by the others by weight, until none is above its cap.
    """
    targets, free = {}, set(sizes)
    while free:
        left, weight = budget - sum(targets.values()), sum(weights[s] for s in free)
        shares = {s: left * weights[s] / weight if weight else 0.0 for s in free}
        capped = {s for s in free if shares[s] > most_repeats * sizes[s]}
        if not capped:
            return targets | shares
        targets |= {s: float(most_repeats * sizes[s]) for s in capped}
        free -= capped
    return targets


def moment(fraction: Column, lean: Column) -> Column:
    """The time in 0..1 at which a source has met ``fraction`` of its demand.

    The demand up to t is t + lean * (t*t - t); this is its inverse.
    """
    slack = 1 - lean
    return 2 * fraction / (slack + F.sqrt(slack * slack + 4 * lean * fraction))


def count_words(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """Key, source and number of words (runs without ASCII white space) of every document."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(split_words(b.data, b.bounds).first) for b in blocks(batch.column(2))]
            sizes = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], names=[key, source, "size"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.select(key, source, text).mapInArrow(count_batches, f"`{key}` {kinds[key]}, `{source}` {kinds[source]}, size long")


def curriculum(
    docs: DataFrame,
    schedules: Mapping[str | None, Schedule] | None = None,
    cycle: tuple[Schedule, ...] = (Schedule(1.0),),
    budget_share: float = 1.0,
    most_repeats: int = 3,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """One row per document: key, source, ``size``, ``source_size``, ``target`` and ``positions``.

    ``positions`` holds the moments (0..1) at which the mix shows the document: none if its source
    is cut down, several if it is repeated, never more than ``most_repeats``. Sources without an
    entry in ``schedules`` take those of ``cycle`` in turn, in code point order with null last. A
    source is read in a fixed random order, again from the start if its target exceeds its size,
    and stops at the document whose middle lies past the target. Rows are range-sorted by their
    first position, unused ones last. Null and empty texts have size 0 and are never shown; repeated
    rows count each. The sizes of sources, one row each, pass through the driver.
    """
    sized = settled(count_words(docs, key, source, text))
    totals = sized.groupBy(source).agg(F.sum("size"), F.count("*")).collect()
    totals = sorted(totals, key=lambda r: (r[0] is None, (r[0] or "").encode()))
    known = dict(schedules or {})
    plan = [known.get(r[0], cycle[i % len(cycle)]) for i, r in enumerate(totals)]
    sizes = {i: r[1] for i, r in enumerate(totals)}
    targets = capped_targets(sizes, {i: s.weight for i, s in enumerate(plan)}, budget_share * sum(sizes.values()), most_repeats)
    rows = [(i, r[0], sizes[i], float(targets[i]), float(plan[i].lean)) for i, r in enumerate(totals)]
    kind = docs.schema[source].dataType.simpleString()
    sources = docs.sparkSession.createDataFrame(
        rows, f"_rank int, _source {kind}, source_size long, target double, _lean double"
    )
    ranked = sized.join(F.broadcast(sources), F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    chunks = chunk_count(sum(r[2] for r in totals))
    placed = running_total(ranked, "_rank", "size", [key, "size"], "_before", chunks)
    middle = F.col("_before") + F.col("size") / 2
    passes = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda p: p * F.col("source_size") + middle)
    shown = F.filter(passes, lambda at: (at < F.col("target")) & (F.col("size") > 0))
    positions = F.transform(shown, lambda at: moment(at / F.col("target"), F.col("_lean")))
    out = placed.select(key, source, "size", "source_size", "target", positions.alias("positions"))
    return out.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), key)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as a mix like that of :func:`curriculum` shows it.

    Rows are told apart by a hash of all their columns, which also sets the random order of a source.
    So rows without a key take part, and equal rows are shown as often as each of them is.
    """
    nulls = F.array(*[F.col(f"`{c}`").isNull() for c in docs.columns])
    name, at = free_name(docs, "_name"), free_name(docs, "_at")
    named = docs.withColumn(name, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns], nulls))
    showings = curriculum(named, key=name, **options).select(name, F.explode("positions").alias(at))
    together = named.dropDuplicates([name]).join(showings, name)
    return together.repartitionByRange(at).sortWithinPartitions(at).select(*[F.col(f"`{c}`") for c in docs.columns])
