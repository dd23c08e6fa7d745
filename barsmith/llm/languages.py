"""Identify languages with hyperdimensional n-gram profiles.

Every letter has a random vector of +1 and -1. A run of letters is the product of its letters'
vectors, each rotated by its place in the run; a text is the sum over its runs. A language's
prototype is the sum over its labelled texts, and a text has the language whose prototype lies at the
smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import mix

DIMENSIONS = 512
UNKNOWN = "und"
LETTERS = 256  # symbols; 0 is anything but a letter
BLOCK_CHARS = 1 << 19
LEVELS = 25  # of distinct letter runs, by powers of two
LEAST_PER_LEVEL = 20  # labelled texts that a level needs for a least score of its own
MOST_WEIGHT = 1500  # texts that a language counts for at most in the least scores, however many it has


class Profiles(NamedTuple):
    """Language names and their unit prototypes, with the common part of all of them."""

    names: list[str]
    prototypes: np.ndarray
    common: np.ndarray


class TextVectors:
    """Turns texts into centred vectors; make one per task."""

    def __init__(self, dimensions: int = DIMENSIONS):
        seeds = np.arange(LETTERS * dimensions, dtype=np.uint64).reshape(LETTERS, dimensions)
        letters = np.where(mix(seeds + np.uint64(1)) >> np.uint64(63), 1, -1).astype(np.int8)
        self.places = [np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters]
        # Latin letters have a symbol each, others share the upper half by their code point.
        self.symbols = np.zeros(1 << 16, np.int32)
        for point in range(1 << 16):
            if chr(point).isalpha():
                self.symbols[point] = point - 96 if point < 123 else 27 + point - 0xDF if 0xDF <= point < 0x100 else 64 + point % 192

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A vector for each text, its number of letters and its number of distinct letter runs."""
        lowered = [t.lower() for t in texts]
        points = np.frombuffer("".join(f"{t}  " for t in lowered).encode("utf-32-le", "replace"), np.uint32)
        symbols = self.symbols[np.minimum(points, (1 << 16) - 1)]
        above = np.flatnonzero(points >> 16)
        if len(above):
            kinds, which = np.unique(points[above], return_inverse=True)
            symbols[above] = np.array([64 + p % 192 if chr(p).isalpha() else 0 for p in kinds.tolist()], np.int32)[which]
        text = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in lowered])
        letters = np.bincount(text[symbols > 0], minlength=len(texts))
        if len(symbols) < 3:
            return np.zeros((len(texts), self.places[0].shape[1]), np.float32), letters, np.zeros(len(texts), np.int64)
        # Runs are numbered by the symbols that occur, so that tables stay as small as the alphabet.
        used = np.flatnonzero(np.bincount(symbols, minlength=LETTERS))
        number, n = np.zeros(LETTERS, np.int32), len(used)
        number[used] = np.arange(n)
        numbers = number[symbols]
        runs = (numbers[:-2] * n + numbers[1:-1]) * n + numbers[2:]
        kept = symbols[1:-1] > 0
        runs, text = runs[kept], text[1:-1][kept]
        seen = np.zeros(n**3, np.int32)
        seen[runs] = 1
        known = np.flatnonzero(seen)
        seen[known] = np.arange(len(known))
        counts = np.bincount(text * len(known) + seen[runs], minlength=len(texts) * len(known)).reshape(len(texts), -1)
        first, second, third = used[known // n**2], used[known // n % n], used[known % n]
        vectors = self.places[0][first] * self.places[1][second] * self.places[2][third]
        return counts.astype(np.float32) @ vectors.astype(np.float32), letters, np.count_nonzero(counts, axis=1)


def text_blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of about ``limit`` characters and at most 256 texts."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        if i > start and (size + len(t) > limit or i - start >= 256):
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield slice(start, len(texts))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text") -> Profiles:
    """Prototypes of the languages in column ``lang``, from every text that has one.

    Texts are summed in their partitions; one vector per language and partition reaches the driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sums = TextVectors(), {}
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist()
            for part in text_blocks(texts):
                for name, vector in zip(names[part], unit(encode(texts[part])[0]), strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            vectors = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], names=["name", "vector"])

    labelled = docs.where(F.col(lang).isNotNull()).select(lang, text)
    totals: dict[str, np.ndarray] = {}
    for name, vector in labelled.mapInArrow(bundle, "name string, vector array<double>").collect():
        totals[name] = totals.get(name, 0) + np.array(vector)
    names = sorted(totals)
    if not names:
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(DIMENSIONS, np.float32))
    prototypes = unit(np.array([totals[n] for n in names]))
    # With several languages, what all share (common endings, spaces) tells nothing apart.
    common = prototypes.mean(0) if len(names) > 1 else np.zeros(DIMENSIONS)
    return Profiles(names, unit(prototypes - common).astype(np.float32), common.astype(np.float32))


def classify(profiles: Profiles, encode: TextVectors, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine (0 to 1) and level of each text; a level doubles the number of distinct letter runs."""
    vectors, letters, runs = encode(texts)
    levels = np.frexp(runs)[1]
    if not profiles.names:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), levels
    cosines = unit(unit(vectors) - profiles.common) @ profiles.prototypes.T
    best = cosines.argmax(1)
    known = letters > 0
    names = [profiles.names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
    return names, np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0.0), levels


def learn_least_scores(docs: DataFrame, profiles: Profiles, lang: str = "lang", text: str = "text") -> np.ndarray:
    """The least score that a text in a learned language has, for each level of :func:`classify`.

    A score grows with the number of different letter runs, while a foreign text's stays near 0. So
    each level has its own bound: a third of what 99 of 100 labelled texts reach. Their openings count as
    texts too, for the low levels. A level with few texts takes the bound of the one below. Every labelled
    text counts; those of a large language weigh less, so that it does not set the bounds alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, counts = TextVectors(), {}
        for batch in batches:
            labelled = [(n, t) for n, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) if t]
            labelled += [(n, t[:size]) for size in (20, 80, 320) for n, t in labelled if len(t) > size]
            texts = [t for _, t in labelled]
            for part in text_blocks(texts):
                found, scores, levels = classify(profiles, encode, texts[part])
                for (name, _), best, percent, level in zip(labelled[part], found, (scores * 100).astype(int).tolist(), levels.tolist(), strict=True):
                    if best != UNKNOWN:
                        counts[name, level, percent] = counts.get((name, level, percent), 0) + 1
        columns = zip(*((*at, n) for at, n in counts.items()), strict=True) if counts else [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["name", "level", "percent", "n"])

    labelled = docs.where(F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    found = labelled.select(lang, text).mapInArrow(score, "name string, level long, percent long, n long")
    texts, weights = np.zeros(LEVELS, np.int64), np.zeros((LEVELS, 101))
    for name, level, percent, n in found.groupBy("name", "level", "percent").agg(F.sum("n")).orderBy("name", "level", "percent").collect():
        texts[level] += n
        weights[level, percent] += n * min(1, MOST_WEIGHT / sizes[name])
    least = np.zeros(LEVELS)
    for level in range(1, LEVELS):
        reached = weights[level].cumsum()
        least[level] = np.argmax(reached > reached[-1] / 100) / 300 if texts[level] >= LEAST_PER_LEVEL else least[level - 1]
    return least


def predict_languages(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    Null texts and texts without letters are ``und`` with score 0, as is every text if no language
    was learned. Ties go to the first name. Repeated rows stay; other columns are left out.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextVectors()
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            for part in text_blocks(texts):
                names, scores, _ = classify(profiles, encode, texts[part])
                columns = [batch.column(0)[part], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, profiles: Profiles, least_scores: np.ndarray, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text has a known language.

    Texts that are null, have no letters, or score below their level's bound in ``least_scores``
    (see :func:`learn_least_scores`) go: those in a language that was not learned, and letter junk.
    If no language was learned, as no document names one, all texts with letters stay.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextVectors()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).fill_null("").to_pylist()
            kept = np.zeros(len(texts), bool)
            for part in text_blocks(texts):
                if not profiles.names:
                    kept[part] = encode(texts[part])[1] > 0
                    continue
                names, scores, levels = classify(profiles, encode, texts[part])
                kept[part] = [n != UNKNOWN for n in names] & (scores >= least_scores[levels])
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)
