"""Score text quality with attention over passages.

A text is a bag of passages of which only some may be poor, while its label covers the whole. Each
passage is encoded from the make-up of its characters and words; gated attention, learned from the
text labels, weighs the passages, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.scale import labelled_sample
from barsmith.llm.words import SpanHasher, blocks, split_words

SAMPLE_PER_CLASS = 4000
PASSAGE_WORDS = 64
HIDDEN = 16
STEPS = 1500
BATCH = 256

# Kinds of bytes whose share in a passage tells about its quality.
KINDS = np.zeros(256, np.int8)
for _kind, _bytes in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|<>{}[]/\\=_", b"#$%&*@^~+`", bytes(range(128, 256))), 1
):
    KINDS[list(_bytes)] = _kind
N_KINDS = 8
N_FEATURES = N_KINDS + 6


class Attention(NamedTuple):
    """Feature scaling, passage encoder, the two attention gates, and the final line."""

    centre: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    gate_tanh: np.ndarray
    gate_sigmoid: np.ndarray
    attend: np.ndarray
    score: np.ndarray


def passages(column: pa.Array, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of the texts, and the index of each text's first (plus an end).

    A passage is a run of up to 64 words; each text has at least one.
    """
    features, first, done = [], [np.zeros(1, np.int64)], 0
    for block in blocks(column):
        words = split_words(block.data, block.bounds)
        counts = np.diff(words.first)
        parts = np.maximum(1, -(-counts // PASSAGE_WORDS))
        bounds = np.concatenate(([0], np.cumsum(parts)))
        text = np.repeat(np.arange(len(counts)), parts)
        word_text = np.repeat(np.arange(len(counts)), counts)
        passage = bounds[word_text] + (np.arange(len(word_text)) - words.first[word_text]) // PASSAGE_WORDS
        n, total = np.bincount(passage, minlength=len(text)), len(text)
        # Bytes from a passage's first word to the next passage; without words, the text's own.
        starts = block.bounds[text].copy()
        opening = np.flatnonzero(np.diff(passage, prepend=-1))
        starts[passage[opening]] = words.starts[opening]
        sizes = np.diff(starts, append=len(block.data))
        kinds = np.repeat(np.arange(total) * N_KINDS, sizes) + KINDS[block.data[starts[0] :]] if total else np.zeros(0, int)
        shares = np.bincount(kinds, minlength=total * N_KINDS).reshape(total, N_KINDS) / np.maximum(sizes, 1)[:, None]

        hashes = hasher(block.data, words.starts, words.ends)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
        order = np.argsort(passage.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
        lengths = (words.ends - words.starts).astype(float)
        mean = np.bincount(passage, lengths, total) / np.maximum(n, 1)
        spread = np.sqrt(np.maximum(np.bincount(passage, lengths**2, total) / np.maximum(n, 1) - mean**2, 0))
        final = np.isin(block.data[words.ends - 1], np.frombuffer(b".!?", np.uint8))
        per_word = [np.bincount(passage, x, total) / np.maximum(n, 1) for x in (same, fresh[np.argsort(order)] * 1.0, final)]
        features.append(np.column_stack((shares, *per_word, np.minimum(mean, 40), np.minimum(spread, 40), np.log1p(n))))
        first.append(bounds[1:] + done)
        done += total
    return np.concatenate([np.zeros((0, N_FEATURES)), *features]), np.concatenate(first)


def _forward(model: Attention, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-odds of each text, with the values that the gradient needs."""
    counts = np.diff(first)
    hidden = np.tanh(np.column_stack(((x - model.centre) / model.scale, np.ones(len(x)))) @ model.encode)
    left, right = np.tanh(hidden @ model.gate_tanh), 1 / (1 + np.exp(-hidden @ model.gate_sigmoid))
    pull = np.exp(np.clip((left * right) @ model.attend, -20, 20))
    share = pull / np.repeat(np.add.reduceat(pull, first[:-1]), counts)
    bag = np.add.reduceat(share[:, None] * hidden, first[:-1])
    return bag @ model.score[:-1] + model.score[-1], hidden, left, right, share, bag


def _gradient(model: Attention, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss by the five learned tables."""
    counts = np.diff(first)
    odds, hidden, left, right, share, bag = _forward(model, x, first)
    miss = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
    by_score = np.append(bag.T @ miss, miss.sum())
    by_bag = np.repeat(miss, counts)[:, None] * model.score[:-1]
    worth = (by_bag * hidden).sum(1)
    by_pull = share * (worth - np.repeat(np.add.reduceat(share * worth, first[:-1]), counts))
    by_left = by_pull[:, None] * model.attend * right * (1 - left**2)
    by_right = by_pull[:, None] * model.attend * left * right * (1 - right)
    by_hidden = share[:, None] * by_bag + by_left @ model.gate_tanh.T + by_right @ model.gate_sigmoid.T
    inputs = np.column_stack(((x - model.centre) / model.scale, np.ones(len(x))))
    by_encode = inputs.T @ (by_hidden * (1 - hidden**2))
    return [by_encode, hidden.T @ by_left, hidden.T @ by_right, (left * right).T @ by_pull, by_score]


def fit_quality(docs: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS, text: str = "text", key: str = "doc_id") -> Attention:
    """Fit on about ``per_class`` texts of each value (0 and 1) of column ``label``; null labels are left out.

    Both classes weigh alike. Without labelled texts every text scores 0.5.
    """
    sample = labelled_sample(docs, label, per_class, key).orderBy(key).select(text, F.col(label).cast("int").alias("label")).toArrow()
    x, first = passages(sample.column(0).combine_chunks(), SpanHasher())
    labels = sample.column(1).to_numpy()
    random = np.random.default_rng(7)
    shapes = [(N_FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)]
    tables = [random.normal(0, 0.3, s) for s in shapes]
    if not len(labels):
        return Attention(np.zeros(N_FEATURES), np.ones(N_FEATURES), *tables[:4], np.zeros(HIDDEN + 1))
    model = Attention(x.mean(0), x.std(0) + 1e-3, *tables)
    classes = [np.flatnonzero(labels == c) for c in np.unique(labels)]
    means, squares = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, STEPS + 1):  # Adam
        picked = np.concatenate([random.choice(c, BATCH // len(classes)) for c in classes])
        counts = np.diff(first)[picked]
        bounds = np.concatenate(([0], np.cumsum(counts)))
        rows = np.arange(bounds[-1]) + np.repeat(first[picked] - bounds[:-1], counts)
        for table, mean, square, g in zip(model[2:], means, squares, _gradient(model, x[rows], bounds, labels[picked]), strict=True):
            g = g + 1e-4 * table
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            table -= 0.01 * (1 - step / (STEPS + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: Attention, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``score`` (0 to 1), ``passage`` and ``attention``.

    ``passage`` is the index of the passage that got the most attention, ``attention`` its share.
    Null and empty texts are one empty passage. Repeated rows stay; other columns are left out.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            if not batch.num_rows:
                continue
            x, first = passages(batch.column(1), hasher)
            odds, _, _, _, share, _ = _forward(model, x, first)
            most = np.maximum.reduceat(share, first[:-1])
            top = np.flatnonzero(share == np.repeat(most, np.diff(first)))
            spot = top[np.searchsorted(top, first[:-1])] - first[:-1]
            columns = [pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))), pa.array(spot, pa.int64()), pa.array(most)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = [key, "score", "passage", "attention"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, score double, passage long, attention double")
