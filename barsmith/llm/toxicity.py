"""Score texts for toxicity with a support vector machine over a gappy string kernel.

Two phrases are alike if they share four-letter subsequences, gaps allowed; each letter that a match
skips costs a factor. A word's start and end count as letters. So an insult keeps most of its likeness
when letters are inserted or left out. A phrase is one word or two in a row of the same sentence.
The machine sees a phrase through its kernel values with a few landmark phrases (the Nyström method).

It learns from sentences: those of a clean text are all clean, and of a toxic text the worst one is
toxic. A sentence is as toxic as its worst phrase. A text is judged by its worst sentence.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.scale import labelled_sample
from barsmith.llm.words import SPACE, Words, blocks, split_words

SAMPLE_PER_CLASS = 4000
LANDMARKS = 200  # of either class at most
NEGATIVES = 6_000  # clean phrases the machine is first fitted on
ROUNDS = 4
SPAN = 5  # letters that a match may span
DECAY = 0.6  # for each letter that a match skips
SYMBOLS = 32  # 0 is a word's start or end
BLOCK_BYTES = 1 << 18

# Places of the second to fourth letter of a match after its first.
PLACES = [p for p in combinations(range(1, SPAN), 3)]
# UTF-8 bytes to symbols: letters fold case, digits often stand for letters, others share the rest.
SYMBOL = np.array([27 + b % 5 for b in range(256)], np.int32)
for _letter in range(26):
    SYMBOL[[65 + _letter, 97 + _letter]] = _letter + 1
for _digit, _letter in zip("013457", "oieast", strict=True):
    SYMBOL[ord(_digit)] = ord(_letter) - 96
# What is put around or between letters: matches pass over it.
FILLER = np.zeros(256, bool)
FILLER[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
MARKS = "".join(map(chr, np.flatnonzero(FILLER)))
SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[list(b".!?\n")] = True


class Toxicity(NamedTuple):
    """Weight of every four-letter subsequence, and the chance that a text is toxic at some levels of its worst phrase."""

    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The chance that each text is toxic."""
        return np.interp(worst_phrases(self.weights, column), self.levels, self.chances)


class Spelling(NamedTuple):
    """Symbols of many words in a row, each between two ends, and the word each symbol belongs to."""

    symbols: np.ndarray
    word: np.ndarray
    n_words: int


class Scores(NamedTuple):
    """Scores of every word, and of every word with the next one (minus infinity across sentences)."""

    words: np.ndarray
    pairs: np.ndarray


def spell(data: np.ndarray, words: Words) -> Spelling:
    """Symbols of the words of a block, without filler."""
    letters = ~FILLER[data] & ~SPACE[data]
    kept = np.flatnonzero(letters)
    begins = np.zeros(len(data), np.int32)
    begins[words.starts] = 1
    word = np.cumsum(begins, dtype=np.int32)[kept] - 1
    n_words = len(words.starts)
    symbols = np.zeros(len(kept) + 2 * n_words, np.int32)
    symbols[np.arange(len(kept)) + 2 * word + 1] = SYMBOL[data[kept]]
    return Spelling(symbols, np.repeat(np.arange(n_words), np.bincount(word, minlength=n_words) + 2), n_words)


def spell_phrases(phrases: list[str]) -> tuple[Spelling, np.ndarray]:
    """Symbols of a list of phrases, none of them empty, and the first word of each."""
    (block,) = blocks(pa.array(phrases, pa.string()), 1 << 40)
    words = split_words(block.data, block.bounds)
    return spell(block.data, words), words.first[:-1]


def matches(spelling: Spelling) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """Each kind of match: the subsequence that starts at every symbol, whether it ends in the same word or the next, its factor."""
    symbols, word = spelling.symbols, spelling.word
    ahead = [np.concatenate((symbols[d:], np.zeros(min(d, len(symbols)), symbols.dtype))) for d in range(SPAN)]
    steps = [np.concatenate((word[d:] - word[: max(0, len(word) - d)], np.full(min(d, len(word)), 2))) for d in range(SPAN)]
    for b, c, d in PLACES:
        codes = ((symbols * SYMBOLS + ahead[b]) * SYMBOLS + ahead[c]) * SYMBOLS + ahead[d]
        yield codes, steps[d] == 0, steps[d] == 1, DECAY ** (d - 3)


def match_sums(spelling: Spelling, weights: np.ndarray) -> np.ndarray:
    """Per word four sums over its matches: weights and squared factors inside it, and of those that end in the next word."""
    sums = np.zeros((4, len(spelling.symbols)), np.float32)
    for codes, inside, across, factor in matches(spelling):
        values = weights[codes] * np.float32(factor)
        sums[0] += values * inside
        sums[1] += inside * np.float32(factor * factor)
        sums[2] += values * across
        sums[3] += across * np.float32(factor * factor)
    return np.stack([np.bincount(spelling.word, row, spelling.n_words) for row in sums])


def phrase_sums(spelling: Spelling, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of ``weights`` over the subsequences of every phrase, divided by the phrase's own norm."""
    value, norm, next_value, next_norm = match_sums(spelling, weights)
    last = np.append(first[1:], spelling.n_words) - 1
    next_value[last] = next_norm[last] = 0  # these lead into another phrase
    return np.add.reduceat(value + next_value, first) / np.sqrt(np.maximum(np.add.reduceat(norm + next_norm, first), 1))


def subsequences(phrase: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and values of a phrase's subsequences, with the norm that :func:`phrase_sums` uses."""
    found = [(codes[i | a], np.full((i | a).sum(), factor)) for codes, i, a, factor in matches(spell_phrases([phrase])[0])]
    codes, values = (np.concatenate(x) for x in zip(*found, strict=True))
    return codes, values / max(1, values @ values) ** 0.5


def kernel(phrases: list[str], landmarks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Kernel values of every phrase with every landmark."""
    table, columns = np.zeros(SYMBOLS**4, np.float32), []
    spelling, first = spell_phrases(phrases)
    for codes, values in landmarks:
        np.add.at(table, codes, values)
        columns.append(phrase_sums(spelling, first, table))
        table[codes] = 0
    return np.column_stack(columns)


def block_scores(weights: np.ndarray, data: np.ndarray, words: Words) -> Scores:
    """Scores of all phrases of a block of texts."""
    value, norm, next_value, next_norm = match_sums(spell(data, words), weights)
    pairs = np.full(len(value), -np.inf)
    if len(value) > 1:
        joint = np.maximum(norm[:-1] + norm[1:] + next_norm[:-1], 1)
        ends = np.concatenate(([0], np.cumsum(SENTENCE_ENDS[data])))
        same = ends[words.ends[:-1] - 1] == ends[words.starts[1:]]  # no end from a word's last byte to the next word
        pairs[:-1] = np.where(same, (value[:-1] + value[1:] + next_value[:-1]) / np.sqrt(joint), -np.inf)
    last = words.first[1:][np.diff(words.first) > 0] - 1
    pairs[last] = -np.inf
    return Scores(value / np.sqrt(np.maximum(norm, 1)), pairs)


def worst_phrases(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """The highest phrase score of every text; 0 for texts without words."""
    out = []
    for block in blocks(column, BLOCK_BYTES):
        words = split_words(block.data, block.bounds)
        scores = np.append(np.maximum(*block_scores(weights, block.data, words)), 0.0)
        worst = np.maximum.reduceat(scores, words.first[:-1])
        out.append(np.where(np.diff(words.first) > 0, worst, 0.0))
    return np.concatenate([np.zeros(0), *out])


def high_phrases(weights: np.ndarray, column: pa.Array, per_text: int) -> list[list[tuple[float, str]]]:
    """The ``per_text`` highest phrases of every text with their scores, highest first."""
    out = []
    for block in blocks(column, BLOCK_BYTES):
        words = split_words(block.data, block.bounds)
        scores = block_scores(weights, block.data, words)
        best, paired = np.maximum(*scores), scores.pairs > scores.words
        for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
            top = begin + np.argsort(-best[begin:end], kind="stable")[:per_text]
            spans = [(best[i], block.data[words.starts[i] : words.ends[i + int(paired[i])]]) for i in top]
            out.append([(float(score), " ".join(plain_words(span.tobytes().decode()))) for score, span in spans])
    return [[(score, phrase) for score, phrase in found if phrase] for found in out]


def plain_words(text: str) -> list[str]:
    """Words of a text in lower case, without the marks around them."""
    return [w for w in (w.strip(MARKS) for w in text.lower().split()) if w]


def phrases_of(text: str) -> set[str]:
    """Every word of a text and every two words in a row of one sentence."""
    found = set()
    for sentence in re.split(r"[.!?\n]", text):
        words = plain_words(sentence)
        found.update(words)
        found.update(map(" ".join, zip(words, words[1:])))
    return found


def squared_hinge_machine(features: np.ndarray, labels: np.ndarray, costs: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return costs @ np.maximum(0, 1 - labels * (features @ weights)) ** 2 + ridge * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(40):
        active = labels * (features @ weights) < 1
        part = features[active] * costs[active, None]
        system = part.T @ features[active] + ridge * np.eye(len(weights))
        step, size, before = np.linalg.solve(system, part.T @ labels[active]) - weights, 1.0, loss(weights)
        while size > 1e-3 and loss(weights + size * step) > before:
            size /= 2
        weights = weights + size * step
        if before - loss(weights) < 1e-6 * before:
            break
    return weights


def rising_chance(x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising line from ``x`` to the chance of label 1, by isotonic regression.

    Unlike a logistic curve it is not flattened by toxic texts without any insult.
    """
    places, at = np.unique(x, return_inverse=True)
    runs: list[np.ndarray] = []  # texts, toxic texts and sum of x of each level
    for run in np.column_stack((np.bincount(at), np.bincount(at, labels), np.bincount(at) * places)):
        while runs and runs[-1][1] * run[0] >= run[1] * runs[-1][0]:
            run = run + runs.pop()
        runs.append(run)
    n, toxic, total = np.array(runs).T
    chance = np.maximum.accumulate((toxic + 0.5) / (n + 1))
    # Beyond the ends it still rises a little, so that scores keep their order.
    levels = np.concatenate(([places[0] - 1], total / n, [places[-1] + 1]))
    return levels, np.concatenate(([chance[0] / 2], chance, [(1 + chance[-1]) / 2]))


def telling_phrases(texts: list[set[str]], toxic: Counter, clean: Counter, n_clean: int) -> Counter:
    """The phrase that tells most about every toxic text, with the number of texts it was chosen for.

    What a phrase tells is the log-likelihood gain of its own share of toxic texts over the usual one. Two words
    count only if they tell more than either alone. Texts without a phrase that recurs in toxic texts
    are left out, and so are all unless some phrase is beyond what chance explains for any of them.
    """
    usual = len(texts) / max(1, len(texts) + n_clean)
    gains = {}
    for phrase, n in toxic.items():
        total = n + clean[phrase]
        if n > 2 and len(phrase) > 2 and n * (1 - usual) > 5 * usual * clean[phrase]:
            gain = n * math.log(n / (total * usual))
            gains[phrase] = gain + clean[phrase] * math.log(max(clean[phrase], 1) / (total * max(1 - usual, 1e-9)))
    if max(gains.values(), default=0) < math.log(max(1, len(toxic))) + 2:
        return Counter()
    best = (max((p for p in found if p in gains), key=lambda p: (gains[p], " " not in p, p), default=None) for found in texts)
    return Counter(phrase for phrase in best if phrase)


def fit_machine(toxic: dict[str, float], clean: dict[str, float], marks: list[str]) -> np.ndarray:
    """Weight of every subsequence, from phrases of both kinds with their costs and from landmark phrases."""
    landmarks = [subsequences(phrase) for phrase in marks]
    values, axes = np.linalg.eigh(kernel(marks, landmarks))
    kept = values > 1e-4 * values[-1]
    whiten = axes[:, kept] / np.sqrt(values[kept])
    target = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    costs = np.concatenate([0.5 * np.array(list(side.values())) / max(1e-9, sum(side.values())) for side in (toxic, clean)])
    features = kernel([*toxic, *clean], landmarks) @ whiten
    machine = squared_hinge_machine(np.column_stack((features, np.ones(len(target)))), target, costs)
    # The machine is linear in a phrase's subsequences, so all landmarks fold into one table.
    weights = np.zeros(SYMBOLS**4, np.float32)
    for (codes, parts), share in zip(landmarks, whiten @ machine[:-1], strict=True):
        np.add.at(weights, codes, parts * share)
    return weights


def fit_toxicity(docs: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS, text: str = "text", key: str = "doc_id") -> Toxicity:
    """Fit on about ``per_class`` texts of each value (0 and 1) of column ``label``; null labels are left out.

    The search for the toxic sentences starts from the phrase that tells most about each toxic text. Each round then takes the worst phrase of every toxic text, if it stands out from clean
    texts, and the clean phrases that the machine mistakes most. A quarter of the texts is kept from the
    machine; they set how scores turn into chances. Without texts of both classes every text scores
    near 0.
    """
    sample = labelled_sample(docs, label, per_class, key).select(text, F.col(label).cast("int").alias("label")).toArrow()
    texts = sample.column(0).combine_chunks().fill_null("")
    is_toxic = sample.column(1).to_numpy() == 1
    unseen = np.array([zlib.crc32(t.encode()) % 4 == 0 for t in texts.to_pylist()], bool)
    parts = [texts.filter(pa.array(~unseen & (is_toxic == kind))) for kind in (False, True)]
    found = [phrases_of(content) for content in parts[1].to_pylist()]
    seen = [Counter(), Counter(phrase for phrases in found for phrase in phrases)]
    for content in parts[0].to_pylist():
        seen[0].update(p for p in phrases_of(content) if " " not in p or p in seen[1])
    toxic = {phrase: float(n) for phrase, n in sorted(telling_phrases(found, seen[1], seen[0], len(parts[0])).items())}
    if not toxic:
        return Toxicity(np.zeros(SYMBOLS**4, np.float32), np.zeros(1), np.full(1, 0.01))
    frequent = sorted(seen[0], key=lambda p: (-seen[0][p], p))[:NEGATIVES]
    clean, hardest = {p: seen[0][p] ** 0.5 for p in frequent}, frequent[:LANDMARKS]
    for _ in range(ROUNDS):
        # Each insult also stands with a letter put in.
        changed = {p[: len(p) // 2] + "x" + p[len(p) // 2 :]: n / 4 for p, n in toxic.items()}
        marks = sorted(toxic, key=lambda p: (-toxic[p], p))[:LANDMARKS]
        weights = fit_machine(changed | toxic, {p: n for p, n in clean.items() if p not in toxic}, marks + hardest[:LANDMARKS])
        # Next round, it also sees the clean phrases that it mistakes most, some of them as landmarks.
        mistaken = sorted({(-score, phrase) for found in high_phrases(weights, parts[0], 3) for score, phrase in found})
        hard = list(dict.fromkeys(phrase for _, phrase in mistaken))[: NEGATIVES // ROUNDS]
        hardest = list(dict.fromkeys([*hard[: LANDMARKS // 2], *hardest]))
        clean |= {p: max(1, seen[0][p]) ** 0.5 for p in hard}
        usual = np.quantile(worst_phrases(weights, parts[0]), 0.99) if len(parts[0]) else 0.0
        worst = Counter(found[0][1] for found in high_phrases(weights, parts[1], 1) if found and found[0][0] > usual)
        toxic = {phrase: float(n) for phrase, n in sorted(worst.items())} or toxic
    judged = unseen if len(set(is_toxic[unseen])) == 2 else np.ones(len(unseen), bool)
    return Toxicity(weights, *rising_chance(worst_phrases(weights, texts.filter(pa.array(judged))), is_toxic[judged].astype(float)))


def score_toxicity(docs: DataFrame, model: Toxicity, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``score`` (0 to 1) of its whole text.

    Null and empty texts score as texts without an insult. Repeated rows stay; other columns are
    left out.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, score double")
