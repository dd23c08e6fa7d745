"""A neural network for all series together, trained where the rows are.

Rows are packed into blocks of numbers that stay on the executors. In every epoch each task trains a
copy of the network on its own blocks; the copies are then averaged by their rows. One set of weights
for each task passes through the driver, never a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import metrics as M
from barsmith.ml.blocks import block_starts, in_time_blocks, side_by_side

EPSILON = 1e-5
ROWS_PER_BLOCK = 1 << 15


class Settings(NamedTuple):
    """Shape of the network and how it learns."""

    layers: int = 2
    width: int = 32
    dropout: float = 0.1
    rate: float = 3e-3
    batch: int = 256
    decay: float = 1e-4
    most_epochs: int = 200
    patience: int = 25
    seed: int = 42


class Fit(NamedTuple):
    """Weights of the best epoch, feature means and scales, the best epoch (from 1), and both losses of each epoch."""

    weights: list[np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    best: int
    curve: list[tuple[float, float]]


class NetworkForecast(NamedTuple):
    """Forecasts of folds and holdout, accuracy by fold, losses of the final fit, and importances."""

    forecasts: DataFrame
    fold_metrics: DataFrame
    curve: DataFrame
    importances: DataFrame


def new_weights(inputs: int, settings: Settings) -> list[np.ndarray]:
    """For each layer: matrix, offset, scale and shift, and the running mean and variance; then the output's."""
    random, weights = np.random.default_rng(settings.seed), []
    for _ in range(settings.layers):
        matrix = random.normal(0, math.sqrt(2 / inputs), (inputs, settings.width))
        weights += [matrix, *(np.full(settings.width, v) for v in (0.0, 1.0, 0.0, 0.0, 1.0))]
        inputs = settings.width
    return [*weights, random.normal(0, math.sqrt(1 / inputs), inputs), np.zeros(1)]


def gelu(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The activation and its slope."""
    t = np.tanh(0.7978845608 * (x + 0.044715 * x**3))
    return 0.5 * x * (1 + t), 0.5 * (1 + t) + 0.5 * x * (1 - t * t) * 0.7978845608 * (1 + 0.134145 * x * x)


def scores(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Output for rows that are not learned from."""
    for i in range(0, len(weights) - 2, 6):
        matrix, offset, scale, shift, mean, variance = weights[i : i + 6]
        x = gelu((x @ matrix + offset - mean) / np.sqrt(variance + EPSILON) * scale + shift)[0]
    return x @ weights[-2] + weights[-1]


def gradient(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, dropout: float, random: np.random.Generator) -> tuple[float, list[np.ndarray]]:
    """Mean squared error of a batch and its gradient; running means and variances move in place."""
    steps = []
    for i in range(0, len(weights) - 2, 6):
        matrix, offset, scale, shift, mean, variance = weights[i : i + 6]
        z = x @ matrix + offset
        centre, spread = z.mean(0), z.var(0)
        mean += 0.1 * (centre - mean)
        variance += 0.1 * (spread - variance)
        deviation = np.sqrt(spread + EPSILON)
        normal = (z - centre) / deviation
        out, slope = gelu(normal * scale + shift)
        kept = (random.random(out.shape) >= dropout) / (1 - dropout)
        steps.append((x, normal, deviation, slope * kept))
        x = out * kept
    miss = x @ weights[-2] + weights[-1] - y
    by_out = 2 * miss / len(y)
    found = [x.T @ by_out, np.array([by_out.sum()])]
    back = by_out[:, None] * weights[-2]
    for i in range(len(weights) - 8, -1, -6):
        x, normal, deviation, slope = steps.pop()
        back = back * slope
        by_scale, by_shift = (back * normal).sum(0), back.sum(0)
        back = back * weights[i + 2]
        back = (back - back.mean(0) - normal * (back * normal).mean(0)) / deviation
        still = np.zeros(len(by_shift))
        found = [x.T @ back, back.sum(0), by_scale, by_shift, still, still, *found]
        back = back @ weights[i].T
    return float(miss @ miss) / len(y), found


def learn(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, settings: Settings, rate: float, random: np.random.Generator) -> float:
    """One pass over the rows in random batches, by Adam with decoupled decay; returns the mean loss."""
    order, losses = random.permutation(len(y)), []
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    # A last batch of few rows has no useful spread; it is left for another order.
    for step, start in enumerate(range(0, max(1, len(y) - settings.batch // 2), settings.batch), 1):
        rows = order[start : start + settings.batch]
        loss, found = gradient(weights, x[rows], y[rows], settings.dropout, random)
        losses.append(loss)
        size = math.sqrt(sum(float((g * g).sum()) for g in found))
        for w, g, mean, square in zip(weights, found, means, squares, strict=True):
            g = g / max(1.0, size)
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            if w.ndim == 2:
                w -= rate * settings.decay * w
    return sum(losses) / len(losses)


def packed(rows: DataFrame, parts: list[str]) -> DataFrame:
    """Rows ``(parts, n, x, y, mean, spread)``: numbers of many rows in one, with the features' mean and summed squared deviation."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            y = batch.column(1).to_numpy()
            keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2, 2 + len(parts))])
            for key in np.unique(keys, axis=0):
                mine = (keys == key).all(1)
                block = held.setdefault(tuple(key.tolist()), [])
                block.append((x[mine], y[mine]))
                if sum(len(b[1]) for b in block) >= ROWS_PER_BLOCK:
                    yield row(tuple(key.tolist()), held.pop(tuple(key.tolist())))
        for key, block in held.items():
            yield row(key, block)

    def row(key: tuple, block: list) -> pa.RecordBatch:
        x, y = (np.concatenate(c) for c in zip(*block, strict=True))
        mean = x.mean(0)
        values = [*key, len(y), x.tobytes(), y.tobytes(), mean.tolist(), ((x - mean) ** 2).sum(0).tolist()]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=names)

    names = [*parts, "n", "x", "y", "mean", "spread"]
    schema = ", ".join(f"{p} long" for p in parts) + ", n long, x binary, y binary, mean array<double>, spread array<double>"
    return rows.select("features", "label", *parts).mapInArrow(pack, schema).checkpoint(eager=True)


def scaling(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each feature over all rows of ``blocks``; 1 for a constant one."""
    n, mean, spread = 0, 0.0, 0.0
    for r in blocks.select("n", "mean", "spread").orderBy("n", "mean").collect():
        gap = np.array(r["mean"]) - mean
        spread = spread + np.array(r["spread"]) + gap**2 * n * r["n"] / (n + r["n"])
        n, mean = n + r["n"], mean + gap * r["n"] / (n + r["n"])
    scale = np.sqrt(spread / n)
    return mean, np.where(scale > 1e-12 * np.maximum(1, np.abs(mean)), scale, 1.0)


def fit_network(blocks: DataFrame, known: Column, later: Column, scaled_by: Column, settings: Settings) -> Fit:
    """Train on the blocks where ``known`` until ``patience`` epochs bring no gain where ``later``."""
    mean, scale = scaling(blocks.where(scaled_by))
    used = blocks.where(known | later).select(known.alias("known"), "x", "y")
    weights = new_weights(len(mean), settings)
    best, best_loss, kept, curve, shown = 0, math.inf, weights, [], math.nan

    def run(epoch: int, weights: list[np.ndarray], rate: float) -> list[Any]:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [w.copy() for w in weights]
            random = np.random.default_rng([settings.seed, epoch, TaskContext.get().partitionId()])
            n, loss, n_later, missed = 0, 0.0, 0, 0.0
            for batch in batches:
                for is_known, x, y in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    y = np.frombuffer(y)
                    x = (np.frombuffer(x).reshape(len(y), -1) - mean) / scale
                    if not is_known:
                        n_later, missed = n_later + len(y), missed + float(((scores(weights, x) - y) ** 2).sum())
                    elif rate:
                        n, loss = n + len(y), loss + len(y) * learn(own, x, y, settings, rate, random)
            flat = np.concatenate([w.ravel() for w in own]) * n if n else np.zeros(0)
            values = [n, loss, n_later, missed, flat.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["n", "loss", "n_later", "missed", "weights"])

        return sorted(used.mapInArrow(task, "n long, loss double, n_later long, missed double, weights binary").collect())

    # Each run trains an epoch and measures the weights of the one before.
    for epoch in range(settings.most_epochs + 1):
        last = epoch == settings.most_epochs
        rate = 0.0 if last else settings.rate * (0.01 + 0.99 * (1 + math.cos(math.pi * epoch / settings.most_epochs)) / 2)
        parts = run(epoch, weights, rate)
        if epoch:
            loss = sum(p["missed"] for p in parts) / max(1, sum(p["n_later"] for p in parts))
            curve.append((shown, loss))
            if loss < best_loss - 1e-7:
                best, best_loss, kept = epoch, loss, weights
            elif epoch - best >= settings.patience:
                break
        if not last:
            n = sum(p["n"] for p in parts)
            flat = sum(np.frombuffer(p["weights"]) for p in parts if p["n"]) / n
            ends = np.cumsum([w.size for w in weights])[:-1]
            weights = [part.reshape(w.shape).copy() for part, w in zip(np.split(flat, ends), weights, strict=True)]
            shown = sum(p["loss"] for p in parts) / n
    return Fit(kept, mean, scale, best, curve)


def volumes(fit: Fit, x: np.ndarray) -> np.ndarray:
    """Forecasts for rows of features, back on the scale of the target."""
    return np.expm1(np.maximum(scores(fit.weights, (x - fit.mean) / fit.scale), 0))


def permutation_importance(blocks: DataFrame, fit: Fit, names: list[str], repeats: int = 5, seed: int = 42) -> DataFrame:
    """Rows ``feature, importance``: how much the RMSE grows on average when a feature's values are shuffled.

    Rows were dealt into blocks by a hash, so each block is a random draw and is shuffled by itself.
    """

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        errors, n = np.zeros((len(names) + 1, repeats)), 0
        for batch in batches:
            for x, y in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                actual = np.expm1(np.frombuffer(y))
                x = np.frombuffer(x).reshape(len(actual), -1)
                n += len(actual)
                errors[-1] += ((volumes(fit, x) - actual) ** 2).sum()
                for repeat in range(repeats):
                    order = random.permutation(len(actual))
                    for feature in range(len(names)):
                        other = x.copy()
                        other[:, feature] = x[order, feature]
                        errors[feature, repeat] += ((volumes(fit, other) - actual) ** 2).sum()
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([errors.ravel().tolist()])], names=["n", "errors"])

    parts = blocks.select("x", "y").mapInArrow(shuffle, "n long, errors array<double>").collect()
    errors = np.sum([p["errors"] for p in parts], 0).reshape(-1, repeats) / max(1, sum(p["n"] for p in parts))
    gains = (np.sqrt(errors[:-1]) - np.sqrt(errors[-1])).mean(1)
    ranked = sorted(zip(names, gains.tolist(), strict=True), key=lambda pair: -pair[1])
    return SparkSession.active().createDataFrame(ranked, "feature string, importance double")


def network_forecast(
    frame: DataFrame, names: list[str], settings: Settings, train_share: float = 0.9, folds: int = 5, at_once: int = 3
) -> NetworkForecast:
    """Forecast every fold and the holdout of ``frame`` with one network for all series.

    ``frame`` has ``exchange``, ``timestamp``, ``features`` (array<double>, as ``names`` calls them) and
    ``target``; the network learns ln(1 + target) and forecasts are never negative. Features are
    standardised on all rows before those forecast. A fold is forecast by the best epoch on the fold.
    For the holdout the network trains on the first nine tenths of the times before it and stops on the
    others, at most ``patience`` epochs past the folds' mean best one.
    """
    rows = in_time_blocks(frame.select("exchange", "timestamp", "features", "target", F.log1p("target").alias("label")), train_share, folds)
    times = [r[0] for r in rows.where(F.col("block") <= folds).select("timestamp").distinct().orderBy("timestamp").collect()]
    stop = block_starts(times, 0.9, folds)[1]
    if stop is None or len(times) < 2:
        raise ValueError("there are too few rows to learn from before the holdout")
    late = (F.col("timestamp") >= F.lit(stop).cast("timestamp_ntz")).cast("long")
    blocks = packed(rows.withColumn("late", late), ["block", "late"])
    sizes = {r[0] for r in blocks.select("block").distinct().collect()}
    block = F.col("block")

    def forecast(fit: Fit, at: int) -> DataFrame:
        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(volumes(fit, x))], names=["exchange", "timestamp", "actual", "pred"])

        scored = rows.where(block == at).select("exchange", "timestamp", "target", "features")
        split, fold = ("test", None) if at > folds else ("cv", at)
        made = scored.mapInArrow(predict, "exchange string, timestamp timestamp_ntz, actual double, pred double")
        return made.select("exchange", "timestamp", F.lit(split).alias("split"), F.lit(fold).cast("long").alias("fold"), "actual", "pred")

    scored = [f for f in range(1, folds + 1) if f in sizes and min(sizes) < f]
    fits = side_by_side(lambda f: fit_network(blocks, block < f, block == f, block < f, settings), scored, at_once)
    mean = round(Fraction(sum(f.best for f in fits), len(fits))) if fits else settings.most_epochs
    known = (block <= folds) & (F.col("late") == 0)
    final = fit_network(
        blocks, known, (block <= folds) & (F.col("late") == 1), block <= folds, settings._replace(most_epochs=mean + settings.patience)
    )
    parts = [forecast(fit, fold) for fold, fit in zip(scored, fits, strict=True)]
    forecasts = reduce(DataFrame.union, [*parts, forecast(final, folds + 1)])
    metrics = forecasts.where("split = 'cv'").groupBy("fold").agg(*M.all_metrics(current=None)).orderBy("fold")
    curve = [(i, *losses, i == final.best) for i, losses in enumerate(final.curve, 1)]
    table = rows.sparkSession.createDataFrame(curve, "epoch long, train_loss double, later_loss double, best boolean")
    return NetworkForecast(forecasts, metrics, table, permutation_importance(blocks.where(block > folds), final, names))
