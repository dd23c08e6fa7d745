"""Search a model's parameters in waves: each wave draws on the results of those before it."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from barsmith.functions import metrics as M
from barsmith.ml.blocks import side_by_side
from barsmith.ml.boosting import BoostedForecast, block_forecast, boosted_forecast, fit_fold, scored_folds

log = logging.getLogger(__name__)

CANDIDATES = 24  # drawn near good trials for each new one


class Range(NamedTuple):
    """The values that a parameter may take, both ends included."""

    low: float
    high: float
    log: bool = False
    whole: bool = False

    def value(self, place: float) -> float:
        """The value at ``place`` between 0 and 1 of the range."""
        if self.whole:
            return float(min(self.high, self.low + math.floor(place * (self.high - self.low + 1))))
        if self.log:
            return min(self.high, max(self.low, self.low * (self.high / self.low) ** place))
        return self.low + place * (self.high - self.low)


BOOSTING_SPACE = {
    "n_estimators": Range(200, 1500, whole=True),
    "learning_rate": Range(0.01, 0.3, log=True),
    "num_leaves": Range(20, 300, whole=True),
    "max_depth": Range(3, 12, whole=True),
    "min_child_samples": Range(10, 100, whole=True),
    "subsample": Range(0.5, 1.0),
    "colsample_bytree": Range(0.4, 1.0),
    "reg_alpha": Range(1e-8, 10.0, log=True),
    "reg_lambda": Range(1e-8, 10.0, log=True),
}


class Trial(NamedTuple):
    """Parameters that were tried, and their error; None if the trial failed."""

    params: dict[str, float]
    value: float | None


class TunedForecast(NamedTuple):
    """All trials in order, and the forecasts of the best one."""

    trials: DataFrame
    best: BoostedForecast


def density(at: np.ndarray, centres: np.ndarray, width: float) -> np.ndarray:
    """Log density at each row of ``at`` of bells around ``centres``, parameter by parameter, on an even floor."""
    bells = np.exp(-0.5 * ((at[:, None, :] - centres[None]) / width) ** 2) / (width * math.sqrt(2 * math.pi))
    return np.log((bells.sum(1) + 1) / (len(centres) + 1)).sum(1)


def next_place(tried: np.ndarray, values: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A point of the unit cube where good trials are dense and others rare."""
    order = np.argsort(values, kind="stable")
    n_good = math.ceil(len(tried) / 4)
    good, rest = tried[order[:n_good]], tried[order[n_good:]]
    width = max(0.05, 0.5 / math.sqrt(len(tried)))
    # Each parameter comes from a good trial of its own, moved a little.
    picks = random.integers(len(good), size=(CANDIDATES, tried.shape[1]))
    near = np.take_along_axis(good, picks, 0) + random.normal(0, width, picks.shape)
    near = np.clip(near, 0, 1)
    return near[np.argmax(density(near, good, width) - density(near, rest, width))]


def adaptive_search(
    space: dict[str, Range],
    evaluate: Callable[[list[dict[str, float]]], list[float | None]],
    trials: int,
    wave: int = 4,
    seed: int = 42,
    first_draws: int = 10,
) -> list[Trial]:
    """Try ``trials`` points of ``space``, ``wave`` at a time; ``evaluate`` gives the error of each point.

    The first waves, until ``first_draws`` results are known, are drawn evenly. Points depend only on the seed and on the results of earlier waves, so reruns agree. Failed trials
    count as the worst.
    """
    random = np.random.default_rng(seed)
    places, found = np.zeros((0, len(space))), []
    while len(found) < trials:
        values = np.array([math.inf if t.value is None else t.value for t in found])
        blind = len(found) < first_draws
        drawn = [random.random(len(space)) if blind else next_place(places, values, random) for _ in range(min(wave, trials - len(found)))]
        drawn = np.array(drawn)
        points = [{name: r.value(p) for (name, r), p in zip(space.items(), row, strict=True)} for row in drawn.tolist()]
        found += [Trial(p, v) for p, v in zip(points, evaluate(points), strict=True)]
        places = np.concatenate((places, drawn))
    return found


def best_trial(trials: list[Trial]) -> Trial:
    """The trial with the lowest error, the first on ties."""
    done = [t for t in trials if t.value is not None]
    if not done:
        raise ValueError("no trial of the search has succeeded")
    return min(done, key=lambda t: t.value)


def trial_table(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    """Rows ``trial, params, value, best_so_far``, numbered from 0."""
    rows, best = [], None
    for number, (params, value) in enumerate(trials):
        if value is not None:
            best = value if best is None else min(best, value)
        rows.append((number, params, value, best))
    return spark.createDataFrame(rows, "trial long, params map<string,double>, value double, best_so_far double")


def boosting_learner(params: dict[str, float], rows: int, seed: int) -> GBTRegressor:
    """Spark's boosted trees with the parameters of :data:`BOOSTING_SPACE`.

    Spark limits levels, not leaves: a tree gets the most levels that keep to both limits. It has no
    penalties on leaf values either; here their sum is what a split of all ``rows`` has to take off the
    squared error.
    """
    levels = min(int(params["max_depth"]), int(math.log2(params["num_leaves"])))
    return GBTRegressor(
        stepSize=params["learning_rate"],
        maxDepth=levels,
        minInstancesPerNode=int(params["min_child_samples"]),
        subsamplingRate=params["subsample"],
        featureSubsetStrategy=str(params["colsample_bytree"]),
        minInfoGain=(params["reg_alpha"] + params["reg_lambda"]) / max(1, rows),
        seed=seed,
    )


def tuned_forecast(
    rows: DataFrame,
    names: list[str],
    space: dict[str, Range] = BOOSTING_SPACE,
    trials: int = 50,
    seed: int = 42,
    patience: int = 50,
    folds: int = 5,
    wave: int = 4,
    first_draws: int = 10,
) -> TunedForecast:
    """Search ``space`` for the boosted trees with the least error over the folds, and forecast with them.

    ``rows`` come from :func:`barsmith.ml.boosting.boosting_rows`. A trial's value is the root mean
    squared error of each fold on the target's scale, averaged over the folds; a trial that Spark cannot
    fit, or without a finite error, has none. The holdout has no part in the search. The trials of a
    wave run side by side.
    """
    scored = scored_folds(rows, folds)
    known = rows.where(f"block <= {folds}").count()

    def error(task: tuple[dict[str, float], int]) -> float:
        params, fold = task
        try:
            model, _ = fit_fold(rows, fold, boosting_learner(params, known, seed), int(params["n_estimators"]), patience)
            value = block_forecast(model, rows, fold).agg(M.rmse("actual", "pred")).first()[0]
        except (PySparkException, Py4JJavaError) as failure:
            log.warning("trial with %s failed on fold %s: %s", params, fold, failure)
            return math.nan
        return math.nan if value is None else value

    def evaluate(points: list[dict[str, float]]) -> list[float | None]:
        errors = side_by_side(error, [(p, f) for p in points for f in scored], wave)
        means = np.reshape(errors, (len(points), len(scored))).mean(1).tolist() if scored else [math.nan] * len(points)
        return [m if math.isfinite(m) else None for m in means]

    found = adaptive_search(space, evaluate, trials, wave, seed, first_draws)
    best = best_trial(found).params
    forecast = boosted_forecast(rows, names, boosting_learner(best, known, seed), int(best["n_estimators"]), patience, folds)
    return TunedForecast(trial_table(rows.sparkSession, found), forecast)
