"""Choose a model's parameters from a grid, over time-ordered folds of all series together."""

from __future__ import annotations

import json
from itertools import product
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import metrics as M
from barsmith.ml.blocks import in_time_blocks, side_by_side


class GridForecast(NamedTuple):
    """Holdout forecasts, one score for each grid point, holdout accuracy beside the baseline's, and importances."""

    forecasts: DataFrame
    scores: DataFrame
    metrics: DataFrame
    importances: DataFrame
    model: Model


def grid_points(grid: dict[str, list[Any]]) -> list[dict[str, Any]]:
    """Every combination of the values, the last name's varying fastest."""
    return [dict(zip(grid, values, strict=True)) for values in product(*grid.values())]


def importance_table(model: Model, names: list[str], top: int) -> DataFrame:
    """Rows ``feature, importance``: the ``top`` shares of the total decrease in impurity, highest first."""
    shares = model.featureImportances.toArray().tolist()
    ranked = sorted(zip(names, shares, strict=True), key=lambda pair: -pair[1])[:top]
    return SparkSession.active().createDataFrame(ranked, "feature string, importance double")


def grid_forecast(
    frame: DataFrame,
    names: list[str],
    learner: Estimator,
    grid: dict[str, list[Any]],
    train_share: float = 0.8,
    folds: int = 5,
    top: int = 15,
    at_once: int = 4,
) -> GridForecast:
    """Forecast the holdout of ``frame`` with the best point of ``grid``, refitted on all rows before it.

    ``frame`` has ``exchange``, ``timestamp``, ``features`` (array<double>, as ``names`` calls them),
    ``target`` and ``baseline``; ``learner`` reads ``features`` and ``label``. A point's score is its mean
    absolute error, averaged over the folds, each forecast by the model of all earlier rows. The lowest
    wins, the first on ties.
    """
    rows = frame.select("exchange", "timestamp", array_to_vector("features").alias("features"), F.col("target").alias("label"), "baseline")
    rows = in_time_blocks(rows, train_share, folds)
    sizes = {r[0]: r[1] for r in rows.groupBy("block").count().collect()}
    if min(sizes, default=folds + 1) > folds:
        raise ValueError("there are no rows to learn from before the holdout")
    points = grid_points(grid)
    scored = [f for f in range(1, folds + 1) if f in sizes and min(sizes) < f]

    def chosen(point: dict[str, Any]) -> Estimator:
        return learner.copy({learner.getParam(name): value for name, value in point.items()})

    def error(task: tuple[int, int]) -> float:
        model = chosen(points[task[0]]).fit(rows.where(F.col("block") < task[1]))
        return model.transform(rows.where(F.col("block") == task[1])).agg(M.mae("label", "prediction")).first()[0]

    tasks = [(p, f) for p in range(len(points)) for f in scored]
    errors = side_by_side(error, tasks, at_once)
    by_point = [[e for (p, _), e in zip(tasks, errors, strict=True) if p == at] for at in range(len(points))]
    means = [sum(e) / len(e) if e else 0.0 for e in by_point]
    best = means.index(min(means))
    model = chosen(points[best]).fit(rows.where(F.col("block") <= folds))
    forecasts = model.transform(rows.where(F.col("block") > folds)).select(
        "exchange", "timestamp", F.col("label").alias("actual"), "baseline", F.col("prediction").alias("pred")
    )
    table = [(i, json.dumps(p), means[i], i == best) for i, p in enumerate(points)]
    metrics = forecasts.agg(
        *(m("actual", c).alias(f"{kind}{m.__name__}") for kind, c in (("", "pred"), ("baseline_", "baseline")) for m in (M.mae, M.rmse, M.r2))
    )
    return GridForecast(
        forecasts,
        rows.sparkSession.createDataFrame(table, "point long, params string, mae double, chosen boolean"),
        metrics,
        importance_table(model, names, top),
        model,
    )
