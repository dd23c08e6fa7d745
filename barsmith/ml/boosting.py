"""Boosted regression trees that stop at the best round, fitted on all series together."""

from __future__ import annotations

import uuid
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import metrics as M
from barsmith.ml.blocks import in_time_blocks, side_by_side
from barsmith.session import scratch_path


class BoostedForecast(NamedTuple):
    """Forecasts of folds and holdout, accuracy by fold, splits by feature, and the rounds of each fold."""

    forecasts: DataFrame
    fold_metrics: DataFrame
    splits: DataFrame
    rounds: list[int]


def best_round(losses: list[float], patience: int) -> tuple[int, bool]:
    """The round (from 1) with the least loss before ``patience`` rounds bring no gain, and if they did so."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after ``rounds`` rounds. It must have the usual column names."""
    java, gateway = model._java_obj, SparkContext._active_spark_context._gateway
    ml = gateway.jvm.org.apache.spark.ml.regression
    trees, weights = gateway.new_array(ml.DecisionTreeRegressionModel, rounds), gateway.new_array(gateway.jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(java.trees()[:rounds], java.treeWeights()[:rounds], strict=True)):
        trees[i], weights[i] = tree, weight
    return GBTRegressionModel(ml.GBTRegressionModel(java.uid(), trees, weights))


def fit_until_best(known: DataFrame, later: DataFrame, learner: GBTRegressor, most_rounds: int, patience: int) -> tuple[GBTRegressionModel, int]:
    """The model fitted on ``known`` up to its best round on ``later``, and that round.

    Boosting ends after ``patience`` rounds without gain. Rounds are fitted in one go; if the best one
    may still come, twice as many are.
    """
    rounds = min(most_rounds, 2 * patience)
    while True:
        model = learner.copy({learner.maxIter: rounds}).fit(known)
        best, stopped = best_round(model.evaluateEachIteration(later, "squared"), patience)
        if stopped or rounds == most_rounds:
            return first_rounds(model, best), best
        rounds = min(most_rounds, 2 * rounds)


def split_counts(model: GBTRegressionModel, names: list[str]) -> DataFrame:
    """Rows ``feature, splits``: how many splits of all trees use each feature, most used first."""
    spark = SparkSession.active()
    stored = scratch_path(spark, f"trees-{uuid.uuid4().hex}")
    model.save(stored)
    nodes = spark.read.parquet(f"{stored}/data").select(F.col("nodeData.split.featureIndex").alias("index")).where("index >= 0")
    features = spark.createDataFrame(list(enumerate(names)), "index int, feature string")
    return (
        features.join(nodes.groupBy("index").agg(F.count("*").alias("splits")), "index", "left")
        .select("feature", F.coalesce("splits", F.lit(0)).alias("splits"), "index")
        .orderBy(F.desc("splits"), "index")
        .drop("index")
    )


def boosting_rows(frame: DataFrame, train_share: float = 0.9, folds: int = 5) -> DataFrame:
    """``frame`` in time blocks, ready for boosting: the trees learn ln(1 + target).

    ``frame`` has ``exchange``, ``timestamp``, ``features`` (array<double>) and ``target``.
    """
    rows = frame.select("exchange", "timestamp", array_to_vector("features").alias("features"), "target", F.log1p("target").alias("label"))
    return in_time_blocks(rows, train_share, folds)


def block_forecast(model: GBTRegressionModel, rows: DataFrame, block: int) -> DataFrame:
    """``exchange, timestamp, actual, pred`` of one time block, on the scale of the target."""
    return model.transform(rows.where(F.col("block") == block)).select(
        "exchange", "timestamp", F.col("target").alias("actual"), F.expm1("prediction").alias("pred")
    )


def scored_folds(rows: DataFrame, folds: int = 5) -> list[int]:
    """The folds that have rows, and rows before them to learn from."""
    blocks = {r[0] for r in rows.select("block").distinct().collect()}
    if min(blocks, default=folds + 1) > folds:
        raise ValueError("there are no rows to learn from before the holdout")
    return [f for f in range(1, folds + 1) if f in blocks and min(blocks) < f]


def fit_fold(rows: DataFrame, fold: int, learner: GBTRegressor, most_rounds: int, patience: int) -> tuple[GBTRegressionModel, int]:
    """The model of all rows before ``fold`` at the round that is best on the fold, and that round."""
    return fit_until_best(rows.where(F.col("block") < fold), rows.where(F.col("block") == fold), learner, most_rounds, patience)


def boosted_forecast(
    rows: DataFrame,
    names: list[str],
    learner: GBTRegressor,
    most_rounds: int = 1000,
    patience: int = 50,
    folds: int = 5,
    at_once: int = 3,
) -> BoostedForecast:
    """Forecast every fold and the holdout of ``rows`` with one model for all series.

    ``rows`` come from :func:`boosting_rows`; ``names`` are those of their features. A fold is forecast
    by the model of all earlier rows at the round that is best on the fold, which flatters its score a
    little. The holdout is forecast by the model of all rows before it, with the mean of the folds' best
    rounds. Folds without earlier rows are left out. ``forecasts`` has
    ``exchange, timestamp, split, fold, actual, pred``.
    """
    scored = scored_folds(rows, folds)
    fitted = side_by_side(lambda fold: fit_fold(rows, fold, learner, most_rounds, patience), scored, at_once)
    rounds = [best for _, best in fitted]
    mean = round(Fraction(sum(rounds), len(rounds))) if rounds else most_rounds
    final = learner.copy({learner.maxIter: mean}).fit(rows.where(F.col("block") <= folds))

    def labelled(model: GBTRegressionModel, block: int, split: str, fold: int | None) -> DataFrame:
        columns = ["exchange", "timestamp", F.lit(split).alias("split"), F.lit(fold).cast("long").alias("fold"), "actual", "pred"]
        return block_forecast(model, rows, block).select(*columns)

    parts = [labelled(model, fold, "cv", fold) for fold, (model, _) in zip(scored, fitted, strict=True)]
    forecasts = reduce(DataFrame.union, [*parts, labelled(final, folds + 1, "test", None)])
    metrics = forecasts.where("split = 'cv'").groupBy("fold").agg(*M.all_metrics(current=None)).orderBy("fold")
    return BoostedForecast(forecasts, metrics, split_counts(final, names), rounds)
