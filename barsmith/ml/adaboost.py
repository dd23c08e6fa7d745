"""AdaBoost.R2 for regression: each tree learns most from the rows that the ones before it missed."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpoint_dir

ROUNDS_PER_CHECKPOINT = 10  # weights build on those of the round before


class AdaBoostModel(Model):
    """Trees with their weights; a forecast is the weighted median of the trees' outputs."""

    def __init__(self, trees: list[DecisionTreeRegressionModel], weights: list[float]):
        super().__init__()
        self.trees, self.weights = trees, weights

    @property
    def featureImportances(self) -> DenseVector:
        parts = [w / sum(self.weights) * t.featureImportances.toArray() for t, w in zip(self.trees, self.weights, strict=True)]
        return DenseVector(sum(parts))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out, names = dataset, [f"_tree_{i}" for i in range(len(self.trees))]
        for name, tree in zip(names, self.trees, strict=True):
            out = tree.setPredictionCol(name).transform(out)
        votes = F.array_sort(F.array(*[F.struct(F.col(n).alias("value"), F.lit(w).alias("weight")) for n, w in zip(names, self.weights, strict=True)]))
        start = F.struct(F.lit(0.0).alias("weight"), F.lit(None).cast("double").alias("value"))
        half = sum(self.weights) / 2

        def count(seen: F.Column, vote: F.Column) -> F.Column:
            longer = F.struct((seen["weight"] + vote["weight"]).alias("weight"), vote["value"].alias("value"))
            return F.when(seen["weight"] >= half * (1 - 1e-12), seen).otherwise(longer)

        return out.withColumn("prediction", F.aggregate(votes, start, count)["value"]).drop(*names)


class AdaBoostRegressor(Estimator):
    """Learns ``label`` from ``features`` with at most ``trees`` regression trees of depth 3.

    A row's loss is its absolute error divided by the largest. With mean weighted loss E and
    c = E / (1 - E), a tree weighs ``rate * ln(1 / c)`` and a row's weight is multiplied by
    ``c ** (rate * (1 - loss))``. A tree without error is the last. One with E of 0.5 or more ends
    boosting and is left out, unless it is the first.
    """

    trees = Param(Params._dummy(), "trees", "most trees", TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "learning rate", TypeConverters.toFloat)

    def __init__(self, trees: int = 50, rate: float = 0.1, depth: int = 3, seed: int = 42):
        super().__init__()
        self._set(trees=trees, rate=rate)
        self.learner = DecisionTreeRegressor(maxDepth=depth, weightCol="weight", seed=seed)

    def _fit(self, dataset: DataFrame) -> AdaBoostModel:
        ensure_checkpoint_dir(dataset.sparkSession)
        rows = dataset.select("features", "label", F.lit(1.0).alias("weight"))
        rate, trees, weights = self.getOrDefault(self.rate), [], []
        for number in range(1, self.getOrDefault(self.trees) + 1):
            tree = self.learner.fit(rows)
            missed = tree.transform(rows).select("features", "label", "weight", F.abs(F.col("label") - F.col("prediction")).alias("miss"))
            largest, loss, total = missed.agg(F.max("miss"), F.sum(F.col("weight") * F.col("miss")), F.sum("weight")).first()
            mean = loss / (largest * total) if largest else 0.0
            if mean == 0 or mean >= 0.5:
                if mean == 0 or not trees:
                    trees, weights = [*trees, tree], [*weights, 1.0]
                break
            c = mean / (1 - mean)
            trees, weights = [*trees, tree], [*weights, rate * math.log(1 / c)]
            share = F.pow(F.lit(c), rate * (1 - F.col("miss") / largest))
            rows = missed.select("features", "label", (F.col("weight") / total * share).alias("weight"))
            if number % ROUNDS_PER_CHECKPOINT == 0:
                rows = rows.checkpoint(eager=True)
        return AdaBoostModel(trees, weights)
