"""Forecasts by one Spark ML learner fitted on the rows of all series together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpoint_dir


def pooled_walk_forward(frame: DataFrame, learner: Estimator, folds: int = 5, horizon_minutes: int = 15) -> DataFrame:
    """Out-of-fold forecasts: each time block is scored by the model of all earlier ones.

    ``frame`` has ``exchange``, ``timestamp``, ``features`` (array<double>), ``target`` and ``label`` =
    ln(1 + target). The whole time span is cut into ``folds + 1`` equal blocks for all series at once,
    so no model sees a row, or a target, from the time it is scored on. ``learner`` reads ``vector``
    and ``label``. A fold without earlier rows has no forecasts.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    rows = frame.select("exchange", "timestamp", array_to_vector("features").alias("vector"), "target", "label")
    rows = rows.withColumn("at", F.unix_micros(F.col("timestamp").cast("timestamp")) / 60e6).checkpoint(eager=True)
    first, last = rows.agg(F.min("at"), F.max("at")).first()
    if first is None:
        return rows.select("exchange", "timestamp", F.lit(1).alias("fold"), F.col("target").alias("actual"), F.lit(0.0).alias("pred"))
    bounds = [first + (last - first) * f / (folds + 1) for f in range(1, folds + 1)] + [last + 1]
    parts = []
    for fold, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False), 1):
        known = rows.where(F.col("at") + horizon_minutes < start)
        if known.isEmpty():
            continue
        scored = learner.fit(known).transform(rows.where((F.col("at") >= start) & (F.col("at") < end)))
        pred = F.greatest(F.expm1("prediction"), F.lit(0.0))
        parts.append(scored.select("exchange", "timestamp", F.lit(fold).alias("fold"), F.col("target").alias("actual"), pred.alias("pred")))
    if not parts:
        return rows.select("exchange", "timestamp", F.lit(1).alias("fold"), F.col("target").alias("actual"), F.lit(0.0).alias("pred")).limit(0)
    return reduce(DataFrame.union, parts)
