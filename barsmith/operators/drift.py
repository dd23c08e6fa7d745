"""How far the distribution of a feature moves between the training rows and the later holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.bars import KEYS


def feature_drift(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per series and feature: rows and mean of both splits, and ``drift``, the Kolmogorov-Smirnov distance.

    ``rows`` has ``split`` ('train' or 'test') and ``features``, an array in the order of ``names``.
    ``drift`` is the largest difference, over all x, between the shares of train and of test rows at
    most x: 0 for equal distributions, 1 for separate ones. Series without rows of both splits are left
    out. Equal values are counted before the shuffle, so what is sorted is one row per distinct value.
    """
    train = F.col("split") == "train"
    values = rows.select(*KEYS, "split", F.posexplode("features").alias("_at", "x"))
    of_split = [F.count(F.when(c, F.lit(1))).alias(name) for name, c in (("_train", train), ("_test", ~train))]
    counts = values.groupBy(*KEYS, "_at", "x").agg(*of_split)
    group = Window.partitionBy(*KEYS, "_at")
    up_to_x = group.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = []
    for c in ("_train", "_test"):
        columns += [F.sum(c).over(up_to_x).alias(f"{c}_reached"), F.sum(c).over(group).alias(f"{c}_rows")]
    shares = counts.select("*", *columns).where("_train_rows > 0 AND _test_rows > 0")
    gap = F.abs(F.col("_train_reached") / F.col("_train_rows") - F.col("_test_reached") / F.col("_test_rows"))
    return shares.groupBy(*KEYS, F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_at") + 1).alias("feature")).agg(
        F.sum("_train").alias("train_rows"),
        F.sum("_test").alias("test_rows"),
        (F.sum(F.col("x") * F.col("_train")) / F.sum("_train")).alias("train_mean"),
        (F.sum(F.col("x") * F.col("_test")) / F.sum("_test")).alias("test_mean"),
        F.max(gap).alias("drift"),
    )
