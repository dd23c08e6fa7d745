"""Supervised frames: next-bar targets, time-ordered holdouts and expanding folds.

Rows are numbered per series with a window over dense bars (bounded by
time), so splits and folds are plain column arithmetic, never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.bars import KEYS, series_window


def _numbered(df: DataFrame) -> DataFrame:
    w = series_window()
    return df.withColumn("row_idx", (F.row_number().over(w) - 1).cast("bigint")).withColumn(
        "n_rows", F.count(F.lit(1)).over(Window.partitionBy(*KEYS))
    )


def fold_of(row_idx: Column, n: Column, k: int = 5) -> Column:
    """Expanding-window fold of a row among ``n``: with ``s = n // (k+1)``, fold f (1..k)
    holds rows ``[n - (k+1-f) s, n - (k-f) s)``; earlier rows are fold 0."""
    s = F.floor(n / (k + 1))
    start = n - k * s
    return F.when(row_idx < start, F.lit(0)).otherwise(F.floor((row_idx - start) / s) + 1).cast("bigint")


def supervised_frame(dense: DataFrame, train_frac: float = 0.9, k: int = 5, keep: list[str] | None = None) -> DataFrame:
    """Features at bar t, target = volume at t+1, label = ln(1 + target).

    The first ``floor(train_frac * n)`` rows are ``train``, the rest ``test``;
    train rows carry their expanding fold (0 before the first validation
    block), test rows a null fold. Series with at most ``k`` train rows are
    left out (see :func:`short_series`).
    """
    keep = keep or []
    w = series_window()
    df = dense.select(*KEYS, "timestamp", *keep, F.lead("volume").over(w).alias("target")).where(
        F.col("target").isNotNull()
    )
    df = _numbered(df)
    m = F.floor(F.col("n_rows") * F.lit(train_frac))
    df = df.withColumn("m", m)
    is_train = F.col("row_idx") < F.col("m")
    return (
        df.where(F.col("m") > k)
        .select(
            *KEYS,
            "timestamp",
            *keep,
            "target",
            F.log1p("target").alias("label"),
            "row_idx",
            F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
            F.when(is_train, fold_of(F.col("row_idx"), F.col("m"), k)).alias("fold"),
        )
    )


def short_series(dense: DataFrame, train_frac: float = 0.9, k: int = 5) -> DataFrame:
    """Per series: its bars, the rows it could train on, and whether they are too few for ``k`` folds."""
    n = dense.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("bars"))
    n = n.withColumn("train_rows", F.floor((F.col("bars") - 1) * F.lit(train_frac)).cast("bigint"))
    return n.withColumn("too_short", F.col("train_rows") <= k)


def lagged_frame(dense: DataFrame, feature_cols: list[str] | None = None, train_frac: float = 0.8) -> DataFrame:
    """Two-bars-ahead frame: features from t-1, target from t+1, baseline = volume at t-1.

    The first and last bar of each series are dropped; the first
    ``floor(train_frac * n)`` remaining rows are ``train``.
    """
    feature_cols = feature_cols or []
    w = series_window()
    df = dense.select(
        *KEYS,
        "timestamp",
        *[F.lag(c).over(w).alias(c) for c in feature_cols],
        F.lead("volume").over(w).alias("target"),
        F.lag("volume").over(w).alias("baseline"),
        (F.row_number().over(w) > 1).alias("has_prev"),
    ).where(F.col("target").isNotNull() & F.col("has_prev"))
    df = _numbered(df.drop("has_prev"))
    is_train = F.col("row_idx") < F.floor(F.col("n_rows") * F.lit(train_frac))
    return df.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test"))).drop("n_rows")


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def pack_features(df: DataFrame, cols: list[str], name: str = "features") -> DataFrame:
    """Pack ``cols`` into one ``array<double>`` in order and drop rows where any is null, NaN or infinite."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & finite(F.col(c).cast("double"))
    return df.where(ok).withColumn(name, F.array(*[F.col(c).cast("double") for c in cols]))


def training_folds(frame: DataFrame, k: int = 5) -> DataFrame:
    """Each train row once per fold it trains: row of fold r trains folds r+1..k (as ``train_fold``)."""
    return frame.where(F.col("split") == "train").withColumn(
        "train_fold", F.explode(F.sequence(F.col("fold") + 1, F.lit(k)))
    ).where(F.col("fold") < k)


def standardize_stats(frame: DataFrame, cols: list[str], k: int = 5) -> DataFrame:
    """Per series, fold and feature: training-row mean and population deviation (1 when 0).

    Training rows of fold f are the train rows with fold below f. Each row is
    copied once per fold it trains and features are unpivoted, so all
    statistics are one stable, map-side-combined aggregate.
    """
    rows = training_folds(frame, k)
    long = rows.select(
        *KEYS,
        "train_fold",
        F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("feature_idx", "x"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    stats = long.groupBy(*KEYS, "train_fold", "feature_idx").agg(
        F.avg("x").alias("mean"),
        F.when(F.min("x") == F.max("x"), F.lit(0.0)).otherwise(F.stddev_pop("x")).alias("sd"),
    )
    return stats.select(
        *KEYS,
        F.col("train_fold").cast("bigint").alias("fold"),
        F.col("feature_idx").cast("bigint").alias("feature_idx"),
        F.element_at(names, F.col("feature_idx") + 1).alias("feature"),
        "mean",
        F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
    )
