"""Training-frame jobs: targets, splits, folds, feature vectors, scaling and the naive baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import metrics as M
from barsmith.operators import drift
from barsmith.operators import features as FT
from barsmith.operators import frames as FR
from barsmith.operators import point_in_time
from barsmith.plans.bars import BARS_CTE, dense_volume, trades

FEATURES = FT.FEATURES
# Features of the models that predict from bars without the bar's own volume.
FEATURES_NO_VOLUME = [c for c in FEATURES if c != "volume"]


def bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.build_bar_features(trades(spark, data_dir))


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.supervised_frame(dense_volume(spark, data_dir))


SUPERVISED_FRAME_SQL = "WITH" + BARS_CTE + """,
t AS (SELECT exchange, "timestamp", lead(volume) OVER (PARTITION BY exchange ORDER BY "timestamp") AS target FROM dense),
n AS (SELECT *, row_number() OVER (PARTITION BY exchange ORDER BY "timestamp") - 1 AS row_idx,
        count(*) OVER (PARTITION BY exchange) AS nr FROM t WHERE target IS NOT NULL),
m AS (SELECT *, CAST(floor(0.9 * nr) AS BIGINT) AS m FROM n),
s AS (SELECT *, m // 6 AS s FROM m WHERE m > 5)
SELECT exchange, "timestamp", target, ln(1 + target) AS label, CAST(row_idx AS BIGINT) AS row_idx,
  CASE WHEN row_idx < m THEN 'train' ELSE 'test' END AS split,
  CASE WHEN row_idx >= m THEN NULL WHEN row_idx < m - 5 * s THEN 0
       ELSE CAST((row_idx - (m - 5 * s)) // s + 1 AS BIGINT) END AS fold
FROM s"""


def short_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the history of each exchange is long enough for five folds."""
    return FR.short_series(dense_volume(spark, data_dir))


SHORT_SERIES_SQL = "WITH" + BARS_CTE + """
SELECT exchange, count(*) AS bars, CAST(floor(0.9 * (count(*) - 1)) AS BIGINT) AS train_rows, floor(0.9 * (count(*) - 1)) <= 5 AS too_short
FROM dense GROUP BY exchange"""


def lagged_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.lagged_frame(dense_volume(spark, data_dir)).select(
        "exchange", "timestamp", "target", "baseline", "row_idx", "split"
    )


LAGGED_FRAME_SQL = "WITH" + BARS_CTE + """,
t AS (SELECT exchange, "timestamp", lead(volume) OVER w AS target, lag(volume) OVER w AS baseline,
        row_number() OVER w AS rn FROM dense WINDOW w AS (PARTITION BY exchange ORDER BY "timestamp")),
n AS (SELECT *, row_number() OVER (PARTITION BY exchange ORDER BY "timestamp") - 1 AS row_idx,
        count(*) OVER (PARTITION BY exchange) AS nr FROM t WHERE target IS NOT NULL AND rn > 1)
SELECT exchange, "timestamp", target, baseline, CAST(row_idx AS BIGINT) AS row_idx,
  CASE WHEN row_idx < floor(0.8 * nr) THEN 'train' ELSE 'test' END AS split FROM n"""


def naive_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    test = FR.lagged_frame(dense_volume(spark, data_dir)).where(F.col("split") == "test")
    return test.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("n"),
        M.mae("target", "baseline").alias("mae"),
        M.rmse("target", "baseline").alias("rmse"),
        M.r2("target", "baseline").alias("r2"),
    )


NAIVE_BASELINE_SCORES_SQL = "WITH" + BARS_CTE + """,
t AS (SELECT exchange, "timestamp", lead(volume) OVER w AS actual, lag(volume) OVER w AS pred,
        row_number() OVER w AS rn FROM dense WINDOW w AS (PARTITION BY exchange ORDER BY "timestamp")),
n AS (SELECT *, row_number() OVER (PARTITION BY exchange ORDER BY "timestamp") - 1 AS row_idx,
        count(*) OVER (PARTITION BY exchange) AS nr FROM t WHERE actual IS NOT NULL AND rn > 1)
SELECT exchange, count(*) AS n, avg(abs(actual - pred)) AS mae, sqrt(avg((actual - pred) ^ 2)) AS rmse,
  CASE WHEN var_pop(actual) * count(*) = 0 THEN CASE WHEN sum((actual - pred) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((actual - pred) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM n WHERE row_idx >= floor(0.8 * nr) GROUP BY exchange"""


def supervised_features(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """supervised_frame rows with the bar features of the row's own bar, incomplete rows dropped."""
    cols = cols or FEATURES
    frame = FR.supervised_frame(bar_table(spark, data_dir), keep=FEATURES)
    return FR.pack_features(frame, cols)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return supervised_features(spark, data_dir).select("exchange", "timestamp", "features", "target")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = supervised_features(spark, data_dir)
    return FR.standardize_stats(rows, FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange, how far each feature's distribution moved between training rows and holdout."""
    return drift.feature_drift(supervised_features(spark, data_dir), FEATURES)


def point_in_time_features(spark: SparkSession, data_dir: str, grace: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Every bar's features as known at its close plus ``grace``, for backtests that see no later arrivals."""
    return point_in_time.point_in_time_features(trades(spark, data_dir), grace)


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and bias-corrected skewness of the next-bar target per exchange."""
    frame = FR.supervised_frame(dense_volume(spark, data_dir))
    agg = frame.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("target").alias("mean"),
        F.median("target").alias("median"),
        F.skewness("target").alias("g1"),
        F.var_pop("target").alias("m2"),
    )
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("m2") > 0), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    return agg.select("exchange", "n", "mean", "median", skew.alias("skewness"))


TARGET_PROFILE_SQL = "WITH" + BARS_CTE + """,
t AS (SELECT exchange, "timestamp", lead(volume) OVER (PARTITION BY exchange ORDER BY "timestamp") AS target FROM dense),
n AS (SELECT *, count(*) OVER (PARTITION BY exchange) AS nr FROM t WHERE target IS NOT NULL),
f AS (SELECT * FROM n WHERE floor(0.9 * nr) > 5)
SELECT exchange, count(*) AS n, avg(target) AS mean, median(target) AS median,
  CASE WHEN count(*) >= 3 AND var_pop(target) > 0 THEN skewness(target) END AS skewness
FROM f GROUP BY exchange"""
