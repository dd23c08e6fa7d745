"""Walk-forward ridge regression per series, solved exactly from sufficient statistics.

The ridge solution on standardised features depends on the training rows
only through their count, sums, cross-products and target cross-products.
Those are accumulated per (series, block) inside each partition
(``mapInPandas``), summed per series, and the small normal equations of every
fold are solved there; the coefficients are then applied to the validation
rows by Spark expressions. Rows never leave their executors, and fold f's
statistics are the sum of the blocks before it, so each row is read once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpoint_dir
from pyspark.sql import types as T

from barsmith.operators.frames import fold_of

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("block", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("sx", T.ArrayType(T.DoubleType())),
        T.StructField("sy", T.DoubleType()),
        T.StructField("sxx", T.ArrayType(T.DoubleType())),
        T.StructField("sxy", T.ArrayType(T.DoubleType())),
    ]
)

COEF_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("fold", T.LongType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
    ]
)


def _partials(batches):
    acc: dict[tuple[str, int], list] = {}
    for pdf in batches:
        for (ex, blk), g in pdf.groupby(["exchange", "block"], sort=False):
            x = np.stack(g["xs"].to_numpy())
            y = g["ys"].to_numpy(dtype=float)
            s = acc.get((ex, blk))
            part = [len(g), x.sum(0), y.sum(), x.T @ x, x.T @ y]
            acc[(ex, blk)] = part if s is None else [a + b for a, b in zip(s, part)]
    rows = [
        (ex, int(blk), int(p[0]), p[1].tolist(), float(p[2]), p[3].ravel().tolist(), p[4].tolist())
        for (ex, blk), p in acc.items()
    ]
    yield pd.DataFrame(rows, columns=[f.name for f in PARTIAL_SCHEMA.fields])


def _solver(alpha: float, k: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        ex = pdf["exchange"].iloc[0]
        d = len(pdf["sx"].iloc[0])
        ref_x = np.asarray(pdf["ref_x"].iloc[0], dtype=float)
        ref_y = float(pdf["ref_y"].iloc[0])
        blocks = {}
        for _, r in pdf.iterrows():
            b = blocks.setdefault(int(r["block"]), [0, np.zeros(d), 0.0, np.zeros((d, d)), np.zeros(d)])
            b[0] += int(r["n"])
            b[1] += np.asarray(r["sx"])
            b[2] += float(r["sy"])
            b[3] += np.asarray(r["sxx"]).reshape(d, d)
            b[4] += np.asarray(r["sxy"])
        out = []
        n, sx, sy, sxx, sxy = 0, np.zeros(d), 0.0, np.zeros((d, d)), np.zeros(d)
        for f in range(1, k + 1):
            if f - 1 in blocks:
                b = blocks[f - 1]
                n, sx, sy, sxx, sxy = n + b[0], sx + b[1], sy + b[2], sxx + b[3], sxy + b[4]
            if n == 0:
                continue
            mu = sx / n
            ybar = sy / n
            cov = sxx / n - np.outer(mu, mu)
            var = np.clip(np.diag(cov), 0.0, None)
            scale = np.sqrt(var)
            scale[scale == 0] = 1.0
            zz = n * cov / np.outer(scale, scale)
            zy = n * (sxy / n - mu * ybar) / scale
            w = np.linalg.solve(zz + alpha * np.eye(d), zy)
            out.append((ex, f, (mu + ref_x).tolist(), scale.tolist(), w.tolist(), ybar + ref_y))
        return pd.DataFrame(out, columns=[f.name for f in COEF_SCHEMA.fields])

    return solve


def number_rows(frame: DataFrame, k: int = 5) -> DataFrame:
    """Row index per series in time order and the expanding fold block of each row (0 before fold 1)."""
    w = Window.partitionBy("exchange").orderBy("timestamp")
    df = frame.withColumn("row_idx", (F.row_number().over(w) - 1).cast("bigint")).withColumn(
        "n_rows", F.count(F.lit(1)).over(Window.partitionBy("exchange"))
    )
    return df.where(F.col("n_rows") > k).withColumn("block", fold_of(F.col("row_idx"), F.col("n_rows"), k))


def fit_walk_forward(frame: DataFrame, alpha: float = 10.0, k: int = 5) -> DataFrame:
    """Per series and fold: training mean and scale of each feature, coefficients and intercept.

    ``frame`` has ``exchange``, ``timestamp``, ``features`` (array<double>)
    and ``target``. Each series is shifted by its first row before the sums
    are formed, which keeps the cross-products well conditioned.
    """
    return _fit_numbered(number_rows(frame, k), alpha, k)


def _fit_numbered(rows: DataFrame, alpha: float, k: int) -> DataFrame:
    ref = rows.groupBy("exchange").agg(
        F.min_by("features", "row_idx").alias("ref_x"), F.min_by("target", "row_idx").alias("ref_y")
    )
    shifted = rows.join(ref, "exchange").select(
        "exchange",
        "block",
        F.zip_with("features", "ref_x", lambda a, b: a - b).alias("xs"),
        (F.col("target") - F.col("ref_y")).alias("ys"),
    )
    partials = shifted.where(F.col("block") < k).mapInPandas(_partials, PARTIAL_SCHEMA)
    summed = partials.join(ref, "exchange")
    return summed.groupBy("exchange").applyInPandas(_solver(alpha, k), COEF_SCHEMA)


def fit_whole(frame: DataFrame, alpha: float = 10.0) -> DataFrame:
    """One model per series from all its rows, with their number as ``train_rows``.

    ``frame`` is as in :func:`fit_walk_forward`; it is read three times and should be stored.
    """
    rows = frame.withColumn("row_idx", F.col("timestamp")).withColumn("block", F.lit(0))
    sizes = frame.groupBy("exchange").agg(F.count(F.lit(1)).alias("train_rows"))
    return _fit_numbered(rows, alpha, 1).drop("fold").join(sizes, "exchange")


def apply_linear(rows: DataFrame, coefs: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``intercept + sum(coef * (x - mean) / scale)`` for rows joined to their coefficients.

    It is null for a row with a null feature and, in a left join, for one without a model.
    """
    j = rows.join(coefs, on, how)
    z = F.zip_with(F.zip_with("features", "mean", lambda x, m: x - m), "scale", lambda c, s: c / s)
    dot = F.aggregate(F.zip_with(z, "coef", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return j.withColumn("pred", F.col("intercept") + dot)


def walk_forward_predictions(frame: DataFrame, alpha: float = 10.0, k: int = 5) -> DataFrame:
    """Out-of-fold predictions: every row of fold f scored by the model fitted on the rows before it."""
    ensure_checkpoint_dir(frame.sparkSession)
    numbered = number_rows(frame, k).checkpoint(eager=True)  # read for references, sums and scoring
    coefs = _fit_numbered(numbered, alpha, k)
    rows = numbered.where(F.col("block") >= 1).withColumnRenamed("block", "fold")
    scored = apply_linear(rows, coefs, ["exchange", "fold"])
    return scored.select("exchange", "timestamp", "fold", F.col("target").alias("actual"), "pred")
