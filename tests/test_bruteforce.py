"""Jobs without a closed SQL form, checked against direct computations on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barsmith.operators.bursts import trade_bursts
from barsmith.operators.histogram import equal_width_histogram
from barsmith.plans import bars, ticks


def _hist_expected(values: np.ndarray, bins: int):
    lo, hi = values.min(), values.max()
    w = (hi - lo) / bins
    counts = np.zeros(bins, dtype=int)
    for v in values:
        if w == 0:
            counts[0] += 1
            continue
        i = 1
        while i < bins and v >= lo + i * w:
            i += 1
        counts[i - 1] += 1
    return counts


def test_histogram_brute_force(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.exponential(2.0, 500), [0.0, 0.0]])
    pdf = pd.DataFrame({"g": ["a"] * len(vals) + ["c"] * 3, "x": np.concatenate([vals, [7.0, 7.0, 7.0]])})
    got = equal_width_histogram(spark.createDataFrame(pdf), ["g"], "x", 50).toPandas()
    a = got[got.g == "a"].sort_values("bin")
    assert a["count"].tolist() == _hist_expected(vals, 50).tolist()
    assert a["bin_lo"].iloc[0] == vals.min()
    c = got[got.g == "c"].sort_values("bin")
    assert c["count"].tolist() == [3] + [0] * 49
    assert set(c["bin_lo"]) == {7.0} and set(c["bin_hi"]) == {7.0}


def test_volume_histogram_counts_every_dense_bar(spark, sf_small):
    got = bars.volume_histogram(spark, sf_small).groupBy("exchange").agg(F.sum("count").alias("n"), F.count("*").alias("bins"))
    dense = bars.densify_bars(spark, sf_small).groupBy("exchange").count()
    j = got.join(dense, "exchange").toPandas()
    assert (j["n"] == j["count"]).all() and (j["bins"] == 50).all()


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    got = ticks.approx_trade_size_quantiles(spark, odd_dir).toPandas()
    raw = ticks.ingest_ticks(spark, odd_dir).where("qty IS NOT NULL").toPandas()
    raw["day"] = pd.to_datetime(raw["ts"]).dt.date
    for (ex, day), g in raw.groupby(["exchange", "day"]):
        row = got[(got.exchange == ex) & (got.day == day)].iloc[0]
        q = np.sort(g["qty"].to_numpy())
        n = len(q)
        assert row.n == n
        for name, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            exact = math.ceil(p * n)
            ranks = np.nonzero(q == row[name])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact)) <= max(1, 0.01 * n), (ex, day, name)


def test_bursts_cross_slice_edges(spark):
    base = dt.datetime(2025, 5, 1, 9, 59, 50)
    # Made-up trades: one run of 40 trades every 0.5 s crossing the 10:00 slice
    # edge, a 2 s pause, then a run of 25 inside one slice, then stragglers.
    times = [base + dt.timedelta(seconds=0.5 * i) for i in range(40)]
    times += [times[-1] + dt.timedelta(seconds=2 + 0.2 * i) for i in range(25)]
    times += [times[-1] + dt.timedelta(seconds=5 * (i + 1)) for i in range(5)]
    rows = [(i + 1, t, "A", 1.0) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "trade_id long, ts timestamp_ntz, exchange string, qty double")
    got = trade_bursts(df, 1.0, 20, slice_minutes=1).orderBy("start_ts").toPandas()
    assert got["trades"].tolist() == [40, 25]
    assert got["start_ts"].iloc[0] == times[0] and got["end_ts"].iloc[0] == times[39]


def test_price_outliers_only_priced_trades(spark, odd_dir):
    out = ticks.price_outliers(spark, odd_dir).toPandas()
    assert out["trade_price"].notna().all() and (out["deviation"].abs() > 0.05).all()
    assert out["trade_id"].is_unique


def test_data_folders_exist(data_root):
    for name in ("sf0.001", "sf0.01", "odd"):
        assert os.path.isdir(os.path.join(data_root, name))


def test_pooled_forecast_learns_a_planted_signal_from_earlier_rows_only(spark):
    from pyspark.ml.regression import DecisionTreeRegressor

    from barsmith.ml.pooled import pooled_walk_forward

    start, rng = dt.datetime(2025, 3, 3), np.random.default_rng(5)
    rows = []
    for i in range(1200):
        signal, late = float(rng.uniform()), i >= 1000
        # The signal turns round in the last block, which no model may know beforehand.
        target = float(np.expm1(5 * (1 - signal if late else signal)))
        for exchange in ("a", "b"):
            rows.append((exchange, start + dt.timedelta(minutes=15 * i), [signal, float(rng.uniform())], target, float(np.log1p(target))))
    frame = spark.createDataFrame(rows, "exchange string, timestamp timestamp_ntz, features array<double>, target double, label double")
    learner = DecisionTreeRegressor(featuresCol="vector", labelCol="label", maxDepth=5, seed=1)
    out = pooled_walk_forward(frame, learner).toPandas()
    assert len(out) == 2 * 1000 and sorted(out["fold"].unique()) == [1, 2, 3, 4, 5]
    error = (np.log1p(out["pred"]) - np.log1p(out["actual"])).abs().groupby(out["fold"]).mean()
    assert error[:4].max() < 0.3 and error[5] > 1.0
