"""Next-bar forecasts, forecast ranges, feature drift and exact ranks against direct computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators import ranks
from barsmith.operators.drift import feature_drift
from barsmith.plans import frames, next_bar
from barsmith.sources.ticks import TICK_SCHEMA

QUARTER = dt.timedelta(minutes=15)


def ridge(x: np.ndarray, y: np.ndarray, at: np.ndarray, alpha: float = 10.0) -> float:
    scale = x.std(0)
    scale[np.ptp(x, axis=0) == 0] = 1.0
    z = (x - x.mean(0)) / scale
    weights = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return y.mean() + (at - x.mean(0)) / scale @ weights


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_next_bar_forecast_equals_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = next_bar.next_bar_forecast(spark, data_dir).toPandas().set_index("exchange")
    bars = frames.bar_table(spark, data_dir).toPandas().sort_values("timestamp")
    rows = frames.feature_matrix(spark, data_dir).select("exchange", "timestamp", "target").toPandas()
    assert set(found.index) == set(bars["exchange"]) and found["pred"].notna().any()
    for exchange, own in bars.groupby("exchange"):
        last, got = own.iloc[-1], found.loc[exchange]
        train = own.merge(rows[rows["exchange"] == exchange], on=["exchange", "timestamp"])
        assert got["timestamp"] == last["timestamp"] + QUARTER and got["train_rows"] == len(train)
        at = last[next_bar.FEATURES_NO_VOLUME].to_numpy(float)
        if len(train) and not np.isnan(at).any():
            assert np.isclose(got["pred"], ridge(train[next_bar.FEATURES_NO_VOLUME].to_numpy(float), train["target"].to_numpy(), at), rtol=1e-6)
        else:
            assert np.isnan(got["pred"])


def test_stored_models_see_only_trades_before_the_cutoff(spark, tmp_path):
    random = np.random.default_rng(8)
    start = dt.datetime(2025, 3, 3)
    times = np.sort(random.integers(0, 60 * 15, 400))
    rows = [(i, start + dt.timedelta(minutes=int(m)), "x", "BS"[i % 2], float(random.exponential()), 10 + random.normal(), start) for i, m in enumerate(times)]
    cutoff = start + 40 * QUARTER
    # No trade in the bars just before the cut-off, so the known history ends earlier.
    rows = [r for r in rows if not cutoff - 2 * QUARTER <= r[1] < cutoff]
    folders = []
    for name, part in (("all", rows), ("known", [r for r in rows if r[1] < cutoff])):
        folders.append(str(tmp_path / name))
        spark.createDataFrame(part, TICK_SCHEMA).write.parquet(f"{folders[-1]}/ticks.parquet")
    later = next_bar.forecast_from_stored_models(spark, folders[0], cutoff, str(tmp_path / "models")).orderBy("timestamp").toPandas()
    assert later["timestamp"].iloc[0] == cutoff and later["actual"].isna().sum() == 1 and np.isnan(later["actual"].iloc[-1])
    bars = next_bar.stored_bars(spark, folders[0])
    again = next_bar.forecasts_after(bars, next_bar.fit_models(next_bar.stored_bars(spark, folders[1])))
    expected = again.where(F.col("timestamp") >= cutoff).orderBy("timestamp").toPandas()["pred"]
    assert np.allclose(later["pred"], expected) and len(later) == len(expected)

    end = later["timestamp"].iloc[-1].to_pydatetime()
    at_end = next_bar.forecast_from_stored_models(spark, folders[0], end, str(tmp_path / "last")).collect()
    assert [r["pred"] for r in at_end] == pytest.approx([r["pred"] for r in next_bar.next_bar_forecast(spark, folders[0]).collect()])


def test_drift_equals_brute_force(spark):
    random = np.random.default_rng(4)
    rows = []
    for exchange, sizes in (("x", (70, 20)), ("y", (5, 9)), ("train only", (4, 0))):
        for split, n in zip(("train", "test"), sizes, strict=True):
            apart = float(split == "test")
            rows += [(exchange, split, [float(random.integers(0, 9)) + apart, 3.0, apart]) for _ in range(n)]
    found = feature_drift(spark.createDataFrame(rows, "exchange string, split string, features array<double>"), ["mixed", "constant", "apart"]).toPandas()
    assert sorted(zip(found["exchange"], found["feature"], strict=True)) == sorted((e, f) for e in "xy" for f in ("mixed", "constant", "apart"))
    for r in found.itertuples():
        at = ["mixed", "constant", "apart"].index(r.feature)
        train, test = (np.array([x[2][at] for x in rows if x[:2] == (r.exchange, s)]) for s in ("train", "test"))
        drift = max(abs((train <= v).mean() - (test <= v).mean()) for v in np.concatenate((train, test)))
        assert (r.train_rows, r.test_rows) == (len(train), len(test))
        assert np.allclose((r.train_mean, r.test_mean, r.drift), (train.mean(), test.mean(), drift))


def test_ranks_of_large_groups_are_exact(spark, monkeypatch):
    monkeypatch.setattr(ranks, "SMALL_GROUP", 100)
    random = np.random.default_rng(2)
    groups = {"wide": random.normal(size=5001), "tied": random.integers(0, 5, 4000).astype(float), "small": np.array([3.0, 1.0]), "one": np.full(900, 7.0)}
    table = pd.concat([pd.DataFrame({"g": g, "v": v}) for g, v in groups.items()])
    df = spark.createDataFrame(table).union(spark.createDataFrame([("wide", None)], "g string, v double"))
    found = {r["g"]: r["median"] for r in ranks.exact_median(df, ["g"], "v").collect()}
    assert found == {g: np.median(v) for g, v in groups.items()}
    top = ranks.values_at_ranks(df, ["g"], "v", {"top": F.expr("n"), "past": F.expr("n + 1")}, near=1.0).collect()
    assert {r["g"]: (r["n"], r["top"], r["past"]) for r in top} == {g: (len(v), v.max(), None) for g, v in groups.items()}
