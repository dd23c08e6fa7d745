"""Training frames and ticks with odd numbers, on made-up rows with values worked out by hand or by NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from barsmith.operators import frames as FR
from barsmith.sources.ticks import TICK_SCHEMA, unique_trades

START = dt.datetime(2025, 3, 3)


def bar(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=15 * n)


def test_ticks_that_are_not_numbers_count_as_missing(spark):
    odd = [math.nan, math.inf, -math.inf, None, 2.0]
    rows = [(i, START, "x", "B", v, v, START) for i, v in enumerate(odd)]
    found = {r["trade_id"]: (r["qty"], r["trade_price"]) for r in unique_trades(spark.createDataFrame(rows, TICK_SCHEMA)).collect()}
    assert found == {0: (None, None), 1: (None, None), 2: (None, None), 3: (None, None), 4: (2.0, 2.0)}


def test_packed_features_keep_their_order_and_drop_incomplete_rows(spark):
    rows = [(1, 2.0, 5), (2, None, 5), (3, math.nan, 5), (4, math.inf, 5), (5, 0.0, None), (6, -1.5, 0)]
    frame = spark.createDataFrame(rows, "id long, a double, b long")
    assert [(r["id"], r["features"]) for r in FR.pack_features(frame, ["b", "a"]).orderBy("id").collect()] == [(1, [5.0, 2.0]), (6, [0.0, -1.5])]


def test_scaling_uses_only_rows_before_the_fold(spark):
    rows = [("x", bar(i), float(i * i % 11), 3.0, float(i)) for i in range(22)]
    dense = spark.createDataFrame(rows, "exchange string, timestamp timestamp_ntz, a double, c double, volume double")
    frame = FR.supervised_frame(dense, keep=["a", "c"])
    # 21 bars have a next one; 18 of them train: 3 before the first fold, then 5 folds of 3.
    assert [r["target"] for r in frame.orderBy("timestamp").collect()] == [float(i + 1) for i in range(21)]
    found = {(r["fold"], r["feature"]): (r["mean"], r["scale"]) for r in FR.standardize_stats(frame, ["a", "c"]).collect()}
    assert set(found) == {(f, c) for f in range(1, 6) for c in "ac"}
    for fold in range(1, 6):
        known = np.array([r[2] for r in rows[: 3 * fold]])
        assert found[fold, "c"] == (3.0, 1.0) and np.allclose(found[fold, "a"], (known.mean(), known.std()))
