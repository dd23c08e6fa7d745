"""Hand-worked examples: ticks to bars, daily history, folds and metrics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from barsmith.functions.time import periods_for
from barsmith.operators import bars as B
from barsmith.operators import features as FT
from barsmith.operators import frames as FR
from barsmith.sources.ticks import TICK_SCHEMA, unique_trades

T = dt.datetime


def ticks_df(spark, rows):
    full = [(tid, ts, ex, side, qty, px, ts if ts else T(2025, 1, 1)) for tid, ts, ex, side, qty, px in rows]
    return spark.createDataFrame(full, TICK_SCHEMA)


# Made-up prints covering a bucket edge, a tie, a gap over midnight, an unknown
# and a lower-case side, the last instant of a bar and a second venue.
WORKED = [
    (1, T(2025, 5, 1, 23, 16), "A", "B", 1.0, 100.0),
    (2, T(2025, 5, 1, 23, 20), "A", "S", 3.0, 110.0),
    (3, T(2025, 5, 1, 23, 30), "A", "B", 2.0, 121.0),
    (4, T(2025, 5, 1, 23, 30), "A", "U", 4.0, 110.0),
    (5, T(2025, 5, 2, 0, 15), "A", "S", 5.0, 99.0),
    (6, T(2025, 5, 2, 0, 44, 59, 999999), "A", "b", 2.0, 99.0),
    (7, T(2025, 5, 1, 23, 17), "X.io/US", "B", 7.0, 200.0),
]

EXPECTED_A = {
    "volume": [4, 6, 0, 0, 5, 2],
    "num_trades": [2, 2, 0, 0, 1, 1],
    "avg_trade_size": [2, 3, 0, 0, 5, 2],
    "median_trade_size": [2, 3, 0, 0, 5, 2],
    "trade_notional": [430, 682, 0, 0, 495, 198],
    "buy_volume": [1, 2, 0, 0, 0, 0],
    "sell_volume": [3, 0, 0, 0, 5, 0],
    "buy_notional": [100, 242, 0, 0, 0, 0],
    "sell_notional": [330, 0, 0, 0, 495, 0],
    "open_price": [100, 121, 110, 110, 99, 99],
    "high_price": [110, 121, 110, 110, 99, 99],
    "low_price": [100, 110, 110, 110, 99, 99],
    "close_price": [110, 110, 110, 110, 99, 99],
    "lag_volume_1": [0, 4, 6, 0, 0, 5],
    "lag_volume_2": [0, 0, 4, 6, 0, 0],
    "lag_volume_3": [0, 0, 0, 4, 6, 0],
    "lag_volume_4": [0, 0, 0, 0, 4, 6],
    "prev_day_volume": [0, 0, 0, 10, 10, 10],
    "rolling_volume_mean": [0, 0, 0, 10, 10, 10],
    "rolling_volume_std": [0, 0, 0, 0, 0, 0],
    "cumulative_volume": [4, 10, 10, 0, 5, 7],
    "time_of_day": [1395, 1410, 1425, 0, 15, 30],
    "trade_rate_sec": [2 / 900, 2 / 900, 0, 0, 1 / 900, 1 / 900],
    "trade_imbalance": [-0.5, 1, 0, 0, -1, 0],
    "return": [0, 0, 0, 0, -0.1, 0],
    "abs_return": [0, 0, 0, 0, 0.1, 0],
    "realized_volatility": [0.095310, 0.134789, 0, 0, 0.105361, 0],
    "price_range": [10, 11, 0, 0, 0, 0],
    "momentum": [0, 0, 0, 0, -0.1, -0.1],
}


def test_worked_bars(spark):
    shuffled = list(reversed(WORKED))
    bars = FT.build_bar_features(unique_trades(ticks_df(spark, shuffled))).toPandas()
    assert list(bars.columns) == ["exchange", "timestamp", *FT.FEATURES]
    a = bars[bars.exchange == "A"].sort_values("timestamp")
    assert a["timestamp"].tolist() == [
        T(2025, 5, 1, 23, 15), T(2025, 5, 1, 23, 30), T(2025, 5, 1, 23, 45),
        T(2025, 5, 2, 0, 0), T(2025, 5, 2, 0, 15), T(2025, 5, 2, 0, 30),
    ]
    for col, want in EXPECTED_A.items():
        assert a[col].tolist() == pytest.approx(want, abs=1e-6), col
    x = bars[bars.exchange == "X.io/US"]
    assert len(x) == 1
    row = x.iloc[0]
    assert (row.volume, row.open_price, row.close_price, row.trade_imbalance, row.realized_volatility) == (7, 200, 200, 1, 0)


def test_bars_carry_the_variance_of_all_returns(spark):
    # Made-up prices; None at the edges of bars and slices, a tie in time, and an hour without trades.
    prices = [100.0, 104.0, None, 99.0, 98.0, None, None, 101.0, 107.0, 103.0, None, 110.0]
    minutes = [0, 0, 14, 15, 16, 29, 30, 31, 95, 95, 109, 110]
    rows = [(i, T(2025, 5, 1, 10) + dt.timedelta(minutes=m), ex, "B", 1.0, p) for ex in "AB" for i, (m, p) in enumerate(zip(minutes, prices, strict=True), 20 * (ex == "B"))]
    trades = unique_trades(ticks_df(spark, rows))
    alone = {(r["exchange"], r["timestamp"]): r["realized_var"] for r in B.realized_variance(trades).collect()}
    found = {(r["exchange"], r["timestamp"]): r["realized_var"] for r in B.bars_with_variance(trades, [F.count("*").alias("n")]).collect()}
    assert found == pytest.approx(alone) and len(found) == 10
    logs = [p and math.log(p) for p in prices]
    assert found["A", T(2025, 5, 1, 11, 30)] == pytest.approx((logs[8] - logs[7]) ** 2 + (logs[9] - logs[8]) ** 2)


def test_no_ticks_give_no_bars_with_full_schema(spark):
    bars = FT.build_bar_features(unique_trades(ticks_df(spark, [])))
    assert bars.count() == 0
    assert bars.columns == ["exchange", "timestamp", *FT.FEATURES]


def test_edge_rows(spark):
    rows = [
        (1, T(2025, 5, 1, 10, 1), "A", "B", None, 100.0),  # null qty counts as a trade
        (2, T(2025, 5, 1, 10, 2), "A", "S", 2.0, None),  # null price
        (3, T(2025, 5, 1, 10, 3), "A", "S", 2.0, -5.0),  # non-positive price is null
        (4, None, "A", "S", 2.0, 10.0),  # null ts dropped
        (5, T(2025, 5, 1, 10, 4), None, "S", 2.0, 10.0),  # null exchange dropped
    ]
    bars = FT.build_bar_features(unique_trades(ticks_df(spark, rows))).toPandas()
    assert len(bars) == 1
    r = bars.iloc[0]
    assert r.num_trades == 3 and r.volume == 4 and r.trade_notional == 0
    assert r.open_price == 100 and r.close_price == 100 and r.realized_volatility == 0


def test_daily_history(spark):
    vols = [10, 20, 0, 40, 50, 60, 70, 80, 90]
    rows = [("A", T(2025, 1, 1 + i, 12), float(v)) for i, v in enumerate(vols)]
    dense = spark.createDataFrame(rows, "exchange string, timestamp timestamp_ntz, volume double")
    got = FT.daily_history(dense).orderBy("day").toPandas()
    assert got["prev_day_volume"].tolist() == [0, 10, 20, 0, 40, 50, 60, 70, 80]
    assert got["rolling_volume_mean"].tolist() == pytest.approx([0, 10, 15, 10, 17.5, 24, 30, 35.714286, 45.714286], abs=1e-6)
    assert got["rolling_volume_std"].tolist() == pytest.approx(
        [0, 0, 7.071068, 10, 17.078251, 20.736441, 23.664319, 26.367368, 28.199966], abs=1e-6
    )


def test_fold_bounds(spark):
    df = spark.range(20).select(F.col("id").alias("row_idx"), F.lit(20).alias("n"))
    folds = df.select("row_idx", FR.fold_of(F.col("row_idx"), F.col("n")).alias("fold")).orderBy("row_idx").toPandas()
    assert folds["fold"].tolist() == [0] * 5 + [1] * 3 + [2] * 3 + [3] * 3 + [4] * 3 + [5] * 3
    big = spark.range(2677).select(F.col("id").alias("row_idx"), F.lit(2677).alias("n"))
    starts = big.select(FR.fold_of(F.col("row_idx"), F.col("n")).alias("f"), "row_idx").groupBy("f").agg(F.min("row_idx")).toPandas()
    assert sorted(starts.values.tolist())[1:] == [[1, 447], [2, 893], [3, 1339], [4, 1785], [5, 2231]]


def test_periods_for():
    assert periods_for(60, 15) == 4
    assert periods_for(900, 15) == 60
    assert periods_for(60, 1) == 60
    assert periods_for(1, 60) == 1


def test_corrected_skewness(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    g1 = df.agg(F.skewness("x")).first()[0]
    n = 4
    assert g1 == pytest.approx(1.018234, abs=1e-6)
    assert g1 * math.sqrt(n * (n - 1)) / (n - 2) == pytest.approx(1.763633, abs=1e-6)
