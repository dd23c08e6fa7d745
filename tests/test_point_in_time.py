"""Features as known at each bar's close, against the bar table built anew for every bar."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.operators.features import FEATURES, build_bar_features
from barsmith.operators.point_in_time import point_in_time_features
from barsmith.plans import frames
from barsmith.sources.ticks import TICK_SCHEMA
from tests.compare import assert_same
from tests.test_plans import plan_text

QUARTER = dt.timedelta(minutes=15)
START = dt.datetime(2025, 3, 3, 20)


def made_up_trades() -> list[tuple]:
    """Trades over nine days, dense around midnights; a third arrive late, some by more than a day."""
    random = np.random.default_rng(5)
    rows = []
    for i in range(260):
        ts = START + dt.timedelta(days=int(random.integers(0, 9)), minutes=float(random.integers(0, 480)))
        delay = dt.timedelta(minutes=float(random.choice([0, 0, 0, 1, 15, 50, 300, 3000])))
        price = None if i % 11 == 0 else float(10 + random.normal())
        rows.append((i, ts, "x", "BSX"[i % 3], None if i % 17 == 0 else float(random.exponential()), price, ts + delay))
    return rows


@pytest.mark.parametrize("grace", [dt.timedelta(0), dt.timedelta(minutes=20)])
def test_each_bar_equals_a_table_of_what_was_known(spark, grace):
    rows = made_up_trades()
    found = point_in_time_features(spark.createDataFrame(rows, TICK_SCHEMA), grace)
    bars = [r[0] for r in found.select("timestamp").orderBy("timestamp").collect()]
    first = min(r[1] for r in rows)
    assert len(bars) > 700 and bars[0] - first < 8 * QUARTER

    # For each checked bar, the trades known at its close are an exchange of their own.
    checked = [b for i, b in enumerate(bars) if i % 9 == 0 or any(b <= r[1] < b + QUARTER for r in rows)]
    known, silent = [], set()
    for n, bar in enumerate(checked):
        end = bar + QUARTER
        own = [(r[0], r[1], str(n), *r[3:]) for r in rows if r[1] < end and r[6] <= end + grace]
        if not any(r[1] >= bar for r in own):
            silent.add(n)  # an empty trade carries the table up to this bar
            own.append((999, bar, str(n), None, None, None, bar))
        known += own
    tables = build_bar_features(spark.createDataFrame(known, TICK_SCHEMA))
    last = tables.groupBy("exchange").agg(F.max("timestamp").alias("timestamp"))
    expected = tables.join(last, ["exchange", "timestamp"]).toPandas().sort_values("timestamp")
    quiet = expected["exchange"].astype(int).isin(silent)
    expected.loc[quiet, ["num_trades", "trade_rate_sec"]] = 0
    got = found.toPandas().set_index("timestamp").loc[expected["timestamp"]]
    for c in FEATURES:
        assert np.allclose(got[c].to_numpy(float), expected[c].to_numpy(float), equal_nan=True), c


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_without_late_trades_it_is_the_bar_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = frames.point_in_time_features(spark, data_dir, dt.timedelta(days=40_000))
    assert_same(found.drop("target"), frames.bar_table(spark, data_dir).toPandas(), ["exchange", "timestamp"])
    pairs = found.select("exchange", "timestamp", "target").where("target IS NOT NULL")
    assert pairs.count() == found.count() - found.select("exchange").distinct().count()


def test_trades_are_read_once_beside_their_groups(spark):
    text = plan_text(point_in_time_features(spark.createDataFrame(made_up_trades(), TICK_SCHEMA)))
    assert sum(line.startswith("Output") and "trade_price#" in line for line in text.splitlines()) == 1


def test_trades_with_missing_values(spark):
    at = [START + QUARTER * i + dt.timedelta(minutes=1) for i in range(4)]
    rows = [  # made up: no side, neither size nor price, and one trade that arrives two bars later
        (1, at[0], "x", None, 2.0, 10.0, at[0]),
        (2, at[1], "x", "B", None, None, at[1]),
        (3, at[1], "x", "S", 5.0, 20.0, at[3]),
        (4, at[3], "x", "B", 1.0, 40.0, at[3]),
    ]
    found = point_in_time_features(spark.createDataFrame(rows, TICK_SCHEMA)).orderBy("timestamp").collect()
    columns = ["volume", "num_trades", "close_price", "lag_volume_1", "lag_volume_2", "return", "target"]
    assert [tuple(r[c] for c in columns) for r in found] == [
        (2.0, 1, 10.0, 0.0, 0.0, 0.0, 5.0),
        (0.0, 1, 10.0, 2.0, 0.0, 0.0, 0.0),
        (0.0, 0, 10.0, 0.0, 2.0, 0.0, 1.0),
        (1.0, 1, 40.0, 0.0, 5.0, 1.0, None),
    ]
    assert point_in_time_features(spark.createDataFrame([], TICK_SCHEMA)).count() == 0
