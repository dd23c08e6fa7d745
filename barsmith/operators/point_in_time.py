"""Bar features as they stood when each bar closed, without trades that were still on their way.

A late trade is missing from its own bar, but counts in the history of every bar that closes after its
arrival. So each bar sees its own version of the past. No version is built: trades are first summed by
bar and by the bar in which they became known, and each of these few rows is handed to the bars at which
it starts to matter. Running sums and maxima over the bars do the rest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import BAR_MINUTES, bar_start, time_of_day
from barsmith.operators import bars as B
from barsmith.operators.features import FEATURES
from barsmith.session import ensure_checkpoint_dir

BAR = dt.timedelta(minutes=BAR_MINUTES)
LAGS = 4  # bars of volume history and of momentum
DAYS = 7  # days of volume history
AT = [*B.KEYS, "timestamp"]


def with_known_bar(trades: DataFrame, grace: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Trades with ``timestamp``, their bar, and ``known``, the first bar from it on that closes (plus ``grace``) with them arrived."""
    placed = B.with_bar(trades)
    arrived = bar_start(F.col("received_at") - F.lit(grace + dt.timedelta(microseconds=1)))
    return placed.withColumn("known", arrived).withColumn("known", F.greatest("known", "timestamp"))


def known_groups(trades: DataFrame) -> DataFrame:
    """Trades summed by bar and by the bar in which they became known, in one shuffle of the trades.

    Beside the columns of a bar, ``realized_var`` holds the returns between a group's own trades, ``_first_log``
    its first log price, ``_priced`` its last trade with a price and ``_last`` its last trade.
    """
    order = [F.col("ts"), F.col("trade_id")]
    priced = F.when(F.col("trade_price").isNotNull(), F.struct(*order, F.col("trade_price").alias("price")))
    ends = [
        F.min_by(F.log("trade_price"), F.struct(*order)).alias("_first_log"),
        F.max(priced).alias("_priced"),
        F.max(F.struct(*order, F.log("trade_price").alias("log"))).alias("_last"),
    ]
    # With its bar in the key, each group is a series of its own, so no return leads into it from outside.
    alone = trades.withColumn("exchange", F.struct(*AT, "known")).repartition("exchange")
    groups = B.realized_variance(alone, aggs=[*B.activity_aggs(), *B.flow_aggs(), *B.ohlc_aggs(), *ends])
    return groups.select("exchange.*", *[c for c in groups.columns if c not in AT])


def own_bars(groups: DataFrame) -> DataFrame:
    """Activity, flow and prices of every bar from the trades known at its close, and what its volatility needs."""
    return groups.where("known = timestamp").drop("known", "_priced", "_last").withColumnRenamed("realized_var", "_inside")


def known_history(groups: DataFrame) -> DataFrame:
    """Per bar, what became known of the past by its close and not before.

    ``_close_n`` and ``_last``: the last priced trade at least n bars back, and the last trade before the
    bar; ``_first``: the earliest bar with a trade; ``lag_volume_n``: all of the volume n bars back;
    ``_day_n``: volume of the day n days back.
    """
    moments: dict[str, Column] = {}
    for n in (0, 1, LAGS):
        moments[f"_close_{n}"] = F.greatest("known", F.col("timestamp") + F.lit(n * BAR))
    for n in range(1, LAGS + 1):
        later = F.col("timestamp") + F.lit(n * BAR)
        moments[f"lag_volume_{n}"] = F.when(F.col("known") <= later, later)
    for n in range(DAYS + 1):
        day = F.date_add(F.to_date("timestamp"), n)
        moment = F.greatest(F.col("known"), day.cast("timestamp_ntz"))
        moments[f"_day_{n}"] = F.when(F.to_date(moment) == day, moment)
    handed = F.explode(F.array(*[F.struct(F.lit(name).alias("part"), moment.alias("at")) for name, moment in moments.items()]))
    rows = groups.select(*AT, "volume", "_priced", "_last", handed.alias("_to")).where("_to.at IS NOT NULL")

    def part(name: str, value: str) -> Column:
        return F.when(F.col("_to.part") == name, F.col(value))

    found = [F.max(part(f"_close_{n}", "_priced")).alias(f"_close_{n}") for n in (0, 1, LAGS)]
    found += [F.max(part("_close_1", "_last")).alias("_last"), F.min(part("_close_0", "timestamp")).alias("_first")]
    found += [F.sum(part(name, "volume")).alias(name) for name in moments if not name.startswith("_close")]
    return rows.groupBy("exchange", F.col("_to.at").alias("_at")).agg(*found).withColumnRenamed("_at", "timestamp")


def point_in_time_features(trades: DataFrame, grace: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Every bar with its features from the trades that had arrived by its close plus ``grace``, and ``target``.

    Columns are those of the bar table. ``target`` is the next bar's volume from all trades, late ones
    included; null for the last bar. Bars before an exchange's first arrived trade are left out. Trades
    are unique ones; a trade without a time of arrival counts as arrived.
    """
    ensure_checkpoint_dir(trades.sparkSession)
    columns = [*AT, "known", "ts", "trade_id", "side", "qty", "trade_price"]
    trades = with_known_bar(trades, grace).select(*columns).checkpoint(eager=True)
    everything = trades.groupBy(*AT).agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("_volume"))
    # Bounded by time and delays, not by trades; a bar's own columns and its history both read this copy.
    groups = known_groups(trades).checkpoint(eager=True)
    dense = B.zero_fill(B.densify(everything), ["_volume"])
    rows = dense.join(own_bars(groups), AT, "left").join(known_history(groups), AT, "left")

    so_far = B.series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    today = Window.partitionBy(*B.KEYS, F.to_date("timestamp")).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        *[c for c in rows.columns if not c.startswith(("_close_", "_last", "_first", "_day_")) or c == "_first_log"],
        *[F.max(f"_close_{n}").over(so_far)["price"].alias(f"_close_{n}") for n in (0, 1, LAGS)],
        F.max("_last").over(so_far)["log"].alias("_last"),
        F.min("_first").over(so_far).alias("_first"),
        *[F.coalesce(F.sum(f"_day_{n}").over(today), F.lit(0.0)).alias(f"_day_{n}") for n in range(DAYS + 1)],
        F.lead("_volume").over(B.series_window()).alias("target"),
    ).where("_first IS NOT NULL")
    rows = rows.fillna(0, [*B.ZERO_FILL_COLUMNS, "_inside", *[f"lag_volume_{n}" for n in range(1, LAGS + 1)]])

    # Days before the first known trade are no part of the history.
    days = F.least(F.datediff("timestamp", "_first"), F.lit(DAYS))
    mean = F.coalesce(F.try_divide(reduce(Column.__add__, [F.col(f"_day_{n}") for n in range(1, DAYS + 1)]), days), F.lit(0.0))
    rows = rows.withColumn("_days", days).withColumn("rolling_volume_mean", mean)
    squares = [F.when(F.col("_days") >= n, (F.col(f"_day_{n}") - F.col("rolling_volume_mean")) ** 2).otherwise(0.0) for n in range(1, DAYS + 1)]
    edge = F.col("_first_log") - F.col("_last")

    def change(n: int) -> Column:
        return F.coalesce(F.try_divide(F.col("_close_0"), F.col(f"_close_{n}")) - 1, F.lit(0.0))

    made = {
        **{c: F.coalesce(c, "_close_0") for c in B.PRICE_COLUMNS},
        "prev_day_volume": F.col("_day_1"),
        "rolling_volume_std": F.when(F.col("_days") > 1, F.sqrt(reduce(Column.__add__, squares) / (F.col("_days") - 1))).otherwise(0.0),
        "cumulative_volume": F.col("_day_0"),
        "time_of_day": time_of_day("timestamp"),
        "trade_rate_sec": F.col("num_trades") / F.lit(BAR_MINUTES * 60.0),
        "trade_imbalance": B.imbalance(),
        "return": change(1),
        "abs_return": F.abs(change(1)),
        "realized_volatility": F.sqrt(F.col("_inside") + F.coalesce(edge * edge, F.lit(0.0))),
        "price_range": F.coalesce(F.col("high_price") - F.col("low_price"), F.lit(0.0)),
        "momentum": change(LAGS),
    }
    return rows.select(*AT, *[made.get(c, F.col(c)).alias(c) for c in FEATURES], "target")
