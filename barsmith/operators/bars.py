"""Trades to time bars.

Sparse bars (one row per bar with a trade) come from one ``groupBy`` of the
unique trades, so each aggregate is combined map-side before the shuffle and
a busy venue's bars are spread over many tasks. Gap filling builds a spine of
bar starts per series (bounded by time, not by trade count) and left-joins
the sparse bars onto it. Every bar-level window is partitioned by the series
key only after densifying, where a series holds at most 96 rows per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import BAR_MINUTES, bar_start, interval, session_day, slice_start

KEYS = ["exchange"]

ACTIVITY_COLUMNS = ["volume", "num_trades", "avg_trade_size", "median_trade_size", "trade_notional"]
FLOW_COLUMNS = ["buy_volume", "sell_volume", "buy_notional", "sell_notional"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
# Columns that are 0 in a bar with no trade.
ZERO_FILL_COLUMNS = ACTIVITY_COLUMNS + FLOW_COLUMNS


def _order_key() -> Column:
    """Trade order within a series: event time, then trade id for ties."""
    return F.struct("ts", "trade_id")


def with_bar(trades: DataFrame, minutes: int = BAR_MINUTES, name: str = "timestamp") -> DataFrame:
    return trades.withColumn(name, bar_start("ts", minutes))


def activity_aggs() -> list[Column]:
    """Volume, trade count, mean and exact median size, and notional; 0 where undefined."""
    qty, price = F.col("qty"), F.col("trade_price")
    return [
        F.coalesce(F.sum(qty), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("num_trades"),
        F.coalesce(F.avg(qty), F.lit(0.0)).alias("avg_trade_size"),
        F.coalesce(F.median(qty), F.lit(0.0)).alias("median_trade_size"),
        F.coalesce(F.sum(qty * price), F.lit(0.0)).alias("trade_notional"),
    ]


def flow_aggs() -> list[Column]:
    """Buy and sell volume and notional; only the exact codes 'B' and 'S' count."""
    qty, price, side = F.col("qty"), F.col("trade_price"), F.col("side")
    buy, sell = side == F.lit("B"), side == F.lit("S")
    return [
        F.coalesce(F.sum(F.when(buy, qty)), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(sell, qty)), F.lit(0.0)).alias("sell_volume"),
        F.coalesce(F.sum(F.when(buy, qty * price)), F.lit(0.0)).alias("buy_notional"),
        F.coalesce(F.sum(F.when(sell, qty * price)), F.lit(0.0)).alias("sell_notional"),
    ]


def ohlc_aggs() -> list[Column]:
    """First, highest, lowest and last non-null price, in (ts, trade_id) order."""
    price = F.col("trade_price")
    priced_order = F.when(price.isNotNull(), _order_key())
    return [
        F.min_by(price, priced_order).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, priced_order).alias("close_price"),
    ]


def imbalance(buy: Column | str = "buy_volume", sell: Column | str = "sell_volume") -> Column:
    """(buy - sell) / (buy + sell) when that sum is positive, else 0."""
    buy = F.col(buy) if isinstance(buy, str) else buy
    sell = F.col(sell) if isinstance(sell, str) else sell
    total = buy + sell
    return F.when(total > 0, (buy - sell) / total).otherwise(F.lit(0.0))


def sparse_bars(trades: DataFrame, aggs: list[Column], minutes: int = BAR_MINUTES) -> DataFrame:
    """One row per (exchange, bar) with at least one trade."""
    return with_bar(trades, minutes).groupBy(*KEYS, "timestamp").agg(*aggs)


def realized_variance(
    trades: DataFrame, minutes: int = BAR_MINUTES, slice_seconds: int = 60, aggs: list[Column] | None = None
) -> DataFrame:
    """Sum of squared tick log returns per trading bar, as ``realized_var``.

    Returns run between consecutive trades of a series in (ts, trade_id) order,
    across bar and day edges; a return belongs to the later trade's bar, and a
    null price removes its own and the next trade's term.

    A window over a whole series would put a venue in one task, so trades are
    ordered only inside short slices (``slice_seconds``, dividing the bar):
    in-slice returns come from ``lag`` there, and the return between a slice's
    first trade and the previous non-empty slice's last trade is added on the
    per-slice rows, whose count per series is bounded by time.

    With ``aggs``, the bars carry these aggregates too. They bring a bar's trades
    together anyway, so no slices are cut (see :func:`bars_with_variance`).
    """
    if aggs:
        return bars_with_variance(trades, aggs, minutes)
    if (minutes * 60) % slice_seconds:
        raise ValueError("slice_seconds must divide the bar width")
    lp = F.log(F.col("trade_price"))
    in_slice = Window.partitionBy(*KEYS, "slice").orderBy("ts", "trade_id")
    ticks = (
        trades.select(*KEYS, "ts", "trade_id", "trade_price")
        .withColumn("slice", slice_start("ts", slice_seconds))
        .withColumn("lp", lp)
        .withColumn("r", F.col("lp") - F.lag("lp").over(in_slice))
    )
    slices = ticks.groupBy(*KEYS, "slice").agg(
        F.sum(F.col("r") * F.col("r")).alias("rv_in"),
        F.min_by("lp", _order_key()).alias("first_lp"),
        F.max_by("lp", _order_key()).alias("last_lp"),
    )
    across = Window.partitionBy(*KEYS).orderBy("slice")
    edge = F.col("first_lp") - F.lag("last_lp").over(across)
    slices = slices.withColumn("rv", F.coalesce(F.col("rv_in"), F.lit(0.0)) + F.coalesce(edge * edge, F.lit(0.0)))
    return (
        slices.withColumn("timestamp", bar_start("slice", minutes))
        .groupBy(*KEYS, "timestamp")
        .agg(F.sum("rv").alias("realized_var"))
    )


def bars_with_variance(trades: DataFrame, aggs: list[Column], minutes: int = BAR_MINUTES) -> DataFrame:
    """:func:`sparse_bars` with ``realized_var``, from a single shuffle of the trades.

    The shuffle that brings a bar's trades together for ``aggs`` also serves their order in time, so
    returns are taken inside each bar, and the return into a bar is added on the bars. The sums are those
    of :func:`realized_variance`, which suits a table of variances alone.
    """
    in_bar = Window.partitionBy(*KEYS, "timestamp").orderBy("ts", "trade_id")
    ticks = with_bar(trades, minutes).withColumn("_lp", F.log(F.col("trade_price")))
    ticks = ticks.withColumn("_r", F.col("_lp") - F.lag("_lp").over(in_bar))
    bars = ticks.groupBy(*KEYS, "timestamp").agg(
        *aggs,
        F.sum(F.col("_r") * F.col("_r")).alias("_inside"),
        F.min_by("_lp", _order_key()).alias("_first_lp"),
        F.max_by("_lp", _order_key()).alias("_last_lp"),
    )
    edge = F.col("_first_lp") - F.lag("_last_lp").over(series_window())
    variance = F.coalesce(F.col("_inside"), F.lit(0.0)) + F.coalesce(edge * edge, F.lit(0.0))
    return bars.withColumn("realized_var", variance).drop("_inside", "_first_lp", "_last_lp")


def bar_spine(sparse: DataFrame, minutes: int = BAR_MINUTES) -> DataFrame:
    """Every bar start from each series' first to last non-empty bar, both inclusive.

    Built in two levels, days then bars within a day, so that no generated
    array grows with the length of the history.
    """
    step = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    bounds = sparse.groupBy(*KEYS).agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    days = bounds.withColumn(
        "day", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY")))
    ).withColumn("day_start", F.to_timestamp_ntz(F.col("day").cast("string")))
    first = F.greatest(F.col("day_start"), F.col("lo"))
    last = F.least(F.col("day_start") + F.expr("INTERVAL 1 DAY") - step, F.col("hi"))
    return days.select(*KEYS, F.explode(F.sequence(first, last, step)).alias("timestamp"))


def densify(sparse: DataFrame, minutes: int = BAR_MINUTES) -> DataFrame:
    """Insert the empty bars between consecutive trading bars of each series.

    Each sparse bar generates itself and the empty bar starts up to the next
    trading bar of its series (found with ``lead``), so the dense table comes
    from one pass over the sparse bars, with no spine branch and no join.
    Empty bars have nulls in every bar column.
    """
    step = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    nxt = F.lead("timestamp").over(series_window())
    data = [c for c in sparse.columns if c not in (*KEYS, "timestamp")]
    gen = (
        sparse.withColumn("_own", F.col("timestamp"))
        .withColumn("_next", nxt)
        .withColumn("timestamp", F.explode(F.sequence(F.col("_own"), F.coalesce(F.col("_next") - step, F.col("_own")), step)))
    )
    own = F.col("timestamp") == F.col("_own")
    return gen.select(*KEYS, "timestamp", *[F.when(own, F.col(c)).alias(c) for c in data])


def series_window() -> Window:
    return Window.partitionBy(*KEYS).orderBy("timestamp")


def fill_prices(dense: DataFrame) -> DataFrame:
    """Carry the last close forward without limit; empty bars take it as open, high and low."""
    carried = F.last("close_price", ignorenulls=True).over(
        series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = dense.withColumn("close_price", carried)
    for c in ["open_price", "high_price", "low_price"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col("close_price")))
    return out


def zero_fill(dense: DataFrame, columns: list[str]) -> DataFrame:
    return dense.fillna(0, subset=[c for c in columns if c in dense.columns])


def with_day(df: DataFrame, ts: str = "timestamp", name: str = "day") -> DataFrame:
    return df.withColumn(name, session_day(ts))


def step_interval(minutes: int = BAR_MINUTES) -> str:
    return interval(minutes)
