"""The 29-feature bar table and its history features.

All windows here run over dense bars, so a row count equals elapsed time.
Windows sharing ``partitionBy(exchange).orderBy(timestamp)`` share one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import BAR_MINUTES, periods_for, session_day, time_of_day
from barsmith.operators import bars as B
from barsmith.session import ensure_checkpoint_dir

KEYS = B.KEYS

# Bar feature order of the stored table.
def feature_names(lag_count: int = 4) -> list[str]:
    return (
        B.ACTIVITY_COLUMNS
        + B.FLOW_COLUMNS
        + B.PRICE_COLUMNS
        + [f"lag_volume_{k}" for k in range(1, lag_count + 1)]
        + ["prev_day_volume", "rolling_volume_mean", "rolling_volume_std", "cumulative_volume", "time_of_day"]
        + ["trade_rate_sec", "trade_imbalance", "return", "abs_return", "realized_volatility", "price_range", "momentum"]
    )


FEATURES = feature_names(4)


def lag_volumes(dense: DataFrame, lag_count: int) -> DataFrame:
    """``lag_volume_k``: volume k bars earlier in the series, 0 where there is none."""
    w = B.series_window()
    return dense.select("*", *[F.lag("volume", k, 0.0).over(w).alias(f"lag_volume_{k}") for k in range(1, lag_count + 1)])


def daily_history(dense: DataFrame, days: int = 7) -> DataFrame:
    """Per series and calendar day: day volume, previous day's volume, mean and sample deviation of up to ``days`` earlier days.

    Days come from the dense bars, so a day without trades is a row with volume 0.
    """
    daily = B.with_day(dense).groupBy(*KEYS, "day").agg(F.sum("volume").alias("day_volume"))
    wd = Window.partitionBy(*KEYS).orderBy("day")
    frame = wd.rowsBetween(-days, -1)
    return daily.select(
        *KEYS,
        "day",
        "day_volume",
        F.coalesce(F.lag("day_volume").over(wd), F.lit(0.0)).alias("prev_day_volume"),
        F.coalesce(F.avg("day_volume").over(frame), F.lit(0.0)).alias("rolling_volume_mean"),
        F.coalesce(F.stddev_samp("day_volume").over(frame), F.lit(0.0)).alias("rolling_volume_std"),
    )


def trailing_day_means(dense: DataFrame, spans: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    daily = B.with_day(dense).groupBy(*KEYS, "day").agg(F.sum("volume").alias("day_volume"))
    wd = Window.partitionBy(*KEYS).orderBy("day")
    return daily.select(
        *KEYS,
        "day",
        *[F.coalesce(F.avg("day_volume").over(wd.rowsBetween(-n, -1)), F.lit(0.0)).alias(f"mean_{n}") for n in spans],
    )


def cumulative_volume() -> F.Column:
    """Running volume within the calendar day, current bar included."""
    w = Window.partitionBy(*KEYS, session_day("timestamp")).orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("volume").over(w)


def simple_return(periods: int) -> F.Column:
    """close / close ``periods`` bars earlier - 1; 0 when undefined."""
    prev = F.lag("close_price", periods).over(B.series_window())
    return F.coalesce(F.try_divide(F.col("close_price"), prev) - 1, F.lit(0.0))


def build_bar_features(
    trades: DataFrame,
    minutes: int = BAR_MINUTES,
    lag_minutes: int = 60,
    momentum_minutes: int = 60,
    checkpoint: bool = True,
) -> DataFrame:
    """Unique trades to the gap-free bar table: keys ``exchange, timestamp`` and 29 features.

    One shuffle of the trades by bar gives activity, flow, prices and realised
    variance; gaps are filled and the bar windows computed with one sort per
    series, and a small daily table is joined back per day.
    """
    lag_count = periods_for(lag_minutes, minutes)
    momentum_periods = periods_for(momentum_minutes, minutes)
    sparse = B.bars_with_variance(trades, B.activity_aggs() + B.flow_aggs() + B.ohlc_aggs(), minutes)
    if checkpoint:
        # Sparse bars are bounded by time and series count, not by trades; the
        # gap-filled table and its daily branch both read this copy instead of
        # aggregating the ticks twice.
        ensure_checkpoint_dir(sparse.sparkSession)
        sparse = sparse.checkpoint(eager=True)
    dense = B.densify(sparse, minutes)
    dense = B.zero_fill(dense, B.ZERO_FILL_COLUMNS + ["realized_var"])
    dense = B.fill_prices(dense)
    dense = lag_volumes(dense, lag_count)
    daily = daily_history(dense).drop("day_volume")
    dense = B.with_day(dense).join(daily, [*KEYS, "day"], "left")
    out = dense.select(
        *KEYS,
        "timestamp",
        *B.ACTIVITY_COLUMNS,
        *B.FLOW_COLUMNS,
        *B.PRICE_COLUMNS,
        *[f"lag_volume_{k}" for k in range(1, lag_count + 1)],
        F.coalesce("prev_day_volume", F.lit(0.0)).alias("prev_day_volume"),
        F.coalesce("rolling_volume_mean", F.lit(0.0)).alias("rolling_volume_mean"),
        F.coalesce("rolling_volume_std", F.lit(0.0)).alias("rolling_volume_std"),
        cumulative_volume().alias("cumulative_volume"),
        time_of_day("timestamp").alias("time_of_day"),
        (F.col("num_trades") / F.lit(minutes * 60.0)).alias("trade_rate_sec"),
        B.imbalance().alias("trade_imbalance"),
        simple_return(1).alias("return"),
        F.abs(simple_return(1)).alias("abs_return"),
        F.sqrt("realized_var").alias("realized_volatility"),
        F.coalesce(F.col("high_price") - F.col("low_price"), F.lit(0.0)).alias("price_range"),
        simple_return(momentum_periods).alias("momentum"),
    )
    return out
