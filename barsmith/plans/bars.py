"""Bar jobs: activity, flow, prices, volatility, history and indicators per 15-minute bar.

Each job reads raw ``ticks`` from the data folder, keeps one clean row per
trade and builds only the bar columns it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import BAR_MINUTES, day_of_week, periods_for, time_of_day
from barsmith.operators import bars as B
from barsmith.operators import features as FT
from barsmith.operators import indicators as I
from barsmith.operators.histogram import equal_width_histogram
from barsmith.plans import table
from barsmith.plans.sql import BARS_CTE, DAILY_CTE, TRADES_CTE
from barsmith.sources.ticks import unique_trades

KEY = ["exchange", "timestamp"]


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_trades(table(spark, data_dir, "ticks"))


def dense_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense bars with activity and flow columns, 0 in empty bars."""
    sparse = B.sparse_bars(trades(spark, data_dir), B.activity_aggs() + B.flow_aggs())
    return B.zero_fill(B.densify(sparse), B.ZERO_FILL_COLUMNS)


def dense_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense bars with volume and trade count only."""
    return volume_bars(trades(spark, data_dir))


def volume_bars(unique: DataFrame) -> DataFrame:
    """Dense bars of unique trades, with volume and trade count."""
    sparse = B.sparse_bars(
        unique,
        [F.coalesce(F.sum("qty"), F.lit(0.0)).alias("volume"), F.count(F.lit(1)).alias("num_trades")],
    )
    return B.zero_fill(B.densify(sparse), ["volume", "num_trades"])


def dense_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense bars with open, high, low and close, the last close carried through empty bars."""
    sparse = B.sparse_bars(trades(spark, data_dir), B.ohlc_aggs())
    return B.fill_prices(B.densify(sparse))


# --- activity and flow -------------------------------------------------------


def bar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sparse_bars(trades(spark, data_dir), B.activity_aggs())


BAR_ACTIVITY_SQL = "WITH" + TRADES_CTE + """
SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp",
  coalesce(sum(qty), 0) AS volume, count(*) AS num_trades,
  coalesce(avg(qty), 0) AS avg_trade_size, coalesce(median(qty), 0) AS median_trade_size,
  coalesce(sum(qty * trade_price), 0) AS trade_notional
FROM trades GROUP BY ALL"""


def bar_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sparse_bars(trades(spark, data_dir), B.flow_aggs()).withColumn("trade_imbalance", B.imbalance())


BAR_ORDER_FLOW_SQL = "WITH" + TRADES_CTE + """,
f AS (
  SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp",
    coalesce(sum(CASE WHEN side = 'B' THEN qty END), 0) AS buy_volume,
    coalesce(sum(CASE WHEN side = 'S' THEN qty END), 0) AS sell_volume,
    coalesce(sum(CASE WHEN side = 'B' THEN qty * trade_price END), 0) AS buy_notional,
    coalesce(sum(CASE WHEN side = 'S' THEN qty * trade_price END), 0) AS sell_notional
  FROM trades GROUP BY ALL)
SELECT *, CASE WHEN buy_volume + sell_volume > 0
  THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) ELSE 0 END AS trade_imbalance FROM f"""


def bar_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.sparse_bars(trades(spark, data_dir), B.activity_aggs()).select(*KEY, I.vwap().alias("vwap"))


BAR_VWAP_SQL = "WITH" + TRADES_CTE + """
SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp",
  coalesce(sum(qty * trade_price), 0) / nullif(coalesce(sum(qty), 0), 0) AS vwap
FROM trades GROUP BY ALL"""


def cross_venue_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exchange's share of all exchanges' volume in the same bar.

    The bar total is a window partitioned by bar start, whose size is the
    number of exchanges trading in that bar.
    """
    from pyspark.sql import Window

    bars = B.sparse_bars(trades(spark, data_dir), [F.coalesce(F.sum("qty"), F.lit(0.0)).alias("volume")])
    total = F.sum("volume").over(Window.partitionBy("timestamp"))
    return bars.select(*KEY, "volume", total.alias("total")).withColumn(
        "share", F.try_divide(F.col("volume"), F.when(F.col("total") != 0, F.col("total")))
    )


CROSS_VENUE_VOLUME_SHARE_SQL = "WITH" + TRADES_CTE + """,
v AS (SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp", coalesce(sum(qty), 0) AS volume
      FROM trades GROUP BY ALL)
SELECT exchange, "timestamp", volume, sum(volume) OVER (PARTITION BY "timestamp") AS total,
  volume / nullif(sum(volume) OVER (PARTITION BY "timestamp"), 0) AS share FROM v"""


# --- dense bars and prices ---------------------------------------------------


def densify_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    sparse = B.sparse_bars(trades(spark, data_dir), [F.count(F.lit(1)).alias("num_trades")])
    return B.zero_fill(B.densify(sparse), ["num_trades"]).select(*KEY, "num_trades")


DENSIFY_BARS_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp", num_trades FROM dense"""


def bar_ohlc_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_prices(spark, data_dir).select(*KEY, *B.PRICE_COLUMNS)


BAR_OHLC_DENSE_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp", open_price, high_price, low_price, close_price FROM dense"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    rv = B.realized_variance(trades(spark, data_dir))
    return rv.select(*KEY, F.sqrt("realized_var").alias("realized_volatility"))


REALIZED_VOLATILITY_SQL = "WITH" + TRADES_CTE + """,
r AS (SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp",
        ln(trade_price) - lag(ln(trade_price)) OVER (PARTITION BY exchange ORDER BY ts, trade_id) AS r
      FROM trades)
SELECT exchange, "timestamp", sqrt(coalesce(sum(r * r), 0)) AS realized_volatility FROM r GROUP BY ALL"""


def bar_returns_momentum(spark: SparkSession, data_dir: str, momentum_minutes: int = 60) -> DataFrame:
    periods = periods_for(momentum_minutes, BAR_MINUTES)
    return dense_prices(spark, data_dir).select(
        *KEY,
        FT.simple_return(1).alias("return"),
        F.abs(FT.simple_return(1)).alias("abs_return"),
        FT.simple_return(periods).alias("momentum"),
        F.coalesce(F.col("high_price") - F.col("low_price"), F.lit(0.0)).alias("price_range"),
    )


BAR_RETURNS_MOMENTUM_SQL = "WITH" + BARS_CTE + """,
r AS (SELECT exchange, "timestamp",
  coalesce(close_price / nullif(lag(close_price) OVER w, 0) - 1, 0) AS "return",
  coalesce(close_price / nullif(lag(close_price, 4) OVER w, 0) - 1, 0) AS momentum,
  coalesce(high_price - low_price, 0) AS price_range
  FROM dense WINDOW w AS (PARTITION BY exchange ORDER BY "timestamp"))
SELECT exchange, "timestamp", "return", abs("return") AS abs_return, momentum, price_range FROM r"""


def bar_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_prices(spark, data_dir).select(*KEY, I.log_return().alias("log_return"))


BAR_LOG_RETURN_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp",
  ln(close_price / lag(close_price) OVER (PARTITION BY exchange ORDER BY "timestamp")) AS log_return FROM dense"""


def average_true_range(spark: SparkSession, data_dir: str, bars: int = 14) -> DataFrame:
    tr = dense_prices(spark, data_dir).select(*KEY, I.true_range().alias("true_range"))
    return tr.withColumn("atr", F.avg("true_range").over(I.trailing(bars)))


AVERAGE_TRUE_RANGE_SQL = "WITH" + BARS_CTE + """,
t AS (SELECT exchange, "timestamp",
  CASE WHEN lag(close_price) OVER w IS NULL THEN high_price - low_price
       ELSE greatest(high_price - low_price, abs(high_price - lag(close_price) OVER w),
                     abs(low_price - lag(close_price) OVER w)) END AS true_range
  FROM dense WINDOW w AS (PARTITION BY exchange ORDER BY "timestamp"))
SELECT exchange, "timestamp", true_range,
  avg(true_range) OVER (PARTITION BY exchange ORDER BY "timestamp" ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr
FROM t"""


def rolling_return_std(spark: SparkSession, data_dir: str, bars: int = 20) -> DataFrame:
    r = dense_prices(spark, data_dir).select(*KEY, FT.simple_return(1).alias("return"))
    return r.select(*KEY, F.stddev_samp("return").over(I.trailing(bars)).alias("return_std"))


ROLLING_RETURN_STD_SQL = "WITH" + BARS_CTE + """,
r AS (SELECT exchange, "timestamp",
  coalesce(close_price / nullif(lag(close_price) OVER (PARTITION BY exchange ORDER BY "timestamp"), 0) - 1, 0) AS ret
  FROM dense)
SELECT exchange, "timestamp", stddev_samp(ret) OVER (PARTITION BY exchange ORDER BY "timestamp"
  ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS return_std FROM r"""


def bollinger_bands(spark: SparkSession, data_dir: str, bars: int = 20, width: float = 2.0) -> DataFrame:
    w = I.trailing(bars)
    out = dense_prices(spark, data_dir).select(
        *KEY, F.avg("close_price").over(w).alias("mid"), F.stddev_pop("close_price").over(w).alias("sd")
    )
    return out.select(
        *KEY, "mid", (F.col("mid") + width * F.col("sd")).alias("upper"), (F.col("mid") - width * F.col("sd")).alias("lower")
    )


BOLLINGER_BANDS_SQL = "WITH" + BARS_CTE + """,
b AS (SELECT exchange, "timestamp", avg(close_price) OVER w AS mid, stddev_pop(close_price) OVER w AS sd
  FROM dense WINDOW w AS (PARTITION BY exchange ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT exchange, "timestamp", mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower FROM b"""


def spread_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    sparse = B.sparse_bars(trades(spark, data_dir), B.flow_aggs() + B.ohlc_aggs())
    dense = B.fill_prices(B.zero_fill(B.densify(sparse), B.FLOW_COLUMNS))
    return dense.select(
        *KEY,
        (I.vwap("buy_notional", "buy_volume") - I.vwap("sell_notional", "sell_volume")).alias("vwap_spread"),
        I.day_range_so_far().alias("day_range"),
    )


SPREAD_PROXY_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp",
  buy_notional / nullif(buy_volume, 0) - sell_notional / nullif(sell_volume, 0) AS vwap_spread,
  max(high_price) OVER w - min(low_price) OVER w AS day_range
FROM dense WINDOW w AS (PARTITION BY exchange, CAST("timestamp" AS DATE) ORDER BY "timestamp"
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


# --- history -----------------------------------------------------------------


def lag_volumes(spark: SparkSession, data_dir: str, lag_minutes: int = 60) -> DataFrame:
    n = periods_for(lag_minutes, BAR_MINUTES)
    dense = dense_volume(spark, data_dir).select(*KEY, "volume")
    return FT.lag_volumes(dense, n)


LAG_VOLUMES_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp", volume,
  coalesce(lag(volume, 1) OVER w, 0) AS lag_volume_1, coalesce(lag(volume, 2) OVER w, 0) AS lag_volume_2,
  coalesce(lag(volume, 3) OVER w, 0) AS lag_volume_3, coalesce(lag(volume, 4) OVER w, 0) AS lag_volume_4
FROM dense WINDOW w AS (PARTITION BY exchange ORDER BY "timestamp")"""


def daily_volume_history(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return FT.daily_history(dense_volume(spark, data_dir), days)


DAILY_VOLUME_HISTORY_SQL = "WITH" + DAILY_CTE + """
SELECT exchange, day, day_volume, coalesce(lag(day_volume) OVER w, 0) AS prev_day_volume,
  coalesce(avg(day_volume) OVER w7, 0) AS rolling_volume_mean,
  coalesce(stddev_samp(day_volume) OVER w7, 0) AS rolling_volume_std
FROM daily WINDOW w AS (PARTITION BY exchange ORDER BY day),
  w7 AS (PARTITION BY exchange ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def multi_day_volume_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.trailing_day_means(dense_volume(spark, data_dir), (5, 10, 20))


MULTI_DAY_VOLUME_MEANS_SQL = "WITH" + DAILY_CTE + """
SELECT exchange, day,
  coalesce(avg(day_volume) OVER (PARTITION BY exchange ORDER BY day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS mean_5,
  coalesce(avg(day_volume) OVER (PARTITION BY exchange ORDER BY day ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0) AS mean_10,
  coalesce(avg(day_volume) OVER (PARTITION BY exchange ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0) AS mean_20
FROM daily"""


def bar_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_volume(spark, data_dir).select(
        *KEY,
        FT.cumulative_volume().alias("cumulative_volume"),
        time_of_day("timestamp").alias("time_of_day"),
        (F.col("num_trades") / F.lit(BAR_MINUTES * 60.0)).alias("trade_rate_sec"),
    )


BAR_INTRADAY_FEATURES_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp",
  sum(volume) OVER (PARTITION BY exchange, CAST("timestamp" AS DATE) ORDER BY "timestamp"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_volume,
  CAST(hour("timestamp") * 60 + minute("timestamp") AS BIGINT) AS time_of_day,
  num_trades / 900.0 AS trade_rate_sec
FROM dense"""


def trailing_volume_sum(spark: SparkSession, data_dir: str, bars: int = 8) -> DataFrame:
    dense = dense_volume(spark, data_dir)
    return dense.select(
        *KEY, F.coalesce(F.sum("volume").over(I.trailing(bars, include_current=False)), F.lit(0.0)).alias("trailing_sum")
    )


TRAILING_VOLUME_SUM_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp", coalesce(sum(volume) OVER (PARTITION BY exchange ORDER BY "timestamp"
  ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) AS trailing_sum FROM dense"""


def rolling_bar_mean(spark: SparkSession, data_dir: str, bars: int = 60) -> DataFrame:
    dense = dense_volume(spark, data_dir)
    return dense.select(*KEY, "volume", F.avg("volume").over(I.trailing(bars)).alias("rolling_mean"))


ROLLING_BAR_MEAN_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp", volume, avg(volume) OVER (PARTITION BY exchange ORDER BY "timestamp"
  ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS rolling_mean FROM dense"""


def earliest_bars(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """The first ``n`` dense bars per exchange (a per-series top-n, planned as a window group limit)."""
    from pyspark.sql import Window

    dense = dense_volume(spark, data_dir)
    rn = F.row_number().over(Window.partitionBy("exchange").orderBy("timestamp"))
    return dense.select(*KEY, rn.cast("bigint").alias("row_no"), "volume").where(F.col("row_no") <= n)


EARLIEST_BARS_SQL = "WITH" + BARS_CTE + """
SELECT * FROM (SELECT exchange, "timestamp",
  row_number() OVER (PARTITION BY exchange ORDER BY "timestamp") AS row_no, volume FROM dense) WHERE row_no <= 2000"""


# --- calendar ----------------------------------------------------------------


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    spine = B.bar_spine(B.sparse_bars(trades(spark, data_dir), [F.count(F.lit(1)).alias("n")]))
    return spine.select(*KEY, *I.calendar_flags())


CALENDAR_FLAGS_SQL = "WITH" + BARS_CTE + """
SELECT exchange, "timestamp", CAST(isodow("timestamp") AS BIGINT) AS day_of_week,
  isodow("timestamp") IN (6, 7) AS is_weekend,
  CAST("timestamp" AS DATE) = last_day(CAST("timestamp" AS DATE)) AS is_month_end
FROM spine"""


def session_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    spine = B.bar_spine(B.sparse_bars(trades(spark, data_dir), [F.count(F.lit(1)).alias("n")]))
    return spine.select(*KEY, *I.session_flags())


SESSION_DUMMIES_SQL = "WITH" + BARS_CTE + """,
t AS (SELECT exchange, "timestamp", hour("timestamp") * 60 + minute("timestamp") AS t FROM spine)
SELECT exchange, "timestamp", t >= 0 AND t < 60 AS is_opening, t >= 720 AND t < 780 AS is_midday,
  t >= 1380 AND t < 1440 AS is_closing, sin(2 * pi() * t / 1440) AS tod_sin, cos(2 * pi() * t / 1440) AS tod_cos
FROM t"""


def volume_seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    dense = dense_volume(spark, data_dir)
    return dense.groupBy(
        "exchange", day_of_week("timestamp").alias("day_of_week"), time_of_day("timestamp").alias("time_of_day")
    ).agg(F.count(F.lit(1)).alias("bars"), F.avg("volume").alias("mean_volume"))


VOLUME_SEASONALITY_PROFILE_SQL = "WITH" + BARS_CTE + """
SELECT exchange, CAST(isodow("timestamp") AS BIGINT) AS day_of_week,
  CAST(hour("timestamp") * 60 + minute("timestamp") AS BIGINT) AS time_of_day,
  count(*) AS bars, avg(volume) AS mean_volume
FROM dense GROUP BY ALL"""


def volume_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    dense = dense_volume(spark, data_dir).withColumn("x", F.log1p("volume"))
    return equal_width_histogram(dense, ["exchange"], "x", bins)


# --- profile and the full table ----------------------------------------------


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, width and time span of each exchange's dense bar table.

    The number of dense bars follows from the first and last bar start, so
    no spine is generated.
    """
    sparse = B.sparse_bars(trades(spark, data_dir), [F.count(F.lit(1)).alias("n")])
    width = 2 + len(FT.FEATURES)
    span = F.col("last_bar").cast("timestamp").cast("long") - F.col("first_bar").cast("timestamp").cast("long")
    return (
        sparse.groupBy("exchange")
        .agg(F.min("timestamp").alias("first_bar"), F.max("timestamp").alias("last_bar"))
        .select(
            "exchange",
            (span / F.lit(BAR_MINUTES * 60) + 1).cast("bigint").alias("rows"),
            F.lit(width).cast("bigint").alias("columns"),
            "first_bar",
            "last_bar",
        )
    )


DATASET_PROFILE_SQL = "WITH" + BARS_CTE + """
SELECT exchange, count(*) AS rows, CAST(31 AS BIGINT) AS columns, min("timestamp") AS first_bar,
  max("timestamp") AS last_bar FROM spine GROUP BY exchange"""


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 29-feature dense bar table for every exchange."""
    return FT.build_bar_features(trades(spark, data_dir))


BAR_FEATURES_SQL = "WITH" + BARS_CTE + """,
rv AS (SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp",
         coalesce(sum(r * r), 0) AS rv FROM (
         SELECT exchange, ts, ln(trade_price) - lag(ln(trade_price)) OVER (PARTITION BY exchange ORDER BY ts, trade_id) AS r
         FROM trades) GROUP BY ALL),
daily AS (SELECT exchange, CAST("timestamp" AS DATE) AS day, sum(volume) AS day_volume FROM dense GROUP BY ALL),
dh AS (SELECT exchange, day, coalesce(lag(day_volume) OVER wd, 0) AS prev_day_volume,
         coalesce(avg(day_volume) OVER w7, 0) AS rolling_volume_mean,
         coalesce(stddev_samp(day_volume) OVER w7, 0) AS rolling_volume_std
       FROM daily WINDOW wd AS (PARTITION BY exchange ORDER BY day),
         w7 AS (PARTITION BY exchange ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT d.exchange, d."timestamp", volume, num_trades, avg_trade_size, median_trade_size, trade_notional,
  buy_volume, sell_volume, buy_notional, sell_notional, open_price, high_price, low_price, close_price,
  coalesce(lag(volume, 1) OVER w, 0) AS lag_volume_1, coalesce(lag(volume, 2) OVER w, 0) AS lag_volume_2,
  coalesce(lag(volume, 3) OVER w, 0) AS lag_volume_3, coalesce(lag(volume, 4) OVER w, 0) AS lag_volume_4,
  dh.prev_day_volume, dh.rolling_volume_mean, dh.rolling_volume_std,
  sum(volume) OVER (PARTITION BY d.exchange, CAST(d."timestamp" AS DATE) ORDER BY d."timestamp"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_volume,
  CAST(hour(d."timestamp") * 60 + minute(d."timestamp") AS BIGINT) AS time_of_day,
  num_trades / 900.0 AS trade_rate_sec,
  CASE WHEN buy_volume + sell_volume > 0 THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) ELSE 0 END
    AS trade_imbalance,
  coalesce(close_price / nullif(lag(close_price) OVER w, 0) - 1, 0) AS "return",
  abs(coalesce(close_price / nullif(lag(close_price) OVER w, 0) - 1, 0)) AS abs_return,
  sqrt(coalesce(rv.rv, 0)) AS realized_volatility,
  coalesce(high_price - low_price, 0) AS price_range,
  coalesce(close_price / nullif(lag(close_price, 4) OVER w, 0) - 1, 0) AS momentum
FROM dense d LEFT JOIN rv USING (exchange, "timestamp")
LEFT JOIN dh ON dh.exchange = d.exchange AND dh.day = CAST(d."timestamp" AS DATE)
WINDOW w AS (PARTITION BY d.exchange ORDER BY d."timestamp")"""
