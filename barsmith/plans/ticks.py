"""Tick-level jobs: ingestion, data quality, feed delay, daily summaries, fees and trade patterns."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.names import feature_file_name, safe_name
from barsmith.functions.time import bar_start, session_day
from barsmith.operators.bursts import trade_bursts as find_bursts
from barsmith.operators.ranks import exact_median
from barsmith.plans import table
from barsmith.plans.sql import TRADES_CTE
from barsmith.session import ensure_checkpoint_dir, scratch_path
from barsmith.sources.ticks import TICK_COLUMNS, TICK_SCHEMA, enforce_tick_schema, quarantined_ticks, unique_trades


def _seconds_between(later: str, earlier: str) -> F.Column:
    micros = F.unix_micros(F.col(later).cast("timestamp")) - F.unix_micros(F.col(earlier).cast("timestamp"))
    return micros / F.lit(1_000_000.0)


def ingest_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean ticks and the unusable rows in a new folder; return the stored clean ticks.

    ``<out_dir>/ticks`` has one row per trade: its earliest-received copy, non-positive prices nulled.
    ``<out_dir>/quarantine`` has the raw rows without a time or an exchange, with the reason. Neither
    may exist before.
    """
    out_dir = out_dir or scratch_path(spark, f"ticks-{uuid.uuid4().hex}")
    raw = enforce_tick_schema(table(spark, data_dir, "ticks"))
    quarantined_ticks(raw).write.parquet(os.path.join(out_dir, "quarantine"))
    unique_trades(raw).select(*TICK_COLUMNS).write.parquet(os.path.join(out_dir, "ticks"))
    return spark.read.schema(TICK_SCHEMA).parquet(os.path.join(out_dir, "ticks"))


INGEST_TICKS_SQL = "WITH" + TRADES_CTE + """
SELECT trade_id, ts, exchange, side, qty, trade_price, received_at FROM trades"""


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts over raw rows per exchange (null exchange is its own row).

    Counted in two steps, first per (exchange, trade_id) and then per
    exchange, so the distinct-trade count needs no single-task distinct set.
    """
    raw = table(spark, data_dir, "ticks")
    side = F.col("side")
    flags = {
        "null_ts": F.col("ts").isNull(),
        "null_qty": F.col("qty").isNull(),
        "null_price": F.col("trade_price").isNull(),
        "bad_price": F.col("trade_price") <= 0,
        "other_side": side.isNull() | ~side.isin("B", "S"),
        "late": F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR"),
    }
    per_trade = raw.groupBy("exchange", "trade_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in flags.items()],
    )
    out = per_trade.groupBy("exchange").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
    )
    return out


TICK_QUALITY_REPORT_SQL = """
SELECT exchange, count(*) AS rows, count(*) - count(DISTINCT trade_id) AS copies,
  count(*) FILTER (WHERE ts IS NULL) AS null_ts, count(*) FILTER (WHERE qty IS NULL) AS null_qty,
  count(*) FILTER (WHERE trade_price IS NULL) AS null_price, count(*) FILTER (WHERE trade_price <= 0) AS bad_price,
  count(*) FILTER (WHERE side IS NULL OR side NOT IN ('B', 'S')) AS other_side,
  count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR) AS late
FROM ticks GROUP BY exchange"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed delay (received_at - ts, seconds) per exchange and day of trade."""
    t = unique_trades(table(spark, data_dir, "ticks"))
    ensure_checkpoint_dir(spark)
    delays = t.select("exchange", session_day("ts").alias("day"), _seconds_between("received_at", "ts").alias("delay")).checkpoint(eager=True)
    keys = ["exchange", "day"]
    totals = delays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.max("delay").alias("max_delay_s"),
        F.sum(F.when(F.col("delay") > 3600, 1).otherwise(0)).cast("bigint").alias("late_trades"),
    )
    medians = exact_median(delays, keys, "delay", "median_delay_s")
    return totals.join(medians, keys, "left").select(*keys, "trades", "median_delay_s", "max_delay_s", "late_trades")


LATE_ARRIVAL_REPORT_SQL = "WITH" + TRADES_CTE + """,
d AS (SELECT exchange, CAST(ts AS DATE) AS day,
  (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS delay FROM trades)
SELECT exchange, day, count(*) AS trades, median(delay) AS median_delay_s, max(delay) AS max_delay_s,
  count(*) FILTER (WHERE delay > 3600) AS late_trades FROM d GROUP BY ALL"""


def _daily(trades: DataFrame) -> DataFrame:
    qty, price = F.col("qty"), F.col("trade_price")
    return trades.groupBy("exchange", session_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(qty), F.lit(0.0)).alias("volume"),
        F.coalesce(F.sum(qty * price), F.lit(0.0)).alias("notional"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def daily_exchange_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _daily(unique_trades(table(spark, data_dir, "ticks")))
    vwap = F.try_divide(F.col("notional"), F.when(F.col("volume") != 0, F.col("volume")))
    return d.select("exchange", "day", "trades", "volume", "notional", vwap.alias("vwap"), "first_ts", "last_ts")


DAILY_EXCHANGE_SUMMARY_SQL = "WITH" + TRADES_CTE + """
SELECT exchange, CAST(ts AS DATE) AS day, count(*) AS trades, coalesce(sum(qty), 0) AS volume,
  coalesce(sum(qty * trade_price), 0) AS notional,
  coalesce(sum(qty * trade_price), 0) / nullif(coalesce(sum(qty), 0), 0) AS vwap,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM trades GROUP BY ALL"""


def venue_fee_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taker and maker fees per venue and day: notional times the venue's basis points.

    Trades are first reduced to one row per (exchange, day), so the join
    with the venue table is between two small inputs.
    """
    daily = _daily(unique_trades(table(spark, data_dir, "ticks")))
    venues = table(spark, data_dir, "venues").select("venue", "taker_fee_bps", "maker_fee_bps")
    j = daily.join(venues, daily["exchange"] == venues["venue"], "inner")
    return j.select(
        "venue",
        "day",
        "trades",
        "notional",
        (F.col("notional") * F.col("taker_fee_bps") / 10000).alias("taker_fees"),
        (F.col("notional") * F.col("maker_fee_bps") / 10000).alias("maker_fees"),
    )


VENUE_FEE_ESTIMATE_SQL = "WITH" + TRADES_CTE + """,
d AS (SELECT exchange, CAST(ts AS DATE) AS day, count(*) AS trades,
  coalesce(sum(qty * trade_price), 0) AS notional FROM trades GROUP BY ALL)
SELECT v.venue, d.day, d.trades, d.notional, d.notional * v.taker_fee_bps / 10000 AS taker_fees,
  d.notional * v.maker_fee_bps / 10000 AS maker_fees
FROM d JOIN venues v ON d.exchange = v.venue"""


def unmatched_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchanges in the ticks with no venue row of exactly their name, and how much they traded."""
    trades = unique_trades(table(spark, data_dir, "ticks"))
    per = trades.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(F.col("qty") * F.col("trade_price")), F.lit(0.0)).alias("notional"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    venues = table(spark, data_dir, "venues").select(F.col("venue").alias("exchange"))
    return per.join(venues, "exchange", "left_anti")


UNMATCHED_EXCHANGES_SQL = "WITH" + TRADES_CTE + """
SELECT exchange, count(*) AS trades, coalesce(sum(qty * trade_price), 0) AS notional, min(ts) AS first_ts, max(ts) AS last_ts
FROM trades WHERE exchange NOT IN (SELECT venue FROM venues) GROUP BY exchange"""


def quarantined_prints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean ticks and quarantine as :func:`ingest_ticks` does; list each unusable print with its copies."""
    out_dir = out_dir or scratch_path(spark, f"ticks-{uuid.uuid4().hex}")
    ingest_ticks(spark, data_dir, out_dir)
    stored = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    body = ["ts", "exchange", "side", "qty", "trade_price", "reason"]
    one = F.min(F.struct(*body)).alias("print")
    prints = stored.groupBy("trade_id", "received_at").agg(one, F.count(F.lit(1)).alias("copies"))
    return prints.select("trade_id", "received_at", *[F.col(f"print.{c}").alias(c) for c in body], "copies")


QUARANTINED_PRINTS_SQL = """
SELECT trade_id, received_at, any_value(ts) AS ts, any_value(exchange) AS exchange, any_value(side) AS side, any_value(qty) AS qty,
  any_value(trade_price) AS trade_price,
  CASE WHEN any_value(ts) IS NOT NULL THEN 'null exchange' WHEN any_value(exchange) IS NOT NULL THEN 'null ts' ELSE 'null ts and exchange' END AS reason,
  count(*) AS copies
FROM ticks WHERE ts IS NULL OR exchange IS NULL GROUP BY trade_id, received_at"""


def trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = unique_trades(table(spark, data_dir, "ticks"))
    return find_bursts(trades, gap_seconds=1.0, min_trades=20)


TRADE_BURSTS_SQL = "WITH" + TRADES_CTE + """,
g AS (SELECT exchange, ts, qty, CASE WHEN lag(ts) OVER w IS NULL
        OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1000000 THEN 1 ELSE 0 END AS brk
      FROM trades WINDOW w AS (PARTITION BY exchange ORDER BY ts, trade_id)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY exchange ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT exchange, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS trades, coalesce(sum(qty), 0) AS volume
FROM r GROUP BY exchange, run HAVING count(*) >= 20"""


def price_outliers(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Trades priced more than ``threshold`` away from their bar's exact median price."""
    trades = unique_trades(table(spark, data_dir, "ticks")).withColumn("bar", bar_start("ts"))
    medians = trades.groupBy("exchange", "bar").agg(F.median("trade_price").alias("bar_median"))
    j = trades.where(F.col("trade_price").isNotNull()).join(medians, ["exchange", "bar"])
    dev = F.col("trade_price") / F.col("bar_median") - 1
    return j.select("trade_id", "exchange", "ts", "trade_price", "bar_median", dev.alias("deviation")).where(
        F.abs(F.col("deviation")) > threshold
    )


PRICE_OUTLIERS_SQL = "WITH" + TRADES_CTE + """,
b AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS bar FROM trades),
m AS (SELECT exchange, bar, median(trade_price) AS bar_median FROM b GROUP BY ALL)
SELECT trade_id, exchange, ts, trade_price, bar_median, trade_price / bar_median - 1 AS deviation
FROM b JOIN m USING (exchange, bar)
WHERE trade_price IS NOT NULL AND abs(trade_price / bar_median - 1) > 0.05"""


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile trade size per exchange and day (mergeable sketches)."""
    t = unique_trades(table(spark, data_dir, "ticks")).where(F.col("qty").isNotNull())
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy("exchange", session_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("exchange", "day", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def sanitize_exchange_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw exchange with its file-safe form and whether that form collides."""
    raw = enforce_tick_schema(table(spark, data_dir, "ticks")).where(F.col("exchange").isNotNull())
    names = raw.groupBy("exchange").agg(F.count(F.lit(1)).alias("n"))
    named = names.select("exchange", safe_name("exchange").alias("safe_name"), feature_file_name("exchange").alias("file_name"))
    collides = F.count(F.lit(1)).over(Window.partitionBy("safe_name")) > 1
    return named.select("exchange", "safe_name", "file_name", collides.alias("collides"))


SANITIZE_EXCHANGE_NAMES_SQL = """
WITH n AS (SELECT DISTINCT exchange, regexp_replace(exchange, '[^\\p{L}\\p{N}_-]', '_', 'g') AS safe_name
           FROM ticks WHERE exchange IS NOT NULL)
SELECT exchange, safe_name, 'BTC-USDT_features_' || safe_name || '_15min.parquet' AS file_name,
  count(*) OVER (PARTITION BY safe_name) > 1 AS collides FROM n"""
