"""Streaming jobs: bar activity and lateness-aware bar volume maintained from the tick feed."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from barsmith.plans.sql import TRADES_CTE
from barsmith.session import scratch_path
from barsmith.sources.ticks import TICK_COLUMNS
from barsmith.streaming import ledger as L


def _paths(spark: SparkSession, out_dir: str | None, name: str) -> tuple[str, str]:
    out_dir = out_dir or scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    return out_dir, os.path.join(out_dir, "_checkpoint")


def stream_bar_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Run the tick stream to the end of what has arrived and return the maintained bar table."""
    out_dir, ckpt = _paths(spark, out_dir, "stream-activity")
    source = source or os.path.join(data_dir, "ticks.parque[t]")
    L.run_available(spark, source, out_dir, ckpt, L.ledger_batch_writer(out_dir, {"bars": L.activity_bars}))
    bars = L.current(spark, out_dir, "bars", L.activity_bars)
    return bars.select("exchange", "timestamp", "volume", "num_trades", "trade_notional")


def stream_bars_with_lateness(
    spark: SparkSession, data_dir: str, lateness_minutes: int = 15, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Bar volume over on-time trades with late trades counted and diverted to a side table.

    :func:`diverted_trades` reads the side table of a given ``out_dir``.
    """
    out_dir, ckpt = _paths(spark, out_dir, "stream-lateness")
    source = source or os.path.join(data_dir, "ticks.parque[t]")
    bars_of = L.lateness_bars(lateness_minutes)
    writer = L.ledger_batch_writer(out_dir, {"bars": bars_of, "late_trades": L.late_trades(lateness_minutes)})
    L.run_available(spark, source, out_dir, ckpt, writer)
    bars = L.current(spark, out_dir, "bars", bars_of)
    return bars.select("exchange", "timestamp", "volume", "num_trades", "late_trades")


def diverted_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trades that arrived too late for their bar, as the stream of ``out_dir`` stored them."""
    return L.current(spark, out_dir, "late_trades", L.late_trades()).select(*TICK_COLUMNS)


STREAM_BAR_ACTIVITY_SQL = "WITH" + TRADES_CTE + """
SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp", coalesce(sum(qty), 0) AS volume,
  count(*) AS num_trades, coalesce(sum(qty * trade_price), 0) AS trade_notional
FROM trades GROUP BY ALL"""

STREAM_BARS_WITH_LATENESS_SQL = "WITH" + TRADES_CTE + """,
t AS (SELECT *, received_at <= time_bucket(INTERVAL 15 MINUTE, ts) + INTERVAL 30 MINUTE AS ok FROM trades)
SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp", coalesce(sum(qty) FILTER (WHERE ok), 0) AS volume,
  count(*) FILTER (WHERE ok) AS num_trades, count(*) FILTER (WHERE NOT ok) AS late_trades
FROM t GROUP BY ALL"""
