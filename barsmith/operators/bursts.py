"""Runs of rapid trading (gaps-and-islands) without a whole-series window.

A burst is a maximal run of a series' trades, in (ts, trade_id) order, whose
consecutive gaps are at most ``gap_seconds``. Ordering a whole venue in one
task does not scale, so trades are ordered only inside time slices. Runs
that neither start nor end a slice are complete where they are found; at
most two boundary runs per slice are stitched with a window over slices,
whose length per series is bounded by time, not by trade count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import slice_start


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def trade_bursts(
    trades: DataFrame,
    gap_seconds: float = 1.0,
    min_trades: int = 20,
    slice_minutes: int = 60,
    keys: tuple[str, ...] = ("exchange",),
) -> DataFrame:
    """One row per burst with at least ``min_trades`` trades: start_ts, end_ts, trades, volume."""
    keys = list(keys)
    gap = int(round(gap_seconds * 1_000_000))
    t = trades.select(*keys, "ts", "trade_id", "qty").withColumn("slice", slice_start("ts", slice_minutes * 60))
    w = Window.partitionBy(*keys, "slice").orderBy("ts", "trade_id")
    prev = F.lag(_micros("ts")).over(w)
    t = t.withColumn("brk", F.when(prev.isNull() | (_micros("ts") - prev > gap), 1).otherwise(0))
    t = t.withColumn("run", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = t.groupBy(*keys, "slice", "run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("volume"),
    )
    last_run = F.max("run").over(Window.partitionBy(*keys, "slice"))
    runs = runs.withColumn("is_first", F.col("run") == 1).withColumn("is_last", F.col("run") == last_run)
    cols = [*keys, "start_ts", "end_ts", "trades", "volume"]
    interior = runs.where(~F.col("is_first") & ~F.col("is_last")).select(*cols)
    edges = runs.where(F.col("is_first") | F.col("is_last"))
    we = Window.partitionBy(*keys).orderBy("start_ts", "slice", "run")
    prev_end = F.lag(_micros("end_ts")).over(we)
    link = F.col("is_first") & prev_end.isNotNull() & (_micros("start_ts") - prev_end <= gap)
    edges = edges.withColumn("new", F.when(link, 0).otherwise(1))
    edges = edges.withColumn("grp", F.sum("new").over(we.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stitched = edges.groupBy(*keys, "grp").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"),
    ).select(*cols)
    return interior.unionByName(stitched).where(F.col("trades") >= min_trades)
