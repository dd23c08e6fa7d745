"""Order-book snapshot features.

``levels`` is an array of ``struct<bid_px, ask_px, bid_sz, ask_sz>`` with the
best level first. Depth sums use the higher-order ``aggregate`` function,
so they stay inside generated code with no explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.time import bar_start


def _depth(field: str) -> Column:
    total = F.aggregate(F.col("levels"), F.lit(0.0), lambda acc, x: acc + F.coalesce(x[field], F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0))


def unique_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per ``snap_id`` (repeated rows are exact copies)."""
    return snapshots.dropDuplicates(["snap_id"])


def snapshot_features(snapshots: DataFrame) -> DataFrame:
    """Depth, imbalance, spread, midprice and crossed flag for each snapshot, plus the first level."""
    first = F.try_element_at(F.col("levels"), F.lit(1))
    out = snapshots.select(
        "snap_id",
        "symbol",
        "venue",
        "ts",
        "sequence",
        first.alias("top"),
        F.coalesce(F.size("levels"), F.lit(0)).cast("bigint").alias("n_levels"),
        _depth("bid_sz").alias("bid_depth"),
        _depth("ask_sz").alias("ask_depth"),
    )
    total = F.col("bid_depth") + F.col("ask_depth")
    spread = F.col("top.ask_px") - F.col("top.bid_px")
    return out.select(
        "*",
        F.when(total != 0, (F.col("bid_depth") - F.col("ask_depth")) / total).alias("depth_imbalance"),
        spread.alias("spread"),
        ((F.col("top.ask_px") + F.col("top.bid_px")) / 2).alias("midprice"),
        (spread < 0).alias("crossed"),
    )


def book_bars(features: DataFrame, minutes: int = 15) -> DataFrame:
    """Snapshots resampled to bars per symbol and venue."""
    has_top = F.col("top").isNotNull()
    return (
        features.withColumn("timestamp", bar_start("ts", minutes))
        .groupBy("symbol", "venue", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.avg(F.when(has_top, F.col("spread"))).alias("mean_spread"),
            F.max_by("midprice", F.when(has_top, F.struct("ts", "sequence", "snap_id"))).alias("last_mid"),
            F.avg(F.col("top.bid_sz") + F.col("top.ask_sz")).alias("mean_top_size"),
        )
    )


def market_cap_tier(cap: Column) -> Column:
    """Below 2e9 small, 2e9 to 1e10 inclusive mid, above 1e10 large; null unknown."""
    return (
        F.when(cap.isNull(), F.lit("unknown"))
        .when(cap < 2e9, F.lit("small"))
        .when(cap <= 1e10, F.lit("mid"))
        .otherwise(F.lit("large"))
    )


def nearest_event_days(snapshot_days: DataFrame, events: DataFrame) -> DataFrame:
    """For each distinct (symbol, day), the signed day distance to the nearest event of the symbol.

    An as-of lookup in both directions: event days and snapshot days of a
    symbol are put in one ordered sequence, and the last event at or before
    and the first event at or after each snapshot day are read from windows.
    No snapshot-event pairs are formed. Ties prefer the coming event.
    """
    from pyspark.sql import Window

    ev = events.select("symbol", F.col("event_date").alias("day")).distinct().withColumn("is_event", F.lit(True))
    sd = snapshot_days.select("symbol", "day").distinct().withColumn("is_event", F.lit(False))
    seq = sd.unionByName(ev)
    ev_day = F.when(F.col("is_event"), F.col("day"))
    back = Window.partitionBy("symbol").orderBy("day", F.col("is_event").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("symbol").orderBy("day", F.col("is_event").desc()).rowsBetween(0, Window.unboundedFollowing)
    seq = seq.withColumn("prev_ev", F.last(ev_day, ignorenulls=True).over(back)).withColumn(
        "next_ev", F.first(ev_day, ignorenulls=True).over(ahead)
    )
    d_prev = F.datediff("prev_ev", "day")
    d_next = F.datediff("next_ev", "day")
    best = (
        F.when(F.col("prev_ev").isNull(), d_next)
        .when(F.col("next_ev").isNull(), d_prev)
        .when(F.abs(d_next) <= F.abs(d_prev), d_next)
        .otherwise(d_prev)
    )
    return seq.where(~F.col("is_event")).select("symbol", "day", best.cast("bigint").alias("days_to_event"))
