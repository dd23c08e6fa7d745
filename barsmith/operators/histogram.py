"""Equal-width histograms per group, empty bins included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, keys: list[str], value: str, bins: int = 50) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from each group's min to max.

    Bin i (1 to bins) covers ``[lo + (i-1) w, lo + i w)`` with ``w = (hi - lo) / bins``,
    the last bin closed. When ``hi == lo`` bin 1 holds every value and all bounds are ``lo``.
    Bounds are one small aggregate joined back by key; the bin list comes from a
    generator on that aggregate, and counts are a map-side-combined ``groupBy``.
    """
    x, lo, w, b = F.col("_hx"), F.col("_hlo"), F.col("_hw"), F.col("_hbin")
    vals = df.select(*keys, F.col(value).alias("_hx")).where(x.isNotNull())
    bounds = vals.groupBy(*keys).agg(F.min("_hx").alias("_hlo"), F.max("_hx").alias("_hhi"))
    bounds = bounds.withColumn("_hw", (F.col("_hhi") - lo) / F.lit(float(bins)))
    guess = F.floor((x - lo) / w).cast("bigint") + 1
    edge_lo = lo + (b - 1) * w
    edge_hi = lo + b * w
    counted = (
        vals.join(bounds, keys)
        .withColumn("_hbin", F.when(w > 0, F.least(F.greatest(guess, F.lit(1)), F.lit(bins))).otherwise(F.lit(1)))
        .withColumn("_hbin", F.when((w > 0) & (b > 1) & (x < edge_lo), b - 1).otherwise(b))
        .withColumn("_hbin", F.when((w > 0) & (b < bins) & (x >= edge_hi), b + 1).otherwise(b))
        .groupBy(*keys, b.cast("bigint").alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spine = bounds.select(*keys, "_hlo", "_hw", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("_hbin")).select(
        *keys,
        b.cast("bigint").alias("bin"),
        (lo + (b - 1) * w).alias("bin_lo"),
        (lo + b * w).alias("bin_hi"),
    )
    return spine.join(counted, [*keys, "bin"], "left").select(
        *keys, "bin", "bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
