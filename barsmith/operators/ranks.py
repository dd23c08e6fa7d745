"""Exact order statistics of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # an estimated quantile is off by at most 1 / ACCURACY of a group's rows
MARGIN = 0.01  # share of the rows ranked on either side of the wanted ones, 100 times that error
SMALL_GROUP = 10_000  # rows up to which a group is ranked whole


def values_at_ranks(df: DataFrame, keys: list[str], value: str, ranks: dict[str, Column], near: float) -> DataFrame:
    """Per group: ``n``, its non-null values, and for each entry of ``ranks`` the value at that rank.

    Ranks count from 1 in ascending order, equal values separately, and are expressions over ``n``; past
    ``n`` the value is null. For large groups they must lie near the share ``near`` of the rows, within
    half of ``MARGIN``. Estimated quantiles bracket them, smaller values are only counted, and just the
    bracket is sorted. ``df`` is read twice; groups with a null key are left out.
    """
    known = df.where(F.col(value).isNotNull())
    span = F.percentile_approx(value, [max(near - MARGIN, 0.0), min(near + MARGIN, 1.0)], ACCURACY)
    bounds = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), span.alias("_span"))
    large = F.col("n") > SMALL_GROUP
    low = F.when(large & F.lit(near > MARGIN), F.col("_span")[0])
    high = F.when(large & F.lit(near < 1 - MARGIN), F.col("_span")[1])
    bounds = bounds.select(*keys, "n", low.alias("_low"), high.alias("_high"))

    held = known.join(bounds, keys).where(F.col("_high").isNull() | (F.col(value) <= F.col("_high")))
    below = F.col("_low").isNotNull() & (F.col(value) < F.col("_low"))
    counts = held.groupBy(*keys, "n", F.when(~below, F.col(value)).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    in_order = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.withColumn("_reached", F.sum("_rows").over(in_order))
    return reached.groupBy(*keys, "n").agg(*[F.min(F.when(F.col("_reached") >= rank, F.col("_value"))).alias(name) for name, rank in ranks.items()])


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Per group the median of its non-null values: the middle one, or the mean of the middle two."""
    middle = {"_lower": F.expr("(n + 1) div 2"), "_upper": F.expr("n div 2 + 1")}
    found = values_at_ranks(df, keys, value, middle, near=0.5)
    return found.select(*keys, ((F.col("_lower") + F.col("_upper")) / 2).alias(name))
