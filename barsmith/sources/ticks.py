"""Trade prints: declared schema, validation, quarantine and de-duplication.

A venue feed delivers trades in arrival order with redelivered copies (same
``trade_id``, later ``received_at``), null keys, non-positive prices and
free-form side codes. Every bar and report in the library starts from
:func:`unique_trades`, which keeps one row per trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TICK_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("trade_price", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
TICK_COLUMNS = [f.name for f in TICK_SCHEMA.fields]


def _finite(c: Column) -> Column:
    """NaN and infinities become null, so that comparisons and sums behave."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def enforce_tick_schema(df: DataFrame) -> DataFrame:
    """Select and cast the tick columns in declared order; NaN quantities and prices become null."""
    missing = [c for c in TICK_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"tick input lacks columns {missing}")
    out = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TICK_SCHEMA.fields])
    return out.withColumn("qty", _finite(F.col("qty"))).withColumn("trade_price", _finite(F.col("trade_price")))


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw ticks from Parquet with the declared schema (columns pruned to those used)."""
    return enforce_tick_schema(spark.read.parquet(path))


def quarantine_reason(df: DataFrame) -> Column:
    """Why a raw row cannot be placed on a series, or null when it can."""
    return (
        F.when(F.col("ts").isNull() & F.col("exchange").isNull(), F.lit("null ts and exchange"))
        .when(F.col("ts").isNull(), F.lit("null ts"))
        .when(F.col("exchange").isNull(), F.lit("null exchange"))
    )


def quarantined_ticks(ticks: DataFrame) -> DataFrame:
    """Raw rows with a null ``ts`` or ``exchange``, with the reason."""
    return ticks.withColumn("reason", quarantine_reason(ticks)).where(F.col("reason").isNotNull())


def unique_trades(ticks: DataFrame) -> DataFrame:
    """One clean row per trade.

    Drops rows with a null ``ts`` or ``exchange``; a price at or below 0 becomes
    null; of the rows sharing a ``trade_id`` the earliest-received copy is kept,
    with ``received_at`` the earliest. ``exchange`` and ``side`` are kept exactly
    as delivered. One shuffle on ``trade_id`` (uniform, so a busy venue does not
    skew it) comes before the only sort.
    """
    valid = (
        enforce_tick_schema(ticks)
        .where(F.col("ts").isNotNull() & F.col("exchange").isNotNull())
        .withColumn("trade_price", F.when(F.col("trade_price") > 0, F.col("trade_price")))
    )
    body = ["ts", "exchange", "side", "qty", "trade_price", "received_at"]
    first = F.min_by(
        F.struct(*[F.col(c) for c in body]),
        F.struct("received_at", "side", "qty", "trade_price"),
    )
    return valid.repartition("trade_id").groupBy("trade_id").agg(first.alias("t")).select("trade_id", *[F.col(f"t.{c}").alias(c) for c in body])
