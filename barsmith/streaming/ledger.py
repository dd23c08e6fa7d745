"""Incremental bars from a tick stream through a trade ledger.

Each micro-batch adds its trades to a ledger partitioned by trade day, then recomputes the bars of the
days it touched from the ledger. Nothing stored is ever replaced or removed: every attempt at a batch
writes files of its own, and a last small write to ``versions`` says which attempt holds each day's
current bars. A batch that stops half-way therefore changes no result, its replay adds copies of
trades that the ledger counts once, and readers never see a day half written.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from barsmith.functions.time import bar_start
from barsmith.sources.ticks import TICK_SCHEMA, unique_trades

VERSION = [T.StructField("version", T.StringType()), T.StructField("day", T.DateType())]
LEDGER_SCHEMA = T.StructType([*TICK_SCHEMA.fields, *VERSION])
FILES_PER_BATCH = 64


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; an empty one before the first write."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _add(df: DataFrame, out_dir: str, name: str, version: str) -> None:
    """Write rows with a ``day`` as files of ``version``; a busy day is split over several tasks."""
    df.hint("rebalance", "day").write.partitionBy("day").parquet(os.path.join(out_dir, name, f"version={version}"))


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on the executors' disks, in as few parts as its size needs."""
    conf, merge_parts = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(merge_parts)
    conf.set(merge_parts, "true")  # read when the plan is kept
    try:
        return df.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(merge_parts, before)


def ledger_trades(spark: SparkSession, out_dir: str, days: list) -> DataFrame:
    """One row per trade of the given days, by its earliest-received copy; other days are not read."""
    stored = _read(spark, os.path.join(out_dir, "ledger"), LEDGER_SCHEMA).where(F.col("day").isin(days))
    return unique_trades(stored).withColumn("day", F.to_date("ts"))


def ledger_batch_writer(out_dir: str, tables: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that maintains ``tables`` of ``out_dir`` (read them with :func:`current`).

    Each table's function turns the unique trades of whole days into rows that carry their ``day``.
    ``out_dir`` belongs to one stream and its checkpoint.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{batch_id:012d}-{uuid.uuid4().hex}"
        _add(unique_trades(batch).withColumn("day", F.to_date("ts")), out_dir, "ledger", version)
        added = _read(spark, os.path.join(out_dir, "ledger"), LEDGER_SCHEMA).where(F.col("version") == version)
        days = [r["day"] for r in added.select("day").distinct().collect()]  # calendar days of one batch
        trades = ledger_trades(spark, out_dir, days)
        if len(tables) > 1:  # each table is a job of its own
            trades = _kept(trades)
        try:
            for name, rows_of in tables.items():
                _add(rows_of(trades), out_dir, name, version)
        finally:
            trades.unpersist()
        done = spark.createDataFrame([(version, day) for day in days], T.StructType(VERSION))
        done.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "versions"))

    return write


def current(spark: SparkSession, out_dir: str, name: str, rows_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of a maintained table: for each day, those of the last finished batch that touched it."""
    columns = rows_of(spark.createDataFrame([], LEDGER_SCHEMA).drop("version")).schema.fields
    schema = T.StructType([*[f for f in columns if f.name != "day"], *VERSION])
    done = _read(spark, os.path.join(out_dir, "versions"), T.StructType(VERSION)).groupBy("day").agg(F.max("version").alias("version"))
    return _read(spark, os.path.join(out_dir, name), schema).join(done, ["day", "version"], "left_semi").drop("version")


def run_available(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    writer: Callable[[DataFrame, int], None],
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Process every tick file now in ``source`` (a folder or glob of Parquet files) and stop.

    The source is read as a stream in file order; restarting with the same
    ``checkpoint_dir`` continues after the last committed batch.
    """
    stream = spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def activity_bars(ledger: DataFrame) -> DataFrame:
    """Volume, trade count and notional per (exchange, bar) of ledger rows."""
    qty, price = F.col("qty"), F.col("trade_price")
    return (
        ledger.withColumn("timestamp", bar_start("ts"))
        .groupBy("day", "exchange", "timestamp")
        .agg(
            F.coalesce(F.sum(qty), F.lit(0.0)).alias("volume"),
            F.count(F.lit(1)).alias("num_trades"),
            F.coalesce(F.sum(qty * price), F.lit(0.0)).alias("trade_notional"),
        )
    )


def on_time(lateness_minutes: int, minutes: int = 15):
    bar_end = bar_start("ts", minutes) + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return F.col("received_at") <= bar_end + F.expr(f"INTERVAL {int(lateness_minutes)} MINUTES")


def lateness_bars(lateness_minutes: int = 15) -> Callable[[DataFrame], DataFrame]:
    def bars(ledger: DataFrame) -> DataFrame:
        ok = on_time(lateness_minutes)
        return (
            ledger.withColumn("timestamp", bar_start("ts"))
            .groupBy("day", "exchange", "timestamp")
            .agg(
                F.coalesce(F.sum(F.when(ok, F.col("qty"))), F.lit(0.0)).alias("volume"),
                F.count(F.when(ok, F.lit(1))).alias("num_trades"),
                F.count(F.when(~ok, F.lit(1))).alias("late_trades"),
            )
        )

    return bars


def late_trades(lateness_minutes: int = 15) -> Callable[[DataFrame], DataFrame]:
    return lambda ledger: ledger.where(~on_time(lateness_minutes))
