"""Sinks and state: feature store rewrites, late-trade upserts, CSV extracts and stream restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.plans import bars, streaming, ticks
from barsmith.sources.ticks import TICK_SCHEMA
from barsmith.streaming import ledger
from tests.compare import assert_same
from tests.test_plans import plan_text


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="barsmith-test-")


def _arrival_files(spark, odd_dir: str, folder: str, parts: int) -> list[str]:
    """Split the raw ticks into files in arrival (received_at) order, one per part."""
    raw = spark.read.parquet(os.path.join(odd_dir, "ticks.parquet")).toPandas().sort_values("received_at")
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(_split(raw, parts)):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        spark.createDataFrame(chunk, TICK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(p + ".dir")
        paths.append(p + ".dir")
    return paths


def _split(df, parts):
    size = -(-len(df) // parts)
    return [df.iloc[i : i + size] for i in range(0, len(df), size)]


def test_stream_resumes_with_identical_result(spark, odd_dir, scratch):
    import shutil

    landing = os.path.join(scratch, "landing")
    staged = _arrival_files(spark, odd_dir, os.path.join(scratch, "prepared"), 4)
    os.makedirs(landing)
    for p in staged[:2]:
        for f in glob.glob(os.path.join(p, "*.parquet")):
            shutil.copy(f, os.path.join(landing, os.path.basename(p) + ".parquet"))
    out = os.path.join(scratch, "out")
    streaming.stream_bar_activity(spark, odd_dir, out_dir=out, source=landing)
    for p in staged[2:]:
        for f in glob.glob(os.path.join(p, "*.parquet")):
            shutil.copy(f, os.path.join(landing, os.path.basename(p) + ".parquet"))
    resumed = streaming.stream_bar_activity(spark, odd_dir, out_dir=out, source=landing)
    once = streaming.stream_bar_activity(spark, odd_dir)
    assert_same(resumed, once.toPandas(), ["exchange", "timestamp"])
    late = streaming.stream_bars_with_lateness(spark, odd_dir, out_dir=os.path.join(scratch, "late"), source=landing)
    side = streaming.diverted_trades(spark, os.path.join(scratch, "late"))
    assert late.agg(F.sum("late_trades")).first()[0] == side.count()


def _trade(trade_id: int, day: int, minutes_late: int):
    ts = dt.datetime(2025, 3, day, 12, 0)
    return (trade_id, ts, "Altamar", "B", 1.5, 2.0, ts + dt.timedelta(minutes=minutes_late))


def test_a_batch_that_stops_half_way_loses_and_doubles_nothing(spark, scratch):
    first = spark.createDataFrame([_trade(1, 3, 0), _trade(2, 4, 0)], TICK_SCHEMA)
    second = spark.createDataFrame([_trade(1, 3, 9), _trade(3, 3, 1)], TICK_SCHEMA)

    def volumes():
        return {r["day"].day: r["volume"] for r in ledger.current(spark, scratch, "bars", ledger.activity_bars).collect()}

    def stop(trades):
        raise RuntimeError("stopped for the test")

    assert volumes() == {}
    write = ledger.ledger_batch_writer(scratch, {"bars": ledger.activity_bars})
    write(first, 0)
    with pytest.raises(RuntimeError):
        ledger.ledger_batch_writer(scratch, {"bars": ledger.activity_bars, "other": stop})(second, 1)
    assert volumes() == {3: 1.5, 4: 1.5}
    write(second, 1)
    assert volumes() == {3: 3.0, 4: 1.5}
    write(second, 1)
    assert volumes() == {3: 3.0, 4: 1.5}


def test_a_late_trade_that_proves_on_time_leaves_the_side_table(spark, scratch):
    tables = {"bars": ledger.lateness_bars(15), "late_trades": ledger.late_trades(15)}
    write = ledger.ledger_batch_writer(scratch, tables)
    write(spark.createDataFrame([_trade(1, 3, 500), _trade(2, 4, 500)], TICK_SCHEMA), 0)
    assert {r["trade_id"] for r in streaming.diverted_trades(spark, scratch).collect()} == {1, 2}
    write(spark.createDataFrame([_trade(1, 3, 5)], TICK_SCHEMA), 1)
    assert {r["trade_id"] for r in streaming.diverted_trades(spark, scratch).collect()} == {2}


def test_a_batch_reads_only_the_days_it_touches(spark, scratch):
    write = ledger.ledger_batch_writer(scratch, {"bars": ledger.activity_bars})
    write(spark.createDataFrame([_trade(i, i, 0) for i in range(1, 9)], TICK_SCHEMA), 0)
    text = plan_text(ledger.ledger_trades(spark, scratch, [dt.date(2025, 3, 3)]))
    assert any("day" in line and "2025-03-03" in line for line in text.splitlines() if line.startswith("PartitionFilters"))


def test_all_tables_of_a_batch_share_one_reading_of_the_ledger(spark, scratch):
    plans = []

    def seen(rows_of):
        return lambda trades: plans.append(plan_text(trades)) or rows_of(trades)

    stored = spark.sparkContext._jsc.getPersistentRDDs().size()
    tables = {"bars": seen(ledger.lateness_bars(15)), "late_trades": seen(ledger.late_trades(15))}
    # Made-up trades: a late one, its second copy, and one with neither size, price nor time of arrival.
    rows = [_trade(1, 3, 500), _trade(1, 3, 600), (2, dt.datetime(2025, 3, 4), "Altamar", None, None, None, None)]
    ledger.ledger_batch_writer(scratch, tables)(spark.createDataFrame(rows, TICK_SCHEMA), 0)
    assert len(plans) == 2 and all("InMemoryTableScan" in text for text in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == stored  # and the copy is gone
    bars = ledger.current(spark, scratch, "bars", ledger.lateness_bars(15)).orderBy("timestamp").collect()
    assert [(r["volume"], r["num_trades"], r["late_trades"]) for r in bars] == [(0.0, 0, 1), (0.0, 0, 0)]
    assert [r["trade_id"] for r in streaming.diverted_trades(spark, scratch).collect()] == [1]


def test_ingested_ticks_and_quarantine_are_stored(spark, odd_dir, scratch):
    raw = spark.read.parquet(os.path.join(odd_dir, "ticks.parquet"))
    ticks.ingest_ticks(spark, odd_dir, os.path.join(scratch, "in"))
    clean, bad = (spark.read.parquet(os.path.join(scratch, "in", n)) for n in ("ticks", "quarantine"))
    usable = raw.where("ts is not null and exchange is not null")
    assert clean.count() == usable.select("trade_id").distinct().count()
    assert bad.count() == raw.count() - usable.count() > 0 and bad.where("reason is null").isEmpty()
