"""Physical plans: no Python in the bar pipeline, pushed-down filters and pruned scans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from barsmith.operators.features import build_bar_features
from barsmith.plans import bars, ticks


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_bar_table_has_no_python_and_one_pass_over_bars(spark, sf_small):
    text = plan_text(bars.bar_features(spark, sf_small))
    assert "Python" not in text and "ArrowEval" not in text
    assert "SortMergeJoin" not in text


def test_bar_table_shuffles_trades_by_bar_only(spark):
    trade = {"ts": "timestamp_ntz'2025-03-03 10:00:00'", "exchange": "'a'", "side": "'B'", "qty": "1D", "trade_price": "2D"}
    trades = spark.range(9).select(F.col("id").alias("trade_id"), *[F.expr(v).alias(k) for k, v in trade.items()]).repartition(2)
    text = plan_text(build_bar_features(trades, checkpoint=False))
    assert text.count("Join type: ") == 1  # with the days; the bars come whole from one pass over the trades


def test_tick_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(bars.bar_activity(spark, sf_small))
    schema_line = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "received_at" in schema_line and "side" in schema_line
    text = plan_text(ticks.sanitize_exchange_names(spark, sf_small))
    schema_line = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert schema_line.strip() == "ReadSchema: struct<exchange:string>"
