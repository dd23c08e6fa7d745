"""Live use of the ridge models: fit on the history, store, and forecast the bar that comes next."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import BAR_MINUTES
from barsmith.ml import ridge as R
from barsmith.ml.blocks import block_starts
from barsmith.operators import frames as FR
from barsmith.operators.bars import series_window
from barsmith.plans.frames import FEATURES, FEATURES_NO_VOLUME, bar_table
from barsmith.session import ensure_checkpoint_dir, scratch_path


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table with all features, computed once for fit and forecast."""
    ensure_checkpoint_dir(spark)
    return bar_table(spark, data_dir).checkpoint(eager=True)


def training_rows(bars: DataFrame) -> DataFrame:
    """Complete rows of every series that is long enough, with the next bar's volume as target."""
    return FR.pack_features(FR.supervised_frame(bars, keep=FEATURES), FEATURES).drop("features")


def fit_models(bars: DataFrame, alpha: float = 10.0) -> DataFrame:
    """One ridge model per exchange, fitted on all of its rows in ``bars``; exchanges without any have none."""
    rows = FR.pack_features(training_rows(bars), FEATURES_NO_VOLUME)
    return R.fit_whole(rows.select("exchange", "timestamp", "features", "target").checkpoint(eager=True), alpha)


def bars_known_at(bars: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The bar table as it was when only trades before ``cutoff``, a bar edge, had happened.

    Features look back only, so its rows are the earlier rows of ``bars``, up to each exchange's last
    bar with a trade.
    """
    before = bars.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    last = before.where("num_trades > 0").groupBy("exchange").agg(F.max("timestamp").alias("_last"))
    return before.join(last, "exchange").where("timestamp <= _last").drop("_last")


def forecasts_after(bars: DataFrame, models: DataFrame) -> DataFrame:
    """``bars`` with ``pred``, the forecast volume of the bar after each, and ``timestamp`` moved to its start."""
    features = F.array(*[F.col(c).cast("double") for c in FEATURES_NO_VOLUME])
    after = (F.col("timestamp") + F.expr(f"INTERVAL '{BAR_MINUTES}' MINUTE")).alias("timestamp")
    rows = bars.select(*[c for c in bars.columns if c not in {*FEATURES, "timestamp"}], after, features.alias("features"))
    return R.apply_linear(rows, models, ["exchange"], "left")


def next_bar_forecast(spark: SparkSession, data_dir: str, alpha: float = 10.0) -> DataFrame:
    """Volume of the coming bar of every exchange, by a ridge model of its whole history.

    ``pred`` is null if the exchange has no complete training row or its last bar lacks a feature.
    """
    bars = stored_bars(spark, data_dir)
    ends = bars.groupBy("exchange").agg(F.max("timestamp").alias("timestamp"))
    found = forecasts_after(bars.join(ends, ["exchange", "timestamp"]), fit_models(bars, alpha))
    return found.select("exchange", "timestamp", F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "pred")


def holdout_start(bars: DataFrame, train_share: float = 0.9) -> dt.datetime | None:
    """First time of the last tenth of all training times; 96 times a day pass through the driver."""
    times = [r[0] for r in training_rows(bars).select("timestamp").distinct().orderBy("timestamp").collect()]
    return block_starts(times, train_share, 1)[1]


def forecast_from_stored_models(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None, model_dir: str | None = None, alpha: float = 10.0
) -> DataFrame:
    """Forecasts of every bar from ``cutoff`` on by models that saw only trades before it.

    The models are written to ``model_dir``, a new folder, and read back from there; none is fitted again.
    Without ``cutoff``, a bar edge, it is the start of the last tenth of the time. ``actual`` is null for
    the bar that is still to come.
    """
    bars = stored_bars(spark, data_dir)
    cutoff = cutoff or holdout_start(bars) or dt.datetime(1970, 1, 1)
    model_dir = model_dir or scratch_path(spark, f"models-{uuid.uuid4().hex}")
    fit_models(bars_known_at(bars, cutoff), alpha).write.parquet(model_dir)
    followed = bars.withColumn("actual", F.lead("volume").over(series_window()))
    found = forecasts_after(followed, spark.read.parquet(model_dir))
    return found.where(F.col("timestamp") >= F.lit(cutoff).cast("timestamp_ntz")).select("exchange", "timestamp", "actual", "pred")
