"""Rows of all series cut into time blocks, for models that are fitted on all series together."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from fractions import Fraction
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpoint_dir

ROWS_PER_PART = 25_000
LEAST_PARTS = 8

T = TypeVar("T")
S = TypeVar("S")


def block_starts(times: list[T], train_share: float, folds: int) -> tuple[list[T], T | None]:
    """First time of each fold and of the holdout among sorted distinct ``times``.

    The first ``floor(train_share * n)`` times are for training, the holdout takes the rest. Training
    times are cut into ``folds + 1`` runs of equal length, the first of which also has what is left
    over; every run but the first is a fold. With too few times there are no folds.
    """
    known = math.floor(Fraction(str(train_share)) * len(times))
    size = known // (folds + 1)
    starts = [times[known - (folds + 1 - f) * size] for f in range(1, folds + 1)] if size else []
    return starts, times[known] if known < len(times) else None


def in_time_blocks(rows: DataFrame, train_share: float, folds: int = 5) -> DataFrame:
    """``rows`` with ``block``: 0 before the first fold, then the fold, and ``folds + 1`` for the holdout.

    A fold is forecast from all blocks before it, and the holdout from all folds. Cuts are the same for
    all series, so no model learns from a time that it is scored on. The distinct times pass through
    the driver: 96 a day, whatever the number of series. Rows are written to the checkpoint folder in a
    fixed order, which makes fits on them repeatable.

    Their number decides into how many parts they go, up to the session's shuffle partitions. Those are
    set for the far more numerous trades, and every level of a tree takes a task and a table of statistics
    from each part.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(LEAST_PARTS, math.ceil(rows.count() / ROWS_PER_PART)))
    rows = rows.repartition(parts, "exchange", "timestamp").sortWithinPartitions("timestamp", "exchange").checkpoint(eager=True)
    times = [r[0] for r in rows.select("timestamp").distinct().orderBy("timestamp").collect()]
    starts, holdout = block_starts(times, train_share, folds)
    block = F.lit(0)
    for number, start in [*enumerate(starts, 1), (folds + 1, holdout)]:
        if start is not None:
            block = F.when(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"), F.lit(number)).otherwise(block)
    return rows.withColumn("block", block)


def side_by_side(run: Callable[[S], T], tasks: Iterable[S], at_once: int) -> list[T]:
    """``run`` for every task, ``at_once`` of them at a time: short Spark jobs leave a cluster idle in turn."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(SparkSession.active())(run), list(tasks), chunksize=1)
