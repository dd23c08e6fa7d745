"""Hyperparameter-search trial analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valued(trials: DataFrame) -> DataFrame:
    return trials.where(F.col("value").isNotNull())


def best_so_far(trials: DataFrame, study: str = "study", order: str = "trial_no") -> DataFrame:
    """Running minimum of the objective over valued trials, in trial order."""
    w = Window.partitionBy(study).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return valued(trials).select(study, order, "value", F.min("value").over(w).alias("best_value"))


def best_trial(trials: DataFrame) -> DataFrame:
    """The lowest-valued trial per study, ties to the lowest trial number."""
    v = valued(trials)
    best = F.min_by(F.struct("trial_id", "trial_no", "value", "params"), F.struct("value", "trial_no"))
    return v.groupBy("study").agg(best.alias("b"), F.count(F.lit(1)).alias("complete")).select(
        "study", "b.trial_id", "b.trial_no", "b.value", "b.params", "complete"
    )


def param_importance(trials: DataFrame, bins: int = 4) -> DataFrame:
    """Main-effect variance share of each hyperparameter, normalised per study.

    Valued trials of a study are ranked by each parameter's value (then trial
    number) and cut into ``bins`` equal-count bins; a parameter's share is the
    between-bin sum of squares over the total sum of squares of the objective.
    """
    v = valued(trials)
    stats = v.groupBy("study").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mu"),
        F.when(F.min("value") == F.max("value"), F.lit(0.0)).otherwise(F.var_pop("value")).alias("var"),
    ).where(F.col("n") >= 2)
    long = v.select("study", "trial_no", "value", F.explode("params").alias("param", "pv")).join(stats, "study")
    rank = F.row_number().over(Window.partitionBy("study", "param").orderBy("pv", "trial_no"))
    long = long.withColumn("bin", F.floor(bins * (rank - 1) / F.col("n")))
    per_bin = long.groupBy("study", "param", "bin").agg(
        F.count(F.lit(1)).alias("c"), F.avg("value").alias("bm"), F.first("mu").alias("mu"), F.first("var").alias("var"),
        F.first("n").alias("n"),
    )
    share = per_bin.groupBy("study", "param").agg(
        F.sum(F.col("c") * (F.col("bm") - F.col("mu")) ** 2).alias("between"),
        (F.first("var") * F.first("n")).alias("total"),
    ).withColumn("share", F.when(F.col("total") > 0, F.col("between") / F.col("total")).otherwise(F.lit(0.0)))
    tot = F.sum("share").over(Window.partitionBy("study"))
    return share.select(
        "study", "param", F.when(tot > 0, F.col("share") / tot).otherwise(F.lit(0.0)).alias("importance")
    )


def study_summary(trials: DataFrame) -> DataFrame:
    """Trial counts by state, best value and median duration per study."""
    state = F.col("state")
    dur = (
        F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    ) / F.lit(1_000_000.0)
    name = F.col("study")
    venue = F.expr("substring(study, instr(study, '/') + 1, length(study) - instr(study, '/') - instr(reverse(study), '/'))")

    def n(s: str):
        return F.sum(F.when(state == s, 1).otherwise(0)).cast("bigint")

    return trials.groupBy("study").agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).alias("trials"),
        n("COMPLETE").alias("complete"),
        n("FAIL").alias("failed"),
        n("PRUNED").alias("pruned"),
        n("RUNNING").alias("running"),
        F.min("value").alias("best_value"),
        F.median(dur).alias("median_duration_s"),
    ).select(
        name, "model", venue.alias("venue"), "trials", "complete", "failed", "pruned", "running", "best_value",
        "median_duration_s",
    )
