"""Pooled models: no look ahead, best rounds, grid choice. All series are made up."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from barsmith.ml import adaboost, blocks, boosting, grid, network, search

START = dt.datetime(2025, 3, 3)


@pytest.fixture(scope="module")
def frame(spark):
    """Two series over 126 bars, one of them shorter; the target follows the first feature."""
    rows = [
        (ex, START + dt.timedelta(minutes=15 * t), [float(t * k % 7), float(t % 5)], float(t * k % 7 * 3 + 1), 5.0)
        for ex, k, first in (("a", 3, 0), ("B b", 5, 40))
        for t in range(first, 126)
    ]
    return spark.createDataFrame(rows, "exchange string, timestamp timestamp_ntz, features array<double>, target double, baseline double")


def test_blocks_are_cut_by_distinct_time(frame):
    assert blocks.block_starts(list(range(70)), 0.9, 5) == ([13, 23, 33, 43, 53], 63)
    assert blocks.block_starts([1, 2, 3], 0.9, 5) == ([], 3) and blocks.block_starts([], 0.9, 5) == ([], None)
    counts = blocks.in_time_blocks(frame, 0.9).groupBy("exchange", "block").count().collect()
    known, size = 113, 18  # 126 times
    bounds = [0, *(known - k * size for k in range(5, 0, -1)), known, 126]
    expected = {(ex, b): n for ex, first in (("a", 0), ("B b", 40)) for b in range(7) if (n := max(0, bounds[b + 1] - max(first, bounds[b])))}
    assert {(r["exchange"], r["block"]): r["count"] for r in counts} == expected


def test_parts_follow_the_rows_and_not_the_session(spark, frame, monkeypatch):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert blocks.in_time_blocks(frame, 0.9).rdd.getNumPartitions() == blocks.LEAST_PARTS
        assert boosting.boosting_rows(frame).rdd.getNumPartitions() == blocks.LEAST_PARTS
        monkeypatch.setattr(blocks, "ROWS_PER_PART", 10)
        assert blocks.in_time_blocks(frame, 0.9).rdd.getNumPartitions() == 22  # for 212 rows
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_boosting_keeps_the_best_round(spark):
    assert boosting.best_round([5, 3, 4, 4, 2], 2) == (2, True) and boosting.best_round([5, 3, 4, 4, 2], 3) == (5, False)
    data = spark.range(400).select(F.array((F.col("id") % 9).cast("double"), F.lit(1.0)).alias("x"), ((F.col("id") % 9) ** 2).alias("label"))
    data = data.select(boosting.array_to_vector("x").alias("features"), "label").coalesce(1).checkpoint()
    learner = GBTRegressor(maxDepth=2, stepSize=0.4, seed=1)
    cut = boosting.first_rounds(learner.copy({learner.maxIter: 5}).fit(data), 2)
    short = learner.copy({learner.maxIter: 2}).fit(data)
    assert cut.getNumTrees == 2
    assert [r[0] for r in cut.transform(data).select("prediction").collect()] == [r[0] for r in short.transform(data).select("prediction").collect()]
    counts = {r["feature"]: r["splits"] for r in boosting.split_counts(cut, ["x", "constant"]).collect()}
    assert 2 <= counts["x"] <= 6 and counts["constant"] == 0


def test_later_targets_never_change_a_fold(frame):
    learner = GBTRegressor(maxDepth=2, stepSize=0.4, minInstancesPerNode=2, seed=1)
    start = blocks.block_starts(list(range(126)), 0.9, 5)[0][2]  # of the third fold
    later = F.col("timestamp") >= F.lit(START + dt.timedelta(minutes=15 * (start + 18))).cast("timestamp_ntz")
    changed = frame.withColumn("target", F.when(later, 1000 - F.col("target")).otherwise(F.col("target")))
    first, second = (boosting.boosted_forecast(boosting.boosting_rows(f), ["x", "y"], learner, most_rounds=3) for f in (frame, changed))
    kept = [{(r["exchange"], r["timestamp"]): r["pred"] for r in f.forecasts.where("fold <= 3").collect()} for f in (first, second)]
    assert kept[0] == kept[1] and len(kept[0]) > 54
    rows = first.forecasts.collect()
    assert {(r["split"], r["fold"]) for r in rows} == {("test", None), *(("cv", f) for f in range(1, 6))}
    by_fold = {r["fold"]: r for r in first.fold_metrics.collect()}
    errors = [(r["actual"] - r["pred"]) ** 2 for r in rows if r["fold"] == 2]
    assert sorted(by_fold) == [1, 2, 3, 4, 5] and math.isclose(by_fold[2]["rmse"], math.sqrt(sum(errors) / len(errors)))
    assert len(first.rounds) == 5 and first.splits.first()["feature"] == "x"


SPACE = search.BOOSTING_SPACE | {"n_estimators": search.Range(1, 4, whole=True), "max_depth": search.Range(1, 3, whole=True)}


def test_search_never_learns_from_the_holdout(frame):
    holdout = F.col("timestamp") >= F.lit(START + dt.timedelta(minutes=15 * 113)).cast("timestamp_ntz")
    changed = frame.withColumn("target", F.when(holdout, 1000 - F.col("target")).otherwise(F.col("target")))
    first, second = (search.tuned_forecast(boosting.boosting_rows(f), ["x", "y"], SPACE, trials=5, wave=2, first_draws=2) for f in (frame, changed))
    trials = first.trials.collect()
    assert trials == second.trials.collect() and [r["trial"] for r in trials] == list(range(5))
    for i, row in enumerate(trials):
        assert row["params"].keys() == SPACE.keys() and all(SPACE[k].low <= v <= SPACE[k].high for k, v in row["params"].items())
        assert row["best_so_far"] == min(r["value"] for r in trials[: i + 1])
    errors = [r["rmse"] for r in first.best.fold_metrics.collect()]
    assert math.isclose(sum(errors) / 5, trials[-1]["best_so_far"]) and first.best.forecasts.where("split = 'test'").count() == 26


def test_search_is_the_same_with_more_shuffle_partitions(spark, frame):
    usual, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("8", "60"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            tuned = search.tuned_forecast(boosting.boosting_rows(frame), ["x", "y"], SPACE, trials=2, wave=2, first_draws=2)
            found.append([(r["params"], round(r["value"], 9)) for r in tuned.trials.collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert found[0] == found[1]


def test_search_draws_near_the_best_trials():
    space = {"rate": search.Range(1e-4, 1.0, log=True), "levels": search.Range(1, 40, whole=True)}

    def loss(p: dict[str, float]) -> float | None:  # least at 0.01 and 30; some trials fail
        return None if p["levels"] == 7 else (math.log10(p["rate"]) + 2) ** 2 + ((p["levels"] - 30) / 10) ** 2

    found = search.adaptive_search(space, lambda wave: [loss(p) for p in wave], trials=60, wave=4, seed=1)
    assert found == search.adaptive_search(space, lambda wave: [loss(p) for p in wave], trials=60, wave=4, seed=1)
    early, late = ([t.value for t in part if t.value is not None] for part in (found[:12], found[-20:]))
    assert np.median(late) < np.median(early) / 3 and all(t.params["levels"] == int(t.params["levels"]) for t in found)


def test_search_keeps_failed_trials(spark):
    trials = [search.Trial({"a": 1.0}, None), search.Trial({"a": 2.0}, 5.0), search.Trial({"a": 3.0}, None), search.Trial({"a": 0.5}, 5.0)]
    rows = search.trial_table(spark, trials).collect()
    assert [(r["trial"], r["value"], r["best_so_far"]) for r in rows] == [(0, None, None), (1, 5.0, 5.0), (2, None, 5.0), (3, 5.0, 5.0)]
    assert search.best_trial(trials) is trials[1]
    with pytest.raises(ValueError):
        search.best_trial(trials[:1])


def test_grid_takes_the_lowest_score(frame):
    points = {"numTrees": [5], "maxDepth": [1, 4]}
    found = grid.grid_forecast(frame, ["x", "y"], RandomForestRegressor(seed=42, featureSubsetStrategy="all"), points)
    scores = found.scores.collect()
    assert [r["params"] for r in scores] == ['{"numTrees": 5, "maxDepth": 1}', '{"numTrees": 5, "maxDepth": 4}']
    assert [r["chosen"] for r in scores] == [r["mae"] == min(s["mae"] for s in scores) for r in scores] == [False, True]
    rows = found.forecasts.collect()
    assert len(rows) == 2 * (126 - 100) and all(1 <= r["pred"] <= 19 for r in rows)
    accuracy = found.metrics.first()
    assert math.isclose(accuracy["baseline_mae"], sum(abs(r["actual"] - 5) for r in rows) / len(rows)) and accuracy["mae"] < accuracy["baseline_mae"] / 3
    shares = {r["feature"]: r["importance"] for r in found.importances.collect()}
    assert math.isclose(sum(shares.values()), 1) and shares["x"] > 0.8


def test_network_gradient_equals_differences():
    settings = network.Settings(layers=2, width=5, dropout=0.0)
    random = np.random.default_rng(3)
    x, y, weights = random.normal(size=(40, 3)), random.normal(size=40), network.new_weights(3, settings)
    found = network.gradient([w.copy() for w in weights], x, y, 0.0, random)[1]
    for at in [0, 2, 3, 6, 8, 9, 12, 13]:
        spot = tuple(0 for _ in weights[at].shape)
        sides = []
        for step in (1e-5, -1e-5):
            moved = [w.copy() for w in weights]
            moved[at][spot] += step
            sides.append(network.gradient(moved, x, y, 0.0, random)[0])
        assert math.isclose(found[at][spot], (sides[0] - sides[1]) / 2e-5, rel_tol=1e-4, abs_tol=1e-7)


def test_network_learns_and_never_looks_ahead(frame):
    settings = network.Settings(width=16, dropout=0.0, rate=0.02, batch=16, most_epochs=8, patience=4)
    frame = frame.where("exchange = 'a'").withColumn("exchange", F.explode(F.array(*[F.lit(f"series {i}") for i in range(24)])))
    later = F.col("timestamp") >= F.lit(START + dt.timedelta(minutes=15 * (113 - 3 * 18))).cast("timestamp_ntz")
    changed = frame.withColumn("target", F.when(later, 1000 - F.col("target")).otherwise(F.col("target")))
    first, second = (network.network_forecast(f, ["x", "y"], settings) for f in (frame, changed))
    kept = [{(r["exchange"], r["timestamp"]): r["pred"] for r in f.forecasts.where("fold <= 2").collect()} for f in (first, second)]
    assert kept[0] == kept[1] and len(kept[0]) == 24 * 36
    rows = first.forecasts.where("split = 'test'").collect()
    spread = np.std([r["actual"] for r in rows])
    assert len(rows) == 24 * 13 and all(r["pred"] >= 0 for r in rows)
    assert math.sqrt(sum((r["actual"] - r["pred"]) ** 2 for r in rows) / len(rows)) < spread / 2
    curve = first.curve.collect()
    assert [r["epoch"] for r in curve if r["best"]] == [1 + min(range(len(curve)), key=lambda i: curve[i]["later_loss"])]
    assert first.importances.first()["feature"] == "x" and first.fold_metrics.count() == 5


def test_adaboost_follows_its_formulas(spark):
    random = np.random.default_rng(8)
    x = random.permutation(120) / 10.0
    y = np.where(x < 4, 2.0, np.where(x < 8, 9.0, 5.0)) + random.normal(0, 1, 120)
    rows = spark.createDataFrame([([float(a)], float(b)) for a, b in zip(x, y, strict=True)], "x array<double>, label double").coalesce(1)
    rows = rows.select(boosting.array_to_vector("x").alias("features"), "label").checkpoint()
    model = adaboost.AdaBoostRegressor(trees=4, rate=0.5).fit(rows)
    outputs = np.array([[r["prediction"] for r in t.transform(rows).select("prediction").collect()] for t in [t.setPredictionCol("prediction") for t in model.trees]])
    label, weight = np.array([r["label"] for r in rows.collect()]), np.ones(120)
    for output, share in zip(outputs, model.weights, strict=True):
        loss = abs(label - output) / abs(label - output).max()
        c = (weight @ loss / weight.sum()) / (1 - weight @ loss / weight.sum())
        assert math.isclose(share, 0.5 * math.log(1 / c), rel_tol=1e-6)
        weight = weight * c ** (0.5 * (1 - loss))
    pred = [r["prediction"] for r in model.transform(rows).select("prediction").collect()]
    for i, found in enumerate(pred):
        order = np.argsort(outputs[:, i], kind="stable")
        reached = np.cumsum(np.array(model.weights)[order]) >= sum(model.weights) / 2 - 1e-9
        assert found == outputs[order[np.argmax(reached)], i]
    exact = adaboost.AdaBoostRegressor(trees=3).fit(rows.withColumn("label", F.lit(7.0)))
    assert len(exact.trees) == 1 and exact.transform(rows).first()["prediction"] == 7.0
