"""Rankings, profiles, model preparation and run reports on built rows."""

import types

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from panelcast.ml import reports
from panelcast.ml.evaluate import segment_metrics
from panelcast.ml.preprocess import MedianImputeScaler, NaiveLagBaseline
from panelcast.ml.training import importance_table
from panelcast.operators import profile, rank


def test_top_rows_overall_and_per_group(spark):
    df = spark.createDataFrame([("a", "x", 3.0), ("b", "x", 5.0), ("c", "y", 5.0), ("d", "y", 1.0), ("e", None, 9.0), ("f", "x", 1.0)],
                               "id string, g string, v double")
    order = [F.col("v").desc(), F.col("id")]
    assert [(r.id, r.board_rank) for r in rank.top_k(df, order, 2, where=F.col("g").isNotNull()).orderBy("board_rank").collect()] == [
        ("b", 1), ("c", 2)]
    per_group = rank.top_k_per_group(df, "g", order, 2, "place").collect()
    assert sorted((r.g, r.place, r.id) for r in per_group) == [("x", 1, "b"), ("x", 2, "a"), ("y", 1, "c"), ("y", 2, "d")]
    numbered = rank.full_rank(df, order, "place", partitions=3).collect()
    assert sorted((r.place, r.id) for r in numbered) == list(enumerate(["e", "b", "c", "a", "d", "f"], start=1))


def test_coverage_counts_and_rules(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "b"), (2.0, None)], "x double, s string")
    got = [tuple(r) for r in profile.coverage_report(df, ["x", "gone", "s"]).collect()]
    assert got == [("x", True, 2, 0.5), ("gone", False, None, None), ("s", True, 3, 0.75)]
    assert [tuple(r) for r in profile.value_counts(df, "s").collect()] == [("b", 2), ("a", 1)]
    assert [r.s for r in profile.value_counts(df, "s", by_value=True).collect()] == ["a", "b"]
    rules = profile.check_rules(df, [("over_one", profile.violations(F.col("x") > 1)), ("no_z", profile.violations(F.col("s") == "z"))])
    # Spark puts NaN above every number; null breaks no rule
    assert {r.rule: (r.violations, r.passed) for r in rules.collect()} == {"over_one": (2, False), "no_z": (0, True)}


def test_scaler_fills_medians_and_uses_training_rows_only(spark):
    train = spark.createDataFrame([(1.0, 7.0, None), (3.0, 7.0, None), (None, 7.0, None), (8.0, 7.0, None)], "a double, flat double, empty double")
    model = MedianImputeScaler(inputCols=["a", "flat", "empty"]).fit(train)
    assert model.getOrDefault(model.keptCols) == ["a", "flat"]
    # filled: 1, 3, 3, 8, with mean 3.75 and population variance 6.6875
    other = spark.createDataFrame([(None, 9.0, 5.0)], train.schema)
    got = model.transform(other).first().features.toArray()
    assert got == pytest.approx([(3 - 3.75) / 6.6875 ** 0.5, 2.0])


def test_naive_baseline_repeats_the_last_season(spark):
    df = spark.createDataFrame([(5.0, 10.0), (None, 20.0)], "ppr_pts_prev1 double, dynasty_value double")
    assert [r.prediction for r in NaiveLagBaseline().fit(df).transform(df).collect()] == [5.0, 0.0]
    bare = df.drop("ppr_pts_prev1")
    assert [r.prediction for r in NaiveLagBaseline().fit(bare).transform(bare).collect()] == [15.0, 15.0]


def test_segments_and_importances(spark):
    df = spark.createDataFrame([(1, 10.0, 12.0), (1, 20.0, 20.0), (0, 5.0, 1.0), (None, 1.0, 2.0), (0, None, 2.0)],
                               "is_rookie int, actual_dynasty_value double, predicted_dynasty_value double")
    got = {r.segment: (r.n, r.mae) for r in segment_metrics(df).collect()}
    assert got == {"rookie": (2, 1.0), "veteran": (1, 4.0), "overall": (4, 1.75)}
    table = importance_table(spark, ["b", "a", "c"], Vectors.dense([0.2, 0.2, 0.6]))
    assert [tuple(r) for r in table.collect()] == [("c", 0.6, 1), ("a", 0.2, 2), ("b", 0.2, 3)]


def test_run_comparisons(spark):
    board = "model string, mae double, r2 double, is_best boolean"
    old = spark.createDataFrame([("ridge", 10.0, 0.5, False), ("forest", 8.0, 0.6, True), ("gone", 1.0, 0.9, False)], board)
    new = spark.createDataFrame([("ridge", 9.0, 0.75, False), ("forest", 8.5, 0.5, True), ("added", 2.0, 0.1, False)], board)
    assert [(r.model, r.mae_delta, r.r2_delta) for r in reports.compare_runs(old, new).collect()] == [
        ("forest", 0.5, pytest.approx(-0.1)), ("ridge", -1.0, 0.25)]

    run = lambda leaderboard, rows: types.SimpleNamespace(leaderboard=leaderboard, rows=rows, rookies=3, features=["a", "b"])
    got = reports.run_summary(spark, [("first", run(old, 7)), ("second", run(new, 9)), ("third", run(old, 9))]).orderBy("run_order")
    assert [(r.run_name, r.rows, r.features, r.best_mae, r.mae_change, r.verdict) for r in got.collect()] == [
        ("first", 7, 2, 8.0, None, None), ("second", 9, 2, 8.5, 0.5, "DEGRADED"), ("third", 9, 2, 8.0, -0.5, "IMPROVED")]

    ranks = "feature string, importance double, importance_rank int"
    before = spark.createDataFrame([("a", 0.9, 1), ("b", 0.1, 2)], ranks)
    after = spark.createDataFrame([("c", 0.5, 1), ("a", 0.3, 2), ("b", 0.2, 3)], ranks)
    assert [tuple(r) for r in reports.new_feature_ranks(before, after, ["b", "c"]).collect()] == [("c", 0.5, 1, None), ("b", 0.2, 3, 0.1)]


def test_correlation_per_group_skips_incomplete_pairs(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0), ("x", 2.0, 4.0), ("x", 3.0, None), ("y", 1.0, 1.0), (None, 1.0, 1.0), ("x", 3.0, 6.0)],
                               "g string, a double, b double")
    got = {r.g: (r.n, r.r) for r in reports.correlation_by_group(df, "g", "a", "b").collect()}
    assert got == {"x": (3, pytest.approx(1.0)), "y": (1, None)}
