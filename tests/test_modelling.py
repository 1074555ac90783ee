"""The modelling job: metrics, least-squares fits against numpy, selection and split rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.ml.evaluate import regression_metrics
from panelcast.ml.split import SplitSeasons, assign_split, check_no_leakage, require_nonempty
from panelcast.plans import modelling


def test_metrics_example(spark):
    df = spark.createDataFrame([("m", "validation", 1.0, 1.0), ("m", "validation", 2.0, 2.0),
                                ("m", "validation", 3.0, 5.0), ("m", "validation", None, 4.0)],
                               "model string, split string, actual double, predicted double")
    r = regression_metrics(df).first()
    assert r.n == 3
    assert r.mae == pytest.approx(2 / 3) and r.rmse == pytest.approx(np.sqrt(4 / 3)) and r.r2 == pytest.approx(-1.0)


def test_split_refuses_future_features_and_empty_splits(spark):
    with pytest.raises(ValueError, match="dynasty_value"):
        check_no_leakage(["ppr_pts_prev1", "dynasty_value"])
    df = spark.createDataFrame([("a", 2019), ("b", 2021), ("c", 2023)], "player_id string, season int")
    with pytest.raises(ValueError, match="validation"):
        require_nonempty(assign_split(df, SplitSeasons(2021, 2022, 2023)))


@pytest.fixture(scope="module")
def run_arrays(spark, sf001):
    run = modelling.modelling_run(spark, sf001)
    ready, _ = modelling.model_ready_table(spark, sf001)
    split = assign_split(ready, run.seasons)
    vec = run.preprocessor.transform(split).select("player_id", "season", "split", "dynasty_value", "features")
    rows = vec.collect()

    def arrays(name):
        part = [r for r in rows if r.split == name]
        x = np.array([r.features.toArray() for r in part])
        y = np.array([r.dynasty_value for r in part])
        keys = [(r.player_id, r.season) for r in part]
        return x, y, keys

    return run, arrays("train"), arrays("validation")


def _predictions(spark, sf001, job):
    return {(r.player_id, r.season): r.predicted for r in job(spark, sf001).where("split = 'validation'").collect()}


def test_linear_fit_is_the_least_squares_projection(spark, sf001, run_arrays):
    _, (x, y, _), (xv, _, keys) = run_arrays
    design = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    want = np.column_stack([np.ones(len(xv)), xv]) @ coef
    got = _predictions(spark, sf001, modelling.fit_linear)
    scale = float(np.std(y))
    assert max(abs(got[k] - w) for k, w in zip(keys, want)) < 1e-3 * scale


def test_ridge_fit_matches_closed_form(spark, sf001, run_arrays):
    _, (x, y, _), (xv, _, keys) = run_arrays
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    b = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
    want = ym + (xv - xm) @ b
    got = _predictions(spark, sf001, modelling.fit_ridge)
    assert max(abs(got[k] - w) for k, w in zip(keys, want)) < 1e-3 * float(np.std(y))


def test_leaderboard_has_one_winner_with_lowest_mae(spark, sf001):
    board = modelling.select_best_model(spark, sf001).orderBy("candidate_order").collect()
    assert [r.model for r in board] == ["naive_baseline", "linear_regression", "ridge", "random_forest",
                                        "gradient_boosting", "xgboost"]
    best = [r for r in board if r.is_best]
    assert len(best) == 1
    lowest = min(r.mae for r in board)
    assert best[0].mae == lowest
    assert best[0].candidate_order == min(r.candidate_order for r in board if r.mae == lowest)
    assert all((r.test_mae is None) != r.is_best for r in board)


def test_ranked_predictions_are_the_winner_on_test(spark, sf001):
    ranked = modelling.rank_predictions(spark, sf001)
    winner = [r.model for r in modelling.select_best_model(spark, sf001).collect() if r.is_best][0]
    preds = modelling.modelling_run(spark, sf001).predictions.where(
        (F.col("model") == winner) & (F.col("split") == "test"))
    assert ranked.count() == preds.count()
    ranks = sorted(r.predicted_rank for r in ranked.collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_boosted_trees_beat_the_training_mean(spark, sf001, run_arrays):
    _, (_, y, _), (_, actual, keys) = run_arrays
    for job in (modelling.fit_boosted_trees, modelling.fit_penalised_trees):
        got = _predictions(spark, sf001, job)
        assert set(got) == set(keys)
        assert np.mean([abs(got[k] - a) for k, a in zip(keys, actual)]) < np.abs(actual - y.mean()).mean()
