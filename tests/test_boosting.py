"""Boosted trees against an exhaustive search for the best splits in plain numpy."""

import pickle
import tracemalloc

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from panelcast.ml import boosting
from panelcast.session import new_run_dir


def _tree(x, r, depth, penalty, rate):
    """Predictions of one tree, from trying every value of every feature as a split."""
    value = np.full(len(r), rate * r.sum() / (len(r) + penalty))
    if depth == 0:
        return value
    worth = lambda part: part.sum() ** 2 / (len(part) + penalty)
    best = (1e-9 * max(worth(r), 1), None)
    for feature in range(x.shape[1]):
        for cut in np.unique(x[:, feature])[:-1]:
            left = x[:, feature] <= cut
            gain = worth(r[left]) + worth(r[~left]) - worth(r)
            if gain > best[0] * (1 + 1e-9):
                best = (gain, left)
    if best[1] is None:
        return value
    for side in (best[1], ~best[1]):
        value[side] = _tree(x[side], r[side], depth - 1, penalty, rate)
    return value


def _frame(spark, x, y):
    rows = [(i, Vectors.dense(a), None if b is None else float(b)) for i, (a, b) in enumerate(zip(x.tolist(), y))]
    return spark.createDataFrame(rows, ["id", "features", "label"])


@pytest.mark.parametrize("penalty", [0.0, 1.0])
def test_matches_exhaustive_search(spark, monkeypatch, penalty):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 70)  # several tasks
    rng = np.random.default_rng(4)
    x = rng.integers(0, 20, (300, 5)).astype(float)
    y = x[:, 0] * 3 + (x[:, 1] > 10) * x[:, 2] + rng.normal(size=300)
    frame = _frame(spark, x, y)
    model = boosting.PenalisedBoosting(rounds=12, depth=3, rate=0.3, penalty=penalty).fit(frame)
    got = np.array([r.prediction for r in model.transform(frame).orderBy("id").collect()])
    expected = np.full(300, y.mean())
    for _ in range(12):
        expected += _tree(x, y - expected, 3, penalty, 0.3)
    assert np.abs(got - expected).max() < 1e-4

    path = new_run_dir(spark, "test-boosting")
    PipelineModel([model]).save(path)
    again = PipelineModel.load(path).transform(frame).orderBy("id").collect()
    assert [r.prediction for r in again] == got.tolist()


def test_constant_labels_and_missing_rows(spark):
    x = np.ones((4, 2))
    flat = boosting.PenalisedBoosting(rounds=2, depth=2).fit(_frame(spark, x, [5, 5, None, 5]))
    assert {r.prediction for r in flat.transform(_frame(spark, x, [0] * 4)).collect()} == {5.0}
    none = boosting.PenalisedBoosting(rounds=2, depth=2).fit(_frame(spark, x, [1] * 4).limit(0))
    assert {r.prediction for r in none.transform(_frame(spark, x, [1] * 4)).collect()} == {0.0}


def test_only_the_chosen_splits_reach_the_driver(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 70)  # several tasks
    sizes, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: sizes.append(len(pickle.dumps(found := collect(rdd)))) or found)
    x = np.random.default_rng(5).normal(size=(300, 20))
    boosting.PenalisedBoosting(rounds=2, depth=2).fit(_frame(spark, x, x[:, 0]))
    # the sums of one node alone take 20 features x 64 bins x 2 numbers
    assert sizes and max(sizes) < 2000


def test_histograms_take_one_feature_at_a_time():
    rng = np.random.default_rng(6)
    rows = boosting.Rows(rng.integers(0, 64, (40, 20_000)).astype(np.uint8), rng.normal(size=(1, 20_000)))
    tracemalloc.start()
    (key, sums), = rows.histograms([], [boosting.Tree(np.zeros(0, int), np.zeros(0, int), np.zeros(1))], 1e-6)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert key == (0, 0) and (sums[1].sum(axis=(0, 2)) == 20_000).all()
    # one number for each row and feature would take 6.4 MB
    assert peak < 2_000_000


def test_trees_do_not_depend_on_how_often_residuals_are_kept(spark, monkeypatch):
    rows = [(Vectors.dense([float(i % 17), float(i % 5)]), float(i * i % 23)) for i in range(300)]
    data = spark.createDataFrame(rows, ["features", "label"])

    def leaves(updates):
        monkeypatch.setattr(boosting, "ROUNDS_PER_UPDATE", updates)
        model = boosting.PenalisedBoosting(rounds=60, depth=1, rate=0.1).fit(data)
        return model.getOrDefault(model.leaves)

    assert leaves(1) == leaves(10)
