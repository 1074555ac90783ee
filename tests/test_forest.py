"""The random forest: its splits on the rows drawn for a tree, and how many jobs it takes."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from panelcast.ml import forest
from panelcast.session import new_run_dir


def _data(spark, n=400):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 10, (n, 5)).astype(float)
    y = x[:, 3] * 5 + (x[:, 1] > 4) * x[:, 2] + rng.normal(size=n)
    rows = [(i, Vectors.dense(a), float(b)) for i, (a, b) in enumerate(zip(x.tolist(), y))]
    return x, y, spark.createDataFrame(rows, ["id", "features", "label"])


def _best_leaves(x, y, depth):
    """The mean label of each row's leaf, from trying every split."""
    value, best = np.full(len(y), y.mean()), (1e-9 * len(y), None)
    for feature in range(x.shape[1] if depth else 0):
        for cut in np.unique(x[:, feature])[:-1]:
            left = x[:, feature] <= cut
            gain = sum(y[s].sum() ** 2 / s.sum() for s in (left, ~left)) - y.sum() ** 2 / len(y)
            if gain > best[0] * (1 + 1e-9):
                best = (gain, left)
    if best[1] is not None:
        for side in (best[1], ~best[1]):
            value[side] = _best_leaves(x[side], y[side], depth - 1)
    return value


def test_a_tree_is_the_best_one_for_the_rows_it_draws(spark):
    x, y, frame = _data(spark)
    hashes = np.array([r.h for r in frame.orderBy("id").select(F.xxhash64(*frame.columns).alias("h")).collect()], np.int64)
    drawn = forest.draws(hashes.view(np.uint64), 0, 42).astype(int)
    assert 0.8 < drawn.mean() < 1.2 and drawn.max() > 1
    model = forest.HistogramForest(trees=1, depth=3).fit(frame)
    got = np.array([r.prediction for r in model.transform(frame).orderBy("id").collect()])
    expected = _best_leaves(np.repeat(x, drawn, 0), np.repeat(y, drawn), 3)
    assert np.abs(np.repeat(got, drawn) - expected).max() < 1e-4


def test_one_job_for_each_level_whatever_the_tasks(spark, monkeypatch):
    _, y, frame = _data(spark)
    jobs, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: jobs.append(1) or collect(rdd))
    model = forest.HistogramForest(trees=20, depth=4).fit(frame)
    assert len(jobs) == 4
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 50)
    monkeypatch.setattr("panelcast.ml.boosting.MOST_ROWS", 30)
    again = forest.HistogramForest(trees=20, depth=4).fit(frame.repartition(3))
    assert again.getOrDefault(again.leaves) == pytest.approx(model.getOrDefault(model.leaves), abs=1e-5)

    assert model.featureImportances.toArray().argmax() == 3 and sum(model.featureImportances) == pytest.approx(1)
    path = new_run_dir(spark, "test-forest")
    PipelineModel([model]).save(path)
    got = [r.prediction for r in PipelineModel.load(path).transform(frame).collect()]
    assert min(y) <= min(got) and max(got) <= max(y)


def test_equal_labels(spark):
    frame = spark.createDataFrame([(i, Vectors.dense([i % 3]), 0.5) for i in range(9)], ["id", "features", "label"])
    model = forest.HistogramForest(trees=7, depth=2).fit(frame)
    assert {r.prediction for r in model.transform(frame).collect()} == {0.5}
