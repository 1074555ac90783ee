"""Random forests for regression, all trees grown level by level together.

Features are cut into bins as in ``panelcast.ml.boosting``. Tasks add up the labels and rows of
each (tree, node, feature, bin), the sums of a node meet in one task, and only its split
reaches the driver. A forest therefore takes one job for each level, however many trees it has.

A tree sees each row as often as a draw with replacement would give it: a Poisson number with mean 1. That
number comes from a hash of the row's columns, so a forest does not depend on how its rows
are spread over tasks. Every feature is considered at each split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.ml.boosting import (
    PenalisedBoostingModel,
    Tree,
    best_splits,
    bin_cuts,
    binned,
    label_steps,
    labelled,
    node_sums,
    paired,
)

BINS = 32
#: Training rows that one task works on, once every core has some.
ROWS_PER_TASK = 380_000
#: Fewer rows than this are not worth a task of their own.
LEAST_ROWS = 10_000
#: Draws of a row for one tree that are told apart; more are as good as impossible.
MOST_DRAWS = 12
#: Upper ends, on the scale of 64-bit hashes, of the shares of rows drawn 0, 1, 2, ... times.
DRAW_LIMITS = np.array([min(int(2.0 ** 64 * sum(exp(-1) / factorial(i) for i in range(n + 1))), 2 ** 64 - 1)
                        for n in range(MOST_DRAWS)], np.uint64)


def draws(rows: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often ``tree`` draws each row, given by its 64-bit hash."""
    mixed = rows ^ np.uint64(((seed << 20) + tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    count = np.zeros(len(rows))
    for limit in DRAW_LIMITS[:-1]:
        over = mixed > limit
        if not over.any():
            break
        count += over
    return count


@dataclass(frozen=True)
class Sample:
    """A task's training rows: one bin per feature and row, whole steps of the label, and a hash of each row."""

    bins: np.ndarray
    steps: np.ndarray
    hashes: np.ndarray


def histograms(samples: Iterable[Sample], trees: list[Tree], seed: int) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """(label steps, rows) by feature and bin, for each (tree, node) of the trees' next level that has rows."""
    samples = [(s, paired(s.bins, BINS)) for s in samples]
    for number, tree in enumerate(trees if samples else []):
        nodes, sums = len(tree.feature) + 1, 0
        for sample, pairs in samples:
            drawn = draws(sample.hashes, number, seed)
            sums = sums + node_sums(pairs, len(sample.bins), BINS, tree.nodes(sample.bins), nodes, drawn * sample.steps, drawn)
        for node in np.flatnonzero(sums[:, 1, 0].any(axis=1)).tolist():
            yield (number, node), sums[node]


def _chosen(parts: Iterator[tuple[tuple[int, int], np.ndarray]]) -> Iterator[tuple[tuple[int, int], tuple]]:
    """The best split of each node, from all its sums."""
    whole: dict = {}
    for key, part in parts:
        if key in whole:
            whole[key] += part
        else:
            whole[key] = part.copy()
    for key, sums in whole.items():
        feature, cut, values, gain = best_splits(sums[:, None], 0.0)
        yield key, (int(feature[0]), int(cut[0]), values.tolist(), float(gain[0]))


class HistogramForest(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, DefaultParamsReadable,
                      DefaultParamsWritable):
    """The mean of ``trees`` regression trees, each grown on rows drawn with replacement."""

    trees = Param(Params._dummy(), "trees", "number of trees", typeConverter=TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "levels of splits in a tree", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", trees=200, depth=8, seed=42):
        super().__init__()
        self._setDefault(trees=200, depth=8, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> HistogramForestModel:
        count, depth, seed = self.getOrDefault(self.trees), self.getOrDefault(self.depth), self.getSeed()
        rows, known = labelled(dataset, self.getFeaturesCol(), self.getLabelCol())
        model = HistogramForestModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol())
        model._set(start=known["mean"] or 0.0, depth=depth, importances=[0.0] * (known["width"] or 0))
        if not known["n"] or not known["width"]:
            return model
        mean, low, high = known["mean"], known["low"], known["high"]
        step = max(high - low, 1e-300) / label_steps(2 * known["n"])
        cuts = bin_cuts(rows, known["width"], BINS)

        def sample(part):
            for bins, labels, hashes in binned(part, cuts):
                yield Sample(bins, np.round((labels - mean) / step), hashes)

        context = dataset.sparkSession.sparkContext
        tasks = max(-(-known["n"] // ROWS_PER_TASK), min(context.defaultParallelism, -(-known["n"] // LEAST_ROWS)))
        samples = rows.repartition(tasks).rdd.mapPartitions(sample).persist(StorageLevel.MEMORY_AND_DISK)
        trees = [Tree(*(np.zeros(0, np.int64),) * 2, np.zeros(1))] * count
        gains = np.zeros((count, known["width"]))
        for level in range(depth):
            nodes = 1 << level
            sums = samples.mapPartitions(lambda part, t=trees: histograms(part, t, seed))
            groups = min(count * nodes, max(tasks, context.defaultParallelism) * 4)
            # one split for each node reaches the driver
            splits = dict(sums.partitionBy(groups, lambda key, n=nodes: key[0] * n + key[1]).mapPartitions(_chosen).collect())
            grown = []
            for number, tree in enumerate(trees):
                found = [splits.get((number, node), (0, BINS - 1, [0.0, 0.0], 0.0)) for node in range(nodes)]
                for feature, _, _, gain in found:
                    gains[number, feature] += gain
                grown.append(Tree(np.append(tree.feature, [f[0] for f in found]), np.append(tree.bin, [f[1] for f in found]),
                                  np.concatenate([f[2] for f in found])))
            trees = grown
        samples.unpersist()

        totals = gains.sum(axis=1, keepdims=True)
        shares = np.divide(gains, totals, out=np.zeros_like(gains), where=totals > 0).sum(axis=0)
        leaves = [np.clip(t.leaf * step, low - mean, high - mean) / count for t in trees]
        model.set_trees([Tree(t.feature, t.bin, leaf) for t, leaf in zip(trees, leaves)], cuts, BINS)
        return model._set(importances=(shares / max(shares.sum(), 1e-300)).tolist())


class HistogramForestModel(PenalisedBoostingModel):
    """The fitted trees, each leaf holding its share of the forest's mean."""

    importances = Param(Params._dummy(), "importances", "share of each feature in what all splits explain",
                        typeConverter=TypeConverters.toListFloat)

    @property
    def featureImportances(self) -> DenseVector:
        """Shares by feature, averaged over the trees; they add up to 1 if any tree is split."""
        return Vectors.dense(self.getOrDefault(self.importances))
