"""Boosted regression trees with penalised leaves, grown from histograms of residual sums.

Each feature is cut into at most 64 bins at its training quantiles. For every level of a
tree, tasks add up the residuals and rows of each (node, feature, bin); only these sums
meet, so the cost of a round does not depend on where the rows are. The task that has all sums
of a node chooses its split, and only that reaches the driver. A leaf's value is its
residual sum divided by its rows plus the penalty. With a penalty of 0 these are plain
gradient-boosted trees for squared error.

Models that differ in their penalty only grow side by side, so they share every pass.

Residuals are rounded to whole steps before they are added. Their sums are then exact, and the
trees do not depend on the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_BINS = 64
QUANTILE_ERROR = 0.001
#: Training rows that one task works on.
ROWS_PER_TASK = 90_000
#: Rows that are added up at once, at most.
MOST_ROWS = 100_000
#: Levels of a tree on which rows are compared with every split.
FEW_LEVELS = 7
#: Tasks whose sums one task adds up; starting a task takes longer than adding up a few sums.
TASKS_PER_SUM = 16
#: Rounds after which the tasks' residuals are brought up to date and kept.
ROUNDS_PER_UPDATE = 4


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, level by level: rows whose bin of ``feature`` is at most ``bin`` go left.

    A node that is not split sends all its rows left (feature 0, the last bin).
    """

    feature: np.ndarray
    bin: np.ndarray
    leaf: np.ndarray

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node of each row (columns of ``bins``) below the levels grown so far."""
        levels = (len(self.feature) + 1).bit_length() - 1
        node = np.zeros(bins.shape[1], np.min_scalar_type((1 << levels) - 1))
        rows = np.arange(bins.shape[1]) if levels > FEW_LEVELS else None
        for level in range(levels):
            first = (1 << level) - 1
            if level < FEW_LEVELS:  # comparing all rows with each split beats looking up the split of each row
                right = np.zeros(len(node), bool)
                for number in range(1 << level):
                    right |= (bins[self.feature[first + number]] > int(self.bin[first + number])) & (node == number)
            else:
                at = node + np.int64(first)
                right = bins[self.feature[at], rows] > self.bin[at]
            node = 2 * node + right
        return node


def paired(bins: np.ndarray, size: int) -> np.ndarray:
    """One number for the bins of every two features; a last odd one stands alone."""
    pairs = np.multiply(bins[::2], size, dtype=np.uint16)
    pairs[:len(bins) // 2] += bins[1::2]
    return pairs


def node_sums(pairs: np.ndarray, features: int, size: int, node: np.ndarray, nodes: int, steps: np.ndarray,
              count: np.ndarray | float = 1.0) -> np.ndarray:
    """(node, steps or rows, feature, bin): sums over at most ``MOST_ROWS`` rows.

    Every two features are added up together, as are steps and rows: a row adds its steps plus a number so large that
    no sum of steps reaches half of it. All of this stays exact.
    """
    large = 2.0 ** 36
    weights, first = steps + large * count, node.astype(np.int64) * (size * size)
    sums, cell = np.empty((nodes, 2 * len(pairs), size)), np.empty_like(first)
    for number, pair in enumerate(pairs):
        both = np.bincount(np.add(first, pair, out=cell), weights, nodes * size * size).reshape(nodes, size, size)
        both.sum(axis=2, out=sums[:, 2 * number])
        both.sum(axis=1, out=sums[:, 2 * number + 1])
    sums = sums[:, :features]
    rows = np.rint(sums / large)
    return np.stack((sums - rows * large, rows), axis=1)


def label_steps(rows: int) -> int:
    """Steps in the range of labels, so fine that sums over a part of ``rows`` rows stay exact."""
    return 1 << min(24, 35 - min(rows, MOST_ROWS).bit_length())


@dataclass(frozen=True)
class Rows:
    """A task's training rows: one bin per feature and row, and a row of residuals for each model."""

    bins: np.ndarray
    residuals: np.ndarray

    def after(self, rounds: list[list[Tree]]) -> Rows:
        """The same rows once the trees of some more rounds, one for each model, are added."""
        residuals = self.residuals.copy()
        for trees in rounds:
            for residual, tree in zip(residuals, trees):
                residual -= tree.leaf[tree.nodes(self.bins)]
        return replace(self, residuals=residuals)

    def histograms(self, rounds: list[list[Tree]], trees: list[Tree],
                   step: float) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        """(sums of whole residual steps, rows) by feature and bin, for each (model, node) of the trees' next level."""
        pairs = paired(self.bins, MAX_BINS)
        for model, (residual, tree) in enumerate(zip(self.after(rounds).residuals, trees)):
            sums = node_sums(pairs, len(self.bins), MAX_BINS, tree.nodes(self.bins), len(tree.feature) + 1,
                             np.round(residual / step))
            for node, part in enumerate(sums):
                yield (model, node), part[:, None]


def best_splits(histogram: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(feature, bin, values, gain) for each node: its best split, the left and right leaf values that follow, and its worth.

    The best split raises the sum of (residual sum)^2 / (rows + penalty) over both sides
    most. Equal ones go to the first feature and bin. Without any gain the node stays whole.
    """
    left = histogram.cumsum(axis=3)
    whole = left[:, :, :1, -1:]
    right = whole - left
    worth = lambda part: np.where(part[1] > 0, part[0] ** 2 / np.maximum(part[1] + penalty, 1), 0)
    gain = np.where((left[1] > 0) & (right[1] > 0), worth(left) + worth(right) - worth(whole), 0)
    flat, bins = gain.reshape(len(gain), -1), histogram.shape[3]
    best = np.where(flat.max(1) > 1e-9 * np.maximum(worth(whole)[:, 0, 0], 1), flat.argmax(1), bins - 1)
    feature, cut = np.divmod(best, bins)
    node = np.arange(len(best))
    sides = np.stack([part[:, node, feature, cut] for part in (left, right)])
    return feature, cut, (sides[:, 0] / np.maximum(sides[:, 1] + penalty, 1)).T.ravel(), flat[node, best]


def labelled(dataset: DataFrame, features: str, label: str) -> tuple[DataFrame, Row]:
    """(x, y, hash) of the rows with a label, and their number, width, and mean and range of labels."""
    y = F.col(label).cast("double")
    rows = dataset.where(y.isNotNull()).select(vector_to_array(features).alias("x"), y.alias("y"),
                                               F.xxhash64(*dataset.columns).alias("hash"))
    return rows, rows.agg(F.count("*").alias("n"), F.avg("y").alias("mean"), F.max(F.size("x")).alias("width"),
                          F.min("y").alias("low"), F.max("y").alias("high")).first()


def bin_cuts(rows: DataFrame, width: int, bins: int) -> list[np.ndarray]:
    """The upper ends of each feature's bins but the last, at its quantiles."""
    columns = [f"x{i}" for i in range(width)]
    quantiles = rows.select(*[F.col("x")[i].alias(c) for i, c in enumerate(columns)]).approxQuantile(
        columns, [i / bins for i in range(1, bins)], QUANTILE_ERROR)
    return [np.unique(q) for q in quantiles]


def binned(part: Iterable[Row], cuts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bins, labels, hashes) of a task's rows, ``MOST_ROWS`` at a time; ``bins`` has a row for each feature."""
    part = iter(part)
    while some := list(islice(part, MOST_ROWS)):
        values = np.array([r[0] for r in some], float).reshape(len(some), len(cuts)).T
        yield (np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values)]).astype(np.uint8),
               np.array([r[1] for r in some], float), np.array([r[2] for r in some], np.int64).view(np.uint64))


class _Settings(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    rounds = Param(Params._dummy(), "rounds", "number of trees", typeConverter=TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "levels of splits in a tree", typeConverter=TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "share of each tree that is added", typeConverter=TypeConverters.toFloat)
    penalty = Param(Params._dummy(), "penalty", "rows added to each leaf when its mean is taken",
                    typeConverter=TypeConverters.toFloat)


class PenalisedBoosting(Estimator, _Settings, DefaultParamsReadable, DefaultParamsWritable):
    """Predictions start from the label's training mean; each round adds ``rate`` times one tree for the residuals."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", rounds=200, depth=4,
                 rate=0.05, penalty=1.0):
        super().__init__()
        self._setDefault(rounds=200, depth=4, rate=0.05, penalty=1.0)
        self._set(**self._input_kwargs)

    def _blocks(self, rows: DataFrame, cuts: list[np.ndarray], mean: float, count: int, models: int) -> RDD:
        def block(part):
            for bins, labels, _ in binned(part, cuts):
                yield Rows(bins, np.tile(labels - mean, (models, 1)))

        return rows.repartition(-(-count // ROWS_PER_TASK)).rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK)

    def _fit(self, dataset: DataFrame) -> PenalisedBoostingModel:
        return self.fit_penalties(dataset, [self.getOrDefault(self.penalty)])[0]

    def fit_penalties(self, dataset: DataFrame, penalties: list[float]) -> list[PenalisedBoostingModel]:
        """A model for each penalty, all other settings being equal."""
        depth, rate = self.getOrDefault(self.depth), self.getOrDefault(self.rate)
        rows, known = labelled(dataset, self.getFeaturesCol(), self.getLabelCol())
        models = [PenalisedBoostingModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol())
                  for _ in penalties]
        for model in models:
            model._set(start=known["mean"] or 0.0, depth=depth)
        if not known["n"] or not known["width"]:
            return models
        step = max(known["high"] - known["low"], 1e-300) / label_steps(known["n"])
        cuts = bin_cuts(rows, known["width"], MAX_BINS)

        blocks, rounds, recent = self._blocks(rows, cuts, known["mean"], known["n"], len(penalties)), [], []
        tasks = blocks.getNumPartitions()
        for _ in range(self.getOrDefault(self.rounds)):
            trees = [Tree(*(np.zeros(0, np.int64),) * 2, np.zeros(1))] * len(penalties)
            for level in range(depth):
                sums = blocks.flatMap(lambda b, t=trees, r=tuple(recent): b.histograms(r, t, step))
                if tasks > 1:
                    sums = sums.reduceByKey(np.add, min(len(penalties) << level, 2 + tasks // TASKS_PER_SUM))
                # one split for each node reaches the driver
                splits = dict(sums.map(lambda s: (s[0], best_splits(s[1], penalties[s[0][0]])[:3])).collect())
                for i, tree in enumerate(trees):
                    feature, cut, values = map(np.concatenate, zip(*[splits[i, node] for node in range(1 << level)]))
                    trees = [*trees[:i], Tree(np.append(tree.feature, feature), np.append(tree.bin, cut), values * step * rate),
                             *trees[i + 1:]]
            rounds.append(trees)
            recent.append(trees)
            if len(recent) == ROUNDS_PER_UPDATE:
                older = blocks
                blocks = older.map(lambda b, r=tuple(recent): b.after(r)).persist(StorageLevel.MEMORY_AND_DISK)
                blocks.count()
                older.unpersist()
                recent = []
        blocks.unpersist()

        for model, trees in zip(models, zip(*rounds)):
            model.set_trees(trees, cuts, MAX_BINS)
        return models


class PenalisedBoostingModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """The fitted trees, one after another: splits level by level, and leaf values from left to right."""

    start = Param(Params._dummy(), "start", "prediction before the first tree", typeConverter=TypeConverters.toFloat)
    depth = Param(Params._dummy(), "depth", "levels of splits in a tree", typeConverter=TypeConverters.toInt)
    splitFeatures = Param(Params._dummy(), "splitFeatures", "feature of each split", typeConverter=TypeConverters.toListInt)
    thresholds = Param(Params._dummy(), "thresholds", "largest value that goes left", typeConverter=TypeConverters.toListFloat)
    leaves = Param(Params._dummy(), "leaves", "value that each leaf adds", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction"):
        super().__init__()
        self._setDefault(start=0.0, depth=4, splitFeatures=[], thresholds=[], leaves=[])
        self._set(**self._input_kwargs)

    def set_trees(self, trees: Sequence[Tree], cuts: list[np.ndarray], bins: int) -> None:
        """Keep ``trees``, with their splits as values of the features instead of bins."""
        limits = [np.append(c, [np.inf] * (bins - len(c))) for c in cuts]
        splits = [(f, b) for t in trees for f, b in zip(t.feature.tolist(), t.bin.tolist())]
        self._set(splitFeatures=[f for f, _ in splits], thresholds=[float(limits[f][b]) for f, b in splits],
                  leaves=np.concatenate([t.leaf for t in trees]).tolist())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        depth, start = self.getOrDefault(self.depth), self.getOrDefault(self.start)
        features = np.array(self.getOrDefault(self.splitFeatures), np.int64).reshape(-1, (1 << depth) - 1)
        thresholds = np.array(self.getOrDefault(self.thresholds)).reshape(features.shape)
        leaves = np.array(self.getOrDefault(self.leaves)).reshape(-1, 1 << depth)

        @F.pandas_udf("double")
        def predict(vectors: pd.Series) -> pd.Series:
            out = np.full(len(vectors), start)
            if len(vectors) and len(features):
                values = np.stack(vectors.to_numpy())
                rows = np.arange(len(values))
                for feature, threshold, leaf in zip(features, thresholds, leaves):
                    node = np.zeros(len(values), np.int64)
                    for level in range(depth):
                        at = node + (1 << level) - 1
                        node = 2 * node + (values[rows, feature[at]] > threshold[at])
                    out += leaf[node]
            return pd.Series(out)

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol())))
