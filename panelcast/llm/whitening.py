"""Whitening of embeddings along the principal components of their covariance.

Entries become whole steps of 1/64 first, so the sums over all vectors are exact and do not
depend on how the rows are spread. Tasks add up products of small matrices; the driver gets
sums whose number depends only on the length of the vectors.

The eigenvectors start as those of the covariance in single precision. Ogita and Aishima's
iterations then correct them by matrix products in extended precision, which roughly
doubles the right digits each time. Such a correction divides by the distance between two
eigenvalues, so it can't tell apart those that lie close together. For each such cluster,
the covariance is shifted by the cluster's mean, cut down to its vectors and solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table

#: Steps to which the entries are rounded down, for each 1.0.
STEPS = 64
#: Entries further from 0, in steps, count as this many.
FARTHEST = 1 << 31
COMPONENTS = 32
ROUNDS = 12


# -- eigenvectors, on the driver --------------------------------------------------------
def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of ascending values that lie within ``gap`` of the next one, in groups of two or more."""
    groups = np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > gap) + 1)
    return [g for g in groups if len(g) > 1]


def refine_eigenvectors(matrix: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in extended precision."""
    size, high = len(matrix), np.longdouble
    scale = np.abs(matrix).max(initial=0) or high(1)
    matrix = matrix.astype(high) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(high)
    norm = lambda m: np.linalg.norm(m.astype(np.float64), 2)
    least = float(np.finfo(high).eps) * size * norm(matrix)
    for _ in range(rounds):
        lacking = np.eye(size, dtype=high) - vectors.T @ vectors
        inner = vectors.T @ matrix @ vectors
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(lacking))
        gap = max(2 * (norm(inner - np.diag(values)) + norm(matrix) * norm(lacking)), least)
        apart = values[None, :] - values[:, None]
        far = np.abs(apart) > gap
        change = np.where(far, (inner + values[None, :] * lacking) / np.where(far, apart, 1), lacking / 2)
        vectors = vectors + vectors @ change
        order = np.argsort(values)
        vectors, values = vectors[:, order], values[order]
        for group in _clusters(values, gap):
            basis = vectors[:, group]
            middle = values[group].mean()
            inside = basis.T @ (matrix @ basis - middle * basis)
            reach = np.abs(inside).max() or high(1)
            vectors[:, group] = basis @ np.linalg.eigh((inside / reach).astype(np.float64))[1].astype(high)
        if np.abs(change).max() < least:
            break
    for _ in range(2):  # what the sub-solves in double precision left
        vectors = vectors + vectors @ (np.eye(size, dtype=high) - vectors.T @ vectors) / 2
    values = (vectors * (matrix @ vectors)).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


# -- vectors as arrays, inside tasks ----------------------------------------------------
def whole_steps(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``width`` finite entries, and those entries in whole steps."""
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == width)
    entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    usable = np.isfinite(entries).all(axis=1)
    return rows[usable], np.clip(np.floor(entries[usable] * STEPS), -FARTHEST, FARTHEST).astype(np.int64)


def _deviations(steps: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Sum of (count * x - sums) ** 2 for each row, exact; null if it is too large for a long."""
    about = np.square(steps.astype(float) * count - sums.astype(float)).sum(1)
    safe = about < 2.0 ** 62
    out = np.zeros(len(steps), np.int64)
    out[safe] = np.square(steps[safe] * count - sums).sum(1)
    for i in np.flatnonzero(~safe):
        exact = sum((int(x) * count - int(s)) ** 2 for x, s in zip(steps[i], sums))
        safe[i], out[i] = exact < 1 << 63, exact if exact < 1 << 63 else 0
    return pa.array(out, mask=~safe)


def _cells(matrix: np.ndarray) -> pa.RecordBatch:
    i, j = np.triu_indices(len(matrix))
    return pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(
        matrix[i, j].astype(float))], ["i", "j", "value"])


def _symmetric(cells: DataFrame, width: int) -> np.ndarray:
    """The sum of all tasks' matrices."""
    found = cells.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()  # one row for each entry
    out = np.zeros((width, width), np.longdouble)
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["value"]
    return out


# -- jobs -------------------------------------------------------------------------------
@dataclass(frozen=True)
class Whitening:
    """``(x - mean) @ basis`` whitens a vector of whole steps; ``explained`` is each component's share of the variance."""

    count: int
    sums: np.ndarray
    basis: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and entry sums of the usable vectors that have the most common length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            for width in set(pc.list_value_length(column).drop_null().to_pylist()) - {0}:
                rows, steps = whole_steps(column, width)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(width, width, np.int32)), pa.array(np.arange(width, dtype=np.int32)),
                    pa.array(np.full(width, len(rows), np.int64)), pa.array(steps.sum(0))], ["width", "i", "n", "total"])

    sums = vectors.mapInArrow(add, "width int, i int, n long, total long").groupBy("width", "i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    best = sums.groupBy("width").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("i", "total"))).alias(
        "totals")).where("n > 0").orderBy(F.desc("n"), F.desc("width")).head()
    return (best["n"], np.array([t["total"] for t in best["totals"]])) if best else (0, np.zeros(0, np.int64))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all usable rows of ``vectors``, a table with one column of arrays."""
    count, sums = _totals(vectors)
    width = len(sums)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    middle = np.round(sums / count).astype(np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = (whole_steps(batch.column(0), width)[1] - middle).astype(float)
            total += centred.T @ centred
        yield _cells(total)

    rest = (sums - middle * count).astype(np.longdouble) / count  # what rounding the mean left
    covariance = _symmetric(vectors.mapInArrow(products, "i int, j int, value double"), width) / count - np.outer(rest, rest)
    variances, basis = refine_eigenvectors(covariance)
    trace = np.trace(covariance)
    real = variances > np.finfo(float).eps * width * max(variances.max(), 0)
    scales = np.where(real, 1 / np.sqrt(np.where(real, variances, 1)), np.nan)[:components]
    shares = variances[:components] / trace if trace > 0 else np.zeros(min(components, width))
    return Whitening(count, sums, (basis[:, :components] * scales).astype(float), np.maximum(shares, 0).astype(float))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity: the largest difference of an entry."""
    spread = model.basis[:, np.isfinite(model.basis).all(0)]
    width, size = spread.shape
    if not size:
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            whitened = (whole_steps(batch.column(0), width)[1] - model.mean) @ spread
            total += whitened.T @ whitened
        yield _cells(total)

    covariance = _symmetric(vectors.mapInArrow(products, "i int, j int, value double"), size) / model.count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(table: DataFrame, model: Whitening, id_col: str, vector_col: str) -> DataFrame:
    """(id, deviation, whitened) of each usable row; the id keeps its name, and other columns are not read.

    A row is left out if its vector is null, holds a null or an entry that is not finite, or
    doesn't have the fitted length, which is the most common one. ``whitened`` has a value for
    each component, NaN where a component has no variance. ``deviation`` is the squared distance from
    the mean in steps, times the squared number of vectors. Repeated rows give repeated results.
    """
    rows = table.select(id_col, vector_col)
    kind = rows.schema[0].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, steps = whole_steps(batch.column(1), len(model.sums))
            values = (steps - model.mean) @ model.basis
            ends = np.arange(len(kept) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(kept)), _deviations(steps, model.count, model.sums),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], [id_col, "deviation", "whitened"])

    if not model.count:
        rows = rows.limit(0)
    return rows.mapInArrow(project, f"`{id_col}` {kind}, deviation long, whitened array<double>")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the leading components, a row for each, with figures that show how good the fit is."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = table.select("embedding")
    model = fit_whitening(vectors)
    error = identity_error(vectors, model)
    rows = whiten(table, model, "vec_id", "embedding").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", F.when(
        ~F.isnan("value"), F.col("value")).alias("whitened"), F.get(shares, F.col("at")).alias("explained"), F.lit(
        error).alias("identity_error"))
