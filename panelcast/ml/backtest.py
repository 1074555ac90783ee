"""Ridge forecasts of every past season, each fitted on the seasons before it.

All fits come from one pass over the table. The sums that a ridge fit needs are kept for each
season and segment, and those of a training span are added up. Imputation and scaling are
fitted anew for each span: a feature is held as its value (0 where missing) and a flag for
missing, so the sums of the imputed feature follow for any fill value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.ml.evaluate import regression_metrics
from panelcast.operators.quantiles import exact_percentiles

RIDGE_ALPHA = 1.0
#: Seasons between the last training season and the predicted one, as labels look a season ahead.
GAP = 2
#: A feature whose variance is this small a part of its mean square is constant.
CONSTANT = 1e-12
FIT_SCHEMA = "season int, segment string, fill array<double>, weights array<double>, intercept double, train_rows long"


def season_sums(rows: DataFrame, features: Sequence[str], label: str, segment: str) -> dict[tuple, np.ndarray]:
    """Per (season, segment): sums of the products of 1, the label, all features and their missing flags."""
    columns = [F.lit(1.0), F.col(label).cast("double"), *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features],
               *[F.isnull(f).cast("double") for f in features]]
    size = len(columns)
    i, j = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().reshape(-1, size)
            keys = pd.DataFrame({"season": batch.column(0).to_pandas(), "segment": batch.column(1).to_pandas()})
            for (season, group), at in keys.groupby(["season", "segment"], dropna=False).indices.items():
                name = int(season), None if pd.isna(group) else group
                totals[name] = totals.get(name, 0) + values[at].T @ values[at]
        for (season, group), total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([season] * len(i), pa.int32()), pa.array([group] * len(i), pa.string()), pa.array(
                np.arange(len(i), dtype=np.int32)), pa.array(total[i, j])], ["season", "segment", "cell", "value"])

    cells = rows.select(F.col("season").cast("int").alias("season"), F.col(segment).cast("string").alias("segment"), F.array(
        *columns).alias("row")).mapInArrow(
        products, "season int, segment string, cell int, value double")
    found = cells.groupBy("season", "segment", "cell").agg(F.sum("value").alias("value")).toPandas()  # seasons x segments x features^2
    out = {}
    for (season, group), part in found.groupby(["season", "segment"], dropna=False):
        matrix = np.zeros((size, size))
        at = part["cell"].to_numpy()
        matrix[i[at], j[at]] = matrix[j[at], i[at]] = part["value"]
        out[int(season), None if pd.isna(group) else group] = matrix
    return out


def solve_ridge(sums: np.ndarray, fill: np.ndarray, alpha: float = RIDGE_ALPHA) -> tuple[np.ndarray, float]:
    """Weights and intercept for imputed features in their own units; a feature whose ``fill`` is NaN is left out.

    The penalty acts on features scaled to unit deviation, and not on the intercept.
    """
    count, kept = len(fill), np.flatnonzero(~np.isnan(fill))
    imputed = np.zeros((2 + len(kept), len(sums)))
    imputed[[0, 1], [0, 1]] = 1
    at = np.arange(len(kept)) + 2
    imputed[at, kept + 2], imputed[at, kept + 2 + count] = 1, fill[kept]
    sums = imputed @ sums @ imputed.T
    rows, means = sums[0, 0], sums[0] / sums[0, 0]
    centred = sums - rows * np.outer(means, means)
    variance = np.diag(centred)[2:] / rows
    varies = variance > CONSTANT * np.diag(sums)[2:] / rows
    scale = np.sqrt(np.where(varies, variance, 1))
    inside = centred[2:, 2:] / np.outer(scale, scale) * np.outer(varies, varies)
    scaled = np.linalg.solve(inside + alpha * np.eye(len(kept)), centred[2:, 1] / scale * varies)
    weights = np.zeros(count)
    weights[kept] = scaled / scale
    return weights, float(means[1] - weights[kept] @ means[2:])


def _fill_values(rows: DataFrame, tested: Sequence[int], features: Sequence[str], segment: str) -> dict[tuple, np.ndarray]:
    """Medians of the rows that train for each tested season, in each segment and (None) in all together."""
    spans = F.filter(F.array(*map(F.lit, tested)), lambda t: t - GAP >= F.col("season"))
    groups = F.array_distinct(F.array(F.lit(None).cast("string"), F.col(segment).cast("string")))
    cells = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)])
    long = rows.select(F.explode(spans).alias("test"), groups.alias("groups"), cells.alias("cells")).select(
        "test", F.explode("groups").alias("segment"), "cells").select("test", "segment", F.inline("cells"))
    out: dict[tuple, np.ndarray] = {}
    for r in exact_percentiles(long, ["test", "segment", "feature"], "value", (0.5,)).collect():  # one row for each fit and feature
        out.setdefault((r["test"], r["segment"]), np.full(len(features), np.nan))[r["feature"]] = r["q0"]
    return out


def fit_past_seasons(rows: DataFrame, features: Sequence[str], label: str, segment: str = "position") -> DataFrame:
    """One ridge fit for each season that has rows ``GAP`` seasons or more before it, and one for each segment then.

    The fit of all rows together has a null ``segment``; rows without a segment have no fit of their own.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col("season").isNotNull())
    sums = season_sums(rows, features, label, segment)
    seasons = sorted({s for s, _ in sums})
    tested = [t for t in seasons if t - GAP >= seasons[0]]
    fits = []
    fills = _fill_values(rows, tested, features, segment) if tested else {}
    for test in tested:
        past = {key: total for key, total in sums.items() if key[0] <= test - GAP}
        whole = sum(past.values())
        for group in [None, *sorted({g for _, g in past if g is not None})]:
            total = whole if group is None else sum(t for (_, g), t in past.items() if g == group)
            fill = fills.get((test, group), np.full(len(features), np.nan))
            weights, intercept = solve_ridge(total, fill)
            fits.append((test, group, np.nan_to_num(fill).tolist(), weights.tolist(), intercept, int(whole[0, 0])))
    return rows.sparkSession.createDataFrame(fits, FIT_SCHEMA)


def walk_forward(rows: DataFrame, features: Sequence[str], label: str, baseline: str, segment: str = "position") -> DataFrame:
    """Accuracy on every past season of three forecasts made from the seasons before it.

    These are the ``baseline`` column (null as 0), one ridge model, and one ridge model for each segment, where a
    segment without training rows takes the common one. Returns (season, model, train_rows, n, mae, rmse, r2).
    """
    fits = fit_past_seasons(rows, features, label, segment)

    def forecast(fit: str):
        terms = [F.coalesce(F.col(f).cast("double"), F.col(f"{fit}.fill")[i]) * F.col(f"{fit}.weights")[i]
                 for i, f in enumerate(features)]
        return reduce(add, terms, F.col(f"{fit}.intercept"))

    common = fits.where("segment is null").select("season", F.struct("fill", "weights", "intercept", "train_rows").alias("common"))
    own = fits.where("segment is not null").select("season", F.col("segment").alias(segment), F.struct(
        "fill", "weights", "intercept").alias("own"))
    scored = rows.where(F.col(label).isNotNull()).join(common, "season").join(own, ["season", segment], "left")
    models = {"naive_baseline": F.coalesce(F.col(baseline).cast("double"), F.lit(0.0)), "ridge": forecast("common"),
              "ridge_by_position": F.coalesce(forecast("own"), forecast("common"))}
    long = scored.select("season", "common.train_rows", F.col(label).cast("double").alias("actual"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), value.alias("predicted")) for name, value in models.items()])))
    return regression_metrics(long, ["season", "model", "train_rows"]).select(
        "season", "model", "train_rows", "n", "mae", "rmse", "r2")
