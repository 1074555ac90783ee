"""Fit every candidate on the training split, pick the best on validation, score and rank test rows."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.ml.boosting import PenalisedBoosting
from panelcast.ml.evaluate import regression_metrics, segment_metrics
from panelcast.ml.forest import HistogramForest
from panelcast.ml.preprocess import MedianImputeScaler, NaiveLagBaseline
from panelcast.ml.split import (
    SplitSeasons,
    assign_split,
    check_no_leakage,
    derive_seasons,
    require_nonempty,
)
from panelcast.operators.rank import full_rank
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources.store import TableStore
from panelcast.spec import CANDIDATE_ORDER, FEATURE_COLUMNS

LOG = logging.getLogger(__name__)

RIDGE_ALPHA = 1.0
FOREST_TREES, FOREST_DEPTH = 200, 8
BOOST_ROUNDS, BOOST_DEPTH, BOOST_RATE = 200, 4, 0.05
BOOST_PENALTIES = {"gradient_boosting": 0.0, "xgboost": 1.0}
SEED = 42

RANKED_COLUMNS = ("player_id", "full_name", "position", "season", "is_rookie", "actual_dynasty_value",
                  "predicted_dynasty_value", "error", "predicted_rank")


def candidate_estimator(name: str, label: str, train: DataFrame | None = None) -> Estimator:
    """The estimator behind each candidate name.

    Ridge: Spark minimises (1/2n)·SSE + (regParam/2)·|b|^2 on a label it scales
    by its deviation, so ``regParam = alpha · stddev_pop(label) / n`` gives
    SSE + alpha·|b|^2 exactly.
    """
    if name == "naive_baseline":
        return NaiveLagBaseline(inputCol="ppr_pts_prev1", labelCol=label, outputCol="prediction")
    if name == "linear_regression":
        return LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                                regParam=0.0, standardization=False)
    if name == "ridge":
        stats = train.agg(F.stddev_pop(label).alias("sd"), F.count("*").alias("n")).first()
        reg = RIDGE_ALPHA * float(stats["sd"] or 0.0) / max(int(stats["n"]), 1)
        return LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                                regParam=reg, elasticNetParam=0.0, standardization=False)
    if name == "random_forest":
        return HistogramForest(featuresCol="features", labelCol=label, trees=FOREST_TREES, depth=FOREST_DEPTH, seed=SEED)
    raise ValueError(f"unknown candidate {name}")


def fit_boosted(train: DataFrame, label: str, names: Sequence[str]) -> dict:
    """The boosted candidates of ``names``. They differ in the penalty on their leaves only and share their passes."""
    boosting = PenalisedBoosting(featuresCol="features", labelCol=label, rounds=BOOST_ROUNDS, depth=BOOST_DEPTH,
                                 rate=BOOST_RATE)
    return dict(zip(names, boosting.fit_penalties(train, [BOOST_PENALTIES[n] for n in names]))) if names else {}


@dataclass
class ModelRun:
    """Outputs of one modelling run; the DataFrames read from stored tables."""

    store: TableStore
    features: list[str]
    seasons: SplitSeasons
    split_counts: dict
    leaderboard: DataFrame
    predictions: DataFrame
    ranked: DataFrame
    segments: DataFrame
    importances: DataFrame
    winner: str
    model_path: str
    rows: int = 0
    rookies: int = 0
    fitted: dict = field(default_factory=dict)
    preprocessor: object = None


def importance_table(spark: SparkSession, names: Sequence[str], importances) -> DataFrame:
    """(feature, importance, importance_rank) from a fitted forest's importance vector."""
    values = importances.toArray().tolist()
    rows = sorted(zip(names, values), key=lambda kv: (-kv[1], kv[0]))
    data = [(n, float(v), i + 1) for i, (n, v) in enumerate(rows)]
    return spark.createDataFrame(data, "feature string, importance double, importance_rank int")


def train_and_rank(ready: DataFrame, store: TableStore, features: Sequence[str] = FEATURE_COLUMNS,
                   label: str = "dynasty_value", seasons: SplitSeasons | None = None,
                   candidates: Sequence[str] = CANDIDATE_ORDER, prefix: str = "",
                   parallelism: int = 1) -> ModelRun:
    """The modelling job.

    Splits by season, fits imputation and scaling once on training rows, fits
    every candidate, writes all validation/test predictions, picks the lowest
    validation MAE (ties to the earlier candidate), scores the winner on test
    without refitting, ranks the test rows and saves the winning pipeline.
    """
    spark = ready.sparkSession
    ensure_checkpoint_dir(spark)
    present = [c for c in features if c in ready.columns]
    check_no_leakage(present)
    labelled = ready.where(F.col(label).isNotNull())
    seasons = seasons or derive_seasons(labelled)
    split_df = assign_split(labelled, seasons)
    counts = require_nonempty(split_df)

    prep = MedianImputeScaler(inputCols=present, outputCol="features").fit(split_df.where("split = 'train'"))
    kept = prep.getOrDefault(prep.keptCols)
    ids = [c for c in ("player_id", "season", "split") if c in split_df.columns]
    vectors = prep.transform(split_df).select(
        *ids, F.col(label).cast("double").alias(label),
        *([F.col("ppr_pts_prev1")] if "ppr_pts_prev1" in split_df.columns else []), "features",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    train = vectors.where("split = 'train'")
    scored = vectors.where("split != 'train'")

    # Candidates are independent jobs and ``parallelism`` > 1 fits them from a
    # thread pool (as CrossValidator's ``parallelism`` does). The tree fits are
    # bound by the driver's scheduling of many small jobs, and running them
    # side by side measured slower than one after the other, hence the default 1.
    boosted = [name for name in candidates if name in BOOST_PENALTIES]
    estimators = {name: candidate_estimator(name, label, train) for name in candidates if name not in boosted}

    def timed_fit(name: str, est: Estimator):
        start = time.monotonic()
        model = est.fit(train)
        LOG.info("fitted %s in %.1f s", name, time.monotonic() - start)
        return model

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(candidates)))) as pool:
        futures = {name: pool.submit(timed_fit, name, est) for name, est in estimators.items()}
        fitted = {name: future.result() for name, future in futures.items()}
    fitted |= fit_boosted(train, label, boosted)
    parts = []
    for name in candidates:
        model = fitted[name]
        parts.append(model.transform(scored).select(
            F.lit(name).alias("model"), *ids, F.col(label).alias("actual"),
            F.col("prediction").cast("double").alias("predicted")))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    store.write_table(preds, prefix + "predictions", "replace")
    preds = store.read_table(prefix + "predictions")
    vectors.unpersist()

    order_df = spark.createDataFrame([(n, i + 1) for i, n in enumerate(candidates)],
                                     "model string, candidate_order int")
    val = regression_metrics(preds.where("split = 'validation'"), ["model"])
    board = order_df.join(val, "model", "left")
    # at most one row per candidate reaches the driver
    ranking = board.orderBy(F.col("mae").asc_nulls_last(), "candidate_order").select("model").collect()
    winner = ranking[0]["model"]
    test = regression_metrics(preds.where((F.col("split") == "test") & (F.col("model") == winner)), ["model"])
    leaderboard = board.join(
        test.select("model", F.col("mae").alias("test_mae"), F.col("rmse").alias("test_rmse"),
                    F.col("r2").alias("test_r2")), "model", "left",
    ).select("model", "candidate_order", "mae", "rmse", "r2",
             (F.col("model") == F.lit(winner)).alias("is_best"), "test_mae", "test_rmse", "test_r2")
    store.write_table(leaderboard, prefix + "leaderboard", "replace")

    model_path = store.path(prefix + "winning_model")
    PipelineModel(stages=[prep, fitted[winner]]).write().overwrite().save(model_path)

    winner_test = preds.where((F.col("split") == "test") & (F.col("model") == winner))
    info = split_df.where("split = 'test'").select(
        "player_id", "season", *[c for c in ("full_name", "position", "is_rookie") if c in split_df.columns])
    test_rows = winner_test.join(info, ["player_id", "season"]).select(
        "player_id", "full_name", "position", "season", "is_rookie",
        F.col("actual").alias("actual_dynasty_value"), F.col("predicted").alias("predicted_dynasty_value"),
        (F.col("predicted") - F.col("actual")).alias("error"))
    ranked = full_rank(test_rows, [F.col("predicted_dynasty_value").desc_nulls_last(), F.col("player_id")],
                       "predicted_rank").select(*RANKED_COLUMNS)
    store.write_table(ranked, prefix + "ranked_predictions", "replace")
    ranked = store.read_table(prefix + "ranked_predictions", list(RANKED_COLUMNS))
    segments = segment_metrics(ranked)
    store.write_table(segments, prefix + "segment_metrics", "replace")

    if "random_forest" in fitted:
        forest = fitted["random_forest"]
    else:
        forest = candidate_estimator("random_forest", label).fit(prep.transform(split_df.where("split = 'train'")))
    importances = importance_table(spark, kept, forest.featureImportances)

    totals = labelled.agg(F.count("*").alias("rows"),
                          F.count_if(F.col("is_rookie") == 1).alias("rookies")
                          if "is_rookie" in labelled.columns else F.lit(0).alias("rookies")).first()
    return ModelRun(store=store, features=present, seasons=seasons, split_counts=counts,
                    leaderboard=store.read_table(prefix + "leaderboard"), predictions=preds,
                    ranked=ranked, segments=store.read_table(prefix + "segment_metrics"),
                    importances=importances, winner=winner, model_path=model_path,
                    rows=int(totals["rows"]), rookies=int(totals["rookies"]), fitted=fitted,
                    preprocessor=prep)


def score_with_saved_model(model_path: str, rows: DataFrame, season: int) -> DataFrame:
    """Score rows of one season with a saved winning pipeline and rank them by prediction."""
    model = PipelineModel.load(model_path)
    season_rows = rows.where(F.col("season") == F.lit(int(season)))
    scored = model.transform(season_rows).select(
        "player_id", "full_name", "position", "season",
        F.col("prediction").cast("double").alias("predicted_dynasty_value"))
    return full_rank(scored, [F.col("predicted_dynasty_value").desc_nulls_last(), F.col("player_id")],
                     "predicted_rank")
