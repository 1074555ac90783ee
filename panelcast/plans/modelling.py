"""Modelling stage jobs and the reports built on a modelling run.

A run (split, preprocessing, six candidates, selection, ranking, saved
model) is trained once per session and state of the feeds, and its stored outputs
serve every report below, instead of retraining per report. When a feed's files
change, the next report trains anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.ml import reports
from panelcast.ml.split import assign_split, check_no_leakage, derive_seasons, require_nonempty
from panelcast.ml.training import ModelRun, train_and_rank
from panelcast.ml.training import score_with_saved_model as _score
from panelcast.operators.rank import top_k, top_k_per_group
from panelcast.plans.panel import build_model_ready
from panelcast.session import new_run_dir
from panelcast.sources.feeds import feeds_version
from panelcast.sources.store import TableStore
from panelcast.spec import ADDED_FEATURES, FEATURE_COLUMNS, FIRST_ITERATION_FEATURES

_RUNS: dict = {}
_READY: dict = {}

PREDICTION_COLUMNS = ("player_id", "season", "split", "actual", "predicted")


def _key(spark: SparkSession, data_dir: str, variant: str):
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), feeds_version(spark, data_dir), variant)


def model_ready_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TableStore]:
    """The stored modelling table of this data folder (built once per session and state of the feeds)."""
    key = _key(spark, data_dir, "ready")
    if key not in _READY:
        store = TableStore(spark, new_run_dir(spark, "modelling"))
        _READY[key] = (build_model_ready(spark, data_dir, store), store)
    return _READY[key]


def modelling_run(spark: SparkSession, data_dir: str, variant: str = "full") -> ModelRun:
    """The trained run: ``full`` (all features, dynasty label) or ``first`` (first iteration:
    base-panel features only, no rookies, next-season points as the label)."""
    key = _key(spark, data_dir, variant)
    if key not in _RUNS:
        ready, store = model_ready_table(spark, data_dir)
        if variant == "full":
            _RUNS[key] = train_and_rank(ready, store, FEATURE_COLUMNS, "dynasty_value", prefix="full_")
        else:
            veterans = ready.where(F.col("is_rookie") == 0)
            _RUNS[key] = train_and_rank(veterans, store, FIRST_ITERATION_FEATURES, "ppr_pts_next",
                                        prefix="first_")
    return _RUNS[key]


# -- split and preprocessing -------------------------------------------------------------
def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test by season (derived from the last labelled season)."""
    ready, _ = model_ready_table(spark, data_dir)
    check_no_leakage([c for c in FEATURE_COLUMNS if c in ready.columns])
    split_df = assign_split(ready, derive_seasons(ready))
    require_nonempty(split_df)
    return split_df.select("player_id", "season", "split")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-split median of every feature; features with no training value are dropped."""
    run = modelling_run(spark, data_dir)
    prep = run.preprocessor
    medians = dict(zip(prep.getOrDefault(prep.keptCols), prep.getOrDefault(prep.medians)))
    rows = [(f, i + 1, medians.get(f), f in medians) for i, f in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "feature string, feature_order int, median double, kept boolean")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean, population deviation and scale of every kept feature."""
    prep = modelling_run(spark, data_dir).preprocessor
    rows = list(zip(prep.getOrDefault(prep.keptCols), prep.getOrDefault(prep.means),
                    prep.getOrDefault(prep.stds), prep.scales()))
    return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


# -- candidates ----------------------------------------------------------------------------
def _candidate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    preds = modelling_run(spark, data_dir).predictions
    return preds.where(F.col("model") == name).select(*PREDICTION_COLUMNS)


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last season's points (null as 0) as the prediction for validation and test rows."""
    return _candidate(spark, data_dir, "naive_baseline")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions on standardised features."""
    return _candidate(spark, data_dir, "linear_regression")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 1.0 on the summed squared error) predictions."""
    return _candidate(spark, data_dir, "ridge")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (200 trees, depth 8, seed 42, all features per split) predictions."""
    return _candidate(spark, data_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (200 rounds, depth 4, rate 0.05, seed 42) predictions."""
    return _candidate(spark, data_dir, "gradient_boosting")


def fit_penalised_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of boosted trees with the same settings whose leaves are drawn towards 0."""
    return _candidate(spark, data_dir, "xgboost")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R^2 per deterministic candidate and split."""
    from panelcast.ml.evaluate import regression_metrics as metrics
    preds = modelling_run(spark, data_dir).predictions
    det = preds.where(F.col("model").isin("naive_baseline", "linear_regression", "ridge"))
    return metrics(det, ["model", "split"]).select("model", "split", "n", "mae", "rmse", "r2")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation leaderboard of all candidates with test metrics for the winner."""
    return modelling_run(spark, data_dir).leaderboard


def rank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner's test-season predictions with actual value, error and 1-based rank."""
    return modelling_run(spark, data_dir).ranked


def train_and_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling job: returns the ranked test predictions of the winning model."""
    return modelling_run(spark, data_dir).ranked


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner's test accuracy for rookies, veterans and overall."""
    return modelling_run(spark, data_dir).segments


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the training-split forest, highest first."""
    return modelling_run(spark, data_dir).importances


def score_with_saved_model(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """Reload the saved winning pipeline and rank the modelling rows of one season (default: test)."""
    run = modelling_run(spark, data_dir)
    ready, _ = model_ready_table(spark, data_dir)
    return _score(run.model_path, ready, run.seasons.test if season is None else season).select(
        "player_id", "full_name", "position", "season", "predicted_dynasty_value", "predicted_rank")


# -- reports on the ranked predictions ------------------------------------------------------
def top_predictions(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The k highest predicted dynasty values of the test season."""
    ranked = modelling_run(spark, data_dir).ranked
    return ranked.where(F.col("predicted_rank") <= k).select(
        "predicted_rank", "player_id", "full_name", "position", "season", "is_rookie",
        "actual_dynasty_value", "predicted_dynasty_value", "error")


def top_per_position(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k predicted players per position, keeping the overall rank."""
    ranked = modelling_run(spark, data_dir).ranked
    top = top_k_per_group(ranked, "position", [F.col("predicted_rank")], k, "position_rank")
    return top.select("position", "position_rank", "predicted_rank", "player_id", "full_name", "season",
                      "predicted_dynasty_value", "actual_dynasty_value")


def top_rookies(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top k predicted rookies of the test season, keeping the overall rank."""
    ranked = modelling_run(spark, data_dir).ranked
    top = top_k(ranked, [F.col("predicted_rank")], k, "rookie_rank", where=F.col("is_rookie") == 1)
    return top.select("rookie_rank", "predicted_rank", "player_id", "full_name", "position", "season",
                      "predicted_dynasty_value", "actual_dynasty_value")


def largest_errors(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k test predictions furthest from the actual value."""
    ranked = modelling_run(spark, data_dir).ranked.withColumn("abs_error", F.abs("error"))
    top = top_k(ranked, [F.col("abs_error").desc(), F.col("player_id")], k, "error_rank",
                where=F.col("error").isNotNull())
    return top.select("error_rank", "player_id", "full_name", "position", "season", "actual_dynasty_value",
                      "predicted_dynasty_value", "error", "abs_error")


def prediction_correlation_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position, correlation of predicted with actual dynasty value on the test season."""
    ranked = modelling_run(spark, data_dir).ranked
    return reports.correlation_by_group(ranked, "position", "predicted_dynasty_value", "actual_dynasty_value")


# -- comparing iterations ------------------------------------------------------------------
def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-iteration leaderboard (old) against the full model's (new), per shared model."""
    old = modelling_run(spark, data_dir, "first").leaderboard
    new = modelling_run(spark, data_dir, "full").leaderboard
    return reports.compare_runs(old, new)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rookies, features and best model of the first iteration and the full model."""
    runs = [("first_iteration", modelling_run(spark, data_dir, "first")),
            ("full_model", modelling_run(spark, data_dir, "full"))]
    return reports.run_summary(spark, runs)


def new_feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the features added after the first iteration rank in the full model's forest."""
    old = modelling_run(spark, data_dir, "first").importances
    new = modelling_run(spark, data_dir, "full").importances
    return reports.new_feature_ranks(old, new, ADDED_FEATURES)


def iteration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side by side, per candidate: first-iteration and full-model validation metrics and winners."""
    first = modelling_run(spark, data_dir, "first").leaderboard
    full = modelling_run(spark, data_dir, "full").leaderboard
    a = first.select("model", "candidate_order", F.col("mae").alias("first_mae"),
                     F.col("rmse").alias("first_rmse"), F.col("r2").alias("first_r2"),
                     F.col("is_best").alias("first_is_best"))
    b = full.select("model", F.col("mae").alias("full_mae"), F.col("rmse").alias("full_rmse"),
                    F.col("r2").alias("full_r2"), F.col("is_best").alias("full_is_best"))
    return (a.join(b, "model", "full").select(
        "model", "candidate_order", "first_mae", "full_mae",
        (F.col("full_mae") - F.col("first_mae")).alias("mae_delta"), "first_rmse", "full_rmse",
        "first_r2", "full_r2", (F.col("full_r2") - F.col("first_r2")).alias("r2_delta"),
        "first_is_best", "full_is_best").orderBy("candidate_order"))
