"""Forecasts judged on every past season, and a board that sets a three-season forecast against the market."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.ml.backtest import walk_forward
from panelcast.ml.preprocess import MedianImputeScaler
from panelcast.ml.training import candidate_estimator
from panelcast.operators.features import derive_panel_features, last_period_of
from panelcast.plans.modelling import model_ready_table
from panelcast.plans.panel import CLEAN_PANEL_TABLE, landed_seasons
from panelcast.spec import FEATURE_COLUMNS, UNRANKED_SEARCH_RANK

#: Seasons after the present one whose points make up a player's value on the board.
BOARD_YEARS = 3


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the baseline, one ridge model and one per position, on every season that has a past to learn from."""
    ready, _ = model_ready_table(spark, data_dir)
    return walk_forward(ready, FEATURE_COLUMNS, "dynasty_value", "ppr_pts_prev1")


def points_ahead(rows: DataFrame, seasonal: DataFrame, years: int = BOARD_YEARS) -> DataFrame:
    """Add ``points_ahead``: points over the next ``years`` seasons. Seasons not played count as 0."""
    earlier = F.explode(F.array(*[F.col("season") - k for k in range(1, years + 1)]))
    sums = seasonal.select("player_id", earlier.alias("season"), "fantasy_points_ppr").groupBy("player_id", "season").agg(
        F.sum("fantasy_points_ppr").alias("_ahead"))
    return rows.join(sums, ["player_id", "season"], "left").withColumn("points_ahead", F.coalesce("_ahead", F.lit(0.0))).drop("_ahead")


def value_board(panel: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Points that each player of the last season should score over the next three, against the directory's ranking.

    ``panel`` is the clean panel. Only rows whose three following seasons are over train the model. Ranks run within a
    position over the players that the market ranks; a ``rank_gap`` above 0 means that it undervalues the player.
    """
    last = last_period_of(panel)
    rows = points_ahead(derive_panel_features(panel, last).where(F.col("age_at_season").isNotNull()), seasonal)
    train = rows.where(F.col("season") <= last - BOARD_YEARS)
    scaler = MedianImputeScaler(inputCols=[c for c in FEATURE_COLUMNS if c in rows.columns], outputCol="features")
    model = Pipeline(stages=[scaler, candidate_estimator("ridge", "points_ahead", train)]).fit(train)
    now = model.transform(rows.where(F.col("season") == last)).withColumnRenamed("prediction", "predicted_points")

    ranked = F.col("search_rank").isNotNull() & (F.col("search_rank") != UNRANKED_SEARCH_RANK)
    place = lambda order: F.when(ranked, F.row_number().over(Window.partitionBy("position", ranked).orderBy(order, "player_id")))
    board = now.select("player_id", "full_name", "position", "predicted_points", place(F.desc("predicted_points")).alias(
        "model_rank"), place(F.col("search_rank")).alias("market_rank"))
    return board.withColumn("rank_gap", F.col("market_rank") - F.col("model_rank"))


def dynasty_value_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value board of the current players."""
    _, store = model_ready_table(spark, data_dir)
    return value_board(store.read_table(CLEAN_PANEL_TABLE), landed_seasons(spark, data_dir))
