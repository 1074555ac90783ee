"""Reports over modelling runs: leaderboard comparisons, run summaries, feature ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.functions import pearson


def compare_runs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per model present in both leaderboards: new minus old MAE and R^2, ordered by the old MAE."""
    o = old.select("model", F.col("mae").alias("mae_old"), F.col("r2").alias("r2_old"))
    n = new.select("model", F.col("mae").alias("mae_new"), F.col("r2").alias("r2_new"))
    return (o.join(n, "model", "inner")
            .select("model", "mae_old", "mae_new", (F.col("mae_new") - F.col("mae_old")).alias("mae_delta"),
                    "r2_old", "r2_new", (F.col("r2_new") - F.col("r2_old")).alias("r2_delta"))
            .orderBy("mae_old", "model"))


def run_summary(spark: SparkSession, runs: Sequence[tuple[str, object]]) -> DataFrame:
    """One row per run: rows, rookies, features, best model and MAE, change and verdict.

    ``runs`` is an ordered list of (name, ModelRun); each run contributes one
    row of statistics (its best leaderboard row), so this stays tiny.
    """
    rows = []
    for order, (name, run) in enumerate(runs, start=1):
        best = run.leaderboard.where("is_best").select("model", "mae").first()
        rows.append((order, name, run.rows, run.rookies, len(run.features), best["model"], float(best["mae"])))
    df = spark.createDataFrame(rows, "run_order int, run_name string, rows bigint, rookies bigint, "
                                     "features int, best_model string, best_mae double")
    change = F.col("best_mae") - F.lag("best_mae").over(Window.orderBy("run_order"))
    return df.withColumn("mae_change", change).withColumn(
        "verdict", F.when(F.col("mae_change").isNull(), None)
        .when(F.col("mae_change") < 0, "IMPROVED").otherwise("DEGRADED"))


def new_feature_ranks(old: DataFrame, new: DataFrame, added: Sequence[str]) -> DataFrame:
    """Importance and overall rank of added features in the new run, beside their old importance."""
    n = new.select("feature", F.col("importance").alias("importance_new"),
                   F.col("importance_rank").cast("int").alias("rank_new"))
    o = old.select("feature", F.col("importance").alias("importance_old"))
    return (n.where(F.col("feature").isin(list(added))).join(o, "feature", "left")
            .select("feature", "importance_new", "rank_new", "importance_old").orderBy("rank_new"))


def correlation_by_group(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per non-null group: complete pairs and their Pearson correlation."""
    pairs = df.where(F.col(group).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.groupBy(group).agg(F.count("*").alias("n"), pearson(F.col(x), F.col(y)).alias("r"))
