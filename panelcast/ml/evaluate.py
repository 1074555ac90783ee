"""Regression metrics as one aggregate per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metric_columns(actual: str = "actual", predicted: str = "predicted") -> list:
    """n, MAE, RMSE and R^2 over rows where both values are present (caller filters)."""
    e = F.col(predicted) - F.col(actual)
    sst = F.regr_syy(F.col(actual), F.col(predicted))
    return [
        F.count("*").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.sum(e * e) / sst).alias("r2"),
    ]


def complete_pairs(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return pred.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())


def regression_metrics(pred: DataFrame, group: Sequence[str] = ("model", "split"),
                       actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """MAE, RMSE and R^2 per group over complete (actual, predicted) pairs."""
    return complete_pairs(pred, actual, predicted).groupBy(*group).agg(*metric_columns(actual, predicted))


def segment_metrics(pred: DataFrame, flag: str = "is_rookie", actual: str = "actual_dynasty_value",
                    predicted: str = "predicted_dynasty_value") -> DataFrame:
    """Metrics for rookies, veterans and overall (one ``rollup`` pass); empty segments are omitted."""
    seg = F.when(F.col(flag) == 1, "rookie").when(F.col(flag) == 0, "veteran")
    pairs = complete_pairs(pred, actual, predicted).withColumn("_seg", seg)
    rolled = pairs.rollup("_seg").agg(F.grouping("_seg").alias("_g"), *metric_columns(actual, predicted))
    out = rolled.where((F.col("_g") == 1) | F.col("_seg").isNotNull())
    return out.select(F.when(F.col("_g") == 1, "overall").otherwise(F.col("_seg")).alias("segment"),
                      "n", "mae", "rmse", "r2")
