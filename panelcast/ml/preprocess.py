"""Median imputation and standardisation fitted on training rows only.

Spark's ``Imputer`` returns an element rather than the interpolated median and
its ``StandardScaler`` uses the sample deviation, so this Estimator computes
the statistics with SQL aggregates: exact medians per feature (a
distributed rank for large inputs), then one pass for the means and
population deviations. The fitted model is a saveable pipeline stage.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.quantiles import exact_percentiles


class _FittedParams(Params):
    keptCols = Param(Params._dummy(), "keptCols", "features kept after imputation",
                     typeConverter=TypeConverters.toListString)
    medians = Param(Params._dummy(), "medians", "training medians of kept features",
                    typeConverter=TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "training means after imputation",
                  typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations",
                 typeConverter=TypeConverters.toListFloat)


class MedianImputeScaler(Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fill nulls with the training median, then centre and scale by the training mean and
    population deviation (a constant feature is only centred). Features with no
    training value are dropped."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianImputeScalerModel:
        cols = self.getInputCols()
        cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                          for c in cols])
        long = dataset.select(F.inline(cells))
        # one row per feature reaches the driver
        found = {r["feature"]: r["q0"] for r in exact_percentiles(long, ["feature"], "value", (0.5,)).collect()}
        kept = [c for c in cols if found.get(c) is not None]
        medians = [float(found[c]) for c in kept]
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(kept, medians)]
        aggs = [F.avg(f).alias(f"m{i}") for i, f in enumerate(filled)]
        aggs += [F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(filled)]
        stats = dataset.agg(*aggs).first() if kept else None
        means = [float(stats[f"m{i}"]) for i in range(len(kept))]
        stds = [float(stats[f"s{i}"]) for i in range(len(kept))]
        model = MedianImputeScalerModel(inputCols=cols, outputCol=self.getOutputCol())
        model._set(keptCols=kept, medians=medians, means=means, stds=stds)
        return model


class MedianImputeScalerModel(Model, HasInputCols, HasOutputCol, _FittedParams,
                              DefaultParamsReadable, DefaultParamsWritable):
    """Applies the fitted fill values, means and scales; output is a dense vector column."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features", keptCols=[], medians=[], means=[], stds=[])
        self._set(**self._input_kwargs)

    def scales(self) -> list[float]:
        return [s if s != 0 else 1.0 for s in self.getOrDefault(self.stds)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = self.getOrDefault(self.keptCols)
        values = [
            (F.coalesce(F.col(c).cast("double"), F.lit(m)) - F.lit(mu)) / F.lit(s)
            for c, m, mu, s in zip(kept, self.getOrDefault(self.medians),
                                   self.getOrDefault(self.means), self.scales())
        ]
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array(*values)))


class NaiveLagBaseline(Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predict last season's value (null as 0); without that column, the training label mean."""

    inputCol = Param(Params._dummy(), "inputCol", "previous-period value column",
                     typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol="ppr_pts_prev1", labelCol="dynasty_value", outputCol="prediction"):
        super().__init__()
        self._setDefault(inputCol="ppr_pts_prev1", labelCol="dynasty_value", outputCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NaiveLagModel:
        col = self.getOrDefault(self.inputCol)
        model = NaiveLagModel(inputCol=col, outputCol=self.getOutputCol())
        if col not in dataset.columns:
            mean = dataset.agg(F.avg(self.getOrDefault(self.labelCol))).first()[0]
            model._set(fallback=float(mean) if mean is not None else 0.0, useFallback=True)
        return model


class NaiveLagModel(Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    inputCol = Param(Params._dummy(), "inputCol", "previous-period value column",
                     typeConverter=TypeConverters.toString)
    fallback = Param(Params._dummy(), "fallback", "constant prediction", typeConverter=TypeConverters.toFloat)
    useFallback = Param(Params._dummy(), "useFallback", "predict the constant",
                        typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol="ppr_pts_prev1", outputCol="prediction"):
        super().__init__()
        self._setDefault(inputCol="ppr_pts_prev1", outputCol="prediction", fallback=0.0, useFallback=False)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.inputCol)
        if self.getOrDefault(self.useFallback) or col not in dataset.columns:
            pred = F.lit(self.getOrDefault(self.fallback))
        else:
            pred = F.coalesce(F.col(col).cast("double"), F.lit(0.0))
        return dataset.withColumn(self.getOutputCol(), pred)
