"""Exact interpolated percentiles per group that never hold a large group in one task.

Equal values of a group are counted first, so a very common value is one row. Then:

1. sort the counted values by (group, value) with range partitioning, checkpointed so
   later passes see the same partitions;
2. add up the counts per (partition, group), one small row each, and turn the sums into
   each partition's starting rank per group;
3. add running counts within (partition, group), which gives the ranks that each value takes;
4. keep the values at the two ranks beside each percentile and interpolate.

A hot group simply spans many range partitions, so no task ever holds more
than one partition's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.session import ensure_checkpoint_dir


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null keys match each other (a null position is its own group)."""
    renamed = right.select(*[F.col(f"`{c}`").alias(f"_k_{c}") if c in keys else F.col(f"`{c}`")
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]) \
        if keys else F.lit(True)
    return left.join(renamed, cond).drop(*[f"_k_{k}" for k in keys])


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str | Column, probs: Sequence[float]) -> DataFrame:
    """Per group: ``n`` non-null values and ``q0..qk``, the interpolated percentiles at position p·(n-1).

    Groups with no non-null value are absent. Nulls in group columns form their own group.
    """
    groups = list(groups)
    v = F.col(f"`{value}`") if isinstance(value, str) else value
    counted = (df.select(*[F.col(f"`{g}`") for g in groups], v.cast("double").alias("_v"))
               .where(F.col("_v").isNotNull()).groupBy(*groups, "_v").agg(F.count("*").alias("_c")))
    ensure_checkpoint_dir(df.sparkSession)
    order = [*[F.col(g).asc_nulls_first() for g in groups], F.col("_v").asc()]
    ranged = counted.repartitionByRange(*order).checkpoint().select("*", F.spark_partition_id().alias("_part"))

    whole, parts = Window.partitionBy(*groups), ranged.groupBy("_part", *groups).agg(F.sum("_c").alias("_c"))
    starts = parts.select("_part", *groups, F.sum("_c").over(whole).alias("n"),
                          (F.sum("_c").over(whole.orderBy("_part")) - F.col("_c")).alias("_start"))
    running = F.sum("_c").over(Window.partitionBy("_part", *groups).orderBy("_v"))
    ranked = _null_safe_join(ranged.withColumn("_running", running), starts, ["_part", *groups])
    end = F.col("_start") + F.col("_running")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < end) & (rank >= end - F.col("_c")), F.col("_v")))

    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    picked = ranked.groupBy(*groups, "n").agg(
        *[value_at(F.floor(at)).alias(f"_low{i}") for i, at in enumerate(places)],
        *[value_at(F.ceil(at)).alias(f"_high{i}") for i, at in enumerate(places)])
    return picked.select(*groups, "n", *[
        (F.col(f"_low{i}") + (at - F.floor(at)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(f"q{i}")
        for i, at in enumerate(places)])
