"""Leaderboards, per-group top-k and full rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "board_rank",
          where: Column | None = None) -> DataFrame:
    """The first ``k`` rows under a total ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps k rows), so only
    k rows per task are shuffled; the rank is numbered over those k rows.
    """
    if where is not None:
        df = df.where(where)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    rank_col: str) -> DataFrame:
    """The first ``k`` rows of each non-null group with a 1-based rank inside the group.

    A ranking filter over a window lets Spark cut each group to k rows on the
    map side before the shuffle, so a very large group is not moved whole.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.where(F.col(group).isNotNull()).withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= F.lit(k))


def full_rank(df: DataFrame, order: Sequence[Column], rank_col: str, partitions: int | None = None) -> DataFrame:
    """Number every row 1..n under a total ``order`` without moving all rows to one task.

    Rows are range-partitioned and sorted by the order, numbered inside each
    partition, and shifted by the row counts of the earlier partitions (one
    count per partition reaches the driver). The partitioned, sorted rows are
    checkpointed to the shared folder so both passes see the same partitions.
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    sorted_rows = (df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                   .withColumn("_part", F.spark_partition_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = {r["_part"]: r["count"] for r in sorted_rows.groupBy("_part").count().collect()}
    offsets, running = [], 0
    for part in sorted(counts):
        offsets.append((part, running))
        running += counts[part]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = sorted_rows.withColumn("_local", local)
    # one row per partition: a size bound known before the join
    joined = numbered.join(F.broadcast(offset_df), "_part")
    return joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_offset", "_local")
