"""Profiling and data-quality checks, each a single aggregate pass over the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, NumericType

from panelcast.functions import pearson
from panelcast.operators.quantiles import exact_percentiles


def _missing(c: str, dtype) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _rows_of(pairs: list[tuple[str, Column]], value_type: str, name_col: str, value_col: str,
             df: DataFrame) -> DataFrame:
    """Evaluate named aggregates in one pass and return them as (name, value) rows."""
    agg = df.agg(*[expr.cast(value_type).alias(f"v{i}") for i, (_, expr) in enumerate(pairs)])
    structs = [F.struct(F.lit(n).alias(name_col), F.col(f"v{i}").alias(value_col))
               for i, (n, _) in enumerate(pairs)]
    return agg.select(F.inline(F.array(*structs)))


def null_rates(df: DataFrame, columns: Sequence[str] | None = None, top: int | None = None) -> DataFrame:
    """Null (or NaN) count and share per column, highest share first."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(_missing(f.name, f.dataType)).alias(f"n{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"))
               for i, f in enumerate(fields)]
    rows = agg.select("_rows", F.inline(F.array(*structs)))
    out = rows.select("column_name", "null_count",
                      F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double")).alias("null_rate"))
    out = out.orderBy(F.col("null_rate").desc_nulls_last(), "column_name")
    if top is not None:
        out = out.where(F.col("null_rate") > 0).limit(top)
    return out


def coverage_report(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Join hit rate: non-null (non-NaN) count and share of each expected column, and whether it exists."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in expected if c in types]
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(~_missing(c, types[c])).alias(f"n{i}") for i, c in enumerate(present)])
    idx = {c: i for i, c in enumerate(present)}
    structs = []
    for c in expected:
        if c in idx:
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                                    F.col(f"n{idx[c]}").cast("bigint").alias("non_null")))
        else:
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                                    F.lit(None).cast("bigint").alias("non_null")))
    rows = agg.select("_rows", F.inline(F.array(*structs)))
    return rows.select("column_name", "present", "non_null",
                       F.try_divide(F.col("non_null").cast("double"), F.col("_rows").cast("double")).alias("coverage"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (IntegerType, LongType, DoubleType))]


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One (column_name, value) row per input row and column, values as double."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
                      for c in cols])
    return df.select(F.inline(cells))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles, max and sum per numeric column.

    The table is unpivoted to (column, value) rows and grouped by column, so
    each column is summarised by its own task after a map-side partial
    aggregate. Quartiles are exact ``percentile`` (interpolated at p·(n-1)),
    unlike ``summary()``.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, count bigint, mean double, std double, min double, q25 double, "
                "q50 double, q75 double, max double, total double")
    x = F.col("value")
    long = _long_values(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.sum(x).alias("total"))
    quartiles = exact_percentiles(long, ["column_name"], "value", (0.25, 0.5, 0.75)).drop("n")
    listed = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _order int")
    out = listed.join(stats, "column_name", "left").join(quartiles, "column_name", "left").orderBy("_order")
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max", "total")


def value_counts(df: DataFrame, column: str, by_value: bool = False) -> DataFrame:
    """Rows per non-null value, by count (descending) or by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(column) if by_value else counts.orderBy(F.col("count").desc(), column)


def grouped_histogram(df: DataFrame, group: str, value: str, bins: int,
                      groups: Sequence[str] | None = None) -> DataFrame:
    """Equal-width histogram per group between the group's min and max (last bin closed).

    One aggregate gives each group's bounds, median and size; it is joined back
    (one row per group) to bin the values, and every bin 1..bins is listed,
    empty ones with count 0. A constant group puts everything in bin 1.
    """
    rows = df.where(F.col(value).isNotNull())
    if groups is not None:
        rows = rows.where(F.col(group).isin(list(groups)))
    medians = exact_percentiles(rows, [group], value, (0.5,)).select(group, F.col("q0").alias("group_median"))
    stats = rows.groupBy(group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                                    F.count("*").alias("group_size")).join(medians, group)
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = rows.join(stats.select(group, "lo", "hi", "width"), group).select(
        group, F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col(value) - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins))
        ).alias("bin"))
    counts = binned.groupBy(group, "bin").agg(F.count("*").alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    flat = F.col("hi") == F.col("lo")
    out = grid.join(counts, [group, "bin"], "left").select(
        group, F.col("bin").cast("int").alias("bin"),
        F.when(flat, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        F.when(flat, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "group_median", F.col("group_size").cast("bigint").alias("group_size"))
    return out


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson matrix as (a, b, n, r) rows, diagonal included.

    Each row is expanded to one (a, b, x, y) row per unordered pair, then
    grouped by pair: one small aggregate per pair instead of one very wide
    aggregate, and partial aggregation keeps the shuffle to one row per pair
    and partition. The upper triangle is mirrored, so r(a, b) = r(b, a).
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                               F.col(f"`{cols[i]}`").cast("double").alias("x"),
                               F.col(f"`{cols[j]}`").cast("double").alias("y")) for i, j in pairs])
    long = df.select(F.inline(cells)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("i", "j").agg(F.count("*").alias("n"), pearson(F.col("x"), F.col("y")).alias("r"))
    grid = df.sparkSession.createDataFrame(
        [(a, b, min(a, b), max(a, b), cols[a], cols[b]) for a in range(len(cols)) for b in range(len(cols))],
        "ai int, bi int, i int, j int, a string, b string")
    out = grid.join(stats, ["i", "j"], "left")
    r = F.when(F.col("i") == F.col("j"), F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r"))
    return out.orderBy("ai", "bi").select("a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                                          r.alias("r"))


def check_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Evaluate data-quality rules in one aggregate: (rule, violations, passed).

    Each rule is an aggregate expression counting offending rows.
    """
    out = _rows_of(list(rules), "bigint", "rule", "violations", df)
    return out.withColumn("passed", F.col("violations") == 0)


def violations(condition: Column) -> Column:
    """Rows where ``condition`` holds (null counts as not violating)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))
