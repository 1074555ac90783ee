"""Exploration, profiling, data-quality and identity jobs over the landed and derived tables.

Statistics are Spark aggregates (``percentile_approx``, ``regr_*``,
HyperLogLog) with map-side partial aggregation, and exact medians come from
``exact_percentiles``, which ranks large groups with a distributed sort, so
no group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import pearson, round_half_even, whole_number_text
from panelcast.operators import profile
from panelcast.operators.components import connected_components
from panelcast.operators.features import MODEL_ID_COLUMNS, MODEL_LABEL_COLUMNS, lead
from panelcast.operators.quantiles import exact_percentiles
from panelcast.plans import gathering, landing
from panelcast.plans.modelling import model_ready_table
from panelcast.plans.panel import CLEAN_PANEL_COLUMNS, CLEAN_PANEL_TABLE, ENRICHMENT_COLUMNS, eda_frame
from panelcast.session import new_run_dir
from panelcast.sources.feeds import read_feed
from panelcast.sources.store import TableStore
from panelcast.spec import FEATURE_COLUMNS, SKILL_POSITIONS

# Relative accuracy of percentile_approx: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct counts (2^16 registers, about 48 KB per group).
# Groups of a few players are where one register collision costs most, so the finer setting pays off.
DISTINCT_RSD = 0.005

# The ten season measures of the correlation matrix, in report order.
CORRELATION_MEASURES = (
    "fantasy_points_ppr", "ppr_next", "targets", "receptions", "receiving_yards", "receiving_tds",
    "target_share", "air_yards_share", "wopr", "age_at_season",
)

MODEL_READY_COLUMNS = tuple(dict.fromkeys(MODEL_ID_COLUMNS + MODEL_LABEL_COLUMNS + FEATURE_COLUMNS))


# -- inputs --------------------------------------------------------------------------------
def clean_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean panel behind the session's modelling table; columns of absent feeds are left out."""
    _, store = model_ready_table(spark, data_dir)
    panel = store.read_table(CLEAN_PANEL_TABLE)
    return panel.select(*[c for c in CLEAN_PANEL_COLUMNS if c in panel.columns])


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ready_table(spark, data_dir)[0]


def eda_with_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """EDA frame with ``ppr_next``: the same player's next landed row's points, by season."""
    eda = eda_frame(spark, data_dir)
    return eda.withColumn("ppr_next", lead("fantasy_points_ppr", 1))


def _rounded_age(age: Column) -> Column:
    return round_half_even(age, 0).cast("int")


# -- profiling -----------------------------------------------------------------------------
def null_rates(spark: SparkSession, data_dir: str, top: int | None = None) -> DataFrame:
    """Null or NaN share of every clean-panel column, highest first."""
    return profile.null_rates(clean_panel_table(spark, data_dir), top=top)


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean-panel rows each enrichment join filled, listing absent columns too."""
    return profile.coverage_report(clean_panel_table(spark, data_dir), ENRICHMENT_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, range, quartiles and sum of every numeric modelling column."""
    return profile.describe_columns(modelling_table(spark, data_dir))


def panel_counts_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct players, rookies and veterans per season and position."""
    ready = modelling_table(spark, data_dir)
    return ready.groupBy("season", "position").agg(
        F.count("*").alias("rows"),
        F.count_distinct("player_id").alias("players"),
        F.count_if(F.col("is_rookie") == 1).alias("rookies"),
        F.count_if(F.col("is_rookie") == 0).alias("veterans"),
    ).orderBy("season", F.col("position").asc_nulls_first())


def position_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-panel rows per position, most frequent first."""
    return profile.value_counts(clean_panel_table(spark, data_dir), "position").withColumnRenamed("count", "rows")


def points_histogram_by_position(spark: SparkSession, data_dir: str, bins: int = 30,
                                 value: str = "fantasy_points_ppr") -> DataFrame:
    """Equal-width histogram of season points per skill position, with median and size."""
    eda = eda_frame(spark, data_dir)
    return profile.grouped_histogram(eda, "position", value, bins, SKILL_POSITIONS) \
        .orderBy("position", "bin")


def label_histogram_by_position(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Equal-width histogram of next-season points per position over the modelling table."""
    ready = modelling_table(spark, data_dir)
    return profile.grouped_histogram(ready, "position", "ppr_pts_next", bins, SKILL_POSITIONS) \
        .orderBy("position", "bin")


# -- age curves ----------------------------------------------------------------------------
def _age_rows(spark: SparkSession, data_dir: str, low: int, high: int) -> DataFrame:
    eda = eda_frame(spark, data_dir)
    rows = eda.where(F.col("age_at_season").isNotNull() & F.col("position").isin(list(SKILL_POSITIONS))
                     & F.col("fantasy_points_ppr").isNotNull())
    rows = rows.select("position", _rounded_age(F.col("age_at_season")).alias("age"), "fantasy_points_ppr")
    return rows.where(F.col("age").between(low, high))


def age_curve(spark: SparkSession, data_dir: str, low: int = 21, high: int = 36) -> DataFrame:
    """Exact interpolated median season points per position and rounded age."""
    medians = exact_percentiles(_age_rows(spark, data_dir, low, high), ["position", "age"],
                                "fantasy_points_ppr", (0.5,))
    return medians.select("position", "age", F.col("q0").alias("median_points"), "n").orderBy("position", "age")


def approx_age_curve(spark: SparkSession, data_dir: str, low: int = 21, high: int = 36) -> DataFrame:
    """Age curve with bounded-memory approximate medians (exact counts), for very large panels."""
    return (_age_rows(spark, data_dir, low, high).groupBy("position", "age")
            .agg(F.percentile_approx("fantasy_points_ppr", 0.5, APPROX_ACCURACY).alias("median_points"),
                 F.count("*").alias("n"))
            .select("position", "age", F.col("median_points").cast("double"), "n")
            .orderBy("position", "age"))


def age_cliff(spark: SparkSession, data_dir: str, position: str = "RB", low: int = 21, high: int = 33,
              min_count: int = 5) -> DataFrame:
    """Median points and sample size by rounded age for one position, well-sampled ages only."""
    eda = eda_frame(spark, data_dir)
    rows = eda.where((F.col("position") == position) & F.col("age_at_season").isNotNull())
    rows = rows.select(_rounded_age(F.col("age_at_season")).alias("age"), "fantasy_points_ppr")
    out = exact_percentiles(rows.where(F.col("age").between(low, high)), ["age"], "fantasy_points_ppr", (0.5,))
    return out.where(F.col("n") >= min_count).select("age", F.col("q0").alias("median_points"), "n").orderBy("age")


# -- correlations --------------------------------------------------------------------------
def _per_position_pearson(rows: DataFrame, x: str, y: str, positions: Sequence[str], n_name: str) -> DataFrame:
    stats = rows.where(F.col("position").isin(list(positions))).groupBy("position").agg(
        F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias(n_name),
        pearson(F.col(x).cast("double"), F.col(y).cast("double")).alias("r"))
    listed = rows.sparkSession.createDataFrame([(p,) for p in positions], "position string")
    return listed.join(stats, "position", "left").select(
        "position", F.coalesce(F.col(n_name), F.lit(0)).cast("bigint").alias(n_name), "r"
    ).orderBy("position")


def season_autocorrelation(spark: SparkSession, data_dir: str,
                           positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """Per position, Pearson correlation of a player's points with the next landed row's points."""
    rows = eda_with_next(spark, data_dir)
    return _per_position_pearson(rows, "fantasy_points_ppr", "ppr_next", positions, "pairs")


def _with_next_season(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = eda_with_next(spark, data_dir)
    return rows.where(F.col("fantasy_points_ppr").isNotNull() & F.col("ppr_next").isNotNull())


def feature_correlation_matrix(spark: SparkSession, data_dir: str, position: str = "WR",
                               columns: Sequence[str] = CORRELATION_MEASURES) -> DataFrame:
    """Pairwise-complete Pearson matrix of season measures for one position."""
    rows = _with_next_season(spark, data_dir).where(F.col("position") == position)
    return profile.correlation_matrix(rows, columns)


def grouped_correlation(spark: SparkSession, data_dir: str, x: str = "target_share", y: str = "ppr_next",
                        positions: Sequence[str] = ("WR", "TE")) -> DataFrame:
    """Per position, correlation of ``x`` with next season's points."""
    return _per_position_pearson(_with_next_season(spark, data_dir), x, y, positions, "n")


# -- approximate summaries for very large inputs ---------------------------------------------
def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of season totals (weekly feed rolled up) per position and season."""
    weekly = landing.land_weekly_stats(spark, data_dir)
    totals = weekly.groupBy("player_id", "season").agg(
        F.coalesce(F.sum("fantasy_points_ppr"), F.lit(0.0)).alias("total"),
        F.min("position").alias("position"))
    q = F.percentile_approx("total", [0.25, 0.5, 0.75], APPROX_ACCURACY)
    out = totals.groupBy("position", "season").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("position", "season", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75")).orderBy(F.col("position").asc_nulls_first(), "season")


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct players per season and team in the snap feed, exact row counts."""
    snaps = read_feed(spark, data_dir, "snap_games")
    return snaps.groupBy("season", "team").agg(
        F.approx_count_distinct("pfr_player_id", DISTINCT_RSD).cast("bigint").alias("players"),
        F.count("*").alias("rows"),
    ).orderBy("season", "team")


# -- data quality ------------------------------------------------------------------------------
def panel_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality rules over the modelling table, one pass or fail row per rule."""
    ready = modelling_table(spark, data_dir)
    missing = [c for c in MODEL_READY_COLUMNS if c not in ready.columns]
    v = profile.violations
    has = set(ready.columns)

    def rule(name: str, expr: Column | None) -> tuple[str, Column]:
        return name, expr if expr is not None else F.lit(0)

    key_dupes = (ready.groupBy("player_id", "season").count()
                 .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))
                 .select(F.lit("key_unique").alias("rule"), F.col("v").cast("bigint").alias("violations")))
    one_hot = sum(F.coalesce(F.col(f"pos_{p}"), F.lit(0)) for p in SKILL_POSITIONS) \
        if all(f"pos_{p}" in has for p in SKILL_POSITIONS) else None
    rules = [
        ("required_columns", F.lit(len(missing))),
        rule("key_not_null", v(F.col("player_id").isNull() | F.col("season").isNull())),
        rule("label_not_null", v(F.col("dynasty_value").isNull()) if "dynasty_value" in has else None),
        rule("age_not_null", v(F.col("age_at_season").isNull()) if "age_at_season" in has else None),
        rule("rookie_flag_values",
             v(~F.coalesce(F.col("is_rookie").isin(0, 1), F.lit(False))) if "is_rookie" in has else None),
        rule("rookie_zero_lag",
             v((F.col("is_rookie") == 1) & ~F.coalesce(F.col("ppr_pts_prev1") == 0, F.lit(False)))
             if "ppr_pts_prev1" in has else None),
        rule("discount_range",
             v(~F.coalesce((F.col("age_discount") > 0) & (F.col("age_discount") <= 1), F.lit(False)))
             if "age_discount" in has else None),
        rule("position_set", v(~F.coalesce(F.col("position").isin(list(SKILL_POSITIONS)), F.lit(False)))),
        rule("one_hot_sum", v(one_hot != 1) if one_hot is not None else None),
        ("row_count", F.when(F.count("*") == 0, F.lit(1)).otherwise(F.lit(0))),
    ]
    checks = profile.check_rules(ready, rules).select("rule", "violations")
    out = checks.unionByName(key_dupes).withColumn("passed", F.col("violations") == 0)
    order = [r for r, _ in rules[:2]] + ["key_unique"] + [r for r, _ in rules[2:]]
    position = F.array_position(F.array(*[F.lit(r) for r in order]), F.col("rule"))
    return out.orderBy(position)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _table_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return profile.check_rules(df, rules).select("rule", "violations")


def feed_smoke_checks(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Smoke-test rules over the landed feeds (landing them first into a fresh store when none is given)."""
    store = store if store is not None else TableStore(spark, new_run_dir(spark, "smoke-checks"))
    gathering.land_all(spark, data_dir, store)
    v = profile.violations
    seasons = store.read_table(landing.SEASONAL_TABLE)
    per_season = seasons.groupBy("season").count()
    roster = store.read_table(landing.ROSTER_TABLE)
    weekly = store.read_table(landing.WEEKLY_TABLE)
    snaps = store.read_table(landing.SNAPS_TABLE)
    directory = store.read_table(landing.DIRECTORY_TABLE)
    draft = store.read_table(landing.DRAFT_TABLE)
    combine = store.read_table(landing.COMBINE_TABLE)
    injuries = store.read_table(landing.INJURIES_TABLE)
    college = store.read_table(landing.COLLEGE_TABLE)
    parts = [
        _table_rules(per_season, [("season_rows", v((F.col("count") <= 50) | (F.col("count") >= 5000)))]),
        _table_rules(seasons, [("season_reg_only", v(F.col("season_type") != "REG"))]),
        _table_rules(roster, [("roster_positions", v(~F.col("position").isin(list(SKILL_POSITIONS))))]),
        _table_rules(weekly, [("weekly_not_empty", _flag(F.count("*") == 0))]),
        _table_rules(snaps, [("snap_share_range", v((F.col("avg_snap_pct") < 0) | (F.col("avg_snap_pct") > 1)))]),
        _table_rules(directory, [("directory_size", _flag(F.count("*") <= 500))]),
        _table_rules(draft, [
            ("draft_pick_positive", v(F.col("draft_pick").isNull() | (F.col("draft_pick") <= 0))),
            ("draft_round_range", v((F.col("draft_round") < 1) | (F.col("draft_round") > 7))),
            ("draft_college_id", _flag(F.coalesce(
                F.try_divide(F.count("cfb_player_id"), F.count("*")) <= 0.3, F.lit(True)))),
        ]),
        _table_rules(combine, [("combine_forty_range",
                                v((F.col("combine_forty") < 4.0) | (F.col("combine_forty") > 5.5)))]),
        _table_rules(injuries, [
            ("injury_values", v((F.col("games_missed") < 0) | ~F.col("ir_flag").isin(0, 1))),
            ("injury_flagged", _flag(F.count_if(F.col("ir_flag") == 1) == 0)),
        ]),
        _table_rules(college, [
            ("college_yards", v(F.col("college_rec_yards") < 0)),
            ("college_share_range",
             v((F.col("college_dominator_rate") < 0) | (F.col("college_dominator_rate") > 1))),
        ]),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)


# -- identity resolution ------------------------------------------------------------------------
def _typed(id_type: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(id_type + ":"), value))


def identity_links(crosswalk: DataFrame, draft: DataFrame, combine: DataFrame) -> DataFrame:
    """Undirected (src, dst) edges plus (node, node) self-links so lone ids are kept.

    Each source row links all its ids to the smallest of them, which connects
    them with as many edges as the row has ids (no pairs within a row).
    """
    def row_nodes(cols: list[Column]) -> Column:
        return F.filter(F.array(*cols), lambda c: c.isNotNull())

    rows = (
        crosswalk.select(row_nodes([
            _typed("gsis", F.col("gsis_id")), _typed("pfr", F.col("pfr_id")),
            _typed("sleeper", whole_number_text(F.col("sleeper_id"))), _typed("cfb", F.col("cfb_id")),
        ]).alias("ids"))
        .unionByName(draft.select(row_nodes([
            _typed("gsis", F.col("gsis_id")), _typed("pfr", F.col("pfr_player_id")),
            _typed("cfb", F.col("cfb_player_id")),
        ]).alias("ids")))
        .unionByName(combine.select(row_nodes([_typed("pfr", F.col("pfr_id"))]).alias("ids")))
    )
    rows = rows.where(F.size("ids") > 0).select("ids", F.array_min("ids").alias("hub"))
    star = rows.select("hub", F.explode("ids").alias("node")).distinct()
    return (star.select(F.col("hub").alias("src"), F.col("node").alias("dst"))
            .unionByName(star.select(F.col("node").alias("src"), F.col("hub").alias("dst")))
            .distinct())


def resolve_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected identity clusters across league, reference, directory and college ids."""
    edges = identity_links(read_feed(spark, data_dir, "id_crosswalk"), read_feed(spark, data_dir, "draft_picks"),
                           read_feed(spark, data_dir, "combine_results"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    parts = F.split(F.col("node"), ":", 2)
    return labels.join(sizes, "label").select(
        "node", parts[0].alias("id_type"), parts[1].alias("id_value"),
        F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"),
    ).orderBy("cluster_id", "node")


# Reference SQL (DuckDB, raw feeds as tables of their names): components by recursive reachability.
IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE rows AS (
    SELECT list_filter([
        'gsis:' || gsis_id, 'pfr:' || pfr_id,
        'sleeper:' || CASE WHEN sleeper_id IS NULL OR isnan(sleeper_id) THEN NULL
                           ELSE CAST(CAST(sleeper_id AS BIGINT) AS VARCHAR) END,
        'cfb:' || cfb_id], lambda x: x IS NOT NULL) AS ids
    FROM id_crosswalk
    UNION ALL
    SELECT list_filter(['gsis:' || gsis_id, 'pfr:' || pfr_player_id, 'cfb:' || cfb_player_id],
                       lambda x: x IS NOT NULL)
    FROM draft_picks
    UNION ALL
    SELECT list_filter(['pfr:' || pfr_id], lambda x: x IS NOT NULL) FROM combine_results
), star AS (
    SELECT DISTINCT hub, node
    FROM (SELECT list_min(ids) AS hub, unnest(ids) AS node FROM rows WHERE len(ids) > 0)
), edges AS (
    SELECT hub AS a, node AS b FROM star
    UNION
    SELECT node AS a, hub AS b FROM star
), reach(node, other) AS (
    SELECT a, b FROM edges
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a
), labelled AS (
    SELECT node, min(other) AS cluster_id FROM reach GROUP BY node
)
SELECT node, split_part(node, ':', 1) AS id_type, substr(node, strpos(node, ':') + 1) AS id_value,
       cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM labelled
"""
