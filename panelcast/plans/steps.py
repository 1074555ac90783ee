"""Single-step jobs of the preparation stage, each over the whole landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import height_inches, name_key
from panelcast.operators import enrich
from panelcast.operators.clean import conform_combine, conform_draft
from panelcast.operators.features import (
    absence_history_columns,
    forward_label_columns,
    lagged_points_columns,
    last_period_of,
    next_outcome_columns,
    rookie_flag as rookie_flag_column,
    usage_rate_columns,
)
from panelcast.operators.rank import top_k
from panelcast.plans.landing import ROSTER_SQL
from panelcast.operators.rollup import (
    COLLEGE_WIDE_STATS,
    college_history,
    injury_summary,
    pivot_college_stats as pivot,
    weekly_snap_mean,
)
from panelcast.plans.panel import (
    ages_frame,
    eda_frame,
    landed_seasons,
    roster_frame,
    season_panel,
)
from panelcast.sources.feeds import read_feed
from panelcast.sources.payloads import flatten_player_directory, read_long_records


def clean_season_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-season panel: skill positions, at least four games, numeric measures."""
    return season_panel(spark, data_dir)


def normalize_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw name of the crosswalk, draft, combine and college feeds with its linkage key."""
    names = (read_feed(spark, data_dir, "id_crosswalk").select(F.col("name").alias("raw_name"))
             .unionByName(read_feed(spark, data_dir, "draft_picks").select(F.col("pfr_player_name").alias("raw_name")))
             .unionByName(read_feed(spark, data_dir, "combine_results").select(F.col("player_name").alias("raw_name")))
             .unionByName(read_long_records(read_feed(spark, data_dir, "college_payloads"))
                          .select(F.col("player_name").alias("raw_name"))))
    return names.distinct().select("raw_name", name_key(F.col("raw_name")).alias("name_key"))


def parse_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct combine height text in inches."""
    heights = read_feed(spark, data_dir, "combine_results").select("ht").distinct()
    return heights.select("ht", height_inches(F.col("ht")).alias("height_in"))


def age_at_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at 1 September of each landed season from the roster birth date."""
    return ages_frame(landed_seasons(spark, data_dir), roster_frame(spark, data_dir))


def attach_directory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory status fields for every roster player, matched on the directory id."""
    roster = roster_frame(spark, data_dir).select("player_id", "sleeper_id")
    directory = flatten_player_directory(read_feed(spark, data_dir, "player_payloads"))
    return enrich.attach_directory_status(roster, directory).select(
        "player_id", "sleeper_id", *enrich.DIRECTORY_STATUS_COLUMNS)


def weekly_snap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly snap share per player and regular season."""
    return weekly_snap_mean(read_feed(spark, data_dir, "weekly_stats"))


def read_college_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long row per college stat record of the newest usable page."""
    return read_long_records(read_feed(spark, data_dir, "college_payloads"))


def pivot_college_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per college player, season and school."""
    return pivot(read_long_records(read_feed(spark, data_dir, "college_payloads")))


def top_college_receivers(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k college player-seasons with the most receiving yards, every draft class together."""
    history = college_history(pivot(read_long_records(read_feed(spark, data_dir, "college_payloads"))))
    order = [F.col("college_rec_yards").desc_nulls_last(), F.col("cfb_player_id"),
             F.col("draft_season"), F.col("team").asc_nulls_first()]
    return top_k(history, order, k).select(
        "board_rank", "cfb_player_id", "player_name", "team", "draft_season", "college_rec_yards",
        "college_rec_tds", "college_dominator_rate")


def season_top_scorers(spark: SparkSession, data_dir: str, season: int = 2023, k: int = 20) -> DataFrame:
    """The k highest-scoring players of one season (a sanity check of the landed feed)."""
    eda = eda_frame(spark, data_dir).where(F.col("season") == F.lit(int(season)))
    order = [F.col("fantasy_points_ppr").desc_nulls_last(), F.col("player_id")]
    return top_k(eda, order, k).select(
        "board_rank", "player_id", "full_name", "position", "season", "fantasy_points_ppr",
        "target_share", "age_at_season")


def enrich_combine_via_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine measurements re-keyed to league players through the roster's reference id."""
    combine = conform_combine(read_feed(spark, data_dir, "combine_results"))
    return enrich.combine_by_crosswalk(combine, roster_frame(spark, data_dir))


def link_college_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel player linked to final-season college production by name key and draft class."""
    panel = season_panel(spark, data_dir).select("player_id").distinct()
    roster = roster_frame(spark, data_dir).select("player_id", F.col("name").alias("full_name"))
    draft = conform_draft(read_feed(spark, data_dir, "draft_picks")).select("player_id", "draft_season")
    players = panel.join(roster, "player_id", "left").join(draft, "player_id", "left")
    history = college_history(pivot(read_long_records(read_feed(spark, data_dir, "college_payloads"))))
    return enrich.college_by_name(players, history)


def _panel_with(spark: SparkSession, data_dir: str, cols_fn) -> DataFrame:
    panel = season_panel(spark, data_dir)
    return panel.select("player_id", "season", *cols_fn(panel))


def lagged_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points one and two panel rows earlier, missing history as zero."""
    return _panel_with(spark, data_dir, lambda p: lagged_points_columns())


def next_season_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and games one and two panel rows ahead."""
    return _panel_with(spark, data_dir, lambda p: next_outcome_columns())


def usage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game usage and efficiency rates of each player-season."""
    return _panel_with(spark, data_dir, usage_rate_columns)


def absence_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-season absence, previous long-absence flag and career mean of earlier absences."""
    panel = enrich.attach_period_absence(season_panel(spark, data_dir),
                                         injury_summary(read_feed(spark, data_dir, "injury_reports")))
    return panel.select("player_id", "season", *absence_history_columns(panel))


def dynasty_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age-discounted two-season forward value and has-next-season flag."""
    panel = season_panel(spark, data_dir)
    ages = ages_frame(landed_seasons(spark, data_dir), roster_frame(spark, data_dir))
    base = panel.join(ages, ["player_id", "season"], "left").select(
        "player_id", "season", "age_at_season", *next_outcome_columns())
    last = last_period_of(panel)
    return base.select("player_id", "season", "ppr_pts_next", "ppr_pts_next2", "games_next", "games_next2",
                       *forward_label_columns(last))


def rookie_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 on each clean-panel row in the player's draft season, else 0."""
    draft = conform_draft(read_feed(spark, data_dir, "draft_picks")).select("player_id", "draft_season")
    panel = season_panel(spark, data_dir).select("player_id", "season").join(draft, "player_id", "left")
    return panel.select("player_id", "season", rookie_flag_column(panel).alias("is_rookie"))


# Reference SQL (DuckDB, raw feeds as tables of their names) for the weekly snap roll-up.
WEEKLY_SNAP_ROLLUP_SQL = """
WITH weeks AS (
    SELECT DISTINCT player_id, season, week,
           CASE WHEN isnan(snap_pct) THEN NULL ELSE snap_pct END AS share
    FROM weekly_stats WHERE season_type = 'REG'
)
SELECT player_id, season, avg(share) AS avg_snap_pct
FROM weeks WHERE share IS NOT NULL
GROUP BY player_id, season
"""

# Reference SQL for height text to inches over the distinct combine heights.
PARSE_HEIGHTS_SQL = r"""
SELECT ht,
       CASE WHEN regexp_full_match(ht, '\s*\d+\s*-\s*\d+\s*')
            THEN CAST(regexp_extract(ht, '^\s*(\d+)', 1) AS DOUBLE) * 12
                 + CAST(regexp_extract(ht, '(\d+)\s*$', 1) AS DOUBLE)
            ELSE TRY_CAST(trim(ht) AS DOUBLE) END AS height_in
FROM (SELECT DISTINCT ht FROM combine_results)
"""

# Reference SQL for age at 1 September of each landed season, from the roster's strictly parsed birth date.
AGE_AT_SEASON_SQL = rf"""
WITH roster AS ({ROSTER_SQL}),
seasons AS (
    SELECT DISTINCT player_id, season FROM season_stats
    WHERE season_type = 'REG' AND season BETWEEN 2012 AND 2024
)
SELECT s.player_id, s.season,
       round_even(date_diff('day',
                            CASE WHEN regexp_full_match(r.birth_date, '\d{{4}}-\d{{2}}-\d{{2}}')
                                 THEN CAST(try_strptime(r.birth_date, '%Y-%m-%d') AS DATE) END,
                            make_date(s.season, 9, 1)) / 365.25, 1) AS age_at_season
FROM seasons s LEFT JOIN roster r ON s.player_id = r.player_id
"""
