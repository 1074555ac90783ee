"""Preparation stage: the clean player-season table and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import age_at_period
from panelcast.operators import enrich
from panelcast.operators.clean import (
    clean_panel,
    conform_combine,
    conform_draft,
    conform_roster,
    land_period_rows,
)
from panelcast.operators.features import (
    derive_panel_features,
    last_period_of,
    model_ready,
)
from panelcast.operators.rollup import (
    college_history,
    injury_summary,
    pivot_college_stats,
    snap_share_by_player,
)
from panelcast.session import new_run_dir
from panelcast.sources.feeds import read_feed, read_optional_feed
from panelcast.sources.payloads import flatten_player_directory, read_long_records
from panelcast.sources.store import TableStore
from panelcast.spec import DEFAULT_SEASONS, SKILL_POSITIONS

CLEAN_PANEL_TABLE = "nfl_stats"
MODEL_READY_TABLE = "model_ready"

PANEL_COLUMNS = (
    "player_id", "season", "position", "games", "fantasy_points_ppr", "targets", "receptions",
    "receiving_yards", "receiving_tds", "carries", "rushing_yards", "rushing_tds", "passing_yards",
    "passing_tds", "interceptions", "target_share", "air_yards_share", "wopr", "racr",
    "receiving_epa", "rushing_epa", "passing_epa",
)
ENRICHMENT_COLUMNS = (
    "full_name", "birth_date", "sleeper_id", "pfr_id", "college", "height", "weight", "status",
    "injury_status", "depth_chart_order", "search_rank", "avg_snap_pct", "age_at_season",
    "draft_pick", "draft_round", "age_at_draft", "draft_season", "cfb_player_id", "is_undrafted",
    "combine_forty", "combine_weight", "combine_height", "combine_vertical", "combine_bench",
    "games_missed", "ir_flag", *enrich.COLLEGE_LINK_COLUMNS,
)
CLEAN_PANEL_COLUMNS = PANEL_COLUMNS + ENRICHMENT_COLUMNS


def landed_seasons(spark: SparkSession, data_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Regular-season seasonal rows, one per player and season, NaN as null (not stored)."""
    return land_period_rows(read_feed(spark, data_dir, "season_stats"), ["player_id", "season"], seasons)


def season_panel(spark: SparkSession, data_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """The cleaned player-season panel: skill positions, at least four games, one usage share."""
    return clean_panel(landed_seasons(spark, data_dir, seasons))


def roster_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_roster(read_feed(spark, data_dir, "id_crosswalk"))


def ages_frame(landed: DataFrame, roster: DataFrame) -> DataFrame:
    """Age at 1 September of each season from the roster birth date."""
    rows = landed.select("player_id", "season").distinct()
    return rows.join(roster.select("player_id", "birth_date"), "player_id", "left").select(
        "player_id", "season", age_at_period(F.col("birth_date"), F.col("season")).alias("age_at_season")
    )


def eda_frame(spark: SparkSession, data_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Landed seasons with the roster's position and name and the age at the season.

    Every landed row is kept (no position or games filter); players missing
    from the roster have a null position.
    """
    landed = landed_seasons(spark, data_dir, seasons)
    roster = roster_frame(spark, data_dir).select(
        "player_id", F.col("name").alias("full_name"), "position", "birth_date")
    base = landed.drop("position").join(roster, "player_id", "left")
    return base.withColumn("age_at_season", age_at_period(F.col("birth_date"), F.col("season"))) \
        .withColumn("wopr", F.coalesce(F.col("wopr_y"), F.col("wopr_x")))


def enrich_panel(spark: SparkSession, data_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """The clean panel joined to every available attribute feed (not stored).

    Each optional feed may be absent; its columns are then left out. One row
    per panel row: every right side is unique on its key.
    """
    panel = season_panel(spark, data_dir, seasons)
    crosswalk = read_optional_feed(spark, data_dir, "id_crosswalk")
    roster = conform_roster(crosswalk) if crosswalk is not None else None
    if roster is not None:
        panel = enrich.attach_roster(panel, roster)
    pages = read_optional_feed(spark, data_dir, "player_payloads")
    if pages is not None and roster is not None:
        panel = enrich.attach_directory_status(panel, flatten_player_directory(pages))
    snaps = read_optional_feed(spark, data_dir, "snap_games")
    if snaps is not None and crosswalk is not None:
        panel = enrich.attach_period_usage(panel, snap_share_by_player(snaps, crosswalk))
    if "birth_date" in panel.columns:
        panel = panel.withColumn("age_at_season", age_at_period(F.col("birth_date"), F.col("season")))
    draft = read_optional_feed(spark, data_dir, "draft_picks")
    if draft is not None:
        panel = enrich.attach_entry_record(panel, conform_draft(draft))
    combine = read_optional_feed(spark, data_dir, "combine_results")
    if combine is not None and roster is not None:
        panel = enrich.attach_combine(panel, enrich.combine_by_crosswalk(conform_combine(combine), roster))
    reports = read_optional_feed(spark, data_dir, "injury_reports")
    if reports is not None:
        panel = enrich.attach_period_absence(panel, injury_summary(reports))
    college = read_optional_feed(spark, data_dir, "college_payloads")
    if college is not None and draft is not None and "full_name" in panel.columns:
        history = college_history(pivot_college_stats(read_long_records(college)))
        players = panel.select("player_id", "full_name", "draft_season")
        panel = enrich.attach_college(panel, enrich.college_by_name(players, history))
    return panel.select(*[c for c in CLEAN_PANEL_COLUMNS if c in panel.columns])


def _store(spark, store, job):
    return store if store is not None else TableStore(spark, new_run_dir(spark, job))


def build_clean_panel(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store the clean player-season table (replacing it whole); returns the stored rows."""
    store = _store(spark, store, "clean-panel")
    panel = enrich_panel(spark, data_dir)
    store.write_table(panel, CLEAN_PANEL_TABLE, "replace")
    return store.read_table(CLEAN_PANEL_TABLE, panel.columns)


def build_model_ready(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Derive and store the modelling table from the stored clean panel; returns the stored rows.

    All windows run over the whole clean panel before the labelled-row filter.
    The last season for the label's censoring comes from the stored panel.
    """
    store = _store(spark, store, "model-ready")
    if not store.committed(CLEAN_PANEL_TABLE):
        build_clean_panel(spark, data_dir, store)
    clean = store.read_table(CLEAN_PANEL_TABLE)
    ready = model_ready(clean, last_period_of(clean))
    store.write_table(ready, MODEL_READY_TABLE, "replace")
    return store.read_table(MODEL_READY_TABLE, ready.columns)


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window features and label over the enriched panel (not stored)."""
    return derive_panel_features(enrich_panel(spark, data_dir))
