"""Gathering stage: land every feed as stored, partitioned, resumable tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.clean import (
    COMBINE_COLUMNS,
    DRAFT_COLUMNS,
    ROSTER_COLUMNS,
    conform_combine,
    conform_draft,
    conform_roster,
    land_period_rows,
)
from panelcast.operators.rollup import (
    COLLEGE_HISTORY_COLUMNS,
    college_history,
    injury_summary,
    pivot_college_stats,
    snap_share_by_player,
)
from panelcast.session import new_run_dir
from panelcast.sources.feeds import read_feed
from panelcast.sources.payloads import (
    DIRECTORY_COLUMNS,
    directory_versions,
    flatten_player_directory,
    latest_stats_per_key,
    read_long_records,
)
from panelcast.sources.schemas import FEED_SCHEMAS, feed_columns
from panelcast.sources.store import TableStore
from panelcast.spec import DEFAULT_SEASONS

SEASON_COLUMNS = feed_columns("season_stats")
WEEKLY_COLUMNS = feed_columns("weekly_stats")

# Stored table names of the gathering stage.
SEASONAL_TABLE = "nfl_seasonal_raw"
WEEKLY_TABLE = "nfl_weekly_raw"
SNAPS_TABLE = "snap_counts"
INJURIES_TABLE = "injuries"
DRAFT_TABLE = "draft_picks"
COMBINE_TABLE = "combine_data"
COLLEGE_TABLE = "college_stats"
ROSTER_TABLE = "nfl_rosters"
DIRECTORY_TABLE = "sleeper_players"
DIRECTORY_HISTORY_TABLE = "sleeper_player_versions"
PLAYER_STATS_TABLE = "player_stats"


def _store(spark: SparkSession, store: TableStore | None, job: str) -> TableStore:
    return store if store is not None else TableStore(spark, new_run_dir(spark, job))


def land_season_stats(spark: SparkSession, data_dir: str, seasons: Iterable[int] = DEFAULT_SEASONS,
                      force: bool = False, store: TableStore | None = None) -> DataFrame:
    """Regular-season seasonal rows, one per (player_id, season), NaN as null, stored by season."""
    store = _store(spark, store, "land-season-stats")
    feed = read_feed(spark, data_dir, "season_stats")
    store.load_periods(SEASONAL_TABLE, lambda todo: land_period_rows(feed, ["player_id", "season"], todo),
                       seasons, force=force)
    return store.read_periods(SEASONAL_TABLE, SEASON_COLUMNS, seasons)


def land_weekly_stats(spark: SparkSession, data_dir: str, seasons: Iterable[int] = DEFAULT_SEASONS,
                      force: bool = False, store: TableStore | None = None) -> DataFrame:
    """Regular-season player-week rows, one per (player_id, season, week), stored by season."""
    store = _store(spark, store, "land-weekly-stats")
    feed = read_feed(spark, data_dir, "weekly_stats")
    store.load_periods(WEEKLY_TABLE,
                       lambda todo: land_period_rows(feed, ["player_id", "season", "week"], todo),
                       seasons, force=force)
    return store.read_periods(WEEKLY_TABLE, WEEKLY_COLUMNS, seasons)


def land_draft_picks(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One entry record per league player, stored whole (replacing any earlier copy)."""
    store = _store(spark, store, "land-draft-picks")
    store.write_table(conform_draft(read_feed(spark, data_dir, "draft_picks")), DRAFT_TABLE, "replace")
    return store.read_table(DRAFT_TABLE, list(DRAFT_COLUMNS))


def land_combine_results(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One workout record per reference id with height in inches, stored whole."""
    store = _store(spark, store, "land-combine-results")
    store.write_table(conform_combine(read_feed(spark, data_dir, "combine_results")), COMBINE_TABLE, "replace")
    return store.read_table(COMBINE_TABLE, list(COMBINE_COLUMNS))


def build_roster_dimension(spark: SparkSession, data_dir: str, force: bool = False,
                           store: TableStore | None = None) -> DataFrame:
    """The skill-position roster snapshot, built only when absent or forced."""
    store = _store(spark, store, "roster")
    df = store.snapshot(ROSTER_TABLE, lambda: conform_roster(read_feed(spark, data_dir, "id_crosswalk")), force)
    return df.select(*ROSTER_COLUMNS)


def build_player_directory(spark: SparkSession, data_dir: str, force: bool = False,
                           store: TableStore | None = None) -> DataFrame:
    """The player directory snapshot from the landed pages, built only when absent or forced."""
    store = _store(spark, store, "player-directory")
    df = store.snapshot(DIRECTORY_TABLE,
                        lambda: flatten_player_directory(read_feed(spark, data_dir, "player_payloads")), force)
    return df.select(*DIRECTORY_COLUMNS)


def build_directory_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every version of each directory player over the full snapshots.

    The versions that still hold are stored as the current directory, so players who were removed are no longer in it.
    """
    store = _store(spark, store, "directory-history")
    store.write_table(directory_versions(read_feed(spark, data_dir, "directory_snapshots")), DIRECTORY_HISTORY_TABLE)
    versions = store.read_table(DIRECTORY_HISTORY_TABLE)
    store.write_table(versions.where(F.col("valid_to").isNull()).select(*DIRECTORY_COLUMNS), DIRECTORY_TABLE)
    return versions


def build_adp_board(spark: SparkSession, data_dir: str, season: int = 2024, force: bool = False,
                    store: TableStore | None = None) -> DataFrame:
    """Rank-proxy board for one season: directory players by search rank (stand-in for draft position)."""
    store = _store(spark, store, "adp-board")
    directory = build_player_directory(spark, data_dir, store=store)

    def build() -> DataFrame:
        return (directory.where(F.col("search_rank").isNotNull())
                .select("sleeper_id", "full_name", "position", "search_rank",
                        F.lit(int(season)).alias("season")))

    board = store.snapshot(f"adp_{int(season)}", build, force)
    return (board.select("sleeper_id", "full_name", "position", "search_rank", "season")
            .orderBy("search_rank", F.col("sleeper_id").try_cast("long"), "sleeper_id"))


def parse_stat_payloads(spark: SparkSession, data_dir: str, force: bool = False,
                        store: TableStore | None = None) -> DataFrame:
    """One stats map per (sleeper_id, season) from the newest usable response, else an empty map; stored by season."""
    store = _store(spark, store, "player-stats")
    responses = read_feed(spark, data_dir, "stat_payloads")
    seasons = feed_seasons(responses)
    store.load_periods(PLAYER_STATS_TABLE,
                       lambda todo: latest_stats_per_key(responses.where(F.col("season").isin(todo))),
                       seasons, force=force)
    return store.read_periods(PLAYER_STATS_TABLE, ["sleeper_id", "season", "stats"], seasons)


def feed_seasons(feed: DataFrame) -> list[int]:
    """Every season that a feed has rows of."""
    return sorted(r["season"] for r in feed.select("season").distinct().where(F.col("season").isNotNull()).collect())


def build_snap_counts(spark: SparkSession, data_dir: str, seasons: Iterable[int] | None = None,
                      force: bool = False, store: TableStore | None = None) -> DataFrame:
    """Average offensive snap share per league player and season, stored by season; all seasons of the feed unless some are named."""
    store = _store(spark, store, "snap-counts")
    snaps = read_feed(spark, data_dir, "snap_games")
    crosswalk = read_feed(spark, data_dir, "id_crosswalk")
    seasons = feed_seasons(snaps) if seasons is None else seasons
    store.load_periods(SNAPS_TABLE,
                       lambda todo: snap_share_by_player(snaps.where(F.col("season").isin(todo)), crosswalk),
                       seasons, force=force)
    return store.read_periods(SNAPS_TABLE, ("player_id", "season", "avg_snap_pct"), seasons)


def build_injury_summary(spark: SparkSession, data_dir: str, seasons: Iterable[int] | None = None,
                         force: bool = False, store: TableStore | None = None) -> DataFrame:
    """Games missed and long-absence flag per player and regular season, stored by season; all seasons of the feed unless some are named."""
    store = _store(spark, store, "injuries")
    reports = read_feed(spark, data_dir, "injury_reports")
    seasons = feed_seasons(reports) if seasons is None else seasons
    store.load_periods(INJURIES_TABLE,
                       lambda todo: injury_summary(reports.where(F.col("season").isin(todo))),
                       seasons, force=force)
    return store.read_periods(INJURIES_TABLE, ("player_id", "season", "games_missed", "ir_flag"), seasons)


def college_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-history rows for every college season in the landed pages (not stored)."""
    records = read_long_records(read_feed(spark, data_dir, "college_payloads"))
    return college_history(pivot_college_stats(records))


def build_college_history(spark: SparkSession, data_dir: str, draft_seasons: Iterable[int] | None = None,
                          force: bool = False, store: TableStore | None = None) -> DataFrame:
    """College prior-history features keyed to the following draft, stored by draft season.

    The look-back count needs earlier seasons, so every load computes over all
    pages and then keeps only the draft seasons being written.
    """
    store = _store(spark, store, "college-history")
    history = college_history_frame(spark, data_dir)
    if draft_seasons is None:
        pages = read_feed(spark, data_dir, "college_payloads")
        draft_seasons = [r[0] + 1 for r in pages.select("year").distinct().collect() if r[0] is not None]
    store.load_periods(COLLEGE_TABLE, lambda todo: history.where(F.col("draft_season").isin(todo)),
                       draft_seasons, period="draft_season", force=force)
    return store.read_periods(COLLEGE_TABLE, COLLEGE_HISTORY_COLUMNS, draft_seasons, period="draft_season")


# Reference SQL (DuckDB, raw feeds as tables of their names) for the injury roll-up.
INJURY_SUMMARY_SQL = """
WITH reg AS (
    SELECT gsis_id, season, week, report_status, date_modified
    FROM injury_reports
    WHERE game_type = 'REG' AND gsis_id IS NOT NULL
), latest AS (
    SELECT gsis_id, season, week, max(date_modified) AS last_modified
    FROM reg GROUP BY gsis_id, season, week
), weeks AS (
    SELECT r.gsis_id, r.season, r.week,
           max(CASE WHEN r.report_status IN ('Out', 'Doubtful') THEN 1 ELSE 0 END) AS missed
    FROM reg r JOIN latest l
      ON r.gsis_id = l.gsis_id AND r.season = l.season AND r.week = l.week
     AND r.date_modified = l.last_modified
    GROUP BY r.gsis_id, r.season, r.week
)
SELECT gsis_id AS player_id, season,
       CAST(sum(missed) AS BIGINT) AS games_missed,
       CAST(CASE WHEN sum(missed) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS ir_flag
FROM weeks GROUP BY gsis_id, season
"""

# Reference SQL for the snap-share roll-up through the crosswalk.
SNAP_COUNTS_SQL = """
WITH pairs AS (
    SELECT DISTINCT gsis_id, pfr_id FROM id_crosswalk
    WHERE gsis_id IS NOT NULL AND pfr_id IS NOT NULL
), snaps AS (
    SELECT DISTINCT * FROM snap_games WHERE game_type = 'REG'
)
SELECT p.gsis_id AS player_id, s.season, avg(s.offense_pct) AS avg_snap_pct
FROM snaps s JOIN pairs p ON s.pfr_player_id = p.pfr_id
GROUP BY p.gsis_id, s.season
"""

# Reference SQL for the one entry record per league player of the draft feed.
DRAFT_PICKS_SQL = """
SELECT player_id, draft_season, draft_pick, draft_round, age_at_draft, college, cfb_player_id, car_av
FROM (
    SELECT gsis_id AS player_id, season AS draft_season, pick AS draft_pick, round AS draft_round,
           age AS age_at_draft, college, cfb_player_id, car_av,
           row_number() OVER (PARTITION BY gsis_id
                              ORDER BY season ASC NULLS LAST, pick ASC NULLS LAST, round ASC NULLS LAST,
                                       age IS NULL, cfb_player_id IS NULL, pfr_player_name ASC NULLS FIRST) AS rn
    FROM draft_picks WHERE gsis_id IS NOT NULL
) WHERE rn = 1
"""

# Reference SQL for one combine measurement record per reference id (descending orders as ascending negations).
COMBINE_RESULTS_SQL = r"""
SELECT pfr_id, season, combine_forty, combine_weight, combine_height, combine_vertical, combine_bench
FROM (
    SELECT pfr_id, season, forty AS combine_forty, wt AS combine_weight,
           CASE WHEN regexp_full_match(ht, '\s*\d+\s*-\s*\d+\s*')
                THEN CAST(regexp_extract(ht, '^\s*(\d+)', 1) AS DOUBLE) * 12
                     + CAST(regexp_extract(ht, '(\d+)\s*$', 1) AS DOUBLE)
                ELSE TRY_CAST(trim(ht) AS DOUBLE) END AS combine_height,
           vertical AS combine_vertical, bench AS combine_bench,
           row_number() OVER (PARTITION BY pfr_id
                              ORDER BY -season ASC NULLS LAST, forty ASC NULLS LAST, -wt ASC NULLS LAST,
                                       -vertical ASC NULLS LAST, -bench ASC NULLS LAST,
                                       player_name ASC NULLS FIRST) AS rn
    FROM combine_results WHERE pfr_id IS NOT NULL
) WHERE rn = 1
"""

# Reference SQL for the skill-position roster, one row per league player id.
ROSTER_SQL = """
WITH rows AS (
    SELECT gsis_id AS player_id,
           CASE WHEN sleeper_id IS NULL OR isnan(sleeper_id) THEN NULL
                ELSE CAST(CAST(sleeper_id AS BIGINT) AS VARCHAR) END AS sleeper_id,
           pfr_id, name, position, birthdate AS birth_date, college, height, weight
    FROM id_crosswalk
    WHERE gsis_id IS NOT NULL AND position IN ('QB', 'RB', 'WR', 'TE')
)
SELECT player_id, sleeper_id, pfr_id, name, position, birth_date, college, height, weight
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY player_id
        ORDER BY pfr_id IS NULL, sleeper_id IS NULL,
                 -((sleeper_id IS NOT NULL)::INT + (pfr_id IS NOT NULL)::INT + (name IS NOT NULL)::INT
                   + (position IS NOT NULL)::INT + (birth_date IS NOT NULL)::INT + (college IS NOT NULL)::INT
                   + (height IS NOT NULL)::INT + (weight IS NOT NULL)::INT),
                 name ASC NULLS FIRST) AS rn
    FROM rows
) WHERE rn = 1
"""


def _landed_rows_sql(feed: str) -> str:
    """Reference SQL for a landed period feed: regular season, default seasons, NaN as null, copies once."""
    cells = []
    for part in FEED_SCHEMAS[feed].split(","):
        name, dtype = part.strip().split(" ", 1)
        cells.append(f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}" if dtype == "double" else name)
    return (f"SELECT DISTINCT {', '.join(cells)} FROM {feed} "
            f"WHERE season_type = 'REG' AND season BETWEEN {min(DEFAULT_SEASONS)} AND {max(DEFAULT_SEASONS)}")


# Reference SQL for the landed seasonal and weekly feeds.
SEASON_STATS_SQL = _landed_rows_sql("season_stats")
WEEKLY_STATS_SQL = _landed_rows_sql("weekly_stats")
