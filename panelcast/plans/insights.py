"""Reports across the landed feeds: team context, agreement of the feeds, and what draft picks were worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.clean import conform_draft, land_period_rows
from panelcast.operators.context import cohort_returns, differing_totals, team_context
from panelcast.plans.landing import DRAFT_PICKS_SQL, ROSTER_SQL, SEASON_STATS_SQL, WEEKLY_STATS_SQL
from panelcast.plans.panel import landed_seasons, roster_frame
from panelcast.sources.feeds import read_feed
from panelcast.spec import DEFAULT_SEASONS

# Totals that the seasonal and the weekly feed both have.
SHARED_MEASURES = ("games", "fantasy_points_ppr", "targets", "receptions", "receiving_yards", "receiving_tds", "carries",
                   "rushing_yards", "rushing_tds", "passing_yards", "passing_tds", "interceptions")


def landed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season weekly rows, one per player, season and week, NaN as null (not stored)."""
    return land_period_rows(read_feed(spark, data_dir, "weekly_stats"), ["player_id", "season", "week"], DEFAULT_SEASONS)


def team_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player-season's team: its volume, the player's place in it, and the work that departed team-mates left."""
    return team_context(landed_weeks(spark, data_dir))


def reconcile_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total on which the seasonal feed and the sum of the weekly feed disagree."""
    return differing_totals(landed_seasons(spark, data_dir), landed_weeks(spark, data_dir), SHARED_MEASURES)


def draft_round_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points over a player's first three seasons, by position and draft round."""
    roster = roster_frame(spark, data_dir).select("player_id", "position")
    picks = conform_draft(read_feed(spark, data_dir, "draft_picks")).select("player_id", "draft_season", "draft_round")
    return cohort_returns(picks.join(roster, "player_id"), landed_seasons(spark, data_dir), ["position", "draft_round"])


# Reference SQL (DuckDB, raw feeds as tables of their names) for the team context.
TEAM_CONTEXT_SQL = f"""
WITH weeks AS (SELECT * FROM ({WEEKLY_STATS_SQL}) WHERE recent_team IS NOT NULL),
stints AS (
    SELECT player_id, season, recent_team AS team, count(*) AS weeks, max(week) AS last_week,
           sum(coalesce(targets, 0)) AS targets, sum(coalesce(carries, 0)) AS carries
    FROM weeks GROUP BY ALL
), totals AS (
    SELECT team, season, sum(targets) AS targets, sum(carries) AS carries FROM stints GROUP BY ALL
), gone AS (
    SELECT s.team, s.season + 1 AS season, sum(s.targets) AS targets, sum(s.carries) AS carries
    FROM stints s ANTI JOIN (SELECT player_id, team, season - 1 AS season FROM stints) n USING (player_id, team, season)
    GROUP BY ALL
), main AS (
    SELECT * FROM stints QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY weeks DESC, last_week DESC) = 1
)
SELECT m.player_id, m.season, m.team, t.targets::BIGINT AS team_targets, t.carries::BIGINT AS team_carries,
       m.targets / nullif(t.targets, 0) AS target_share,
       (SELECT count(*) + 1 FROM stints o WHERE o.team = m.team AND o.season = m.season AND o.targets > m.targets) AS target_rank,
       coalesce(g.targets, 0) / nullif(p.targets, 0) AS vacated_target_share,
       coalesce(g.carries, 0) / nullif(p.carries, 0) AS vacated_carry_share
FROM main m JOIN totals t USING (team, season)
LEFT JOIN totals p ON p.team = m.team AND p.season = m.season - 1
LEFT JOIN gone g ON g.team = m.team AND g.season = m.season
"""

# Reference SQL for the totals on which the two feeds disagree.
RECONCILE_SQL = f"""
WITH seasonal AS (
    UNPIVOT (SELECT player_id, season, {', '.join(f'coalesce({m}, 0)::DOUBLE AS {m}' for m in SHARED_MEASURES)}
             FROM ({SEASON_STATS_SQL})) ON {', '.join(SHARED_MEASURES)} INTO NAME measure VALUE total
), weekly AS (
    UNPIVOT (SELECT player_id, season, count(*)::DOUBLE AS games,
                    {', '.join(f'sum(coalesce({m}, 0))::DOUBLE AS {m}' for m in SHARED_MEASURES[1:])}
             FROM ({WEEKLY_STATS_SQL}) GROUP BY player_id, season)
    ON {', '.join(SHARED_MEASURES)} INTO NAME measure VALUE total
)
SELECT player_id, season, measure, s.total AS season_total, w.total AS weekly_total, s.total - w.total AS difference
FROM seasonal s FULL JOIN weekly w USING (player_id, season, measure)
WHERE difference IS NULL OR abs(difference) > 0.005
"""

# Reference SQL for the worth of draft picks.
DRAFT_RETURNS_SQL = f"""
WITH seasons AS ({SEASON_STATS_SQL}),
picks AS (
    SELECT d.player_id, r.position, d.draft_round, d.draft_season FROM ({DRAFT_PICKS_SQL}) d JOIN ({ROSTER_SQL}) r USING (player_id)
    WHERE d.draft_season >= (SELECT min(season) FROM seasons) AND d.draft_season + 2 <= (SELECT max(season) FROM seasons)
), players AS (
    SELECT p.player_id, p.position, p.draft_round, coalesce(sum(s.fantasy_points_ppr), 0) AS points, count(s.season) > 0 AS played
    FROM picks p LEFT JOIN seasons s ON s.player_id = p.player_id AND s.season BETWEEN p.draft_season AND p.draft_season + 2
    GROUP BY ALL
)
SELECT position, draft_round, count(*) AS players, avg(points) AS mean_points, median(points) AS median_points,
       avg(played::INT) AS played_share
FROM players GROUP BY position, draft_round
"""
