"""Declared schemas of the landed feeds (DDL strings, parsed by Spark)."""

from __future__ import annotations

from pyspark.sql.types import StructType

FEED_SCHEMAS = {
    "season_stats": (
        "player_id string, season int, season_type string, position string, games int, "
        "fantasy_points_ppr double, targets double, receptions double, receiving_yards double, "
        "receiving_tds double, carries double, rushing_yards double, rushing_tds double, "
        "passing_yards double, passing_tds double, interceptions double, target_share double, "
        "air_yards_share double, wopr_x double, wopr_y double, racr double, receiving_epa double, "
        "rushing_epa double, passing_epa double"
    ),
    "weekly_stats": (
        "player_id string, player_name string, player_display_name string, position string, "
        "recent_team string, season int, week int, season_type string, opponent_team string, "
        "completions int, attempts int, passing_yards double, passing_tds int, interceptions double, "
        "carries int, rushing_yards double, rushing_tds int, receptions int, targets int, "
        "receiving_yards double, receiving_tds int, fantasy_points_ppr double, snap_pct double"
    ),
    "id_crosswalk": (
        "gsis_id string, sleeper_id double, pfr_id string, cfb_id string, name string, "
        "position string, birthdate string, college string, height double, weight double"
    ),
    "snap_games": (
        "game_id string, pfr_player_id string, player string, position string, season int, "
        "week int, game_type string, team string, opponent string, offense_snaps int, "
        "offense_pct double, defense_snaps int, defense_pct double, st_snaps int, st_pct double"
    ),
    "injury_reports": (
        "gsis_id string, season int, game_type string, team string, week int, position string, "
        "full_name string, report_primary_injury string, report_secondary_injury string, "
        "report_status string, practice_status string, date_modified timestamp_ntz"
    ),
    "draft_picks": (
        "season int, round int, pick int, team string, gsis_id string, pfr_player_id string, "
        "cfb_player_id string, pfr_player_name string, position string, age double, "
        "college string, car_av double, probowls int"
    ),
    "combine_results": (
        "season int, pfr_id string, player_name string, pos string, school string, ht string, "
        "wt double, forty double, bench double, vertical double, broad_jump double, cone double, "
        "shuttle double, draft_ovr double"
    ),
    "player_payloads": (
        "payload_id bigint, snapshot int, fetched_at timestamp_ntz, shard int, http_status int, body string"
    ),
    "directory_snapshots": (
        "payload_id bigint, taken_at timestamp_ntz, shard int, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "stat_payloads": (
        "request_id bigint, sleeper_id string, season int, requested_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "college_payloads": (
        "request_id bigint, year int, category string, page int, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
}


def feed_schema(name: str) -> StructType:
    return StructType.fromDDL(FEED_SCHEMAS[name])


def feed_columns(name: str) -> tuple[str, ...]:
    """Column names of a feed in declared order (no Spark session needed)."""
    return tuple(part.strip().split(" ", 1)[0] for part in FEED_SCHEMAS[name].split(","))
