"""Left-join enrichment of the player-season panel.

Every right side is unique on its join key before the join, so a lookup join
never changes the panel's row count. Join algorithms are left to Spark: small
dimensions are broadcast by adaptive execution when their measured size is
under the threshold, otherwise the join is a sort-merge on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import name_key
from panelcast.operators.dedupe import asc, best_row_per_key, desc

COLLEGE_LINK_COLUMNS = (
    "college_rec_yards", "college_rec_tds", "college_targets", "college_rush_yards",
    "college_rush_tds", "college_rush_atts", "college_dominator_rate", "college_years",
    "college_pass_yards", "college_pass_tds", "college_pass_ints", "college_pass_atts",
)


def attach_roster(panel: DataFrame, roster: DataFrame) -> DataFrame:
    """Add roster attributes by ``player_id``; the panel's own position wins, the roster fills gaps."""
    right = roster.select(
        "player_id", F.col("name").alias("full_name"), "birth_date", "sleeper_id", "pfr_id",
        "college", "height", "weight", F.col("position").alias("_roster_position"),
    )
    joined = panel.join(right, "player_id", "left")
    if "position" in panel.columns:
        joined = joined.withColumn("position", F.coalesce(F.col("position"), F.col("_roster_position")))
    else:
        joined = joined.withColumnRenamed("_roster_position", "position")
    return joined.drop("_roster_position")


DIRECTORY_STATUS_COLUMNS = ("status", "injury_status", "depth_chart_order", "search_rank")


def attach_directory_status(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add directory status fields matched on the whole-number text ``sleeper_id``."""
    if "sleeper_id" not in df.columns:
        return df
    right = directory.select("sleeper_id", *DIRECTORY_STATUS_COLUMNS)
    return df.join(right, "sleeper_id", "left")


def attach_period_usage(df: DataFrame, usage: DataFrame) -> DataFrame:
    """Add ``avg_snap_pct`` on (player_id, season)."""
    return df.join(usage.select("player_id", "season", "avg_snap_pct"), ["player_id", "season"], "left")


def attach_entry_record(df: DataFrame, draft: DataFrame) -> DataFrame:
    """Add draft pick, round, age, season and college id; ``is_undrafted`` when no pick is known."""
    right = draft.select("player_id", "draft_pick", "draft_round", "age_at_draft",
                         "draft_season", "cfb_player_id")
    return df.join(right, "player_id", "left").withColumn(
        "is_undrafted", F.col("draft_pick").isNull().cast("int")
    )


def combine_by_crosswalk(combine: DataFrame, roster: DataFrame) -> DataFrame:
    """Measurements keyed by reference id, re-keyed to league ``player_id`` through the roster.

    Combine rows without a roster row are dropped (inner join).
    """
    link = roster.where(F.col("pfr_id").isNotNull()).select("player_id", "pfr_id")
    return link.join(combine, "pfr_id", "inner").select(
        "player_id", "pfr_id", "combine_forty", "combine_weight", "combine_height",
        "combine_vertical", "combine_bench",
    )


def attach_combine(df: DataFrame, combine_by_player: DataFrame) -> DataFrame:
    right = combine_by_player.select("player_id", "combine_forty", "combine_weight",
                                     "combine_height", "combine_vertical", "combine_bench")
    return df.join(right, "player_id", "left")


def attach_period_absence(df: DataFrame, absences: DataFrame) -> DataFrame:
    """Add ``games_missed`` and ``ir_flag`` on (player_id, season)."""
    right = absences.select("player_id", "season", "games_missed", "ir_flag")
    return df.join(right, ["player_id", "season"], "left")


def college_by_name(players: DataFrame, history: DataFrame) -> DataFrame:
    """Exact-key record linkage of players to final-season college production.

    ``players`` holds (player_id, full_name, draft_season). Both sides are keyed
    by the normalised name and the draft class; among namesakes of one class the
    most receiving yards win (then the smallest college id). An empty name key
    or a missing draft class never matches. One row per player.
    """
    right = history.select(
        name_key(F.col("player_name")).alias("name_key"), "draft_season", "cfb_player_id",
        *COLLEGE_LINK_COLUMNS,
    ).where((F.col("name_key") != "") & F.col("draft_season").isNotNull())
    right = best_row_per_key(
        right, ["name_key", "draft_season"],
        [*desc(F.col("college_rec_yards")), *asc(F.col("cfb_player_id"))],
        ["cfb_player_id", *COLLEGE_LINK_COLUMNS],
    )
    left = players.select(
        "player_id", name_key(F.col("full_name")).alias("name_key"), "draft_season"
    ).dropDuplicates(["player_id"])
    joined = left.join(right, ["name_key", "draft_season"], "left")
    return joined.select("player_id", "cfb_player_id", *COLLEGE_LINK_COLUMNS)


def attach_college(df: DataFrame, linked: DataFrame) -> DataFrame:
    """Add the linked college columns; the draft record's college id stays the panel's."""
    right = linked.drop("cfb_player_id")
    return df.join(right, "player_id", "left")
