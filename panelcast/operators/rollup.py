"""Roll event-grain feeds up to the player-season panel.

All roll-ups are Spark aggregates (partial on the map side, final after one
shuffle on the group key), and each aggregates *before* joining where the
semantics allow, so the join moves one row per group instead of every event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import nan_to_null, round_half_even
from panelcast.operators.clean import regular_phase
from panelcast.session import stored_once
from panelcast.spec import (
    COLLEGE_LOOKBACK_SEASONS,
    LONG_ABSENCE_WEEKS,
    MISSED_STATUSES,
    TOUCHDOWN_YARDS,
)
from pyspark.sql.window import Window


def crosswalk_pairs(crosswalk: DataFrame, left: str = "pfr_id", right: str = "gsis_id") -> DataFrame:
    """Distinct non-null id pairs of the crosswalk (one reference id may map to two league ids)."""
    return (crosswalk.where(F.col(left).isNotNull() & F.col(right).isNotNull())
            .select(left, right).distinct())


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of all columns of a row, one from each end. Rows are equal if both are.

    Hashing skips nulls, so which values are null is hashed too.
    """
    nulls = [F.col(c).isNull() for c in df.columns]
    return [F.xxhash64(*df.columns, *nulls).alias("_hash"), F.xxhash64(*nulls, *reversed(df.columns)).alias("_hash_back")]


def snap_share_by_player(snaps: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Mean regular-season offensive snap share per league player and season.

    Identical rows count once; a 128-bit fingerprint stands for the columns that
    are not needed later, so whole rows never move. Rows are first reduced to
    (reference id, season) sums and counts, so the join to the crosswalk moves one row per player
    season; the placeholder id of unidentified players, which holds a large
    share of the rows, collapses to one row per season before any join.
    """
    played = regular_phase(snaps, "game_type").where(F.col("pfr_player_id").isNotNull())
    rows = played.select("pfr_player_id", "season", "offense_pct", *row_fingerprint(played)).distinct()
    partial = rows.groupBy("pfr_player_id", "season").agg(
        F.sum("offense_pct").alias("pct_sum"), F.count("offense_pct").alias("pct_n")
    )
    pairs = crosswalk_pairs(crosswalk).withColumnRenamed("pfr_id", "pfr_player_id")
    mapped = partial.join(pairs, "pfr_player_id", "inner")
    return mapped.groupBy(F.col("gsis_id").alias("player_id"), "season").agg(
        F.try_divide(F.sum("pct_sum"), F.sum("pct_n")).alias("avg_snap_pct")
    )


def weekly_snap_mean(weekly: DataFrame) -> DataFrame:
    """Mean non-null weekly snap share per player and regular season; all-null groups vanish."""
    if "snap_pct" not in weekly.columns:
        return weekly.select("player_id", "season", F.lit(None).cast("double").alias("avg_snap_pct")).limit(0)
    rows = regular_phase(weekly).dropDuplicates(["player_id", "season", "week"])
    share = nan_to_null(F.col("snap_pct"))
    return (rows.where(share.isNotNull())
            .groupBy("player_id", "season").agg(F.avg(share).alias("avg_snap_pct")))


def absence_weeks(reports: DataFrame, statuses: Sequence[str] = MISSED_STATUSES) -> DataFrame:
    """One row per (player, season, week): whether the latest-modified entries mark it missed.

    ``max(struct(date_modified, missed))`` keeps the latest date and, among
    entries of that date, ``true`` if any of them is missed. Status text is
    compared exactly ('out' and 'OUT ' do not count; null does not count).
    """
    rows = regular_phase(reports, "game_type").where(F.col("gsis_id").isNotNull())
    missed = F.coalesce(F.col("report_status").isin(list(statuses)), F.lit(False))
    return rows.groupBy(F.col("gsis_id").alias("player_id"), "season", "week").agg(
        F.max(F.struct(F.col("date_modified").alias("modified"), missed.alias("missed"))).alias("latest")
    ).select("player_id", "season", "week", F.col("latest.modified").alias("date_modified"),
             F.col("latest.missed").alias("missed"))


def summarize_absence_weeks(weeks: DataFrame, threshold: int = LONG_ABSENCE_WEEKS) -> DataFrame:
    """Missed weeks per player and season, and the long-absence flag at ``threshold`` or more."""
    return weeks.groupBy("player_id", "season").agg(
        F.count_if(F.col("missed")).alias("games_missed")
    ).withColumn("ir_flag", (F.col("games_missed") >= F.lit(threshold)).cast("int"))


def injury_summary(reports: DataFrame) -> DataFrame:
    """Games missed and long-absence flag per league player and regular season."""
    return summarize_absence_weeks(absence_weeks(reports))


def late_revisions(reports: DataFrame) -> DataFrame:
    """Injury weeks per player and season whose status changed after the first report.

    The first report of a week is its entries with the earliest modification time. The
    week is revised if a status that none of them has shows up later; null is a status too.
    """
    entries = reports.where((F.col("game_type") == "REG") & F.col("gsis_id").isNotNull())
    statuses = entries.groupBy(F.col("gsis_id").alias("player_id"), "season", "week", "report_status").agg(
        F.min("date_modified").alias("first_seen"))
    weeks = statuses.groupBy("player_id", "season", "week").agg(
        (F.max("first_seen") > F.min("first_seen")).alias("revised"))
    return weeks.groupBy("player_id", "season").agg(F.count_if("revised").alias("revised_weeks"))


# Stat types kept from the college feed, per category, with their wide names.
COLLEGE_STAT_MAP = {
    "receiving": {"YDS": "rec_yards", "TD": "rec_tds", "REC": "rec_atts"},
    "rushing": {"YDS": "rush_yards", "TD": "rush_tds", "CAR": "rush_atts"},
    "passing": {"YDS": "pass_yards", "TD": "pass_tds", "INT": "pass_ints", "ATT": "pass_atts",
                "COMPLETIONS": "pass_completions"},
}
COLLEGE_WIDE_STATS = ("rec_yards", "rec_tds", "rec_atts", "rush_yards", "rush_tds", "rush_atts",
                      "pass_yards", "pass_tds", "pass_ints", "pass_atts", "pass_completions")


def pivot_college_stats(records: DataFrame) -> DataFrame:
    """Long stat records to one wide row per (cfb_player_id, college_season, team).

    A single conditional aggregate joins the three categories (no outer joins,
    so a rushing-only player keeps their name and team). Repeats are summed;
    absent stats are 0. Name and conference come from the first category that
    has one (receiving, rushing, passing), then the smallest value. A null team
    is its own group.
    """
    kept = F.lit(False)
    for cat, types in COLLEGE_STAT_MAP.items():
        kept = kept | ((F.col("category") == cat) & F.col("stat_type").isin(list(types)))
    rows = records.where(F.col("cfb_player_id").isNotNull() & kept)
    aggs = []
    for cat, types in COLLEGE_STAT_MAP.items():
        for st, wide in types.items():
            hit = (F.col("category") == cat) & (F.col("stat_type") == st)
            aggs.append(F.coalesce(F.sum(F.when(hit, F.col("stat"))), F.lit(0.0)).alias(wide))
    firsts = []
    for field in ("player_name", "conference"):
        per_cat = [F.min(F.when(F.col("category") == cat, F.col(field))) for cat in COLLEGE_STAT_MAP]
        firsts.append(F.coalesce(*per_cat).alias(field))
    wide = rows.groupBy("cfb_player_id", F.col("year").alias("college_season"), "team").agg(*firsts, *aggs)
    return wide.select("cfb_player_id", "college_season", "team", "player_name", "conference",
                       *COLLEGE_WIDE_STATS)


def seasons_present(wide: DataFrame, lookback: int = COLLEGE_LOOKBACK_SEASONS) -> DataFrame:
    """Distinct seasons in ``[s - lookback + 1, s]`` in which each id has any row, per (id, s).

    Runs on the distinct (id, season) presence table, so a window partition
    never holds more than one row per season of one player.
    """
    presence = wide.select("cfb_player_id", "college_season").distinct()
    w = (Window.partitionBy("cfb_player_id").orderBy("college_season")
         .rangeBetween(-(lookback - 1), 0))
    return presence.select("cfb_player_id", "college_season",
                           F.count("*").over(w).cast("int").alias("college_years"))


def team_share(wide: DataFrame, td_yards: int = TOUCHDOWN_YARDS, decimals: int = 4) -> DataFrame:
    """Dominator rate: a player's yards plus ``td_yards`` per touchdown over the team-season total.

    The team total is an aggregate joined back (null-safe on team), not a window,
    so a very large group never sits in one window partition. Null when the
    total is 0; negative yardage is kept.
    """
    production = (F.col("rec_yards") + F.col("rush_yards")
                  + F.lit(td_yards) * (F.col("rec_tds") + F.col("rush_tds")))
    with_prod = wide.withColumn("_production", production)
    totals = with_prod.groupBy("college_season", "team").agg(F.sum("_production").alias("_team_total"))
    joined = with_prod.join(
        totals.withColumnRenamed("team", "_t").withColumnRenamed("college_season", "_s"),
        (F.col("college_season") == F.col("_s")) & F.col("team").eqNullSafe(F.col("_t")),
        "left",
    )
    rate = F.when(F.col("_team_total") != 0, F.col("_production") / F.col("_team_total"))
    return joined.withColumn("dominator_rate", round_half_even(rate, decimals)).drop(
        "_production", "_team_total", "_t", "_s")


COLLEGE_HISTORY_COLUMNS = (
    "cfb_player_id", "player_name", "team", "conference", "college_season", "draft_season",
    "college_years", "college_rec_yards", "college_rec_tds", "college_targets",
    "college_rush_yards", "college_rush_tds", "college_rush_atts", "college_pass_yards",
    "college_pass_tds", "college_pass_ints", "college_pass_atts", "college_pass_completions",
    "college_dominator_rate",
)


def college_history(wide: DataFrame, draft_seasons: Sequence[int] | None = None) -> DataFrame:
    """Prior-history features per college player, school and season, keyed to the next draft.

    Every row of college season ``s`` gets ``draft_season = s + 1``; the
    look-back count is computed over all seasons before the draft filter.
    ``wide`` is stored first, as it is read three times and parsing its pages is costly.
    """
    wide = stored_once(wide, "college-stats")
    years = seasons_present(wide)
    shared = team_share(wide)
    out = shared.join(years, ["cfb_player_id", "college_season"], "left").select(
        "cfb_player_id", "player_name", "team", "conference", "college_season",
        (F.col("college_season") + 1).cast("int").alias("draft_season"),
        "college_years",
        F.col("rec_yards").alias("college_rec_yards"), F.col("rec_tds").alias("college_rec_tds"),
        F.col("rec_atts").alias("college_targets"), F.col("rush_yards").alias("college_rush_yards"),
        F.col("rush_tds").alias("college_rush_tds"), F.col("rush_atts").alias("college_rush_atts"),
        F.col("pass_yards").alias("college_pass_yards"), F.col("pass_tds").alias("college_pass_tds"),
        F.col("pass_ints").alias("college_pass_ints"), F.col("pass_atts").alias("college_pass_atts"),
        F.col("pass_completions").alias("college_pass_completions"),
        F.col("dominator_rate").alias("college_dominator_rate"),
    )
    if draft_seasons is not None:
        out = out.where(F.col("draft_season").isin(sorted({int(s) for s in draft_seasons})))
    return out
