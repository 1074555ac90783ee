"""What surrounds a player-season: the team's volume, work left by players who went, and agreement between feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.functions.numeric import safe_ratio
from panelcast.operators.quantiles import exact_percentiles


def team_context(weekly: DataFrame) -> DataFrame:
    """One row per player and season: the main team's volume, the player's part in it, and vacated work.

    Expects one row per player, season and week. The main team has most of the player's weeks; of equals, the one
    played for last. Vacated shares are the parts of the team's targets and carries of the season before that went to
    players who have no row for the team now; null without such a total.
    """
    stints = weekly.where(F.col("recent_team").isNotNull()).groupBy("season", F.col("recent_team").alias("team"), "player_id").agg(
        F.count("*").alias("weeks"), F.max("week").alias("last_week"),
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("targets", "carries")])
    later = F.lead("season").over(Window.partitionBy("team", "player_id").orderBy("season"))
    stints = stints.withColumn("left_team", ~F.coalesce(later == F.col("season") + 1, F.lit(False)))

    totals = stints.groupBy("team", "season").agg(*[
        total for c in ("targets", "carries") for total in (
            F.sum(c).alias(f"team_{c}"), F.coalesce(F.sum(F.when(F.col("left_team"), F.col(c))), F.lit(0)).alias(f"gone_{c}"))])
    team = Window.partitionBy("team").orderBy("season")  # one row per season
    before = F.lag("season").over(team) == F.col("season") - 1
    vacated = [F.when(before, safe_ratio(F.lag(f"gone_{c}").over(team), F.lag(f"team_{c}").over(team))).alias(name)
               for c, name in (("targets", "vacated_target_share"), ("carries", "vacated_carry_share"))]
    totals = totals.select("team", "season", "team_targets", "team_carries", *vacated)

    rank = F.rank().over(Window.partitionBy("season", "team").orderBy(F.desc("targets"))).cast("int")
    main = stints.withColumn("target_rank", rank).groupBy("player_id", "season").agg(F.max(F.struct(
        "weeks", "last_week", "team", "targets", "target_rank")).alias("main")).select("player_id", "season", "main.*")
    return main.join(totals, ["team", "season"]).select(
        "player_id", "season", "team", "team_targets", "team_carries", safe_ratio(F.col("targets"), F.col("team_targets")).alias(
            "target_share"), "target_rank", "vacated_target_share", "vacated_carry_share")


def differing_totals(seasonal: DataFrame, weekly: DataFrame, measures: Sequence[str], tolerance: float = 0.005) -> DataFrame:
    """Every total of a player-season on which a seasonal and a weekly table disagree.

    ``games`` is compared with the number of weekly rows, each other measure with their sum; null values count as 0.
    If only one table has the player-season, the other's totals are null.
    """
    keys = ["player_id", "season"]
    value = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    left = seasonal.select(*keys, F.struct(*[value(m).alias(m) for m in measures]).alias("s"))
    sums = [F.count("*").cast("double") if m == "games" else F.sum(value(m)) for m in measures]
    right = weekly.groupBy(*keys).agg(*[s.alias(m) for s, m in zip(sums, measures)]).select(*keys, F.struct(*measures).alias("w"))
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"s.{m}").alias("season_total"), F.col(f"w.{m}").alias(
        "weekly_total")) for m in measures])
    rows = left.join(right, keys, "full").select(*keys, F.inline(pairs))
    difference = F.col("season_total") - F.col("weekly_total")
    return rows.withColumn("difference", difference).where(F.col("difference").isNull() | (F.abs("difference") > tolerance))


def cohort_returns(entries: DataFrame, seasonal: DataFrame, groups: Sequence[str], years: int = 3,
                   measure: str = "fantasy_points_ppr") -> DataFrame:
    """What each group of entrants was worth over its first ``years`` seasons.

    ``entries`` has (player_id, draft_season) and the ``groups``. A class counts only if all its first seasons lie
    within those of ``seasonal``, so recent ones don't look worse for want of time. Players who never played count as 0.
    """
    span = seasonal.agg(F.min("season").alias("first"), F.max("season").alias("last")).first()
    observed = entries.where(F.col("draft_season").between(F.lit(span["first"]), F.lit(span["last"]) - (years - 1)))
    played = seasonal.select(F.col("player_id").alias("id"), "season", F.coalesce(measure, F.lit(0.0)).alias("points"))
    early = (F.col("player_id") == F.col("id")) & F.col("season").between(F.col("draft_season"), F.col("draft_season") + (years - 1))
    players = observed.join(played, early, "left").groupBy("player_id", "draft_season", *groups).agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"), F.count("season").alias("seasons"))
    means = players.groupBy(*groups).agg(F.count("*").alias("players"), F.avg("points").alias("mean_points"), F.avg(
        (F.col("seasons") > 0).cast("int")).alias("played_share"))
    medians = exact_percentiles(players, groups, "points", (0.5,)).select(*groups, F.col("q0").alias("median_points"))
    return means.join(medians, list(groups)).select(*groups, "players", "mean_points", "median_points", "played_share")
