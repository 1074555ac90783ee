"""Projections, filters, deduplication and conforming of the landed feeds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelcast.functions import height_inches, nan_to_null, whole_number_text
from panelcast.operators.dedupe import asc, best_row_per_key, desc, nonnull_first
from panelcast.spec import MIN_GAMES, REGULAR_SEASON, SEASON_MEASURES, SKILL_POSITIONS


def regular_phase(df: DataFrame, column: str = "season_type", value: str = REGULAR_SEASON) -> DataFrame:
    """Keep regular-season rows; a table without the column is returned unchanged."""
    if column not in df.columns:
        return df
    return df.where(F.col(column) == F.lit(value))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every NaN in a double column becomes null."""
    return df.select(*[
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])


def land_period_rows(df: DataFrame, keys: Sequence[str], periods: Iterable[int] | None = None,
                     phase_column: str = "season_type", period: str = "season") -> DataFrame:
    """Regular-season rows of the requested periods, one per key, NaN as null.

    Rows equal on ``keys`` are exact copies in the landed feeds, so keeping any
    one is exact; ``dropDuplicates`` is a partial aggregate (map-side combine).
    """
    if periods is not None:
        df = df.where(F.col(period).isin(sorted({int(p) for p in periods})))
    return nan_as_null(regular_phase(df, phase_column)).dropDuplicates(list(keys))


def clean_panel(landed: DataFrame, positions: Sequence[str] = SKILL_POSITIONS,
                min_games: int = MIN_GAMES) -> DataFrame:
    """The player-season panel: skill positions with at least ``min_games`` games.

    Each filter applies only when its column exists (the position filter runs
    before any roster join supplies positions). The season measures are cast to
    double; ``wopr`` is ``wopr_y``, falling back to ``wopr_x``.
    """
    df = landed
    if "position" in df.columns:
        df = df.where(F.col("position").isin(list(positions)))
    if "games" in df.columns:
        df = df.where(F.col("games") >= F.lit(min_games))
    cols = df.columns
    if "wopr_y" in cols and "wopr_x" in cols:
        wopr = F.coalesce(F.col("wopr_y"), F.col("wopr_x"))
    elif "wopr_y" in cols:
        wopr = F.col("wopr_y")
    elif "wopr_x" in cols:
        wopr = F.col("wopr_x")
    elif "wopr" in cols:
        wopr = F.col("wopr")
    else:
        wopr = F.lit(None)
    out = [F.col(c) for c in ("player_id", "season", "position") if c in cols]
    out.append(F.col("games").cast("int").alias("games") if "games" in cols else F.lit(None).cast("int").alias("games"))
    for m in SEASON_MEASURES:
        if m == "racr":
            out.append(nan_to_null(wopr.cast("double")).alias("wopr"))
        if m in cols:
            out.append(nan_to_null(F.col(m).try_cast("double")).alias(m))
    return df.select(*out)


ROSTER_COLUMNS = ("player_id", "sleeper_id", "pfr_id", "name", "position", "birth_date",
                  "college", "height", "weight")


def conform_roster(crosswalk: DataFrame, positions: Sequence[str] = SKILL_POSITIONS) -> DataFrame:
    """The nine-column skill-position roster, one row per league player id.

    Among a player's copies prefer a known reference id, then a known directory
    id, then more filled columns, then the name by code point.
    """
    rows = crosswalk.where(F.col("gsis_id").isNotNull() & F.col("position").isin(list(positions)))
    rows = rows.select(
        F.col("gsis_id").alias("player_id"),
        whole_number_text(F.col("sleeper_id")).alias("sleeper_id"),
        "pfr_id", "name", "position", F.col("birthdate").alias("birth_date"),
        "college", "height", "weight",
    )
    filled = sum(F.col(c).isNotNull().cast("int") for c in ROSTER_COLUMNS[1:])
    order = [*nonnull_first(F.col("pfr_id")), *nonnull_first(F.col("sleeper_id")), -filled, F.col("name")]
    return best_row_per_key(rows, ["player_id"], order, list(ROSTER_COLUMNS[1:]))


DRAFT_COLUMNS = ("player_id", "draft_season", "draft_pick", "draft_round", "age_at_draft",
                 "college", "cfb_player_id", "car_av")


def conform_draft(draft: DataFrame) -> DataFrame:
    """One entry record per league player: earliest season, then lowest pick and round."""
    rows = draft.where(F.col("gsis_id").isNotNull()).select(
        F.col("gsis_id").alias("player_id"),
        F.col("season").alias("draft_season"), F.col("pick").alias("draft_pick"),
        F.col("round").alias("draft_round"), F.col("age").alias("age_at_draft"),
        "college", "cfb_player_id", "car_av", "pfr_player_name",
    )
    order = [
        *asc(F.col("draft_season")), *asc(F.col("draft_pick")), *asc(F.col("draft_round")),
        *nonnull_first(F.col("age_at_draft")), *nonnull_first(F.col("cfb_player_id")),
        F.col("pfr_player_name"),
    ]
    return best_row_per_key(rows, ["player_id"], order, list(DRAFT_COLUMNS[1:]))


COMBINE_COLUMNS = ("pfr_id", "season", "combine_forty", "combine_weight", "combine_height",
                   "combine_vertical", "combine_bench")


def conform_combine(combine: DataFrame) -> DataFrame:
    """One measurement record per reference id, height text converted to inches.

    The latest season wins, then the fastest forty, then the largest weight,
    vertical and bench (missing values last), then the name.
    """
    rows = combine.where(F.col("pfr_id").isNotNull()).select(
        "pfr_id", "season", "player_name",
        F.col("forty").alias("combine_forty"), F.col("wt").alias("combine_weight"),
        height_inches(F.col("ht")).alias("combine_height"),
        F.col("vertical").alias("combine_vertical"), F.col("bench").alias("combine_bench"),
    )
    order = [
        *desc(F.col("season")), *asc(F.col("combine_forty")), *desc(F.col("combine_weight")),
        *desc(F.col("combine_vertical")), *desc(F.col("combine_bench")), F.col("player_name"),
    ]
    return best_row_per_key(rows, ["pfr_id"], order, list(COMBINE_COLUMNS[1:]))
