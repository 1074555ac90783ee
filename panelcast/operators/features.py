"""Panel window features and the forward-looking label.

Windows partition by entity and order by period, so one exchange on the
entity serves every lag, lead and running mean (they share one ``Window``
node). A partition holds one player's seasons: bounded no matter how large
the table grows. Offsets count rows, not calendar periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.functions.numeric import safe_ratio
from panelcast.spec import (
    AGE_DISCOUNT_PEAK,
    AGE_DISCOUNT_RATE,
    DEFAULT_SPEC,
    FEATURE_COLUMNS,
    LABEL_MIN_GAMES,
    LABEL_WEIGHT_NEXT,
    LABEL_WEIGHT_NEXT2,
    SKILL_POSITIONS,
    PanelSpec,
)


def panel_window(spec: PanelSpec = DEFAULT_SPEC) -> Window:
    return Window.partitionBy(spec.entity).orderBy(spec.period)


def rookie_flag(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, cohort: str = "draft_season") -> Column:
    """1 in the entity's entry period (the draft season), else 0; a null cohort gives 0.

    Without a cohort column the entity's earliest period counts as the first.
    """
    if cohort in df.columns:
        return F.coalesce((F.col(spec.period) == F.col(cohort)).cast("int"), F.lit(0))
    first = F.min(spec.period).over(Window.partitionBy(spec.entity))
    return (F.col(spec.period) == first).cast("int")


def lagged(value: str, n: int, spec: PanelSpec = DEFAULT_SPEC, default=0) -> Column:
    """``value`` n rows earlier for the same entity; no row or a null value gives ``default``."""
    return F.coalesce(F.lag(value, n).over(panel_window(spec)), F.lit(default))


def lead(value: str, n: int, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """``value`` n rows later for the same entity; null when there is none."""
    return F.lead(value, n).over(panel_window(spec))


def prior_running_mean(value: str, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """Mean of non-null ``value`` over the entity's earlier rows only; 0 when there is none."""
    w = panel_window(spec).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.avg(value).over(w), F.lit(0.0))


def lagged_points_columns(spec: PanelSpec = DEFAULT_SPEC) -> list[Column]:
    return [lagged(spec.measure, 1, spec, 0.0).cast("double").alias("ppr_pts_prev1"),
            lagged(spec.measure, 2, spec, 0.0).cast("double").alias("ppr_pts_prev2")]


def absence_history_columns(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> list[Column]:
    """Previous-row absence and long-absence flag, and the career mean of earlier absences."""
    if "games_missed" in df.columns:
        prev_missed = lagged("games_missed", 1, spec, 0).cast("bigint")
        rate = prior_running_mean("games_missed", spec)
    else:
        prev_missed, rate = F.lit(0).cast("bigint"), F.lit(0.0)
    prev_ir = lagged("ir_flag", 1, spec, 0).cast("int") if "ir_flag" in df.columns else F.lit(0)
    return [prev_missed.alias("games_missed_prev1"), prev_ir.alias("ir_flag_prev1"),
            rate.alias("career_games_missed_rate")]


def next_outcome_columns(spec: PanelSpec = DEFAULT_SPEC) -> list[Column]:
    return [lead(spec.measure, 1, spec).alias("ppr_pts_next"),
            lead(spec.measure, 2, spec).alias("ppr_pts_next2"),
            lead(spec.exposure, 1, spec).cast("int").alias("games_next"),
            lead(spec.exposure, 2, spec).cast("int").alias("games_next2")]


def age_discount(age: Column, rate: float = AGE_DISCOUNT_RATE, peak: float = AGE_DISCOUNT_PEAK) -> Column:
    """1 / (1 + rate * max(0, age - peak)); a null age gives null (greatest() would skip it)."""
    over = F.when(age > F.lit(peak), age - F.lit(peak)).otherwise(F.lit(0.0))
    return F.when(age.isNotNull(), F.lit(1.0) / (F.lit(1.0) + F.lit(rate) * over))


def forward_label_columns(last_period: int, spec: PanelSpec = DEFAULT_SPEC,
                          min_games: int = LABEL_MIN_GAMES,
                          w1: float = LABEL_WEIGHT_NEXT, w2: float = LABEL_WEIGHT_NEXT2,
                          age: str | None = "age_at_season") -> list[Column]:
    """The age-discounted two-period forward value and ``has_next_season``.

    Expects ``ppr_pts_next``/``ppr_pts_next2``/``games_next``/``games_next2``.
    Periods at or after ``last_period - 1`` are censored unless both future
    periods are valid. Without an age column the discount is 1.
    """
    y1, y2 = F.col("ppr_pts_next"), F.col("ppr_pts_next2")
    ok1 = F.coalesce(y1.isNotNull() & (F.col("games_next") >= F.lit(min_games)), F.lit(False))
    ok2 = F.coalesce(y2.isNotNull() & (F.col("games_next2") >= F.lit(min_games)), F.lit(False))
    boundary = F.col(spec.period) >= F.lit(last_period - 1)
    d = age_discount(F.col(age)) if age else F.lit(1.0)
    value = (F.when(ok1 & ok2, (F.lit(w1) * y1 + F.lit(w2) * y2) * d)
             .when(ok1 & ~boundary, y1 * d))
    return [d.alias("age_discount"), value.alias("dynasty_value"),
            (ok1 & ~boundary).alias("has_next_season")]


def usage_rate_columns(df: DataFrame) -> list[Column]:
    """Per-game rates; null when games is 0 or null; a missing touchdown column counts as 0."""
    games = F.col("games")
    tds = sum(F.coalesce(F.col(c), F.lit(0.0)) if c in df.columns else F.lit(0.0)
              for c in ("receiving_tds", "rushing_tds", "passing_tds"))

    def per_game(c: str) -> Column:
        num = F.col(c) if c in df.columns else F.lit(None).cast("double")
        return safe_ratio(num, games)

    return [safe_ratio(tds, games).alias("td_rate"),
            per_game("targets").alias("targets_per_game"),
            per_game("carries").alias("carries_per_game"),
            per_game("fantasy_points_ppr").alias("ppr_per_game")]


def position_dummies(positions: Sequence[str] = SKILL_POSITIONS, column: str = "position") -> list[Column]:
    """``pos_<value>`` 1/0 columns; a null position gives all zeros."""
    return [F.coalesce((F.col(column) == F.lit(p)).cast("int"), F.lit(0)).alias(f"pos_{p}")
            for p in positions]


def last_period_of(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> int:
    """The largest period in the table: a one-value aggregate."""
    value = df.agg(F.max(spec.period)).first()[0]
    if value is None:
        raise ValueError("the panel is empty; no last period")
    return int(value)


MODEL_ID_COLUMNS = ("player_id", "full_name", "position", "season")
MODEL_LABEL_COLUMNS = ("dynasty_value", "ppr_pts_next", "age_discount")


def derive_panel_features(clean: DataFrame, last_period: int | None = None,
                          spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every window feature, the label and the rates on the whole clean panel, in one pass."""
    if last_period is None:
        last_period = last_period_of(clean, spec)
    base = clean.select(
        "*",
        rookie_flag(clean, spec).alias("is_rookie"),
        *lagged_points_columns(spec),
        *absence_history_columns(clean, spec),
        *next_outcome_columns(spec),
        *usage_rate_columns(clean),
        *position_dummies(),
    )
    age = "age_at_season" if "age_at_season" in clean.columns else None
    return base.select("*", *forward_label_columns(last_period, spec, age=age))


def model_ready(clean: DataFrame, last_period: int | None = None,
                spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The modelling table: labelled rows with a known age, identifiers, label columns and features."""
    derived = derive_panel_features(clean, last_period, spec)
    kept = derived.where(F.col("has_next_season") & F.col("dynasty_value").isNotNull()
                         & F.col("age_at_season").isNotNull())
    cols = [c for c in MODEL_ID_COLUMNS if c in kept.columns] + list(MODEL_LABEL_COLUMNS)
    cols += [c for c in FEATURE_COLUMNS if c in kept.columns and c not in cols]
    return kept.select(*cols)
