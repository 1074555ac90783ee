"""Time-based train / validation / test split with a leakage guard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.spec import FUTURE_COLUMNS


@dataclass(frozen=True)
class SplitSeasons:
    train_end: int
    validation: int
    test: int

    @classmethod
    def derived(cls, last_season: int) -> SplitSeasons:
        """Test on the last labelled season, validate on the one before, train on the rest."""
        return cls(last_season - 2, last_season - 1, last_season)


REFERENCE_SEASONS = SplitSeasons(2021, 2022, 2023)


def check_no_leakage(features: Sequence[str]) -> None:
    """Refuse features derived from future seasons."""
    leaked = sorted(set(features) & set(FUTURE_COLUMNS))
    if leaked:
        raise ValueError(f"future-derived columns cannot be features: {', '.join(leaked)}")


def split_column(seasons: SplitSeasons, period: str = "season"):
    p = F.col(period)
    return (F.when(p <= F.lit(seasons.train_end), F.lit("train"))
            .when(p == F.lit(seasons.validation), F.lit("validation"))
            .when(p == F.lit(seasons.test), F.lit("test")))


def assign_split(df: DataFrame, seasons: SplitSeasons, period: str = "season") -> DataFrame:
    """Add ``split``; rows of other seasons are left out."""
    return df.withColumn("split", split_column(seasons, period)).where(F.col("split").isNotNull())


def derive_seasons(df: DataFrame, period: str = "season") -> SplitSeasons:
    last = df.agg(F.max(period)).first()[0]
    if last is None:
        raise ValueError("no labelled rows to split")
    return SplitSeasons.derived(int(last))


def require_nonempty(split_df: DataFrame) -> dict[str, int]:
    """Row count per split (three values); raise naming any empty split."""
    counts = {r["split"]: r["count"] for r in split_df.groupBy("split").count().collect()}
    for name in ("train", "validation", "test"):
        if counts.get(name, 0) == 0:
            raise ValueError(f"the {name} split is empty")
    return counts
