"""Numbers read from text, and roll-ups that take every season of their feed."""

from pyspark.sql import functions as F

from panelcast.functions.heights import height_inches
from panelcast.functions.numeric import decimal_number
from panelcast.plans import landing


def test_only_decimal_numbers_are_read(spark):
    texts = ["74.5", " -5 ", "1e3", ".5", "NaN", "Infinity", "5d", "7f", "", "6-3", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        decimal_number(F.col("t")).alias("n"), height_inches(F.col("t")).alias("h")).collect()
    assert [r.n for r in rows] == [74.5, -5.0, 1000.0, 0.5] + [None] * 7
    assert [r.h for r in rows] == [74.5, -5.0, 1000.0, 0.5] + [None] * 5 + [75.0, None]


def test_injuries_of_a_later_season_are_kept(spark, sf0001, tmp_path):
    reports = spark.read.parquet(f"{sf0001}/injury_reports.parquet")
    reports.withColumn("season", F.when(F.col("season") == 2024, 2031).otherwise(F.col("season"))).write.parquet(
        str(tmp_path / "injury_reports.parquet"))
    seasons = {r.season for r in landing.build_injury_summary(spark, str(tmp_path)).select("season").distinct().collect()}
    assert 2031 in seasons and 2024 not in seasons
