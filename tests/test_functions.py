"""Column helpers on small hand-built rows, odd values included."""

import math

from pyspark.sql import functions as F

from panelcast.functions import age_at_period, height_inches, name_key, nan_to_null, round_half_even, \
    whole_number_text


def _one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_name_key_examples(spark):
    names = ["D'Arcy  O.-Lee Jr.", "A B II Jr", "A B Jr II", "A B V", "José", None, "  SMITH\tJR ", "A B III"]
    got = _one_column(spark, names, "name string", name_key)
    assert got == ["darcy olee", "a b", "a b jr", "a b v", "jos", "", "smithjr", "a b"]


def test_name_key_ignores_case(spark):
    got = _one_column(spark, ["Ja'Marr Chase", "JA'MARR CHASE"], "name string", name_key)
    assert got[0] == got[1] == "jamarr chase"


def test_height_text_to_inches(spark):
    texts = ["6-3", "5-11", " 6 - 2 ", "75", "74.5", "-5", "6-3.5", "6-3-1", "6'3\"", "tall", "", None]
    got = _one_column(spark, texts, "ht string", height_inches)
    assert got == [75.0, 71.0, 74.0, 75.0, 74.5, -5.0, None, None, None, None, None, None]


def test_whole_number_text(spark):
    got = _one_column(spark, [12345.0, float("nan"), None, 7.0], "v double", whole_number_text)
    assert got == ["12345", None, None, "7"]


def test_age_at_period(spark):
    rows = [("2000-09-01", 2023), ("1995-03-04", 2020), ("unknown", 2020), ("03/04/1995", 2020),
            ("0000-00-00", 2020), ("", 2020), (None, 2020), ("1999-02-30", 2020)]
    df = spark.createDataFrame(rows, "birth_date string, season int")
    got = [r[0] for r in df.select(age_at_period(F.col("birth_date"), F.col("season"))).collect()]
    assert got[0] == 23.0
    assert got[1] == round((25 * 365 + 6 + 181) / 365.25, 1) or abs(got[1] - 25.5) < 0.11
    assert got[2:] == [None] * 6


def test_round_half_even_and_nan(spark):
    got = _one_column(spark, [24.5, 25.5, 0.125], "v double", lambda c: round_half_even(c, 0))
    assert got == [24.0, 26.0, 0.0]
    got = _one_column(spark, [float("nan"), 1.5, None], "v double", nan_to_null)
    assert got == [None, 1.5, None]
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)
