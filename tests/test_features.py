"""Window features and the forward label on small built panels."""

import pytest

from panelcast.operators.features import forward_label_columns, lagged_points_columns, next_outcome_columns

PANEL_DDL = "player_id string, season int, fantasy_points_ppr double, games int, age_at_season double"


def _label(spark, rows, last):
    panel = spark.createDataFrame(rows, PANEL_DDL)
    base = panel.select("player_id", "season", "age_at_season", *next_outcome_columns())
    out = base.select("player_id", "season", *forward_label_columns(last))
    return {(r.player_id, r.season): (r.dynasty_value, r.has_next_season) for r in out.collect()}


def test_label_cases(spark):
    rows = [
        # age 21: both seasons valid -> 0.4*200 + 0.6*300, no discount
        ("a", 2019, 50.0, 16, 21.0), ("a", 2020, 200.0, 16, 22.0), ("a", 2021, 300.0, 16, 23.0),
        # age 23: both valid -> (40 + 30) / 1.04
        ("b", 2019, 80.0, 16, 23.0), ("b", 2020, 100.0, 16, 24.0), ("b", 2021, 50.0, 10, 25.0),
        # boundary season 2022 without a valid second season -> null, no next season
        ("c", 2022, 90.0, 16, 25.0), ("c", 2023, 110.0, 16, 26.0),
        # age 27, one valid season (the second has too few games), not at the boundary -> 120 / 1.2
        ("d", 2018, 60.0, 16, 27.0), ("d", 2019, 120.0, 16, 28.0), ("d", 2020, 300.0, 2, 29.0),
        # null age gives a null value
        ("e", 2019, 60.0, 16, None), ("e", 2020, 70.0, 16, None), ("e", 2021, 80.0, 16, None),
    ]
    got = _label(spark, rows, last=2023)
    assert got[("a", 2019)][0] == pytest.approx(260.0)
    assert got[("b", 2019)][0] == pytest.approx(67.3077, abs=1e-4)
    assert got[("c", 2022)] == (None, False)
    assert got[("d", 2018)][0] == pytest.approx(100.0) and got[("d", 2018)][1] is True
    assert got[("e", 2019)][0] is None
    assert got[("a", 2021)] == (None, False)


def test_lags_count_rows_and_fill_zero(spark):
    rows = [("a", 2015, 10.0, 16, 24.0), ("a", 2018, 30.0, 16, 27.0), ("a", 2019, None, 16, 28.0),
            ("a", 2020, 50.0, 16, 29.0), ("b", 2020, 7.0, 5, 22.0)]
    panel = spark.createDataFrame(rows, PANEL_DDL)
    got = {(r.player_id, r.season): (r.ppr_pts_prev1, r.ppr_pts_prev2)
           for r in panel.select("player_id", "season", *lagged_points_columns()).collect()}
    assert got == {("a", 2015): (0.0, 0.0), ("a", 2018): (10.0, 0.0), ("a", 2019): (30.0, 10.0),
                   ("a", 2020): (0.0, 30.0), ("b", 2020): (0.0, 0.0)}
