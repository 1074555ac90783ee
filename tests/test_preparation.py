"""Cleaning, college roll-ups and panel features on built rows, with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators import clean, features, rollup

RECORDS = "cfb_player_id string, year int, team string, player_name string, conference string, category string, stat_type string, stat double"


def test_panel_keeps_skill_positions_with_enough_games(spark):
    rows = [("a", 2020, "WR", 16, "10.5", 0.2, 0.3), ("b", 2020, "K", 16, "1", 0.1, 0.1), ("c", 2020, "RB", 3, "2", 0.1, 0.1),
            ("d", 2020, "TE", 4, "n/a", None, 0.7), ("e", 2020, "QB", None, "3", 0.1, 0.1), ("f", 2020, None, 16, "3", 0.1, 0.1)]
    landed = spark.createDataFrame(rows, "player_id string, season int, position string, games long, targets string, wopr_y double, wopr_x double")
    got = {r.player_id: (r.games, r.targets, r.wopr) for r in clean.clean_panel(landed).collect()}
    assert got == {"a": (16, 10.5, 0.2), "d": (4, None, 0.7)}
    only_x = clean.clean_panel(landed.drop("wopr_y", "position", "games")).collect()
    assert {r.player_id: r.wopr for r in only_x}["a"] == 0.3 and len(only_x) == 6


def test_college_records_become_one_row_per_player_season_and_team(spark):
    rows = [("1", 2019, "Yale", "Al", "Ivy", "receiving", "YDS", 100.0), ("1", 2019, "Yale", "Al", "Ivy", "receiving", "YDS", 20.0),
            ("1", 2019, "Yale", "Al R", None, "rushing", "TD", 2.0), ("1", 2019, "Yale", "Al", "Ivy", "receiving", "LONG", 60.0),
            ("1", 2020, None, "Al", "Ivy", "passing", "COMPLETIONS", 9.0), ("2", 2019, "Yale", "Bo", "Ivy", "rushing", "YDS", 40.0),
            (None, 2019, "Yale", "No", "Ivy", "rushing", "YDS", 5.0), ("3", 2019, "Yale", "Cy", "Ivy", "kicking", "PTS", 5.0)]
    wide = rollup.pivot_college_stats(spark.createDataFrame(rows, RECORDS))
    got = {(r.cfb_player_id, r.college_season, r.team): (r.player_name, r.rec_yards, r.rush_tds, r.rush_yards, r.pass_completions)
           for r in wide.collect()}
    assert got == {("1", 2019, "Yale"): ("Al", 120.0, 2.0, 0.0, 0.0), ("1", 2020, None): ("Al", 0.0, 0.0, 0.0, 9.0),
                   ("2", 2019, "Yale"): ("Bo", 0.0, 0.0, 40.0, 0.0)}
    # Al: 120 yards and 2 touchdowns of 20 yards each; Bo: 40 yards; a team without production has no share
    share = {(r.cfb_player_id, r.college_season): r.dominator_rate for r in rollup.team_share(wide).collect()}
    assert share == {("1", 2019): 0.8, ("2", 2019): 0.2, ("1", 2020): None}


def test_college_years_look_back_four_seasons(spark):
    rows = [("1", y, t, "Al", "Ivy", "rushing", "YDS", 10.0) for y, t in
            [(2012, "A"), (2013, "A"), (2013, "B"), (2015, "A"), (2016, "A"), (2020, "A")]]
    wide = rollup.pivot_college_stats(spark.createDataFrame(rows, RECORDS))
    got = {r.college_season: r.college_years for r in rollup.seasons_present(wide).collect()}
    assert got == {2012: 1, 2013: 2, 2015: 3, 2016: 3, 2020: 1}
    history = rollup.college_history(wide, [2014, 2017]).collect()
    assert sorted((r.draft_season, r.team, r.college_years, r.college_rush_yards) for r in history) == [
        (2014, "A", 2, 10.0), (2014, "B", 2, 10.0), (2017, "A", 3, 10.0)]


def test_college_history_computes_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(team):
        read.add(1)
        return team

    rows = [(str(i), 2019, "Yale", "Al", "Ivy", "rushing", "YDS", 10.0) for i in range(5)]
    wide = rollup.pivot_college_stats(spark.createDataFrame(rows, RECORDS)).withColumn("team", counted("team"))
    assert len(rollup.college_history(wide).collect()) == 5
    assert read.value == 5


def test_first_season_flag(spark):
    panel = spark.createDataFrame([("a", 2019, 2019), ("a", 2020, 2019), ("b", 2020, None)], "player_id string, season int, draft_season int")
    flag = lambda df: {(r.player_id, r.season): r.f for r in df.select("player_id", "season", features.rookie_flag(df).alias("f")).collect()}
    assert flag(panel) == {("a", 2019): 1, ("a", 2020): 0, ("b", 2020): 0}
    assert flag(panel.drop("draft_season")) == {("a", 2019): 1, ("a", 2020): 0, ("b", 2020): 1}


def test_absence_history_uses_earlier_rows_only(spark):
    panel = spark.createDataFrame([("a", 2018, 4, 1), ("a", 2019, None, None), ("a", 2021, 2, 0), ("a", 2022, 9, 1), ("b", 2022, 7, 1)],
                                  "player_id string, season int, games_missed long, ir_flag int")
    cols = lambda df: {(r.player_id, r.season): (r.games_missed_prev1, r.ir_flag_prev1, r.career_games_missed_rate)
                       for r in df.select("player_id", "season", *features.absence_history_columns(df)).collect()}
    assert cols(panel) == {("a", 2018): (0, 0, 0.0), ("a", 2019): (4, 1, 4.0), ("a", 2021): (0, 0, 4.0),
                           ("a", 2022): (2, 0, 3.0), ("b", 2022): (0, 0, 0.0)}
    assert set(cols(panel.drop("games_missed", "ir_flag")).values()) == {(0, 0, 0.0)}


def test_rates_and_position_columns(spark):
    panel = spark.createDataFrame([("a", "WR", 10, 3.0, None, 50.0, 120.0), ("b", None, 0, 1.0, 1.0, 5.0, 1.0)],
                                  "player_id string, position string, games int, receiving_tds double, rushing_tds double, "
                                  "targets double, fantasy_points_ppr double")
    got = {r.player_id: r for r in panel.select("player_id", *features.usage_rate_columns(panel), *features.position_dummies()).collect()}
    a, b = got["a"], got["b"]
    assert (a.td_rate, a.targets_per_game, a.carries_per_game, a.ppr_per_game) == pytest.approx((0.3, 5.0, None, 12.0))
    assert (b.td_rate, b.targets_per_game, b.ppr_per_game) == (None, None, None)
    assert (a.pos_QB, a.pos_RB, a.pos_WR, a.pos_TE) == (0, 0, 1, 0)
    assert (b.pos_QB, b.pos_RB, b.pos_WR, b.pos_TE) == (0, 0, 0, 0)


def test_training_rows_have_a_label_and_an_age(spark):
    rows = [(p, s, "WR", 16, 100.0 + s - 2018, age) for p, age in (("a", 22.0), ("b", None)) for s in range(2018, 2022)]
    panel = spark.createDataFrame(rows, "player_id string, season int, position string, games int, fantasy_points_ppr double, age_at_season double")
    ready = features.model_ready(panel)
    got = {(r.player_id, r.season): (r.dynasty_value, r.ppr_pts_prev1) for r in ready.collect()}
    # 2020 and 2021 lack two later seasons; player b has no age
    assert got == {("a", 2018): (pytest.approx(0.4 * 101 + 0.6 * 102), 0.0), ("a", 2019): (pytest.approx(0.4 * 102 + 0.6 * 103), 100.0)}
    assert "games_next" not in ready.columns
