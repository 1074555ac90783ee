"""Team context, differing totals and draft returns on small tables worked out by hand."""

from panelcast.operators.context import cohort_returns, differing_totals, team_context


def test_team_context(spark):
    weeks = [("a", 2020, 1, "SEA", 6, 1), ("a", 2020, 2, "SEA", 4, None), ("b", 2020, 1, "SEA", 10, 3), ("c", 2020, 1, "SEA", None, 0),
             # "b" leaves and "a" plays one week for each team: the later one counts
             ("a", 2021, 1, "SEA", 8, 0), ("a", 2021, 2, "DEN", 0, 2), ("c", 2021, 1, "SEA", 2, 0), ("b", 2021, 3, None, 5, 5),
             # a year without the team
             ("c", 2023, 1, "SEA", 1, 1)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in team_context(spark.createDataFrame(
        weeks, "player_id string, season int, week int, recent_team string, targets int, carries int")).collect()}
    assert got == {
        ("a", 2020): ("SEA", 20, 4, 0.5, 1, None, None), ("b", 2020): ("SEA", 20, 4, 0.5, 1, None, None),
        ("c", 2020): ("SEA", 20, 4, 0.0, 3, None, None), ("a", 2021): ("DEN", 0, 2, None, 1, None, None),
        ("c", 2021): ("SEA", 10, 0, 0.2, 2, 0.5, 0.75), ("c", 2023): ("SEA", 1, 1, 1.0, 1, None, None)}


def test_differing_totals(spark):
    seasons = spark.createDataFrame([("a", 2020, 2, 10.0), ("b", 2020, 1, None), ("c", 2020, 1, 3.0)],
                                    "player_id string, season int, games int, points double")
    weeks = spark.createDataFrame([("a", 2020, 4.0), ("a", 2020, 5.0), ("b", 2020, 0.004), ("d", 2020, None)],
                                  "player_id string, season int, points double")
    got = {tuple(r) for r in differing_totals(seasons, weeks, ["games", "points"]).collect()}
    assert got == {("a", 2020, "points", 10.0, 9.0, 1.0), ("c", 2020, "games", 1.0, None, None), ("c", 2020, "points", 3.0, None, None),
                   ("d", 2020, "games", None, 1.0, None), ("d", 2020, "points", None, 0.0, None)}


def test_cohort_returns(spark):
    entries = spark.createDataFrame([("a", 2018, 1), ("b", 2018, 1), ("c", 2019, 1), ("late", 2020, 1), ("early", 2016, 1), ("d", 2018, 2)],
                                    "player_id string, draft_season int, round int")
    seasons = spark.createDataFrame([("a", 2018, 10.0), ("a", 2020, 5.0), ("a", 2021, 99.0), ("c", 2021, None), ("x", 2017, 1.0), ("late", 2020, 50.0)],
                                    "player_id string, season int, fantasy_points_ppr double")
    got = {r["round"]: tuple(r)[1:] for r in cohort_returns(entries, seasons, ["round"]).collect()}
    assert got == {1: (3, 5.0, 0.0, 2 / 3), 2: (1, 0.0, 0.0, 0.0)}
    assert cohort_returns(entries, seasons.limit(0), ["round"]).collect() == []
