"""Joins that add to the player-season panel: the values they bring, and that they never change its rows."""

from panelcast.operators import enrich


def _by_id(df, *columns):
    return {r.player_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_the_panels_position_wins_and_the_roster_fills_gaps(spark):
    roster = spark.createDataFrame(
        [("a", "Al Roy", "2000-01-02", "11", "pA", "Yale", "72", "200", "WR"), ("b", "Bo", None, None, None, None, None, None, "TE")],
        "player_id string, name string, birth_date string, sleeper_id string, pfr_id string, college string, "
        "height string, weight string, position string")
    panel = spark.createDataFrame([("a", 2020, "RB"), ("b", 2020, None), ("c", 2020, "QB")], "player_id string, season int, position string")
    got = enrich.attach_roster(panel, roster)
    assert _by_id(got, "position", "full_name", "pfr_id") == {
        "a": ("RB", "Al Roy", "pA"), "b": ("TE", "Bo", None), "c": ("QB", None, None)}
    assert _by_id(enrich.attach_roster(panel.drop("position"), roster), "position") == {"a": ("WR",), "b": ("TE",), "c": (None,)}


def test_directory_status_joins_on_known_ids_only(spark):
    directory = spark.createDataFrame(
        [("11", "Active", None, 1, 40), (None, "Inactive", "IR", 2, 50)],
        "sleeper_id string, status string, injury_status string, depth_chart_order int, search_rank int")
    panel = spark.createDataFrame([("a", "11"), ("b", None), ("c", "12")], "player_id string, sleeper_id string")
    got = enrich.attach_directory_status(panel, directory)
    assert _by_id(got, "status", "search_rank") == {"a": ("Active", 40), "b": (None, None), "c": (None, None)}
    bare = panel.drop("sleeper_id")
    assert enrich.attach_directory_status(bare, directory).columns == bare.columns


def test_usage_and_absences_join_on_player_and_season(spark):
    panel = spark.createDataFrame([("a", 2020), ("a", 2021), ("b", 2020)], "player_id string, season int")
    usage = spark.createDataFrame([("a", 2021, 0.5), ("b", 2021, 0.9)], "player_id string, season int, avg_snap_pct double")
    absences = spark.createDataFrame([("a", 2020, 5, 1), ("b", 2020, 0, 0)], "player_id string, season int, games_missed long, ir_flag int")
    got = enrich.attach_period_absence(enrich.attach_period_usage(panel, usage), absences)
    assert sorted(map(tuple, got.select("player_id", "season", "avg_snap_pct", "games_missed", "ir_flag").collect())) == [
        ("a", 2020, None, 5, 1), ("a", 2021, 0.5, None, None), ("b", 2020, None, 0, 0)]


def test_players_without_a_pick_are_undrafted(spark):
    draft = spark.createDataFrame([("a", 12, 1, 21.0, 2019, "al-roy-1"), ("b", None, None, None, 2018, None)],
                                  "player_id string, draft_pick int, draft_round int, age_at_draft double, "
                                  "draft_season int, cfb_player_id string")
    panel = spark.createDataFrame([("a",), ("b",), ("c",)], "player_id string")
    got = enrich.attach_entry_record(panel, draft)
    assert _by_id(got, "draft_pick", "draft_season", "is_undrafted") == {
        "a": (12, 2019, 0), "b": (None, 2018, 1), "c": (None, None, 1)}


def test_combine_reaches_players_through_the_roster(spark):
    combine = spark.createDataFrame([("pA", 4.4, 200, 72, 36.0, 20), ("pX", 4.9, 300, 76, 28.0, 30)],
                                    "pfr_id string, combine_forty double, combine_weight int, combine_height int, "
                                    "combine_vertical double, combine_bench int")
    roster = spark.createDataFrame([("a", "pA"), ("b", None), ("c", "pC")], "player_id string, pfr_id string")
    linked = enrich.combine_by_crosswalk(combine, roster)
    assert _by_id(linked, "pfr_id", "combine_forty") == {"a": ("pA", 4.4)}
    got = enrich.attach_combine(roster, linked)
    assert _by_id(got, "combine_forty", "combine_bench") == {"a": (4.4, 20), "b": (None, None), "c": (None, None)}


def test_names_link_within_a_draft_class(spark):
    numbers = [c for c in enrich.COLLEGE_LINK_COLUMNS if c != "college_rec_yards"]
    history = spark.createDataFrame(
        [("Al Roy Jr.", 2019, "c2", 900.0), ("AL ROY", 2019, "c1", 100.0), ("Al Roy", 2020, "c3", 999.0),
         ("Bo Day", 2019, "c9", 50.0), ("Bo Day", 2019, "c8", 50.0), ("!", 2019, "c7", 1.0), ("Cy", None, "c6", 1.0)],
        "player_name string, draft_season int, cfb_player_id string, college_rec_yards double")
    history = history.selectExpr("*", *[f"1.0D AS {c}" for c in numbers])
    players = spark.createDataFrame(
        [("a", "Al Roy III", 2019), ("a", "Al Roy III", 2019), ("b", "Bo Day", 2019), ("c", "Cy", None), ("d", None, 2019)],
        "player_id string, full_name string, draft_season int")
    linked = enrich.college_by_name(players, history)
    assert linked.count() == 4
    assert _by_id(linked, "cfb_player_id", "college_rec_yards") == {
        "a": ("c2", 900.0), "b": ("c8", 50.0), "c": (None, None), "d": (None, None)}
    panel = players.distinct().selectExpr("player_id", "'own' AS cfb_player_id")
    assert _by_id(enrich.attach_college(panel, linked), "cfb_player_id", "college_rec_yards")["a"] == ("own", 900.0)
