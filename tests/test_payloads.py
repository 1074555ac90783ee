"""Pages as web APIs send them, made up for these tests: failed requests, broken bodies and odd values among them."""

import datetime as dt
import json

from panelcast.sources import payloads

T = [dt.datetime(2024, 1, d) for d in range(1, 5)]


def test_newest_directory_entry_of_wanted_positions(spark):
    entry = lambda name, positions, **more: {"full_name": name, "fantasy_positions": positions, **more}
    pages = [
        (1, T[0], 200, json.dumps({"7": entry("Old", ["WR"]), "8": entry("Bo", ["WR", "RB"], age="24", search_rank="x")})),
        (2, T[1], 200, json.dumps({"7": entry("New", ["WR"], age=30), "9": entry("Kicker", ["K"]), "10": entry("None", None)})),
        (3, T[2], 500, json.dumps({"7": entry("Failed", ["WR"])})), (4, T[3], 200, "<html>"), (5, T[3], 200, None)]
    df = spark.createDataFrame(pages, "payload_id long, fetched_at timestamp_ntz, http_status int, body string")
    got = {r.sleeper_id: (r.full_name, r.fantasy_positions, r.age, r.search_rank) for r in payloads.flatten_player_directory(df).collect()}
    assert got == {"7": ("New", "WR", 30, None), "8": ("Bo", "WR,RB", 24, None)}


def test_newest_usable_stats_or_an_empty_map(spark):
    rows = [(1, "7", 2020, T[0], 200, '{"pts": 1.5, "gp": "16", "note": "x", "none": null}'), (2, "7", 2020, T[1], 200, "[]"),
            (3, "7", 2020, T[2], 404, '{"pts": 9}'), (4, "8", 2020, T[0], 500, None), (5, "7", 2021, T[0], 200, '{"pts": 1}'),
            (6, "7", 2021, T[0], 200, '{"pts": 2}')]
    df = spark.createDataFrame(rows, "request_id long, sleeper_id string, season int, requested_at timestamp_ntz, http_status int, body string")
    got = {(r.sleeper_id, r.season): r.stats for r in payloads.latest_stats_per_key(df).collect()}
    assert got == {("7", 2020): {"pts": 1.5, "gp": 16.0, "note": None, "none": None}, ("8", 2020): {}, ("7", 2021): {"pts": 2.0}}


def test_long_records_come_from_the_newest_usable_page(spark):
    record = lambda player, stat: {"playerId": player, "player": "Al", "team": "Yale", "conference": "Ivy",
                                   "category": "rushing", "statType": "YDS", "stat": stat}
    rows = [(1, 2019, "rushing", 1, T[0], 200, json.dumps([record("1", "5")])), (2, 2019, "rushing", 1, T[1], 200, json.dumps([record("1", "12"), record("2", "-")])),
            (3, 2019, "rushing", 1, T[2], 200, '{"error": "busy"}'), (4, 2019, "rushing", 2, T[0], 200, "[]"), (5, 2019, "rushing", 3, T[0], 503, "[]")]
    df = spark.createDataFrame(rows, "request_id long, year int, category string, page int, fetched_at timestamp_ntz, http_status int, body string")
    got = sorted((r.year, r.cfb_player_id, r.stat_type, r.stat) for r in payloads.read_long_records(df).collect())
    assert got == [(2019, "1", "YDS", 12.0), (2019, "2", "YDS", 0.0)]
