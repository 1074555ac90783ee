"""Versions of directory players against a plain Python walk over made-up snapshots."""

import json
from datetime import datetime, timedelta

from panelcast.plans import landing
from panelcast.session import new_run_dir
from panelcast.sources.payloads import DIRECTORY_COLUMNS, directory_versions
from panelcast.sources.schemas import feed_schema
from panelcast.sources.store import TableStore

START = datetime(2025, 3, 1)


def _page(number, snapshot, shard, players, status=200, body=None, later=0):
    """A made-up page that lists players as {id: team}."""
    entries = {i: {"full_name": f"N {i}", "team": team, "fantasy_positions": ["WR"] if i != "line" else ["OL"]}
               for i, team in players.items()}
    at = START + timedelta(days=snapshot)
    return number, at, shard, at + timedelta(hours=later), status, json.dumps(entries) if body is None else body


PAGES = [
    _page(1, 0, 0, {"a": "SEA", "b": "DEN", "line": "SEA"}), _page(2, 0, 1, {"c": None}),
    # only the page fetched last counts, although "b" is on the first one
    _page(3, 1, 0, {"a": "SEA", "b": "DEN"}), _page(4, 1, 0, {"a": "SEA"}, later=1), _page(5, 1, 1, {"c": None}),
    # a snapshot without a usable page for one shard is ignored whole
    _page(6, 2, 0, {"a": "XXX"}), _page(7, 2, 1, {}, 503, "<html>"), _page(8, 2, 1, {}, 200, '{"c": {"team"'),
    # an id on two pages is taken from the later one
    _page(9, 3, 0, {"a": "SEA", "b": "DEN"}), _page(10, 3, 1, {"a": "NYG", "c": None}, later=2), _page(11, 3, 1, {"c": "X"}, 200, "[1]", 3),
    _page(12, 4, 0, {"a": "NYG", "b": "DEN"}), _page(13, 4, 1, {}),
]


def _day(n):
    return START + timedelta(days=n)


EXPECTED = {
    ("a", "SEA", _day(0), _day(3)), ("a", "NYG", _day(3), None), ("b", "DEN", _day(0), _day(1)), ("b", "DEN", _day(3), None),
    ("c", None, _day(0), _day(4)),
}


def test_versions_open_and_close(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, feed_schema("directory_snapshots"))
    pages.write.parquet(f"{tmp_path}/directory_snapshots.parquet")
    store = TableStore(spark, new_run_dir(spark, "test-directory"))
    got = landing.build_directory_history(spark, str(tmp_path), store).collect()
    assert {(r.sleeper_id, r.team, r.valid_from, r.valid_to) for r in got} == EXPECTED and len(got) == len(EXPECTED)
    current = store.read_table(landing.DIRECTORY_TABLE)
    assert current.columns == list(DIRECTORY_COLUMNS)
    assert {(r.sleeper_id, r.team) for r in current.collect()} == {("a", "NYG"), ("b", "DEN")}
    assert directory_versions(pages.limit(0)).collect() == []
    assert directory_versions(pages.where("payload_id in (6, 7)")).collect() == []
