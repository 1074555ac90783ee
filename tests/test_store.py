"""The table store: resumable period loads, forced reloads and snapshots."""

import pytest
from pyspark.sql import functions as F

from panelcast.plans import landing
from panelcast.session import new_run_dir
from panelcast.sources.store import TableStore


def test_period_load_skips_stored_seasons_and_never_duplicates(spark, sf0001):
    store = TableStore(spark, new_run_dir(spark, "test-store"))
    first = landing.land_season_stats(spark, sf0001, [2018, 2019], store=store)
    n_first = first.count()
    assert store.stored_periods(landing.SEASONAL_TABLE) == {2018, 2019}
    calls = []

    def build(todo):
        calls.append(todo)
        return spark.createDataFrame([], "season int")

    assert store.load_periods(landing.SEASONAL_TABLE, build, [2018, 2019]) == []
    assert calls == []
    # widening the request loads only the new season; the earlier ones keep their rows
    wider = landing.land_season_stats(spark, sf0001, [2018, 2019, 2020], store=store)
    assert wider.where(F.col("season").isin(2018, 2019)).count() == n_first
    n_wider = wider.count()
    forced = landing.land_season_stats(spark, sf0001, [2018, 2019, 2020], force=True, store=store)
    assert forced.count() == n_wider
    assert forced.groupBy("player_id", "season").count().where("count > 1").count() == 0


def test_forced_load_empties_a_season_and_keeps_the_columns(spark):
    store = TableStore(spark, new_run_dir(spark, "test-forced"))
    old = spark.createDataFrame([("a", 2020), ("b", 2021)], "player string, season int")
    new = spark.createDataFrame([("c", 2021, 5)], "player string, season int, points int")
    store.load_periods("t", lambda todo: old, [2020, 2021])
    store.load_periods("t", lambda todo: new, [2020], force=True)
    assert [tuple(r) for r in store.read_table("t", ["player", "season", "points"]).collect()] == [("b", 2021, None)]
    store.load_periods("t", lambda todo: new, [2021], force=True)
    assert [tuple(r) for r in store.read_table("t", ["player", "season", "points"]).collect()] == [("c", 2021, 5)]
    assert store.stored_periods("t") == {2020, 2021}
    store.load_periods("none", lambda todo: old, [])
    assert store.read_table("none").columns == ["player", "season"]
    assert store.read_table("none").collect() == []


@pytest.mark.parametrize("stop", ["build", "rows", "manifest"])
def test_a_stopped_load_loses_no_season(spark, monkeypatch, stop):
    store = TableStore(spark, new_run_dir(spark, "test-stopped"))
    rows = spark.createDataFrame([("a", 2012), ("b", 2013), ("c", 2014)], "player string, season int")
    store.load_periods("t", lambda todo: rows, [2012, 2013])
    before = sorted(tuple(r) for r in store.read_table("t").collect())

    def build(todo):
        if stop == "build":
            raise RuntimeError("stopped")
        if stop == "manifest":  # the rows get written, but nothing says so
            monkeypatch.setattr(store, "_manifest_path", lambda name: 1 / 0)
        return rows.withColumn("player", F.raise_error(F.lit("stopped"))) if stop == "rows" else rows

    with pytest.raises(Exception):
        store.load_periods("t", build, [2012, 2013, 2014], force=True)
    monkeypatch.undo()
    assert sorted(tuple(r) for r in store.read_table("t").collect()) == before
    assert store.stored_periods("t") == {2012, 2013}
    assert store.load_periods("t", lambda todo: rows, [2012, 2013, 2014]) == [2014]
    assert store.read_table("t").count() == 3


def test_loads_may_differ_in_types(spark):
    store = TableStore(spark, new_run_dir(spark, "test-types"))
    store.load_periods("t", lambda todo: spark.createDataFrame([(2017, 1.5)], "season int, carries double"), [2017])
    store.load_periods("t", lambda todo: spark.createDataFrame([(7, 2018)], "carries int, season int"), [2018])
    table = store.read_table("t")
    assert dict(table.dtypes) == {"carries": "double", "season": "int"}
    assert sorted(tuple(r) for r in table.select("season", "carries").collect()) == [(2017, 1.5), (2018, 7.0)]
