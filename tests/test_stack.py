"""Stacked tables keep every column and row."""

import math

import pytest

from panelcast.operators.stack import stack_tables


def test_columns_and_types_that_changed(spark):
    old = spark.createDataFrame([("a", 1.5, None), ("a", 1.5, None), ("b", math.nan, "x")], "player string, carries double, `odd.name` string")
    new = spark.createDataFrame([(2 ** 40, 3, "c", 0.5)], "id long, carries int, player string, share float")
    last = spark.createDataFrame([(7, True, 1)], "id int, `odd.name` boolean, share long")
    for order in ([old, new, last], [last, new, old]):
        got = stack_tables(order)
        assert dict(got.dtypes) == {"player": "string", "carries": "double", "odd.name": "string", "id": "bigint", "share": "double"}
        rows = sorted([(r["player"], str(r["carries"]), r["odd.name"], r["id"], r["share"]) for r in got.collect()], key=str)
        assert rows == sorted([("a", "1.5", None, None, None)] * 2 + [
            ("b", "nan", "x", None, None), ("c", "3.0", None, 2 ** 40, 0.5), (None, "None", "true", 7, 1.0)], key=str)


def test_one_table_stays_as_it_is(spark):
    table = spark.createDataFrame([], "b int, a string")
    assert stack_tables([table]).schema == table.schema
    with pytest.raises(TypeError):
        stack_tables([])
