"""Stacking tables whose columns changed over time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, NullType, ShortType, StringType

WHOLE_NUMBERS = (ByteType(), ShortType(), IntegerType(), LongType())


def wider_type(types: Sequence[DataType]) -> DataType | None:
    """The type that holds the values of all ``types``, or None where Spark's own rules for a union decide.

    Whole numbers take the longest kind. With a float or double among numbers the result is
    double, as a float can't hold every whole number. Text beside anything else gives text.
    """
    kinds = [t for t in dict.fromkeys(types) if t != NullType()]
    if len(kinds) < 2:
        return None
    if all(t in WHOLE_NUMBERS for t in kinds):
        return max(kinds, key=WHOLE_NUMBERS.index)
    if StringType() in kinds:
        return StringType()
    return DoubleType() if DoubleType() in kinds or FloatType() in kinds else None


def stack_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """All rows of ``tables``, matched by column name, whatever the order of the columns.

    The result has every column that any table has, in order of first appearance; it is null
    in the rows of tables without it. A column that was stored with several types takes the
    wider one. Repeated rows stay.
    """
    types: dict[str, list[DataType]] = {}
    for table in tables:
        for field in table.schema:
            types.setdefault(field.name, []).append(field.dataType)
    wider = {name: wider_type(kinds) for name, kinds in types.items()}

    def widened(table: DataFrame) -> DataFrame:
        return table.select(*[F.col(f"`{c}`").cast(wider[c]).alias(c) if wider[c] else F.col(f"`{c}`") for c in table.columns])

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(widened, tables)).select(
        *[f"`{c}`" for c in types])
