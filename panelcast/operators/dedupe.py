"""One row per key, chosen by a total order, as an aggregate rather than a window.

``min(struct(order..., payload...))`` is computed partially on each map task, so
a key that holds a large share of the rows is reduced before the shuffle and no
task ever holds a whole group. Ties on the order are broken by the payload
itself, so the result never depends on file order.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 for a timestamp without time zone (time-zone free)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts.cast("timestamp_ntz"))


def asc(c: Column, nulls_last: bool = True) -> list[Column]:
    """Ascending order term for :func:`best_row_per_key`."""
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc(c: Column, nulls_last: bool = True, timestamp: bool = False) -> list[Column]:
    """Descending order term for a numeric (or timestamp) column."""
    value = _micros(c) if timestamp else c
    return [c.isNull() if nulls_last else c.isNotNull(), -value]


def nonnull_first(c: Column) -> list[Column]:
    """Prefer rows where ``c`` is present."""
    return [c.isNull()]


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row of each key under ``order`` (terms from :func:`asc`/:func:`desc`).

    Returns the keys followed by ``columns`` (default: every other column).
    """
    keys = list(keys)
    payload = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    fields = [o.alias(f"o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("best"))
    return best.select(*keys, *[F.col(f"best.p{i}").alias(c) for i, c in enumerate(payload)])
