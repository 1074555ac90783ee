"""Exact percentiles: the same values as numpy."""

import random

import numpy as np
import pytest

from panelcast.operators.quantiles import exact_percentiles


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]          # one group holds most rows
    rows += [("small", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [(None, 7.0), (None, 7.0), (None, 1.0)]                          # null group, repeated values
    rows += [("one", 4.0), ("empty", None)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def _as_dict(df, probs):
    return {r.g: (r.n, [r[f"q{i}"] for i in range(len(probs))]) for r in df.collect()}


def test_percentiles_match_numpy(spark, values):
    rows, df = values
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = _as_dict(exact_percentiles(df, ["g"], "v", probs), probs)
    assert "empty" not in got
    for g in ("hot", "small", None, "one"):
        arr = np.array([v for k, v in rows if k == g and v is not None])
        n, qs = got[g]
        assert n == len(arr)
        assert qs == pytest.approx([float(np.quantile(arr, p)) for p in probs])
    assert got["small"][1][2] == 2.5
