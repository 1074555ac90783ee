"""Backtests and the value board against fits in plain numpy, on made-up panels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.ml.backtest import walk_forward
from panelcast.ml.evaluate import regression_metrics
from panelcast.plans import forecasts, modelling

FEATURES = ["prev", "age", "flat", "never", "sparse"]


def _ridge(train, test):
    """Impute medians, scale, fit with penalty 1 and predict."""
    x, y = np.array([r[3:] for r in train], float), np.array([r[2] for r in train])
    new = np.array([r[3:] for r in test], float)
    kept = ~np.isnan(x).all(axis=0)
    x, new = x[:, kept], new[:, kept]
    fill = np.nanmedian(x, axis=0)
    x, new = np.where(np.isnan(x), fill, x), np.where(np.isnan(new), fill, new)
    mean, scale = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)
    x, new = (x - mean) / scale, (new - mean) / scale
    b = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ (y - y.mean()))
    return y.mean() + new @ b


def _rows():
    rng, rows = np.random.default_rng(9), []
    for season in (2015, 2016, 2017, 2019, 2020):
        for position in ("WR", "RB", None) if season > 2015 else ("WR",):
            for _ in range(12):
                prev = rng.normal(100, 30)
                value = (2 if position == "WR" else -1) * prev + rng.normal(0, 5)
                rows.append((season, position, value, None if rng.random() < .2 else prev, float(rng.integers(21, 35)), 1234.1, None,
                             None if season < 2017 else rng.normal()))
    return rows


def test_every_season_is_forecast_from_its_past(spark):
    rows = _rows()
    frame = spark.createDataFrame(rows + [(2019, "WR", None, 1.0, 1.0, 1.0, None, None)],
                                  "season int, position string, label double, " + ", ".join(f"{f} double" for f in FEATURES))
    got = {(r.season, r.model): r for r in walk_forward(frame, FEATURES, "label", "prev").collect()}
    assert {s for s, _ in got} == {2017, 2019, 2020} and len(got) == 9
    for season in (2017, 2019, 2020):
        train, test = [r for r in rows if r[0] <= season - 2], [r for r in rows if r[0] == season]
        common, actual = _ridge(train, test), np.array([r[2] for r in test])
        own = common.copy()
        for position in ("WR", "RB"):
            at = [i for i, r in enumerate(test) if r[1] == position]
            if past := [r for r in train if r[1] == position]:
                own[at] = _ridge(past, [test[i] for i in at])
        for model, predicted in (("naive_baseline", np.array([r[3] or 0 for r in test])), ("ridge", common), ("ridge_by_position", own)):
            r = got[season, model]
            assert (r.n, r.train_rows) == (len(test), len(train))
            assert r.mae == pytest.approx(np.abs(predicted - actual).mean(), rel=1e-7)
            assert r.r2 == pytest.approx(1 - ((predicted - actual) ** 2).sum() / ((actual - actual.mean()) ** 2).sum(), rel=1e-6)
    assert walk_forward(frame.limit(0), FEATURES, "label", "prev").collect() == []


def test_last_season_agrees_with_the_modelling_run(spark, sf001):
    run = modelling.modelling_run(spark, sf001)
    want = regression_metrics(run.predictions.where("model = 'ridge' and split = 'test'"), ["model"]).first()
    got = forecasts.walk_forward_backtest(spark, sf001).where((F.col("model") == "ridge") & (F.col("season") == run.seasons.test)).first()
    assert got.n == want.n and got.mae == pytest.approx(want.mae, rel=1e-3) and got.train_rows == run.split_counts["train"]


def test_value_board(spark, sf001):
    board = forecasts.dynasty_value_board(spark, sf001).collect()
    assert len({r.player_id for r in board}) == len(board) > 0
    for position in {r.position for r in board}:
        own = [r for r in board if r.position == position and r.model_rank is not None]
        by_model = sorted(own, key=lambda r: (-r.predicted_points, r.player_id))
        assert [r.model_rank for r in by_model] == list(range(1, len(own) + 1))
        assert sorted(r.market_rank for r in own) == list(range(1, len(own) + 1))
        assert all(r.rank_gap == r.market_rank - r.model_rank for r in own)


def test_points_ahead(spark):
    seasonal = spark.createDataFrame([("a", 2018, 1.0), ("a", 2019, 2.0), ("a", 2021, 4.0), ("a", 2022, 8.0), ("b", 2019, None)],
                                     "player_id string, season int, fantasy_points_ppr double")
    rows = spark.createDataFrame([("a", 2018), ("a", 2022), ("b", 2018), ("c", 2018)], "player_id string, season int")
    got = {(r.player_id, r.season): r.points_ahead for r in forecasts.points_ahead(rows, seasonal).collect()}
    assert got == {("a", 2018): 6.0, ("a", 2022): 0.0, ("b", 2018): 0.0, ("c", 2018): 0.0}
