"""Approximate summaries stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from panelcast.plans import analysis, landing
from panelcast.sources.feeds import read_feed


def test_distinct_players_within_tolerance(spark, sf001):
    got = {(r.season, r.team): (r.players, r.rows) for r in analysis.approx_distinct_players(spark, sf001).collect()}
    exact = {(r.season, r.team): (r.players, r.rows) for r in read_feed(spark, sf001, "snap_games")
             .groupBy("season", "team").agg(F.count_distinct("pfr_player_id").alias("players"),
                                            F.count("*").alias("rows")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k][0] - exact[k][0]) / max(exact[k][0], 1) for k in exact]
    assert all(got[k][1] == exact[k][1] for k in exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_points_quantiles_rank_error(spark, sf001):
    weekly = landing.land_weekly_stats(spark, sf001)
    totals = weekly.groupBy("player_id", "season").agg(
        F.coalesce(F.sum("fantasy_points_ppr"), F.lit(0.0)).alias("total"), F.min("position").alias("position"))
    groups = {}
    for r in totals.collect():
        groups.setdefault((r.position, r.season), []).append(r.total)
    got = analysis.approx_points_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.position, r.season)])
        n = len(values)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
