"""Operators on small built tables, checked against brute-force Python."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from panelcast.operators import profile
from panelcast.operators.rollup import injury_summary, snap_share_by_player
from panelcast.plans.analysis import connected_components, identity_links


def test_injury_summary_latest_entry_per_week(spark):
    t0 = dt.datetime(2023, 9, 1)
    late = dt.datetime(2023, 11, 1)
    rows = [
        # week 1: re-sent later with a changed status; only the latest counts (not missed)
        ("p1", 2023, "REG", 1, "Out", t0), ("p1", 2023, "REG", 1, "Questionable", late),
        # week 2: off-list spellings do not count
        ("p1", 2023, "REG", 2, "out", t0), ("p1", 2023, "REG", 2, "OUT ", t0),
        # weeks 3-6 missed, one entry re-sent unchanged
        ("p2", 2023, "REG", 3, "Out", t0), ("p2", 2023, "REG", 3, "Out", t0),
        ("p2", 2023, "REG", 4, "Doubtful", t0), ("p2", 2023, "REG", 5, "Out", t0),
        ("p2", 2023, "REG", 6, "Out", t0), ("p2", 2023, "REG", 7, None, t0),
        # post-season and missing ids are ignored
        ("p3", 2023, "POST", 19, "Out", t0), (None, 2023, "REG", 1, "Out", t0),
    ]
    df = spark.createDataFrame(rows, "gsis_id string, season int, game_type string, week int, "
                                     "report_status string, date_modified timestamp")
    got = {(r.player_id, r.season): (r.games_missed, r.ir_flag) for r in injury_summary(df).collect()}
    assert got == {("p1", 2023): (0, 0), ("p2", 2023): (4, 1)}


def test_snap_share_maps_ids_and_counts_copies_once(spark):
    snaps = [
        ("g1", "pfrA", 2023, 1, "REG", 0.5), ("g1", "pfrA", 2023, 1, "REG", 0.5),  # exact copy
        ("g2", "pfrA", 2023, 2, "REG", None), ("g3", "pfrA", 2023, 3, "REG", 1.0),
        ("g1", "UnknUn00", 2023, 1, "REG", 0.9), ("g4", None, 2023, 1, "REG", 0.3),
        ("g5", "pfrB", 2023, 19, "POST", 0.7), ("g6", "pfrB", 2023, 4, "REG", None),
    ]
    snap_df = spark.createDataFrame(snaps, "game_id string, pfr_player_id string, season int, week int, "
                                           "game_type string, offense_pct double")
    crosswalk = spark.createDataFrame(
        [("L1", "pfrA"), ("L2", "pfrA"), ("L1", "pfrA"), ("L3", "pfrB"), (None, "pfrC")],
        "gsis_id string, pfr_id string")
    got = {(r.player_id, r.season): r.avg_snap_pct for r in snap_share_by_player(snap_df, crosswalk).collect()}
    assert got == {("L1", 2023): 0.75, ("L2", 2023): 0.75, ("L3", 2023): None}


def test_snap_rows_that_differ_in_any_column_or_null_all_count(spark):
    rows = [("g1", "A", 2023, "REG", 0.2, 7, None), ("g1", "A", 2023, "REG", 0.2, None, 7),
            ("g1", "A", 2023, "REG", 0.8, 7, None), ("g1", "A", 2023, "REG", 0.8, 7, None)]
    snaps = spark.createDataFrame(rows, "game_id string, pfr_player_id string, season int, game_type string, "
                                        "offense_pct double, offense_snaps int, defense_snaps int")
    share = snap_share_by_player(snaps, spark.createDataFrame([("L", "A")], "gsis_id string, pfr_id string"))
    assert [round(r.avg_snap_pct, 9) for r in share.collect()] == [0.4]
    # whole rows are not grouped, and so not moved
    groups = [line for line in share._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert groups and not any("game_id" in line.split("]")[0] for line in groups)


def test_grouped_histogram_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [("A", float(rng.randint(0, 40))) for _ in range(200)] + [("B", 5.0)] * 3 + [("A", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    bins = 6
    got = {(r.g, r.bin): (r["count"], r.bin_low, r.bin_high)
           for r in profile.grouped_histogram(df, "g", "v", bins).collect()}
    values = [v for g, v in rows if g == "A" and v is not None]
    lo, hi = min(values), max(values)
    width = (hi - lo) / bins
    counts = [0] * bins
    for v in values:
        counts[min(math.floor((v - lo) / width), bins - 1)] += 1
    for b in range(1, bins + 1):
        n, low, high = got[("A", b)]
        assert n == counts[b - 1]
        assert low == pytest.approx(lo + (b - 1) * width) and high == pytest.approx(lo + b * width)
    assert got[("B", 1)] == (3, 5.0, 5.0)
    assert all(got[("B", b)][0] == 0 for b in range(2, bins + 1))


def test_correlation_matrix_pairwise_complete(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    y = 2 * x + rng.normal(size=50)
    z = np.full(50, 4.0)
    rows = [(float(a), None if i % 7 == 0 else float(b), float(c)) for i, (a, b, c) in enumerate(zip(x, y, z))]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = {(r.a, r.b): (r.n, r.r) for r in profile.correlation_matrix(df, ["x", "y", "z"]).collect()}
    keep = [i for i in range(50) if i % 7 != 0]
    assert got[("x", "y")][0] == len(keep)
    assert got[("x", "y")][1] == pytest.approx(np.corrcoef(x[keep], y[keep])[0, 1])
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == (50, 1.0)
    assert got[("z", "z")] == (50, None) and got[("x", "z")][1] is None


def test_describe_columns_matches_numpy(spark):
    values = [1.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([(v, 1 if v is None else int(v), None) for v in values],
                               "a double, b int, c double")
    got = {r.column_name: r for r in profile.describe_columns(df).collect()}
    arr = np.array([1.0, 2.0, 3.0, 10.0])
    assert got["a"]["count"] == 4 and got["a"].q50 == 2.5
    assert got["a"].q25 == pytest.approx(np.quantile(arr, 0.25))
    assert got["a"].q75 == pytest.approx(np.quantile(arr, 0.75))
    assert got["a"].std == pytest.approx(arr.std(ddof=1)) and got["a"].total == 16.0
    assert got["c"]["count"] == 0 and got["c"].total is None and got["c"].q50 is None


def test_null_rates_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b"), (2.0, "c")], "x double, s string")
    got = [(r.column_name, r.null_count, r.null_rate) for r in profile.null_rates(df).collect()]
    assert got == [("x", 2, 0.5), ("s", 1, 0.25)]


def _union_find(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    # a long chain makes many propagation rounds necessary
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 30)]
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)]
    edges += [(n, n) for n in nodes]
    both = edges + [(b, a) for a, b in edges]
    df = spark.createDataFrame(sorted(set(both)), "src string, dst string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_identity_links_types_and_whole_number_ids(spark):
    crosswalk = spark.createDataFrame(
        [("00-1", 123.0, "AbcdXy00", None), ("00-2", float("nan"), None, "77"), (None, None, None, None)],
        "gsis_id string, sleeper_id double, pfr_id string, cfb_id string")
    draft = spark.createDataFrame([("00-2", "EfghZz01", None)], "gsis_id string, pfr_player_id string, "
                                                                 "cfb_player_id string")
    combine = spark.createDataFrame([("Lone00",)], "pfr_id string")
    labels = {r.node: r.label for r in connected_components(identity_links(crosswalk, draft, combine)).collect()}
    assert labels["sleeper:123"] == labels["gsis:00-1"] == labels["pfr:AbcdXy00"]
    assert labels["cfb:77"] == labels["pfr:EfghZz01"] == labels["gsis:00-2"] == "cfb:77"
    assert labels["pfr:Lone00"] == "pfr:Lone00"
    assert not any(n.startswith("sleeper:nan") for n in labels)
