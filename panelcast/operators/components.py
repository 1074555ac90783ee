"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of an edge set that does not depend on row order."""
    digest = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).first())


def _hook(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node near it.

    ``pairs`` are (node, near) rows. The minima are checkpointed before the join,
    so both join inputs are plain shuffles and a hub with very many neighbours can
    be split over tasks.
    """
    lowest = pairs.groupBy("node").agg(F.min("near").alias("smallest")).select(
        "node", F.least("node", "smallest").alias("smallest")).checkpoint()
    moved = pairs.join(lowest, "node")
    if keep_larger:
        moved = moved.where(F.col("near") > F.col("node"))
        return moved.select(F.col("near").alias("high"), F.col("smallest").alias("low"))
    return (moved.select(F.col("near").alias("high"), F.col("smallest").alias("low"))
            .unionByName(lowest.select(F.col("node").alias("high"), F.col("smallest").alias("low")))
            .where(F.col("high") != F.col("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the smallest node it can reach.

    Self-links keep lone nodes in the result; null ends are ignored. Large-star
    steps (move larger neighbours to the smallest one) alternate with small-star
    steps (move smaller ones) until the edges are stars around each component's
    smallest node. That takes a number of rounds that grows with the logarithm of
    the graph's size, also for long chains. Every round is checkpointed, so a lost
    executor repeats one round only.

    Returns (node, label), one row per node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    edges = edges.distinct().checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    stars = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .distinct().checkpoint())
    before = _state(stars)
    while before[0]:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            stars.select("low", "high"))
        large = _hook(both, keep_larger=True).distinct().checkpoint()
        stars = _hook(large.select(F.col("high").alias("node"), F.col("low").alias("near")),
                      keep_larger=False).distinct().checkpoint()
        after = _state(stars)
        if after == before:
            break
        before = after
    return nodes.join(stars.select(F.col("high").alias("node"), "low"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("label"))
