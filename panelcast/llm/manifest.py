"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Every document is a leaf. The leaves of a source, by document id, form a tree: 16 nodes in
a row become one, until one is left. The sources' roots form the tree of the whole dataset.
A document's proof has the digests beside its own on each level, so anyone who holds the
root can check one document without the others.

The trees are built by grouping. A node's place in its level is a number, and its last
digits to the base 16 are columns. Grouping by all digits but the last collects the children of
a node into an array of structs; the next grouping nests those, and so on up to a block of
256 nodes. The blocks' own digests are the nodes of the next round. The way back down
explodes each block, which gives the proofs of its members; a join is needed once for
each block, to bring in the path above it.

A source of any size is spread over many blocks, and no row grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import stored
from panelcast.session import new_run_dir

#: Nodes that have one parent.
FANOUT = 16
#: Levels that are nested into one row; a block has FANOUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 2
BLOCK = FANOUT ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, joined."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of one document. Each field has its length before it, so no two documents read alike; null is ``-``."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["left"], node, step["right"]))


# -- up: nodes to blocks ----------------------------------------------------------------
def _number(leaves: DataFrame, run_dir: str) -> DataFrame:
    """Add ``place`` (from 0) in the tree and the tree's ``size`` to rows (tree, sort_key, digest, item).

    Rows are sorted by ranges, and each range adds the sizes of those before it, so a large tree spans many tasks.
    """
    order = ["tree", "sort_key", "digest"]
    ranges = stored(leaves.repartitionByRange(*order, F.monotonically_increasing_id()).withColumn(
        "part", F.spark_partition_id()), f"{run_dir}/ranges")
    tree = Window.partitionBy("tree")
    counts = ranges.groupBy("tree", "part").agg(F.count("*").alias("n"))
    starts = counts.select("tree", "part", F.sum("n").over(tree).alias("size"), (
        F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("start"))
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy("sort_key", "digest"))
    return ranges.withColumn("own", own).join(starts, ["tree", "part"]).select(
        "tree", "size", (F.col("start") + F.col("own") - 1).alias("place"), F.struct("digest", "item").alias("node"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, size, block, node): each run of BLOCK nodes (tree, size, place, node), nested into one node."""
    digits = [F.floor(F.col("place") / FANOUT ** k) % FANOUT for k in range(BLOCK_LEVELS)]
    names = [f"digit{k}" for k in range(BLOCK_LEVELS)]
    rows = nodes.select("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"), *[
        d.alias(n) for d, n in zip(digits, names)], "node").repartition("tree", "block")
    for level, name in enumerate(names):
        kids = F.array_sort(F.collect_list(F.struct(name, "node")))
        rows = rows.groupBy("tree", "size", "block", *names[level + 1:]).agg(kids.alias("kids"))
        merged = F.when(F.col("size") > FANOUT ** level, digest(F.array_join("kids.node.digest", "")))
        own = F.coalesce(merged, F.col("kids")[0]["node"]["digest"]).alias("digest")
        rows = rows.select("tree", "size", "block", *names[level + 1:], F.struct(own, "kids").alias("node"))
    return rows


def _climb(nodes: DataFrame, run_dir: str) -> list[DataFrame]:
    """Blocks of every round, from the leaves up to one block for each tree."""
    rounds = []
    while True:
        rounds.append(stored(_blocks(nodes), f"{run_dir}/round{len(rounds)}"))
        last = rounds[-1]
        if last.where(F.col("size") > BLOCK).isEmpty():
            return rounds
        nodes = last.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.struct(
            F.col("node.digest").alias("digest"), F.col("block").alias("item")).alias("node"))


# -- down: blocks to proofs -------------------------------------------------------------
def _members(blocks: DataFrame) -> DataFrame:
    """(tree, item, digest, steps, ...) of each node in blocks that know the ``steps`` above them; other columns stay."""
    kept = [c for c in blocks.columns if c not in ("node", "steps", "size", "block")]
    rows = blocks
    for level in reversed(range(BLOCK_LEVELS)):
        rows = rows.select(*kept, "size", "steps", F.col("node.kids.node.digest").alias("row"), F.posexplode(
            "node.kids").alias("at", "kid"))
        step = F.struct(F.array_join(F.slice("row", F.lit(1), F.col("at")), "").alias("left"), F.array_join(
            F.slice("row", F.col("at") + 2, F.lit(FANOUT)), "").alias("right"))
        steps = F.when(F.col("size") > FANOUT ** level, F.concat(F.array(step), "steps")).otherwise(F.col("steps"))
        rows = rows.select(*kept, "size", steps.alias("steps"), F.col("kid.node").alias("node"))
    return rows.select(*kept, "steps", "node.*")


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of all leaves; ``above`` has (tree, steps, ...) for each tree, and its other columns stay."""
    top = rounds[-1].join(above, "tree").withColumn("tree_root", F.col("node.digest"))
    rows = _members(top)
    for blocks in reversed(rounds[:-1]):
        paths = rows.drop("digest").withColumnRenamed("item", "block")
        rows = _members(blocks.join(paths, ["tree", "block"]))
    return rows


def prove(leaves: DataFrame, run_dir: str) -> DataFrame:
    """(item, leaf, subroot, root, steps) for rows (tree, sort_key, digest, item).

    ``tree`` is a struct, as are ``sort_key`` and ``item``, so any of their fields may be
    null; nulls come first. Rows with equal keys are in the order of their digests.
    """
    rounds = _climb(_number(leaves, f"{run_dir}/leaves"), f"{run_dir}/leaves")
    roots = rounds[-1].select(F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree").alias("sort_key"), F.col(
        "node.digest").alias("digest"), F.col("tree").alias("item"))
    whole = _climb(_number(roots, f"{run_dir}/sources"), f"{run_dir}/sources")
    start = whole[-1].select("tree", F.array().cast(NO_STEPS).alias("steps"))
    sources = _descend(whole, start).select(F.col("item").alias("tree"), "steps", F.col("tree_root").alias("root"))
    return _descend(rounds, sources).select(
        "item", F.col("digest").alias("leaf"), F.col("tree_root").alias("subroot"), "root", "steps")


def check_copy(docs: DataFrame, received: str) -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of its texts, which the column ``received`` holds, against it.

    Reads doc_id, source, lang, n_chars and text, any of which may be null. Returns (doc_id,
    leaf, subroot, root, steps, folded_root, verified) for every row. ``folded_root`` is the
    root that the received text leads to; ``verified`` says whether it is the dataset's. Repeated rows
    are separate leaves. An empty table has no rows and no root.
    """
    run_dir = new_run_dir(docs.sparkSession, "manifest")
    copy = leaf_digest(*[F.col(received if name == "text" else name) for name in FIELDS])
    leaves = docs.select(F.struct("source").alias("tree"), F.struct("doc_id").alias("sort_key"), leaf_digest(
        *map(F.col, FIELDS)).alias("digest"), F.struct("doc_id", copy.alias("copy")).alias("item"))
    proofs = prove(stored(leaves, f"{run_dir}/digests"), run_dir)
    return proofs.select("item.doc_id", "leaf", "subroot", "root", "steps", fold(
        F.col("item.copy"), F.col("steps")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(steps: Column) -> Column:
    """The digest of all sibling digests of a proof, from the leaf to the root."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))
