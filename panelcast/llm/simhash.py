"""Near duplicates by SimHash: fingerprints, a trie self-join and linked groups.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints that
differ in at most ``max_bits`` bits are linked, and linked documents form a group.

Only distinct fingerprints are compared. If two of them differ in at most b bits and
their bits are cut into b + 1 blocks, at least one block is equal in both. So the
fingerprints are dealt into groups that share a block; groups that are still large
are cut again over their other bits. Inside each group, a self-join walks a binary
trie of the fingerprints: it follows pairs of nodes, adds up the bits in which their
paths differ, and drops a pair once that exceeds ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, stored, text_key, with_key
from panelcast.operators.components import connected_components
from panelcast.session import new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that one group may hold before it is cut over further bits.
GROUP_LIMIT = 20_000
#: Node pairs that the trie walk keeps in memory at a time.
PAIR_BLOCK = 1_000_000
ALL_BITS = (1 << 64) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


# -- fingerprints ---------------------------------------------------------------------
def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned number; no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words_per_shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42)
         for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())), np.uint64)
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 50_000 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, print) per document; ``print`` is the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, words_per_shingle)) for t in texts], dtype="int64")

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), prints("text").alias("print"))


# -- trie self-join -------------------------------------------------------------------
def _blocks(free: int, parts: int) -> list[int]:
    """``free`` bits (a mask) cut into ``parts`` runs of nearly equal length."""
    bits = [b for b in range(64) if free >> b & 1]
    runs = np.array_split(bits, min(parts, len(bits)))
    return [sum(1 << int(b) for b in run) for run in runs]


def deal_groups(prints: DataFrame, max_bits: int, run_dir: str, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(mask, part, print): fingerprints that agree on the bits of ``mask`` share a group.

    Any two fingerprints within ``max_bits`` bits of each other meet in some group.
    A group above ``group_limit`` is replaced by groups that agree on more bits, until
    all groups fit.
    """
    spark = prints.sparkSession
    masks, ready, level = [0], [], 0
    open_groups = prints.select(F.lit(0).cast("long").alias("mask"), "print")
    while True:
        cuts = [(_signed(m), _signed(m | block)) for m in masks for block in _blocks(ALL_BITS & ~m, max_bits + 1)]
        finer = spark.createDataFrame(cuts, "mask long, finer long")  # (max_bits + 1) ** level rows
        groups = (open_groups.join(F.broadcast(finer), "mask")
                  .select(F.col("finer").alias("mask"), F.col("finer").bitwiseAND(F.col("print")).alias("part"),
                          "print"))
        large = stored(groups.groupBy("mask", "part").count().where(F.col("count") > group_limit)
                       .select("mask", "part"), f"{run_dir}/large-{level}")
        masks = sorted({m & ALL_BITS for _, m in cuts} - {ALL_BITS})
        if not masks or large.isEmpty():
            ready.append(groups)
            break
        ready.append(groups.join(large, ["mask", "part"], "left_anti"))
        open_groups = groups.join(large, ["mask", "part"], "left_semi").select("mask", "print")
        level += 1
    out = ready[0]
    for more in ready[1:]:
        out = out.unionByName(more)
    return out


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``root`` maps every item to its set's first item."""
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, further := root[root]):
            root = further
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def trie_links(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the position of the first one it is linked to, directly or through others.

    ``values`` holds groups one after another, each in ascending order without
    repeats; group g is ``values[starts[g]:ends[g]]``. A trie node is a range of
    fingerprints that share their upper bits. The walk goes from bit 63 down with
    node pairs (range, range, differing bits so far).
    """
    root = np.arange(len(values))
    zero = np.zeros(len(starts), np.int64)
    todo = [(63, np.stack([starts, ends, starts, ends, zero]))]
    while todo:
        bit, pairs = todo.pop()
        alone = (pairs[0] + 1 == pairs[1]) & (pairs[2] + 1 == pairs[3])
        a, b = pairs[0][alone], pairs[2][alone]
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
        root = _join_roots(root, a[near], b[near])
        pairs = pairs[:, ~alone]
        if bit < 0 or not pairs.shape[1]:
            continue
        if pairs.shape[1] > PAIR_BLOCK:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        ones = np.concatenate(([0], np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)))
        a0, a2, b0, b2, differ = pairs
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        cross = a0 != b0  # a node paired with itself has one mixed child pair, not two
        children = np.concatenate([
            np.stack([a0, a1, b0, b1, differ]), np.stack([a1, a2, b1, b2, differ]),
            np.stack([a0, a1, b1, b2, differ + 1]), np.stack([a1, a2, b0, b1, differ + 1])[:, cross]], axis=1)
        full = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        todo.append((bit - 1, children[:, full]))
    return root


def _group_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of whole groups, from rows sorted by (mask, part); a group may span batches."""
    def links(mask, part, prints):
        values = prints.view(np.uint64)
        order = np.lexsort((values, part, mask))
        mask, part, values = mask[order], part[order], values[order]
        new = np.concatenate(([True], (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])))
        starts = np.flatnonzero(new)
        root = trie_links(values, starts, np.append(starts[1:], len(values)), max_bits)
        linked = root != np.arange(len(values))
        return pa.RecordBatch.from_arrays(
            [pa.array(values[root[linked]].view(np.int64)), pa.array(values[linked].view(np.int64))], ["src", "dst"])

    rest = [np.empty(0, np.int64)] * 3
    for batch in batches:
        rest = [np.concatenate((old, np.asarray(batch.column(i)))) for i, old in enumerate(rest)]
        last = np.flatnonzero((rest[0] != rest[0][-1]) | (rest[1] != rest[1][-1])) if len(rest[0]) else []
        if len(last):
            cut = last[-1] + 1
            yield links(*(x[:cut] for x in rest))
            rest = [x[cut:] for x in rest]
    if len(rest[0]):
        yield links(*rest)


def linked_fingerprints(prints: DataFrame, run_dir: str, max_bits: int = MAX_BITS,
                        group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(src, dst) links that join all distinct ``print`` values within ``max_bits`` of each other.

    The links are a spanning set: they connect the same fingerprints as all close
    pairs would, with at most one link per fingerprint and group.
    """
    groups = deal_groups(prints, max_bits, run_dir, group_limit)
    return (groups.repartition("mask", "part").sortWithinPartitions("mask", "part")
            .mapInArrow(lambda batches: _group_links(batches, max_bits), "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(doc_id, text_key, print, group_key, component_id) per document.

    ``group_key`` is the smallest fingerprint of the document's group.
    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included. A null text counts as empty, and texts without words share fingerprint
    zero. Repeated rows give repeated results; null ids never name a group unless it
    has no other id. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "simhash")
    rows = stored(with_fingerprints(docs, words_per_shingle), f"{run_dir}/prints")
    least = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), f"{run_dir}/distinct")
    links = stored(linked_fingerprints(least.select("print"), run_dir, max_bits, group_limit), f"{run_dir}/links")
    labels = connected_components(links).withColumnRenamed("node", "print")
    known = stored(least.join(labels, "print", "left").select(
        "print", "first_id", F.coalesce("label", "print").alias("label")), f"{run_dir}/labels")
    groups = stored(known.groupBy("label").agg(F.min("first_id").alias("component_id")), f"{run_dir}/groups")
    named = stored(known.join(groups, "label").select(
        "print", F.col("label").alias("group_key"), "component_id"), f"{run_dir}/named")
    return rows.join(named, "print").select("doc_id", "text_key", "print", "group_key", "component_id")


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of the smallest id from each near-duplicate group; all columns stay."""
    groups = near_duplicate_groups(docs, words_per_shingle, max_bits)
    winners = groups.groupBy("group_key").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")).select("first.*")
    rows = with_key(docs)
    kept = rows.join(winners, (rows["key"] == winners["text_key"]) & rows["id"].eqNullSafe(winners["doc_id"]), "left_semi")
    repeat = F.row_number().over(Window.partitionBy("key", "id").orderBy("key"))
    return kept.withColumn("repeat", repeat).where("repeat = 1").select("row.*")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
