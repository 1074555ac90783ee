"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

Two lines match if the sets of their five-word shingles have a Jaccard similarity of at
least 0.8. The matches come from an exact set-similarity join. All sets are sorted by
one order, rare shingles first; then two similar sets must share a shingle within their
first few. Pairs whose sizes or shared places rule out the similarity are dropped before
the rest is compared in full.

This is done twice. The first order knows only the most frequent shingles of the corpus. By it,
most lines share no early shingle with any other, and so have no match at all. For the lines
that are left, shingles are counted anew. A passage that stands in many different lines then
comes last in all of them, and no longer makes pairs of lines that have nothing else in common.

Near copies of one line do share early shingles. Each line is therefore compared with the
earliest line of each of its shingles first. A line that matches is settled: it stops
searching, but others may still match it. Only the rest are compared with all earlier lines.

Tasks hash words and shingles of whole texts as numpy arrays; Spark counts, joins and
compares them. Words and shingles are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, stored, text_key, with_key
from panelcast.llm.rolling import BLOCK, UP, joined_bytes, scramble, word_hashes
from panelcast.session import new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingles are counted in 2**14 buckets, by their upper bits, to tell frequent from rare ones.
RARITY_BITS = 14
#: Bits of a shingle's hash that stay below its rarity level.
TOKEN_BITS = 56
#: A shingle that this many lines have among their first few is frequent.
FREQUENT = 8
#: Bits of the filters for lines to be compared and for frequent shingles.
FILTER_BITS = 1 << 25
#: Bits that Spark's ``bitmap_construct_agg`` puts into one bitmap.
BITMAP_BITS = 1 << 15
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once although ``use`` may read it in a loop."""
    return F.transform(F.array(value), use)[0]


# -- lines as arrays, inside tasks ------------------------------------------------------
class Lines(NamedTuple):
    """Lines with a word: the text each belongs to, its number there, its key, and its shingles with their line."""

    text: np.ndarray
    number: np.ndarray
    key: np.ndarray
    shingles: np.ndarray
    owner: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    """All lines of ``texts``. Lines with the same words in lower case, however spaced, have the same key.

    A line of fewer than five words has one shingle. A null text has no lines.
    """
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    data, offsets = joined_bytes(pc.binary_join_element_wise(lower, pa.scalar("", pa.large_string()),
                                                             pa.scalar("\n", pa.large_string())))
    space = np.concatenate(([True], SPACE[data]))
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    if not len(starts):
        return Lines(*(np.empty(0, t) for t in (np.int64, np.int32, np.int64, np.uint64, np.int64)))
    breaks = np.flatnonzero(data == ord("\n"))
    line_of_word = np.searchsorted(breaks, starts)
    first = np.flatnonzero(np.diff(line_of_word, prepend=-1))
    count = np.diff(first, append=len(starts))
    owner = np.repeat(np.arange(len(first)), count)
    place = np.arange(len(starts)) - first[owner]
    words = word_hashes(data, starts, ends)
    key = np.add.reduceat(scramble(words + scramble(place.astype(np.uint64) + np.uint64(1))), first)

    left = count[owner] - place
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    shingles = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles += np.where(left > k, padded[k:k + len(words)] * UP[k + 1], np.uint64(0))
    whole = (left >= SHINGLE_WORDS) | (place == 0)
    line = line_of_word[first]
    text = np.searchsorted(offsets, breaks[line], "right") - 1
    number = line - np.searchsorted(breaks, offsets[:-1])[text]
    return Lines(text, number.astype(np.int32), key.view(np.int64), scramble(shingles[whole]), owner[whole])


def ordered_sets(lines: Lines, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tokens, owner, size): the distinct shingles of each line, rare ones first, and their number by line."""
    level = levels[lines.shingles >> np.uint64(64 - RARITY_BITS)]
    tokens = level << np.uint64(TOKEN_BITS) | lines.shingles & np.uint64((1 << TOKEN_BITS) - 1)
    order = np.lexsort((tokens, lines.owner))
    tokens, owner = tokens[order], lines.owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner = tokens[new], owner[new]
    return tokens.view(np.int64), owner, np.bincount(owner, minlength=len(lines.key))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    """Batches cut into runs of rows with about a block of text each, and their lines."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                rows = batch.slice(a, b - a)
                yield rows, read_lines(rows.column("text"))


def _places(rows: pa.RecordBatch, lines: Lines, chosen: np.ndarray) -> list[pa.Array]:
    text = pa.array(lines.text[chosen])
    return [rows.column("doc_id").take(text), rows.column("text_key").take(text), pa.array(lines.number[chosen]),
            pa.array(lines.key[chosen])]


PLACE_NAMES = ["doc_id", "text_key", "line_no", "line_key"]


# -- jobs -------------------------------------------------------------------------------
def text_lines(texts: DataFrame) -> DataFrame:
    """(place, line_key) for each line with a word; ``place`` sorts by document id, then by line number."""
    def rows(batches):
        for piece, lines in _pieces(batches):
            yield pa.RecordBatch.from_arrays(_places(piece, lines, np.arange(len(lines.key))), PLACE_NAMES)

    return texts.mapInArrow(rows, _place_schema(texts)).select(
        F.struct("doc_id", "text_key", "line_no").alias("place"), "line_key")


def _place_schema(texts: DataFrame) -> str:
    return f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key long, line_no int, line_key long"


def rarity_levels(texts: DataFrame) -> np.ndarray:
    """For each bucket of shingles, how frequent they are: 0 for rare ones, then 8 more for each doubling."""
    def counts(batches):
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for _, lines in _pieces(batches):
            total += np.bincount(lines.shingles >> np.uint64(64 - RARITY_BITS), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["bucket", "n"])

    often = texts.select("text").mapInArrow(counts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(1 << RARITY_BITS, np.int64)
    for row in often.collect():  # one row for each bucket
        totals[row["bucket"]] = row["n"]
    usual = max(totals.mean(), 1)
    return np.clip(8 * np.log2(np.maximum(totals / usual / 2, 1)), 0, 127).astype(np.uint64)


def head_length(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many of a set's first members are looked at: a similar set has one of them among its own first."""
    return size - np.ceil(size * similarity - 1e-9).astype(np.int64) + 1


def line_heads(texts: DataFrame, levels: np.ndarray, similarity: float) -> DataFrame:
    """(token, line_key): the rarest shingles of each line, of which similar lines share at least one.

    A task gives each line once, so a line that fills the corpus has a row per task and shingle.
    """
    def rows(batches):
        seen = np.empty(0, np.int64)
        for _, lines in _pieces(batches):
            tokens, owner, size = ordered_sets(lines, levels)
            at = np.arange(len(tokens)) - (np.cumsum(size) - size)[owner]
            once = np.zeros(len(size), bool)
            keys, places = np.unique(lines.key, return_index=True)
            fresh = ~np.isin(keys, seen, assume_unique=True)
            once[places[fresh]] = True
            seen = np.concatenate((seen, keys[fresh]))
            kept = (at < head_length(size, similarity)[owner]) & once[owner]
            yield pa.RecordBatch.from_arrays([pa.array(tokens[kept]), pa.array(lines.key[owner[kept]])], ["token", "line_key"])

    return texts.select("text").mapInArrow(rows, "token long, line_key long")


def _filter_of(values: DataFrame) -> np.ndarray:
    """Bits that are set for every ``bit`` in the table; their number is fixed, so others may be set too."""
    maps = values.select(F.col("bit").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit")).groupBy(F.floor(
        F.col("bit") / BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bits"))
    out = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.collect():  # FILTER_BITS in all
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _is_set(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    bit = values & (FILTER_BITS - 1)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def line_sets(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """(line_key, place, shingles, crowded) of the lines that ``asked`` lists by key and first place."""
    place_bit = F.col("line_key").bitwiseXOR(F.col("place.text_key")).bitwiseXOR(F.col("place.line_no").cast("long"))
    bits, flat = _filter_of(asked.select(place_bit.alias("bit"))), np.zeros(1 << RARITY_BITS, np.uint64)

    def rows(batches):
        for piece, lines in _pieces(batches):
            maybe = _is_set(bits, lines.key ^ piece.column("text_key").to_numpy()[lines.text] ^ lines.number)
            inside = maybe[lines.owner]
            tokens, owner, size = ordered_sets(lines._replace(
                shingles=lines.shingles[inside], owner=lines.owner[inside]), flat)
            chosen = np.flatnonzero(maybe)
            ends = np.concatenate(([0], np.cumsum(size[chosen]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*_places(piece, lines, chosen), pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens))],
                [*PLACE_NAMES, "shingles"])

    sets = texts.mapInArrow(rows, f"{_place_schema(texts)}, shingles array<long>").select(
        "line_key", F.struct("doc_id", "text_key", "line_no").alias("place"), "shingles")
    first = asked.select("line_key", F.col("place").alias("first"), "crowded")
    return sets.join(first, "line_key").where(F.col("place").eqNullSafe(F.col("first"))).dropDuplicates(["line_key"]).drop("first")


def set_heads(sets: DataFrame, frequent: np.ndarray, similarity: float) -> DataFrame:
    """(token, line_key, size, at): the first shingles of each set, those in the filter ``frequent`` coming last."""
    def rows(batches):
        for batch in batches:
            lists = batch.column(1)
            tokens, owner = np.asarray(lists.flatten()), np.asarray(pc.list_parent_indices(lists))
            size = np.bincount(owner, minlength=len(lists))
            order = np.lexsort((tokens, _is_set(frequent, tokens), owner))
            tokens, at = tokens[order], np.arange(len(tokens)) - (np.cumsum(size) - size)[owner]
            kept = at < head_length(size, similarity)[owner]
            owner = owner[kept]
            yield pa.RecordBatch.from_arrays([pa.array(tokens[kept]), batch.column(0).take(pa.array(owner)), pa.array(
                size[owner].astype(np.int32)), pa.array(at[kept].astype(np.int32))], ["token", "line_key", "size", "at"])

    return sets.select("line_key", "shingles").mapInArrow(rows, "token long, line_key long, size int, at int")


def likely_pairs(shared: DataFrame, similarity: float) -> DataFrame:
    """(line_key, other) of the pairs of heads ``a`` and ``b`` that may be similar by size and by place of what they share."""
    a, b = F.col("a"), F.col("b")
    needed = (a["size"] + b["size"]) * (similarity / (1 + similarity)) - 1e-9
    reach = F.least(a["at"], b["at"]) + F.least(a["size"] - a["at"], b["size"] - b["at"])
    shared = shared.where((F.least(a["size"], b["size"]) >= F.greatest(a["size"], b["size"]) * similarity) & (reach >= needed))
    # No member before the first shared one counts, so what is left from there on must be enough on both sides.
    pairs = shared.groupBy(a["line_key"].alias("line_key"), b["line_key"].alias("other")).agg(
        F.max(a["size"] - a["at"]).alias("left_a"), F.max(b["size"] - b["at"]).alias("left_b"), F.first(needed).alias("needed"))
    return pairs.where(F.least("left_a", "left_b") >= F.col("needed")).select("line_key", "other")


def _sets_of(sets: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``sets`` whose line is in ``keys``, and few others, so that a join moves no more than those."""
    bits = _filter_of(keys.toDF("bit"))

    def rows(batches):
        for batch in batches:
            yield batch.filter(pa.array(_is_set(bits, batch.column(0).to_numpy())))

    rest = sets.select("line_key", "place", "shingles")
    return rest.mapInArrow(rows, rest.schema)


def matching(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(line_key, match): for each line of ``pairs`` that is similar to an ``other``, the earliest such place."""
    own = _sets_of(sets, pairs.select("line_key")).select("line_key", F.col("shingles").alias("set1"))
    other = _sets_of(sets, pairs.select("other")).select(F.col("line_key").alias("other"), F.col("place").alias("match"), F.col("shingles").alias("set2"))
    common = F.size(F.array_intersect("set1", "set2"))
    return pairs.join(own, "line_key").join(other, "other").where(
        common >= (F.size("set1") + F.size("set2") - common) * similarity).groupBy("line_key").agg(F.min("match").alias("match"))


def similar_lines(texts: DataFrame, first: DataFrame, run_dir: str, similarity: float = SIMILARITY) -> DataFrame:
    """(line_key, match): the distinct lines that match a different one whose first place is earlier, and such a place."""
    heads = line_heads(texts, rarity_levels(texts), similarity).repartition("token").distinct()
    sharing = Window.partitionBy("token")
    shared = heads.withColumn("sharers", F.count(F.lit(1)).over(sharing)).where("sharers > 1").groupBy("line_key").agg(
        F.max("sharers").alias("sharers"))
    asked = stored(first.join(shared, "line_key").select("line_key", F.col("first").alias("place"), (
        F.col("sharers") >= FREQUENT).alias("crowded")), f"{run_dir}/asked")
    sets = stored(line_sets(texts, asked), f"{run_dir}/sets")

    often = sets.where("crowded").select(F.explode("shingles").alias("bit")).groupBy("bit").count().where(F.col("count") >= FREQUENT)
    heads = set_heads(sets, _filter_of(often), similarity).withColumn("sharers", F.count(F.lit(1)).over(sharing))
    heads = stored(heads.where("sharers > 1").drop("sharers"), f"{run_dir}/shared")
    member = F.struct("place", "line_key", "size", "at")  # the place joins late, as few heads are shared
    heads = heads.join(asked.select("line_key", "place"), "line_key").select("token", member.alias("a"))
    heads = stored(heads.withColumn("b", F.min("a").over(sharing)), f"{run_dir}/heads")
    settled = stored(matching(stored(likely_pairs(heads.where("a.line_key != b.line_key"), similarity), f"{run_dir}/nearest"), sets, similarity),
                     f"{run_dir}/settled")

    searching = heads.select("token", "a").join(settled, F.col("a.line_key") == settled["line_key"], "left_anti")
    earlier = heads.select(F.col("token").alias("same"), F.col("a").alias("b"))
    pairs = searching.join(earlier, (F.col("token") == F.col("same")) & (F.col("b.place") < F.col("a.place")) & (
        F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * similarity) & (
        F.least("a.at", "b.at") + F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at")) >= (
            F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-9))
    return settled.unionByName(matching(stored(likely_pairs(pairs, similarity), f"{run_dir}/pairs"), sets, similarity))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text_key, removed, matches) of each document with lines that match an earlier one.

    ``removed`` has the numbers, from 0, of those lines, and ``matches`` an earlier place (doc_id, text_key,
    line_no) that each matches.
    Every line with a word takes part; blank lines are never removed. Earlier means in a
    document with a smaller id (null ids come first), or further up in the same
    document. A line goes also if the line it matches goes itself. Rows that repeat id
    and text are one document. Documents without such lines have no row here.
    """
    run_dir = new_run_dir(docs.sparkSession, "line-dedup")
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    lines = stored(text_lines(texts), f"{run_dir}/lines")
    first = stored(lines.groupBy("line_key").agg(F.min("place").alias("first")), f"{run_dir}/first")
    similar = stored(similar_lines(texts, first, run_dir, similarity), f"{run_dir}/similar")
    known = stored(first.join(similar, "line_key", "left"), f"{run_dir}/known")
    again = F.col("place") != F.col("first")
    gone = lines.select("place", "line_key").join(known, "line_key").where(F.col("match").isNotNull() | again)
    earliest = F.when(again, F.least("first", "match")).otherwise(F.col("match"))
    found = gone.select("place", earliest.alias("match")).distinct()
    listed = F.array_sort(F.collect_list(F.struct("place.line_no", "match")))
    return found.groupBy("place.doc_id", "place.text_key").agg(listed.alias("found")).select(
        "doc_id", "text_key", F.col("found.line_no").alias("removed"), F.col("found.match").alias("matches"))


def drop_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``removed`` lists; documents of which no word is left go too.

    All columns stay. ``n_chars``, if there is one, is set to the length of the new text.
    """
    rows, removed = with_key(docs), removed.select("doc_id", "text_key", "removed")
    joined = rows.join(removed, (rows["key"] == removed["text_key"]) & rows["id"].eqNullSafe(removed["doc_id"]), "left")
    kept = _once(F.split("row.text", "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")), lambda i: F.get(lines, i)))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    out = joined.select("row", text.alias("new"), "removed").where(F.col("removed").isNull() | F.col("new").rlike(r"\S"))
    columns = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("removed").isNull(), F.col("row.n_chars")).otherwise(
            F.char_length("new")).cast(docs.schema["n_chars"].dataType)
    return out.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its lines repeat an earlier line, which ones, and in which documents those stand."""
    docs = read_table(spark, data_dir, "documents")
    found = repeated_lines(docs).withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "key")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    none = F.array().cast("array<int>")
    return rows.join(found, (rows["text_key"] == found["key"]) & rows["doc_id"].eqNullSafe(found["id"]), "left").select(
        "doc_id", F.size(F.coalesce("removed", none)).alias("n_removed"), F.coalesce("removed", none).alias("removed"), F.col("matches.doc_id").alias("matched_docs"))
