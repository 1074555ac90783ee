"""Removal of long byte strings that stand more than once in the corpus.

Texts are parsed into phrases that depend on the bytes around them only. The trigger of
a 400-byte window is the run of 32 bytes with the least hash in it, and the windows in a
row that share a trigger form a phrase. Equal windows have equal triggers, at the same
distance, so they always fall into phrases of the same trigger. The distinct phrases are
the dictionary; highly repetitive text shrinks to a few entries with many places.

All windows of a phrase that has two places are repeated. What is left are phrases that
share only a trigger with others, at the rims of repeated passages. Their windows are
compared by hash. That sorts windows into classes of equal strings, which is all that
a suffix order would be used for here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, stored, text_key
from panelcast.llm.rolling import BLOCK, joined_bytes, range_hashes, running_sums, scramble, sliding_min, window_hashes
from panelcast.session import new_run_dir

LENGTH = 400
TRIGGER_BYTES = 32
#: Distinct phrases of one trigger that a task compares; the windows of more are compared over all tasks.
GROUP_LIMIT = 20_000
PLACE_BITS = np.uint64((1 << 21) - 1)


def parse_phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, back, trigger, body) of every phrase.

    ``data`` holds the texts one after another, ``offsets`` their bounds. A phrase has
    ``windows`` windows, the first at ``start`` in its text; its trigger begins ``back``
    bytes further. ``body`` is a hash of all its bytes.
    """
    found = []
    for at in range(0, len(data) - length + 1, BLOCK):
        sums = running_sums(data[at:at + BLOCK + length - 1])
        hashes = window_hashes(sums, TRIGGER_BYTES)
        ranks = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)  # the first of equal hashes wins
        trigger = (sliding_min(ranks, length - TRIGGER_BYTES + 1) & PLACE_BITS).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(at, at + len(trigger)), "right") - 1
        inside = np.flatnonzero(np.arange(at + length, at + length + len(trigger)) <= offsets[text + 1])
        if not len(inside):
            continue
        new = np.concatenate(([True], (np.diff(inside) != 1) | (np.diff(trigger[inside]) != 0)))
        first, windows = inside[new], np.diff(np.append(np.flatnonzero(new), len(inside)))
        found.append((text[first], at + first - offsets[text[first]], windows, trigger[first] - first,
                      hashes[trigger[first]].view(np.int64),
                      range_hashes(sums, first, first + windows - 1 + length).view(np.int64)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 6


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, *numbers = parse_phrases(*joined_bytes(batch.column(2)), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
                 *(pa.array(x, kind) for x, kind in zip(numbers, [pa.int32()] * 3 + [pa.int64()] * 2))],
                ["doc_id", "text_key", "start", "windows", "back", "trigger", "body"])

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        parse, "doc_id long, text_key long, start int, windows int, back int, trigger long, body long")


def _window_codes(texts: pa.Array, triggers: np.ndarray, backs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(phrase, window, code) of all windows of the phrases; equal windows of a trigger have equal codes."""
    data, offsets = joined_bytes(texts.cast(pa.large_binary()).view(pa.large_string()))
    codes, phrases, places = [], [], []
    for at in range(0, len(data) - length + 1, BLOCK):
        hashes = window_hashes(running_sums(data[at:at + BLOCK + length - 1]), length)
        place = np.arange(at, at + len(hashes))
        phrase = np.searchsorted(offsets, place, "right") - 1
        inside = place + length <= offsets[phrase + 1]
        place, phrase = place[inside] - offsets[phrase[inside]], phrase[inside]
        codes.append(scramble(triggers[phrase].view(np.uint64) + (place - backs[phrase]).astype(np.uint64)
                              * np.uint64(0xA24BAED4963EE407)) ^ hashes[inside])
        phrases.append(phrase)
        places.append(place)
    return np.concatenate(phrases), np.concatenate(places), np.concatenate(codes)


SPAN_SCHEMA = "doc_id long, text_key long, start int, windows int"


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of rows (trigger, back, doc_id, text_key, start, body_text) that are sorted by trigger."""
    def repeated(rows: pa.RecordBatch) -> pa.RecordBatch:
        number = lambda name: np.asarray(rows.column(name).to_numpy(zero_copy_only=False), np.int64)
        phrase, place, code = _window_codes(rows.column("bytes"), number("trigger"), number("back"), length)
        _, kind, count = np.unique(code, return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[kind] > 1)
        phrase, place = phrase[again], place[again]
        new = np.concatenate(([True], (np.diff(phrase) != 0) | (np.diff(place) != 1)))[:len(phrase)]
        first = np.flatnonzero(new)
        owner = pa.array(phrase[first])
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(owner), rows.column("text_key").take(owner),
             pa.array(number("start")[phrase[first]] + place[first], pa.int32()),
             pa.array(np.diff(np.append(first, len(phrase))), pa.int32())], ["doc_id", "text_key", "start", "windows"])

    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        trigger = rows.column("trigger").to_numpy()
        cut = int(np.searchsorted(trigger, trigger[-1])) if len(trigger) else 0
        if cut:
            yield repeated(rows.slice(0, cut))
        rest = rows.slice(cut)
    if rest is not None and rest.num_rows:
        yield repeated(rest)


def repeated_windows(docs: DataFrame, run_dir: str, length: int = LENGTH, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(doc_id, text_key, start, windows): runs of windows of ``length`` bytes that also start anywhere else."""
    phrases = stored(_phrases(docs, length), f"{run_dir}/phrases")
    seen = stored(phrases.groupBy("trigger").count().where("count > 1").select("trigger"), f"{run_dir}/seen")
    phrases = phrases.join(seen, "trigger", "left_semi")
    entry = ["trigger", "back", "windows", "body"]
    dictionary = stored(phrases.groupBy(*entry).agg(
        F.count("*").alias("places"), F.min(F.struct("doc_id", "text_key", "start")).alias("first")), f"{run_dir}/dictionary")
    several = dictionary.where("places > 1").select(*entry)
    whole = phrases.join(several, entry, "left_semi").select("doc_id", "text_key", "start", "windows")

    kinds = stored(dictionary.groupBy("trigger").agg(F.count("*").alias("kinds"), F.min("places").alias("least"))
                   .where("kinds > 1 and least = 1").select("trigger", "kinds"), f"{run_dir}/kinds")
    open_phrases = dictionary.join(kinds, "trigger")
    asked = open_phrases.groupBy(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key")).agg(
        F.collect_list(F.struct("trigger", "back", "kinds", "first.start", "windows")).alias("asked"))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("data"))
    rows = texts.join(asked, (texts["text_key"] == asked["key"]) & texts["doc_id"].eqNullSafe(asked["id"])).select(
        "doc_id", "text_key", "data", F.explode("asked").alias("p"))
    cut = stored(rows.select("p.trigger", "p.back", "p.kinds", "doc_id", "text_key", "p.start", F.substring(
        "data", F.col("p.start") + 1, F.col("p.windows") + (length - 1)).alias("bytes")), f"{run_dir}/rims")

    small = (cut.where(F.col("kinds") <= group_limit).repartition("trigger").sortWithinPartitions("trigger")
             .mapInArrow(lambda batches: _compare(batches, length), SPAN_SCHEMA))
    found = whole.unionByName(small)
    large = cut.where(F.col("kinds") > group_limit)
    if large.isEmpty():
        return found

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                phrase, place, code = _window_codes(part.column("bytes"), part.column("trigger").to_numpy(),
                                                    part.column("back").to_numpy(), length)
                owner = pa.array(phrase)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(owner), part.column("text_key").take(owner),
                     pa.array(part.column("start").to_numpy()[phrase] + place, pa.int32()), pa.array(code.view(np.int64))],
                    ["doc_id", "text_key", "start", "code"])

    single = stored(large.mapInArrow(windows, "doc_id long, text_key long, start int, code long"), f"{run_dir}/windows")
    again = stored(single.groupBy("code").count().where("count > 1").select("code"), f"{run_dir}/again")
    return found.unionByName(single.join(again, "code", "left_semi").select(
        "doc_id", "text_key", "start", F.lit(1).alias("windows")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each document.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else,
    in the same document or another. ``kept`` has the other bytes, joined; it may cut a
    character. A null text counts as empty, shorter texts stay whole, and repeated rows
    are copies of each other. Other columns of ``docs`` are not read.
    """
    run_dir = new_run_dir(docs.sparkSession, "repeated-spans")
    spans = repeated_windows(docs, run_dir, length, group_limit).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "windows")).alias("spans"))
    spans = stored(spans, f"{run_dir}/spans").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "spans")
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    rows = texts.join(spans, (texts["text_key"] == spans["key"]) & texts["doc_id"].eqNullSafe(spans["id"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for at in range(0, large.num_rows, 500):
                batch = large.slice(at, 500)
                out = []
                for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    change = np.zeros(len(data) + 1, np.int64)
                    for span in found or ():
                        change[span["start"]] += 1
                        change[span["start"] + span["windows"] - 1 + length] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    starts = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                    out.append((len(data), int(gone.sum()), starts, data[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(x, k) for x, k in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()]))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated, and a digest of what is not."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
