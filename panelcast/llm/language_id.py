"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word
can be cut into pieces in many ways; its probability is the sum over all of them,
which the forward algorithm gives. A text's score in a language is the product over
its words. The probabilities are learned by expectation maximisation on the words of
labelled documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelcast.llm.common import id_bucket, read_table, stored
from panelcast.llm.words import batch_words, text_blocks
from panelcast.session import new_run_dir

UNKNOWN = "und"
#: Documents per language that the probabilities are learned from (the expected number of a random sample).
SAMPLE_PER_LANGUAGE = 3_000
ROUNDS = 3
#: A piece or letter that a language never showed has this probability.
FLOOR = 1e-6
WORD_START = "▁"


# -- vocabulary -----------------------------------------------------------------------
@dataclass(frozen=True)
class Pieces:
    """Hashes of a vocabulary's pieces, and the length of the longest."""

    hashes: pd.Index
    longest: int

    @classmethod
    def of(cls, texts: list[str]) -> Pieces:
        return cls(pd.Index(_text_hash(texts)), max(map(len, texts), default=1))

    def __len__(self) -> int:
        return len(self.hashes)


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> Pieces:
    """The vocabulary's pieces of letters in lower case, each once; a leading mark means the start of a word."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return Pieces.of(sorted({p for p in pieces if p.replace(WORD_START, "", 1).isalpha()}))


STEP = np.uint64(0x9E3779B97F4A7C15)


def _letters(words: list[str] | np.ndarray, length: int) -> np.ndarray:
    """Code points of words of equal length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)


def _extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ letters) * STEP
    return mixed ^ mixed >> np.uint64(29)


def _text_hash(texts: list[str]) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        for letter in _letters([text], len(text))[0]:
            out[i:i + 1] = _extend(out[i:i + 1], letter)
    return out


# -- segmentations --------------------------------------------------------------------
def _piece_grid(words: np.ndarray, length: int, pieces: Pieces) -> dict[tuple[int, int], np.ndarray]:
    """Number of the piece that covers letters [start, end) of each word, or -1."""
    letters, grid = _letters(words, length), {}
    for start in range(length):
        hashes = np.zeros(len(words), np.uint64)
        for end in range(start + 1, min(start + pieces.longest, length) + 1):
            hashes = _extend(hashes, letters[:, end - 1])
            found = pieces.hashes.get_indexer(hashes)
            if end == start + 1 or (found >= 0).any():
                grid[start, end] = found
    return grid


def _by_length(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for part in np.array_split(same, len(same) // 50_000 + 1):
            yield int(length), part


def _forward(grid: dict, length: int, chances: np.ndarray, count: int) -> list[np.ndarray]:
    """Summed probability of all segmentations of each prefix; ``chances`` is (pieces + 1, languages)."""
    ahead = [np.ones((count, chances.shape[1]))] + [np.zeros((count, chances.shape[1])) for _ in range(length)]
    for (start, end), piece in sorted(grid.items()):
        if end == start + 1:  # any single letter is a piece, known or not
            ahead[end] += ahead[start] * chances[piece]
        else:
            known = piece >= 0
            ahead[end][known] += ahead[start][known] * chances[piece[known]]
    return ahead


def word_scores(words: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, summed over its segmentations."""
    marked = np.array([WORD_START + w for w in words], dtype=object)
    out = np.zeros((len(words), chances.shape[1]))
    for length, rows in _by_length(marked):
        grid = _piece_grid(marked[rows], length, pieces)
        out[rows] = np.log(_forward(grid, length, chances, len(rows))[length])
    return out


def expected_counts(words: np.ndarray, weights: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``words`` on average over segmentations, for one language."""
    marked = np.array([WORD_START + w for w in words], dtype=object)
    counts = np.zeros(len(chances))
    for length, rows in _by_length(marked):
        grid = _piece_grid(marked[rows], length, pieces)
        ahead = [a[:, 0] for a in _forward(grid, length, chances[:, None], len(rows))]
        behind = [np.zeros(len(rows)) for _ in range(length)] + [weights[rows] / ahead[length]]
        for (start, end), piece in sorted(grid.items(), reverse=True):
            use = np.where((piece >= 0) | (end == start + 1), chances[piece] * behind[end], 0)
            behind[start] += use
            counts += np.bincount(piece % len(chances), ahead[start] * use, len(chances))
    return counts


# -- model ----------------------------------------------------------------------------
@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: ``chances[p, l]`` for piece p in language l; the last row is for unknown letters."""

    languages: tuple[str, ...]
    chances: np.ndarray
    model_file: str


def learn_languages(labelled: DataFrame, model_file: str, sample_per_language: int = SAMPLE_PER_LANGUAGE,
                    rounds: int = ROUNDS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null language are not used.

    About ``sample_per_language`` documents of each language are read, chosen by a hash
    of the id. Their word counts are stored, and each round of expectation
    maximisation reads those. The driver gets one number per language and piece.
    """
    spark = labelled.sparkSession
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    size = len(load_pieces(model_file)) + 1
    chances = np.full((size, len(languages)), 1 / size)
    if not languages:
        return LanguageModel(languages, chances, model_file)
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_per_language / n)])
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(share < rate[F.col("lang")]).select("lang", "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                langs = batch.column(0).slice(start, len(texts)).to_numpy(zero_copy_only=False)
                for lang in set(langs):
                    found = batch_words(texts.filter(pa.array(langs == lang)))
                    counts = np.bincount(found.codes, minlength=len(found.words))
                    used = counts > 0
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * int(used.sum()), pa.string()), pa.array(
                        found.words[used], pa.string()), pa.array(counts[used])], ["lang", "word", "n"])

    words = stored(sample.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")), f"{new_run_dir(spark, 'language-id')}/words")

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(chances)  # a row per piece of the fixed vocabulary

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, totals = load_pieces(model_file), np.zeros((size, len(languages)))
            for batch in batches:
                langs, found, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                for i, lang in enumerate(languages):
                    own = langs == lang
                    totals[:, i] += expected_counts(found[own], n[own].astype(float), pieces, shared.value[:, i])
            piece, lang = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(totals[piece, lang])],
                                             ["piece", "lang", "n"])

        got = words.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(
            F.sum("n").alias("n")).toPandas()
        counts = np.zeros_like(chances)
        counts[got["piece"], got["lang"]] = got["n"]
        chances = np.maximum(counts / np.maximum(counts.sum(0), 1), FLOOR)
    chances[-1] = FLOOR
    return LanguageModel(languages, chances, model_file)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", to: str = "language") -> DataFrame:
    """Add a column ``to`` with (lang_pred, score) for the whole text of every row.

    ``score`` is the probability of the predicted language given the text, with equal
    chances for all languages beforehand. A null text, or one without letters, gives
    ``und`` and 0, as every text does if no language was learned. Runs of more than 40
    letters are scored as several words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        for start, block in text_blocks(texts) if model.languages else ():
            found = batch_words(block)
            some = np.flatnonzero(np.bincount(found.owner, minlength=found.texts))
            if not len(some):
                continue
            scores = word_scores(found.words, load_pieces(model.model_file), model.chances)
            total = np.stack([np.bincount(found.owner, scores[found.codes, i], found.texts)
                              for i in range(len(model.languages))], axis=1)[some]
            chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            out.loc[start + some, "lang_pred"] = np.array(model.languages, dtype=object)[total.argmax(1)]
            out.loc[start + some, "score"] = chance
        return out

    return docs.withColumn(to, identify(text_col))


def piece_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out():
    """Documents that the language labels are never learned from."""
    return id_bucket(F.col("doc_id"), 4) == 2


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out()).select("doc_id", "text", "lang"), piece_file())
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "language.*")
