"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A tokenizer needs many times the memory of its text, so a text longer than a chunk is
encoded piece by piece. Each chunk begins inside the one before it. A chunk may be cut
in the middle of a word, and its tokens near the cut are then wrong. They are spliced at
a place where both chunks start a word:

- Byte-level BPE splits a text into words from left to right and never looks back. From a
  word start on, a chunk therefore has the same words as the whole text.
- It looks ahead by two characters at most, or by the length of a special token. Up to that
  distance from its end, the earlier chunk's word starts are those of the whole text.

So from a common word start the later chunk is right for good. Where the overlap has none,
as in a very long run of letters, the earlier chunk is encoded anew with twice the overlap,
until the two agree or the text ends.

A text never leaves the task that read it, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from panelcast.llm.common import read_table
from panelcast.llm.words import text_blocks

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
#: Texts that are encoded in one call.
BATCH_TEXTS = 500
#: Documents with more tokens than this don't fit the usual training context.
CONTEXT_TOKENS = 1024


class Chunk(NamedTuple):
    """An encoded stretch of a text: where its words start, and how many of its tokens stand before each."""

    starts: np.ndarray
    before: np.ndarray
    tokens: int


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer gives for whole texts."""

    def __init__(self, tokenizer_file: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a word starts with its space
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.lookahead = max([2, *(len(token.content) + 1 for token in special)])
        self.chunk_chars, self.overlap_chars = chunk_chars, max(overlap_chars, self.lookahead + 1)

    def _encode(self, text: str, start: int, end: int) -> Chunk:
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array(found.word_ids, np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        places = np.array(found.offsets, np.int64).reshape(-1, 2)[first, 0]
        return Chunk(places + start, first, len(words))

    def _count_long(self, text: str) -> int:
        start, end, overlap = 0, self.chunk_chars, self.overlap_chars
        left, total, counted = self._encode(text, start, end), 0, 0
        while end < len(text):
            right_start = end - overlap
            right_end = min(len(text), right_start + max(self.chunk_chars, 2 * overlap))
            right = self._encode(text, right_start, right_end)
            settled = left.starts[left.starts <= end - self.lookahead]
            _, i, j = np.intersect1d(settled, right.starts, return_indices=True)
            if len(i):
                total += int(left.before[i[0]]) - counted
                counted, left = int(right.before[j[0]]), right
                start, end, overlap = right_start, right_end, self.overlap_chars
            else:
                end, overlap = min(len(text), end + overlap), 2 * overlap
                left = self._encode(text, start, end)
        return total + left.tokens - counted

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        out = np.zeros(len(texts), np.int64)
        short = [i for i, text in enumerate(texts) if len(text) <= self.chunk_chars]
        for at in range(0, len(short), BATCH_TEXTS):
            some = short[at:at + BATCH_TEXTS]
            out[some] = [len(x) for x in self.tokenizer.encode_batch_fast(
                [texts[i] for i in some], add_special_tokens=False)]
        for i, text in enumerate(texts):
            if len(text) > self.chunk_chars:
                out[i] = self._count_long(text)
        return out


@lru_cache(maxsize=1)
def load_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def with_token_count(docs: DataFrame, tokenizer_file: str, text_col: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add a column ``to`` with the number of tokens of the whole text in every row.

    A null or empty text has 0. Special tokens are not added, but one that a text spells out
    counts as one token, as the tokenizer does it. All other columns stay.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = load_counter(tokenizer_file)
        for texts in batches:
            counts = [counter.count(pc.fill_null(block, "").to_pylist()) for _, block in text_blocks(texts)]
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *counts]))

    return docs.withColumn(to, count(text_col))


def byte_bpe_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_count(docs, byte_bpe_file()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
