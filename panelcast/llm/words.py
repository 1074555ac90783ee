"""Fast word lists for batches of whole texts, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Longer runs of letters are cut into words of this many letters.
LONGEST_WORD = 40
#: Bytes of text that are cut into words at a time; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000


class WordBatch(NamedTuple):
    """The words of a batch: word i is ``words[codes[i]]`` and belongs to text ``owner[i]``."""

    words: np.ndarray
    codes: np.ndarray
    owner: np.ndarray
    texts: int


def text_blocks(texts: pd.Series | pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(position, texts) of consecutive blocks of about ``BLOCK_BYTES``, which bound the memory for a batch of long texts."""
    array = texts if isinstance(texts, pa.Array) else pa.Array.from_pandas(texts, type=pa.large_string())
    size = np.cumsum(pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.unique(size // BLOCK_BYTES, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(array)]):
        yield start, array.slice(start, end - start)


def batch_words(texts: pd.Series | pa.Array) -> WordBatch:
    """Lower-case runs of letters of every text, in order; a null text has none."""
    array = texts if isinstance(texts, pa.Array) else pa.Array.from_pandas(texts, type=pa.large_string())
    array = pc.fill_null(array.cast(pa.large_string()), "")
    array = pc.replace_substring_regex(pc.utf8_lower(array), r"\P{L}+", " ")
    array = pc.replace_substring_regex(array, rf"(\pL{{{LONGEST_WORD}}})", r"\1 ")
    lists = pc.split_pattern(array, " ")
    owner = np.asarray(pc.list_parent_indices(lists))
    coded = pc.dictionary_encode(lists.flatten())
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    words = np.asarray(coded.dictionary.to_numpy(zero_copy_only=False), dtype=object)
    codes = np.asarray(coded.indices)
    real = (words != "")[codes] if len(words) else np.zeros(0, bool)
    return WordBatch(words, codes[real], owner[real], len(array))
