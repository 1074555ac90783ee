"""BPE encoding and decoding that encodes shared passages once.

A rolling hash cuts each text into chunks. The cuts depend on the bytes around them
only, so a passage that stands in many documents gives the same chunks in all of them,
wherever it starts. A chunk that was seen before takes its token ids from a cache.

A cut can split a word, and then the ids at the join are wrong. White space always
separates tokens in this tokenizer, so a chunk's ids hold from its first to its last
white space. The text between, from the end of one chunk to the start of the next, is
encoded anew, over as many chunks as it takes to reach white space on both sides; from
there on the ids agree exactly with those of the whole text.

Documents that share lines are sent to the same task, and very large groups are split.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.common import read_table
from panelcast.llm.rolling import BLOCK, joined_bytes, running_sums, window_hashes

#: A cut follows the bytes whose hash is 0 modulo CHUNK_BYTES, so chunks have about that length.
CHUNK_BYTES = 512
CUT_WINDOW = 24
#: Chunks and words that a task remembers; it starts afresh when there are more.
CHUNKS_KEPT, WORDS_KEPT = 20_000, 300_000
#: Texts in one batch of results.
BATCH_TEXTS = 500


def chunk_ends(data: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Positions in ``data`` (UTF-8) at which a chunk ends, never inside a character."""
    ends = [np.empty(0, np.int64)]
    for at in range(0, len(data) - CUT_WINDOW, BLOCK):
        hashes = window_hashes(running_sums(data[at:at + BLOCK + CUT_WINDOW - 1]), CUT_WINDOW)
        ends.append(np.flatnonzero(hashes % np.uint64(chunk_bytes) == 0) + at + CUT_WINDOW)
    found = np.concatenate(ends)
    found = found[found < len(data)]
    return found[data[found] & 0xC0 != 0x80]


class ChunkEncoder:
    """Encodes texts chunk by chunk; ids are int32 values in ``bytes``."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(size)]
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes | None]] = {}

    def _encode_words(self, text: bytes) -> bytes:
        words, known = text.split(), self.words
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in words:
            if word not in known:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
                known[word] = np.array(ids, np.int32).tobytes()
        return b"".join([known[word] for word in words])

    def _chunk(self, text: bytes) -> tuple[bytes, bytes, bytes | None]:
        """The text before the first white space, the ids from there to the last, and the text after it."""
        if (found := self.chunks.get(text)) is None:
            inner = text.split(None, 1)
            if len(inner) < 2 and not text[:1].isspace() and not text[-1:].isspace():
                found = text, b"", None  # no white space at all
            else:
                head = b"" if text[:1].isspace() else inner[0]
                rest = text[len(head):]
                tail = b"" if text[-1:].isspace() else rest.rsplit(None, 1)[-1]
                found = head, self._encode_words(rest[:len(rest) - len(tail)]), tail
            if len(self.chunks) >= CHUNKS_KEPT:
                self.chunks.clear()
            self.chunks[text] = found
        return found

    def encode(self, text: bytes, ends: list[int]) -> np.ndarray:
        """Token ids of a whole text whose chunks end at ``ends``."""
        ids, join, start = [], [], 0
        for end in [*ends, len(text)]:
            head, inner, tail = self._chunk(text[start:end])
            join.append(head)
            if tail is not None:
                ids += [self._encode_words(b"".join(join)), inner]
                join = [tail]
            start = end
        ids.append(self._encode_words(b"".join(join)))
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, as this tokenizer has no decoder of its own."""
        return " ".join([self.tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for ``docs`` (doc_id, text): the token ids of each whole text, and those decoded.

    A null text counts as empty and has no ids. Special tokens are not added, but a text
    that spells one out gets its id, as the tokenizer does. Repeated rows give repeated
    results; other columns are not read.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.xxhash64(line))
    routed = docs.select("doc_id", "text", F.array_min(lines).alias("shared_line"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        for large in batches:
            for at in range(0, large.num_rows, BATCH_TEXTS):
                batch = large.slice(at, BATCH_TEXTS)
                data, offsets = joined_bytes(batch.column(1))
                ends = chunk_ends(data)
                cuts = np.searchsorted(ends, offsets, "right")
                ids = []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    own = ends[cuts[i]:cuts[i + 1]]
                    ids.append(encoder.encode(data[a:b].tobytes(), (own[own < b] - a).tolist()))
                spans = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.array(
                        np.concatenate(ids), pa.int32())),
                    pa.array([encoder.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return (routed.hint("rebalance", "shared_line").select("doc_id", "text")
            .mapInArrow(encode, "doc_id long, ids array<int>, decoded string"))


def word_bpe_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded texts."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return token_digests(encode_texts(read_table(spark, data_dir, "documents"), word_bpe_file()))
