"""Chunked BPE encoding against the tokenizer on whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import bpe


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(bpe.word_bpe_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


ODD = ["", " ", "\n\n", "word", " a  b\tc\r\nd ", "It's we'll I'M", "<|startoftext|>hello<|endoftext|> x", "ΣΑΣ ΟΔΟΣ",
       "İstanbul ǅ ﬁ", "é ́x ạ̇", "1234 5.6e7", "a b c\u0085d\x0be\x0cf\x1cg", "漢字かな🙂👍🏽", "\x00\x01",
       "x" * 5000, "é" * 3000, "no_space_" * 400, "<|startof text|>"]


def test_whole_texts_match_the_tokenizer(spark, tokenizer):
    rng = random.Random(6)
    passage = " ".join("".join(rng.choices("abcdeé,.'", k=rng.randrange(1, 9))) for _ in range(600))
    texts = ODD + [passage[i * 7:] + ODD[i % len(ODD)] + passage[:i * 100] for i in range(40)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (3, "word", "x"), (3, "word", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.encode_texts(docs, bpe.word_bpe_file()).collect()
    expected = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, r.ids, r.decoded) for r in got) == sorted(expected)


def test_documents_match_the_tokenizer(spark, sf0001, tokenizer):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = {r.doc_id: r.ids for r in bpe.encode_texts(docs, bpe.word_bpe_file()).collect()}
    assert got == {r.doc_id: tokenizer.encode(r.text, add_special_tokens=False).ids for r in docs.collect()}


def test_shared_passages_give_the_same_chunks():
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdef ", k=20_000))
    chunks = []
    for before in ("", "something else "):
        data = (before + passage).encode()
        ends = bpe.chunk_ends(np.frombuffer(data, np.uint8)).tolist()
        chunks.append({data[a:b] for a, b in zip(ends, ends[1:])})
    assert len(chunks[0]) > 20 and len(chunks[0] ^ chunks[1]) <= 2


def test_empty_table(spark):
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), bpe.word_bpe_file()).collect() == []
