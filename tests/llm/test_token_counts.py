"""Token counts of chunked texts against the tokenizer's own count of the whole text."""

import random

from tokenizers import Tokenizer

from panelcast.llm import token_counts

PARTS = ["don't", "we're", "  ", "\n\n", " \t", "<|endoftext|>", "<|endof", "é漢字", "😀", "x" * 30, "12345", "!?...", " a", " the", "'", "'r", "'re"]


def _texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 400))) for _ in range(300)]
    return texts + ["", "a", "q" * 3_000, "one two " + "z" * 2_000 + " three", " " * 2_500 + "end", "<|endoftext|>" * 200,
                    "ab " * 900, "'" * 1_000]


def test_small_chunks_count_as_whole_texts():
    whole = Tokenizer.from_file(token_counts.byte_bpe_file())
    texts = _texts()
    expected = [len(whole.encode(t, add_special_tokens=False)) for t in texts]
    for chunk, overlap in ((64, 20), (101, 1), (700, 40)):
        assert token_counts.TokenCounter(token_counts.byte_bpe_file(), chunk, overlap).count(texts).tolist() == expected


def test_counts_in_a_table(spark):
    long = "Some words, and a word: " * 40_000
    rows = [(1, None, 5), (1, None, 5), (2, "", 5), (3, "two words", 5), (4, long, 5), (None, "<|endoftext|>", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens_before int")
    got = token_counts.with_token_count(docs, token_counts.byte_bpe_file())
    assert got.columns == [*docs.columns, "n_tokens"]
    whole = Tokenizer.from_file(token_counts.byte_bpe_file())
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got.collect()) == sorted(
        (i or 0, len(whole.encode(t or "", add_special_tokens=False))) for i, t, _ in rows)
    assert token_counts.with_token_count(docs.limit(0), token_counts.byte_bpe_file()).collect() == []
