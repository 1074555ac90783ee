"""Blocks of texts hold every text once, in order."""

import pandas as pd

from panelcast.llm import words


def test_blocks_keep_every_text_in_order(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 10)
    texts = ["a", None, "", "b" * 35, "cc", "dddddddd", "é" * 6, None]
    blocks = list(words.text_blocks(pd.Series(texts)))
    assert len(blocks) > 2
    assert [t for _, block in blocks for t in block.to_pylist()] == texts
    assert [start for start, _ in blocks] == [sum(len(b) for _, b in blocks[:i]) for i in range(len(blocks))]
    assert list(words.text_blocks(pd.Series([], dtype=object))) == []
