"""Repeated byte strings against a count of all windows."""

import random
from collections import Counter

import pytest

from panelcast.llm import repeated_spans


def _slow(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_limit", [20_000, 2])
def test_matches_a_count_of_all_windows(spark, group_limit):
    rng = random.Random(5)
    say = lambda n: "".join(rng.choices("abcdefé ", k=n))
    passages = [say(n) for n in (60, 75, 90, 300, 700)]
    texts = [say(rng.randrange(150)) + rng.choice(passages)[rng.randrange(20):] + say(rng.randrange(150)) + rng.choice(
        passages) for _ in range(60)]
    texts += [None, "", "x" * 79, "x" * 80, "x" * 3000, "ab" * 500, texts[0], passages[4][:500] + "!" + passages[4][501:]]
    rows = [*enumerate(texts), (None, texts[3]), (None, say(200)), (5, texts[5])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    got = repeated_spans.remove_repeats(docs, length=80, group_limit=group_limit).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == _slow(rows, 80)


def test_phrases_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BLOCK", 1000)
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdef", k=1500))
    rows = [(1, "12" + passage), (2, passage + "34"), (3, "".join(rng.choices("abcdef", k=5000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_spans.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in got) == [(1, 1500, 1), (2, 1500, 1), (3, 0, 0)]


def test_empty_table(spark):
    assert repeated_spans.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
