"""Language identification: segmentation sums, expected counts, held-out accuracy and odd texts."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from panelcast.llm import language_id
from panelcast.llm.words import batch_words


@pytest.fixture(scope="module")
def vocabulary():
    texts = ["▁a", "▁ab", "b", "bc", "c", "▁", "a"]
    return texts, language_id.Pieces.of(texts)


def _segmentations(word, texts):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in texts or end == 1:
            yield from ([word[:end], *rest] for rest in _segmentations(word[end:], texts))


def test_scores_and_counts_sum_over_all_segmentations(vocabulary):
    texts, pieces = vocabulary
    rng = np.random.default_rng(0)
    chances = rng.random((len(texts) + 1, 2))
    words = np.array(["abc", "a", "zb", "abcabc", "bb"], dtype=object)
    chance = lambda cut, lang: math.prod(chances[texts.index(p) if p in texts else -1, lang] for p in cut)
    cuts = [list(_segmentations("▁" + w, texts)) for w in words]
    got = language_id.word_scores(words, pieces, chances)
    assert np.allclose(got, [[math.log(sum(chance(c, lang) for c in cut)) for lang in (0, 1)] for cut in cuts])

    weights = np.array([1.0, 2, 3, 4, 5])
    expected = np.zeros(len(texts) + 1)
    for cut, weight in zip(cuts, weights):
        total = sum(chance(c, 0) for c in cut)
        for c in cut:
            for piece in c:
                expected[texts.index(piece) if piece in texts else -1] += weight * chance(c, 0) / total
    assert np.allclose(language_id.expected_counts(words, weights, pieces, chances[:, 0]), expected)


def test_words_of_odd_texts():
    found = batch_words(pd.Series([None, "", "It's 5 É-a", "9 !", "x" * 100]))
    assert [(int(o), found.words[c]) for o, c in zip(found.owner, found.codes)] == [
        (2, "it"), (2, "s"), (2, "é"), (2, "a"), (4, "x" * 40), (4, "x" * 40), (4, "x" * 20)]


def test_held_out_documents_are_recognised(spark, sf001):
    rows = language_id.identify_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == 1000
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 150
    assert sum(r.lang_pred == r.lang for r in tested) / len(tested) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rng = random.Random(2)
    say = lambda words: " ".join(rng.choice(words) for _ in range(30))
    english, german = "the and of house water is".split(), "der und das haus wasser ist".split()
    labelled = [(i, say(english), "en") for i in range(40)] + [(100 + i, say(german), "de") for i in range(40)]
    labelled += [(None, None, "de"), (7, "", "en"), (8, "noise", None)]
    model = language_id.learn_languages(
        spark.createDataFrame(labelled, "doc_id long, text string, lang string"), language_id.piece_file())
    rows = [(1, None, "z"), (2, "", "z"), (3, "12 :-)", "z"), (4, "das wasser", "z"), (5, "the water " * 20_000, "z"),
            (5, "漢字", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = language_id.with_language(docs, model).orderBy("doc_id", "text").collect()
    assert [r.language.lang_pred for r in got][:5] == ["und", "und", "und", "de", "en"]
    assert got[0].language.score == 0 and got[4].language.score > 0.99 and got[5].language.score <= 0.75
    assert language_id.with_language(docs.limit(0), model).collect() == []
    nothing = language_id.learn_languages(
        spark.createDataFrame([], "doc_id long, text string, lang string"), language_id.piece_file())
    assert {r.language.lang_pred for r in language_id.with_language(docs, nothing).collect()} == {"und"}
