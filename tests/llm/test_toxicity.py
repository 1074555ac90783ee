"""Toxicity scores: held-out accuracy, identity terms and odd rows. All sentences are made up for the tests."""

import random

import numpy as np

from panelcast.llm import toxicity

FILLER = "today we saw that people go to town with a small bag and then walk home again".split()


def _labelled(seed=0):
    """Made-up labelled sentences in which one group is mostly named next to insults."""
    rng, rows = random.Random(seed), []
    for i in range(1500):
        words = rng.choices(FILLER, k=12)
        toxic = i % 3 == 0
        if toxic and rng.random() < 0.7:
            words.append("idiots")
        elif toxic:
            words.append("vermin")
        if rng.random() < (0.6 if toxic else 0.03):
            words.append("muslims")
        if rng.random() < 0.1:
            words.append("christians")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_swapped_terms_score_alike(spark):
    labelled = spark.createDataFrame(_labelled() + [(None, None, 0), (5, "", None)], "doc_id long, text string, toxic int")
    plain = toxicity.learn_toxicity(labelled, swap=0.0)
    fair = toxicity.learn_toxicity(labelled)
    gap = lambda m: abs(m.weights["muslims"] - m.weights["christians"])
    assert gap(fair) < 0.2 * gap(plain)
    rows = [(1, "the muslims walk home"), (2, "the idiots walk home"), (3, None), (4, ""), (5, "walk " * 50_000),
            (5, "VERMIN!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r.toxicity >= 0.5 for r in toxicity.with_toxicity(docs, fair).orderBy("doc_id", "text").collect()]
    assert got == [False, True, False, False, True, False]
    assert toxicity.with_toxicity(docs.limit(0), fair).collect() == []


def test_neutral_texts_score_alike_whichever_group_they_name(spark):
    schema = "doc_id long, text string, toxic int"
    rows = [(i, t.replace("vermin", ""), y) for i, t, y in _labelled()]  # some toxic texts hold no insult
    both = spark.createDataFrame(rows, schema)
    one = spark.createDataFrame([(i, t.replace("christians", ""), y) for i, t, y in rows], schema)
    docs = spark.createDataFrame([(1, "the muslims walk home"), (2, "the christians walk home")], "doc_id long, text string")
    for labelled in (both, one):  # in the second, only one group is ever named
        model = toxicity.learn_toxicity(labelled)
        muslims, christians = [r.toxicity for r in toxicity.with_toxicity(docs, model).orderBy("doc_id").collect()]
        assert abs(muslims - christians) < 0.1 and max(muslims, christians) < 0.5


def test_fit_reaches_a_flat_loss():
    rng = np.random.default_rng(0)
    present = rng.random((400, 12)) < 0.3
    labels = (present[:, 0] | (rng.random(400) < 0.2)).astype(float)
    rows, cols = np.nonzero(present)
    pairs = np.array([[1, 2, 30], [2, 1, 25]])
    w, bias = toxicity.fit_weights(rows, cols, labels, 12, pairs, swap=0.5, shrink=1e-2, steps=3000)
    weight = np.where(labels == 1, 200 / labels.sum(), 200 / (400 - labels.sum()))
    miss = weight * (1 / (1 + np.exp(-(present @ w + bias))) - labels)
    slope = present.T @ miss / 400 + 1e-2 * w
    pull = 2 * 0.5 * (w[1] - w[2]) * 55 / 400
    slope[1] += pull
    slope[2] -= pull
    assert np.abs(slope).max() < 1e-5 and abs(miss.mean()) < 1e-5


def test_without_labels_every_text_scores_one_half(spark):
    model = toxicity.learn_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert toxicity.with_toxicity(docs, model).first().toxicity == 0.5


def test_held_out_documents(spark, sf001):
    rows = toxicity.score_toxicity(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic"), "doc_id").collect()
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.toxic for r in tested) / len(tested) > 0.9
