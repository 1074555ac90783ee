"""Toxicity scores from a classifier that identity terms must not sway.

A logistic model over words and word stems learns from labelled documents. Words that only name a
group of people ("women", "muslims") often stand in toxic texts, and a plain model
then flags neutral texts that mention the group. So every labelled text that names a
group is also read with the term swapped for others of its kind, and the training
loss charges for each change of the score between the two versions. These terms have no
stem feature, so their own weights are all that a swap changes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import id_bucket, read_table, stored
from panelcast.llm.words import batch_words, text_blocks
from panelcast.session import new_run_dir

#: Words that name groups of people. The words of a line are swapped for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes"),
)
#: The first letters of a word are a feature too, for insults in forms that no labelled text has.
STEM_LETTERS = 4
#: Labelled documents that the model is fitted on (the expected number of a random sample).
SAMPLE_ROWS = 12_000
#: To get a weight, a feature must stand in so many of them,
LEAST_DOCS = 5
#: and its share of toxic texts must differ from that of others by so many standard errors, unless it names a group.
LEAST_SIGNAL = 3.0
#: Strength of the penalties for large weights and for score changes under a swap.
SHRINK, SWAP = 3e-5, 1.0
STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    unstemmed: frozenset[str] = frozenset()


def text_features(texts: pd.Series | pa.Array, unstemmed: frozenset[str] = frozenset()
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(names, owner, code): text ``owner[i]`` has feature ``names[code[i]]``, each once.

    The features are the words, and for all but the ``unstemmed`` words their first letters followed by a hyphen.
    """
    found = batch_words(texts)
    stem_of, stems = pd.factorize(np.array([w[:STEM_LETTERS] + "-" for w in found.words], dtype=object))
    names = np.concatenate((found.words, stems))
    stemmed = np.array([w not in unstemmed for w in found.words], bool)[found.codes]
    codes = np.concatenate((found.codes, len(found.words) + stem_of[found.codes[stemmed]]))
    owner = np.concatenate((found.owner, found.owner[stemmed])).astype(np.int64)
    pairs = np.unique(owner * max(len(names), 1) + codes)
    return names, *np.divmod(pairs, max(len(names), 1))


def _swap_pairs(words: Sequence[str], counts: np.ndarray, terms: Sequence[Sequence[str]]) -> np.ndarray:
    """(word, word, texts with the first) for each swap of an identity term that has a weight.

    The second is ``len(words)`` if that term has no weight.
    """
    place = {w: i for i, w in enumerate(words)}
    pairs = [(place[a], place.get(b, len(words)), counts[place[a]]) for line in terms for a in line for b in line
             if a != b and a in place]
    return np.array(pairs, np.int64).reshape(-1, 3)


def fit_weights(rows: np.ndarray, cols: np.ndarray, labels: np.ndarray, size: int, pairs: np.ndarray,
                swap: float = SWAP, shrink: float = SHRINK, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model over the words that are present in each text.

    Text ``rows[i]`` has word ``cols[i]``. Toxic and other texts count for one half each,
    however many there are. A swap of word a for b changes the text's
    logit by w[a] - w[b]; the loss holds the square of that for every swapped text.
    A word b numbered ``size`` has no weight and counts as 0.
    Accelerated gradient steps, each scaled by how common the word is.
    """
    texts = len(labels)
    w, bias = np.zeros(size), 0.0
    weight = np.where(labels > 0, texts / 2 / max(labels.sum(), 1), texts / 2 / max(texts - labels.sum(), 1))
    a, b, times = pairs.T
    share = np.bincount(cols, weight[rows], size) / texts
    words_of = np.bincount(rows, minlength=texts) + 1
    curve = 0.25 * np.bincount(cols, (weight * words_of)[rows], size) / texts / 8 + shrink
    curve += 4 * swap * (np.bincount(a, times, size) + np.bincount(b, times, size + 1)[:size]) / texts
    curve = np.maximum(curve, 0.25 * share)
    ahead, ahead_bias, pace = w, bias, 1.0
    loss_before = np.inf
    for _ in range(steps):
        logit = np.bincount(rows, ahead[cols], texts) + ahead_bias
        miss = weight * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels)
        change = swap * times * (ahead[a] - np.append(ahead, 0.0)[b]) / texts
        slope = (np.bincount(cols, miss[rows], size) / texts + shrink * ahead
                 + 2 * np.bincount(a, change, size) - 2 * np.bincount(b, change, size + 1)[:size])
        loss = (weight * (np.logaddexp(0, logit) - labels * logit)).mean() + shrink / 2 * (ahead @ ahead)
        if loss > loss_before:  # overshot: restart the momentum and take shorter steps
            pace, curve = 1.0, curve * 1.5
        loss_before = loss
        new, new_bias = ahead - slope / curve, ahead_bias - miss.mean()
        further = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        glide, pace = (pace - 1) / further, further
        ahead, ahead_bias = new + glide * (new - w), new_bias + glide * (new_bias - bias)
        w, bias = new, new_bias
    return w, bias


def learn_toxicity(labelled: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                   sample_rows: int = SAMPLE_ROWS, least_docs: int = LEAST_DOCS, swap: float = SWAP) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, text, toxic); rows with a null label are not used.

    Tasks turn about ``sample_rows`` documents, chosen by a hash of the id, into feature
    lists, and the driver fits on the features that tell toxic texts from others.
    Without labels, every text scores one half.
    """
    labelled = labelled.where(F.col("toxic").isNotNull())
    total = labelled.count()
    if not total:
        return ToxicityModel()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(share < sample_rows / total).select("toxic", "text")
    terms = frozenset(term for line in identity_terms for term in line)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                names, owner, code = text_features(texts, terms)
                ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(ends), pa.array(names, pa.string()).take(pa.array(code)))
                toxic = batch.column(0).slice(start, len(texts)).cast(pa.int32())
                yield pa.RecordBatch.from_arrays([toxic, words], ["toxic", "words"])

    run_dir = new_run_dir(labelled.sparkSession, "toxicity")
    texts = stored(sample.mapInArrow(list_words, "toxic int, words array<string>"), f"{run_dir}/texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    known = (texts.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
             .where(F.col("texts") >= least_docs).toPandas())
    toxic, other = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    share = known["texts"] / (toxic + other)
    error = np.sqrt(share * (1 - share).clip(1e-9) * (1 / toxic + 1 / other))
    signal = (known["toxic"] / toxic - (known["texts"] - known["toxic"]) / other).abs() / error
    named = known["word"].isin(terms)
    words = np.sort(known["word"][(signal >= LEAST_SIGNAL) | named].to_numpy(dtype=object))
    if not len(words):
        return ToxicityModel()
    shared = labelled.sparkSession.sparkContext.broadcast(pd.Index(words))  # bounded by the sample

    @F.pandas_udf("array<int>")
    def places(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: (p := shared.value.get_indexer(x))[p >= 0])

    lists = texts.select("toxic", places("words").alias("cols")).toPandas()
    rows = np.repeat(np.arange(len(lists)), lists["cols"].map(len))
    cols = np.concatenate([*lists["cols"], []]).astype(np.int64)
    counts = np.bincount(cols, minlength=len(words))
    w, bias = fit_weights(rows, cols, lists["toxic"].to_numpy(float), len(words),
                          _swap_pairs(words, counts, identity_terms), swap)
    return ToxicityModel(dict(zip(words, w.tolist())), bias, terms)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", to: str = "toxicity") -> DataFrame:
    """Add a column ``to``: the probability that the whole text is toxic. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        logit = np.full(len(texts), model.bias)
        for start, block in text_blocks(texts):
            names, owner, code = text_features(block, model.unstemmed)
            weight = np.array([model.weights.get(w, 0.0) for w in names], float)
            logit[start:start + len(block)] += np.bincount(owner, weight[code], len(block))
        return pd.Series(1 / (1 + np.exp(-np.clip(logit, -50, 50))))

    return docs.withColumn(to, score(text_col))


def held_out():
    """Documents whose toxicity labels are never learned from."""
    return id_bucket(F.col("doc_id"), 5) == 0


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    model = learn_toxicity(docs.join(labels, "doc_id"))
    return with_toxicity(docs, model, to="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
