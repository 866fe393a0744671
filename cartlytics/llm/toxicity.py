"""Score texts for toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts are taken as examples; everything else is unlabelled, toxic
texts included. With the share of toxic texts (the class prior) known, the risk on
clean texts follows from the unlabelled and the toxic examples; where that estimate
falls below zero, training steps back so that the classifier does not overfit.

The classifier is linear in which of a few hundred words a text holds. The words are
those whose share of texts differs most clearly between toxic and unlabelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.llm.common import materialise

#: About how many texts of either kind the classifier is fitted on.
SAMPLE_TEXTS = 20_000
N_WORDS = 400
STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3
WORD = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes that end a word: everything in ASCII but letters.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    words: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


def fit_positive_unlabelled(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier from 0/1 features of toxic and unlabelled texts."""
    n_features = toxic.shape[1]
    theta = np.zeros(n_features + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    softplus = lambda z: np.logaddexp(0, z)

    def slope(x: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        return np.append(per_row @ x, per_row.sum()) / len(x)

    for step in range(1, STEPS + 1):
        z_toxic, z_all = toxic @ theta[:-1] + theta[-1], unlabelled @ theta[:-1] + theta[-1]
        clean_risk = softplus(z_all).mean() - prior * softplus(z_toxic).mean()
        clean_slope = slope(unlabelled, sigmoid(z_all)) - prior * slope(toxic, sigmoid(z_toxic))
        toxic_slope = -prior * slope(toxic, sigmoid(-z_toxic))
        gradient = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient[:-1] += WEIGHT_DECAY * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _sample(texts: DataFrame, total: int, wanted: int) -> DataFrame:
    """About ``wanted`` of the ``total`` rows, chosen by a hash of the id, the same ones each time.

    The whole range of the hash is used, so any share of any number of rows can be taken.
    """
    last = -(1 << 63) + (1 << 64) * wanted // max(1, total, wanted) - 1
    return texts.filter(F.xxhash64("doc_id") <= F.lit(last))


def _matrix(rows: list, n_words: int) -> np.ndarray:
    out = np.zeros((len(rows), n_words), dtype=np.float32)
    for i, row in enumerate(rows):
        out[i, row.present] = 1
    return out


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    A document counts as toxic if any of its labels is 1. ``prior`` is the share of
    toxic texts, by default the share among labelled ones. The fit takes a sample of
    about ``sample_texts`` toxic and as many unlabelled texts. Without a toxic example
    the model gives every text the score 0.
    """
    marks = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_all, n_labelled, n_toxic = (
        docs.select("doc_id").join(marks, "doc_id", "left")
        .agg(F.count("*"), F.count("toxic"), F.count(F.when(F.col("toxic") == 1, 1)))
        .first()
    )
    if not n_toxic:
        return ToxicityModel((), (), -30.0)
    prior = min(0.99, max(1e-4, prior if prior is not None else n_toxic / n_labelled))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)))
    texts = docs.select("doc_id", words.alias("words"))
    examples = _sample(marks.filter("toxic = 1").join(docs.select("doc_id").distinct(), "doc_id", "left_semi"), n_toxic, sample_texts)
    confirmed = texts.join(F.broadcast(examples.select("doc_id")), "doc_id", "left_semi")
    chosen = materialise(
        confirmed.select(F.lit(1).alias("confirmed"), "words").union(
            _sample(texts, n_all, sample_texts).select(F.lit(0).alias("confirmed"), "words")
        ),
        "toxicity-sample",
    )
    sizes = dict(chosen.groupBy("confirmed").count().collect())
    with_word = (
        chosen.select("confirmed", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("confirmed").alias("a"), F.sum(1 - F.col("confirmed")).alias("b"))
    )
    n_a, n_b = float(max(1, sizes.get(1, 0))), float(max(1, sizes.get(0, 0)))
    pooled = (F.col("a") + F.col("b") + 1) / (n_a + n_b + 2)
    clear = F.abs(F.col("a") / n_a - F.col("b") / n_b) / F.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b))
    vocabulary = [r.word for r in with_word.orderBy(clear.desc(), "word").limit(N_WORDS).collect()]
    places = F.array(*(F.lit(w) for w in vocabulary))
    rows = chosen.select(
        "confirmed",
        F.transform(F.array_intersect("words", places), lambda w: F.array_position(places, w).cast("int") - 1).alias("present"),
    ).collect()
    by_kind = [_matrix([r for r in rows if r.confirmed == kind], len(vocabulary)) for kind in (1, 0)]
    if not all(len(m) for m in by_kind):
        return ToxicityModel((), (), float(np.log(prior / (1 - prior))))
    weights, bias = fit_positive_unlabelled(*by_kind, prior)
    return ToxicityModel(tuple(vocabulary), tuple(weights.tolist()), bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic; null and empty texts score as texts without words."""

    @F.arrow_udf("double")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = {w.encode(): v for w, v in zip(model.words, model.weights)}
        known = weights.keys()
        for batch in batches:
            held = (known & set((t or "").lower().encode().translate(_LETTERS).split()) for t in batch.to_pylist())
            z = np.array([model.bias + sum(weights[w] for w in sorted(words)) for words in held])
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return of_batches(text)
