"""Text quality classifier: logistic regression over hashed word n-grams.

A text becomes a sparse vector of hashed n-grams: words, word pairs, and runs
of word forms (first and last character, whether a word repeats the one before
it), which carry over to words never seen in training.  Weights are learnt
with follow-the-regularised-leader (FTRL-Proximal) updates and a score is the
logistic function of one sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.words import mix, text_slices, word_hashes

FEATURE_BITS = 18
TRAINING_ROWS = 20_000  # labelled texts that training uses at most
LEARNER_ROWS = 2_500  # labelled texts that one learner sees
SCALE = 10.0  # sum of the values of a text's features
# FTRL-Proximal: step size, its smoothing, and the weights' two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.1, 1.0

# Letters and digits count by kind, all other bytes as themselves.
_FORM = np.arange(256, dtype=np.uint64)
_FORM[ord("a") : ord("z") + 1] = 1
_FORM[ord("A") : ord("Z") + 1] = 2
_FORM[ord("0") : ord("9") + 1] = 3
_FORM[128:] = 4


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each text: (feature numbers, offsets per text).

    Every text has a first feature of its own, so none is without features.
    """
    words, bounds, starts, ends = word_hashes(data, offsets)
    repeats = np.zeros(len(words), np.uint64)
    repeats[1:] = words[1:] == words[:-1]
    forms = _FORM[data[starts]] | _FORM[data[ends - 1]] << np.uint64(8) | repeats << np.uint64(16)
    step = np.uint64(0xA24BAED4963EE407)
    pairs, form_pairs, form_triples = words.copy(), forms.copy(), forms.copy()
    pairs[1:] += words[:-1] * step
    form_pairs[1:] = forms[1:] * step + forms[:-1]
    form_triples[2:] = (forms[2:] * step + forms[1:-1]) * step + forms[:-2]
    kinds = [words, pairs, forms, form_pairs, form_triples]
    table = np.stack([mix(kind * step + np.uint64(k)) for k, kind in enumerate(kinds)], axis=1)
    table >>= np.uint64(64 - FEATURE_BITS)
    counts = np.diff(bounds) * len(kinds)
    at = np.concatenate([[0], np.cumsum(counts + 1)])
    features = np.zeros(at[-1], np.int64)
    inside = np.ones(at[-1], bool)
    inside[at[:-1]] = False
    features[inside] = table.reshape(-1)
    return features, at


def learn(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights after one pass of FTRL-Proximal updates over the texts in order."""
    gradients, squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    for start, end, data, offsets in text_slices(texts):
        features, at = ngrams(data, offsets)
        for row in range(end - start):
            used, counts = np.unique(features[at[row] : at[row + 1]], return_counts=True)
            values = counts * (SCALE / counts.sum())
            z, n = gradients[used], squares[used]
            w = weights(z, n)
            error = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - labels[start + row]
            gradient = error * values
            squares[used] = n + gradient**2
            gradients[used] = z + gradient - (np.sqrt(squares[used]) - np.sqrt(n)) / ALPHA * w
    return weights(gradients, squares)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    A random choice of at most ``max_rows`` labels is used, which bounds the
    labels sent to every task.  Learners each take a share of the labelled
    texts, and their weights are averaged.  Labels that are null or have no
    text are left out; without any, all weights are 0.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    learners = max(1, -(-chosen.count() // LEARNER_ROWS))
    rows = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = rows.join(F.broadcast(chosen), "doc_id").withColumn("learner", F.pmod(F.xxhash64("doc_id"), F.lit(learners)))

    def learner(rows: pd.DataFrame) -> pd.DataFrame:
        # A fixed random order, so that a rerun learns the same weights.
        rows = rows.assign(order=mix(rows["doc_id"].to_numpy().astype(np.uint64))).sort_values(["order", "text", "label"])
        weights = learn(pa.array(rows["text"], pa.large_binary()), rows["label"].to_numpy())
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used]})

    learnt = rows.groupBy("learner").applyInPandas(learner, "feature long, weight double")
    total = np.zeros(1 << FEATURE_BITS)
    for feature, weight in learnt.groupBy("feature").agg(F.sort_array(F.collect_list("weight")).alias("weights")).collect():
        total[feature] = sum(weight) / learners
    return total


def scorer(weights: np.ndarray):
    """Column function that scores a text from 0 to 1; a null counts as empty."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for _, _, data, offsets in text_slices(texts):
            features, at = ngrams(data, offsets)
            dots = np.add.reduceat(weights[features], at[:-1], dtype=np.float64) * SCALE / np.diff(at)
            scores.append(1 / (1 + np.exp(-np.clip(dots, -30, 30))))
        return pa.array(np.concatenate(scores or [np.zeros(0)]))

    return lambda text: score(text.cast("binary"))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with a column ``score``: how likely label 1 is, from 0 to 1.

    ``docs`` needs doc_id and text, ``labels`` doc_id and label.  Only the
    text enters a score.  Null and empty texts get a score too, equal texts
    get equal scores, and a column ``score`` that is there already is replaced.
    """
    return docs.withColumn("score", scorer(train(docs, labels, max_rows))(F.col("text")))
