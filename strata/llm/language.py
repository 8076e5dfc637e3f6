"""Language of a text: averaged hashed subword vectors and a linear softmax.

A text's subwords are its runs of three and of five bytes, ASCII letters in lower case.
Each is hashed to a row of a table of vectors; their mean goes through a linear softmax.
Both are trained by stochastic gradient descent. As everything after the hash is linear,
scoring uses the product of the two: one row of class weights per hashed subword.

The score is calibrated on a part of the training rows that was set aside (temperature),
and so is the score under which a prediction should be rejected as unsure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sample import fold, some_rows_of_each
from strata.llm.texts import map_texts, utf8
from strata.plans.common import read_table

FOLDS, HELD_OUT = 4, 2
BUCKETS, DEPTH = 1 << 16, 16
SIZES = (3, 5)
#: Documents that training looks at, at most.
TRAINING_ROWS = 3_000
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def subwords(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every run of ``size`` bytes, and where each text's runs start. A
    run stays in its text: at a text's end it is cut short."""
    low = _LOWER[data]
    hashed = np.zeros(len(low), np.uint32)
    after = np.append(low, np.zeros(size, np.uint32))
    for k in range(size):
        hashed = hashed * np.uint32(16777619) ^ after[k : k + len(low)]
    hashed = (hashed * np.uint32(2654435761)) >> np.uint32(16)
    for k in range(1, size):  # runs that would reach into the next text
        ends = starts[1:] - k
        hashed[ends[ends >= starts[:-1]]] = k
    return hashed.astype(np.int64), starts[:-1]


@dataclass
class LanguageModel:
    names: list[str]
    weights: np.ndarray  # class weights of each bucket
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        data, starts = utf8(texts)
        total = np.zeros((len(texts), len(self.names)))
        full = np.flatnonzero(np.diff(starts))
        if not len(full):
            return total + self.bias
        for size in SIZES:
            hashed, begins = subwords(data, starts, size)
            total[full] += np.add.reduceat(self.weights[hashed], begins[full], axis=0, dtype=np.float64)
        return total / np.maximum(len(SIZES) * np.diff(starts), 1)[:, None] + self.bias

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and its calibrated probability; ``und`` and 0 without a letter,
        or if the model knows no language."""
        chances = softmax(self.logits(texts) / self.temperature)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (self.names != [UNKNOWN])
        best = chances.argmax(axis=1)
        return [self.names[k] if ok else UNKNOWN for k, ok in zip(best, letters)], np.where(letters, chances.max(axis=1), 0.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 0.5) -> LanguageModel:
    """A model fitted on nine tenths of the rows and calibrated on the rest. Without any row, it
    answers ``und`` with score 0 for every text."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.1, (BUCKETS, DEPTH)).astype(np.float32)
    out, bias = np.zeros((DEPTH, len(names))), np.zeros(len(names))
    wanted = np.array([names.index(x) for x in languages])
    column = pa.array(texts, pa.large_string())
    order = rng.permutation(len(texts))
    aside = order[: len(order) // 10]
    aside = aside[~np.isin(aside, np.unique(wanted, return_index=True)[1])]  # one row of each language stays
    order = order[~np.isin(order, aside)]
    counted = {}
    for i in order:
        one = utf8(column.slice(int(i), 1))
        if len(one[0]):
            runs, n = np.unique(np.concatenate([subwords(*one, size)[0] for size in SIZES]), return_counts=True)
            counted[i] = runs, (n / n.sum()).astype(np.float32)
    steps, done = max(epochs * len(counted), 1), 0
    for _ in range(epochs):
        for i in rng.permutation(list(counted)):
            now = rate * (1 - done / steps)
            done += 1
            runs, share = counted[i]
            mean = share @ vectors[runs]
            wrong = softmax(mean @ out + bias)
            wrong[wanted[i]] -= 1
            back = (out @ wrong).astype(np.float32)
            out -= now * np.outer(mean, wrong)
            bias -= now * 0.1 * wrong
            vectors[runs] -= now * 50 * share[:, None] * back
    model = LanguageModel(names, (vectors @ out).astype(np.float32), bias)
    if len(aside):
        logits, truth = model.logits(column.take(pa.array(aside))), wanted[aside]
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(aside)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
        chances = softmax(logits / model.temperature)
        right = chances.argmax(axis=1) == truth
        # Reject what scores below all but one in a hundred of the right predictions.
        model.least_score = float(np.quantile(chances.max(axis=1)[right], 0.01)) if right.any() else 1.0
    return model


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model trained on at most ``rows`` documents with a language, outside the held-out fold,
    with some of every language."""
    known = docs.select("doc_id", "lang").filter(F.col("lang").isNotNull() & (fold("doc_id", FOLDS) != HELD_OUT))
    chosen = some_rows_of_each(known, "doc_id", "lang", rows).select("doc_id").distinct()
    data = (docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
            .join(F.broadcast(chosen), "doc_id").select("text", "lang").limit(rows).toPandas())
    return train(data["text"].tolist(), data["lang"].tolist())


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs (doc_id, text)``.

    A text that is null or has no letter is ``und`` with score 0. ``accepted`` is false for
    those and for predictions under the calibrated least score.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def predict(texts: pa.Array) -> list:
            names, scores = sent.value.predict(texts)
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return predict

    found = map_texts(docs, ["doc_id"], "lang_pred string, score double", start)
    return found.withColumn("accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= model.least_score))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, with a mark on those held out from training."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out")
    return languages(docs, fit(docs)).select("doc_id", held_out, "lang_pred", "score", "accepted")
