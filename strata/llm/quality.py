"""Document quality from a byte-level convolutional network in numpy.

A text's UTF-8 bytes are cut into chunks that overlap by one filter width, so every
window of the document lies in exactly one chunk. Learned filters slide over each chunk,
every filter's strongest response feeds a linear unit, and a document's score is the
logistic function of the mean over its chunks: a single odd line doesn't decide about a
long document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sample import fold, some_rows
from strata.llm.texts import map_texts, unused_name, utf8
from strata.plans.common import read_table

FOLDS, HELD_OUT = 3, 1
WIDTH, DEPTH, FILTERS, CHUNK = 8, 6, 16, 256
STEP = CHUNK - WIDTH + 1
#: Labelled documents that training looks at, at most.
TRAINING_ROWS = 4_000
#: Chunks that are cut and scored together: their windows take about 50 kB each.
_CHUNKS_AT_ONCE = 128


def chunk_places(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each chunk begins, and the number of its text. Every text has one at least."""
    sizes = np.diff(starts)
    n = np.maximum(1, -(-(sizes - WIDTH + 1) // STEP))
    text = np.repeat(np.arange(len(sizes)), n)
    within = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    return starts[text] + within * STEP, text


def cut_chunks(padded: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``CHUNK`` bytes from each of ``first``, with zeros from ``end`` of its text on. ``padded``
    are the bytes of all texts and one more."""
    at = first[:, None] + np.arange(CHUNK)
    return np.where(at < end[:, None], padded[np.minimum(at, len(padded) - 1)], 0)


def chunks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of some texts, and the number of the text of each."""
    first, text = chunk_places(starts)
    return cut_chunks(np.append(data, np.uint8(0)), first, starts[text + 1]), text


@dataclass
class Network:
    """Byte vectors, filters over ``WIDTH`` of them, and the linear unit on their maxima."""

    bytes_: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def responses(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.bytes_[part].reshape(len(part), -1)
        windows = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * DEPTH, axis=1)[:, ::DEPTH]
        windows = windows.reshape(-1, WIDTH * DEPTH)
        return windows, (windows @ self.filters).reshape(len(part), STEP, FILTERS)

    def chunk_logits(self, data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        out, padded = [np.zeros(0, np.float32)], np.append(data, np.uint8(0))
        for i in range(0, len(first), _CHUNKS_AT_ONCE):
            cut = cut_chunks(padded, first[i : i + _CHUNKS_AT_ONCE], end[i : i + _CHUNKS_AT_ONCE])
            top = np.maximum(self.responses(cut)[1].max(axis=1) + self.shift, 0)
            out.append(top @ self.weights + self.bias)
        return np.concatenate(out)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality for each text."""
        data, starts = utf8(texts)
        first, text = chunk_places(starts)
        mean = np.bincount(text, self.chunk_logits(data, first, starts[text + 1]), len(texts)) / np.maximum(np.bincount(text, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def train(texts: list[str], good: np.ndarray, rounds: int = 1_200, batch: int = 64, rate: float = 0.004) -> Network:
    """A network fitted by stochastic gradient descent (Adam) on batches of chunks, half of
    them from each class; the bias is then moved to the classes' true shares."""
    rng = np.random.default_rng(7)
    cut, text = chunks(*utf8(pa.array(texts, pa.large_string())))
    label = good[text].astype(np.float32)
    sides = [np.flatnonzero(label == c) for c in (0, 1)]
    if not all(len(s) for s in sides):
        sure = 0.0 if not len(label) else 4.0 * (2 * label[0] - 1)
        return Network(np.zeros((256, DEPTH), np.float32), np.zeros((WIDTH * DEPTH, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), sure)
    draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    net = Network(draw(256, DEPTH), draw(WIDTH * DEPTH, FILTERS) * 0.15, np.zeros(FILTERS, np.float32), draw(FILTERS) * 0.2)
    net.bytes_[0] = 0
    params = {k: getattr(net, k) for k in ("bytes_", "filters", "shift", "weights")}
    state = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    for t in range(1, rounds + 1):
        rows = np.concatenate([rng.choice(s, batch // 2) for s in sides])
        part = cut[rows]
        windows, seen = net.responses(part)
        best = seen.argmax(axis=1)
        raw = np.take_along_axis(seen, best[:, None], axis=1)[:, 0] + net.shift
        top = np.maximum(raw, 0)
        wrong = (1 / (1 + np.exp(-(top @ net.weights + net.bias))) - label[rows]) / batch
        to_top = wrong[:, None] * net.weights * (raw > 0)
        picked = windows.reshape(batch, STEP, -1)[np.arange(batch)[:, None], best]
        to_seen = to_top[:, :, None] * net.filters.T
        places = part[np.arange(batch)[:, None, None], best[:, :, None] + np.arange(WIDTH)]
        to_bytes = np.zeros_like(net.bytes_)
        np.add.at(to_bytes, places, to_seen.reshape(batch, FILTERS, WIDTH, DEPTH))
        to_bytes[0] = 0
        steps = {"bytes_": to_bytes, "filters": np.einsum("bfk,bf->kf", picked, to_top), "shift": to_top.sum(0), "weights": top.T @ wrong}
        net.bias -= rate * 10 * float(wrong.sum())
        now = rate * min(1.0, 2 * (1 - t / (rounds + 1)))
        for k, g in steps.items():
            m, v = state[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            params[k] -= now * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)
    net.bias += float(np.log(max(good.mean(), 1e-3) / max(1 - good.mean(), 1e-3)))
    return net


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """A network trained on the texts of at most ``rows`` labelled documents outside the
    held-out fold. Nulls among ids and labels are left out; of labels that repeat, one counts."""
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & (fold("doc_id", FOLDS) != HELD_OUT))
    chosen = some_rows(known, "doc_id", rows).dropDuplicates(["doc_id"])
    data = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").limit(rows).toPandas()
    return train(data["text"].fillna("").tolist(), data["quality"].to_numpy(np.float32))


def quality_scores(docs: DataFrame, network: Network, keep: list[str], name: str = "quality_score") -> DataFrame:
    """``keep`` columns of every row and their score as ``name``; null and empty texts get the score
    of an empty chunk."""
    model = docs.sparkSession.sparkContext.broadcast(network)
    return map_texts(docs, keep, f"{name} double", lambda: lambda texts: [pa.array(model.value.scores(texts), pa.float64())])


def keep_good(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, unchanged."""
    kept = [c for c in docs.columns if c != "text"]
    whole, score = unused_name(docs, "whole_text"), unused_name(docs, "quality_score")
    scored = quality_scores(docs.select(*kept, F.col("text").alias(whole), "text"), network, [*kept, whole], score)
    return scored.filter(F.col(score) >= least).withColumnRenamed(whole, "text").select(*docs.columns)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, with a mark on those held out from training."""
    docs = read_table(spark, tables, "documents")
    scored = quality_scores(docs, fit(docs, read_table(spark, tables, "labels")), ["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
