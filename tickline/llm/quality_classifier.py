"""Quality classifier: a small convolutional network over a document's bytes, in numpy.

A text is read as overlapping chunks of bytes that together cover all of it. Learned filters slide over
each chunk and are max-pooled there; the chunks' pooled values are averaged and maximised over the
document, and a hidden layer combines them into one probability. Since a filter's first layer reads
single bytes, it is applied as a sum of table lookups. Training uses a bounded sample of labelled texts,
of which the driver gets a bounded number of random chunks each; the fitted network is a few hundred
kilobytes and scores texts where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.corpus import kept, read_documents
from tickline.llm.labelled import is_held_out, training_texts

CHUNK, STEP = 256, 192
WIDTH, FILTERS, HIDDEN = 5, 32, 16
TRAINING_TEXTS = 6000
#: Random chunks of each training text, 8 kB at most: more than the fit draws from one text.
TRAINING_CHUNKS = 32
CHUNKS_AT_ONCE = 128


def chunks(text: str) -> np.ndarray:
    """The text's bytes as overlapping rows; the last is filled up with zeros, and an empty text is one row of them."""
    data = np.frombuffer(text.encode(), np.uint8)
    count = max(1, -(-(len(data) - (CHUNK - STEP)) // STEP))
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ByteNetwork:
    """tables[j, byte] is what a byte at place j of a filter's window adds to each filter."""

    tables: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def respond(self, rows: np.ndarray) -> np.ndarray:
        """Filter responses, by chunk, place and filter."""
        n = CHUNK - WIDTH + 1
        total = self.tables[0].take(rows[:, :n], axis=0)
        for j in range(1, WIDTH):
            total += self.tables[j].take(rows[:, j : j + n], axis=0)
        return total

    def pool(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.respond(rows[i : i + CHUNKS_AT_ONCE]).max(axis=1) for i in range(0, len(rows), CHUNKS_AT_ONCE)])

    def combine(self, pooled: np.ndarray, of: np.ndarray, documents: int) -> tuple[np.ndarray, ...]:
        """Probabilities of documents from their chunks' pooled values (of: each chunk's document, ascending)."""
        first = np.searchsorted(of, np.arange(documents))
        features = np.concatenate([np.add.reduceat(pooled, first) / np.bincount(of, minlength=documents)[:, None], np.maximum.reduceat(pooled, first)], axis=1)
        active = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(active @ self.out + self.out_bias[0], -30, 30))), active, features

    def score(self, many: list[str]) -> np.ndarray:
        if not many:
            return np.zeros(0)
        rows = [chunks(t) for t in many]
        of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return self.combine(self.pool(np.concatenate(rows)), of, len(rows))[0]


def training_chunks(text: str) -> np.ndarray:
    """The text's chunks, or a random choice of them from the whole text if there are many."""
    rows = chunks(text)
    if len(rows) <= TRAINING_CHUNKS:
        return rows
    return rows[np.sort(np.random.default_rng(len(text)).choice(len(rows), TRAINING_CHUNKS, replace=False))]


def fit(sample: list[tuple[np.ndarray, int]], passes: int = 6, batch: int = 32, chunks_each: int = 4, rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on random chunks of each text. Without any example every text gets the same score."""
    random = np.random.default_rng(seed)
    draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
    share = np.mean([y for _, y in sample]) if sample else 0.5
    bias = np.log((share + 0.01) / (1.01 - share))
    net = ByteNetwork(draw(WIDTH, 256, FILTERS, scale=0.3), draw(2 * FILTERS, HIDDEN, scale=0.15), np.zeros(HIDDEN, np.float32), draw(HIDDEN, scale=0.2), np.array([bias], np.float32))
    weights = [net.tables, net.hidden, net.hidden_bias, net.out, net.out_bias]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    rows, labels = [r for r, _ in sample], np.array([y for _, y in sample], np.float32)
    steps = max(passes * len(sample) // batch, 400) if sample else 0
    for step in range(1, steps + 1):
        chosen = random.integers(len(sample), size=batch)
        parts = [rows[i] if len(rows[i]) <= chunks_each else rows[i][np.sort(random.choice(len(rows[i]), chunks_each, replace=False))] for i in chosen]
        gradients = _gradients(net, np.concatenate(parts), np.repeat(np.arange(batch), [len(p) for p in parts]), labels[chosen])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= pace * (m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6) + 0.001 * w)
    return net


def _gradients(net: ByteNetwork, rows: np.ndarray, of: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Log-loss gradients; through a maximum only its winner's bytes get one."""
    responses = net.respond(rows)
    places = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, places[:, None], axis=1)[:, 0]
    p, active, features = net.combine(pooled, of, len(labels))
    error = ((p - labels) / len(labels)).astype(np.float32)
    to_active = error[:, None] * net.out * (active > 0)
    to_features = to_active @ net.hidden.T
    average, largest = to_features[:, :FILTERS], to_features[:, FILTERS:]
    to_pooled = average[of] / np.bincount(of)[of][:, None] + largest[of] * (pooled == features[of, FILTERS:])
    tables = np.zeros_like(net.tables)
    for j in range(WIDTH):
        seen = np.take_along_axis(rows, places + j, axis=1)
        np.add.at(tables[j], (seen, np.arange(FILTERS)[None]), to_pooled)
    return [tables, features.T @ to_active, to_active.sum(axis=0), active.T @ error, np.array([error.sum()])]


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ByteNetwork:
    """Fit the network to labels.quality on at most limit documents that aren't held out."""

    @F.pandas_udf("binary")
    def cut(many: pd.Series) -> pd.Series:
        return many.map(lambda text: training_chunks(text).tobytes())

    sample = training_texts(documents, labels, "quality", limit).select(cut("text").alias("chunks"), "label").collect()
    return fit([(np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK), r["label"]) for r in sample])


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability that a text is of good quality; null text is scored as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept("quality", dict)  # frees what other operators left in this worker
        for many in batches:
            many = many.fillna("").tolist()
            yield pd.Series(np.concatenate([network.score(many[i : i + 64]) for i in range(0, len(many), 64)] or [np.zeros(0)]), dtype=float)

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document of a corpus folder; predicted is 1 from 0.5 on."""
    documents = read_documents(spark, folder)
    network = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
