"""Text quality as a probability, from a small convolutional network over bytes.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Every byte has a learned vector; learned filters slide over a chunk's bytes and
each filter keeps its strongest response in the chunk.  The mean and the maximum
of those responses over all chunks give one probability.

The network is plain numpy.  It is trained on Spark's driver with a bounded
sample of labelled rows, and its weights (a few kilobytes) go to the workers,
which score each text where it is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.memory import batch_by_batch
from landfall.llm.samples import fold, labelled_texts

CHUNK = 512  # bytes
OVERLAP = 64
WIDTH, STRIDE = 8, 2  # of the filters, in bytes
VECTOR, FILTERS = 4, 16
#: Labelled rows of each class used for training, at most.
TRAINING_ROWS = 1500
#: Chunks of one training text used in one step, at most; each step draws others.
TRAINING_CHUNKS = 12
BLOCK = 256  # chunks scored at once


def chunks(text: str | None) -> np.ndarray:
    """The whole text as rows of ``CHUNK`` bytes, each sharing ``OVERLAP`` bytes with the next; zeros fill the last."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros((count - 1) * step + CHUNK, np.uint8)
    padded[:len(data)] = data
    return sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    vectors: np.ndarray  # 256 x VECTOR
    filters: np.ndarray  # WIDTH * VECTOR x FILTERS
    bias: np.ndarray  # FILTERS
    weights: np.ndarray  # mean and maximum of each filter
    intercept: np.ndarray  # 1

    @classmethod
    def start(cls, rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(256, VECTOR, scale=0.5), draw(WIDTH * VECTOR, FILTERS, scale=(WIDTH * VECTOR) ** -0.5),
                   np.zeros(FILTERS, np.float32), draw(2 * FILTERS, scale=0.1), np.zeros(1, np.float32))

    def windows(self, block: np.ndarray) -> np.ndarray:
        """Vectors of the bytes under every filter position: chunk x position x (WIDTH * VECTOR)."""
        view = sliding_window_view(block, WIDTH, axis=1)[:, ::STRIDE]
        return self.vectors[view].reshape(*view.shape[:2], WIDTH * VECTOR)

    def respond(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and where it was."""
        raw = self.windows(block) @ self.filters
        at = raw.argmax(axis=1)
        return np.tanh(np.take_along_axis(raw, at[:, None], 1)[:, 0] + self.bias), at

    def probability(self, responses: np.ndarray) -> float:
        pooled = np.concatenate([responses.mean(axis=0), responses.max(axis=0)])
        return float(1 / (1 + np.exp(-(pooled @ self.weights + self.intercept[0]))))

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of each text."""
        cut = [chunks(t) for t in texts]
        if not cut:
            return np.zeros(0)
        every = np.concatenate(cut)
        found = np.concatenate([self.respond(every[i:i + BLOCK])[0] for i in range(0, len(every), BLOCK)])
        ends = np.cumsum([len(c) for c in cut])
        return np.array([self.probability(found[e - len(c):e]) for c, e in zip(cut, ends)])

    def gradients(self, cut: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss over texts given as chunks."""
        every, grads = np.concatenate(cut), [np.zeros_like(getattr(self, f.name)) for f in fields(self)]
        responses, at = self.respond(every)
        upstream, end = np.zeros_like(responses), 0
        for part, label in zip(cut, labels):
            start, end = end, end + len(part)
            own = responses[start:end]
            error = (self.probability(own) - label) / len(cut)
            top = own.argmax(axis=0)
            grads[3] += error * np.concatenate([own.mean(axis=0), own.max(axis=0)])
            grads[4] += error
            upstream[start:end] += error * self.weights[:FILTERS] / len(part)
            upstream[start + top, np.arange(FILTERS)] += error * self.weights[FILTERS:]
        upstream *= 1 - responses ** 2
        grads[2] += upstream.sum(axis=0)
        under = every[np.arange(len(every))[:, None, None], (at * STRIDE)[..., None] + np.arange(WIDTH)]
        seen = self.vectors[under].reshape(len(every), FILTERS, WIDTH * VECTOR)
        grads[1] += np.einsum("cf,cfw->wf", upstream, seen)
        back = upstream[..., None] * self.filters.T
        np.add.at(grads[0], under.reshape(-1), back.reshape(-1, VECTOR))
        return grads


def train(rows: list[tuple[str, int]], steps: int = 600, batch: int = 24, rate: float = 0.01,
          seed: int = 5, share: float | None = None) -> ByteNetwork:
    """Fit the network to (text, label 0 or 1) rows with Adam; without both labels it is left untrained.

    ``share`` is how much of the population has label 1, where ``rows`` are a
    sample with other shares; by default it is that of ``rows``.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.start(rng)
    by_label = [[chunks(t) for t, y in rows if y == label] for label in (0, 1)]
    if not all(by_label):
        return network
    if share is None:
        share = len(by_label[1]) / len(rows)
    first, second = ([np.zeros_like(getattr(network, f.name)) for f in fields(network)] for _ in range(2))
    for step in range(1, steps + 1):
        labels = np.arange(batch) % 2
        cut = []
        for label in labels:
            part = by_label[label][rng.integers(len(by_label[label]))]
            if len(part) > TRAINING_CHUNKS:
                part = part[rng.choice(len(part), TRAINING_CHUNKS, replace=False)]
            cut.append(part)
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for f, g, m, v in zip(fields(network), network.gradients(cut, labels), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            getattr(network, f.name)[...] -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    network.intercept += np.log(share / (1 - share))  # batches held both labels equally
    return network


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Probability that ``text`` is of good quality; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batch_by_batch(batches):
            yield pd.Series(np.concatenate([network.score(texts.iloc[i:i + 64]) for i in range(0, len(texts), 64)]
                                           or [np.zeros(0)]))

    return score(text)


def train_on(documents: DataFrame, labels: DataFrame, held_out_folds: int = 5) -> ByteNetwork:
    """A network trained on the labelled documents outside the held-out fold (fold 0).

    At most :data:`TRAINING_ROWS` rows of each label are used to fit it.  How
    common each label is comes from all of them, so that a score means the same
    for a table of any size.
    """
    training = labels.where(fold(F.col("doc_id"), held_out_folds) != 0) \
        .select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = dict(training.dropna().groupBy("label").count().collect())
    share = rows[1] / (rows[0] + rows[1]) if rows.get(0) and rows.get(1) else None
    return train(labelled_texts(documents, training, "doc_id", TRAINING_ROWS), share=share)


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score and the decision at ``threshold``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    network = train_on(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return documents.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                            quality_score(network, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
