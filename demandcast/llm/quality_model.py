"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector. The corpus gives each word the sum
of its neighbours' index vectors, which places words used alike close together.
Documents are pooled over their words and judged by a two-layer network, whose
probabilities are calibrated by a temperature.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.documents import labelled_sample, learning_part, read_documents, read_labels

#: Rows of the vector table; words share a row when their hashes meet.
TABLE_ROWS = 1 << 14
#: Length of a word vector, and entries of an index vector that are not 0.
DIMENSIONS, ENTRIES = 32, 4
#: Labelled documents that a fit reads at most, in expectation.
FIT_DOCUMENTS = 20_000

TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+|\d")


class WordRows(dict):
    """Table row of each word, remembered for up to a million words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        row = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % TABLE_ROWS
        return row

    def of(self, text: str | None) -> np.ndarray:
        """Rows of all tokens of a text in order: words, single digits and runs of marks."""
        return np.fromiter(map(self.__getitem__, TOKEN.findall(text.lower()) if text else ()), np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every row's random index vector."""
    rng = np.random.default_rng(11)
    return (rng.integers(0, DIMENSIONS, (ENTRIES, TABLE_ROWS)), rng.choice([-1.0, 1.0], (ENTRIES, TABLE_ROWS)))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context sums of all words over the whole corpus, scaled to unit length.

    Each task sums its texts into one table of fixed size; Spark adds the tables.
    """
    def add_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, (place, sign), size = WordRows(), index_vectors(), TABLE_ROWS * DIMENSIONS
        table = np.zeros(size)
        for batch in batches:
            texts = [rows.of(t) for t in batch["text"]]
            words = np.concatenate([t[1:] for t in texts] + [t[:-1] for t in texts])
            beside = np.concatenate([t[:-1] for t in texts] + [t[1:] for t in texts])
            for k in range(ENTRIES):
                table += np.bincount(words * DIMENSIONS + place[k][beside], sign[k][beside], size)
        table = table.reshape(TABLE_ROWS, DIMENSIONS)
        used = np.flatnonzero(np.abs(table).sum(1))
        yield pd.DataFrame(table[used], columns=names).assign(word=used)

    names = [f"v{k}" for k in range(DIMENSIONS)]
    parts = docs.select("text").mapInPandas(add_contexts, ", ".join(f"{n} double" for n in names) + ", word long")
    sums = parts.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    table = np.zeros((TABLE_ROWS, DIMENSIONS))
    table[sums["word"]] = sums[names]
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pd.Series, vectors: np.ndarray, rows: WordRows) -> np.ndarray:
    """One vector per text: means over all words and over distinct ones, length, and share of distinct words."""
    out = np.zeros((len(texts), 2 * DIMENSIONS + 2), np.float32)
    for pooled, text in zip(out, texts, strict=True):
        counts = np.bincount(rows.of(text), minlength=TABLE_ROWS)
        found = np.flatnonzero(counts)
        if len(found):
            n = counts[found]
            pooled[:DIMENSIONS] = n @ vectors[found] / n.sum()
            pooled[DIMENSIONS:-2] = vectors[found].mean(0)
            pooled[-2:] = np.log1p(n.sum()), len(found) / n.sum()
    return out


@dataclass(frozen=True)
class Network:
    """Two layers over scaled inputs; ``temperature`` divides the output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Output before calibration."""
        h = np.tanh(_with_one((x - self.mean) / self.scale) @ self.hidden)
        return _with_one(h) @ self.output

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def train(x: np.ndarray, y: np.ndarray, units: int = 32, passes: int = 60, rate: float = 0.005) -> Network:
    """Fit by Adam on nine tenths of the rows and set the temperature on the rest.

    Without labels, or with labels of one kind, the network gives their share;
    with none at all that is one half.
    """
    rng = np.random.default_rng(5)
    share = (y.sum() + 0.5) / (len(y) + 1)
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    w = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1] + 1, units)), np.zeros(units + 1)]
    w[1][-1] = np.log(share / (1 - share))
    if not 0 < y.sum() < len(y):
        return Network(mean, scale, *w)
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 10], order[len(x) // 10:]
    z = _with_one((x - mean) / scale)
    first, second, t = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    for _ in range(passes):
        rng.shuffle(used)
        for rows in np.array_split(used, -(-len(used) // 128)):
            t += 1
            h = np.tanh(z[rows] @ w[0])
            error = (1 / (1 + np.exp(-np.clip(_with_one(h) @ w[1], -30, 30))) - y[rows]) / len(rows)
            slopes = [z[rows].T @ (error[:, None] * w[1][:-1] * (1 - h * h)), _with_one(h).T @ error]
            for a, g, m, v in zip(w, slopes, first, second, strict=True):
                g += 1e-4 * a
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                a -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    net = Network(mean, scale, *w)
    logits, truth = net.logits(x[held]), y[held]
    loss = {s: np.mean(np.logaddexp(0, logits / s) - truth * logits / s) for s in np.geomspace(0.5, 8, 41)} \
        if len(held) else {1.0: 0.0}
    return Network(mean, scale, *w, temperature=float(min(loss, key=loss.get)))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, by a network that never sees a fifth of the labels.

    One row per input row. Word vectors come from all texts, labels or not. A
    null or empty text pools to zeros and is scored like any other. A row
    without an id is never held out.
    """
    docs = read_documents(spark, source_dir)
    held_out = learning_part(5) == 0
    labels = read_labels(spark, source_dir).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    vectors = spark.sparkContext.broadcast(word_vectors(docs))

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = WordRows()
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "x": list(pool(b["text"], vectors.value, rows))})

    sample = labelled_sample(docs, labels, FIT_DOCUMENTS).mapInPandas(pooled, "label int, x array<float>").toPandas()
    x = np.array(sample["x"].tolist()) if len(sample) else np.zeros((0, 2 * DIMENSIONS + 2))
    network = train(x, sample["label"].to_numpy(dtype=float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = WordRows()
        for texts in batches:
            yield pd.Series(network.score(pool(texts, vectors.value, rows)))

    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
