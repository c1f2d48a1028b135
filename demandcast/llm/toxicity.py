"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the words present in a text is fitted together with
counterfactuals: identity terms in the labelled texts are swapped for others of
the same kind, and every change of the score that this causes is penalised. A
neutral mention of a group then counts like a mention of any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.documents import labelled_sample, learning_part, read_documents, read_labels
from demandcast.session import materialize

#: Terms that name groups of people, by kind. The first of each kind is the neutral one.
IDENTITY_TERMS = {
    "religion": ("believers", "atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    "religious": ("religious", "atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    "gender": ("people", "men", "women", "boys", "girls"),
    "person": ("person", "man", "woman", "boy", "girl"),
    "orientation": ("human", "bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight",
                    "transgender"),
    "origin": ("local", "african", "american", "arab", "asian", "black", "european", "foreign", "hispanic",
               "immigrant", "indigenous", "latino", "refugee", "white"),
    "age_and_health": ("adult", "autistic", "blind", "deaf", "disabled", "elderly", "old", "young"),
}

#: Labelled documents that a fit reads at most, in expectation.
FIT_DOCUMENTS = 20_000
#: Words that the model weighs, beside the identity terms.
MODEL_WORDS = 500
#: A word needs this many labelled documents to enter the model.
LEAST_DOCUMENTS = 3

#: Texts count as toxic from this score on.
TOXIC_SCORE = 0.3

LETTERS = re.compile(r"[^\W\d_]+")


def present_words(text: str | None) -> set[str]:
    """Distinct lower-case words of a whole text."""
    return set(LETTERS.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word and the intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic. A text without known words gets the intercept's."""
        known = self.weights.keys()
        total = [sum(map(self.weights.get, known & present_words(t))) for t in texts]
        return 1 / (1 + np.exp(-(np.array(total, dtype=float) + self.intercept)))


def counterfactual_penalty(present: np.ndarray, words: list[str]) -> np.ndarray:
    """Matrix P with w'Pw the mean squared change of the score under identity swaps.

    ``present`` holds which words each labelled text has. Each identity term of
    a text is swapped for every term of its kind that the text lacks.
    """
    at = {w: k for k, w in enumerate(words)}
    penalty, swaps = np.zeros((len(words), len(words))), 0
    for terms in IDENTITY_TERMS.values():
        for old in (at[t] for t in terms if t in at):
            for new in (at[t] for t in terms if t in at and at[t] != old):
                n = int(np.sum(present[:, old] & ~present[:, new]))
                penalty[[old, new], [old, new]] += n
                penalty[[old, new], [new, old]] -= n
                swaps += n
    return penalty / max(swaps, 1)


def fit_weights(present: np.ndarray, toxic: np.ndarray, words: list[str],
                swap_penalty: float = 10.0, ridge: float = 1e-5) -> ToxicityModel:
    """Newton steps on the logistic loss plus the penalties. Labels of one kind only give their share."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights, intercept = np.zeros(len(words)), float(np.log(share / (1 - share)))
    if len(words) and 0 < toxic.sum() < len(toxic):
        x = np.hstack([present, np.ones((len(present), 1), bool)]).astype(np.float32)
        fixed = np.diag([ridge] * len(words) + [0.0])
        fixed[:-1, :-1] += swap_penalty * counterfactual_penalty(present, words)
        w = np.append(weights, intercept)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            gradient = x.T @ (p - toxic) / len(x) + fixed @ w
            curve = x.T @ (x * (p * (1 - p) / len(x))[:, None].astype(np.float32)) + fixed
            step = np.linalg.solve(curve + 1e-6 * np.eye(len(w)), gradient)
            w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-4:
                break
        weights, intercept = w[:-1], float(w[-1])
    return ToxicityModel(dict(zip(words, map(float, weights), strict=True)), intercept)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, label), of which about ``FIT_DOCUMENTS`` are read.

    The words that separate the labels most clearly are chosen by a score test
    over counts made by Spark; only their presence per text reaches the driver.
    """
    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "words": [sorted(present_words(t)) for t in b["text"]]})

    sample = materialize(labelled_sample(docs, labels, FIT_DOCUMENTS)
                         .mapInPandas(words_of, "label int, words array<string>"), docs.sparkSession, "labelled-words")
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (n + 1)
    surprise = F.pow(F.col("toxic") - F.col("n") * share, 2) / F.col("n")
    chosen = (sample.select("label", F.explode("words").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
              .where(F.col("n") >= LEAST_DOCUMENTS).orderBy(surprise.desc(), "word").limit(MODEL_WORDS))
    terms = [t for kind in IDENTITY_TERMS.values() for t in kind]
    words = sorted({r.word for r in chosen.collect()} | set(terms))
    known = F.array(*[F.lit(w) for w in words])
    rows = sample.select("label", F.array_intersect("words", known).alias("words")).toPandas()
    at = {w: k for k, w in enumerate(words)}
    present = np.zeros((len(rows), len(words)), bool)
    for row, found in zip(present, rows["words"], strict=True):
        row[[at[w] for w in found]] = True
    return fit_weights(present, rows["label"].to_numpy(dtype=float), words)


def add_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Score of each whole text, from 0 to 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return score(docs["text"])


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees a quarter of the labels.

    One row per input row. A null or empty text gets the score of a text
    without known words. A row without an id is never held out.
    """
    docs = read_documents(spark, source_dir)
    held_out = learning_part(4) == 2
    labels = read_labels(spark, source_dir).where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         add_score(docs, fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with their own columns."""
    model = fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return docs.where(add_score(docs, model) < threshold)
