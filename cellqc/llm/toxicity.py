"""Toxicity by multiple-instance learning.

Only documents are labelled, but a document is toxic because of some of its
sentences. Each sentence gets a logistic score from its words, and a document's
score is the noisy-or of its sentences': one minus the chance that none of them
is toxic. Training fits the word weights through that formula to the document
labels, so the sentence scores come out of it untaught and locate the offending
sentences.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents of each
class, chosen by a hash of their ids, and then holds at most one weight for each
word of those. Null and empty texts have no sentences and score 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

TRAINING_ROWS = 2000
MIN_DOCUMENTS = 4  # documents of the training rows that a word must be in to get a weight
STEPS = 300
L1, L2 = 1e-4, 1e-5
BIAS = -7.0  # log-odds of a sentence before anything is learnt
THRESHOLD = 0.7
SENTENCE = re.compile(r"[^.!?\n|]+")
WORD = re.compile(r"[^\W\d_]+")


PREFIX = 4


def sentence_features(sentence: str) -> set[str]:
    """A sentence's words, and the beginnings that longer words share with their other forms."""
    words = set(WORD.findall(sentence.lower()))
    return words | {w[:PREFIX] + "*" for w in words if len(w) > PREFIX}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def sentence_scores(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and log-odds of each sentence."""
        weight = self.weights.get
        return [
            (m.start(), m.end(), self.bias + sum(weight(w, 0.0) for w in sentence_features(m[0])))
            for m in SENTENCE.finditer(text or "")
        ]

    def score(self, text: str | None) -> float:
        """The chance that at least one sentence is toxic, beyond what sentences of unknown words would give."""
        return self.combine(self.sentence_scores(text))

    def combine(self, sentences: list[tuple[int, int, float]]) -> float:
        """The noisy-or of ``sentence_scores``."""
        odds = np.array([z for _, _, z in sentences])
        mass = np.logaddexp(0, odds) - np.logaddexp(0, self.bias)
        return float(-np.expm1(-np.maximum(mass, 0).sum()))


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Fit word weights and bias to document labels by gradient steps (Adam) on the noisy-or likelihood."""
    seen: Counter[str] = Counter()
    for text in texts:
        seen.update(set().union(*[sentence_features(s) for s in SENTENCE.findall(text or "")]))
    words = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= MIN_DOCUMENTS))}
    del seen
    found = [
        np.array([words[w] for w in sentence_features(s) if w in words], np.int32)
        for text in texts
        for s in SENTENCE.findall(text or "")
    ]
    doc_of = np.repeat(np.arange(len(texts)), [len(SENTENCE.findall(text or "")) for text in texts])
    sentence_of = np.repeat(np.arange(len(found)), [len(s) for s in found])
    word_of = np.concatenate([np.empty(0, np.int32), *found])
    theta = np.append(np.zeros(len(words)), BIAS)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    for step in range(1, STEPS + 1 if len(texts) else 1):
        odds = theta[-1] + np.bincount(sentence_of, theta[word_of], len(found))
        mass = np.bincount(doc_of, np.logaddexp(0, odds), len(texts)) + 1e-9
        pull = np.where(toxic == 1, -1 / np.expm1(np.minimum(mass, 50)), 1.0) * share
        by_sentence = pull[doc_of] / (1 + np.exp(-odds))
        slope = np.append(np.bincount(word_of, by_sentence[sentence_of], len(words)), by_sentence.sum())
        slope[:-1] += L2 * theta[:-1] + L1 * np.sign(theta[:-1])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    kept = {w: float(theta[i]) for w, i in words.items() if abs(theta[i]) > 0.05}
    return ToxicityModel(kept, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to ``labels`` (``doc_id``, ``toxic``) of ``docs`` (``doc_id``, ``text``); null labels do not count."""
    chosen = [
        labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
        for value in (0, 1)
    ]
    # At most twice TRAINING_ROWS ids, and so as many documents in the one task that fits the model.
    rows = docs.select("doc_id", "text", F.lit(0).alias("model")).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        model = fit(group["text"].tolist(), group["toxic"].to_numpy())
        return pd.DataFrame({"word": [None, *model.weights], "weight": [model.bias, *model.weights.values()]})

    fitted = rows.groupBy("model").applyInPandas(run, "word string, weight double").toPandas()
    weights = dict(zip(fitted["word"], fitted["weight"], strict=True))
    return ToxicityModel(bias=weights.pop(None, BIAS), weights=weights)


def score(text: Column, model: ToxicityModel) -> Column:
    """Each document's toxicity from 0 to 1."""
    return score_with_sentences(text, model)["score"]


def score_with_sentences(text: Column, model: ToxicityModel, threshold: float = 0.5) -> Column:
    """Each document's toxicity ``score`` and its offending ``sentences``.

    A sentence offends if its own score reaches the threshold; it is given by
    its start and end (code points, end excluded) and that score. A document may
    be toxic through several doubtful sentences, none of which offends alone.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # bounded by the training rows

    @pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                spans = shared.value.sentence_scores(text)
                likely = [(a, b, float(1 / (1 + np.exp(-z)))) for a, b, z in spans]
                found = [{"start": a, "end": b, "score": p} for a, b, p in likely if p >= threshold]
                rows.append((shared.value.combine(spans), found))
            yield pd.DataFrame(rows, columns=["score", "sentences"])

    return run(text)
