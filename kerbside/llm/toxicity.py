"""Toxic documents and the sentences that make them so.

A document is toxic if any of its sentences is (noisy-or): its score is one minus the product of
the sentences' chances to be harmless. Only evidence counts: a sentence without any leaves the
score as it is, so no text becomes toxic by its length. Only documents carry labels; training
finds sentence evidence that explains them.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm.samples import labelled_sample

STEM_CHARS = 4                 # words count as themselves and by their first letters

TRAINED_PER_CLASS = 1500
TRAINED_CHARS = 100_000
MIN_TRAINED_DOCUMENTS = 3      # features in fewer sampled documents are not learned
STEPS = 120
LEAST_EVIDENCE = 1.0           # toxic documents that a feature must explain to be learned
TELLING = 2.0                  # times as common in sentences of toxic documents: other words are no evidence
HARMLESS = -10.0               # log-odds that evidence must outweigh to make a sentence toxic
NO_DOUBT = math.log1p(math.exp(HARMLESS))  # taken off every sentence's doubt, so that none is left without evidence
THRESHOLD = 0.5

# Sentences end at these characters; other ASCII characters that are no letters part words.
SENTENCE_ENDS = ".!?\n"
PLAIN = bytes(10 if chr(i) in SENTENCE_ENDS else i if i > 127 or chr(i) in string.ascii_letters else 32 for i in range(256))

Model = dict[str, float]


class WordWeights(dict):
    """Evidence of single words under a model, worked out once per word."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = weight = sum(self.model.get(f, 0.0) for f in features(word))
        return weight


def features(word: str) -> list[str]:
    """What a word counts as: itself and its stem (marked by a hyphen)."""
    return [word, word[:STEM_CHARS] + "-"]


def plain_sentences(text: str) -> list[str]:
    """A text's sentences in lower case, words parted by spaces, each as long as in the text."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters get longer
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.encode("utf-8", "replace").translate(PLAIN).decode("utf-8").split("\n")


def fit(texts: list[str], labels: list[int]) -> Model:
    """Weights of sentence features that explain document labels through noisy-or, by Adam.

    Weights are never negative: a word may accuse a sentence, and no other word excuses it. Words
    about as common in harmless documents get none, or the many sentences of a book would add up.
    """
    y = np.array(labels, float)
    sentences = [[[f for w in set(s.split()) for f in features(w)] for s in plain_sentences(t)] for t in texts]
    documents = Counter(f for doc in sentences for f in set().union(*doc))
    index = {f: i for i, f in enumerate(sorted(f for f, n in documents.items() if n >= MIN_TRAINED_DOCUMENTS))}
    cells = [(d, [index[f] for f in s if f in index]) for d, doc in enumerate(sentences) for s in doc]
    doc = np.array([d for d, _ in cells], np.int64)
    row = np.repeat(np.arange(len(cells)), [len(f) for _, f in cells])
    column = np.array([f for _, found in cells for f in found], np.int64)
    toxic = y[doc] == 1
    often = [np.bincount(column, of[row], len(index)) / max(1, of.sum()) for of in (~toxic, toxic)]
    telling = often[1] > TELLING * often[0]
    w, mean, square = (np.zeros(len(index)) for _ in range(3))
    penalty = LEAST_EVIDENCE / max(1, len(y))
    unexplained = np.maximum(1, np.bincount(doc, minlength=len(y))) * NO_DOUBT  # sentences share the blame equally at first
    for step in range(1, STEPS + 1 if len(index) else 1):
        z = np.clip(HARMLESS + np.bincount(row, w[column], len(cells)), -30, 30)
        p = 1 / (1 + np.exp(-z))
        doubt = np.bincount(doc, np.logaddexp(0, z) - NO_DOUBT, len(y))
        blame = np.where(y == 1, -1 / np.expm1(np.clip(doubt, unexplained, 700)), 1.0)
        gradient = np.bincount(column, (blame[doc] * p)[row], len(index)) / len(y) + penalty
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w = np.maximum(0, w - 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)) * telling
    return {f: float(w[i]) for f, i in index.items() if abs(w[i]) > 0.01}


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINED_PER_CLASS) -> Model:
    """Fit the model on labelled documents (``labels``: doc_id, toxic 0 or 1).

    Without toxic examples the model is empty and calls every document harmless.
    """
    texts, known, _ = labelled_sample(docs, labels, "toxic", rows_per_class, TRAINED_CHARS)
    return fit(texts, known)


def sentence_scores(text: str | None, weights: WordWeights) -> tuple[float, list[tuple[int, int, float]]]:
    """A text's score, and start, end and score of its offending sentences (in characters)."""
    doubt, offending, start = 0.0, [], 0
    for sentence in plain_sentences(text or ""):
        found = sum(map(weights.__getitem__, set(sentence.split())))
        evidence = HARMLESS + found
        if found:
            doubt += (math.log1p(math.exp(evidence)) if evidence < 30 else evidence) - NO_DOUBT
        if evidence >= 0:
            offending.append((start, start + len(sentence), 1 / (1 + math.exp(-min(evidence, 700)))))
        start += len(sentence) + 1
    return -math.expm1(-doubt), offending


def toxicity_of(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (1 from ``threshold`` on) and ``sentences`` of every row.

    ``sentences`` lists where the offending sentences start and end, with their own scores. Null and
    empty texts score 0.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = WordWeights(model)
        for batch in batches:
            found = [sentence_scores(t.as_py(), weights) for t in batch.column(1)]
            scores = [s for s, _ in found]
            places = [[dict(zip(("start", "end", "score"), x)) for x in where] for _, where in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32()),
                 pa.array(places, spans)], ["doc_id", "score", "predicted", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, predicted int, sentences array<struct<start: int, end: int, score: double>>")
