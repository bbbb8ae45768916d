"""Quality rules: counts of words, symbols and repeats, then a classifier of word and character n-grams."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm.samples import labelled_sample

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5          # calibrated probability of good quality that a document needs
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\f\r"

BUCKETS = 1 << 18              # hashed n-grams
TRAINED_PER_CLASS = 1200       # labelled documents of each class
TRAINED_CHARS = 100_000        # longer ones are not trained on
STEPS = 80

COLUMNS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, " \
          "base_failed boolean, probability double, kept boolean"


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, words in repeated three-word windows."""
    words = text.split()
    word_bytes = b"".join(words)
    chars = len(word_bytes.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        until = 0  # words before this one are counted
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, until)
                until = i + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def ngram_buckets(text: bytes) -> np.ndarray:
    """Buckets of a text's four-byte windows and of its words and word pairs."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    windows = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24 if len(raw) > 3 else raw[:0]
    words = text.split()
    single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = single[:-1] * np.uint32(31) + single[1:]
    grams = np.concatenate((windows, single ^ np.uint32(0x5BD1E995), pairs))
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass(frozen=True)
class QualityModel:
    """Weights of hashed n-grams, and the line that turns a margin into calibrated log-odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, text: bytes) -> float:
        buckets = ngram_buckets(text)
        return float(self.weights[buckets].mean()) if len(buckets) else 0.0

    def probability(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.shift, -500, 500))))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit_weights(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """Logistic regression on shares of n-grams, classes weighing alike, by Adam."""
    found = [np.unique(ngram_buckets(t), return_counts=True) for t in texts]
    doc = np.repeat(np.arange(len(texts)), [len(b) for b, _ in found])
    bucket = np.concatenate([b for b, _ in found]).astype(np.int64)
    used, column = np.unique(bucket, return_inverse=True)
    share = np.concatenate([c / c.sum() for _, c in found if len(c)])
    importance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    w, mean, square = (np.zeros(len(used)) for _ in range(3))
    for step in range(1, STEPS + 1):
        z = np.bincount(doc, share * w[column], len(texts))
        gradient = np.bincount(column, share * (importance * (_sigmoid(z) - labels))[doc], len(used)) + 1e-9 * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-12)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w
    return weights


def _calibrate(margins: np.ndarray, labels: np.ndarray, sizes: dict[int, int]) -> tuple[float, float]:
    """Slope and shift of the log-odds (Platt scaling), with classes at their share of all labels."""
    good, bad = max(1, (labels == 1).sum()), max(1, (labels == 0).sum())
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    importance = np.where(labels == 1, sizes[1] / good, sizes[0] / bad) / (sizes[0] + sizes[1])
    scale = margins.std() or 1.0
    x = np.stack((margins / scale, np.ones(len(margins))), 1)
    line = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ line)
        gradient = x.T @ (importance * (p - target)) + 1e-4 * line
        curvature = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        line -= np.linalg.solve(curvature, gradient)
    return float(line[0] / scale), float(line[1])


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINED_PER_CLASS) -> QualityModel | None:
    """Fit the classifier on labelled documents (``labels``: doc_id, quality 0 or 1).

    Three of four sampled documents fit the weights, the fourth calibrates. None if a class is missing.
    """
    texts, known, sizes = labelled_sample(docs, labels, "quality", rows_per_class, TRAINED_CHARS)
    y, raw = np.array(known), [t.encode("utf-8", "replace") for t in texts]
    apart = np.arange(len(y)) % 4 == 3
    if any(len(set(y[part])) < 2 for part in (apart, ~apart)):
        return None
    weights = _fit_weights([t for t, a in zip(raw, apart) if not a], y[~apart])
    model = QualityModel(weights, 1.0, 0.0)
    margins = np.array([model.margin(t) for t, a in zip(raw, apart) if a])
    return QualityModel(weights, *_calibrate(margins, y[apart], sizes))


def judge(text: str | None, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> tuple:
    """Counts and verdict for one text, in the order of ``COLUMNS``; null is a text without words."""
    raw = (text or "").encode("utf-8", "replace")
    counts = base_counts(raw)
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
    probability = model.probability(raw) if model else None
    return *counts, failed, probability, not failed and (probability is None or probability >= min_probability)


def quality_of(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``probability`` and ``kept`` for every row of ``docs``.

    Too few words or too many repeated ones fail the base rules; the others need a probability of
    good quality of ``min_probability``. Without a model (no labels of both classes) the base rules decide.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(judge(t.as_py(), model, min_probability) for t in batch.column(1)))
            types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            columns = [pa.array(c, t) for c, t in zip(found, types)] or [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, {COLUMNS}")


def good_documents(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([judge(t.as_py(), model, min_probability)[-1] for t in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
