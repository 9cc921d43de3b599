"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its words and their first four letters, which stand for
inflected forms. Of the hashed terms, those whose presence depends on the label
become features. Beside a weight, each feature has a short vector, and the
products of these vectors weigh every pair of features that occur together: an
insult next to the mention of a group can weigh more than the two apart.

The model is fitted on a bounded sample of labelled documents. A null or empty
text gets the score of a text without known terms. Without any labelled document
every score is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplens.llm.batches import id_and_text, slices, texts
from shoplens.llm.labelled import labelled_sample

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
CACHE_SIZE = 300_000


def terms(word: str) -> list[int]:
    """The hashed terms of a lower-case word."""
    whole = zlib.crc32(word.encode()) % BUCKETS
    return [whole, zlib.crc32(f"{word[:4]}*".encode()) % BUCKETS] if len(word) > 4 else [whole]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(x, -700).astype(float))) * (x > -np.inf)


@dataclass
class FactorizationMachine:
    features: dict[int, int]  # hashed term to feature
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    cache: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of rows of features that are 0 or 1, and so their own squares."""
        pairs = ((x @ self.factors) ** 2 - x @ self.factors**2).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def features_of(self, text: str) -> set[int]:
        found: set[int] = set()
        for word in set(WORD.findall(text.lower())):
            own = self.cache.get(word)
            if own is None:
                own = tuple(self.features[term] for term in terms(word) if term in self.features)
                if len(self.cache) < CACHE_SIZE:
                    self.cache[word] = own
            if own:
                found.update(own)
        return found

    def scores(self, rows: list[str]) -> np.ndarray:
        x = np.zeros((len(rows), len(self.weights)), np.float32)
        for i, text in enumerate(rows):
            x[i, list(self.features_of(text))] = 1
        return _sigmoid(self.margins(x))


def _select(found: list[np.ndarray], label: np.ndarray, most: int) -> dict[int, int]:
    """The terms whose presence depends most on the label, by the chi-squared statistic."""
    of = lambda rows: np.bincount(np.concatenate([*rows, np.zeros(0, np.int64)]), minlength=BUCKETS).astype(float)
    with_, without = of([t for t, y in zip(found, label) if y]), of([t for t, y in zip(found, label) if not y])
    n, positive, present = len(label), label.sum(), with_ + without
    expected = present * positive / n
    spread = expected * (1 - present / n) * (1 - positive / n)
    statistic = np.where(spread > 0, (with_ - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    best = np.argsort(-statistic, kind="stable")[:most]
    # Beyond chance: 20 has a probability of 8e-6.
    return {int(term): i for i, term in enumerate(best[statistic[best] > 20])}


def fit(found: list[np.ndarray], label: np.ndarray, *, features: int = 512, rank: int = 8, steps: int = 200) -> FactorizationMachine:
    """Fit on the hashed terms of each document (no repeats) by Adam steps on the logistic loss."""
    if not len(label):
        return FactorizationMachine({}, -np.inf, np.zeros(0, np.float32), np.zeros((0, rank), np.float32))
    chosen = _select(found, label, features)
    x = np.zeros((len(label), len(chosen)), np.float32)
    for i, row in enumerate(found):
        x[i, [chosen[term] for term in row.tolist() if term in chosen]] = 1
    random = np.random.default_rng(0)
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    model = FactorizationMachine(
        chosen,
        float(np.log(share / (1 - share))),
        np.zeros(len(chosen), np.float32),
        random.normal(0, 0.05, (len(chosen), rank)).astype(np.float32),
    )
    parts = [np.zeros(1, np.float32), model.weights, model.factors]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    start = model.bias
    for step in range(1, steps + 1):
        error = ((_sigmoid(model.margins(x)) - label) / len(label)).astype(np.float32)
        weighted = x.T @ error
        slopes = [
            np.array([error.sum()]),
            weighted + 1e-4 * model.weights,
            x.T @ (error[:, None] * (x @ model.factors)) - weighted[:, None] * model.factors + 1e-4 * model.factors,
        ]
        for part, slope, (first, second) in zip(parts, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            part -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model.bias = start + float(parts[0][0])
    return model


def learn(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", sample: int = 8000) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents that are not held out."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [set(WORD.findall(text.lower())) for text in texts(batch)]
            rows = [sorted({term for word in own for term in terms(word)}) for own in words]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column("label")], ["terms", "label"])

    rows = labelled_sample(docs, labels, label, sample).mapInArrow(hashed, "terms array<int>, label int").toArrow()
    found = [np.asarray(row.values, np.int64) for row in rows.column("terms")]
    return fit(found, np.asarray(rows.column("label"), float))


def toxicity_scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``: from 0 to 1, higher for toxic texts."""
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(texts(batch)), pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores under ``threshold``."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [text or "" for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(model.scores(rows) < threshold))

    return docs.mapInArrow(keep, docs.schema)
