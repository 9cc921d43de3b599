"""Quality scores by the votes of the most similar labelled documents.

A document's terms are its words, their surface forms (``Abc,`` is ``Aa,`` and
``12:30`` is ``9:9``) and pairs of neighbouring forms, marked where a word repeats
the one before. Term frequencies, weighted by how rare a term is, are projected
on the leading directions of a labelled sample (latent semantic analysis). That
sample has a fixed bound, so its vectors go to every task; each document is
compared with all of them in blocks, and its nearest neighbours vote with their
labels, weighted by cosine similarity.

A null or empty text has no vector: it gets the labels' mean. Without any
labelled document every score is 0.5.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplens.llm.batches import id_and_text, slices, texts
from shoplens.llm.labelled import labelled_sample

BUCKETS = 4096
CACHE_SIZE = 300_000
FORMS = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() else "Aa" if m[0][0].isupper() else "a"), (re.compile(r"\d+"), "9"))


class Terms:
    """Counts a text's hashed terms; remembers the hashes of words."""

    def __init__(self) -> None:
        self.cache: dict[str, int] = {}

    def _hashes(self, word: str) -> int:
        """The word's hash above the 32 bits of its form's."""
        known = self.cache.get(word)
        if known is None:
            form = word
            for pattern, stands_for in FORMS:
                form = pattern.sub(stands_for, form)
            known = zlib.crc32(word.lower().encode()) >> 1 << 32 | zlib.crc32(form.encode())
            if len(self.cache) < CACHE_SIZE:
                self.cache[word] = known
        return known

    def counts(self, text: str) -> np.ndarray:
        words = text.split()
        hashes = np.fromiter(map(self._hashes, words), np.int64, len(words))
        forms = hashes & 0xFFFFFFFF
        pairs = forms[:-1] * 31 + forms[1:] * 17 + (hashes[:-1] == hashes[1:])
        terms = np.concatenate([(hashes >> 32) % (BUCKETS // 2), BUCKETS // 2 + np.concatenate([forms, pairs]) % (BUCKETS // 2)])
        return np.bincount(terms, minlength=BUCKETS)


@dataclass
class Neighbours:
    """Labelled vectors and the projection that they were made with."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int

    def vectors_of(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_frequencies(counts) @ self.projection)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        default = self.labels.mean() if len(self.labels) else 0.5
        if len(self.labels) <= 1:
            return np.full(len(counts), float(default))
        similar = self.vectors_of(counts) @ self.vectors.T
        near = np.argpartition(-similar, min(self.nearest, len(self.labels)) - 1, axis=1)[:, : self.nearest]
        weights = np.maximum(np.take_along_axis(similar, near, axis=1), 0)
        total = weights.sum(axis=1)
        votes = (weights * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.where(total > 0, np.minimum(votes, 1), default).astype(float)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Shares of a text's terms, damped so that frequent ones do not hide the rest."""
    return _unit(np.sqrt(counts).astype(np.float32))


def fit(counts: np.ndarray, labels: np.ndarray, *, rank: int = 64, nearest: int = 7) -> Neighbours:
    """Latent-semantic vectors of labelled documents from their term counts (one row each)."""
    if not len(labels):
        return Neighbours(np.zeros((BUCKETS, 1), np.float32), np.zeros((0, 1), np.float32), labels, nearest)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    x = _frequencies(counts) * rarity
    # Randomized range finder with two power iterations (Halko et al., 2011).
    basis = np.random.default_rng(0).normal(size=(len(x), min(2 * rank, *x.shape))).astype(np.float32)
    for _ in range(3):
        directions = np.linalg.qr(x.T @ basis)[0]
        basis = np.linalg.qr(x @ directions)[0]
    _, _, leading = np.linalg.svd(basis.T @ x, full_matrices=False)
    projection = (rarity[:, None] * leading[:rank].T).astype(np.float32)
    return Neighbours(projection, _unit(_frequencies(counts) @ projection), labels.astype(float), nearest)


def learn(docs: DataFrame, labels: DataFrame, *, label: str = "quality", sample: int = 4000) -> Neighbours:
    """Take the vectors of at most ``sample`` labelled documents that are not held out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in slices(batches):
            rows = [terms.counts(text).astype("<i4").tobytes() for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label")], ["counts", "label"])

    rows = labelled_sample(docs, labels, label, sample).mapInArrow(counted, "counts binary, label int").toArrow()
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<i4").reshape(-1, BUCKETS)
    return fit(counts, np.asarray(rows.column("label"), float))


def quality_scores(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``: from 0 to 1, higher for better texts."""
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in slices(batches):
            counts = np.stack([terms.counts(text) for text in texts(batch)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(counts), pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, schema)
