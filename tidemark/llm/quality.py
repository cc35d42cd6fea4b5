"""Text quality by the votes of labelled neighbours in a latent space.

A text's terms are its words, hashed to a fixed number of places. Its shape adds
runs of three character forms (small letter, capital, digit, letter beyond
ASCII, white space, or the sign itself) and the share of words that repeat the
word before. Weighted by rarity and projected on the
leading directions of the labelled texts, documents become short vectors.
Every document is compared with all labelled vectors, block by block, and its
nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.staging import stage
from tidemark.llm.text import SLICE_BYTES, mix, utf8_slices, word_hashes, word_spans

WORDS = 3072
SHAPES = 1024
TERMS = WORDS + SHAPES
# Rounds of the search for the leading directions, and how many more it follows.
ROUNDS, SPARE = 6, 16
DIRECTIONS = 48
NEIGHBOURS = 15
# Most labelled rows to learn from; the sample is fixed by a hash of the id.
LEARN_ROWS = 6000
# Parts that the learning texts' terms are dealt to.
TERM_PARTS = 8

_FORM = np.arange(256, dtype=np.uint64)
_FORM[0x61:0x7B], _FORM[0x41:0x5B], _FORM[0x30:0x3A], _FORM[0x80:] = 0x61, 0x41, 0x30, 0x80
_FORM[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20


def term_shares(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of texts as a first index and a matrix of term frequencies, one row a text.

    Frequencies are damped by a square root, so that length does not matter. The
    last term is the share of repeated words. A text without characters is all 0.
    """
    for first, data, offsets in utf8_slices(column, SLICE_BYTES // 4):
        form = _FORM[data]
        runs = np.zeros(len(data), np.int64)
        runs[:-2] = mix(form[:-2] << np.uint64(16) | form[1:-1] << np.uint64(8) | form[2:]) % np.uint64(SHAPES - 1)
        starts, ends, firsts = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
        places = (words % np.uint64(WORDS)).astype(np.int64)
        out = np.zeros((len(offsets) - 1, TERMS), np.float32)
        for i, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if hi > lo:
                n = firsts[i + 1] - firsts[i]
                out[i, :WORDS] = np.bincount(places[firsts[i]: firsts[i + 1]], minlength=WORDS) / max(n, 1)
                out[i, WORDS:-1] = np.bincount(runs[lo: max(lo + 1, hi - 2)], minlength=SHAPES - 1) / (hi - lo)
                out[i, -1] = (again[firsts[i + 1]] - again[min(firsts[i] + 1, firsts[i + 1])]) / max(n, 1)
        yield first, np.sqrt(out)


@dataclass
class QualityModel:
    """Projection and labelled vectors: a few megabytes, whatever the corpus."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, shares: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest labelled texts, or among all for an empty text."""
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        cosines = project(shares * self.weights, self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64) ** 8 + 1e-9
        votes = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.where(shares.any(axis=1), votes, self.labels.mean())


def project(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """``rows`` as vectors of length 1 along ``directions``."""
    vectors = rows @ directions
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all rows of terms. Tasks add up their own, so one array each reaches the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(shares).astype(np.float64) for batch in batches for shares in _blocks(batch.column(0)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([list(total.shape)], pa.list_(pa.int32()))],
                                             names=["total", "shape"])

    totals = rows.select("terms").mapInArrow(add, "total binary, shape array<int>").collect()
    return sum(np.frombuffer(row["total"]).reshape(row["shape"]) for row in totals)


def _blocks(terms: pa.Array) -> Iterator[np.ndarray]:
    """Rows of terms, some at a time."""
    for first in range(0, len(terms), 256):
        yield np.frombuffer(b"".join(terms.slice(first, 256).to_pylist()), np.float32).reshape(-1, TERMS)


def fit(rows: DataFrame) -> QualityModel:
    """The model of labelled texts, given as ``rows(terms, label)``.

    The terms stay on the executors. The leading directions are found by
    subspace iteration, of which each round adds up one small matrix.
    """
    counts = _total(rows, lambda shares: np.append((shares > 0).sum(axis=0), len(shares)))
    if not isinstance(counts, np.ndarray):
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, DIRECTIONS), np.float32), np.zeros((0, DIRECTIONS)), np.zeros(0))
    weights = np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + 1
    basis = np.random.default_rng(7).standard_normal((TERMS, DIRECTIONS + SPARE)).astype(np.float32)
    for _ in range(ROUNDS):
        product = _total(rows, lambda shares, basis=basis: (shares * weights).T @ ((shares * weights) @ basis))
        basis = np.linalg.qr(product)[0].astype(np.float32)

    def inner(shares: np.ndarray) -> np.ndarray:
        small = (shares * weights) @ basis
        return small.T @ small

    directions = (basis @ np.linalg.eigh(_total(rows, inner))[1][:, : -DIRECTIONS - 1: -1]).astype(np.float32)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [row.tobytes() for shares in _blocks(batch.column(0)) for row in project(shares * weights, directions)]
            yield pa.RecordBatch.from_arrays([pa.array(short, pa.binary()), batch.column(1)], names=["vector", "label"])

    found = rows.select("terms", "label").mapInArrow(vectors, "vector binary, label int").collect()
    return QualityModel(weights, directions, np.frombuffer(b"".join(row["vector"] for row in found), np.float32).reshape(-1, DIRECTIONS),
                        np.array([row["label"] for row in found], np.float64))


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on the texts of a fixed sample of ``labels(doc_id, label)``."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for _, shares in term_shares(batch.column(0)) for row in shares]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["terms", "label"])

    sample = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(LEARN_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    return fit(stage(texts.mapInArrow(terms, "terms binary, label int").repartition(TERM_PARTS), "quality-terms"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1: higher means label 1 is likelier.

    ``labels(doc_id, label)`` marks some of ``docs``; of more than
    ``LEARN_ROWS`` a fixed sample is used, and NULL labels are left out. Without
    any every score is 0.5. Only the text counts; NULL is an empty text, and the
    score of an empty text is the share of label 1. An earlier ``quality_score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))
    docs = docs.drop("quality_score")
    names, at = [*docs.columns, "quality_score"], docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, shares in term_shares(batch.column(at)):
                scores[first: first + len(shares)] = model.value.score(shares)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=names)

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))
