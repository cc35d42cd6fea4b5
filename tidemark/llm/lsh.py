"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector to the cells of its projections on a few Gaussian
directions. The projection of a neighbour at distance r differs by a Gaussian
of deviation r, so the chance that it lies in any cell near the query's is
known. Each query visits cells in the order of that chance, in every table,
until they add up to the wanted recall. Candidates of all tables are ranked by
their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.vectors import Nearest, matrix, ranked, search

TABLES = 3
DIRECTIONS = 4
# Cells of a direction; the outer two have no end.
CELLS = 5
BLOCK_ROWS = 256
PAGE_ROWS = 2048
# Rows that cell widths and the distance of a neighbour are estimated from.
FIT_ROWS = 2000

_erf = np.vectorize(erf, otypes=[float])


@dataclass
class Hashing:
    """Directions and cell borders of all tables, and the distance of a typical neighbour."""

    directions: np.ndarray
    borders: np.ndarray
    distance: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table, as one number."""
        projected = np.einsum("nd,tmd->ntm", vectors, self.directions)
        place = (projected[..., None] >= self.borders).sum(axis=-1)
        return place @ CELLS ** np.arange(DIRECTIONS)[::-1]

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and table, the chance that a neighbour lies in each cell."""
        projected = np.einsum("nd,tmd->ntm", vectors, self.directions)
        below = 0.5 + 0.5 * _erf((self.borders - projected[..., None]) / (self.distance * 2 ** 0.5))
        edge = np.ones((*below.shape[:-1], 1))
        each = np.diff(np.concatenate((0 * edge, below, edge), axis=-1), axis=-1)
        places = np.array(list(product(range(CELLS), repeat=DIRECTIONS)))
        return np.prod([each[:, :, m, places[:, m]] for m in range(DIRECTIONS)], axis=0)


def fit(sample: np.ndarray, k: int, seed: int = 7) -> Hashing:
    """Borders of equal distance over the sample's spread, and the ``k``-th neighbour's distance in it."""
    directions = np.random.default_rng(seed).standard_normal((TABLES, DIRECTIONS, sample.shape[1]))
    projected = np.einsum("nd,tmd->tmn", sample, directions)
    width = np.maximum(projected.std(axis=-1, keepdims=True), 1e-12)
    borders = projected.mean(axis=-1, keepdims=True) + width * (np.arange(CELLS - 1) - (CELLS - 2) / 2)
    part = sample[:200]
    squares = (part ** 2).sum(1)[:, None] + (sample ** 2).sum(1) - 2 * part @ sample.T
    nearest = np.sort(squares, axis=1)[:, min(k, len(sample) - 1)]
    return Hashing(directions, borders, max(float(np.quantile(nearest, 0.9)), 1e-12) ** 0.5)


def _pages(rows: DataFrame, hashing: Hashing) -> DataFrame:
    """The rows of each task's batches, packed by table and cell."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
            cells = hashing.cells(vectors)
            for table in range(TABLES):
                order = np.argsort(cells[:, table], kind="stable")
                own = cells[order, table]
                cuts = set((np.flatnonzero(np.diff(own)) + 1).tolist()) | set(range(0, len(own), PAGE_ROWS)) | {len(own)}
                ends = sorted(cuts)
                pages = [(table, int(own[lo]), ids[order[lo:hi]], vectors[order[lo:hi]].ravel())
                         for lo, hi in zip(ends, ends[1:])]
                kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pages), kinds)],
                                                 names=["table", "cell", "ids", "entries"])

    return rows.mapInArrow(pack, "table int, cell int, ids array<long>, entries array<double>")


def _probes(queries: DataFrame, hashing: Hashing, recall: float) -> DataFrame:
    """Blocks of queries for each cell they visit; with ``recall`` 1 these are all cells of one table."""
    tables = TABLES if recall < 1 else 1
    enough = 1 - (1 - recall) ** (1 / tables)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, vectors = part.column(0).to_numpy(), matrix(part.column(1))
                chances = hashing.chances(vectors)
                order = np.argsort(-chances, axis=-1)
                sums = np.cumsum(np.take_along_axis(chances, order, -1), axis=-1)
                visits = np.zeros(chances.shape, bool)
                # A cell is visited if those before it are not enough yet.
                np.put_along_axis(visits, order, (sums - np.take_along_axis(chances, order, -1) < enough) | (recall >= 1), -1)
                blocks = []
                for table, cell in product(range(tables), range(chances.shape[-1])):
                    rows = np.flatnonzero(visits[:, table, cell])
                    if len(rows):
                        blocks.append((table, cell, ids[rows], vectors[rows].ravel()))
                kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), kinds)],
                                                 names=["table", "cell", "queries", "vectors"])

    return queries.mapInArrow(probe, "table int, cell int, queries array<long>, vectors array<double>")


def _rerank(k: int):
    """Exact distances of the candidates that a rounded product can't rule out."""
    def score(batch: pa.RecordBatch, nearest: Nearest) -> None:
        col = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        for i in range(len(batch)):
            queries, ids = (col[c][i].values.to_numpy() for c in ("queries", "ids"))
            vectors = col["vectors"][i].values.to_numpy().reshape(len(queries), -1)
            entries = col["entries"][i].values.to_numpy().reshape(len(ids), -1)
            sizes = (vectors ** 2).sum(1)[:, None] + (entries ** 2).sum(1)
            squares = sizes - 2 * vectors @ entries.T
            squares[queries[:, None] == ids] = np.inf
            limit = np.partition(squares, k - 1, axis=1)[:, [k - 1]] if len(ids) > k else np.inf
            query, entry = np.nonzero((squares <= limit + 1e-9 * sizes) & (squares < np.inf))
            for lo in range(0, len(query), 100_000):
                q, e = query[lo: lo + 100_000], entry[lo: lo + 100_000]
                nearest.add(queries[q], ids[e], np.sqrt(((vectors[q] - entries[e]) ** 2).sum(axis=1)))

    return score


def near_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.99) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query, by Euclidean distance.

    Both frames hold ``(id, vector)`` as ``usable_vectors`` gives them. Vectors
    of zeros take no part. ``recall`` is the wanted share of true neighbours.
    A query that finds fewer than ``k`` rows visits all cells of a table, so
    that it gets ``k`` rows, or all there are. Ties go to the smaller id; rows
    with the query's own id are left out.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    rows = stage(rows.where(nonzero), "rows")
    queries = stage(queries.where(nonzero).select("id", "vector"), "queries")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).collect()
    if not sample:
        return ranked(search(rows.selectExpr("id"), lambda batch, nearest: None, k), k)
    hashing = fit(np.array([r.vector for r in sample]), k)
    pages, rerank = stage(_pages(rows, hashing), "pages"), _rerank(k)

    # Probes are many times larger than the queries that the optimiser sees, so they are never broadcast.
    def look(queries: DataFrame, recall: float) -> DataFrame:
        return search(pages.join(_probes(queries, hashing, recall).hint("merge"), ["table", "cell"]), rerank, k)

    found = stage(ranked(look(queries, recall), k), "found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    rest = look(queries.join(full, "id", "left_anti"), 1.0)
    return ranked(found.drop("rank").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
