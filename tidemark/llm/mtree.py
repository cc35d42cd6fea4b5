"""Exact top-k search by inner product over a paged metric tree.

With one more component, inner products turn into distances: each row gets
``sqrt(M^2 - |x|^2)``, where M is the largest norm, and each query gets 0. Then
``|q - x|^2 = |q|^2 + M^2 - 2 q.x``, so the nearest row has the highest product.

The tree has a root of a fixed number of routing vectors, each over a region of
leaf pages. A page stores its centre, covering radius and distance to its
region's routing vector, and each entry its distance to the centre, in order of
that distance. The search goes best region first: there every query gets a
bound, the distance of its k-th best row. The triangle inequality then rules
out regions, pages and entries by stored distances alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.vectors import Nearest, matrix, ranked, search, usable_vectors

REGIONS = 32
PAGE_ROWS = 512
BLOCK_ROWS = 256
# Distances are rounded sums; a bound is widened by this share of M.
SLACK = 1e-6

_PAGES = ("region int, centre array<double>, radius double, parent double, ids array<long>, "
          "entries array<double>, distances array<double>")
_BLOCKS = "region int, queries array<long>, vectors array<double>, parents array<double>, bounds array<double>"


def _extended(vectors: np.ndarray, top: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(top - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack((vectors, rest))


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", y, y) - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))


def split_pages(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Split rows between two far entries until each page is small enough; copies are split by halves."""
    waiting = [rows]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= PAGE_ROWS:
            yield rows
            continue
        own = points[rows]
        one = own[np.linalg.norm(own - own[0], axis=1).argmax()]
        other = own[np.linalg.norm(own - one, axis=1).argmax()]
        nearness = np.linalg.norm(own - one, axis=1) - np.linalg.norm(own - other, axis=1)
        order = np.argsort(nearness, kind="stable")
        cut = int(np.clip((nearness < 0).sum(), len(rows) // 4, len(rows) - len(rows) // 4))
        waiting += [rows[order[:cut]], rows[order[cut:]]]


def _build(rows: DataFrame, roots: np.ndarray, top: float) -> DataFrame:
    """Leaf pages of every task's rows, sorted into the regions of the nearest routing vectors."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
            points = _extended(vectors, top)
            away = _distances(points, roots)
            region = away.argmin(axis=1)
            pages = []
            for k in np.unique(region).tolist():
                for page in split_pages(points, np.flatnonzero(region == k)):
                    centre = points[page].mean(axis=0)
                    distances = np.linalg.norm(points[page] - centre, axis=1)
                    order = np.argsort(distances)
                    page = page[order]
                    pages.append((k, centre, distances.max(), np.linalg.norm(centre - roots[k]), ids[page],
                                  vectors[page].ravel(), distances[order]))
            kinds = (pa.int32(), pa.list_(pa.float64()), pa.float64(), pa.float64(), pa.list_(pa.int64()),
                     pa.list_(pa.float64()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pages), kinds)],
                                             names=["region", "centre", "radius", "parent", "ids", "entries", "distances"])

    return rows.mapInArrow(build, _PAGES)


def _route(queries: DataFrame, roots: np.ndarray, radii: np.ndarray, first: bool, slack: float) -> DataFrame:
    """Blocks of queries for the regions they visit: the best one, or the others within their bounds."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, vectors, bounds = batch.column(0).to_numpy(), matrix(batch.column(1)), batch.column(2).to_numpy()
            away = _distances(np.column_stack((vectors, np.zeros(len(vectors)))), roots)
            least = away - radii
            home = least.argmin(axis=1)
            visits = np.arange(len(roots)) == home[:, None]
            if not first:
                visits = ~visits & (least <= bounds[:, None] + slack)
            blocks = []
            for k in range(len(roots)):
                rows = np.flatnonzero(visits[:, k])
                for part in np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS)):
                    if len(part):
                        blocks.append((k, ids[part], vectors[part].ravel(), away[part, k], bounds[part]))
            if blocks:
                kinds = (pa.int32(), pa.list_(pa.int64()), *[pa.list_(pa.float64())] * 3)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), kinds)],
                                                 names=["region", "queries", "vectors", "parents", "bounds"])

    return queries.mapInArrow(route, _BLOCKS)


def _visit(top: float, k: int, slack: float):
    """Score the pages that the stored distances can't rule out."""
    def visit(batch: pa.RecordBatch, nearest: Nearest) -> None:
        col = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        pages = sorted(range(len(batch)), key=lambda i: col["parent"][i].as_py() - col["radius"][i].as_py())
        for i in pages:
            get = lambda name: col[name][i].values.to_numpy()
            centre, radius, parent = get("centre"), col["radius"][i].as_py(), col["parent"][i].as_py()
            bounds = get("bounds") + slack
            rows = np.flatnonzero(np.abs(get("parents") - parent) - radius <= bounds)
            if not len(rows):
                continue
            queries = get("queries")[rows]
            vectors = get("vectors").reshape(-1, len(centre) - 1)[rows]
            away = _distances(np.column_stack((vectors, np.zeros(len(rows)))), centre[None])[:, 0]
            near = away - radius <= bounds[rows]
            if not near.any():
                continue
            queries, vectors, away, bounds = queries[near], vectors[near], away[near], bounds[rows][near]
            distances = get("distances")
            low = np.searchsorted(distances, (away - bounds).min())
            high = np.searchsorted(distances, (away + bounds).max(), side="right")
            ids = get("ids")[low:high]
            if not len(ids):
                continue
            products = vectors @ get("entries").reshape(-1, len(centre) - 1)[low:high].T
            products[queries[:, None] == ids] = -np.inf
            enough = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
            least = (np.einsum("ij,ij->i", vectors, vectors) + top - bounds ** 2) / 2
            query, entry = np.nonzero((products >= np.maximum(enough, np.floor(least))[:, None]) & (products > -np.inf))
            nearest.add(queries[query], ids[entry], -products[query, entry])

    return visit


def top_products(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of highest inner product for each query.

    Both frames hold ``(id, vector)`` as ``usable_vectors`` gives them. Ties go
    to the smaller id, and rows with the query's own id are left out. With
    fewer than ``k`` other rows all are returned. Products of whole numbers are
    exact below 2^53. An empty frame gives an empty result.
    """
    rows = stage(rows, "rows")
    square = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    top = rows.agg(F.max(square)).first()[0] or 0.0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(REGIONS).collect()
    roots = _extended(np.array([r.vector for r in sample]).reshape(len(sample), -1), top) if sample else np.zeros((1, 1))
    slack = SLACK * max(top, 1.0) ** 0.5
    pages = stage(_build(rows, roots, top), "pages")
    radii = np.full(len(roots), -np.inf)
    for r in pages.groupBy("region").agg(F.max(F.col("parent") + F.col("radius")).alias("radius")).collect():
        radii[r.region] = r.radius

    queries = queries.select("id", "vector").withColumn("bound", F.lit(float("inf")))
    visit = _visit(top, k, slack)
    near = stage(search(pages.join(_route(queries, roots, radii, True, slack).hint("merge"), "region"), visit, k), "near")
    bounds = ranked(near, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("kth"))
    distance = F.sqrt(F.greatest(F.lit(0.0), square + top + 2 * F.col("kth")))
    queries = queries.join(bounds, "id", "left").select("id", "vector", F.coalesce(distance, "bound").alias("bound"))
    far = search(pages.join(_route(queries, roots, radii, False, slack).hint("merge"), "region"), visit, k)
    return ranked(near.unionByName(far), k).select("query_id", "rank", "vec_id", (-F.col("score")).alias("score"))
