"""Helpers for exact scoring of query blocks against pages of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Found rows that a task holds before it sends them on.
MOST_HELD = 500_000


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared.

    Left out are NULL ids and vectors, vectors with a NULL or non-finite
    component, and those whose length is not the most common one.
    """
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where("id is not null and vector is not null and size(vector) > 0").where(F.forall(
        "vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes.n if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` lowest scores, ties to the smaller id; a row found twice counts once."""
    order = np.lexsort((ids, scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    fresh = np.ones(len(query), bool)
    fresh[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    query, ids, scores = query[fresh], ids[fresh], scores[fresh]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], scores[keep]


class Nearest:
    """The best rows found for each query so far, in a task."""

    def __init__(self, k: int):
        self.k = k
        self.rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self.held = 0

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.rows.append((query, ids, scores))
        self.held += len(query)
        if self.held > MOST_HELD:
            self.fold()

    def fold(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = best(*(np.concatenate(x) for x in zip(*self.rows)), self.k)
        self.rows, self.held = [found], len(found[0])
        return found


def search(pairs: DataFrame, score: Callable[[pa.RecordBatch, Nearest], None], k: int) -> DataFrame:
    """``(query_id, vec_id, score)``: what ``score`` finds in the pages and query blocks of ``pairs``.

    Each task sends only the best ``k`` rows of each query; if a task meets so
    many queries that these fill its buffer, it sends them in parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(k)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in nearest.fold()], names=["query_id", "vec_id", "score"])

        for batch in batches:
            score(batch, nearest)
            nearest.fold()
            if nearest.held > MOST_HELD // 2:
                yield out()
                nearest = Nearest(k)
        yield out()

    return pairs.mapInArrow(run, "query_id long, vec_id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` lowest scores of each query, with their ``rank`` from 1; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
