"""Revision folding and upserts as one aggregation.

An upsert applied row by row in a fixed order has a closed form per key: the
frozen columns come from the first row in that order (the stored row, if
any, else the first incoming row) and the updated columns come from the last
row, NULLs included. So the whole merge is a ``groupBy(key)`` over the union
of stored and incoming rows with ``min_by``/``max_by`` on an order struct in
which stored rows sort first. This needs no join, shuffles each row once,
and its partial aggregation folds a hot key's copies map-side before the
exchange. Applying the same input twice yields the same rows (idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = "_order"


def order_struct(*cols: Column | str, stored: bool = False) -> Column:
    """Order key: stored rows (``stored=True``) sort before every incoming row."""
    rank = F.lit(0 if stored else 1)
    return F.struct(rank.alias("_rank"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def collapse_revisions(
    rows: DataFrame,
    keys: Sequence[str],
    first: Sequence[str],
    last: Sequence[str],
    order: Column,
) -> DataFrame:
    """Fold rows to one per key: ``first`` columns from the earliest row in
    ``order``, ``last`` columns from the latest, plus ``_revisions``."""
    folded = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*first), order).alias("_first"),
        F.max_by(F.struct(*last), order).alias("_last"),
        F.count(F.lit(1)).alias("_revisions"),
    )
    return folded.select(*keys, "_first.*", "_last.*", "_revisions")


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    frozen: Sequence[str],
    updated: Sequence[str],
    incoming_order: Column,
    stored_orders: tuple[Sequence[Column], Sequence[Column]] | None = None,
) -> DataFrame:
    """Apply ``incoming`` rows in ``incoming_order`` to ``stored`` as upserts.

    ``incoming_order`` must be a struct built with ``order_struct``.
    ``incoming`` must carry every column of ``frozen`` and ``updated`` (for
    example ``created_at_timestamp`` set to the run's start). New keys take
    all values of their first incoming row, then the updated columns of the
    last; existing keys keep their frozen columns. Rows are never deleted.

    Without ``frozen`` columns only the keys and the updated columns result.
    Stored rows come before all incoming ones. If incoming rows can be late,
    ``stored_orders`` gives the places, as the fields of ``incoming_order``, of the
    rows that a stored row's frozen and updated columns once came from.
    """
    cols = list(keys) + list(frozen) + list(updated)
    right = incoming.select(*cols, incoming_order.alias(ORDER))
    fields = right.schema[ORDER].dataType.fields
    if stored_orders is None:
        stored_orders = ([F.lit(0), *[F.lit(None)] * (len(fields) - 1)],) * 2
    first, last = (
        F.struct(*[place.cast(f.dataType).alias(f.name) for place, f in zip(order, fields)])
        for order in stored_orders
    )
    left = stored.select(*cols, first.alias("_first"), last.alias("_last"))
    right = right.select(*cols, F.col(ORDER).alias("_first"), F.col(ORDER).alias("_last"))
    parts = {"_u": F.max_by(F.struct(*updated), F.col("_last"))}
    if frozen:
        parts = {"_f": F.min_by(F.struct(*frozen), F.col("_first"))} | parts
    merged = left.unionByName(right).groupBy(*keys).agg(*[part.alias(name) for name, part in parts.items()])
    return merged.select(*keys, *[f"{name}.*" for name in parts])
