"""Near-duplicate groups by Jaccard similarity of word shingles.

Every shingle set is sorted by one global order, rare shingles first. Two sets
that are similar enough must share a shingle in a short prefix of that order,
and must share ``l`` of them if both prefixes are ``l - 1`` longer. Each
document picks the ``l`` with the least estimated cost: a longer prefix is more
to index but leaves fewer pairs to verify.

The result is groups, so a link inside a group that is already joined need not
be looked at. Copies with equal sets are folded first. Then every document is
verified against one anchor, the document it shares most prefix shingles with
among the smallest ids of their posting lists. Only pairs that still lie in
different groups are enumerated, and those in full. No pair above the threshold
between two groups is left out, and a group of thousands of copies costs one
comparison a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components
from tidemark.llm.staging import stage
from tidemark.llm.text import mix, shingles

COUNTER_BITS = 22
CHUNK = 1 << 16
MOST_SHARED = 2
# Cost of verifying one shingle of a pair, against one row of the prefix index.
VERIFY_COST = 0.02
# Ids of this many documents (8 bytes each) may be broadcast.
BROADCAST_IDS = 1_000_000


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Documents per shingle over all of ``docs(text)``, in 2^22 shared counters.

    Each task sends its counters once; they are added up in chunks by streaming.
    The result is 4 MB whatever the input: ``8 * log2(1 + count)`` as a byte.
    """
    size = 1 << COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            waiting, n = [], 0
            for _, tokens in shingles(batch.column(0), width):
                waiting.append(_slot(tokens))
                n += len(tokens)
                if n > size // 4:
                    total += np.bincount(np.concatenate(waiting), minlength=size)
                    waiting, n = [], 0
            if waiting:
                total += np.bincount(np.concatenate(waiting), minlength=size)
        for k in range(0, size, CHUNK):
            part = total[k: k + CHUNK]
            if part.any():
                kind = np.uint16 if part.max() < 1 << 16 else np.int64
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([k // CHUNK], pa.int32()),
                                                  "counts": [part.astype(kind).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(raw, np.uint16 if len(raw) == 2 * CHUNK else np.int64)
                sums[k] = sums.get(k, 0) + part.astype(np.int64)
        for k, total in sums.items():
            code = np.minimum(255, np.round(8 * np.log2(1.0 + total))).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([k], pa.int32()), "counts": [code.tobytes()]})

    schema = "chunk int, counts binary"
    out = np.zeros(size, np.uint8)
    for row in docs.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        out[row.chunk * CHUNK: (row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.uint8)
    return out


def adaptive_prefix(tokens: np.ndarray, codes: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many prefix shingles a partner must share, and the prefix, rarest first."""
    n = len(tokens)
    if not n:
        return 0, tokens
    rarity = codes[_slot(tokens)]
    ordered = np.lexsort((tokens, rarity))
    overlap = -(-percent * n // 100)
    shared = np.arange(1, min(MOST_SHARED, overlap) + 1)
    ends = n - overlap + shared
    postings = np.cumsum(2.0 ** (rarity[ordered[: ends[-1]]] / 8.0))[ends - 1]
    # At most postings / l documents can share l of the prefix shingles.
    best = int(np.argmin(postings * (1 + VERIFY_COST * n / shared)))
    return int(shared[best]), tokens[ordered[: ends[best]]]


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n, s1, s2, need, tokens)``: set size, set signature and prefix of each document."""
    codes = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs.select("text"), width))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, tokens in shingles(batch.column(1), width):
                need, prefix = adaptive_prefix(tokens, codes.value, percent)
                rows.append((len(tokens), int(tokens.sum().astype(np.int64)),
                             int(mix(tokens).sum().astype(np.int64)), need, prefix.astype(np.int64)))
            n, s1, s2, need, prefix = zip(*rows) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array(s1, pa.int64()), pa.array(s2, pa.int64()),
                pa.array(need, pa.int32()), pa.array(prefix, pa.list_(pa.int64())),
            ], names=["doc_id", "n", "s1", "s2", "need", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n long, s1 long, s2 long, need int, tokens array<long>")


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``(doc_id, tokens)``: the whole sorted shingle sets of the documents in ``ids``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                sets = [tokens.view(np.int64) for _, tokens in shingles(part.column(1), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                                 names=["doc_id", "tokens"])

    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        build, "doc_id long, tokens array<long>")


def _verify(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""
    pairs = stage(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stage(_sets(docs, ids, width), "sets")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                x, y = (batch.column(c)[i].values.to_numpy().view(np.uint64) for c in (2, 3))
                if len(x) > len(y):
                    x, y = y, x
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[place] == x).sum())
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y")), "b")
    )
    return stage(both.select("a", "b", "x", "y").mapInArrow(check, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent; ``component_id`` is the
    smallest id that links reach. A document without words has size 0 and no
    links. Rows that repeat an id are one document to the links, and each is
    returned. A NULL id links to nothing and has a NULL component.
    """
    profiles = stage(_prefixes(docs, width, percent), "prefixes")
    key = ["n", "s1", "s2"]
    leaders = profiles.where("n > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("doc_id"))
    leaders = stage(leaders, "leaders")

    # A document needs a shorter prefix to be found by those of its own size and larger ones.
    prefixes = profiles.join(leaders, [*key, "doc_id"], "left_semi").select(
        "doc_id", "n", "need", F.expr(f"n - ceil({2 * percent} * n / {100 + percent})").alias("short"),
        F.posexplode("tokens").alias("place", "token"))
    shared = prefixes.groupBy("token").agg(
        F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc_id", "n")).alias("anchor")).where("docs > 1")
    postings = stage(prefixes.join(shared.drop("docs"), "token"), "postings")

    close = f"least(n, m) * 100 >= greatest(n, m) * {int(percent)}"
    anchored = (
        postings.where("doc_id <> anchor.doc_id")
        .select(F.col("doc_id").alias("a"), "n", F.col("anchor.doc_id").alias("b"), F.col("anchor.n").alias("m"))
        .where(close).groupBy("a", "b").count()
        .groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    )
    links = _verify(docs, anchored, width, percent)
    groups = components(links)

    grouped = stage(
        postings.drop("anchor").join(groups, postings.doc_id == groups.id, "left")
        .select("token", "doc_id", "n", "need", "short", "place", F.coalesce("component", "doc_id").alias("g")), "grouped")
    # Of two documents of different groups, one at least is outside the list's largest group.
    main = (
        grouped.groupBy("token", "g").count().groupBy("token")
        .agg(F.max_by("g", F.struct("count", "g")).alias("main"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").drop("groups")
    )
    mixed = grouped.join(main, "token")
    rest = mixed.where("g <> main").select(
        "token", F.col("doc_id").alias("a"), "n", F.col("need").alias("la"), F.col("short").alias("sa"),
        F.col("place").alias("pa"), F.col("g").alias("ga"))
    every = mixed.select(
        "token", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("need").alias("lb"), F.col("short").alias("sb"),
        F.col("place").alias("pb"), F.col("g").alias("gb"), (F.col("g") == F.col("main")).alias("in_main"))
    reached = "(n > m or pa < sa + least(la, lb)) and (m > n or pb < sb + least(la, lb))"
    # Beyond the last shared prefix shingle, no more can be shared than the smaller rest.
    possible = "count(1) + least(first(n) - max(pa), first(m) - max(pb)) - 1"
    pairs = (
        rest.join(every, "token").where("ga <> gb and (in_main or a < b)").where(close).where(reached)
        .withColumns({"swap": F.expr("a > b")})
        .selectExpr("if(swap, b, a) a", "if(swap, a, b) b", "if(swap, m, n) n", "if(swap, n, m) m",
                    "if(swap, pb, pa) pa", "if(swap, pa, pb) pb", "least(la, lb) need")
        .groupBy("a", "b").agg(
            F.count(F.lit(1)).alias("common"), F.first("need").alias("need"),
            F.expr(f"({possible}) * {100 + percent} >= {percent} * (first(n) + first(m))").alias("possible"))
        .where("common >= need and possible").select("a", "b")
    )
    more = _verify(docs, pairs, width, percent)
    groups = components(links.unionByName(more))

    of_leader = leaders.join(groups, leaders.doc_id == groups.id, "left").select(
        *key, F.coalesce("component", "doc_id").alias("component"))
    return profiles.drop("need", "tokens").join(of_leader, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
