"""A manifest of a dataset: one hash for all of it, and for each row a proof that it belongs.

Rows are the leaves of hash trees, one for each group, whose roots are the
leaves of a last tree. The leaves of a tree, in order, are cut into blocks of
equal, aligned size. Each block hashes its own part of the tree. Then blocks
swap roots in rounds, like a butterfly: in each round, the blocks of an aligned
set whose members stand for neighbouring subtrees see one another's hashes, and
each works out the parent for itself. After the last round every block knows all
hashes beside its way to the root, so nothing has to be passed down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
MOST_IN_BLOCK = 4096
PATH = "array<struct<before: string, after: string>>"


def leaf_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 size, a colon and its text, or ``-`` for NULL."""
    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(value, columns)), 256)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def hash_block(nodes: list[str], fanout: int, levels: int | None) -> tuple[str, list[list[dict[str, str]]]]:
    """The top hash over ``nodes``, and for each the hashes beside its way there.

    Goes up ``levels``, or until one node is left.
    """
    beside: list[list[dict[str, str]]] = [[] for _ in nodes]
    width, level = 1, 0
    while level < levels if levels is not None else len(nodes) > 1:
        parents = []
        for first in range(0, len(nodes), fanout):
            run = nodes[first: first + fanout]
            parents.append(_sha("".join(run)))
            for k in range(len(run)):
                step = {"before": "".join(run[:k]), "after": "".join(run[k + 1:])}
                for leaf in range((first + k) * width, min((first + k + 1) * width, len(beside))):
                    beside[leaf].append(step)
        nodes, width, level = parents, width * fanout, level + 1
    return nodes[0], beside


def _numbered(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's place within its tree, and the trees with their sizes.

    Sorted ranges of rows are numbered on their own; only how many rows each
    range has of each tree is added up across them.
    """
    order = ["tree", "key", "node", "row"]
    rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stage(rows.select("tree", "key", "node", F.monotonically_increasing_id().alias("at")), "merkle-order")
    part = F.shiftright("at", 33)
    counts = rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = stage(counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "merkle-parts")
    placed = rows.withColumn("part", part).join(counts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.select("tree", "key", "node", "place", "size"), counts.select("tree", "size").distinct()


def _swap(blocks: DataFrame, fanout: int, stride: int) -> DataFrame:
    """One round: blocks ``stride`` apart learn one another's hashes and each hashes the parent.

    A block without leaves of its own has no hash yet. It takes part, so that
    every block of a neighbouring subtree has a partner that knows its hash.
    """
    digit = F.floor(F.col("block") / stride) % fanout
    met = F.collect_list(F.struct("block", "top")).over(Window.partitionBy("tree", F.col("block") - digit * stride))

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter(F.array_sort("met"), keep), lambda m: m["top"]), "")

    step = F.struct(joined(lambda m: m["block"] < F.col("block")).alias("before"), joined(lambda m: m["block"] > F.col("block")).alias("after"))
    together = F.concat("step.before", F.coalesce("top", F.lit("")), "step.after")
    turn = F.col("width") > stride
    return blocks.withColumn("met", met).withColumn("step", step).select(
        "tree", "block", "width",
        F.when(turn & (together != ""), F.sha2(together, 256)).when(~turn, F.col("top")).alias("top"),
        F.when(turn, F.concat("above", F.array("step"))).otherwise(F.col("above")).alias("above"))


def hash_trees(nodes: DataFrame, fanout: int, most: int) -> tuple[DataFrame, DataFrame]:
    """One hash tree for each ``tree`` of ``nodes(tree, key, node, row)``.

    Leaves ascend by ``key``, then by ``node``; ``row`` is unique and keeps
    repeated leaves apart while sorting. Returns the leaves as ``(tree, key,
    node, path)``, where ``path`` holds the hashes beside the way to the root,
    level by level, and the trees as ``(tree, top)``. No task hashes more than
    ``most`` leaves at once.
    """
    levels = 1
    while fanout ** (levels + 1) <= most:
        levels += 1
    size = fanout ** levels
    placed, trees = _numbered(nodes)
    placed = placed.withColumn("block", F.floor(F.col("place") / size))

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        whole = table["size"][0].as_py() <= size
        top, beside = hash_block(table["node"].to_pylist(), fanout, None if whole else levels)
        return pa.table({name: table[name] for name in ("tree", "key", "node", "block")} | {
            "top": pa.array([top] * len(beside), pa.string()),
            "beside": pa.array(beside, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})

    key = nodes.schema["key"].dataType.simpleString()
    leaves = stage(placed.groupBy("tree", "block").applyInArrow(
        climb, f"tree string, key {key}, node string, block long, top string, beside {PATH}"), "merkle-blocks")

    blocks, most_blocks = F.ceil(F.col("size") / size), trees.agg(F.ceil(F.max("size") / size)).first()[0] or 1
    width, padded = 1, F.lit(1)
    while width < most_blocks:
        padded = F.when(blocks > width, width * fanout).otherwise(padded)
        width *= fanout
    tops = leaves.groupBy("tree", "block").agg(F.min("top").alias("top"))
    tops = trees.select("tree", padded.cast("long").alias("width")).select(
        "tree", "width", F.explode(F.sequence(F.lit(0).cast("long"), F.col("width") - 1)).alias("block"),
    ).join(tops, ["tree", "block"], "left").withColumn("above", F.array().cast(PATH))
    stride = 1
    while stride < width:
        tops, stride = _swap(tops, fanout, stride), stride * fanout
    tops = stage(tops.select("tree", "block", "top", "above"), "merkle-tops")
    paths = leaves.drop("top").join(tops.drop("top"), ["tree", "block"])
    return paths.select("tree", "key", "node", F.concat("beside", "above").alias("path")), tops.where("block = 0").select("tree", "top")


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, key: str = "doc_id", group: str = "lang",
                    fanout: int = 2, most: int = MOST_IN_BLOCK) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path, proof_sha256)`` for every row of ``docs``.

    Hashes are lowercase hexadecimal SHA-256. ``leaf`` covers ``columns``, NULLs
    included. The rows of each ``group`` (NULL is one) ascend by ``key``, NULL
    first, and every ``fanout`` neighbouring hashes make one on the next level;
    ``subroot`` is what remains. Subroots, by group, make ``root`` in the same
    way. ``path`` holds the hashes before and after the row's own on each level,
    and ``proof_sha256`` is the hash of all of them. Rows that repeat an id stand
    in order of their leaves; an empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = stage(docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf_hash(columns).alias("node"),
                              F.monotonically_increasing_id().alias("row")), "merkle-leaves")
    leaves, groups = hash_trees(nodes, fanout, most)
    subroots = stage(groups.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("node"),
                                   F.monotonically_increasing_id().alias("row")), "merkle-leaves")
    upper, last = hash_trees(subroots, fanout, most)
    upper = upper.join(last, "tree").select(F.col("key").alias("tree"), F.col("node").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("upper"))
    path = F.concat("path", "upper")
    beside = F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
    return leaves.join(upper, "tree").select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", path.alias("path"), F.sha2(beside, 256).alias("proof_sha256"))


def verify_rows(docs: DataFrame, manifest: DataFrame, columns: Sequence[str] = COLUMNS, key: str = "doc_id") -> DataFrame:
    """Check ``docs`` against an earlier ``manifest``, without hashing any tree again.

    Returns the manifest's columns with ``folded_root``, the root that follows
    from the row as it is now and the manifest's path, and ``verified``, whether
    that is the manifest's root. Rows that are only in ``docs`` or only in the
    manifest have no ``folded_root`` and aren't verified. Rows that repeat an id
    are matched in order of their leaves.
    """
    def numbered(rows: DataFrame, leaf: str) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy(key).orderBy(leaf)))

    now = numbered(docs.select(key, leaf_hash(columns).alias("leaf_now")), "leaf_now")
    now = now.select(F.col(key).alias("key_now"), F.col("copy").alias("copy_now"), "leaf_now")
    known = numbered(manifest, "leaf")
    both = known.join(now, known[key].eqNullSafe(now["key_now"]) & (known["copy"] == now["copy_now"]), "full_outer")
    folded = F.when(F.col("leaf_now").isNotNull(), F.aggregate(
        "path", F.col("leaf_now"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256)))
    return both.withColumn("folded_root", folded).select(
        F.coalesce(key, "key_now").alias(key), *[c for c in manifest.columns if c != key], "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
