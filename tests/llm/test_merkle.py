"""The manifest against hash trees built one level at a time. All rows are made up."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm.merkle import merkle_manifest, verify_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes, fanout):
    """The root, and for each node the hashes beside its way there."""
    beside, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), fanout):
            for k in range(first, min(first + fanout, len(nodes))):
                for m in members[k]:
                    beside[m] += nodes[first:k] + nodes[k + 1: first + fanout]
        members = [sum(members[k: k + fanout], []) for k in range(0, len(nodes), fanout)]
        nodes = [sha(*nodes[k: k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], beside


def plain_manifest(rows, fanout):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs}
    trees = {lang: climb([leaf(r) for r in leaves[lang]], fanout) for lang in langs}
    root, upper = climb([trees[lang][0] for lang in langs], fanout)
    return [(row[0], leaf(row), trees[lang][0], root, sha(*beside, *above))
            for lang, above in zip(langs, upper) for row, beside in zip(leaves[lang], trees[lang][1])]


def made_up_rows():
    sizes = {"en": 45, "de": 16, None: 7, "": 1, "é": 9, "zz": 17, "a": 2}
    rows = [(100 * k + i, f"s{i % 3}" if i % 5 else None, lang, None if i % 7 == 3 else i, None if i % 11 == 5 else f"text {i}\né")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[3], rows[3], (None, None, None, None, None), (None, None, "en", None, "no id"), (5, "other", "en", 1, "same id")]
    return [(*row, "own") for row in rows]


@pytest.mark.parametrize("fanout, most", [(2, 4), (3, 3), (2, 4096)])
def test_manifest_equals_a_plain_version(spark, fanout, most):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle_manifest(docs, fanout=fanout, most=most).drop("path").collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_manifest(rows, fanout), key=str)


def test_verify_finds_changed_new_and_missing_rows(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    manifest = merkle_manifest(docs, most=4)
    assert verify_rows(docs, manifest).where("not verified").count() == 0
    changed = docs.where("doc_id <> 2 or doc_id is null").withColumn("text", F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text")))
    new = spark.createDataFrame([(9999, "s", "en", 1, "new", "own")], SCHEMA)
    wrong = {r["doc_id"]: r for r in verify_rows(changed.union(new), manifest).where("not verified").collect()}
    assert set(wrong) == {2, 7, 9999}
    assert wrong[2]["folded_root"] is None and wrong[9999]["folded_root"] is None
    assert wrong[7]["folded_root"] not in (None, wrong[7]["root"])


def test_tables_with_one_row_or_none(spark):
    row = (1, "s", "en", 3, "abc", "own")
    found = merkle_manifest(spark.createDataFrame([row], SCHEMA)).first()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf(row)
    assert found["proof_sha256"] == sha()
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
