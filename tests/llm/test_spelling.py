"""Spelling variants against a comparison of all words with all others. All words are made up."""

import random
import re
from collections import Counter

import pytest

from tidemark.llm.spelling import choose_pivots, count_words, near_words, spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1:] or (len(a) == len(b) and a[k + 1:] == b[k + 1:]))


def edited(pick, word, letters):
    k = pick.randrange(len(word) + 1)
    return word[:k] + pick.choice([*letters, ""]) + word[k + pick.randrange(2):]


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "aeéÿst"])
def test_near_words_equal_all_pairs(spark, letters):
    pick = random.Random(len(letters))
    words = {"".join(pick.choices(letters, k=pick.randrange(5, 12))) for _ in range(80)}
    for _ in range(3):
        words |= {edited(pick, word, letters) for word in words}
    words = sorted(word for word in words if len(word) >= 5)
    table = spark.createDataFrame([(word, k + 1) for k, word in enumerate(words)], "word string, n long")
    found = sorted((r["word"], r["near"]) for r in near_words(table).collect())
    assert found == [(a, b) for a in words for b in words if one_edit_apart(a, b)]
    assert len(found) > 100


def test_pivots_are_the_cheapest_pair_that_does_not_overlap():
    pick = random.Random(1)
    for _ in range(300):
        costs = [pick.choice([float("inf"), *range(9)]) for _ in range(pick.randrange(3, 9))]
        best = min(costs[a] + costs[b] for a in range(len(costs)) for b in range(a + 2, len(costs)))
        if best < float("inf"):
            a, b = choose_pivots(costs)
            assert b - a >= 2 and costs[a] + costs[b] == best


def test_variants_equal_a_plain_version(spark):
    pick = random.Random(8)
    texts = [None, "", "short words", "Received RECEIVED,received receivedé", "x" * 50]
    for word, times in (("received", 150), ("recieved", 12), ("recieve", 2), ("receeved", 3), ("Éclatant", 40), ("éclatant", 2), ("clatant", 2), ("separate", 300), ("seperate", 30), ("seperat", 3)):
        texts += [" ".join([word] * times)]
    texts += [" ".join("".join(pick.choices("abc", k=pick.randrange(6, 9))) for _ in range(400))] * 2
    docs = spark.createDataFrame([(k, text, "own") for k, text in enumerate(texts)], "doc_id long, text string, word string")

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    expected, form = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        expected[word] = (n, len(near), form[word], counts.get(form[word]))
    found = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert {w: (r["n"], r["n_near"], r["form"], r["form_n"]) for w, r in found.items()} == expected
    for word, row in found.items():
        while form[word]:
            word = form[word]
        assert row["root"] == word
    assert (found["seperat"]["form"], found["seperat"]["root"]) == ("seperate", "separate")
    assert spelling_variants(docs.limit(0)).count() == 0


def test_long_texts_are_counted_whole(spark):
    docs = spark.createDataFrame([("some letters, " * 100_000 + "t" * 100_000,)], "text string")
    assert dict(map(tuple, count_words(docs, 5).collect())) == {"letters": 100_000, "t" * 100_000: 1}
