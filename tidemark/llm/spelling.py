"""Group spelling variants: words one letter apart, led to their most frequent form.

Two words one edit apart share all letters on one side of the edit. Each word
has its letter pairs ranked from rare to frequent; the three rarest are its
prefix. Two of them that don't overlap are its pivots, and one edit can break
only one of the two. So of any two near words, the one whose prefix ends at the
rarer pair has a pivot in the other's prefix, at the same distance from the
word's begin or end. Only words that meet in this way are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

LETTERS = "A-Za-zÀ-ÿ"
PREFIX = 3
# Letters at the far end of a word that make the index finer.
EDGE = 3
# A word needs enough letter pairs for a prefix, and letters beside its edges.
LEAST_LENGTH = 5


def count_words(docs: DataFrame, least_length: int) -> DataFrame:
    """``(word, n)``: how often each run of at least ``least_length`` letters occurs; A-Z count as a-z."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    word = F.translate("run", ascii_uppercase, ascii_lowercase)
    return docs.select(F.explode(runs).alias("run")).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))


def choose_pivots(costs: Sequence[float]) -> tuple[int, int]:
    """Places of the two letter pairs that cost least together and don't overlap.

    Goes once over the places, with the best single pair that ends before each.
    """
    single, best = 0, (inf, 0, 0)
    for place in range(2, len(costs)):
        if costs[place - 2] < costs[single]:
            single = place - 2
        best = min(best, (costs[single] + costs[place], single, place))
    return best[1], best[2]


def index_keys(word: str, frequency: dict[str, int]) -> tuple[int, list[str], list[str]]:
    """How frequent a word's prefix gets, its keys as a searcher, and its keys in the index.

    An edit behind the first pivot leaves the letters up to it as they are, and
    either the word's last letters or all but these; likewise from the second
    pivot on. ``frequency`` has a different value for every letter pair.
    """
    counts = [frequency[word[i: i + 2]] for i in range(len(word) - 1)]
    last = sorted(counts)[PREFIX - 1]
    first, second = choose_pivots([n if n <= last else inf for n in counts])
    head, tail = word[:EDGE], word[-EDGE:]
    search = [f"{word[:first + 2]}-{tail}", f"{head}+{word[second:]}", f"{word[:-EDGE]}-", f"+{word[EDGE:]}"]
    index = [key for i, n in enumerate(counts) if n <= last for key in (f"{word[:i + 2]}-{tail}", f"{head}+{word[i:]}")]
    for size in (EDGE - 1, EDGE, EDGE + 1):
        index += [f"{word[:-size]}-", f"+{word[size:]}"]
    return last, search, index


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: each word of ``words(word, n)`` with all that are one edit away.

    An edit inserts, deletes or replaces one letter. Words are distinct and
    have at least 5 letters. The letter pairs, whose counts every task gets, are
    at most 8,100, as the letters are.
    """
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("pair"))
    counted = pairs.groupBy("pair").count().orderBy("count", "pair").collect()
    frequency = words.sparkSession.sparkContext.broadcast(spread([(row["pair"], row["count"]) for row in counted]))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index_keys(word, frequency.value) for word in batch.column(0).to_pylist()]
            last, search, index = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(last, pa.int64()), pa.array(search, pa.list_(pa.string())), pa.array(index, pa.list_(pa.string()))],
                names=["word", "n", "last", "search", "index"])

    keyed = stage(words.select("word", "n").mapInArrow(keys, "word string, n long, last long, search array<string>, index array<string>"), "word-keys")
    searching = keyed.select("word", "n", "last", F.explode("search").alias("key"))
    indexed = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"), F.explode("index").alias("key"))
    close = searching.join(indexed, "key").where(
        (F.col("last") <= F.col("near_last")) & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return close.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def spread(counted: list[tuple[str, int]]) -> dict[str, int]:
    """Counts in ascending order, raised where needed so that no two are equal."""
    out, last = {}, 0
    for pair, count in counted:
        last = max(count, last + 1)
        out[pair] = last
    return out


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the steps of ``forms(word, form)`` lead in the end.

    Each turn doubles the steps taken. Forms may not lead back to a word.
    """
    known = stage(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = stage(known.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if known.where("moved").isEmpty():
            return known.select("word", "root")
        known = known.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word in the texts of ``docs``.

    Words are whole runs of Latin letters (A-Z as a-z) with at least
    ``least_length`` letters that occur ``least_count`` times. ``n_near`` counts
    the words one edit away. The most frequent of them (of equals the smallest)
    is the word's ``form``, if it occurs at least ``ratio`` times as often;
    ``root`` is where forms lead in the end, or the word itself. NULL and empty
    texts have no words; repeated rows count each time.
    """
    if least_length < LEAST_LENGTH or ratio < 2:
        raise ValueError(f"words need at least {LEAST_LENGTH} letters, and forms at least twice the count")
    words = stage(count_words(docs, least_length).where(F.col("n") >= least_count), "words")
    leading = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = stage(words.join(leading, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
