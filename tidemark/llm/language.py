"""Language of a text by unigram pieces, summed over all segmentations.

The pieces are a fixed public vocabulary; each language only has its own
probabilities for them. A word can be cut into pieces in many ways, and its
probability is the sum over all of them, which a forward pass gives. The
probabilities are fitted by expectation maximisation with the same pass and
its mirror image. A text's score is the sum over its words.

Equal words are scored once for each run of texts, and all distinct words of a
run move forward together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.text import utf8_slices, word_hashes, word_spans

UNKNOWN = "und"
# Most texts to learn from in each language; the sample is fixed by a hash of the id.
LEARN_ROWS = 1000
ROUNDS = 3
# Longer words are scored in parts of this many bytes.
MOST_BYTES = 40
_FACTOR = 0x9E3779B97F4A7C15


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a sentencepiece model in lower case, a word start written as a space, and all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {
        model.id_to_piece(i).replace("▁", " ").lower().encode() for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    return sorted({p for p in pieces if 1 < len(p) <= 16} | {bytes([b]) for b in range(256)})


@dataclass
class Words:
    """Distinct words of a run of texts: padded bytes, sizes, and where pieces lie in them."""

    sizes: np.ndarray
    #: (start, end, words, pieces) in order of start.
    hits: list[tuple[int, int, np.ndarray, np.ndarray]]


class PieceFinder:
    """Finds all pieces at all places of many words, by descending a trie kept as sorted hashes."""

    def __init__(self, pieces: list[bytes]):
        number = {piece: k for k, piece in enumerate(pieces)}
        nodes: dict[int, int] = {}
        for piece in pieces:
            code = 0
            for n, byte in enumerate(piece, 1):
                code = (code * _FACTOR + byte + 1) & (1 << 64) - 1
                nodes[code] = number.get(piece[:n], -1)
        self.codes = np.array(sorted(nodes), np.uint64)
        self.piece = np.array([nodes[c] for c in self.codes.tolist()], np.int32)

    def find(self, words: np.ndarray, sizes: np.ndarray) -> Words:
        hits = []
        for start in range(words.shape[1]):
            rows = np.flatnonzero(sizes > start)
            codes = np.zeros(len(rows), np.uint64)
            end = start
            while len(rows):
                codes = codes * np.uint64(_FACTOR) + words[rows, end] + np.uint64(1)
                end += 1
                at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
                known = self.codes[at] == codes
                rows, codes, piece = rows[known], codes[known], self.piece[at[known]]
                if (whole := piece >= 0).any():
                    hits.append((start, end, rows[whole], piece[whole]))
                more = sizes[rows] > end
                rows, codes = rows[more], codes[more]
        return Words(sizes, hits)


def forward(words: Words, chances: np.ndarray) -> np.ndarray:
    """Probability of each prefix of each word over all its segmentations: place, word, language."""
    width = int(words.sizes.max(initial=0))
    out = np.zeros((width + 1, len(words.sizes), chances.shape[1]))
    out[0] = 1
    for start, end, rows, pieces in words.hits:
        out[end, rows] += out[start, rows] * chances[pieces]
    return out


def expected_counts(words: Words, weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in the words of one language, over all segmentations."""
    before = forward(words, chances[:, None])[:, :, 0]
    everything = before[words.sizes, np.arange(len(words.sizes))]
    behind = np.zeros_like(before)
    behind[words.sizes, np.arange(len(words.sizes))] = weights / np.maximum(everything, 1e-300)
    out = np.zeros(len(chances))
    for start, end, rows, pieces in reversed(words.hits):
        share = chances[pieces] * behind[end, rows]
        behind[start, rows] += share
        out += np.bincount(pieces, before[start, rows] * share, minlength=len(chances))
    return out


def distinct_words(column: pa.Array, finder: PieceFinder) -> Iterator[tuple[int, list, np.ndarray, np.ndarray]]:
    """Runs of texts as: first index, distinct words in groups of like length, each word's number, first words."""
    for first, data, offsets in utf8_slices(column):
        starts, ends, firsts = word_spans(data, offsets, MOST_BYTES - 1)
        _, sample, number = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        padded = np.append(np.where((data >= 0x41) & (data <= 0x5A), data + 32, data), np.zeros(MOST_BYTES, np.uint8))
        starts, sizes = starts[sample], ends[sample] - starts[sample] + 1
        groups = []
        for low, high in ((1, 6), (6, 12), (12, 20), (20, MOST_BYTES)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(rows):
                words = padded[starts[rows, None] + np.arange(-1, high - 1)]
                words[:, 0] = 0x20
                groups.append((rows, finder.find(words, sizes[rows])))
        yield first, groups, number, firsts


def _chances(counts: np.ndarray) -> np.ndarray:
    smooth = counts + 0.01
    return smooth / smooth.sum(axis=0)


def fit(labelled: DataFrame, pieces: list[bytes]) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled(doc_id, text, lang)`` and each one's piece probabilities."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = stage(
        labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
        .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= LEARN_ROWS)
        .select("lang", "text"), "language")
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    context = labelled.sparkSession.sparkContext
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(ROUNDS if languages else 0):
        model = context.broadcast((pieces, languages, chances))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, languages, chances = model.value
            finder, totals = PieceFinder(pieces), np.zeros_like(chances)
            for batch in batches:
                spoken = np.array([languages.index(x) for x in batch.column(0).to_pylist()])
                for first, groups, number, firsts in distinct_words(batch.column(1), finder):
                    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) + first
                    for k in np.unique(spoken[first: first + len(firsts) - 1]).tolist():
                        weights = np.bincount(number[spoken[text] == k], minlength=number.max(initial=-1) + 1)
                        for rows, words in groups:
                            totals[:, k] += expected_counts(words, weights[rows].astype(float), chances[:, k])
            piece, language = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece, pa.int32()), pa.array(language, pa.int32()), pa.array(totals[piece, language])],
                names=["piece", "language", "n"])

        schema = "piece int, language int, n double"
        rows = sample.mapInArrow(count, schema).groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros_like(chances)
        counts[rows["piece"], rows["language"]] = rows["n"]
        chances = _chances(counts)
    return languages, chances


def identify_language(docs: DataFrame, labelled: DataFrame, pieces: str) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    ``labelled(doc_id, text, lang)`` teaches the languages, from at most
    ``LEARN_ROWS`` texts each; ``pieces`` is a sentencepiece model file on the
    driver. ``score`` is the probability of the answer among the languages. A
    text that is NULL or has no letter is ``und`` with score 0, as is every text
    if nothing is labelled.
    """
    vocabulary = read_pieces(pieces)
    languages, chances = fit(labelled, vocabulary)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, chances))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chances = model.value
        finder = PieceFinder(vocabulary)
        for batch in batches:
            totals = np.zeros((len(batch), len(languages)))
            for first, groups, number, firsts in distinct_words(batch.column(1), finder):
                logs = np.zeros((number.max(initial=-1) + 2, len(languages)))
                for rows, words in groups:
                    chance = forward(words, chances)[words.sizes, np.arange(len(rows))]
                    logs[rows] = np.log(np.maximum(chance, 1e-300))
                sums = np.append(np.zeros((1, len(languages))), np.cumsum(logs[number], axis=0), axis=0)
                totals[first: first + len(firsts) - 1] = np.diff(sums[firsts], axis=0)
            best = totals.argmax(axis=1)
            sure = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([languages[k] for k in best.tolist()], pa.string()), pa.array(sure),
                 batch.column(2)], names=["doc_id", "lang_pred", "score", "letters"])

    text = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not languages:
        return text.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return text.mapInArrow(score, "doc_id long, lang_pred string, score double, letters boolean").select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
