"""Pack texts into training sequences of several permitted lengths, counted in tokens.

Best-fit decreasing with variable capacities: the longest text goes first, into
the open sequence that it leaves the least room in. If it fits in none, a new
one is opened in the size that costs least for each token it can be filled
with. When all is placed, each sequence shrinks to the smallest permitted
length that holds it.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.bpe import BytePairEncoder, encoder_of, rank_file

SCHEMA = "sequence_id string, capacity long, slot int, doc_id long, start long, n_chars long, n_tokens long, text string"
SLICE_CHARS = 1_000_000
# Sequences that a task may go on filling from its next batch.
OPEN_SEQUENCES = 8
# A character of four bytes can take as many tokens.
LEAST_CAPACITY = 4


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: fixed, linear and attention parts."""
    return 256 + capacity * (1 + capacity / 65536)


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> list[tuple[int, list[int]]]:
    """Sequences as ``(capacity, [item, ...])``; every item is in exactly one.

    No item may be longer than the largest capacity. Items of length 0 are
    placed like others.
    """
    sizes = sorted(capacities)
    left = sum(lengths)
    room: list[tuple[int, int]] = []
    contents: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        length = lengths[item]
        k = bisect_left(room, (length, -1))
        if k < len(room):
            free, at = room.pop(k)
        else:
            free = min((c for c in sizes if c >= length), key=lambda c: sequence_cost(c) / max(1, min(c, left)))
            at = len(contents)
            contents.append([])
        contents[at].append(item)
        insort(room, (free - length, at))
        left -= length
    used = (sum(lengths[item] for item in content) for content in contents)
    return [(next(c for c in sizes if c >= n), content) for n, content in zip(used, contents)]


def cut_text(text: str, widths: np.ndarray, most: int) -> list[tuple[int, int, int]]:
    """Pieces of at most ``most`` tokens, as ``(start, characters, tokens)``.

    ``widths`` are the bytes of each token. Cuts lie between tokens, and never
    within a character that several tokens share.
    """
    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    ends = np.append(0, np.cumsum(widths))
    places = np.flatnonzero(np.append(begins, True)[ends])
    characters = np.append(0, np.cumsum(begins))[ends]
    pieces, at = [], 0
    while at < len(widths):
        stop = int(places[np.searchsorted(places, at + most, side="right") - 1])
        pieces.append((int(characters[at]), int(characters[stop] - characters[at]), stop - at))
        at = stop
    return pieces


def cut_words(words: list[str], counts: np.ndarray, encoder: BytePairEncoder, most: int) -> list[tuple[int, int, int]]:
    """Pieces of at most ``most`` tokens, as ``(start, characters, tokens)``, of as many whole words as fit.

    ``words`` lie between single spaces, and each but the first counts with the
    space before it. A word that is too long itself is cut between its tokens.
    """
    tokens = np.append(0, np.cumsum(counts))
    places = np.append(0, np.cumsum([len(word) + 1 for word in words]) - 1)
    pieces, at = [], 0
    while at < len(words):
        start = int(places[at])
        if counts[at] > most:
            word = " " * (at > 0) + words[at]
            widths = [len(encoder.tokens[k]) for k in encoder.encode([word])[0].tolist()]
            pieces += [(start + first, size, n) for first, size, n in cut_text(word, np.array(widths), most)]
            at += 1
        else:
            stop = int(np.searchsorted(tokens, tokens[at] + most, side="right")) - 1
            pieces.append((start, int(places[stop]) - start, int(tokens[stop] - tokens[at])))
            at = stop
    return pieces


def _pieces(ids: list[int], texts: list[str], encoder: BytePairEncoder, most: int) -> Iterator[tuple[int, int, int, int, str]]:
    """``(doc_id, start, characters, tokens, text)`` for all texts, cut where they are too long."""
    ends, first = np.cumsum([0, *map(len, texts)]), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_CHARS, side="right")) - 1)
        for item, (words, counts) in enumerate(encoder.count_words(texts[first:last]), first):
            text, n = texts[item], int(counts.sum())
            for start, size, tokens in [(0, len(text), n)] if n <= most else cut_words(words, counts, encoder, most):
                yield ids[item], start, size, tokens, text[start: start + size]
        first = last


def pack_sequences(docs: DataFrame, capacities: Sequence[int] = (2048, 8192, 32768), ranks: str | None = None) -> DataFrame:
    """One row for each piece of text: its sequence, its place there and where it comes from.

    Capacities are tokens of the byte-level BPE in the file ``ranks``, by
    default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``; ``start`` and
    ``n_chars`` are code points. Each task packs the Arrow batches it reads, so
    nothing is shuffled and a task holds one batch. The sequences opened last
    are packed again with the next batch. A document longer than the largest
    capacity is cut before a word, or between tokens of a word that is itself
    too long; ``start`` orders its pieces. A NULL or empty text has one empty
    piece. ``sequence_id`` is unique within one run.
    """
    capacities = tuple(int(c) for c in capacities)
    if max(capacities) < LEAST_CAPACITY:
        raise ValueError(f"the largest capacity must be at least {LEAST_CAPACITY} tokens")
    table = rank_file(docs, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get().partitionId(), encoder_of(table.value)
        held: list[tuple[int, int, int, int, str]] = []
        for k, batch in enumerate(chain(batches, (None,))):
            pieces = held
            if batch is not None:
                texts = [x or "" for x in batch.column(1).to_pylist()]
                pieces = held + list(_pieces(batch.column(0).to_pylist(), texts, encoder, max(capacities)))
            sequences, held = best_fit([piece[3] for piece in pieces], capacities), []
            if batch is not None:
                # Empty texts take no room, so a sequence may have any number of them.
                last = sequences[-OPEN_SEQUENCES:]
                held = [pieces[piece] for capacity, content in last if len(content) <= capacity for piece in content]
                sequences[-OPEN_SEQUENCES:] = [(capacity, content) for capacity, content in last if len(content) > capacity]
            rows = [(f"{task}-{k}-{n}", capacity, slot, *pieces[piece])
                    for n, (capacity, content) in enumerate(sequences) for slot, piece in enumerate(content)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    names=["sequence_id", "capacity", "slot", "doc_id", "start", "n_chars", "n_tokens", "text"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, SCHEMA)
