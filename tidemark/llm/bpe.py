"""Byte-level BPE encoding and decoding with a given rank table.

Pairs wait in one bucket for each merge rank. A two-level bitmap over the ranks
finds the lowest waiting one by its first set bit, so the work follows the
number of merges and not the square of a pre-token's length. A pair that a
neighbouring merge has changed stays in its old bucket and is skipped when its
turn comes.

Pre-tokens do not touch each other, so one queue serves thousands of them: the
lowest rank merges at its leftmost place in each of them at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_BITS = 10
# Pre-tokens of more bytes than this have a queue of their own.
LONG = 256
# Words whose token counts a worker remembers.
KNOWN_WORDS = 1_000_000
SLICE_CHARS = 3_000_000


class RankQueue:
    """The waiting ranks, as a bitmap of bitmaps."""

    def __init__(self) -> None:
        self.high = 0
        self.low: dict[int, int] = {}

    def add(self, rank: int) -> None:
        word = rank >> WORD_BITS
        self.low[word] = self.low.get(word, 0) | 1 << (rank & (1 << WORD_BITS) - 1)
        self.high |= 1 << word

    def first(self) -> int:
        word = (self.high & -self.high).bit_length() - 1
        return word << WORD_BITS | (self.low[word] & -self.low[word]).bit_length() - 1

    def remove(self, rank: int) -> None:
        word = rank >> WORD_BITS
        self.low[word] ^= 1 << (rank & (1 << WORD_BITS) - 1)
        if not self.low[word]:
            self.high ^= 1 << word


class BytePairEncoder:
    """Encodes texts by ``ranks``, a table of byte strings and their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.wide_gap = regex.compile(r"\s ").search
        self.word_gap = regex.compile(r" (?=\S)").split
        self.known: dict[str, int] = {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merges = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], -1)

    def encode_long(self, piece: bytes) -> list[int]:
        """Ids of one pre-token, whatever its length."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair: list[int | None] = [None] * n
        buckets: dict[int, list[int]] = {}
        queue = RankQueue()

        def wait(at: int, end: int) -> None:
            rank = pair[at] = ranks.get(piece[at:end])
            if rank in buckets:
                heappush(buckets[rank], at)
            elif rank is not None:
                buckets[rank] = [at]
                queue.add(rank)

        for at in range(n - 1):
            wait(at, at + 2)
        while queue.high:
            rank = queue.first()
            at = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                queue.remove(rank)
            if pair[at] != rank:
                continue
            gone = after[at]
            pair[at] = pair[gone] = None
            end = after[at] = after[gone]
            if end < n:
                before[end] = at
                wait(at, after[end])
            if at:
                wait(before[at], end)
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at: after[at]]])
            at = after[at]
        return ids

    def encode_pieces(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty pre-tokens, one after the other, and how many each has."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n = len(data)
        # The place after the last byte belongs to no pre-token.
        owner = np.append(np.repeat(np.arange(len(pieces)), sizes), -1)
        ids = np.append(self.bytes[data], 0)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        alive = np.ones(n + 1, bool)
        alive[n] = False
        pair = np.full(n + 1, -1)
        pair[:n] = np.where(owner[:-1] == owner[1:], self._ranks_of(ids[:-1], ids[1:]), -1)
        buckets: dict[int, list[np.ndarray]] = {}
        queue = RankQueue()

        def wait(places: np.ndarray) -> None:
            places = places[pair[places] >= 0]
            if not len(places):
                return
            ranks = pair[places]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            ends = [0, *cuts.tolist(), len(ranks)]
            for rank, lo, hi in zip(ranks[ends[:-1]].tolist(), ends, ends[1:]):
                if rank in buckets:
                    buckets[rank].append(places[lo:hi])
                else:
                    buckets[rank] = [places[lo:hi]]
                    queue.add(rank)

        wait(np.arange(n))
        while queue.high:
            rank = queue.first()
            places = buckets[rank]
            places = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
            places = places[pair[places] == rank]
            own = owner[places]
            again = np.zeros(len(places), bool)
            again[1:] = own[1:] == own[:-1]
            if again.any():
                buckets[rank] = [places[again]]
                places = places[~again]
            else:
                del buckets[rank]
                queue.remove(rank)
            if not len(places):
                continue
            gone = after[places]
            end = after[gone]
            ids[places], after[places], before[end] = rank, end, places
            alive[gone], pair[gone] = False, -1
            ahead = before[places]
            left, right = np.concatenate((places, ahead)), np.concatenate((end, places))
            pair[left] = np.where(owner[left] == owner[right], self._ranks_of(ids[left], ids[right]), -1)
            wait(np.sort(left[owner[left] == owner[right]]))
        return ids[alive], np.bincount(owner[alive], minlength=len(pieces))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has.

        A space between two words always starts a pre-token, so texts are cut
        there, and each distinct part is split and merged once. A text with
        longer runs of white space before a word is one part.
        """
        texts, parts = list(texts), []
        for number, text in enumerate(texts):
            part = [text] if self.wide_gap(text) else text.split(" ")
            parts.append([number, *part[1:]])
            if part[0] is not text:
                texts[number] = part[0]
        place_of = {part: k for k, part in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        place = np.fromiter(map(place_of.__getitem__, chain.from_iterable(parts)), np.int64)
        split = [self.split(texts[part] if isinstance(part, int) else " " + part) for part in place_of]
        pieces = [piece.encode() for part in split for piece in part]
        long = {k: self.encode_long(piece) for k, piece in enumerate(pieces) if len(piece) > LONG}
        ids, sizes = self.encode_pieces([b"" if k in long else piece for k, piece in enumerate(pieces)] if long else pieces)
        for k in sorted(long, reverse=True):
            at = int(sizes[:k].sum())
            ids, sizes[k] = np.concatenate((ids[:at], np.array(long[k], np.int64), ids[at:])), len(long[k])
        bounds = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, split)])]
        each = np.diff(bounds)[place]
        ends = np.cumsum(each)
        out = ids[np.repeat(bounds[place] - ends + each, each) + np.arange(ends[-1] if len(ends) else 0)]
        return out, np.diff(np.append(0, ends)[np.cumsum([0, *map(len, parts)])])

    def count_words(self, texts: Sequence[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """For each text, what lies between its single spaces and the tokens of each such part.

        A part counts with the space before it, which never shares a token with
        what comes earlier. Counts are remembered from call to call, so a word
        is split and merged once.
        """
        parts = [self.word_gap(text) if self.wide_gap(text) else text.split(" ") for text in texts]
        # The first part has no space before it and is asked for as a text of its own.
        wanted = dict.fromkeys(chain.from_iterable(part[1:] for part in parts))
        if len(self.known) + len(wanted) > KNOWN_WORDS:
            self.known = {}
        new = [word for word in wanted if word not in self.known]
        _, counts = self.encode([part[0] for part in parts] + [" " + word for word in new])
        self.known.update(zip(new, counts[len(parts):].tolist()))
        for part, first in zip(parts, counts.tolist()):
            yield part, np.fromiter(chain((first,), map(self.known.__getitem__, part[1:])), np.int64, len(part))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder_of(table: bytes) -> BytePairEncoder:
    """The encoder of a rank file's contents; a worker keeps it from task to task."""
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())})


def rank_file(df: DataFrame, path: str):
    """The contents of a rank file on the driver, broadcast for ``encoder_of``."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text.

    ``ranks`` is a file of base64 tokens and ranks on the driver. A NULL or
    empty text has no ids. Special tokens in a text are ordinary text.
    """
    table = rank_file(docs, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(table.value)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, texts)])
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_CHARS, side="right")) - 1)
                ids, counts = encoder.encode(texts[first:last])
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))],
                    names=["doc_id", "ids"])
                first = last

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with the bytes that the ids stand for, as ``decoded``; NULL ids have none."""
    table = rank_file(encoded, ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(table.value)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                texts = [encoder.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
