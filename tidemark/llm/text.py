"""Word hashing over the UTF-8 buffers of Arrow string columns.

Words are what lies between ASCII white space; A-Z count as a-z. Whole slices
of a column are hashed at once with numpy, so the cost is a few nanoseconds a
byte whatever the length of single texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# A random value for each byte, the same for both cases of a letter.
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``most`` bytes.

    Yields the index of the first text, the bytes, and the offsets of each
    text within them (one more than there are texts). NULL counts as empty; a
    text longer than ``most`` is a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, data[ends[first]: ends[last]], ends[first: last + 1] - ends[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word.

    With ``most``, a longer word counts as several of that many bytes.
    """
    inside = _IS_WORD[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    if most and len(starts) and (ends - starts).max() > most:
        parts = -((starts - ends) // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * most
        ends = np.minimum(starts + most, np.repeat(ends, parts))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that ``word_spans`` has found."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    runs = np.concatenate(([0], starts, [len(data)]))
    place = np.arange(len(data)) - np.repeat(runs[:-1], np.diff(runs))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _STEP, dtype=np.uint64))
    values = np.where(_IS_WORD[data], _BYTE[data], np.uint64(0))
    values *= powers[np.minimum(place, len(powers) - 1)]
    return mix(np.add.reduceat(values, starts))


def shingles(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    factors = np.cumprod(np.full(width, np.uint64(0xD6E8FEB86659FD93), dtype=np.uint64))
    for first, data, offsets in utf8_slices(column):
        starts, ends, firsts = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs += words[k: k + len(runs)] * factors[k]
        runs = mix(runs)
        for i, (lo, hi) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
            if hi - lo >= width:
                yield first + i, np.unique(runs[lo: hi - width + 1])
            elif hi > lo:
                yield first + i, mix((words[lo:hi] * factors[: hi - lo]).sum(keepdims=True))
            else:
                yield first + i, np.zeros(0, np.uint64)
