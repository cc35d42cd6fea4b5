"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches of about equal bytes, whatever their number. A long
text is first cut where no token can lie across the cut, so its parts have
together exactly as many tokens as the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

PART_CHARS = 1 << 14
BATCH_BYTES = 1 << 20
# Shows whether a model takes text as it is, but for spaces.
PLAIN = "  a  b ﬁ ① É "


class TokenCounter:
    """Counts tokens as ``encode`` of the model in ``model`` (its file's bytes) gives them."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in ids
                  if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))]
        self.letters = set("".join(pieces)) | {" "}
        # Neighbouring letters of some piece: only between others can a text be cut.
        self.joined = {p[i: i + 2] for p in (piece.replace("▁", " ") for piece in pieces) for i in range(len(p) - 1)}
        # Stands before each later part, so that the model adds no word start there.
        self.anchor = next((c for c in "\n\r\0\x01" if c not in self.letters), None)
        plain = self.processor.normalize(PLAIN).replace("▁", " ") in (PLAIN, " " + PLAIN)
        self.can_cut = plain and self.anchor is not None
        self.anchor_tokens = len(self.processor.encode(self.anchor)) if self.can_cut else 0

    def parts(self, text: str, most: int = PART_CHARS) -> Iterator[str]:
        """``text`` in parts of about ``most`` characters; longer where no safe cut follows."""
        start, at = 0, most
        while self.can_cut and at < len(text):
            before, after = text[at - 1: at + 1].replace("▁", " ")
            if after in self.letters and before + after not in self.joined:
                yield text[start:at]
                start, at = at, at + most
            else:
                at += 1
        yield text[start:]

    def count(self, texts: list[str], part_chars: int = PART_CHARS) -> np.ndarray:
        """The number of tokens of each text."""
        owners, parts, extra = [], [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            for n, part in enumerate(self.parts(text, part_chars) if len(text) > part_chars else [text]):
                owners.append(k)
                parts.append(self.anchor + part if n else part)
                extra[k] += self.anchor_tokens if n else 0
        sizes = [len(ids) for ids in self.processor.encode(parts, num_threads=1)]
        return np.bincount(owners, sizes, len(texts)).astype(np.int64) - extra


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def text_runs(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The texts of a column in order, in lists of about ``most`` bytes; NULL is empty."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first, done = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield texts.slice(first, last - first).to_pylist()
        first, done = last, int(ends[last - 1])


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row of ``docs(doc_id, text)``.

    ``model`` is a sentencepiece model file on the driver. Tokens that mark a
    text's begin or end don't count, and their names inside a text are ordinary
    text. A NULL or empty text has no bytes and no tokens. Repeated rows and
    rows without an id are counted like others.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts = batch.column(1)
            if not len(texts):
                continue
            sizes = pc.binary_length(texts.fill_null("")).cast(pa.int64())
            tokens = np.concatenate([counter.count(run) for run in text_runs(texts)])
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
