"""Token counts against the tokenizer library on whole texts. All texts are made up."""

import os
import random

import pytest
import sentencepiece

from tidemark.llm.token_counts import TokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "   ", "a", " a ", "a  b", "<s> x</s><unk>", "▁▁a▁b", "tab\tand\r\n\nlines\n", "nul\0inside",
         "漢字かな交じり文" * 40, "a" * 3000, " " * 500, "word " * 900, "é́🙂🏽‍🚀 ﬁ①" * 60, "x　y", "<0x0A>", "\n\n\n a\n"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_parts_have_together_the_tokens_of_the_whole(library):
    pick = random.Random(3)
    letters = list("abcdeth  \n\t.,▁漢é🙂0") + ["the ", "  ", "ing", "<s>"]
    texts = [t or "" for t in TEXTS] + ["".join(pick.choices(letters, k=pick.randrange(200))) for _ in range(300)]
    with open(MODEL, "rb") as file:
        counter = TokenCounter(file.read())
    assert counter.can_cut
    assert len(list(counter.parts("word " * 900, 100))) > 40
    for size in (1, 7, 64):
        assert all("".join(counter.parts(text, size)) == text for text in texts)
        assert counter.count(texts, size).tolist() == [len(library.encode(text)) for text in texts]


def test_every_row_is_counted(spark, library):
    rows = [(k, text, "own") for k, text in enumerate(TEXTS)] + [(None, "no id", "own"), (3, "   ", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, count_tokens(docs, MODEL).collect()), key=str)
    assert found == sorted(((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows), key=str)
    assert count_tokens(docs.limit(0), MODEL).count() == 0
