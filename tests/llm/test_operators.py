"""Each corpus operator against a plain version of itself, with odd rows.

All texts, credentials and pages here are made up for the tests.
"""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import jobs
from tidemark.llm.bpe import PATTERN, decode_ids, encode_texts, encoder_of
from tidemark.llm.html import extract_main_text, main_text
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.lsh import near_vectors
from tidemark.llm.mtree import top_products
from tidemark.llm.ngram_join import near_duplicate_groups
from tidemark.llm.packing import pack_sequences
from tidemark.llm.quality import score_quality
from tidemark.llm.language import identify_language
from tidemark.llm.secrets import find_secrets, redact_secrets
from tidemark.llm.vectors import usable_vectors

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_lines string"


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "en", f"s{k % 3}", "own") for k, text in enumerate(texts)], DOCUMENTS)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(spark):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(60)]
    texts = [None, "", " \n", "one", "ONE", "one two", "É x y", "é x y"]
    for _ in range(25):
        text = [pick.choice(words) for _ in range(pick.randrange(5, 80))]
        for _ in range(pick.randrange(1, 7)):
            copy = list(text)
            copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(pick.choice([text, copy])))
    sets = [shingle_set(text, 3) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicate_groups(documents(spark, texts), width=3, percent=80).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(k, len(sets[k]), group[k]) for k in range(len(texts))]


def test_repeated_lines_go_and_others_keep_their_order(spark):
    docs = documents(spark, ["Menu\nbody 1\n\n MENU ", "menu\r\nbody 2", "menu", None, "x\n\nx"])
    rows = drop_repeated_lines(docs, min_docs=3).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in rows] == [
        ("body 1\n", 4, 2), ("body 2", 2, 1), ("", 1, 1), ("", 1, 0), ("x\n\nx", 3, 0)]
    copies = documents(spark, ["same\ntext"] * 4)
    assert drop_repeated_lines(copies, min_docs=3, copies_count=False).where("n_dropped > 0").count() == 0


def test_secrets_have_exact_spans_and_are_masked(spark):
    live, copied = "Zx9" + "aB3d" * 6, "Qw7" + "eR5t" * 6
    texts = [None, "é password = 'hunter22' and token: abc", "AKIA" + "A1" * 8, "ab" * 12 + " secret=" + "f" * 30,
             "password: token: abcdef", f"use {live} here", f"use {copied}", f"also {copied}"]
    found = find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.stop) for s in r.spans] for r in found]
    assert spans == [[], [("assign", 2, 22)], [("access", 0, 20)], [("hex", 0, 24), ("assign", 25, 62), ("hex", 32, 62)],
                     [], [("opaque", 4, 4 + len(live))], [("opaque", 4, 4 + len(copied))], [("opaque", 5, 5 + len(copied))]]
    masked = redact_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in masked] == [
        None, "é [REDACTED]' and token: abc", "[REDACTED]", "[REDACTED] [REDACTED]", texts[4], "use [REDACTED] here",
        "use [REDACTED]", "also [REDACTED]"]


def test_only_values_of_many_independent_owners_are_examples(spark):
    # Made-up credentials: in texts of their own, in copies of one text, and in one source's documents.
    example, copied, own = "Zx9" + "aB3d" * 6, "Qw7" + "eR5t" * 6, "Mn4" + "kL8p" * 6
    page = " ".join(f"word{k}" for k in range(300))
    rows = [(f"note {k} of owner {k} has {example} in line {k}", f"s{k}") for k in range(12)]
    rows += [(f"{page} key {copied} {page[:900]} copy{k}", f"s{k}") for k in range(12)]
    rows += [(f"file {k} of the same owner has {own} in line {k}", "s0") for k in range(12)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, source string")
    found = find_secrets(docs).orderBy("doc_id").collect()
    assert [len(r.spans) for r in found] == [0] * 12 + [1] * 24


def test_every_credential_carries_its_owners(spark):
    # Made-up credentials.
    own = [" ".join(f"word{k}of{n}" for n in range(200)) for k in range(12)]
    rows = [(f"{text} password = 'changeme'", f"s{k}") for k, text in enumerate(own)]
    rows += [("my own token: hunter22 and " + "ab" * 12, "s0"), ("we two share the hex " + "ab" * 12, "s1"), ("none", "s1")]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, source string")
    found = find_secrets(docs).orderBy("doc_id").collect()
    assert [[(s.kind, s.owners, s.repositories, s.example) for s in r.spans] for r in found] == [
        *[[("assign", 12, 12, True)]] * 12, [("assign", 1, 1, False), ("hex", 2, 2, False)], [("hex", 2, 2, False)], []]


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " a  b\n c", "don't STOP 12½ 日本 🙂", "ab" * 3000, "<|endoftext|>", "x \n\n  y ", "aaaa" * 9]
    rows = decode_ids(encode_texts(documents(spark, texts), RANKS), RANKS).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode_ordinary(text or "") for text in texts]
    assert [bytes(r.decoded) for r in rows] == [(text or "").encode() for text in texts]


def test_packing_holds_every_character_once(spark):
    texts = [None, "", "é" * 70, "abc" * 50, "🙂日本 ½" * 40, "one two  three\n" * 60, *["x" * k for k in range(1, 40)]]
    rows = pack_sequences(documents(spark, texts), (16, 32, 64)).orderBy("doc_id", "start").collect()
    joined, used = [""] * len(texts), {}
    for r in rows:
        joined[r.doc_id] += r.text
        used.setdefault((r.sequence_id, r.capacity), []).append(r.n_tokens)
    assert joined == [text or "" for text in texts]
    for (_, capacity), sizes in used.items():
        assert sum(sizes) <= capacity and (capacity == 16 or sum(sizes) > capacity // 2)
    encoded = encode_texts(documents(spark, texts), RANKS).orderBy("doc_id").collect()
    assert [sum(r.n_tokens for r in rows if r.doc_id == k) for k in range(len(texts))] == [len(r.ids) for r in encoded]
    assert all(len(r.text) == r.n_chars for r in rows)


def test_main_text_leaves_out_the_frame_of_a_page(spark):
    article = "<h1>A &amp; B</h1><p>First<br>part  here</p><aside>See also</aside><p>End.</p>"
    long = "words that go on for a while " * 4
    pages = [None, "", f"<nav>Menu</nav><article>{article}</article><div class='comments'><p>Nice</p></div>",
             f"<header>Site</header><div>{article}<p>{long}</p></div><script>var x = '<p>';</script><footer>(c)</footer>"]
    rows = extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).orderBy("page_id")
    assert [r.text for r in rows.collect()] == [
        "", "", "A & B\n\nFirst part here\n\nEnd.", f"A & B\n\nFirst part here\n\nEnd.\n\n{long.strip()}"]


@pytest.mark.parametrize("inner, kept, lost", [
    ('<h2 id="search">Search engines</h2>', "Search engines", None),
    ('<section class="market-share"><p>Shares rose</p></section>', "Shares rose", None),
    ('<p>Take <math><mi>x</mi><mo>+</mo><mn>1</mn><annotation>x plus one</annotation></math> of it</p>', "Take x+1 of it", "plus"),
    ('<p class="ad">Buy now<p>The rest</p>', "The rest", "Buy"),
    ('<p class="ad">Buy <b>now</b><img src="a.png"><div>The rest</div>', "The rest", "now"),
    ('<ul><li class="share">Tell all<ul><li>inner</ul><li>Third</ul>', "Third", "inner"),
    ('<table><tr><td>A<td class="ad">Buy<tr><td>Last cell</table>', "Last cell", "Buy"),
    ('<dl><dt>Term<dd class="ad">Buy</dl>', "Term", "Buy"),
    ('<div class="reader-comments"><p>I agree</p></div>', "", "agree"),
])
def test_names_and_missing_end_tags_cost_no_article_text(inner, kept, lost):
    """Made-up parts between two paragraphs of an article."""
    story = "This made-up sentence stands for the story of the page. " * 3
    text = main_text(f"<article><p>{story}</p>{inner}<p>{story}</p></article>")
    assert text.count(story.strip()) == 2 and kept in text
    assert lost is None or lost not in text


def test_a_story_beside_teaser_articles_is_the_main_text():
    story = [f"Paragraph {k} of the story goes on for quite a while, as those of stories do. " * 4 for k in range(5)]
    body = "".join(f"<p>{text}</p>" for text in story)
    cards = "".join(f"<article><h3><a href='/{k}'>Card {k}</a></h3><p>A short teaser.</p></article>" for k in range(4))
    expected = "\n\n".join(text.strip() for text in story)
    assert main_text(f"{cards}<div>{body}</div>{cards}") == expected
    assert main_text(f"<main>{cards}<div>{body}</div></main>") == expected
    linked = f"<main><h1><a href='/'>Title</a></h1><article>{body}<aside>x</aside><aside>y</aside><aside>z</aside><p>End.</p></article></main>"
    assert main_text(f"<div>Some words about this site.</div>{linked}{cards}") == f"Title\n\n{expected}\n\nEnd."


def vector_rows(spark, n=900, size=8):
    values = np.random.default_rng(2).integers(-9, 9, (n, size)).astype(float)
    values[: n // 3] = values[0]
    rows = [(k, v.tolist()) for k, v in enumerate(values)]
    odd = [(n, None), (n + 1, [None] * size), (n + 2, [float("nan")] * size), (n + 3, [1.0]), (None, [1.0] * size)]
    return values, usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v")


def expected_rows(scores, query, k):
    order = np.lexsort((np.arange(len(scores)), scores))
    return [(query, rank, int(row)) for rank, row in enumerate(order[order != query][:k], 1)]


def test_top_products_are_exact_with_many_ties(spark):
    values, rows = vector_rows(spark)
    found = top_products(rows, rows.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    expected = [r for q in range(0, 900, 50) for r in expected_rows(-values @ values[q], q, 5)]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == expected
    assert top_products(rows.limit(0), rows.limit(0)).count() == 0


def test_hashed_neighbours_are_found_and_complete(spark):
    values, rows = vector_rows(spark)
    found = near_vectors(rows, rows.where("id % 50 = 0"), 10).collect()
    expected = {(q, row) for q in range(0, 900, 50)
                for _, _, row in expected_rows(np.linalg.norm(values - values[q], axis=1), q, 10)}
    assert len(found) == 180
    assert len({(r.query_id, r.vec_id) for r in found} & expected) >= 0.9 * len(expected)
    assert near_vectors(rows.where("id < 3"), rows.where("id = 0"), 10).count() == 2
    assert near_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_models_hold_up_on_held_out_documents(spark):
    base = data_dir("sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").withColumnRenamed("doc_id", "id")
    scored = jobs.document_quality(spark, base).where("held_out")
    right = scored.join(labels, scored.doc_id == labels.id).agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_language(spark, base).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_of_one_shape_are_told_apart_by_their_words(spark):
    # Made-up words, all of five small letters.
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in range(400)]
    texts = [" ".join(pick.choices(words[:200] if k % 2 else words[200:], k=60)) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, label int")
    scores = [r.quality_score for r in score_quality(documents(spark, texts), labels).orderBy("doc_id").collect()]
    assert [score > 0.5 for score in scores[100:]] == [k % 2 == 1 for k in range(100, 200)]


def test_models_score_odd_texts_and_learn_nothing_from_nothing(spark):
    docs = documents(spark, [None, "", "123 !", "a" * 200_000])
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert [r.quality_score for r in score_quality(docs, labels).collect()] == [0.5] * 4
    marked = documents(spark, [None, "", *[f"some words {k}" for k in range(8)]])
    labels = spark.createDataFrame([(k, int(k > 3)) for k in range(2, 10)], "doc_id long, label int")
    assert [r.quality_score for r in score_quality(marked, labels).orderBy("doc_id").collect()][:2] == [0.75] * 2
    found = identify_language(docs, docs, PIECES).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en"]
    assert {r.lang_pred for r in identify_language(docs, docs.limit(0), PIECES).collect()} == {"und"}


@pytest.mark.parametrize("operator", [
    near_duplicate_groups, drop_repeated_lines, find_secrets, redact_secrets, pack_sequences,
    lambda docs: encode_texts(docs, RANKS)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_remembered_word_counts_equal_whole_texts():
    with open(RANKS, "rb") as file:
        encoder = encoder_of(file.read())
    pick = random.Random(1)
    marks = ["a", "b", " ", "  ", "\n", "\t", "'s", "é", "1", ".", " x", "　", "\x1c"]
    texts = ["".join(pick.choices(marks, k=pick.randrange(30))) for _ in range(3000)]
    for part in (texts[:2000], texts[1000:]):
        assert encoder.encode(part)[1].tolist() == [int(counts.sum()) for _, counts in encoder.count_words(part)]


def test_sequences_go_on_filling_from_batch_to_batch(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "2")
    try:
        docs = documents(spark, ["a b c"] * 200 + [""] * 50).coalesce(1)
        rows = pack_sequences(docs, (64,)).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(r.doc_id for r in rows) == list(range(250))
    assert len({r.sequence_id for r in rows if r.n_tokens}) <= 12


@pytest.mark.parametrize("operator", [drop_repeated_lines, redact_secrets])
def test_columns_of_any_name_are_kept(spark, operator):
    # A made-up credential.
    docs = documents(spark, ["token: hunter22"] * 12)
    names = ["_doc", "_Common", "_kept", "_hash", "_spans", "spans", "line", "text_hash"]
    rows = operator(docs.withColumns({name: F.lit(name) for name in names})).collect()
    assert len(rows) == 12 and all(r[name] == name for r in rows for name in names)
    assert {r.text for r in rows} == {r.text for r in operator(docs).collect()}
