"""The text jobs against brute force on small made-up texts, with odd rows and empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chargeflow.llm import (backoff, bpe, exact_duplicates, main_text, near_duplicates, packing, personal_data,
                            vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, component_id int"


def documents(spark, texts):
    """Rows with columns whose names also occur inside the jobs."""
    rows = [(i, t, None if i % 7 == 0 else "en", "s", len(t or ""), "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, null, empty, blank, one word, one very long word."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    out = [" ".join(rng.choices(words, k=rng.randint(5, 120))) + ".\n" for _ in range(40)]
    near = []
    for text in out[:12]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        near.append(" ".join(parts))
    return out + out[:6] + [t.upper() for t in out[3:5]] + near + [None, "", "", "  \t", "one", "One", "x" * 50_000]


def test_exact_duplicates(spark, texts):
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in enumerate(texts)}
    size, keep = Counter(lower.values()), {t: i for i, t in lower.items()}
    docs = documents(spark, texts)
    for whole in (True, False):
        rows = exact_duplicates.exact_duplicates(docs, all_digests=whole).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = lower[r.doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (keep[text], size[text], keep[text] == r.doc_id)
            assert r.digest == hashlib.sha256(text.encode()).hexdigest() or not whole and size[text] == 1
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(keep.values())


@pytest.mark.parametrize("hot_groups", [1, 8, 1024])
def test_large_groups_of_copies(spark, monkeypatch, hot_groups):
    monkeypatch.setattr(exact_duplicates, "HOT_GROUPS", hot_groups)
    docs = documents(spark, ["copy"] * 50 + ["other", "Other", "alone", None, ""]).unionByName(
        documents(spark, ["copy"]).withColumn("doc_id", F.lit(None).cast("long")))
    rows = exact_duplicates.exact_duplicates(docs).drop("digest").collect()
    expected = [(i, 49, 51, i == 49) for i in range(50)] + [(None, 49, 51, False)]
    expected += [(50, 51, 2, False), (51, 51, 2, True), (52, 52, 1, True), (53, 54, 2, False), (54, 54, 2, True)]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_groups(sets, percent):
    """The smallest member of each set's group, by comparing all pairs."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_within_a_template(spark, monkeypatch):
    """Made-up texts of one long template, 82 % alike, of which some pairs also share own words."""
    rng = random.Random(6)
    own = [[f"own{i}-{k}" for k in range(40)] for i in range(400)]
    for i in range(0, 120, 2):
        own[i + 1][:14] = own[i][:14]
    rng.shuffle(own)
    texts = [" ".join([f"word{k}" for k in range(400)] + words) for words in own]
    expected = near_groups([shingles(t) for t in texts], 85)
    assert len(set(expected)) == 340
    for block in (near_duplicates.BLOCK_SHINGLES, 60_000):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts), 85).collect()}
        assert [found[i] for i in range(len(texts))] == expected


def test_near_duplicates(spark, texts):
    sets = [shingles(t) for t in texts]
    group = near_groups(sets, 85)
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert near_duplicates.near_duplicates(docs.limit(0), 85).count() == 0


def test_the_pipeline_drops_texts_that_are_80_percent_alike(spark):
    """Made-up pairs of texts that share 175 of 213 shingles (82 %), and some that share 165 of 223 (74 %)."""
    texts = []
    for i in range(300):
        same = 179 if i < 200 else 169
        for copy in "ab":
            texts.append(" ".join([f"w{i}-{k}" for k in range(same)] + [f"{copy}{i}-{k}" for k in range(198 - same)]))
    assert {len(shingles(t)) for t in texts} == {194}
    left = {r.doc_id for r in corpus_pipeline.near_duplicates(spark, documents(spark, texts), "").collect()}
    assert set(range(0, 600, 2)) | set(range(401, 600, 2)) <= left
    # A pair that is 82 % alike meets in a table with a probability of 0.997.
    assert len(left) <= 400 + 4


def test_encodings_equal_the_tokenizer(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    odd = ["a  b   c \n d", "    ", "<|endoftext|>x<|endoftext|>", "it's 12345 ÀÉ ﬁ   ½"]
    byte_file, word_file = f"{folder}/byte_bpe_50k.json", f"{folder}/word_bpe_49k.json"
    plain = [t or "" for t in texts] + odd
    library = Tokenizer.from_file(byte_file)
    expected = [library.encode(t, add_special_tokens=False).ids for t in plain]
    encoder = bpe.TrieEncoder(byte_file)
    found = list(encoder.encode(plain))
    assert [f.tolist() for f in found] == expected
    assert [encoder.decode(f) for f in found] == [library.decode(e, skip_special_tokens=False) for e in expected]
    rows = {r.doc_id: r for r in bpe.encoded(documents(spark, texts), byte_file).collect()}
    assert all(rows[i].ids == expected[i] and rows[i].decoded == plain[i] for i in range(len(texts)))
    library = Tokenizer.from_file(word_file)
    assert [f.tolist() for f in packing.WordEncoder(word_file).encode(plain)] == [
        library.encode(t, add_special_tokens=False).ids for t in plain]


def test_packing(spark, texts):
    word_file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = packing.pack_documents(documents(spark, texts), word_file).collect()
    by_sequence, by_document = {}, Counter()
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document[r.doc_id] += r.length
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and sum(n for _, n in places) <= 2048
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    library = Tokenizer.from_file(word_file)
    assert by_document == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert packing.pack_documents(documents(spark, texts).limit(0), word_file).count() == 0


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 500)
    bins, offsets = packing.best_fit(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [(r, b) for b, r in enumerate(room) if r >= lengths[i]]
        if fitting:
            assert room[bins[i]] == min(fitting)[0]
        else:
            room.append(100)
        assert offsets[i] == 100 - room[bins[i]]
        room[bins[i]] -= lengths[i]
    assert len(room) == bins.max() + 1


def test_personal_data():
    base = [re.compile(p) for p in (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@-12 0%", k=30))
        plain = personal_data.plain_spans(text)
        assert [s[1:] for s in plain if s[0] == "email"] == [m.span() for m in base[0].finditer(text)]
        assert [s[1:] for s in plain if s[0] == "ip"] == [
            m.span() for m in base[1].finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    # Made-up identifiers in disguise.
    for text, kind, part in [
        ("mail bob (at) site [dot] org now", "email", "bob (at) site [dot] org"),
        ("mail bob at site dot org", "email", "bob at site dot org"), ("by аnna@exаmple.com", "email", "аnna@exаmple.com"),
        ("+four nine one five one two three four five", "phone", "+four nine one five one two three four five"),
        ("card four one one one 1111 1111 1111", "card", "four one one one 1111 1111 1111"),
    ]:
        (found, start, end), = personal_data.personal_spans(text)[1]
        assert (found, text[start:end]) == (kind, part) or kind == "email" and part == text[start:end].removeprefix("mail ")
        assert f"<{kind}>" in personal_data.masked(text)
    assert personal_data.personal_spans("look at this dot and that, one two") == ([], [])


def test_masking_keeps_rows_and_columns(spark, texts):
    docs = documents(spark, [*texts, "write to a@b.org"])
    rows = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert rows[len(texts)].text == "write to <email>" and rows[len(texts)].n_chars == 16
    assert [rows[i].text for i in range(len(texts))] == texts


@pytest.mark.parametrize("block_chars", [6_000_000, 300])
def test_backoff_scores(spark, monkeypatch, block_chars):
    monkeypatch.setattr(backoff, "BLOCK_CHARS", block_chars)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "é", "Cd", "cd", "e\n"], k=rng.randint(0, 40))) for _ in range(40)]
    texts += ["", None, "  ", "a b a b", "once"]
    k_max, counts = backoff.ORDER, Counter()
    padded = [["<start>"] * k_max + (t or "").replace("C", "c").split() for t in texts]
    for p in padded:
        counts.update(tuple(p[i - k + 1:i + 1]) for i in range(k_max - 1, len(p)) for k in range(k_max + 1))
    rows = {r.doc_id: r for r in backoff.backoff_scores(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, p in enumerate(padded):
        total = 0.0
        for at in range(k_max, len(p)):
            for k in range(k_max, 0, -1):
                gram = tuple(p[at - k + 1:at + 1])
                if k == 1 or counts[gram] >= backoff.LEAST_COUNT:
                    total += math.log(backoff.BACKOFF ** (k_max - k) * counts[gram] / counts[gram[:-1]])
                    break
        assert (rows[i].n_words, rows[i].log_score) == (len(p) - k_max, pytest.approx(total))


def test_words_in_senseless_order_score_lower(spark):
    """Made-up sentences of one grammar, and the same words shuffled."""
    rng = random.Random(8)
    parts = [["".join(rng.choices("abcdefghij", k=5)) for _ in range(12)] for _ in range(5)]
    fluent = [" ".join(rng.choice(words) for _ in range(12) for words in parts) for _ in range(400)]
    mixed = [" ".join(rng.sample(t.split(), 60)) for t in fluent[:20]]
    rows = {r.doc_id: r.mean_log_score for r in backoff.backoff_scores(documents(spark, fluent + mixed)).collect()}
    assert min(rows[i] for i in range(400)) > max(rows[i] for i in range(400, 420)) + 0.7


def check_products(spark, vectors, block_vectors):
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = vector_search.nearest_by_product(data, data.where("vec_id % 50 = 0"), 5, block_vectors).collect()
    products = vectors @ vectors.T
    for query in range(0, len(vectors), 50):
        order = sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (-products[query, i], i))[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [(r.vec_id, r.score) for r in own] == [(i, int(products[query, i])) for i in order]


def clusters(n, seed=3):
    """Vectors close to one of 20 far directions."""
    rng = np.random.default_rng(seed)
    far = rng.normal(size=(20, 8))
    far *= 2000 / np.linalg.norm(far, axis=1)[:, None]
    return np.floor(far[rng.integers(20, size=n)] + rng.normal(size=(n, 8)) * 10)


@pytest.mark.parametrize("block_vectors", [60, 4096])
def test_vector_search_is_exact(spark, block_vectors):
    vectors = np.floor(np.random.default_rng(1).normal(size=(700, 8)) * 40)
    vectors[100:400] = vectors[100]  # many ties
    check_products(spark, vectors, block_vectors)
    check_products(spark, clusters(700), block_vectors)


def test_vector_search_of_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (2, [5.0, 5.0]), (3, [1.0]), (4, []), (5, None), (None, [9.0, 9.0])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {tuple(r) for r in vector_search.nearest_by_product(data, data, 5).collect()}
    assert found == {(1, 1, 2, 15), (1, 2, 2, 5), (2, 1, 1, 15), (2, 2, 1, 5)}
    assert vector_search.nearest_by_product(data.limit(0), data, 5).count() == 0
    assert vector_search.nearest_by_product(data, data.limit(0), 5).count() == 0


def test_vector_search_leaves_out_far_nodes():
    vectors = clusters(40_000)
    ids = np.arange(len(vectors))
    search = vector_search.Search(vector_search.cover_tree(ids[::20], vectors[::20]), 5)
    search.meet(vector_search.cover_tree(ids, vectors))
    assert search.compared < 0.2 * len(vectors) * len(search.least)


def test_vector_search_leaves_out_far_blocks(spark):
    vectors = clusters(3000)
    data = spark.createDataFrame([(i, v.tolist(), 8) for i, v in enumerate(vectors)],
                                 "vec_id long, vector array<double>, size int")
    cells, trees = vector_search._in_trees(data, 50)
    groups, asked = vector_search._in_trees(data.where("vec_id % 20 = 0"), 5)
    trees = trees.withColumn("share", F.lit(0).cast("long"))
    first = vector_search._search(vector_search._first_searches(asked, cells, 5, 1), trees)
    pairs = trees.count() * asked.count()
    assert vector_search.further_searches(first, cells).count() < 0.5 * pairs


def test_main_text():
    # A made-up page with unclosed tags, cut off at the end.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
      <div class="ad">Buy this and that for the best of all.</div><article><h1>A &amp; B</h1><p>One\n two<p><b>Short.<br>
      <p>Last.</p></article><div id=comments><p>I liked the story and the way it was told.</p></div><footer>&copy; me"""
    assert main_text.main_text(page) == "A & B\nOne two\nShort.\nLast."
    assert main_text.main_text("") == "" and main_text.main_text("<div") == ""


STORY = ["The bridge over the river was closed for the winter, and it is not known when it will be open to all again.",
         "It was built by the town.", "For years the people of the town have had to go by boat, which is slow and not safe "
         "in the dark, so they were glad to hear that there was money for it."]


def test_main_text_outside_of_teaser_articles():
    """Made-up pages: the story stands in a div, with and without teasers that are article elements."""
    story = "<div><h1>A bridge</h1>" + "".join(f"<p>{p}</p>" for p in STORY) + "</div>"
    teasers = "".join(f"<article><h3><a href=x>Other story {i}</a></h3><p>This is what you have to know about the other "
                      f"story of the day.</p></article><article><h3>More</h3><p>Soon.</p></article>" for i in range(3))
    for page in (story, story + teasers, teasers + story):
        assert main_text.main_text(f"<body>{page}</body>") == "\n".join(["A bridge", *STORY])


def test_main_text_leaves_out_link_lists_and_their_labels_in_an_article():
    """A made-up article with an unmarked list of links, and a label that belongs to it, between its last paragraphs."""
    page = ("<article>" + "".join(f"<p>{p}</p>" for p in STORY) + "<p><a href=x>First link</a></p><p>Read on:</p>"
            "<p><a href=y>Second link</a></p></article>")
    assert main_text.main_text(page) == "\n".join(STORY)


def test_main_text_keeps_text_after_stray_quotes_and_wide_links():
    """Made-up paragraphs that odd markup could swallow."""
    first, second, third = STORY
    page = f"<article><p title=it's>{first}</p><p a=\"x>y\" b='>'>{second}</p><p>{third} <a href=x>More{' ' * 900}here</a></p></article>"
    assert main_text.main_text(page) == f"{first}\n{second}\n{third} More here"


def test_main_text_takes_time_in_proportion_to_the_page():
    """Made-up pages of deeply nested and stray tags: ten times the page takes nowhere near a hundred times as long."""
    def seconds(n):
        begin = time.process_time()
        for page in ("<div>a" * n, "<div>" * n + "</p>a" * n, "<div>" * n + "a</b>" * n, "<p x='" * n, "<!-- " * n):
            main_text.main_text(page)
        return time.process_time() - begin

    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)
