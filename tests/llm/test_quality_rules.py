"""The quality rules against plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chargeflow.llm import quality_rules
from chargeflow.llm.quality_rules import check_quality

DOCS = "doc_id long, text string, lang string, words int, common string, classes int, kept string"
LABELS = "doc_id long, quality int, lang string"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, 1, "c", 2, "k") for i, t in enumerate(texts)], DOCS)


def prose(rng, words=300):
    """Made-up prose: a few words make up much of it."""
    usual = "the of and to in a is that it was for on are with as be at by this have".split()
    return " ".join(rng.choice([rng.choice(usual), "word%d" % rng.randint(0, 3000)]) for _ in range(words))


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    pieces = ["a", "b", "cé", "D#", "7|", " ", "<p>", "😀"]
    spaces = [" ", "\n", "\r\n", "\t ", "\x0b", "\n\n"]
    texts = ["".join(rng.choice(pieces) + rng.choice(spaces) for _ in range(rng.randint(0, 80))) for _ in range(80)]
    texts += [None, "", " \n", "x" * 20_000, "a a a", "a a a a", "\n".join(["a b c"] * 5), "one two " * 20_000]
    rows = {r.doc_id: r for r in check_quality(documents(spark, texts), spark.createDataFrame([], LABELS)).collect()}
    for i, text in enumerate(texts):
        r, want = rows[i], counted(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)  # no language has a reference here


def test_unlike_texts_go_and_clean_ones_stay(spark):
    rng = random.Random(8)
    clean = [prose(rng) for _ in range(120)]
    shouted = [prose(rng).upper() for _ in range(3)]
    marked = [prose(rng).replace(" ", "%%% ") for _ in range(3)]
    docs = documents(spark, clean + shouted + marked)
    labels = spark.createDataFrame([(i, 1, "x") for i in range(100)], LABELS)
    rows = sorted(check_quality(docs, labels).collect(), key=lambda r: r.doc_id)
    assert [r.kept for r in rows] == [True] * 120 + [False] * 6 and not any(r.base_failed for r in rows)
    # Without a language there is nothing to compare with.
    assert all(r.kept for r in check_quality(docs.withColumn("lang", F.lit(None).cast("string")), labels).collect())


def test_distance(spark):
    def direct(p, q):
        half = [(a + b) / 2 for a, b in zip(p, q)]
        return math.sqrt(sum(x * math.log2(x / m) / 2 for s in (p, q) for x, m in zip(s, half) if x))

    pairs = [([0.5, 0.5, 0.0], [0.2, 0.3, 0.5]), ([1.0, 0.0], [0.0, 1.0]), ([0.3, 0.7], [0.3, 0.7])]
    found = spark.createDataFrame(pairs, "p array<double>, q array<double>").select(
        "p", "q", quality_rules.jensen_shannon_distance(F.col("p"), F.col("q")).alias("d")).collect()
    assert all(math.isclose(r.d, direct(r.p, r.q), abs_tol=1e-7) for r in found)


def test_runs_without_python_workers_and_on_empty_tables(spark):
    found = check_quality(documents(spark, []), spark.createDataFrame([], LABELS))
    assert found.collect() == []
    common = quality_rules.common_words(documents(spark, ["a b"]))
    plan = quality_rules.text_profiles(documents(spark, ["a b"]), common)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
