"""The filter audit against a plain replay of every order on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from chargeflow.llm.filter_audit import audit_filters, document_outcomes

# The columns part and pattern also occur inside the audit.
DOCS = "doc_id long, text string, lang string, part int, pattern string"
LABELS = "doc_id long, quality int, toxic int, part int"


def failures(text, smaller_has_it):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": smaller_has_it}.items() if fails}


def replayed(docs, labels):
    """All counts by running the filters one after another, as sets of rows."""
    rows = [(lang or "", failures(text or "", any((t or "") == (text or "") and i < doc_id for i, t, *_ in docs)),
             labels.get(doc_id, (None, None))) for doc_id, text, lang, *_ in docs]
    found, removed_by = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            everything = left
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[1]]
                failing = [r for r in everything if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removed_by[part, f] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(r[1] == {f} for r in failing),
                    sum(r[2][0] == 1 for r in removed), sum(r[2][1] == 1 for r in removed)]
    return {key: (*counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_audit_equals_a_replay_of_every_order(spark):
    rng = random.Random(3)
    pieces = ["word%d" % i for i in range(400)] + ["LOUD", "$5", "é", " ", "a|b"]
    texts = [rng.choice([" ", "\n", "\t\x0b"]).join(rng.choices(pieces[rng.choice([0, 380]):], k=rng.randint(0, 160)))
             for _ in range(60)]
    texts += texts[:15] + [None, "", None, " ", "#"]
    docs = [(i, t, rng.choice(["en", "de", None, ""]), 1, "p") for i, t in enumerate(texts)]
    rng.shuffle(docs)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 80, 2)}
    outcomes = document_outcomes(spark.createDataFrame(docs, DOCS),
                                 spark.createDataFrame([(i, *v, 0) for i, v in labels.items()], LABELS))
    got = audit_filters(outcomes, "ABCDE", ["good_lost", "toxic_lost"]).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == replayed(docs, labels)
    assert len(got) == 3 * 120 * 5


def test_repeated_rows_and_null_ids(spark):
    """Rows with the smallest doc_id of a text all pass; a null doc_id counts as the largest."""
    docs = spark.createDataFrame([(2, "x", "en", 0, ""), (2, "x", "en", 0, ""), (3, "x", "en", 0, ""),
                                  (None, "x", "en", 0, ""), (None, "y", "en", 0, "")], DOCS)
    rows = document_outcomes(docs, spark.createDataFrame([], LABELS)).select("doc_id", "E").collect()
    assert sorted(map(str, map(tuple, rows))) == [
        "(2, False)", "(2, False)", "(3, True)", "(None, False)", "(None, True)"]


def test_empty_table(spark):
    outcomes = document_outcomes(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit_filters(outcomes, "ABCDE", ["good_lost", "toxic_lost"]).collect() == []
