"""What each step of a chain of filters removes, for every order in which the filters could run."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table
from chargeflow.llm.words import text_or_empty, words_of
from chargeflow.plans.common import materialize

# What a selection keeps along a filter's axis of (passed, failed) counts.
PASSED, FAILED, ALL = (1, 0), (0, 1), (1, 1)


def _selected(counts: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (measure, then one axis for each filter) under each of ``choices`` (choice, filter, 2)."""
    axes = ascii_lowercase[:counts.ndim - 1]
    terms = ",".join(["z" + axes, *("y" + axis for axis in axes)])
    return np.einsum(f"{terms}->zy", counts, *choices.transpose(1, 0, 2))


def audit_tensor(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The audit of one part from its contingency tensor.

    ``counts`` has an axis of measures (the first one counts documents) and,
    for each filter, one of length two: passed and failed.  The results
    have one entry for each step of each order, orders as ``permutations`` gives them.
    ``removed`` keeps the axis of measures.
    """
    filters = counts.ndim - 1
    orders = list(permutations(range(filters)))
    shape = len(orders) * filters, filters, 2
    before, own = np.full(shape, ALL), np.zeros(shape[0], np.int64)
    for o, order in enumerate(orders):
        for step, one in enumerate(order):
            own[o * filters + step] = one
            before[o * filters + step, list(order[:step])] = PASSED
    rows = np.arange(shape[0])

    def with_own(choices: np.ndarray, choice: tuple[int, int]) -> np.ndarray:
        choices = choices.copy()
        choices[rows, own] = choice
        return choices

    removed = _selected(counts, with_own(before, FAILED))
    failing = _selected(counts[:1], with_own(np.full(shape, ALL), FAILED))[0]
    return {"filter": own, "removed": removed,
            "kept": _selected(counts[:1], with_own(before, PASSED))[0],
            "redundant": failing - removed[0],
            "unique_fails": _selected(counts[:1], with_own(np.full(shape, PASSED), FAILED))[0],
            "shapley": np.bincount(own, removed[0], filters).astype(np.int64)[own]}


def audit_filters(outcomes: DataFrame, filters: Sequence[str], losses: Sequence[str]) -> DataFrame:
    """Every step of every order of ``filters``, for each part of the documents.

    ``outcomes`` has a row for each document: its ``part`` (null counts as
    empty text), for each of ``filters`` a boolean that is true where the
    document fails, and for each of ``losses`` a boolean that marks documents worth
    counting apart.  A null boolean is false.

    Returns part, filter_order, step (from 1), and counts of the part's
    documents: kept after the step, removed by it, redundant (failing the
    step's filter, but removed earlier), unique_fails (failing only that
    filter), removed ones of each of ``losses``, and shapley (what the filter
    removes, summed over all orders).  An empty table gives an empty result.

    Documents are counted by their pattern of failures where they are read, so
    each part comes down to at most 2^filters rows.
    """
    pattern = sum((F.coalesce(F.col(f).cast("int"), F.lit(0)) * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    cells = outcomes.groupBy(F.coalesce("part", F.lit("")).alias("part"), pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.coalesce(loss, F.lit(False))).alias(loss) for loss in losses])
    names = ["".join(order) for order in permutations(filters)]
    measures = ["n", *losses]

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(measures), 1 << len(filters)), np.int64)
        counts[:, part["pattern"]] = part[measures].to_numpy(np.int64).T
        # The last axis of the reshaped tensor is the lowest bit, the first filter.
        tensor = counts.reshape(-1, *[2] * len(filters)).transpose(0, *range(len(filters), 0, -1))
        found = audit_tensor(tensor)
        columns = {"part": part["part"].iloc[0], "filter_order": np.repeat(names, len(filters)),
                   "step": np.tile(np.arange(1, len(filters) + 1), len(names)), "kept": found["kept"],
                   "removed": found["removed"][0], "redundant": found["redundant"],
                   "unique_fails": found["unique_fails"], **dict(zip(losses, found["removed"][1:])),
                   "shapley": found["shapley"]}
        return pd.DataFrame(columns)

    counted = "".join(f", `{name}` long" for name in ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"])
    return cells.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int{counted}")


def repeated_texts(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, digest and any others) with ``repeated``: whether a smaller doc_id has the same digest.

    Only the smallest doc_id of each digest is looked up, by both values, so a
    text that very many documents share fills no task.  A null doc_id counts as the largest.
    """
    first = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("_first"))
    found = rows.join(first, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_first")), "left")
    return found.withColumn("repeated", F.col("_digest").isNull()).drop("_digest", "_first")


def document_outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each of ``docs`` (doc_id, text, lang) fails.

    A: under 100 words.  B: under 80 % of the words are distinct.  C: over
    10 % of the characters are A-Z.  D: one of ``#$%&*|`` occurs.  E: a
    document with a smaller doc_id has the same text.  A null text is empty.  ``good_lost``
    and ``toxic_lost`` tell what ``labels`` (doc_id, quality, toxic) says of
    the document; a doc_id labelled more than once is what any of its labels says.
    """
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       text_or_empty().alias("text")).withColumn("words", words_of(F.col("text")))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    rows = text.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * capitals > 10 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    rows = materialize(rows.join(known, F.col("doc_id") == F.col("_id"), "left").drop("_id"))
    return repeated_texts(rows).withColumnRenamed("repeated", "E")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from the documents of each language, in all 120 orders."""
    outcomes = document_outcomes(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_filters(outcomes, "ABCDE", ["good_lost", "toxic_lost"])
