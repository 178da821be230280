"""Stupid-backoff scores of all documents under word n-gram counts of the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.shingles import hashed_words, mixed, random_words, slices
from chargeflow.llm.tables import read_table

ORDER = 3
# The share that is left when a score falls back to a shorter n-gram.
BACKOFF = 0.4
# An n-gram that occurs less often has not been seen outside the text it is in.
LEAST_COUNT = 2
# Documents are dealt into blocks of about so many characters; the n-grams of a
# block are sent once, with their number, however many of its texts have them.
BLOCK_CHARS = 6_000_000
# An n-gram is known by so many bits of its hash.  Among 10^10 distinct ones, about
# one in 7 million shares them with another; each bit less saves much of what is sent.
HASH_BITS = 56

_START, *_WEIGHTS = random_words(1 + ORDER, 17)


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams ending at each word, one row for each length from 0, and where each text begins.

    Every text begins with a start sign, before which there are only start signs.
    """
    words, lengths = [], []
    for chunk in texts.chunks:
        for _, data, ends in slices(chunk):
            found, first = hashed_words(data, ends)
            words.append(found)
            lengths.append(np.diff(first))
    lengths = np.concatenate(lengths)
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.repeat(np.arange(1, len(lengths) + 1), lengths + 1)
    # Each text stands behind ORDER start signs, of which the last one ends n-grams too.
    ends = np.arange(len(text)) + text * (ORDER - 1)
    padded = np.full(len(text) + len(lengths) * (ORDER - 1), _START)
    padded[np.delete(ends, starts)] = np.concatenate(words)
    grams = np.zeros((ORDER + 1, len(text)), np.uint64)
    longer = np.zeros(len(padded), np.uint64)
    for k in range(1, ORDER + 1):
        longer[1:] = longer[:-1]
        longer = mixed(longer * _WEIGHTS[k - 1] + padded + np.uint64(k))
        grams[k] = longer[ends] >> np.uint64(64 - HASH_BITS)
    return grams, starts


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed after putting their first bytes together, then their second ones, and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, length: int) -> np.ndarray:
    planes = pa.decompress(data, decompressed_size=8 * length, codec="zstd", asbytes=True) if length else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, length).T).view(np.int64).reshape(length)


def _sent(block: pa.Table, parts: int) -> pa.Table:
    """The distinct n-grams of a block with their number, cut into ``parts`` ranges of hashes."""
    grams, n = np.unique(_grams(block["text"])[0], return_counts=True)
    grams, n = grams.view(np.int64), n.astype(np.int64)
    cuts = np.searchsorted(grams, np.array([(i << HASH_BITS) // parts for i in range(parts + 1)], np.int64))
    ranges = list(zip(cuts.tolist(), cuts[1:].tolist()))
    return pa.table({"part": pa.array(range(parts), pa.int64()),
                     "_block": pa.array([block["_block"][0].as_py()] * parts, pa.int64()),
                     "length": pa.array([b - a for a, b in ranges], pa.int64()),
                     # Sorted hashes are sent as their differences, which are smaller.
                     "grams": pa.array([_packed(np.diff(grams[a:b], prepend=0)) for a, b in ranges], pa.binary()),
                     "n": pa.array([_packed(n[a:b]) for a, b in ranges], pa.binary())})


def _totals(part: pa.Table) -> pa.Table:
    """For each block the numbers of its n-grams in all blocks, in the order in which it sent them."""
    lengths = part["length"].to_pylist()
    grams = np.concatenate([_unpacked(g.as_py(), k).cumsum() for g, k in zip(part["grams"], lengths)])
    n = np.concatenate([_unpacked(m.as_py(), k) for m, k in zip(part["n"], lengths)])
    order = np.argsort(grams, kind="stable")
    grams, n = grams[order], n[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    totals = np.empty_like(n)
    if len(n):
        totals[order] = np.repeat(np.add.reduceat(n, first), np.diff(np.append(first, len(n))))
    ends = np.cumsum(lengths)
    return pa.table({"part": part["part"], "_block": part["_block"], "length": part["length"],
                     "totals": pa.array([_packed(totals[b - k:b]) for b, k in zip(ends, lengths)], pa.binary())})


def log_scores(counts: np.ndarray) -> np.ndarray:
    """The logarithm of each word's score, from the counts of the n-grams ending there, a row for each length from 0.

    The first word has no context and no score.
    """
    score, left, share = np.zeros(counts.shape[1]), np.arange(1, counts.shape[1]), 1.0
    for k in range(ORDER, 0, -1):
        seen = (counts[k, left] >= LEAST_COUNT) | (k == 1)
        at = left[seen]
        score[at] = np.log(share * counts[k, at] / counts[k - 1, at - 1])
        left, share = left[~seen], share * BACKOFF
    return score


def _scored(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """The scores of a block's texts under the numbers of its distinct n-grams in all blocks."""
    grams, starts = _grams(texts["text"])
    place = np.unique(grams, return_inverse=True)[1]
    totals = totals.sort_by("part")
    counts = np.concatenate([_unpacked(t.as_py(), k) for t, k in zip(totals["totals"], totals["length"].to_pylist())])
    each = log_scores(counts[place].reshape(grams.shape))
    each[starts] = 0  # the start signs themselves
    n = np.diff(np.append(starts, len(each))) - 1
    return pa.table({"doc_id": texts["doc_id"], "n_words": n, "log_score": np.add.reduceat(each, starts)})


def backoff_scores(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_score (summed over words) and mean_log_score of every row of ``docs``.

    Words are separated by white space, and A-Z count as a-z.  The counts are
    those of all ``docs``.  A null text or one without words scores 0 and has
    no mean.  Rows are independent of each other, whatever their doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = max(1, -(-int(docs.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS))
    dealt = docs.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    # Every n-gram's hash belongs to one of as many ranges as there are blocks, where its numbers are added up.
    sent = dealt.groupBy("_block").applyInArrow(
        lambda block: _sent(block, blocks), "part long, _block long, length long, grams binary, n binary")
    totals = sent.groupBy("part").applyInArrow(_totals, "part long, _block long, length long, totals binary")
    scored = dealt.groupBy("_block").cogroup(totals.groupBy("_block")).applyInArrow(
        _scored, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document."""
    return backoff_scores(read_table(spark, data_dir, "documents"))
