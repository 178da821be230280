"""Byte-level BPE encoding by a depth-first walk over the trie of distinct words, and decoding."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import groups_of_texts, read_table, releasing

# Encodings a Python worker remembers, about 200 bytes each; it starts again
# with an empty table beyond that.
REMEMBERED_WORDS = 1_000_000

# A text can be split at single spaces before its words are known, except
# where a space stands between other white space.
_WIDE_SPACE = re.compile(r"\s \s")

# How byte-level BPE splits a text before merging.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary (a ``tokenizers`` JSON file).

    The BPE encoding of a prefix ends in exactly one token, and cutting that
    token off leaves the encoding of a shorter prefix.  So each trie node needs
    only its last token: the one vocabulary entry ending there that BPE keeps
    apart from the last token of the node where it begins.  Words are walked in
    sorted order, which visits the trie depth first; what two words share at
    their beginning is worked out once.
    """

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        # Tokens are numbered in the order BPE makes them: single bytes, then merges by priority.
        made = [t for t in vocabulary if len(t) == 1]
        rank = {t: i for i, t in enumerate(made)}
        self.halves = [(i, i) for i in range(len(made))]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = rank[left], rank[right]
            if left + right not in rank:
                rank[left + right] = len(made)
                made.append(left + right)
                self.halves.append(pair)
            self.merged[pair] = rank[left + right]
        spelled = [bytes(letters[c] for c in t) for t in made]
        self.rank = {b: i for i, b in enumerate(spelled)}
        self.sizes = [len(b) for b in spelled]
        self.longest = max(self.sizes)
        self.spelled_id = [vocabulary[t].to_bytes(4, "little") for t in made]
        self.bytes_of = {vocabulary[t]: b for t, b in zip(made, spelled)}
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = dict(self.special)
        self.apart: dict[tuple[int, int], bool] = {}

    def _kept_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two neighbouring tokens.

        Both tokens are taken apart from their latest merge back; whatever
        then touches the border must not have had a merge of higher priority.
        """
        before = len(self.halves)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left > right:
                order = (0, 1)
            else:
                order = (1, 0)
            for side in order:
                if side == 0 and self.halves[left][1] != left:
                    before, left = left, self.halves[left][1]
                    break
                if side == 1 and self.halves[right][0] != right:
                    before, right = right + 1, self.halves[right][0]
                    break
            else:
                return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        rank, sizes, apart, spelled_id = self.rank, self.sizes, self.apart, self.spelled_id
        out, before, last = {}, b"", [-1]
        if len(apart) > 4 * REMEMBERED_WORDS:
            apart.clear()
        for spelled, word in sorted((w.encode(), w) for w in words):
            shared = 0
            for one, other in zip(before, spelled):
                if one != other:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(spelled) + 1):
                for start in range(end - 1, max(-1, end - self.longest - 1), -1):
                    token = rank.get(spelled[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start], token
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self._kept_apart(*pair)
                        if not fits:
                            continue
                    last.append(token)
                    break
            tokens, end = [], len(spelled)
            while end:
                tokens.append(spelled_id[last[end]])
                end -= sizes[last[end]]
            out[word], before = b"".join(reversed(tokens)), spelled
        return out

    def _learn(self, chunks: set[str]) -> None:
        parts = {chunk: _WORD.findall(chunk) for chunk in chunks}
        self.known.update(self.encode_words({w for p in parts.values() for w in p}.difference(self.known)))
        for chunk, words in parts.items():
            self.known[chunk] = b"".join(map(self.known.__getitem__, words))

    def _chunks(self, text: str) -> list[str]:
        """Pieces of a text that are encoded independently of each other."""
        if self.cut and self.cut.search(text):
            return [chunk for part in self.cut.split(text) if part
                    for chunk in ([part] if part in self.special else self._chunks(part))]
        if _WIDE_SPACE.search(text):
            return _WORD.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + chunk for chunk in rest]]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text; strings of special tokens become those tokens."""
        for group in groups_of_texts(texts):
            chunked = [self._chunks(text) for text in group]
            missing = set().union(*chunked).difference(self.known)
            if missing and len(self.known) > REMEMBERED_WORDS:
                self.known = dict(self.special)
                missing = set().union(*chunked).difference(self.known)
            self._learn(missing)
            for chunks in chunked:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def trie_encoder(tokenizer_file: str) -> TrieEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return TrieEncoder(tokenizer_file)


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` (doc_id, text) as token ids: doc_id, ids and the text decoded from them.

    A null text is empty and has no ids.  Rows are independent of each other,
    whatever their doc_id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(tokenizer_file)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(texts)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                     pa.array([encoder.decode(ids)])], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(encode), "doc_id long, ids array<long>, decoded string")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The number of tokens and the SHA-256 of ids and decoded text of every row of ``docs``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(tokenizer_file)
        for batch in batches:
            n, of_ids, of_text = [], [], []
            for ids in encoder.encode(text.as_py() or "" for text in batch["text"]):
                n.append(len(ids))
                of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
                of_text.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(digest), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's encoding and of the text decoded from it."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer)
