"""Best-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from chargeflow.llm.tables import kept_in_worker, read_table, releasing
from chargeflow.plans.common import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces are dealt at random into groups of about this many, each packed by
# one task.  A group ends with about one partly filled sequence, so larger
# input does not pack less tightly.
PIECES_PER_GROUP = 100_000
# Word encodings a Python worker remembers, about 200 bytes each; it starts
# again with an empty table beyond that.
REMEMBERED_WORDS = 1_000_000
# New words go to the tokenizer this many at a time, as one text.
WORDS_AT_ONCE = 1_000
# How the tokenizer marks the last token of a word.
_WORD_END = "</w>"

# The word tokenizer encodes each match of this pattern by itself.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Other texts go to the tokenizer as a whole: strings of special tokens, and
# characters that normal form C, lower-casing or white space may treat differently.
_WHOLE = re.compile("<\\||[^\x00-\x1b\x20-\u02ff\u2010-\u2027\u20ac]")


class WordEncoder:
    """The ids of texts under a word tokenizer, encoding every distinct word only once.

    The tokenizer encodes the words of a text independently, so the ids of a
    text are those of its words one after another.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        # Single words are in normal form and need no more than their bytes spelled for the model.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        return map(self._ids, texts)

    def _ids(self, text: str) -> np.ndarray:
        if _WHOLE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        chunks = text.lower().split()
        new = set(filterfalse(self.known.__contains__, chunks))
        if new and len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(chunks)
        self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<u4")

    def _learn(self, chunks: set[str]) -> None:
        parts = {chunk: [chunk] if chunk.isalpha() else _WORD.findall(chunk) for chunk in chunks}
        words = list({w for found in parts.values() for w in found}.difference(self.known))
        blocks = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        encodings = self.words.encode_batch_fast([" ".join(block) for block in blocks], add_special_tokens=False)
        for block, encoding in zip(blocks, encodings):
            ids = np.array(encoding.ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(block):
                raw = ids.tobytes()
                self.known.update(zip(block, map(raw.__getitem__, map(slice, [0, *ends], ends))))
            else:  # a token is missing from the vocabulary
                for word in block:
                    own = self.tokenizer.encode(word, add_special_tokens=False).ids
                    self.known[word] = np.array(own, "<u4").tobytes()
        for chunk, found in parts.items():
            if found != [chunk]:
                self.known[chunk] = b"".join(map(self.known.__getitem__, found))


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids, ended by id 0 and cut into pieces of at most ``size`` tokens.

    Returns doc_id, piece (from 0), start, length and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).  Only documents longer than
    ``size`` are cut.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(("words", tokenizer_file), lambda: WordEncoder(tokenizer_file))
        for batch in batches:
            rows = []
            texts = (text.as_py() or "" for text in batch["text"])
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
                ids = np.append(found, np.array([END_ID], "<u4"))
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    rows.append((doc_id, start // size, start, len(part), zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(cut), "doc_id long, piece long, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset of each length.

    A segment tree over remaining capacities 0 to ``size`` counts the open
    bins of each; the tightest bin that still has room is found by one way up
    and down the tree.
    """
    leaves = 1 << size.bit_length()
    count = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    bins, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            count[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        node = length + leaves
        if not count[node]:  # up to the first subtree on the right that has an open bin, then down to its left
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        if node:
            room = node - leaves
            taken = open_bins[room].pop()
            change(room, -1)
        else:
            room, taken, made = size, made, made + 1
        bins[i], offsets[i] = taken, size - room
        if room > length:
            open_bins[room - length].append(taken)
            change(room - length, 1)
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a length of 1 to ``size``) with sequence_id and the offset in that sequence."""
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), size)
        return rows.assign(sequence_id=bins * groups + rows["_group"], offset=offsets).drop(columns="_group")

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """All ``docs`` (doc_id, text) in sequences of 2048 tokens: one row per piece of a document.

    A null text is empty and takes one token, its end.  Rows that share a
    doc_id are separate documents; an empty table gives an empty result.
    """
    return pack(materialize(token_pieces(docs, tokenizer_file)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
