"""Toxicity of texts by a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.lookalikes import FOLD
from chargeflow.llm.tables import read_table, releasing
from chargeflow.plans.common import materialize

# The lexicon is fitted on at most this many labelled documents.
SAMPLE_DOCUMENTS = 20_000
# Entries are beginnings of words of these lengths; a shorter word is an entry with its end.
SHORTEST, LONGEST = 3, 9
# At most this many entries and exception phrases are kept, the most telling first.
MOST_ENTRIES = 2_000
# An entry is at least this many times as frequent in toxic texts as in others.
LEAST_RATIO = 4.0
# A phrase is an exception if so many harmless documents have it and no toxic one.
EXCEPTION_DOCUMENTS = 5

# Digits and signs written for letters, inside or before letters.
_LEET = str.maketrans("013457@$", "oieastas")
_DISGUISED = re.compile(r"(?<!\S)[^\s\w@$]*[\w@$]*[0-9@$][\w@$]*")
_LETTERS = re.compile(r"[^\W\d_]+")


def folded_words(text: str) -> str:
    """The words of a text in lower case, disguises undone, each with one space around it."""
    text = text.translate(FOLD) if not text.isascii() else text
    text = _DISGUISED.sub(lambda m: m[0].translate(_LEET) if _LETTERS.search(m[0]) else m[0], text.lower())
    return " " + " ".join(_LETTERS.findall(text)) + " "


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases in which they do not count, and the scale of the score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        for entry, weight in self.weights.items():
            self.automaton.add_word(f" {entry}", (len(entry) + 1, weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def matches(self, words: str) -> dict[int, float]:
        """Where folded words match, by the start of each word: the weight of the longest entry."""
        found: dict[int, float] = {}
        exempt: list[tuple[int, int]] = []
        if len(self.automaton):
            for end, (size, weight) in self.automaton.iter(words):
                if weight:
                    found[end - size + 1] = weight  # longer entries of a word end later
                else:
                    exempt.append((end - size + 1, end))
        for start, end in exempt:
            for at in [at for at in found if start <= at < end]:
                del found[at]
        return found

    def features(self, text: str) -> tuple[float, float, float]:
        """Weight per word, total weight and length, each on a scale that long texts do not leave."""
        words = folded_words(text)
        total, n = sum(self.matches(words).values()), max(1, words.count(" ") - 1)
        return np.log1p(100 * total / n), np.log1p(total), np.log1p(n)

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        z = self.scale[0] + float(np.dot(self.scale[1:], self.features(text)))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _fitted_scale(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return tuple(map(float, w))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            counts[toxic].update(set(folded_words(text.as_py() or "").split()))
        words = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts]],
            names=["word", "clean", "toxic"])


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """A lexicon from ``labelled`` (text, toxic 0 or 1), which must be a bounded sample.

    Word beginnings that are clearly more frequent in toxic texts get the
    logarithm of that ratio as weight; a longer beginning is only kept where it
    says more than a shorter one.  Then phrases are sought that keep a match
    harmless, and the scale of the score is fitted.  Without toxic texts the
    lexicon is empty and scores are the share of toxic labels.
    """
    labelled = materialize(labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)"))
    words = labelled.mapInArrow(_word_counts, "word string, clean long, toxic long")
    sizes = F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST))))
    # A word also counts with its end, so that short words can be entries of their own.
    beginnings = F.concat(F.transform(sizes, lambda n: F.substring("word", F.lit(1), n)),
                          F.array(F.concat("word", F.lit(" "))))
    counts = materialize(words.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    clean_words, toxic_words = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    weights: dict[str, float] = {}
    if clean_words and toxic_words:
        ratio = ((F.col("toxic") + 0.5) / toxic_words) / ((F.col("clean") + 0.5) / clean_words)
        expected = (F.col("toxic") + F.col("clean")) * (toxic_words / (toxic_words + clean_words))
        strength = (F.col("toxic") - expected) / F.sqrt(expected + 1)
        telling = (counts.select(F.explode(F.array_distinct(beginnings)).alias("entry"), "clean", "toxic")
                   .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                   .select("entry", F.log(ratio).alias("weight"), strength.alias("strength"))
                   .where((F.col("weight") > float(np.log(LEAST_RATIO))) & (F.col("strength") > 5))
                   .orderBy(F.desc("strength"), "entry").limit(MOST_ENTRIES).collect())
        for row in sorted(telling, key=lambda r: len(r["entry"])):
            shorter = next((weights[row["entry"][:n]] for n in range(len(row["entry"]) - 1, 0, -1)
                            if row["entry"][:n] in weights), 0.0)
            if row["weight"] > shorter + 0.5:
                weights[row["entry"]] = row["weight"]
    plain = Lexicon(weights)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                folded = folded_words(text.as_py() or "")
                seen[toxic].update({" ".join(folded[at:at + 200].split()[:2]) for at in plain.matches(folded)})
            found = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *[pa.array([c[p] for p in found], pa.int64()) for c in seen]],
                names=["phrase", "clean", "toxic"])

    exceptions = [row["phrase"] for row in labelled.mapInArrow(phrases, "phrase string, clean long, toxic long")
                  .groupBy("phrase").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                  .where((F.col("clean") >= EXCEPTION_DOCUMENTS) & (F.col("toxic") == 0) & F.col("phrase").contains(" "))
                  .orderBy(F.desc("clean"), "phrase").limit(MOST_ENTRIES).collect()]
    lexicon = Lexicon(weights, exceptions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [lexicon.features(text.as_py() or "") for text in batch["text"]]
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.float64()) for c in columns], batch["toxic"]],
                                             names=["a", "b", "c", "toxic"])

    rows = np.array(labelled.mapInArrow(measure, "a double, b double, c double, toxic int").collect(), float)
    scale = _fitted_scale(rows[:, :3], rows[:, 3]) if len(rows) else (0.0, 0.0, 0.0, 0.0)
    return Lexicon(weights, exceptions, scale)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) of every row of ``docs`` (doc_id, text).

    Only the text is scored; a null text is empty, and empty texts get the
    score of a text without matches.
    """
    parts = lexicon.weights, lexicon.exceptions, lexicon.scale

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(*parts)
        for batch in batches:
            scores = np.array([own.score(text.as_py() or "") for text in batch["text"]], float)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(score), "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, one in five by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Text and label of at most ``size`` labelled documents that are not held out."""
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("_id"), "toxic").orderBy(F.xxhash64("_id"), "_id").limit(size))
    # The sample's size bounds what is broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with a lexicon learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return toxicity_scores(docs, lexicon).withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "score", "predicted")
