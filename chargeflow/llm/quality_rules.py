"""Quality rules for text: simple counts, and how far a text's make-up is from its language's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table
from chargeflow.llm.words import SPACE, text_or_empty, words_of
from chargeflow.plans.common import materialize

# Classes of characters, as inside a regular expression.  All other characters, mostly letters, are one more class.
CHARACTER_CLASSES = {"lower": "a-z", "space": SPACE, "symbol": "#*$%&|<>", "capital": "A-Z", "digit": "0-9",
                     "mark": r"\x00-\x7F"}
COMMON_WORDS = 32  # of each language
# The base rules: fewest words, and the largest share in percent of words in repeated windows of three.
LEAST_WORDS, MOST_REPEATED = 50, 50
# Jensen-Shannon distances (0 to 1) from the language's reference up to which a text stays.
CHARACTER_DISTANCE, WORD_DISTANCE = 0.3, 0.5
# A text of fewer words is not judged by its common words, as a few words differ from any reference by chance.
LEAST_WORDS_COMPARED = 100
# A language with fewer words in its trusted documents has no reference, and its texts are not compared.
LEAST_REFERENCE_WORDS = 10_000


def repeated_window_words(df: DataFrame, words: str = "words") -> DataFrame:
    """``df`` with ``n_repeat_words``: the words inside windows of three that occur twice or more in the text."""
    windows = F.greatest(F.size(words) - 2, F.lit(0))
    first, second, third = (F.slice(words, start, windows) for start in (1, 2, 3))
    hashes = F.zip_with(F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)), third, lambda ab, c: F.xxhash64(ab, c))
    # Most texts repeat no window, which a set of hashes shows; only the others are sorted.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(a: Column, b: Column) -> Column:
        return F.when(a["h"] == b["h"], F.array(*[x["i"] + k for x in (a, b) for k in range(3)]))

    after = F.size("_placed") - 1
    pairs = F.zip_with(F.slice("_placed", 1, after), F.slice("_placed", 2, after), covered)
    places = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
    return (df.withColumn("_hashes", hashes).withColumn("_placed", F.when(repeats, placed))
            .withColumn("n_repeat_words", F.when(F.col("_placed").isNotNull(), F.size(places)).otherwise(F.lit(0)).cast("long"))
            .drop("_hashes", "_placed"))


def with_classes(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``classes``: the text's number of characters of each class, in the order of CHARACTER_CLASSES."""
    df, counts = df.withColumn("_left0", F.col(text)), []
    for i, members in enumerate(CHARACTER_CLASSES.values()):
        # What is counted is taken out, so each pass reads less.
        df = df.withColumn(f"_left{i + 1}", F.regexp_replace(f"_left{i}", f"[{members}]+", ""))
        counts.append(F.length(f"_left{i}") - F.length(f"_left{i + 1}"))
    last = f"_left{len(counts)}"
    return df.withColumn("classes", F.array(*counts, F.length(last)).cast("array<long>")).drop(
        *[f"_left{i}" for i in range(len(counts) + 1)])


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> DataFrame:
    """The ``count`` most frequent words of each language over all ``docs`` (lang, text), as (lang, common)."""
    words = docs.where("lang is not null").select("lang", F.explode(words_of(text_or_empty())).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    # The first ranking is spread by hash, so one language's vocabulary is not sorted in one task.
    order = [F.desc("n"), F.col("word")]
    spread = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("word"), F.lit(1024))).orderBy(*order))
    first = counts.withColumn("_place", spread).where(F.col("_place") <= count)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    best = first.withColumn("_place", place).where(F.col("_place") <= count)
    return best.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def text_profiles(docs: DataFrame, common: DataFrame) -> DataFrame:
    """A narrow row of counts for each of ``docs`` (doc_id, lang, text).

    doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and the
    histograms ``classes`` (characters) and ``usual`` (the language's common words, then all others).
    """
    # There is one row for each language.  Other words are left out first, by one look at a set.
    anywhere = sorted({word for row in common.collect() for word in row["common"]})
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), text_or_empty().alias("text"))
    rows = rows.join(F.broadcast(common.withColumnRenamed("lang", "_lang")), F.col("lang") == F.col("_lang"), "left")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    rows = with_classes(repeated_window_words(rows.withColumn("words", words_of(F.col("text")))))
    rows = rows.withColumn("_lines", lines).withColumn("_usual", F.filter("words", lambda word: word.isin(anywhere)))
    counts = F.transform("common", lambda word: (F.size("_usual") - F.size(F.array_remove("_usual", word))).cast("long"))
    rows = rows.withColumn("_counts", counts)
    others = F.size("words") - F.aggregate("_counts", F.lit(0).cast("long"), lambda a, b: a + b)
    place = {name: i for i, name in enumerate(CHARACTER_CLASSES)}
    return rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.col("classes")[place["space"]]).alias("word_chars"),
        F.col("classes")[place["symbol"]].alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "classes",
        F.concat("_counts", F.array(others)).alias("usual"))


def language_references(profiles: DataFrame) -> DataFrame:
    """The summed histograms of trusted texts for each language, as (lang, ref_classes, ref_usual)."""
    def total(histogram: str, size: int) -> Column:
        return F.array(*[F.sum(F.col(histogram)[i]) for i in range(size)])

    return profiles.where("usual is not null").groupBy("lang").agg(
        total("classes", len(CHARACTER_CLASSES) + 1).alias("ref_classes"),
        total("usual", COMMON_WORDS + 1).alias("ref_usual"), F.sum("n_words").alias("_n")).where(
        F.col("_n") >= LEAST_REFERENCE_WORDS).drop("_n")


def _shares(histogram: str) -> Column:
    total = F.aggregate(histogram, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(histogram, lambda n: F.try_divide(n.cast("double"), total))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """The distance of two arrays of shares: 0 if they are equal, 1 if they have nothing in common."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judged(profiles: DataFrame, references: DataFrame) -> DataFrame:
    """``profiles`` with base_failed, class_distance, word_distance and kept.

    A text stays if it passes the base rules and neither of its histograms is
    too far from the reference of its language.  A distance that is null, for
    want of a language, a reference, or enough words, rejects nothing.
    """
    shares = profiles.withColumn("_classes", _shares("classes")).withColumn("_usual", _shares("usual"))
    known = references.select(F.col("lang").alias("_lang"), _shares("ref_classes").alias("_ref_classes"),
                              _shares("ref_usual").alias("_ref_usual"))
    # There is one row for each language.
    rows = shares.join(F.broadcast(known), F.col("lang") == F.col("_lang"), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    near = (F.coalesce(F.col("class_distance") <= CHARACTER_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= WORD_DISTANCE, F.lit(True)))
    long_enough = F.col("n_words") >= LEAST_WORDS_COMPARED
    return (rows.withColumn("base_failed", failed)
            .withColumn("class_distance", jensen_shannon_distance(F.col("_classes"), F.col("_ref_classes")))
            .withColumn("word_distance", F.when(long_enough, jensen_shannon_distance(F.col("_usual"), F.col("_ref_usual"))))
            .withColumn("kept", ~F.col("base_failed") & near).select(
                *profiles.columns, "base_failed", "class_distance", "word_distance", "kept"))


def check_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts and the verdict for every row of ``docs`` (doc_id, lang, text).

    References come from all documents that ``labels`` (doc_id, quality) calls
    good.  Null and empty texts have no words and fail the base rules; texts
    without a language are held to the base rules only.  Rows are independent
    of each other, so repeated ones get equal verdicts.  An empty table gives an empty result.
    """
    profiles = materialize(text_profiles(docs, materialize(common_words(docs))))
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("_id"))
    references = language_references(profiles.join(good, F.col("doc_id") == F.col("_id"), "left_semi"))
    return judged(profiles, references)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and the verdict for every document."""
    found = check_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "class_distance", "word_distance")
