"""Exact duplicate texts, found by comparing more and more of ever fewer texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, without

PREFIX_CHARS = 64
# Surviving groups are marked in this many hash buckets, so the table that is
# broadcast has at most as many rows however large the input is.
MARK_BUCKETS = 1 << 20
# A group with more than this part of all rows is hot.  There are fewer such groups
# than this, so they are broadcast, and their rows never meet in one task.
HOT_GROUPS = 1024


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _marked(rows: DataFrame, keys: list[str], where: str, mark: str) -> DataFrame:
    """``rows`` with a column ``mark``: true where ``keys`` occur more than once among the rows that meet ``where``.

    Counts are taken where the rows are read and the marks are broadcast, so
    a length or beginning that very many texts share fills no task.  Other
    rows whose keys fall into a marked bucket are marked too.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(MARK_BUCKETS)).alias("_bucket")
    marks = (rows.where(where).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select(bucket).distinct().withColumn(mark, F.lit(True)))
    return rows.select("*", bucket).join(F.broadcast(marks), "_bucket", "left").drop("_bucket")


def exact_duplicates(docs: DataFrame, all_digests: bool = False) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which row of its group of equal texts stays.

    Texts are grouped by length, groups of two or more by a hash of their
    first characters, and only what is still grouped then is hashed in full.
    Full hashes are taken where a text is read, so no text is shuffled.

    Returns doc_id, keep_id (the group's largest doc_id), group_size, kept and
    digest (SHA-256 of the normalised text; null where the text was seen to be
    unique before it was read in full, unless ``all_digests``).  Null texts are
    empty texts.  Rows that share doc_id and text stay or go together, each
    counted in group_size; a null doc_id only stays if its whole group has none.
    """
    rows = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).alias("_length"))
    same_length = _marked(rows, ["_length"], "true", "_shared").withColumn(
        "_prefix", F.when(F.col("_shared"), F.xxhash64(normalised(F.substring("text", 1, PREFIX_CHARS)))))
    marked = _marked(same_length, ["_length", "_prefix"], "_shared", "_suspect")

    digest = F.sha2(normalised(F.col("text")), 256)
    hashed = marked.select(
        "doc_id", "_suspect", (digest if all_digests else F.when(F.col("_suspect"), digest)).alias("digest"))
    groups = (hashed.where("_suspect").groupBy(F.col("digest").alias("_group"))
              .agg(F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size")))
    hot = groups.where(F.col("_size") > docs.count() / HOT_GROUPS).select(
        F.col("_group").alias("_hot"), F.struct("_keep", "_size").alias("_hot_group"))
    rows = hashed.join(F.broadcast(hot), F.col("digest") == F.col("_hot"), "left")
    # Rows that need no further group get a key of their own, so that they do not meet in one task.
    unique = F.concat(F.lit("unique "), F.coalesce("doc_id", F.monotonically_increasing_id()).cast("string"))
    key = F.when(F.col("_suspect") & F.col("_hot").isNull(), F.col("digest")).otherwise(unique)
    found = (rows.withColumn("_key", key).join(groups, F.col("_key") == F.col("_group"), "left")
             .withColumn("_found", F.coalesce(F.when(F.col("_size").isNotNull(), F.struct("_keep", "_size")), "_hot_group")))
    keep = F.when(F.col("_found").isNull(), F.col("doc_id")).otherwise(F.col("_found._keep"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("_found._size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of every group of equal texts, all columns kept."""
    return without(docs, exact_duplicates(docs).where(~F.col("kept")).select("doc_id"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for it and the digest of its normalised text."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"), all_digests=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
