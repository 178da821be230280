"""From raw documents to packed training sequences, one stage after another.

Every stage is a function of (spark, docs, data_dir).  Its result is written
as Parquet and read back before the next stage, so a stage that fails can be
run again by itself and no stage depends on the plan of those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chargeflow.llm.exact_duplicates import drop_exact_duplicates
from chargeflow.llm.near_duplicates import drop_near_duplicates
from chargeflow.llm.packing import pack_documents
from chargeflow.llm.personal_data import mask_personal_data
from chargeflow.llm.quality import drop_low_quality
from chargeflow.llm.tables import read_table
from chargeflow.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like the labelled good ones of their language."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of texts that are alike by 80 % or more."""
    return drop_near_duplicates(docs, 80)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages on the ``documents`` of ``data_dir``; each stage's output stays in a run folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
