"""Typed tables landed once, so reports read small typed rows instead of parsing JSON again.

A daily landing job decodes each topic once, removes copies, labels
provinces and writes valid recharges (notifications and requests) and valid
payments as Parquet, partitioned by kind and start month (recharges) or
month (payments).  ``Inputs(spark, data_dir, typed_dir=...)`` (or the session
setting made by :func:`use_typed_tables`) then serves the typed views from
those tables; a report on one kind or month reads only its partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.plans.inputs import Inputs, source_version

RECHARGES = "recharges"
PAYMENTS = "payments"
SOURCE_MARKER = "_source"
TYPED_DIR_SETTING = "spark.chargeflow.typedDir"


def _bucket(text: F.Column, pattern: str) -> F.Column:
    """A partition value: the text when it matches ``pattern``, else ``other``.

    Malformed ids cannot create an unbounded number of partitions.
    """
    return F.when(text.rlike(pattern), text).otherwise(F.lit("other"))


def land_typed_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Decode the landed topics once and write the typed tables under ``out_dir``."""
    version = source_version(spark, data_dir)  # before reading, so that rows added meanwhile are noticed
    inp = Inputs(spark, data_dir)
    rec = inp.recharges().withColumn(
        "start_month", _bucket(F.substring("request_id", 1, 6), "^[0-9]{6}$"))
    pay = inp.payments().withColumn("pay_month", _bucket(F.col("month"), r"^[0-9]{4}-[0-9]{2}$"))
    paths = {RECHARGES: os.path.join(out_dir, RECHARGES), PAYMENTS: os.path.join(out_dir, PAYMENTS)}
    # No repartition by the partition columns: a busy month would land in one task.
    # Each task writes its own files per partition value instead.
    rec.write.mode("overwrite").partitionBy("kind", "start_month").parquet(paths[RECHARGES])
    pay.write.mode("overwrite").partitionBy("pay_month").parquet(paths[PAYMENTS])
    # The marker names the source folder and its state; reports use these tables only while both still hold.
    spark.createDataFrame([(data_dir, version)], "source string, version string").coalesce(1).write.mode("overwrite").json(
        os.path.join(out_dir, SOURCE_MARKER))
    return paths


def use_typed_tables(spark: SparkSession, out_dir: str) -> None:
    """Let every report in this session read the typed tables landed under ``out_dir``."""
    spark.conf.set(TYPED_DIR_SETTING, out_dir)


def read_typed(spark: SparkSession, typed_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(typed_dir, name))
