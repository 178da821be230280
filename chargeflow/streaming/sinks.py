"""Replay-safe sinks for micro-batch jobs.

Parquet cannot update rows in place, so every sink here is an *update log*:
batch ``N`` is written to its own ``batch_id=N`` folder, and readers resolve
the current value per key.  Writing a batch folder replaces it, so a batch
that is delivered again after a crash or a replay produces the same folder:
nothing is doubled and nothing is lost.  The folders live under the shared
checkpoint root, so they survive the loss of any executor.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={int(batch_id)}")


class KeyedTable:
    """A keyed result table holding absolute values, upserted once per batch.

    ``upsert`` writes the rows of one batch (the keys that changed, with their
    absolute values).  ``read`` keeps, per key, the row of the latest batch.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType):
        self.path = path
        self.keys = list(keys)
        self.schema = schema

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(_batch_path(self.path, batch_id))

    def written_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch; none if there was no such batch."""
        path = _batch_path(self.path, batch_id)
        return spark.read.schema(self.schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], self.schema)

    def log(self, spark: SparkSession) -> DataFrame:
        """Every written row with its ``batch_id``."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], T.StructType(self.schema.fields + [
                T.StructField("batch_id", T.LongType())]))
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return spark.read.schema(full).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = self.log(spark).groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class AppendTable:
    """An append-only table (rejects, typed rows) written once per batch."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(_batch_path(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return spark.read.schema(full).parquet(self.path).select(*self.schema.fieldNames())


HASH_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()), T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType())])


class KeyValueHashes(KeyedTable):
    """Counter hashes (hash name, field, text value) holding absolute values.

    This is the file-backed form of a key-value store's hashes: each batch
    sets fields to absolute totals, so replaying a batch changes nothing.
    """

    def __init__(self, path: str):
        super().__init__(path, ["hash", "field"], HASH_SCHEMA)


class DeltaMergeTable:
    """A keyed table built from per-batch deltas, merged once per batch number.

    ``merge`` stages a batch's aggregated deltas under its batch number; a
    batch number already committed is skipped, so a batch delivered twice
    changes nothing.  ``merge_deliveries`` applies a whole delivery sequence
    in one job with the same rule: the first delivery of a batch number wins,
    and batches merged by earlier calls stay as they are.
    ``read`` adds up the deltas per key.

    A sequence may hold very many small batches, so their rows lie together
    with their batch number, not in a folder for each.
    """

    def __init__(self, path: str, keys: Sequence[str], sums: Sequence[str]):
        self.batches = os.path.join(path, "batches")
        self.deliveries = os.path.join(path, "deliveries")
        self.keys = list(keys)
        self.sums = list(sums)

    def merge(self, spark: SparkSession, deltas: DataFrame, batch_id: int) -> bool:
        target = _batch_path(self.batches, batch_id)
        if path_exists(spark, os.path.join(target, "_SUCCESS")):
            return False
        if path_exists(spark, self.deliveries) and not spark.read.parquet(self.deliveries).where(F.col("batch_id") == batch_id).isEmpty():
            return False
        deltas.select(*self.keys, *self.sums).write.mode("overwrite").parquet(target)
        return True

    def merge_deliveries(self, deliveries: DataFrame, batch_col: str = "batch_no",
                         seq_col: str = "delivery_seq") -> None:
        """``deliveries`` holds aggregated delta rows tagged with batch number and delivery order."""
        # A batch number is taken from its first delivery only.
        by_batch = deliveries.groupBy(batch_col).agg(F.min(seq_col).alias("_first_seq"))
        kept = deliveries.join(by_batch, batch_col).where(F.col(seq_col) == F.col("_first_seq"))
        new = kept.select(*self.keys, *self.sums, F.col(batch_col).cast("long").alias("batch_id"))
        merged = self._log(new.sparkSession)
        if merged is not None:
            new = new.join(merged.select("batch_id").distinct(), "batch_id", "left_anti").select(*new.columns)
        new.write.mode("append").parquet(self.deliveries)

    def _log(self, spark: SparkSession) -> DataFrame | None:
        """Every merged row with its ``batch_id``; None before the first merge."""
        columns = [*self.keys, *self.sums, F.col("batch_id").cast("long").alias("batch_id")]
        parts = [spark.read.parquet(path).select(*columns) for path in (self.batches, self.deliveries) if path_exists(spark, path)]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def read(self, spark: SparkSession) -> DataFrame:
        log = self._log(spark)
        return log.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])
