"""Reading the text tables and splitting them for work in Python."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.plans.common import materialize, stored

T = TypeVar("T")
ArrowWork = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Wanted ids are marked in so many bits each, and in so many (16 MB) at most.
BITS_PER_ID, MOST_BITS = 32, 2 ** 27
# So many of these bits are in a row.
BLOCK = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in the one column of ``dropped``.

    The ids of a partition are held as a hash table, so the texts are never sorted.
    """
    ids = dropped.toDF("_dropped_id").distinct().hint("shuffle_hash")
    return docs.join(ids, docs["doc_id"] == ids["_dropped_id"], "left_anti")


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in the one column of ``wanted``; their texts stay where they are read.

    Each wanted id sets a bit chosen by its hash, and the bits are sent to all
    tasks.  Other ids that share such a bit are found by a join of ids alone.
    They are few, so Spark sends them to all tasks too; only if the bits are
    too few for the ids will it move the texts that are left.
    """
    wanted = wanted.toDF("_id").select(F.col("_id").cast("long"))
    bits = min(MOST_BITS, BITS_PER_ID * max(1, wanted.count()))

    def bit(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(bits))

    # Spark makes bitmaps of 32 blocks; a row for each block spares every document a copy of the whole bitmap.
    bitmaps = wanted.groupBy(F.floor(bit("_id") / (32 * BLOCK)).alias("_bitmap")).agg(
        F.bitmap_construct_agg(bit("_id") % (32 * BLOCK)).alias("_bits"))
    marks = materialize(bitmaps.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(31)))).select(
        (32 * F.col("_bitmap") + F.col("_i")).alias("_block"),
        F.substring("_bits", F.col("_i") * (BLOCK // 8) + 1, F.lit(BLOCK // 8)).alias("_bits")))
    byte = F.substring("_bits", F.floor(bit("doc_id") % BLOCK / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit("doc_id") % 8).cast("int")) == 1

    def marked(rows: DataFrame) -> DataFrame:
        here = (F.floor(bit("doc_id") / BLOCK) == F.col("_block")) & is_set
        return rows.where("doc_id is not null").join(F.broadcast(marks), here, "left_semi")

    ids = marked(docs.select(F.col("doc_id").cast("long")))
    # Read back from a table, their size is known when Spark plans the join.
    others = stored(ids.join(wanted, F.col("doc_id") == F.col("_id"), "left_anti").toDF("_other"), "other-ids")
    return marked(docs).join(others, F.col("doc_id").cast("long") == F.col("_other"), "left_anti")


def groups_of_texts(texts: Iterable[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters, at least one text each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def releasing(work: ArrowWork) -> ArrowWork:
    """``work`` for ``mapInArrow``, followed by giving back the memory of the batches that it read.

    Otherwise an idle Python worker keeps that memory while its executor does other work.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


_KEPT: dict[Hashable, object] = {}


def kept_in_worker(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` returned for ``key``, kept in this Python worker from task to task.

    A worker keeps one thing only, so a job's tables do not stay in memory while the next job runs.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]
