"""Reading a consumer group's topics again from an earlier moment, without counting anything twice.

Hourly amounts are kept for each block of offsets as absolute values.  A
replay counts whole blocks anew, so it takes the place of whatever they held
before, right or wrong, and repeating it after a crash changes nothing.  The new positions are
saved last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.operators import events as ev
from chargeflow.plans.common import materialize, money
from chargeflow.plans.inputs import Inputs
from chargeflow.session import run_folder
from chargeflow.sources.ledger import typed_entries
from chargeflow.streaming.catch_up import GroupStore
from chargeflow.streaming.sinks import KeyedTable

BLOCK_OFFSETS = 10_000
PARTITION = ["topic", "partition"]
HOUR_AMOUNTS = T.ArrayType(T.StructType([T.StructField("hour", T.StringType()), T.StructField("amount", T.DecimalType(38, 2))]))
BLOCK_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("block", T.LongType()), T.StructField("hours", HOUR_AMOUNTS)])


class BlockStore(GroupStore):
    """The read positions of consumer groups, and the hourly amounts of each block of offsets up to them."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.blocks = KeyedTable(os.path.join(path, "block_amounts"), ["group_id", *PARTITION, "block"], BLOCK_SCHEMA)

    def put_blocks(self, found: DataFrame, group_id: str) -> None:
        """Store the blocks of ``found`` (topic, partition, block, hour, amount), in place of what they held."""
        by_hour = found.groupBy(*PARTITION, "block", "hour").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
        # A block without any amount is stored too; a null is not collected.
        hours = F.collect_list(F.when(F.col("hour").isNotNull(), F.struct("hour", "amount")))
        blocks = by_hour.groupBy(*PARTITION, "block").agg(hours.alias("hours")).withColumn("group_id", F.lit(group_id))
        last = self.blocks.log(found.sparkSession).agg(F.max("batch_id")).first()[0]
        self.blocks.upsert(blocks, 0 if last is None else last + 1)

    def hour_amounts(self, spark: SparkSession) -> DataFrame:
        """The amount of all notifications counted by group and start hour."""
        rows = self.blocks.read(spark).select("group_id", F.inline("hours"))
        return rows.groupBy("group_id", "hour").agg(money(F.sum("amount")).alias("total_amount"))


def _counted(messages: DataFrame, entries: DataFrame) -> DataFrame:
    """Messages and amounts of each entry by block and hour, from the block of its from_offset up to its end.

    ``wanted`` tells the messages from from_offset on; ``widest`` is one entry for each partition.
    """
    first = F.floor(F.col("from_offset") / BLOCK_OFFSETS) * BLOCK_OFFSETS
    widest = Window.partitionBy(*PARTITION).orderBy("from_offset", "field")
    entries = entries.withColumn("widest", F.row_number().over(widest) == 1)
    # There are as many entries as partitions; without the hint all messages of a partition would go to one task.
    read = messages.join(F.broadcast(entries), PARTITION).where(
        (F.col("offset") >= first) & (F.col("end").isNull() | (F.col("offset") < F.col("end"))))
    events = ev.recharge_events(ev.decode_recharge(read, ["field", "from_offset", "widest"]))
    valid = (F.col("kind") == "notification") & F.col("reason").isNull()
    rows = ev.distinct_messages(events.select(
        "field", "widest", *ev.MESSAGE_KEY, (F.col("offset") >= F.col("from_offset")).alias("wanted"),
        F.when(valid, F.substring("requestId", 1, 10)).alias("hour"), F.when(valid, F.col("amount")).alias("amount")))
    return materialize(rows.groupBy("field", "widest", "wanted", *PARTITION, F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block"), "hour")
                       .agg(F.count(F.lit(1)).alias("messages"), F.sum("amount").alias("amount"), F.max("offset").alias("last")))


def count_saved(messages: DataFrame, store: BlockStore, group_id: str) -> None:
    """Count everything below the group's saved positions, for a store that has no amounts yet."""
    saved = typed_entries(store.ledger.read(messages.sparkSession)).where(F.col("group_id") == group_id)
    ends = saved.groupBy(*PARTITION).agg(F.max("next_offset").alias("end"), F.min("field").alias("field"))
    store.put_blocks(_counted(messages, ends.withColumn("from_offset", F.lit(0).cast("long"))), group_id)


def replay_from(messages: DataFrame, store: BlockStore, group_id: str, from_time: str) -> DataFrame:
    """Process again what the group's topics hold since ``from_time`` (UTC), and all that it has not read yet.

    Each partition is read from its first message of that time or later, or
    from the saved position if that is smaller.  Returns one row for each
    usable entry of the group, with the messages read and the amount of the
    valid notifications among them.
    """
    saved = typed_entries(store.ledger.read(messages.sparkSession)).where(F.col("group_id") == group_id)
    since = (messages.where(F.col("timestamp") >= F.lit(from_time).cast("timestamp"))
             .groupBy(*PARTITION).agg(F.min("offset").alias("first")))
    entries = materialize(saved.join(since, PARTITION, "left").select(
        "field", *PARTITION, "next_offset", F.least("first", "next_offset").alias("from_offset")))
    found = _counted(messages, entries.drop("next_offset").withColumn("end", F.lit(None).cast("long")))
    store.put_blocks(found.where("widest"), group_id)

    own = found.where("wanted").groupBy("field").agg(
        F.sum("messages").alias("messages"), F.sum("amount").alias("amount"), (F.max("last") + 1).alias("after"))
    rows = materialize(entries.join(own, "field", "left").select(
        F.lit(group_id).alias("group_id"), "field", "from_offset", F.coalesce("after", "next_offset").alias("next_offset"),
        F.coalesce("messages", F.lit(0)).alias("message_count"), F.coalesce(money("amount"), F.lit(0.0)).alias("total_amount")))
    store.save_positions(rows.select("group_id", "field", F.col("next_offset").cast("string").alias("value")))
    return rows


def replay_from_time_job(spark: SparkSession, data_dir: str, group_id: str = "group01",
                         from_time: str = "2026-03-01 00:00:00", path: str | None = None) -> DataFrame:
    """Rewind ``group_id`` to ``from_time`` after a faulty release and process the recharge topic since then again.

    ``path`` is the group's store; a new store begins with the landed ledger and the amounts up to it.
    """
    inp = Inputs(spark, data_dir)
    store = BlockStore(path or run_folder(spark, "rewind"))
    store.import_ledger(inp.offset_ledger)
    if store.blocks.log(spark).where(F.col("group_id") == group_id).isEmpty():
        count_saved(inp.recharge_msgs, store, group_id)
    return replay_from(inp.recharge_msgs, store, group_id, from_time)
