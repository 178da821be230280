"""One run of the notification job from a consumer group's saved positions.

Hourly amounts and read positions lie in two stores that no transaction spans.
Amounts are stored first, under the positions that the run started
from.  If the run is stopped before it saves its new positions, the next run starts
from the same ones and replaces those amounts, so none is lost or counted twice.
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
from chargeflow.streaming.sinks import KeyedTable

LEDGER_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("group_id", "field", "value")])
AMOUNT_SCHEMA = "group_id string, hour string, total_amount decimal(38,2)"


class GroupStore:
    """The read positions of consumer groups and the hourly amounts that each has counted up to them."""

    def __init__(self, path: str) -> None:
        self.ledger = KeyedTable(os.path.join(path, "ledger"), ["group_id", "field"], LEDGER_SCHEMA)
        self.amounts_path = os.path.join(path, "hour_amounts")

    def import_ledger(self, entries: DataFrame) -> None:
        """Take over saved positions, unless this store has its own already."""
        if self.ledger.log(entries.sparkSession).isEmpty():
            self.ledger.upsert(entries, 0)

    def put_amounts(self, amounts: DataFrame, start: str) -> None:
        """Store the amounts of the run that began at ``start``, in place of any that an unfinished one left."""
        amounts.write.mode("overwrite").parquet(os.path.join(self.amounts_path, f"start={start}"))

    def save_positions(self, entries: DataFrame) -> None:
        """Save new positions; a reader sees all of them or none."""
        last = self.ledger.log(entries.sparkSession).agg(F.max("batch_id")).first()[0]
        self.ledger.upsert(entries, last + 1)

    def hour_amounts(self, spark: SparkSession) -> DataFrame:
        """The amount of all notifications read so far by group and start hour."""
        parts = spark.read.schema(AMOUNT_SCHEMA).parquet(self.amounts_path)
        return parts.groupBy("group_id", "hour").agg(money(F.sum("total_amount")).alias("total_amount"))


def positions_of(messages: DataFrame, ledger: DataFrame, group_id: str) -> DataFrame:
    """Where the group goes on reading: (field, topic, partition, next_offset).

    A group without any usable entry reads every partition from its start.
    """
    saved = typed_entries(ledger).where(F.col("group_id") == group_id).drop("group_id")
    if not saved.isEmpty():
        return saved
    partitions = messages.select("topic", "partition").distinct()
    return partitions.select(F.concat_ws("-", "topic", F.col("partition").cast("string")).alias("field"), "topic",
                             "partition", F.lit(0).cast("long").alias("next_offset"))


def catch_up(messages: DataFrame, store: GroupStore, group_id: str) -> DataFrame:
    """Count what the group has not read yet, then save its new positions.

    Returns every entry of the ledger after the run, with the messages that
    this run read for it and the amount of the valid notifications among them.
    """
    spark = messages.sparkSession
    before = store.ledger.read(spark)
    positions = materialize(positions_of(messages, before, group_id))
    # Several entries may name one partition; the one that reads most of it counts for the amounts by hour.
    widest = Window.partitionBy("topic", "partition").orderBy("next_offset", "field")
    entries = positions.withColumn("counts", F.row_number().over(widest) == 1)
    # There is one position for each partition; without the hint all messages of a partition would go to one task.
    unread = messages.join(F.broadcast(entries), ["topic", "partition"]).where(F.col("offset") >= F.col("next_offset"))
    events = ev.recharge_events(ev.decode_recharge(unread, ["field", "counts"]))
    valid = (F.col("kind") == "notification") & F.col("reason").isNull()
    read = ev.distinct_messages(events.select(
        "field", "counts", *ev.MESSAGE_KEY, F.when(valid, F.substring("requestId", 1, 10)).alias("hour"),
        F.when(valid, F.col("amount")).alias("amount")))
    found = materialize(read.groupBy("field", "counts", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("amount").alias("amount"), F.max("offset").alias("last")))

    # There is one position for each partition of the group's topics.
    start = positions.agg(F.sha2(F.to_json(F.struct(F.lit(group_id), F.sort_array(F.collect_list(
        F.struct("field", "next_offset"))))), 256)).first()[0]
    by_hour = found.where("counts and hour is not null").groupBy("hour").agg(F.sum("amount").alias("total_amount"))
    store.put_amounts(by_hour.select(F.lit(group_id).alias("group_id"), "hour",
                                     F.col("total_amount").cast("decimal(38,2)")), start)
    counts = found.groupBy("field").agg(
        F.sum("messages").alias("message_count"), money(F.sum("amount")).alias("total_amount"),
        (F.max("last") + 1).cast("string").alias("value"))
    if not found.isEmpty():
        store.save_positions(counts.select(F.lit(group_id).alias("group_id"), "field", "value"))

    own = counts.select(F.lit(group_id).alias("group_id"), "field", "message_count", "total_amount")
    return store.ledger.read(spark).join(own, ["group_id", "field"], "left").select(
        "group_id", "field", "value", F.coalesce("message_count", F.lit(0)).alias("message_count"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"))


def ledger_catch_up_job(spark: SparkSession, data_dir: str, group_id: str = "group01",
                        path: str | None = None) -> DataFrame:
    """Process what ``group_id`` has not read of the recharge topic and save its new positions.

    ``path`` is the group store of earlier runs; a new store begins with the landed ledger.
    """
    inp = Inputs(spark, data_dir)
    store = GroupStore(path or run_folder(spark, "catch-up"))
    store.import_ledger(inp.offset_ledger)
    return catch_up(inp.recharge_msgs, store, group_id)
