"""Typed tables of notifications, requests and payments that grow as messages land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators.enrich import attach_province
from chargeflow.operators.seen_offsets import offset_bitmaps, unseen
from chargeflow.plans.common import materialize, money
from chargeflow.plans.inputs import Inputs
from chargeflow.session import run_folder
from chargeflow.streaming.jobs import REJECT_SCHEMA, payment_event_rows, recharge_event_rows
from chargeflow.streaming.sinks import path_exists

NOTIFICATIONS, REQUESTS, PAYMENTS, REJECTS, SEEN = "notifications", "requests", "payments", "rejects", "seen_offsets"
_IDS = ["topic", "partition", "offset", "timestamp"]
COLUMNS = {
    NOTIFICATIONS: [*_IDS, "amount", "result_code", "success", "start_ts", "end_ts", "duration_ms", "request_id", "hour",
                    "province_code"],
    REQUESTS: [*_IDS, "amount", "result_code", "success", "request_id", "minute", "hour", "province_code"],
    PAYMENTS: [*_IDS, "openid", "phone", "amount", "day", "month", "lat", "log"],
    REJECTS: REJECT_SCHEMA.fieldNames(),
}


class EventStore:
    """Every usable message once, as typed rows, and every other one with the reason it was rejected.

    Messages are added in numbered batches.  The offsets of a batch are stored
    last and make it count: a run that stops before leaves a batch that nobody
    reads and that the next run replaces.  Which messages are new is
    looked up in bitmaps of offsets, so stored rows are not read for it.
    Provinces are looked up on reading, in the province list as it is then.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def _table(self, name: str) -> str:
        return os.path.join(self.path, name)

    def last_batch(self) -> int:
        """The number of the last complete batch, 0 for an empty store."""
        if not path_exists(self.spark, self._table(SEEN)):
            return 0
        return self.spark.read.parquet(self._table(SEEN)).agg(F.max("batch_id")).first()[0] or 0

    def read(self, name: str) -> DataFrame:
        """The rows of a table as of the last complete batch."""
        return self.spark.read.parquet(self._table(name)).where(F.col("batch_id") <= self.last_batch()).drop("batch_id")

    def notifications(self, provinces: DataFrame) -> DataFrame:
        """Valid notifications with the current names of their provinces."""
        return attach_province(self.read(NOTIFICATIONS), provinces)

    def requests(self, provinces: DataFrame) -> DataFrame:
        """Valid requests with the current names of their provinces."""
        return attach_province(self.read(REQUESTS), provinces)

    def add(self, recharge_msgs: DataFrame, payment_msgs: DataFrame) -> int:
        """Store what is new among the messages of both topics; returns the number of new messages."""
        last = self.last_batch()
        if last:
            seen = materialize(self.read(SEEN))
            recharge_msgs, payment_msgs = unseen(recharge_msgs, seen), unseen(payment_msgs, seen)
        recharges = materialize(recharge_event_rows(recharge_msgs))
        payments = materialize(payment_event_rows(payment_msgs))
        keys = recharges.select(*_IDS).unionByName(payments.select(*_IDS))
        count = keys.count()
        if count:
            usable = F.col("reason").isNull()
            rejects = recharges.where(~usable).select(*COLUMNS[REJECTS]).unionByName(
                payments.where(~usable).select(*COLUMNS[REJECTS]))
            for name, rows in {NOTIFICATIONS: recharges.where(usable & (F.col("kind") == "notification")),
                               REQUESTS: recharges.where(usable & (F.col("kind") == "request")),
                               PAYMENTS: payments.where(usable), REJECTS: rejects, SEEN: offset_bitmaps(keys)}.items():
                rows.select(*COLUMNS.get(name, rows.columns)).write.mode("overwrite").parquet(
                    os.path.join(self._table(name), f"batch_id={last + 1}"))
        return count


def typed_event_store_job(spark: SparkSession, data_dir: str, split_at: str = "2026-04-01 00:00:00") -> DataFrame:
    """Stored events and their amounts by type and day, after two runs of the landing job.

    The first run finds the messages that had arrived before ``split_at``, the
    second one the whole tables, of which it adds what is new.
    """
    inp = Inputs(spark, data_dir)
    store = EventStore(spark, run_folder(spark, "event-store"))
    early = F.col("timestamp") < F.to_timestamp(F.lit(split_at))
    store.add(inp.recharge_msgs.where(early), inp.payment_msgs.where(early))
    store.add(inp.recharge_msgs, inp.payment_msgs)
    return stored_events_by_day(store)


def stored_events_by_day(store: EventStore) -> DataFrame:
    """Events and amounts of each type and day."""
    def typed(kind: str, rows: DataFrame, day: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("event_type"), F.expr(day).alias("day"), "amount")

    start_day = "substring(request_id, 1, 8)"
    events = typed("notification", store.read(NOTIFICATIONS), start_day).unionByName(
        typed("request", store.read(REQUESTS), start_day)).unionByName(typed("payment", store.read(PAYMENTS), "day"))
    return events.groupBy("event_type", "day").agg(F.count(F.lit(1)).alias("event_count"),
                                                   money(F.sum("amount")).alias("total_amount"))
