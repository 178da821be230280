"""Live job: recharge requests that have had no result notification in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import events as ev
from chargeflow.operators.enrich import attach_province
from chargeflow.plans.common import materialize
from chargeflow.plans.inputs import Inputs
from chargeflow.session import BASE_CONF
from chargeflow.streaming.jobs import StreamRun, await_all, new_run, recharge_stream, start_batches
from chargeflow.streaming.sinks import KeyedTable

WAIT_MINUTES = 15
# What is known of every requestId is kept on disk, however many there are, not in memory as by default.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

REQUEST_COLUMNS = ["request_id", "requested_at", "amount", "province"]


def known_requests(source: DataFrame, provinces: DataFrame) -> DataFrame:
    """A stream of what is known of each requestId, whenever a message about it is read.

    Only the first request and the first notification of an id matter,
    whatever order they are read in, and copies change nothing.  Messages that
    are neither have a null id; they only move the clock, ``newest``.
    """
    events = ev.recharge_events(ev.decode_recharge(source))
    valid = F.col("kind").isin("request", "notification") & F.col("reason").isNull()
    rows = attach_province(events.select(
        F.when(valid, F.col("kind")).alias("kind"), F.when(valid, F.col("requestId")).alias("request_id"),
        "timestamp", "partition", "offset", "amount", F.col("provinceCode").alias("province_code")), provinces)
    request = F.struct("timestamp", "partition", "offset", "amount", "province")
    known = rows.groupBy("request_id").agg(
        F.min(F.when(F.col("kind") == "request", request)).alias("first"),
        F.min(F.when(F.col("kind") == "notification", F.col("timestamp"))).alias("notified_at"),
        F.max("timestamp").alias("newest"))
    return known.select("request_id", F.col("first.timestamp").alias("requested_at"), F.col("first.amount").alias("amount"),
                        F.col("first.province").alias("province"), "notified_at", "newest")


class RequestAlerts:
    """The alert table, and the requests whose wait is not over yet.

    Each batch writes all requests that are still waiting after it, so the next
    one reads no more than those.  An alert that turns out wrong, because an
    earlier message was read later, is taken back (``unanswered`` false).
    """

    def __init__(self, run: StreamRun, known: DataFrame, wait_minutes: int) -> None:
        requests = known.select(*REQUEST_COLUMNS)
        self.alerts = KeyedTable(run.sink("alerts"), ["request_id"], requests.withColumn("unanswered", F.lit(True)).schema)
        self.waiting = KeyedTable(run.sink("waiting"), ["request_id"], requests.schema)
        self.clock = KeyedTable(run.sink("clock"), [], known.select("newest").schema)
        self.ends = F.timestamp_add("MINUTE", F.lit(wait_minutes), "requested_at")

    def update(self, known: DataFrame, batch_id: int) -> None:
        """Write the alerts that are due after a batch, and those to be taken back."""
        spark, known = known.sparkSession, materialize(known)
        before = self.clock.written_by(spark, batch_id - 1)
        clock = before.unionByName(known.select("newest")).agg(F.max("newest").alias("newest"))
        self.clock.upsert(clock, batch_id)
        # The clock is one row.
        timed = known.where("requested_at is not null").crossJoin(F.broadcast(before.agg(F.max("newest").alias("_before"))))
        answered = F.coalesce(F.col("notified_at") <= self.ends, F.lit(False))
        # Only a request whose wait was over before this batch can have an alert.
        wrong = timed.where(answered & (self.ends <= F.col("_before"))).select(*REQUEST_COLUMNS, F.lit(False).alias("unanswered"))
        others = self.waiting.written_by(spark, batch_id - 1).join(known.select("request_id"), "request_id", "left_anti")
        pending = timed.where(~answered).select(*REQUEST_COLUMNS).unionByName(others)
        now = self.clock.written_by(spark, batch_id).select(F.col("newest").alias("_now"))
        pending = pending.crossJoin(F.broadcast(now)).withColumn("unanswered", self.ends <= F.col("_now"))
        self.alerts.upsert(pending.where("unanswered").drop("_now").unionByName(wrong), batch_id)
        self.waiting.upsert(pending.where("not unanswered"), batch_id)


def unanswered_requests_job(spark: SparkSession, data_dir: str, wait_minutes: int = WAIT_MINUTES,
                            run: StreamRun | None = None, source: DataFrame | None = None) -> DataFrame:
    """Requests without any result notification ``wait_minutes`` after they arrived, from the alert table.

    A request is answered by a notification that arrived before its wait was
    over, however early.  Requests that share an id are one, the first to
    arrive.  Those whose wait is not over at the newest message are still open.
    """
    run = run or new_run(spark, "unanswered")
    known = known_requests(source or recharge_stream(spark, data_dir), Inputs(spark, data_dir).provinces)
    table = RequestAlerts(run, known, wait_minutes)
    start_batches(known, run, "alerts", table.update, "update", {STATE_STORE: BASE_CONF[STATE_STORE]})
    await_all(run)
    return table.alerts.read(spark).where("unanswered").drop("unanswered")
