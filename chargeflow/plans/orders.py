"""Recharge orders: what belongs to one requestId, brought together by one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import events as ev
from chargeflow.operators.enrich import attach_province
from chargeflow.plans.common import money
from chargeflow.plans.inputs import Inputs


def recharge_orders(recharges: DataFrame) -> DataFrame:
    """One row per request_id of valid requests and notifications, each message given once.

    The first request and the last notification, in the order of arrival,
    stand for the order.  Counts include resent messages.
    """
    is_request = F.col("kind") == "request"
    details = F.struct("timestamp", "partition", "offset", "amount", "province_code", "result_code", "success", "duration_ms")
    g = recharges.groupBy("request_id").agg(
        F.min(F.when(is_request, details)).alias("request"), F.max(F.when(~is_request, details)).alias("result"),
        F.count_if(is_request).alias("request_count"), F.count_if(~is_request).alias("notification_count"))
    status = (F.when(F.col("result").isNull(), "pending").when(F.col("result.success"), "succeeded").otherwise("failed"))
    code = F.when(F.col("result").isNull(), F.col("request.province_code")).otherwise(F.col("result.province_code"))
    return g.select(
        "request_id", status.alias("status"), F.col("request.timestamp").alias("requested_at"),
        F.col("request.amount").alias("requested_amount"), F.col("result.timestamp").alias("notified_at"),
        F.col("result.amount").alias("notified_amount"), F.col("result.result_code").alias("result_code"),
        F.col("result.duration_ms").alias("duration_ms"), code.alias("province_code"), "request_count", "notification_count")


def recharge_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recharge order with its status, amounts, processing time and province."""
    inp = Inputs(spark, data_dir)
    orders = attach_province(recharge_orders(inp.recharges(with_province=False)), inp.provinces)
    return orders.select("request_id", "status", "requested_at", "requested_amount", "notified_at", "notified_amount",
                         "result_code", "duration_ms", "province", "request_count", "notification_count")


def settled_orders(topic_events: DataFrame, archived_events: DataFrame) -> DataFrame:
    """Amount and province of each successfully recharged order, from its first notification.

    Messages of the topic come before archived lines.  The smallest place
    wins, so copies, resent messages and lines archived from the topic change
    nothing and need not be removed or joined.
    """
    def success(events: DataFrame, source: int, place: list[F.Column]) -> DataFrame:
        ids = [c for c in (*ev.MESSAGE_KEY, "timestamp", *ev.FILE_KEY) if c in events.columns]
        n = ev.valid_notifications(events, ids).where("success")
        return n.select("request_id", F.struct(F.lit(source).alias("source"), *place, "amount", "province_code").alias("first"))

    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("long")
    topic = success(topic_events, 0, [F.col("timestamp"), F.col("partition"), F.col("offset"), no_text.alias("file_name"),
                                      no_number.alias("line_no")])
    archive = success(archived_events, 1, [F.lit(None).cast("timestamp").alias("timestamp"),
                                           F.lit(None).cast("int").alias("partition"), no_number.alias("offset"),
                                           F.col("file_name"), F.col("line_no")])
    orders = topic.unionByName(archive).groupBy("request_id").agg(F.min("first").alias("first"))
    return orders.select("request_id", "first.amount", "first.province_code")


def daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount to settle per province and start day, over the topic and the archived logs together."""
    inp = Inputs(spark, data_dir)
    orders = attach_province(settled_orders(inp.recharge_events(), inp.log_events()), inp.provinces)
    return orders.groupBy("province", F.substring("request_id", 1, 8).alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"), money(F.sum("amount")).alias("total_amount"))
