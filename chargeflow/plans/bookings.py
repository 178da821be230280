"""Daily bookings of settled amounts: each run adds what has changed, and nothing booked is altered."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.operators import events as ev
from chargeflow.operators.enrich import attach_province
from chargeflow.plans.inputs import Inputs
from chargeflow.session import run_folder

BOOKING_SCHEMA = "booked_on date, province string, day string, order_change long, amount_change decimal(38,2)"
BEFORE_ALL = dt.date(1900, 1, 1)  # earlier than any message


class BookingTable:
    """Bookings in one folder per run, named for the last day that the run booked.

    A run counts once its folder is complete.  What a stopped run left is never
    read, and the next run books those days again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def runs(self) -> list[str]:
        """The folders of all complete runs, oldest first."""
        marks = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "until=*", "_SUCCESS"))
        files = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(file.getPath().getParent().toString() for file in files or [])

    def booked_until(self) -> dt.date:
        """The last day that has been booked."""
        runs = self.runs()
        return dt.date.fromisoformat(runs[-1].rpartition("=")[2]) if runs else BEFORE_ALL

    def append(self, bookings: DataFrame, until: dt.date) -> None:
        bookings.write.mode("overwrite").parquet(os.path.join(self.path, f"until={until}"))

    def read(self) -> DataFrame:
        runs = self.runs()
        return self.spark.read.schema(BOOKING_SCHEMA).parquet(*runs) if runs else self.spark.createDataFrame([], BOOKING_SCHEMA)


def settlement_changes(notifications: DataFrame, provinces: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    """What each day of arrival later than ``after``, up to ``until``, changes in the amounts to settle.

    An order's last notification so far decides whether and with what amount it
    is settled.  ``notifications`` may hold copies.  All that arrived up to
    ``after`` is reduced to one row per order, and later days to one row each.
    """
    arrived = F.to_date("timestamp")
    latest = (notifications.where(arrived <= F.lit(until))
              .groupBy("request_id", F.greatest(arrived, F.lit(after)).alias("booked_on"))
              .agg(F.max(F.struct("timestamp", "partition", "offset", "success", "amount", "province_code")).alias("now")))
    before = F.lag("now").over(Window.partitionBy("request_id").orderBy("booked_on"))
    sides = latest.withColumn("before", before).where(F.col("booked_on") > F.lit(after)).select(
        "booked_on", F.substring("request_id", 1, 8).alias("day"),
        F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("order")),
                          F.struct(F.lit(-1).alias("sign"), F.col("before").alias("order")))).alias("side"))
    by_code = sides.where("side.order.success").groupBy("booked_on", "day", F.col("side.order.province_code")).agg(
        F.sum("side.sign").alias("orders"), F.sum(F.col("side.sign") * F.col("side.order.amount")).alias("amount"))
    changes = attach_province(by_code, provinces).groupBy("booked_on", "province", "day").agg(
        F.sum("orders").alias("order_change"), F.sum("amount").cast("decimal(38,2)").alias("amount_change"))
    return changes.where("order_change != 0 or amount_change != 0")


def book_settlement(notifications: DataFrame, provinces: DataFrame, table: BookingTable, until: dt.date) -> None:
    """Book every day up to ``until`` that has not been booked yet; messages of those days must all have arrived.

    Orders are booked under the province names of the given list.
    """
    after = table.booked_until()
    if until > after:
        table.append(settlement_changes(notifications, provinces, after, until), until)


def settlement_booking_job(spark: SparkSession, data_dir: str, until: dt.date | None = None,
                           path: str | None = None) -> DataFrame:
    """All bookings after a run that books up to ``until``, by default the last day of the topic.

    ``path`` is the booking table of earlier runs; without it the run starts a new one.
    """
    inp = Inputs(spark, data_dir)
    notifications = ev.valid_notifications(inp.recharge_events())
    until = until or inp.recharge_msgs.agg(F.to_date(F.max("timestamp"))).first()[0]
    table = BookingTable(spark, path or run_folder(spark, "bookings"))
    if until:
        book_settlement(notifications, inp.provinces, table, until)
    return table.read().withColumn("amount_change", F.col("amount_change").cast("double"))
