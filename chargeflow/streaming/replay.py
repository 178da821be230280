"""Delivery replays against the replay-safe sinks, and the key-value hash export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.values import first_chars, is_success, money_text
from chargeflow.operators import events as ev
from chargeflow.operators.enrich import attach_province
from chargeflow.plans.common import materialize
from chargeflow.plans.inputs import Inputs
from chargeflow.plans.operations import _global_rank
from chargeflow.session import run_folder
from chargeflow.streaming import jobs
from chargeflow.streaming.sinks import DeltaMergeTable, KeyValueHashes


def delivery_batches(msgs: DataFrame, batch_size: int) -> DataFrame:
    """Distinct messages numbered in (timestamp, partition, offset) order and cut into batches.

    The global order is computed per minute of arrival: minute counts get a
    prefix sum, rows are numbered inside their minute only.
    """
    distinct = materialize(ev.distinct_messages(msgs))
    ranked = _global_rank(distinct, [], ["timestamp", "partition", "offset"],
                          F.date_trunc("minute", "timestamp"))
    return ranked.withColumn("batch_no", F.floor(F.col("_rank") / batch_size).cast("bigint")).drop("_rank")


def upsert_sink_replay(spark: SparkSession, data_dir: str, batch_size: int = 1000,
                       repeat_every: int = 5) -> DataFrame:
    """Province-minute request totals after deliveries where every ``repeat_every``-th
    batch (0, 5, 10, ...) arrives twice; the merge ignores batch numbers seen before."""
    inp = Inputs(spark, data_dir)
    events = inp.recharge_events()
    valid = (F.col("kind") == "request") & F.col("reason").isNull()
    # Every message counts for the batches, but only the typed columns of requests travel with them.
    rows = events.select(*ev.MESSAGE_KEY, "timestamp", *[F.when(valid, column).alias(name) for name, column in {
        "minute": first_chars(F.col("requestId"), 12), "amount": F.col("amount"),
        "success": is_success(F.col("bussinessRst")), "province_code": F.col("provinceCode")}.items()])
    requests = attach_province(delivery_batches(rows, batch_size).where("minute is not null"), inp.provinces)
    deltas = materialize(requests.groupBy("batch_no", "province", "minute").agg(
        F.sum("amount").alias("total_amount"), F.count_if("success").alias("success_count")))
    first = deltas.withColumn("delivery_seq", F.col("batch_no") * 2)
    again = deltas.where(F.col("batch_no") % repeat_every == 0).withColumn(
        "delivery_seq", F.col("batch_no") * 2 + 1)
    table = DeltaMergeTable(run_folder(spark, "upsert-replay"), ["province", "minute"],
                            ["total_amount", "success_count"])
    table.merge_deliveries(first.unionByName(again))
    out = table.read(spark)
    return out.select("province", "minute", F.col("total_amount").cast("double").alias("total_amount"),
                      F.col("success_count").cast("bigint").alias("success_count"))


def kv_hash_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents of the counter hashes: overview, running totals, day and month-phone totals.

    The overview and the running totals share one decode and one
    deduplicating shuffle of notifications; the day and month-phone totals
    share one (day, month, phone) aggregate.  The hash rows are written to the
    key-value sink twice under the same batch number, showing that a repeated
    write leaves every field unchanged.
    """
    inp = Inputs(spark, data_dir)
    valid = F.col("reason").isNull()
    notes = inp.recharge_events().where(
        F.col("parse_ok") & (F.col("kind") == "notification") & F.col("amount").isNotNull())
    notes = ev.with_duration(notes.select(*ev.notification_columns(["topic", "partition", "offset"]),
                                          valid.alias("valid")))
    notes = ev.distinct_messages(notes.select("topic", "partition", "offset", "amount", "success",
                                              "duration_ms", "valid"))
    both = notes.agg(
        F.count_if("valid").alias("ov_count"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("amount"))), F.lit(0)).alias("ov_amount"),
        F.count_if(F.col("valid") & F.col("success")).alias("ov_success"),
        (F.coalesce(F.sum(F.when(F.col("valid"), F.col("duration_ms"))), F.lit(0)) / F.lit(1000.0))
        .alias("ov_time"),
        F.count(F.lit(1)).alias("rt_count"), F.coalesce(F.sum("amount"), F.lit(0)).alias("rt_amount"),
        F.count_if("success").alias("rt_success"))
    overview = both.select(F.col("ov_count").alias("order_count"), F.col("ov_amount").alias("total_amount"),
                           F.col("ov_success").alias("success_count"),
                           F.col("ov_time").alias("total_duration_s"))
    totals = both.select(F.col("rt_count").alias("order_count"), F.col("rt_amount").alias("total_amount"),
                         F.col("rt_success").alias("success_count"))
    fine = inp.payments().groupBy("day", "month", "phone").agg(F.sum("amount").alias("amt"))
    day = fine.groupBy("day").agg(F.sum("amt").alias("amt")).select(
        F.lit(jobs.DAY_TOTALS_HASH).alias("hash"), F.col("day").alias("field"),
        money_text(F.col("amt")).alias("value"))
    mp = fine.groupBy("month", "phone").agg(F.sum("amt").alias("total_amount"))
    mp = mp.select(F.lit(jobs.MONTH_PHONE_HASH).alias("hash"), jobs._month_phone_field(mp).alias("field"),
                   money_text(F.col("total_amount")).alias("value"))
    rows = (jobs._hash_fields(jobs.OVERVIEW_HASH, jobs.overview_fields())(overview)
            .unionByName(jobs._hash_fields(jobs.RUNNING_TOTALS_HASH, jobs.running_totals_fields())(totals))
            .unionByName(day).unionByName(mp))
    hashes = KeyValueHashes(run_folder(spark, "kv-hashes"))
    hashes.upsert(rows, 0)
    hashes.upsert(rows, 0)
    return hashes.read(spark)
