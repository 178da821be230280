"""Recharge metrics: notifications (result of a top-up) and requests.

Each metric is a pure ``DataFrame -> DataFrame`` transform over the typed
tables of :mod:`chargeflow.operators.events`, usable in batch and streaming,
plus a runner taking ``(spark, data_dir)`` that reads the landed tables.

Amounts include failed recharges, copies of a message count once, and equal
payloads at different offsets count separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.values import is_success
from chargeflow.operators import events as ev
from chargeflow.operators.enrich import attach_province
from chargeflow.plans.common import materialize, money, ratio, running_sum, stored, values_at_positions
from chargeflow.plans.inputs import Inputs
from chargeflow.sources.provinces import province_dimension as _province_dimension

MESSAGE_COLS = ["topic", "partition", "offset"]


# ---------------------------------------------------------------- transforms

def overview(notifications: DataFrame) -> DataFrame:
    """Count, amount, successes and total processing seconds; zeros for empty input."""
    return notifications.agg(
        F.count(F.lit(1)).alias("order_count"),
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("total_amount"),
        F.count_if("success").alias("success_count"),
        (F.coalesce(F.sum("duration_ms"), F.lit(0)) / F.lit(1000.0)).alias("total_duration_s"))


def failures_by_province_hour_of(notifications: DataFrame) -> DataFrame:
    """Failed notifications per (province, hour); groups without failures show 0."""
    return notifications.groupBy("province", "hour").agg(
        F.count_if(~F.col("success")).alias("failure_count"))


def success_rate_by_province_of(notifications: DataFrame) -> DataFrame:
    g = notifications.groupBy("province").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if("success").alias("success_count"))
    return g.withColumn("success_rate", ratio("success_count", "order_count"))


def amount_by_hour_of(notifications: DataFrame) -> DataFrame:
    """Amount per start hour (``yyyyMMddHH``)."""
    return notifications.groupBy("hour").agg(money(F.sum("amount")).alias("total_amount"))


def request_failure_rate_of(requests: DataFrame) -> DataFrame:
    g = requests.groupBy("province").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(~F.col("success")).alias("failure_count"))
    return g.withColumn("failure_rate", ratio("failure_count", "order_count"))


def requests_by_province_minute_of(requests: DataFrame) -> DataFrame:
    return requests.groupBy("province", "minute").agg(
        money(F.sum("amount")).alias("total_amount"), F.count_if("success").alias("success_count"))


def running_totals_input(events: DataFrame) -> DataFrame:
    """Notifications counted by the running totals: exact service name and a decimal
    amount; the request id, times and province are not needed."""
    return events.where(F.col("parse_ok") & (F.col("kind") == "notification")
                        & F.col("amount").isNotNull()).select(
        *MESSAGE_COLS, "timestamp", "amount", is_success(F.col("bussinessRst")).alias("success"))


def totals_of(rows: DataFrame) -> DataFrame:
    """One row of count, amount and successes; zeros for empty input."""
    return rows.agg(F.count(F.lit(1)).alias("order_count"),
                    money(F.coalesce(F.sum("amount"), F.lit(0))).alias("total_amount"),
                    F.count_if("success").alias("success_count"))


# ------------------------------------------------------------- typed tables

def decode_recharge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recharge message once, decoded into its JSON text fields."""
    dec = ev.decode_recharge(Inputs(spark, data_dir).recharge_msgs)
    return ev.distinct_messages(dec.select(*MESSAGE_COLS, "timestamp", "parse_ok", *ev.RECHARGE_FIELDS))


def notification_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid notifications with processing time and province."""
    n = Inputs(spark, data_dir).notifications()
    return n.select(*MESSAGE_COLS, "amount", "result_code", "success", "start_ts", "end_ts",
                    "duration_ms", "hour", "province_code", "province")


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid requests with minute and hour buckets and province."""
    r = Inputs(spark, data_dir).requests()
    return r.select(*MESSAGE_COLS, "amount", "result_code", "success", "minute", "hour",
                    "province_code", "province")


def recharge_rejects(spark: SparkSession, data_dir: str, strict: bool = False,
                     output_path: str | None = None) -> DataFrame:
    """Unusable recharge messages with the first reason found, as stored in their own table; strict mode fails instead."""
    events = Inputs(spark, data_dir).recharge_events()
    if strict:
        events = ev.fail_on_rejects(events)
    rejects = ev.distinct_messages(ev.recharge_rejects(events)).select(*MESSAGE_COLS, "reason", "raw")
    return stored(rejects, "recharge-rejects", output_path)


def province_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current name per province code."""
    return _province_dimension(Inputs(spark, data_dir).province_lines)


def province_enrichment(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Province name for every parsed message with a service name; unknown codes labelled."""
    inp = Inputs(spark, data_dir)
    dec = ev.decode_recharge(inp.recharge_msgs)
    rows = dec.where(F.col("parse_ok") & F.col("serviceName").isNotNull()).select(
        *MESSAGE_COLS, "serviceName", F.col("provinceCode").alias("province_code"))
    return attach_province(ev.distinct_messages(rows), inp.provinces, strict=strict)


def recharge_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived recharge log lines decoded into their JSON text fields."""
    dec = ev.decode_log_lines(Inputs(spark, data_dir).recharge_files)
    return dec.select("file_name", "line_no", "text", "parse_ok", *ev.RECHARGE_FIELDS[:-1])


def notification_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and processing milliseconds of each valid notification."""
    n = Inputs(spark, data_dir).notifications(with_province=False)
    return n.select(*MESSAGE_COLS, "request_id", "start_ts", "end_ts", "duration_ms")


# ------------------------------------------------------------ core metrics

def recharge_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview(Inputs(spark, data_dir).notifications(with_province=False))


def failures_by_province_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures_by_province_hour_of(Inputs(spark, data_dir).notifications())


def success_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_by_province_of(Inputs(spark, data_dir).notifications())


def amount_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_by_hour_of(Inputs(spark, data_dir).notifications(with_province=False))


def request_failure_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_failure_rate_of(Inputs(spark, data_dir).requests())


def requests_by_province_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_by_province_minute_of(Inputs(spark, data_dir).requests())


def recharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = running_totals_input(Inputs(spark, data_dir).recharge_events())
    return totals_of(ev.distinct_messages(rows))


def recharge_file_backfill_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly notification amounts rebuilt from archived log files (each line one event)."""
    n = ev.valid_notifications(Inputs(spark, data_dir).log_events(), ids=["file_name", "line_no"])
    return amount_by_hour_of(n)


def kpi_overview_snapshot(spark: SparkSession, data_dir: str,
                          as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """The overview over messages that had arrived by ``as_of`` (UTC); all null if none had."""
    inp = Inputs(spark, data_dir)
    arrived = inp.recharge_msgs.where(F.col("timestamp") <= F.to_timestamp(F.lit(as_of)))
    events = ev.recharge_events(ev.decode_recharge(arrived))
    valid = (F.col("kind") == "notification") & F.col("reason").isNull()
    rows = ev.with_duration(events.select(*ev.notification_columns(MESSAGE_COLS), valid.alias("valid")))
    rows = ev.distinct_messages(rows.select(*MESSAGE_COLS, "valid", "amount", "success", "duration_ms"))
    # One aggregate gives both the overview and whether anything had arrived.
    g = rows.agg(F.count(F.lit(1)).alias("_arrived"),
                 F.count_if("valid").alias("order_count"),
                 money(F.coalesce(F.sum(F.when(F.col("valid"), F.col("amount"))), F.lit(0))).alias("total_amount"),
                 F.count_if(F.col("valid") & F.col("success")).alias("success_count"),
                 (F.coalesce(F.sum(F.when(F.col("valid"), F.col("duration_ms"))), F.lit(0))
                  / F.lit(1000.0)).alias("total_duration_s"))
    cols = ["order_count", "total_amount", "success_count", "total_duration_s"]
    return g.select(*[F.when(F.col("_arrived") > 0, F.col(c)).alias(c) for c in cols])


# ------------------------------------------------------------- analytics

def failure_rate_alerts(spark: SparkSession, data_dir: str, min_failures: int = 2,
                        min_rate: float = 0.5) -> DataFrame:
    """Province-hours whose failure count and failure rate both reach the thresholds."""
    g = Inputs(spark, data_dir).notifications().groupBy("province", "hour").agg(
        F.count(F.lit(1)).alias("notification_count"),
        F.count_if(~F.col("success")).alias("failure_count"))
    g = g.withColumn("failure_rate", ratio("failure_count", "notification_count"))
    return g.where((F.col("failure_count") >= min_failures) & (F.col("failure_rate") >= min_rate))


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of processing time per province (rank error about n/accuracy)."""
    n = Inputs(spark, data_dir).notifications().where(F.col("duration_ms").isNotNull())
    g = n.groupBy("province").agg(
        F.count(F.lit(1)).alias("timed_count"),
        F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return g.select("province", "timed_count", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))


def sampled_daily_amount(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                         seed: int = 17) -> DataFrame:
    """Daily amount estimated from an independent Bernoulli sample of notifications."""
    n = Inputs(spark, data_dir).notifications(with_province=False)
    s = n.sample(withReplacement=False, fraction=fraction, seed=seed)
    return s.groupBy(F.substring("request_id", 1, 8).alias("day")).agg(
        F.count(F.lit(1)).alias("sampled_count"),
        (money(F.sum("amount")) / F.lit(fraction)).alias("est_amount"))


def province_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and day: notification counts, rate, amount and mean time; request counts.

    Notifications and requests come from one decode of the topic and are
    aggregated together by (province, day) in one shuffle.
    """
    rows = Inputs(spark, data_dir).recharges()
    is_n = F.col("kind") == "notification"
    g = rows.groupBy("province", F.substring("request_id", 1, 8).alias("day")).agg(
        F.count_if(is_n).alias("notification_count"),
        F.count_if(is_n & F.col("success")).alias("success_count"),
        money(F.sum(F.when(is_n, F.col("amount")))).alias("total_amount"),
        (F.avg(F.when(is_n, F.col("duration_ms"))) / F.lit(1000.0)).alias("mean_duration_s"),
        F.count_if(~is_n).alias("request_count"),
        F.count_if(~is_n & ~F.col("success")).alias("request_failure_count"))
    return g.select("province", "day", "notification_count", "success_count",
                    ratio("success_count", "notification_count").alias("success_rate"),
                    "total_amount", "mean_duration_s", "request_count", "request_failure_count")


def error_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed notifications per province and result code as written (missing code is null)."""
    n = Inputs(spark, data_dir).notifications().where(~F.col("success"))
    return n.groupBy("province", "result_code").agg(
        F.count(F.lit(1)).alias("failure_count"), money(F.sum("amount")).alias("total_amount"))


def request_notification_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, distinct request ids seen as requests, as notifications, in both and unmatched.

    One decode yields both kinds; ids are grouped in one shuffle (no join),
    then counted per day.
    """
    rows = _request_ids_by_kind(Inputs(spark, data_dir))
    ids = rows.groupBy("request_id").agg(
        F.bool_or(F.col("kind") == "request").alias("is_req"),
        F.bool_or(F.col("kind") == "notification").alias("is_not"))
    g = ids.groupBy(F.substring("request_id", 1, 8).alias("day")).agg(
        F.count_if("is_req").alias("request_ids"), F.count_if("is_not").alias("notified_ids"),
        F.count_if(F.col("is_req") & F.col("is_not")).alias("matched_ids"))
    return g.select("day", "request_ids", "notified_ids", "matched_ids",
                    (F.col("request_ids") - F.col("matched_ids")).alias("unmatched_requests"),
                    (F.col("notified_ids") - F.col("matched_ids")).alias("unmatched_notifications"))


def _request_ids_by_kind(inp: Inputs) -> DataFrame:
    """Request id and kind of every valid request and notification.

    Copies need no removal here: ids are compared as distinct values.
    """
    if inp.typed_dir:
        return inp.recharges(with_province=False).select("kind", "request_id")
    return ev.valid_recharges(inp.recharge_events(), ids=[]).select("kind", "request_id")


def amount_rollup_province_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and amounts at (province, day, hour), (province, day), province and overall."""
    n = Inputs(spark, data_dir).notifications().withColumn("day", F.substring("request_id", 1, 8))
    r = n.rollup("province", "day", "hour").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("amt"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "hour").when(F.col("gid") == 1, "day")
             .when(F.col("gid") == 3, "province").otherwise("all"))
    detail = r.where(F.col("gid") != 7).select(level.alias("level"), "province", "day", "hour",
                                               "order_count", money("amt").alias("total_amount"))
    # The grand total comes from the province rows, so it exists (as zeros) for empty input.
    grand = detail.where(F.col("level") == "province").agg(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("province"),
        F.lit(None).cast("string").alias("day"), F.lit(None).cast("string").alias("hour"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"))
    return detail.unionByName(grand)


def cumulative_amount_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly amount and the running total over hours in text order."""
    hourly = amount_by_hour_of(Inputs(spark, data_dir).notifications(with_province=False))
    out = running_sum(hourly, "hour", ["total_amount"], F.substring("hour", 1, 8))
    return out.select("hour", "total_amount", F.col("running_total_amount").alias("running_amount"))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Inputs(spark, data_dir).notifications()
    g = n.groupBy("province", F.substring("request_id", 9, 2).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("order_count"), money(F.sum("amount")).alias("total_amount"),
        F.count_if("success").alias("_ok"))
    return g.select("province", "hour_of_day", "order_count", "total_amount",
                    ratio("_ok", "order_count").alias("success_rate"))


def province_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's share of the day's amount (null when the day totals zero)."""
    n = Inputs(spark, data_dir).notifications()
    g = n.groupBy(F.substring("request_id", 1, 8).alias("day"), "province").agg(
        F.sum("amount").alias("amt"))
    day_tot = g.groupBy("day").agg(F.sum("amt").alias("day_amt"))
    j = g.join(day_tot, "day")
    share = F.when(F.col("day_amt") != 0, F.col("amt").cast("double") / F.col("day_amt").cast("double"))
    return j.select("day", "province", money("amt").alias("total_amount"), share.alias("share"))


def duration_stats_by_province_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Inputs(spark, data_dir).notifications().where(F.col("duration_ms").isNotNull())
    s = F.col("duration_ms") / F.lit(1000.0)
    return n.groupBy("province", "hour").agg(
        F.count(F.lit(1)).alias("timed_count"), F.min(s).alias("min_s"), F.max(s).alias("max_s"),
        (F.sum("duration_ms") / F.count(F.lit(1)) / F.lit(1000.0)).alias("mean_s"))


def duration_median_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 95th percentile (value at position ceil(q n)) per province.

    Positions are found block by block (one-second blocks of durations), so a
    province holding a large share of notifications is never ranked in one task.
    """
    n = Inputs(spark, data_dir).notifications().where(F.col("duration_ms").isNotNull())
    q = values_at_positions(n, ["province"], "duration_ms",
                            {"median_ms": (1, 2), "p95_ms": (19, 20)}, block_width=1000)
    return q.select("province", F.col("n").cast("bigint").alias("timed_count"),
                    F.col("median_ms").cast("bigint"), F.col("p95_ms").cast("bigint"))


def success_rate_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Inputs(spark, data_dir).notifications(with_province=False)
    g = n.groupBy("amount").agg(F.count(F.lit(1)).alias("order_count"),
                                F.count_if("success").alias("success_count"))
    return g.withColumn("success_rate", ratio("success_count", "order_count"))


def arrival_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from request start to arrival on the topic, per start hour."""
    n = Inputs(spark, data_dir).notifications(with_province=False).where(F.col("start_ts").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("start_ts")) / F.lit(1_000_000.0)
    d = n.select("hour", delay.alias("delay_s"))
    return d.groupBy("hour").agg(
        F.count(F.lit(1)).alias("notification_count"), F.avg("delay_s").alias("mean_delay_s"),
        F.max("delay_s").alias("max_delay_s"), F.count_if(F.col("delay_s") > 3600).alias("late_count"))


def late_bucket_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours still receiving notifications two or more hours after they began."""
    n = Inputs(spark, data_dir).notifications(with_province=False)
    start_hour = F.try_to_timestamp(F.col("hour"), F.lit("yyyyMMddHH"))
    late = n.where(F.col("hour").rlike("^[0-9]{10}$")
                   & (F.col("timestamp") >= start_hour + F.expr("INTERVAL 2 HOURS")))
    return late.groupBy("hour").agg(F.count(F.lit(1)).alias("late_count"),
                                    money(F.sum("amount")).alias("late_amount"))


def kpi_history_by_arrival_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative overview at the end of every arrival hour, with no hour skipped."""
    n = Inputs(spark, data_dir).notifications(with_province=False)
    hourly = materialize(n.groupBy(F.date_trunc("hour", "timestamp").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount"),
        F.count_if("success").alias("success_count")))
    bounds = hourly.agg(F.min("arrival_hour").alias("lo"), F.max("arrival_hour").alias("hi"))
    # Only the bounds row is expanded: one row per hour of the covered span.
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("arrival_hour"))
    grid = hours.join(hourly, "arrival_hour", "left").select(
        "arrival_hour", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                          for c in ["order_count", "total_amount", "success_count"]])
    out = running_sum(grid, "arrival_hour", ["order_count", "total_amount", "success_count"],
                      F.to_date("arrival_hour"))
    return out.select("arrival_hour",
                      F.col("running_order_count").cast("bigint").alias("order_count"),
                      money("running_total_amount").alias("total_amount"),
                      F.col("running_success_count").cast("bigint").alias("success_count"))
