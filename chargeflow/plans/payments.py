"""Payment metrics: amounts per day, month and phone, payer behaviour and sessions.

Payments come from the payment topic; each message counts once, identical
payloads at different offsets are separate payments.  A few phones make a
large share of all payments, so per-phone work is either a partial
aggregation (combined map-side) or split by time before any window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.operators import events as ev
from chargeflow.plans.common import materialize, money, ratio, stored
from chargeflow.plans.inputs import Inputs

MESSAGE_COLS = ["topic", "partition", "offset"]


# ---------------------------------------------------------------- transforms

def payments_by_day_of(payments: DataFrame) -> DataFrame:
    return payments.groupBy("day").agg(money(F.sum("amount")).alias("total_amount"))


def payments_by_month_phone_of(payments: DataFrame) -> DataFrame:
    return payments.groupBy("month", "phone").agg(money(F.sum("amount")).alias("total_amount"))


def payment_instant(date_text: Column) -> Column:
    """ISO-8601 time with ``Z`` or a numeric offset as a UTC instant; null otherwise."""
    iso = date_text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})\z")
    # Seconds and the colon of the offset may be left out; digits beyond microseconds are cut.
    full = F.regexp_replace(date_text, r"T(\d{2}:\d{2})(Z|[+-])", "T$1:00$2")
    full = F.regexp_replace(full, r"([+-]\d{2})(\d{2})$", "$1:$2")
    full = F.regexp_replace(full, r"(\.\d{6})\d+", "$1")
    return F.when(iso, full.try_cast("timestamp"))


# ------------------------------------------------------------- typed tables

def payment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid payments: account, phone, amount, day, month and location."""
    p = Inputs(spark, data_dir).payments()
    return p.select(*MESSAGE_COLS, "openid", "phone", "amount", "day", "month", "lat", "log")


def payment_rejects(spark: SparkSession, data_dir: str, strict: bool = False,
                    output_path: str | None = None) -> DataFrame:
    """Unusable payment messages with the first reason found, as stored in their own table; strict mode fails instead."""
    events = Inputs(spark, data_dir).payment_events()
    if strict:
        events = ev.fail_on_rejects(events)
    rejects = ev.distinct_messages(ev.payment_rejects(events)).select(*MESSAGE_COLS, "reason", "raw")
    return stored(rejects, "payment-rejects", output_path)


def payments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amount per day (first 10 characters of the date, no zone conversion)."""
    return payments_by_day_of(Inputs(spark, data_dir).payments())


def payments_by_month_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amount per month and phone (a sum; the project stores it under an average's name)."""
    return payments_by_month_phone_of(Inputs(spark, data_dir).payments())


# ------------------------------------------------------------- analytics

def top_phones_by_month(spark: SparkSession, data_dir: str, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` phones with the largest amount per month (ties by phone).

    Exact two-stage top-k: a first ranking inside (month, hash bucket of phone)
    keeps at most ``k`` candidates per bucket, so the final per-month ranking
    sees at most ``k * salt_buckets`` rows however many phones a month has.
    """
    p = Inputs(spark, data_dir).payments().where(F.col("phone").isNotNull())
    g = p.groupBy("month", "phone").agg(F.sum("amount").alias("amt"),
                                         F.count(F.lit(1)).alias("payment_count"))
    order = [F.col("amt").desc(), F.col("phone").asc()]
    bucket = F.pmod(F.xxhash64("phone"), F.lit(salt_buckets))
    first = g.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("month", "_b").orderBy(*order)))
    cands = first.where(F.col("_r") <= k)
    final = cands.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return final.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "phone", money("amt").alias("total_amount"), "payment_count")


def phone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly amount per phone next to the phone's amount in the previous calendar month."""
    p = Inputs(spark, data_dir).payments().where(
        F.col("phone").isNotNull() & F.col("month").rlike(r"^\d{4}-(0[1-9]|1[0-2])$"))
    g = materialize(p.groupBy("phone", "month").agg(F.sum("amount").alias("amt")))
    prev_month = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    prev = g.select("phone", prev_month.alias("month"), F.col("amt").alias("prev_amt"))
    j = g.join(prev, ["phone", "month"], "left")
    return j.select("phone", "month", money("amt").alias("total_amount"),
                    money("prev_amt").alias("prev_amount"),
                    money(F.col("amt") - F.col("prev_amt")).alias("change"))


def phone_payment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: payments, amount, first and last day and distinct active days."""
    p = Inputs(spark, data_dir).payments().where(F.col("phone").isNotNull())
    # Collapse to (phone, day) first, so the per-phone step sees one row per active day.
    d = p.groupBy("phone", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    return d.groupBy("phone").agg(
        F.sum("n").cast("bigint").alias("payment_count"), money(F.sum("amt")).alias("total_amount"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"))


def new_payers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct paying phones and those paying for the first time."""
    p = Inputs(spark, data_dir).payments().where(F.col("phone").isNotNull())
    d = p.select("phone", "day").distinct()
    first = F.min("day").over(Window.partitionBy("phone"))  # rows per phone = its active days
    f = d.withColumn("first_day", first)
    return f.groupBy("day").agg(F.count(F.lit(1)).alias("payers"),
                                F.count_if(F.col("day") == F.col("first_day")).alias("new_payers"))


def monthly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones first paying in a month, and how many of them pay in each later month."""
    p = Inputs(spark, data_dir).payments().where(F.col("phone").isNotNull())
    m = p.select("phone", "month").distinct()
    m = m.withColumn("cohort_month", F.min("month").over(Window.partitionBy("phone")))
    active = m.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_phones"))
    sizes = active.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month", F.col("active_phones").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month", "cohort_size", "active_phones")


def payment_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30,
                     bucket_minutes: int = 60) -> DataFrame:
    """Runs of a phone's payments with no gap over ``gap_minutes``.

    To keep a very active phone from landing in one task, payments are split
    into (phone, time bucket) groups and sessionised there; sessions are then
    stitched across bucket borders using one summary row per (phone, bucket).
    """
    p = Inputs(spark, data_dir).payments().where(F.col("phone").isNotNull())
    t = p.select("phone", "amount", payment_instant(F.col("date_text")).alias("ts")).where(
        F.col("ts").isNotNull())
    gap = gap_minutes * 60 * 1_000_000
    t = t.withColumn("bucket", F.floor(F.unix_micros("ts") / F.lit(bucket_minutes * 60 * 1_000_000)))
    w = Window.partitionBy("phone", "bucket").orderBy("ts")
    prev = F.lag("ts").over(w)
    t = t.withColumn("_new", F.when(prev.isNull() | (F.unix_micros("ts") - F.unix_micros(prev) > gap), 1)
                     .otherwise(0))
    t = materialize(t.withColumn("local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
                    .drop("_new"))
    # Per (phone, bucket): first and last time and how many local sessions it holds.
    b = t.groupBy("phone", "bucket").agg(F.min("ts").alias("b_first"), F.max("ts").alias("b_last"),
                                         F.max("local").alias("last_local"))
    wb = Window.partitionBy("phone").orderBy("bucket")  # rows per phone = its active buckets
    b = b.withColumn("prev_last", F.lag("b_last").over(wb))
    b = b.withColumn("cont", F.coalesce(
        F.unix_micros("b_first") - F.unix_micros("prev_last") <= gap, F.lit(False)))
    # A bucket whose last session began inside it anchors that session.
    anchors = ~F.col("cont") | (F.col("last_local") > 0)
    b = b.withColumn("_anchor", F.max(F.when(anchors, F.col("bucket"))).over(
        wb.rowsBetween(Window.unboundedPreceding, 0)))
    b = b.withColumn("_anchor_ll", F.last(F.when(anchors, F.col("last_local")), ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, 0)))
    b = (b.withColumn("prev_anchor", F.lag("_anchor").over(wb))
         .withColumn("prev_ll", F.lag("_anchor_ll").over(wb)))
    keyed = t.join(b.select("phone", "bucket", "cont", "prev_anchor", "prev_ll"), ["phone", "bucket"])
    joins_prev = F.col("cont") & (F.col("local") == 0)
    keyed = keyed.select("phone", "ts", "amount",
                         F.when(joins_prev, F.col("prev_anchor")).otherwise(F.col("bucket")).alias("s_bucket"),
                         F.when(joins_prev, F.col("prev_ll")).otherwise(F.col("local")).alias("s_local"))
    return keyed.groupBy("phone", "s_bucket", "s_local").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("payment_count"), money(F.sum("amount")).alias("total_amount")
    ).select("phone", "session_start", "session_end", "payment_count", "total_amount")


def payment_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payments on a tenth-degree latitude/longitude grid."""
    p = Inputs(spark, data_dir).payments().where(
        F.col("lat").between(-90, 90) & F.col("log").between(-180, 180))
    return p.groupBy("day", F.floor(F.col("lat") * 10).cast("bigint").alias("lat_cell"),
                     F.floor(F.col("log") * 10).cast("bigint").alias("log_cell")).agg(
        F.count(F.lit(1)).alias("payment_count"), money(F.sum("amount")).alias("total_amount"),
        F.countDistinct("phone").alias("distinct_phones"))


def phones_with_many_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones that paid under two or more account tokens."""
    p = Inputs(spark, data_dir).payments().where(F.col("phone").isNotNull() & F.col("openid").isNotNull())
    # (phone, openid) pairs first: the distinct count then needs no per-phone set.
    pairs = p.groupBy("phone", "openid").agg(F.count(F.lit(1)).alias("n"))
    g = pairs.groupBy("phone").agg(F.count(F.lit(1)).alias("openid_count"),
                                   F.sum("n").cast("bigint").alias("payment_count"))
    return g.where(F.col("openid_count") >= 2)


def payer_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments, amount, paying phones and amount per paying phone."""
    p = Inputs(spark, data_dir).payments()
    per_phone = p.groupBy("month", "phone").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    g = per_phone.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("payment_count"), money(F.sum("amt")).alias("total_amount"),
        F.count("phone").alias("payers"),
        F.sum(F.when(F.col("phone").isNotNull(), F.col("amt"))).alias("phone_amt"))
    return g.select("month", "payment_count", "total_amount", "payers",
                    ratio(F.col("phone_amt"), F.col("payers")).alias("amount_per_payer"))


def high_value_payers_daily(spark: SparkSession, data_dir: str, threshold: float = 1000) -> DataFrame:
    """(phone, day) pairs whose payments add up to more than ``threshold``."""
    p = Inputs(spark, data_dir).payments().where(F.col("phone").isNotNull())
    g = p.groupBy("phone", "day").agg(F.sum("amount").alias("amt"), F.count(F.lit(1)).alias("payment_count"))
    return g.where(F.col("amt") > F.lit(threshold)).select(
        "phone", "day", money("amt").alias("total_amount"), "payment_count")


def approx_distinct_payers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying phones per month."""
    p = Inputs(spark, data_dir).payments().where(F.col("phone").isNotNull())
    return p.groupBy("month").agg(F.approx_count_distinct("phone", rsd).alias("approx_payers"))


def approx_top_phones(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Phones making at least ``support`` of all valid payments.

    Counts are combined map-side per phone, so a hot phone costs one partial
    row per task; the total comes from the same aggregate.
    """
    p = Inputs(spark, data_dir).payments()
    per_phone = p.groupBy("phone").agg(F.count(F.lit(1)).alias("approx_count"))
    total = per_phone.agg(F.sum("approx_count")).first()[0] or 0  # one number to the driver
    return per_phone.where(F.col("phone").isNotNull()
                           & (F.col("approx_count") >= F.lit(total * support)))
