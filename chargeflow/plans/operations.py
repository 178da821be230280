"""Operational reports over the landed topics: read positions, offset gaps,
duplicate deliveries, rejects, schema drift and ingest volume, plus the
offset-driven reads and batch plans the jobs use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.functions.text import strip_trailing_cr
from chargeflow.operators import events as ev
from chargeflow.plans.common import materialize, stored
from chargeflow.plans.inputs import Inputs
from chargeflow.session import run_folder
from chargeflow.sources.ledger import ledger_fields, merge_ledger
from chargeflow.sources.ledger import load_saved_offsets as _load_saved_offsets

MESSAGE_COLS = ["topic", "partition", "offset"]
RECHARGE_TOPIC = "recharge-log"
PAYMENT_TOPIC = "pay_json"


def _both_topics(inp: Inputs) -> DataFrame:
    return inp.recharge_msgs.unionByName(inp.payment_msgs)


# ------------------------------------------------------------ read positions

def load_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed saved positions of every consumer group."""
    return _load_saved_offsets(Inputs(spark, data_dir).offset_ledger)


def next_offsets(msgs: DataFrame) -> DataFrame:
    """Next offset to read per topic partition: the largest offset seen plus one."""
    return msgs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def consumption_ledger_update(spark: SparkSession, data_dir: str, group_id: str = "group01",
                              output_path: str | None = None) -> DataFrame:
    """Ledger rows a consumer group saves after consuming the recharge topic.

    The ledger with these rows merged in, all other entries unchanged, is written as a new table.
    """
    inp = Inputs(spark, data_dir)
    updates = materialize(ledger_fields(next_offsets(inp.recharge_msgs), group_id))
    stored(merge_ledger(inp.offset_ledger, updates), "ledger", output_path)
    return updates


def saved_offset_resume_read(spark: SparkSession, data_dir: str, group_id: str = "group01") -> DataFrame:
    """Messages of the listed partitions from each saved offset on; unlisted partitions unread."""
    inp = Inputs(spark, data_dir)
    saved = _load_saved_offsets(inp.offset_ledger).where(F.col("group_id") == group_id)
    saved = saved.select("topic", "partition", "next_offset")
    msgs = inp.recharge_msgs.select(*MESSAGE_COLS, "timestamp", "value")
    read = msgs.join(saved, ["topic", "partition"]).where(F.col("offset") >= F.col("next_offset"))
    return ev.distinct_messages(read.drop("next_offset"))


def partition_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition: saved position, end of the topic and messages still to read.

    Each message is counted once, however many groups read its topic: the saved
    positions of a partition cut it into ranges, messages are counted per range,
    and a group's pending messages are the ranges from its position on.  A group
    reads every partition of the topics it has entries for.
    """
    inp = Inputs(spark, data_dir)
    saved = _load_saved_offsets(inp.offset_ledger).withColumnRenamed("next_offset", "saved_offset")
    part = ["topic", "partition"]
    cuts = saved.groupBy(*part).agg(F.array_sort(F.collect_set("saved_offset")).alias("cuts"))
    msgs = ev.distinct_messages(_both_topics(inp).select(*MESSAGE_COLS)).join(cuts, part, "left")
    passed = F.coalesce(F.size(F.filter("cuts", lambda c: c <= F.col("offset"))), F.lit(0))
    ranges = materialize(msgs.groupBy(*part, F.greatest(passed, F.lit(0)).alias("passed")).agg(
        F.count(F.lit(1)).alias("messages"), (F.max("offset") + 1).alias("end_offset")))
    # Groups by partitions of their topics, and saved entries of partitions without messages.
    read = saved.select("group_id", "topic").distinct().join(ranges.select(*part).distinct(), "topic")
    entries = (read.unionByName(saved.select("group_id", *part)).distinct()
               .join(saved, ["group_id", *part], "left").join(cuts, part, "left"))
    first = F.coalesce(F.array_position("cuts", F.col("saved_offset")), F.lit(0))
    pending = F.sum(F.when(F.col("passed") >= F.col("first"), F.col("messages")))
    return (entries.select("group_id", *part, "saved_offset", first.alias("first")).join(ranges, part, "left")
            .groupBy("group_id", *part, "saved_offset")
            .agg(F.max("end_offset").alias("end_offset"), F.coalesce(pending, F.lit(0)).alias("pending_messages")))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range and offsets in the range with no message."""
    msgs = ev.distinct_messages(_both_topics(Inputs(spark, data_dir)).select(*MESSAGE_COLS))
    g = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
    return g.withColumn("missing_offsets",
                        F.col("last_offset") - F.col("first_offset") + 1 - F.col("message_count"))


def _global_rank(df: DataFrame, group: list[str], order: list[str], block: Column) -> DataFrame:
    """0-based rank of each row within ``group`` in ``order``, without one task per group.

    ``block`` must be monotone in ``order`` inside a group.  Rows are counted
    per (group, block); a prefix sum over the few block rows gives each
    block's starting rank, and rows are numbered only inside their block.
    """
    b = df.withColumn("_blk", block)
    counts = b.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_bc"))
    wb = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "_blk", F.coalesce(F.sum("_bc").over(wb), F.lit(0)).alias("_start"))
    wi = Window.partitionBy(*group, "_blk").orderBy(*order)
    ranked = b.withColumn("_in", F.row_number().over(wi) - 1).join(starts, [*group, "_blk"])
    return ranked.withColumn("_rank", F.col("_start") + F.col("_in")).drop("_blk", "_in", "_start")


def rate_limited_batches(spark: SparkSession, data_dir: str, cap: int = 300,
                         block_offsets: int = 100_000) -> DataFrame:
    """Batches of a backlog read under a cap of ``cap`` messages per partition per batch.

    The cap is 100 messages per second per partition over a 3-second trigger.
    Messages are numbered per partition in offset order (gaps use no quota);
    numbering runs in offset blocks so no partition is handled by one task.
    """
    msgs = ev.distinct_messages(Inputs(spark, data_dir).recharge_msgs.select(*MESSAGE_COLS))
    r = _global_rank(msgs, ["topic", "partition"], ["offset"], F.floor(F.col("offset") / block_offsets))
    return r.groupBy(F.floor(F.col("_rank") / cap).cast("bigint").alias("batch_no"), "topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("message_count"))


# ---------------------------------------------------------- delivery quality

def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day: landed rows, distinct messages and payloads resent at later positions.

    One aggregation over narrow rows counts each message's landed copies; the
    payload travels only as a SHA-256 digest.  Within a digest group the
    earliest message is the original and every other one a resend.
    """
    inp = Inputs(spark, data_dir)
    narrow = _both_topics(inp).select(*MESSAGE_COLS, "timestamp", F.sha2("value", 256).alias("h"),
                                      F.octet_length("value").alias("len"))
    msgs = materialize(narrow.groupBy(*MESSAGE_COLS, "timestamp", "h", "len").agg(
        F.count(F.lit(1)).alias("copies")))
    order = F.struct("timestamp", "partition", "offset")
    keyed = msgs.where(F.col("len") >= 1)
    first = keyed.groupBy("topic", "h").agg(F.min(order).alias("_first"))
    resent = keyed.join(first, ["topic", "h"]).select(
        "topic", "timestamp", (order != F.col("_first")).cast("int").alias("_resent"))
    day = F.to_date("timestamp")
    per_day = msgs.groupBy("topic", day.alias("day")).agg(
        F.sum("copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("message_count"))
    resent_day = resent.groupBy("topic", day.alias("day")).agg(
        F.sum("_resent").cast("bigint").alias("resent_count"))
    return (per_day.join(resent_day, ["topic", "day"], "left")
            .select("topic", "day", "row_count", "message_count",
                    F.coalesce("resent_count", F.lit(0)).cast("bigint").alias("resent_count")))


def landed_message_dedup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Both topics with each message exactly once, written as a table partitioned by topic.

    Without ``output_path`` the table goes to a new folder under the shared
    checkpoint root.  The returned frame reads the written table back.
    """
    out = ev.distinct_messages(_both_topics(Inputs(spark, data_dir)))
    path = output_path or run_folder(spark, "landed-dedup")
    out.write.mode("overwrite").partitionBy("topic").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rejects per topic and reason."""
    inp = Inputs(spark, data_dir)
    rej = (ev.recharge_rejects(inp.recharge_events()).unionByName(ev.payment_rejects(inp.payment_events()))
           .select(*MESSAGE_COLS, "timestamp", "reason"))
    return ev.distinct_messages(rej).groupBy("topic", F.to_date("timestamp").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("reject_count"))


# The JSON fields each job reads, per topic.
EXPECTED_FIELDS = {
    RECHARGE_TOPIC: ev.RECHARGE_FIELDS,
    PAYMENT_TOPIC: ev.PAYMENT_FIELDS,
}


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON keys per topic, how many messages carry each, and whether jobs read it."""
    inp = Inputs(spark, data_dir)
    dec = ev.decode_recharge(inp.recharge_msgs).select(*MESSAGE_COLS, "text", "parse_ok").unionByName(
        ev.decode_payment(inp.payment_msgs).select(*MESSAGE_COLS, "text", "parse_ok"))
    # A message's expected fields are bits of one number, so that removing copies takes little memory for each message.
    names = sorted({name for fields in EXPECTED_FIELDS.values() for name in fields})
    keys = dec.where("parse_ok").select(*MESSAGE_COLS, F.array_distinct(F.json_object_keys("text")).alias("k"))
    bits = sum((F.when(F.array_contains("k", name), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
    keys = ev.distinct_messages(keys.select(
        *MESSAGE_COLS, bits.alias("bits"), F.array_except("k", F.array(*map(F.lit, names))).alias("others")))
    shapes = keys.groupBy("topic", "bits", "others").agg(F.count(F.lit(1)).alias("n"))
    present = F.array_compact(F.array(*[F.when(F.getbit("bits", F.lit(i)) == 1, name) for i, name in enumerate(names)]))
    exploded = shapes.select("topic", "n", F.explode(F.concat(present, "others")).alias("field_name"))
    g = exploded.groupBy("topic", "field_name").agg(F.sum("n").alias("message_count"))
    expected = F.lit(False)
    for topic, fields in EXPECTED_FIELDS.items():
        expected = expected | ((F.col("topic") == topic) & F.col("field_name").isin(*fields))
    return g.withColumn("expected", expected)


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province codes of requests and notifications that the province list does not know."""
    inp = Inputs(spark, data_dir)
    dec = ev.decode_recharge(inp.recharge_msgs).where(
        F.col("parse_ok") & F.col("serviceName").isin(ev.NOTIFICATION_SERVICE, ev.REQUEST_SERVICE))
    rows = ev.distinct_messages(dec.select(*MESSAGE_COLS, "timestamp",
                                           F.col("provinceCode").alias("province_code")))
    known = inp.provinces.select(F.col("code").alias("province_code"))
    unknown = rows.join(known, "province_code", "left_anti")
    return unknown.groupBy("province_code").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def daily_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day: messages, payload bytes and messages that are valid events."""
    inp = Inputs(spark, data_dir)
    bytes_of = F.coalesce(F.octet_length(F.col("value")), F.lit(0))
    r = inp.recharge_msgs.withColumn("_bytes", bytes_of)
    r_ev = ev.recharge_events(ev.decode_recharge(r, ["_bytes"]))
    r_ok = r_ev.kind.isin("notification", "request") & r_ev.reason.isNull()
    p = inp.payment_msgs.withColumn("_bytes", bytes_of)
    p_ev = ev.payment_events(ev.decode_payment(p, ["_bytes"]))
    rows = (r_ev.select(*MESSAGE_COLS, "timestamp", "_bytes", r_ok.alias("ok"))
            .unionByName(p_ev.select(*MESSAGE_COLS, "timestamp", "_bytes", p_ev.reason.isNull().alias("ok"))))
    rows = ev.distinct_messages(rows)
    return rows.groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("message_count"), F.sum("_bytes").cast("bigint").alias("value_bytes"),
        F.count_if("ok").alias("valid_count"))


# ------------------------------------------------------------- publishing

def topic_messages(lines: DataFrame, topic: str, partitions: int = 12, block_lines: int = 100_000) -> DataFrame:
    """Log lines as messages of ``topic``: no key, the line without its trailing CR as value.

    All lines of a file go to one partition, where offsets follow (file_name,
    line_no).  Lines are numbered in blocks, so that no file has to fit in one task.
    """
    placed = lines.select(
        "file_name", "line_no", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
        F.encode(strip_trailing_cr(F.col("line")), "UTF-8").alias("value"),
        F.pmod(F.xxhash64("file_name"), F.lit(partitions)).cast("int").alias("partition"))
    block = F.struct("file_name", F.floor(F.col("line_no") / block_lines).alias("part"))
    return _global_rank(placed, ["partition"], ["file_name", "line_no"], block).withColumnRenamed("_rank", "offset")


def recharge_log_replay(spark: SparkSession, data_dir: str, topic: str = RECHARGE_TOPIC,
                        output_path: str | None = None) -> DataFrame:
    """Archived log lines published as messages of ``topic``, one for each line, in file order.

    The messages are written to a landed topic table, from which they are read
    back.  Publishing the same files again gives every line the same place.
    """
    published = stored(topic_messages(Inputs(spark, data_dir).recharge_files, topic), "log-replay", output_path)
    return published.select("file_name", "line_no", "topic", "key", "value")


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``key``/``value`` rows to a Kafka topic (needs the Kafka connector)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
