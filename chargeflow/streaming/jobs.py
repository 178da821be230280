"""Structured Streaming jobs of the service.

Each job reads a topic as a stream, by default the landed table where it lies,
or any stream with the envelope's columns given as ``source`` (such as
:func:`chargeflow.sources.landed.kafka_topic_stream`).  It decodes and validates
with the same transforms as the batch reports, and keeps results in
replay-safe sinks.  A job given the folder of an earlier run (``StreamRun``)
goes on where that run stopped:

* one query decodes, checks, deduplicates and labels every message once and
  lands typed event rows in an exactly-once file sink;
* metrics are streaming aggregations over the typed events in ``update``
  mode; every micro-batch writes the absolute totals of the keys it changed
  (:class:`KeyedTable`);
* rejects and the consumption ledger are written by another query on the
  typed events, after the metrics; every output has its own checkpoint;
* the default trigger drains a backlog and stops; with ``LIVE_TRIGGER`` the
  queries keep running side by side and the job returns at once.

Copies of a message (same topic, partition and offset) are removed with
streaming deduplication, whose state lives in the RocksDB state store.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.functions.text import utf8_text
from chargeflow.functions.values import compact_ts, first_chars, is_success, money_text
from chargeflow.operators import events as ev
from chargeflow.operators.enrich import attach_province
from chargeflow.plans import payments as pay
from chargeflow.plans import recharge as rc
from chargeflow.plans.inputs import Inputs
from chargeflow.session import run_folder
from chargeflow.sources import landed
from chargeflow.sources.ledger import ledger_fields
from chargeflow.streaming.sinks import AppendTable, KeyedTable, KeyValueHashes

LIVE_TRIGGER = {"processingTime": "3 seconds"}  # micro-batch interval of the live jobs

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType())])
LEDGER_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("field", T.StringType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType())])


# ------------------------------------------------------------------ running

@dataclass
class StreamRun:
    """One run of a job: the folder of its checkpoints and sinks, and when its queries fire.

    ``trigger`` is what a stream writer's ``trigger`` takes.  Stateful queries
    keep their number of state partitions for the life of a checkpoint;
    ``state_partitions`` sets it, otherwise it is the session's
    ``spark.sql.shuffle.partitions``.
    """
    root: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    state_partitions: int | None = None
    queries: list = field(default_factory=list)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)

    def sink(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)


def new_run(spark: SparkSession, name: str) -> StreamRun:
    """A run in a new folder under the checkpoint root."""
    return StreamRun(run_folder(spark, name))


def start_query(writer, spark: SparkSession, run: StreamRun, settings: dict[str, str] | None = None):
    """Start a streaming query of ``run`` with ``settings``; the session's own settings stay as they are."""
    settings = dict(settings or {})
    if run.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(run.state_partitions)
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query = writer.trigger(**run.trigger).start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    run.queries.append(query)
    return query


def start_batches(df: DataFrame, run: StreamRun, name: str,
                  handler: Callable[[DataFrame, int], None], output_mode: str = "append",
                  settings: dict[str, str] | None = None):
    """Start one streaming query whose micro-batches go to ``handler`` (own checkpoint)."""
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", run.checkpoint(name))
         .foreachBatch(handler).queryName(f"{name}_{os.path.basename(run.root)}".replace("-", "_")))
    return start_query(w, df.sparkSession, run, settings)


def await_all(run: StreamRun) -> None:
    """Wait for the queries started so far, unless they run until they are stopped."""
    if "processingTime" in run.trigger:
        return
    for q in run.queries:
        q.awaitTermination()
    run.queries.clear()


def kept(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``handler`` for several writes of one micro-batch, which is computed once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return handle


# ----------------------------------------------------------- shared outputs

def start_rejects_and_ledger(events: DataFrame, run: StreamRun, group_id: str = "group01"):
    """Query on the typed event stream: rejects with reasons, then the next offsets.

    Waits for the metrics first, and writes a batch's rejects before its
    positions, so a saved position never runs ahead of stored results.  In a
    live run positions follow the typed events, which are stored by then and
    from which every metric resumes.
    """
    await_all(run)
    rejects = AppendTable(run.sink("rejects"), REJECT_SCHEMA)
    ledger = KeyedTable(run.sink("ledger"), ["group_id", "field"], LEDGER_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejects.append(batch.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames()), batch_id)
        nxt = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        ledger.upsert(ledger_fields(nxt, group_id), batch_id)

    # Only these columns are read and kept for the two writes.
    start_batches(events.select(*REJECT_SCHEMA.fieldNames()), run, "rejects_ledger", kept(handle))
    return rejects, ledger


def read_ledger(spark: SparkSession, ledger: KeyedTable) -> DataFrame:
    """Saved next offsets: the largest written per field (positions never move back)."""
    return ledger.log(spark).groupBy("group_id", "field", "topic", "partition").agg(
        F.max("next_offset").alias("next_offset"))


def start_keyed(agg: DataFrame, run: StreamRun, name: str, keys: list[str]) -> KeyedTable:
    """Stream an aggregate in update mode into a keyed table of absolute totals."""
    table = KeyedTable(run.sink(name), keys, agg.schema)
    start_batches(agg, run, name, lambda df, bid: table.upsert(df, bid), "update")
    return table


def start_hash(agg: DataFrame, run: StreamRun, name: str,
               to_fields: Callable[[DataFrame], DataFrame], hashes: KeyValueHashes) -> None:
    """Stream an aggregate in update mode into key-value hash fields (absolute values)."""
    start_batches(agg, run, name, lambda df, bid: hashes.upsert(to_fields(df), bid), "update")


def recharge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed recharge topic as a stream."""
    return landed.landed_table_stream(spark, data_dir, landed.RECHARGE_TABLE)


def recharge_event_rows(raw: DataFrame, provinces: DataFrame | None = None,
                        dedup: bool = True) -> DataFrame:
    """Every recharge message decoded and checked once: kind, reject reason, typed columns.

    Notification times are filled for notifications only; ``raw`` keeps the
    decoded payload of rejected messages.  ``dedup`` removes landed copies of a
    message (state keeps seen keys); a Kafka source yields each offset once
    per checkpoint and can skip it.  With ``provinces`` the rows are labelled.
    """
    events = ev.recharge_events(ev.decode_recharge(raw))
    is_n = F.col("kind") == "notification"
    rows = ev.with_duration(events.select(
        "topic", "partition", "offset", "timestamp", "parse_ok", "kind", "reason", "amount",
        F.col("bussinessRst").alias("result_code"), is_success(F.col("bussinessRst")).alias("success"),
        F.when(is_n, compact_ts(first_chars(F.col("requestId"), 17))).alias("start_ts"),
        F.when(is_n, compact_ts(F.col("receiveNotifyTime"))).alias("end_ts"),
        F.col("requestId").alias("request_id"),
        first_chars(F.col("requestId"), 10).alias("hour"),
        first_chars(F.col("requestId"), 12).alias("minute"),
        F.col("provinceCode").alias("province_code"),
        F.when(F.col("reason").isNotNull(), F.col("text")).alias("raw")))
    rows = ev.distinct_messages(rows) if dedup else rows
    return attach_province(rows, provinces) if provinces is not None else rows


def valid_of(events: DataFrame, kind: str) -> DataFrame:
    """Valid notifications or requests out of the event rows."""
    return events.where((F.col("kind") == kind) & F.col("reason").isNull())


def counted_notifications(events: DataFrame) -> DataFrame:
    """Notifications the running totals count: exact service name and a decimal amount."""
    return events.where(F.col("parse_ok") & (F.col("kind") == "notification") & F.col("amount").isNotNull())


def land_recharge_events(source: DataFrame, run: StreamRun,
                         provinces: DataFrame | None = None) -> Callable[[], DataFrame]:
    """Land typed recharge events of ``source`` once; returns a maker of streams over them."""
    return land_typed(recharge_event_rows(source, provinces), run, "events")


# --------------------------------------------------------------------- jobs

def notify_hourly_amount_job(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Running notification amount per start hour, kept in a keyed result table."""
    run = run or new_run(spark, "notify-hourly")
    return run_notify_hourly(source or recharge_stream(spark, data_dir), run).read(spark)


def run_notify_hourly(source: DataFrame, run: StreamRun) -> KeyedTable:
    """Run (or resume) the hourly-amount job over the messages of ``source``.

    One query lands typed events; the hourly totals and the rejects/ledger
    queries stream from them, so each payload is parsed once.
    """
    events = land_recharge_events(source, run)
    table = start_keyed(rc.amount_by_hour_of(valid_of(events(), "notification")), run, "hourly_amount",
                        ["hour"])
    start_rejects_and_ledger(events(), run)
    await_all(run)
    return table


def request_minute_totals_job(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Amount and successes of valid requests per province and minute."""
    run = run or new_run(spark, "request-minute")
    events = land_recharge_events(source or recharge_stream(spark, data_dir), run, Inputs(spark, data_dir).provinces)
    table = start_keyed(rc.requests_by_province_minute_of(valid_of(events(), "request")), run,
                        "province_minute", ["province", "minute"])
    start_rejects_and_ledger(events(), run)
    await_all(run)
    return table.read(spark)


def _hash_fields(name: str, mapping: dict[str, F.Column]) -> Callable[[DataFrame], DataFrame]:
    """From rows of totals to hash fields, in one pass over the rows."""
    fields = F.array(*[F.struct(F.lit(name).alias("hash"), F.lit(fld).alias("field"), val.alias("value"))
                       for fld, val in mapping.items()])
    return lambda df: df.select(F.inline(fields))


RUNNING_TOTALS_HASH = "RechargeRedis"
OVERVIEW_HASH = "res1"
DAY_TOTALS_HASH = "money_sum"
MONTH_PHONE_HASH = "avg_month"


def running_totals_fields() -> dict[str, F.Column]:
    """Hash fields of the running totals (names as the service stores them) and their text."""
    return {"orderId": F.col("order_count").cast("string"),
            "chargefee": money_text(F.col("total_amount")),
            "success_sum": F.col("success_count").cast("string")}


def overview_fields() -> dict[str, F.Column]:
    """Hash fields of the overview (names as the service stores them) and their text."""
    return {"orider_sum": F.col("order_count").cast("string"),
            "money_sum": money_text(F.col("total_amount")),
            "success_sum": F.col("success_count").cast("string"),
            "time": money_text(F.col("total_duration_s"), 3)}


def recharge_running_totals_job(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                                source: DataFrame | None = None) -> DataFrame:
    """Count, amount and successes of notifications over the whole topic, as one record."""
    run = run or new_run(spark, "running-totals")
    events = land_recharge_events(source or recharge_stream(spark, data_dir), run)
    hashes = KeyValueHashes(run.sink("hashes"))
    start_hash(rc.totals_of(counted_notifications(events())), run, "running_totals",
               _hash_fields(RUNNING_TOTALS_HASH, running_totals_fields()), hashes)
    await_all(run)
    return running_totals_from_hash(spark, hashes)


def running_totals_from_hash(spark: SparkSession, hashes: KeyValueHashes) -> DataFrame:
    h = hashes.read(spark).where(F.col("hash") == RUNNING_TOTALS_HASH)
    g = h.agg(F.max(F.when(F.col("field") == "orderId", F.col("value"))).alias("o"),
              F.max(F.when(F.col("field") == "chargefee", F.col("value"))).alias("a"),
              F.max(F.when(F.col("field") == "success_sum", F.col("value"))).alias("s"))
    return g.select(F.coalesce(F.col("o").cast("bigint"), F.lit(0)).alias("order_count"),
                    F.coalesce(F.col("a").cast("double"), F.lit(0.0)).alias("total_amount"),
                    F.coalesce(F.col("s").cast("bigint"), F.lit(0)).alias("success_count"))


def _month_phone_field(df: DataFrame) -> F.Column:
    return F.concat(F.lit("("), F.col("month"), F.lit(","), F.coalesce(F.col("phone"), F.lit("null")), F.lit(")"))


def payment_event_rows(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Every payment message decoded and checked once (see :func:`recharge_event_rows`)."""
    events = ev.payment_events(ev.decode_payment(raw))
    rows = events.select(
        "topic", "partition", "offset", "timestamp", "reason", "amount", "openid",
        F.col("phoneNum").alias("phone"), first_chars(F.col("date"), 10).alias("day"),
        first_chars(F.col("date"), 7).alias("month"), "lat", "log",
        F.when(F.col("reason").isNotNull(), F.col("text")).alias("raw"))
    return ev.distinct_messages(rows) if dedup else rows


def payment_daily_totals_job(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Payment amount per day in a key-value hash, plus a month-and-phone side hash."""
    run = run or new_run(spark, "payment-daily")
    source = source or landed.landed_table_stream(spark, data_dir, landed.PAYMENT_TABLE)
    events = land_typed(payment_event_rows(source), run, "events")

    def payments():
        return events().where(F.col("reason").isNull())

    hashes_day = KeyValueHashes(run.sink("hash_day"))
    hashes_mp = KeyValueHashes(run.sink("hash_month_phone"))
    start_hash(pay.payments_by_day_of(payments()), run, "day_totals", lambda df: df.select(
        F.lit(DAY_TOTALS_HASH).alias("hash"), F.col("day").alias("field"),
        money_text(F.col("total_amount")).alias("value")), hashes_day)
    start_hash(pay.payments_by_month_phone_of(payments()), run, "month_phone_totals", lambda df: df.select(
        F.lit(MONTH_PHONE_HASH).alias("hash"), _month_phone_field(df).alias("field"),
        money_text(F.col("total_amount")).alias("value")), hashes_mp)
    start_rejects_and_ledger(events(), run, group_id="paystats")
    await_all(run)
    return hashes_day.read(spark).select(F.col("field").alias("day"),
                                         F.col("value").cast("double").alias("total_amount"))


def topic_console_print_job(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                            source: DataFrame | None = None, echo: bool = True) -> DataFrame:
    """Every message value as text, printed in full by the tasks and kept in a table."""
    run = run or new_run(spark, "console-print")
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("text", T.StringType())])
    table = AppendTable(run.sink("printed"), schema)
    rows = ev.distinct_messages((source or recharge_stream(spark, data_dir)).select(
        "topic", "partition", "offset", utf8_text(F.col("value")).alias("text")))

    def print_rows(rows) -> None:  # defined here, so that it is sent to workers by value
        for r in rows:
            print(f"{r['topic']}\t{r['partition']}\t{r['offset']}\t{r['text']}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if echo:
            batch.foreachPartition(print_rows)  # printed where the rows are, untruncated
        table.append(batch, batch_id)

    start_batches(rows, run, "console", kept(handle))
    await_all(run)
    return table.read(spark)


def land_typed(rows: DataFrame, run: StreamRun, name: str) -> Callable[[], DataFrame]:
    """Stream typed rows into a Parquet file sink (exactly once, its own checkpoint).

    Returns a maker of streams over the typed table, so several metrics share
    rows that were parsed, checked, deduplicated and labelled once.  Readers
    only see files the sink has committed.  A run that drains a backlog waits
    here until all of it is typed.
    """
    path, spark = run.sink(name), rows.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    # Readers may start before the first file is there, but not before the folder is.
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    start_query(rows.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", run.checkpoint(name)).option("path", path), spark, run)
    await_all(run)
    return lambda: spark.readStream.schema(rows.schema).parquet(path)


def notification_metrics_job(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """The notification job with all four metrics: one stream, one checkpoint per output."""
    outputs = run_notification_metrics(spark, data_dir, run, source)
    return outputs["success_rate_by_province"]


def run_notification_metrics(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                             source: DataFrame | None = None) -> dict[str, DataFrame]:
    inp = Inputs(spark, data_dir)
    run = run or new_run(spark, "notification-metrics")
    events = land_recharge_events(source or recharge_stream(spark, data_dir), run, inp.provinces)
    hashes = KeyValueHashes(run.sink("hashes"))

    def notes():
        return valid_of(events(), "notification")

    start_hash(rc.overview(notes()), run, "overview", _hash_fields(OVERVIEW_HASH, overview_fields()), hashes)
    fail = start_keyed(rc.failures_by_province_hour_of(notes()), run, "failures", ["province", "hour"])
    rate = start_keyed(rc.success_rate_by_province_of(notes()), run, "success_rate", ["province"])
    hourly = start_keyed(rc.amount_by_hour_of(notes()), run, "hourly_amount", ["hour"])
    rejects, _ = start_rejects_and_ledger(events(), run)
    await_all(run)
    return {"overview": hashes.read(spark), "failures_by_province_hour": fail.read(spark),
            "success_rate_by_province": rate.read(spark), "amount_by_hour": hourly.read(spark),
            "rejects": rejects.read(spark)}


def request_metrics_job(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """The request job with both metrics: failure rates and province-minute totals."""
    return run_request_metrics(spark, data_dir, run, source)["request_failure_rate_by_province"]


def run_request_metrics(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                        source: DataFrame | None = None) -> dict[str, DataFrame]:
    inp = Inputs(spark, data_dir)
    run = run or new_run(spark, "request-metrics")
    events = land_recharge_events(source or recharge_stream(spark, data_dir), run, inp.provinces)

    def reqs():
        return valid_of(events(), "request")

    rate = start_keyed(rc.request_failure_rate_of(reqs()), run, "failure_rate", ["province"])
    minute = start_keyed(rc.requests_by_province_minute_of(reqs()), run, "province_minute",
                         ["province", "minute"])
    start_rejects_and_ledger(events(), run)
    await_all(run)
    return {"request_failure_rate_by_province": rate.read(spark),
            "requests_by_province_minute": minute.read(spark)}


def resume_after_stop(spark: SparkSession, data_dir: str,
                      stop_at: str = "2026-04-01 00:00:00") -> DataFrame:
    """Hourly amounts from a job stopped at ``stop_at`` and restarted from its checkpoint.

    The first run sees only messages that had arrived before ``stop_at``; the
    rest land afterwards and the second run resumes from the same checkpoint.
    """
    msgs = Inputs(spark, data_dir).table(landed.RECHARGE_TABLE)
    run = new_run(spark, "resume")
    path = os.path.join(run.root, "landing")
    cut = F.to_timestamp(F.lit(stop_at))
    for arrived in (F.col("timestamp") < cut, F.col("timestamp") >= cut):
        msgs.where(arrived).write.mode("append").parquet(path)
        table = run_notify_hourly(landed.landed_topic_stream(spark, path), run)
    return table.read(spark)


FILE_NOTIFICATION_COLUMNS = ["file_name", "line_no", "amount", "result_code", "success", "start_ts", "end_ts",
                             "duration_ms", "hour", "province_code", "province"]
FILE_REJECT_SCHEMA = T.StructType([*landed.LOG_FILE_SCHEMA.fields[:2], T.StructField("reason", T.StringType())])


def file_landing_ingest(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Typed notification rows from the lines of recharge log files as they land.

    ``source`` is a stream of numbered lines (file_name, line_no, line), by
    default the landed table; lines that cannot be used go to a rejects table.
    """
    run = run or new_run(spark, "file-ingest")
    source = source or landed.landed_table_stream(
        spark, data_dir, landed.RECHARGE_FILES_TABLE, landed.LOG_FILE_SCHEMA)
    provinces = Inputs(spark, data_dir).provinces

    def typed(events: DataFrame) -> DataFrame:
        rows = ev.valid_notifications(events, ids=["file_name", "line_no"])
        return attach_province(rows, provinces).select(*FILE_NOTIFICATION_COLUMNS)

    no_lines = spark.createDataFrame([], landed.LOG_FILE_SCHEMA)
    table = AppendTable(run.sink("notifications"), typed(ev.recharge_events(ev.decode_log_lines(no_lines))).schema)
    rejects = AppendTable(run.sink("rejects"), FILE_REJECT_SCHEMA)

    def handle(events: DataFrame, batch_id: int) -> None:
        table.append(typed(events), batch_id)
        rejects.append(events.where(F.col("reason").isNotNull()), batch_id)

    start_batches(ev.recharge_events(ev.decode_log_lines(source)), run, "file_ingest", kept(handle))
    await_all(run)
    return table.read(spark)


def sliding_failure_rate(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Failure rate per province over 10-minute windows sliding every minute.

    Windows are keyed by request start time; late messages keep updating their
    windows (no watermark), and every micro-batch upserts the changed windows.
    """
    inp = Inputs(spark, data_dir)
    run = run or new_run(spark, "sliding-failure")
    events = land_recharge_events(source or recharge_stream(spark, data_dir), run, inp.provinces)
    n = valid_of(events(), "notification")
    table = start_keyed(sliding_failure_rate_of(n), run, "sliding", ["province", "window_start"])
    await_all(run)
    return table.read(spark)


def sliding_failure_rate_of(notifications: DataFrame) -> DataFrame:
    n = notifications.where(F.col("start_ts").isNotNull())
    g = n.groupBy("province", F.window("start_ts", "10 minutes", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("notification_count"), F.count_if(~F.col("success")).alias("failure_count"))
    return g.select("province", F.col("w.start").alias("window_start"), "notification_count",
                    "failure_count",
                    (F.col("failure_count") / F.col("notification_count")).alias("failure_rate"))


def watermarked_amount_by_hour(spark: SparkSession, data_dir: str, lateness_minutes: int = 120,
                               run: StreamRun | None = None, source: DataFrame | None = None) -> DataFrame:
    """Hourly notification amounts that are final: each hour is emitted once, after its allowance for late messages.

    A notification counts if it reached the topic before the end of its start
    hour plus ``lateness_minutes``.  That depends on the message alone, so the
    amounts are the same however the stream is split.  An hour is
    emitted once the newest hour is so much later that none of its messages
    can still come; the last hours of the input are still open and give no row.
    Messages that start after they arrive, or without a valid start time, are left out.
    """
    run = run or new_run(spark, "watermarked-hourly")
    return run_watermarked_hours(source or recharge_stream(spark, data_dir), run, lateness_minutes).read(spark)


def run_watermarked_hours(source: DataFrame, run: StreamRun, lateness_minutes: int) -> AppendTable:
    """Run (or resume) the job that closes hours, over messages that come in the order of their arrival."""
    n = ev.valid_notifications(ev.recharge_events(ev.decode_recharge(source)))
    hour = F.date_trunc("hour", "start_ts")
    closes = F.timestamp_add("MINUTE", F.lit(60 + lateness_minutes), hour)
    n = n.where((F.col("start_ts") <= F.col("timestamp")) & (F.col("timestamp") < closes))
    # Spark's watermark follows the newest hour.  It passes an hour when that hour's last message has come,
    # so it only drops state: seen messages and sums of the open hours.
    n = n.withColumn("hour_start", hour).withWatermark("hour_start", f"{60 + lateness_minutes} minutes")
    n = n.dropDuplicates([*ev.MESSAGE_KEY, "hour_start"])
    agg = n.groupBy("hour_start").agg(F.sum("amount").alias("amt"), F.count(F.lit(1)).alias("notification_count"))
    out = agg.select(F.date_format("hour_start", "yyyyMMddHH").alias("hour"), F.col("hour_start").alias("window_start"),
                     F.timestamp_add("HOUR", F.lit(1), "hour_start").alias("window_end"),
                     F.col("amt").cast("double").alias("total_amount"), "notification_count")
    table = AppendTable(run.sink("closed_hours"), out.schema)
    start_batches(out, run, "closed_hours", lambda df, bid: table.append(df, bid), "append")
    await_all(run)
    return table
