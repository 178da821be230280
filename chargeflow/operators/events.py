"""Decoding and validation of recharge and payment messages.

Every recharge job starts from :func:`recharge_events`: one parse of the JSON
payload, the event kind, the typed amount and the first reason a message
cannot be used.  Valid notifications, valid requests and rejects are filters
of that one frame, so batch and streaming jobs share a single definition.

Deduplication of messages landed twice (same topic, partition and offset) is
done after the payload is reduced to a few typed columns, so the shuffle that
removes copies moves small rows, never raw payloads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.json_fields import json_object_fields, parse_object
from chargeflow.functions.text import strip_bom_and_cr, utf8_text
from chargeflow.functions.values import (
    amount_2dp, compact_ts, duration_ms, first_chars, is_success,
)
from chargeflow.operators.seen_offsets import first_deliveries

MESSAGE_KEY = ["topic", "partition", "offset"]
FILE_KEY = ["file_name", "line_no"]

# JSON fields of the recharge log, and those of the payment log.
RECHARGE_FIELDS = ["serviceName", "bussinessRst", "chargefee", "requestId",
                   "receiveNotifyTime", "provinceCode", "orderId"]
PAYMENT_FIELDS = ["openid", "phoneNum", "money", "date", "lat", "log"]
PAYMENT_NUMBERS = ["lat", "log"]  # read as JSON numbers; all other fields are text

# Service names that mark a result notification and a recharge request (exact, case-sensitive).
NOTIFICATION_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"

# Minimum requestId length: a notification needs the 17-digit start time,
# a request the 12-character minute bucket.
NOTIFICATION_MIN_ID = 17
REQUEST_MIN_ID = 12

# Reject reasons, in the order they are checked.
BAD_JSON = "bad_json"
NO_SERVICE = "no_service"
BAD_AMOUNT = "bad_amount"
SHORT_REQUEST_ID = "short_request_id"
BAD_DATE = "bad_date"

UNKNOWN_PROVINCE = "UNKNOWN"


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message key; rows repeating a key are copies, so any one is kept.

    In batch, copies are identical rows (every column derives from the same
    message), so a plain ``distinct`` removes them with a hash aggregate and
    map-side combining.  A stream keeps a bit for each seen offset.
    """
    return first_deliveries(df) if df.isStreaming else df.distinct()


def _parsed(df: DataFrame, text: Column, fields: list[str], keep: list[str],
            numbers: list[str] | None = None) -> DataFrame:
    """Project ``keep`` plus the text, parse it once, then flatten the fields.

    The decoded rows are observed (row and bad-JSON counts, reported as the
    query's observed metrics).  The observation also keeps later filters on
    decoded fields above the parse: pushed below it, the optimizer would
    inline the parse into the filter and run it twice per row.
    """
    step = df.select(*keep, text.alias("text"))
    step = step.select(*keep, "text", parse_object(F.col("text"), fields, numbers or []).alias("_j"))
    ok, cols = json_object_fields(F.col("_j"), F.col("text"), fields)
    out = step.select(*keep, "text", ok.alias("parse_ok"), *[c.alias(f) for f, c in cols.items()])
    return out.observe(f"decoded_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"),
                       F.count_if(~F.col("parse_ok")).alias("bad_json"))


ENVELOPE_KEEP = ["topic", "partition", "offset", "timestamp"]


def decode_recharge(msgs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Envelope plus ``text``, ``parse_ok`` and the recharge fields as text (copies kept)."""
    return _parsed(msgs, utf8_text(F.col("value")), RECHARGE_FIELDS, ENVELOPE_KEEP + list(extra or []))


def decode_payment(msgs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Envelope plus ``text``, ``parse_ok`` and the payment fields (copies kept); see PAYMENT_NUMBERS."""
    return _parsed(msgs, utf8_text(F.col("value")), PAYMENT_FIELDS, ENVELOPE_KEEP + list(extra or []),
                   PAYMENT_NUMBERS)


def decode_log_lines(files: DataFrame) -> DataFrame:
    """Archived log lines: BOM and trailing CR removed, then decoded like message values."""
    return _parsed(files, strip_bom_and_cr(F.col("line")), RECHARGE_FIELDS[:-1],
                   ["file_name", "line_no"])


def _kind() -> Column:
    svc = F.col("serviceName")
    return (F.when(svc == NOTIFICATION_SERVICE, F.lit("notification"))
            .when(svc == REQUEST_SERVICE, F.lit("request"))
            .otherwise(F.lit("other")))


def _recharge_reason(kind: Column, amount: Column) -> Column:
    rid_len = F.coalesce(F.length("requestId"), F.lit(0))
    return (F.when(~F.col("parse_ok"), F.lit(BAD_JSON))
            .when(F.col("serviceName").isNull(), F.lit(NO_SERVICE))
            .when(kind.isin("notification", "request") & amount.isNull(), F.lit(BAD_AMOUNT))
            .when((kind == "notification") & (rid_len < NOTIFICATION_MIN_ID), F.lit(SHORT_REQUEST_ID))
            .when((kind == "request") & (rid_len < REQUEST_MIN_ID), F.lit(SHORT_REQUEST_ID)))


def recharge_events(decoded: DataFrame) -> DataFrame:
    """Decoded recharge rows with ``kind``, ``amount`` and ``reason`` (null when usable).

    Works on messages (:func:`decode_recharge`) and on log lines
    (:func:`decode_log_lines`); copies are not removed here.
    """
    kind = _kind()
    amount = amount_2dp(F.col("chargefee"))
    return (decoded.withColumn("kind", kind).withColumn("amount", amount)
            .withColumn("reason", _recharge_reason(F.col("kind"), F.col("amount"))))


def notification_columns(ids: list[str]) -> list[Column]:
    """Typed notification columns after the identifying ``ids``."""
    start = compact_ts(first_chars(F.col("requestId"), 17))
    end = compact_ts(F.col("receiveNotifyTime"))
    return [*[F.col(c) for c in ids],
            F.col("amount"),
            F.col("bussinessRst").alias("result_code"),
            is_success(F.col("bussinessRst")).alias("success"),
            start.alias("start_ts"), end.alias("end_ts"),
            F.col("requestId").alias("request_id"),
            first_chars(F.col("requestId"), 10).alias("hour"),
            F.col("provinceCode").alias("province_code")]


def with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("duration_ms", duration_ms(F.col("start_ts"), F.col("end_ts")))


def valid_notifications(events: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Usable result notifications with typed columns (copies not yet removed)."""
    ids = ids if ids is not None else ["topic", "partition", "offset", "timestamp"]
    rows = events.where((F.col("kind") == "notification") & F.col("reason").isNull())
    return with_duration(rows.select(*notification_columns(ids)))


def valid_requests(events: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Usable recharge requests with typed columns (copies not yet removed)."""
    ids = ids if ids is not None else ["topic", "partition", "offset", "timestamp"]
    rows = events.where((F.col("kind") == "request") & F.col("reason").isNull())
    return rows.select(
        *[F.col(c) for c in ids],
        F.col("amount"),
        F.col("bussinessRst").alias("result_code"),
        is_success(F.col("bussinessRst")).alias("success"),
        F.col("requestId").alias("request_id"),
        first_chars(F.col("requestId"), 12).alias("minute"),
        first_chars(F.col("requestId"), 10).alias("hour"),
        F.col("provinceCode").alias("province_code"))


def valid_recharges(events: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Valid notifications and valid requests from one pass, tagged by ``kind``.

    Reports needing both kinds read the topic and parse each payload once.
    Start, end and duration are null for requests.
    """
    ids = ids if ids is not None else ["topic", "partition", "offset", "timestamp"]
    rows = events.where(F.col("kind").isin("notification", "request") & F.col("reason").isNull())
    is_n = F.col("kind") == "notification"
    typed = rows.select(
        *[F.col(c) for c in ids], "kind", "amount",
        F.col("bussinessRst").alias("result_code"),
        is_success(F.col("bussinessRst")).alias("success"),
        F.when(is_n, compact_ts(first_chars(F.col("requestId"), 17))).alias("start_ts"),
        F.when(is_n, compact_ts(F.col("receiveNotifyTime"))).alias("end_ts"),
        F.col("requestId").alias("request_id"),
        first_chars(F.col("requestId"), 10).alias("hour"),
        first_chars(F.col("requestId"), 12).alias("minute"),
        F.col("provinceCode").alias("province_code"))
    return with_duration(typed)


def recharge_rejects(events: DataFrame) -> DataFrame:
    """Rejected recharge messages with their first failing check and the decoded payload."""
    return events.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "reason", F.col("text").alias("raw"))


def payment_events(decoded: DataFrame) -> DataFrame:
    """Decoded payments with ``amount`` and ``reason``."""
    amount = amount_2dp(F.col("money"))
    reason = (F.when(~F.col("parse_ok"), F.lit(BAD_JSON))
              .when(amount.isNull(), F.lit(BAD_AMOUNT))
              .when(F.coalesce(F.length("date"), F.lit(0)) < 10, F.lit(BAD_DATE)))
    return decoded.withColumn("amount", amount).withColumn("reason", reason)


def valid_payments(events: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Usable payments with typed columns (copies not yet removed)."""
    ids = ids if ids is not None else ["topic", "partition", "offset", "timestamp"]
    return events.where(F.col("reason").isNull()).select(
        *[F.col(c) for c in ids],
        "openid", F.col("phoneNum").alias("phone"), "amount",
        first_chars(F.col("date"), 10).alias("day"),
        first_chars(F.col("date"), 7).alias("month"),
        F.col("date").alias("date_text"), "lat", "log")


def payment_rejects(events: DataFrame) -> DataFrame:
    """Rejected payment messages with their first failing check and the decoded payload."""
    return events.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "reason", F.col("text").alias("raw"))


def fail_on_rejects(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Strict mode: the job fails on the first row whose ``reason`` is set.

    The check sits in a filter so the optimizer cannot prune it away.
    """
    msg = F.concat_ws(" ", F.lit("rejected message:"), F.col(reason))
    return df.where(F.assert_true(F.col(reason).isNull(), msg).isNull())
