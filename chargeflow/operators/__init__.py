"""Row-level operators: decode, validate, deduplicate and enrich events."""

from chargeflow.operators.events import (
    decode_recharge, decode_payment, decode_log_lines, recharge_events, payment_events,
    valid_notifications, valid_requests, valid_payments, recharge_rejects, payment_rejects,
    distinct_messages, fail_on_rejects,
)
from chargeflow.operators.enrich import attach_province

__all__ = [
    "decode_recharge", "decode_payment", "decode_log_lines", "recharge_events",
    "payment_events", "valid_notifications", "valid_requests", "valid_payments",
    "recharge_rejects", "payment_rejects", "distinct_messages", "fail_on_rejects",
    "attach_province",
]
