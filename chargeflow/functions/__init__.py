"""Column expressions shared by every job.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from chargeflow.functions.text import utf8_text, strip_bom_and_cr
from chargeflow.functions.json_fields import json_object_fields
from chargeflow.functions.values import (
    amount_2dp, compact_ts, duration_ms, is_success, first_chars, money_text,
)

__all__ = [
    "utf8_text", "strip_bom_and_cr", "json_object_fields", "amount_2dp", "compact_ts",
    "duration_ms", "is_success", "first_chars", "money_text",
]
