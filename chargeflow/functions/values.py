"""Typed values derived from the text fields of an event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
SUCCESS_CODE = "0000"  # result code of a successful recharge


def amount_2dp(text: Column) -> Column:
    """Amount text (outer spaces ignored) as ``decimal(18,2)``, rounded half up; null if not a number.

    A cast alone would also take digits of other scripts, and tabs around them.
    """
    bare = F.trim(text)
    return F.when(bare.rlike(_DECIMAL), bare.try_cast(AMOUNT_TYPE))


def first_chars(text: Column, n: int) -> Column:
    """The first ``n`` characters (fewer if the text is shorter)."""
    return F.substring(text, 1, n)


def compact_ts(text: Column) -> Column:
    """A 17-digit ``yyyyMMddHHmmssSSS`` time in UTC as a timestamp.

    Null unless the text is exactly 17 digits forming a real calendar time.
    The seconds and milliseconds are joined by a dot first, because the
    pattern without a separator does not parse adjacent digit fields.
    """
    dotted = F.concat(F.substring(text, 1, 14), F.lit("."), F.substring(text, 15, 3))
    return F.when(text.rlike(r"^[0-9]{17}\z"),
                  F.try_to_timestamp(dotted, F.lit("yyyyMMddHHmmss.SSS")))


def duration_ms(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end``; null if either is null, negative kept."""
    return F.unix_millis(end) - F.unix_millis(start)


def is_success(result_code: Column) -> Column:
    """True only for the exact success code; missing or any other code is a failure."""
    return F.coalesce(result_code == F.lit(SUCCESS_CODE), F.lit(False))


def money_text(amount: Column, decimals: int = 2) -> Column:
    """A number as plain text with a fixed number of decimals and no grouping."""
    return amount.cast(f"decimal(38,{decimals})").cast("string")
