"""Text decoding of message payloads and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def utf8_text(value: Column) -> Column:
    """Binary payload as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    A null payload stays null and an empty one becomes the empty string.
    """
    return F.make_valid_utf8(value.cast("string"))


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return and keep everything else."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_bom_and_cr(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith(BYTE_ORDER_MARK),
                    line.substr(F.lit(2), F.length(line))).otherwise(line)
    return strip_trailing_cr(no_bom)
