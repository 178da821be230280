"""Words of a text as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"  # what separates words, inside a character class


def text_or_empty(text: str = "text") -> Column:
    """The text, null as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """All runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")
