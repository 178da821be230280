"""The province list: ``code name`` text lines, one current name per code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def province_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``code name`` text file as numbered ``(line_no, line)`` rows."""
    whole = spark.read.format("binaryFile").load(path)
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = whole.select(F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def province_dimension(lines: DataFrame) -> DataFrame:
    """One row per province code with its current name.

    Each line is split on single spaces (two spaces give an empty token).
    Lines with fewer than two tokens are skipped; the first token is the code
    and the second the name, further tokens are ignored.  When a code has
    several lines, the highest ``line_no`` wins.
    """
    tokens = F.split(F.col("line"), " ", -1)
    parsed = (lines.select(F.col("line_no"), tokens.alias("tok"))
              .where(F.size("tok") >= 2)
              .select(F.col("tok")[0].alias("code"), F.col("tok")[1].alias("name"), "line_no"))
    return parsed.groupBy("code").agg(F.max_by("name", "line_no").alias("name"))
