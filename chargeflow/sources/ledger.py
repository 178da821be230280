"""The saved read-position ledger: one hash per consumer group of
``topic-partition`` fields holding the next offset to read."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELD = r"^(.*)-([0-9]+)$"


def typed_entries(ledger: DataFrame) -> DataFrame:
    """Usable entries as ``(group_id, field, topic, partition, next_offset)`` rows.

    The field is split at its last hyphen, so topic names may contain hyphens.
    Rows whose field does not end in ``-<digits>`` or whose value is not a
    decimal integer are dropped.
    """
    parts = ledger.select(
        "group_id", "field",
        F.regexp_extract("field", _FIELD, 1).alias("topic"),
        F.regexp_extract("field", _FIELD, 2).alias("digits"),
        F.col("field").rlike(_FIELD).alias("well_formed"),
        F.col("value").rlike(r"^[0-9]+$").alias("numeric"),
        F.col("value"),
    )
    return (parts.where(F.col("well_formed") & F.col("numeric"))
            .select("group_id", "field", "topic",
                    F.col("digits").try_cast("int").alias("partition"),
                    F.col("value").try_cast("bigint").alias("next_offset"))
            .where(F.col("partition").isNotNull() & F.col("next_offset").isNotNull()))


def load_saved_offsets(ledger: DataFrame) -> DataFrame:
    """Typed ``(group_id, topic, partition, next_offset)`` rows of the usable entries."""
    return typed_entries(ledger).drop("field")


def ledger_fields(next_offsets: DataFrame, group_id: str) -> DataFrame:
    """Ledger rows (``group_id, field, topic, partition, next_offset``) to save for a group."""
    return next_offsets.select(
        F.lit(group_id).alias("group_id"),
        F.concat_ws("-", "topic", F.col("partition").cast("string")).alias("field"),
        "topic", "partition", "next_offset")


def kafka_start_options(saved: DataFrame, group_id: str) -> tuple[str, str]:
    """``(assign, startingOffsets)`` JSON for a Kafka reader resuming a group's saved positions.

    Only listed partitions are read, each from its saved offset.  The ledger
    of one group has one entry per partition, and Kafka takes them all as one option.
    """
    rows = (saved.where(F.col("group_id") == group_id).select("topic", "partition", "next_offset")
            .collect())
    assign: dict[str, list[int]] = {}
    offsets: dict[str, dict[str, int]] = {}
    for r in rows:
        assign.setdefault(r["topic"], []).append(int(r["partition"]))
        offsets.setdefault(r["topic"], {})[str(int(r["partition"]))] = int(r["next_offset"])
    return json.dumps(assign, sort_keys=True), json.dumps(offsets, sort_keys=True)


def merge_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """The ledger after saving ``updates`` (group_id, field, next_offset).

    Fields named in the updates take the new offset as decimal text; every
    other entry, other groups' included, is kept unchanged.
    """
    new = updates.select("group_id", "field", F.col("next_offset").cast("string").alias("value"))
    kept = ledger.select("group_id", "field", "value").join(
        new.select("group_id", "field"), ["group_id", "field"], "left_anti")
    return kept.unionByName(new)
