"""Which messages of a topic have been seen, as one bit for each offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

BLOCK = ["topic", "partition", "block"]


def offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Bitmaps of the offsets in ``messages``: (topic, partition, block, bits), 4 KB for 32,768 offsets."""
    return messages.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))


def _is_set(bits: Column, place: Column) -> Column:
    byte = F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int")) == 1


def unseen(messages: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``messages`` without those whose offset is marked in ``bitmaps``, which may have several rows for a block."""
    known = bitmaps.groupBy(*BLOCK).agg(F.bitmap_or_agg("bits").alias("_bits"))
    found = messages.withColumn("block", F.bitmap_bucket_number("offset")).join(known, BLOCK, "left")
    new = F.col("_bits").isNull() | ~_is_set(F.col("_bits"), F.bitmap_bit_position("offset"))
    return found.where(new).select(*messages.columns)


BLOCK_OFFSETS = 32_768


def first_deliveries(messages: DataFrame) -> DataFrame:
    """A stream's ``messages`` without copies: each topic, partition and offset once, however often it lands.

    The state is one bitmap of 4 KB for every 32,768 offsets of a partition, not a row for each message.
    """
    def new_rows(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(BLOCK_OFFSETS, np.uint8)
        for rows in batches:
            place = (rows["offset"] % BLOCK_OFFSETS).to_numpy()
            new = (seen[place] == 0) & ~rows["offset"].duplicated().to_numpy()
            seen[place] = 1
            yield rows[new].drop(columns="block")
        state.update((np.packbits(seen).tobytes(),))

    # Decimals pass through Python as text, which costs far less than an object for each.
    decimals = {f.name: f.dataType for f in messages.schema if isinstance(f.dataType, DecimalType)}
    plain = messages.withColumns({name: F.col(name).cast("string") for name in decimals})
    placed = plain.withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS))
    found = placed.groupBy(*BLOCK).applyInPandasWithState(
        new_rows, plain.schema, "bits binary", "append", "NoTimeout")
    return found.withColumns({name: F.col(name).cast(kind) for name, kind in decimals.items()})
