"""Helpers shared by the report plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.session import checkpoint_root, run_folder


def money(col: Column | str) -> Column:
    """A decimal sum reported as DOUBLE (the cast happens last, after exact summing)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Unrounded fraction; null when the whole is zero."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double"))


def running_sum(df: DataFrame, order_col: str, value_cols: list[str], block: Column,
                out_prefix: str = "running_") -> DataFrame:
    """Running totals of ``value_cols`` in ``order_col`` order, computed without one global task.

    Rows are grouped into ordered blocks (``block`` must be monotone in
    ``order_col``, e.g. the day of an hour).  Block totals get a prefix sum over
    the few block rows; rows get a prefix sum within their block only; the two
    are added.  Each window therefore holds one block or the block list, never
    the whole table.
    """
    with_block = materialize(df.withColumn("_block", block))
    totals = with_block.groupBy("_block").agg(*[F.sum(c).alias(f"_bt_{c}") for c in value_cols])
    w_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_block", *[F.coalesce(F.sum(f"_bt_{c}").over(w_blocks), F.lit(0))
                                       .alias(f"_before_{c}") for c in value_cols])
    w_in = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    inner = with_block.select("*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in value_cols])
    # The block list is small; AQE broadcasts it once its measured size allows.
    joined = inner.join(before, "_block")
    return joined.select(*df.columns, *[(F.col(f"_before_{c}") + F.col(f"_in_{c}"))
                                        .alias(f"{out_prefix}{c}") for c in value_cols])


def values_at_positions(values: DataFrame, group: list[str], value: str,
                        positions: dict[str, tuple[int, int]], block_width: int) -> DataFrame:
    """The value at 1-based position ``ceil(num / den * n)`` of each group's ascending values.

    ``positions`` maps an output name to ``(num, den)``.  The values are first
    counted per (group, value), then per block of ``block_width`` consecutive
    values; a running sum over a group's blocks finds the block holding each
    position, and only that block's distinct values are ranked.  No task
    holds a whole group, however many rows it has.  Returns one row per
    group with ``n`` and one column per position.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = materialize(counts.withColumn("_blk", F.floor(F.col(value) / F.lit(block_width))))
    blocks = counts.groupBy(*group, "_blk").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.select(*group, "_blk", "_bc", F.sum("_bc").over(w).alias("_end"),
                           F.sum("_bc").over(Window.partitionBy(*group)).alias("n"))
    # Each block row carries every target position; only the block holding a position keeps it.
    wanted = F.array(*[F.struct(F.lit(name).alias("q"),
                                F.floor((F.col("n") * num + (den - 1)) / den).alias("pos"))  # ceil(num*n/den)
                       for name, (num, den) in positions.items()])
    targets = blocks.select(*group, "_blk", "n", (F.col("_end") - F.col("_bc")).alias("_start"), "_bc",
                            F.explode(wanted).alias("_t"))
    targets = targets.select(*group, "_blk", "n", "_start", F.col("_t.q").alias("_q"),
                             F.col("_t.pos").alias("_pos")).where(
        (F.col("_start") < F.col("_pos")) & (F.col("_pos") <= F.col("_start") + F.col("_bc")))
    inside = counts.join(targets, [*group, "_blk"])
    wi = Window.partitionBy(*group, "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.col("_start") + F.sum("_c").over(wi))
    hit = inside.where((F.col("_cum") >= F.col("_pos")) & (F.col("_cum") - F.col("_c") < F.col("_pos")))
    return hit.groupBy(*group).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("_q") == name, F.col(value))).alias(name) for name in positions])


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate that several branches read, once.

    The rows are written to the shared checkpoint folder (surviving the loss
    of any executor) and the lineage is cut there, so the branches do not
    each decode the landed payloads again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written to its own table and read back.

    Without ``path`` the table is a new folder, called after ``name``, under the shared checkpoint folder.
    """
    path = path or run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
