"""A replay repairs what a faulty release stored, and can be stopped and repeated at any point."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargeflow.plans.inputs import Inputs
from chargeflow.session import run_folder
from chargeflow.streaming import rewind
from tests.frames import diff, rows_of_spark


class Stopped(Exception):
    """The run ended here."""


def test_replay_counts_each_message_once(spark, data_root, monkeypatch):
    monkeypatch.setattr(rewind, "BLOCK_OFFSETS", 50)
    inp = Inputs(spark, f"{data_root}/odd")
    messages = inp.recharge_msgs
    store = rewind.BlockStore(run_folder(spark, "test-rewind"))
    store.import_ledger(inp.offset_ledger)
    # Corrupted for the test: what came since March was counted in the hours of a wrong year.
    wrong_year = F.expr("""cast(replace(cast(value as string), '"2026', '"2027') as binary)""")
    faulty = messages.withColumn("value", F.when(F.col("timestamp") >= "2026-03-01", wrong_year).otherwise(F.col("value")))
    rewind.count_saved(faulty, store, "group01")
    assert store.hour_amounts(spark).where("hour >= '2027'").count() > 0

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(rewind.BlockStore, "save_positions", stop)
        with pytest.raises(Stopped):
            rewind.replay_from(messages, store, "group01", "2026-03-01")
    first = rows_of_spark(rewind.replay_from(messages, store, "group01", "2026-03-01"))

    partitions = spark.createDataFrame([(int(r[1].rpartition("-")[2]),) for r in first[1] if r[1].startswith("recharge-log-")],
                                       "partition int").distinct()
    want = inp.notifications(with_province=False).join(partitions, "partition").groupBy("hour").agg(
        F.sum("amount").cast("double").alias("total_amount"))
    amounts = lambda: rows_of_spark(store.hour_amounts(spark).drop("group_id"))
    assert diff(amounts(), rows_of_spark(want)) == []
    again = rewind.replay_from(messages, store, "group01", "2026-03-01")
    assert diff(rows_of_spark(again), first) == [] and diff(amounts(), rows_of_spark(want)) == []
