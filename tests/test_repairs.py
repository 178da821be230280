"""Odd but valid input, empty topics, and tables that change after typed tables were landed."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from chargeflow.functions.values import compact_ts
from chargeflow.plans import payments, recharge
from chargeflow.plans.typed_tables import TYPED_DIR_SETTING, land_typed_tables, use_typed_tables
from chargeflow.streaming.sinks import DeltaMergeTable


def _landed(spark, source, target, recharges=None, payment_rows=None):
    """A data folder with the given message rows and the other tables of ``source``."""
    for name, rows in (("recharge_msgs", recharges), ("payment_msgs", payment_rows), ("province_lines", None)):
        table = spark.read.parquet(f"{source}/{name}.parquet") if rows is None else rows
        table.write.mode("append").parquet(f"{target}/{name}.parquet")
    return str(target)


def _message(spark, source, name, payload, offset):
    """One made-up message in the envelope of a topic table."""
    like = spark.read.parquet(f"{source}/{name}.parquet")
    value = {"value": F.lit(json.dumps(payload)).cast("binary"), "offset": F.lit(offset).cast("long")}
    return like.limit(1).withColumns(value).select(like.columns)


def test_typed_tables_are_not_used_once_messages_were_added(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    msgs = spark.read.parquet(f"{source}/recharge_msgs.parquet")
    data_dir = _landed(spark, source, tmp_path / "d", msgs.where("partition < 6"))
    land_typed_tables(spark, data_dir, str(tmp_path / "typed"))
    msgs.where("partition >= 6").write.mode("append").parquet(f"{data_dir}/recharge_msgs.parquet")
    whole = recharge.recharge_overview(spark, source).collect()
    use_typed_tables(spark, str(tmp_path / "typed"))
    try:
        assert recharge.recharge_overview(spark, data_dir).collect() == whole
    finally:
        spark.conf.unset(TYPED_DIR_SETTING)


def test_time_text(spark):
    times = ["2026-01-01T10:00:00.000Z", "2026-01-01T18:00:00+0800", "2026-01-01T10:00Z", "2026-01-01T10:00:00.0000000Z"]
    rows = spark.createDataFrame([(t,) for t in [*times, "2026-01-01T10:00", "2026-01"]], "t string")
    found = [r[0] for r in rows.select(payments.payment_instant(F.col("t")).cast("string")).collect()]
    assert found == ["2026-01-01 10:00:00"] * 4 + [None] * 2
    digits = spark.createDataFrame([("20260101000000000",), ("20260101000000000\n",)], "t string")
    assert [r[0] is None for r in digits.select(compact_ts(F.col("t"))).collect()] == [False, True]


def test_merged_batches_stay(spark, tmp_path):
    table = DeltaMergeTable(str(tmp_path / "t"), ["k"], ["n"])
    schema = "k string, n long, batch_no long, delivery_seq long"
    table.merge_deliveries(spark.createDataFrame([], schema))
    assert table.read(spark).count() == 0
    table.merge_deliveries(spark.createDataFrame([("a", 1, 1, 1), ("a", 1, 1, 2)], schema))
    table.merge_deliveries(spark.createDataFrame([("a", 1, 1, 3), ("a", 5, 2, 4)], schema))
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 6)]
