"""Jobs over messages that the tests build: unanswered requests, merged deliveries, replays and field names."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from chargeflow.plans import operations
from chargeflow.session import run_folder
from chargeflow.sources.landed import ENVELOPE_SCHEMA
from chargeflow.streaming import replay, rewind, unanswered
from chargeflow.streaming.sinks import DeltaMergeTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
REQUEST, NOTIFICATION = "sendRechargeReq", "reChargeNotifyReq"


@pytest.fixture
def landed(spark, tmp_path):
    """A maker of data folders from (minute, service, id) rows; all messages are made up."""
    def make(rows, payments=()):
        def table(topic, values):
            return spark.createDataFrame(
                [(None, json.dumps(value).encode(), topic, 0, i, minute) for i, (minute, value) in enumerate(values)],
                "key binary, value binary, topic string, partition int, offset long, minute int").select(
                "key", "value", "topic", "partition", "offset",
                F.timestamp_add("MINUTE", "minute", F.lit("2026-01-01 00:00:00").cast("timestamp")).alias("timestamp"),
                F.lit(0).alias("timestampType")).to(ENVELOPE_SCHEMA)

        messages = [(minute, {"serviceName": service, "bussinessRst": "0000", "chargefee": "10", "provinceCode": "1",
                              "requestId": f"20260101000000000{name}"}) for minute, service, name in rows]
        table("recharge-log", messages).write.parquet(str(tmp_path / "recharge_msgs.parquet"))
        table("pay_json", payments).write.parquet(str(tmp_path / "payment_msgs.parquet"))
        spark.createDataFrame([(1, "1 North")], "line_no long, line string").write.parquet(str(tmp_path / "province_lines.parquet"))
        return str(tmp_path)

    return make


def test_unanswered_requests_with_the_default_state_store(spark, landed):
    data_dir = landed([(0, REQUEST, "a"), (0, REQUEST, "b"), (5, NOTIFICATION, "b"), (0, REQUEST, "c"), (16, NOTIFICATION, "c"),
                       (15, REQUEST, "d"), (29, "other", "e")])
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        rows = unanswered.unanswered_requests_job(spark, data_dir).collect()
    finally:
        spark.conf.set(STATE_STORE, before)
    assert sorted((r.request_id[17:], r.province) for r in rows) == [("a", "North"), ("c", "North")]


def test_many_deliveries_share_files(spark, tmp_path):
    table = DeltaMergeTable(str(tmp_path / "t"), ["k"], ["n"])
    table.merge_deliveries(spark.range(500).select(
        F.lit("a").alias("k"), F.lit(1).alias("n"), F.col("id").alias("batch_no"), F.col("id").alias("delivery_seq")))
    assert not table.merge(spark, spark.createDataFrame([("a", 1)], "k string, n int"), 7)   # seen before
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 500)]
    assert sum(len(files) for _, _, files in os.walk(tmp_path)) < 100


def test_replayed_messages_are_not_gathered_by_partition(spark, landed):
    messages = spark.read.parquet(f"{landed([(0, NOTIFICATION, 'a'), (1, NOTIFICATION, 'b')])}/recharge_msgs.parquet")
    store = rewind.BlockStore(run_folder(spark, "test-replay"))
    store.import_ledger(spark.createDataFrame([("g", "recharge-log-0", "1")], "group_id string, field string, value string"))
    joined = []

    def join(self, other, *rest):
        joined.append("strategy=broadcast" in other._jdf.queryExecution().analyzed().toString())
        return original(self, other, *rest)

    original = type(messages).join
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(messages), "join", join)
        rewind.count_saved(messages, store, "g")
    assert joined == [True]


def test_field_names_count_each_message_once(spark, landed):
    extra = {"money": "1", "Money": None, "new": {"lat": 1}}
    data_dir = landed([(0, REQUEST, "a")], [(0, extra), (1, {"money": "2"}), (2, {})])
    rows = {(r.topic, r.field_name): (r.message_count, r.expected) for r in operations.schema_drift_report(spark, data_dir).collect()}
    assert {k[1]: v for k, v in rows.items() if k[0] == "pay_json"} == {"money": (2, True), "Money": (1, False), "new": (1, False)}
    assert rows["recharge-log", "requestId"] == (1, True) and len(rows) == 8
