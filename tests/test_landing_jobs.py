"""Jobs that follow a topic: equal results for any split, order and restart, and after a crash."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chargeflow.functions.values import amount_2dp
from chargeflow.operators.seen_offsets import offset_bitmaps, unseen
from chargeflow.plans import operations, recharge
from chargeflow.plans.inputs import Inputs
from chargeflow.session import run_folder
from chargeflow.sources.landed import landed_topic_stream
from chargeflow.streaming import catch_up, event_store, jobs, unanswered
from tests.frames import diff, rows_of_spark


def test_unanswered_requests_for_any_order_and_restart(spark, data_root):
    """Files in no time order make alerts too early, which later files take back."""
    data_dir = f"{data_root}/odd"
    run = jobs.StreamRun(run_folder(spark, "test-unanswered"), state_partitions=4)
    path = os.path.join(run.root, "landing")
    messages = Inputs(spark, data_dir).recharge_msgs.select("*", F.hash("offset", "partition").alias("h"))
    for part in range(4):
        messages.where(F.pmod("h", F.lit(4)) == part).drop("h").write.mode("append").parquet(path)
        if part % 2:  # stop after two files, then go on
            got = unanswered.unanswered_requests_job(spark, data_dir, run=run, source=landed_topic_stream(spark, path, 1))
    want = unanswered.unanswered_requests_job(spark, data_dir)
    assert diff(rows_of_spark(got), rows_of_spark(want)) == [] and want.count() > 0


def test_closed_hours_do_not_depend_on_the_split(spark, data_root):
    messages = Inputs(spark, f"{data_root}/odd").recharge_msgs
    cuts = [str(row[0]) for row in messages.selectExpr(
        "explode(percentile(unix_micros(timestamp), array(0.2, 0.5, 0.8)))").collect()]
    results = []
    for borders in ([], cuts[1:2], cuts):
        run = jobs.StreamRun(run_folder(spark, "test-hours"), state_partitions=2)
        path = os.path.join(run.root, "landing")
        for low, high in zip(["0", *borders], [*borders, "1e18"]):
            messages.where(f"unix_micros(timestamp) >= {low} and unix_micros(timestamp) < {high}").coalesce(1).write.mode(
                "append").parquet(path)
        results.append(rows_of_spark(jobs.run_watermarked_hours(landed_topic_stream(spark, path, 1), run, 120).read(spark)))
    assert results[0][1] and diff(results[0], results[1]) == [] and diff(results[0], results[2]) == []


class Stopped(Exception):
    """The run ended here."""


def test_catch_up_stopped_between_its_two_writes(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/odd"
    inp = Inputs(spark, data_dir)
    store = catch_up.GroupStore(run_folder(spark, "test-catch-up"))
    store.import_ledger(inp.offset_ledger.where("group_id != 'new'"))
    half = inp.recharge_msgs.where("offset % 2 = 0 or offset < 100")

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(catch_up.GroupStore, "save_positions", stop)
        with pytest.raises(Stopped):
            catch_up.catch_up(half, store, "new")
    # More has landed by the next run, which begins from the same positions.
    rows = catch_up.catch_up(inp.recharge_msgs, store, "new")
    amounts = store.hour_amounts(spark).where("group_id = 'new'").drop("group_id")
    assert diff(rows_of_spark(amounts), rows_of_spark(recharge.amount_by_hour(spark, data_dir))) == []
    values = sorted(map(tuple, rows.select("group_id", "field", "value").collect()))
    again = catch_up.catch_up(inp.recharge_msgs, store, "new").collect()
    assert sorted((r.group_id, r.field, r.value) for r in again) == values
    assert all(r.message_count == 0 and r.total_amount == 0 for r in again)
    assert diff(rows_of_spark(store.hour_amounts(spark).where("group_id = 'new'").drop("group_id")),
                rows_of_spark(recharge.amount_by_hour(spark, data_dir))) == []


def test_event_store_adds_only_what_is_new(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/odd"
    inp = Inputs(spark, data_dir)
    store = event_store.EventStore(spark, run_folder(spark, "test-store"))
    some = F.pmod(F.hash("offset"), F.lit(3)) == 0
    first = store.add(inp.recharge_msgs.where(some), inp.payment_msgs.where(some))

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch:  # typed rows are stored, but not which messages they are
        patch.setattr(event_store, "offset_bitmaps", stop)
        with pytest.raises(Stopped):
            store.add(inp.recharge_msgs, inp.payment_msgs)
    second = store.add(inp.recharge_msgs, inp.payment_msgs)
    assert first > 0 and second > first and store.add(inp.recharge_msgs, inp.payment_msgs) == 0
    table = recharge.notification_table(spark, data_dir)
    assert diff(rows_of_spark(store.notifications(inp.provinces).select(*table.columns)), rows_of_spark(table)) == []
    rejects = recharge.recharge_rejects(spark, data_dir)
    stored = store.read(event_store.REJECTS).where("topic = 'recharge-log'")
    assert diff(rows_of_spark(stored), rows_of_spark(rejects)) == []
    # A new name shows in rows that are stored already.
    renamed = inp.provinces.withColumn("name", F.lit("renamed"))
    assert {r[0] for r in store.requests(renamed).select("province").distinct().collect()} == {"renamed", "UNKNOWN"}


def test_seen_offsets(spark):
    """Every offset is told apart, at the borders of bytes and blocks too."""
    offsets = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 65537, 5_000_000_000]
    rows = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets], "topic string, partition int, offset long")
    for seen in ([], offsets[:1], offsets[1:4], offsets[::2], offsets):
        known = rows.where("partition = 0").where(F.col("offset").isin(seen))
        left = unseen(rows, offset_bitmaps(known).unionByName(offset_bitmaps(known.limit(1))))
        assert sorted((r.partition, r.offset) for r in left.collect()) == sorted(
            [(0, o) for o in offsets if o not in seen] + [(1, o) for o in offsets])


def test_stored_results(spark, data_root, tmp_path):
    """Published lines keep the order of their file, and the stored ledger keeps its other entries."""
    data_dir = f"{data_root}/odd"
    operations.recharge_log_replay(spark, data_dir, output_path=f"{tmp_path}/topic")
    topic = spark.read.parquet(f"{tmp_path}/topic")
    rows = sorted(map(tuple, topic.select("partition", "offset", "file_name", "line_no").collect()))
    places = [(p, o) for p, o, *_ in rows]
    assert len(set(places)) == len(rows) == Inputs(spark, data_dir).recharge_files.count()
    assert [r[2:] for r in rows] == [r[2:] for r in sorted(rows, key=lambda r: (r[0], r[2].encode(), r[3]))]
    assert all(offset == 0 or (p, offset - 1) in set(places[max(0, i - 1):i]) for i, (p, offset) in enumerate(places))
    again = operations.topic_messages(Inputs(spark, data_dir).recharge_files, "recharge-log", block_lines=10)
    assert diff(rows_of_spark(topic), rows_of_spark(again)) == []

    updates = operations.consumption_ledger_update(spark, data_dir, output_path=f"{tmp_path}/ledger").collect()
    before = {(r.group_id, r.field): r.value for r in Inputs(spark, data_dir).offset_ledger.collect()}
    after = {(r.group_id, r.field): r.value for r in spark.read.parquet(f"{tmp_path}/ledger").collect()}
    assert after == before | {(r.group_id, r.field): str(r.next_offset) for r in updates}


def test_amounts_take_plain_digits_only(spark):
    texts = {" 5.005 ": "5.01", "+1e2": "100.00", "-.5": "-0.50", "7.": "7.00", "\t5": None, "５": None, "5 0": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", amount_2dp(F.col("t")).cast("string").alias("a"))
    assert {r.t: r.a for r in rows.collect()} == texts
